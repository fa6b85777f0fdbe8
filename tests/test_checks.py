"""The rule building blocks on small rows built here, including odd ones."""

import pytest
from pyspark.sql import functions as F

from supplylint.operators import checks
from supplylint.sources.views import registered_sheets


def flags(spark, rows, schema, cond):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(F.coalesce(cond, F.lit(False))).collect()]


def test_row_predicates(spark):
    schema = "a string, b string, c string"
    rows = [("x", None, None), (None, None, "p"), ("5", "5", None), ("10", "9", None), (" 9 ", "10", "z")]
    assert flags(spark, rows, schema, checks.not_null("b")) == [True, True, False, False, False]
    assert flags(spark, rows, schema, checks.any_present(["a", "b"])) == [False, True, False, False, False]
    assert flags(spark, rows, schema, checks.required_if(["a", "b"], F.col("c").isNotNull())) == [False, True, False, False, False]
    assert flags(spark, rows, schema, checks.forbidden_if("c", F.col("a").isNotNull())) == [False, False, False, False, True]
    assert flags(spark, rows, schema, checks.in_list("a", ["x", "5"])) == [False, False, False, True, True]
    assert flags(spark, rows, schema, checks.columns_differ("a", "b")) == [False, False, True, False, False]
    assert flags(spark, rows, schema, checks.less_than("a", "b")) == [False, False, True, True, False]
    assert flags(spark, rows, schema, checks.pattern("a", "[0-9]+")) == [True, False, False, False, True]


def test_normalize_headers_and_collisions(spark):
    df = spark.createDataFrame([("1", "2")], ["Part #", "Partner Contact-  Email"])
    assert checks.normalize_headers(df).columns == ["part_number", "partner_contact_email"]
    with pytest.raises(ValueError):
        checks.normalize_headers(spark.createDataFrame([("1", "2")], ["Part #", "part number"]))


def test_union_sheets(spark):
    a = spark.createDataFrame([("1", "2")], ["x", "y"])
    b = spark.createDataFrame([("3", "4", "5")], ["y", "x", "z"])
    with pytest.raises(ValueError):
        checks.union_sheets([a, b])
    out = checks.union_sheets([a, b], strict=False)
    assert out.columns == ["x", "y"]
    assert sorted(map(tuple, out.collect())) == [("1", "2"), ("4", "3")]


def test_drop_duplicate_rows_keeps_earliest(spark):
    rows = [("s", 1, 1, 5, "k", "late"), ("s", 1, 1, 2, "k", "early"), ("s", 2, 2, 1, "k", "part two"),
            ("s", 1, 1, 3, None, "null key"), ("s", 1, 1, 4, None, "null key again")]
    df = spark.createDataFrame(rows, "submission_id string, file_id long, part_no int, row_no long, key string, v string")
    out = {(r.key, r.v) for r in checks.drop_duplicate_rows(df, ["key"]).collect()}
    assert out == {("k", "early"), (None, "null key")}


def test_blank_rows_and_attach(spark):
    df = spark.createDataFrame([(1, 2, None, None), (1, 3, "a", None)], "file_id long, row_no long, p string, q string")
    assert checks.drop_blank_rows(df, ["p", "q"]).count() == 1
    vals = spark.createDataFrame([(1, 3, "msg")], "file_id long, row_no long, value string")
    got = {r.row_no: r.note for r in checks.attach_column(df, vals, "note").collect()}
    assert got == {2: "", 3: "msg"}


def test_registered_views_are_dropped(spark):
    df = spark.createDataFrame([("1",)], ["x"])
    with registered_sheets(spark, {"bom": df}, "job 1", cache=True) as names:
        assert spark.sql(f"SELECT count(*) FROM {names['bom']}").collect()[0][0] == 1
    assert not spark.catalog.tableExists(names["bom"])
