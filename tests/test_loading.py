"""Loaded tables hold the valid rows once, and everything else is kept apart."""

import os
from decimal import Decimal

from pyspark.sql import functions as F

from supplylint.plans import loading


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_sourcing_lines(spark, landed, tmp_path):
    names = ["part_number", "partner_name", "partner_part_number", "description", "annual_spend_on_partner_part", "supply_chain_mapping_required", "part_custom_defined_risk_score_1"]
    line = lambda *cells: dict(zip(names, cells, strict=True))
    later = [line("p", "a", "x", "late", "9", "yes", "9.994"), line("p", "a", "x", None, "8", "no", "10.005")]
    first = [line("p", "b", "y", None, "1", None, "0.995"), line(None, "a", "x", "own", None, "yes", "n/a"), line(None, "a", None, "lost", "5", None, "5"), line("p", "a", None, "d", "7", "true", " 2 ")]
    folder = landed([("s/1", "2. Part sourcing(2)", "sourcing", later), ("s/1", "2. Part sourcing", "sourcing", first)])
    out = str(tmp_path / "lines")
    got = {tuple(x)[1:4]: tuple(x)[4:9] for x in loading.load_sourcing_lines(spark, folder, out).collect()}
    assert got == {
        ("p", "a", "x"): (2, None, None, "yes", Decimal("9.99")),
        ("p", "b", "y"): (1, None, "1", None, Decimal("1.00")),
        (None, "a", "x"): (1, "own", None, "false", None),
        ("p", "a", None): (1, None, "7", "true", Decimal("2.00")),
    }
    kept_apart = spark.read.parquet(os.path.join(out, "quarantine")).collect()
    assert [(x.file_id, x.row_no, x.description) for x in kept_apart] == [(2, 4, "lost")]


def test_valid_rows_are_loaded(spark, landed, tmp_path):
    product = lambda name, **cells: {"product_name": name, "product_hierarchy_level_1": "h", "fg_inventory_weeks": "3", **{f"revenue_q{q}": "$1,000.5" for q in range(1, 5)}, **cells}
    products = [product("a"), product("a"), {}, product(None), product("b", revenue_q1=None)]
    contact = {"name_of_contact": "Made Up", "contact_email_address": "made.up@example.com"}
    old = landed([("s/1", "9. Customer Contact Information", "contacts", [contact])])
    new = landed([
        ("s/1", "9. Customer Contact Information", "contacts", [contact]),
        ("s/2", "4. Product", "products", products), ("s/2", "4. Product(3)", "products", [product("c")]),
        ("s/2", "6. Site List", "sites", [{"partner_name": "only here", "site_number": "1"}]),
    ])
    messages = [("products", "product_name_blank", "error", "No name.", 1), ("sites", "none", "error", "Never.", 2)]
    for folder in (old, new):
        spark.createDataFrame(messages, "sheet string, rule string, severity string, message string, position int").write.parquet(f"{folder}/rule_messages.parquet")
    table = str(tmp_path / "table")
    assert rows(loading.load_validated_submissions(spark, old, table)) == [("s", "contacts", "s/1", 1, 0, 0, 1)]
    counts = rows(loading.load_validated_submissions(spark, new, table))
    assert counts == [("s", "products", "s/2", 6, 3, 1, 2), ("s", "sites", "s/2", 1, 0, 0, 1)]

    def held():
        loaded = {s: rows(loading.read_loaded(spark, table, s)) for s in ("products", "partners", "contacts", "sites")}
        return loaded, rows(loading.read_loaded(spark, table, "products", "held_back"))

    loaded, back = held()
    assert [len(loaded[s]) for s in ("products", "partners", "contacts", "sites")] == [2, 1, 0, 1] and len(back) == 1
    assert loading.read_loaded(spark, table, "partners").first().partner_name == "only here"
    revenue = {x.product_name: x.revenue_q1 for x in loading.read_loaded(spark, table, "products").collect()}
    assert revenue == {"a": Decimal("1000.5"), "b": Decimal(1)}
    assert loading.read_loaded(spark, table, "products", "held_back").select(F.col("errors")).first()[0] == "No name."
    assert rows(loading.load_validated_submissions(spark, new, table)) == counts and held() == (loaded, back)
