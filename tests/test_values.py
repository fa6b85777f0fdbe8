"""Boundary values of the cell parsers, on rows built here (including odd ones)."""

import pytest
from pyspark.sql import functions as F

from supplylint.functions import values as V


def evaluate(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_number_grammar(spark):
    values = [" 5 ", "-1", "+2.50", "7,5", "N/A", "NaN", "abc", "1e3", ".5", "5.", "\t5", None]
    got = evaluate(spark, values, V.is_number)
    assert got == [True, True, True, False, False, False, False, False, False, False, False, None]


def test_amount_range_is_half_open(spark):
    values = ["$1,200.50", "0", "-0.01", "n/a", "1000000000000", "999999999999.99", "(1,200.00)"]
    got = evaluate(spark, values, lambda c: V.is_amount(c))
    assert got == [True, True, False, False, False, True, False]


def test_quantity_rounds_half_away_from_zero(spark):
    values = ["-0.4", "1,000", "-0.5", "1000000000.5", "1_000", "5d", "1000000000.4"]
    got = evaluate(spark, values, lambda c: V.quantity_in(c, 0, 10**9))
    assert got == [True, True, False, False, False, False, True]


def test_scores_round_to_two_places(spark):
    values = ["10.004", "0.996", "10.005", "0.99", "NaN", " 1 "]
    assert evaluate(spark, values, lambda c: V.score_in(c, 1, 10)) == [True, True, False, False, False, True]
    values = ["0.1", "10", "0.09", "10.01", "abc", "0.095"]
    assert evaluate(spark, values, lambda c: V.score_in(c, 0.1, 10)) == [True, True, False, False, False, True]


def test_whole_numbers(spark):
    values = ["1", "52", "0", "53", "1.5", " 7 ", "2.0", "12a", None]
    got = evaluate(spark, values, lambda c: V.whole_in(c, 1, 52))
    assert got == [True, True, False, False, False, True, False, False, False]


@pytest.mark.parametrize(
    "value,ok",
    [
        ("o'neil@example.info", True),
        ("  a.b-c@sub.example.co.uk ", True),
        ("a+b@example.com", False),
        ("a@example", False),
        ("a@example.c", False),
        ("a@" + "x" * 64 + ".com", False),
    ],
)
def test_partner_email_grammar(spark, value, ok):
    assert evaluate(spark, [value], V.is_partner_email) == [ok]


@pytest.mark.parametrize(
    "value,ok",
    [
        ("jane.doe@example.com", True),
        ("jane_doe-1@mail.example.org", True),
        ("a+b@example.com", False),
        ("o'neil@example.com", False),
        ("a..b@example.com", False),
        ("a@example.info", False),
        (" a@example.com", False),
        ("a@example.com\n", False),
    ],
)
def test_contact_email_grammar(spark, value, ok):
    assert evaluate(spark, [value], V.is_contact_email) == [ok]


def test_duns_numbers(spark):
    values = ["012345678", "123456789.0", "-1", "ABC", "12-345-6789", "1234567890", " 42 ", "42.0.0"]
    got = evaluate(spark, values, V.is_duns)
    assert got == [True, True, False, False, False, False, True, False]


def test_site_numbers(spark):
    values = ["ST0042", "ST-00417", "ST 1009", "st#22", " ST1", "ST1\n"]
    assert evaluate(spark, values, V.is_alnum) == [True, False, False, False, False, False]


def test_canonical_headers(spark):
    values = ["Partner Contact-  Email", "Part #", "Alternate MPN #1", "State/ Province", "Größe", "###", None]
    got = evaluate(spark, values, V.canonical_header)
    assert got == [
        "partner_contact_email",
        "part_number",
        "alternate_mpn_number_1",
        "state_province",
        "gr_e",
        "number_number_number",
        None,
    ]


def test_name_key_folds_case_and_white_space(spark):
    values = ["  Acme  Metals\t", "ACME METALS", "Ácme Metals", "   ", None]
    got = evaluate(spark, values, V.name_key)
    assert got == ["acme metals", "acme metals", "ácme metals", None, None]


def test_numbers_with_more_decimals_than_the_type_holds(spark):
    texts = ["10.00499999999999999999", "10.00500000000000000000", "1.00000000000000000001", "-2.50000000000000000000000", "0.123456789012345678"]
    df = spark.createDataFrame([(t,) for t in texts], "c string")
    got = df.select(V.to_score("c").alias("score"), V.number_in("c", 0, 1).alias("inside"), V.to_number("c").cast("string").alias("n")).collect()
    assert [str(r.score) for r in got] == ["10.00", "10.01", "1.00", "-2.50", "0.12"]
    assert [r.inside for r in got] == [False, False, False, False, True]
    assert got[4].n == "0.123456789012345678"


def test_numbers_of_any_length_keep_their_order(spark):
    ordered = [
        "-1" + "0" * 45, "-99999999999999999999999.5", "-1.55", "-1.5", "-0.4", "0", "0.3", "7", "10",
        "10." + "0" * 30 + "1", "123456789012345678901234", "123456789012345678901235", "1" + "0" * 45,
    ]
    df = spark.createDataFrame(list(enumerate(ordered)), "i int, v string")
    got = [r.i for r in df.orderBy(V.number_order("v")).collect()]
    assert got == list(range(len(ordered)))
    same = spark.createDataFrame([("-0.0", "0"), (" 007.50", "+7.5"), ("00", "-0")], "a string, b string")
    assert all(r[0] for r in same.select(V.number_order("a") == V.number_order("b")).collect())
    assert spark.range(1).select(V.number_order(F.lit("12a"))).first()[0] is None


def test_tiers_above_two_billion_are_tiers(spark):
    assert spark.range(1).select(V.tier(F.lit("3000000000"))).first()[0] == 3_000_000_000
