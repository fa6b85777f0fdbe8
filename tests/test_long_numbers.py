"""Sums, maxima and comparisons of numbers stay exact whatever their length."""

import random
from decimal import Decimal, localcontext

from pyspark.sql import functions as F

from supplylint.functions import values as V
from supplylint.plans import networks, partners, sourcing

HUGE = "1" + "0" * 40


def rules(df):
    return sorted((r.row_no, r.rule) for r in df.collect())


def test_digit_groups_add_up(spark):
    r = random.Random(7)
    cases = []
    for n in range(200):
        parts = [Decimal(r.randint(-(10**30), 10**30)).scaleb(-r.choice([0, 3, 9, 17, 28])) for _ in range(r.randint(1, 5))]
        with localcontext() as c:
            c.prec = 200
            last = 100 - sum(parts)
            if n % 3 == 0:
                last += Decimal(1).scaleb(-r.choice([0, 9, 28]))
            cases += [(n, f"{x:f}") for x in [*parts, last]]
    df = spark.createDataFrame([*cases, (999, " +0100.000 "), (998, "-0"), (998, "1e2")], "g int, v string")
    places = df.select("g", F.inline(V.digit_groups("v"))).groupBy("g", "place").agg(F.sum("value").alias("value"))
    fits = places.groupBy("g").agg(V.adds_up_to(F.collect_list(F.struct("place", "value")), 100).alias("fits"))
    assert {x.g: x.fits for x in fits.collect()} == {n: n % 3 != 0 for n in range(200)} | {999: True, 998: False}


def test_revenue_is_rounded_once(spark, landed):
    tiny = {f"revenue_q{q}": "0.0000004" for q in range(1, 5)}
    products = [{"product_name": "tiny", **tiny}, {"product_name": "big", "revenue_q1": "$1" + "0" * 21}]
    bom = [{"product_name": "tiny", "part_number": "a"}, {"product_name": "big", "part_number": "b"}]
    bought = [{"part_number": p, "partner_name": "x", "partner_part_number": p} for p in "ab"]
    made = [{"partner_name": "x", "partner_part_number": p, "site_number": "1"} for p in "ab"]
    spends = [{"partner_name": "y", "annual_spend_on_partner_part": "0.0000004"}] * 5
    folder = landed([
        ("s/1", "4. Product", "products", products), ("s/1", "3. BOM", "bom", bom),
        ("s/1", "2. Part sourcing", "sourcing", [*bought, *spends]), ("s/1", "8. Part - Site Map", "part_sites", made),
    ])
    exposure = {x.product_name: x.revenue for x in networks.sole_source_revenue_exposure(spark, folder).collect()}
    assert exposure == {"tiny": Decimal("0.000002"), "big": Decimal(10**21)}
    assert networks.site_disruption_impact(spark, folder).first().revenue == Decimal("1" + "0" * 21 + ".000002")
    assert {x.partner_name: x.spend for x in sourcing.partner_spend_summary(spark, folder).collect()}["y"] == Decimal("0.000002")


def test_tiers_are_whole_numbers(spark, landed):
    rows = [{"partner_name": "a", "tier_level": "1"}, {"partner_name": "b", "tier_level": "3", "higher_tier_partner": "a"}]
    found = partners.tier_parent_mismatch(spark, landed([("s/1", "1. Partners", "partners", rows)]))
    assert found.schema["parent_tiers"].dataType.simpleString() == "array<int>"
    assert found.first().parent_tiers == [1]
