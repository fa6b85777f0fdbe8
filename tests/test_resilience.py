"""Failures and outages over small networks, and over random ones against a plain recount."""

import random
from collections import defaultdict

from supplylint.plans import resilience


def cells(columns, rows):
    return [dict(zip(columns, row, strict=True)) for row in rows]


def expected_cascade(partners, sourcing, bom):
    """What stops with each partner, followed step by step."""
    sellers = defaultdict(set)
    for part, partner in sourcing:
        if part and partner:
            sellers[part].add(partner)
    out = {}
    for failed in {p for p, _ in partners if p}:
        down = {failed}
        while new := {up for p, up in partners if p in down and up and up not in down}:
            down |= new
        lost = {part for part, by in sellers.items() if by <= down}
        stopped = set()
        for product, part, _ in bom:
            if product and part in lost:
                others = {a for p, x, a in bom if (p, x) == (product, part) and a}
                if not any(sellers.get(a, set()) - down for a in others):
                    stopped.add(product)
        out[failed] = (len(down) - 1, len(lost), len(stopped))
    return out


def test_cascade_equals_a_recount(spark, landed):
    r = random.Random(41)
    some = lambda letters: r.choice([*letters, None])
    partners = [(some("abcdefgh"), some("abcdefgh")) for _ in range(12)]
    sourcing = [(some("1234567"), some("abcdefghz")) for _ in range(16)]
    bom = [(some("PQRST"), some("1234567"), some("12345679")) for _ in range(25)]
    folder = landed([
        ("s/1", "1. Partners", "partners", cells(["partner_name", "higher_tier_partner"], partners)),
        ("s/1", "2. Part sourcing", "sourcing", cells(["part_number", "partner_name"], sourcing)),
        ("s/1", "3. BOM", "bom", cells(["product_name", "part_number", "alternate_part_number"], bom)),
    ])
    got = {x.partner_name: tuple(x)[2:] for x in resilience.partner_failure_cascade(spark, folder).collect()}
    assert got == expected_cascade(partners, sourcing, bom)
    assert any(all(row) for row in got.values())


def test_stock_is_compared_with_the_longest_outage(spark, landed):
    stock = [("a", "$1,000", "1300"), ("a", "1", "1"), ("b", "99.5", "1300"), ("c", "x", "10"), ("d", "5", "0"), ("e", "5", "5"), (None, "1", "1")]
    bought = [(part, "p", part) for part in "abcd"] + [("a", "p", "second")]
    made = [("p", "a", "12", None, "1"), ("p", "a", "40", "s", "2"), ("p", "second", "10.000000000000000001", None, None), ("p", "b", "1", None, None), ("p", "c", "60", "s", "1.5"), ("p", "d", "5", "s", "99")]
    folder = landed([
        ("s/1", "5. Executional Details", "execution", cells(["part_number", "inventory_on_hand", "demand_3m"], stock)),
        ("s/1", "2. Part sourcing", "sourcing", cells(["part_number", "partner_name", "partner_part_number"], bought)),
        ("s/1", "8. Part - Site Map", "part_sites", cells(["partner_name", "partner_part_number", "recovery_time", "alternate_site_number", "alternate_site_bring_up_time"], made)),
    ])
    got = {x.part_number: tuple(x)[2:] for x in resilience.stock_versus_recovery(spark, folder).collect()}
    assert got == {"a": (10.0, 12.0, True), "b": (1.0, 1.0, False), "c": (None, None, None), "d": (None, 5.0, False), "e": (13.0, None, None)}
