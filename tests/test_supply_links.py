"""The loaded network equals a plain recount of the tables, and reruns change nothing."""

import os
from collections import Counter

import duckdb

from supplylint.plans import supply_links
from supplylint.plans.supply_links import LINKS, LISTED


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def recount(folder):
    """Links of each sender's newest submission, counted with SQL over the same files."""
    read = lambda name: f"'{folder}/{name}.parquet'"
    log = duckdb.sql(f"SELECT submission_id, min(sender_id), max(uploaded_at) FROM {read('landed_files')} GROUP BY 1").fetchall()
    newest = {}
    for submission, sender, at in log:
        newest[sender] = max(newest.get(sender, (at, submission)), (at, submission))
    senders = {submission: sender for sender, (_, submission) in newest.items()}
    of_file = dict(duckdb.sql(f"SELECT DISTINCT file_id, submission_id FROM {read('landed_files')}").fetchall())

    def cells(sheet, *columns):
        for file_id, *values in duckdb.sql(f"SELECT file_id, {', '.join(columns)} FROM {read(sheet)}").fetchall():
            if of_file.get(file_id) in senders and None not in values:
                yield senders[of_file[file_id]], *values

    listed = {(kind, *row) for kind, place in LISTED.items() for row in cells(*place)}
    out = []
    for (a, b), place in LINKS.items():
        for (sender, source, target), n in Counter(cells(*place)).items():
            loaded = (a, sender, source) in listed and ("partner" if b == "parent" else b, sender, target) in listed
            out.append((sender, f"{a}_{b}", source, target, n, loaded))
    return sorted(out, key=repr)


def test_network_equals_a_recount(spark, odd, tmp_path):
    table = str(tmp_path / "network")
    first = rows(supply_links.load_supply_network(spark, odd, table))
    assert first and first == recount(odd)
    stored = [rows(supply_links.read_links(spark, table, name)) for name in ("links", "quarantine")]
    assert rows(supply_links.load_supply_network(spark, odd, table)) == first
    assert [rows(supply_links.read_links(spark, table, name)) for name in ("links", "quarantine")] == stored


def test_unlisted_ends_are_named_and_older_links_leave(spark, landed, tmp_path):
    table = os.path.join(tmp_path, "network")
    bom = [{"product_name": p, "part_number": "x"} for p in ("p", "p", "q", None)]
    old = landed([("s/1", "3. BOM", "bom", bom), ("s/1", "4. Product", "products", [{"product_name": "p"}])])
    assert rows(supply_links.load_supply_network(spark, old, table)) == [("s", "product_part", "p", "x", 2, False), ("s", "product_part", "q", "x", 1, False)]
    assert {r.source: r.unlisted for r in supply_links.read_links(spark, table, "quarantine").collect()} == {"p": "target", "q": "both"}
    new = landed([
        ("s/1", "3. BOM", "bom", bom), ("s/2", "6. Site List", "sites", [{"site_number": "1", "partner_name": "a"}]),
        ("s/2", "1. Partners", "partners", [{"partner_name": "a", "higher_tier_partner": "a"}]),
    ])
    assert rows(supply_links.load_supply_network(spark, new, table)) == [("s", "partner_parent", "a", "a", 1, True), ("s", "partner_site", "a", "1", 1, True)]
    assert rows(supply_links.read_links(spark, table, "quarantine")) == []
