"""Merged sheets read back equal and in order; ranks follow every column's direction."""

import glob
import os
import random

from pyspark.sql import functions as F

from supplylint.catalog import SHEET_COLUMNS
from supplylint.plans import exports
from supplylint.sources.csv import read_csv


def test_merged_tabs(spark, landed, tmp_path):
    odd = ['say "hi", then', "two\nlines", " padded ", "", None, "été\u2028", "\\", '"', "a\r\nb"]
    names = lambda prefix, n: [{"product_name": f"{prefix}{i:05d}", "part_number": odd[i % len(odd)]} for i in range(n)]
    folder = landed([
        ("a/1", "3. BOM(2)", "bom", names("b", 3000), ["Part", "Product", None]),
        ("a/1", "3. BOM", "bom", names("a", 2000), ["Product", "Part", "Part"]),
        ("a/1", "3. BOM(4)", "bom", names("lost", 5), ["Other"]),
        ("a/1", "4. Product", "products", [{"product_name": "x"}, {}], ["Name"]),
        ("a/1", "4. Product(2)", "products", [{"product_name": "y"}], ["name", "Ärger"]),
        ("b/1", "6. Site List(2)", "sites", [{"site_number": "1"}], ["Site"]),
    ])
    out = str(tmp_path / "out")
    report = {(x.submission_id, x.sheet): tuple(x)[2:] for x in exports.export_merged_sheets(spark, folder, out).collect()}
    assert report == {
        ("a/1", "bom"): (2, True, [], 5000),
        ("a/1", "products"): (2, False, ["Name", "name", "Ärger"], 0),
        ("b/1", "sites"): (0, True, [], 0),
    }
    assert not glob.glob(f"{out}/products/*/*.csv") and not glob.glob(f"{out}/sites/*/*.csv")
    back = []
    for path in sorted(glob.glob(f"{out}/bom/*/*.csv")):
        back += map(tuple, read_csv(spark, path, SHEET_COLUMNS["bom"], key=None).collect())
    want = names("a", 2000) + names("b", 3000)
    # CSV has no way to tell an empty cell from none
    assert back == [tuple(row.get(c) or None for c in SHEET_COLUMNS["bom"]) for row in want]


def test_preferred_sources(spark, landed, tmp_path):
    source = lambda part, split, spend, name: {"part_number": part, "split": split, "annual_spend_on_partner_part": spend, "partner_name": name}
    rows = [
        source("p", "50", "$1,000", "b"), source("p", "50.0", "999.5", "z"), source("p", "n/a", "1", "a"), source("p", " 100 ", None, "a"),
        source("p", "50", "1000", "B"), source("p", "50", "1000", "B"), source(None, "1", "1", "a"), source("q", None, None, None),
    ]
    folder = landed([("a/1", "2. Part sourcing(2)", "sourcing", rows), ("a/1", "2. Part sourcing", "sourcing", rows[5:6])])
    out = str(tmp_path / "ranked")
    got = {(x.file_id, x.row_no): x.preference for x in exports.rank_part_sources(spark, folder, out=out).collect()}
    assert got == {(1, 2): "6", (1, 3): "2", (1, 4): "7", (1, 5): "1", (1, 6): "4", (1, 7): "5", (1, 8): "", (1, 9): "1", (2, 2): "3"}
    written = [x for path in sorted(glob.glob(os.path.join(out, "*.parquet"))) for x in spark.read.parquet(path).where(F.col("part_number") == "p").collect()]
    assert [x.preference for x in written] == [str(n) for n in range(1, 8)]
