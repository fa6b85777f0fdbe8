"""Counts and first rows of groups."""

from supplylint.operators.topk import count_and_first


def test_counts_and_first_rows_equal_sorted_rows(spark):
    # Row numbers on both sides of several blocks of 63, null parts, and ties between files.
    rows = [(rule, part, n, file) for rule in "ab" for part in (None, "p", "q") for n in range(0, 200, 3 if rule == "a" else 61) for file in (7, 8)]
    rows.append(("lone", "p", 5000, 1))
    df = spark.createDataFrame(rows, "rule string, part string, n long, file long").repartition(5)
    got = {r.rule: (r.rows, [tuple(f) for f in r.first_rows]) for r in count_and_first(df, ["rule"], ["part"], "n", "file", 70).collect()}
    for rule in ("a", "b", "lone"):
        own = sorted((r[1:] for r in rows if r[0] == rule), key=lambda r: (r[0] is not None, r))
        assert got[rule] == (len(own), own[:70])
    assert len(got) == 3
    assert count_and_first(df.where("false"), ["rule"], ["part"], "n", "file", 70).isEmpty()
