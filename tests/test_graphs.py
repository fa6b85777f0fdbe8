"""Graph walks and row numbering against brute force on small graphs built here."""

import itertools

from supplylint.operators import graphs
from supplylint.operators.graphs import connected_components, distance_to_sinks, reach_counts, transitive_reach


def brute_reach(edges):
    out = set()
    nodes = {a for a, _ in edges} | {b for _, b in edges}
    for s in nodes:
        seen, todo = set(), [b for a, b in edges if a == s]
        while todo:
            n = todo.pop()
            if n not in seen:
                seen.add(n)
                todo.extend(b for a, b in edges if a == n)
        out |= {(s, d) for d in seen}
    return out


def brute_depth(edges, vertices):
    nodes = set(vertices) | {a for a, _ in edges} | {b for _, b in edges}
    sinks = {n for n in nodes if not any(a == n for a, _ in edges)}
    depth = {n: 0 for n in sinks}
    frontier, level = set(sinks), 0
    while frontier:
        level += 1
        frontier = {a for a, b in edges if b in frontier and a not in depth}
        depth.update({n: level for n in frontier})
    return {n: depth.get(n) for n in nodes}


# Made-up edges: a chain, a branch, a cycle with an exit, a closed cycle and a self-loop.
EDGES = [("a", "b"), ("b", "c"), ("a", "d"), ("x", "y"), ("y", "x"), ("y", "z"),
         ("p", "q"), ("q", "p"), ("s", "s")]


def test_transitive_reach_matches_brute_force(spark):
    df = spark.createDataFrame([("g", a, b) for a, b in EDGES], "submission_id string, src string, dst string")
    got = {(r.src, r.dst) for r in transitive_reach(df).collect()}
    assert got == brute_reach(EDGES)


def test_reach_keeps_sets_of_vertices_not_pairs(spark, monkeypatch):
    written = []
    cut = graphs._cut
    monkeypatch.setattr(graphs, "_cut", lambda df: written.append(cut(df)) or written[-1])
    ring = [(f"{i:03d}", f"{(i + step) % 150:03d}") for i in range(150) for step in (1, 7, 40)] + [("in", "000"), ("149", "out")]
    df = spark.createDataFrame([("g", a, b) for a, b in ring], "submission_id string, src string, dst string")
    got = {r.src: (r.reachable, r.in_cycle) for r in reach_counts(df).collect()}
    assert got == {**{f"{i:03d}": (150, True) for i in range(150)}, "in": (151, False)}
    # 150 * 151 pairs are connected
    assert max(t.count() for t in written) < 1000
    assert {(r.src, r.dst) for r in transitive_reach(df).collect()} == brute_reach(ring)


def test_distance_to_sinks_matches_brute_force(spark):
    edges = spark.createDataFrame([("g", a, b) for a, b in EDGES], "submission_id string, src string, dst string")
    vertices = spark.createDataFrame([("g", "a"), ("g", "lonely")], "submission_id string, v string")
    got = {r.v: r.depth for r in distance_to_sinks(edges, vertices).collect()}
    assert got == brute_depth(EDGES, ["a", "lonely"])


def test_connected_components(spark):
    pairs = [("1", "2"), ("2", "3"), ("4", "5"), ("6", "6")]
    df = spark.createDataFrame(pairs, "a string, b string")
    labels = {r.v: r.label for r in connected_components(df).collect()}
    assert labels == {"1": "1", "2": "1", "3": "1", "4": "4", "5": "4", "6": "6"}
