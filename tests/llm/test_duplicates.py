"""Exact and SimHash duplicates against brute force over small made-up rows."""

import hashlib
import random

import xxhash

from supplylint.llm import exact_dedup, simhash

SCHEMA = "doc_id long, text string, fp string, component string"


def rows(seed=1):
    """Made-up texts: copies, near copies, empty, null, short, long and odd white space."""
    r = random.Random(seed)
    word = lambda: "".join(r.choice("abcdeé") for _ in range(r.randint(1, 6)))
    base = [" ".join(word() for _ in range(n)) for n in (1, 2, 3, 40, 400, 9000)]
    texts = [None, "", " \n\t", "A b", "a  B", "a b", "a b", "x" * 30000, "x" * 30000, "x" * 29999, *base, *base]
    for _ in range(40):
        w = base[4].split()
        w[r.randrange(len(w))] = word()
        texts.append(" ".join(w))
    return [(i, t, "clash", "clash") for i, t in enumerate(texts)]


def roots(ids, linked):
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in ids:
        for b in ids:
            if a < b and linked(a, b):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {i: find(i) for i in ids}


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    grams = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups_equal_brute_force(spark):
    data = rows()
    fps = {i: plain_fingerprint(t) for i, t, *_ in data}
    want = roots(list(fps), lambda a, b: (fps[a] ^ fps[b]).bit_count() <= 2)
    got = simhash.near_duplicates(spark.createDataFrame(data, SCHEMA).repartition(3)).collect()
    assert {r.doc_id: r.fp % (1 << 64) for r in got} == fps
    assert {r.doc_id: r.component_id for r in got} == want
    kept = simhash.keep_one(spark.createDataFrame(data, SCHEMA))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(want.values()))
    assert kept.columns == ["doc_id", "text", "fp", "component"]


def test_close_fingerprints_at_every_distance(spark):
    r = random.Random(5)
    values = []
    for _ in range(20):
        v = r.getrandbits(64)
        values.append(v)
        for bits in (1, 2, 3, 4):
            flipped = v
            for b in r.sample(range(64), bits):
                flipped ^= 1 << b
            values.append(flipped)
    signed = [(v - (1 << 64) if v >> 63 else v, i) for i, v in enumerate(values)]
    edges = simhash.close_pairs(spark.createDataFrame(signed, "fp long, rep long")).collect()
    want = roots(range(len(values)), lambda a, b: (values[a] ^ values[b]).bit_count() <= 2)
    assert all((values[e.a] ^ values[e.b]).bit_count() <= 2 for e in edges)
    linked = {(min(e.a, e.b), max(e.a, e.b)) for e in edges}
    assert roots(range(len(values)), lambda a, b: (a, b) in linked) == want


def test_exact_groups_equal_brute_force(spark):
    data = rows(2)
    got = exact_dedup.exact_duplicates(spark.createDataFrame(data, SCHEMA).repartition(3)).collect()
    groups = {}
    for i, t, *_ in data:
        groups.setdefault(t or "", []).append(i)
    assert len(got) == len(data)
    for r in got:
        same = groups[data[r.doc_id][1] or ""]
        assert (r.keep_id, r.group_size, r.kept) == (max(same), len(same), r.doc_id == max(same))
        assert r.text_sha256 == hashlib.sha256((data[r.doc_id][1] or "").encode()).hexdigest()


def test_empty_tables_and_null_ids(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert exact_dedup.exact_duplicates(none).count() == 0
    assert simhash.near_duplicates(none).count() == 0
    odd = spark.createDataFrame([(None, "a b c"), (4, "a b c"), (4, "a b c"), (None, "z")], "doc_id long, text string")
    assert {(r.doc_id, r.component_id) for r in simhash.near_duplicates(odd).collect()} == {(None, 4), (4, 4), (None, None)}
    assert {(r.doc_id, r.keep_id, r.group_size) for r in exact_dedup.exact_duplicates(odd).collect()} == {(None, 4, 3), (4, 4, 3), (None, None, 1)}
