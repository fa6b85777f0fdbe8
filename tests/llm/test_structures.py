"""URL filter, conversation trie and periodic runs against brute force and held-out rows.

All URLs, chat turns and texts here are made up for the tests."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from supplylint.llm import conversation_trie, periodicity, radix_tree, url_filter


def brute_runs(words):
    """Every maximal run of at least 4 periods and 6 words, by its smallest period."""
    out = set()
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            length = j - i + q
            smaller = any(all(words[x] == words[x + p] for x in range(i, i + length - p)) for p in range(1, q))
            if j > i and length >= max(6, 4 * q) and not smaller:
                out.add((i, length, q))
            i = j + 1
    return sorted(out)


def periodic_words(r):
    words = [r.randrange(r.choice([1, 2, 3, 9])) for _ in range(r.randint(1, 70))]
    start, period = r.randrange(len(words)), r.randint(1, 12)
    return words[:start] + (words[start : start + period] * 40)[: r.randint(0, 60)] + words[start:]


def test_runs_equal_brute_force():
    r = random.Random(1)
    for _ in range(1500):
        words = periodic_words(r)
        got = [tuple(map(int, x)) for x in periodicity.runs(np.array(words, np.uint64) * np.uint64(77) + np.uint64(5))]
        assert got == brute_runs(words), words


def test_periodic_texts_collapse(spark):
    r = random.Random(2)
    texts = [None, "", " \n\t", "a a a a a", "a a a a a a", " é\u00a0b  x\ty " * 9, "q " * 400_000]
    texts += [" ".join("abcdefghi"[w] for w in periodic_words(r)) for _ in range(60)]
    texts += texts[7:10]
    docs = spark.createDataFrame([(i // 2, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, runs string").repartition(3)
    want = []
    for i, text in enumerate(texts):
        words = [w for w in (text or "").translate(dict.fromkeys(range(9, 14), " ")).split(" ") if w]
        runs = brute_runs(words) if len(words) < 1000 else [(0, len(words), 1)]
        gone = set().union(*(range(s + q, s + n) for s, n, q in runs))
        want.append((i // 2, runs, " ".join(w for k, w in enumerate(words) if k not in gone)))
    got = [(x.doc_id, [tuple(y) for y in x.runs], x.collapsed) for x in periodicity.periodic_runs(docs).collect()]
    assert sorted(got) == sorted(want)
    assert periodicity.run_digests(docs.limit(0)).collect() == []


def test_radix_tree_holds_all_keys():
    r = random.Random(3)
    keys = [bytes(r.randrange(256) for _ in range(r.choice([0, 1, 2, 2, 5]))) for _ in range(3000)]
    root = radix_tree.Node(b"", [], None)
    for n, key in enumerate(keys):
        radix_tree.insert(root, key, n)
    found, stack = defaultdict(list), [(b"", root)]
    while stack:
        before, node = stack.pop()
        found[before + node.path] += node.values
        stack += [(before + node.path, kid) for kid in node.edges.all()]
    want = defaultdict(list)
    for n, key in enumerate(keys):
        want[key].append(n)
    assert {k: v for k, v in found.items() if v} == want


def brute_trie(conversations):
    """The expected nodes of {conv_id: ((role, text), ...)}."""
    members = defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[turns[:d]].append(c)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for path in members:
        if path:
            children[path[:-1]] += 1
    for path, convs in members.items():
        for d in range(len(path) + 1):
            leaves[path[:d]] += not children[path]
            saved[path[:d]] += (len(convs) - 1) * len(path[-1][1].encode()) if path else 0
    digest = lambda path: hashlib.sha256(",".join(str(c) for c in sorted(members[path]) if len(conversations[c]) == len(path)).encode()).hexdigest()
    return sorted(
        (len(p), min(m), min(members[p[:-1]]) if p else -1, len(m), children[p], leaves[p], saved[p], digest(p)) for p, m in members.items()
    )


@pytest.mark.parametrize("per_range", [40_000, 9])
def test_trie_equals_brute_force(spark, monkeypatch, per_range):
    """With few keys per range, most openings reach over several ranges."""
    monkeypatch.setattr(conversation_trie, "RANGE_KEYS", per_range)
    monkeypatch.setattr(conversation_trie, "PIECE", 3)
    r = random.Random(4)
    hot = tuple(("user", f"hello {i}") for i in range(7))
    conversations = {}
    for c in range(-2, 150):
        head = hot[: r.choice([0, 1, 3, 7])]
        conversations[c] = head + tuple((r.choice(["user", ""]), r.choice(["", "é", "yes", "no"])) for _ in range(r.choice([0, 0, 1, 3])))
    rows = [(c, None if i == 0 else i, role or None, text or None, 5) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    r.shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "no conversation", 5)], "conv_id long, turn long, role string, text string, depth int")
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    got = conversation_trie.opening_trie(turns, ids).select(
        "depth", "conv_id", F.coalesce("parent_conv_id", F.lit(-1)), "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"
    )
    assert sorted(map(tuple, got.collect())) == brute_trie(conversations)
    assert conversation_trie.opening_trie(turns.limit(0)).collect() == []


def made_up_url(r, bad):
    word = lambda n: "".join(r.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(n))
    if bad:
        number = "".join(r.choice("0123456789abcdef") for _ in range(30))
        return f"http://{word(4)}-{word(5)}-{word(4)}.{r.choice(['top', 'example'])}/{number}?id={number[:9]}&s={word(3)}&t={r.randrange(10**6)}"
    return f"https://www.{word(8)}.{r.choice(['example', 'test'])}/{word(5)}/{word(6)}"


def test_held_out_urls_are_told_apart(spark):
    r = random.Random(5)
    rows = [(made_up_url(r, i % 3 == 0), int(i % 3 == 0), i % 5 == 0) for i in range(1500)]
    urls = spark.createDataFrame(rows, "url string, label int, held_out boolean")
    model = url_filter.fit(urls.where("NOT held_out"))
    judged = url_filter.judge(urls.where("held_out"), [], [], model)
    right = judged.where((F.col("verdict") == "block") == (F.col("label") == 1)).count()
    assert right >= 0.97 * judged.count()


def test_rules_and_odd_urls(spark):
    cases = [
        ("http://A.Example.ORG/en/1x?q", "a.example.org", "/en/1x", "example.org/en/1", "block"),
        ("http://example.org/en/2", "example.org", "/en/2", "org/", "allow"),
        ("http://badexample.org/es/", "badexample.org", "/es/", "org/", "allow"),
        ("x://org", "org", "", None, "allow"),
        ("http://a.com/de#/fr/", "a.com", "/de", None, "allow"),
        ("//a.com/de/", "", "", None, "allow"),
        ("http://É.com?x=://b.org/", "É.com", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
        ("http://a.org/" + "é/" * 50_000, "a.org", "/" + "é/" * 50_000, "org/", "allow"),
    ]
    pages = spark.createDataFrame([(i, c[0], 1) for i, c in enumerate(cases)], "page_id long, url string, host int")
    model = url_filter.fit(url_filter.labelled_by_host(pages))
    judged = url_filter.judge(pages, ["org/", "com/fr/"], ["example.org/es/", "example.org/en/1", "com/de/"], model)
    got = {x.page_id: (x.host, x.path, x.rule, x.verdict) for x in judged.collect()}
    assert got == {i: c[1:] for i, c in enumerate(cases)}
    assert url_filter.judge(pages.limit(0), [], ["com/"], model).collect() == []
