"""Corpus operators against brute force, exact round trips and held-out accuracy.

All texts, labels and vectors here are made up for the tests."""

import math
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from supplylint.llm import bpe, embedding_dedup, licenses, line_dedup, lm_scoring, mixing, repeats, toxicity, word_baseline

SCHEMA = "doc_id long, text string, source string, lang string, score string"


def sentence(r, n=12):
    return " ".join("".join(r.choice("abcdefghij") for _ in range(r.randint(2, 8))) for _ in range(n))


def table(spark, texts):
    return spark.createDataFrame([(i, t, f"s{i % 3}", "en" if i % 4 else None, "clash") for i, t in enumerate(texts)], SCHEMA).repartition(3)


def test_repeats_equal_brute_force(spark):
    r = random.Random(3)
    shared = [sentence(r, 20) for _ in range(4)]
    texts = [None, "", "é" * 60, "é" * 61, "x" * 49, "x" * 200, "x" * 51]
    for _ in range(40):
        texts.append(sentence(r, r.randint(1, 30)) + r.choice(shared)[r.randint(0, 40) :] + sentence(r, 5))
    texts += texts[10:14]
    texts += [shared[0] + sentence(r, 3) for _ in range(60)]
    raw = [(t or "").encode() for t in texts]
    seen, want = set(), {}
    for i, t in enumerate(raw):
        gone = [False] * len(t)
        for at in range(len(t) - 49):
            if t[at : at + 50] in seen:
                gone[at : at + 50] = [True] * 50
        seen.update(t[at : at + 50] for at in range(len(t) - 49))
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        want[i] = (len(t), sum(gone), spans, bytes(b for b, g in zip(t, gone, strict=True) if not g))
    got = {x.doc_id: (x.n_bytes, x.n_removed, x.n_spans, bytes(x.kept)) for x in repeats.drop_repeats(table(spark, texts)).collect()}
    assert got == want


def test_line_runs_go_once_repeated(spark):
    r = random.Random(4)
    run = [sentence(r) for _ in range(5)]
    clean = "\n".join(sentence(r) for _ in range(6))
    texts = [clean, "\n".join([sentence(r), *run, sentence(r)]), "\n".join(["own start", *run[:2], "", *run[2:], "own end"]), None, "", "one line", "one line", "\n".join(["again", "and again"] * 5), clean]
    out = {x.doc_id: (x.text, x.lines_removed) for x in line_dedup.drop_repeated_lines(table(spark, texts)).collect()}
    assert [out[i][0] for i in (0, 1, 3, 4, 5, 6)] == [texts[i] for i in (0, 1, 3, 4, 5, 6)]
    assert out[2] == ("own start\nown end", 5)
    assert out[7] == ("again\nand again", 8)
    assert out[8] == ("", 6)


def test_every_repeated_pair_of_lines_goes(spark):
    r = random.Random(15)
    pairs = [sentence(r) + "\n" + sentence(r) for _ in range(40)]
    texts = ["\n".join([sentence(r), p, sentence(r)]) for p in pairs * 2]
    out = {x.doc_id: x.lines_removed for x in line_dedup.drop_repeated_lines(table(spark, texts)).collect()}
    assert out == {i: 0 if i < 40 else 2 for i in range(80)}


def test_line_runs_equal_brute_force(spark):
    r = random.Random(21)
    lines = [f"w{i} x" for i in range(30)] + [sentence(r, 10) for _ in range(6)]
    texts = ["\n".join(r.choice(lines) for _ in range(r.randint(0, 14))) for _ in range(150)]
    texts += [lines[0], lines[-1], lines[-1], "\n".join([lines[1]] * 5), "\n".join(lines[:2] * 3)]
    seen, want = set(), {}
    for i, text in enumerate(texts):
        own = text.split("\n") if text else []
        gone = set()
        for at in range(len(own)):
            pair, alone = own[at : at + 2], own[at : at + 1]
            for run in [pair] * (len(pair) == 2) + [alone] * (len(alone[0].split()) >= 10):
                if tuple(run) in seen:
                    gone.update(range(at, at + len(run)))
                seen.add(tuple(run))
        want[i] = ("\n".join(x for n, x in enumerate(own) if n not in gone), len(gone))
    got = {x.doc_id: (x.text, x.lines_removed) for x in line_dedup.drop_repeated_lines(table(spark, texts)).collect()}
    assert got == want


def test_a_long_line_is_a_run_of_its_own(spark):
    r = random.Random(16)
    long, stock = sentence(r, 10), sentence(r, 2)
    texts = [long, long, f"{sentence(r)}\n{long}\n{sentence(r)}\n{stock}\n{sentence(r)}", stock, "長" * 40, "長" * 40]
    out = {x.doc_id: x for x in line_dedup.drop_repeated_lines(table(spark, texts)).collect()}
    assert [out[i].lines_removed for i in range(6)] == [0, 1, 1, 0, 0, 1]
    assert out[1].text == "" and out[2].text == texts[2].replace(long + "\n", "")


def test_token_ids_equal_the_tokenizer(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    own = Tokenizer.from_file(path)
    own.no_padding()
    own.no_truncation()
    r = random.Random(6)
    texts = [None, "", " ", "It's I'LL don't 's", "ΑΣ ΣaΣ", "é ́x ẞ İ", "a\x1cb\x1f c\x85d　e\x00", "<|endoftext|>a<|startoftext|>", "x" * 5000, "日本 12½"]
    texts += [sentence(r, 50) for _ in range(10)]
    for row in bpe.encode(table(spark, texts), path, decoded=True).collect():
        ids = own.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(row.token_ids, "<u4").tolist() == ids
        assert (row.n_tokens, row.decoded) == (len(ids), own.decode(ids, skip_special_tokens=False))


def test_vector_links_equal_brute_force(spark):
    r = np.random.default_rng(8)
    base = r.standard_normal((30, 16))
    vectors = [v.tolist() for v in np.concatenate([base, base[:10] + 0.3 * r.standard_normal((10, 16)), base[:5], 2 * base[:3]]).astype(np.float32)]
    odd = [None, [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0, 2.0], [2.0, 4.0]]
    rows = [(i, v, 0) for i, v in enumerate(vectors + odd)]
    got = {x.vec_id: x for x in embedding_dedup.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()}
    v = np.array(vectors, np.float64)
    v /= np.linalg.norm(v, axis=1, keepdims=True)
    near = v @ v.T >= 0.9
    assert [got[i].n_links for i in range(len(v))] == (near.sum(1) - 1).tolist()
    reach = near.copy()
    for _ in range(6):
        reach = reach @ reach
    assert [got[i].component_id for i in range(len(v))] == reach.argmax(1).tolist()
    assert [got[len(v) + i].n_links for i in range(6)] == [0, 0, 0, 0, 1, 1]


def test_large_buckets_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "BLOCK", 7)
    r = np.random.default_rng(9)
    v = (np.ones((60, 8)) + 0.2 * r.standard_normal((60, 8))).astype(np.float32)
    got = embedding_dedup.near_vectors(spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(v)], "vec_id long, embedding array<float>")).collect()
    u = v.astype(np.float64) / np.linalg.norm(v.astype(np.float64), axis=1, keepdims=True)
    assert {x.vec_id: x.n_links for x in got} == dict(enumerate(((u @ u.T >= 0.9).sum(1) - 1).tolist()))


def test_license_notices_are_found_where_they_stand(spark):
    r = random.Random(10)
    text = licenses.NOTICES["ISC"][0].split()
    text[5] = "changed"
    texts = [sentence(r, 300) + " " + " ".join(text) + " " + sentence(r, 90), sentence(r, 40), "Released under the MIT License.", None, "", "License"]
    got = {x.doc_id: x for x in licenses.find_licenses(table(spark, texts)).collect()}
    assert [got[i].licenses for i in range(6)] == [["ISC"], [], ["MIT"], [], [], []]
    assert got[0].notices[0].start_word == 300


def test_license_notices_do_not_span_texts(spark):
    docs = spark.createDataFrame([(0, "released under the MIT"), (1, "License to all")], "doc_id long, text string").coalesce(1)
    assert [x.licenses for x in licenses.find_licenses(docs).collect()] == [[], []]


def test_language_model_beats_words_on_held_out_text(spark):
    r = random.Random(11)
    order = [sentence(r, 1) for _ in range(25)]  # each word mostly follows a certain one
    texts = []
    for _ in range(60):
        at, words = 0, []
        for _ in range(200):
            at = r.randrange(25) if r.random() < 0.1 else (at + 1) % 25
            words.append(order[at])
        texts.append(" ".join(words))
    docs = table(spark, [*texts, None, ""])
    training = docs.doc_id % 6 != 0
    scores = {x.doc_id: x for x in lm_scoring.score(docs, lm_scoring.fit(docs.where(training))).collect()}
    words = {x.id: x for x in word_baseline.word_scores(docs, training).collect()}
    assert len(scores) == len(words) == 62
    assert all(scores[i].score > words[i].base_score for i in range(0, 60, 6))
    assert words[60].n_tokens == 1 and scores[60].score == scores[61].score < 0


def test_language_model_equals_brute_force(spark):
    r = random.Random(14)
    texts = [sentence(r, 30) for _ in range(30)]
    signs = [[10] * 5 + list(t.encode()) + [10] for t in texts]
    counts = {}

    def nodes(line, at, bit):
        return [(bytes(line[at - d : at]), bit, line[at] >> (8 - bit)) for d in range(6)]

    for line in signs[:25]:
        for at in range(5, len(line)):
            for bit in range(8):
                for node in nodes(line, at, bit):
                    counts.setdefault(node, [0, 0])[line[at] >> (7 - bit) & 1] += 1
    weight, below = {}, {}
    for node in sorted(counts, key=lambda n: -len(n[0])):
        z, o = counts[node]
        own = math.lgamma(z + 0.5) + math.lgamma(o + 0.5) - math.lgamma(z + o + 1) - math.log(math.pi)
        both = np.logaddexp(own, below.get(node, 0)) if len(node[0]) < 5 else own
        weight[node] = math.exp(own - both)
        if node[0]:
            above = (node[0][1:], *node[1:])
            below[above] = below.get(above, 0) + both - (math.log(2) if len(node[0]) < 5 else 0)

    def log_probability(line):
        total = 0
        for at in range(5, len(line)):
            for bit in range(8):
                mixed, rest, last = 0, 1, 0.5
                for node in nodes(line, at, bit):
                    if node in counts:
                        z, o = counts[node]
                        last = (o + 0.5) / (z + o + 1)
                        mixed += rest * weight[node] * last
                        rest *= 1 - weight[node]
                p = mixed + rest * last
                total += math.log10(p if line[at] >> (7 - bit) & 1 else 1 - p)
        return total

    docs = table(spark, texts)
    got = {x.doc_id: x.score for x in lm_scoring.score(docs, lm_scoring.fit(docs.where("doc_id < 25"))).collect()}
    assert [got[i] for i in range(30)] == pytest.approx([log_probability(line) for line in signs], rel=1e-6)


def test_toxic_documents_are_told_from_clean_ones(spark):
    r = random.Random(12)
    texts, labels = [], []
    for i in range(600):
        toxic = i % 4 == 0
        words = sentence(r, 40).split()
        if toxic:
            words[r.randrange(40)] = r.choice(["idiot", "you moron", "zorgblatten", "zorgblattig"])
        texts.append(" ".join(words))
        labels.append((i, int(toxic)))
    docs = table(spark, [*texts, None, ""])
    model = toxicity.fit(docs, spark.createDataFrame(labels, "doc_id long, toxic int"), F.col("doc_id") % 5 != 0)
    out = model.score(docs)
    assert set(out.columns) == {"doc_id", "text", "source", "lang", "score"}
    got = {x.doc_id: x.score for x in out.collect()}
    held_out = range(0, 600, 5)
    assert sum((got[i] >= 0.5) == (i % 4 == 0) for i in held_out) >= 0.95 * len(held_out)
    assert all(0 <= s <= 1 for s in got.values()) and got[600] == got[601] < 0.5


def test_sampling_meets_the_targets(spark):
    r = random.Random(13)
    docs = table(spark, [*(sentence(r, r.randint(1, 60)) for _ in range(400)), None, ""])
    rows = mixing.sampled(docs, power=0.5, topics=2).toPandas()
    assert len(rows) == 402 and rows.probability.max() == pytest.approx(1)
    for name in mixing.MARGINALS:
        target = rows.groupby(name).tokens.sum() ** 0.5
        expected = (rows.tokens * rows.probability).groupby(rows[name]).sum()
        assert np.allclose(expected / expected.sum(), target / target.sum(), atol=5e-3)
    assert mixing.mix_to_targets(docs, power=0.5, topics=2).columns == docs.columns


def test_a_tiny_group_does_not_thin_out_the_others(spark):
    r = random.Random(17)
    docs = table(spark, [sentence(r, 20) for _ in range(600)])
    odd = docs.withColumn("source", F.when(F.col("doc_id") == 7, "misspelt").otherwise(F.col("source")))
    kept = [mixing.sampled(d, power=0.5, topics=2).agg(F.avg("probability")).first()[0] for d in (docs, odd)]
    assert kept[1] > 0.9 * kept[0]


def test_empty_tables(spark):
    none = table(spark, []).limit(0)
    assert repeats.drop_repeats(none).count() == 0
    assert line_dedup.drop_repeated_lines(none).count() == 0
    assert licenses.find_licenses(none).count() == 0
    assert mixing.sampled(none).count() == 0
    assert lm_scoring.score(none, lm_scoring.fit(none)).count() == 0
    assert word_baseline.word_scores(none, none.doc_id > 0).count() == 0
    assert bpe.encode(none, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).count() == 0
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert toxicity.fit(none, labels).score(none).count() == 0
    assert embedding_dedup.near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
