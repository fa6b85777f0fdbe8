"""Scores of texts: word counts against a plain recount, and what white space changes.

All texts are made up for the tests."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from supplylint.llm import lm_scoring, word_baseline

WORD = re.compile("[^\\x20\\x09-\\x0D]+")


def test_word_scores_equal_a_recount(spark):
    r = random.Random(31)
    texts = [" ".join(r.choice(["The", "the", "cat", "été", "É", "x"]) + str(r.randint(0, 9)) for _ in range(r.randint(0, 40))) for _ in range(50)]
    texts += [None, "", " \n", "only\u00a0here", texts[3]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    got = {x.id: x for x in word_baseline.word_scores(docs, docs.doc_id % 4 != 0).collect()}

    def tokens(text):
        return [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(text or "")] + ["\n"]

    counts = Counter(t for i, text in enumerate(texts) if i % 4 for t in tokens(text))
    total = counts.total()
    for i, text in enumerate(texts):
        own = tokens(text)
        score = sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in own)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(own), sum(counts[t] > 0 for t in own), total)
        assert got[i].base_score == pytest.approx(score)


def test_outer_space_changes_no_score(spark):
    texts = ["a cat sat", "  a cat\n\tsat \n", "A CAT SAT", " ", "", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {x.doc_id: x for x in lm_scoring.score(docs, lm_scoring.fit(docs)).collect()}
    assert got[0].score == got[1].score == got[2].score < got[3].score == got[4].score == got[5].score
    assert got[1].bits_per_byte == pytest.approx(-got[1].score / math.log10(2) / len(texts[1]))


def test_packed_integers_come_back():
    for values in (np.array([], np.uint64), np.array([3, 2**64 - 1, 0], np.uint64), np.array([5, -7, 2**40], np.int64)):
        assert lm_scoring.unpacked(lm_scoring.packed(values), values.dtype.type).tolist() == values.tolist()
