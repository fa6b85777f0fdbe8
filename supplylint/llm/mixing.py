"""Sampling of documents so that sources, languages and topics reach target token shares."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplylint.llm.texts import cut, slices, word_hashes
from supplylint.session import ship_library

log = logging.getLogger(__name__)

MARGINALS = ("source", "lang", "topic")
TOPICS = 8
_DIMENSIONS = 32
#: Groups with a smaller share of the tokens are mixed as one group.
LEAST_SHARE = 0.01


def measured(docs: DataFrame) -> DataFrame:
    """Per row: doc_id, source, lang, a hash of the text, its number of words and a
    histogram of its hashed words, from which topics are formed."""
    ship_library(docs.sparkSession)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            words, bounds = word_hashes(part.column("text"))
            sizes = np.diff(bounds)
            row = np.repeat(np.arange(len(sizes)), sizes)
            bins = row * _DIMENSIONS + (words % np.uint64(_DIMENSIONS)).astype(np.int64)
            shares = np.sqrt(np.bincount(bins, minlength=len(sizes) * _DIMENSIONS).reshape(-1, _DIMENSIONS) / np.maximum(sizes, 1)[:, None])
            histogram = pa.FixedSizeListArray.from_arrays(pa.array(shares.ravel()), _DIMENSIONS).cast(pa.list_(pa.float64()))
            arrays = [*(part.column(c) for c in ("doc_id", "source", "lang", "hash")), pa.array(sizes, pa.int64()), histogram]
            yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "source", "lang", "hash", "tokens", "histogram"])

    text = F.col("text").cast("string")
    label = lambda c: F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c)
    slim = docs.select(F.col("doc_id").cast("long"), label("source"), label("lang"), F.xxhash64(text).alias("hash"), text.alias("text"))
    return slim.mapInArrow(run, "doc_id long, source string, lang string, hash long, tokens long, histogram array<double>")


def with_topics(rows: DataFrame, topics: int = TOPICS) -> DataFrame:
    """Add ``topic``: the cluster of a document's word histogram, over all documents."""
    vectors = rows.withColumn("__vector", array_to_vector("histogram"))
    if rows.isEmpty():
        return rows.withColumn("topic", F.lit("0"))
    model = KMeans(k=topics, seed=11, maxIter=10, featuresCol="__vector", predictionCol="__topic").fit(vectors)
    return model.transform(vectors).withColumn("topic", F.col("__topic").cast("string")).drop("__vector", "__topic")


def large_groups(cells: DataFrame, name: str) -> list[str]:
    """The groups of one marginal with at least ``LEAST_SHARE`` of the tokens: at most
    ``1 / LEAST_SHARE``, whatever the corpus."""
    total = cells.agg(F.sum("tokens")).first()[0] or 0
    groups = cells.groupBy(name).agg(F.sum("tokens").alias("tokens")).where(F.col("tokens") >= LEAST_SHARE * total)
    return sorted(r[0] for r in groups.collect())


def merged(name: str, groups: list[str]) -> Column:
    """A group's name, or null for the small ones, which are mixed as one group."""
    return F.when(F.col(name).isin(groups), F.col(name))


def smoothed(tokens: np.ndarray, axis: int, power: float) -> np.ndarray:
    """Target shares of one marginal: its present token shares, raised to a power below
    one (which lifts small groups) and scaled to a sum of one.

    The last entry holds all small groups together.  The sample shrinks with the highest
    lift, so they get that of the smallest large group: a few rows with a misspelt source
    cost no others."""
    now = tokens.sum(axis=tuple(i for i in range(tokens.ndim) if i != axis))
    large = now[:-1][now[:-1] > 0]
    least = large.min() if len(large) else 1.0
    lift = np.append(np.maximum(now[:-1], least), least) ** (power - 1)
    return now * lift / max((now * lift).sum(), 1e-300)


def deviations(weights: np.ndarray, targets: list[np.ndarray]) -> list[np.ndarray]:
    """How far each group's share is off its target, relative to it, by marginal."""
    sums = [weights.sum(axis=tuple(i for i in range(weights.ndim) if i != axis)) for axis in range(weights.ndim)]
    return [np.abs(np.divide(s, t, out=np.ones_like(s), where=t > 0) - 1) for s, t in zip(sums, targets, strict=True)]


def rake(tokens: np.ndarray, targets: list[np.ndarray], tolerance: float = 1e-3, patience: int = 20) -> np.ndarray:
    """Iterative proportional fitting: scale the weights along one marginal after the other
    until every group's share in all marginals is within ``tolerance`` of its target.

    Where groups hardly overlap, no weights meet all targets; then it ends once ``patience``
    rounds brought the worst group no closer by a thousandth, with the best weights found."""
    weights = tokens / max(tokens.sum(), 1e-300)
    best, least, idle = weights, np.inf, 0
    while idle < patience:
        for axis, target in enumerate(targets):
            others = tuple(i for i in range(tokens.ndim) if i != axis)
            sums = weights.sum(axis=others)
            weights = weights * np.expand_dims(np.divide(target, sums, out=np.zeros_like(sums), where=sums > 0), others)
        worst = max(d.max() for d in deviations(weights, targets))
        idle = 0 if worst < 0.999 * least else idle + 1
        if worst < least:
            best, least = weights, worst
        if worst <= tolerance:
            break
    return best


def sampled(docs: DataFrame, power: float = 0.9, topics: int = TOPICS, seed: str = "mixture") -> DataFrame:
    """Draw documents so that the expected token shares of sources, languages and
    topics equal their targets.

    A document's probability is its cell's fitted weight over its tokens, scaled so
    that the most wanted cell is taken whole.  The draw compares it with a hash of
    doc_id and text: it is the same on every run and machine.  ``docs`` needs doc_id,
    text, source and lang; null groups form a group of their own; groups with less than
    a hundredth of the tokens are mixed as one; repeated rows share one draw; documents
    without words have probability one and weigh nothing.  Targets that no sample can meet
    are logged as a warning.

    Returns one row per input row: doc_id, source, lang, topic, tokens, probability,
    sampled and hash (of the text)."""
    rows = cut(with_topics(cut(measured(docs)), topics).drop("histogram"))
    cells = cut(rows.where("tokens > 0").groupBy(*MARGINALS).agg(F.sum("tokens").alias("tokens")))
    large = {name: large_groups(cells, name) for name in MARGINALS}
    keys = [merged(name, groups).alias(name) for name, groups in large.items()]
    # at most 101 groups a marginal, and far fewer topics: small at any corpus size
    found = cells.groupBy(*keys).agg(F.sum("tokens").alias("tokens")).collect()
    places = [{group: i for i, group in enumerate([*large[name], None])} for name in MARGINALS]
    tokens = np.zeros([len(p) for p in places])
    for r in found:
        tokens[tuple(p[r[name]] for p, name in zip(places, MARGINALS, strict=True))] = r.tokens
    targets = [smoothed(tokens, axis, power) for axis in range(tokens.ndim)]
    weights = rake(tokens, targets)
    for name, groups, off in zip(MARGINALS, places, deviations(weights, targets), strict=True):
        if missed := {g: round(float(d), 4) for g, d in zip(groups, off, strict=True) if found and d > 1e-3 and tokens.take(groups[g], MARGINALS.index(name)).any()}:
            log.warning("no sample meets the targets of these %s groups (relative distance): %s", name, missed)
    rate = np.divide(weights, tokens, out=np.zeros_like(weights), where=tokens > 0)
    rate /= rate.max(initial=0) or 1.0
    known = [tuple(r[name] for name in MARGINALS) for r in found]
    rates = docs.sparkSession.createDataFrame(
        [(*cell, float(rate[tuple(p[g] for p, g in zip(places, cell, strict=True))])) for cell in known],
        ", ".join(f"__{name} string" for name in MARGINALS) + ", __rate double",
    )
    same = [merged(name, large[name]).eqNullSafe(F.col(f"__{name}")) for name in MARGINALS]
    uniform: Column = F.shiftrightunsigned(F.xxhash64("doc_id", "hash", F.lit(seed)), 11) / F.lit(float(1 << 53))
    return (
        rows.join(F.broadcast(rates), same, "left")
        .withColumn("probability", F.when(F.col("tokens") > 0, F.col("__rate")).otherwise(1.0))
        .withColumn("sampled", uniform < F.col("probability"))
        .select("doc_id", *MARGINALS, "tokens", "probability", "sampled", "hash")
    )


def mix_to_targets(docs: DataFrame, power: float = 0.9, topics: int = TOPICS) -> DataFrame:
    """The documents drawn by ``sampled``, with all their columns."""
    drawn = sampled(docs, power, topics).where("sampled").select(F.col("doc_id").alias("__id"), F.col("hash").alias("__hash"))
    text = docs["text"].cast("string")
    return docs.join(drawn, docs["doc_id"].cast("long").eqNullSafe(drawn["__id"]) & (F.xxhash64(text) == drawn["__hash"]), "left_semi")
