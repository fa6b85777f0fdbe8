"""Toxicity scores from boosted trees over a few dense text features."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplylint.llm.texts import cut, slices
from supplylint.session import ship_library

#: At most so many labelled documents train the model.
TRAINING_DOCS = 24_000
#: At most so many terms are learned from them.
LEARNED_TERMS = 5_000

# Common insults.
INSULTS = frozenset(
    """idiot idiots moron morons stupid dumb dumbass fool fools imbecile cretin loser losers scum trash garbage clown
    clowns pathetic worthless disgusting vile filthy pig pigs jerk jerks bastard bastards bitch bitches asshole assholes
    shit bullshit fuck fucking fucker motherfucker crap damn douche prick twat wanker slut whore retard retarded freak
    ugly vermin parasite coward liar hate dirtbag lowlife subhuman""".split()
)
# Second-person pronouns of English, German, French and Spanish.
SECOND_PERSON = frozenset("you your yours yourself u ur du dich dir dein deine euch euer eure tu toi te ton ta tes vous votre vos usted ustedes vosotros tú ti tus".split())
# Signs that stand for letters in disguised words.
DISGUISE = str.maketrans({"0": "o", "1": "i", "!": "i", "|": "i", "3": "e", "4": "a", "@": "a", "5": "s", "$": "s", "7": "t"} | dict.fromkeys(".-_*~'+"))
EDGE = ".,;:!?\"'()[]{}<>*%&$#-_=+/\\|~`…«»¡¿“”‘’"

INSULT, LEARNED, YOU, MIXED, DISGUISED = 1, 2, 4, 8, 16
FEATURES = (
    "insults insult_density learned learned_density disguised mixed_density second_person_density near_second_person "
    "capitals punctuation exclamations digits length"
).split()
NEAR = 5

_CLASS = np.zeros(256, np.int64)
_CLASS[65:91] = 1
_CLASS[[*range(34, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = 2
_CLASS[33] = 3
_CLASS[48:58] = 4


def terms_of(word: str) -> list[str]:
    """A bare word, and its beginnings of four to seven letters marked by a star:
    inflected forms of one insult share a beginning."""
    return [word, *(word[:n] + "*" for n in range(4, min(8, len(word) + 1)))]


class WordClasses(dict):
    """Remembers the classes of the words seen, as a sum of flags."""

    def __init__(self, learned: frozenset[str]):
        super().__init__()
        self.learned = learned

    def __missing__(self, raw: str) -> int:
        word = raw.strip(EDGE)
        flags = INSULT * (word in INSULTS) | YOU * (word in SECOND_PERSON)
        flags |= LEARNED * any(t in self.learned for t in terms_of(word))
        if not word.isalpha() and any(c.isalpha() for c in word):
            flags |= MIXED
            flags |= DISGUISED * (word not in INSULTS and raw.strip("\"',;:?()").translate(DISGUISE) in INSULTS)
        if len(self) > 300_000:
            self.clear()
        self[raw] = flags
        return flags


def measure(text: str, classes: WordClasses) -> list[float]:
    """The features of one text, in the order of ``FEATURES``."""
    words = text.lower().split()
    n = max(1, len(words))
    flags = np.fromiter(map(classes.__getitem__, words), np.uint8, len(words))
    count = lambda flag: int(np.count_nonzero(flags & flag))
    bad = np.flatnonzero(flags & (INSULT | LEARNED | DISGUISED))
    you = np.flatnonzero(flags & YOU)
    near = np.count_nonzero(np.searchsorted(you, bad + NEAR, side="right") > np.searchsorted(you, bad - NEAR))
    signs = np.bincount(_CLASS[np.frombuffer(text.encode(), np.uint8)], minlength=5) / max(1, len(text))
    insults, learned = count(INSULT), count(LEARNED)
    return [
        min(insults, 20), insults / n, min(learned, 20), learned / n, min(count(DISGUISED), 20), count(MIXED) / n, len(you) / n,
        min(near, 20), signs[1], signs[2], signs[3], signs[4], float(np.log1p(len(words))),
    ]


def with_features(docs: DataFrame, learned: frozenset[str]) -> DataFrame:
    """Add the array column ``__features`` of each whole text; a null text is empty."""
    ship_library(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(learned)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes = WordClasses(shared.value)
        for part in slices(batches):
            found = pa.array([measure(t or "", classes) for t in part.column("text").to_pylist()], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*part.columns, found], [*part.schema.names, "__features"])

    docs = docs.withColumn("text", F.col("text").cast("string"))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(run, f"{schema}, __features array<double>")


def learn_terms(labelled: DataFrame) -> frozenset[str]:
    """Terms that occur in several toxic documents and next to never in others."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = (Counter(), Counter())
        for part in slices(batches):
            for text, label in zip(part.column("text").to_pylist(), part.column("label").to_pylist(), strict=True):
                words = {w.strip(EDGE) for w in (text or "").lower().split()}
                counts[label].update({t for w in words if w for t in terms_of(w)} | {""})
        for label in (0, 1):
            found = counts[label]
            names = list(found)
            for at in range(0, len(names), 50_000):
                part = names[at : at + 50_000]
                n = pa.array([found[t] for t in part], pa.int64())
                none = pa.array([0] * len(part), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(part, pa.string()), none if label else n, n if label else none], ["term", "clean", "toxic"])

    counts = cut(
        labelled.select("text", "label")
        .mapInArrow(run, "term string, clean long, toxic long")
        .groupBy("term")
        .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
        .where("toxic >= 4 OR term = ''")
    )
    total = counts.where("term = ''").first()
    if total is None or not total.toxic or not total.clean:
        return frozenset()
    odds = ((F.col("toxic") + 0.5) / (total.toxic + 1)) / ((F.col("clean") + 0.5) / (total.clean + 1))
    top = counts.where((F.col("term") != "") & (odds > 20)).orderBy(F.desc("toxic"), "term").limit(LEARNED_TERMS)
    return frozenset(r.term for r in top.collect())


class Model:
    """Fitted terms, trees and calibration; without both labels, a constant."""

    def __init__(self, learned: frozenset[str], trees=None, calibration=None, constant: float = 0.0):
        self.learned, self.trees, self.calibration, self.constant = learned, trees, calibration, constant

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score`` (0 to 1, higher: likelier toxic) to every row; all other
        columns stay, and an existing ``score`` is replaced."""
        docs = docs.drop("score")
        if self.trees is None:
            return docs.withColumn("score", F.lit(self.constant))
        names = docs.columns
        return self._apply(with_features(docs, self.learned)).select(*(F.col(f"`{n}`") for n in names), "score")

    def _margin(self, df: DataFrame) -> DataFrame:
        return self.trees.transform(df.withColumn("__vector", array_to_vector("__features"))).withColumn(
            "__margin", vector_to_array("__raw")[1]
        )

    def _apply(self, df: DataFrame) -> DataFrame:
        out = self.calibration.transform(self._margin(df))
        # The margin breaks ties between the steps of the calibration without crossing 0.5.
        tie = 1 / (1 + F.exp(-2 * F.col("__margin")))
        score = 0.98 * F.col("__calibrated") + 0.02 * tie
        side = F.when(F.col("__calibrated") >= 0.5, F.greatest(score, F.lit(0.5))).otherwise(F.least(score, F.lit(0.4999)))
        return out.withColumn("score", F.greatest(F.lit(0.0), F.least(F.lit(1.0), side)))


def fit(docs: DataFrame, labels: DataFrame, training: Column | None = None, limit: int = TRAINING_DOCS) -> Model:
    """Train on labelled documents.

    ``labels`` has doc_id and toxic (0 or 1; others are ignored).  ``training``, a
    condition on doc_id, says which may be used.  Of these, the ``limit`` rows with the
    least hash are taken.  Two fifths of them give the learned terms, two fifths the
    trees and one fifth the calibration, so that each step sees rows that the one
    before did not.  A document with contradictory labels counts as toxic."""
    spark = docs.sparkSession
    ship_library(spark)
    usable = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull() & (F.lit(True) if training is None else training))
    chosen = (
        usable.groupBy(F.col("doc_id").alias("__id"))
        .agg(F.max("toxic").cast("int").alias("label"))
        .withColumn("__order", F.xxhash64("__id", F.lit("toxicity")))
        .orderBy("__order", "__id")
        .limit(limit)
    )
    # At most ``limit`` ids and labels: small enough to send to every executor.
    sample = cut(
        docs.select(F.col("doc_id").alias("__id"), F.col("text").cast("string").alias("text"))
        .join(F.broadcast(cut(chosen)), "__id")
        .withColumn("__fold", F.pmod("__order", F.lit(5)))
        .select("text", "label", "__fold")
        .repartition(8)
    )
    learned = learn_terms(sample.where("__fold < 2"))
    measured = cut(with_features(sample.where("__fold >= 2"), learned).select("label", "__fold", "__features"))
    seen = {(r.label, r.__getitem__("last")): r["count"] for r in measured.groupBy("label", (F.col("__fold") == 4).alias("last")).count().collect()}
    if not all(seen.get((label, last)) for label in (0, 1) for last in (False, True)):
        total = sum(seen.values())
        toxic = sum(n for (label, _), n in seen.items() if label)
        return Model(learned, constant=toxic / total if total else 0.0)
    vectors = measured.coalesce(2).withColumn("__vector", array_to_vector("__features"))
    boosting = GBTClassifier(labelCol="label", featuresCol="__vector", predictionCol="__class", maxIter=20, maxDepth=3, stepSize=0.3, seed=7)
    boosting.setRawPredictionCol("__raw").setProbabilityCol("__probability").setMinInstancesPerNode(5)
    growing = vectors.where("__fold < 4").cache()
    trees = boosting.fit(growing)
    growing.unpersist()
    model = Model(learned, trees)
    model.calibration = IsotonicRegression(labelCol="label", featuresCol="__margin", predictionCol="__calibrated").fit(
        model._margin(measured.where("__fold = 4")).select("label", "__margin")
    )
    return model
