"""Unigram word scores of texts, the yardstick for language models.

A corpus has far more distinct words than a task can hold, and some words occur in every
text.  So texts are handled in chunks: a chunk sends each of its distinct words once to be
counted, whatever their number of occurrences, gets the counts back, and sums up its texts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplylint.llm.texts import cut, pack, slices, unpack, word_hashes
from supplylint.session import ship_library

CHUNK_BYTES = 4 << 20
# Stands for the end of a text among the word hashes.
_END = np.uint64(0x0E4D0E4D0E4D0E4D)


def _chunks(docs: DataFrame, parts: int) -> DataFrame:
    """Two kinds of rows.  part = -1: a chunk's texts and, per text, the numbers and
    counts of its words.  Others: the chunk's distinct words that are counted in this
    part, with their numbers and their counts in training texts."""
    names = ["chunk", "part", "ids", "texts", "sizes", "words", "counts"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def row(part: int, *arrays: np.ndarray) -> pa.RecordBatch:
            columns = [pa.array([pack(a)], pa.binary()) for a in arrays]
            return pa.RecordBatch.from_arrays([pa.array([chunk], pa.int64()), pa.array([part], pa.int32()), *columns], names)

        chunk = TaskContext.get().partitionId() << 32
        for piece in slices(batches, limit=CHUNK_BYTES):
            words, bounds = word_hashes(piece.column("text"))
            texts = piece.num_rows
            words = np.insert(words, bounds[1:], _END)
            text = np.repeat(np.arange(texts), np.diff(bounds) + 1)
            known, number = np.unique(words, return_inverse=True)
            training = piece.column("training").to_numpy(zero_copy_only=False).astype(bool)
            counted = np.bincount(number[training[text]], minlength=len(known))
            pairs, n = np.unique(text * len(known) + number, return_counts=True)
            ids, hashes = (piece.column(c).fill_null(0).to_numpy() for c in ("id", "hash"))
            sizes = np.bincount(pairs // len(known), minlength=texts).astype(np.int32)
            yield row(-1, ids, hashes, sizes, (pairs % len(known)).astype(np.int32), n.astype(np.int32))
            part = (known % np.uint64(parts)).astype(np.int64)
            order = np.argsort(part, kind="stable")
            cuts = np.searchsorted(part[order], np.arange(parts + 1))
            none = np.zeros(0, np.int64)
            for p, a, b in zip(range(parts), cuts, cuts[1:], strict=False):
                if b > a:
                    own = order[a:b]
                    yield row(p, none, known[own], none, own.astype(np.int32), counted[own].astype(np.int32))
            chunk += 1

    return docs.mapInArrow(run, "chunk long, part int, ids binary, texts binary, sizes binary, words binary, counts binary")


def word_scores(docs: DataFrame, training: Column) -> DataFrame:
    """Score every whole text by smoothed word frequencies of the training texts.

    Words are split at ASCII white space, A-Z in lower case; each text ends with an end
    token.  A token seen c times has the probability (c + 1) / (N + V + 1), with N tokens
    and V distinct ones in training.  ``docs`` needs doc_id and text; a null text is
    empty.  Returns one row per distinct (doc_id, text): id, hash (of the text), n_tokens,
    n_known, base_score, train_tokens."""
    spark = docs.sparkSession
    ship_library(spark)
    parts = max(8, int(spark.conf.get("spark.sql.shuffle.partitions")))
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    keyed = docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("id"), F.xxhash64(text).alias("hash"), text.alias("text"), F.coalesce(training, F.lit(False)).alias("training")
    )
    chunks = cut(_chunks(keyed, parts))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [r for b in batches for r in zip(*(b.column(c).to_pylist() for c in ("chunk", "texts", "words", "counts")), strict=True)]
        if not rows:
            return
        sent = [unpack(r[1], np.uint64) for r in rows]
        hashes = np.concatenate(sent)
        known, number = np.unique(hashes, return_inverse=True)
        total = np.bincount(number, np.concatenate([unpack(r[3], np.int32) for r in rows]), len(known)).astype(np.int64)
        facts = (int(total.sum()), int(np.count_nonzero(total)))
        at = 0
        for i, (chunk, _, words, _) in enumerate(rows):
            n = len(sent[i])
            found = total[number[at : at + n]]
            at += n
            columns = [[chunk], [words], [pack(found)], [facts[0] if i == 0 else 0], [facts[1] if i == 0 else 0]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.binary(), pa.binary(), pa.int64(), pa.int64()), strict=True)],
                ["chunk", "words", "totals", "tokens", "distinct"],
            )

    counted = cut(
        chunks.where("part >= 0").select("chunk", "part", "texts", "words", "counts").repartition(parts, "part").mapInArrow(
            count, "chunk long, words binary, totals binary, tokens long, distinct long"
        )
    )
    n_train, n_distinct = (int(x or 0) for x in counted.agg(F.sum("tokens"), F.sum("distinct")).first())
    answers = counted.groupBy("chunk").agg(F.collect_list(F.struct("words", "totals")).alias("answers"))
    floor = np.log10(n_train + n_distinct + 1)

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                r = {c: batch.column(c)[i].as_py() for c in batch.schema.names}
                at = np.concatenate([unpack(a["words"], np.int32) for a in r["answers"]])
                totals = np.zeros(len(at), np.int64)
                totals[at] = np.concatenate([unpack(a["totals"], np.int64) for a in r["answers"]])
                c = totals[unpack(r["words"], np.int32)]
                n = unpack(r["counts"], np.int32)
                sizes = unpack(r["sizes"], np.int32)
                text = np.repeat(np.arange(len(sizes)), sizes)
                add_up = lambda w, text=text, k=len(sizes): np.bincount(text, w, k)
                columns = [unpack(r["ids"], np.int64), unpack(r["texts"], np.int64)]
                columns += [add_up(n).astype(np.int64), add_up(n * (c > 0)).astype(np.int64), add_up(n * (np.log10(c + 1) - floor))]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["id", "hash", "n_tokens", "n_known", "base_score"])

    scored = chunks.where("part = -1").drop("part").join(answers, "chunk").mapInArrow(add, "id long, hash long, n_tokens long, n_known long, base_score double")
    return scored.dropDuplicates(["id", "hash"]).withColumn("train_tokens", F.lit(n_train).cast("long"))
