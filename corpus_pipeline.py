"""From raw documents to token ids: filter, deduplicate, mix and encode a corpus.

Every stage takes (spark, docs, folder) and returns the documents it keeps; its result
is written as Parquet before the next one reads it.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from supplylint.llm import bpe, line_dedup, mixing, simhash, toxicity
from supplylint.session import ensure_checkpoint_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with a toxicity score below one half."""
    model = toxicity.fit(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return model.score(docs).where("score < 0.5").select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without line runs that occur earlier."""
    return line_dedup.drop_repeated_lines(docs).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group with close SimHash fingerprints."""
    return simhash.keep_one(docs, shingle=3, max_bits=2)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """A sample that meets the target shares of sources, languages and topics."""
    return mixing.mix_to_targets(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents with their token ids."""
    return bpe.encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), decoded=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("SimHash near-dedup", drop_near_duplicates),
    ("source mixing", mix_sources),
    ("BPE encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table ``documents``; their results stay under the checkpoint
    folder of the session."""
    out = f"{ensure_checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{out}/{number}")
        docs = spark.read.parquet(f"{out}/{number}")
    return docs
