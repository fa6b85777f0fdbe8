"""Corpus queries: each applies one operator to its whole table with production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplylint.llm import bpe, embedding_dedup, exact_dedup, licenses, line_dedup, lm_scoring, mixing, repeats, simhash, toxicity, url_filter, word_baseline


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with identical text; the largest doc_id stays."""
    return exact_dedup.exact_duplicates(_table(spark, folder, "documents"))


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints differ in two bits or fewer."""
    found = simhash.near_duplicates(_table(spark, folder, "documents"), shingle=3, max_bits=2)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document by a model trained on four fifths of the labels."""
    docs = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = toxicity.fit(docs, _table(spark, folder, "labels"), ~held_out)
    scored = model.score(docs.select("doc_id", "text"))
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every document's encoded and decoded text."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    coded = bpe.encode(_table(spark, folder, "documents").select("doc_id", "text"), path, decoded=True)
    return coded.select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def lines_deduplicated(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the line runs that occur earlier in the corpus."""
    return line_dedup.drop_repeated_lines(_table(spark, folder, "documents"))


def mixture_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Sampling probability and draw of every document, by source, language and topic."""
    return mixing.sampled(_table(spark, folder, "documents")).drop("hash")


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """License notices in every document."""
    return licenses.find_licenses(_table(spark, folder, "documents"))


def near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of vectors with a cosine of 0.9 or more."""
    return embedding_dedup.near_vectors(_table(spark, folder, "embeddings"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log10 probability by byte contexts, beside that by word counts;
    both learn from six sevenths of the documents."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    scored = lm_scoring.score(docs, lm_scoring.fit(docs.where(~held_out)))
    words = word_baseline.word_scores(docs, ~held_out)
    return scored.join(words, (F.coalesce("doc_id", F.lit(-(1 << 63))) == words["id"]) & (scored["hash"] == words["hash"])).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte"
    )


def repeats_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the 50-byte strings that earlier documents contain."""
    left = repeats.drop_repeats(_table(spark, folder, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on the URL of every page: five rules, and a model for all other hosts.

    The pages have no labels of their own, so the model learns from those whose host
    names contain words of known bad sites."""
    pages = _table(spark, folder, "pages").select("page_id", "url")
    model = url_filter.fit(url_filter.labelled_by_host(pages))
    judged = url_filter.judge(pages, allow=["org/", "com/fr/"], block=["example.org/es/", "example.org/en/1", "com/de/"], model=model)
    return judged.select("page_id", "host", "path", "rule", "verdict", "bad")
