"""Exact duplicates by recipes of content-defined chunks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplylint.llm.texts import cut

# A chunk ends at the first sentence or line end after 1,024 characters, or after 8,192.
# The cuts depend on the content alone, so an edit moves only the cuts near it.
CHUNK = r"(?s).{1024,8192}?(?<=[.!?\n])|.{1,8192}"


def recipes(docs: DataFrame) -> DataFrame:
    """doc_id, text_sha256 and the chunks of each text in order as (id, check): a
    64-bit hash that identifies the chunk, and 60 bits of its SHA-256 digest."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    chunk = lambda c: F.struct(
        F.xxhash64(c).alias("id"), F.conv(F.substring(F.sha2(c, 256), 1, 15), 16, 10).cast("long").alias("check")
    )
    return docs.select(
        F.col("doc_id").cast("long"),
        F.sha2(text, 256).alias("text_sha256"),
        F.transform(F.regexp_extract_all(text, F.lit(CHUNK), F.lit(0)), chunk).alias("chunks"),
    )


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Find the documents whose texts are identical.

    Chunks are deduplicated to identifiers, and an identifier counts as verified when
    all chunks that carry it have one digest.  Two texts are equal when their ordered
    lists of identifiers (and their digests) are equal, so only these short lists move
    between machines, never a text.  Should two different chunks share an identifier,
    the lists use the digests as well.

    ``docs`` needs doc_id and text; other columns are ignored; a null text counts as
    empty.  Returns one row per input row: doc_id, keep_id (largest doc_id of the equal
    texts), group_size, kept and text_sha256.  Rows that repeat a doc_id and text are
    all kept if that doc_id is; an empty table gives none."""
    listed = cut(recipes(docs))
    disputed = (
        listed.select(F.explode("chunks").alias("c"))
        .groupBy("c.id")
        .agg(F.min("c.check").alias("x"), F.max("c.check").alias("y"))
        .where("x <> y")
    )
    recipe = F.col("chunks") if not disputed.isEmpty() else F.col("chunks.id")
    listed = listed.select("doc_id", "text_sha256", recipe.alias("recipe"))
    repeated = cut(
        listed.groupBy("recipe", "text_sha256")
        .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .where("group_size > 1")
    )
    return listed.join(repeated, ["recipe", "text_sha256"], "left").select(
        "doc_id",
        F.coalesce("keep_id", "doc_id").alias("keep_id"),
        F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
        F.col("doc_id").eqNullSafe(F.coalesce("keep_id", "doc_id")).alias("kept"),
        "text_sha256",
    )
