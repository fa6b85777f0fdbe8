"""Validation of whole workbooks, once each, when their completion marker arrives.

Two logs are read as streams: the sheet files that land, and the markers that say all
files of a workbook have landed.  The marker stream leads.  Before a micro-batch of markers
is handled, the file stream is read on to its present end: a marker is sent after the
last file of its workbook, so every file it speaks of is known by then.

What both streams brought is kept in tables under one folder:

* ``files``: the file log, in buckets by submission, written by a file sink exactly once;
* ``markers``: the markers, by micro-batch and bucket;
* ``validated``: the workbooks validated, by micro-batch and bucket;
* ``current``, ``findings``: each sender's newest complete workbook and its findings.

A micro-batch only reads the buckets it touches, and writes partitions that a replay after
a stop replaces with the same rows.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.context import Workbooks
from ..plans.combined import stored_findings as all_findings
from ..plans.submissions import default_table, replace_partitions, stored
from ..session import ensure_checkpoint_dir
from .arrivals import submission_times

BUCKETS = 64

_FILES = (
    "file_id long, submission_id string, sender_id string, source_sheet string, uploaded_at timestamp"
)
_MARKERS = "submission_id string, completed_at timestamp"
_WORKBOOK = "submission_id string, sender_id string, uploaded_at timestamp, files long, findings long"


def _bucket(submission: str = "submission_id") -> Column:
    return F.pmod(F.xxhash64(submission), F.lit(BUCKETS)).cast("int").alias("bucket")


def _stream(spark: SparkSession, path: str, schema: str, per_batch: int) -> DataFrame:
    """A growing folder of Parquet files as a stream of the given columns."""
    wanted = T.StructType.fromDDL(schema)
    return spark.readStream.schema(wanted).option("maxFilesPerTrigger", per_batch).parquet(path)


def read_files_on(spark: SparkSession, landed: str, output: str, checkpoint: str) -> None:
    """Add all files that landed since the last call to the table ``files``."""
    (
        _stream(spark, landed, _FILES, 1000)
        .withColumn("bucket", _bucket())
        .writeStream.partitionBy("bucket")
        .option("checkpointLocation", os.path.join(checkpoint, "files"))
        .trigger(availableNow=True)
        .start(os.path.join(output, "files"), format="parquet")
        .awaitTermination()
    )


def _write_batch(rows: DataFrame, batch_id: int, path: str) -> None:
    """Write a micro-batch's rows; a replay replaces them."""
    (
        rows.withColumns({"batch_id": F.lit(batch_id), "bucket": _bucket()})
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id", "bucket")
        .parquet(path)
    )


def _known_files(spark: SparkSession, output: str) -> DataFrame:
    return stored(spark, os.path.join(output, "files"), f"{_FILES}, bucket int").dropDuplicates(["file_id"])


def validate_batch(spark: SparkSession, markers: DataFrame, batch_id: int, base: str, output: str) -> None:
    """Validate the workbooks that a micro-batch of markers completes, and keep the findings
    of those that are their sender's newest complete one."""
    markers = markers.select("submission_id", "completed_at").checkpoint()
    _write_batch(markers, batch_id, os.path.join(output, "markers"))
    asked = markers.select("submission_id").distinct().select("submission_id", _bucket())
    done = stored(spark, os.path.join(output, "validated"), f"{_WORKBOOK}, batch_id long, bucket int").where(F.col("batch_id") < batch_id)
    new = asked.join(done, ["bucket", "submission_id"], "left_anti")
    files = _known_files(spark, output).join(new, ["bucket", "submission_id"], "left_semi").drop("bucket").checkpoint()
    if files.isEmpty():
        return
    found = all_findings(Workbooks(spark, base, landed=files))
    counts = found.groupBy("submission_id").agg(F.count(F.lit(1)).alias("findings"))
    workbooks = submission_times(files).join(counts, "submission_id", "left").na.fill(0, ["findings"]).checkpoint()

    version = F.struct("uploaded_at", "submission_id")
    newest = workbooks.groupBy("sender_id").agg(F.max_by(F.struct("submission_id", "uploaded_at", "files", "findings"), version).alias("w")).select("sender_id", "w.*")
    current = os.path.join(output, "current")
    held = stored(spark, current, newest.schema).select(F.col("sender_id").alias("s"), version.alias("held"))
    newer = newest.join(held, (F.col("sender_id") == F.col("s")) & (F.col("held") > version), "left_anti").checkpoint()
    # a workbook without findings gets one row without a rule, which clears older ones
    kept = found.join(newer.select("submission_id", "sender_id"), "submission_id", "right")
    replace_partitions(kept, "sender_id", os.path.join(output, "findings"))
    replace_partitions(newer, "sender_id", current)
    _write_batch(workbooks, batch_id, os.path.join(output, "validated"))


def validate_completed(
    spark: SparkSession, landed: str, completed: str, base: str, output: str, checkpoint: str, markers_per_batch: int = 1000
) -> None:
    """Read the file log ``landed`` and the marker log ``completed`` on to their ends, and
    validate every workbook that became complete.  Sheet rows are read from ``base``.
    Called again with the same ``checkpoint``, it goes on where it stopped."""
    ensure_checkpoint_dir(spark)

    def process(markers: DataFrame, batch_id: int) -> None:
        read_files_on(spark, landed, output, checkpoint)
        validate_batch(spark, markers, batch_id, base, output)

    (
        _stream(spark, completed, _MARKERS, markers_per_batch)
        .writeStream.foreachBatch(process)
        .option("checkpointLocation", os.path.join(checkpoint, "markers"))
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
    # workbooks without a marker wait, but are known
    read_files_on(spark, landed, output, checkpoint)


def workbook_states(spark: SparkSession, output: str) -> DataFrame:
    """Every workbook with files: ``waiting`` without a marker, ``current`` if it is its
    sender's newest complete one, else ``replaced``."""
    completed = stored(spark, os.path.join(output, "markers"), _MARKERS).groupBy("submission_id").agg(F.min("completed_at").alias("completed_at"))
    workbooks = submission_times(_known_files(spark, output)).join(completed, "submission_id", "left")
    version = F.struct("uploaded_at", "submission_id")
    newest = workbooks.where("completed_at IS NOT NULL").groupBy(F.col("sender_id").alias("s")).agg(F.max(version).alias("newest"))
    status = F.when(F.col("completed_at").isNull(), "waiting").when(version == F.col("newest"), "current").otherwise("replaced")
    return workbooks.join(newest, F.col("sender_id") == F.col("s"), "left").select(
        "submission_id", "sender_id", "uploaded_at", "files", "completed_at", status.alias("status")
    )


def kept_findings(spark: SparkSession, output: str) -> DataFrame:
    """Findings of each sender's newest complete workbook."""
    schema = "submission_id string, sheet string, file_id long, row_no long, rule string, severity string, sender_id string"
    return stored(spark, os.path.join(output, "findings"), schema).where("rule IS NOT NULL")


def validate_complete_workbooks(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """Validate every workbook of a data folder as its marker arrives; returns the state of
    each workbook.  ``output`` keeps the tables and the streams' positions."""
    output = output or os.path.join(default_table(spark, base, "complete_workbooks"), uuid.uuid4().hex)
    # a stream takes a folder or a pattern, and a table may be a single file
    logs = [os.path.join(base, f"{name}.parquet*") for name in ("landed_files", "landed_workbooks")]
    validate_completed(spark, *logs, base, output, os.path.join(output, "_positions"))
    return workbook_states(spark, output)
