"""Spark session settings the library relies on, and where it may cut lineage."""

from __future__ import annotations

import os
import tempfile
import zipfile

from pyspark.sql import SparkSession

# Settings under which the plans are written: adaptive execution (runtime broadcast
# of small sides, skew-join splitting, partition coalescing) and UTC timestamps.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "supplylint") -> SparkSession:
    """A local session for tests and timing runs, with the UI off."""
    b = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
    )
    for k, v in RECOMMENDED_CONF.items():
        b = b.config(k, v)
    spark = b.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    On a cluster the setting names shared storage and is used as is; a cluster session
    without it is refused, since a machine-local folder would not survive the loss of
    an executor.  Only a local session without the setting (tests) gets a fresh
    private folder for this run."""
    current = spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a shared folder for this cluster session")
        current = tempfile.mkdtemp(prefix="supplylint-ckpt-")
        spark.conf.set("spark.checkpoint.dir", current)
    spark.sparkContext.setCheckpointDir(current)
    return current


def ship_library(spark: SparkSession) -> None:
    """Make this package importable in Python workers (as ``--py-files`` would).

    Steps that run Python on executors call this; it zips the package once per
    application and hands the file to Spark, which copies it to every executor."""
    app = spark.sparkContext.applicationId
    if spark.conf.get("supplylint.shipped", "") == app:
        return
    root = os.path.dirname(os.path.abspath(__file__))
    target = os.path.join(tempfile.mkdtemp(prefix="supplylint-ship-"), "supplylint.zip")
    with zipfile.ZipFile(target, "w") as z:
        for here, _, files in os.walk(root):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(here, name)
                    z.write(full, os.path.relpath(full, os.path.dirname(root)))
    spark.sparkContext.addPyFile(target)
    spark.conf.set("supplylint.shipped", app)
