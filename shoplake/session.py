"""Session settings the jobs rely on and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def use_utc(spark: SparkSession) -> None:
    """All shop times are UTC; dates of timestamps must be UTC dates."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def use_time_statistics(spark: SparkSession) -> None:
    """Write timestamps in the Parquet type that has statistics, by which readers skip files of other times."""
    spark.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")


def shared_dir(spark: SparkSession) -> str:
    """Folder shared by all executors, taken from ``spark.checkpoint.dir``.

    When the session names none, a folder under the warehouse directory is
    registered as the context's checkpoint directory and used from then on.
    """
    folder = spark.conf.get(CHECKPOINT_KEY, None)
    if not folder:
        try:
            folder = spark.sparkContext.getCheckpointDir()
        except Exception:
            folder = None
    if not folder:
        base = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_shoplake_work"
        try:
            spark.sparkContext.setCheckpointDir(base)
            folder = spark.sparkContext.getCheckpointDir() or base
        except Exception:
            folder = base
    return folder.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of one job, under the shared folder."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
