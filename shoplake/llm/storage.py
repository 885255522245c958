"""Intermediate results that survive the loss of an executor."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shoplake.session import run_dir, shared_dir


def cut(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the folder that all executors share and read it from there."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame) -> DataFrame:
    """Like ``cut``, as compressed Parquet: for intermediate results that are large next to the input."""
    path = run_dir(df.sparkSession, "corpus-part")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
