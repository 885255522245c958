"""Bring the fact table back to few, well-ordered files per date."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.sources.loads import Live, LoadTable

ROWS_PER_FILE = 1_000_000


def files_per_day(table: LoadTable, live: Live | None = None) -> DataFrame:
    """Rows, loads and data files of each day; file footers give the rows, so no column is read."""
    return (table.read(live, with_load=True, with_file=True).groupBy(table.day)
            .agg(F.count("*").alias("rows"), F.count_distinct("load").alias("loads"), F.count_distinct("file").alias("files")))


def compact(table: LoadTable, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Rewrite the days that have more files than their rows need, ordered by merchant, then user.

    Rows and copies stay as they are. A day's old files count until its new ones
    are complete, so a compaction that stops changes nothing; running it on a
    compact table rewrites nothing.
    """
    seen = table.live()
    needed = F.ceil(F.col("rows") / rows_per_file)
    # One row per calendar day with too many files: a bounded list that prunes the scan. A day of
    # several files may get one more than needed where the ranges of two days meet.
    crowded = files_per_day(table, seen).where(F.col("files") > F.when(needed > 1, needed + 1).otherwise(1))
    sizes = {r[table.day]: r["rows"] for r in crowded.collect()}
    order = [table.day, "merchant_id", "user_id", "transaction_id"]
    for days in ([d for d, n in sizes.items() if n <= rows_per_file], [d for d, n in sizes.items() if n > rows_per_file]):
        if not days:
            continue
        rows = table.read(seen).where(F.col(table.day).isin(days))
        if sizes[days[0]] <= rows_per_file:
            dealt = rows.repartition(len(days), table.day)
        else:
            dealt = rows.repartitionByRange(sum(-(-sizes[d] // rows_per_file) for d in days), *order)
        ordered = LoadTable(table.spark, table.root, table.schema, table.day)
        ordered.rewrite_days(dealt.sortWithinPartitions(*order), days, f"compact-{uuid.uuid4().hex[:12]}", seen)
