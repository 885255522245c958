"""Restartable stream that merges landed transaction files into the fact table.

Landed days are expected to arrive in order, each in as many files and
micro-batches as it likes. The insert-only rule of the batch merge applies by
landing day: an id is inserted from the first day it lands on, every copy of
it, and later days' rows of that id are left out.

Each batch writes its quarantine and then its new rows, with their landing day,
as one load of the fact table. The load's days tell later batches on which day
an id was inserted. A batch that is replayed after a failure finds its load
committed or writes it anew, so that neither the table nor the quarantine
changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.operators import transactions
from shoplake.sources import schemas as S
from shoplake.sources.lake import Lake
from shoplake.sources.loads import stream_load


def merge_landed_rows(spark: SparkSession, landed: DataFrame, lake: Lake, name: str) -> None:
    """Merge one batch of landed rows, of several days or part of one, into the fact table as the load ``name``."""
    table = lake.fact_table(spark)
    seen = table.live()
    if name in seen.loads:
        return
    fact = table.read(seen)
    # More copies of an id that an earlier batch inserted from the same landing day count as new.
    earlier = fact.where(F.col("batch_date").isNotNull()).select("transaction_id", "batch_date").distinct()
    fresh = transactions.new_transactions(landed, fact)
    fresh = fresh.unionByName(landed.join(earlier, ["transaction_id", "batch_date"], "left_semi").select(*fresh.columns))
    # Finding the new rows takes a pass over all stored ids, so they are kept for the steps that follow.
    tagged = fresh.withColumn("reason", transactions.first_null_column()).persist()
    try:
        valid = tagged.where(F.col("reason").isNull())
        first_valid = valid.groupBy("transaction_id").agg(F.min("batch_date").alias("first_day"))
        inserted = (valid.join(first_valid, "transaction_id")
                    .where(F.col("batch_date") == F.col("first_day")))
        # Rows missing a value are quarantined on the days their id was still new.
        rejected = (tagged.where(F.col("reason").isNotNull())
                    .join(first_valid, "transaction_id", "left")
                    .where(F.col("first_day").isNull() | (F.col("batch_date") <= F.col("first_day")))
                    .select(*S.BRONZE_COLUMNS, "reason"))
        rejected.write.mode("overwrite").parquet(f"{lake.quarantine}/batch={name}")
        table.append(transactions.to_silver(inserted, keep=["batch_date"]), name)
    finally:
        tagged.unpersist()


def start_merge_stream(spark: SparkSession, landed: DataFrame, lake: Lake, checkpoint: str,
                       trigger: dict | None = None):
    """Start merging a stream of landed bronze rows; returns the running query."""
    trig = trigger or {"availableNow": True}

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        merge_landed_rows(batch.sparkSession, batch, lake, stream_load(batch.sparkSession, batch_id))

    return (landed.writeStream.foreachBatch(each_batch)
            .option("checkpointLocation", checkpoint)
            .trigger(**trig).start())
