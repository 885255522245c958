"""From raw clicks and landed transactions to churn features in one run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplake.operators import features
from shoplake.plans.jobs import merge_into_fact
from shoplake.plans.queries import AS_OF
from shoplake.session import run_dir, use_utc
from shoplake.sources import tables as io
from shoplake.sources.lake import Lake, seed_activity, seed_fact
from shoplake.streaming.clickstream import read_activity, start_activity_job


def refresh_features_from_raw(spark: SparkSession, tables_dir: str, messages: DataFrame, as_of=AS_OF,
                              work_dir: str | None = None, disorder: int = 0) -> DataFrame:
    """Count the new messages, merge the landed transactions and build features from both tables.

    ``messages`` is a streaming DataFrame. Its final window counts are appended
    to the lake's activity table beside the stored ones. Another run on the
    same ``work_dir`` takes in only what is new since, so without new input it
    adds no row.
    """
    use_utc(spark)
    lake = Lake(work_dir or run_dir(spark, "refresh"))
    seed_activity(spark, tables_dir, lake)
    seed_fact(spark, tables_dir, lake)
    for query in start_activity_job(messages, lake.activity_table(spark), lake.click_rejects, f"{lake.root}/checkpoints", disorder=disorder):
        query.awaitTermination()
    merge_into_fact(spark, io.read_bronze_table(spark, tables_dir), lake)
    return features.user_features(lake.read_fact(spark), read_activity(lake.activity_table(spark)), as_of)
