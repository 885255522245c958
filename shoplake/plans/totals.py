"""Daily totals per user, kept up to date from new rows alone.

Each run adds the partial sums of what arrived since the last one, as a load of
the totals table. A row that arrives late adds to the day it belongs to, so
earlier days correct themselves and nothing is counted twice: landed
transactions go through the fact table first, where an id counts from the first
day on which it lands.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake.operators import features
from shoplake.plans.queries import AS_OF
from shoplake.session import run_dir, use_utc
from shoplake.sources import schemas as S
from shoplake.sources import tables as io
from shoplake.sources.lake import START, Lake, seed_fact
from shoplake.sources.loads import LoadTable
from shoplake.streaming.merge import merge_landed_rows

COUNTS = ["transaction_rows", "orders", "last_orders", "activity_rows", "events"]
TOTALS = T.StructType([T.StructField("user_id", T.StringType()), T.StructField("day", T.DateType()), T.StructField("spend", S.AMOUNT),
                       *[T.StructField(name, T.LongType()) for name in COUNTS]])
LANDED, ACTIVE = "landed-", "active-"


def totals_table(spark: SparkSession, lake: Lake) -> LoadTable:
    return LoadTable(spark, lake.daily_totals, TOTALS, "day")


def _padded(sums: DataFrame) -> DataFrame:
    """``sums`` with 0 for counts it lacks, and null for spend."""
    missing = [F.lit(0).cast("long").alias(c) for c in COUNTS if c not in sums.columns]
    spend = [] if "spend" in sums.columns else [F.lit(None).cast(S.AMOUNT).alias("spend")]
    return sums.select("*", *missing, *spend)


def transaction_sums(fact: DataFrame) -> DataFrame:
    """Per user and day: rows, distinct orders, spend, and the orders whose latest day for the user it is."""
    per_id = (fact.groupBy("user_id", "transaction_id", F.col("transaction_date").alias("day"))
              .agg(F.count("*").alias("n"), F.sum("amount").cast(S.AMOUNT).alias("spend")))
    last = per_id.groupBy("user_id", "transaction_id").agg(F.max("day").alias("day")).groupBy("user_id", "day").agg(F.count("*").alias("last_orders"))
    daily = per_id.groupBy("user_id", "day").agg(F.sum("n").alias("transaction_rows"), F.count("*").alias("orders"),
                                                 F.sum("spend").cast(S.AMOUNT).alias("spend"))
    return _padded(daily.join(last, ["user_id", "day"], "left").withColumn("last_orders", F.coalesce("last_orders", F.lit(0))))


def activity_sums(activity: DataFrame) -> DataFrame:
    """Per user and day of processing: activity rows and summed events."""
    return _padded(activity.groupBy("user_id", F.to_date("processed_at").alias("day"))
                   .agg(F.count("*").alias("activity_rows"), F.sum("event_count").alias("events")))


def _new_days(day: Column, loads, prefix: str, until: date) -> Column | None:
    """Whether ``day`` came after those of ``loads`` and not after ``until``; nothing if they reach that far."""
    last = max((name.removeprefix(prefix) for name in loads if name.startswith(prefix)), default=None)
    if last is None:
        return day <= F.lit(until)
    return (day > F.lit(last).cast("date")) & (day <= F.lit(until)) if last < str(until) else None


def take_in(spark: SparkSession, tables_dir: str, lake: Lake, until: date) -> None:
    """Add what landed or was processed up to the day ``until`` and was not added before.

    A run that stopped halfway is finished by the next one with the same or a later day.
    """
    seed_fact(spark, tables_dir, lake)
    totals, fact = totals_table(spark, lake), lake.fact_table(spark)

    bronze = io.read_bronze_table(spark, tables_dir)
    landed = _new_days(F.col("batch_date"), fact.live().loads, LANDED, until)
    if landed is not None:
        merge_landed_rows(spark, bronze.where(landed), lake, f"{LANDED}{until}")
    known = totals.live().loads
    for name in fact.live().loads:
        if name not in known and (name == START or name.startswith(LANDED)):
            rows = fact.read(with_load=True).where(F.col("load") == name)
            totals.append(transaction_sums(rows), name)

    active = _new_days(F.to_date("processed_at"), known, ACTIVE, until)
    if active is not None:
        totals.append(activity_sums(io.read_user_activity(spark, tables_dir).where(active)), f"{ACTIVE}{until}")


def summed(totals: DataFrame) -> DataFrame:
    """One row per user and day from the partial sums of all runs."""
    return (totals.groupBy("user_id", "day")
            .agg(*[F.sum(c).cast("long").alias(c) for c in COUNTS], F.sum("spend").cast(S.AMOUNT).alias("spend")))


def update_user_daily_totals(spark: SparkSession, tables_dir: str, runs=("2026-01-14", "2026-01-24"),
                             work_dir: str | None = None) -> DataFrame:
    """Daily orders, spend and activity of each user, after runs up to each of the given days and one for the rest."""
    use_utc(spark)
    lake = Lake(work_dir or run_dir(spark, "totals"))
    newest = [io.read_bronze_table(spark, tables_dir).agg(F.max("batch_date")).first()[0],
              io.read_user_activity(spark, tables_dir).agg(F.to_date(F.max("processed_at"))).first()[0]]
    for until in sorted({*map(io.as_date, runs), *[d for d in newest if d]}):
        take_in(spark, tables_dir, lake, until)
    return summed(totals_table(spark, lake).read()).select("user_id", "day", "transaction_rows", "orders", "spend", "activity_rows", "events")


def features_from_totals(totals: DataFrame, as_of=AS_OF, fan_out: bool = True) -> DataFrame:
    """The churn feature view from stored partial sums, equal to one computed from all rows."""
    recent = totals.where(F.col("day") >= F.lit(features.lookback_start(as_of)))
    bought = (recent.groupBy("user_id")
              .agg(F.sum("transaction_rows").alias("n"), F.sum("last_orders").alias("orders"), F.sum("spend").alias("spend"),
                   F.max(F.when(F.col("transaction_rows") > 0, F.col("day"))).alias("last_order_date"))
              .where(F.col("n") > 0))
    active = totals.groupBy("user_id").agg(F.sum("activity_rows").alias("m"), F.sum("events").alias("s"))
    return features.assemble(bought, active, F.lit(io.as_date(as_of)), fan_out).select(*S.FEATURE_COLUMNS)
