"""Per-user churn features and label.

The feature view joins recent transactions to all activity rows on the user
and aggregates the join. Done literally, a user's n transaction rows meet
their m activity rows and the join emits n * m rows, which explodes for an
automated user with millions of activity rows. Each side is aggregated per
user first instead and the two summaries are joined one to one; the inflated
totals of the literal join are then restored exactly:

* spend = A * max(m, 1), with A the user's summed amounts;
* session seconds = 120 * S * n, with S the summed activity counts, or 0.

``fan_out=False`` gives the true totals, A and 120 * S.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.sources import schemas as S
from shoplake.sources.tables import as_date

LOOKBACK_DAYS = 30
IDLE_DAYS = 15
SECONDS_PER_EVENT = 120

ROW_COUNT = "decimal(18,0)"


def times_rows(spend, rows):
    """``spend * rows``, exactly: whole and fractional parts are multiplied apart, so neither loses digits."""
    whole = F.when(spend < 0, F.ceil(spend)).otherwise(F.floor(spend)).cast("decimal(19,0)")
    part = (spend % F.lit(1)).cast("decimal(10,9)")
    return ((whole * rows.cast(ROW_COUNT)).cast(S.AMOUNT) + (part * rows.cast(ROW_COUNT)).cast(S.AMOUNT)).cast(S.AMOUNT)


def lookback_start(as_of, days: int = LOOKBACK_DAYS) -> date:
    return as_date(as_of) - timedelta(days=days)


def recent_transactions(fact: DataFrame, as_of, days: int = LOOKBACK_DAYS) -> DataFrame:
    """Fact rows dated on or after ``as_of - days``; later dates are not cut off.

    The bound is a literal date, so it is pushed into the Parquet scan and
    prunes day folders of a partitioned fact table.
    """
    return fact.where(F.col("transaction_date") >= F.lit(lookback_start(as_of, days)))


def transaction_summary(recent: DataFrame) -> DataFrame:
    """Per user: rows n, distinct orders, amount sum A (null if none), last date."""
    return (recent.groupBy("user_id")
            .agg(F.count("*").alias("n"),
                 F.count_distinct("transaction_id").alias("orders"),
                 F.sum("amount").alias("spend"),
                 F.max("transaction_date").alias("last_order_date")))


def activity_summary(activity: DataFrame) -> DataFrame:
    """Per user: activity rows m and summed counts S."""
    return (activity.groupBy("user_id")
            .agg(F.count("*").alias("m"), F.sum("event_count").alias("s")))


def days_since(as_of_col, last_col):
    return F.datediff(as_of_col, last_col).cast("long")


def churn_label(recency, idle_days: int = IDLE_DAYS):
    return F.when(recency > F.lit(idle_days), F.lit(1)).otherwise(F.lit(0)).cast("long")


def assemble(tx: DataFrame, act: DataFrame, as_of_col, fan_out: bool = True,
             idle_days: int = IDLE_DAYS, keys=("user_id",)) -> DataFrame:
    """Join per-user summaries and compute the six feature columns."""
    j = tx.join(act, "user_id", "left")
    m = F.coalesce(F.col("m"), F.lit(0))
    s = F.coalesce(F.col("s"), F.lit(0))
    if fan_out:
        spend = times_rows(F.col("spend"), F.greatest(m, F.lit(1)))
        seconds = F.when(m > 0, F.lit(SECONDS_PER_EVENT) * s * F.col("n")).otherwise(F.lit(0))
    else:
        spend = F.col("spend").cast(S.AMOUNT)
        seconds = F.lit(SECONDS_PER_EVENT) * s
    recency = days_since(as_of_col, F.col("last_order_date"))
    return j.select(
        *keys,
        F.col("orders").cast("long").alias("total_orders_last_30d"),
        spend.alias("total_spend_amount"),
        seconds.cast("long").alias("avg_session_duration_seconds"),
        recency.alias("days_since_last_order"),
        churn_label(recency, idle_days).alias("is_churned"),
        "last_order_date",
    )


def user_features(fact: DataFrame, activity: DataFrame, as_of, fan_out: bool = True,
                  days: int = LOOKBACK_DAYS, idle_days: int = IDLE_DAYS,
                  keep_last_date: bool = False) -> DataFrame:
    """The churn feature view: one row per user with a recent transaction."""
    tx = transaction_summary(recent_transactions(fact, as_of, days))
    out = assemble(tx, activity_summary(activity), F.lit(as_date(as_of)), fan_out, idle_days)
    cols = S.FEATURE_COLUMNS + (["last_order_date"] if keep_last_date else [])
    return out.select(*cols)


def active_users(features: DataFrame) -> DataFrame:
    return features.where(F.col("is_churned") == 0)


def training_set(features: DataFrame) -> DataFrame:
    """Key, four model inputs and label; null spend becomes 0.0."""
    return features.select(
        "user_id", "total_orders_last_30d",
        F.coalesce(F.col("total_spend_amount").cast("double"), F.lit(0.0)).alias("total_spend_amount"),
        "avg_session_duration_seconds", "days_since_last_order", "is_churned")


def class_weights(features: DataFrame, label: str = "is_churned") -> DataFrame:
    """Weight per label value: rows / (label values present * rows of the value)."""
    counts = features.groupBy(label).agg(F.count("*").alias("class_rows"))
    # One row per label value: the totals over this frame are a window over at
    # most a handful of rows, so the features are computed once.
    everything = Window.partitionBy()
    total = F.sum("class_rows").over(everything)
    classes = F.count("*").over(everything)
    return counts.select(label, "class_rows",
                         (total / (classes * F.col("class_rows"))).cast("double").alias("weight"))


def session_seconds_per_user(activity: DataFrame) -> DataFrame:
    return (activity.groupBy("user_id")
            .agg((F.lit(SECONDS_PER_EVENT) * F.sum("event_count")).cast("long").alias("session_seconds")))


def order_recency(fact: DataFrame, as_of, days: int = LOOKBACK_DAYS) -> DataFrame:
    return (recent_transactions(fact, as_of, days)
            .groupBy("user_id").agg(F.max("transaction_date").alias("last_order_date"))
            .withColumn("days_since_last_order", days_since(F.lit(as_date(as_of)), F.col("last_order_date"))))


def backfill(fact: DataFrame, activity: DataFrame, first, last, fan_out: bool = True,
             days: int = LOOKBACK_DAYS, idle_days: int = IDLE_DAYS) -> DataFrame:
    """The feature view as of every date from ``first`` to ``last``, inclusive.

    A row dated d is recent for every as_of up to d + days. Instead of
    repeating the view once per day, the fact rows are first reduced to one
    row per (user, date) and one per (user, id), and only those small rows
    are copied to the as_of dates they count for:

    * rows and amounts add up over the dates that are recent for an as_of;
    * an id counts as an order while its latest date is recent, so distinct
      orders are the number of ids whose latest date falls in the window.

    The activity side does not depend on as_of and is summarised once.
    """
    first_d, last_d = as_date(first), as_date(last)
    rows = fact.where(F.col("transaction_date") >= F.lit(first_d - timedelta(days=days)))
    per_day = (rows.groupBy("user_id", "transaction_date")
               .agg(F.count("*").alias("n_d"), F.sum("amount").alias("spend_d")))
    ids_last_day = (rows.groupBy("user_id", "transaction_id")
                    .agg(F.max("transaction_date").alias("transaction_date"))
                    .groupBy("user_id", "transaction_date")
                    .agg(F.count("*").alias("orders_d")))
    # Every id's latest date is a date with rows, so the left join keeps all.
    daily = per_day.join(ids_last_day, ["user_id", "transaction_date"], "left")
    until = F.least(F.lit(last_d), F.date_add("transaction_date", days))
    spread = (daily
              .where(until >= F.lit(first_d))
              .withColumn("as_of", F.explode(F.sequence(F.lit(first_d), until)))
              .groupBy("as_of", "user_id")
              .agg(F.sum("n_d").alias("n"),
                   F.sum("orders_d").alias("orders"),
                   F.sum("spend_d").alias("spend"),
                   F.max("transaction_date").alias("last_order_date")))
    features = assemble(spread, activity_summary(activity), F.col("as_of"), fan_out, idle_days,
                        keys=("as_of", "user_id"))
    return features.select("as_of", *S.FEATURE_COLUMNS)
