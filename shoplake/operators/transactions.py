"""Operators that move landed transactions into the silver fact table.

The merge is insert-only: a landed row is new when its id is in no stored row
on any day. Matching against the whole fact table is the expensive part, so
:func:`stored_ids_matching` reads only the ``transaction_id`` column of the
fact table and probes it against the landed ids. When the landed ids are
proven small (a bounded row count), they are broadcast and the fact ids are
never shuffled; otherwise both sides are shuffled on the id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.sources import schemas as S

REQUIRED = ["transaction_id", "user_id", "merchant_id", "transaction_timestamp"]
KNOWN_STATUSES = ["COMPLETED", "FAILED", "PENDING"]

# Landed id sets up to this many rows are broadcast to the fact scan.
BROADCAST_ID_ROWS = 2_000_000


def has_at_most(df: DataFrame, rows: int) -> bool:
    """True when ``df`` has at most ``rows`` rows, counted where they lie."""
    return df.count() <= rows


def to_silver(bronze: DataFrame, keep=()) -> DataFrame:
    """Cast bronze columns to silver types: decimal amount, UTC instant, UTC date.

    Columns named in ``keep`` are carried along after the silver columns.
    """
    ts = F.col("transaction_timestamp").cast("timestamp")
    return bronze.select(
        "transaction_id", "user_id", "merchant_id",
        F.col("amount").cast(S.AMOUNT).alias("amount"),
        "payment_method", "status",
        ts.alias("transaction_timestamp"),
        F.to_date(ts).alias("transaction_date"),
        *keep,
    )


def first_null_column(columns=REQUIRED):
    expr = F.lit(None).cast("string")
    for name in reversed(columns):
        expr = F.when(F.col(name).isNull(), F.lit(name)).otherwise(expr)
    return expr


def conform(bronze: DataFrame, required=REQUIRED) -> tuple[DataFrame, DataFrame]:
    """Split bronze rows into silver-typed rows and a quarantine.

    The quarantine keeps the bronze row and names, in ``reason``, the first
    required column that is null.
    """
    tagged = bronze.withColumn("reason", first_null_column(required))
    good = to_silver(tagged.where(F.col("reason").isNull()))
    bad = tagged.where(F.col("reason").isNotNull())
    return good, bad


def stored_ids_matching(fact: DataFrame, landed: DataFrame, small: bool) -> DataFrame:
    """Distinct stored ids that also occur among the landed rows.

    ``small`` says the landed ids were proven to fit a broadcast.
    """
    landed_ids = landed.select("transaction_id").where(F.col("transaction_id").isNotNull()).distinct()
    stored = fact.select("transaction_id")
    if small:
        landed_ids = F.broadcast(landed_ids)
    return stored.join(landed_ids, "transaction_id", "left_semi").distinct()


def new_transactions(bronze: DataFrame, fact: DataFrame,
                     broadcast_rows: int = BROADCAST_ID_ROWS) -> DataFrame:
    """Landed rows with a non-null id that matches no stored id, every copy kept."""
    landed = bronze.where(F.col("transaction_id").isNotNull())
    small = has_at_most(landed.select("transaction_id").distinct(), broadcast_rows)
    matched = stored_ids_matching(fact, landed, small)
    # The matched ids are a subset of the landed ids, so the same bound holds.
    if small:
        matched = F.broadcast(matched)
    return landed.join(matched, "transaction_id", "left_anti")


def lost_status_updates(bronze: DataFrame, fact: DataFrame) -> DataFrame:
    """Landed rows whose status matches no stored status of their stored id."""
    stored = fact.select("transaction_id", "status").distinct()
    landed = bronze.select("transaction_id", "status", "batch_date").where(F.col("transaction_id").isNotNull())
    in_fact = landed.join(stored.select("transaction_id").distinct(), "transaction_id", "left_semi")
    b, s = in_fact.alias("b"), stored.alias("s")
    lost = b.join(s, (F.col("b.transaction_id") == F.col("s.transaction_id"))
                  & F.col("b.status").eqNullSafe(F.col("s.status")), "left_anti")
    # Greatest batch_date first, then the smallest status (null first).
    latest = F.min(F.struct((-F.unix_date("batch_date")).alias("k"), F.col("status").alias("st"),
                            F.col("batch_date").alias("bd")))
    per_id = lost.groupBy("transaction_id").agg(latest.alias("l"), F.count("*").alias("updates"))
    statuses = (stored.where(F.col("status").isNotNull())
                .groupBy("transaction_id")
                .agg(F.sort_array(F.collect_set("status")).alias("fact_statuses")))
    return (per_id.join(statuses, "transaction_id", "left")
            .select("transaction_id",
                    F.coalesce("fact_statuses", F.array().cast("array<string>")).alias("fact_statuses"),
                    F.col("l.st").alias("latest_status"), F.col("l.bd").alias("latest_batch_date"),
                    "updates"))


def duplicate_ids(fact: DataFrame) -> DataFrame:
    """Ids stored more than once, with how many rows and distinct rows they have."""
    # Whole rows are read only for repeated ids, which are few.
    repeated = fact.groupBy("transaction_id").agg(F.count("*").alias("c")).where(F.col("c") >= 2)
    distinct_rows = (fact.join(repeated.select("transaction_id"), "transaction_id", "left_semi")
                     .groupBy(*S.FACT_COLUMNS).agg(F.count("*").alias("c")))
    return (distinct_rows.groupBy("transaction_id")
            .agg(F.sum("c").alias("rows"), F.count("*").alias("distinct_rows"),
                 F.min("transaction_date").alias("first_date"), F.max("transaction_date").alias("last_date"))
            .where(F.col("rows") >= 2))


def late_landed(bronze: DataFrame, days: int = 1) -> DataFrame:
    """Landed rows that arrived more than ``days`` days after they happened."""
    tx_date = F.to_date("transaction_timestamp")
    return (bronze.where(F.col("transaction_timestamp").isNotNull())
            .select("transaction_id", "batch_date", tx_date.alias("transaction_date"),
                    F.datediff("batch_date", tx_date).alias("days_late"))
            .where(F.col("days_late") > days))


def landed_file_inventory(bronze: DataFrame) -> DataFrame:
    return (bronze.groupBy("source_file")
            .agg(F.min("batch_date").alias("batch_date"),
                 F.count("*").alias("rows"),
                 F.count_distinct("transaction_id").alias("transaction_ids"),
                 F.min("transaction_timestamp").alias("min_time"),
                 F.max("transaction_timestamp").alias("max_time")))


def validation_report(bronze: DataFrame) -> DataFrame:
    """Per landing day, rows breaking silver rules or looking suspect.

    Rows are first grouped on all columns, which both counts repeats (nulls
    equal) and shrinks the data; every other count is a weighted sum over the
    distinct rows, so the report costs one aggregation shuffle plus a tiny one.
    """
    distinct_rows = bronze.groupBy(*S.BRONZE_COLUMNS).agg(F.count("*").alias("c"))

    def count_if(cond):
        return F.sum(F.when(cond, F.col("c")).otherwise(F.lit(0))).cast("long")

    future = F.to_date("transaction_timestamp") > F.col("batch_date")
    known = F.col("status").isin(*KNOWN_STATUSES)
    return (distinct_rows.groupBy("batch_date")
            .agg(F.sum("c").cast("long").alias("rows"),
                 count_if(F.col("transaction_id").isNull()).alias("null_id"),
                 count_if(F.col("user_id").isNull()).alias("null_user"),
                 count_if(F.col("merchant_id").isNull()).alias("null_merchant"),
                 count_if(F.col("transaction_timestamp").isNull()).alias("null_time"),
                 count_if(F.col("amount").isNull()).alias("null_amount"),
                 count_if(F.col("amount") < 0).alias("negative_amount"),
                 count_if(F.col("status").isNull() | ~known).alias("unknown_status"),
                 count_if(future).alias("future_time"),
                 (F.sum("c") - F.count("*")).cast("long").alias("repeated_rows")))


def changed_rows(fact: DataFrame, candidates: DataFrame, broadcast_rows: int = BROADCAST_ID_ROWS) -> DataFrame:
    """The current row of every id that is not stored as exactly that one row.

    The current row is the newest landed candidate, else the stored row;
    ``stored_days`` lists the days that hold the id now.

    Candidates rank by batch_date, then amount (null lowest), then status;
    stored rows rank below every candidate and among themselves by amount then
    status. ``max`` over a struct is an ordinary partial aggregate, so a hot id
    never gathers its rows in one place. Ids that did not land and are stored
    once cannot change; whole rows are read only for the others.
    """
    repeated = fact.groupBy("transaction_id").agg(F.count("*").alias("c")).where(F.col("c") > 1).select("transaction_id")
    touched = candidates.select("transaction_id").union(repeated).distinct()
    if has_at_most(touched, broadcast_rows):
        touched = F.broadcast(touched)
    fact = fact.join(touched, "transaction_id", "left_semi")
    rank_cols = ["amount", "status", "user_id", "merchant_id", "payment_method",
                 "transaction_timestamp", "transaction_date"]
    stored = fact.select("transaction_id", F.lit(0).alias("src"),
                         F.lit(None).cast("date").alias("batch_date"), *rank_cols)
    landed = candidates.select("transaction_id", F.lit(1).alias("src"), "batch_date", *rank_cols)
    best = F.max(F.struct("src", "batch_date", *rank_cols)).alias("b")
    is_stored = F.col("src") == 0
    return (stored.unionByName(landed).groupBy("transaction_id")
            .agg(best, F.count_if(is_stored).alias("copies"),
                 F.max(F.when(is_stored, F.struct(*rank_cols))).alias("s"),
                 F.collect_set(F.when(is_stored, F.col("transaction_date"))).alias("stored_days"))
            .where((F.col("copies") != 1) | ~F.struct(*[F.col(f"b.{c}").alias(c) for c in rank_cols]).eqNullSafe(F.col("s")))
            .select("transaction_id", *[F.col(f"b.{c}").alias(c) for c in rank_cols], "stored_days")
            .select(*S.FACT_COLUMNS, "stored_days"))
