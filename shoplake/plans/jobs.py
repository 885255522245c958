"""Named jobs that write tables: merges, layouts, catalog, model and the daily run.

Each job writes under a work folder. By default it takes a fresh folder
under the session's shared checkpoint directory (``spark.checkpoint.dir``),
which every executor can reach; pass ``work_dir`` to run against an existing
lake, for example to rerun a merge on its own result.

``shoplake.sources.lake`` describes the layout of a work folder.
"""

from __future__ import annotations

import uuid
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake.operators import churn, clicks, compaction, features, transactions
from shoplake.plans.queries import AS_OF
from shoplake.session import run_dir, use_utc
from shoplake.sources import schemas as S
from shoplake.sources import tables as io
from shoplake.sources.ids import StoredIds
from shoplake.sources.lake import START, Lake, seed_fact
from shoplake.streaming.merge import merge_landed_rows


def _lake(spark: SparkSession, name: str, work_dir: str | None) -> Lake:
    use_utc(spark)
    return Lake(work_dir or run_dir(spark, name))


# ---------------------------------------------------------------- layouts

def write_fact_partitioned(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Store the fact table by transaction_date, ordered by merchant then user in a day."""
    lake = _lake(spark, "write-fact", work_dir)
    stored = io.read_fact_table(spark, tables_dir).withColumn("batch_date", F.lit(None).cast("date"))
    lake.fact_table(spark).replace_all(stored, f"all-{uuid.uuid4().hex[:12]}")
    return lake.read_fact(spark)


def land_transaction_batch(spark: SparkSession, tables_dir: str, batch_dates=None,
                           work_dir: str | None = None) -> DataFrame:
    """Write landed rows grouped by batch_date; rerunning a day replaces only that day."""
    lake = _lake(spark, "land", work_dir)
    bronze = io.read_bronze_table(spark, tables_dir)
    if batch_dates is not None:
        bronze = bronze.where(F.col("batch_date").isin([io.as_date(d) for d in batch_dates]))
    io.land_bronze(bronze, lake.bronze)
    chosen = io.read_landed(spark, lake.bronze)
    if batch_dates is not None:
        chosen = chosen.where(F.col("batch_date").isin([io.as_date(d) for d in batch_dates]))
    return chosen


# ---------------------------------------------------------------- quarantines

def conform_transactions(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Cast landed rows to silver types; write rows missing a required value to the quarantine.

    Returns the conformed rows. Quarantined rows keep their bronze columns
    and name the first required column that is null in ``reason``.
    """
    lake = _lake(spark, "conform", work_dir)
    good, bad = transactions.conform(io.read_bronze_table(spark, tables_dir))
    io.quarantine(bad, lake.quarantine)
    return good


def rejected_click_messages(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Write every click message that is not a valid event, with its reason, to a quarantine.

    Returns the quarantine as written: one row per rejected message id.
    """
    lake = _lake(spark, "rejects", work_dir)
    clicks.rejected_messages(io.read_click_messages(spark, tables_dir)).write.mode("overwrite").parquet(
        lake.click_rejects)
    return spark.read.schema("message_id long, publish_time timestamp, payload binary, reason string").parquet(
        lake.click_rejects)


def store_click_events(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Store decoded valid click events once, partitioned by UTC event date.

    Reports over clicks can then read typed events by date instead of
    parsing every raw payload again. Within a day, rows are range-partitioned
    and sorted by user, so a reader filtering users skips row groups.
    Returns the stored table.
    """
    lake = _lake(spark, "click-events", work_dir)
    events = (clicks.decode_click_messages(io.read_click_messages(spark, tables_dir))
              .withColumn("event_date", F.to_date("event_time")))
    # Event time ends the range key so that one very active user's day splits.
    (events.repartitionByRange("event_date", "user_id", "event_time")
     .sortWithinPartitions("event_date", "user_id", "event_time")
     .write.mode("overwrite").partitionBy("event_date").parquet(lake.click_events))
    return spark.read.schema(CLICK_EVENTS).parquet(lake.click_events)


CLICK_EVENTS = T.StructType([
    T.StructField("message_id", T.LongType()),
    T.StructField("publish_time", T.TimestampType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("session_id", T.StringType()),
    T.StructField("event_date", T.DateType()),
])


# ---------------------------------------------------------------- merges

def merge_into_fact(spark: SparkSession, bronze: DataFrame, lake: Lake, dedupe_source: bool = False, name: str | None = None) -> int:
    """Insert landed rows whose id the fact table lacks; never update or delete.

    New rows missing a required value go to the quarantine with the column
    name as the reason. Returns the number of inserted rows. The new rows take
    effect all at once, so a merge that stopped halfway is simply run again,
    and a further run inserts nothing. A merge that has a ``name`` is done once: run
    again, it returns what it inserted then. Every copy of a repeated landed row is
    inserted, as the insert-only merge does, unless ``dedupe_source`` collapses
    identical landed rows first.
    """
    table = lake.fact_table(spark)
    if name and name in table.live().loads:
        return table.read(with_load=True).where(F.col("load") == name).count()
    if dedupe_source:
        bronze = bronze.dropDuplicates(S.BRONZE_COLUMNS[:7])
    # Stored ids are matched once; good and bad rows are told apart afterwards.
    staged = run_dir(spark, "merge-stage")
    ids = StoredIds(spark, lake)
    new = transactions.new_transactions(bronze, ids.follow(table) if ids.exists() else table.read())
    new.withColumn("reason", transactions.first_null_column()).write.parquet(staged)
    tagged = spark.read.schema(T.StructType([*S.BRONZE_TRANSACTIONS.fields, S.QUARANTINE_REASON])).parquet(staged)
    io.quarantine(tagged.where(F.col("reason").isNotNull()), lake.quarantine)
    good = tagged.where(F.col("reason").isNull())
    inserted = good.count()
    if inserted:
        rows = transactions.to_silver(good).withColumn("batch_date", F.lit(None).cast("date"))
        table.append(rows, name or f"merge-{uuid.uuid4().hex[:12]}")
    return inserted


def merge_bronze_into_fact(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Merge every landed file into the day-partitioned fact table and return the table."""
    lake = _lake(spark, "merge", work_dir)
    seed_fact(spark, tables_dir, lake)
    merge_into_fact(spark, io.read_bronze_table(spark, tables_dir), lake)
    return lake.read_fact(spark)


def upsert_latest_transaction_status(spark: SparkSession, tables_dir: str,
                                     work_dir: str | None = None) -> DataFrame:
    """Upsert: one current row per id, the newest landed row replacing the stored one.

    Only days whose rows change are rewritten: the days that hold a stored row
    of an id whose current row differs from what is stored, and the days those
    current rows fall on. All of them change at once. Running again on the
    result rewrites nothing.
    """
    lake = _lake(spark, "upsert", work_dir)
    seed_fact(spark, tables_dir, lake)
    table = lake.fact_table(spark)
    seen = table.live()
    fact = table.read(seen)
    landed = (io.read_bronze_table(spark, tables_dir)
              .withColumn("reason", transactions.first_null_column()))
    io.quarantine(landed.where(F.col("reason").isNotNull()), lake.quarantine)
    candidates = transactions.to_silver(landed.where(F.col("reason").isNull()), keep=["batch_date"])

    changes = run_dir(spark, "upsert-changes")
    transactions.changed_rows(fact, candidates).write.parquet(changes)
    changed = spark.read.parquet(changes)
    # The affected days are at most the calendar days the table spans, a
    # bounded list; as literals they prune the fact scan to those folders.
    days = sorted(r["day"] for r in changed.select(
        F.explode(F.array_append("stored_days", F.col("transaction_date"))).alias("day")).distinct().collect())
    if days:
        kept = (fact.where(F.col("transaction_date").isin(days))
                .join(changed.select("transaction_id"), "transaction_id", "left_anti"))
        current = changed.select(*S.FACT_COLUMNS, F.lit(None).cast("date").alias("batch_date"))
        table.rewrite_days(kept.unionByName(current), days, f"upsert-{uuid.uuid4().hex[:12]}", seen)
    return lake.read_fact(spark)


# ---------------------------------------------------------------- model

def _features(spark: SparkSession, fact: DataFrame, activity: DataFrame, as_of, lake: Lake) -> DataFrame:
    """Compute the feature view once per run and read it back from the lake."""
    features.user_features(fact, activity, as_of).write.mode("overwrite").parquet(lake.features)
    return spark.read.schema(S.FEATURES).parquet(lake.features)


def train_churn_model(spark: SparkSession, tables_dir: str, as_of=AS_OF, work_dir: str | None = None,
                      feature_cols=churn.ALL_FEATURES) -> DataFrame:
    """Fit the weighted boosted-tree model, replace the stored one, score training rows."""
    lake = _lake(spark, "train", work_dir)
    f = _features(spark, io.read_fact_table(spark, tables_dir), io.read_user_activity(spark, tables_dir),
                  as_of, lake)
    model = churn.fit(f, feature_cols)
    churn.save(model, lake.model)
    scored = churn.score(churn.load(lake.model), f, feature_cols)
    return scored.select("user_id", "is_churned", "churn_probability", "predicted_is_churned")


def evaluate_churn_model(spark: SparkSession, tables_dir: str, as_of=AS_OF, work_dir: str | None = None,
                         feature_cols=churn.ALL_FEATURES) -> DataFrame:
    """Metrics of the model trained without the held-out fifth of users."""
    lake = _lake(spark, "evaluate", work_dir)
    f = _features(spark, io.read_fact_table(spark, tables_dir), io.read_user_activity(spark, tables_dir),
                  as_of, lake)
    return churn.evaluate(spark, f, feature_cols)


def churn_model_without_recency(spark: SparkSession, tables_dir: str, as_of=AS_OF,
                                work_dir: str | None = None) -> DataFrame:
    """Evaluate the model on behaviour alone: orders, spend and session seconds."""
    return evaluate_churn_model(spark, tables_dir, as_of, work_dir, churn.BEHAVIOUR_FEATURES)


def score_active_users(spark: SparkSession, tables_dir: str, as_of=AS_OF, now=None,
                       work_dir: str | None = None) -> DataFrame:
    """Score not-churned feature users with the stored model; replace the predictions.

    Trains and stores a model first when the lake has none.
    """
    lake = _lake(spark, "score", work_dir)
    f = _features(spark, io.read_fact_table(spark, tables_dir), io.read_user_activity(spark, tables_dir),
                  as_of, lake)
    if not io.exists(spark, lake.model):
        churn.save(churn.fit(f), lake.model)
    return _score_and_write(spark, f, lake, now)


def _score_and_write(spark, f, lake, now):
    scored = churn.score(churn.load(lake.model), features.active_users(f))
    stamp = F.lit(now).cast("timestamp") if now is not None else F.current_timestamp()
    io.write_predictions(scored, lake.predictions, stamp)
    return io.read_predictions(spark, lake.predictions)


STEPS = ("merge", "features", "train", "evaluate", "score")
RUN_RECORD = "step_number int, step string, attempt int, rows_written long, finished_at timestamp"


def _run_steps(spark: SparkSession, tables_dir: str, lake: Lake, as_of, now=None, until: str = STEPS[-1]) -> DataFrame:
    """Do the steps of a day's run that no earlier attempt finished, up to ``until``; returns the run's record.

    Each finished step leaves a row in the record. A finished run is only scored
    again, with the new run time.
    """
    as_of = io.as_date(as_of)
    folder = f"{lake.runs}/as_of={as_of}"
    features_path = f"{folder}/features"

    def record() -> DataFrame:
        return spark.read.schema(RUN_RECORD).parquet(f"{folder}/steps/*") if io.exists(spark, f"{folder}/steps") else spark.createDataFrame([], RUN_RECORD)

    done = {r["step"] for r in record().collect()} - ({"score"} if until == "score" else set())
    spark.range(1).select(F.current_timestamp().alias("started_at")).write.mode("append").parquet(f"{folder}/attempts")
    attempt = spark.read.schema("started_at timestamp").parquet(f"{folder}/attempts").count()

    def merge() -> int:
        seed_fact(spark, tables_dir, lake)
        return merge_into_fact(spark, io.read_bronze_table(spark, tables_dir), lake, name=f"daily-{as_of}")

    def build() -> int:
        rows = features.user_features(lake.read_fact(spark), io.read_user_activity(spark, tables_dir), as_of)
        rows.write.mode("overwrite").parquet(features_path)
        return f().count()

    def f() -> DataFrame:
        return spark.read.schema(S.FEATURES).parquet(features_path)

    def train() -> int:
        churn.save(churn.fit(f()), lake.model)
        return 0

    def evaluate() -> int:
        churn.evaluate(spark, f()).write.mode("overwrite").parquet(f"{lake.metrics}/as_of={as_of}")
        return 1

    def score() -> int:
        return _score_and_write(spark, f(), lake, now).count()

    for number, (name, step) in enumerate(zip(STEPS, (merge, build, train, evaluate, score), strict=True), 1):
        if name not in done:
            row = spark.createDataFrame([(number, name, attempt, step())], "step_number int, step string, attempt int, rows_written long")
            row.withColumn("finished_at", F.current_timestamp()).coalesce(1).write.mode("overwrite").parquet(f"{folder}/steps/{number}")
        if name == until:
            break
    return record()


def daily_refresh(spark: SparkSession, tables_dir: str, as_of=AS_OF, now=None,
                  work_dir: str | None = None) -> DataFrame:
    """Merge, rebuild features, retrain, evaluate and score, in that order.

    A run that stopped goes on at its first unfinished step when it is started
    again. Metrics are recorded, one row per run date, but never stop the
    scoring. Returns the predictions table written by this run.
    """
    lake = _lake(spark, "daily", work_dir)
    if work_dir:
        # A lake that lives on gets an index of its ids, which later merges read instead of the fact table.
        seed_fact(spark, tables_dir, lake)
        StoredIds(spark, lake).follow(lake.fact_table(spark))
    _run_steps(spark, tables_dir, lake, as_of, now)
    return io.read_predictions(spark, lake.predictions)


def resume_interrupted_refresh(spark: SparkSession, tables_dir: str, as_of=AS_OF, stop_after: str = "train",
                               work_dir: str | None = None) -> DataFrame:
    """A daily run in two attempts, the first of which ends after the step ``stop_after``.

    Returns the run's record: which attempt finished each step, and what it wrote.
    """
    lake = _lake(spark, "resumed", work_dir)
    _run_steps(spark, tables_dir, lake, as_of, until=stop_after)
    return _run_steps(spark, tables_dir, lake, as_of)


HISTORY_DATES = tuple(f"2026-01-{day}" for day in range(26, 32)) + (AS_OF,)


def churn_metrics_history(spark: SparkSession, tables_dir: str, run_dates=HISTORY_DATES,
                          work_dir: str | None = None) -> DataFrame:
    """Run merge, features and evaluation for each date in order and keep every run's metrics.

    A run sees what had landed before its date. Its row has a partition of its
    own, so running a date again replaces that row and no other.
    """
    lake = _lake(spark, "metrics-history", work_dir)
    seed_fact(spark, tables_dir, lake)
    bronze, activity = io.read_bronze_table(spark, tables_dir), io.read_user_activity(spark, tables_dir)
    for as_of in map(io.as_date, run_dates):
        merge_into_fact(spark, bronze.where(F.col("batch_date") < F.lit(as_of)), lake)
        f = _features(spark, lake.read_fact(spark), activity, as_of, lake)
        (churn.evaluate(spark, f)
         .select(F.current_timestamp().alias("evaluated_at"), F.lit(f.count()).cast("long").alias("feature_users"), "*")
         .write.mode("overwrite").parquet(f"{lake.metrics_history}/as_of={as_of}"))
    schema = T.StructType([T.StructField("evaluated_at", T.TimestampType()), T.StructField("feature_users", T.LongType()),
                           *churn.METRICS_SCHEMA.fields, T.StructField("as_of", T.DateType())])
    history = spark.read.schema(schema).parquet(lake.metrics_history)
    return history.select("as_of", *[c for c in history.columns if c != "as_of"])


def _snapshot(fact: DataFrame, activity: DataFrame, day) -> DataFrame:
    """The feature view as it stood when ``day`` began."""
    known = activity.where(F.col("processed_at") < F.lit(day).cast("timestamp"))
    return features.user_features(fact.where(F.col("transaction_date") < F.lit(day)), known, day)


def _with_outcome(users: DataFrame, fact: DataFrame, first, last, name: str) -> DataFrame:
    """Add ``name``: 1 for users without a transaction from ``first`` to ``last``, else 0."""
    buyers = (fact.where(F.col("transaction_date").between(F.lit(first), F.lit(last)))
              .select("user_id").distinct().withColumn("bought", F.lit(True)))
    return (users.join(buyers, "user_id", "left")
            .withColumn(name, F.when(F.col("bought"), 0).otherwise(1).cast("long")).drop("bought"))


def backtest_churn_predictions(spark: SparkSession, tables_dir: str, as_of="2026-01-08",
                               work_dir: str | None = None) -> DataFrame:
    """Predictions made from what was known on a past date, beside what the customers did next.

    Stores precision, recall and ROC AUC against the outcome with the lake's metrics.
    """
    lake = _lake(spark, "backtest", work_dir)
    day = io.as_date(as_of)
    fact = io.read_fact_table(spark, tables_dir)
    _snapshot(fact, io.read_user_activity(spark, tables_dir), day).write.mode("overwrite").parquet(lake.features)
    f = spark.read.schema(S.FEATURES).parquet(lake.features)
    scored = churn.score(churn.fit(f), features.active_users(f)).drop(churn.LABEL)
    judged = _with_outcome(scored, fact, day, day + timedelta(days=features.IDLE_DAYS), "churned_later")
    (churn.metrics(spark, judged.withColumn(churn.LABEL, F.col("churned_later")), False)
     .select("precision", "recall", "roc_auc", "eval_rows").write.mode("overwrite").parquet(f"{lake.metrics}_backtest"))
    return judged.select("user_id", "churn_probability", "predicted_is_churned", "churned_later")


def forecast_future_churn(spark: SparkSession, tables_dir: str, as_of="2026-01-24",
                          work_dir: str | None = None) -> DataFrame:
    """Chance that each active customer stops buying, learnt from who did after an earlier date.

    The model learns from the customers who were active 16 days before
    ``as_of`` and is stored apart from the daily run's model.
    """
    lake = _lake(spark, "forecast", work_dir)
    day = io.as_date(as_of)
    earlier = day - timedelta(days=features.IDLE_DAYS + 1)
    fact, activity = io.read_fact_table(spark, tables_dir), io.read_user_activity(spark, tables_dir)
    past = features.active_users(_snapshot(fact, activity, earlier)).drop(churn.LABEL)
    (_with_outcome(past, fact, earlier, day - timedelta(days=1), churn.LABEL)
     .write.mode("overwrite").parquet(lake.features))
    churn.save(churn.fit(spark.read.parquet(lake.features)), lake.forecast_model)
    today = features.active_users(_snapshot(fact, activity, day))
    return (churn.score(churn.load(lake.forecast_model), today)
            .select("user_id", "churn_probability", F.col("predicted_is_churned").alias("predicted_churn")))


# ---------------------------------------------------------------- outbox

def publish_click_events(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Encode valid events as JSON messages and write them to a message outbox."""
    lake = _lake(spark, "publish", work_dir)
    encoded = clicks.encode_events(clicks.valid_events(io.read_click_messages(spark, tables_dir)))
    io.publish_events(encoded, lake.published)
    return spark.read.schema("message_id long, value string").json(lake.published)


# ---------------------------------------------------------------- upkeep

def compact_fact_table(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Merge the landed days one by one, then compact the fact table; files of each date before and after."""
    lake = _lake(spark, "compact", work_dir)
    table = lake.fact_table(spark)
    table.append(io.read_fact_table(spark, tables_dir).withColumn("batch_date", F.lit(None).cast("date")), START)
    bronze = io.read_bronze_table(spark, tables_dir)
    for day in sorted(r["batch_date"] for r in bronze.select("batch_date").distinct().collect()):
        merge_landed_rows(spark, bronze.where(F.col("batch_date") == F.lit(day)), lake, f"landed-{day}")
    before = compaction.files_per_day(table).select("transaction_date", "loads", F.col("files").alias("files_before"))
    # Kept before the files change.
    counted = run_dir(spark, "compact-files")
    before.write.parquet(counted)
    compaction.compact(table)
    after = compaction.files_per_day(table).select("transaction_date", "rows", F.col("files").alias("files_after"))
    return after.join(spark.read.parquet(counted), "transaction_date").select("transaction_date", "rows", "loads", "files_before", "files_after")
