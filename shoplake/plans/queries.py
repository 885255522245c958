"""Named read-only jobs: each reads the shop's tables from a folder and returns a DataFrame.

Every function takes ``(spark, tables_dir)`` first, where ``tables_dir`` holds
one ``<table>.parquet`` per table, and optional keyword parameters with the
shop's defaults. Nothing here collects rows to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.operators import clicks, features, privacy, sessions, transactions
from shoplake.session import use_utc
from shoplake.sources import schemas as S
from shoplake.sources import tables as io

AS_OF = "2026-02-01"
BACKFILL_FIRST = "2026-01-02"
BACKFILL_LAST = "2026-02-01"


def _fact(spark, tables_dir):
    use_utc(spark)
    return io.read_fact_table(spark, tables_dir)


def _clicks(spark, tables_dir):
    use_utc(spark)
    return io.read_click_messages(spark, tables_dir)


def _bronze(spark, tables_dir):
    use_utc(spark)
    return io.read_bronze_table(spark, tables_dir)


def _activity(spark, tables_dir):
    use_utc(spark)
    return io.read_user_activity(spark, tables_dir)


# ---------------------------------------------------------------- fact reports


def duplicate_transaction_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids stored more than once in the fact table, which enforces no key."""
    return transactions.duplicate_ids(_fact(spark, tables_dir))


def recent_transactions(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Fact rows in the 30-day lookback before as_of, with no upper bound."""
    return features.recent_transactions(_fact(spark, tables_dir), as_of)


def read_fact_date_range(spark: SparkSession, tables_dir: str, start=features.lookback_start(AS_OF),
                         end=None) -> DataFrame:
    """Fact rows between start and end; the reader refuses a scan without a start."""
    use_utc(spark)
    return io.read_fact(spark, io.table_path(tables_dir, "fact_transactions"), start, end)


# ---------------------------------------------------------------- features

def orders_per_user(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Distinct transaction ids per user in the lookback, all statuses."""
    tx = features.transaction_summary(features.recent_transactions(_fact(spark, tables_dir), as_of))
    return tx.select("user_id", F.col("orders").cast("long").alias("total_orders_last_30d"))


def spend_per_user(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Exact decimal spend per user in the lookback, without activity fan-out."""
    tx = features.transaction_summary(features.recent_transactions(_fact(spark, tables_dir), as_of))
    return tx.select("user_id", F.col("spend").cast(S.AMOUNT).alias("total_spend_amount"))


def session_seconds_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """120 seconds per counted click in the stored activity counts, per user."""
    return features.session_seconds_per_user(_activity(spark, tables_dir))


def order_recency(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Latest lookback transaction date per user and days from it to as_of."""
    return features.order_recency(_fact(spark, tables_dir), as_of)


def build_churn_features(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """The churn feature view with the many-to-many join's row fan-out kept."""
    return features.user_features(_fact(spark, tables_dir), _activity(spark, tables_dir), as_of, fan_out=True)


def churn_features_true_totals(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """The churn feature view with true per-user spend and session seconds."""
    return features.user_features(_fact(spark, tables_dir), _activity(spark, tables_dir), as_of, fan_out=False)


def active_user_features(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Feature rows of users not labelled churned: the set the model scores."""
    return features.active_users(build_churn_features(spark, tables_dir, as_of))


def churn_training_set(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Key, four model inputs (null spend as 0.0) and label."""
    return features.training_set(build_churn_features(spark, tables_dir, as_of))


def churn_class_weights(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Automatic class weights: rows over label values present times class rows."""
    return features.class_weights(build_churn_features(spark, tables_dir, as_of))


def feature_backfill_daily(spark: SparkSession, tables_dir: str, first=BACKFILL_FIRST,
                           last=BACKFILL_LAST) -> DataFrame:
    """The feature view as of every day in [first, last], for point-in-time history."""
    return features.backfill(_fact(spark, tables_dir), _activity(spark, tables_dir), first, last)


def quiet_recent_customers(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Recent buyers labelled churned, with last order date and true totals."""
    f = features.user_features(_fact(spark, tables_dir), _activity(spark, tables_dir), as_of,
                               fan_out=False, keep_last_date=True)
    return (f.where(F.col("is_churned") == 1)
            .select("user_id", "last_order_date", "days_since_last_order", "total_orders_last_30d",
                    "total_spend_amount"))


def churn_features_from_clicks(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Churn features with activity counted from raw click messages in batch."""
    activity = clicks.message_window_counts(_clicks(spark, tables_dir))
    return features.user_features(_fact(spark, tables_dir), activity, as_of, fan_out=True)


# ---------------------------------------------------------------- clicks

def decode_click_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed valid events, one per message id."""
    return clicks.decode_click_messages(_clicks(spark, tables_dir))


def rejected_click_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message that is not a valid event, with the first reason it fails."""
    return clicks.rejected_messages(_clicks(spark, tables_dir))


def dedupe_click_redeliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per message id: bus redeliveries removed, payloads untouched."""
    return clicks.dedupe_messages(_clicks(spark, tables_dir))


def dedupe_republished_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct valid payload, represented by its earliest copy."""
    return clicks.dedupe_republished(_clicks(spark, tables_dir))


def click_parse_quality_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct messages per publish hour and parse outcome."""
    return clicks.parse_quality_hourly(_clicks(spark, tables_dir))


def click_sliding_window_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid events per user in 5-minute windows sliding by a minute, no lateness cut."""
    return clicks.message_window_counts(_clicks(spark, tables_dir))


def late_click_drops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event and window pairs a stream with 120 s allowed lateness refuses."""
    return clicks.late_drops(clicks.valid_events(_clicks(spark, tables_dir), texts=()))


def clickstream_window_firings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """On-time and per-event late firings of a fire-once-plus-late-panes stream."""
    messages = _clicks(spark, tables_dir)
    return clicks.window_firings(clicks.valid_events(messages, texts=()), tasks=clicks.dedupe_tasks(messages))


def session_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Real session lengths from (user, session id) pairs."""
    return clicks.session_durations(clicks.valid_events(_clicks(spark, tables_dir)))


def attribute_orders_to_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored transaction with the click session that preceded it."""
    return sessions.attribute_orders(_fact(spark, tables_dir), clicks.decode_click_messages(_clicks(spark, tables_dir)))


def checkout_funnel_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily sessions that go from viewing an item to the cart to checkout."""
    return sessions.checkout_funnel(clicks.decode_click_messages(_clicks(spark, tables_dir)))


def events_per_type_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily events and distinct users per exact event type."""
    return clicks.events_per_type_daily(clicks.valid_events(_clicks(spark, tables_dir)))


def daily_active_users_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct clicking users per day."""
    # Copies of a message cannot change a distinct count, so no de-duplication shuffle.
    return clicks.daily_active_users_approx(clicks.valid_events(_clicks(spark, tables_dir), distinct_ids=False))


def click_heavy_hitters_approx(spark: SparkSession, tables_dir: str, support: float = 0.01) -> DataFrame:
    """Users sending at least ``support`` of all click events."""
    return clicks.heavy_hitters(clicks.valid_events(_clicks(spark, tables_dir)), support)


def event_lag_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish delay percentiles and late share of events per publish hour."""
    return clicks.lag_quantiles_hourly(clicks.valid_events(_clicks(spark, tables_dir)))


# ---------------------------------------------------------------- bronze

def read_bronze_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed transaction files read in place with the declared schema."""
    return _bronze(spark, tables_dir)


def conform_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed rows cast to silver types; rows missing a required value are set aside."""
    good, _ = transactions.conform(_bronze(spark, tables_dir))
    return good


def new_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed rows whose id is in no stored fact row: the merge's insert side."""
    return transactions.new_transactions(_bronze(spark, tables_dir), _fact(spark, tables_dir))


def lost_status_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed status changes of stored ids that the insert-only merge drops."""
    return transactions.lost_status_updates(_bronze(spark, tables_dir), _fact(spark, tables_dir))


def late_landed_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed rows that arrived more than a day after they happened."""
    return transactions.late_landed(_bronze(spark, tables_dir))


def landed_file_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, distinct ids and time range of each landed file."""
    return transactions.landed_file_inventory(_bronze(spark, tables_dir))


def bronze_validation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing day, rows breaking silver rules or looking suspect."""
    return transactions.validation_report(_bronze(spark, tables_dir))


# ---------------------------------------------------------------- personal data

def _items(spark, tables_dir):
    use_utc(spark)
    return privacy.text_items(io.read_click_messages(spark, tables_dir), io.read_documents(spark, tables_dir),
                              io.read_pages(spark, tables_dir))


def inspect_pii_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All e-mail, phone and national id findings with position and likelihood."""
    return privacy.inspect(_items(spark, tables_dir))


def likely_pii_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Findings at or above the policy floor LIKELY."""
    return privacy.likely(_items(spark, tables_dir))


def capped_pii_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """At most 100 likely findings per item, the earliest first."""
    return privacy.capped(_items(spark, tables_dir))


def pii_findings_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Findings and items per source, info type and likelihood."""
    return privacy.summary(privacy.inspect(_items(spark, tables_dir)))


def mask_pii_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every item's text with phone numbers and e-mail addresses masked."""
    return privacy.mask(_items(spark, tables_dir))


def mask_click_search_queries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid search events with personal data in the query masked."""
    return privacy.masked_search_events(_clicks(spark, tables_dir))
