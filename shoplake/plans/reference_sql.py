"""Reference SQL for DuckDB, one statement per query that plain SQL can state.

Each statement reads the shop's tables as views named after them and is
written in a different shape from the Spark job where one exists, so that the
two check each other: the feature view joins before it aggregates, windows
come from a cross join with the five slide offsets, and so on. Times are read
in UTC.
"""

from __future__ import annotations

AS_OF = "DATE '2026-02-01'"
LOOKBACK = f"({AS_OF} - 30)"

MERCHANT_DAILY_REVENUE_SQL = """
SELECT transaction_date, merchant_id,
       COUNT(DISTINCT transaction_id) AS orders,
       SUM(amount) AS revenue
FROM fact_transactions
WHERE upper(trim(status)) = 'COMPLETED'
GROUP BY transaction_date, merchant_id
"""

PAYMENT_METHOD_MIX_SQL = """
WITH per_method AS (
  SELECT transaction_date, payment_method, COUNT(*) AS rows, SUM(amount) AS amount
  FROM fact_transactions GROUP BY transaction_date, payment_method),
per_day AS (
  SELECT transaction_date, COUNT(*) AS day_rows FROM fact_transactions GROUP BY transaction_date)
SELECT m.transaction_date, m.payment_method, m.rows, m.amount,
       m.rows::DOUBLE / d.day_rows AS share
FROM per_method m JOIN per_day d USING (transaction_date)
"""

TRANSACTION_STATUS_DAILY_SQL = """
SELECT transaction_date, status, COUNT(*) AS rows, COUNT(DISTINCT transaction_id) AS transactions
FROM fact_transactions GROUP BY transaction_date, status
"""

TOP_MERCHANTS_BY_SPEND_SQL = """
WITH monthly AS (
  SELECT date_trunc('month', transaction_date)::DATE AS month, merchant_id, SUM(amount) AS spend
  FROM fact_transactions WHERE amount IS NOT NULL GROUP BY 1, 2),
ranked AS (
  SELECT month, merchant_id, spend,
         (SELECT COUNT(*) FROM monthly o WHERE o.month = m.month
            AND (o.spend > m.spend OR (o.spend = m.spend AND o.merchant_id < m.merchant_id))) + 1 AS rank
  FROM monthly m)
SELECT month, rank::INTEGER AS rank, merchant_id, spend FROM ranked WHERE rank <= 10
"""

ACTIVITY_DAILY_ROLLUP_SQL = """
SELECT user_id, CAST(processed_at AT TIME ZONE 'UTC' AS DATE) AS processed_date,
       COUNT(*) AS window_rows, CAST(SUM(event_count) AS BIGINT) AS events
FROM user_activity GROUP BY 1, 2
"""

SESSION_SECONDS_PER_USER_SQL = """
SELECT user_id, CAST(120 * SUM(event_count) AS BIGINT) AS session_seconds FROM user_activity GROUP BY user_id
"""

RECENT_TRANSACTIONS_SQL = f"""
SELECT * FROM fact_transactions WHERE transaction_date >= {LOOKBACK}
"""

READ_FACT_DATE_RANGE_SQL = f"""
SELECT * FROM fact_transactions WHERE transaction_date >= {LOOKBACK}
"""

ORDERS_PER_USER_SQL = f"""
SELECT user_id, COUNT(DISTINCT transaction_id) AS total_orders_last_30d
FROM fact_transactions WHERE transaction_date >= {LOOKBACK} GROUP BY user_id
"""

SPEND_PER_USER_SQL = f"""
SELECT user_id, SUM(amount) AS total_spend_amount
FROM fact_transactions WHERE transaction_date >= {LOOKBACK} GROUP BY user_id
"""

ORDER_RECENCY_SQL = f"""
SELECT user_id, MAX(transaction_date) AS last_order_date,
       {AS_OF} - MAX(transaction_date) AS days_since_last_order
FROM fact_transactions WHERE transaction_date >= {LOOKBACK} GROUP BY user_id
"""

CHURN_FEATURES_TRUE_TOTALS_SQL = f"""
WITH tx AS (
  SELECT user_id, COUNT(DISTINCT transaction_id) AS orders, SUM(amount) AS spend,
         MAX(transaction_date) AS last_date
  FROM fact_transactions WHERE transaction_date >= {LOOKBACK} GROUP BY user_id),
act AS (SELECT user_id, SUM(event_count) AS s FROM user_activity GROUP BY user_id)
SELECT tx.user_id, tx.orders AS total_orders_last_30d, tx.spend AS total_spend_amount,
       CAST(COALESCE(120 * act.s, 0) AS BIGINT) AS avg_session_duration_seconds,
       {AS_OF} - tx.last_date AS days_since_last_order,
       CAST(CASE WHEN {AS_OF} - tx.last_date > 15 THEN 1 ELSE 0 END AS BIGINT) AS is_churned
FROM tx LEFT JOIN act USING (user_id)
"""

QUIET_RECENT_CUSTOMERS_SQL = f"""
SELECT user_id, MAX(transaction_date) AS last_order_date,
       {AS_OF} - MAX(transaction_date) AS days_since_last_order,
       COUNT(DISTINCT transaction_id) AS total_orders_last_30d,
       SUM(amount) AS total_spend_amount
FROM fact_transactions WHERE transaction_date >= {LOOKBACK}
GROUP BY user_id HAVING {AS_OF} - MAX(transaction_date) > 15
"""

# The view repeated for every as_of date, each with its own lookback.
FEATURE_BACKFILL_DAILY_SQL = """
WITH days AS (
  SELECT CAST(d AS DATE) AS as_of FROM range(DATE '2026-01-02', DATE '2026-02-02', INTERVAL 1 DAY) r(d)),
act AS (SELECT user_id, COUNT(*) AS m, SUM(event_count) AS s FROM user_activity GROUP BY user_id),
tx AS (
  SELECT d.as_of, t.user_id, COUNT(*) AS n, COUNT(DISTINCT t.transaction_id) AS orders,
         SUM(t.amount) AS spend, MAX(t.transaction_date) AS last_date
  FROM days d JOIN fact_transactions t ON t.transaction_date >= d.as_of - 30
  GROUP BY d.as_of, t.user_id)
SELECT tx.as_of, tx.user_id, tx.orders AS total_orders_last_30d,
       tx.spend * GREATEST(COALESCE(act.m, 0), 1) AS total_spend_amount,
       CAST(CASE WHEN act.m IS NULL THEN 0 ELSE 120 * act.s * tx.n END AS BIGINT) AS avg_session_duration_seconds,
       tx.as_of - tx.last_date AS days_since_last_order,
       CAST(CASE WHEN tx.as_of - tx.last_date > 15 THEN 1 ELSE 0 END AS BIGINT) AS is_churned
FROM tx LEFT JOIN act USING (user_id)
"""

DUPLICATE_TRANSACTION_IDS_SQL = """
WITH d AS (SELECT DISTINCT * FROM fact_transactions)
SELECT f.transaction_id, f.rows, x.distinct_rows, f.first_date, f.last_date
FROM (SELECT transaction_id, COUNT(*) AS rows, MIN(transaction_date) AS first_date,
             MAX(transaction_date) AS last_date
      FROM fact_transactions GROUP BY transaction_id HAVING COUNT(*) >= 2) f
JOIN (SELECT transaction_id, COUNT(*) AS distinct_rows FROM d GROUP BY transaction_id) x
  USING (transaction_id)
"""

READ_BRONZE_TRANSACTIONS_SQL = """
SELECT transaction_id, user_id, merchant_id, amount, payment_method, status,
       transaction_timestamp, batch_date, source_file
FROM bronze_transactions
"""

CONFORM_TRANSACTIONS_SQL = """
SELECT transaction_id, user_id, merchant_id, CAST(amount AS DECIMAL(38,9)) AS amount,
       payment_method, status, transaction_timestamp AT TIME ZONE 'UTC' AS transaction_timestamp,
       CAST(transaction_timestamp AS DATE) AS transaction_date
FROM bronze_transactions
WHERE transaction_id IS NOT NULL AND user_id IS NOT NULL AND merchant_id IS NOT NULL
  AND transaction_timestamp IS NOT NULL
"""

NEW_TRANSACTIONS_SQL = """
SELECT b.* FROM bronze_transactions b
WHERE b.transaction_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM fact_transactions f WHERE f.transaction_id = b.transaction_id)
"""

MERGE_BRONZE_INTO_FACT_SQL = f"""
SELECT transaction_id, user_id, merchant_id, amount, payment_method, status,
       transaction_timestamp, transaction_date FROM fact_transactions
UNION ALL
SELECT transaction_id, user_id, merchant_id, amount, payment_method, status,
       transaction_timestamp, transaction_date FROM ({CONFORM_TRANSACTIONS_SQL}) c
WHERE NOT EXISTS (SELECT 1 FROM fact_transactions f WHERE f.transaction_id = c.transaction_id)
"""

USER_DAILY_TOTALS_SQL = """
WITH landed AS (
  SELECT *, MIN(batch_date) OVER (PARTITION BY transaction_id) AS first_day FROM bronze_transactions b
  WHERE transaction_id IS NOT NULL AND user_id IS NOT NULL AND merchant_id IS NOT NULL AND transaction_timestamp IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM fact_transactions f WHERE f.transaction_id = b.transaction_id)),
bought AS (
  SELECT user_id, transaction_id, amount, transaction_date AS day FROM fact_transactions
  UNION ALL
  SELECT user_id, transaction_id, CAST(amount AS DECIMAL(38,9)), CAST(transaction_timestamp AS DATE) FROM landed WHERE batch_date = first_day),
t AS (SELECT user_id, day, COUNT(*) AS n, COUNT(DISTINCT transaction_id) AS orders, SUM(amount) AS spend FROM bought GROUP BY ALL),
a AS (SELECT user_id, CAST(processed_at AT TIME ZONE 'UTC' AS DATE) AS day, COUNT(*) AS m, SUM(event_count) AS s FROM user_activity GROUP BY ALL)
SELECT user_id, day, COALESCE(n, 0) AS transaction_rows, COALESCE(orders, 0) AS orders, CAST(spend AS DECIMAL(38,9)) AS spend,
       COALESCE(m, 0) AS activity_rows, CAST(COALESCE(s, 0) AS BIGINT) AS events
FROM t FULL JOIN a USING (user_id, day)
"""

WRITE_FACT_PARTITIONED_SQL = """
SELECT * FROM fact_transactions
"""

LAND_TRANSACTION_BATCH_SQL = READ_BRONZE_TRANSACTIONS_SQL

LATE_LANDED_TRANSACTIONS_SQL = """
SELECT transaction_id, batch_date, CAST(transaction_timestamp AS DATE) AS transaction_date,
       CAST(batch_date - CAST(transaction_timestamp AS DATE) AS INTEGER) AS days_late
FROM bronze_transactions
WHERE transaction_timestamp IS NOT NULL AND batch_date - CAST(transaction_timestamp AS DATE) > 1
"""

LANDED_FILE_INVENTORY_SQL = """
SELECT source_file, MIN(batch_date) AS batch_date, COUNT(*) AS rows,
       COUNT(DISTINCT transaction_id) AS transaction_ids,
       MIN(transaction_timestamp) AS min_time, MAX(transaction_timestamp) AS max_time
FROM bronze_transactions GROUP BY source_file
"""

BRONZE_VALIDATION_REPORT_SQL = """
WITH base AS (
  SELECT batch_date, COUNT(*) AS rows,
         COUNT(*) FILTER (WHERE transaction_id IS NULL) AS null_id,
         COUNT(*) FILTER (WHERE user_id IS NULL) AS null_user,
         COUNT(*) FILTER (WHERE merchant_id IS NULL) AS null_merchant,
         COUNT(*) FILTER (WHERE transaction_timestamp IS NULL) AS null_time,
         COUNT(*) FILTER (WHERE amount IS NULL) AS null_amount,
         COUNT(*) FILTER (WHERE amount < 0) AS negative_amount,
         COUNT(*) FILTER (WHERE status IS NULL OR status NOT IN ('COMPLETED', 'FAILED', 'PENDING')) AS unknown_status,
         COUNT(*) FILTER (WHERE CAST(transaction_timestamp AS DATE) > batch_date) AS future_time
  FROM bronze_transactions GROUP BY batch_date),
d AS (SELECT batch_date, COUNT(*) AS distinct_rows FROM (SELECT DISTINCT * FROM bronze_transactions) GROUP BY batch_date)
SELECT base.*, base.rows - d.distinct_rows AS repeated_rows FROM base JOIN d USING (batch_date)
"""

LOST_STATUS_UPDATES_SQL = """
WITH lost AS (
  SELECT b.transaction_id, b.status, b.batch_date FROM bronze_transactions b
  WHERE EXISTS (SELECT 1 FROM fact_transactions f WHERE f.transaction_id = b.transaction_id)
    AND NOT EXISTS (SELECT 1 FROM fact_transactions f
                    WHERE f.transaction_id = b.transaction_id AND f.status IS NOT DISTINCT FROM b.status)),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY batch_date DESC, status ASC NULLS FIRST) AS rn,
         COUNT(*) OVER (PARTITION BY transaction_id) AS updates
  FROM lost)
SELECT r.transaction_id,
       COALESCE((SELECT list_sort(list(DISTINCT f.status)) FROM fact_transactions f
                 WHERE f.transaction_id = r.transaction_id AND f.status IS NOT NULL), []::VARCHAR[]) AS fact_statuses,
       r.status AS latest_status, r.batch_date AS latest_batch_date, r.updates
FROM ranked r WHERE rn = 1
"""

UPSERT_LATEST_TRANSACTION_STATUS_SQL = """
WITH allrows AS (
  SELECT transaction_id, user_id, merchant_id, amount, payment_method, status, transaction_timestamp,
         transaction_date, NULL::DATE AS batch_date, 0 AS src FROM fact_transactions
  UNION ALL
  SELECT transaction_id, user_id, merchant_id, CAST(amount AS DECIMAL(38,9)), payment_method, status,
         transaction_timestamp AT TIME ZONE 'UTC', CAST(transaction_timestamp AS DATE), batch_date, 1
  FROM bronze_transactions
  WHERE transaction_id IS NOT NULL AND user_id IS NOT NULL AND merchant_id IS NOT NULL
    AND transaction_timestamp IS NOT NULL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY src DESC, batch_date DESC NULLS LAST,
                               amount DESC NULLS LAST, status DESC NULLS LAST, user_id DESC, merchant_id DESC,
                               payment_method DESC NULLS LAST, transaction_timestamp DESC) AS rn
  FROM allrows)
SELECT transaction_id, user_id, merchant_id, amount, payment_method, status, transaction_timestamp,
       transaction_date FROM ranked WHERE rn = 1
"""

DISCOVER_RAW_TRANSACTION_FILES_SQL = """
SELECT object_name, size_bytes, content_type, updated_at, 'transactions/*.parquet' AS matched_pattern
FROM bucket_objects WHERE regexp_full_match(object_name, 'transactions/[^/]*\\.parquet')
"""


# Valid and rejected click messages, one row per message id, decoded with
# DuckDB's JSON functions (``decode`` fails on bytes that are not UTF-8).
CLICK_DECODED_CTE = r"""
msgs AS (SELECT DISTINCT message_id, publish_time, payload FROM click_messages),
txt AS (SELECT message_id, publish_time, payload, try(decode(payload)) AS s FROM msgs),
obj AS (
  SELECT *, COALESCE(try(json_type(s)) = 'OBJECT' AND json_valid(s), false) AS is_obj FROM txt),
typed AS (
  SELECT *,
    CASE WHEN is_obj THEN try(json_type(s, '$.user_id')) END AS uid_t,
    CASE WHEN is_obj THEN try(json_type(s, '$.timestamp')) END AS ts_t,
    CASE WHEN is_obj AND try(json_type(s, '$.timestamp')) = 'VARCHAR' THEN try(json_extract_string(s, '$.timestamp')) END AS ts_s
  FROM obj),
timed AS (
  SELECT *,
    COALESCE(
      CASE WHEN regexp_full_match(ts_s, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?(Z|[+-][0-9]{2}:[0-9]{2})?')
           THEN CASE WHEN regexp_matches(ts_s, '(Z|[+-][0-9]{2}:[0-9]{2})$') THEN TRY_CAST(ts_s AS TIMESTAMPTZ)
                     ELSE timezone('UTC', TRY_CAST(ts_s AS TIMESTAMP)) END END,
      CASE WHEN regexp_full_match(ts_s, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
                AND TRY_CAST(trim(ts_s) AS DECIMAL(38,9)) >= -62135596800
                AND TRY_CAST(trim(ts_s) AS DECIMAL(38,9)) < 253402300800
           THEN timezone('UTC', make_timestamp(CAST(round(TRY_CAST(trim(ts_s) AS DECIMAL(38,9)) * 1000000) AS BIGINT))) END
    ) AS t
  FROM typed),
decoded AS (
  SELECT message_id, publish_time, payload, s,
    CASE WHEN s IS NULL THEN 'bad_encoding'
         WHEN NOT is_obj THEN 'bad_json'
         WHEN uid_t IS NULL OR ts_t IS NULL THEN 'missing_field'
         WHEN uid_t <> 'VARCHAR' OR ts_t = 'NULL' THEN 'null_field'
         WHEN t IS NULL THEN 'bad_timestamp' END AS reason,
    CASE WHEN is_obj THEN try(json_extract_string(s, '$.user_id')) END AS user_id, t AS event_time,
    CASE WHEN is_obj AND try(json_type(s, '$.event_type')) = 'VARCHAR' THEN try(json_extract_string(s, '$.event_type')) END AS event_type,
    CASE WHEN is_obj AND try(json_type(s, '$.session_id')) = 'VARCHAR' THEN try(json_extract_string(s, '$.session_id')) END AS session_id
  FROM timed),
events AS (
  SELECT message_id, publish_time, user_id, event_time, event_type, session_id,
         event_time AT TIME ZONE 'UTC' AS et, publish_time AT TIME ZONE 'UTC' AS pt
  FROM decoded WHERE reason IS NULL),
pairs AS (
  SELECT e.*, date_trunc('minute', et) - k * INTERVAL 1 MINUTE AS ws
  FROM events e CROSS JOIN range(5) r(k))
"""

DECODE_CLICK_MESSAGES_SQL = f"""
WITH {CLICK_DECODED_CTE}
SELECT message_id, publish_time, user_id, event_time, event_type, session_id FROM events
"""

STORE_CLICK_EVENTS_SQL = f"""
WITH {CLICK_DECODED_CTE}
SELECT message_id, publish_time, user_id, event_time, event_type, session_id, CAST(et AS DATE) AS event_date
FROM events
"""

REJECTED_CLICK_MESSAGES_SQL = f"""
WITH {CLICK_DECODED_CTE}
SELECT message_id, publish_time, payload, reason FROM decoded WHERE reason IS NOT NULL
"""

DEDUPE_CLICK_REDELIVERIES_SQL = """
SELECT DISTINCT message_id, publish_time, payload FROM click_messages
"""

CLICK_PARSE_QUALITY_HOURLY_SQL = f"""
WITH {CLICK_DECODED_CTE}
SELECT timezone('UTC', date_trunc('hour', publish_time AT TIME ZONE 'UTC')) AS publish_hour,
       COALESCE(reason, 'valid') AS outcome, COUNT(*) AS messages
FROM decoded GROUP BY 1, 2
"""

CLICK_SLIDING_WINDOW_COUNTS_SQL = f"""
WITH {CLICK_DECODED_CTE}
SELECT user_id, timezone('UTC', ws) AS window_start, timezone('UTC', ws + INTERVAL 5 MINUTE) AS window_end,
       COUNT(*) AS event_count
FROM pairs GROUP BY user_id, ws
"""

LATE_CLICK_DROPS_SQL = f"""
WITH {CLICK_DECODED_CTE}
SELECT message_id, user_id, event_time, publish_time, timezone('UTC', ws) AS window_start,
       timezone('UTC', ws + INTERVAL 5 MINUTE) AS window_end
FROM pairs WHERE pt >= ws + INTERVAL 5 MINUTE + INTERVAL 120 SECOND
"""

REALTIME_ACTIVE_USERS_STREAM_SQL = f"""
WITH {CLICK_DECODED_CTE},
last_publish AS (SELECT MAX(publish_time AT TIME ZONE 'UTC') AS p FROM click_messages),
counted AS (
  SELECT user_id, date_trunc('minute', et) AS ms FROM events
  WHERE pt < date_trunc('minute', et) + INTERVAL 180 SECOND)
SELECT timezone('UTC', ms) AS minute_start, COUNT(DISTINCT user_id) AS users, COUNT(*) AS events
FROM counted WHERE ms + INTERVAL 180 SECOND <= (SELECT p FROM last_publish)
GROUP BY ms
"""

SESSION_DURATIONS_SQL = f"""
WITH {CLICK_DECODED_CTE}
SELECT user_id, session_id, COUNT(*) AS events, MIN(event_time) AS first_event_time,
       MAX(event_time) AS last_event_time,
       CAST(epoch_us(MAX(event_time)) - epoch_us(MIN(event_time)) AS DOUBLE) / 1000000 AS duration_seconds
FROM events WHERE session_id IS NOT NULL GROUP BY user_id, session_id
"""

EVENTS_PER_TYPE_DAILY_SQL = f"""
WITH {CLICK_DECODED_CTE}
SELECT CAST(et AS DATE) AS event_date, event_type, COUNT(*) AS events, COUNT(DISTINCT user_id) AS users
FROM events GROUP BY 1, 2
"""

CLICK_HEAVY_HITTERS_APPROX_SQL = f"""
WITH {CLICK_DECODED_CTE},
per_user AS (SELECT user_id, COUNT(*) AS n FROM events GROUP BY user_id)
SELECT user_id, n / (SELECT COUNT(*) FROM events) AS share_estimate
FROM per_user WHERE n / (SELECT COUNT(*) FROM events) >= 0.01
"""

DEDUPE_REPUBLISHED_EVENTS_SQL = f"""
WITH {CLICK_DECODED_CTE},
valid AS (SELECT d.* FROM decoded d WHERE reason IS NULL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY payload ORDER BY publish_time, message_id) AS rn,
         COUNT(*) OVER (PARTITION BY payload) AS copies
  FROM valid)
SELECT message_id, publish_time, user_id, event_time, copies FROM ranked WHERE rn = 1
"""


def reference_sql() -> dict[str, str]:
    """Query name to DuckDB SQL, for the queries whose result SQL can state."""
    return {
        "session_seconds_per_user": SESSION_SECONDS_PER_USER_SQL,
        "recent_transactions": RECENT_TRANSACTIONS_SQL,
        "read_fact_date_range": READ_FACT_DATE_RANGE_SQL,
        "orders_per_user": ORDERS_PER_USER_SQL,
        "spend_per_user": SPEND_PER_USER_SQL,
        "order_recency": ORDER_RECENCY_SQL,
        "churn_features_true_totals": CHURN_FEATURES_TRUE_TOTALS_SQL,
        "quiet_recent_customers": QUIET_RECENT_CUSTOMERS_SQL,
        "feature_backfill_daily": FEATURE_BACKFILL_DAILY_SQL,
        "duplicate_transaction_ids": DUPLICATE_TRANSACTION_IDS_SQL,
        "read_bronze_transactions": READ_BRONZE_TRANSACTIONS_SQL,
        "conform_transactions": CONFORM_TRANSACTIONS_SQL,
        "new_transactions": NEW_TRANSACTIONS_SQL,
        "merge_bronze_into_fact": MERGE_BRONZE_INTO_FACT_SQL,
        "update_user_daily_totals": USER_DAILY_TOTALS_SQL,
        "write_fact_partitioned": WRITE_FACT_PARTITIONED_SQL,
        "land_transaction_batch": LAND_TRANSACTION_BATCH_SQL,
        "late_landed_transactions": LATE_LANDED_TRANSACTIONS_SQL,
        "landed_file_inventory": LANDED_FILE_INVENTORY_SQL,
        "bronze_validation_report": BRONZE_VALIDATION_REPORT_SQL,
        "lost_status_updates": LOST_STATUS_UPDATES_SQL,
        "upsert_latest_transaction_status": UPSERT_LATEST_TRANSACTION_STATUS_SQL,
        "decode_click_messages": DECODE_CLICK_MESSAGES_SQL,
        "store_click_events": STORE_CLICK_EVENTS_SQL,
        "rejected_click_messages": REJECTED_CLICK_MESSAGES_SQL,
        "dedupe_click_redeliveries": DEDUPE_CLICK_REDELIVERIES_SQL,
        "click_parse_quality_hourly": CLICK_PARSE_QUALITY_HOURLY_SQL,
        "click_sliding_window_counts": CLICK_SLIDING_WINDOW_COUNTS_SQL,
        "late_click_drops": LATE_CLICK_DROPS_SQL,
        "realtime_active_users_stream": REALTIME_ACTIVE_USERS_STREAM_SQL,
        "session_durations": SESSION_DURATIONS_SQL,
        "events_per_type_daily": EVENTS_PER_TYPE_DAILY_SQL,
        "click_heavy_hitters_approx": CLICK_HEAVY_HITTERS_APPROX_SQL,
        "dedupe_republished_events": DEDUPE_REPUBLISHED_EVENTS_SQL,
    }
