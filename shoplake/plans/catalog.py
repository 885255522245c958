"""Names for the bronze, silver and gold relations that outlast the session which registers them.

Tables and views lie over files where they are; nothing is copied. The catalog
keeps the names: for all sessions of the application with Spark's in-memory
catalog, and for good with a Hive metastore.
"""

from __future__ import annotations

from functools import reduce
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake.operators import features
from shoplake.plans.queries import AS_OF
from shoplake.session import run_dir, use_utc
from shoplake.sources import schemas as S
from shoplake.sources import tables as io
from shoplake.sources.lake import Lake

SOURCE = "shoplake.tables"

# Relation, layer, and the column whose greatest date tells how far it reaches.
LAYERS = [
    ("bronze_transactions", "bronze", "batch_date"),
    ("fact_transactions", "silver", "transaction_date"),
    ("realtime_user_activity", "silver", "processed_at"),
    ("view_ml_features", "gold", None),
    ("view_ml_features_active_users", "gold", None),
    ("churn_predictions", "silver", None),
]

# The feature view of ``operators.features.user_features``, row fan-out included. Spend is
# multiplied in two parts, whole and fractional, so that neither loses digits.
FEATURES_VIEW = """
WITH t AS (
  SELECT user_id, count(*) AS n, count(DISTINCT transaction_id) AS orders, sum(amount) AS spend, max(transaction_date) AS last_date
  FROM {fact} WHERE transaction_date >= DATE'{start}' GROUP BY user_id),
a AS (SELECT user_id, count(*) AS m, sum(event_count) AS s FROM {activity} GROUP BY user_id),
j AS (
  SELECT t.*, coalesce(m, 0) AS m, coalesce(s, 0) AS s, CAST(greatest(coalesce(m, 0), 1) AS DECIMAL(18,0)) AS copies,
         CAST(CASE WHEN spend < 0 THEN ceil(spend) ELSE floor(spend) END AS DECIMAL(19,0)) AS whole,
         CAST(spend % 1 AS DECIMAL(10,9)) AS part
  FROM t LEFT JOIN a ON t.user_id = a.user_id)
SELECT user_id, orders AS total_orders_last_30d,
       CAST(CAST(whole * copies AS DECIMAL(38,9)) + CAST(part * copies AS DECIMAL(38,9)) AS DECIMAL(38,9)) AS total_spend_amount,
       CAST({seconds} * s * n AS BIGINT) AS avg_session_duration_seconds,
       CAST(datediff(DATE'{as_of}', last_date) AS BIGINT) AS days_since_last_order,
       CAST(CASE WHEN datediff(DATE'{as_of}', last_date) > {idle} THEN 1 ELSE 0 END AS BIGINT) AS is_churned
FROM j
"""


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def _typed(schema: T.StructType, path: str) -> str:
    columns = ", ".join(f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`" for f in schema.fields)
    return f"SELECT {columns} FROM parquet.`{path}`"


def database_for(spark: SparkSession, source: str) -> str:
    """The default database, or one of its own for ``source`` where the names there belong to other tables."""
    if not spark.catalog.tableExists("default.bronze_transactions"):
        return "default"
    known = {r["key"]: r["value"] for r in spark.sql("SHOW TBLPROPERTIES default.bronze_transactions").collect()}
    if known.get(SOURCE) == source:
        return "default"
    name = f"shop_{sha256(source.encode()).hexdigest()[:12]}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name}")
    return name


def register(spark: SparkSession, tables_dir: str, as_of=AS_OF, work_dir: str | None = None) -> str:
    """Create the six relations that are missing; returns the database that holds them.

    With a ``work_dir``, the fact and activity relations show that lake's merged
    tables as they are whenever they are read; without one, the stored tables.
    """
    use_utc(spark)
    lake = Lake(work_dir or run_dir(spark, "catalog"))
    source = f"{tables_dir.rstrip('/')} {work_dir or ''}".strip()
    database = database_for(spark, source)

    def view(name: str, query: str) -> None:
        spark.sql(f"CREATE VIEW IF NOT EXISTS {database}.{name} TBLPROPERTIES ('{SOURCE}' = '{source}') AS {query}")

    def table(name: str, schema: T.StructType, path: str) -> None:
        spark.sql(f"CREATE TABLE IF NOT EXISTS {database}.{name} ({_ddl(schema)}) USING parquet LOCATION '{path}'")

    view("bronze_transactions", _typed(S.BRONZE_TRANSACTIONS, io.table_path(tables_dir, "bronze_transactions")))
    fact, activity = lake.fact_table(spark), lake.activity_table(spark)
    if fact.live().loads:
        view("fact_transactions", fact.query(S.FACT_COLUMNS))
    else:
        table("fact_transactions", S.FACT_TRANSACTIONS, io.table_path(tables_dir, "fact_transactions"))
    if activity.live().loads:
        view("realtime_user_activity", activity.query(S.ACTIVITY_COLUMNS))
    else:
        stored = _typed(S.USER_ACTIVITY, io.table_path(tables_dir, "user_activity"))
        view("realtime_user_activity", f"SELECT *, CAST(NULL AS TIMESTAMP) AS window_start, CAST(NULL AS TIMESTAMP) AS window_end FROM ({stored})")
    view("view_ml_features", FEATURES_VIEW.format(
        fact=f"{database}.fact_transactions", activity=f"{database}.realtime_user_activity", start=features.lookback_start(as_of),
        as_of=io.as_date(as_of), seconds=features.SECONDS_PER_EVENT, idle=features.IDLE_DAYS))
    view("view_ml_features_active_users", f"SELECT * FROM {database}.view_ml_features WHERE is_churned = 0")
    table("churn_predictions", S.PREDICTIONS, lake.predictions)
    return database


def register_layer_tables(spark: SparkSession, tables_dir: str, as_of=AS_OF, work_dir: str | None = None) -> DataFrame:
    """Create the bronze, silver and gold relations under lasting names, if missing, and list them.

    Existing names are left as they are, and so are their rows. Returns one row
    per name with its layer, kind and column names.
    """
    database = register(spark, tables_dir, as_of, work_dir)
    rows = [(name, layer, "view" if spark.catalog.getTable(f"{database}.{name}").tableType == "VIEW" else "table",
             spark.table(f"{database}.{name}").columns) for name, layer, _ in LAYERS]
    return spark.createDataFrame(rows, "table_name string, layer string, kind string, column_names array<string>")


def layer_tables_from_new_session(spark: SparkSession, tables_dir: str, as_of=AS_OF, work_dir: str | None = None) -> DataFrame:
    """Rows and latest date of every layer's relation, read by name in a session that registered nothing."""
    database = register(spark, tables_dir, as_of, work_dir)
    other = spark.newSession()
    use_utc(other)
    other.catalog.setCurrentDatabase(database)

    def described(name: str, dated: str | None) -> DataFrame:
        latest = F.max(F.to_date(dated)) if dated else F.lit(None).cast("date")
        return other.table(name).agg(F.count("*").alias("rows"), latest.alias("latest_date")).select(F.lit(name).alias("table_name"), "rows", "latest_date")

    return reduce(DataFrame.unionByName, [described(name, dated) for name, _, dated in LAYERS])
