"""Erase everything a lake stores about given users."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake.plans.totals import totals_table
from shoplake.session import run_dir, use_utc
from shoplake.sources import schemas as S
from shoplake.sources import tables as io
from shoplake.sources.lake import START, Lake
from shoplake.sources.loads import LoadTable

STORED_CLICKS = T.StructType([*S.CLICK_MESSAGES.fields, T.StructField("publish_date", T.DateType())])
REPORT = "table_name string, rows_before long, rows_erased long, rows_after long"


def of_users(users: Sequence[str]) -> Column:
    """Whether user_id, surrounding spaces aside, is one of a request's ``users``."""
    return F.coalesce(F.trim("user_id").isin(list(users)), F.lit(False))


def names_users(payload: Column, users: Sequence[str]) -> Column:
    """Whether the bytes of ``payload`` hold one of ``users`` as a word, be they valid text or not."""
    # Read byte by byte, so that broken encodings hide nothing.
    words = "|".join(rf"\Q{u.encode().decode('latin-1')}\E" for u in users)
    return F.coalesce(F.decode(payload, "ISO-8859-1").rlike(f"(?<![A-Za-z0-9_])(?:{words})(?![A-Za-z0-9_])"), F.lit(False))


def erase_rows(table: LoadTable, erased: Column, name: str) -> tuple[int, int]:
    """Take the rows for which ``erased`` is true out of ``table``; returns its rows before and the number taken.

    Only days that hold such rows are rewritten, each at once, and their old
    files are emptied afterwards. A request that stopped can be repeated.
    """
    seen = table.live()
    rows = table.read(seen)
    days = rows.groupBy(table.day).agg(F.count("*").alias("n"), F.count_if(erased).alias("gone")).collect()
    hit = [r[table.day] for r in days if r["gone"]]
    if hit:
        table.rewrite_days(rows.where(F.col(table.day).isin(hit) & ~erased), hit, name, seen)
    table.empty_replaced()
    return sum(r["n"] for r in days), sum(r["gone"] for r in days)


def _rewrite(spark: SparkSession, path: str, erased: Column, aside: str) -> None:
    """Overwrite the plain files at ``path`` without the erased rows, which are complete in ``aside`` first."""
    if not io.exists(spark, f"{aside}/_SUCCESS"):
        spark.read.parquet(path).where(~erased).write.mode("overwrite").parquet(aside)
    spark.read.parquet(aside).write.mode("overwrite").parquet(path)


def erase_users(spark: SparkSession, lake: Lake, tables: dict[str, LoadTable], users: Iterable[str]) -> DataFrame:
    """Erase ``users`` from ``tables`` and from the lake's totals, features, predictions and quarantines.

    Returns the rows before, erased and left of each of ``tables``.
    """
    users = sorted(set(users))
    requests = f"{lake.root}/erasures"
    done = spark.read.schema("request string").parquet(f"{requests}/done").count() if io.exists(spark, f"{requests}/done") else 0
    name = f"erase-{sha256(chr(0).join(users).encode()).hexdigest()[:12]}-{done}"
    counted = {}
    for table_name, table in tables.items():
        erased = names_users(F.col("payload"), users) if "payload" in table.schema.names else of_users(users)
        before, gone = erase_rows(table, erased, name)
        counted[table_name] = (table_name, before, gone, table.read().count())
    if io.exists(spark, lake.daily_totals):
        erase_rows(totals_table(spark, lake), of_users(users), name)
    plain = {"predictions": lake.predictions, "quarantine": lake.quarantine, "features": lake.features, "click_rejects": lake.click_rejects}
    for kind, path in plain.items():
        if io.exists(spark, f"{path}/_SUCCESS"):
            _rewrite(spark, path, names_users(F.col("payload"), users) if kind == "click_rejects" else of_users(users), f"{requests}/{name}/{kind}")
    spark.createDataFrame([(name,)], "request string").write.mode("append").parquet(f"{requests}/done")
    return spark.createDataFrame(list(counted.values()), REPORT)


def stored_tables(spark: SparkSession, tables_dir: str, lake: Lake) -> dict[str, LoadTable]:
    """The four raw and silver tables as the lake stores them, by day; copied there if the lake is new."""
    at = lambda name, schema, day: LoadTable(spark, f"{lake.root}/stored/{name}", schema, day)
    tables = {"click_messages": at("click_messages", STORED_CLICKS, "publish_date"), "bronze_transactions": at("bronze_transactions", S.BRONZE_TRANSACTIONS, "batch_date"),
              "fact_transactions": lake.fact_table(spark), "user_activity": lake.activity_table(spark)}
    nothing = F.lit(None)
    tables["click_messages"].append(io.read_click_messages(spark, tables_dir).withColumn("publish_date", F.to_date("publish_time")), START)
    tables["bronze_transactions"].append(io.read_bronze_table(spark, tables_dir), START)
    tables["fact_transactions"].append(io.read_fact_table(spark, tables_dir).withColumn("batch_date", nothing.cast("date")), START)
    tables["user_activity"].append(io.read_user_activity(spark, tables_dir).select(
        "*", nothing.cast("timestamp").alias("window_start"), nothing.cast("timestamp").alias("window_end"), F.to_date("processed_at").alias("processed_date")), START)
    return tables


def erase_user_data(spark: SparkSession, tables_dir: str, users=("user_1000", "user_10000001", "user_10000002"),
                    work_dir: str | None = None) -> DataFrame:
    """Erase the given users from every layer of a lake and report what was removed from its tables."""
    use_utc(spark)
    lake = Lake(work_dir or run_dir(spark, "erasure"))
    return erase_users(spark, lake, stored_tables(spark, tables_dir, lake), [users] if isinstance(users, str) else users)
