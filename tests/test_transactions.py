"""Merging landed transactions into the fact table."""

from __future__ import annotations

import datetime as dt
import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from shoplake.operators import transactions
from shoplake.plans import jobs, queries
from shoplake.sources import schemas as S
from shoplake.sources import tables as io
from shoplake.streaming import merge
from tests.conftest import assert_same_rows, spark_rows, tables_dir

T0 = dt.datetime(2024, 1, 5, 10)


def bronze(spark, rows):
    """Bronze rows, made up for the test, from (id, user, amount, status, batch_date) tuples."""
    data = [(tid, user, "m1", amount, "e_wallet", status, T0, day, f"transactions/{day}.parquet")
            for tid, user, amount, status, day in rows]
    return spark.createDataFrame(data, S.BRONZE_TRANSACTIONS)


@pytest.fixture
def lake(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    lk = jobs.Lake(os.path.join(root, "lake"))
    seed = bronze(spark, [("a", "u", 1.0, "PENDING", dt.date(2024, 1, 5))])
    good, _ = transactions.conform(seed)
    lk.fact_table(spark).append(good.withColumn("batch_date", F.lit(None).cast("date")), "start")
    return lk


def fact_ids(spark, lk):
    return sorted((r.transaction_id, r.status) for r in lk.read_fact(spark).collect())


def test_insert_only_merge(spark, lake):
    d1 = dt.date(2024, 1, 6)
    src = bronze(spark, [("a", "u", 1.0, "COMPLETED", d1), ("b", "u", 2.0, "PENDING", d1),
                         ("b", "u", 2.0, "PENDING", d1), ("c", "u", None, "PENDING", d1),
                         ("a", None, 1.0, "FAILED", d1), ("x", None, 3.0, "PENDING", d1),
                         (None, "u", 3.0, "PENDING", d1)])
    inserted = jobs.merge_into_fact(spark, src, lake)
    assert inserted == 3
    assert fact_ids(spark, lake) == [("a", "PENDING"), ("b", "PENDING"), ("b", "PENDING"), ("c", "PENDING")]
    quarantined = spark.read.parquet(lake.quarantine).collect()
    assert [(r.transaction_id, r.reason) for r in quarantined] == [("x", "user_id")]
    assert jobs.merge_into_fact(spark, src, lake) == 0


def test_merge_stream_first_landing_day_wins(spark, lake):
    days = [dt.date(2024, 1, d) for d in (6, 7)]
    src = bronze(spark, [("n", "u", 1.0, "PENDING", days[0]), ("n", "u", 1.0, "COMPLETED", days[1]),
                         ("q", None, 1.0, "PENDING", days[0]), ("q", "u", 2.0, "PENDING", days[1])])
    merge.merge_landed_rows(spark, src, lake, "first")
    assert fact_ids(spark, lake) == [("a", "PENDING"), ("n", "PENDING"), ("q", "PENDING")]


def test_new_transactions_matches_any_day(spark):
    root = tables_dir("odd")
    got = queries.new_transactions(spark, root)
    fact_ids_all = {r.transaction_id for r in io.read_fact_table(spark, root).select("transaction_id").collect()}
    want = [r for r in io.read_bronze_table(spark, root).collect()
            if r.transaction_id is not None and r.transaction_id not in fact_ids_all]
    assert_same_rows(spark_rows(got), [tuple(r) for r in want])


def test_merge_rerun_inserts_nothing(spark):
    root = tables_dir("sf0.001")
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = jobs.merge_bronze_into_fact(spark, root, work_dir=work).count()
    again = jobs.merge_bronze_into_fact(spark, root, work_dir=work).count()
    assert first == again


def test_fact_layout_and_partition_pruning(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    stored = jobs.write_fact_partitioned(spark, tables_dir("sf0.001"), work_dir=work)
    assert_same_rows(spark_rows(stored), spark_rows(io.read_fact_table(spark, tables_dir("sf0.001"))))
    data = glob.glob(f"{jobs.Lake(work).fact}/data/load=*")[0]
    folders = os.listdir(data)
    assert any(f.startswith("transaction_date=") for f in folders)
    scan = io.read_fact(spark, data, "2026-01-20", "2026-01-21")
    plan = scan._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(transaction_date" in plan
    assert {r.transaction_date for r in scan.collect()} <= {dt.date(2026, 1, 20), dt.date(2026, 1, 21)}
    with pytest.raises(ValueError):
        io.read_fact(spark, data, None)


def test_land_replaces_only_days_written(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    root = tables_dir("sf0.001")
    everything = jobs.land_transaction_batch(spark, root, work_dir=work).count()
    some_day = io.read_bronze_table(spark, root).first().batch_date
    again = jobs.land_transaction_batch(spark, root, batch_dates=[some_day], work_dir=work)
    assert io.read_landed(spark, jobs.Lake(work).bronze).count() == everything
    assert again.count() == io.read_bronze_table(spark, root).where(f"batch_date = '{some_day}'").count()


def test_merge_can_collapse_repeated_landed_rows(spark, lake):
    d1 = dt.date(2024, 1, 6)
    src = bronze(spark, [("b", "u", 2.0, "PENDING", d1), ("b", "u", 2.0, "PENDING", d1)])
    assert jobs.merge_into_fact(spark, src, lake, dedupe_source=True) == 1


def test_upsert_moves_an_id_and_empties_its_old_day(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    tables = os.path.join(root, "tables")
    # A tiny fact table and landing, made up for the test.
    old, new = dt.datetime(2024, 1, 3, 9), dt.datetime(2024, 1, 4, 9)
    fact = spark.createDataFrame(
        [("a", "u", "m1", None, "e_wallet", "PENDING", old, old.date()),
         ("b", "u", "m1", None, "e_wallet", "PENDING", new, new.date()),
         ("b", "u", "m1", None, "e_wallet", "FAILED", new, new.date())], S.FACT_TRANSACTIONS)
    landed = spark.createDataFrame(
        [("a", "u", "m1", 5.0, "e_wallet", "COMPLETED", new.replace(tzinfo=None), dt.date(2024, 1, 5), "f1"),
         ("c", None, "m1", 1.0, "e_wallet", "PENDING", new.replace(tzinfo=None), dt.date(2024, 1, 5), "f1")],
        S.BRONZE_TRANSACTIONS)
    fact.coalesce(1).write.parquet(os.path.join(tables, "fact_transactions.parquet"))
    landed.coalesce(1).write.parquet(os.path.join(tables, "bronze_transactions.parquet"))
    work = os.path.join(root, "work")
    got = jobs.upsert_latest_transaction_status(spark, tables, work_dir=work)
    rows = sorted((r.transaction_id, r.status, r.transaction_date) for r in got.collect())
    assert rows == [("a", "COMPLETED", new.date()), ("b", "PENDING", new.date())]
    assert jobs.Lake(work).fact_table(spark).live().replaced == {"start": {old.date(), new.date()}}


def test_first_merge_creates_the_table(spark):
    lk = jobs.Lake(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    src = bronze(spark, [("a", "u", 1.0, "PENDING", dt.date(2024, 1, 6)), ("b", "u", 2.0, "PENDING", dt.date(2024, 1, 6))])
    assert jobs.merge_into_fact(spark, src, lk) == 2
    assert fact_ids(spark, lk) == [("a", "PENDING"), ("b", "PENDING")]


def test_read_bronze_over_landed_day_folders(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    root = tables_dir("sf0.001")
    jobs.land_transaction_batch(spark, root, work_dir=work)
    got = io.read_bronze(spark, jobs.Lake(work).bronze)
    assert got.columns == S.BRONZE_COLUMNS
    assert_same_rows(spark_rows(got), spark_rows(io.read_bronze_table(spark, root)))


def test_daily_refresh_rerun_keeps_fact_and_users(spark):
    root = tables_dir("sf0.001")
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = jobs.daily_refresh(spark, root, now="2026-02-01 06:00:00", work_dir=work)
    users = {r.user_id for r in first.collect()}
    fact_rows = sorted(spark_rows(jobs.Lake(work).read_fact(spark)), key=str)
    second = jobs.daily_refresh(spark, root, now="2026-02-01 06:00:00", work_dir=work)
    assert {r.user_id for r in second.collect()} == users
    assert sorted(spark_rows(jobs.Lake(work).read_fact(spark)), key=str) == fact_rows
    assert {r.prediction_timestamp for r in second.collect()} == {dt.datetime(2026, 2, 1, 6)}
    assert spark.read.parquet(jobs.Lake(work).metrics).count() == 1


def test_quarantine_names_first_null_required_column(spark):
    # Landed rows made up for the test, each missing a different required value.
    rows = [(None, None, None, 1.0, "e_wallet", "PENDING", None, dt.date(2024, 1, 6), "f"),
            ("a", None, None, 1.0, "e_wallet", "PENDING", None, dt.date(2024, 1, 6), "f"),
            ("a", "u", None, 1.0, "e_wallet", "PENDING", None, dt.date(2024, 1, 6), "f"),
            ("a", "u", "m", 1.0, "e_wallet", "PENDING", None, dt.date(2024, 1, 6), "f"),
            ("a", "u", "m", None, None, None, T0, dt.date(2024, 1, 6), "f")]
    good, bad = transactions.conform(spark.createDataFrame(rows, S.BRONZE_TRANSACTIONS))
    assert sorted(r.reason for r in bad.collect()) == ["merchant_id", "transaction_id", "transaction_timestamp",
                                                      "user_id"]
    kept = good.collect()
    assert len(kept) == 1 and kept[0].amount is None and kept[0].transaction_date == T0.date()
