"""Runs that resume, and tables that are compacted."""

from __future__ import annotations

import datetime as dt

import pytest

from shoplake.operators import churn, compaction
from shoplake.plans import jobs
from shoplake.sources import schemas as S
from shoplake.sources import tables as io
from shoplake.sources.lake import Lake
from tests.conftest import assert_same_rows, spark_rows, tables_dir


def test_a_stopped_run_resumes_and_a_finished_one_adds_nothing(spark, tmp_path, monkeypatch):
    root, lake = tables_dir("sf0.001"), Lake(str(tmp_path))
    fitted = []
    fit = churn.fit
    monkeypatch.setattr(churn, "fit", lambda *args: fitted.append(1) or fit(*args))
    record = sorted(jobs.resume_interrupted_refresh(spark, root, work_dir=lake.root).collect())
    assert [(r.step, r.attempt) for r in record] == [("merge", 1), ("features", 1), ("train", 1), ("evaluate", 2), ("score", 2)]
    inserted = lake.read_fact(spark).count() - io.read_fact_table(spark, root).count()
    users = spark.read.parquet(f"{lake.runs}/as_of=2026-02-01/features")
    assert [r.rows_written for r in record] == [inserted, users.count(), 0, 1, users.where("is_churned = 0").count()]
    assert [r.finished_at for r in record] == sorted(r.finished_at for r in record)

    trained, facts = len(fitted), lake.read_fact(spark).count()
    again = jobs.daily_refresh(spark, root, now="2026-02-01 08:00:00", work_dir=lake.root)
    assert {r.prediction_timestamp for r in again.collect()} == {dt.datetime(2026, 2, 1, 8)}
    assert (len(fitted), lake.read_fact(spark).count(), spark.read.parquet(lake.metrics).count()) == (trained, facts, 1)


def test_compaction_keeps_rows_and_orders_them(spark, tmp_path, monkeypatch):
    root, lake = tables_dir("sf0.001"), Lake(str(tmp_path))
    table = lake.fact_table(spark)
    got = jobs.compact_fact_table(spark, root, work_dir=lake.root).collect()
    assert all(r.loads <= r.files_before and r.files_after == 1 for r in got) and max(r.loads for r in got) > 2
    merged = table.read()
    assert sum(r.rows for r in got) == merged.count()
    day = max(got, key=lambda r: r.rows).transaction_date
    stored = [(r.merchant_id, r.user_id) for r in table.read().where(f"transaction_date = '{day}'").collect()]
    assert stored == sorted(stored)
    live = table.live()
    compaction.compact(table)
    assert table.live() == live


def test_days_beyond_one_file_and_stops(spark, tmp_path, monkeypatch):
    lake = Lake(str(tmp_path))
    table = lake.fact_table(spark)
    noon = dt.datetime(2024, 1, 5, 12)
    for k in range(6):
        rows = [(f"{k}-{i}", f"u{i % 7}", f"m{i % 5}", None, None, None, noon, noon.date(), None) for i in range(20)]
        table.append(spark.createDataFrame(rows, S.STORED_FACT), f"load-{k}")
    before = spark_rows(lake.read_fact(spark))
    with monkeypatch.context() as patched:
        patched.setattr("shoplake.sources.loads.LoadTable._commit", lambda *args: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            compaction.compact(table, 50)
    assert_same_rows(spark_rows(lake.read_fact(spark)), before)
    compaction.compact(table, 50)
    assert_same_rows(spark_rows(lake.read_fact(spark)), before)
    live = table.live()
    assert compaction.files_per_day(table).first()["files"] in (2, 3, 4)
    compaction.compact(table, 50)
    assert table.live() == live
