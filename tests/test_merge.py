"""Merging landed days: parts of a day, replays, and reruns that change nothing."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from shoplake.operators import transactions
from shoplake.plans import jobs
from shoplake.sources import schemas as S
from shoplake.sources.lake import seed_fact
from shoplake.sources.loads import LoadTable
from shoplake.streaming import merge

NOON = dt.datetime(2024, 1, 1, 12)


def landed(spark, rows):
    """Made-up landed rows of (id, user, amount, status, landing day of January)."""
    return spark.createDataFrame([(i, user, "m", amount, "e_wallet", status, NOON, dt.date(2024, 1, day), "f")
                                  for i, user, amount, status, day in rows], S.BRONZE_TRANSACTIONS)


def tables_with_fact(spark, rows, bronze=()):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    transactions.to_silver(landed(spark, rows)).write.parquet(f"{folder}/fact_transactions.parquet")
    landed(spark, bronze).write.parquet(f"{folder}/bronze_transactions.parquet")
    return folder


def test_parts_of_a_day_keep_every_copy_and_replays_change_nothing(spark):
    folder = tables_with_fact(spark, [("old", "u", 1.0, "PENDING", 1)])
    lake = jobs.Lake(f"{folder}/lake")
    seed_fact(spark, folder, lake)
    batches = [landed(spark, [("old", "u", 9.0, "FAILED", 2), ("a", "u", 1.0, "PENDING", 2), ("b", None, 1.0, "PENDING", 2)]),
               landed(spark, [("a", "u", 2.0, "PENDING", 2), ("a", "u", 3.0, "PENDING", 3), ("b", "u", 4.0, "PENDING", 3)])]

    def state():
        fact = sorted((r.transaction_id, float(r.amount)) for r in lake.read_fact(spark).collect())
        return fact, sorted(r.transaction_id for r in spark.read.parquet(lake.quarantine).collect())

    merge.merge_landed_rows(spark, batches[0], lake, "day-0")
    merge.merge_landed_rows(spark, batches[0], lake, "day-0")
    assert state() == ([("a", 1.0), ("old", 1.0)], ["b"])
    merge.merge_landed_rows(spark, batches[1], lake, "day-1")
    want = [("a", 1.0), ("a", 2.0), ("b", 4.0), ("old", 1.0)], ["b"]
    assert state() == want
    merge.merge_landed_rows(spark, batches[1], lake, "day-1")
    assert state() == want


def test_new_rows_are_found_once_for_quarantine_and_insert(spark, monkeypatch):
    folder = tables_with_fact(spark, [("old", "u", 1.0, "PENDING", 1)])
    lake = jobs.Lake(f"{folder}/lake")
    seed_fact(spark, folder, lake)
    read_again = []
    append = LoadTable.append

    def watched(table, rows, name):
        read_again.extend(rows.inputFiles())
        return append(table, rows, name)

    monkeypatch.setattr(LoadTable, "append", watched)
    merge.merge_landed_rows(spark, landed(spark, [("old", "u", 2.0, "FAILED", 2), ("a", "u", 1.0, "PENDING", 2)]), lake, "day-0")
    assert read_again == []
    assert sorted(r.transaction_id for r in lake.read_fact(spark).collect()) == ["a", "old"]


def test_an_interrupted_merge_keeps_every_copy(spark, monkeypatch):
    folder = tables_with_fact(spark, [("old", "u", 1.0, "PENDING", 1)],
                              [("a", "u", 1.0, "PENDING", 2), ("a", "u", 1.0, "PENDING", 2), ("bad", None, 1.0, "PENDING", 2)])

    def stopped(*args):
        raise RuntimeError("stopped")

    def ids(name):
        return sorted(r[0] for r in jobs.merge_bronze_into_fact(spark, folder, work_dir=f"{folder}/{name}").select("transaction_id").collect())

    def merge_that_stops(name, method):
        seed_fact(spark, folder, jobs.Lake(f"{folder}/{name}"))
        with monkeypatch.context() as patched:
            patched.setattr(LoadTable, method, stopped)
            with pytest.raises(RuntimeError):
                ids(name)

    for method in ("_commit", "_write"):
        merge_that_stops(method, method)
        assert jobs.Lake(f"{folder}/{method}").read_fact(spark).count() == 1
        assert ids(method) == ["a", "a", "old"] and ids(method) == ["a", "a", "old"]
        assert spark.read.parquet(jobs.Lake(f"{folder}/{method}").quarantine).count() == 1


def test_upsert_rerun_leaves_files_and_quarantine_alone(spark):
    folder = tables_with_fact(
        spark, [("a", "u", 1.0, "PENDING", 1), ("twice", "u", 1.0, None, 1), ("twice", "u", 1.0, None, 1)],
        [("a", "u", 1.0, "COMPLETED", 2), ("n", "u", None, None, 2), ("bad", None, 1.0, "PENDING", 2),
         ("bad", None, 1.0, "PENDING", 2)])
    work = f"{folder}/lake"

    def files():
        return sorted(os.path.join(d, f) for d, _, names in os.walk(f"{work}/silver") for f in names if f.startswith("part-"))

    first = sorted((r.transaction_id, r.status) for r in jobs.upsert_latest_transaction_status(spark, folder, work_dir=work).collect()
                   if r.status)
    before = [f for f in files() if "fact" in f]
    assert first == [("a", "COMPLETED")]
    again = jobs.upsert_latest_transaction_status(spark, folder, work_dir=work)
    assert sorted(r.transaction_id for r in again.collect()) == ["a", "n", "twice"]
    assert [f for f in files() if "fact" in f] == before
    assert spark.read.parquet(f"{work}/silver/quarantine").count() == 2
