"""Erasing users: exact matches only, and repeats after a stop."""

from __future__ import annotations

import re

import pytest

from shoplake.plans import erasure, jobs
from shoplake.sources import tables as io
from shoplake.sources.lake import Lake
from shoplake.sources.loads import LoadTable
from tests.conftest import tables_dir

USERS = ("user_1000", "user_10000001", "user_10000002")


def test_rows_of_the_users_go_and_others_stay(spark, tmp_path, monkeypatch):
    root, lake = tables_dir("odd"), Lake(str(tmp_path))
    word = re.compile(rb"(?<![A-Za-z0-9_])(" + b"|".join(u.encode() for u in USERS) + rb")(?![A-Za-z0-9_])")
    want = {"click_messages": [bool(word.search(r.payload)) for r in io.read_click_messages(spark, root).collect()]}
    for name, rows in (("bronze_transactions", io.read_bronze_table(spark, root)), ("fact_transactions", io.read_fact_table(spark, root)),
                       ("user_activity", io.read_user_activity(spark, root))):
        want[name] = [r.user_id is not None and r.user_id.strip(" ") in USERS for r in rows.select("user_id").collect()]

    tables = erasure.stored_tables(spark, root, lake)
    jobs.conform_transactions(spark, root, work_dir=lake.root)
    with monkeypatch.context() as patched:
        patched.setattr(LoadTable, "empty_replaced", lambda *args: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            erasure.erase_users(spark, lake, tables, USERS)
    rest = {r.table_name: r for r in erasure.erase_users(spark, lake, tables, USERS).collect()}
    for name, gone in want.items():
        assert rest[name].rows_after == len(gone) - sum(gone) and rest[name].rows_before - rest[name].rows_erased == rest[name].rows_after

    fresh = {r.table_name: (r.rows_before, r.rows_erased) for r in erasure.erase_user_data(spark, root, work_dir=f"{tmp_path}/fresh").collect()}
    assert fresh == {name: (len(gone), sum(gone)) for name, gone in want.items()}
    # Neither stored files nor a later merge hold them.
    for table in tables.values():
        if "user_id" in table.schema.names:
            assert spark.read.parquet(table.data).where(erasure.of_users(USERS)).count() == 0
    assert spark.read.parquet(lake.quarantine).where(erasure.of_users(USERS)).count() == 0
    jobs.merge_into_fact(spark, tables["bronze_transactions"].read(), lake)
    assert lake.read_fact(spark).where(erasure.of_users(USERS)).count() == 0
