"""Physical plans: no Python on batch paths, filters and columns pushed into scans."""

from __future__ import annotations

import re

import pytest

from shoplake.operators import clicks
from shoplake.plans import queries
from tests.conftest import tables_dir


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_lookback_filter_reaches_the_scan(spark):
    plan = plan_of(queries.build_churn_features(spark, tables_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(transaction_date), GreaterThanOrEqual(transaction_date,2026-01-02)" in plan


def test_scans_read_only_needed_columns(spark):
    plan = plan_of(queries.orders_per_user(spark, tables_dir("sf0.001")))
    assert "ReadSchema: struct<transaction_id:string,user_id:string,transaction_date:date>" in plan


def test_decoding_happens_once_per_row(spark):
    plan = plan_of(queries.click_sliding_window_counts(spark, tables_dir("sf0.001")))
    assert plan.count("parse_json") + plan.count("parseJson") == 1


def test_deduplication_shuffles_no_payload(spark):
    plan = plan_of(queries.decode_click_messages(spark, tables_dir("sf0.001")))
    for line in plan.splitlines():
        if "Exchange hashpartitioning" in line:
            assert "payload" not in line


def test_merge_broadcasts_only_landed_ids(spark):
    plan = plan_of(queries.new_transactions(spark, tables_dir("sf0.001")))
    assert "BroadcastHashJoin" in plan


@pytest.mark.parametrize("name", ["click_sliding_window_counts", "churn_features_from_clicks", "clickstream_window_firings"])
def test_clicks_are_counted_in_as_many_tasks_as_they_need(spark, monkeypatch, name):
    monkeypatch.setattr(clicks, "MESSAGES_PER_TASK", 100)
    plan = plan_of(getattr(queries, name)(spark, tables_dir("sf0.001")))
    dealt = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line and ("hour" in line or "window_start" in line)]
    assert dealt and all(int(re.search(r", (\d+)\), [A-Z_]+", line)[1]) > 8 for line in dealt)
