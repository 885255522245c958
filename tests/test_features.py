"""Churn features on hand-made rows, and the backfill against a per-day loop."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shoplake.operators import features
from shoplake.sources import schemas as S
from shoplake.sources import tables as io
from tests.conftest import assert_same_rows, spark_rows, tables_dir

AS_OF = "2024-02-11"


def fact_rows(spark, rows):
    """Fact rows, made up for the test, from (id, user, amount, timestamp) tuples."""
    data = [(tid, user, "m1", None if amount is None else Decimal(amount), "e_wallet", "COMPLETED", ts, ts.date())
            for tid, user, amount, ts in rows]
    return spark.createDataFrame(data, S.FACT_TRANSACTIONS)


@pytest.fixture
def shop(spark):
    t = dt.datetime
    fact = fact_rows(spark, [
        ("a", "u1", "10", t(2024, 2, 10, 12)), ("b", "u1", "20", t(2024, 2, 1, 12)),
        ("c", "u2", "5", t(2024, 1, 27)),
        ("d", "u3", "7", t(2024, 1, 26, 23, 59, 59)),
        ("e", "u4", None, t(2024, 1, 12)),
        ("f", "u5", "9", t(2024, 1, 11, 23, 59, 59)),
        ("g", "u6", "4", t(2024, 2, 12, 8)),
    ])
    activity = spark.createDataFrame(
        [("u1", 1, t(2024, 2, 1)), ("u1", 2, t(2024, 2, 1)), ("u1", 3, t(2024, 2, 2)),
         ("u3", 4, t(2024, 2, 1)), ("u9", 8, t(2024, 2, 1))], S.USER_ACTIVITY)
    return fact, activity


def test_feature_view_fan_out_and_true_totals(spark, shop):
    fact, activity = shop
    want_fan = {"u1": (2, 90.0, 1440, 1, 0), "u2": (1, 5.0, 0, 15, 0), "u3": (1, 7.0, 480, 16, 1),
                "u4": (1, None, 0, 30, 1), "u6": (1, 4.0, 0, -1, 0)}
    want_true = dict(want_fan, u1=(2, 30.0, 720, 1, 0))
    for fan_out, want in ((True, want_fan), (False, want_true)):
        got = {r.user_id: (r.total_orders_last_30d, None if r.total_spend_amount is None else float(r.total_spend_amount),
                           r.avg_session_duration_seconds, r.days_since_last_order, r.is_churned)
               for r in features.user_features(fact, activity, AS_OF, fan_out).collect()}
        assert got == want


def test_feature_types(spark, shop):
    fact, activity = shop
    got = features.user_features(fact, activity, AS_OF).schema
    assert [(f.name, f.dataType) for f in got] == [(f.name, f.dataType) for f in S.FEATURES]


def test_repeated_rows_count_in_rows_not_orders(spark):
    t = dt.datetime(2024, 2, 5)
    fact = fact_rows(spark, [("a", "u", "3", t), ("a", "u", "3", t)])
    activity = spark.createDataFrame([("u", 2, t), ("u", 2, t)], S.USER_ACTIVITY)
    r = features.user_features(fact, activity, AS_OF).first()
    assert (r.total_orders_last_30d, float(r.total_spend_amount), r.avg_session_duration_seconds) == (1, 12.0, 960)


def test_spend_product_is_exact_for_very_active_users(spark):
    rows = spark.createDataFrame([(Decimal("123456789.987654321"), 2 * 10**10), (Decimal("-0.5"), 3), (None, 1)], "s decimal(38,9), m long")
    got = [r[0] for r in rows.select(features.times_rows(F.col("s"), F.col("m"))).collect()]
    assert got == [Decimal("123456789.987654321") * 2 * 10**10, Decimal("-1.5"), None]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_feature_view_matches_plain_loop(spark, folder):
    root = tables_dir(folder)
    as_of = dt.date(2026, 2, 1)
    clicks, users = {}, {}
    for r in io.read_user_activity(spark, root).collect():
        clicks.setdefault(r.user_id, []).append(r.event_count)
    for r in io.read_fact_table(spark, root).collect():
        if r.transaction_date >= as_of - dt.timedelta(days=30):
            users.setdefault(r.user_id, []).append(r)
    want = {}
    for user, bought in users.items():
        seen = clicks.get(user, [])
        amounts = [r.amount for r in bought if r.amount is not None]
        idle = (as_of - max(r.transaction_date for r in bought)).days
        want[user] = (len({r.transaction_id for r in bought}), sum(amounts) * max(1, len(seen)) if amounts else None,
                      120 * sum(seen) * len(bought), idle, int(idle > 15))
    rows = features.user_features(io.read_fact_table(spark, root), io.read_user_activity(spark, root), as_of).collect()
    assert {r.user_id: tuple(r)[1:] for r in rows} == want


def test_class_weights_formula(spark):
    df = spark.createDataFrame([(f"u{i}", 1 if i < 3 else 0) for i in range(8)], "user_id string, is_churned long")
    got = {r.is_churned: (r.class_rows, r.weight) for r in features.class_weights(df).collect()}
    assert got[1][0] == 3 and abs(got[1][1] - 4 / 3) < 1e-12
    assert got[0][0] == 5 and abs(got[0][1] - 4 / 5) < 1e-12


@pytest.mark.parametrize("folder", ["odd"])
def test_backfill_equals_view_per_day(spark, folder):
    root = tables_dir(folder)
    fact, activity = io.read_fact_table(spark, root), io.read_user_activity(spark, root)
    first, last = dt.date(2026, 1, 20), dt.date(2026, 1, 26)
    got = features.backfill(fact, activity, first, last)
    want = None
    day = first
    while day <= last:
        one = features.user_features(fact, activity, day).select(F.lit(day).alias("as_of"), "*")
        want = one if want is None else want.unionByName(one)
        day += dt.timedelta(days=1)
    assert_same_rows(spark_rows(got), spark_rows(want.select(*got.columns)))
