"""Order attribution and the checkout funnel against plain loops over small made-up rows."""

from __future__ import annotations

import datetime as dt
import random
import re

from shoplake.operators import clicks, sessions

EVENTS = "message_id long, user_id string, event_time timestamp, event_type string, session_id string"
ORDERS = "transaction_id string, user_id string, merchant_id string, amount decimal(38,9), transaction_timestamp timestamp"


def at(hours: int) -> dt.datetime:
    return dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(hours=hours)


def made_up_events(rng: random.Random, n: int = 300) -> list[tuple]:
    kinds = ["view_item", "View_Item", "add_to_cart", "checkout", "search", None]
    return [(i, rng.choice("ab"), at(rng.randrange(200)), rng.choice(kinds), rng.choice([None, *"pqrstuvwxyz"]))
            for i in range(n)]


def test_orders_find_the_latest_click_before_them(spark):
    rng = random.Random(5)
    events = made_up_events(rng, 60)
    orders = [(f"t{i % 70}", rng.choice(["a", "b", "nobody", None]), "m", None, rng.choice([None, at(rng.randrange(260) - 30)]))
              for i in range(80)]
    orders += orders[:3]
    got = sessions.attribute_orders(spark.createDataFrame(orders, ORDERS), spark.createDataFrame(events, EVENTS))

    def session_of(order):
        before = [e for e in events if e[4] and e[1] == order[1] and order[4] and e[2] <= order[4]]
        best = max(before, key=lambda e: (e[2], e[0]), default=None)
        return (order[0], order[1], best[4], best[3], best[2].replace(tzinfo=None)) if best else (*order[:2], None, None, None)

    rows = [tuple(r) for r in got.selectExpr("transaction_id", "user_id", "session_id", "event_type",
                                             "cast(click_time as timestamp_ntz)").collect()]
    assert sorted(rows, key=repr) == sorted(map(session_of, orders), key=repr)


def test_funnel_counts_sessions_that_pass_each_step_in_order(spark):
    events = made_up_events(random.Random(6))
    by_session: dict[tuple, list] = {}
    for _, user, time, kind, session in events:
        if session:
            by_session.setdefault((user, session), []).append((time, (kind or "").lower()))
    want: dict[dt.date, list[int]] = {}
    for steps in by_session.values():
        row = want.setdefault(min(steps)[0].date(), [0, 0, 0, 0])
        row[0] += 1
        since = min(steps)[0]
        for i, step in enumerate(["view_item", "add_to_cart", "checkout"], 1):
            times = [t for t, kind in steps if kind == step and t >= since]
            if not times:
                break
            row[i] += 1
            since = min(times)
    got = sessions.checkout_funnel(spark.createDataFrame(events, EVENTS)).collect()
    assert {r["session_date"]: list(r)[1:] for r in got} == want


def test_no_rows(spark):
    no_events, no_orders = spark.createDataFrame([], EVENTS), spark.createDataFrame([], ORDERS)
    assert sessions.checkout_funnel(no_events).count() == 0
    assert sessions.attribute_orders(no_orders, no_events).count() == 0


def test_orders_are_attributed_from_one_decoding_of_the_clicks(spark, tmp_path):
    # A made-up click and order.
    click = bytearray(b'{"user_id":"u","timestamp":"2026-01-01T10:00:00Z","session_id":"s"}')
    at = dt.datetime(2026, 1, 1, 11)
    spark.createDataFrame([(1, at, click)], "message_id long, publish_time timestamp, payload binary").write.parquet(f"{tmp_path}/clicks")
    spark.createDataFrame([("t", "u", "m", 1.0, at)], "transaction_id string, user_id string, merchant_id string, amount double, "
                          "transaction_timestamp timestamp").write.parquet(f"{tmp_path}/fact")
    found = sessions.attribute_orders(spark.read.parquet(f"{tmp_path}/fact"), clicks.decode_click_messages(spark.read.parquet(f"{tmp_path}/clicks")))
    assert [r.session_id for r in found.collect()] == ["s"]
    filters = [line.split("Filter ")[1] for line in found._jdf.queryExecution().optimizedPlan().toString().split("\n") if "Filter" in line and "reason" in line]
    assert len(filters) == 2 and len({re.sub(r"#\d+", "", f) for f in filters}) == 1
