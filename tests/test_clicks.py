"""Click queries against brute-force Python over the decoded events."""

from __future__ import annotations

import collections
import datetime as dt
import hashlib

import pytest

from shoplake.operators import clicks
from shoplake.plans import queries
from shoplake.sources import tables as io
from tests.conftest import tables_dir
from tests.test_decode import py_decode

FOLDER = "odd"
MINUTE = dt.timedelta(minutes=1)


@pytest.fixture(scope="module")
def events(spark):
    """Valid events decoded in plain Python, one per message id."""
    msgs = io.read_click_messages(spark, tables_dir(FOLDER))
    out = {}
    for r in msgs.select("message_id", "publish_time", "payload").collect():
        reason, user, time = py_decode(bytes(r.payload))
        if reason is None:
            out[r.message_id] = (user, time, r.publish_time)
    return out


def windows_of(t: dt.datetime):
    base = t.replace(second=0, microsecond=0)
    return [base - k * MINUTE for k in range(5)]


def test_sliding_window_counts(spark, events):
    want = collections.Counter()
    for user, time, _ in events.values():
        for start in windows_of(time):
            want[(user, start)] += 1
    got = {(r.user_id, r.window_start): r.event_count
           for r in queries.click_sliding_window_counts(spark, tables_dir(FOLDER)).collect()}
    assert got == dict(want)
    assert sum(got.values()) == 5 * len(events)


def test_late_drops_and_accepted_windows_make_five(spark, events):
    late = collections.Counter(r.message_id for r in queries.late_click_drops(spark, tables_dir(FOLDER)).collect())
    for mid, (_, time, published) in events.items():
        refused = sum(1 for s in windows_of(time) if published >= s + 5 * MINUTE + dt.timedelta(seconds=120))
        assert late.get(mid, 0) == refused


def test_heavy_hitters_exact_shares(spark, events):
    per_user = collections.Counter(u for u, _, _ in events.values())
    total = len(events)
    got = {r.user_id: r.share_estimate for r in queries.click_heavy_hitters_approx(spark, tables_dir(FOLDER)).collect()}
    for user, n in per_user.items():
        share = n / total
        if share >= 0.01:
            assert abs(got[user] - share) <= 0.05 * share
        elif share < 0.005:
            assert user not in got


def test_daily_active_users_within_five_percent(spark, events):
    users = collections.defaultdict(set)
    for user, time, _ in events.values():
        users[time.date()].add(user)
    got = {r.event_date: r.users_estimate for r in queries.daily_active_users_approx(spark, tables_dir(FOLDER)).collect()}
    assert set(got) == set(users)
    for day, s in users.items():
        assert abs(got[day] - len(s)) <= 0.05 * len(s)


def test_session_durations(spark):
    msgs = io.read_click_messages(spark, tables_dir(FOLDER))
    ev = clicks.valid_events(msgs).collect()
    spans = collections.defaultdict(list)
    for e in ev:
        if e.session_id is not None:
            spans[(e.user_id, e.session_id)].append(e.event_time)
    got = {(r.user_id, r.session_id): (r.events, r.duration_seconds) for r in clicks.session_durations(clicks.valid_events(msgs)).collect()}
    assert set(got) == set(spans)
    for k, times in spans.items():
        assert got[k][0] == len(times)
        assert abs(got[k][1] - (max(times) - min(times)).total_seconds()) < 1e-6


def test_dedupe_republished_events(spark):
    msgs = io.read_click_messages(spark, tables_dir(FOLDER))
    groups = collections.defaultdict(dict)
    for r in msgs.select("message_id", "publish_time", "payload").distinct().collect():
        payload = bytes(r.payload)
        if py_decode(payload)[0] is None:
            groups[hashlib.sha256(payload).hexdigest()][r.message_id] = r.publish_time
    want = {}
    for ids in groups.values():
        first = min(ids.items(), key=lambda kv: (kv[1], kv[0]))
        want[first[0]] = len(ids)
    got = {r.message_id: r.copies for r in queries.dedupe_republished_events(spark, tables_dir(FOLDER)).collect()}
    assert got == want


def test_lag_quantiles_rank_bounds(spark, events):
    lags = collections.defaultdict(list)
    for _, time, published in events.values():
        hour = published.replace(minute=0, second=0, microsecond=0)
        lags[hour].append((published - time).total_seconds())
    for r in queries.event_lag_quantiles_approx(spark, tables_dir(FOLDER)).collect():
        values = sorted(lags[r.publish_hour])
        n = len(values)
        assert r.events == n
        slack = max(1, int(0.01 * n))
        for q, got in ((0.5, r.p50), (0.99, r.p99)):
            lo = sum(1 for v in values if v < got - 1e-6)
            hi = sum(1 for v in values if v <= got + 1e-6)
            assert lo - slack <= q * n <= hi + slack
        assert abs(r.late_share - sum(1 for v in values if v > 120) / n) < 1e-12


def test_publish_round_trip(spark):
    msgs = io.read_click_messages(spark, tables_dir(FOLDER))
    ev = {e.message_id: e for e in clicks.decode_click_messages(msgs).collect()}
    for r in clicks.encode_events(clicks.valid_events(msgs)).collect():
        reason, user, time = py_decode(r.value.encode("utf-8"))
        assert reason is None and r.value.count('Z"') >= 1
        assert (user, time) == (ev[r.message_id].user_id, ev[r.message_id].event_time)


def test_parse_quality_counts_sum_to_ids(spark):
    got = queries.click_parse_quality_hourly(spark, tables_dir(FOLDER))
    msgs = io.read_click_messages(spark, tables_dir(FOLDER))
    assert sum(r.messages for r in got.collect()) == msgs.select("message_id").distinct().count()


def test_window_firings(spark, events):
    on_time, late = collections.Counter(), collections.Counter()
    for mid, (user, time, published) in events.items():
        for start in windows_of(time):
            end = start + 5 * MINUTE
            if published < end:
                on_time[(user, start)] += 1
            elif published < end + dt.timedelta(seconds=120):
                late[(user, start, mid)] += 1
    got_on, got_late = {}, collections.Counter()
    for r in queries.clickstream_window_firings(spark, tables_dir(FOLDER)).collect():
        if r.timing == "ON_TIME":
            got_on[(r.user_id, r.window_start)] = r.event_count
            assert r.fired_at == r.window_end
        else:
            assert r.event_count == 1
            got_late[(r.user_id, r.window_start, r.message_id)] += 1
    assert got_on == dict(on_time)
    assert got_late == late


def test_stored_click_events_equal_decoded_events(spark):
    import tempfile

    from shoplake.plans import jobs
    from tests.conftest import assert_same_rows, spark_rows

    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    stored = jobs.store_click_events(spark, tables_dir(FOLDER), work_dir=work)
    decoded = queries.decode_click_messages(spark, tables_dir(FOLDER))
    cols = decoded.columns
    assert_same_rows(spark_rows(stored.select(*cols)), spark_rows(decoded))
    assert stored.where("event_date != to_date(event_time)").count() == 0


def test_deduplication_gets_more_tasks_as_messages_grow(spark, monkeypatch):
    monkeypatch.setattr(clicks, "MESSAGES_PER_TASK", 4)
    # Made-up messages, each delivered twice.
    rows = [(i, dt.datetime(2026, 1, 1), bytearray(b"{}")) for i in range(40)] * 2
    kept = clicks.dedupe_messages(spark.createDataFrame(rows, "message_id long, publish_time timestamp, payload binary"))
    assert kept.rdd.getNumPartitions() == 20
    assert sorted(r.message_id for r in kept.collect()) == list(range(40))
