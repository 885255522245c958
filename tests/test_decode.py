"""Click payload decoding: fixed edge cases and a plain-Python re-implementation."""

from __future__ import annotations

import datetime as dt
import json
import re
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from shoplake.functions.events import decode
from shoplake.operators import clicks
from shoplake.sources import tables as io
from tests.conftest import tables_dir

UTC = dt.timezone.utc
ISO = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?(Z|[+-][0-9]{2}:[0-9]{2})?$")
EPOCH = re.compile(r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$")
EPOCH_MIN, EPOCH_MAX = Decimal(-62135596800), Decimal(253402300800)


def _reject_constant(name):
    raise ValueError(name)


def py_time(text: str):
    if ISO.match(text):
        try:
            t = dt.datetime.fromisoformat(text.replace("Z", "+00:00"))
        except ValueError:
            t = None
        if t is not None:
            return (t if t.tzinfo else t.replace(tzinfo=UTC)).astimezone(UTC).replace(tzinfo=None)
    if EPOCH.match(text):
        try:
            seconds = Decimal(text.strip())
        except Exception:
            return None
        if EPOCH_MIN <= seconds < EPOCH_MAX:
            micros = int((seconds * 1_000_000).quantize(Decimal(1), rounding=ROUND_HALF_UP))
            return dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=micros)
    return None


def py_decode(payload: bytes):
    """(reason, user_id, event_time) by the validity rules, in plain Python."""
    try:
        text = payload.decode("utf-8")
    except UnicodeDecodeError:
        return ("bad_encoding", None, None)
    try:
        obj = json.loads(text, parse_constant=_reject_constant)
    except ValueError:
        return ("bad_json", None, None)
    if not isinstance(obj, dict):
        return ("bad_json", None, None)
    if "user_id" not in obj or "timestamp" not in obj:
        return ("missing_field", None, None)
    uid, ts = obj["user_id"], obj["timestamp"]
    if uid is None or ts is None or not isinstance(uid, str):
        return ("null_field", None, None)
    if not isinstance(ts, str):
        return ("bad_timestamp", None, None)
    t = py_time(ts)
    if t is None:
        return ("bad_timestamp", None, None)
    return (None, uid, t)


# Made-up payloads for the test, one per parsing rule.
CASES = [
    (b'{"user_id":"u","timestamp":"2024-01-01T00:00:00.123456Z"}', None, dt.datetime(2024, 1, 1, 0, 0, 0, 123456)),
    (b'{"user_id":"u","timestamp":"2024-01-01T07:00:00+07:00"}', None, dt.datetime(2024, 1, 1)),
    (b'{"user_id":"u","timestamp":"2024-01-01T00:00:00","x":1}', None, dt.datetime(2024, 1, 1)),
    (b'{"user_id":"u","timestamp":"1704067200.5"}', None, dt.datetime(2024, 1, 1, 0, 0, 0, 500000)),
    (b'{"user_id":"u","timestamp":"2024"}', None, dt.datetime(1970, 1, 1, 0, 33, 44)),
    (b'{"user_id":"u","timestamp":1704067200}', "bad_timestamp", None),
    (b'{"user_id":"u","timestamp":"soon"}', "bad_timestamp", None),
    (b'{"user_id":"u","timestamp":"12:30:00"}', "bad_timestamp", None),
    (b'{"user_id":"u","timestamp":"NaN"}', "bad_timestamp", None),
    (b'{"user_id":"u","timestamp":"1e30"}', "bad_timestamp", None),
    (b'{"user_id":"u","timestamp":""}', "bad_timestamp", None),
    (b'{"user_id":"u"}', "missing_field", None),
    (b'{"user_id":null,"timestamp":"2024-01-01T00:00:00Z"}', "null_field", None),
    (b'{"user_id":7,"timestamp":"2024-01-01T00:00:00Z"}', "null_field", None),
    (b'{bad', "bad_json", None),
    (b'[1, 2]', "bad_json", None),
    (b'', "bad_json", None),
    (b'{"user_id":"u","timestamp":"2024-01-01T00:00:00Z"} trailing', "bad_json", None),
    (b'\xff', "bad_encoding", None),
]


def test_fixed_payloads(spark):
    rows = [(i, dt.datetime(2024, 1, 1), bytearray(p)) for i, (p, _, _) in enumerate(CASES)]
    df = spark.createDataFrame(rows, "message_id long, publish_time timestamp, payload binary")
    got = {r.message_id: (r.reason, r.event_time) for r in clicks.decoded(df).collect()}
    for i, (payload, reason, time) in enumerate(CASES):
        assert got[i] == (reason, time), payload
        assert py_decode(payload)[0] == reason, payload


def test_payload_must_be_a_single_object(spark):
    # Payloads made up for the test: one good object, then text after it, then a repeated key.
    good = b'{"user_id": "u", "timestamp": "2026-01-20T00:00:00Z"}'
    payloads = [good, good + good, good + b"}", good + b" x}", good + b"," + good, good + b"],[1",
                b'{"user_id": "u", "user_id": "u", "timestamp": "2026-01-20T00:00:00Z"}', b" " + good + b"\n"]
    rows = spark.createDataFrame([(i, p) for i, p in enumerate(payloads)], "message_id long, payload binary")
    got = {r.message_id: r.reason for r in decode(rows).collect()}
    assert [i for i, reason in got.items() if reason is None] == [0, 6, 7]


def test_extra_fields_are_strings_only(spark):
    payload = b'{"user_id":" u ","timestamp":"2024-01-01","event_type":5,"session_id":"s","query":"q"}'
    df = spark.createDataFrame([(1, dt.datetime(2024, 1, 1), bytearray(payload))],
                               "message_id long, publish_time timestamp, payload binary")
    r = clicks.decoded(df).first()
    assert (r.user_id, r.event_type, r.session_id, r.query) == (" u ", None, "s", "q")


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_matches_python_decoder_on_every_message(spark, folder):
    msgs = io.read_click_messages(spark, tables_dir(folder))
    got = {r.message_id: (r.reason, r.user_id, r.event_time)
           for r in clicks.once_per_id(clicks.decoded(msgs).select("message_id", "reason", "user_id", "event_time"))
           .collect()}
    raw = {r.message_id: bytes(r.payload) for r in msgs.select("message_id", "payload").distinct().collect()}
    assert len(got) == len(raw)
    for mid, payload in raw.items():
        assert got[mid] == py_decode(payload), payload[:200]


def test_rejected_and_decoded_partition_the_ids(spark):
    msgs = io.read_click_messages(spark, tables_dir("odd"))
    valid = clicks.decode_click_messages(msgs).select("message_id")
    rejected = clicks.rejected_messages(msgs).select("message_id")
    ids = msgs.select("message_id").distinct()
    assert valid.intersect(rejected).count() == 0
    assert valid.union(rejected).count() == ids.count()
    assert rejected.groupBy("message_id").count().where(F.col("count") > 1).count() == 0


def test_numeric_epoch_option(spark):
    from shoplake.functions.events import decode
    payload = b'{"user_id":"u","timestamp":1704067200}'
    df = spark.createDataFrame([(1, dt.datetime(2024, 1, 1), bytearray(payload))],
                               "message_id long, publish_time timestamp, payload binary")
    assert decode(df).first().reason == "bad_timestamp"
    assert decode(df, numeric_epoch=True).first().event_time == dt.datetime(2024, 1, 1)


def test_unwanted_text_fields_are_left_out(spark):
    # Made-up payloads: a valid event and one without a user.
    payloads = [b'{"user_id":"u","timestamp":"5","query":"q","session_id":"s"}', b'{"timestamp":"5","query":"q"}']
    rows = spark.createDataFrame([(i, bytearray(p)) for i, p in enumerate(payloads)], "message_id long, payload binary")
    got = decode(rows, texts=("query",)).drop("payload")
    assert got.columns == ["message_id", "reason", "user_id", "event_time", "query"]
    assert [(r.reason, r.user_id, r.query) for r in got.orderBy("message_id").collect()] == [(None, "u", "q"), ("missing_field", None, "q")]
