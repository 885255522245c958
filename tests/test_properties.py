"""Property tests: generated payloads and texts against plain-Python rules."""

from __future__ import annotations

import datetime as dt
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shoplake.operators import clicks, privacy
from tests.test_decode import py_decode
from tests.test_pii import py_findings, py_mask

ISO_TIMES = st.datetimes(min_value=dt.datetime(1990, 1, 1), max_value=dt.datetime(2100, 1, 1)).map(
    lambda t: t.isoformat())
STAMPS = st.one_of(
    ISO_TIMES,
    ISO_TIMES.map(lambda s: s + "Z"),
    ISO_TIMES.map(lambda s: s.replace("T", " ")),
    ISO_TIMES.map(lambda s: s + "+07:00"),
    st.floats(min_value=-1e12, max_value=1e12, allow_nan=False).map(lambda x: f"{x:.3f}"),
    st.integers(min_value=-10**13, max_value=10**13).map(str),
    st.sampled_from(["soon", "", "12:30:00", "NaN", "1e30", "inf", "2024-13-01", "2024-02-30T00:00:00"]),
    st.integers(min_value=0, max_value=2 * 10**9),
    st.none(),
)
USERS = st.one_of(st.text(max_size=12), st.none(), st.integers())


@st.composite
def payloads(draw):
    """Made-up click payloads for the test, valid and broken."""
    kind = draw(st.integers(min_value=0, max_value=9))
    if kind == 0:
        return draw(st.binary(max_size=40))
    body = {}
    if draw(st.booleans()) or kind > 2:
        body["user_id"] = draw(USERS)
    if draw(st.booleans()) or kind > 2:
        body["timestamp"] = draw(STAMPS)
    if draw(st.booleans()):
        body["event_type"] = draw(st.one_of(st.text(max_size=8), st.none(), st.integers()))
    text = json.dumps(body, ensure_ascii=draw(st.booleans()))
    if kind == 1:
        text = text[: draw(st.integers(min_value=0, max_value=len(text)))]
    if kind == 2:
        text = "[" + text + "]"
    return text.encode("utf-8")


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(payloads(), min_size=50, max_size=120))
def test_decoding_agrees_with_python(spark, batch):
    rows = [(i, dt.datetime(2024, 1, 1), bytearray(p)) for i, p in enumerate(batch)]
    df = spark.createDataFrame(rows, "message_id long, publish_time timestamp, payload binary")
    got = {r.message_id: (r.reason, r.user_id, r.event_time) for r in clicks.decoded(df).collect()}
    for i, p in enumerate(batch):
        assert got[i] == py_decode(p), p


PII_PIECES = st.one_of(
    st.text(max_size=15),
    st.from_regex(r"[a-z]{1,8}@[a-z]{1,8}\.(com|co\.id|org)", fullmatch=True),
    st.from_regex(r"\+[0-9]{1,3} [0-9]{3}-[0-9]{4}-[0-9]{4}", fullmatch=True),
    st.from_regex(r"(NIK |KTP |ref )?[0-9]{16}", fullmatch=True),
)


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.lists(PII_PIECES, max_size=8).map(" ".join), min_size=30, max_size=60))
def test_findings_and_masks_agree_with_python(spark, texts):
    df = spark.createDataFrame([(str(i), t) for i, t in enumerate(texts)], "item_key string, text string") \
        .select(F.lit("t").alias("source"), "item_key", "text")
    found = {}
    for r in privacy.inspect(df).collect():
        found.setdefault(int(r.item_key), []).append((r.info_type, r.start, r.length, r.likelihood))
    masked = {int(r.item_key): r.masked_text for r in privacy.mask(df).collect()}
    for i, t in enumerate(texts):
        assert sorted(found.get(i, [])) == sorted(py_findings(t))
        assert masked[i] == py_mask(t)
        assert len(masked[i]) == len(t)
