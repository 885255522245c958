"""Streaming jobs: agreement with batch, lateness, and restart from a checkpoint."""

from __future__ import annotations

import datetime as dt
import glob
import json
import os
import re
import tempfile
import time
from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from shoplake.operators import clicks
from shoplake.sources import schemas as S
from shoplake.sources.lake import Lake
from shoplake.streaming import clickstream, refresh
from tests.conftest import tables_dir

T0 = dt.datetime(2024, 1, 1)


def message(mid, user, event_s, publish_s):
    """A made-up click message: event and publish times in seconds after T0."""
    body = {"user_id": user, "timestamp": (T0 + dt.timedelta(seconds=event_s)).isoformat() + "Z",
            "event_type": "click", "session_id": "sess_000001"}
    return (mid, T0 + dt.timedelta(seconds=publish_s), bytearray(json.dumps(body).encode()))


def write_batches(spark, folder, batches):
    """One Parquet file per batch, older batches with older modification times."""
    os.makedirs(folder, exist_ok=True)
    stamp = time.time() - 1000
    for i, rows in enumerate(batches):
        out = os.path.join(folder, f"b{i:03d}")
        spark.createDataFrame(rows, S.CLICK_MESSAGES).coalesce(1).write.parquet(out)
        for name in os.listdir(out):
            if name.endswith(".parquet"):
                target = os.path.join(folder, f"batch{i:03d}.parquet")
                os.rename(os.path.join(out, name), target)
                os.utime(target, (stamp + i, stamp + i))


def expected(spark, rows, lateness=120):
    df = spark.createDataFrame(rows, S.CLICK_MESSAGES)
    max_publish = max(r[1] for r in rows)
    pairs = clicks.sliding_windows(clicks.valid_events(df))
    deadline = F.col("window_end") + F.expr(f"INTERVAL {lateness} SECONDS")
    counts = (pairs.where(F.col("publish_time") < deadline)
              .groupBy("user_id", "window_start", "window_end").agg(F.count("*").alias("event_count"))
              .where(deadline <= F.lit(max_publish)))
    return {(r.user_id, r.window_start): r.event_count for r in counts.collect()}


def run(spark, incoming, work, per_trigger=1):
    stream = spark.readStream.schema(S.CLICK_MESSAGES).option("maxFilesPerTrigger", per_trigger).parquet(incoming)
    lake = Lake(work)
    for query in clickstream.start_activity_job(stream, lake.activity_table(spark), f"{work}/rejects", f"{work}/checkpoints"):
        query.awaitTermination()
    got = clickstream.read_activity(lake.activity_table(spark)).collect()
    return {(r.user_id, r.window_start): r.event_count for r in got}, got


BATCHES = [
    [message(1, "a", 30, 31), message(2, "b", 250, 250)],
    [message(3, "b", 251, 252), message(3, "b", 251, 252)],
    # Published late for some of its windows, a year-ahead clock, and a bad payload.
    [message(4, "a", 40, 400), message(5, "c", 86400 * 365, 410),
     (6, T0 + dt.timedelta(seconds=420), bytearray(b'{"user_id": "a"}'))],
    [message(7, "b", 900, 900)],
    [message(8, "b", 901, 905), message(9, "a", 50, 1000)],
]


def test_stream_equals_batch_rule(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    write_batches(spark, f"{work}/incoming", BATCHES)
    got, rows = run(spark, f"{work}/incoming", work)
    assert got == expected(spark, [r for b in BATCHES for r in b])
    assert all(r.processed_at.microsecond == 0 for r in rows)
    rejects = spark.read.parquet(f"{work}/rejects").collect()
    assert [(r.message_id, r.reason) for r in rejects] == [(6, "missing_field")]


def test_restart_neither_loses_nor_repeats(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    write_batches(spark, f"{work}/incoming", BATCHES[:2])
    run(spark, f"{work}/incoming", work)
    write_batches(spark, f"{work}/more", BATCHES[2:])
    for name in sorted(os.listdir(f"{work}/more")):
        if name.endswith(".parquet"):
            os.rename(f"{work}/more/{name}", f"{work}/incoming/later_{name}")
    got, rows = run(spark, f"{work}/incoming", work)
    assert len(rows) == len(got)
    assert got == expected(spark, [r for b in BATCHES for r in b])


def test_completed_days_replace_streamed_counts_while_the_stream_goes_on(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    activity = Lake(work).activity_table(spark)
    cutover = T0 + dt.timedelta(seconds=240)
    write_batches(spark, f"{work}/incoming", BATCHES[:3])
    run(spark, f"{work}/incoming", work)
    first = spark.createDataFrame([r for b in BATCHES[:3] for r in b], S.CLICK_MESSAGES)
    clickstream.correct_activity(first, activity, cutover)
    complete = {(r.user_id, r.window_start): r.event_count for r in clicks.window_counts(clicks.valid_events(first)).collect()
                if r.window_start < cutover}

    def shown():
        rows = clickstream.read_activity(activity).collect()
        assert len(rows) == len({(r.user_id, r.window_start) for r in rows})
        return {(r.user_id, r.window_start): r.event_count for r in rows}

    before = shown()
    assert {k: n for k, n in before.items() if k[1] < cutover} == complete
    clickstream.correct_activity(first, activity, cutover)
    assert shown() == before
    write_batches(spark, f"{work}/more", BATCHES[3:])
    for name in sorted(f for f in os.listdir(f"{work}/more") if f.endswith(".parquet")):
        os.rename(f"{work}/more/{name}", f"{work}/incoming/later_{name}")
    run(spark, f"{work}/incoming", work)
    later = {k: n for k, n in expected(spark, [r for b in BATCHES for r in b]).items() if k[1] >= cutover}
    assert shown() == complete | later


def test_refresh_takes_in_new_input_once(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    write_batches(spark, f"{work}/incoming", BATCHES)
    messages = spark.readStream.schema(S.CLICK_MESSAGES).option("maxFilesPerTrigger", 1).parquet(f"{work}/incoming")
    root, lake = tables_dir("sf0.001"), Lake(work)

    def state():
        rows = refresh.refresh_features_from_raw(spark, root, messages, work_dir=work)
        return sorted(map(tuple, rows.collect())), lake.read_fact(spark).count(), lake.activity_table(spark).read().count()

    first = state()
    stored = spark.read.parquet(f"{root}/user_activity.parquet").count()
    assert first[2] == stored + len(expected(spark, [r for b in BATCHES for r in b]))
    assert state() == first


def test_a_micro_batch_is_decoded_once_for_counts_and_rejects(spark, monkeypatch):
    work, decoded, decode = tempfile.mkdtemp(prefix="run-", dir="/tmp"), [], clickstream.decode
    monkeypatch.setattr(clickstream, "decode", lambda *args, **kwargs: decoded.append(1) or decode(*args, **kwargs))
    write_batches(spark, f"{work}/incoming", BATCHES)
    run(spark, f"{work}/incoming", work)
    assert len(decoded) == len(BATCHES)


def test_a_micro_batch_is_taken_from_its_source_once(spark):
    work, taken = tempfile.mkdtemp(prefix="run-", dir="/tmp"), spark.sparkContext.accumulator(0)
    rows = [r for b in BATCHES for r in b]
    # Empty micro-batches, also as the first, move no clock.
    write_batches(spark, f"{work}/incoming", [[], *BATCHES[:2], [], *BATCHES[2:]])
    noted = F.udf(lambda message_id: taken.add(1) or True, "boolean")
    stream = spark.readStream.schema(S.CLICK_MESSAGES).option("maxFilesPerTrigger", 1).parquet(f"{work}/incoming").where(noted("message_id"))
    activity = Lake(work).activity_table(spark)
    for query in clickstream.start_activity_job(stream, activity, f"{work}/rejects", f"{work}/checkpoints"):
        query.awaitTermination()
    assert {(r.user_id, r.window_start): r.event_count for r in clickstream.read_activity(activity).collect()} == expected(spark, rows)
    assert taken.value == len(rows)


def test_streamed_rows_are_stored_with_the_range_of_their_times(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    write_batches(spark, f"{work}/incoming", BATCHES)
    run(spark, f"{work}/incoming", work)
    stored = [pq.ParquetFile(f).metadata for f in glob.glob(f"{Lake(work).activity}/data/**/*.parquet", recursive=True)]
    columns = [m.row_group(0).column(i) for m in stored if m.num_rows for i in range(m.num_columns)]
    assert {c.path_in_schema for c in columns if c.statistics and c.statistics.has_min_max} >= {"window_start", "window_end"}
