"""Late clicks are kept by their own stream and set beside what the windows counted."""

from __future__ import annotations

import glob

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from shoplake.streaming import clickstream


def test_corrections_add_up_per_window(spark):
    window = "user_id string, window_start timestamp, window_end timestamp"
    first, second = [f"timestamp'2026-01-01 00:0{m}:00'" for m in (0, 1)]
    end = "timestamp'2026-01-01 00:06:00'"
    late = spark.sql(f"SELECT * FROM VALUES ('a', {first}, {end}), ('a', {first}, {end}), ('b', {second}, {end}) "
                     "AS t(user_id, window_start, window_end)").to(spark.createDataFrame([], window).schema)
    activity = spark.sql(f"SELECT 'a' AS user_id, {first} AS window_start, {end} AS window_end, 5L AS event_count "
                         f"UNION ALL SELECT 'c', {first}, {end}, 7L")
    got = clickstream.late_corrections(late, activity).select("user_id", "streamed_count", "late_count").collect()
    assert sorted(map(tuple, got)) == [("a", 5, 2), ("b", 0, 1)]
    plan = clickstream.late_corrections(late, activity)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastExchange" not in plan


def test_stream_keeps_each_late_event_once_across_restarts(spark, tmp_path):
    incoming, kept, checkpoint = (str(tmp_path / name) for name in ("incoming", "late", "checkpoint"))
    # Made-up messages: the first is published ten minutes after its event, the second at once; both come twice.
    sent = [(1, "00:10:00", "00:00:00"), (2, "00:11:00", "00:11:00")]
    for message, published, clicked in sent:
        payload = f'{{"user_id": "a", "timestamp": "2026-01-01T{clicked}Z"}}'
        row = spark.sql(f"SELECT {message}L AS message_id, timestamp'2026-01-01 {published}' AS publish_time, "
                        f"encode('{payload}', 'UTF-8') AS payload")
        row.unionAll(row).coalesce(1).write.mode("append").parquet(incoming)
        messages = spark.readStream.schema(row.schema).parquet(incoming)
        clickstream.start_late_clicks_job(messages, kept, checkpoint).awaitTermination()
    rows = clickstream.read_late_clicks(spark, kept).select("message_id", "window_start", "reason").collect()
    assert len(rows) == len(set(rows)) == 5
    assert {(r["message_id"], r["reason"]) for r in rows} == {(1, "published_too_late")}


def test_messages_behind_the_newest_are_kept_once(spark, tmp_path):
    incoming, kept, checkpoint = (str(tmp_path / name) for name in ("incoming", "late", "checkpoint"))
    # Made-up messages (id, seconds of publishing and of the click): the second arrives 50 s behind the first, within the
    # allowed 60 s; the third 200 s behind, and again with the fourth; a copy of the first comes last.
    for batch in ([(1, 300, 300)], [(2, 250, 250), (3, 100, 100)], [(3, 100, 100), (4, 400, 400)], [(1, 300, 300)]):
        rows = [f"({i}L, timestamp'2026-01-01 00:00:00' + INTERVAL {p} SECONDS, encode('{{\"user_id\": \"a\", \"timestamp\": \"' || "
                f"date_format(timestamp'2026-01-01 00:00:00' + INTERVAL {c} SECONDS, \"yyyy-MM-dd'T'HH:mm:ss'Z'\") || '\"}}', 'UTF-8'))" for i, p, c in batch]
        spark.sql(f"SELECT * FROM VALUES {', '.join(rows)} AS t(message_id, publish_time, payload)").coalesce(1).write.mode("append").parquet(incoming)
        messages = spark.readStream.schema("message_id long, publish_time timestamp, payload binary").parquet(incoming)
        clickstream.start_late_clicks_job(messages, kept, checkpoint, disorder=60).awaitTermination()
    rows = clickstream.read_late_clicks(spark, kept).collect()
    assert len(rows) == 5 and {(r.message_id, r.reason) for r in rows} == {(3, "arrived_too_late")}


def test_messages_are_taken_twice_and_remembered_with_the_range_of_their_times(spark, tmp_path):
    incoming, kept, checkpoint = (str(tmp_path / name) for name in ("incoming", "late", "checkpoint"))
    taken = spark.sparkContext.accumulator(0)
    noted = F.udf(lambda message_id: taken.add(1) or True, "boolean")
    # Made-up messages: one published ten minutes after its event, one that is no event, and then a micro-batch without any.
    late = '{"user_id": "a", "timestamp": "2026-01-01T00:00:00Z"}'
    rows = spark.sql("SELECT * FROM VALUES "
                     f"(1L, timestamp'2026-01-01 00:10:00', encode('{late}', 'UTF-8')), (2L, timestamp'2026-01-01 00:11:00', encode('?', 'UTF-8')) "
                     "AS t(message_id, publish_time, payload)").coalesce(1)
    for batch in (rows, rows.where("message_id < 0")):
        batch.write.mode("append").parquet(incoming)
        messages = spark.readStream.schema(rows.schema).parquet(incoming).where(noted("message_id"))
        clickstream.start_late_clicks_job(messages, kept, checkpoint).awaitTermination()
    assert sorted({r.message_id for r in clickstream.read_late_clicks(spark, kept).collect()}) == [1]
    # Once to remember the ids and once to decode the payloads.
    assert taken.value == 4
    stored = [pq.ParquetFile(f).metadata for f in glob.glob(f"{checkpoint}/seen/batch=0/*.parquet")]
    times = [m.row_group(0).column(1) for m in stored if m.num_rows]
    assert times and all(c.path_in_schema == "publish_time" and c.statistics.has_min_max for c in times)
