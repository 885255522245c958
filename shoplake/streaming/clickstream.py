"""Streaming click counts per user in sliding windows, appended once final.

The message bus stamps each message with a publish time, and that clock closes
the windows: an event counts toward a window only if it was published before
``window_end + lateness``, and a window's row is emitted once the largest
publish time seen reaches that deadline. Event times can be skewed by a year in
either direction, so they must not drive the watermark.

Each micro-batch is counted like a batch job and added to the windows that were
still open before it; see :mod:`shoplake.streaming.carried`. Events are dealt to
tasks by user and hour, so a very active user is spread over many.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from shoplake.functions.events import decode
from shoplake.operators.clicks import (LATENESS_SECONDS, SLIDE_SECONDS, WINDOW_SECONDS, message_window_counts, sliding_windows, tasks_for,
                                       valid_events, window_counts)
from shoplake.session import use_time_statistics
from shoplake.sources import schemas as S
from shoplake.sources.loads import Live, LoadTable, stream_load
from shoplake.streaming.carried import Carried, Clock, advance, extent, instant, unseen


def closed_window_counts(messages: DataFrame, carried: Carried, size: int = WINDOW_SECONDS, slide: int = SLIDE_SECONDS,
                         lateness: int = LATENESS_SECONDS, disorder: int = 0) -> DataFrame:
    """Final (user, window, count) rows that a micro-batch of messages completes.

    ``disorder`` is how many seconds a message may arrive behind the newest one
    of the earlier micro-batches; later ones are dropped.
    """
    clock = advance(messages, carried, disorder)
    events = valid_events(messages, distinct_ids=False, texts=())
    return closed_windows(unseen(events, messages, carried, clock), carried, clock, size, slide, lateness)


def closed_windows(events: DataFrame, carried: Carried, clock: Clock, size: int = WINDOW_SECONDS, slide: int = SLIDE_SECONDS,
                   lateness: int = LATENESS_SECONDS) -> DataFrame:
    """Add a micro-batch's new ``events`` to the windows still open; returns those that are final now."""
    deadline, waiting = F.col("window_end") + F.expr(f"INTERVAL {lateness} SECONDS"), None
    if clock.since is not None:
        waiting = carried.read("windows", "user_id string, window_start timestamp, window_end timestamp, event_count long")
        waiting = waiting.where(deadline > instant(clock.since))
    counts = window_counts(events, size, slide, tasks_for(carried.spark, clock.messages), F.col("publish_time") < deadline, waiting)
    return carried.write(counts, "windows").where(deadline <= instant(clock.until))


def activity_rows(counts: DataFrame) -> DataFrame:
    """Shape counts for the activity table: write time in whole seconds and its date."""
    processed_at = F.date_trunc("second", F.current_timestamp())
    return counts.select("user_id", "event_count", processed_at.alias("processed_at"),
                         "window_start", "window_end",
                         F.to_date(processed_at).alias("processed_date"))


def append_activity(counts: DataFrame, activity: LoadTable, name: str) -> None:
    """Append final counts to the activity table, without windows of days that were corrected since."""
    done = corrected_until(activity.live())
    if done is not None:
        counts = counts.where(F.col("window_start") >= done)
    activity.append(activity_rows(counts), name)


def start_activity_job(messages: DataFrame, activity: LoadTable, rejects_path: str, checkpoint: str,
                       trigger: dict | None = None, disorder: int = 0):
    """Start the activity stream and its quarantine of rejected messages.

    Each micro-batch is read from its source and decoded once, for both. Counts become loads of the
    ``activity`` table, one per micro-batch, so other jobs can append to it as
    well; rejects go to a folder per micro-batch, see :func:`read_rejects`. A
    restart resumes after the last committed micro-batch without losing or
    repeating rows. Sources whose messages interleave, such as topics of several
    partitions, need ``disorder``, the seconds by which publish times may run
    backwards; windows are written that much later.
    Returns the running queries.
    """
    def each_batch(batch: DataFrame, batch_id: int) -> None:
        use_time_statistics(batch.sparkSession)
        carried = Carried(batch.sparkSession, f"{checkpoint}/carried", batch_id)
        rejected, observed = F.col("reason").isNotNull(), Observation()
        events = decode(batch.observe(observed, *extent()), texts=()).withColumn("payload", F.when(rejected, F.col("payload")))
        decoded = carried.write(events, "decoded")
        clock = advance(decoded, carried, disorder, observed)
        fresh = unseen(decoded, decoded, carried, clock)
        (fresh.where(rejected).select("message_id", "publish_time", "payload", "reason").distinct()
         .write.mode("overwrite").parquet(f"{rejects_path}/batch={batch_id}"))
        append_activity(closed_windows(fresh.where(~rejected), carried, clock), activity, stream_load(batch.sparkSession, batch_id))

    return (messages.writeStream.foreachBatch(each_batch).option("checkpointLocation", f"{checkpoint}/activity")
            .trigger(**(trigger or {"availableNow": True})).start(),)


def read_rejects(spark, path: str) -> DataFrame:
    """The rejected messages set aside by :func:`start_activity_job`."""
    return spark.read.schema("message_id long, publish_time timestamp, payload binary, reason string, batch long").parquet(path).drop("batch")


CORRECTED = "corrected-"


def corrected_until(live: Live) -> Column | None:
    """The latest cutover before which complete counts have replaced streamed ones."""
    done = max((name for name in live.loads if name.startswith(CORRECTED)), default=None)
    return done and F.to_timestamp(F.lit(done.removeprefix(CORRECTED)), "yyyyMMdd'T'HHmmss")


def read_activity(activity: LoadTable) -> DataFrame:
    """The activity table's rows, each window once."""
    live = activity.live()
    rows, done = activity.read(live, with_load=True), corrected_until(live)
    if done is not None:
        # A micro-batch that was closing windows while they were replaced may have added them again.
        rows = rows.where(F.col("window_start").isNull() | (F.col("window_start") >= done) | F.col("load").startswith(CORRECTED))
    return rows.select(*S.ACTIVITY_COLUMNS)


def correct_activity(messages: DataFrame, activity: LoadTable, cutover: datetime) -> None:
    """Replace the streamed counts of windows that start before ``cutover`` (UTC) by complete ones.

    ``messages`` are all messages so far, late ones included. Readers see the old
    counts until the new ones take their place, and the stream may go on
    meanwhile: whatever it still closes of the replaced days is left out.
    Counts without a window, from before the stream, stay as they are. Cutovers
    only move forward; doing one again changes nothing.
    """
    name, seen = f"{CORRECTED}{cutover:%Y%m%dT%H%M%S}", activity.live()
    if any(load >= name for load in seen.loads if load.startswith(CORRECTED)):
        return
    before = F.col("window_start") < F.to_timestamp(F.lit(name.removeprefix(CORRECTED)), "yyyyMMdd'T'HHmmss")
    streamed = activity.read(seen, with_load=True).where(F.col("window_start").isNotNull())
    loads = [r["load"] for r in streamed.select("load").distinct().collect()]
    complete = activity_rows(message_window_counts(messages).where(before))
    activity.replace_loads(streamed.where(~before).select(*complete.columns).unionByName(complete), name, loads)


LATE_EVENTS = "message_id long, user_id string, event_time timestamp, publish_time timestamp, window_start timestamp, window_end timestamp, reason string"


def start_late_clicks_job(messages: DataFrame, path: str, checkpoint: str, trigger: dict | None = None,
                          disorder: int = 0, remember: str = "7 days"):
    """Start a stream that keeps every event that the activity stream leaves out of a window.

    Appends one row per event and window with the reason: ``published_too_late``
    by the rule of the windows, or ``arrived_too_late`` for messages that came
    more than ``disorder`` seconds behind the newest one of the earlier
    micro-batches, which the activity stream drops unseen. Give both jobs the
    same source, trigger and ``disorder``, so that they draw that line alike.

    Ids are remembered for the time ``remember`` after their arrival, so that
    copies of a message are not taken for late ones. They are looked up for late
    events only, and from the earliest publish time among these.
    """
    seen = f"{checkpoint}/seen"

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        spark, observed = batch.sparkSession, Observation()
        use_time_statistics(spark)
        arrived = batch.observe(observed, *extent()).select("message_id", "publish_time", F.current_timestamp().alias("arrived_at"))
        arrived.write.mode("overwrite").parquet(f"{seen}/batch={batch_id}")
        clock = advance(batch, Carried(spark, f"{checkpoint}/carried", batch_id), disorder, observed)
        # A window ends after its events, so only events published later than the lateness can have missed one.
        delayed = F.col("publish_time") > F.col("event_time") + F.expr(f"INTERVAL {LATENESS_SECONDS} SECONDS")
        events = (decode(batch, texts=()).where(F.col("reason").isNull() & (delayed | ~clock.in_time()))
                  .select("message_id", "user_id", "event_time", "publish_time").distinct().persist())
        try:
            earliest = events.agg(F.min(F.unix_micros("publish_time"))).first()[0]
            known = (spark.read.schema("message_id long, publish_time timestamp, arrived_at timestamp, batch long").parquet(seen)
                     .where((F.col("batch") < batch_id) & (F.col("publish_time") >= instant(earliest))
                            & (F.col("arrived_at") >= F.current_timestamp() - F.expr(f"INTERVAL {remember}"))))
            deadline = F.col("window_end") + F.expr(f"INTERVAL {LATENESS_SECONDS} SECONDS")
            reason = F.when(F.col("publish_time") >= deadline, "published_too_late").when(~clock.in_time(), "arrived_too_late")
            late = sliding_windows(events.join(known.select("message_id"), "message_id", "left_anti")).withColumn("reason", reason)
            late.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(f"{path}/batch={batch_id}")
        finally:
            events.unpersist()

    return (messages.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def read_late_clicks(spark, path: str) -> DataFrame:
    """The rows written by :func:`start_late_clicks_job`."""
    return spark.read.schema(f"{LATE_EVENTS}, batch long").parquet(path).drop("batch")


def late_corrections(late: DataFrame, activity: DataFrame) -> DataFrame:
    """Windows that refused events: what the stream counted and what it left out.

    The activity table holds all windows ever counted in small files, so the join must not choose to broadcast it by their size.
    """
    window = ["user_id", "window_start", "window_end"]
    return (late.groupBy(*window).agg(F.count("*").alias("late_count"))
            .join(activity.select(*window, "event_count").hint("merge"), window, "left")
            .select(*window, F.coalesce("event_count", F.lit(0)).cast("long").alias("streamed_count"), "late_count"))


def start_active_minutes_job(messages: DataFrame, path: str, checkpoint: str, lateness: int = LATENESS_SECONDS,
                             trigger: dict | None = None, disorder: int = 0):
    """Start a stream of distinct active users and counted events per UTC minute.

    Per-user counts of whole minutes are final once a minute's deadline passes,
    so all of a minute's user rows come out of the same micro-batch, which rolls
    them up into one row per minute. A batch writes to a
    folder named after its id with overwrite, so a replayed batch replaces
    its own output and no minute is written twice.
    """
    def each_batch(batch: DataFrame, batch_id: int) -> None:
        carried = Carried(batch.sparkSession, f"{checkpoint}/carried", batch_id)
        user_minutes = closed_window_counts(batch, carried, 60, 60, lateness, disorder)
        active_users_per_minute(user_minutes).write.mode("overwrite").parquet(f"{path}/batch={batch_id}")

    return (messages.writeStream.foreachBatch(each_batch)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def read_active_minutes(spark, path: str) -> DataFrame:
    """The per-minute rows written by :func:`start_active_minutes_job`."""
    return (spark.read.schema("minute_start timestamp, users bigint, events bigint, batch bigint")
            .parquet(path).select("minute_start", "users", "events"))


def active_users_per_minute(user_minutes: DataFrame) -> DataFrame:
    """Distinct users and counted events per minute from final user-minute rows."""
    return (user_minutes.groupBy(F.col("window_start").alias("minute_start"))
            .agg(F.count("*").alias("users"), F.sum("event_count").alias("events")))
