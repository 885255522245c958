"""Batch operators over raw click messages.

Messages are decoded with a narrow projection first and de-duplicated by
``message_id`` afterwards, so the shuffle that removes bus redeliveries moves
a few small columns instead of whole payloads (a payload can carry a very long
user agent). Counts per user and window deal the events to tasks by user and
hour, which spreads a hot automated user, and expand them into windows there.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions.events import TEXT_FIELDS, decode

WINDOW_SECONDS = 300
SLIDE_SECONDS = 60
LATENESS_SECONDS = 120
SECONDS_PER_EVENT = 120
MESSAGES_PER_TASK = 250_000
HOUR = 3600

EVENT_COLUMNS = ["message_id", "publish_time", "user_id", "event_time", "event_type", "session_id"]


def decoded(messages: DataFrame) -> DataFrame:
    """Every message with its decoding outcome; the payload is dropped."""
    return decode(messages).drop("payload")


def dedupe_tasks(messages: DataFrame) -> int | None:
    """How many tasks should de-duplicate ``messages``, or null if the session's usual number will do.

    A task gets a bounded number of messages, however many there are in all.
    """
    return tasks_for(messages.sparkSession, messages.count())


def tasks_for(spark: SparkSession, messages: int) -> int | None:
    """How many tasks a number of messages needs, or null if the session's usual number will do."""
    tasks = -(-messages // MESSAGES_PER_TASK)
    return tasks if tasks > int(spark.conf.get("spark.sql.shuffle.partitions")) else None


def once_per_id(rows: DataFrame, tasks: int | None = None) -> DataFrame:
    """One row per message id, for rows derived from messages alone.

    Redelivered copies share id, publish time and payload, so whatever is
    derived from them is identical too, and a plain ``distinct`` on the
    derived columns keeps one copy per id. Unlike ``dropDuplicates`` on the
    id, it needs no per-group buffer, so Spark plans a hash aggregate with
    map-side partial de-duplication. Given a number of ``tasks``, rows are
    first dealt to that many by id, so none of them holds more than its share.
    """
    return (rows.repartition(tasks, "message_id") if tasks else rows).distinct()


def dedupe_messages(messages: DataFrame) -> DataFrame:
    """One row per message_id; redelivered copies are identical, so any copy will do."""
    return once_per_id(messages.select("message_id", "publish_time", "payload"), dedupe_tasks(messages))


def valid_events(messages: DataFrame, distinct_ids: bool = True, texts: Sequence[str] = TEXT_FIELDS) -> DataFrame:
    """Decoded valid events, one per message id unless ``distinct_ids`` is off.

    Turning de-duplication off is only correct for results that copies cannot
    change, such as distinct users. ``texts`` names the optional text fields
    that are wanted; the others are neither decoded nor shuffled.
    """
    events = (decode(messages, texts=texts).where(F.col("reason").isNull())
              .select("message_id", "publish_time", "user_id", "event_time", *texts))
    return once_per_id(events, dedupe_tasks(messages)) if distinct_ids else events


def decode_click_messages(messages: DataFrame) -> DataFrame:
    return valid_events(messages, texts=("event_type", "session_id")).select(*EVENT_COLUMNS)


def rejected_messages(messages: DataFrame) -> DataFrame:
    """Messages that are not valid events, with the first reason they fail."""
    rejected = (decode(messages.select("message_id", "publish_time", "payload"))
                .where(F.col("reason").isNotNull())
                .select("message_id", "publish_time", "payload", "reason"))
    return once_per_id(rejected)


def parse_outcomes(messages: DataFrame) -> DataFrame:
    """One row per distinct message id with ``outcome`` = ``valid`` or its reason."""
    return once_per_id(decoded(messages)
                       .select("message_id", "publish_time",
                               F.coalesce("reason", F.lit("valid")).alias("outcome")))


def parse_quality_hourly(messages: DataFrame) -> DataFrame:
    return (parse_outcomes(messages)
            .groupBy(F.date_trunc("hour", "publish_time").alias("publish_hour"), "outcome")
            .agg(F.count("*").alias("messages")))


def sliding_windows(events: DataFrame, size: int = WINDOW_SECONDS, slide: int = SLIDE_SECONDS) -> DataFrame:
    """One row per event and window holding it; windows start on whole slides."""
    return (events
            .withColumn("w", F.window("event_time", f"{size} seconds", f"{slide} seconds"))
            .withColumn("window_start", F.col("w.start"))
            .withColumn("window_end", F.col("w.end"))
            .drop("w"))


def window_counts(events: DataFrame, size: int = WINDOW_SECONDS, slide: int = SLIDE_SECONDS, tasks: int | None = None,
                  counts: Column | None = None, earlier: DataFrame | None = None) -> DataFrame:
    """Events per user and sliding window, with no lateness cut unless ``counts`` says which pairs of event and window count.

    Copies of an event count once. Events go to the tasks of the hours that
    their windows start in, mostly one, so that a single shuffle of about one
    row per event serves both to drop copies and to count. ``tasks`` is as in
    :func:`once_per_id`. ``earlier`` holds counts of other events, which are
    added; only they are shuffled for that.
    """
    def hour(seconds: Column) -> Column:
        return F.floor(seconds / HOUR)

    at = F.unix_seconds("event_time")
    hours = F.sequence(hour(at - (size - 1)), hour(at))
    dealt = events.select("message_id", "publish_time", "user_id", "event_time", F.explode(hours).alias("hour"))
    by_hour = [*([tasks] if tasks else []), "user_id", "hour"]
    dealt = dealt.repartition(*by_hour).distinct()
    # Windows are listed by a generator, as it keeps the rows where they were dealt to; the window function's expansion does not.
    starts = F.sequence((F.floor((at - size) / slide) + 1) * slide, F.floor(at / slide) * slide, F.lit(slide).cast("long"))
    pairs = (dealt.withColumn("start", F.explode(starts)).where(hour(F.col("start")) == F.col("hour"))
             .withColumn("window_start", F.timestamp_seconds("start")).withColumn("window_end", F.timestamp_seconds(F.col("start") + size)))
    if counts is not None:
        pairs = pairs.where(counts)
    window, total = ["user_id", "hour", "window_start", "window_end"], F.count("*")
    if earlier is not None:
        known = earlier.withColumn("hour", hour(F.unix_seconds("window_start"))).repartition(*by_hour)
        pairs = pairs.select(*window, F.lit(1).cast("long").alias("event_count")).unionByName(known)
        total = F.sum("event_count")
    return pairs.groupBy(*window).agg(total.alias("event_count")).drop("hour")


def message_window_counts(messages: DataFrame) -> DataFrame:
    """Valid events among ``messages`` per user and sliding window."""
    return window_counts(valid_events(messages, distinct_ids=False, texts=()), tasks=dedupe_tasks(messages))


def late_drops(events: DataFrame, lateness: int = LATENESS_SECONDS,
               size: int = WINDOW_SECONDS, slide: int = SLIDE_SECONDS) -> DataFrame:
    """Event and window pairs refused because the event was published too late."""
    pairs = sliding_windows(events.select("message_id", "user_id", "event_time", "publish_time"), size, slide)
    deadline = F.col("window_end") + F.expr(f"INTERVAL {lateness} SECONDS")
    return pairs.where(F.col("publish_time") >= deadline)


def dedupe_republished(messages: DataFrame) -> DataFrame:
    """Collapse valid events whose payload bytes are identical under different ids.

    Copies are grouped by the SHA-256 of the payload, so the shuffle carries
    32 bytes per message instead of the payload itself. The earliest copy
    (publish time, then message id) represents the event.
    """
    rows = once_per_id(
        decode(messages.select("message_id", "publish_time", "payload",
                               F.sha2(F.col("payload"), 256).alias("payload_key")))
        .where(F.col("reason").isNull())
        .select("message_id", "publish_time", "payload_key", "user_id", "event_time"))
    first = F.min(F.struct("publish_time", "message_id", "user_id", "event_time"))
    return (rows.groupBy("payload_key")
            .agg(first.alias("f"), F.count("*").alias("copies"))
            .select("f.message_id", "f.publish_time", "f.user_id", "f.event_time", "copies"))


def session_durations(events: DataFrame) -> DataFrame:
    """Length of each (user, session) from its first to its last event."""
    micros = F.unix_micros
    return (events.where(F.col("session_id").isNotNull())
            .groupBy("user_id", "session_id")
            .agg(F.count("*").alias("events"),
                 F.min("event_time").alias("first_event_time"),
                 F.max("event_time").alias("last_event_time"))
            .withColumn("duration_seconds",
                        (micros("last_event_time") - micros("first_event_time")) / F.lit(1e6)))


def events_per_type_daily(events: DataFrame) -> DataFrame:
    return (events
            .groupBy(F.to_date("event_time").alias("event_date"), "event_type")
            .agg(F.count("*").alias("events"), F.count_distinct("user_id").alias("users")))


def daily_active_users_approx(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct users per event date."""
    return (events
            .groupBy(F.to_date("event_time").alias("event_date"))
            .agg(F.approx_count_distinct("user_id", rsd).cast("double").alias("users_estimate")))


def heavy_hitters(events: DataFrame, support: float = 0.01) -> DataFrame:
    """Users whose share of all events is at least ``support``.

    Counting is a two-phase aggregation: each task keeps a partial count per
    user (spilling to disk past its memory) and only the partial counts are
    shuffled, so memory per task stays bounded however many users there are.
    The shares are exact.
    """
    per_user = events.groupBy("user_id").agg(F.count("*").alias("n"))
    # The total sums the per-user counts of the same plan, so Spark reuses
    # one exchange and the events are read and decoded once. It is a single
    # row, joined back by broadcast.
    total = per_user.agg(F.sum("n").alias("total")).withColumn("_one", F.lit(1))
    return (per_user.withColumn("_one", F.lit(1))
            .join(F.broadcast(total), "_one")
            .select("user_id", (F.col("n") / F.col("total")).alias("share_estimate"))
            .where(F.col("share_estimate") >= F.lit(support)))


def lag_quantiles_hourly(events: DataFrame, lateness: int = LATENESS_SECONDS,
                         accuracy: int = 10000) -> DataFrame:
    """Publish delay percentiles and late share per publish hour."""
    lag = (F.unix_micros("publish_time") - F.unix_micros("event_time")) / F.lit(1e6)
    return (events
            .select(F.date_trunc("hour", "publish_time").alias("publish_hour"), lag.alias("lag"))
            .groupBy("publish_hour")
            .agg(F.count("*").alias("events"),
                 F.percentile_approx("lag", [0.5, 0.99], accuracy).alias("q"),
                 F.avg((F.col("lag") > F.lit(lateness)).cast("double")).alias("late_share"))
            .select("publish_hour", "events", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p99"),
                    "late_share"))


def encode_events(events: DataFrame) -> DataFrame:
    """JSON message text of each event, with a UTC ISO time ending in Z.

    ``to_json`` omits null fields, so a missing event type or session id is
    left out rather than written as null.
    """
    stamp = F.date_format("event_time", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")
    body = F.struct(F.col("user_id"), stamp.alias("timestamp"), F.col("event_type"), F.col("session_id"))
    return events.select("message_id", F.to_json(body).alias("value"))


def window_firings(events: DataFrame, lateness: int = LATENESS_SECONDS,
                      size: int = WINDOW_SECONDS, slide: int = SLIDE_SECONDS, tasks: int | None = None) -> DataFrame:
    """Window firings of a stream that fires on time and once per late event.

    The message bus's publish time plays the watermark. Each (user, window)
    fires once on time, when the watermark passes the window's end, with the
    events published before it; then every event published within the allowed
    lateness after the end fires again on its own with a count of one, as a
    discarding pane. Later events are dropped.
    """
    pairs = sliding_windows(events.select("message_id", "user_id", "event_time", "publish_time"), size, slide)
    end = F.col("window_end")
    deadline = end + F.expr(f"INTERVAL {lateness} SECONDS")
    on_time = (window_counts(events, size, slide, tasks, F.col("publish_time") < end)
               .select("user_id", "window_start", "window_end", "event_count",
                       F.lit("ON_TIME").alias("timing"), F.col("window_end").alias("fired_at"),
                       F.lit(None).cast("long").alias("message_id")))
    late = (pairs.where((F.col("publish_time") >= end) & (F.col("publish_time") < deadline))
            .select("user_id", "window_start", "window_end", F.lit(1).cast("long").alias("event_count"),
                    F.lit("LATE").alias("timing"), F.col("publish_time").alias("fired_at"), "message_id"))
    return on_time.unionByName(late)
