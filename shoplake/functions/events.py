"""Decoding of raw click message payloads into typed events.

A payload is a valid event when its bytes are UTF-8, they hold exactly one
JSON object, ``user_id`` is a JSON string, and ``timestamp`` is a JSON string
that reads either as ISO-8601 starting ``YYYY-MM-DD`` or as epoch seconds.
Every other payload gets the first reason that applies, in this order:

``bad_encoding`` < ``bad_json`` < ``missing_field`` < ``null_field`` <
``bad_timestamp``.

All of it is built-in Spark expressions: the JSON text is parsed once into a
VARIANT, which keeps the JSON type of each value, so a numeric timestamp or a
null user id can be told apart from a string without a Python UDF.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rejection reasons, in the order they are checked.
BAD_ENCODING = "bad_encoding"
BAD_JSON = "bad_json"
MISSING_FIELD = "missing_field"
NULL_FIELD = "null_field"
BAD_TIMESTAMP = "bad_timestamp"
REASONS = [BAD_ENCODING, BAD_JSON, MISSING_FIELD, NULL_FIELD, BAD_TIMESTAMP]

# ISO-8601 instant: date, optional T or space and time with up to six fraction
# digits, optional Z or +hh:mm / -hh:mm offset. No offset means UTC.
ISO_TIMESTAMP = (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
                 r"([T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?"
                 r"(Z|[+-][0-9]{2}:[0-9]{2})?$")

# Decimal epoch seconds, optionally signed, with an optional exponent.
EPOCH_SECONDS = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"

# Epoch seconds of 0001-01-01T00:00:00Z and of 10000-01-01T00:00:00Z.
MIN_EPOCH_SECONDS = -62135596800
MAX_EPOCH_SECONDS = 253402300800


def event_time_from_text(ts: Column) -> Column:
    """Instant of a timestamp string, or null when neither form reads it.

    The ISO branch is gated by a pattern first, because a plain cast would
    also read ``"2024"`` as a year and ``"12:30:00"`` as a time of today.
    Epoch seconds go through an exact decimal so that ``1769301260.593``
    keeps its milliseconds.
    """
    iso = F.when(ts.rlike(ISO_TIMESTAMP), _try_cast(ts, "timestamp"))
    seconds = _try_cast(F.trim(ts), "decimal(38,9)")
    in_range = (seconds >= F.lit(MIN_EPOCH_SECONDS)) & (seconds < F.lit(MAX_EPOCH_SECONDS))
    micros = _try_cast(F.round(seconds * F.lit(1000000), 0), "bigint")
    epoch = F.when(ts.rlike(EPOCH_SECONDS) & in_range, F.timestamp_micros(micros))
    return F.coalesce(iso, epoch)


def _try_cast(col: Column, type_name: str) -> Column:
    return col.try_cast(type_name)


def _json_type(v: Column) -> Column:
    return F.schema_of_variant(v)


def _string_value(v: Column) -> Column:
    """The string of a variant holding a JSON string, else null."""
    return F.when(_json_type(v) == F.lit("STRING"), F.variant_get(v, "$", "string"))


def _number_text(v: Column) -> Column:
    """A JSON string's value, or a JSON number written as text."""
    kind = _json_type(v)
    number = kind.isin("BIGINT", "DOUBLE", "FLOAT") | kind.startswith("DECIMAL")
    return F.when(kind == F.lit("STRING"), F.variant_get(v, "$", "string")).when(
        number, F.variant_get(v, "$", "string"))


def payload_string(payload: Column, key: str) -> Column:
    """The JSON string under ``key`` in the payload of a valid event, or null."""
    return _string_value(F.try_variant_get(F.try_parse_json(payload.cast("string")), f"$.{key}", "variant"))


TEXT_FIELDS = ("event_type", "session_id", "query")


def decode(messages: DataFrame, payload: str = "payload", numeric_epoch: bool = False,
           texts: Sequence[str] = TEXT_FIELDS) -> DataFrame:
    """Add ``reason`` (null when valid) and the decoded event fields.

    A timestamp that is a JSON number is rejected unless ``numeric_epoch`` is
    set, in which case it is read as epoch seconds like a numeric string.

    Added columns: ``reason, user_id, event_time, event_type, session_id,
    query``. ``event_type``, ``session_id`` and ``query`` are kept only when
    they are JSON strings and do not affect validity; ``query`` is also kept
    for objects that are not valid events. ``texts`` names those of the three
    that are wanted; each one left out saves its share of the decoding.

    The work is split into successive projections. Each expensive value (the
    JSON parse, the timestamp parse) is a column of its own and is referenced
    several times downstream, so the optimizer keeps it computed once per row
    instead of inlining a copy into every field that uses it.
    """
    base = messages.columns
    text = F.col(payload).cast("string")
    step1 = messages.withColumn("_text", text).withColumn("_utf8", F.is_valid_utf8(F.col("_text")))
    # The parser tolerates text after a value. So the text is parsed as the
    # first of two array elements, and only where the second one is found to be
    # the text's own hash was the text a single value.
    messages.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    step1 = step1.withColumn("_hash", F.md5(F.col(payload)))
    pair = F.concat(F.lit("["), F.col("_text"), F.lit(',"'), F.col("_hash"), F.lit('"]'))
    step2 = step1.withColumn("_pair", F.try_parse_json(F.when(F.col("_utf8"), pair)))
    v = F.col("_pair")
    single = F.try_variant_get(v, "$[1]", "string") == F.col("_hash")
    # A JSON value whose text starts with a brace is an object. All wanted
    # fields are taken out of it together, in one pass over the object.
    is_object = single & F.col("_text").rlike(r"^[ \t\r\n]*\{")
    wanted = ", ".join(f"{name}: variant" for name in ("user_id", "timestamp", *texts))
    step3 = step2.select(
        *base, "_utf8",
        F.coalesce(is_object, F.lit(False)).alias("_obj"),
        F.try_variant_get(v, "$[0]", f"struct<{wanted}>").alias("_event"))
    uid, ts = F.col("_event.user_id"), F.col("_event.timestamp")
    step4 = step3.select(
        *base, "_utf8", "_obj", "_event",
        _json_type(uid).alias("_uid_t"),
        _json_type(ts).alias("_ts_t"),
        (_number_text(ts) if numeric_epoch else _string_value(ts)).alias("_ts_s"))
    step4 = step4.withColumn("_time", event_time_from_text(F.col("_ts_s")))
    reason = (F.when(~F.col("_utf8"), F.lit(BAD_ENCODING))
              .when(~F.col("_obj"), F.lit(BAD_JSON))
              .when(uid.isNull() | ts.isNull(), F.lit(MISSING_FIELD))
              .when((F.col("_uid_t") != F.lit("STRING")) | (F.col("_ts_t") == F.lit("VOID")), F.lit(NULL_FIELD))
              .when(F.col("_time").isNull(), F.lit(BAD_TIMESTAMP)))
    step5 = step4.select(*base, "_obj", "_event", "_time", reason.alias("reason"))
    ok = F.col("reason").isNull()
    fields = F.struct(
        F.col("reason"),
        F.when(ok, F.variant_get(uid, "$", "string")).alias("user_id"),
        F.when(ok, F.col("_time")).alias("event_time"),
        *[F.when(F.col("_obj") if name == "query" else ok, _string_value(F.col(f"_event.{name}"))).alias(name) for name in texts])
    # The fields leave through a one-row generator. A later filter on them
    # (say, valid events only) then stays above it; pushed below a plain
    # projection it would inline the whole decoding into the filter.
    return step5.select(*base, F.inline(F.array(fields)))
