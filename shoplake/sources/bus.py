"""Adapters between the shop's message columns and Kafka's record layout.

The click jobs read ``(message_id, publish_time, payload)``. A Kafka source
(``spark.readStream.format("kafka")``) yields ``key, value, topic,
partition, offset, timestamp, headers``; :func:`messages_from_kafka` maps
one to the other. A message id sent by the producer in a header is used when
present, so redelivered copies keep their id; otherwise the record's
(topic, partition, offset), which Kafka never reuses, names the message.

:func:`kafka_records` shapes encoded events for ``writeStream.format("kafka")``
or ``write.format("kafka")``: the message id as the key, the JSON text as
the value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MESSAGE_ID_HEADER = "message_id"


def messages_from_kafka(records: DataFrame, id_header: str | None = MESSAGE_ID_HEADER) -> DataFrame:
    """Kafka records as click messages: ``message_id, publish_time, payload``."""
    by_offset = F.xxhash64(F.col("topic"), F.col("partition"), F.col("offset"))
    message_id = by_offset
    if id_header and "headers" in records.columns:
        header = F.filter(F.col("headers"), lambda h: h["key"] == F.lit(id_header))
        from_header = F.try_element_at(header, F.lit(1))["value"].cast("string").try_cast("bigint")
        message_id = F.coalesce(from_header, by_offset)
    return records.select(message_id.alias("message_id"),
                          F.col("timestamp").cast("timestamp").alias("publish_time"),
                          F.col("value").cast("binary").alias("payload"))


def kafka_records(encoded: DataFrame) -> DataFrame:
    """Encoded events (``message_id``, JSON ``value``) as Kafka key and value."""
    return encoded.select(F.col("message_id").cast("string").alias("key"), F.col("value").cast("string"))
