"""Kafka record adapters, on records made up for the test in Kafka's layout."""

from __future__ import annotations

import datetime as dt

from shoplake.operators import clicks
from shoplake.sources import bus

KAFKA = ("key binary, value binary, topic string, partition int, offset long, timestamp timestamp, "
         "timestampType int, headers array<struct<key:string,value:binary>>")


def test_messages_from_kafka_uses_header_id_then_offset(spark):
    t = dt.datetime(2024, 1, 1)
    body = bytearray(b'{"user_id":"u","timestamp":"2024-01-01T00:00:00Z"}')
    rows = [(None, body, "clicks", 0, 10, t, 0, [("message_id", bytearray(b"77"))]),
            (None, body, "clicks", 0, 11, t, 0, [("message_id", bytearray(b"77"))]),
            (None, body, "clicks", 1, 10, t, 0, [])]
    msgs = bus.messages_from_kafka(spark.createDataFrame(rows, KAFKA))
    assert msgs.columns == ["message_id", "publish_time", "payload"]
    ids = [r.message_id for r in msgs.collect()]
    assert ids[0] == ids[1] == 77 and ids[2] != 77
    events = clicks.decode_click_messages(msgs).collect()
    assert len(events) == 2 and {e.user_id for e in events} == {"u"}


def test_kafka_records_carry_key_and_json(spark):
    encoded = spark.createDataFrame([(5, '{"user_id":"u"}')], "message_id long, value string")
    r = bus.kafka_records(encoded).first()
    assert (r.key, r.value) == ("5", '{"user_id":"u"}')
