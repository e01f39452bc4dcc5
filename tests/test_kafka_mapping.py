"""Column mapping of the Kafka source and sink, on made-up records shaped like Kafka's."""

from __future__ import annotations

import datetime as dt

from editpulse.operators.parse import normalize_live_edits
from editpulse.sinks.messages import to_kafka_records
from editpulse.sources.messages import MESSAGE_SCHEMA, from_kafka_records

KAFKA_SCHEMA = "topic string, partition int, offset bigint, key binary, value binary, timestamp timestamp"


def test_records_map_to_message_columns(spark):
    # Made-up Kafka records for the test.
    line = b"REVISION 1 2 Title 2018-06-01T00:00:00Z someone 7 2018-06-01 00:00:01"
    records = spark.createDataFrame(
        [("edit-events", 3, 17, b"1", line, dt.datetime(2018, 6, 1, 0, 0, 2)),
         ("edit-events", 3, 18, None, None, dt.datetime(2018, 6, 1, 0, 0, 3))], KAFKA_SCHEMA)
    messages = from_kafka_records(records)
    assert messages.schema.simpleString() == spark.createDataFrame([], MESSAGE_SCHEMA).schema.simpleString()
    rows = messages.orderBy("msg_offset").collect()
    assert (rows[0]["partition_id"], rows[0]["msg_offset"], rows[0]["msg_key"]) == (3, 17, "1")
    assert rows[1]["value"] is None
    live = normalize_live_edits(messages).collect()
    assert [(r["username"], r["proc_time"]) for r in live] == [("someone", "2018-06-01 00:00:01")]


def test_outgoing_records_carry_text_key_and_value(spark):
    rows = to_kafka_records(spark.createDataFrame([("f", "1", "line")], "src_file string, key string, value string"))
    assert rows.columns == ["key", "value"] and tuple(rows.first()) == ("1", "line")
