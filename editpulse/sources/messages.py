"""Reading the live message log.

Messages carry ``topic, partition_id, msg_offset, msg_key, value, arrival_ts``.
The same columns come from a captured table (batch), from a folder of captured
message files read as a stream, or from a Kafka topic. The Kafka reader needs
the Kafka connector on the classpath and is not exercised by the test suite.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from editpulse.operators.parse import EDIT_TOPIC, distinct_messages

MESSAGE_SCHEMA = (
    "topic string, partition_id int, msg_offset bigint, msg_key string, "
    "value string, arrival_ts timestamp"
)
MESSAGE_COLUMNS = ["partition_id", "msg_offset", "msg_key", "value", "arrival_ts"]


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    """Captured messages as a batch table, with a declared schema."""
    return spark.read.schema(MESSAGE_SCHEMA).parquet(path)


def read_message_stream(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Captured message files (parquet) read as a stream, oldest files first."""
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def read_kafka_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str = EDIT_TOPIC,
    starting_offsets: str = "earliest",
) -> DataFrame:
    """Subscribe to a Kafka topic and expose the message columns.

    Keys and values are decoded as UTF-8; the log append time becomes
    ``arrival_ts``. Restarting from a streaming checkpoint resumes at the last
    committed offsets.
    """
    raw = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .load()
    )
    return from_kafka_records(raw)


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Message columns from Kafka records (``topic, partition, offset, key, value, timestamp``)."""
    return records.select(
        F.col("topic"),
        F.col("partition").alias("partition_id"),
        F.col("offset").alias("msg_offset"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("value"),
        F.col("timestamp").alias("arrival_ts"),
    )


def read_edit_stream(
    messages: DataFrame, topic: str = EDIT_TOPIC, watermark_delay: str | None = None
) -> DataFrame:
    """One row per distinct message of ``topic``, however often it was delivered.

    Other topics are ignored; NULL values stay NULL. Works on a batch table and
    on a stream, where ``watermark_delay`` limits how long ids are remembered.
    """
    of_topic = messages.filter(F.col("topic") == F.lit(topic)).select(*MESSAGE_COLUMNS)
    return distinct_messages(of_topic, watermark_delay)
