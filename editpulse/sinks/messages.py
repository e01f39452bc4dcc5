"""Publishing edit lines as messages.

With a Kafka connector on the classpath and brokers given, messages go to a
topic (``key`` and ``value`` as text). Without a message log the values are
written as plain text files, one message per line, which a file stream source
or a producer can pick up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from editpulse.operators.parse import EDIT_TOPIC


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Kafka record columns (``key``, ``value`` as text) from ``key, value`` rows."""
    return messages.selectExpr("CAST(key AS STRING) AS key", "CAST(value AS STRING) AS value")


def publish_messages(
    messages: DataFrame,
    topic: str = EDIT_TOPIC,
    bootstrap_servers: str | None = None,
    text_path: str | None = None,
) -> None:
    """Send ``key, value`` rows to ``topic``, or write the values as text to ``text_path``."""
    if bootstrap_servers:
        (
            to_kafka_records(messages)
            .write.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("topic", topic)
            .save()
        )
        return
    if text_path is None:
        raise ValueError("give bootstrap_servers or text_path")
    messages.select("value").write.mode("overwrite").text(text_path)
