"""Delivery checks on the captured message log.

Both checks look at every row, any topic, NULL values included, because they
audit the transport rather than the edits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MESSAGE_ID = ["topic", "partition_id", "msg_offset"]


def duplicate_deliveries(messages: DataFrame) -> DataFrame:
    """Messages whose identity appears in more than one row, with the number of rows."""
    return (
        messages.groupBy(*MESSAGE_ID)
        .agg(F.count(F.lit(1)).alias("deliveries"))
        .filter(F.col("deliveries") > 1)
    )


def offset_gaps(messages: DataFrame) -> DataFrame:
    """Per log partition: offset range seen, distinct offsets and how many are missing.

    Offsets are de-duplicated first (a shuffle keyed by the whole message id,
    spread evenly), then each partition is summarised with partial aggregation.
    """
    distinct_ids = messages.select(*MESSAGE_ID).distinct()
    per_partition = distinct_ids.groupBy("topic", "partition_id").agg(
        F.min("msg_offset").alias("min_offset"),
        F.max("msg_offset").alias("max_offset"),
        F.count(F.lit(1)).alias("distinct_offsets"),
    )
    return per_partition.withColumn(
        "missing",
        F.col("max_offset") - F.col("min_offset") + F.lit(1) - F.col("distinct_offsets"),
    )
