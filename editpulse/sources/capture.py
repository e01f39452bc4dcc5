"""Captured messages as a stream whose position is the time of arrival.

The capture stays as it is: a micro-batch reads the Parquet row groups that
hold arrivals after the last position, up to a given time. A stream that
starts again resumes after the last arrival that it has processed.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.dataset as ds
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from editpulse.sources.messages import MESSAGE_SCHEMA

ARRIVAL = pa.timestamp("us", tz="UTC")
COLUMNS = {
    "topic": pa.string(), "partition_id": pa.int32(), "msg_offset": pa.int64(), "msg_key": pa.string(),
    "value": pa.string(), "arrival_ts": ARRIVAL,
}
POSITION = "arrival_us"


def _arrived(start: int, end: int) -> ds.Expression:
    """Arrivals after ``start`` and up to ``end``, in microseconds since 1970."""
    arrival = ds.field("arrival_ts").cast(ARRIVAL)
    return (arrival > pa.scalar(start, ARRIVAL)) & (arrival <= pa.scalar(end, ARRIVAL))


class CaptureReader(DataSourceStreamReader):
    def __init__(self, path: str, until: int):
        self.path, self.until = path, until

    def initialOffset(self) -> dict:
        return {POSITION: -1}

    def latestOffset(self) -> dict:
        return {POSITION: self.until}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        span = start[POSITION], end[POSITION]
        fragments = ds.dataset(self.path, format="parquet").get_fragments()
        parts = [part for fragment in fragments for part in fragment.split_by_row_group(_arrived(*span))]
        return [InputPartition((part.path, part.row_groups[0].id, *span)) for part in parts]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        path, group, start, end = partition.value
        fragment = next(ds.dataset(path, format="parquet").get_fragments()).subset(row_group_ids=[group])
        for batch in fragment.to_batches(columns=list(COLUMNS), filter=_arrived(start, end)):
            yield batch.cast(pa.schema(COLUMNS))


class CapturedMessages(DataSource):
    """Options: ``path`` of the capture and ``until``, the last arrival to read (microseconds since 1970)."""

    @classmethod
    def name(cls) -> str:
        return "captured_messages"

    def schema(self) -> str:
        return MESSAGE_SCHEMA

    def streamReader(self, schema) -> CaptureReader:
        return CaptureReader(self.options["path"], int(self.options["until"]))


def read_capture_stream(spark: SparkSession, path: str, until: int) -> DataFrame:
    """Captured messages as a stream in order of arrival, up to ``until`` (microseconds since 1970)."""
    spark.dataSource.register(CapturedMessages)
    return spark.readStream.format("captured_messages").option("path", path).option("until", str(until)).load()
