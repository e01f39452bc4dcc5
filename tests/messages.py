"""Builders of small message tables for tests (all rows are made up for the tests)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from editpulse.sources.messages import MESSAGE_SCHEMA

BASE = dt.datetime(2018, 6, 1, tzinfo=dt.timezone.utc)


def edit_line(user: str, ingest_second: int, rev: int, edit_time: str = "2018-06-01T00:00:00Z") -> str:
    """A made-up live edit line stamped with ingest second ``ingest_second`` after BASE."""
    stamp = (BASE + dt.timedelta(seconds=ingest_second)).strftime("%Y-%m-%d %H:%M:%S")
    return f"REVISION 1 {rev} Test_Article {edit_time} {user} 7 {stamp}"


def burst_rows(user: str, ingest_second: int, arrival_ms: int, n: int, first_offset: int,
               partition: int = 0, topic: str = "edit-events") -> list[tuple]:
    """``n`` messages of one user stamped with one ingest second, all arriving at ``arrival_ms``."""
    arrival = (BASE + dt.timedelta(milliseconds=arrival_ms)).replace(tzinfo=None)
    return [
        (topic, partition, first_offset + i, None, edit_line(user, ingest_second, first_offset + i), arrival)
        for i in range(n)
    ]


def messages_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)
