"""Reading comma-separated ``id,count`` files.

Count files are loaded with a fixed schema instead of CSV inference. A line is
good when, split on commas, it has exactly two fields; after removing spaces
around each field (and one pair of double quotes around the id) the id is
decimal digits and the count is an optional minus sign and digits that fit a
signed 64-bit integer. Everything else (headers, blank lines, ``12.0``,
``n/a``, ``1e3``, a third field) is set aside with its raw text and a reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

KEYED_COUNT_LINES_SCHEMA = "src_file string, byte_offset bigint, value string"

# Reject reasons for count lines.
FIELD_COUNT = "field_count"
BAD_ID = "bad_id"
BAD_COUNT = "bad_count"


def read_keyed_count_lines(spark: SparkSession, path: str) -> DataFrame:
    """Captured count file lines with a declared schema."""
    return spark.read.schema(KEYED_COUNT_LINES_SCHEMA).parquet(path)


def parse_keyed_counts(lines: DataFrame) -> DataFrame:
    """Parse every count line: ``src_file, byte_offset, value, id, count, reason``."""
    fields = F.split(F.col("value"), ",", -1)
    n_fields = F.coalesce(F.size(fields), F.lit(0))
    raw_id = F.trim(F.get(fields, 0))
    unquoted_id = F.regexp_replace(raw_id, r'^"(.*)"\z', "$1")
    raw_count = F.trim(F.get(fields, 1))
    count = F.when(raw_count.rlike(r"^-?[0-9]+\z"), raw_count.try_cast("bigint"))
    id_ok = unquoted_id.rlike(r"^[0-9]+\z")
    reason = (
        F.when(n_fields != 2, F.lit(FIELD_COUNT))
        .when(~F.coalesce(id_ok, F.lit(False)), F.lit(BAD_ID))
        .when(count.isNull(), F.lit(BAD_COUNT))
    )
    return lines.select(
        "src_file",
        "byte_offset",
        "value",
        unquoted_id.alias("id"),
        count.alias("count"),
        reason.alias("reason"),
    )


def read_keyed_counts(lines: DataFrame) -> DataFrame:
    """Good count lines: ``src_file, byte_offset, id, count``; repeated ids stay separate."""
    return (
        parse_keyed_counts(lines)
        .filter(F.col("reason").isNull())
        .select("src_file", "byte_offset", "id", "count")
    )


def keyed_count_rejects(lines: DataFrame) -> DataFrame:
    """Malformed count lines with their raw text and the reason."""
    return (
        parse_keyed_counts(lines)
        .filter(F.col("reason").isNotNull())
        .select("src_file", "byte_offset", "value", "reason")
    )
