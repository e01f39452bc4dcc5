"""Line numbering and stamping of raw history lines.

``number_log_lines`` numbers the lines of each file from 1 in byte order
without a window over a whole file: lines are grouped into fixed byte ranges
of the file (``chunk_bytes``), each range is numbered locally, and a running
sum over the small table of range sizes gives each range its starting number.
A file holding a third of all lines is therefore still numbered by many tasks,
and the result does not depend on how the input was split for reading.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from editpulse.functions.text import strip_trailing, utc_second_text

DEFAULT_CHUNK_BYTES = 64 * 1024 * 1024


def number_log_lines(lines: DataFrame, chunk_bytes: int = DEFAULT_CHUNK_BYTES) -> DataFrame:
    """``src_file, byte_offset, line_no, value``: 1-based line numbers in file order."""
    chunked = lines.select(
        "src_file",
        "byte_offset",
        "value",
        F.floor(F.col("byte_offset") / F.lit(chunk_bytes)).alias("chunk"),
    )
    chunk_sizes = chunked.groupBy("src_file", "chunk").agg(F.count(F.lit(1)).alias("lines"))
    earlier = Window.partitionBy("src_file").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunk_base = chunk_sizes.select(
        "src_file", "chunk", F.coalesce(F.sum("lines").over(earlier), F.lit(0)).alias("base")
    )
    local = chunked.withColumn(
        "local_no",
        F.row_number().over(Window.partitionBy("src_file", "chunk").orderBy("byte_offset")),
    )
    return local.join(chunk_base, ["src_file", "chunk"]).select(
        "src_file",
        "byte_offset",
        (F.col("base") + F.col("local_no")).cast("bigint").alias("line_no"),
        "value",
    )


def stamp_ingest_time(lines: DataFrame, clock: Column | None = None) -> DataFrame:
    """Append the UTC ingest second to each line, as the producer does before sending.

    Trailing whitespace (including newline and carriage return) is removed,
    then one space and ``clock`` as ``yyyy-MM-dd HH:mm:ss`` are appended, so no
    newline stays inside a value. ``clock`` defaults to the time of the run.
    """
    stamp = utc_second_text(clock if clock is not None else F.current_timestamp())
    return lines.select(
        "src_file",
        "byte_offset",
        F.concat(strip_trailing(F.col("value")), F.lit(" "), stamp).alias("value"),
    )


def history_messages(lines: DataFrame, clock: Column | None = None) -> DataFrame:
    """History lines as stamped messages keyed by their line number within the file.

    Output: ``src_file, key, value`` with ``key`` the 1-based line number as text.
    """
    numbered = number_log_lines(lines)
    stamp = utc_second_text(clock if clock is not None else F.current_timestamp())
    return numbered.select(
        "src_file",
        F.col("line_no").cast("string").alias("key"),
        F.concat(strip_trailing(F.col("value")), F.lit(" "), stamp).alias("value"),
    )
