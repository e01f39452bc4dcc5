"""Reading raw history text.

History dumps are plain text, one edit per line. Downstream jobs need every
line with the file and byte position it came from, so that the last version of
a revision can be chosen and lines can be numbered in file order.

Two readers produce the same ``src_file, byte_offset, value`` table:

* ``read_edit_log`` reads lines already captured in a columnar table.
* ``read_edit_log_text`` reads the text files themselves. Spark's text reader
  does not expose byte offsets, so they are rebuilt from the split layout: the
  lines of one input split are numbered in read order, their byte lengths are
  summed, and each split's base offset is the total length of the earlier
  splits of its file. Every step is bounded by one split or by the small
  table of split totals, so a single huge file is still read in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

EDIT_LOG_SCHEMA = "src_file string, byte_offset bigint, value string"
EDIT_LOG_UPDATES_SCHEMA = "load_id int, src_file string, byte_offset bigint, value string"


def read_edit_log(spark: SparkSession, path: str) -> DataFrame:
    """Captured history lines (``src_file, byte_offset, value``) with a declared schema."""
    return spark.read.schema(EDIT_LOG_SCHEMA).parquet(path)


def read_edit_log_updates(spark: SparkSession, path: str) -> DataFrame:
    """Later history loads (``load_id, src_file, byte_offset, value``) with a declared schema."""
    return spark.read.schema(EDIT_LOG_UPDATES_SCHEMA).parquet(path)


def read_edit_log_text(spark: SparkSession, path: str) -> DataFrame:
    """Raw history text files as ``src_file, byte_offset, value``.

    Lines are split on ``\\n`` only, so carriage returns and trailing spaces stay
    in ``value``. ``src_file`` is the file name; ``byte_offset`` is the position
    of the first byte of the line in its file; files of one name in several folders
    are counted apart.
    """
    lines = spark.read.option("lineSep", "\n").option("encoding", "UTF-8").text(path).select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_name").alias("src_file"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.monotonically_increasing_id().alias("read_seq"),
        F.col("value"),
        (F.octet_length("value") + F.lit(1)).alias("line_bytes"),
    )
    split_sizes = lines.groupBy("path", "split_start").agg(
        F.sum("line_bytes").alias("split_bytes")
    )
    earlier_splits = Window.partitionBy("path").orderBy("split_start").rowsBetween(
        Window.unboundedPreceding, -1
    )
    split_base = split_sizes.select(
        "path",
        "split_start",
        F.coalesce(F.sum("split_bytes").over(earlier_splits), F.lit(0)).alias("split_base"),
    )
    earlier_lines = Window.partitionBy("path", "split_start").orderBy("read_seq").rowsBetween(
        Window.unboundedPreceding, -1
    )
    within_split = lines.select(
        "path",
        "src_file",
        "split_start",
        "value",
        F.coalesce(F.sum("line_bytes").over(earlier_lines), F.lit(0)).alias("in_split"),
    )
    return within_split.join(split_base, ["path", "split_start"]).select(
        "src_file",
        (F.col("split_base") + F.col("in_split")).alias("byte_offset"),
        "value",
    )
