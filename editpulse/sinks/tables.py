"""Result tables on Parquet with key-based upserts.

A result table is a folder with a declared key. ``upsert`` merges new rows into
it: a stored row whose key appears in the new rows is replaced, other stored
rows are kept. With ``version`` columns the newest version of a key wins
instead, so applying the same input twice, or inputs out of order, gives the
same table. One writer per table is assumed.

A write that fails leaves the stored rows readable:

* A table without partitions has two copies. ``replace_table`` writes the one that
  is not in use; Spark marks it complete at the end, and from then on readers
  find the new rows. Readers that started before still find theirs.
* A partitioned table gets whole new partitions by dynamic overwrite, which
  moves them into place once all are written. Only partitions that receive new
  rows are read, merged and rewritten; keys must determine their partition.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from editpulse.operators.versions import latest_per_key

COPIES = ("copy-a", "copy-b")


def _file_system(spark: SparkSession, path: str):
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path, jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())


def table_folder(spark: SparkSession, path: str) -> str | None:
    """The folder with the current rows of the table at ``path``, None before its first complete write."""
    jvm_path, fs = _file_system(spark, path)
    if not fs.exists(jvm_path):
        return None
    complete, copies = [], 0
    for copy in COPIES:
        folder, _ = _file_system(spark, f"{path.rstrip('/')}/{copy}")
        mark, _ = _file_system(spark, f"{path.rstrip('/')}/{copy}/_SUCCESS")
        copies += fs.exists(folder)
        if fs.exists(mark):
            complete.append((fs.getFileStatus(mark).getModificationTime(), folder.toString()))
    if copies:
        return max(complete)[1] if complete else None
    return path


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when a table lies at ``path`` (a file-system check, no read)."""
    return table_folder(spark, path) is not None


def read_table(
    spark: SparkSession, path: str, columns: Sequence[str] | None = None, schema: str | StructType | None = None
) -> DataFrame:
    """Current rows of a result table, optionally only some columns.

    A partitioned table that never got a row holds no file to infer its columns
    from; pass its ``schema`` where that can happen.
    """
    df = (spark.read.schema(schema) if schema else spark.read).parquet(table_folder(spark, path) or path)
    return df.select(*columns) if columns else df


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this library created earlier in the same run (staging data)."""
    jvm_path, fs = _file_system(spark, path)
    fs.delete(jvm_path, True)


def rebalanced(df: DataFrame, partition_by: Sequence[str] | None) -> DataFrame:
    """Group rows of each output partition into few tasks before a partitioned write.

    Without this every task writes one file per partition value it holds. The
    rebalance lets adaptive execution split a large partition into tasks of the
    advisory size and merge small ones, so file sizes stay even at any scale.
    """
    return df.hint("rebalance", *partition_by) if partition_by else df


def replace_table(df: DataFrame, path: str) -> None:
    """Make ``df`` the rows of the unpartitioned table at ``path``; it may read the table's current rows."""
    current = table_folder(df.sparkSession, path) or ""
    unused = COPIES[current.endswith(COPIES[0])]
    df.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{unused}")


def replace_partitions(df: DataFrame, path: str, partition_by: Sequence[str], gather: bool = True) -> None:
    """Replace whole partitions: every partition present in ``df`` gets exactly its rows.

    Other partitions are kept. ``df`` must not read from ``path``. Where the table has
    few partitions and ``df`` was just grouped by a key, ``gather=False`` writes it as it
    lies, which saves a shuffle of all rows.
    """
    writer = (rebalanced(df, partition_by) if gather else df).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*partition_by).parquet(path)


def only_partitions(stored: DataFrame, incoming: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """The stored rows of the partitions in ``incoming``, by a filter that keeps Spark from reading others."""
    for column in partition_by:
        values = [row[0] for row in incoming.select(column).distinct().collect()]
        same = F.col(column).isin([value for value in values if value is not None])
        stored = stored.filter(same | F.col(column).isNull() if None in values else same)
    return stored


def upsert(
    df: DataFrame,
    path: str,
    keys: Sequence[str],
    version: Sequence[str] | None = None,
    partition_by: Sequence[str] | None = None,
    gather: bool = True,
) -> None:
    """Merge ``df`` into the table at ``path`` by ``keys``; ``gather`` as in ``replace_partitions``.

    Without ``version`` the incoming rows replace stored rows with the same key
    (``df`` must hold one row per key). With ``version`` the greatest version of
    each key is kept, among stored and incoming rows alike.
    """
    spark = df.sparkSession
    if not table_exists(spark, path):
        incoming = latest_per_key(df, keys, version) if version else df
        replace_partitions(incoming, path, partition_by, gather) if partition_by else replace_table(incoming, path)
        return
    # The merge reads the new rows up to three times; they are computed once.
    staging = f"{path.rstrip('/')}._staging-{uuid.uuid4().hex}"
    df.write.parquet(f"{staging}/incoming")
    incoming = read_table(spark, f"{staging}/incoming", schema=df.schema)
    stored = read_table(spark, path, schema=df.schema).select(df.columns)
    if partition_by:
        stored = only_partitions(stored, incoming, partition_by)
    if version:
        merged = latest_per_key(stored.unionByName(incoming), keys, version)
    else:
        merged = stored.join(incoming.select(*keys), list(keys), "left_anti").unionByName(incoming)
    if partition_by:
        # Spark can't overwrite partitions that it is reading.
        merged.write.parquet(f"{staging}/merged")
        replace_partitions(read_table(spark, f"{staging}/merged", schema=merged.schema), path, partition_by, gather)
    else:
        replace_table(merged, path)
    remove_own_folder(spark, staging)
