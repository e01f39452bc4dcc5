"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from editpulse.session import new_run_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a fresh shared folder and read it from there.

    This cuts the lineage at a point that survives the loss of executors, and
    later steps read only the columns they need. The folder lies under
    ``spark.checkpoint.dir`` and is scratch space once the job has ended.
    """
    spark = df.sparkSession
    path = new_run_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table of a data folder."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def bounded_sample(df: DataFrame, key: Column, most: int) -> DataFrame:
    """About ``most`` rows (never more, but by chance a few fewer) chosen by the hash of ``key``.

    The rows are counted first and then filtered by hash, so that what reaches
    the driver doesn't grow with the number of partitions, as it would with a sort.
    """
    total = df.count()
    if total > most:
        steps = 1_000_000_007
        df = df.where(F.pmod(F.xxhash64(key, F.lit(29)), F.lit(steps)) < int(0.97 * steps * most / total))
    return df.limit(most)
