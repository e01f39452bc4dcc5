"""Last write wins: keep the newest version of each key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], version: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``version`` (compared column by column).

    ``version`` must order the rows of a key totally, as a store keyed by
    ``keys`` would keep only the last write. Spark plans the filter on
    ``row_number`` as a window group limit, so each task keeps one row per key
    before the shuffle.
    """
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc() for c in version])
    return df.withColumn("_version_rank", F.row_number().over(w)).filter(
        F.col("_version_rank") == 1
    ).drop("_version_rank")
