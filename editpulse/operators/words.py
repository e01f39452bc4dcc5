"""Words of article titles.

A title is lower-cased and split at every run of characters that are not
ASCII letters, digits or underscore, so ``Ninefold_Lake`` stays one word and
accented or CJK letters separate words. Empty pieces are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NON_WORD = r"[^A-Za-z0-9_]+"


def explode_words(df: DataFrame, column: str) -> DataFrame:
    """One row per lower-case word occurrence in ``column``: ``count`` (always 1), ``word``."""
    words = df.select(F.explode(F.split(F.lower(F.col(column)), NON_WORD, -1)).alias("word"))
    return words.filter(F.col("word") != "").select(F.lit(1).cast("bigint").alias("count"), "word")


def title_words(edits: DataFrame) -> DataFrame:
    """One row per word occurrence in the titles of the given edits, with ``count = 1``."""
    return explode_words(edits, "arttitle")


def title_word_counts(edits: DataFrame) -> DataFrame:
    """Occurrences of each lower-case title word."""
    return title_words(edits).groupBy("word").agg(F.sum("count").alias("count"))
