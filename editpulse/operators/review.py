"""Reviewer suggestions for a submitted revision.

For the newest revision of every article, editors who know the article are
suggested as reviewers: named accounts (not anonymous ``ip:`` editors and not
bot accounts, whose names end in ``bot``) other than the revision's author,
ranked by their edits on that article, then by their edits across the whole
history (the core editors of the project), then by name.

Each article's candidates are ranked with a per-article top-n, which Spark
limits per task before the shuffle; no pairs of editors are formed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from editpulse.operators.versions import latest_per_key


def _named_human(username: str = "username"):
    name = F.col(username)
    return ~name.startswith("ip:") & ~F.lower(name).endswith("bot")


def peer_review_candidates(edits: DataFrame, n: int = 5) -> DataFrame:
    """Up to ``n`` reviewer candidates for the newest revision of each article.

    Output: ``artid, revid, author, rank, reviewer, article_edits, total_edits``.
    """
    newest = latest_per_key(edits, ["artid"], ["rev_ts", "revid"]).select(
        "artid", "revid", F.col("username").alias("author")
    )
    people = edits.filter(_named_human())
    on_article = people.groupBy("artid", "username").agg(F.count(F.lit(1)).alias("article_edits"))
    overall = people.groupBy("username").agg(F.count(F.lit(1)).alias("total_edits"))
    candidates = (
        on_article.join(overall, "username")
        .join(newest, "artid")
        .filter(F.col("username") != F.col("author"))
    )
    order = Window.partitionBy("artid").orderBy(
        F.col("article_edits").desc(), F.col("total_edits").desc(), F.col("username").asc()
    )
    return (
        candidates.withColumn("rank", F.row_number().over(order))
        .filter(F.col("rank") <= n)
        .select("artid", "revid", "author", "rank", F.col("username").alias("reviewer"),
                "article_edits", "total_edits")
    )
