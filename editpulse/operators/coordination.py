"""Groups of accounts that edit the same articles at the same time.

Comparing all users of an article costs the square of its users, and the most
edited articles have nearly all of them. Two users who meet on ``articles``
articles also meet on one outside the ``articles - 1`` most edited ones of
either user. So pairs are looked for on the less edited articles alone, and
the few articles left out are checked for the pairs found.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from editpulse.session import new_run_folder

PAIR = ["username", "other"]


def _presence(edits: DataFrame, seconds: int) -> DataFrame:
    """``username, artid, slot, first, last``: when a user edits an article, in slots of ``seconds + 1`` seconds.

    Edits of one slot are always close enough, those two slots apart never.
    """
    second = F.unix_seconds("proc_ts")
    slot = F.floor(second / F.lit(seconds + 1)).alias("slot")
    return edits.groupBy("username", "artid", slot).agg(F.min(second).alias("first"), F.max(second).alias("last"))


def _around(presence: DataFrame) -> DataFrame:
    """The other side of a meeting: each row in its own slot and in both neighbours."""
    slots = F.explode(F.sequence(F.col("slot") - 1, F.col("slot") + 1)).alias("slot")
    return presence.select(
        F.col("username").alias("other"), "artid", slots, F.col("first").alias("other_first"), F.col("last").alias("other_last")
    )


def linked_accounts(edits: DataFrame, seconds: int = 60, articles: int = 3) -> DataFrame:
    """``username, other``: pairs (smaller name first) who meet on at least ``articles`` articles.

    Two users meet on an article when they edit it at most ``seconds`` apart.
    """
    presence = _presence(edits, seconds)
    edited = presence.select("username", "artid").distinct()
    popular = edited.groupBy("artid").agg(F.count("*").alias("users"))
    order = Window.partitionBy("username").orderBy(F.desc("users"), "artid")
    most_edited = edited.join(popular, "artid").withColumn("place", F.row_number().over(order))
    most_edited = most_edited.filter(F.col("place") < articles).select("username", "artid")
    close = (F.col("other_first") - F.col("last") <= seconds) & (F.col("first") - F.col("other_last") <= seconds)

    rarer = presence.join(most_edited, ["username", "artid"], "left_anti")
    found = rarer.join(_around(rarer), ["artid", "slot"]).filter(close & (F.col("username") < F.col("other")))
    found = found.select(*PAIR, "artid").distinct()

    pairs = found.select(*PAIR).distinct()
    left_out = pairs.join(most_edited, "username").select(*PAIR, "artid").unionByName(
        pairs.join(most_edited.withColumnRenamed("username", "other"), "other").select(*PAIR, "artid")
    )
    checked = left_out.distinct().join(presence, ["username", "artid"]).join(_around(presence), ["other", "artid", "slot"])
    meetings = found.unionByName(checked.filter(close).select(*PAIR, "artid").distinct())
    return meetings.groupBy(*PAIR).agg(F.count("*").alias("n")).filter(F.col("n") >= articles).select(*PAIR)


def coordinated_accounts(edits: DataFrame, seconds: int = 60, articles: int = 3) -> DataFrame:
    """``username, group_name, group_size, links``: every linked user and the group that links join them to.

    A group is named after its smallest user name. Names spread along the
    links, and each user then takes the name that their namesake has by now, so
    long chains close quickly. Each turn is written to the shared work folder.
    """
    spark = edits.sparkSession
    folder = new_run_folder(spark, "coordinated-accounts")
    linked_accounts(edits, seconds, articles).write.parquet(f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")
    links = links.unionByName(links.select(F.col("other").alias("username"), F.col("username").alias("other")))
    counts = links.groupBy("username").agg(F.count("*").alias("links"))
    names = counts.select("username", F.col("username").alias("group_name"))
    reach = links.unionByName(counts.select("username", F.col("username").alias("other")))
    before, turn = None, 0
    while True:
        spread = reach.join(names.withColumnRenamed("username", "other"), "other")
        spread = spread.groupBy("username").agg(F.min("group_name").alias("namesake"))
        names = spread.join(names.withColumnRenamed("username", "namesake"), "namesake")
        names = names.select("username", F.least("namesake", "group_name").alias("group_name"))
        names.write.parquet(f"{folder}/names-{turn}")
        names = spark.read.parquet(f"{folder}/names-{turn}")
        state = names.agg(F.sum(F.xxhash64("username", "group_name").cast("decimal(38,0)"))).first()[0]
        if state == before:
            break
        before, turn = state, turn + 1
    sizes = names.groupBy("group_name").agg(F.count("*").alias("group_size"))
    return names.join(sizes, "group_name").join(counts, "username").select("username", "group_name", "group_size", "links")
