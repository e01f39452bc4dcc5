"""Formatting conversations into windows with a token budget.

A window is a piece of training text. Prefix sums of the turns' tokens choose
where windows start, always between turns. Later windows begin with the system
turn and a limited stretch of history; both are context only. The loss mask
covers each assistant text once, in the window where it is new.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, AFTER_ROLE, END = "### ", ": ", "</turn>\n"
#: Characters of the template, and what stands for them inside roles and texts.
ESCAPES = {"\\": "\\b", "#": "\\h", "<": "\\l", ":": "\\c"}


def escaped(text: Column, colons: bool = False) -> Column:
    """Text without the template's characters; colons matter only inside roles."""
    for plain, code in ESCAPES.items():
        if plain != ":" or colons:
            text = F.replace(text, F.lit(plain), F.lit(code))
    return text


def unescaped(text: Column) -> Column:
    """The exact reverse of ``escaped``: the backslash comes back last."""
    for plain, code in reversed(ESCAPES.items()):
        text = F.replace(text, F.lit(code), F.lit(plain))
    return text


def token_count(text: Column) -> Column:
    """Words and single marks, a close upper estimate of a tokenizer's count for common words."""
    return F.regexp_count(text, F.lit(r"\w+|[^\w\s]"))


def formatted_windows(turns: DataFrame, budget: int = 2048, history: int = 256) -> DataFrame:
    """Windows of ``turns(conv_id, turn, role, text)``; other columns are ignored.

    Turns are ordered by ``turn`` (null last), then role and text. A null role or
    text is empty; rows without ``conv_id`` form one conversation; repeated rows
    are turns of their own. Returns ``conv_id, window, text, n_repeated`` (leading
    turns that an earlier window has too) and ``loss``, the spans ``start, length``
    (code points from 0) of the texts to learn. No turn is cut: one that exceeds
    the budget alone gets a window of its own.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    marked = turns.select("conv_id", "turn", role.alias("role"), text.alias("text")).select(
        "*",
        F.concat(F.lit(START), escaped(F.col("role"), colons=True), F.lit(AFTER_ROLE)).alias("head"),
        escaped(F.col("text")).alias("body"),
        (token_count(F.col("text")) + token_count(F.col("role")) + 4).cast("long").alias("tokens"),
    )
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_last(), "role", "text")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # New turns of a window end within one stride, and none is longer: together they take two strides at most.
    first = marked.select(
        "*",
        F.row_number().over(order).alias("place"),
        F.sum("tokens").over(so_far).alias("end"),
        F.first(F.when(F.col("role") == "system", F.struct("head", "body", "tokens"))).over(so_far).alias("system"),
    )
    stride = F.greatest((F.lit(budget - history) - F.coalesce("system.tokens", F.lit(0))) / 2, F.lit(1))
    placed = first.withColumn("start", F.col("end") - F.col("tokens")).withColumn("stride", stride)
    placed = placed.withColumn("long", (F.col("tokens") > F.col("stride")).cast("long"))
    placed = placed.withColumn("longs", F.sum("long").over(so_far) * 2 - F.col("long"))
    placed = placed.withColumn("cut", F.floor((F.col("end") - 1) / F.col("stride")))
    fresh = F.coalesce(
        (F.lag("longs").over(order) != F.col("longs")) | (F.lag("cut").over(order) != F.col("cut")), F.lit(True)
    )
    earlier = Window.partitionBy("conv_id").orderBy("start").rangeBetween(-history, -1)
    piece = F.struct("place", "head", "body", F.lit(False).alias("learn"))
    placed = placed.withColumn("fresh", fresh).withColumn("before", F.collect_list(piece).over(earlier))
    placed = placed.withColumn("window", F.sum(F.col("fresh").cast("long")).over(so_far) - 1)

    new = F.struct("place", "head", "body", (F.col("role") == "assistant").alias("learn"))
    windows = placed.groupBy("conv_id", "window").agg(
        F.sort_array(F.collect_list(new)).alias("new"),
        F.max(F.when(F.col("fresh"), F.struct("place", "before", "system"))).alias("context"),
    )
    recalled = F.filter("context.before", lambda turn: (turn["place"] > 1) | F.col("context.system").isNull())
    system = F.when(
        (F.col("window") > 0) & F.col("context.system").isNotNull(),
        F.array(F.struct(F.lit(1).alias("place"), "context.system.head", "context.system.body", F.lit(False).alias("learn"))),
    )
    windows = windows.withColumn("context", F.concat(F.coalesce(system, F.array()), F.sort_array(recalled)))
    windows = windows.withColumn("turns", F.concat("context", "new"))
    step = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))

    def walk(state: Column, turn: Column) -> Column:
        begin, size = state["at"] + F.length(turn["head"]), F.length(turn["body"])
        span = F.array(F.struct(begin.alias("start"), size.alias("length")))
        spans = F.when(turn["learn"], F.concat(state["spans"], span)).otherwise(state["spans"])
        return F.struct((begin + size + len(END)).alias("at"), spans.alias("spans"))

    return windows.select(
        "conv_id", "window",
        F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["body"], F.lit(END))), "").alias("text"),
        F.size("context").alias("n_repeated"),
        F.aggregate("turns", step, walk)["spans"].alias("loss"),
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Each conversation read back from its formatted windows: counts and SHA-256 digests of turns and targets."""
    windows = formatted_windows(turns)
    parts = F.split("text", END)
    parts = F.slice(parts, F.col("n_repeated") + 1, F.size(parts) - 1 - F.col("n_repeated"))

    def original(part: Column) -> Column:
        role = F.substring_index(part, AFTER_ROLE, 1)
        text = F.substr(part, F.length(role) + len(AFTER_ROLE) + 1)
        return F.concat(unescaped(F.substr(role, F.lit(len(START) + 1))), F.lit("\n"), unescaped(text), F.lit("\n"))

    learned = F.transform("loss", lambda span: unescaped(F.substr("text", span["start"] + 1, span["length"])))
    read = windows.select(
        "conv_id", "window", F.size(parts).alias("n_turns"), F.length("text").alias("chars"),
        F.array_join(F.transform(parts, original), "").alias("turns"), F.array_join(learned, "").alias("learned"),
    )
    whole = read.groupBy("conv_id").agg(
        F.sum("n_turns").alias("n_turns"), F.sum("chars").alias("formatted_chars"),
        F.sort_array(F.collect_list(F.struct("window", "turns", "learned"))).alias("windows"),
    )
    turns_text, learned_text = F.array_join("windows.turns", ""), F.array_join("windows.learned", "")
    return whole.select(
        "conv_id", "n_turns", F.sha2(turns_text, 256).alias("turns_sha256"),
        F.length(learned_text).cast("long").alias("loss_chars"), F.sha2(learned_text, 256).alias("loss_sha256"),
        "formatted_chars", F.size("windows").cast("long").alias("n_windows"),
    )
