"""Quality rules judged by host.

Each document is measured with built-in functions. Rule failures are counted by
host, each host's failure rate is shrunk towards the rate of all hosts with a
beta prior fitted to the hosts, and hosts where most documents fail a rule lose
all their documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from editpulse.llm.storage import read_table, stored

SPAN = 8
HOST_LIMIT = 0.5

#: Rules on a document's measures, as conditions for failing.
RULES = {
    "short": "n_words < 20",
    "repeated": "100 * n_repeat_words > 30 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "lines": "n_lines > 3 and 10 * n_dup_lines > 3 * n_lines",
}


def word_runs(words: Column) -> Column:
    """A 64-bit hash of every run of ``SPAN`` words, in text order; null for shorter texts."""
    starts = F.sequence(F.lit(1), F.size(words) - SPAN + 1)
    return F.when(F.size(words) >= SPAN, F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, SPAN))))


def measured(docs: DataFrame) -> DataFrame:
    """``doc_id, source`` and the measures of each document; a null text has no words.

    Only texts with a repeated run of words sort their runs, so the work stays
    near-linear in a text's length.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    split = docs.select(
        F.col("doc_id").cast("long"), "source", words.alias("words"),
        F.transform(lines, lambda line: F.xxhash64(line)).alias("lines"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
    )
    runs = split.withColumn("runs", word_runs(F.col("words")))
    # Runs ordered by hash: a run occurs again if a neighbour has its hash. Then back to text order.
    ordered = F.array_sort(F.transform("runs", lambda run, i: F.struct(run.alias("run"), i.alias("at"))))
    again = F.when(F.size(F.array_distinct("runs")) < F.size("runs"), ordered)
    runs = runs.withColumn("ordered", again)
    same = F.transform(
        "ordered",
        lambda x, i: F.when(
            (F.get("ordered", i - 1)["run"] == x["run"]) | (F.get("ordered", i + 1)["run"] == x["run"]), x["at"]
        ),
    )
    runs = runs.withColumn("places", F.array_sort(F.filter(same, lambda at: at.isNotNull())))
    covered = F.aggregate(
        F.transform("places", lambda at, i: F.least(F.lit(SPAN), F.coalesce(F.get("places", i + 1) - at, F.lit(SPAN)))),
        F.lit(0).cast("long"),
        lambda total, n: total + n,
    )
    return runs.select(
        "doc_id", "source",
        F.size("words").cast("long").alias("n_words"),
        F.aggregate("words", F.lit(0).cast("long"), lambda total, word: total + F.length(word)).alias("word_chars"),
        "n_symbols",
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
    )


def host_rates(measures: DataFrame) -> DataFrame:
    """``host, n`` and the shrunk failure rate of each rule.

    The beta prior takes its mean and spread from the hosts' rates (method of
    moments); hosts that differ no more than chance would give a strong prior.
    """
    hosts = stored(
        measures.groupBy(F.col("source").alias("host")).agg(
            F.count("*").alias("n"), *[F.count_if(F.expr(rule)).alias(name) for name, rule in RULES.items()]
        ),
        "host-failures",
    )
    rate = {name: F.col(name) / F.col("n") for name in RULES}
    moments = hosts.agg(
        F.avg(1 / F.col("n")).alias("noise"),
        *[F.try_divide(F.sum(name), F.sum("n")).alias(f"{name}_mean") for name in RULES],
        *[F.var_pop(rate[name]).alias(f"{name}_spread") for name in RULES],
    ).first()
    shrunk = []
    for name in RULES:
        mean = min(max(moments[f"{name}_mean"] or 0.0, 1e-6), 1 - 1e-6)
        chance = mean * (1 - mean)
        spread = max((moments[f"{name}_spread"] or 0.0) - chance * (moments["noise"] or 0.0), chance * 1e-3)
        strength = max(chance / spread - 1, 1.0)
        shrunk.append(((F.col(name) + mean * strength) / (F.col("n") + strength)).alias(f"{name}_rate"))
    return hosts.select("host", "n", *shrunk)


def judged_documents(docs: DataFrame, host_limit: float = HOST_LIMIT) -> DataFrame:
    """Measures of every document with its own verdict and its host's.

    Reads ``doc_id, text`` and ``source`` (the host); other columns are ignored.
    Each input row gives one row, repeated ones too; documents without a host
    share one. ``base_failed`` is the document's own failure (too short, or
    repeating itself), ``host_failed`` tells that the host's shrunk failure rate
    of some rule is over ``host_limit``, and ``kept`` needs neither.
    """
    measures = stored(measured(docs), "document-measures")
    hosts = host_rates(measures)
    worst = F.greatest(*[F.col(f"{name}_rate") for name in RULES])
    hosts = hosts.select("host", worst.alias("host_rate"))
    judged = measures.join(hosts, measures["source"].eqNullSafe(hosts["host"]), "left")
    base = F.expr(f"{RULES['short']} or {RULES['repeated']}")
    judged = judged.withColumn("base_failed", base).withColumn("host_failed", F.col("host_rate") > host_limit)
    return judged.withColumn("kept", ~F.col("base_failed") & ~F.col("host_failed")).drop("host")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdicts of all documents."""
    return judged_documents(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "host_failed", "host_rate",
    )
