"""Fingerprints of texts that stay alike when a part of the text changes.

A text is reduced to its terms within a band of document frequency: terms in
many texts tell little, those in a single one are mostly noise. The lexicon is
cut at random into small subsets. For each subset that holds some of a text's
terms, the sorted terms are hashed; the fingerprint lists these hashes. Longer
texts use sparser subsets, so that a changed part leaves many hashes as they were.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from editpulse.llm.storage import stored

#: The band: terms in two texts or more, and in at most a sixteenth of all.
LEAST_TEXTS, MOST_SHARE = 2, 1 / 16
#: A level's subsets hold every 2**level-th term. There are 64; a text starts at a level with 32 to 63 of its terms.
SUBSET_BITS, TERMS = 6, 32


def terms(text: Column) -> Column:
    """Hashes of a text's distinct lower-case terms: runs of letters, digits and characters outside ASCII."""
    words = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    return F.array_distinct(F.transform(F.array_remove(words, ""), lambda word: F.xxhash64(word)))


def on_level(found: Column, level: Column) -> Column:
    """Those of the terms that the subsets of a level hold."""
    step = F.pow(F.lit(2.0), level).cast("long")
    return F.filter(found, lambda term: F.pmod(term, step) == 0)


def subset_hashes(found: Column) -> Column:
    """Each subset that holds some of the sorted terms, with a 16-bit hash of these."""

    def subset(term: Column) -> Column:
        return F.shiftrightunsigned(term, 64 - SUBSET_BITS)

    def told(number: Column) -> Column:
        own = F.xxhash64(F.filter(found, lambda term: subset(term) == number))
        return F.concat(F.lpad(F.hex(number), 2, "0"), F.lpad(F.hex(F.pmod(own, F.lit(65_536))), 4, "0"))

    return F.array_join(F.transform(F.array_distinct(F.transform(found, subset)), told), " ")


def lexicon(docs: DataFrame) -> DataFrame:
    """``term, common``: the terms in ``LEAST_TEXTS`` texts or more, and whether they are too common to use.

    Many copies of one text would make all its terms common, so they count as one
    text wherever they make up a 64th of all rows; there are at most 64 such texts.
    """
    total = docs.count()
    copies = docs.groupBy(F.xxhash64("text").alias("whole")).agg(F.count("*").alias("copies"))
    copies = F.broadcast(copies.where(F.col("copies") > max(1, total / 64)))
    texts = docs.select("text", F.xxhash64("text").alias("whole")).join(copies, "whole", "left")
    weight = F.coalesce(1 / F.col("copies"), F.lit(1.0)).alias("weight")
    counts = texts.select(weight, F.explode(terms(F.col("text"))).alias("term"))
    counts = counts.groupBy("term").agg(F.sum("weight").alias("texts")).where(F.col("texts") > LEAST_TEXTS - 0.5)
    most = max(total * MOST_SHARE, LEAST_TEXTS + 0.5)
    return stored(counts.select("term", (F.col("texts") > most).alias("common")), "lexicon")


def fingerprinted(rows: DataFrame, known: DataFrame) -> DataFrame:
    """``rows`` with a column ``fingerprint`` instead of ``text``; ``known`` is the lexicon.

    Equal texts have equal fingerprints. A null text is empty. A text without
    terms in the band gets a hash of its whole, so it is only like its own copies.
    Each row gives one row, repeated ones too; an earlier ``fingerprint`` is replaced.
    """
    kept = F.struct(*[c for c in rows.columns if c not in ("text", "fingerprint")]).alias("kept")
    whole = F.xxhash64(F.coalesce("text", F.lit(""))).alias("whole")
    base = rows.select(kept, whole, terms(F.col("text")).alias("found"))
    level = F.floor(F.log2(F.greatest(F.size("found") / TERMS, F.lit(1.0)))).cast("int")
    base = base.withColumn("level", level).withColumn("found", on_level(F.col("found"), F.col("level")))
    base = stored(base.withColumn("row", F.monotonically_increasing_id()), "text-terms")

    # Common terms leave before the shuffle. A text has few hundred terms on average, so at most some thousands are common.
    pairs = base.select("row", F.explode("found").alias("term"))
    pairs = pairs.join(F.broadcast(known.where("common")), "term", "left_anti")
    pairs = pairs.join(known.where("not common"), "term", "left_semi")
    found = pairs.groupBy("row").agg(F.array_sort(F.collect_list("term")).alias("banded"))
    first, second = F.col("banded"), on_level(F.col("banded"), F.col("level") + 1)
    told = F.concat("level", F.lit(":"), subset_hashes(first), F.lit(","), subset_hashes(second))
    told = F.coalesce(told, F.concat(F.lit("="), F.hex("whole"))).alias("fingerprint")
    return base.drop("found").join(found, "row", "left").select("kept.*", told)


def likeness(one: Column, other: Column) -> Column:
    """How alike two fingerprints are, from 0 to 1: the share of subsets with equal terms.

    Texts are compared on a level that both have. Where their numbers of terms
    differ by more than that, and for a null fingerprint, it is 0.
    """
    a, b = F.split(one, "[:,]"), F.split(other, "[:,]")
    apart = F.get(a, F.lit(0)).try_cast("int") - F.get(b, F.lit(0)).try_cast("int")

    def alike(left: int, right: int) -> Column:
        x, y = (F.array_remove(F.split(F.get(p, F.lit(i)), " "), "") for p, i in ((a, left), (b, right)))
        return F.try_divide(2.0 * F.size(F.array_intersect(x, y)), F.size(x) + F.size(y))

    found = F.when(apart == 0, alike(1, 1)).when(apart == -1, alike(2, 1)).when(apart == 1, alike(1, 2))
    return F.when(one == other, 1.0).otherwise(F.coalesce(found, F.lit(0.0)))
