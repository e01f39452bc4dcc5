"""Carrying decisions about documents back to the documents themselves."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_decisions(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """One document, all columns kept, for each row of ``decisions(doc_id, text_hash, copies)``.

    ``text_hash`` is ``xxhash64(text)``; ``copies`` is the number of equal rows
    in ``docs``, of which one is returned. If the decisions have ``times``, the
    document is repeated that often. Only rows that occur more than once are
    shuffled with their texts for de-duplication.
    """
    own = "_" * (1 + max(map(len, docs.columns)))  # longer than any column's name, so it can't clash
    renamed = decisions.select([F.col(c).alias(own + c) for c in decisions.columns])
    keyed = docs.withColumn(own, F.xxhash64("text"))
    match = keyed[own].eqNullSafe(renamed[f"{own}text_hash"]) & keyed["doc_id"].eqNullSafe(renamed[f"{own}doc_id"])
    copies = F.col(f"{own}copies")
    single = keyed.join(renamed.where(copies == 1), match)
    repeated = keyed.join(renamed.where(copies > 1), match).dropDuplicates([f"{own}doc_id", f"{own}text_hash"])
    chosen = single.unionByName(repeated)
    if "times" in decisions.columns:
        chosen = chosen.withColumn(own, F.explode(F.sequence(F.lit(1), F.col(f"{own}times").cast("int"))))
    return chosen.select(docs.columns)
