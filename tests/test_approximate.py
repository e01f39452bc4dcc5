"""Approximate queries checked against exact brute-force answers."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from editpulse.plans import batch


def test_distinct_editors_per_second(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    approx = {r[0]: r[1] for r in batch.approx_distinct_editors_per_second(spark, data_dir).collect()}
    exact = {r[0]: r[1] for r in batch.live_edits(spark, data_dir).groupBy("proc_time")
             .agg(F.count_distinct("username")).collect()}
    assert approx.keys() == exact.keys()
    for second, n in exact.items():
        if n < 10:
            assert approx[second] == n
        else:
            assert abs(approx[second] - n) <= 0.05 * n


def test_distinct_articles_by_month(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    approx = {r[0]: r[1] for r in batch.approx_distinct_articles_by_month(spark, data_dir).collect()}
    exact = {r[0]: r[1] for r in batch.valid_edits(spark, data_dir)
             .groupBy(F.substring("date", 1, 7)).agg(F.count_distinct("artid")).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[m] - n) <= 0.05 * n for m, n in exact.items())


def test_count_quantiles(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    values = sorted(r[0] for r in batch.user_edit_counts(spark, data_dir).select("count").collect())
    n = len(values)
    result = {r["q"]: r["value"] for r in batch.approx_user_count_quantiles(spark, data_dir).collect()}
    assert sorted(result) == [0.5, 0.9, 0.99, 0.999]
    for q, v in result.items():
        assert v in values
        at_or_below = sum(1 for x in values if x <= v)
        below = sum(1 for x in values if x < v)
        # Rows with equal counts may reach over the band, but must meet it.
        assert at_or_below >= math.floor((q - 0.001) * n)
        assert below <= math.ceil((q + 0.001) * n)
