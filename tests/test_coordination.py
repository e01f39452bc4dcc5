"""Groups of accounts against a plain comparison of all pairs, on edits made up for the test."""

from __future__ import annotations

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from editpulse.operators.coordination import coordinated_accounts


def plain_groups(edits, seconds, articles):
    met = {}
    for (user, article, at), (other, same, then) in combinations(edits, 2):
        if user != other and article == same and abs(at - then) <= seconds:
            met.setdefault(frozenset((user, other)), set()).add(article)
    near = {}
    for pair in (tuple(pair) for pair, shared in met.items() if len(shared) >= articles):
        for user, other in (pair, pair[::-1]):
            near.setdefault(user, set()).add(other)
    rows = []
    for user in near:
        group, todo = {user}, [user]
        while todo:
            fresh = near[todo.pop()] - group
            group |= fresh
            todo += fresh
        rows.append((user, min(group), len(group), len(near[user])))
    return sorted(rows)


@pytest.mark.parametrize(("seconds", "articles", "users"), [(60, 3, 25), (0, 1, 25), (7, 2, 40), (60, 3, 0)])
def test_groups_equal_plain_comparison(spark, seconds, articles, users):
    rng = random.Random(seconds + users)
    edits = [
        (f"u{rng.randrange(users)}", str(min(rng.randrange(40), rng.randrange(40))), rng.randrange(900)) for _ in range(12 * users)
    ]
    table = spark.createDataFrame(edits, "username string, artid string, second long")
    found = coordinated_accounts(table.withColumn("proc_ts", F.timestamp_seconds("second")), seconds, articles)
    assert sorted(map(tuple, found.collect())) == plain_groups(edits, seconds, articles)
