"""Burst episodes against a brute-force merge of consecutive seconds."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from editpulse.operators.episodes import burst_episodes

BASE = dt.datetime(2026, 11, 2, 14, 0, 0)


def _text(second: int) -> str:
    return (BASE + dt.timedelta(seconds=second)).strftime("%Y-%m-%d %H:%M:%S")


def _brute_force(rows):
    by_user = {}
    for user, second, count in rows:
        by_user.setdefault(user, []).append((second, count))
    episodes = set()
    for user, items in by_user.items():
        items.sort()
        start = prev = items[0][0]
        edits, peak, n = 0, 0, 0
        for second, count in items:
            if second != prev + 1 and n:
                episodes.add((user, _text(start), _text(prev), n, edits, peak))
                start, edits, peak, n = second, 0, 0, 0
            edits, peak, n, prev = edits + count, max(peak, count), n + 1, second
        episodes.add((user, _text(start), _text(prev), n, edits, peak))
    return episodes


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_episodes_match_brute_force_across_block_edges(spark, seed):
    rng = random.Random(seed)
    rows = set()
    for user in ["bot", "a", "b"]:
        second = 0
        while second < 400:
            length = rng.choice([1, 1, 2, 5, 12, 40])
            for offset in range(length):
                rows.add((user, second + offset, rng.randint(101, 300)))
            second += length + rng.choice([1, 1, 2, 9])
    # A run spanning many small blocks exercises the stitching.
    rows |= {("long", s, 150) for s in range(3, 95)}
    rows = sorted(rows)
    flags = spark.createDataFrame([(u, _text(s), c) for u, s, c in rows], "username string, proc_time string, count bigint")
    got = {tuple(r) for r in burst_episodes(flags, block_seconds=10).collect()}
    assert got == _brute_force(rows)
