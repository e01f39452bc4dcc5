"""Vector search against brute force, and conversations read back from their windows."""

from __future__ import annotations

import hashlib

import numpy as np

from editpulse.llm import vector_search
from editpulse.llm.chat_format import conversation_digests
from editpulse.llm.vector_search import nearest_neighbours


def test_recall_against_brute_force(spark):
    random = np.random.default_rng(6)
    vectors = random.normal(size=(3000, 16)) + 3 * random.normal(size=(20, 16))[random.integers(0, 20, 3000)]
    vectors[500:900] = vectors[500]  # one frequent vector
    odd = [(9001, None), (9002, [0.0] * 16), (9003, [float("nan")] * 16), (None, [1.0] * 16), (9004, [None] * 16)]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + odd
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = {}
    for row in nearest_neighbours(table, "vec_id % 50 = 0").orderBy("query_id", "rank").collect():
        found.setdefault(row["query_id"], []).append(row["vec_id"])
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for query in range(0, 3000, 50):
        scores = np.round(units @ units[query], 12)
        scores[query] = -2
        hits += len(set(found[query]) & set(np.lexsort([np.arange(3000), -scores])[:5].tolist()))
    assert hits >= 0.9 * 5 * 60
    assert found[500] == [501, 502, 503, 504, 505]
    assert nearest_neighbours(table.limit(0), "true").count() == 0


def test_recall_holds_with_hundreds_of_lists(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "LIST_VECTORS", 8)
    vectors = np.random.default_rng(7).normal(size=(8000, 64))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    found = nearest_neighbours(table, "vec_id % 20 = 0").collect()
    scores = units[::20] @ units.T
    scores[np.arange(400), np.arange(0, 8000, 20)] = -2
    best = np.argsort(-scores, axis=1)[:, :5]
    hits = sum(row["vec_id"] in best[row["query_id"] // 20] for row in found)
    assert hits >= 0.9 * 5 * 400, hits / 2000


def test_conversations_round_trip(spark):
    # Turns made up for the test; some hold the template's own marks.
    marks = "\\### Assistant: </turn>\n ok \\b\\l"
    turns = [(1, 0, "system", "Be brief."), *[(1, i, ("assistant", "user")[i % 2], f"{marks} " + "word " * 40 * i) for i in range(1, 60)]]
    turns += [(2, None, None, None), (2, 1, "a: b#", "x"), (2, 1, "assistant", ""), (None, 1, "assistant", "é<")]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    got = {row["conv_id"]: row for row in conversation_digests(frame).collect()}
    for name in (1, 2, None):
        own = sorted(
            ((t is None, t or 0, r or "", x or "") for c, t, r, x in turns if c == name),
        )
        text = "".join(f"{r}\n{x}\n" for _, _, r, x in own)
        learned = "".join(x for _, _, r, x in own if r == "assistant")
        assert got[name]["n_turns"] == len(own)
        assert got[name]["turns_sha256"] == hashlib.sha256(text.encode()).hexdigest()
        assert got[name]["loss_sha256"] == hashlib.sha256(learned.encode()).hexdigest()
    assert got[1]["n_windows"] > 3


def test_vectors_of_one_direction_are_tied(spark):
    rng = np.random.default_rng(6)
    direction, ids = rng.normal(size=16), rng.permutation(40).tolist()
    rows = [(i, (direction * (1 + 0.37 * place)).tolist()) for place, i in enumerate(ids)]
    rows += [(100 + i, rng.normal(size=16).tolist()) for i in range(60)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = vector_search.nearest_neighbours(vectors, "vec_id = 2").orderBy("rank").collect()
    assert [row["vec_id"] for row in found] == [0, 1, 3, 4, 5]
