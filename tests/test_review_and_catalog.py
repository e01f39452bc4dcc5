"""Reviewer suggestions against a brute-force ranking, and catalog declarations."""

from __future__ import annotations

from collections import Counter, defaultdict

from editpulse.operators.review import peer_review_candidates
from editpulse.plans import batch, jobs
from editpulse.plans.history_jobs import HistoryTables, edit_table
from editpulse.sinks.tables import read_table


def same_rows(one, other) -> bool:
    return Counter(map(tuple, one.collect())) == Counter(map(tuple, other.collect()))


def test_reviewers_match_brute_force(spark, data_root):
    edits = batch.valid_edits(spark, str(data_root / "sf0.01"))
    rows = edits.select("artid", "revid", "username", "rev_ts").collect()
    newest = {}
    for r in rows:
        key = (r["rev_ts"], r["revid"])
        if r["artid"] not in newest or key > newest[r["artid"]][0]:
            newest[r["artid"]] = (key, r["revid"], r["username"])
    human = [r for r in rows if not r["username"].startswith("ip:") and not r["username"].lower().endswith("bot")]
    per_article = defaultdict(Counter)
    overall = Counter()
    for r in human:
        per_article[r["artid"]][r["username"]] += 1
        overall[r["username"]] += 1
    expected = set()
    for artid, (_, revid, author) in newest.items():
        ranked = sorted(((-c, -overall[u], u) for u, c in per_article[artid].items() if u != author))
        for rank, (neg_c, neg_t, user) in enumerate(ranked[:5], start=1):
            expected.add((artid, revid, author, rank, user, -neg_c, -neg_t))
    got = {tuple(r) for r in peer_review_candidates(edits).collect()}
    assert got == expected


def test_views_show_current_rows_after_updates(spark, data_root, scratch):
    data_dir = str(data_root / "sf0.001")
    seen = jobs.current_edits_by_sql(spark, data_dir, scratch, "edits_test")
    tables = HistoryTables(scratch)
    assert seen.where("load_id > 0").count() > 0
    assert same_rows(seen, edit_table(spark, tables))
    spark.sql("DROP DATABASE edits_test CASCADE")
