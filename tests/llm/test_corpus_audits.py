"""Fingerprints, the source audit, transducers and the manifest, against plain Python."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from editpulse.llm import fingerprints, manifest, source_divergence
from editpulse.llm.transducer import Transducer

TERM = re.compile("[^\x00-\x40\x5b-\x60\x7b-\x7f]+")
ASCII_LOWER = {i: i + 32 for i in range(65, 91)}


def test_transducer_gives_each_term_its_place_and_shares_endings():
    rng = random.Random(3)
    terms = sorted({"".join(rng.choices("abcé", k=rng.randint(1, 6))).encode() for _ in range(400)})
    transducer = Transducer.built(terms)
    asked = [*terms, b"zz", terms[0] + b"q", terms[-1][:-1] or b"y"]
    letters = np.frombuffer(b"\0" + b"\0".join(asked) + b"\0", np.uint8)
    starts = np.flatnonzero((letters[1:] != 0) & (letters[:-1] == 0)) + 1
    expected = [terms.index(term) if term in terms else -1 for term in asked]
    assert transducer.places(letters, starts).tolist() == expected
    assert len(Transducer.built(sorted(a + b"tions" for a in (b"a", b"b", b"c", b"d"))).accepting) == 7
    again = Transducer.from_bytes(*transducer.to_bytes())
    assert again.places(letters, starts).tolist() == expected
    assert Transducer.built([]).places(letters, starts).tolist() == [-1] * len(asked)


def expected_divergence(rows, least, top):
    docs, counts = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        words = TERM.findall((text or "").translate(ASCII_LOWER))
        docs[lang or ""].update(set(words))
        counts[lang or "", source or ""].update(words)
    found = []
    for lang in docs.keys() | {lang for lang, _ in counts}:
        kept = sorted((w for w, n in docs[lang].items() if n >= least), key=str.encode)
        sources = {s: c for (own, s), c in counts.items() if own == lang}

        def shares(count):
            total = sum(count[w] for w in kept) + 5 * len(kept)
            return {w: 1 + 10**9 * (count[w] + 5) // total for w in kept}

        usual = shares(sum(sources.values(), Counter()))
        for source, count in sources.items():
            own = shares(count)
            pairs = []
            for other in sources.keys() - {source}:
                theirs = shares(sources[other])
                pairs.append((other, sum(abs(own[w] - theirs[w]) for w in kept)))
            terms = [(w, own[w] - usual[w]) for w in kept if count[w] and own[w] > usual[w]]
            for part, items, most in (("pair", pairs, None), ("term", terms, top)):
                items.sort(key=lambda item: (-item[1], item[0].encode()))
                found += [(lang, source, part, item, value, i + 1) for i, (item, value) in enumerate(items[:most])]
    return sorted(found)


def test_source_divergence_equals_plain_counting(spark, odd_docs, no_docs, monkeypatch):
    monkeypatch.setattr(source_divergence, "PART_TERMS", 40)
    monkeypatch.setattr(source_divergence, "READING_TERMS", 80)
    monkeypatch.setattr(source_divergence, "PLACES", 16)
    rng = random.Random(4)
    words = ["Été", "ete", "ÉTÉ", *("".join(rng.choices("abcDE", k=2)) for _ in range(150))]
    rows = [
        (i, " ".join(rng.choices(words, k=rng.choice([0, 5, 60]))) + "-x1y", rng.choice(["de", "en", None]), rng.choice("abc"))
        for i in range(300)
    ]
    rows += [(900, "only", "fr", "a"), (901, None, "fr", "b"), (902, "", "fr", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").repartition(3)
    got = source_divergence.source_divergence(docs, least=9, top=7).collect()
    assert sorted(map(tuple, got)) == expected_divergence([(r[2], r[3], r[1]) for r in rows], 9, 7)
    got = source_divergence.source_divergence(odd_docs, least=2, top=50).collect()
    assert sorted(map(tuple, got)) == expected_divergence([(r["lang"], r["source"], r["text"]) for r in odd_docs.collect()], 2, 50)
    assert source_divergence.source_divergence(no_docs).count() == 0


def test_shares_of_terms_are_exact_for_large_counts():
    counts, totals = np.array([[0, 7, 10**14]]), np.array([[3 * 10**14 + 11]])
    assert source_divergence.shares(counts, totals)[0].tolist() == [1 + 10**9 * (n + 5) // int(totals[0, 0]) for n in (0, 7, 10**14)]


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def climbed(nodes, proofs):
    """The top of a tree of (digest, leaves below); adds each leaf's siblings to its proof."""
    while len(nodes) > 1:
        above = []
        for i in range(0, len(nodes), 3):
            run = nodes[i : i + 3]
            for j, (_, below) in enumerate(run):
                for place in below:
                    proofs[place].append(("".join(n for n, _ in run[:j]), "".join(n for n, _ in run[j + 1 :])))
            above.append((sha(*(n for n, _ in run)), [place for _, below in run for place in below]))
        nodes = above
    return nodes[0]


def expected_manifest(rows):
    rows = sorted(rows, key=lambda r: (r["source"] is not None, (r["source"] or "").encode(), r["doc_id"] is not None, r["doc_id"] or 0, r["leaf"]))
    proofs, tops, subroots = defaultdict(list), [], {}
    for source in dict.fromkeys(r["source"] for r in rows):
        top = climbed([(r["leaf"], [i]) for i, r in enumerate(rows) if r["source"] == source], proofs)
        tops.append(top)
        subroots[source] = top[0]
    root = climbed(tops, proofs)[0]
    found = []
    for i, row in enumerate(rows):
        node = row["received"]
        for left, right in proofs[i]:
            node = sha(left, node, right)
        proof = sha(*(text for pair in proofs[i] for text in pair))
        found.append((row["doc_id"], row["leaf"], subroots[row["source"]], root, proof, node, node == root))
    return sorted(found, key=str)


def test_manifest_equals_a_plain_tree(spark, odd_docs):
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars", "text")]
    received = F.replace("text", F.lit("a"), F.lit(""))
    leaves = odd_docs.select("*", manifest.leaf(*fields).alias("leaf"), manifest.leaf(*fields[:4], received).alias("received"))
    assert sorted(map(tuple, manifest.verified_leaves(leaves).collect()), key=str) == expected_manifest(leaves.collect())
    assert manifest.verified_leaves(leaves.limit(0)).count() == 0
    told = sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (1, "é", None, 5, "")))
    one = spark.createDataFrame([(1, "é", None, 5, "")], "a long, b string, c string, d long, e string")
    assert one.select(manifest.leaf(*[F.col(c) for c in "abcde"])).first()[0] == told


def test_manifest_of_deep_trees_equals_a_plain_tree(spark):
    sizes = {"big": 729 * 3 + 5, "exact": 729, "next": 730, "one": 1, None: 2} | {f"s{i}": 1 for i in range(8)}
    rows = [(s, i * 7, sha(str(s), str(i)), sha(str(s), str(i - i % 5))) for s, n in sizes.items() for i in range(n)]
    leaves = spark.createDataFrame(rows, "source string, doc_id long, leaf string, received string").repartition(5)
    assert sorted(map(tuple, manifest.verified_leaves(leaves).collect()), key=str) == expected_manifest(leaves.collect())


def test_fingerprints_stay_alike_when_an_end_changes(spark):
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(30_000)]
    texts = [" ".join(rng.choices(words, k=rng.choice([40, 200, 1500]))) for _ in range(300)]
    edited = [f"{text[: -len(text) // 4]}{texts[i - 1][: len(text) // 4]}" for i, text in enumerate(texts)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    known = fingerprints.lexicon(docs).persist()
    rows = docs.unionByName(spark.createDataFrame([(1000 + i, text) for i, text in enumerate(edited)], docs.schema))
    found = {r["doc_id"]: r["fingerprint"] for r in fingerprints.fingerprinted(rows, known).collect()}
    pairs = spark.createDataFrame([(found[i], found[1000 + i], found[i - 1 if i else 299]) for i in range(300)], "a string, b string, c string")
    near = pairs.select(fingerprints.likeness(F.col("a"), F.col("b")), fingerprints.likeness(F.col("a"), F.col("c"))).collect()
    assert sum(same > other for same, other in near) >= 297
    assert np.mean([same for same, _ in near]) > 0.5 and np.mean([other for _, other in near]) < 0.1


def test_fingerprints_of_odd_texts(spark, odd_docs, no_docs):
    known = fingerprints.lexicon(odd_docs)
    got = fingerprints.fingerprinted(odd_docs.withColumn("same", F.coalesce("text", F.lit(""))), known).collect()
    assert len(got) == odd_docs.count()
    by_text = defaultdict(set)
    for row in got:
        by_text[row["same"]].add(row["fingerprint"])
    assert all(len(found) == 1 for found in by_text.values())
    assert None not in set().union(*by_text.values())
    assert fingerprints.fingerprinted(no_docs, fingerprints.lexicon(no_docs)).count() == 0


def test_lexicon_keeps_a_band_and_counts_copies_once(spark):
    texts = ["many copies of one text here"] * 50 + [f"word{i // 2} usual filler{i}" for i in range(50)]
    docs = spark.createDataFrame([(text,) for text in texts], "text string")
    hashed = {row["term"]: row["common"] for row in fingerprints.lexicon(docs).collect()}
    terms = ["copies", "word3", "usual", "filler7"]
    values = spark.createDataFrame([(t,) for t in terms], "t string").select(F.xxhash64("t")).collect()
    assert [hashed.get(value[0]) for value in values] == [None, False, True, None]
