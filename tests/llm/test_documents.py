"""Document operators against plain Python, on made-up documents with odd rows."""

from __future__ import annotations

import os
import random
import re
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from editpulse.llm import (
    host_quality,
    language_model,
    license_scan,
    mixing,
    near_duplicates,
    packing,
    personal_data,
    toxicity,
)

WORD = re.compile("[^\x20\x09-\x0d]+")
RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def shingles(text, width):
    words = (text or "").lower().split()
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def test_near_duplicates_match_all_pairs(odd_docs):
    got = near_duplicates.duplicate_classes(odd_docs, width=3, similarity=Fraction(17, 20)).collect()
    rows = [(row["doc_id"], shingles(row["text"], 3)) for row in odd_docs.collect()]
    expected = []
    for doc_id, own in rows:
        near = [i for i, other in rows if own and 100 * len(own & other) >= 85 * len(own | other) and i is not None]
        expected.append((str(doc_id), len(own), str(min(near) if near else doc_id)))
    assert sorted((str(r["doc_id"]), r["n_shingles"], str(r["component_id"])) for r in got) == sorted(expected)


def test_variants_of_one_text_are_linked_as_by_all_pairs(spark):
    rng = random.Random(9)
    base = [f"w{i}" for i in range(150)]
    texts = []
    for i in range(150):
        words = list(base)
        for at in rng.sample(range(150), rng.choice([0, 1, 2, 3, 5, 9])):
            words[at] = f"x{i}n{at}"
        texts.append(" ".join(words))
    sets = [shingles(text, 5) for text in texts]
    lowest = list(range(len(texts)))
    for _ in texts:
        after = [min(lowest[j] for j, y in enumerate(sets) if 5 * len(x & y) >= 4 * len(x | y)) for x in sets]
        if after == lowest:
            break
        lowest = after
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {row["doc_id"]: row["component_id"] for row in near_duplicates.duplicate_classes(docs).collect()}
    assert got == dict(enumerate(lowest))


def test_packing_keeps_every_token(odd_docs):
    pieces = packing.packed_documents(odd_docs, RANKS).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    expected = Counter()
    for row in odd_docs.collect():
        ids = [*tokenizer.encode(row["text"] or "", add_special_tokens=False).ids, 1]
        expected.update((row["doc_id"], i, *ids[i : i + 2048]) for i in range(0, len(ids), 2048))
    assert Counter((p["doc_id"], p["start"], *p["ids"]) for p in pieces) == expected
    filled = Counter()
    for piece in sorted(pieces, key=lambda p: (p["sequence_id"], p["offset"])):
        assert piece["offset"] == filled[piece["sequence_id"]]
        filled[piece["sequence_id"]] += len(piece["ids"])
    assert max(filled.values()) <= 2048


def test_packing_reads_the_end_mark_as_one_id(spark):
    # Texts made up for the test, some with only a part of the mark.
    texts = ["a <|endoftext|> b", "<|endoftext|><|endoftext|>", "x<|endoftext|>\n\n y", "  <|endoftext|>", "<|endoftext |> <|endoftext", "<|ENDOFTEXT|>"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {piece["doc_id"]: piece["ids"] for piece in packing.packed_documents(docs, RANKS).collect()}
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    assert got == {i: [*tokenizer.encode(text, add_special_tokens=False).ids, 1] for i, text in enumerate(texts)}
    assert got[0] == [64, 220, 50256, 275, 1]


def test_first_fit_decreasing_takes_the_first_bin_with_room():
    lengths = np.random.default_rng(1).integers(1, 100, 300)
    bins, _ = packing.first_fit_decreasing(lengths, 100)
    free, expected = [], {}
    for i in np.argsort(-lengths, kind="stable"):
        at = next((b for b, room in enumerate(free) if room >= lengths[i]), len(free))
        free += [100] * (at == len(free))
        free[at] -= lengths[i]
        expected[i] = at
    assert bins.tolist() == [expected[i] for i in range(len(lengths))]


def test_mix_keeps_sizes_and_targets(odd_docs):
    rows = mixing.mixed_sizes(odd_docs).collect()
    sizes = Counter(len(WORD.findall(row["text"] or "")) for row in odd_docs.collect())
    assert Counter(row["size"] for row in rows) == sizes
    assert all(0 <= row["times"] <= 2 for row in rows)
    assert sorted(map(str, rows)) == sorted(map(str, mixing.mixed_sizes(odd_docs).collect()))
    assert mixing.source_targets([100, 100, 10], [3, 1, 2], 1.5, 2) == [200, 95, 20]


def test_quality_measures_match_plain_counts(odd_docs):
    got = Counter((r["n_words"], r["word_chars"], r["n_repeat_words"]) for r in host_quality.judged_documents(odd_docs).collect())
    expected = Counter()
    for row in odd_docs.collect():
        words = WORD.findall(row["text"] or "")
        runs = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
        again = {j for i in range(len(words) - 7) if runs[tuple(words[i : i + 8])] > 1 for j in range(i, i + 8)}
        expected[len(words), sum(map(len, words)), len(again)] += 1
    assert got == expected


def test_personal_data_survives_writing_variants(spark):
    # Addresses and numbers made up for the test.
    text = "Card 4539578763621486, later 4539.5787.6362.1486. Write to bob.x@site.org or call +1 (415) 555-0100."
    docs = spark.createDataFrame([(i, text.replace("bob", f"bob{i}"), 7) for i in range(40)] + [(99, None, 7)], "doc_id long, text string, n_chars long")
    clean = personal_data.without_personal_data(docs).where("doc_id = 3").first()
    assert clean["text"].startswith("Card <card>, later") and clean["text"].endswith("Write to <email> or call <phone>.")
    assert clean["n_chars"] == len(clean["text"])


def test_patterns_equal_leftmost_regex_matches():
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    rng = random.Random(2)
    for _ in range(3000):
        text = "".join(rng.choice("ab1.@- ") for _ in range(40))
        assert [(s, e) for s, _, e in personal_data.emails(text)] == [m.span() for m in email.finditer(text)]


def test_language_model_is_normalised_and_learns(spark):
    rng = random.Random(3)
    texts = [" ".join(rng.choice(["red green", "blue black"]) for _ in range(50)) for _ in range(300)] + [None, "unseen"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = language_model.scored_texts(docs, F.col("doc_id") % 3 > 0).collect()
    held = [row for row in rows if not row["learned"] and row["n_tokens"] > 50]
    assert sum(row["score"] for row in held) > 0.8 * sum(row["base_score"] for row in held)
    model = language_model.trained([np.array([1, 2, 1, 2, 3])], 3, 4)
    chances = [model.log_probabilities(np.array([1] * language_model.CONTEXT + [i]), np.array([language_model.CONTEXT]))[0] for i in range(4)]
    assert np.exp(chances).sum() == pytest.approx(1, abs=1e-4)


def test_language_model_learns_what_follows_each_of_many_words(spark):
    rng = random.Random(8)
    texts = [" ".join(f"a{i} b{i}" for i in rng.choices(range(600), k=60)) for _ in range(600)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = language_model.scored_texts(docs, F.col("doc_id") % 6 > 0).where("not learned").collect()
    assert sum(row["score"] for row in rows) > 0.7 * sum(row["base_score"] for row in rows)


def test_toxicity_on_held_out_texts():
    rng = random.Random(4)  # insults and words made up for the test
    words = ["".join(rng.choices("aeioulmnrst", k=rng.randint(3, 8))) for _ in range(2000)]
    texts = [rng.choices(words, k=60) for _ in range(600)]
    labels = [int(i % 4 == 0) for i in range(600)]
    for text, label in zip(texts, labels, strict=True):
        for _ in range(4 * label):
            text[rng.randrange(60)] = rng.choice(["zogbrak", "wifpunk", "kwadfox"])
    model = toxicity.trained([" ".join(text) for text in texts[:400]], labels[:400])
    known = toxicity.words_of(" ".join(sum(texts, []))) | {"zog.brak", "wifxpunk"}
    margins = dict(zip(known, model.margins(list(known)), strict=True))
    scores = model.probability(np.array([model.worst(set(text), margins) for text in texts[400:]]))
    assert np.mean((scores >= 0.5) == np.array(labels[400:])) > 0.95
    assert min(margins["zog.brak"], margins["wifxpunk"]) > np.median(list(margins.values()))


def test_licenses_come_from_the_nearest_folder(spark):
    files = [
        ("LICENSE", "Released under the MIT License."), ("a/x.py", "code"), ("a/b/COPYING", "Licensed under the Apache License, Version 2.0"),
        ("a/b/c/y.py", "code"), ("a/b/z.py", "This work is licensed under the GNU General Public License, version 3."), ("a/n", None), (None, "x"),
    ]
    got = {r["path"]: r["license"] for r in license_scan.licensed_files(spark.createDataFrame(files, "path string, text string")).collect()}
    assert got == {"LICENSE": "MIT", "a/x.py": "MIT", "a/b/COPYING": "Apache-2.0", "a/b/c/y.py": "Apache-2.0", "a/b/z.py": "GPL-3.0", "a/n": "MIT", None: None}


def test_notices_name_the_licence_and_its_version(spark):
    gnu = " * This program is free software; you can redistribute it and/or modify\n * it under the terms of the GNU{} General Public License\n"
    gnu += " * as published by the Free Software Foundation; either version {}\n * of the License, or (at your option) any later version.\n */\nint x;"
    bsd = license_scan.BSD_CONDITIONS.replace("1.", "\n#\n# 1.").replace("2.", "\n#\n# 2.")
    endorse = "\n#\n# 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products."
    notices = {
        "SPDX-License-Identifier: MIT": "MIT", "// SPDX-License-Identifier: Apache-2.0\nint x;": "Apache-2.0",
        "/*\n" + gnu.format("", 2): "GPL-2.0", "/*\n" + gnu.format("", 3): "GPL-3.0",
        "/*\n" + gnu.format(" Lesser", 3): "LGPL-3.0", "Licensed under the GNU Lesser General Public License, version 3": "LGPL-3.0",
        "BSD 2-Clause License": "BSD-2-Clause", f"# {bsd}\nx = 1": "BSD-2-Clause", f"# {bsd}{endorse}\nx = 1": "BSD-3-Clause",
        "Licensed under CC BY-SA 4.0": "CC-BY-SA-4.0", "Licensed under CC BY 4.0": "CC-BY-4.0", "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "# This Source Code Form is subject to the terms of the Mozilla Public\n# License, v. 2.0. If a copy of the MPL was not distributed\n"
        "# with this file, You can obtain one at https://mozilla.org/MPL/2.0/.": "MPL-2.0",
        "You need a licence to drive a car.": None, "": None,
    }
    files = spark.createDataFrame([(f"{i}/f.c", text) for i, text in enumerate(notices)] * 2, "path string, text string")
    # A column that the scan uses itself, and repeated rows.
    got = license_scan.licensed_files(files.withColumn("license", F.lit(1))).collect()
    assert sorted((int(r["path"][:-4]), str(r["license"])) for r in got) == sorted((i, str(name)) for i, name in enumerate(notices.values()) for _ in "ab")
    assert license_scan.licensed_files(files.limit(0)).count() == 0


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES])
def test_stages_take_odd_and_empty_tables(spark, odd_docs, no_docs, scratch, name):
    labels = [(i, i % 2) for i in range(8)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    stage = dict(corpus_pipeline.STAGES)[name]
    kept = stage(spark, odd_docs, scratch)
    assert kept.count() > 0
    assert name == "packing" or kept.columns == odd_docs.columns
    assert stage(spark, no_docs, scratch).count() == 0
