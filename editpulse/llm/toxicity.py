"""Toxicity scores from a support vector machine on a subsequence string kernel.

Two strings are alike if they share runs of three letters in order; every
character between the letters weakens the match, so insults with gaps or
inserted characters stay near the plain ones. Landmark strings found in labelled
sentences span the kernel's feature space (Nyström), where a linear machine
separates the words of toxic sentences from those of clean ones. A logistic
curve turns the machine's output for a document's worst words into a probability.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from heapq import nlargest

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from editpulse.llm.storage import bounded_sample, read_table

DECAY, ORDER, POWER = 0.7, 3, 3
LANDMARKS, LANDMARK_LENGTHS = 64, range(4, 9)
SURE = 18
WIDTH = 10
TRAINING_DOCUMENTS = 3000
LONGEST = 40
PAIR_CODES = 16_384
WORST = 3
EXAMPLES = 200
REMEMBERED = 300_000
#: Texts whose words a task holds at once; as sets they take ten times the memory of the texts.
TEXTS_AT_ONCE = 128
EDGES = ".,;:!?\"'()[]{}#*_-|"
SENTENCE = re.compile(r"[.!?\n]+")
SPELLED = re.compile(r"(?<!\S)(?:\S[ \t]){3,}\S(?!\S)")


def letters(words: list[str]) -> np.ndarray:
    """Character codes, one row for each word, 0 behind its end."""
    table = np.array(words, dtype=f"U{max(1, max(map(len, words), default=1))}")
    return table.view(np.uint32).reshape(len(words), -1)


def shared_subsequences(words: np.ndarray, landmarks: np.ndarray) -> np.ndarray:
    """The gap-weighted subsequence kernel of every word with every landmark.

    Counts common subsequences of ``ORDER`` letters, each weighted by ``DECAY``
    for every character it skips in either string.
    """
    n, (count, width) = len(words), landmarks.shape[-2:]
    steps = np.arange(width)
    fade = np.where(steps >= steps[:, None], DECAY ** np.maximum(steps - steps[:, None], 0), 0).astype(np.float32)
    total = np.zeros((n, count), np.float32)
    partial = [None] + [np.zeros((n, count, width), np.float32) for _ in range(1, ORDER)]
    for column in range(words.shape[1]):
        letter = words[:, column]
        same = ((letter[:, None, None] == landmarks) & (landmarks > 0)).astype(np.float32)
        total += (same[:, :, 1:] * partial[-1][:, :, :-1]).sum(axis=2)
        for i in range(ORDER - 1, 0, -1):
            ends = same.copy()
            if i > 1:
                ends[:, :, 0] = 0
                ends[:, :, 1:] *= partial[i - 1][:, :, :-1]
            partial[i] *= DECAY
            partial[i] += (ends.reshape(-1, width) @ fade).reshape(n, count, width)
    return total


def likeness(words: np.ndarray, landmarks: np.ndarray) -> np.ndarray:
    """The kernel scaled to 1 for equal strings, and its power, which is a kernel too and tells near from far."""
    own = [shared_subsequences(words, words[:, None, :]), shared_subsequences(landmarks, landmarks[:, None, :])]
    scale = [1 / np.sqrt(np.maximum(values, 1e-9)) for values in own]
    return (shared_subsequences(words, landmarks) * scale[0] * scale[1].T) ** POWER


def pieces(word: str) -> list[str]:
    """A long word as overlapping parts of bounded length, so that endings don't hide an insult."""
    return [word] if len(word) <= WIDTH else [word[i : i + WIDTH] for i in range(0, len(word) - WIDTH // 2, WIDTH // 2)]


def bounded(word: str) -> str:
    """The word without marks at its ends, between a sign for its start and one for its end."""
    return f"^{word.strip(EDGES)}$"


def words_of(text: str) -> set[str]:
    """Distinct lower-case words without marks at their ends; spelled-out words ("b a d") count joined too."""
    text = text.lower()
    words = set(text.split())
    if sum(len(word) == 1 for word in words) > 2:
        words.update("".join(found.split()) for found in SPELLED.findall(text))
    return words


def pair_code(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """A small number for two letters in order; few pairs share one."""
    return (first.astype(np.int64) * 131 + second) % PAIR_CODES


@dataclass
class Model:
    """Landmarks, the weight of each one's kernel value, and the logistic curve of a document's worst words."""

    landmarks: np.ndarray
    weights: np.ndarray
    bias: float
    curve: np.ndarray | None = None

    def __post_init__(self) -> None:
        """Give every pair of neighbouring letters in a landmark a bit, and every landmark the bits of its pairs."""
        pairs = [{*zip(row[row > 0][:-1], row[row > 0][1:], strict=True)} for row in self.landmarks]
        bits = {pair: i for i, pair in enumerate(sorted(set().union(*pairs)))}
        self.pair_bits = np.zeros((PAIR_CODES, len(bits) // 64 + 1), np.uint64)
        self.landmark_bits = np.zeros((len(pairs), len(bits) // 64 + 1), np.uint64)
        for (first, second), i in bits.items():
            self.pair_bits[pair_code(first, second), i // 64] |= np.uint64(1) << np.uint64(i % 64)
        for row, own in zip(self.landmark_bits, pairs, strict=True):
            for pair in own:
                row[bits[pair] // 64] |= np.uint64(1) << np.uint64(bits[pair] % 64)
        self.needed = np.bitwise_count(self.landmark_bits).sum(axis=1) / 2

    def resembling(self, words: list[str]) -> np.ndarray:
        """Places of the words with half of some landmark's letter pairs, up to one character between the letters.

        No other word is close to a landmark; this spares nearly all words the kernel.
        """
        places, near = np.argsort([len(word) for word in words], kind="stable"), [np.empty(0, np.int64)]
        for block in np.array_split(places, len(words) // 4096 + 1):
            if len(block):
                table = letters([words[i] for i in block])
                have = np.zeros((len(block), self.pair_bits.shape[1]), np.uint64)
                for gap in (1, 2):
                    for i in range(table.shape[1] - gap):
                        have |= self.pair_bits[pair_code(table[:, i], table[:, i + gap])]
                close = np.zeros(len(block), bool)
                for bits, needed in zip(self.landmark_bits, self.needed, strict=True):
                    close |= np.bitwise_count(have & bits).sum(axis=1) >= needed
                near.append(block[close])
        return np.concatenate(near)

    def margins(self, words: list[str]) -> np.ndarray:
        """The machine's output for each word, the largest over its parts."""
        parts = [pieces(bounded(word)) for word in words]
        owner = np.repeat(np.arange(len(words)), [len(p) for p in parts])
        flat = [part for word in parts for part in word]
        found = np.full(len(words), self.bias)
        order = self.resembling(flat)
        for block in np.array_split(order, len(order) // 1024 + 1):
            if len(block):
                values = likeness(letters([flat[i] for i in block]), self.landmarks)
                np.maximum.at(found, owner[block], values @ self.weights + self.bias)
        return found

    def worst(self, words: set[str], margins: dict[str, float]) -> list[float]:
        """The largest outputs among the words, filled up for short texts."""
        return (nlargest(WORST, map(margins.__getitem__, words)) + [self.bias] * WORST)[:WORST]

    def probability(self, worst: np.ndarray) -> np.ndarray:
        """The chance that documents with these worst words are toxic."""
        return 1 / (1 + np.exp(-np.clip(worst @ self.curve[:-1] + self.curve[-1], -30, 30)))


def telling_strings(toxic: list[set[str]], clean: list[set[str]]) -> list[str]:
    """Beginnings of words that are far more frequent in toxic texts than chance allows.

    Chosen greedily by the likelihood gain of the words that hold no earlier string.
    """
    def parts(word: str) -> set[str]:
        return {word[:n] for n in LANDMARK_LENGTHS if n <= len(word)}

    known = Counter(word for words in clean for word in {bounded(w) for w in words})
    seen: dict[str, set[tuple[int, str]]] = defaultdict(set)
    for i, words in enumerate(toxic):
        for word in {bounded(w) for w in words}:
            if known[word] < 2 and len(word) <= LONGEST:
                for part in parts(word):
                    seen[part].add((i, word))
    # A string with as many uses would all lie in toxic texts by chance once in e^SURE.
    share = len(toxic) / (len(toxic) + len(clean))
    least = SURE / -np.log(share)
    seen = {part: found for part, found in seen.items() if len({i for i, _ in found}) >= least}
    clean_uses = Counter()
    for word, times in known.items():
        for part in parts(word) & seen.keys():
            clean_uses[part] += times
    seen = {part: found for part, found in seen.items() if 8 * clean_uses[part] * share <= len(found)}
    # Per text, how many times more frequent than in clean texts, as a logarithm.
    gain = {part: np.log(len(found) / share / (clean_uses[part] + 0.5)) for part, found in seen.items()}
    chosen = []
    while seen and len(chosen) < LANDMARKS:
        best = max(seen, key=lambda part: (round(len(seen[part]) * gain[part], 6), len(part), part))
        if len(seen[best]) < least:
            break
        chosen.append(best)
        for use in list(seen[best]):
            for part in parts(use[1]) & seen.keys():
                seen[part].discard(use)
    return chosen


def with_insertions(words: Iterable[str], random: np.random.Generator) -> list[str]:
    """Each word with one and with two foreign characters put inside."""
    out = []
    for word in words:
        for times in (1, 2):
            changed = word
            for _ in range(times):
                at = int(random.integers(2, max(3, len(changed) - 1)))
                changed = changed[:at] + str(random.choice(list(".-*_xo"))) + changed[at:]
            out.append(changed)
    return out


def separated(features: np.ndarray, labels: np.ndarray, cost: np.ndarray, penalty: float = 1e-4) -> np.ndarray:
    """Weights (the bias last) of a linear machine with squared hinge loss, by Newton steps."""
    x = np.column_stack([features, np.ones(len(features))])
    weights, ridge = np.zeros(x.shape[1]), penalty * len(x) * np.eye(x.shape[1])
    ridge[-1, -1] = 1e-9
    for _ in range(30):
        inside = labels * (x @ weights) < 1
        heavy = x[inside] * cost[inside, None]
        fresh = np.linalg.solve(heavy.T @ x[inside] + ridge, heavy.T @ labels[inside])
        if np.allclose(fresh, weights, atol=1e-8):
            break
        weights = 0.5 * (weights + fresh) if _ > 10 else fresh
    return weights


def trained(texts: list[str], toxic: list[int]) -> Model | None:
    """A model from labelled texts; None if either label or every telling string is missing."""
    words = [words_of(text) for text in texts]
    bad = [w for w, label in zip(words, toxic, strict=True) if label]
    good = [w for w, label in zip(words, toxic, strict=True) if not label]
    strings = telling_strings(bad, good) if bad and good else []
    if not strings:
        return None
    random = np.random.default_rng(7)
    guilty: dict[str, set[str]] = {string: {string} for string in strings}
    for text, label in zip(texts, toxic, strict=True):
        for sentence in SENTENCE.split(text.lower()) if label else ():
            for part in {part for word in sentence.split() for part in pieces(bounded(word))}:
                for string in strings:
                    if string in part:
                        guilty[string].add(part)
    positive, worth = [], []
    for string, found in guilty.items():  # every string counts the same, however many words it makes
        found = [sorted(found)[i] for i in random.permutation(len(found))[:EXAMPLES]]
        found += with_insertions(found * (EXAMPLES // (4 * len(found)) + 1), random)
        positive += found
        worth += [EXAMPLES / len(found)] * len(found)
    innocent = sorted({part for word in set().union(*good) for part in pieces(bounded(word))} - set().union(*guilty.values()))
    innocent = [innocent[i] for i in random.permutation(len(innocent))]

    landmarks = letters(strings)
    values, vectors = np.linalg.eigh(likeness(landmarks, landmarks).astype(float))
    root = vectors / np.sqrt(np.maximum(values, 1e-2 * values.max())) @ vectors.T

    def features(some: list[str]) -> np.ndarray:
        blocks = [some[i : i + 1024] for i in range(0, len(some), 1024)]
        return np.concatenate([likeness(letters(b), landmarks) for b in blocks]) @ root

    negative, rest, model = innocent[:20_000], innocent[20_000:220_000], None
    for _ in range(2):  # the second time with the clean words that came nearest
        x = np.concatenate([features(positive), features(negative)])
        y = np.repeat([1.0, -1.0], [len(positive), len(negative)])
        cost = np.concatenate([worth, np.full(len(negative), 2 * sum(worth) / len(negative))])
        weights = separated(x, y, cost)
        model = Model(landmarks, root @ weights[:-1], float(weights[-1]))
        if not rest:
            break
        margins = np.concatenate([features(rest[i : i + 1024]) @ weights[:-1] for i in range(0, len(rest), 1024)])
        negative, rest = negative + [rest[i] for i in np.argsort(-margins)[:10_000]], []

    everything = sorted(set().union(*words))
    margin = dict(zip(everything, model.margins(everything), strict=True))
    worst = np.array([model.worst(some, margin) for some in words])
    labels, model.curve = np.array(toxic, float), np.zeros(WORST + 1)
    x = np.column_stack([worst, np.ones(len(worst))])
    for _ in range(50):
        p = model.probability(worst)
        slope = (x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(WORST + 1)
        model.curve = model.curve + np.linalg.solve(slope, x.T @ (labels - p) - 0.1 * model.curve)
    return model


def labelled_sample(docs: DataFrame, labels: DataFrame, most: int) -> tuple[list[str], list[int]]:
    """Texts and labels of at most ``most`` labelled documents, up to a third of them toxic, chosen by hash."""
    known = labels.where("toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    ids = None
    for label, share in ((1, most // 3), (0, most - most // 3)):
        some = bounded_sample(known.where(F.col("toxic") == label), F.col("doc_id"), share)
        ids = some if ids is None else ids.unionByName(some)
    rows = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(ids), "doc_id")
    rows = sorted(rows.limit(most).collect())
    return [row["text"] for row in rows], [row["toxic"] for row in rows]


def scored_documents(docs: DataFrame, model: Model | None) -> DataFrame:
    """All columns of ``docs`` and ``toxic_score``, the probability that the text is toxic.

    Whole texts are read; a null or empty text gets the score of a text without
    toxic words. Without a model every score is 0. A column named
    ``toxic_score`` is replaced.
    """
    if model is None:
        return docs.withColumn("toxic_score", F.lit(0.0))

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        margins: dict[str, float] = {}
        for texts in batches:
            found = [np.empty(0)]
            for i in range(0, len(texts), TEXTS_AT_ONCE):
                words = [words_of(text) if text else set() for text in texts[i : i + TEXTS_AT_ONCE]]
                fresh = list(set().union(*words) - margins.keys())
                if len(margins) + len(fresh) > REMEMBERED:
                    margins.clear()
                    fresh = list(set().union(*words))
                margins.update(zip(fresh, model.margins(fresh).tolist(), strict=True))
                worst = np.array([model.worst(some, margins) for some in words])
                found.append(model.probability(worst))
            yield pd.Series(np.concatenate(found))

    return docs.withColumn("toxic_score", score("text"))


def learned_model(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> Model | None:
    """A model from at most ``most`` of the labelled documents."""
    return trained(*labelled_sample(docs, labels, most))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of all documents, learned from four fifths of the labels."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").select("doc_id", "toxic")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = learned_model(docs, labels.where(~held_out))
    return scored_documents(docs, model).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col("toxic_score").alias("score"),
        (F.col("toxic_score") >= 0.5).cast("int").alias("predicted"),
    )
