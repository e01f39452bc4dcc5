"""Text scores from a log-bilinear language model over corpus-wide word counts.

The most frequent words and the text's end are outputs of their own, and their
number grows with the vocabulary; all rarer words share one output, and their
counts divide its probability. The model predicts a word from the weighted
vectors of the words before it, first the word's group and then the word in it.
Noise-contrastive training runs over all training texts in tasks whose models
are averaged after each round. Scores are normalised exactly, so every context's
probabilities add up to 1.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from editpulse.llm.storage import read_table, stored

LEAST_OUTPUTS, CONTEXT, WIDTH = 4096, 5, 24
KNOWN_WORDS = 65_536
NOISE, BATCH, PASSES, RATE = 128, 16_384, 3, 0.15
ROUNDS = 4
#: Tokens that a task learns from at least, also for each output, so that the models sent stay smaller than the texts.
TASK_TOKENS, OUTPUT_TOKENS = 2_000_000, 800
#: Texts are shuffled and learned in parts of so many tokens; smaller corpora are read several times.
PART_TOKENS, ENOUGH_TOKENS = 262_144, 4_000_000
CHUNK = 65_536
END = np.int64(xxh3_64_intdigest(b"\n") >> 1)


def tokens(text: bytes | None) -> np.ndarray:
    """63-bit hashes of the words, A-Z lower-cased, and of the end that closes every text."""
    words = text.lower().split() if text else []
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words)) >> np.uint64(1)
    return np.append(hashes.view(np.int64), END)


def word_counts(texts: DataFrame) -> DataFrame:
    """``word, n`` over all texts, counted within each batch before the shuffle."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                words, counts = np.unique(
                    np.concatenate([tokens(text.as_py()) for text in batch.column(0)]), return_counts=True
                )
                yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(counts)], ["word", "n"])

    return texts.mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


@dataclass
class Vocabulary:
    """The most frequent words by hash, their counts and outputs (0: shared), and what the shared output holds."""

    words: np.ndarray
    counts: np.ndarray
    outputs: np.ndarray
    shared_mass: float

    def places(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each word lies in the table, and whether it is there."""
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        return at, self.words[at] == words

    def outputs_of(self, words: np.ndarray) -> np.ndarray:
        """The output of each word."""
        at, there = self.places(words)
        return np.where(there, self.outputs[at], 0)

    def output_of(self, word: np.int64) -> int:
        """The output of one word."""
        return int(self.outputs_of(np.array([word]))[0])


def vocabulary(counts: DataFrame, total: int, distinct: int) -> Vocabulary:
    """The table for the workers; outputs grow with the square root of the number of distinct words."""
    most = max(LEAST_OUTPUTS, int(8 * distinct**0.5))
    # The frequency from which on the words fit, by a histogram of at most a few hundred steps.
    step = F.floor(8 * F.log2("n")).alias("step")
    least, room = None, max(KNOWN_WORDS, 2 * most) - 1
    for row in sorted(counts.groupBy(step).count().collect(), reverse=True):
        room -= row["count"]
        least = row["step"] if room >= 0 else least
    frequent = F.lit(False) if least is None else step >= least
    first = counts.where(frequent | (F.col("word") == int(END))).toPandas()
    first = first.assign(later=first["word"] != END).sort_values(["later", "n", "word"], ascending=[True, False, True])
    words, n = first["word"].to_numpy(np.int64), first["n"].to_numpy(np.int64)
    if not len(words):
        words, n = np.array([END]), np.zeros(1, np.int64)
    outputs = np.where(np.arange(len(words)) < most - 1, np.arange(len(words)) + 1, 0)
    own = outputs > 0
    shared = total - n[own].sum() + distinct - own.sum() + 1  # one more for every unseen word
    order = np.argsort(words)
    return Vocabulary(words[order], n[order], outputs[order], float(max(shared, 1)))


@dataclass
class Model:
    """Word vectors, their weights by distance, and the outputs' vectors and offsets in tables of equal size.

    The first table's rows stand for the other tables, which hold the outputs in
    order. ``noise`` is the expected number of noise words for each row, and
    ``squares`` are the summed squares of all steps so far.
    """

    values: list[np.ndarray]
    squares: list[np.ndarray]
    noise: np.ndarray

    @classmethod
    def untrained(cls, frequency: np.ndarray) -> Model:
        """A model that predicts every output by its frequency."""
        random, side = np.random.default_rng(17), int(np.ceil(np.sqrt(len(frequency))))
        mass = np.zeros(side * side)
        mass[: len(frequency)] = frequency + 1.0
        mass = mass.reshape(side, side)
        mass = np.concatenate([mass.sum(axis=1)[None], mass])
        share = (mass / np.maximum(mass.sum(axis=1, keepdims=True), 1)).astype(np.float32)
        values = [
            random.normal(0, 0.1, (len(frequency), WIDTH)).astype(np.float32),
            np.ones((CONTEXT, WIDTH), np.float32) / CONTEXT,
            np.zeros((side + 1, side, WIDTH), np.float32),
            np.log(np.maximum(share, 1e-25)),
        ]
        return cls(values, [np.ones_like(value) for value in values], NOISE * share)

    def by_table(self, actual: np.ndarray) -> Iterator[tuple[int, slice, np.ndarray]]:
        """Each table that sorted outputs need, the part of them it predicts, and their rows in it."""
        group, row = np.divmod(actual, len(self.noise) - 1)
        yield 0, slice(None), group
        used, starts = np.unique(group, return_index=True)
        for table, start, stop in zip(used.tolist(), starts, np.append(starts[1:], len(group)), strict=True):
            yield table + 1, slice(start, stop), row[start:stop]

    def contexts(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The vectors of a run of words, and for each place the weighted sum of those before it."""
        inputs = self.values[0][words]
        state = np.zeros_like(inputs)
        for i, weight in enumerate(self.values[1], 1):
            state[i:] += inputs[:-i] * weight
        return inputs, state

    def log_probabilities(self, words: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Natural logarithms of the normalised probabilities of some places in a run of words, by products over blocks."""
        outputs, offsets = self.values[2:]
        found, states = np.zeros(len(words), np.float32), self.contexts(words)[1]
        order = at[np.argsort(words[at], kind="stable")]
        for start in range(0, len(at), 16_384):
            block = order[start : start + 16_384]
            state = states[block]
            sums = np.zeros(len(block), np.float32)
            for table, part, rows in self.by_table(words[block]):
                logits = state[part] @ outputs[table].T
                logits += offsets[table]
                if logits.max() > 60:  # too much for the exponential function
                    logits -= logits.max(axis=1, keepdims=True)
                own = logits[np.arange(len(rows)), rows]
                np.exp(logits, out=logits)
                sums[part] += own - np.log(logits @ np.ones(logits.shape[1], np.float32))
            found[block] = sums
        return found[at]

    def learn(self, words: np.ndarray, at: np.ndarray) -> None:
        """One step over a run of words that tells those ``at`` some places from noise drawn by word frequency.

        It follows the expectation over the noise. Neighbouring places share
        their context, so each word's vector is read and changed once.
        """
        vectors, weights, outputs, offsets = self.values
        at = at[np.argsort(words[at], kind="stable")]
        inputs, state = self.contexts(words)
        state = state[at]
        pull, steps = np.zeros_like(state), []
        for table, part, rows in self.by_table(words[at]):
            noise = self.noise[table]
            # How sure it is that each word is noise: one part in 1 + (its chance by the model) / (by the noise).
            wrong = state[part] @ outputs[table].T
            wrong += offsets[table] - np.log(np.maximum(noise, 1e-25))
            np.exp(np.minimum(wrong, 60, out=wrong), out=wrong)
            wrong += 1
            np.reciprocal(wrong, out=wrong)
            own = np.arange(len(rows)), rows
            real = wrong[own]
            wrong -= 1
            wrong *= noise
            wrong[own] += real
            pull[part] += wrong @ outputs[table]
            steps += [(2, table, wrong.T @ state[part]), (3, table, wrong.sum(axis=0))]
        pulled, taught, shares = np.zeros_like(inputs), np.zeros_like(inputs), np.zeros_like(weights)
        pulled[at] = pull
        for i, weight in enumerate(weights, 1):
            taught[:-i] += pulled[i:] * weight
            shares[i - 1] = np.einsum("ij,ij->j", inputs[:-i], pulled[i:])
        sums = [np.bincount(words, column, len(vectors)) for column in taught.T.astype(np.float64)]
        steps += [(1, slice(None), shares), (0, slice(None), np.stack(sums, axis=1).astype(np.float32))]
        for kind, at, step in steps:
            self.squares[kind][at] += step * step
            self.values[kind][at] += RATE * step / np.sqrt(self.squares[kind][at])


def joined(texts: list[np.ndarray], end: int) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one run, with ends before each for its first words' context, and the places of the texts' own words."""
    padded = [np.concatenate([np.full(CONTEXT, end), text]) for text in texts]
    run = np.concatenate(padded) if padded else np.empty(0, np.int64)
    own = np.ones(len(run), bool)
    starts = np.cumsum([0] + [len(text) for text in padded[:-1]]) if padded else np.empty(0, np.int64)
    for i in range(CONTEXT):
        own[starts + i] = False
    return run, np.flatnonzero(own)


def trained(texts: list[np.ndarray], end: int, count: int, model: Model | None = None, passes: int = PASSES) -> Model:
    """``model``, or a new one of ``count`` outputs, after learning from texts given as outputs."""
    random = np.random.default_rng(17)
    run, at = joined(texts, end)
    model = model or Model.untrained(np.bincount(run[at], minlength=count))
    for _ in range(passes):
        for some in random.permutation(-(-len(at) // BATCH)):
            places = at[some * BATCH : (some + 1) * BATCH]
            first = places[0] - CONTEXT
            model.learn(run[first : places[-1] + 1], places - first)
    return model


def trained_on_all(texts: DataFrame, known: Vocabulary, total: int) -> Model:
    """A model that has learned from every one of the ``texts``, each in one of the rounds.

    Tasks start from the same model. Their results are averaged, each value
    weighted by how much the task had to teach it, so that a word seen by few
    tasks keeps what they learned.
    """
    frequency = np.bincount(known.outputs, known.counts)
    frequency = np.append(frequency, 0) if len(frequency) < 2 else frequency
    frequency[0] = total - frequency[1:].sum()
    count, end = len(frequency), known.output_of(END)
    model = Model.untrained(frequency)
    tasks = max(1, total // max(TASK_TOKENS, OUTPUT_TOKENS * count))
    passes = int(np.clip(ENOUGH_TOKENS // max(total, 1), 1, 8))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Model([x.copy() for x in model.values], [x.copy() for x in model.squares], model.noise)
        part, size = [], 0
        for batch in batches:
            for text in batch.column(0):
                part.append(known.outputs_of(tokens(text.as_py())))
                size += len(part[-1])
                if size >= PART_TOKENS:
                    trained(part, end, count, own, passes)
                    part, size = [], 0
        if part:
            trained(part, end, count, own, passes)
        gains = [new - old + np.float32(1e-9) for new, old in zip(own.squares, model.squares, strict=True)]
        sent = np.concatenate([x.ravel() for x in [*(v * g for v, g in zip(own.values, gains, strict=True)), *gains]])
        for number, start in enumerate(range(0, len(sent), CHUNK)):
            values = pa.array([sent[start : start + CHUNK]], pa.list_(pa.float32()))
            yield pa.RecordBatch.from_arrays([pa.array([number]), values], ["chunk", "values"])

    for turn in range(ROUNDS):
        some = texts.where(F.pmod(F.xxhash64("text", F.lit(31)), F.lit(ROUNDS)) == turn).coalesce(tasks)
        sums = some.mapInArrow(run, "chunk long, values array<float>").groupBy("chunk").agg(
            Summarizer.sum(array_to_vector("values")).alias("values"), F.count("*").alias("tasks")
        )
        rows = sorted(sums.collect(), key=lambda row: row["chunk"])
        sent, start = np.concatenate([row["values"].toArray() for row in rows]), 0
        half = len(sent) // 2
        for value, square in zip(model.values, model.squares, strict=True):
            part = slice(start, start + value.size)
            gain = sent[half:][part].reshape(value.shape)
            value[:] = sent[part].reshape(value.shape) / gain
            square += gain / rows[0]["tasks"]
            start += value.size
    return model


def scored_texts(docs: DataFrame, learn: Column) -> DataFrame:
    """Every document with its probability under the model learned from the rows where ``learn`` holds.

    Reads ``doc_id`` and ``text``; other columns are ignored. A null text is
    empty and consists of its end alone. Each input row gives one row: ``doc_id,
    learned, n_tokens, n_known`` (tokens seen in training), ``train_tokens,
    base_score`` (log10 by add-one word frequencies) and ``score`` (log10 by the model).
    """
    rows = docs.select(
        F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"),
        F.coalesce(learn, F.lit(False)).alias("learned"),
    )
    counts = stored(word_counts(rows.where("learned").select("text")), "word-counts")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    known = vocabulary(counts, total, distinct)
    end = known.output_of(END)
    model = trained_on_all(rows.where("learned").select("text"), known, total)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 256):
                batch = whole.slice(start, 256)
                texts = [tokens(text.as_py()) for text in batch.column("text")]
                sizes = np.array([len(text) for text in texts])
                starts, flat = np.cumsum(sizes) - sizes, np.concatenate(texts)
                at, there = known.places(flat)
                classes, seen = np.where(there, known.outputs[at], 0), np.where(there, known.counts[at], 0)
                score = model.log_probabilities(*joined(np.split(classes, starts[1:]), end)) / np.log(10)
                base = np.where(there, np.log10(seen + 1.0), 0)
                score = score + np.where(classes == 0, base - np.log10(known.shared_mass), 0)
                rare = np.concatenate([[0], np.cumsum(~there)])[np.append(starts, len(flat))].astype(np.int32)
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": batch.column("doc_id"), "learned": batch.column("learned"), "n_tokens": pa.array(sizes),
                        "n_known": pa.array(np.add.reduceat((there & (seen > 0)).astype(np.int64), starts)),
                        "base": pa.array(np.add.reduceat(base, starts)),
                        "score": pa.array(np.add.reduceat(score.astype(float), starts)),
                        "rare": pa.ListArray.from_arrays(pa.array(rare), pa.array(flat[~there])),
                    }
                )

    parts = rows.mapInArrow(
        run,
        "doc_id long, learned boolean, n_tokens long, n_known long, base double, score double, rare array<long>",
    )
    parts = stored(parts.withColumn("row", F.monotonically_increasing_id()), "text-scores")
    rare = parts.select("row", F.explode("rare").alias("word")).join(counts, "word")
    rare = rare.groupBy("row").agg(F.count("*").alias("also_known"), F.sum(F.log10(F.col("n") + 1)).alias("more"))
    more, also = F.coalesce("more", F.lit(0.0)), F.coalesce("also_known", F.lit(0))
    return parts.drop("rare").join(rare, "row", "left").select(
        "doc_id", "learned", "n_tokens", (F.col("n_known") + also).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") + more - F.col("n_tokens") * F.lit(float(np.log10(total + distinct + 1)))).alias("base_score"),
        (F.col("score") + more).alias("score"),
    )


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents by a model learned from six sevenths of them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    return scored_texts(docs, ~held_out).select(
        "doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
