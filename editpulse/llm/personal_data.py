"""Personal data in texts: fixed patterns, and a skip-chain conditional random field around them.

Patterns find well-formed addresses and numbers. The random field labels every
token with a digit or an at sign (no other can belong to such data), linking
neighbours and, however far apart, tokens that repeat or resemble each other.
Belief propagation then carries a label from a clear mention to its unclear
repeats, such as a card number written with dots. Its weights are learned from
the patterns' own finds in a bounded sample of the texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from editpulse.llm.storage import bounded_sample, read_table

KINDS = ("email", "ip", "card", "phone")
NONE = len(KINDS)
SAMPLE_DOCUMENTS = 3000
CERTAIN = 0.9
ALIKE = 8.0
ROUNDS = 12

CLUE = re.compile(r"[0-9@]")
TOKEN = re.compile(r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
ADDRESS = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
EDGES = ".,;:!?()[]{}<>\"'"

Span = tuple[int, int, int]  # start, kind, end


def digits(text: str) -> str:
    """The ASCII digits of a text."""
    return "".join(c for c in text if "0" <= c <= "9")


def passes_checksum(number: str) -> bool:
    """The card numbers' check digit rule."""
    doubled = (sum(divmod(2 * int(c), 10)) for c in number[-2::-2])
    return (sum(doubled) + sum(map(int, number[-1::-2]))) % 10 == 0


def emails(text: str) -> Iterator[Span]:
    """Addresses from left to right, found from their at signs so that long words cost nothing."""
    done, at = 0, text.find("@")
    while at >= 0:
        start, domain = at, DOMAIN.match(text, at + 1)
        if domain:
            while start > done and text[start - 1] in LOCAL:
                start -= 1
            if start < at:
                yield start, 0, domain.end()
                done = domain.end()
        at = text.find("@", max(done, at + 1))


def pattern_spans(text: str) -> list[Span]:
    """Well-formed personal data, by start and then by kind."""
    if not CLUE.search(text):
        return []
    found = list(emails(text))
    for match in ADDRESS.finditer(text):
        parts = [part.lstrip("0") for part in match[0].split(".")]
        if all(len(part) < 4 and int(part or 0) < 256 for part in parts):
            found.append((match.start(), 1, match.end()))
    for match in CARD.finditer(text):
        number = digits(match[0])
        if 14 <= len(number) <= 19 and passes_checksum(number):
            found.append((match.start(), 2, match.end()))
    for match in PHONE.finditer(text):
        if 10 <= len(digits(match[0])) <= 15:
            found.append((match.start(), 3, match.end()))
    return sorted(found)


@dataclass
class Field:
    """The tokens of one or more texts as variables: places, features, known labels and links."""

    places: list[tuple[int, int, int]]
    features: np.ndarray
    known: np.ndarray
    chain: np.ndarray
    skips: np.ndarray


def features(token: str) -> list[float]:
    """What a token looks like, whatever its exact value."""
    n = sum("0" <= c <= "9" for c in token)
    plain = n + sum(token.count(c) for c in " ().-+")
    return [
        1.0, "@" in token, "@" in token and "." in token.partition("@")[2], token[0] == "+",
        token.count(".") == 3, "." in token, "-" in token, "(" in token or ")" in token, plain == len(token),
        n == 0, n in range(1, 4), n in range(4, 10), n in range(10, 14), n in range(14, 20), n > 19,
        plain == len(token) and n in range(10, 14), plain == len(token) and n in range(14, 20),
        token.count(".") == 3 and plain == len(token) and n < 13,
        14 <= n <= 19 and not passes_checksum(digits(token)),
    ]


def field(texts: list[str], spans: list[list[Span]]) -> Field:
    """All texts' tokens in one graph; each token is linked with the one before and its last look-alike."""
    places, rows, known, chain, skips = [], [], [], [], []
    for number, (text, found) in enumerate(zip(texts, spans, strict=True)):
        seen: dict[tuple[str, str], int] = {}
        before, left = None, 0
        for match in TOKEN.finditer(text) if CLUE.search(text) else ():
            token = match[0].strip(EDGES)
            if not token:
                continue
            start = match.start() + match[0].index(token)
            while left < len(found) and found[left][2] <= start:
                left += 1
            inside = left < len(found) and found[left][0] < start + len(token)
            here = len(places)
            places.append((number, start, start + len(token)))
            rows.append(features(token))
            known.append(found[left][1] if inside else NONE)
            if before is not None:
                chain.append((before, here))
            before, number_part, name = here, digits(token), token.partition("@")[0].lower()
            for alike in (("same", token.lower()), ("digits", number_part if len(number_part) > 6 else ""), ("name", name if "@" in token else "")):
                if alike[1]:
                    if alike in seen:
                        skips.append((seen[alike], here))
                    seen[alike] = here
    links = [np.array(sorted(set(pairs)), np.int64).reshape(-1, 2) for pairs in (chain, skips)]
    table = np.array(rows, float).reshape(len(rows), -1) if rows else np.empty((0, len(features("0"))))
    return Field(places, table, np.array(known, np.int64), *links)


@dataclass
class Weights:
    """Scores of labels for features, and of label pairs on the two kinds of links."""

    features: np.ndarray
    chain: np.ndarray
    skips: np.ndarray


def trained(graph: Field) -> Weights:
    """Weights with the largest pseudo-likelihood: each label is predicted from its features and its neighbours' labels.

    The start, and what little evidence leaves in place, is that look-alikes share their label.
    """
    labels = np.eye(NONE + 1)[graph.known]

    def around(links: np.ndarray) -> np.ndarray:
        counts = np.zeros_like(labels)
        np.add.at(counts, links[:, 0], labels[links[:, 1]])
        np.add.at(counts, links[:, 1], labels[links[:, 0]])
        return counts

    x = np.hstack([graph.features, around(graph.chain), around(graph.skips)])
    start = np.zeros((x.shape[1], NONE + 1))
    start[-NONE - 1 : -1, :-1] = ALIKE * np.eye(NONE)
    weights = start.copy()
    squares = np.full_like(weights, 1e-6)
    for _ in range(400 if len(x) else 0):
        scores = x @ weights
        chances = np.exp(scores - scores.max(axis=1, keepdims=True))
        chances /= chances.sum(axis=1, keepdims=True)
        slope = x.T @ (chances - labels) / len(x) + 1e-3 * (weights - start)
        squares += slope * slope
        weights -= 0.3 * slope / np.sqrt(squares)
    width, kinds = graph.features.shape[1], NONE + 1
    chain, skips = weights[width : width + kinds], weights[width + kinds :]
    return Weights(weights[:width], (chain + chain.T) / 2, (skips + skips.T) / 2)


def beliefs(graph: Field, weights: Weights) -> np.ndarray:
    """Each token's label probabilities after loopy belief propagation; patterns' finds stay as they are."""
    own = graph.features @ weights.features
    own[graph.known < NONE] = -50.0
    own[np.arange(len(own)), graph.known] += np.where(graph.known < NONE, 100.0, 0.0)
    links = np.concatenate([graph.chain, graph.skips])
    pair = np.concatenate([
        np.broadcast_to(weights.chain, (len(graph.chain), *weights.chain.shape)),
        np.broadcast_to(weights.skips, (len(graph.skips), *weights.skips.shape)),
    ])
    source, target = np.concatenate([links, links[:, ::-1]]).T
    pair, back = np.concatenate([pair, pair]), np.roll(np.arange(len(source)), len(links))
    messages, total = np.zeros((len(source), NONE + 1)), own
    for _ in range(ROUNDS if len(source) else 0):
        sent = (total[source] - messages[back])[:, :, None] + pair
        top = sent.max(axis=1)
        fresh = top + np.log(np.exp(sent - top[:, None]).sum(axis=1))
        messages = 0.5 * messages + 0.5 * (fresh - fresh.max(axis=1, keepdims=True))
        total = own.copy()
        np.add.at(total, target, messages)
    chances = np.exp(total - total.max(axis=1, keepdims=True))
    return chances / chances.sum(axis=1, keepdims=True)


def find(texts: list[str], weights: Weights) -> list[list[tuple[int, int, int, bool]]]:
    """``start, kind, end, by_pattern`` of all personal data in each text, in order."""
    found = [pattern_spans(text) for text in texts]
    graph = field(texts, found)
    out = [[(*span, True) for span in spans] for spans in found]
    if graph.places:
        chances = beliefs(graph, weights)
        kinds = chances.argmax(axis=1)
        for i in np.flatnonzero((kinds < NONE) & (graph.known == NONE) & (chances.max(axis=1) >= CERTAIN)):
            number, start, end = graph.places[i]
            out[number].append((start, int(kinds[i]), end, False))
    return [sorted(spans) for spans in out]


def learned_weights(docs: DataFrame) -> Weights:
    """Weights from at most ``SAMPLE_DOCUMENTS`` texts that hold a digit or an at sign."""
    some = docs.select("text").where(F.col("text").rlike("[0-9@]"))
    texts = sorted(row["text"] for row in bounded_sample(some, F.col("text"), SAMPLE_DOCUMENTS).collect())
    return trained(field(texts, [pattern_spans(text) for text in texts]))


def with_personal_data(docs: DataFrame) -> DataFrame:
    """All columns of ``docs`` and ``personal_data``: ``start, end`` (code points), ``kind`` and ``by_pattern`` of each find.

    Whole texts are read; a null or empty text holds nothing. A column named
    ``personal_data`` is replaced.
    """
    weights = learned_weights(docs)

    @F.pandas_udf("array<struct<start:long,end:long,kind:string,by_pattern:boolean>>")
    def spans(texts: pd.Series) -> pd.Series:
        out = []
        for i in range(0, len(texts), 512):
            for found in find([text or "" for text in texts[i : i + 512]], weights):
                out.append([{"start": s, "end": e, "kind": KINDS[k], "by_pattern": p} for s, k, e, p in found])
        return pd.Series(out, dtype=object)

    return docs.withColumn("personal_data", spans("text"))


def without_personal_data(docs: DataFrame) -> DataFrame:
    """The documents with each find replaced by its kind in angle brackets; ``n_chars``, if there, follows the text.

    Where finds overlap, their union is replaced under the first one's kind.
    """
    weights = learned_weights(docs)

    @F.pandas_udf("string")
    def masked(texts: pd.Series) -> pd.Series:
        out = []
        for i in range(0, len(texts), 512):
            some = texts[i : i + 512].tolist()
            for text, found in zip(some, find([text or "" for text in some], weights), strict=True):
                parts, done = [], 0
                for start, kind, end, _ in found:
                    if start >= done:
                        parts += [text[done:start], f"<{KINDS[kind]}>"]
                    done = max(done, end)
                out.append("".join([*parts, text[done:]]) if found else text)
        return pd.Series(out, dtype=object)

    clean = docs.withColumn("text", masked("text"))
    return clean.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else clean


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in all documents."""
    docs = read_table(spark, data_dir, "documents").select(F.col("doc_id").cast("long"), "text")
    found = with_personal_data(docs).select("doc_id", "personal_data")
    base = F.filter("personal_data", lambda span: span["by_pattern"])

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    kinds = F.transform(base, lambda span: span["kind"])
    counts = [
        (F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in KINDS
    ]
    return found.select(
        "doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("personal_data")).alias("spans")
    )
