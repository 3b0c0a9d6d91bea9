"""Text quality scores from a factorisation machine.

The features are hashed words, binned statistics of a text's structure, and binned numbers from other
columns. Each has a weight and a short vector; each pair of features adds the product of their vectors.
All pairs together cost no more than one pass, since twice their sum is the square of the summed vectors
less the sum of their squares.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelake.llm.common import map_texts, texts, with_columns
from tradelake.llm.labelled import Adam, hashed, labelled_sample, logistic, telling_features

UPPER = bytes(range(65, 91))
DIGITS = bytes(range(48, 58))
SIGNS = bytes(byte for byte in range(33, 127) if not chr(byte).isalnum())
#: Hash space of words.
SPACE = 1 << 20
BINS = 12


def structure(text: str) -> list[float]:
    """Statistics of a text: size, word length, shares of capitals, digits, signs, and repetition."""
    raw = text.encode("utf-8", "replace")
    words, lines = text.split(), text.split("\n")
    size, count = max(1, len(raw)), max(1, len(words))
    return [
        math.log1p(len(words)),
        len(text) / count,
        (len(raw) - len(raw.translate(None, UPPER))) / size,
        (len(raw) - len(raw.translate(None, DIGITS))) / size,
        (len(raw) - len(raw.translate(None, SIGNS))) / size,
        len(set(words)) / count,
        sum(map(eq, words, words[1:])) / count,
        len(set(lines)) / len(lines),
        len(lines) / count,
    ]


class FactorisationMachine:
    """Weights ``w`` and vectors ``v`` of features; statistics come first, in ``BINS`` bins each."""

    def __init__(self, edges: np.ndarray, words: np.ndarray, rank: int):
        self.edges, self.words = edges, words
        size = len(edges) * BINS + len(words)
        self.bias, self.w = np.zeros(1), np.zeros(size)
        self.v = np.random.default_rng(7).normal(0, 0.05, (size, rank))

    def columns(self, numbers: list[float], found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Features of a text and their values; known words share the value of one statistic."""
        bins = [int(np.searchsorted(edge, number)) for edge, number in zip(self.edges, numbers, strict=True)]
        at = np.minimum(np.searchsorted(self.words, found), max(0, len(self.words) - 1))
        at = at[self.words[at] == found] if len(self.words) else at[:0]
        features = np.concatenate([np.arange(len(bins)) * BINS + bins, len(bins) * BINS + at])
        return features, np.concatenate([np.ones(len(bins)), np.full(len(at), 1 / math.sqrt(max(1, len(at))))])

    def value(self, features: np.ndarray, values: np.ndarray) -> float:
        vectors = self.v[features] * values[:, None]
        return float(self.bias[0] + self.w[features] @ values + ((vectors.sum(0) ** 2) - (vectors**2).sum(0)).sum() / 2)

    def fit(self, texts_seen: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, steps: int) -> None:
        sizes = [len(features) for features, _ in texts_seen]
        starts, rows = np.concatenate([[0], np.cumsum(sizes)[:-1]]), np.repeat(np.arange(len(sizes)), sizes)
        columns = np.concatenate([features for features, _ in texts_seen])
        values = np.concatenate([found for _, found in texts_seen])
        adam, size = Adam(0.03), len(self.w)
        for _ in range(steps):
            vectors = self.v[columns] * values[:, None]
            summed = np.add.reduceat(vectors, starts)
            pairs = ((summed**2) - np.add.reduceat(vectors**2, starts)).sum(1) / 2
            slope = logistic(self.bias + np.add.reduceat(self.w[columns] * values, starts) + pairs) - labels
            slope /= len(labels)
            each = slope[rows] * values
            pull = each[:, None] * (summed[rows] - vectors)
            adam.step(
                bias=(self.bias, np.array([slope.sum()])),
                w=(self.w, np.bincount(columns, each, size) + 1e-4 * self.w),
                v=(self.v, np.stack([np.bincount(columns, one, size) for one in pull.T], axis=1) + 1e-4 * self.v),
            )


class WordHashes(dict):
    def __missing__(self, word: str) -> int:
        if len(self) > 400_000:
            self.clear()
        number = self[word] = hashed(word, SPACE)
        return number


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    learn: Column | None = None,
    metadata: tuple[str, ...] = (),
    most_labelled: int = 5000,
    rank: int = 4,
    threshold: float = 0.7,
    label_col: str = "quality",
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Score every whole text by a machine fitted to at most ``most_labelled`` labelled documents.

    Labels are read only from rows that fulfil ``learn`` (default: all). ``metadata`` names numeric
    columns used beside the text; a missing number counts as -1. Returns one row per input row: the id,
    ``score`` from 0 to 1 and ``predicted`` (1 from ``threshold`` on). Missing and empty texts are scored
    by their statistics, and rows of a repeated id one by one. Without any label all scores are 0.5.
    """
    extra = [F.coalesce(F.col(name).cast("double"), F.lit(-1.0)) for name in metadata]
    docs = docs.select(id_col, text_col, F.array(*extra).cast("array<double>").alias("metadata"))

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list, list]]:
        hashes = WordHashes()
        for batch in batches:
            statistics, words = [], []
            for text, more in zip(texts(batch), batch.column("metadata").to_pylist(), strict=True):
                statistics.append(structure(text) + [math.log1p(max(number, -0.5)) for number in more])
                words.append(sorted({*map(hashes.__getitem__, set(text.split()))}))
            yield batch, statistics, words

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = [("label", pa.int32()), ("statistics", pa.list_(pa.float64())), ("words", pa.list_(pa.int32()))]
        for batch, statistics, words in described(batches):
            yield with_columns(batch, schema, batch.column("label").to_pylist(), statistics, words)

    sample = labelled_sample(docs, labels, label_col, F.lit(True) if learn is None else learn, most_labelled, id_col)
    columns = "label int, statistics array<double>, words array<int>"
    found = map_texts(sample, features, columns, id_col, text_col, ("label", "metadata")).toArrow()
    machine = fit_machine(sorted(zip(*(found.column(at).to_pylist() for at in range(4)), strict=True)), rank)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, statistics, words in described(batches):
            if machine is None:
                scores = [0.5] * batch.num_rows
            else:
                pairs = zip(statistics, words, strict=True)
                values = [machine.value(*machine.columns(one, np.asarray(two, dtype=np.int64))) for one, two in pairs]
                scores = logistic(np.array(values)).tolist()
            yield with_columns(batch, [("score", pa.float64())], scores)

    scored = map_texts(docs, task, "score double", id_col, text_col, ("metadata",))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def fit_machine(examples: list[tuple], rank: int, words: int = 2000, steps: int = 150) -> FactorisationMachine | None:
    """A machine fitted to (id, label, statistics, word hashes); None without examples."""
    if not examples:
        return None
    labels = np.array([label for _, label, _, _ in examples])
    numbers = np.array([statistics for _, _, statistics, _ in examples])
    edges = np.quantile(numbers, np.arange(1, BINS) / BINS, axis=0).T
    rows = np.repeat(np.arange(len(examples)), [len(found) for *_, found in examples])
    columns = np.concatenate([np.asarray(found, dtype=np.int64) for *_, found in examples])
    machine = FactorisationMachine(edges, telling_features(rows, columns, labels, words, least=5), rank)
    seen = [machine.columns(one, np.asarray(two, dtype=np.int64)) for _, _, one, two in examples]
    machine.fit(seen, labels, steps)
    return machine
