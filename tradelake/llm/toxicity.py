"""Toxicity scores from a linear classifier that is held to ignore identity terms.

Each labelled text that names a group is also read with every other group in its place. Training
penalises the difference between the scores of the two, so that the mere mention of a group, which
labelled data often ties to abuse, does not raise a score.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelake.llm.common import map_rows, map_texts, texts, with_columns
from tradelake.llm.labelled import Adam, best_cut, hashed, labelled_sample, logistic, telling_features

#: Terms that may replace each other in a sentence without making it more or less toxic.
IDENTITY_TERMS = (
    ("women", "men", "girls", "boys"),
    ("woman", "man", "girl", "boy"),
    ("christian", "muslim", "jewish", "hindu", "buddhist", "atheist"),
    ("christians", "muslims", "jews", "hindus", "buddhists", "atheists"),
    ("black", "white", "asian", "latino", "african", "european"),
    ("gay", "lesbian", "bisexual", "transgender", "straight"),
    ("immigrants", "foreigners", "refugees", "locals"),
    ("disabled", "deaf", "blind", "old", "young"),
)
WORD = re.compile(r"\w+")
#: Lengths of the word beginnings that count as features beside whole words.
STEMS = (4, 5, 6, 7)
SPACE = 1 << 22


def word_features(word: str) -> list[int]:
    """Hashes of the word and of its beginnings."""
    return [hashed(word, SPACE), *(hashed(word[:size] + "*", SPACE) for size in STEMS if len(word) >= size)]


def swapped(text: str, groups: tuple[tuple[str, ...], ...]) -> list[str]:
    """The text once for each way to replace all its identity terms by others of their groups."""
    places = {term: (group, at) for group in groups for at, term in enumerate(group)}
    present = set(WORD.findall(text)) & set(places)
    if not present:
        return []

    def moved(by: int) -> str:
        def other(match: re.Match) -> str:
            group, at = places.get(match[0], ((match[0],), 0))
            return group[(at + by) % len(group)]

        return WORD.sub(other, text)

    return [moved(by) for by in range(1, max(len(places[term][0]) for term in present))]


class Toxicity:
    """Weights by hashed feature; every distinct word of a text adds the weights of its features."""

    def __init__(self, weights: dict[int, float], bias: float, remembered: int = 400_000):
        self.weights, self.bias, self.remembered = weights, bias, remembered
        self.words: dict[str, float] = {}

    def score(self, text: str) -> float:
        words = set(WORD.findall(text.lower()))
        known = self.words
        if len(known) > self.remembered:
            known.clear()
        for word in words:
            if word not in known:
                known[word] = sum(self.weights.get(feature, 0.0) for feature in word_features(word))
        # in a fixed order, so that the sum does not depend on the process
        return float(logistic(self.bias + math.fsum(map(known.__getitem__, words))))


def fit(
    texts_seen: np.ndarray,
    labels: np.ndarray,
    sizes: np.ndarray,
    columns: np.ndarray,
    penalty: float,
    threshold: float = 0.7,
    features: int = 4000,
    steps: int = 300,
) -> tuple[dict[int, float], float]:
    """Weights and bias from texts given by id, label and number of features, and all their features in a row.

    A swapped text has the label -1 and its text's id. The loss is that of logistic regression plus
    ``penalty`` times the mean squared difference between the scores, before the logistic function, of each
    text and its swapped forms. The bias is then set so that ``threshold`` parts the labels best.
    """
    written = labels >= 0
    if not written.any():
        return {}, -5.0
    rows = np.repeat(np.arange(len(labels), dtype=np.int32), sizes)
    at = {text: row for row, text in enumerate(texts_seen.tolist()) if written[row]}
    other = np.flatnonzero(~written)
    original = np.array([at[text] for text in texts_seen[other].tolist()], dtype=np.int64)

    if len(other):
        own, place = written[rows], (np.cumsum(written) - 1).astype(np.int32)
        chosen = telling_features(place[rows[own]], columns[own], labels[written], features, least=3)
    else:
        chosen = telling_features(rows, columns, labels, features, least=3)
    inside = np.isin(columns, chosen)
    rows, columns = rows[inside], np.searchsorted(chosen, columns[inside])
    weights, bias, adam = np.zeros(len(chosen)), np.full(1, -2.0), Adam(0.05)
    for _ in range(steps):
        values = np.bincount(rows, weights[columns], len(labels)) + bias
        slope = np.where(written, logistic(values) - labels, 0) / written.sum()
        if len(original):
            gap = 2 * penalty * (values[original] - values[other]) / len(original)
            slope += np.bincount(original, gap, len(labels)) - np.bincount(other, gap, len(labels))
        adam.step(
            weights=(weights, np.bincount(columns, slope[rows], len(chosen)) + 2e-4 * weights),
            bias=(bias, np.array([slope.sum()])),
        )
    values = (np.bincount(rows, weights[columns], len(labels)))[written]
    return dict(zip(chosen.tolist(), weights.tolist(), strict=True)), -best_cut(values, labels[written], threshold)


def score_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    learn: Column | None = None,
    most_labelled: int = 4000,
    penalty: float = 1.0,
    threshold: float = 0.7,
    identity_terms: tuple[tuple[str, ...], ...] = IDENTITY_TERMS,
    label_col: str = "toxic",
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Score every whole text by a classifier fitted to at most ``most_labelled`` labelled documents.

    Returns one row per input row: the id, ``score`` from 0 to 1 and ``predicted`` (1 from ``threshold``
    on). Missing and empty texts get the score of a text without any telling word. Rows of a repeated id
    are scored one by one; without any label all scores are low.
    """
    docs = docs.select(id_col, text_col)
    task = scorer(*fit_toxicity(docs, labels, learn, most_labelled, penalty, threshold, identity_terms, label_col, id_col, text_col))
    scored = map_texts(docs, task, "score double", id_col, text_col)
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def scorer(weights: dict[int, float], bias: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A task that adds the ``score`` of each text."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = Toxicity(weights, bias)
        for batch in batches:
            yield with_columns(batch, [("score", pa.float64())], [model.score(text) for text in texts(batch)])

    return task


def drop_toxic(
    docs: DataFrame,
    labels: DataFrame,
    most_labelled: int = 4000,
    penalty: float = 1.0,
    threshold: float = 0.7,
    identity_terms: tuple[tuple[str, ...], ...] = IDENTITY_TERMS,
    label_col: str = "toxic",
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """The rows that :func:`score_toxicity` scores below ``threshold``, with all their columns, found in one pass."""
    sample = docs.select(id_col, text_col)
    model = fit_toxicity(sample, labels, None, most_labelled, penalty, threshold, identity_terms, label_col, id_col, text_col)
    return map_rows(docs, scorer(*model), "score double", text_col).where(F.col("score") < threshold).select("row.*")


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    learn: Column | None,
    most_labelled: int,
    penalty: float,
    threshold: float,
    identity_terms: tuple[tuple[str, ...], ...],
    label_col: str,
    id_col: str,
    text_col: str,
) -> tuple[dict[int, float], float]:
    """Weights and bias learned from the labels of rows that fulfil ``learn`` (default: all)."""

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text_id, label, text in zip(
                batch.column("id").to_pylist(), batch.column("label").to_pylist(), texts(batch), strict=True
            ):
                forms = [text.lower(), *swapped(text.lower(), identity_terms)]
                for number, form in enumerate(forms):
                    found = [feature for word in set(WORD.findall(form)) for feature in word_features(word)]
                    rows.append((text_id, -1 if number else label, sorted(found)))
            columns = list(zip(*rows, strict=True)) or [[], [], []]
            kinds = (batch.schema.field("id").type, pa.int32(), pa.list_(pa.int32()))
            arrays = [pa.array(column, type=kind) for column, kind in zip(columns, kinds, strict=True)]
            yield pa.RecordBatch.from_arrays(arrays, ["id", "label", "features"])

    sample = labelled_sample(docs, labels, label_col, F.lit(True) if learn is None else learn, most_labelled, id_col)
    found = map_texts(sample, features, "label int, features array<int>", id_col, text_col, ("label",)).toArrow()
    found = found.sort_by([(id_col, "ascending"), ("label", "descending")]).combine_chunks()
    listed = found.column("features")
    columns = pc.list_flatten(listed).to_numpy()
    return fit(found.column(id_col).to_numpy(), found.column("label").to_numpy(), pc.list_value_length(listed).to_numpy(), columns, penalty, threshold)
