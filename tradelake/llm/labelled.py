"""Bounded samples of labelled documents, and what the classifiers share."""

from __future__ import annotations

import zlib

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label: str, learn: Column, most: int, id_col: str = "doc_id"
) -> DataFrame:
    """Documents with their ``label`` (0 or 1): at most ``most``, picked by a hash of the id.

    Only labels of rows that fulfil ``learn`` are read.
    """
    picked = (
        labels.where(learn & F.col(label).isin(0, 1))
        .select(F.col(id_col).alias("labelled_id"), F.col(label).cast("int").alias("label"))
        .orderBy(F.xxhash64("labelled_id"), "labelled_id")
        .limit(most)
    )
    return docs.join(F.broadcast(picked), F.col(id_col) == F.col("labelled_id"))


def hashed(feature: str, space: int) -> int:
    return zlib.crc32(feature.encode("utf-8", "replace")) % space


def telling_features(rows: np.ndarray, columns: np.ndarray, labels: np.ndarray, most: int, least: int) -> np.ndarray:
    """The features, of those in at least ``least`` rows, whose presence differs most clearly between the labels."""
    size = int(columns.max(initial=0)) + 1
    ones, zeros = np.zeros(size, dtype=np.int64), np.zeros(size, dtype=np.int64)
    # some hundred rows at a time; ``rows`` is in order
    edges = np.searchsorted(rows, np.arange(0, len(labels) + 256, 256))
    for start, end in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
        row, column = np.divmod(np.unique(rows[start:end].astype(np.int64) * size + columns[start:end]), size)
        on = labels[row] == 1
        ones += np.bincount(column[on], minlength=size)
        zeros += np.bincount(column[~on], minlength=size)
    n1, n0 = max(1, int(labels.sum())), max(1, int((1 - labels).sum()))
    share = np.clip((ones + zeros) / (n1 + n0), 1e-9, 1 - 1e-9)
    clear = np.abs(ones / n1 - zeros / n0) / np.sqrt(share * (1 - share) * (1 / n1 + 1 / n0))
    found = np.flatnonzero(ones + zeros >= least)
    return np.sort(found[np.argsort(-clear[found], kind="stable")][:most])


def logistic(values: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(values, -40, 40)))


def best_cut(values: np.ndarray, labels: np.ndarray, threshold: float) -> float:
    """What to take off ``values`` so that the logistic function passes ``threshold`` where it parts 0 from 1 best.

    Best means the fewest wrong sides; among equally good places it is the middle of the widest gap.
    """
    order = np.argsort(values, kind="stable")
    values, ones = values[order], labels[order] == 1
    wrong = np.concatenate([[0], np.cumsum(ones)]) + np.concatenate([np.cumsum(~ones[::-1])[::-1], [0]])
    edges = np.concatenate([[values[0] - 4], values, [values[-1] + 4]])
    gaps = np.where(wrong == wrong.min(), np.diff(edges), -1)
    at = int(gaps.argmax())
    return float(edges[at] + edges[at + 1]) / 2 - float(np.log(threshold / (1 - threshold)))


class Adam:
    """Steps of a size that adapts to each parameter."""

    def __init__(self, rate: float):
        self.rate, self.turn, self.state = rate, 0, {}

    def step(self, **gradients: tuple[np.ndarray, np.ndarray]) -> None:
        """Change each (parameter, gradient) in place."""
        self.turn += 1
        for name, (parameter, gradient) in gradients.items():
            mean, square = self.state.setdefault(name, (np.zeros_like(parameter), np.zeros_like(parameter)))
            mean += 0.1 * (gradient - mean)
            square += 0.01 * (gradient**2 - square)
            scale = np.sqrt(square / (1 - 0.99**self.turn)) + 1e-8
            parameter -= self.rate * mean / (1 - 0.9**self.turn) / scale
