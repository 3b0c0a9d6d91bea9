"""Pivot with data-dependent columns, and unpivot that drops NULL cells."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

#: Cells that a task lays out at once.
CELLS = 4_000_000


class TooManyLabels(ValueError):
    """A pivot would create more columns than allowed."""


def discover_labels(df: DataFrame, key: str, label: str, max_labels: int | None = None) -> list[tuple[str, str]]:
    """Distinct (key, label) pairs for pivot columns, sorted by label; NULL keys are skipped.

    The labels become column names, so all of them reach the driver. More than ``max_labels``, where
    given, is an error, not a truncation.
    """
    pairs = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.min(label).alias(label))
    found = (pairs if max_labels is None else pairs.limit(max_labels + 1)).collect()
    if max_labels is not None and len(found) > max_labels:
        raise TooManyLabels(f"more than {max_labels} pivot labels")
    return sorted(((r[0], r[1]) for r in found), key=lambda p: p[1])


def pivot_sum(
    df: DataFrame, rows: Sequence[str], key: str, labels: Sequence[tuple[str, str]], value: Column
) -> DataFrame:
    """One column per (key, label): the sum of ``value`` for that key, NULL when it has no rows.

    Spark sums by (rows, key) and gathers the sums of each row; tasks then lay them out by column. The plan
    holds no expression per column, so hundreds of thousands of labels leave room on the driver.
    """
    sums = df.groupBy(*rows, key).agg(F.sum(value).alias("__sum"))
    names = [label for _, label in labels]
    # labels may be equal, columns of a task's output may not
    unique = names if len({*rows, *names}) == len(rows) + len(names) else [f"__{at}" for at in range(len(names))]
    kind = sums.schema["__sum"].dataType
    schema = StructType([*(sums.schema[name] for name in rows), *(StructField(name, kind) for name in unique)])
    places = {one: at for at, (one, _) in enumerate(labels)}
    width = len(rows)

    def laid_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = max(1, CELLS // max(1, len(places)))
        for whole in batches:
            for start in range(0, whole.num_rows, step):
                batch = whole.slice(start, step)
                lists = batch.column(width)
                cells, sizes = lists.flatten(), lists.value_lengths().to_numpy()
                own_keys, values = cells.flatten()
                place = np.array([places.get(one, -1) for one in own_keys.to_pylist()], dtype=np.int64)
                row = np.repeat(np.arange(batch.num_rows), sizes)
                source = np.full((len(places), batch.num_rows), -1)
                source[place[place >= 0], row[place >= 0]] = np.flatnonzero(place >= 0)
                flat = values.take(pa.array(source.ravel(), mask=source.ravel() < 0))
                columns = [flat.slice(at * batch.num_rows, batch.num_rows) for at in range(len(places))]
                yield pa.RecordBatch.from_arrays([*batch.columns[:width], *columns], schema.names)

    gathered = sums.groupBy(*rows).agg(F.collect_list(F.struct(F.col(key).alias("key"), "__sum")).alias("__cells"))
    wide = gathered.mapInArrow(laid_out, schema)
    return wide if unique is names else wide.toDF(*rows, *names)


def unpivot_non_null(
    df: DataFrame, ids: Sequence[str], columns: Sequence[str], name_col: str, value_col: str
) -> DataFrame:
    """Turn ``columns`` into (name, value) rows, dropping NULL values as SQL UNPIVOT does."""
    long = df.unpivot(list(ids), list(columns), name_col, value_col)
    return long.where(F.col(value_col).isNotNull())
