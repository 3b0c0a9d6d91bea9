"""Vectors whitened by the covariance of their distinct values.

Equal vectors are grouped first. Each distinct one enters the covariance with its number of copies or just
once, is centred before it is multiplied, and is whitened once; its copies get the result by a join.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelake.llm.common import stored

#: The largest whole number that a long column surely holds when estimated as a double.
LARGEST = 9.2e18


def matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), width)


def summed(rows: DataFrame, part: Callable[[pa.RecordBatch], np.ndarray], height: int) -> np.ndarray:
    """The sum over all batches of the matrix that ``part`` makes of each.

    Every task sends one matrix, cut into its rows, and each row is added up by one task.
    """

    def own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum((part(batch) for batch in batches if batch.num_rows), start=np.zeros(1))
        if total.ndim == 2:
            yield pa.RecordBatch.from_pydict({"place": range(len(total)), "numbers": list(total)})

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for place, numbers in zip(batch.column("place").to_pylist(), batch.column("numbers"), strict=True):
                totals[place] = totals.get(place, 0) + numbers.values.to_numpy()
        if totals:
            yield pa.RecordBatch.from_pydict({"place": list(totals), "numbers": list(totals.values())})

    shape = "place long, numbers array<double>"
    lines = rows.mapInArrow(own, shape).repartition("place").mapInArrow(added, shape).orderBy("place").collect()
    return np.array([line["numbers"] for line in lines]) if lines else np.zeros((height, height))


def whiten_vectors(
    vectors: DataFrame,
    components: int = 4,
    scale: int = 256,
    count_copies: bool = False,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Every vector on the first ``components`` principal axes, scaled to unit variance there.

    Entries become the whole numbers x = floor(``scale`` * entry). The covariance is taken over the distinct
    x vectors, each once, or as often as it occurs with ``count_copies``; ``n`` is the sum of these weights.
    Returns one row per input row and component: the id, ``component`` from 1 by falling variance, ``n``,
    ``deviation`` (the sum over dimensions of (n * x - sum)**2, exact; null where a long can't hold it),
    ``whitened``, ``explained`` (the component's share of all variance) and ``identity_error`` (how far the
    covariance of the whitened vectors, measured anew, is from the identity at most).

    Vectors that are missing or have a missing or infinite entry give no rows. Shorter vectors count as
    filled up with zeros. Axes without variance can't be scaled and are left out, so a table with fewer than
    two distinct vectors gives no rows. The matrices that reach one process have as many rows and columns as
    the vectors have dimensions, whatever the number of vectors.
    """
    wrong = F.exists(vector_col, lambda entry: entry.isNull() | F.isnan(entry) | (F.abs(entry) == float("inf")))
    usable = vectors.where(F.col(vector_col).isNotNull()).where(~wrong)
    width = usable.agg(F.max(F.size(vector_col))).first()[0] or 0
    entries = F.transform(vector_col, lambda entry: F.floor(entry.cast("double") * scale))
    filled = F.concat(entries, F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size(vector_col)))
    rows = usable.select(F.col(id_col), filled.alias("x"))
    key = F.unhex(F.sha2(F.array_join(F.col("x").cast("array<string>"), ",").cast("binary"), 256))

    weight = F.count(F.lit(1)) if count_copies else F.lit(1).cast("long")
    fit = stored(rows.groupBy("x").agg(weight.alias("weight")).withColumn("key", key), "distinct-vectors")
    by_place = fit.select("weight", F.posexplode("x").alias("place", "entry")).groupBy("place")
    sums = by_place.agg(F.sum(F.col("entry").cast("decimal(19,0)") * F.col("weight")).alias("sum"), F.sum("weight").alias("n"))
    found = sums.orderBy("place").collect()
    n = found[0]["n"] if found else 1
    totals = [int(row["sum"]) for row in found]
    mean = np.array([total / n for total in totals])
    wrapped = np.array([total % (1 << 64) for total in totals], dtype=np.uint64)

    def scatter(batch: pa.RecordBatch) -> np.ndarray:
        centred = matrix(batch.column("x"), width) - mean
        return (centred * batch.column("weight").to_numpy()[:, None]).T @ centred

    covariance = summed(fit.select("x", "weight"), scatter, width) / n
    variances, axes = np.linalg.eigh(covariance)
    variances, axes = variances[::-1], axes[:, ::-1]
    # what rounding alone leaves of an axis without variance
    real = int((variances > max(variances.max(initial=0), 0) * max(width, 1) * 1e-14).sum()) if len(totals) else 0
    taken = min(components, real)
    spread, turn = np.sqrt(variances[:taken]), np.ascontiguousarray(axes[:, :taken])

    def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch.column("x"), width) if taken else np.zeros((batch.num_rows, 0), dtype=np.int64)
            centred = x - mean if taken else x
            # whole numbers wrap around at 2**64, so a sum below that is exact whatever its parts were
            differences = x.astype(np.uint64) * np.uint64(n) - wrapped if taken else x
            exact = (differences * differences).sum(1).astype(np.int64)
            too_large = ((centred * n) ** 2).sum(1) > LARGEST
            values = (centred @ turn) / spread if taken else np.zeros((batch.num_rows, 0))
            columns = [batch.column("key"), batch.column("weight"), pa.array(exact, mask=too_large)]
            columns.append(pa.array(list(values), type=pa.list_(pa.float64())))
            yield pa.RecordBatch.from_arrays(columns, ["key", "weight", "deviation", "values"])

    once = fit.mapInArrow(whiten, "key binary, weight long, deviation long, values array<double>")
    once = stored(once, "whitened-vectors")

    def products(batch: pa.RecordBatch) -> np.ndarray:
        values = np.concatenate([matrix(batch.column("values"), taken), np.ones((batch.num_rows, 1))], axis=1)
        return (values * batch.column("weight").to_numpy()[:, None]).T @ values

    error = 0.0
    if taken:
        measured = summed(once.select("weight", "values"), products, taken + 1) / n
        centre = measured[:taken, taken]
        error = float(np.abs(measured[:taken, :taken] - np.outer(centre, centre) - np.eye(taken)).max())
    shares = [float(share) for share in variances[:taken] / np.trace(covariance)] if taken else []
    explained = F.array(*map(F.lit, shares)).cast("array<double>")
    return (
        rows.select(id_col, key.alias("own_key"))
        .join(once, F.col("own_key") == F.col("key"))
        .select(id_col, "deviation", F.posexplode("values").alias("place", "whitened"))
        .select(
            id_col,
            (F.col("place") + 1).alias("component"),
            F.lit(n).cast("long").alias("n"),
            "deviation",
            "whitened",
            F.get(explained, F.col("place")).alias("explained"),
            F.lit(error).alias("identity_error"),
        )
    )
