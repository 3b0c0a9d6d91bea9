"""Exact top-k search by inner product.

Vectors are compared in blocks of queries and candidates, candidates in order of falling length. All are
rotated so that the first coordinates hold most of their length. The product over these, plus the product
of the lengths of the rest (Cauchy-Schwarz), bounds a score from above; where the bound does not reach a
query's k-th best score so far, the full product is not computed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelake.llm.common import kept, whole_groups


def rotation(sample: np.ndarray) -> np.ndarray:
    """An orthogonal matrix that turns the directions in which the sample is longest to the front."""
    return np.linalg.svd(sample.T @ sample)[0]


class Block:
    """The queries of one block with their best candidates so far."""

    def __init__(self, rows: np.ndarray, vectors: np.ndarray, turn: np.ndarray, head: int, k: int):
        self.rows, self.vectors, self.turn, self.head, self.k = rows, vectors, turn, head, k
        self.front, self.rest = self.split(vectors)
        self.floor = np.full(len(rows), -np.inf)  # the k-th best score
        #: Queries, scores and candidates: the best ones first, then those found since.
        self.found = [(np.zeros(0, dtype=np.int64), np.zeros(0), np.zeros(0, dtype=np.int64))]
        self.new = 0

    def split(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        turned = vectors @ self.turn
        return turned[:, : self.head], np.linalg.norm(turned[:, self.head :], axis=1)

    def offer(self, rows: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Compare with candidates, none of them longer than earlier ones; a row is no candidate for itself."""
        lengths = np.linalg.norm(self.vectors, axis=1)
        longest = np.linalg.norm(vectors[0]) if len(vectors) else 0.0
        slack = 1e-6 * (1 + lengths * longest)
        live = np.flatnonzero(lengths * longest + slack >= self.floor)
        if not len(live):
            return
        front, rest = self.split(vectors)
        bound = self.front[live] @ front.T + np.outer(self.rest[live], rest) + slack[live, None]
        hopeful = (bound >= self.floor[live, None]) & (self.rows[live, None] != rows)
        columns = np.flatnonzero(hopeful.any(0))
        if not len(columns):
            return
        scores = np.where(hopeful[:, columns], self.vectors[live] @ vectors[columns].T, -np.inf)
        if scores.shape[1] > self.k:
            least = np.partition(scores, -self.k, axis=1)[:, -self.k]
            scores[scores < np.maximum(least, self.floor[live])[:, None]] = -np.inf
        row, column = np.nonzero(scores > -np.inf)
        self.found.append((live[row], scores[row, column], ids[columns[column]]))
        self.new += len(row)
        if self.new > len(self.rows) * self.k // 2:
            self.best()

    def best(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ``k`` best candidates of each query so far, as queries (their places), scores and ids."""
        query, score, found = (np.concatenate(parts) for parts in zip(*self.found, strict=True))
        order = np.lexsort((found, -score, query))
        query, score, found = query[order], score[order], found[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        top = place < self.k
        self.found, self.new = [(query[top], score[top], found[top])], 0
        last = place == self.k - 1
        self.floor[query[last]] = score[last]
        return self.found[0]


def top_inner_products(
    vectors: DataFrame,
    queries: Column,
    k: int = 20,
    scale: int = 64,
    head: int = 16,
    query_block: int = 16_384,
    candidate_block: int = 32_768,
    sample: int = 10_000,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """The ``k`` rows of the largest inner product with each row that fulfils ``queries``.

    Components become the whole numbers floor(``scale`` * x), so scores are exact while they stay below
    2**53. Returns ``query_id``, ``rank`` from 1, the id of the found row and ``score``; ties go to the
    smaller id. Each query is compared with every row but itself; rows that repeat an id are rows of their own, as
    candidates and as queries, which then have a ranking each. Vectors that are missing or have a missing
    or infinite component, and rows without an id, take no part. Shorter vectors count as filled up with
    zeros. The rotation is fitted to ``sample`` vectors; it affects speed alone.
    """
    wrong = F.exists(vector_col, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    whole = F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale).cast("double"))
    rows = kept(
        vectors.where(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull())
        .where(~wrong)
        .select(
            F.monotonically_increasing_id().alias("row"),
            F.col(id_col).cast("long").alias("id"),
            whole.alias("vector"),
            F.coalesce(queries, F.lit(False)).alias("asks"),
        )
        .withColumn("length", F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    )
    count, asking, size = rows.agg(F.count("id"), F.count_if("asks"), F.max(F.size("vector"))).first()
    size = max(1, size or 0)
    blocks, slices = max(1, -(-asking // query_block)), max(1, -(-count // candidate_block))

    def matrix(column: pa.Array) -> np.ndarray:
        sizes = np.diff(column.offsets.to_numpy())
        flat = column.flatten().to_numpy(zero_copy_only=False)
        if len(sizes) and (sizes == size).all():
            return flat.reshape(-1, size)
        filled = np.zeros((len(sizes), size))
        filled[np.arange(size) < sizes[:, None]] = flat
        return filled

    fitted = rows.orderBy(F.xxhash64("row")).limit(sample).select("vector").toArrow().column(0).combine_chunks()
    turn = rotation(matrix(fitted if isinstance(fitted, pa.Array) else pa.concat_arrays(fitted.chunks)))

    def part(parts: int, seed: int) -> Column:
        return F.pmod(F.xxhash64("row", F.lit(seed)), F.lit(parts)).cast("int")

    def every(parts: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))

    columns = ["row", "id", "vector", "length"]
    asked = rows.where("asks").select(part(blocks, 1).alias("block"), every(slices).alias("slice"), *columns, "asks")
    offered = rows.select(every(blocks).alias("block"), part(slices, 2).alias("slice"), *columns, F.lit(False).alias("asks"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in whole_groups(batches, "block", "slice"):
            pair = batch.column("block").to_numpy().astype(np.int64) << 32 | batch.column("slice").to_numpy()
            cuts = [0, *(np.flatnonzero(pair[1:] != pair[:-1]) + 1).tolist(), len(pair)]
            for start, end in zip(cuts, cuts[1:], strict=False):
                group = batch.slice(start, end - start)
                own, ids = group.column("row").to_numpy(), group.column("id").to_numpy()
                middle = group.column("asks").true_count
                if not middle:
                    continue
                best = Block(own[:middle], matrix(group.column("vector").slice(0, middle)), turn, head, k)
                step = max(64, (1 << 21) // middle)  # some two million pairs at a time
                for at in range(middle, len(ids), step):
                    best.offer(own[at : at + step], ids[at : at + step], matrix(group.column("vector").slice(at, step)))
                query, score, found = best.best()
                values = [own[query], ids[query], found, score.astype(np.int64)]
                yield pa.RecordBatch.from_arrays([pa.array(value) for value in values], ["row", "query_id", "id", "score"])

    met = asked.unionAll(offered).repartition("block", "slice")
    best = met.sortWithinPartitions("block", "slice", F.desc("asks"), F.desc("length")).mapInArrow(
        search, "row long, query_id long, id long, score long"
    )
    order = Window.partitionBy("row").orderBy(F.desc("score"), "id")
    return (
        best.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", F.col("id").alias(id_col), "score")
    )
