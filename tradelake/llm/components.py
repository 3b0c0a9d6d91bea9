"""Connected components of a large set of links."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelake.llm.common import kept


def join_places(tops: np.ndarray, one: np.ndarray, two: np.ndarray) -> None:
    """Connect places: afterwards ``tops`` holds for each the smallest place that it is connected to."""
    while len(one):
        ends = tops[one], tops[two]
        np.minimum.at(tops, np.maximum(*ends), np.minimum(*ends))
        while not np.array_equal(lower := tops[tops], tops):
            tops[:] = lower
        apart = tops[one] != tops[two]
        one, two = one[apart], two[apart]


def hang_on_smallest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The links of a task replaced by one from each node to the smallest that they connect it to."""
    ends = [np.stack([batch.column(name).to_numpy() for name in ("node", "root")]) for batch in batches]
    if ends:
        nodes, places = np.unique(np.concatenate(ends, axis=1), return_inverse=True)
        tops = np.arange(len(nodes))
        join_places(tops, *places.reshape(2, -1))
        hung = np.flatnonzero(tops != np.arange(len(nodes)))
        yield pa.RecordBatch.from_arrays([pa.array(nodes[hung]), pa.array(nodes[tops[hung]])], ["node", "root"])


def connected_components(links: DataFrame, left: str, right: str, links_a_task: int = 100_000) -> DataFrame:
    """The smallest node reachable from each linked node, as (``node``, ``root``); roots have no row.

    Nodes are longs. Each task first connects the nodes of its own links, some ``links_a_task`` of them. Where
    there are several tasks, nodes are then hung on their smallest neighbour above and below them, and both steps
    are repeated until nothing changes. The number of rounds grows with the logarithm of the longest chain at
    most. Each round is written to the checkpoint folder. Missing ends and links of a node to itself are ignored.
    """

    def written(edges: DataFrame) -> tuple[DataFrame, tuple]:
        edges = kept(edges.where("node > root").distinct())
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        return edges, tuple(state)

    edges, state = written(links.select(F.greatest(left, right).alias("node"), F.least(left, right).alias("root")))
    while True:
        tasks = state[0] // links_a_task + 1
        edges = edges.coalesce(tasks).mapInArrow(hang_on_smallest, "node long, root long")
        if tasks == 1:
            return kept(edges)
        ends = F.struct("node", F.col("root").alias("near")), F.struct(F.col("root").alias("node"), F.col("node").alias("near"))
        both = edges.select(F.inline(F.array(*ends)))
        lowest = both.groupBy("node").agg(F.min("near").alias("low"))
        above = (
            both.join(lowest, "node")
            .where("near > node")
            .select(F.col("near").alias("node"), F.least("low", "node").alias("root"))
            .distinct()
        )
        lowest = above.groupBy("node").agg(F.min("root").alias("low"))
        below = above.join(lowest, "node").select(F.col("root").alias("node"), F.col("low").alias("root"))
        edges, after = written(below.unionAll(lowest))
        if after == state:
            return edges
        state = after
