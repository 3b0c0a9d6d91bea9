"""Shards of nearly equal size that never separate equal texts.

Documents are ordered by a hash of their text and counted in a fixed number of atomic groups, so all
copies of a text share a group. The group sizes, whose number does not grow with the corpus, are cut
into contiguous shards: a binary search finds the smallest capacity that a greedy pass can keep to.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelake.llm.common import kept


def minimax_cuts(sizes: np.ndarray, parts: int) -> list[int]:
    """Starts of parts 1, 2, ... that split ordered ``sizes`` with the least possible largest part.

    Where several cuts reach that capacity, each part takes an even share of what is left, so that one
    oversized group does not leave other parts empty.
    """
    ends = np.concatenate([[0], np.cumsum(np.asarray(sizes, dtype=np.int64))])
    count, total = len(ends) - 1, int(ends[-1])

    def reach(start: int, capacity: int) -> int:
        return int(np.searchsorted(ends, ends[start] + capacity, "right")) - 1

    def fits(capacity: int) -> bool:
        at = 0
        for _ in range(parts):
            at = reach(at, capacity)
        return at == count

    low, high = max(int(np.max(sizes, initial=0)), -(-total // parts)), max(total, 1)
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if fits(middle) else (middle + 1, high)

    earliest = [count] * (parts + 1)
    for part in reversed(range(parts)):
        earliest[part] = int(np.searchsorted(ends, ends[earliest[part + 1]] - low, "left"))
    cuts, at = [], 0
    for part in range(1, parts):
        share = ends[at] + (total - ends[at]) / (parts - part + 1)
        near = int(np.searchsorted(ends, share, "left"))
        if near > 0 and share - ends[near - 1] < ends[min(near, count)] - share:
            near -= 1
        at = min(max(near, earliest[part], at), reach(at, low))
        cuts.append(at)
    return cuts


def shard_documents(
    docs: DataFrame,
    shards: int = 16,
    groups: int = 1 << 16,
    cells: int = 1024,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Assign every document to a shard and a slot there; shard sizes in bytes are nearly equal.

    Returns one row per input row: the id, ``size`` (UTF-8 bytes plus 1), ``text_crc32``, ``shard`` from
    0 and ``slot``, gapless from 0 in each shard. Equal texts share a shard, so a text whose copies
    outweigh a shard makes that shard larger. A missing text counts as an empty one. Rows of a repeated
    id get slots of their own; an empty table gives no rows. ``cells`` sets how many tasks may number
    one shard's rows.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = kept(
        docs.select(
            F.col(id_col),
            (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.pmod(F.xxhash64(text), F.lit(groups)).cast("int").alias("text_group"),
        )
    )
    sizes = np.zeros(groups, dtype=np.int64)
    for group, size in rows.groupBy("text_group").agg(F.sum("size")).toLocalIterator():
        sizes[group] = size
    cuts = F.array(*[F.lit(cut) for cut in minimax_cuts(sizes, shards)]).cast("array<int>")
    placed = rows.select(
        id_col,
        "size",
        "text_crc32",
        F.size(F.filter(cuts, lambda cut: cut <= F.col("text_group"))).alias("shard"),
        F.pmod(F.xxhash64(id_col, "text_crc32"), F.lit(cells)).cast("int").alias("cell"),
    )
    before = Window.partitionBy("shard").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        placed.groupBy("shard", "cell")
        .agg(F.count(F.lit(1)).alias("n"))
        .select("shard", "cell", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    )
    in_cell = Window.partitionBy("shard", "cell").orderBy(id_col)
    # at most shards * cells offsets, whatever the size of the corpus
    return (
        placed.withColumn("place", F.row_number().over(in_cell) - 1)
        .join(F.broadcast(offsets), ["shard", "cell"])
        .select(id_col, "size", "text_crc32", "shard", (F.col("offset") + F.col("place")).cast("long").alias("slot"))
    )
