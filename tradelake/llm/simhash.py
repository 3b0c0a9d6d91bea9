"""Near-duplicate documents by SimHash fingerprints.

Fingerprints that differ in at most ``d`` of 64 bits, cut into ``blocks`` blocks, agree in at least
``blocks - d`` whole blocks. So every choice of that many blocks is a join key, and each close pair meets
under one of them at least. Pairs that meet are compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelake.llm.common import kept, map_texts, whole_groups, with_columns
from tradelake.llm.components import connected_components, join_places


def fingerprint(text: bytes, shingle_words: int) -> int:
    """64 bits, each set where it is set in over half of the text's shingle hashes (repeats count)."""
    words = text.lower().split()  # of bytes: A-Z only, and ASCII white space only
    size = min(shingle_words, len(words))
    if not size:
        return 0
    shingles = map(b" ".join, zip(*(words[at:] for at in range(size)), strict=False))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), dtype=np.uint64).astype(">u8")
    counts = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 4096):
        counts += np.unpackbits(hashes[at : at + 4096].view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(counts * 2 > len(hashes)).tobytes(), "big", signed=True)


def block_masks(blocks: int, distance: int) -> list[int]:
    """Signed 64-bit masks of every ``blocks - distance`` of ``blocks`` nearly equal blocks."""
    ends = [64 * at // blocks for at in range(blocks + 1)]
    block = [(1 << end) - (1 << start) for start, end in zip(ends, ends[1:], strict=False)]
    masks = [sum(chosen) for chosen in combinations(block, blocks - distance)]
    return [mask - (1 << 64) if mask >> 63 else mask for mask in masks]


def neighbours(groups: np.ndarray, chosen: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of all pairs within each run of equal ``groups`` whose rows are ``chosen``."""
    at, step = np.flatnonzero(chosen[1:] & (groups[1:] == groups[:-1])), 1
    while len(at):
        yield at, at + step
        step += 1
        at = at[at + step < len(groups)]
        at = at[groups[at] == groups[at + step]]


def halfway(prints: np.ndarray, start: int, end: int, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of pairs that connect all close fingerprints from ``start`` to ``end``, at a cost linear in their number.

    Between two close fingerprints lies a number at most half the distance from one and the rest of it
    from the other. One fingerprint is noted at each number near it; the others meet it there.
    """
    prints = prints[start:end]
    differing = int(np.bitwise_or.reduce(prints ^ prints[0]))
    bits = [1 << bit for bit in range(64) if differing >> bit & 1]

    def flips(most: int) -> np.ndarray:
        return np.array([sum(some) for size in range(most + 1) for some in combinations(bits, size)], dtype=np.uint64)

    near = flips(distance // 2)
    between, owners = np.unique(prints[:, None] ^ near, return_index=True)
    for flip in flips(distance - distance // 2):
        wanted = prints ^ flip
        found = np.minimum(np.searchsorted(between, wanted), len(between) - 1)
        met = np.flatnonzero(between[found] == wanted)
        yield start + met, start + owners[found[met]] // len(near)


def close_links(
    groups: np.ndarray, prints: np.ndarray, nodes: np.ndarray, distance: int, large: int = 1 << 13
) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all close fingerprints within each run of equal ``groups``.

    Pairs that earlier links connect already are left out, so a large group of near copies gives about
    as many links as it has members. Groups of more than ``large`` fingerprints are not compared pair by
    pair but meet halfway, which connects the same ones.
    """
    joined = np.arange(len(groups))  # connected rows get the same number
    left, right = [nodes[:0]], [nodes[:0]]
    ends = np.flatnonzero(np.diff(groups, append=-1, prepend=-1)) if len(groups) else np.zeros(1, dtype=np.int64)
    sizes = np.diff(ends)
    pairs = [neighbours(groups, np.repeat(sizes <= large, sizes))]
    for start, end in zip(ends[:-1][sizes > large].tolist(), ends[1:][sizes > large].tolist(), strict=True):
        pairs.append(halfway(prints, start, end, distance))
    for one, two in chain.from_iterable(pairs):
        apart = joined[one] != joined[two]
        one, two = one[apart], two[apart]
        close = np.bitwise_count(prints[one] ^ prints[two]) <= distance
        one, two = one[close], two[close]
        left.append(nodes[one])
        right.append(nodes[two])
        join_places(joined, one, two)
    return np.concatenate(left), np.concatenate(right)


def close_prints(prints: DataFrame, distance: int, blocks: int) -> DataFrame:
    """Links (``left``, ``right``) that connect the nodes of all fingerprints at most ``distance`` bits apart.

    ``prints`` has one row (``print``, ``node``) per distinct fingerprint.
    """
    masks = F.array(*[F.lit(mask).cast("long") for mask in block_masks(blocks, distance)])
    keyed = (
        prints.select("print", "node", F.posexplode(masks).alias("choice", "mask"))
        .select("choice", F.col("print").bitwiseAND(F.col("mask")).alias("key"), "print", "node")
        .repartition("choice", "key")
        .sortWithinPartitions("choice", "key")
    )

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in whole_groups(batches, "choice", "key"):
            choice, key, value, node = (batch.column(name).to_numpy() for name in ("choice", "key", "print", "node"))
            groups = np.concatenate([[0], np.cumsum((choice[1:] != choice[:-1]) | (key[1:] != key[:-1]))])
            links = close_links(groups, value.view(np.uint64), node, distance)
            yield pa.RecordBatch.from_arrays([pa.array(ends) for ends in links], ["left", "right"])

    return keyed.mapInArrow(task, "left long, right long")


def simhash_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    distance: int = 3,
    blocks: int = 5,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Fingerprint every document and group those connected by fingerprints at most ``distance`` bits apart.

    Returns one row per input row: the id (of any type that has an order), ``fingerprint`` as 16 hex digits and
    ``component_id``, the smallest id reachable from the document, itself included. A missing text, or
    one without words, has the fingerprint zero, which links like any other. Rows without an id link others
    like any row but never name a group; a group in which no row has an id has none.
    More ``blocks`` mean longer join keys, of which each fingerprint then has more: 5 suits up to some
    hundred million documents, 6 or 7 more.
    """

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(text.as_py(), shingle_words) for text in batch.column("text")]
            yield with_columns(batch, [("print", pa.int64())], prints)

    rows = kept(map_texts(docs, task, "print long", id_col, text_col))
    prints = rows.groupBy("print").agg(F.min(id_col).alias("least"))
    links = close_prints(prints.select("print", F.col("print").alias("node")), distance, blocks)
    found = connected_components(links, "left", "right")
    rooted = prints.join(found, F.col("print") == F.col("node"), "left").select("print", "least", F.coalesce("root", "print").alias("root"))
    least = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    named = rooted.select("print", "root").join(least, "root").select("print", "component_id")
    return rows.join(named, "print").select(
        id_col, F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )
