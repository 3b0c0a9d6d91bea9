"""Benchmark items that occur in documents, also with some words changed.

Every window of an item's size is a candidate. A window is embedded by a random walk (Chakraborty,
Goldenberg, Koucky): each step writes the current word and moves on to the next one or not, as a random
function of step and word says. Texts that differ by few edits fall into step again, so their walks agree
in most places. Some places of several walks form the hash keys under which windows meet items; pairs that
meet are verified by their exact edit distance in words.

Before walking, windows are left out that share too few word pairs with the items to be within the edit
distance of any.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelake.llm.common import map_rows, map_texts, texts, with_columns

#: Scripts that put no blanks between words; each of their letters counts as a word.
UNSPACED = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff"
WORD = re.compile(rf"[^\W{UNSPACED}]+|\w")
PAIR_BITS = 22


def edits(item: list[int], text: list[int], most: int) -> int:
    """The least edit distance in words between ``item`` and a beginning of ``text``; over ``most``: most + 1."""
    if text[: len(item)] == item:
        return 0
    row = list(range(len(text) + 1))
    for number, word in enumerate(item, 1):
        low = max(1, number - most)
        high = min(len(text), number + most)
        before, new = row[low - 1], [most + 1] * (len(text) + 1)
        new[low - 1] = number if low == 1 else most + 1
        for at in range(low, high + 1):
            new[at] = min(before + (word != text[at - 1]), row[at] + 1, new[at - 1] + 1)
            before = row[at]
        if min(new[low - 1 : high + 1]) > most:
            return most + 1
        row = new
    return min(min(row), most + 1)


def walk_keys(windows: np.ndarray, walks: int, places: int) -> np.ndarray:
    """Keys by walk and window: the words that each random walk writes at ``places`` random steps of its own."""
    count, size = windows.shape
    random = np.random.default_rng([walks, size])
    steps = 3 * size
    noted = random.random((walks, steps)).argsort(axis=1) < places
    factors = random.integers(1, 1 << 62, (walks, steps, 1), dtype=np.uint64) | np.uint64(1)
    padded = np.concatenate([windows, np.zeros((count, 1), dtype=windows.dtype)], axis=1).astype(np.uint64) + np.uint64(1)
    rows, at = np.arange(count), np.zeros((walks, count), dtype=np.int64)
    keys = np.zeros((walks, count), dtype=np.uint64)
    for step in range(steps):
        word = padded[rows, at]
        if len(now := np.flatnonzero(noted[:, step])):
            mixed = (keys[now] + word[now]) * np.uint64(0x9E3779B97F4A7C15)
            keys[now] = mixed ^ (mixed >> np.uint64(31))
        at += ((word * factors[:, step]) >> np.uint64(40) & np.uint64(1)).astype(np.int64)
        np.minimum(at, size, out=at)
    return keys


def different_words(windows: np.ndarray) -> np.ndarray:
    ordered = np.sort(windows, axis=1)
    return (ordered[:, 1:] != ordered[:, :-1]).sum(1) + 1


class Items:
    """Benchmark items, ready to be looked for."""

    def __init__(self, items: list[tuple[int, list[str]]], edit_share: float, walks: int, places: int, least_words: int):
        self.numbers: dict[str, int] = {}
        self.share, self.walks, self.places = edit_share, walks, places
        by_size: dict[int, list[tuple[int, list[int]]]] = {}
        #: By size, the items that are looked for word for word, and numbers made of their words.
        self.short: dict[int, tuple[dict[tuple[int, ...], list[int]], np.ndarray]] = {}
        #: For each hashed word pair, in which sizes of items it occurs, as bits.
        self.pairs = np.zeros(1 << PAIR_BITS, dtype=np.uint64)
        for item, words in items:
            ids = [self.numbers.setdefault(word, len(self.numbers) + 1) for word in words]
            if len(ids) < least_words:
                self.short.setdefault(len(ids), ({}, np.zeros(0)))[0].setdefault(tuple(ids), []).append(item)
                continue
            by_size.setdefault(len(ids), []).append((item, ids))
            row = np.array(ids)
            self.pairs[self.pair(row[:-1], row[1:])] |= np.uint64(1 << len(ids) % 64)
        for size, (same, _) in self.short.items():
            self.short[size] = same, np.unique(self.mixed(np.array(list(same)).ravel(), size)[::size])
        self.by_size = {}
        for size, same in by_size.items():
            tables: list[dict[int, list[int]]] = []
            for keys in walk_keys(np.array([ids for _, ids in same]), walks, places).tolist():
                tables.append({})
                for at, key in enumerate(keys):
                    tables[-1].setdefault(key, []).append(at)
            self.by_size[size] = same, tables, min(len(set(ids)) for _, ids in same)
        #: A window near an item has this many known pairs among some ``block`` neighbours.
        self.block = min(by_size, default=1)
        self.dense = min((-(-self.least_pairs(n) // -(-(n - 1) // self.block)) for n in by_size), default=1)

    def least_pairs(self, size: int) -> int:
        """Pairs that a window shares with an item of its size: an edit spoils two at most."""
        return max(1, size - 1 - 2 * int(self.share * size))

    @staticmethod
    def mixed(ids: np.ndarray, size: int) -> np.ndarray:
        """A number for every run of ``size`` words."""
        total = np.zeros(max(0, len(ids) - size + 1), dtype=np.int64)
        for at in range(size):
            total = total * 1_000_003 + ids[at : at + len(total)]
        return total

    def find_short(self, ids: np.ndarray, starts: np.ndarray) -> dict[tuple[int, int], tuple[int, int, int]]:
        """The short items that stand in documents word for word, as in :meth:`find`."""
        found: dict[tuple[int, int], tuple[int, int, int]] = {}
        for size, (same, numbers) in self.short.items():
            for at in np.flatnonzero(np.isin(self.mixed(ids, size), numbers)).tolist():
                document = int(np.searchsorted(starts, at, "right")) - 1
                if at + size <= starts[document + 1]:
                    for item in same.get(tuple(ids[at : at + size].tolist()), ()):
                        found.setdefault((document, item), (0, at - int(starts[document]), size))
        return found

    @staticmethod
    def pair(first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return (first * 1_000_003 + second) & ((1 << PAIR_BITS) - 1)

    def find(self, documents: list[str]) -> dict[tuple[int, int], tuple[int, int, int]]:
        """(edits, first word, words) by (document, item), for documents given by their place in the list."""
        parts = [np.fromiter(map(self.numbers.get, WORD.findall(text.lower()), repeat(0)), np.int64) for text in documents]
        starts = np.concatenate([[0], np.cumsum([len(part) for part in parts])])
        ids = np.concatenate([*parts, np.zeros(1, dtype=np.int64)])
        found = self.find_short(ids[:-1], starts)
        sizes = np.where((ids[:-1] > 0) & (ids[1:] > 0), self.pairs[self.pair(ids[:-1], ids[1:])], np.uint64(0))
        known = sizes > 0
        places, sizes = np.flatnonzero(known), sizes[known]
        total = np.concatenate([[0], np.cumsum(known, dtype=np.int32)])
        total = np.concatenate([total, np.full(max(self.by_size, default=0) + self.block, total[-1])])
        dense = np.flatnonzero(total[self.block :] - total[: -self.block] >= self.dense)
        if not self.by_size or not len(dense):
            return found
        edge = np.zeros(len(total) + 1, dtype=np.int64)
        np.add.at(edge, np.maximum(dense - max(self.by_size), 0), 1)
        np.add.at(edge, dense + 1, -1)
        likely = np.flatnonzero(np.cumsum(edge)[: len(ids) - 1])
        for size, (items, tables, least) in self.by_size.items():
            most = int(self.share * size)
            at = likely[total[likely + size - 1] - total[likely] >= self.least_pairs(size)]
            same = places[sizes & np.uint64(1 << size % 64) > 0]  # pairs that items of this size have
            shared = np.searchsorted(same, at + size - 1) - np.searchsorted(same, at)
            at, shared = at[shared >= self.least_pairs(size)], shared[shared >= self.least_pairs(size)]
            if not len(at):
                continue
            document = np.searchsorted(starts, at, "right") - 1
            inside = at + size - most <= starts[document + 1]
            at, document, shared = at[inside], document[inside], shared[inside]
            if not len(at):
                continue
            end = starts[document + 1]
            words = at[:, None] + np.arange(size)
            windows = np.where(words < end[:, None], ids[np.minimum(words, len(ids) - 1)], 0)
            # nor can it take away more than two different words; monotonous text ends here
            varied = different_words(windows) >= least - 2 * most
            at, document, end, windows, shared = (one[varied] for one in (at, document, end, windows, shared))
            if not len(at):
                continue
            met = set()
            for table, keys in zip(tables, walk_keys(windows, self.walks, self.places), strict=True):
                for row in np.flatnonzero(np.isin(keys, np.fromiter(table, dtype=np.uint64))).tolist():
                    met.update((-int(shared[row]), row, number) for number in table[int(keys[row])])
            for _, row, number in sorted(met):
                item, wanted = items[number]
                first = int(at[row])
                pair = int(document[row]), item
                if pair in found and found[pair][0] == 0:
                    continue
                text = ids[first : min(first + size + most, int(end[row]))].tolist()
                if len(set(wanted).difference(text)) > most:
                    continue  # each missing word is an edit
                distance = edits(wanted, text, most)
                if distance <= most and (pair not in found or distance < found[pair][0]):
                    found[pair] = distance, first - int(starts[document[row]]), size
        return found


def item_blocks(benchmark: DataFrame, item_col: str, block_items: int) -> list[list[tuple[int, list[str]]]]:
    """The items that have words, in blocks."""
    usable = benchmark.where(F.col(item_col).isNotNull() & F.col("text").isNotNull()).select(F.col(item_col).cast("long"), "text")
    blocks: list[list[tuple[int, list[str]]]] = [[]]
    for item, text in usable.toLocalIterator():
        if words := WORD.findall(text.lower()):
            if len(blocks[-1]) == block_items:
                blocks.append([])
            blocks[-1].append((item, words))
    return blocks


def portions(batch: pa.RecordBatch, most: int = 4_000_000) -> Iterator[tuple[int, list[str]]]:
    """The texts of a batch, some million letters at a time, and the row of the first."""
    held, size, first = [], 0, 0
    for at, text in enumerate(texts(batch)):
        held.append(text)
        size += len(text)
        if size > most or at == batch.num_rows - 1:
            yield first, held
            held, size, first = [], 0, at + 1


def benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    edit_share: float = 0.2,
    least_words: int = 8,
    walks: int = 16,
    places: int = 3,
    block_items: int = 20_000,
    item_col: str = "item_id",
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Every benchmark item that a document holds with at most ``edit_share`` of its words edited.

    Returns one row per input row and item: the document's id, the item's id (a long), ``edits`` (0: word
    for word), and ``first_word`` and ``words``, where it stands among the text's words. Letter case and
    signs do not matter, and each letter of a script without blanks is a word. Items of fewer than
    ``least_words`` words are found word for word only, since ordinary text comes close to them; items
    without words and missing texts hold none. ``block_items`` items are sent to the tasks at a time, and
    each such block reads the documents once.
    """

    def matches(block: list[tuple[int, list[str]]]) -> DataFrame:
        def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            items = Items(block, edit_share, walks, places, least_words)
            for batch in batches:
                for first, documents in portions(batch):
                    found = items.find(documents)
                    ids = batch.column("id").take(pa.array([first + document for document, _ in found], type=pa.int64()))
                    columns = [pa.array([item for _, item in found], type=pa.int64())]
                    columns += [pa.array([place[at] for place in found.values()], type=pa.int32()) for at in range(3)]
                    yield pa.RecordBatch.from_arrays([ids, *columns], ["id", "item", "edits", "first_word", "words"])

        return map_texts(docs, task, "item long, edits int, first_word int, words int", id_col, text_col)

    blocks = item_blocks(benchmark, item_col, block_items)
    found = matches(blocks[0])
    for block in blocks[1:]:
        found = found.unionAll(matches(block))
    return found.withColumnRenamed("item", item_col)


def drop_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    edit_share: float = 0.2,
    least_words: int = 8,
    walks: int = 16,
    places: int = 3,
    block_items: int = 20_000,
    item_col: str = "item_id",
    text_col: str = "text",
) -> DataFrame:
    """The rows in which :func:`benchmark_matches` finds no item, with all their columns, found in one pass."""

    def clean(rows: DataFrame, block: list[tuple[int, list[str]]]) -> DataFrame:
        def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            items = Items(block, edit_share, walks, places, least_words)
            for batch in batches:
                stays = np.ones(batch.num_rows, dtype=bool)
                for first, documents in portions(batch):
                    stays[[first + document for document, _ in items.find(documents)]] = False
                yield with_columns(batch, [("stays", pa.bool_())], stays)

        return map_rows(rows, task, "stays boolean", text_col).where("stays").select("row.*")

    for block in item_blocks(benchmark, item_col, block_items):
        docs = clean(docs, block)
    return docs
