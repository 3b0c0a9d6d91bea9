"""How the tokens of two vocabularies correspond in the same texts.

All tokens of a text, of both vocabularies, are sorted by where they start. The running maximum of their ends
shows where none reaches further: there a group ends. Within a group every token of one vocabulary is linked
with every one of the other.

Neither vocabulary has a token across the place before a blank that follows a word. So a batch of texts is cut
there, and each different piece is encoded and aligned once.
"""

from __future__ import annotations

import json
import os
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, count
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tradelake.llm.common import map_texts, stored

#: A blank after a word; it belongs to what follows.
CUT = re.compile(r"(?<=\S) ")
COUNTS = ("n_a", "n_b", "n_groups", "n_links")


def byte_letters() -> dict[str, int]:
    """The letters by which byte-level vocabularies write bytes: printable ones stand for themselves."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [byte for byte in range(256) if byte not in set(plain)]
    return {chr(byte): byte for byte in plain} | {chr(256 + at): byte for at, byte in enumerate(rest)}


class Aligner:
    """Encodes pieces of text with both vocabularies; each piece follows a blank."""

    def __init__(self, vocabulary: str, model: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core already
        self.a = Tokenizer.from_str(vocabulary)
        self.a.encode_special_tokens = True  # their strings in a text are ordinary text
        self.a.no_truncation()
        self.a.no_padding()
        self.b = SentencePieceProcessor(model_proto=model)
        words = self.a.get_vocab(with_added_tokens=False)
        self.a_sizes = np.zeros(max(words.values()) + 1, dtype=np.int64)
        self.a_sizes[list(words.values())] = [len(word) for word in words]  # one letter per byte
        self.b_bytes = [self.piece_bytes(number) for number in range(self.b.get_piece_size())]
        self.b_sizes = np.array([len(piece) for piece in self.b_bytes])
        self.blank = self.b.piece_to_id("\u2581")

    def piece_bytes(self, number: int) -> bytes:
        piece = self.b.id_to_piece(number)
        return bytes([int(piece[3:5], 16)]) if self.b.is_byte(number) else piece.replace("\u2581", " ").encode()

    def encode(self, pieces: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        a = self.a.encode_batch_fast([" " + piece for piece in pieces], add_special_tokens=False)
        b = self.b.encode(pieces, num_threads=1) if pieces else []
        return [found.ids for found in a], [ids if piece else [self.blank] for ids, piece in zip(b, pieces, strict=True)]


def grouped(a: list[np.ndarray], b: list[np.ndarray]) -> np.ndarray:
    """The group of each token of A, then of B, given by (text, first byte, byte after the last) in order.

    Groups are numbered through all texts.
    """
    text, start, end = (np.concatenate(parts) for parts in zip(a, b, strict=True))
    order = np.lexsort((start, text))
    # texts one after the other on a single line
    width = int(end.max(initial=0)) + 1
    start, end = (text * width + start)[order], (text * width + end)[order]
    breaks = start[1:] >= np.maximum.accumulate(end)[:-1]
    groups = np.empty(len(order), dtype=np.int64)
    groups[order] = np.concatenate([[0], np.cumsum(breaks)])[: len(order)]
    return groups


def tokens(ids: list[list[int]], sizes: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """All ids in a row, and the text, first byte and byte after the last of each."""
    flat = np.fromiter(chain.from_iterable(ids), dtype=np.int64)
    lengths = np.array([len(found) for found in ids], dtype=np.int64)
    ends = np.cumsum(sizes[flat])
    firsts = np.concatenate([[0], ends])[np.cumsum(lengths) - lengths]
    base = np.repeat(firsts, lengths)
    return flat, [np.repeat(np.arange(len(ids)), lengths), ends - sizes[flat] - base, ends - base]


def spans(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its size says, one run after the other."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(int(sizes.sum()))


def tallied(first: np.ndarray, second: np.ndarray, times: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different pairs of numbers in order, and how often each occurs or the sum of its ``times``."""
    width = int(second.max(initial=0)) + 1
    key = first * width + second
    order = None if times is None else np.argsort(key)
    key = np.sort(key) if order is None else key[order]
    starts = np.flatnonzero(np.diff(key, prepend=-1))
    total = np.diff(starts, append=len(key)) if order is None or not len(starts) else np.add.reduceat(times[order], starts)
    return *np.divmod(key[starts], width), total


def products(group: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group, id pair (A's id in the upper half) and number of links of each pair that shares a group."""
    a_group, a_id, a_times = tallied(group[: len(a)], a)
    b_group, b_id, b_times = tallied(group[len(a) :], b)
    low, high = np.searchsorted(b_group, a_group, "left"), np.searchsorted(b_group, a_group, "right")
    sizes = high - low
    other = spans(low, sizes)
    return np.repeat(a_group, sizes), np.repeat(a_id, sizes) << 32 | b_id[other], np.repeat(a_times, sizes) * b_times[other]


class Pieces:
    """The alignment of different pieces of text, worked out for some thousand at a time."""

    def __init__(self, aligner: Aligner, pieces: list[str], together: int = 1 << 13):
        parts = [self.aligned(aligner, pieces[at : at + together]) for at in range(0, max(1, len(pieces)), together)]
        #: By piece: whether both vocabularies give its own bytes back, how many pairs it has, its counts.
        self.whole, self.sizes, self.counts, pair, self.times = map(np.concatenate, zip(*(part[:-1] for part in parts), strict=True))
        #: All different pairs, and by piece the places of its own ones and how often they are linked.
        self.pair, self.place = np.unique(pair, return_inverse=True)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.texts = [text for part in parts for text in part[-1]]

    def aligned(self, aligner: Aligner, pieces: list[str]) -> tuple:
        a_ids, b_ids = aligner.encode(pieces)
        a, a_places = tokens(a_ids, aligner.a_sizes)
        b, b_places = tokens(b_ids, aligner.b_sizes)
        written = [b" " + piece.encode() for piece in pieces]
        sizes = np.fromiter(map(len, written), dtype=np.int64, count=len(pieces))
        whole = np.bincount(a_places[0], aligner.a_sizes[a], len(pieces)) == sizes
        whole &= np.bincount(b_places[0], aligner.b_sizes[b], len(pieces)) == sizes
        if not whole.all() or b"".join(map(aligner.b_bytes.__getitem__, b.tolist())) != b"".join(written):
            given = (b"".join(map(aligner.b_bytes.__getitem__, ids)) for ids in b_ids)
            whole &= np.fromiter(map(bytes.__eq__, given, written), dtype=bool, count=len(pieces))
        group = grouped(a_places, b_places)
        owner = np.zeros(int(group.max(initial=-1)) + 1, dtype=np.int64)
        owner[group] = np.concatenate([a_places[0], b_places[0]])
        groups = np.bincount(owner, minlength=len(pieces))
        found, pair, times = products(group, a, b)
        owner = owner[found]
        links = np.bincount(owner, weights=times, minlength=len(pieces)).astype(np.int64)
        counts = np.stack([[len(ids) for ids in a_ids], [len(ids) for ids in b_ids], groups, links], axis=1)
        texts = self.written(np.concatenate([a, b]), group, np.concatenate([a_places[0], b_places[0]]), len(a))
        return whole, np.bincount(owner, minlength=len(pieces)), counts, pair, times, texts

    @staticmethod
    def written(ids: np.ndarray, group: np.ndarray, text: np.ndarray, on_a: int) -> list[str]:
        """Each text's groups, such as ``12,7|30;4|5,6``; the first ``on_a`` tokens are those of A."""
        side = np.arange(len(ids)) >= on_a
        order = np.lexsort((side, group))
        side, group, text = side[order], group[order], text[order]
        kind = np.where(side[1:] != side[:-1], 1, 0)
        kind[group[1:] != group[:-1]] = 2
        kind[text[1:] != text[:-1]] = 3
        signs = map(",|;\n".__getitem__, [*kind.tolist(), 0])
        return "".join(chain.from_iterable(zip(map(str, ids[order].tolist()), signs, strict=False)))[:-1].split("\n")


@lru_cache(maxsize=1)
def aligner(vocabulary: str, model: bytes) -> Aligner:
    """One per Python worker."""
    return Aligner(vocabulary, model)


def align_tokens(
    docs: DataFrame,
    vocabulary_file: str,
    model_file: str,
    block_bytes: int = 1 << 22,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Encode every text, after a blank, with a byte-level BPE vocabulary (A) and a sentencepiece model (B), and align them.

    Returns one row per input row: the id, ``n_a`` and ``n_b`` (tokens), ``n_groups``, ``n_links`` (pairs of
    tokens that share a group), ``groups`` (the ids as text, such as ``12,7|30;4|5,6``), and for
    ``count_links`` the different id pairs (``pairs``, A's id in the upper 32 bits), how often each is linked
    (``times``) and a number that some neighbouring rows share (``block``). Special tokens in a text are
    ordinary text. Texts that are missing, empty, no UTF-8 or not given back byte for byte by both
    vocabularies have no tokens: their counts are 0 and their groups empty. A task holds about
    ``block_bytes`` of text at a time, or one longer text.
    """
    vocabulary, model = Path(vocabulary_file).read_text(encoding="utf-8"), Path(model_file).read_bytes()
    letters = set(byte_letters())
    if any(len(word) > 1 and not letters.issuperset(word) for word in json.loads(vocabulary)["model"]["vocab"]):
        raise ValueError(f"{vocabulary_file} is no byte-level vocabulary")
    names = ["id", *COUNTS, "groups", "pairs", "times", "block"]

    def aligned(batch: pa.RecordBatch, block: int) -> pa.RecordBatch:
        numbers: defaultdict[str, int] = defaultdict(count().__next__)
        codes = []
        for text in batch.column("text"):
            try:
                pieces = CUT.split(text.as_py().decode()) if len(text.as_buffer()) else []
            except UnicodeDecodeError:
                pieces = []
            codes.append(np.fromiter(map(numbers.__getitem__, pieces), dtype=np.int64, count=len(pieces)))
        known = Pieces(aligner(vocabulary, model), list(numbers))
        codes = [own if known.whole[own].all() else own[:0] for own in codes]
        groups = [";".join([known.texts[code] for code in own.tolist()]) for own in codes]
        row = np.repeat(np.arange(len(codes)), [len(own) for own in codes])
        code = np.concatenate([*codes, np.zeros(0, dtype=np.int64)])
        row, code, often = tallied(row, code)
        counts = np.zeros((len(codes), len(COUNTS)), dtype=np.int64)
        np.add.at(counts, row, known.counts[code] * often[:, None])
        sizes = known.sizes[code]
        at = spans(known.starts[code], sizes)
        row, pair, times = tallied(np.repeat(row, sizes), known.place[at], np.repeat(often, sizes) * known.times[at])
        pair = known.pair[pair]
        ends = pa.array(np.searchsorted(row, np.arange(len(codes) + 1)).astype(np.int32))
        lists = [pa.ListArray.from_arrays(ends, pa.array(values)) for values in (pair, times)]
        blocks = pa.array(np.full(len(codes), block))
        return pa.RecordBatch.from_arrays([batch.column("id"), *map(pa.array, counts.T.copy()), pa.array(groups, pa.string()), *lists, blocks], names)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            ends = np.concatenate([[0], np.cumsum(pc.binary_length(batch.column("text")).to_numpy(), dtype=np.int64)])
            first = 0
            while first < batch.num_rows:
                last = max(first + 1, int(np.searchsorted(ends, ends[first] + block_bytes, "right")) - 1)
                yield aligned(batch.slice(first, last - first), block)
                first, block = last, block + 1

    columns = f"{', '.join(f'{name} long' for name in COUNTS)}, groups string, pairs array<long>, times array<long>, block long"
    return map_texts(docs, task, columns, id_col, text_col)


def count_links(aligned: DataFrame) -> DataFrame:
    """Weigh the links of each row by how many rows of all have the same id pair linked.

    Takes the result of ``align_tokens``, with or without further columns, and returns it without ``pairs``,
    ``times`` and ``block`` but with ``n_best`` (links whose count is the highest that their id of A has;
    ties count) and ``count_sum`` (the counts of all links added up).

    Each block of rows asks once for the counts of the pairs it has, so a pair that nearly every text holds is
    moved once per block and not once per text.
    """
    rows = stored(aligned, "aligned-tokens")
    kept_columns = [name for name in rows.columns if name not in ("pairs", "times", "block")]
    by_block = stored(rows.select("block", F.explode("pairs").alias("pair")).groupBy("block", "pair").count(), "block-pairs")
    counts = by_block.groupBy("pair").agg(F.sum("count").alias("rows")).withColumn("a", F.shiftright("pair", 32))
    best = counts.groupBy(F.col("a").alias("of")).agg(F.max("rows").alias("most"))
    weighed = counts.join(best, F.col("a") == F.col("of")).select("pair", "rows", (F.col("rows") == F.col("most")).alias("best"))
    answers = by_block.select("block", "pair").join(weighed, "pair")

    def weigh(own: pa.Table, answers: pa.Table) -> pa.Table:
        own = own.combine_chunks()
        pair = answers.column("pair").to_numpy()
        order = np.argsort(pair)
        pair, held, best = (answers.column(name).to_numpy()[order] for name in ("pair", "rows", "best"))
        lists = own.column("pairs").combine_chunks()
        lists = lists if isinstance(lists, pa.Array) else pa.concat_arrays(lists.chunks)
        times = own.column("times").combine_chunks()
        times = times if isinstance(times, pa.Array) else pa.concat_arrays(times.chunks)
        links, at = times.flatten().to_numpy(), np.searchsorted(pair, lists.flatten().to_numpy())
        row = np.repeat(np.arange(len(own)), np.diff(lists.offsets.to_numpy()))
        sums = np.zeros((2, len(own)), dtype=np.int64)
        if len(pair):
            np.add.at(sums[0], row, links * best[at])
            np.add.at(sums[1], row, links * held[at])
        return own.select(kept_columns).append_column("n_best", pa.array(sums[0])).append_column("count_sum", pa.array(sums[1]))

    types = ", ".join(f"`{name}` {rows.schema[name].dataType.simpleString()}" for name in kept_columns)
    together = rows.groupBy("block").cogroup(answers.groupBy("block"))
    return together.applyInArrow(weigh, f"{types}, n_best long, count_sum long")
