"""Token counts of byte-level BPE, without producing token ids.

A piece of text starts as one symbol per byte in a linked list. A heap gives the adjacent pair of the
lowest merge rank, again and again; the count is the number of bytes less the number of merges.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelake.llm.common import map_texts, texts, with_columns

# The split rule of byte-level BPE vocabularies: contractions, then words, numbers and signs with one
# leading blank, then white space.
PIECES = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)


def byte_letters() -> list[str]:
    """The letter that stands for each byte: itself if it can be printed, else the next one from 256 on."""
    printed = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(byte) if byte in printed else chr(next(others)) for byte in range(256)]


class PieceCounts(dict):
    """Tokens by piece of text; a piece is counted when it is first asked for."""

    def __init__(self, ranks: dict[tuple[str, str], int], most: int):
        super().__init__()
        self.ranks, self.most, self.letters = ranks, most, byte_letters()

    def __missing__(self, piece: str) -> int:
        if len(self) >= self.most:
            self.clear()
        count = self[piece] = count_symbols([self.letters[byte] for byte in piece.encode()], self.ranks)
        return count


def count_symbols(symbols: list[str], ranks: dict[tuple[str, str], int]) -> int:
    """Symbols left after merging the adjacent pair of the lowest rank until no pair has a rank."""
    end, merges = len(symbols), 0
    after, before = list(range(1, end + 1)), list(range(-1, end - 1))
    pairs = [
        (ranks[pair], at, pair) for at, pair in enumerate(zip(symbols, symbols[1:], strict=False)) if pair in ranks
    ]
    heapq.heapify(pairs)
    while pairs:
        _, at, pair = heapq.heappop(pairs)
        right = after[at]
        if right >= end or (symbols[at], symbols[right]) != pair:
            continue  # one of the two has been merged since
        merges += 1
        symbols[at], symbols[right] = pair[0] + pair[1], ""
        after[at] = beyond = after[right]
        if beyond < end:
            before[beyond] = at
            if (pair := (symbols[at], symbols[beyond])) in ranks:
                heapq.heappush(pairs, (ranks[pair], at, pair))
        if (left := before[at]) >= 0 and (pair := (symbols[left], symbols[at])) in ranks:
            heapq.heappush(pairs, (ranks[pair], left, pair))
    return end - merges


class TokenCounter:
    """Counts the tokens of a text under a vocabulary given as the JSON text of its file."""

    def __init__(self, vocabulary: str, remembered: int = 1_000_000):
        rules = json.loads(vocabulary)
        merges = [tuple(pair.split(" ")) if isinstance(pair, str) else tuple(pair) for pair in rules["model"]["merges"]]
        special = sorted((token["content"] for token in rules["added_tokens"]), key=len, reverse=True)
        self.special = regex.compile("|".join(map(regex.escape, special))) if special else None
        self.pieces = regex.compile(PIECES)
        self.counts = PieceCounts({pair: rank for rank, pair in enumerate(merges)}, remembered)

    def count(self, text: str) -> int:
        parts = self.special.split(text) if self.special else [text]
        return len(parts) - 1 + sum(sum(map(self.counts.__getitem__, self.pieces.findall(part))) for part in parts)


@lru_cache(maxsize=1)
def token_counter(vocabulary: str) -> TokenCounter:
    """One per Python worker, so that its later tasks know the pieces of earlier ones."""
    return TokenCounter(vocabulary)


def count_tokens(
    docs: DataFrame, vocabulary_file: str, limit: int = 1024, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Bytes and tokens of every text under a byte-level BPE vocabulary file.

    Returns one row per input row: the id, ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than
    ``limit`` tokens). A missing or empty text has none of either. Special tokens written in a text
    count as one each. The file is read here and sent to the tasks.
    """
    vocabulary = Path(vocabulary_file).read_text(encoding="utf-8")
    schema = [("n_bytes", pa.int64()), ("n_tokens", pa.int64())]

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = token_counter(vocabulary)
        for batch in batches:
            lengths = [len(value.as_buffer() or b"") for value in batch.column("text")]
            yield with_columns(batch, schema, lengths, [counter.count(text) for text in texts(batch)])

    counted = map_texts(docs, task, "n_bytes long, n_tokens long", id_col, text_col)
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
