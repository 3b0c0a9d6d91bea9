"""Language identification by cross-parsing entropy.

For each language a suffix automaton holds every substring of a sample of labelled text. A text is parsed
against it into phrases, each the longest match from where the last one ended. A phrase costs the bits that
say where in the sample it stands and how long it is. The language with the least cost wins; one with a tiny
sample has cheap places but needs a phrase for nearly every letter.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelake.llm.common import map_texts, texts, with_columns

#: Labelled text of all languages together; its tables then fit into 32-bit numbers whatever the alphabet.
MOST_BYTES = 1 << 19
LETTER = re.compile(r"[^\W\d_]")
#: Bits that say how long a phrase is, or which letter stands there that the sample lacks.
LENGTH_BITS = 6
#: Characters parsed as one row of numbers; a phrase ends where a row does.
ROW = 512


def plain(text: str) -> bytes:
    """The text in lower case as UTF-8, without ASCII digits and signs, words after single blanks."""
    return b" " + b" ".join(text.lower().encode("utf-8", "replace").translate(None, NO_LETTERS).split())


NO_LETTERS = bytes(byte for byte in range(33, 128) if not chr(byte).isalpha())


def suffix_automaton(text: bytes) -> list[dict[int, int]]:
    """Transitions by state; from state 0 exactly the substrings of ``text`` can be followed."""
    moves: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for byte in text:
        new = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and byte not in moves[at]:
            moves[at][byte] = new
            at = link[at]
        if at >= 0:
            target = moves[at][byte]
            if length[target] == length[at] + 1:
                link[new] = target
            else:
                copy = len(moves)
                moves.append(dict(moves[target]))
                length.append(length[at] + 1)
                link.append(link[target])
                link[target] = link[new] = copy
                while at >= 0 and moves[at].get(byte) == target:
                    moves[at][byte] = copy
                    at = link[at]
        last = new
    return moves


class Parser:
    """Counts phrases for all languages at once, over many texts side by side."""

    def __init__(self, samples: dict[str, bytes]):
        self.languages = sorted(samples)
        known = sorted(set(b"".join(samples.values())))
        self.symbols = len(known) + 1
        self.codes = np.zeros(256, dtype=np.int32)  # 0: in no sample
        self.codes[known] = np.arange(1, self.symbols)
        #: Per state and symbol: twice the row of the next state, plus 1 where a new phrase starts.
        tables, self.roots, states = [], [], 0
        for language in self.languages:
            moves = suffix_automaton(samples[language])
            table = np.full((len(moves), self.symbols), -1, dtype=np.int64)
            for state, targets in enumerate(moves):
                for byte, target in targets.items():
                    table[state, self.codes[byte]] = target
            first = np.where(table[0] >= 0, table[0], 0)
            table = np.where(table >= 0, (table + states) * self.symbols * 2, (first + states) * self.symbols * 2 + 1)
            tables.append(table.astype(np.int32).ravel())
            self.roots.append(states * self.symbols)
            states += len(moves)
        self.table = np.concatenate(tables)
        self.bits = np.array([math.log2(len(samples[language]) + 1) + LENGTH_BITS for language in self.languages])

    def phrases(self, rows: np.ndarray) -> np.ndarray:
        """Phrases by row and language; ``rows`` holds symbols, and -1 after the end of a text."""
        lengths = (rows >= 0).sum(1)
        order = np.argsort(-lengths, kind="stable")
        columns = np.ascontiguousarray(rows[order].T)
        live = np.searchsorted(-lengths[order], -np.arange(rows.shape[1]), "left")  # rows longer than each column
        counts = np.ones((len(rows), len(self.roots)), dtype=np.int32)
        for number, root in enumerate(self.roots):
            state = np.full(len(rows), root, dtype=np.int32)
            count = np.ones(len(rows), dtype=np.int32)
            for column, n in zip(columns, live, strict=True):
                found = self.table[state[:n] + column[:n]]
                count[:n] += found & 1
                state = found >> 1
            counts[order, number] = count
        return counts

    def predict(self, documents: list[str]) -> tuple[list[str], list[float]]:
        """The language and a score of each text: how far the best parse leads the second, from 0.5 to 1."""
        codes = [self.codes[np.frombuffer(plain(text), dtype=np.uint8)] for text in documents]
        sizes = np.array([-(-len(code) // ROW) for code in codes])
        starts = np.concatenate([[0], np.cumsum(sizes)])
        rows = np.full((int(starts[-1]), ROW), -1, dtype=np.int16)
        flat = rows.ravel()
        for start, code in zip(starts, codes, strict=False):
            flat[start * ROW : start * ROW + len(code)] = code
        phrases = np.add.reduceat(self.phrases(rows), starts[:-1], axis=0) if len(documents) else np.zeros((0, 1))
        cost = phrases * self.bits
        best = cost.argmin(1)
        ranked = np.sort(cost, axis=1)
        lead = ranked[:, 1] / (ranked[:, 0] + ranked[:, 1]) if cost.shape[1] > 1 else np.ones(len(documents))
        return [self.languages[at] for at in best], lead.tolist()


def language_samples(
    docs: DataFrame, learn: Column, sample_docs: int, sample_bytes: int, lang_col: str, text_col: str, id_col: str
) -> dict[str, bytes]:
    """Plain text by language from about ``sample_docs`` labelled documents each, picked by a hash of their id."""
    labelled = docs.where(learn & F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    share = {lang: sample_docs / n for lang, n in labelled.groupBy(lang_col).count().collect()}
    if not share:
        return {}
    shares = F.create_map(*[F.lit(part) for item in share.items() for part in item])
    picked = labelled.where(F.pmod(F.xxhash64(id_col), F.lit(1 << 20)) < shares[F.col(lang_col)] * (1 << 20))
    found: dict[str, list[bytes]] = {}
    for lang, text in picked.select(lang_col, F.substring(text_col, 1, sample_bytes)).toLocalIterator():
        found.setdefault(lang, []).append(plain(text))
    size = min(sample_bytes, MOST_BYTES // len(share))
    return {lang: even_share(parts, size) for lang, parts in found.items()}


def even_share(parts: list[bytes], size: int) -> bytes:
    """At most ``size`` bytes, as evenly from all parts as their lengths allow."""
    text = b""
    for left, part in enumerate(sorted(parts, key=len), start=-len(parts)):
        text += part[: (size - len(text)) // -left]
    return text


def identify_languages(
    docs: DataFrame,
    learn: Column | None = None,
    sample_docs: int = 200,
    sample_bytes: int = 40_000,
    batch_chars: int = 4_000_000,
    lang_col: str = "lang",
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Predict the language of every whole text from labelled documents of the same table.

    The labels of rows that fulfil ``learn`` (default: all) are used, at most about ``sample_bytes`` of
    text per language from about ``sample_docs`` documents, less where there are more than a dozen languages. Returns one row per input row: the id,
    ``lang_pred`` and ``score`` from 0 to 1. A text that is missing or has no letter gets ``und`` and
    score 0, as does every text where nothing is labelled. Languages that need equally many phrases are
    told apart by name.
    """
    learn = F.lit(True) if learn is None else learn
    samples = language_samples(docs, learn, sample_docs, sample_bytes, lang_col, text_col, id_col)
    schema = [("lang_pred", pa.string()), ("score", pa.float64())]

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parser = Parser(samples) if samples else None
        for batch in batches:
            langs, scores = ["und"] * batch.num_rows, [0.0] * batch.num_rows
            held: list[tuple[int, str]] = []
            size = 0

            def settle() -> None:
                if held:
                    found = parser.predict([text for _, text in held])
                    for (at, _), lang, score in zip(held, *found, strict=True):
                        langs[at], scores[at] = lang, score
                held.clear()

            for at, text in enumerate(texts(batch)):
                if parser and LETTER.search(text):
                    held.append((at, text))
                    size += len(text)
                    if size >= batch_chars:
                        settle()
                        size = 0
            settle()
            yield with_columns(batch, schema, langs, scores)

    return map_texts(docs, task, "lang_pred string, score double", id_col, text_col)
