"""Documents packed into training sequences of several lengths.

The part of a document that fills no longest window goes to the tier of the shortest window that holds
it. Each tier is packed, longest first; what a window has left is filled from shorter tiers, cutting a
document where needed. Finished sequences form step groups of equal token count within a tier.

Every task packs the documents it reads, so nothing is shuffled and at most a few sequences per task
are not full.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tradelake.llm.common import map_texts, texts

WINDOWS = (2048, 1024, 512, 256)
PIECE_COLUMNS = (
    ("start", pa.int64()),
    ("length", pa.int64()),
    ("ids_crc32", pa.int64()),
    ("doc_tokens", pa.int64()),
    ("sequence_id", pa.int64()),
    ("offset", pa.int64()),
    ("window", pa.int32()),
    ("step_group", pa.int64()),
)


#: A word of Latin letters with signs after it; the tokenizer lowers its case and splits it there.
SIMPLE = r"^(?P<letters>[A-Za-z\x{c0}-\x{d6}\x{d8}-\x{f6}\x{f8}-\x{ff}]+)(?P<signs>[!-&(-/:-@\[-`{-~]*)$"
#: Stands for the end of a document among its words; texts are split there, so it is no word of theirs.
END = "\n"
#: Bytes of text whose words a task looks up at once.
PART_BYTES = 1 << 23
#: Words that are encoded at once; what the tokenizer tells of each takes about a kilobyte.
WORDS = 1 << 14


def lists_at(values: np.ndarray, ends: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The lists at ``places`` one after the other, and where each one ends; so are ``values`` and ``ends`` made up."""
    sizes = np.diff(ends, prepend=0)[places]
    upto = np.cumsum(sizes)
    return values[np.arange(sizes.sum()) + np.repeat(ends[places] - upto, sizes)], upto


class WordIds:
    """Token ids of texts, from those of their words; a word is what stands between blanks.

    Each word is encoded once. Those that differ in case or final signs share the work. Known words and their ids are
    kept in Arrow and NumPy arrays, which take far less memory than as many Python objects.
    """

    def __init__(self, vocabulary: str, remembered: int = 1_000_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core already
        self.tokenizer, self.remembered = Tokenizer.from_str(vocabulary), remembered
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.forget()
        entries, suffix = self.tokenizer.get_vocab(), getattr(self.tokenizer.model, "end_of_word_suffix", None)
        self.final = np.zeros(max(entries.values(), default=0) + 1, dtype=bool)
        if suffix:
            self.final[[number for entry, number in entries.items() if entry.endswith(suffix)]] = True

    def forget(self) -> None:
        """Know nothing but the end of a document, whose id is set later, and the empty word, which has none."""
        self.known = pa.array([END, ""], pa.large_string())
        self.ids, self.ends = np.zeros(1, dtype=np.uint32), np.ones(2, dtype=np.int64)

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the words one after the other, and where those of each word end."""
        found = [array("I", one.ids) for one in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        return np.frombuffer(b"".join(found), dtype=np.uint32), np.cumsum([len(ids) for ids in found], dtype=np.int64)

    def encode_simple(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The same for words that are all letters or all signs.

        They are encoded as one text, which takes less than half the time, and cut after the tokens that end a word.
        Where a vocabulary doesn't mark these, or lacks some, the words are encoded one by one.
        """
        found, _ = self.encode([" ".join(words)])
        ends = np.flatnonzero(self.final[found]) + 1
        return (found, ends) if len(ends) == len(words) else self.encode(words)

    def places(self, words: pa.Array, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """Where the different ``words`` stand among the known ones; new ones are encoded and added."""
        found = pc.index_in(words, value_set=self.known)
        new = words.filter(found.is_null())
        places = found.fill_null(0).to_numpy().astype(np.int64)
        places[found.is_null().to_numpy(zero_copy_only=False)] = np.arange(len(new)) + len(self.known)
        for at in range(0, len(new), WORDS):
            # by way of NumPy, as Arrow's own lists take six times as long
            ids, ends = encode(new.slice(at, WORDS).to_numpy(zero_copy_only=False).tolist())
            self.ends = np.concatenate([self.ends, ends + len(self.ids)])
            self.ids = np.concatenate([self.ids, ids])
        self.known = pa.concat_arrays([self.known, new])
        return places

    def documents(self, texts: Iterable[str], end: bytes) -> Iterator[bytes]:
        """The ids of each text, followed by ``end``."""
        if len(self.known) > self.remembered:
            self.forget()
        self.ids[:1] = np.frombuffer(end, dtype=np.uint32)
        # joined as bytes: one rare letter would make a long string take four bytes for each of its letters
        whole = b"".join(f"{text.replace(END, ' ')} {END} ".encode() for text in texts)
        words = pc.split_pattern(pa.array([whole], pa.large_binary()).cast(pa.large_string()), " ").flatten()
        words = words.dictionary_encode()
        split = pc.extract_regex(words.dictionary, SIMPLE)
        simple = split.is_valid()
        letters, signs = (pc.if_else(simple, pc.struct_field(split, name), None) for name in ("letters", "signs"))
        letters, signs = pc.utf8_lower(letters).dictionary_encode(), signs.dictionary_encode()
        # each different word is two known ones, the second one empty where it is not simple
        places = np.ones((len(simple), 2), dtype=np.int64)
        chosen = simple.to_numpy(zero_copy_only=False)
        for column, part in enumerate((letters, signs)):
            places[chosen, column] = self.places(part.dictionary, self.encode_simple)[part.indices.drop_null().to_numpy()]
        places[~chosen, 0] = self.places(words.dictionary.filter(pc.invert(simple)), self.encode)
        ids, ends = lists_at(self.ids, self.ends, places.ravel())
        codes = words.indices.to_numpy()
        ids, ends = lists_at(ids, ends[1::2], codes)
        last = ends[codes == words.dictionary.index(END).as_py()].tolist()
        return (ids[start:stop].tobytes() for start, stop in zip([0, *last], last, strict=False))


def parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The batch cut into parts of about ``PART_BYTES`` of text."""
    before = np.cumsum(pc.binary_length(batch.column("text")).to_numpy(), dtype=np.int64) // PART_BYTES
    starts = np.flatnonzero(np.diff(before, prepend=-1)).tolist()
    return (batch.slice(start, stop - start) for start, stop in zip(starts, [*starts[1:], batch.num_rows], strict=True))


@lru_cache(maxsize=1)
def word_ids(vocabulary: str) -> WordIds:
    """One per Python worker, so that its later tasks know the words of earlier ones."""
    return WordIds(vocabulary)


class Packer:
    """Packs pieces (document, first token, ids, tokens of the document) into windows."""

    def __init__(self, windows: tuple[int, ...], first_id: int, step_tokens: int):
        self.windows, self.next_id, self.step_tokens = tuple(sorted(windows, reverse=True)), first_id, step_tokens
        self.tiers: list[list[tuple]] = [[] for _ in self.windows]
        self.steps = {window: [first_id + tier, 0] for tier, window in enumerate(self.windows)}
        self.next_step = first_id + len(self.windows)
        self.rows: list[tuple] = []

    def route(self, piece: tuple) -> None:
        """Put a piece into the tier of the shortest window that holds it."""
        size = len(piece[2]) // 4
        self.tiers[max(tier for tier, window in enumerate(self.windows) if window >= size)].append(piece)

    def add(self, doc, ids: bytes) -> None:
        longest, tokens = self.windows[0] * 4, len(ids) // 4
        whole = len(ids) // longest * longest
        for at in range(0, whole, longest):
            self.finish([(doc, at // 4, ids[at : at + longest], tokens)], self.windows[0])
        if whole < len(ids):
            self.route((doc, whole // 4, ids[whole:], tokens))

    def finish(self, pieces: list[tuple], window: int) -> None:
        step, offset = self.steps[window], 0
        for doc, start, ids, tokens in pieces:
            length = len(ids) // 4
            self.rows.append((doc, start, length, zlib.crc32(ids), tokens, self.next_id, offset, window, step[0]))
            offset += length
        self.next_id += 1
        step[1] += window
        if step[1] >= self.step_tokens:
            self.steps[window] = [self.next_step, 0]
            self.next_step += 1

    def fill(self, room: int) -> list[tuple]:
        """Take pieces for ``room`` tokens, longest tier first: whole ones while they fit, then a cut one."""
        taken = []
        while room:
            held = [pieces for pieces in self.tiers if pieces]
            if not held:
                break
            pieces = next((pieces for pieces in held if len(pieces[-1][2]) <= room * 4), held[-1])
            doc, start, ids, tokens = pieces.pop()
            taken.append((doc, start, ids[: room * 4], tokens))
            if len(ids) > room * 4:
                self.route((doc, start + room, ids[room * 4 :], tokens))
            room -= len(taken[-1][2]) // 4
        return taken

    def pack(self, last: bool = False) -> None:
        """Make the full windows of each tier; at the end also cut what is left into shorter ones."""
        waiting = sum(len(piece[2]) for pieces in self.tiers for piece in pieces) // 4
        for tier, window in enumerate(self.windows):
            while waiting >= window and any(self.tiers[: tier + 1]):
                self.finish(self.fill(window), window)
                waiting -= window
            if not last and self.tiers[tier]:
                return  # these wait for the next documents
        if last and waiting:
            self.finish(self.fill(self.windows[-1]), self.windows[-1])


def pack_documents(
    docs: DataFrame,
    vocabulary_file: str,
    end_id: int = 1,
    windows: tuple[int, ...] = WINDOWS,
    step_tokens: int = 1 << 17,
    block_tokens: int = 1 << 21,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Encode every document, end it with ``end_id``, and pack all ids into sequences of the given lengths.

    Returns one row per piece of a document: the id, ``start`` and ``length`` in the document's ids,
    ``ids_crc32``, ``doc_tokens``, the piece's ``sequence_id`` and ``offset`` there, the sequence's
    ``window`` and its ``step_group``. Each id lies in exactly one piece. A missing or empty text is the
    end id alone; rows of a repeated id are packed one by one; an empty table gives no rows. A task holds
    about ``block_tokens`` tokens at a time.
    """
    vocabulary = Path(vocabulary_file).read_text(encoding="utf-8")
    end = int(end_id).to_bytes(4, "little")

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = word_ids(vocabulary)
        packer, held, id_type = Packer(windows, TaskContext.get().partitionId() << 40, step_tokens), 0, None

        def rows() -> pa.RecordBatch:
            columns = list(zip(*packer.rows, strict=True)) or [[]] * (len(PIECE_COLUMNS) + 1)
            packer.rows = []
            kinds = [("id", id_type), *PIECE_COLUMNS]
            return pa.RecordBatch.from_arrays(
                [pa.array(column, type=kind) for column, (_, kind) in zip(columns, kinds, strict=True)],
                [name for name, _ in kinds],
            )

        for batch in batches:
            id_type = batch.schema.field("id").type
            for part in parts(batch):
                for doc, ids in zip(part.column("id").to_pylist(), known.documents(texts(part), end), strict=True):
                    packer.add(doc, ids)
                    held += len(ids) // 4
                pa.default_memory_pool().release_unused()
                if held >= block_tokens:
                    packer.pack()
                    held = 0
                    yield rows()
        if id_type is not None:
            packer.pack(last=True)
            yield rows()

    columns = (
        "start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, "
        "window int, step_group long"
    )
    return map_texts(docs, task, columns, id_col, text_col)
