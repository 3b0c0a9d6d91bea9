"""Passages that several documents share, and their removal from all but one.

Every run of ``least_words`` words that two documents share is found, wherever it starts and ends. Each such
run has an anchor, the smallest hash of the shorter runs inside it, which is the same in both documents.
Only runs whose anchor occurs in several documents are then compared themselves. A passage is made of runs
that follow or overlap each other, so it ends at the first and last shared word.

Whole paragraphs that are near copies of each other count as shared too, changed words included.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelake.llm.common import ROW, map_texts, numbered, whole_groups
from tradelake.llm.paragraphs import similar_paragraphs
from tradelake.llm.words import run_hashes, word_hashes

WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def anchors(words: np.ndarray, least_words: int) -> np.ndarray:
    """For every run of ``least_words`` words the smallest hash of the runs of half its size inside it."""
    half = (least_words + 1) // 2
    lowest = run_hashes(words, half)
    count = max(0, len(words) - least_words + 1)
    return np.minimum.reduce([lowest[at : at + count] for at in range(least_words - half + 1)])


def lists(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    """The values as one list from each of ``starts`` to the next."""
    ends = np.append(starts, len(values)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values.view(np.int64)))


def changes(*columns: np.ndarray) -> np.ndarray:
    """Where rows differ from the one before in any column, the first row included."""
    if not len(columns[0]):
        return np.zeros(0, dtype=np.int64)
    return np.concatenate([[0], np.flatnonzero(np.logical_or.reduce([one[1:] != one[:-1] for one in columns])) + 1])


def smallest_with(runs: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """For each row the smallest document among rows of an equal run."""
    order = np.lexsort((docs, runs))
    starts = changes(runs[order])
    first = np.empty(len(docs), dtype=np.int64)
    first[order] = np.repeat(docs[order][starts], np.diff(np.append(starts, len(docs))))
    return first


def stretches(docs: np.ndarray, places: np.ndarray, same_as: np.ndarray) -> list[pa.Array]:
    """Document, first and last place and smallest ``same_as`` of runs that start word after word."""
    starts = changes(docs, places - np.arange(len(places)))
    ends = np.append(starts[1:], len(places)) - 1 if len(starts) else starts
    least = np.minimum.reduceat(same_as, starts) if len(starts) else same_as
    kinds = [pa.int64(), pa.int32(), pa.int32(), pa.int64()]
    columns = [docs[starts], places[starts], places[ends], least]
    return [pa.array(column, type=kind) for column, kind in zip(columns, kinds, strict=True)]


def repeated_passages(
    docs: DataFrame, least_words: int = 20, similarity: float = 0.8, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Passages of at least ``least_words`` words that stand in documents of smaller ids too.

    These are runs of words that are the same in both, and paragraphs that :func:`similar_paragraphs` finds.

    Returns one row per document and passage: the id (a long), ``first_word`` and ``last_word`` (places
    from 0 among the words between ASCII white space) and ``same_as``, a document of a smaller id that has
    ``least_words`` words of it in a row or a near copy of its paragraph. Letter case does not matter. Outside of
    near copies all words of a passage are shared, and the words before and after it are not. The document of the smallest id keeps its passage and has no row
    for it. Repeats within one document are left alone, rows of a repeated id count as one document, and rows
    without an id, missing texts and texts of fewer words take no part.
    """
    stretch = ["doc", "first", "last", "same_as"]

    def anchored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.unique(anchors(word_hashes(text.as_py()), least_words)) for text in batch.column("text")]
            doc = np.repeat(batch.column("id").to_numpy(), [len(keys) for keys in found])
            key = np.concatenate([*found, np.zeros(0, dtype=np.uint64)])
            order = np.argsort(key, kind="stable")
            doc, key = doc[order], key[order].view(np.int64)
            first = np.zeros(len(key), dtype=bool)
            first[changes(key)] = True
            # the first row stands for all of its key in the next tasks, so that none of them gets a large group
            shared = ~first | np.append(~first[1:], False)[: len(key)]
            columns = [pa.array(column) for column in (doc, key, shared, first)]
            yield pa.RecordBatch.from_arrays(columns, ["id", "key", "shared", "stands"])

    def in_several(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in whole_groups(batches, "key"):
            key = batch.column("key").to_numpy()
            same = np.concatenate([[False], key[1:] == key[:-1], [False]])
            chosen = same[1:] | same[:-1] | batch.column("shared").to_numpy(zero_copy_only=False)
            yield batch.select(["doc", "key"]).filter(pa.array(chosen))

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = []
            for doc, text, wanted in zip(batch.column("id").to_pylist(), *map(batch.column, ("text", "keys")), strict=True):
                words = word_hashes(text.as_py())
                key = anchors(words, least_words)
                place = np.flatnonzero(np.isin(key, wanted.values.to_numpy().view(np.uint64)))
                parts.append((np.full(len(place), doc), place, key[place], run_hashes(words, least_words)[place]))
            doc, place, key, run = map(np.concatenate, zip(*parts, strict=True)) if parts else np.zeros((4, 0), dtype=np.int64)
            same_as = smallest_with(run, doc)
            settled = same_as < doc
            found = stretches(doc[settled], place[settled], same_as[settled])
            nothing = [pa.nulls(len(found[0]), kind) for kind in (pa.int64(), pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays([*found, *nothing], ["id", *stretch[1:], "key", "runs"])
            doc, place, key, run = (column[~settled] for column in (doc, place, key, run))
            starts = changes(doc, place - np.arange(len(place)), key)
            columns = [pa.array(doc[starts]), pa.array(place[starts], type=pa.int32())]
            columns += [pa.nulls(len(starts), pa.int32()), pa.nulls(len(starts), pa.int64())]
            columns += [pa.array(key[starts].view(np.int64)), lists(run, starts)]
            yield pa.RecordBatch.from_arrays(columns, ["id", *stretch[1:], "key", "runs"])

    def repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in whole_groups(batches, "spread"):
            open_ones = batch.column("runs").is_valid()
            yield batch.filter(pc.invert(open_ones)).select(stretch)
            rows = batch.filter(open_ones)
            sizes = pc.list_value_length(rows.column("runs")).to_numpy()
            doc = np.repeat(rows.column("doc").to_numpy(), sizes)
            within = np.arange(len(doc)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            place = np.repeat(rows.column("first").to_numpy(), sizes) + within
            same_as = smallest_with(rows.column("runs").flatten().to_numpy(), doc)
            other = same_as < doc
            yield pa.RecordBatch.from_arrays(stretches(doc[other], place[other], same_as[other]), stretch)

    rows = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text")).where("doc is not null")
    keys = map_texts(rows, anchored, "key long, shared boolean, stands boolean", "doc")
    keys = keys.repartition(F.when(F.col("stands"), F.col("key")).otherwise(F.xxhash64("doc", "key")))
    keys = keys.sortWithinPartitions("key").mapInArrow(in_several, "doc long, key long")
    keys = keys.groupBy(F.col("doc").alias("__doc")).agg(F.collect_set("key").alias("keys"))
    likely = rows.join(keys, F.col("doc") == F.col("__doc"))
    columns = "first int, last int, same_as long, key long, runs array<long>"
    found = map_texts(likely, runs, columns, "doc", also=("keys",))
    found = found.withColumn("spread", F.coalesce("key", F.xxhash64("doc", "first"))).drop("key")
    found = found.repartition("spread").sortWithinPartitions("spread")
    found = found.mapInArrow(repeated, "doc long, first int, last int, same_as long")
    near = similar_paragraphs(docs, least_words, similarity, id_col=id_col, text_col=text_col)
    found = found.unionAll(near.select(id_col, "first_word", F.col("last_word") - (least_words - 1), "same_as"))
    by_place = Window.partitionBy("doc").orderBy("first")
    reached = F.max("last").over(by_place.rowsBetween(Window.unboundedPreceding, -1)) + least_words
    return (
        found.withColumn("starts", F.when(F.col("first") <= reached, 0).otherwise(1))
        .withColumn("passage", F.sum("starts").over(by_place.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy(F.col("doc").alias(id_col), "passage")
        .agg(
            F.min("first").alias("first_word"),
            (F.max("last") + least_words - 1).alias("last_word"),
            F.min("same_as").alias("same_as"),
        )
        .drop("passage")
    )


def without_passages(text: bytes, passages: list[tuple[int, int]]) -> bytes:
    """The text without the given runs of words and the white space after each."""
    starts = [match.start() for match in WORD.finditer(text)] + [len(text)]
    left, at = [], 0
    for first, last in sorted(passages):
        left.append(text[at : starts[first]])
        at = starts[last + 1]
    return b"".join([*left, text[at:]])


def drop_repeated_passages(docs: DataFrame, least_words: int = 20, similarity: float = 0.8, text_col: str = "text") -> DataFrame:
    """The documents without the passages that ``repeated_passages`` finds; all rows and columns stay.

    Each row is a document of its own, whatever its id. The first row that has a passage keeps it.
    """

    @F.pandas_udf("binary")
    def cut(text: pd.Series, passages: pd.Series) -> pd.Series:
        return pd.Series(
            [
                None if found is None else without_passages(one, [(row["first_word"], row["last_word"]) for row in found])
                for one, found in zip(text, passages, strict=True)
            ]
        )

    rows = numbered(docs)
    found = repeated_passages(rows, least_words, similarity, ROW, text_col)
    by_doc = found.groupBy(F.col(ROW).alias("__doc")).agg(
        F.collect_list(F.struct("first_word", "last_word")).alias("__passages")
    )
    changed = F.col("__passages").isNotNull()
    shorter = cut(F.when(changed, F.col(text_col).cast("binary")), F.col("__passages")).cast("string")
    return (
        rows.join(by_doc, F.col(ROW) == F.col("__doc"), "left")
        .withColumn(text_col, F.when(changed, shorter).otherwise(F.col(text_col)))
        .select(*docs.columns)
    )
