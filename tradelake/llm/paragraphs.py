"""Paragraphs that are near copies of each other, by MinHash bands and an exact search for what those leave.

Each paragraph's smallest hashes under several random orders are joined to bands. Paragraphs that share a band
are compared by their exact sets of word shingles, and those that are similar enough form clusters. Equal
paragraphs are one from the start.

Bands miss some pairs. Two similar sets always share one of their first few shingles in a common order, however, so
paragraphs of different clusters that do are compared as well. No pair that would change the clusters is left out.
Frequent shingles, such as those of a licence, come last in that order, or all texts with one would be compared.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelake.llm.common import free_shuffles, map_texts, stored, whole_groups
from tradelake.llm.components import connected_components
from tradelake.llm.words import MIX, run_hashes, word_hashes

BLANK_LINE = re.compile(rb"\n[ \t\r]*\n")

#: Documents whose shingles a task holds at once.
DOCUMENTS = 2_000
#: Pairs that a task looks at at once.
PAIRS = 2_000_000
#: The upper bits of a paragraph's number, one for each class of shingles: whether it has an odd number of them.
PARITIES = 48
#: Frequent shingles are noted in a table of so many places, by the lower bits of their hashes.
PLACES = 1 << 20
#: They are counted in one of so many documents, and frequent from a count of ``OFTEN`` different paragraphs there.
SHARE, OFTEN = 16, 3
SETS = "paragraph long, shingles array<int>"


def paragraph_sizes(text: bytes) -> list[int]:
    """The words of each paragraph: what stands between blank lines or, in a text without any, each line."""
    parts = BLANK_LINE.split(text) if BLANK_LINE.search(text) else text.split(b"\n")
    return [len(part.split()) for part in parts]


def band_keys(shingles: np.ndarray, starts: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """A key per band and paragraph; paragraphs begin at ``starts`` among the shingles."""
    factors = np.random.default_rng(11).integers(1, 1 << 63, (bands, rows), dtype=np.uint64) | np.uint64(1)
    keys = np.zeros((bands, len(starts)), dtype=np.uint64)
    if not len(starts):
        return keys
    for band in range(bands):
        for factor in factors[band]:
            order = shingles * factor
            mixed = (keys[band] + np.minimum.reduceat(order ^ (order >> np.uint64(32)), starts)) * MIX
            keys[band] = mixed ^ (mixed >> np.uint64(32))
        keys[band] += np.uint64(band)
    return keys


def numbers(shingles: np.ndarray, starts: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """A number for each paragraph: the parities of its different shingles, then bits of its hash ``whole``.

    Each shingle that only one of two paragraphs has changes one parity, so at least as many shingles differ as
    parities do.
    """
    if not len(starts):
        return np.zeros(0, dtype=np.int64)
    parities = np.bitwise_xor.reduceat(np.uint64(1) << (shingles >> np.uint64(8)) % np.uint64(PARITIES), starts)
    rest = np.uint64(64 - PARITIES)
    return (parities << rest | whole >> np.uint64(PARITIES)).view(np.int64)


def may_be_alike(one: np.ndarray, two: np.ndarray, sizes: np.ndarray, others: np.ndarray, similarity: float) -> np.ndarray:
    """Whether paragraphs of these numbers and set sizes can reach the similarity; false only where they can't."""
    rest = np.uint64(64 - PARITIES)
    differing = np.bitwise_count((one.view(np.uint64) ^ two.view(np.uint64)) >> rest)
    most = (1 - similarity) / (1 + similarity) * (sizes + others) + 1e-6
    return (differing <= most) & (np.minimum(sizes, others) >= similarity * np.maximum(sizes, others) - 1e-6)


def pairs_between(key: np.ndarray, label: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of all pairs of an equal key and different labels, some ``PAIRS`` at a time; rows are sorted by both."""
    if not len(key):
        return
    new_key = np.append(key[1:] != key[:-1], True)
    ends = np.flatnonzero(new_key) + 1
    runs = np.flatnonzero(new_key | np.append(label[1:] != label[:-1], True)) + 1
    places = np.arange(len(key))
    first = runs[np.searchsorted(runs, places, "right")]
    counts = ends[np.searchsorted(ends, places, "right")] - first
    before = np.cumsum(counts) - counts
    at = 0
    while at < len(key):
        end = max(at + 1, int(np.searchsorted(before, before[at] + PAIRS)))
        own = counts[at:end]
        one = np.repeat(places[at:end], own)
        yield one, np.arange(len(one)) - np.repeat(before[at:end] - before[at], own) + np.repeat(first[at:end], own)
        at = end


def lists(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]).astype(np.int32)), pa.array(values))


def probably_among(frame: DataFrame, column: str, members: DataFrame, member: str, most_bits: int = 1 << 27) -> DataFrame:
    """The rows whose ``column`` is among the ``members``, and some others: about one in eight.

    The members are noted in a bitmap of 8 bits each, of which every task gets a copy of at most ``most_bits``
    (16 MB); more members let more other rows through. So few rows are left for an exact join to shuffle.
    """
    bits = min(most_bits, max(1 << 15, 8 * members.count()))

    def place(name: str) -> Column:
        return F.pmod(F.xxhash64(name), F.lit(bits)) + 1

    bitmap = members.groupBy(F.bitmap_bucket_number(place(member)).alias("__bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place(member))).alias("__bits")
    )
    at = F.bitmap_bit_position(place(column))
    byte = F.conv(F.hex(F.substr("__bits", F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    met = frame.join(F.broadcast(bitmap), F.bitmap_bucket_number(place(column)) == F.col("__bucket"))
    return met.where(F.getbit(byte, (at % 8).cast("int")) == 1).select(*frame.columns)


def similar_paragraphs(
    docs: DataFrame,
    least_words: int = 20,
    similarity: float = 0.8,
    shingle_words: int = 5,
    bands: int = 6,
    rows: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Paragraphs of at least ``least_words`` words with a near copy in a document of a smaller id.

    Near copies share at least ``similarity`` of their different shingles of ``shingle_words`` words (Jaccard),
    or are linked by others that do; letter case does not matter. Returns the id (a long), ``first_word`` and
    ``last_word`` (places among the document's words) and ``same_as``, the smallest id of the cluster. Equal
    paragraphs are only reported where their cluster holds another one too, and paragraphs of fewer than
    ``shingle_words`` words not at all. Rows without an id and missing texts take no part.
    """
    least_words = max(least_words, shingle_words)
    frequent = np.zeros(PLACES, dtype=bool)

    def paragraphs(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Of a batch's paragraphs: document, first and last word; their different shingles in order and where each one's end; a number for each."""
        found, shingles = [], [np.zeros(0, dtype=np.uint64)]
        for doc, text in zip(batch.column("id").to_pylist(), batch.column("text"), strict=True):
            sizes = paragraph_sizes(text.as_py())
            if max(sizes) < least_words:
                continue
            own, first = run_hashes(word_hashes(text.as_py()), shingle_words), 0
            for size in sizes:
                if size >= least_words:
                    shingles.append(own[first : first + size - shingle_words + 1])
                    found.append((doc, first, first + size - 1, len(shingles[-1])))
                first += size
        flat = np.concatenate(shingles)
        *places, size = np.array(found, dtype=np.int64).reshape(-1, 4).T
        ends = np.cumsum(size)
        # the order of shingles counts here: equal numbers mean equal paragraphs
        place = np.arange(len(flat), dtype=np.uint64) - np.repeat(ends - size, size).astype(np.uint64)
        whole = np.add.reduceat(flat * (place * MIX | np.uint64(1)), ends - size) if len(size) else flat
        owner = np.repeat(np.arange(len(size)), size)
        # frequent ones last; any order will do that is the same for all paragraphs
        flat = flat & np.uint64((1 << 63) - 1) | frequent[flat % np.uint64(PLACES)].astype(np.uint64) << np.uint64(63)
        flat = flat[np.lexsort((flat, owner))]
        new = np.ones(len(flat), dtype=bool)
        new[1:] = (flat[1:] != flat[:-1]) | (owner[1:] != owner[:-1])
        flat, ends = flat[new], np.cumsum(np.bincount(owner[new], minlength=len(size)))
        return np.stack(places), flat, ends, numbers(flat, np.append(0, ends[:-1])[: len(ends)], whole)

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (batch.slice(at, DOCUMENTS) for batch in batches for at in range(0, batch.num_rows, DOCUMENTS))

    def heads(ends: np.ndarray, own: np.ndarray, most: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of the first ``most`` shingles of the paragraphs ``own``, and where each one's end."""
        upto = np.cumsum(most)
        starts = ends[own] - np.diff(ends, prepend=0)[own]
        return np.arange(most.sum()) + np.repeat(starts - upto + most, most), upto

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts(batches):
            (doc, first, last), flat, ends, number = paragraphs(batch)
            bands_of = band_keys(flat, np.append(0, ends[:-1])[: len(ends)], bands, rows).T.copy()
            columns = [pa.array(doc), pa.array(first, pa.int32()), pa.array(last, pa.int32()), pa.array(number)]
            columns.append(lists(bands_of.ravel().view(np.int64), np.arange(1, len(doc) + 1) * bands))
            # so many of the first shingles that a similar paragraph has one of them among its own
            sizes = np.diff(ends, prepend=0)
            most = sizes - np.ceil(similarity * sizes - 1e-6).astype(np.int64) + 1
            places, upto = heads(ends, np.arange(len(doc)), most)
            columns += [pa.array(sizes, pa.int32()), lists(flat[places].view(np.int64), upto)]
            yield pa.RecordBatch.from_arrays(columns, ["id", "first", "last", "paragraph", "bands", "size", "keys"])

    def shingled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts(batches):
            (doc, *_), flat, ends, number = paragraphs(batch)
            # a paragraph that is repeated here is told once
            own = np.unique(number, return_index=True)[1]
            places, upto = heads(ends, own, np.diff(ends, prepend=0)[own])
            sets = lists(flat[places].astype(np.uint32).view(np.int32), upto)
            yield pa.RecordBatch.from_arrays([pa.array(doc[own]), pa.array(number[own]), sets], ["id", "paragraph", "shingles"])

    def apart(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Pairs of different clusters that share a key and can be similar."""
        for batch in whole_groups(batches, "key"):
            key, label, number, size = (batch.column(name).to_numpy() for name in ("key", "label", "paragraph", "size"))
            for one, two in pairs_between(key, label):
                likely = may_be_alike(number[one], number[two], size[one], size[two], similarity)
                ends = np.sort(np.stack([number[one[likely]], number[two[likely]]]), axis=0)
                low, high = np.unique(ends, axis=1)
                yield pa.RecordBatch.from_arrays([pa.array(low), pa.array(high)], ["one", "two"])

    def met(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each paragraph with the first of its band and with the one before it; nothing else is held."""
        band, head, last = None, 0, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            key, own = batch.column("key").to_numpy(), batch.column("paragraph").to_numpy()
            new = np.concatenate([[key[0] != band], key[1:] != key[:-1]])
            starts = np.maximum.accumulate(np.where(new, np.arange(len(key)), -1))
            heads = np.where(starts < 0, head, own[starts])
            before = np.concatenate([[last], own[:-1]])
            pairs = np.stack([np.tile(own[~new], 2), np.concatenate([heads[~new], before[~new]])])
            low, high = np.unique(np.sort(pairs, axis=0), axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(low), pa.array(high)], ["one", "two"])
            band, head, last = key[-1], heads[-1], own[-1]

    def linked(pairs: DataFrame) -> DataFrame:
        """The pairs that are similar by their whole sets of shingles."""
        pairs = stored(pairs.distinct(), "paragraph-pairs")
        free_shuffles(docs.sparkSession)
        # written, so that Spark can send it to the paragraphs where it is small
        wanted = stored(pairs.select(F.explode(F.array("one", "two")).alias("wanted")).distinct(), "paragraphs-met")
        # shingles are as large as the texts, so they are found anew for these paragraphs rather than kept for all
        sets = map_texts(source, shingled, SETS, "doc").select("paragraph", "shingles")
        sets = probably_among(sets, "paragraph", wanted, "wanted")
        # no semi join: Spark would do that one first and shuffle all sets
        sets = sets.join(wanted, F.col("paragraph") == F.col("wanted")).drop("wanted").dropDuplicates(["paragraph"])
        both = pairs.join(sets.select(F.col("paragraph").alias("one"), F.col("shingles").alias("left")), "one").join(
            sets.select(F.col("paragraph").alias("two"), F.col("shingles").alias("right")), "two"
        )
        alike = F.size(F.array_intersect("left", "right")) >= similarity * F.size(F.array_union("left", "right")) - 1e-9
        return both.where(alike).select("one", "two")

    source = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text")).where("doc is not null")
    some = map_texts(source.where(F.pmod(F.xxhash64("doc"), F.lit(SHARE)) == 0), shingled, SETS, "doc")
    counts = some.dropDuplicates(["paragraph"]).select(F.explode("shingles").alias("shingle")).groupBy("shingle").count()
    often = counts.where(F.col("count") >= OFTEN).orderBy(F.desc("count"), "shingle").limit(PLACES // 8)
    # the tasks made from here on get the table with these
    frequent[often.toPandas()["shingle"].to_numpy(dtype=np.int64) % PLACES] = True
    columns = "first int, last int, paragraph long, bands array<long>, size int, keys array<long>"
    all_paragraphs = stored(map_texts(source, described, columns, "doc"), "paragraphs")
    different = all_paragraphs.select("paragraph", "bands").distinct()
    keyed = different.select("paragraph", "bands", F.posexplode("bands").alias("band", "key"))
    # paragraphs that share the next band too stand side by side
    keyed = keyed.select("key", F.shiftright(F.get("bands", (F.col("band") + 1) % bands), 32).cast("int").alias("next"), "paragraph")
    keyed = keyed.repartition("key").sortWithinPartitions("key", "next", "paragraph")
    clusters = connected_components(linked(keyed.mapInArrow(met, "one long, two long").where("one <> two")), "one", "two")
    free_shuffles(docs.sparkSession)
    # what the bands missed: only pairs of different clusters can still change them
    first = all_paragraphs.select("paragraph", "size", "keys").dropDuplicates(["paragraph"])
    first = first.join(clusters, F.col("paragraph") == F.col("node"), "left")
    first = first.select(F.explode("keys").alias("key"), F.coalesce("root", "paragraph").alias("label"), "paragraph", "size")
    first = first.repartition("key").sortWithinPartitions("key", "label")
    missed = linked(first.mapInArrow(apart, "one long, two long"))
    clusters = connected_components(clusters.select(F.col("node").alias("one"), F.col("root").alias("two")).unionAll(missed), "one", "two")
    free_shuffles(docs.sparkSession)
    clusters = clusters.unionAll(clusters.select(F.col("root").alias("node"), "root").distinct())
    members = all_paragraphs.select("doc", "first", "last", "paragraph").join(clusters, F.col("paragraph") == F.col("node"))
    least = members.groupBy(F.col("root").alias("of")).agg(F.min("doc").alias("same_as"))
    return (
        members.join(least, F.col("root") == F.col("of"))
        .where("doc > same_as")
        .select(F.col("doc").alias(id_col), F.col("first").alias("first_word"), F.col("last").alias("last_word"), "same_as")
    )
