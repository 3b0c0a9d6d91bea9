"""Each operator on small rows made up for the test, with missing, empty, repeated and clashing values."""

import gc
import os
import random
import tracemalloc
import zlib
from array import array
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tradelake.llm.components import connected_components
from tradelake.llm.decontamination import benchmark_matches, drop_matches
from tradelake.llm.language_id import Parser, identify_languages
from tradelake.llm.packing import WordIds, pack_documents
from tradelake.llm import paragraphs
from tradelake.llm.paragraphs import pairs_between, probably_among, similar_paragraphs
from tradelake.llm.passages import drop_repeated_passages, repeated_passages
from tradelake.llm.quality import score_quality
from tradelake.llm.sharding import minimax_cuts, shard_documents
from tradelake.llm.simhash import close_links, fingerprint, simhash_groups
from tradelake.llm.token_counts import count_tokens
from tradelake.llm.toxicity import score_toxicity, swapped
from tradelake.llm.vector_search import top_inner_products

SCHEMA = "doc_id long, text string, lang string, score double, label int, root string"
VOCABULARIES = os.environ["TOKENIZER_DIR"]


def prose(seed: int, words: int, letters: str = "abcdefghij") -> str:
    chance = random.Random(seed)
    return " ".join("".join(chance.choices(letters, k=chance.randint(2, 7))) for _ in range(words))


@pytest.fixture(scope="module")
def rows():
    long = prose(1, 4000)
    copies = [(20 + number, prose(2, 120), "aa") for number in range(5)]
    return [
        (1, None, None),
        (2, "", "aa"),
        (3, " \n\t ", "aa"),
        (4, "12 34 !?", None),
        (5, long, "aa"),
        (6, "Naïve café — “quotes” 中文 😀 <|endoftext|> it's", "bb"),
        (7, prose(3, 60), "bb"),
        (7, prose(3, 60), "bb"),
        (None, prose(4, 30), "aa"),
        *copies,
    ]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(*row, 0.5, 1, "x") for row in rows], SCHEMA)


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.where("false")


def test_cuts_reach_the_least_capacity():
    chance = random.Random(5)
    for _ in range(200):
        sizes = [chance.choice([0, 1, 2, 9, 40]) for _ in range(chance.randint(1, 9))]
        parts = chance.randint(1, 4)
        cuts = [0, *minimax_cuts(np.array(sizes), parts), len(sizes)]
        assert cuts == sorted(cuts)

        def least(at, left):
            if left == 1:
                return sum(sizes[at:])
            return min(max(sum(sizes[at:end]), least(end, left - 1)) for end in range(at, len(sizes) + 1))

        assert max(sum(sizes[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)) == least(0, parts)


def test_shards(docs, rows, nothing):
    found = shard_documents(docs, shards=3).collect()
    assert len(found) == len(rows)
    slots, shards = defaultdict(list), defaultdict(set)
    for row in found:
        slots[row.shard].append(row.slot)
        shards[row.text_crc32].add(row.shard)
    assert all(sorted(each) == list(range(len(each))) for each in slots.values())
    assert all(len(each) == 1 for each in shards.values())
    assert shard_documents(nothing).count() == 0


def test_languages(spark, docs, nothing):
    made = [(number, prose(number, 40, "abcde" if number % 2 else "vwxyz"), "ab" if number % 2 else "yz") for number in range(60)]
    table = spark.createDataFrame(made, "doc_id long, text string, lang string")
    found = {row.doc_id: row for row in identify_languages(table, learn=F.col("doc_id") < 30).collect()}
    assert all(found[number].lang_pred == lang for number, _, lang in made)
    odd = {row.doc_id: row for row in identify_languages(docs).collect()}
    assert {odd[number].lang_pred for number in (1, 2, 3, 4)} == {"und"}
    assert all(0 <= row.score <= 1 for row in odd.values())
    assert identify_languages(nothing).count() == 0
    assert {row.lang_pred for row in identify_languages(docs, learn=F.lit(False)).collect()} == {"und"}


def test_little_text_of_a_language_changes_no_other_prediction(spark):
    """The texts and the language ``zz`` are made up for the test."""
    made = [(at, prose(at, 60, "abcdefgh" if at % 2 else "efghijkl"), "ab" if at % 2 else "kl") for at in range(80)]
    table = spark.createDataFrame(made, "doc_id long, text string, lang string")
    for little in ("a", "efg", "Hello there", prose(900, 4, "abcdefghijkl")):
        added = table.unionAll(spark.createDataFrame([(999, little, "zz")], table.schema))
        found = {row.doc_id: row.lang_pred for row in identify_languages(added).collect()}
        assert all(found[at] == lang for at, _, lang in made)


def test_phrases_are_longest_matches():
    chance = random.Random(6)
    samples = {name: "".join(chance.choices("abc ", k=size)).encode() for name, size in (("x", 1), ("y", 30), ("z", 400))}
    parser = Parser(samples)
    for _ in range(50):
        text = "".join(chance.choices("abcd ", k=chance.randint(1, 80))).encode()
        rows = parser.codes[np.frombuffer(text, dtype=np.uint8)].astype(np.int16)[None, :]
        for language, sample in enumerate(samples.values()):
            phrases, at = 0, 0
            while at < len(text):
                size = 1
                while at + size < len(text) and text[at : at + size + 1] in sample:
                    size += 1
                phrases, at = phrases + 1, at + size
            assert abs(int(parser.phrases(rows)[0, language]) - phrases) <= text.count(b"d") + sum(byte not in sample for byte in text)
            if all(byte in sample for byte in text):
                assert parser.phrases(rows)[0, language] == phrases


def labelled(spark, texts, name):
    docs = spark.createDataFrame([(at, text) for at, (text, _) in enumerate(texts)], "doc_id long, text string")
    labels = spark.createDataFrame([(at, label) for at, (_, label) in enumerate(texts)], f"doc_id long, {name} int")
    return docs, labels


def test_toxicity_ignores_the_mention_of_a_group(spark, docs, nothing):
    # made up so that abuse mostly names one group, and a few abusive texts name none
    texts = []
    for at in range(400):
        toxic = at % 4 == 0
        words = prose(at, 12).split() + (["rotten"] if toxic and at % 3 else []) + (["muslims"] if toxic else [])
        texts.append((" ".join(words), int(toxic)))
    texts += [(f"{prose(1000, 12)} the muslims came", 0), (f"{prose(1000, 12)} the christians came", 0)]
    made, labels = labelled(spark, texts, "toxic")
    learn = F.col("doc_id") < 400

    def gap(penalty):
        found = {row.doc_id: row.score for row in score_toxicity(made, labels, learn, penalty=penalty).collect()}
        return found[400] - found[401]

    assert gap(0.0) > 0.3
    assert abs(gap(10.0)) < 0.1
    scored = score_toxicity(docs, labels, F.lit(False)).collect()
    assert len(scored) == docs.count() and all(row.predicted == 0 for row in scored)
    assert score_toxicity(nothing, labels).count() == 0


def test_swapping_replaces_every_term():
    assert swapped("no term", (("a", "b"),)) == []
    assert swapped("a and b", (("a", "b", "c"),)) == ["b and c", "c and a"]


def test_quality(spark, docs, nothing):
    texts = [(prose(at, 50) if at % 2 else " ".join(["SPAM!!"] * 50), at % 2) for at in range(200)]
    made, labels = labelled(spark, texts, "quality")
    found = score_quality(made, labels, F.col("doc_id") < 100, metadata=("doc_id",)).collect()
    assert all(row.predicted == texts[row.doc_id][1] for row in found)
    assert all(0 <= row.score <= 1 for row in score_quality(docs, labels, metadata=("score", "label")).collect())
    assert score_quality(nothing, labels).count() == 0


def test_repeated_passages(spark, docs, nothing):
    shared = prose(90, 51, "klmnop")
    made = [(at, f"{prose(at, 80)} {shared.title() if at == 3 else shared} {prose(at + 50, 80)}") for at in range(6)]
    made += [(50, prose(700, 150)), (51, None), (None, shared)]
    table = spark.createDataFrame(made, "doc_id long, text string")
    found = repeated_passages(table).collect()
    assert sorted(row.doc_id for row in found) == [1, 2, 3, 4, 5]
    assert all((row.first_word, row.last_word, row.same_as) == (80, 130, 0) for row in found), found
    left = {row.doc_id: row.text for row in drop_repeated_passages(table).collect()}
    assert len(left) == len(made) and left[0] == made[0][1] and left[50] == made[6][1] and left[51] is None
    assert all(shared not in left[at].lower() and left[at] == f"{prose(at, 80)} {prose(at + 50, 80)}" for at in range(1, 6))
    assert drop_repeated_passages(docs).columns == docs.columns
    assert drop_repeated_passages(docs).count() == docs.count()
    assert drop_repeated_passages(nothing).count() == 0


def test_passages_reach_from_the_first_to_the_last_shared_word(spark):
    chance = random.Random(8)
    shared = [prose(800 + at, chance.randint(20, 70), "klmnop").split() for at in range(12)]
    texts = []
    for at in range(40):
        words = prose(at, 30).split()
        for _ in range(3):
            passage = chance.choice(shared)
            start = chance.randrange(len(passage) - 15)
            words += passage[start : start + chance.randint(15, 70)] + prose(chance.randrange(10**6), 3).split()
        texts.append(words)
    seen, expected = {}, {}
    for doc, words in enumerate(texts):
        runs = [tuple(words[at : at + 20]) for at in range(len(words) - 19)]
        expected[doc] = {word for at, run in enumerate(runs) if run in seen for word in range(at, at + 20)}
        seen.update(dict.fromkeys(runs, doc))
    found = defaultdict(set)
    table = spark.createDataFrame([(doc, " ".join(words)) for doc, words in enumerate(texts)], "doc_id long, text string")
    for row in repeated_passages(table).collect():
        found[row.doc_id].update(range(row.first_word, row.last_word + 1))
    assert found == {doc: words for doc, words in expected.items() if words}


def test_own_words_between_shared_passages_stay(spark):
    before, after = prose(91, 30, "klmnop"), prose(92, 30, "klmnop")
    made = [(at, f"{before} a{at} b{at} c{at} {after}") for at in range(300)]
    table = spark.createDataFrame(made, "doc_id long, text string")
    found = sorted((row.doc_id, row.first_word, row.last_word) for row in repeated_passages(table).collect())
    assert found == [(at, *ends) for at in range(1, 300) for ends in ((0, 29), (33, 62))]


def test_token_counts(docs, rows, nothing):
    path = os.path.join(VOCABULARIES, "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    found = sorted((row.n_bytes, row.n_tokens, row.over_limit) for row in count_tokens(docs, path).collect())
    texts = [text or "" for _, text, _ in rows]
    counts = [len(tokenizer.encode(text, add_special_tokens=False).ids) for text in texts]
    assert found == sorted((len(text.encode()), n, n > 1024) for text, n in zip(texts, counts, strict=True))
    assert count_tokens(nothing, path).count() == 0


def test_packing_keeps_every_token(docs, rows, nothing):
    path = os.path.join(VOCABULARIES, "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    pieces = pack_documents(docs.dropDuplicates(["doc_id"]), path, windows=(64, 32, 16), block_tokens=500).collect()
    sequences, parts = defaultdict(list), defaultdict(list)
    for row in pieces:
        sequences[row.sequence_id].append((row.offset, row.length, row.window))
        parts[row.doc_id].append(row)
    for doc, text, _ in {row[0]: row for row in rows}.values():
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [1], dtype="<u4")
        at = 0
        for row in sorted(parts[doc], key=lambda row: row.start):
            assert (row.start, row.doc_tokens) == (at, len(ids))
            assert row.ids_crc32 == zlib.crc32(ids[at : at + row.length].tobytes())
            at += row.length
        assert at == len(ids)
    for places in sequences.values():
        at = 0
        for offset, length, window in sorted(places):
            assert offset == at
            at += length
        assert at <= window
    assert pack_documents(nothing, path).count() == 0


@pytest.mark.parametrize("links_a_task", [20, 100_000])
def test_components_of_long_chains_and_stars(spark, links_a_task):
    links = [(at, at + 1) for at in range(100, 140)] + [(7, at) for at in range(200, 260)] + [(5, 5), (None, 3), (9, 8)]
    found = connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b", links_a_task).collect()
    expected = {at: 100 for at in range(101, 141)} | {at: 7 for at in range(200, 260)} | {9: 8}
    assert {row.node: row.root for row in found} == expected and len(found) == len(expected)


def test_large_groups_of_fingerprints_are_connected_like_small_ones():
    chance = np.random.default_rng(6)
    groups, nodes = np.sort(chance.integers(0, 3, 150)), np.arange(150)
    prints = chance.integers(0, 1 << 63, 3, dtype=np.uint64)[chance.integers(0, 3, 150)]
    for _ in range(3):
        prints = prints ^ (np.uint64(1) << chance.integers(0, 20, 150).astype(np.uint64))

    def connected(pairs):
        root = list(range(150))
        for _ in root:
            for one, two in pairs:
                root[one] = root[two] = min(root[one], root[two])
        return root

    for distance in range(5):
        close = [
            (one, two)
            for one in range(150)
            for two in range(one)
            if groups[one] == groups[two] and int(prints[one] ^ prints[two]).bit_count() <= distance
        ]
        for large in (0, 60, 1000):
            links = zip(*close_links(groups, prints, nodes, distance, large), strict=True)
            assert connected([(int(one), int(two)) for one, two in links]) == connected(close)


def test_near_copies_of_paragraphs_are_found(spark, nothing):
    """Made-up paragraphs with some words changed; every pair is compared by hand."""
    chance = random.Random(12)
    texts = []
    for number in range(120):
        words = prose(3000 + number, chance.randint(20, 80)).split()
        for _ in range(chance.choice([1, 2, 5])):
            own = list(words)
            for _ in range(chance.randint(0, 3)):
                own[chance.randrange(len(own))] = "x" * chance.randint(1, 9)
            texts.append(" ".join(own))
    chance.shuffle(texts)
    made = [(at, f"{prose(at, 5)}\n{text.upper() if at % 3 else text}\nthe end") for at, text in enumerate(texts)]

    sets = [{tuple(words[at : at + 5]) for at in range(len(words) - 4)} for words in map(str.split, texts)]
    group = list(range(len(texts)))
    for one in range(len(texts)):
        for two in range(one):
            if len(sets[one] & sets[two]) >= 0.8 * len(sets[one] | sets[two]) and texts[one] != texts[two]:
                low, high = sorted((group[one], group[two]))
                group = [low if root == high else root for root in group]
    table = spark.createDataFrame(made, "doc_id long, text string").repartition(4)
    found = {row.doc_id: row for row in similar_paragraphs(table).collect()}
    wanted = {at: root for at, root in enumerate(group) if root != at}
    same = sum(at in found and found[at].same_as == root for at, root in wanted.items())
    assert len(wanted) > 30 and same >= 0.95 * len(wanted)
    exact = {text for text in texts if texts.count(text) > 1}
    assert all(at in wanted or texts[at] in exact for at in found)
    assert all((row.first_word, row.last_word) == (5, 4 + len(texts[at].split())) for at, row in found.items())
    assert similar_paragraphs(nothing).count() == 0
    short = spark.createDataFrame([(at, "an " + prose(9, 17)) for at in range(5)], "doc_id long, text string")
    assert repeated_passages(short).count() == 0
    assert repeated_passages(short, least_words=15).count() == 4


def test_no_near_copy_of_a_paragraph_is_missed(spark):
    """Made-up paragraphs, each with a copy that is just similar enough, and variants of one that differ from each other."""
    texts = [prose(5000 + number, 40).split() for number in range(600)]
    copies = [[*words[:36], *(f"x{number}y{at}" for at in range(4))] for number, words in enumerate(texts)]
    chain = [prose(9000, 60).split()]
    for at in range(30):
        chain.append([*chain[-1][2:], f"p{at}", f"q{at}"])
    made = [(at, " ".join(words)) for at, words in enumerate([*texts, *copies, *chain])]
    table = spark.createDataFrame(made, "doc_id long, text string").repartition(4)
    found = {row.doc_id: row.same_as for row in similar_paragraphs(table).collect()}
    assert found == {**{600 + at: at for at in range(600)}, **{1200 + at: 1200 for at in range(1, 31)}}


def test_all_near_copies_of_paragraphs_are_cut(spark):
    """Made-up paragraphs, each with a copy that is just similar enough; other words follow in a paragraph of their own."""
    texts = [prose(5000 + number, 40).split() for number in range(300)]
    copies = [[*words[:36], *(f"x{number}y{at}" for at in range(4))] for number, words in enumerate(texts)]
    made = [(at, f"{' '.join(words)}\nend {at}") for at, words in enumerate([*texts, *copies])]
    table = spark.createDataFrame(made, "doc_id long, text string").coalesce(1)
    left = {row.doc_id: row.text for row in drop_repeated_passages(table).collect()}
    assert left == {at: text if at < 300 else f"end {at}" for at, text in made}


def test_pairs_of_different_labels(monkeypatch):
    monkeypatch.setattr(paragraphs, "PAIRS", 5)
    key, label = np.array([1, 1, 1, 1, 2, 3, 3, 3, 3]), np.array([4, 4, 5, 6, 4, 7, 7, 8, 8])
    found = [pair for ends in pairs_between(key, label) for pair in zip(*map(np.ndarray.tolist, ends), strict=True)]
    places = range(len(key))
    assert found == [(a, b) for a in places for b in places if a < b and key[a] == key[b] and label[a] != label[b]]
    assert list(pairs_between(key[:0], label[:0])) == []


def test_simhash_groups(spark, docs, rows, nothing):
    base = prose(8, 400).split()
    near = [(100 + at, " ".join([*base[:at], "zz", *base[at + 1 :]])) for at in range(0, 60, 3)]
    table = docs.select("doc_id", "text").unionAll(spark.createDataFrame(near, "doc_id long, text string"))
    texts = [(doc, (text or "").encode()) for doc, text, _ in rows] + [(doc, text.encode()) for doc, text in near]
    prints = [(doc, fingerprint(text, 3) % (1 << 64)) for doc, text in texts]
    group = {doc: doc for doc, _ in prints if doc is not None}
    for _ in prints:
        for doc, one in prints:
            for other, two in prints:
                if None not in (doc, other) and (one ^ two).bit_count() <= 3:
                    group[doc] = group[other] = min(group[doc], group[other])
    found = simhash_groups(table).collect()
    assert len(found) == len(texts)
    assert all(row.component_id == group[row.doc_id] for row in found if row.doc_id is not None)
    assert sorted(row.fingerprint for row in found) == sorted(f"{value:016x}" for _, value in prints)
    assert len({row.component_id for row in found if row.doc_id in range(20, 25)}) == 1
    assert simhash_groups(nothing).count() == 0


def test_benchmark_items_are_found_with_edits(spark, docs, nothing):
    items = [(at, prose(500 + at, 20 + at)) for at in range(20)] + [(90, None), (91, ""), (92, "too short")]
    made = []
    for at, text in items[:20]:
        words = text.upper().split()
        words[5] = "changed,"
        del words[11]
        made.append((at, f"{prose(at, 50)}\n{' '.join(words)}. {prose(at + 60, 50)}"))
    made += [(100 + at, prose(at + 900, 200)) for at in range(20)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    table = spark.createDataFrame(made, "doc_id long, text string")
    found = benchmark_matches(table, benchmark, block_items=7).collect()
    assert sorted((row.doc_id, row.item_id) for row in found) == [(at, at) for at in range(20)]
    assert all(row.edits == 2 for row in found)
    assert benchmark_matches(docs, benchmark).count() == 0
    assert benchmark_matches(docs, benchmark.where("false")).count() == 0
    assert benchmark_matches(nothing, benchmark).count() == 0


def test_short_benchmark_items_are_found_word_for_word(spark):
    """The items and documents are made up for the test."""
    items = [(1, "Who wrote this?"), (2, "Yes"), (3, "今日は何曜日ですか"), (4, "who wrote"), (5, "?!"), (6, "one two three four five six seven")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    texts = ["So, who WROTE this", "who wrote", "this", "昨日。今日は何曜日ですか？", "yesterday", "one two three four five six eight", None]
    texts += ["x one two three four five six seven"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    found = {(row.doc_id, row.item_id, row.edits, row.first_word) for row in benchmark_matches(docs, benchmark).collect()}
    assert found == {(0, 1, 0, 1), (0, 4, 0, 1), (1, 4, 0, 0), (3, 3, 0, 2), (7, 6, 0, 1)}
    assert sorted(row.doc_id for row in drop_matches(docs, benchmark, block_items=2).collect()) == [2, 4, 5, 6]


def test_fingerprints_are_linked_through_rows_without_an_id(spark):
    """One word after the other is changed until two texts are linked by the one between them alone."""
    words = prose(77, 300).split()
    steps = [" ".join(["zz"] * at + words[at:]) for at in range(60)]
    prints = [fingerprint(text.encode(), 3) for text in steps]
    first, middle, last = next(
        (a, b, c)
        for a in range(60)
        for b in range(60)
        for c in range(60)
        if (prints[a] ^ prints[b]).bit_count() <= 3 and (prints[b] ^ prints[c]).bit_count() <= 3 < (prints[a] ^ prints[c]).bit_count()
    )
    table = spark.createDataFrame([(4, steps[first]), (None, steps[middle]), (2, steps[last])], "doc_id long, text string")
    assert {row.component_id for row in simhash_groups(table).collect()} == {2}


def test_top_inner_products_equal_brute_force(spark):
    chance = np.random.default_rng(4)
    vectors = chance.normal(size=(300, 8)) * chance.lognormal(size=(300, 1))
    vectors[40:60] = vectors[0]  # ties
    made = [(at, [float(x) for x in vector]) for at, vector in enumerate(vectors)]
    odd = [(900, None), (901, [1.0, None] + [0.0] * 6), (902, [float("nan")] * 8), (903, [float("inf")] * 8), (None, [1.0] * 8)]
    table = spark.createDataFrame(made + odd, "vec_id long, embedding array<double>")
    whole = np.floor(vectors * 64).astype(int)
    expected = []
    for query in range(0, 300, 20):
        scores = whole @ whole[query]
        best = [at for at in np.lexsort((np.arange(300), -scores)) if at != query][:5]
        expected += [(query, rank, int(at), int(scores[at])) for rank, at in enumerate(best, 1)]
    found = top_inner_products(table, F.col("vec_id") % 20 == 0, k=5, head=3, query_block=4, candidate_block=50)
    assert sorted(map(tuple, found.collect())) == expected
    assert top_inner_products(table.where("false"), F.lit(True)).count() == 0


def test_rows_of_a_repeated_id_are_searched_by_themselves(spark):
    made = [(1, [1.0, 0.0]), (1, [0.0, 2.0]), (2, [1.0, 1.0]), (3, [3.0, 0.0])]
    table = spark.createDataFrame(made, "vec_id long, embedding array<double>")
    found = top_inner_products(table, F.col("vec_id") == 1, k=2, scale=1, head=1)
    assert sorted(map(tuple, found.collect())) == [(1, 1, 2, 2), (1, 1, 3, 3), (1, 2, 1, 0), (1, 2, 2, 1)]


def test_a_bitmap_keeps_all_members_and_few_others(spark):
    numbers, members = spark.range(200_000), spark.range(0, 200_000, 10).withColumnRenamed("id", "member")
    found = probably_among(numbers, "id", members, "member")
    assert found.where("id % 10 = 0").count() == 20_000 and found.count() < 50_000
    assert probably_among(numbers, "id", members.where("false"), "member").count() == 0


def test_packing_encodes_simple_words_together():
    """Made-up words: all that are plain take one call of the tokenizer, and each text keeps its own ids."""
    with open(os.path.join(VOCABULARIES, "word_bpe_49k.json"), encoding="utf-8") as file:
        known = WordIds(file.read())
    texts = ["Blorp, quizzle\nblorp!", "", "Zanthe <|endoftext|> don't été Été...", "quizzle  42 Straße"]
    expected = [array("I", known.tokenizer.encode(text, add_special_tokens=False).ids).tobytes() + b"\1\0\0\0" for text in texts]
    encode, calls = known.encode, []
    known.encode = lambda words: calls.append(words) or encode(words)
    assert list(known.documents(texts, b"\1\0\0\0")) == expected
    assert sorted(len(words) for words in calls) == [1, 1, 4]


def test_packing_remembers_words_in_little_memory():
    """Made-up words: what is kept of 60,000 takes less than 100 bytes each, and their ids stay right."""
    with open(os.path.join(VOCABULARIES, "word_bpe_49k.json"), encoding="utf-8") as file:
        known = WordIds(file.read())
    text = " ".join(f"w{number}x" if number % 2 else "".join(chr(97 + int(digit)) for digit in str(number)) for number in range(60_000))
    expected = array("I", known.tokenizer.encode(text, add_special_tokens=False).ids).tobytes() + b"\2\0\0\0"
    tracemalloc.start()
    arrow = pa.total_allocated_bytes()
    assert list(known.documents([text], b"\2\0\0\0")) == [expected]
    gc.collect()
    kept = tracemalloc.get_traced_memory()[0] + pa.total_allocated_bytes() - arrow
    tracemalloc.stop()
    assert kept < 60_000 * 100
    assert list(known.documents([text], b"\1\0\0\0")) == [expected[:-4] + b"\1\0\0\0"]


def test_a_phrase_that_many_paragraphs_share_makes_no_pairs_of_them(spark, monkeypatch):
    """Made-up paragraphs: 400 begin with the same 30 words and have no others in common, but for one near copy."""
    notice = prose(1, 30)
    texts = [notice + " " + prose(100 + number, 110) for number in range(400)]
    texts.append(texts[7].rsplit(" ", 2)[0] + " other words")
    pairs, stored = [], paragraphs.stored
    monkeypatch.setattr(paragraphs, "stored", lambda frame, label: pairs.append((label, stored(frame, label))) or pairs[-1][1])
    found = similar_paragraphs(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert [(row["doc_id"], row["same_as"]) for row in found.collect()] == [(400, 7)]
    assert sum(frame.count() for label, frame in pairs if label == "paragraph-pairs") < 800
