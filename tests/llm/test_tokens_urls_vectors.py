"""Token alignment, address rules and whitening against plain versions of each, on rows made up for the test."""

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tradelake.llm.token_alignment import align_tokens, count_links
from tradelake.llm.url_rules import judge_urls
from tradelake.llm.whitening import whiten_vectors

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
SIGNS = ["a", "b", "the", "ing", " ", "  ", "\n", "\t", "\u00a0", "\u3000", "é", "中", "文", "😀", "1", "23", "'s", "!", "<s>", "<|endoftext|>", "\x00"]


def mixed(chance: random.Random, size: int) -> str:
    return "".join(chance.choices(SIGNS, k=size))


@pytest.fixture(scope="module")
def texts():
    chance = random.Random(3)
    odd = [None, "", " ", "  ", " a", "a ", "a  b", "Hello  world\n b", "a\u2581b", "\u2581", "é", "x" * 3000, "ab" * 2000]
    return odd + [mixed(chance, chance.randint(1, 60)) for _ in range(300)] + ["the end of the day"] * 3


def plain_alignment(text, a, b, b_bytes):
    """Groups and links of one text, token by token."""
    if not text:
        return "", Counter()
    ids_a = a.encode(" " + text, add_special_tokens=False).ids
    ids_b = b.encode(text)
    if b"".join(b_bytes[number] for number in ids_b) != (" " + text).encode():
        return "", Counter()
    sizes = [len(a.id_to_token(number)) for number in ids_a]  # one letter per byte
    ends_a, ends_b = np.cumsum(sizes).tolist(), np.cumsum([len(b_bytes[number]) for number in ids_b]).tolist()
    groups, links, first_a, first_b = [], Counter(), 0, 0
    for end in sorted(set(ends_a) & set(ends_b)):
        last_a, last_b = ends_a.index(end) + 1, ends_b.index(end) + 1
        groups.append((ids_a[first_a:last_a], ids_b[first_b:last_b]))
        first_a, first_b = last_a, last_b
    for own, other in groups:
        links.update((x, y) for x in own for y in other)
    return ";".join(",".join(map(str, own)) + "|" + ",".join(map(str, other)) for own, other in groups), links


def test_alignment_equals_token_by_token_work(spark, texts):
    a, b = Tokenizer.from_file(FILES[0]), SentencePieceProcessor(model_file=FILES[1])
    a.encode_special_tokens = True
    b_bytes = [
        bytes([int(b.id_to_piece(n)[3:5], 16)]) if b.is_byte(n) else b.id_to_piece(n).replace("\u2581", " ").encode()
        for n in range(b.get_piece_size())
    ]
    wanted = [plain_alignment(text, a, b, b_bytes) for text in texts]
    held = Counter(pair for _, links in wanted for pair in links)
    best = defaultdict(int)
    for (own, _), number in held.items():
        best[own] = max(best[own], number)
    docs = spark.createDataFrame([(at, text, "x", 7) for at, text in enumerate(texts)], "doc_id long, text string, pairs string, block int")
    found = {row["doc_id"]: row for row in count_links(align_tokens(docs.repartition(3), *FILES, block_bytes=2000)).collect()}
    assert len(found) == len(texts)
    for at, (groups, links) in enumerate(wanted):
        row = found[at]
        assert row["groups"] == groups, texts[at]
        assert row["n_groups"] == (groups.count(";") + 1 if groups else 0)
        assert row["n_a"] == sum(len(group.split("|")[0].split(",")) for group in groups.split(";") if group)
        assert row["n_b"] == sum(len(group.split("|")[1].split(",")) for group in groups.split(";") if group)
        assert row["n_links"] == links.total()
        assert row["n_best"] == sum(times for pair, times in links.items() if held[pair] == best[pair[0]])
        assert row["count_sum"] == sum(times * held[pair] for pair, times in links.items())


def test_alignment_of_no_texts(spark):
    nothing = spark.createDataFrame([], "doc_id long, text string")
    assert count_links(align_tokens(nothing, *FILES)).collect() == []
    missing = spark.createDataFrame([(None, None)], "doc_id long, text string")
    assert [row["n_links"] for row in count_links(align_tokens(missing, *FILES)).collect()] == [0]


def plain_verdict(url, rules):
    host = path = ""
    if url is not None and "://" in url:
        rest = url.split("://", 1)[1]
        end = min((rest.find(sign) for sign in "/?#" if sign in rest), default=len(rest))
        host = "".join(letter.lower() if "A" <= letter <= "Z" else letter for letter in rest[:end])
        path = rest[end:].split("?")[0].split("#")[0]
    fits = [
        (len(own + start), len(own), verdict, own + start)
        for own, start, verdict in rules
        if None not in (own, start, verdict) and own and (host == own or host.endswith("." + own)) and path.startswith(start)
    ]
    return host, path, max(fits)[3] if fits else None, max(fits)[2] if fits else "allow"


def test_addresses_are_judged_like_one_by_one(spark):
    chance = random.Random(8)
    parts = ["net", "example", "org", "a", "A", ".", ".", "/", "/", "en", "e", "?", "#", "é", "\n", ":80", "://"]
    hosts = ["net", "example.net", "a.example.net", "org", "a", "É.org", "example.org"]
    urls = [None, "", "net/", "http://", "http://net", "http://net/", "HTTP://X.NET/en/a", "http://xnet/", "http://.net/", "http://net./", "http://a..net//"]
    urls += ["http://" + "a." * 300 + "net/" + "en/" * 3000, "https://example.net/en/", "https://a@example.net:80/en/"]
    urls += ["x://" + chance.choice(hosts) + "/" * chance.randint(0, 1) + "".join(chance.choices(parts, k=chance.randint(0, 8))) for _ in range(600)]
    urls += ["http://hot.net/en/"] * 200
    rules = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("org", "/e", "block"), ("org", "/e", "allow"), ("a", "", "block")]
    rules += [("Example.org", "//", "block"), (None, "/", "block"), ("", "/", "block"), ("net", None, "block"), ("net", "/en/a", None), ("net", "/", "block")]
    pages = spark.createDataFrame([(at % 700, url, "x", "y") for at, url in enumerate(urls)], "page_id long, url string, digest string, rule_host string")
    given = spark.createDataFrame(rules, "host string, path string, verdict string")
    found = Counter(tuple(row) for row in judge_urls(pages, given).collect())
    lowered = [(own.lower() if own else own, start, verdict) for own, start, verdict in rules]
    assert found == Counter((at % 700, *plain_verdict(url, lowered)) for at, url in enumerate(urls))
    assert {row["verdict"] for row in judge_urls(pages, given.where("false"), otherwise="block").collect()} == {"block"}
    assert judge_urls(pages.where("false"), given).collect() == []


def plain_whitening(rows, copies):
    """Axes, variances and deviations by numpy over all rows at once."""
    x = np.floor(np.array(rows) * 256)
    fit = x if copies else np.unique(x, axis=0)
    n, total = len(fit), fit.sum(0)
    covariance = (fit - total / n).T @ (fit - total / n) / n
    variances, axes = np.linalg.eigh(covariance)
    return n, ((n * x - total) ** 2).sum(1), ((x - total / n) @ axes / np.sqrt(np.abs(variances)))[:, ::-1], variances[::-1] / variances.sum()


@pytest.mark.parametrize("copies", [False, True])
def test_whitening_equals_numpy(spark, copies):
    chance = np.random.default_rng(4)
    vectors = (chance.normal(size=(300, 6)) * [5, 3, 2, 1, 0.5, 0.2]).astype(np.float32).astype(float)
    vectors = np.concatenate([vectors, np.repeat(vectors[:1], 200, axis=0)])
    left_out = [(None, None), (900, None), (901, [1.0, None]), (902, [float("nan")]), (903, [1.0, float("inf")])]
    rows = [(at % 450, vector.tolist()) for at, vector in enumerate(vectors)]
    table = spark.createDataFrame([(*row, 1.0, "x") for row in rows + left_out], "vec_id long, embedding array<float>, n double, key string")
    found = whiten_vectors(table, components=3, count_copies=copies).orderBy("vec_id", "component").collect()
    n, deviation, white, explained = plain_whitening(vectors, copies)
    assert len(found) == 3 * len(vectors)
    assert {row["n"] for row in found} == {n}
    assert max(row["identity_error"] for row in found) < 1e-9
    for component in range(3):
        own = [row for row in found if row["component"] == component + 1]
        np.testing.assert_allclose([row["explained"] for row in own], explained[component])
        order = np.lexsort((np.abs(white[:, component]), [row[0] for row in rows]))
        own.sort(key=lambda row: (row["vec_id"], abs(row["whitened"])))
        assert [row["deviation"] for row in own] == deviation[order].astype(int).tolist()
        sign = np.sign(own[0]["whitened"] * white[order[0], component])
        np.testing.assert_allclose([row["whitened"] * sign for row in own], white[order, component], atol=1e-9)


def test_whitening_of_few_or_odd_vectors(spark):
    def white(*vectors):
        table = spark.createDataFrame([(at, list(vector)) for at, vector in enumerate(vectors)], "vec_id long, embedding array<double>")
        return whiten_vectors(table).orderBy("vec_id").collect()

    assert white() == []
    assert white((1.0, 2.0), (1.0, 2.0)) == []  # no variance
    assert white((), ()) == []
    line = white((1.0, 1.0), (3.0,), (3.0, 0.0))  # one axis with variance; the short one is filled up
    assert [(row["component"], abs(round(row["whitened"], 9)), row["n"]) for row in line] == [(1, 1.0, 2)] * 3
    huge = white((1e17, 0.0), (-1e17, 0.0), (0.0, 0.0))
    assert [row["deviation"] for row in huge][:2] == [None, None]


def test_large_sums_stay_exact(spark):
    table = spark.range(3000).select(F.col("id").alias("vec_id"), F.array(F.col("id") * 1000.0, F.lit(1.0)).alias("embedding"))
    entries = [at * 256000 for at in range(3000)]
    found = {row["vec_id"]: row["deviation"] for row in whiten_vectors(table).collect()}
    assert found == {at: (3000 * entry - sum(entries)) ** 2 if (3000 * entry - sum(entries)) ** 2 < 9.2e18 else None for at, entry in enumerate(entries)}
