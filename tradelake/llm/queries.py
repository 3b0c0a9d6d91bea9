"""The text operators applied to the tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.llm.decontamination import benchmark_matches
from tradelake.llm.language_id import identify_languages
from tradelake.llm.packing import pack_documents
from tradelake.llm.passages import repeated_passages
from tradelake.llm.quality import score_quality
from tradelake.llm.sharding import shard_documents
from tradelake.llm.simhash import simhash_groups
from tradelake.llm.token_alignment import align_tokens, count_links
from tradelake.llm.token_counts import count_tokens
from tradelake.llm.toxicity import score_toxicity
from tradelake.llm.url_rules import judge_urls
from tradelake.llm.vector_search import top_inner_products
from tradelake.llm.whitening import whiten_vectors
from tradelake.tables import read_table

#: Which parts of the web to take pages from: (host, path, verdict).
URL_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]


def vocabulary(name: str) -> str:
    """A vocabulary file in the folder named by the environment variable TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(parts: int, held_out: int) -> Column:
    """Whether a document is held out: the CRC-32 of its id as text leaves this remainder."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == held_out, F.lit(False))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 16 shards of nearly equal bytes."""
    placed = shard_documents(read_table(spark, folder, "documents"), shards=16)
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    found = identify_languages(read_table(spark, folder, "documents"), learn=~fold(4, 2))
    return found.select("doc_id", fold(4, 2).alias("held_out"), "lang_pred", "score")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, learned from two thirds of the labelled ones."""
    scored = score_toxicity(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"), ~fold(3, 1))
    return scored.select("doc_id", fold(3, 1).alias("held_out"), "score", "predicted")


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of documents that another document has too."""
    return repeated_passages(read_table(spark, folder, "documents"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and byte-level BPE tokens of every document."""
    return count_tokens(read_table(spark, folder, "documents"), vocabulary("byte_bpe_50k.json"))


def document_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences."""
    return pack_documents(read_table(spark, folder, "documents"), vocabulary("word_bpe_49k.json"))


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents."""
    return simhash_groups(read_table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, learned from three quarters of the labelled ones."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    scored = score_quality(docs, labels, ~fold(4, 2), metadata=("n_chars",))
    return scored.select("doc_id", fold(4, 2).alias("held_out"), "score", "predicted")


def document_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that documents hold."""
    return benchmark_matches(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best matches of every twentieth vector among all others."""
    return top_inner_products(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def document_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two vocabularies correspond in every document, with a digest of the groups."""
    docs = read_table(spark, folder, "documents")
    aligned = align_tokens(docs, vocabulary("byte_bpe_50k.json"), vocabulary("piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2(F.col("groups").cast("binary"), 256))
    found = count_links(aligned.withColumn("groups_sha256", digest).drop("groups"))
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the address of each page is allowed."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return judge_urls(read_table(spark, folder, "pages"), rules)


def white_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """All vectors on their four main axes, with unit variance."""
    return whiten_vectors(read_table(spark, folder, "embeddings"))
