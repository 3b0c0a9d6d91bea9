"""From raw documents to packed training sequences.

Each stage takes (spark, documents, data folder) and returns the documents it keeps; the last returns the
pieces of the packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.llm import toxicity
from tradelake.llm.common import ROW, numbered, stored
from tradelake.llm.decontamination import drop_matches
from tradelake.llm.packing import pack_documents
from tradelake.llm.passages import drop_repeated_passages
from tradelake.llm.queries import vocabulary
from tradelake.llm.simhash import simhash_groups
from tradelake.session import new_location
from tradelake.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are not toxic."""
    return toxicity.drop_toxic(docs, read_table(spark, sf_dir, "labels"))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: that of the smallest id.

    The numbers of the others are written, so Spark sends them to the documents where they are few.
    """
    rows = numbered(docs)
    order = F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", ROW)
    groups = simhash_groups(rows.select(order.alias("order"), "text"), id_col="order")
    copies = groups.where("order <> component_id").select(F.col(f"order.{ROW}").alias("__copy"))
    return rows.join(stored(copies, "copies"), F.col(ROW) == F.col("__copy"), "left_anti").drop(ROW)


def drop_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, each passage that several share left in one of them; ``n_chars`` follows the text."""
    return drop_repeated_passages(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return drop_matches(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' tokens in training sequences."""
    return pack_documents(docs, vocabulary("word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_copies),
    ("shared passages", drop_passages),
    ("benchmark leaks", drop_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder, each written as Parquet and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        place = new_location(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(place)
        docs = spark.read.parquet(place)
    return docs
