"""A stored table of word lists and inserts into it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tradelake.operators.changes import insert_values, write_snapshot

MAX_LENGTH = 255


class TextTooLong(ValueError):
    """A text to insert does not fit its column."""


def insert_word_lists(spark: SparkSession, table: str, texts: Sequence[str], out_dir: str) -> DataFrame:
    """Write the table at ``table`` (one column, ``data``) with the texts added to ``out_dir`` and return it.

    Each text becomes a row of its own, marked 'INSERT' in ``action``. One text above 255 characters refuses
    them all; nothing is written then.
    """
    long = [text for text in texts if text is not None and len(text) > MAX_LENGTH]
    if long:
        raise TextTooLong(f"{len(long)} texts have more than {MAX_LENGTH} characters")
    return write_snapshot(insert_values(spark.read.parquet(table), [(text,) for text in texts], ["data"]), out_dir)
