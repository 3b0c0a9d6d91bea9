"""Completion records for streaming outputs written per micro-batch.

A batch's output folder is written first; only then is its id appended to ``<folder>/_commits``.
Readers take the newest committed id, so they never see a half-written batch, and a replayed batch
simply rewrites its folder and records the same id again.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F


def record_commit(spark: SparkSession, result_dir: str, batch_id: int) -> None:
    """Note that the batch's output is complete (appended after the output is written)."""
    spark.createDataFrame([(batch_id,)], "batch_id long").write.mode("append").parquet(f"{result_dir}/_commits")


def latest_commit(spark: SparkSession, result_dir: str) -> int:
    """Id of the newest batch whose output is complete."""
    return spark.read.parquet(f"{result_dir}/_commits").agg(F.max("batch_id")).first()[0]
