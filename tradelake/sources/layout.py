"""Clustered writes: lay rows out so that range reads skip files.

Rows are range-partitioned on the clustering column and a hash of the row (so a month, or a single date,
holding a large share of the rows is spread over several tasks instead of one), sorted within each task, and written into one folder
per month. A read that filters on the month prunes folders; within a folder, sorted files let the
Parquet reader skip row groups by their min/max statistics.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MONTH_COLUMN = "begin_month"


def clustered_write(df: DataFrame, date_column: str, path: str, partitions: int | None = None) -> None:
    """Write ``df`` into one folder per month of ``date_column``, sorted by it; NULL dates in their own folder."""
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    laid_out = (
        df.withColumn(MONTH_COLUMN, F.date_format(F.col(date_column), "yyyy-MM"))
        .repartitionByRange(n, F.col(date_column).asc_nulls_first(), F.xxhash64(*df.columns))
        .sortWithinPartitions(MONTH_COLUMN, date_column)
    )
    laid_out.write.partitionBy(MONTH_COLUMN).mode("errorifexists").parquet(path)


def read_clustered(spark: SparkSession, path: str) -> DataFrame:
    """All rows of a clustered table, without the folder column."""
    return spark.read.parquet(path).drop(MONTH_COLUMN)


def read_date_range(spark: SparkSession, path: str, date_column: str, lo: dt.date, hi: dt.date) -> DataFrame:
    """Rows with ``lo <= date <= hi``, reading only the month folders that can hold them."""
    months = F.col(MONTH_COLUMN).between(F.lit(lo.strftime("%Y-%m")), F.lit(hi.strftime("%Y-%m")))
    rows = spark.read.parquet(path).where(months & F.col(date_column).between(F.lit(lo), F.lit(hi)))
    return rows.drop(MONTH_COLUMN)
