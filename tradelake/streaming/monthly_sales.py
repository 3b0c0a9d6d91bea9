"""Monthly sales kept current from invoice lines arriving as a stream.

Each micro-batch sums its lines per invoice, looks up only the invoices near their ids, and adds exact price and
extended-price sums in cents and the price count to those of the batch before, one row per (year, month) of the
invoice date. Lines of unknown invoices drop out. There is no watermark: a line edited months later still counts for
its invoice's month. Each micro-batch publishes the whole monthly table, including months whose invoices have no
lines yet, to a folder named by the batch id; a replayed batch starts from the same earlier sums and rewrites the
same folders, so a restart from the checkpoint neither loses nor double counts a line.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.functions.money import from_units, to_units, units_sum
from tradelake.streaming.commits import latest_commit, record_commit
from tradelake.tables import INVOICE_LINES_SCHEMA

BATCH_PREFIX = "batch="
MONTH = ["sale_year", "sale_month"]
SUMS = ["price_cents", "price_count", "extended_cents"]


def near_ids(frame: DataFrame, column: str, ranges: int = 64) -> Column:
    """A condition on ``column`` that holds for all ids of ``frame`` and for few others.

    It names up to ``ranges`` ranges of ids, so a file scan can skip what lies between them, and a few old ids
    among new ones don't widen it to all. The ids are whole numbers; missing ones are left out.
    """
    own = F.col(column)
    least, most = frame.agg(F.min(column), F.max(column)).first()
    if least is None:
        return F.lit(False)
    width = (most - least) // ranges + 1
    found = frame.where(own.isNotNull()).groupBy(F.floor((own - least) / width)).agg(F.min(column), F.max(column)).collect()
    return reduce(Column.__or__, [own.between(low, high) for _, low, high in found])


def _sums_path(result_dir: str, batch_id: int) -> str:
    return f"{result_dir}/_sums/{BATCH_PREFIX}{batch_id:012d}"


def _monthly_result(state: DataFrame, months: DataFrame) -> DataFrame:
    return months.join(state, MONTH, "left").select(
        "sale_year",
        "sale_month",
        F.try_divide(from_units(F.col("price_cents")).cast("double"), F.col("price_count").cast("double")).alias("avg_unit_price"),
        from_units(F.col("extended_cents")).alias("total_extended_price"),
    )


def start_monthly_sales_stream(
    spark: SparkSession,
    lines_source: str,
    invoices: DataFrame,
    result_dir: str,
    checkpoint_dir: str,
    files_per_batch: int = 1,
    available_now: bool = True,
):
    """Start the stream over Parquet files of invoice lines in ``lines_source``; returns the query."""
    inv = invoices.select(
        "invoice_id", F.year("invoice_date").alias("sale_year"), F.month("invoice_date").alias("sale_month")
    )
    months = inv.select(*MONTH).distinct().checkpoint(eager=True)
    lines = (
        spark.readStream.schema(INVOICE_LINES_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(lines_source)
        .select("invoice_id", "unit_price", "extended_price")
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        by_invoice = batch.groupBy("invoice_id").agg(
            F.sum(to_units(F.col("unit_price"))).alias("price_cents"),
            F.count("unit_price").alias("price_count"),
            F.sum(to_units(F.col("extended_price"))).alias("extended_cents"),
        )
        by_invoice = by_invoice.persist(StorageLevel.MEMORY_AND_DISK)
        sums = by_invoice.join(inv.where(near_ids(by_invoice, "invoice_id")), "invoice_id").select(*MONTH, *SUMS)
        if batch_id > 0:
            sums = sums.unionByName(batch.sparkSession.read.parquet(_sums_path(result_dir, batch_id - 1)))
        totals = sums.groupBy(*MONTH).agg(
            units_sum(F.col("price_cents")).cast("decimal(20,0)").alias("price_cents"),
            F.sum("price_count").alias("price_count"),
            units_sum(F.col("extended_cents")).cast("decimal(20,0)").alias("extended_cents"),
        )
        totals.write.mode("overwrite").parquet(_sums_path(result_dir, batch_id))
        by_invoice.unpersist()
        current = batch.sparkSession.read.parquet(_sums_path(result_dir, batch_id))
        _monthly_result(current, months).write.mode("overwrite").parquet(f"{result_dir}/{BATCH_PREFIX}{batch_id:012d}")
        record_commit(batch.sparkSession, result_dir, batch_id)

    writer = lines.writeStream.foreachBatch(publish).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def latest_result(spark: SparkSession, result_dir: str) -> DataFrame:
    """The monthly table published by the newest completed batch."""
    found = latest_commit(spark, result_dir)
    return spark.read.parquet(f"{result_dir}/{BATCH_PREFIX}{found:012d}")


def monthly_sales_stream(
    spark: SparkSession, lines_source: str, invoices: DataFrame, out_dir: str, files_per_batch: int = 1
) -> DataFrame:
    """Process every available line file (in arrival order) and return the current monthly table."""
    query = start_monthly_sales_stream(
        spark, lines_source, invoices, f"{out_dir}/result", f"{out_dir}/checkpoint", files_per_batch
    )
    query.awaitTermination()
    return latest_result(spark, f"{out_dir}/result")
