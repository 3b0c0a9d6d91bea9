"""Stock items through time: every version the supplier feed made of them, and the price in force on a date."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradelake.functions.text import text_key
from tradelake.operators.changes import next_state
from tradelake.plans.feed import UPDATED_COLUMNS, latest_items, merge_feed
from tradelake.session import new_location
from tradelake.sources.xml_feed import malformed_parsed, parse_feed, shred_feed, shred_parsed
from tradelake.tables import Tables, one_row_per_key


def stock_item_versions(stock_items: DataFrame, merged_items: DataFrame, shredded: DataFrame) -> DataFrame:
    """One row per stock item and version, with the time from which and until which it was valid.

    ``merged_items`` are the stock items after the whole feed, so items that it brought have their ids. An item
    known before starts with its values in ``stock_items``, valid from no stated time. Of an item's changes received at
    one time the last counts, and a change that alters no value starts no version.
    """
    values = F.struct(*UPDATED_COLUMNS)
    changes = (
        shredded.where("stock_item_name IS NOT NULL")
        .groupBy(text_key(F.col("stock_item_name")).alias("name_key"), "received_at")
        .agg(F.max_by(values, F.struct("feed_id", "item_position")).alias("state"))
    )
    items = merged_items.select("stock_item_id", "stock_item_name", text_key(F.col("stock_item_name")).alias("name_key"))
    never = F.lit(None).cast(shredded.schema["received_at"].dataType)
    first = stock_items.select("stock_item_id", "stock_item_name", never.alias("valid_from"), values.alias("state"))
    later = items.join(changes, "name_key").select("stock_item_id", "stock_item_name", F.col("received_at").alias("valid_from"), "state")
    by_time = Window.partitionBy("stock_item_id").orderBy(F.col("valid_from").asc_nulls_first())
    # the first row of an item has no state before it, and a state is never NULL itself
    begun = first.unionByName(later).withColumn("before", F.lag("state").over(by_time)).where(~F.col("state").eqNullSafe(F.col("before")))
    return begun.select(
        "stock_item_id",
        F.row_number().over(by_time).alias("version"),
        "stock_item_name",
        "valid_from",
        F.lead("valid_from").over(by_time).alias("valid_to"),
        "state.*",
    )


def stock_item_history(spark: SparkSession, stock_items: DataFrame, item_feed: DataFrame, out_dir: str) -> DataFrame:
    """Set malformed feed files aside and write the history of all stock items; each file is parsed once."""
    parsed = parse_feed(item_feed).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        malformed_parsed(parsed).write.parquet(f"{out_dir}/quarantine")
        shred_parsed(parsed).write.parquet(f"{out_dir}/changes")
    finally:
        parsed.unpersist()
    changes = spark.read.parquet(f"{out_dir}/changes")
    next_state(merge_feed(stock_items, latest_items(changes))).select("stock_item_id", "stock_item_name").write.parquet(f"{out_dir}/items")
    versions = stock_item_versions(stock_items, spark.read.parquet(f"{out_dir}/items"), changes)
    versions.write.parquet(f"{out_dir}/history")
    return spark.read.parquet(f"{out_dir}/history")


def stock_item_history_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return stock_item_history(spark, t.stock_items, t.item_feed, new_location(spark, "stock_item_history"))


def list_prices(stock_items: DataFrame, shredded: DataFrame) -> DataFrame:
    """(stock_item_id, day, price): each item's list price from the start of a day on.

    A change counts from the day after its receipt; of one day's changes the last counts. The price in
    ``stock_items`` has no day.
    """
    last = F.max_by(F.struct(F.col("unit_price").alias("list_price")), F.struct("received_at", "feed_id", "item_position"))
    changes = (
        shredded.where("stock_item_name IS NOT NULL")
        .groupBy(text_key(F.col("stock_item_name")).alias("name_key"), F.date_add(F.to_date("received_at"), 1).alias("day"))
        .agg(last.alias("price"))
    )
    items = stock_items.select("stock_item_id", text_key(F.col("stock_item_name")).alias("name_key"))
    first = stock_items.select("stock_item_id", F.lit(None).cast("date").alias("day"), F.struct(F.col("unit_price").alias("list_price")).alias("price"))
    return first.unionByName(items.join(changes, "name_key").select("stock_item_id", "day", "price"))


def invoice_price_check(invoices: DataFrame, invoice_lines: DataFrame, stock_items: DataFrame, shredded: DataFrame) -> DataFrame:
    """Each invoice line's price against the list price on the invoice date, and the money between them.

    Prices are looked up once for each item and date that occur together, then joined to the lines by equality:
    an item that fills a third of all lines has no more such dates than the calendar, and lines are never
    compared with all versions of a price. The first pass over the lines reads two columns.
    """
    dates = invoices.select("invoice_id", "invoice_date")
    asked = invoice_lines.select("invoice_id", "stock_item_id").join(dates, "invoice_id").select("stock_item_id", F.col("invoice_date").alias("day")).distinct()
    no_price = F.lit(None).cast(f"struct<list_price:{stock_items.schema['unit_price'].dataType.simpleString()}>")
    # on equal days the change comes before the question
    until_day = Window.partitionBy("stock_item_id").orderBy(F.col("day").asc_nulls_first(), "asked").rowsBetween(Window.unboundedPreceding, 0)
    known = list_prices(stock_items, shredded).withColumn("asked", F.lit(False)).unionByName(
        asked.select("stock_item_id", "day", no_price.alias("price"), F.lit(True).alias("asked"))
    )
    found = known.withColumn("price", F.last("price", ignorenulls=True).over(until_day)).where("asked").select(
        "stock_item_id", F.col("day").alias("invoice_date"), "price.list_price"
    )
    lines = one_row_per_key(invoice_lines, "invoice_line_id", "invoice_id", "stock_item_id", "quantity", "unit_price")
    gap = F.col("quantity").cast("decimal(10,0)") * (F.col("unit_price") - F.col("list_price"))
    return lines.join(dates, "invoice_id").join(found, ["stock_item_id", "invoice_date"], "left").select(
        "invoice_line_id", "stock_item_id", "invoice_date", "unit_price", "list_price", gap.cast("decimal(28,2)").alias("price_gap")
    )


def invoice_price_check_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return invoice_price_check(t.invoices, t.invoice_lines, t.stock_items, shred_feed(t.item_feed))
