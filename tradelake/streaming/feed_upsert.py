"""Apply supplier feed files to stock items as they arrive.

Each micro-batch of feed rows is shredded (malformed files go to a quarantine folder), reduced to
the latest item per name, and combined with the winners of all earlier batches (latest receipt,
then feed id, then position wins, so a late file with an older receipt changes nothing it should
not). The next stock item table is the base table merged with all winners, which is exactly the
batch merge over every file seen so far. Winners and tables are written per batch id; a replayed
batch reads the previous batch's winners and rewrites its own folders, so restarts are exact.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.functions.semistructured import FEED_COLUMNS
from tradelake.operators.changes import next_state
from tradelake.plans.feed import merge_feed
from tradelake.functions.text import text_key
from tradelake.sources.xml_feed import malformed_parsed, parse_feed, shred_parsed
from tradelake.streaming.commits import latest_commit, record_commit

FEED_SCHEMA = "feed_id bigint, file_name string, received_at timestamp_ntz, body string"
ORDER_FIELDS = ("received_at", "feed_id", "item_position")

def _winners(items: DataFrame) -> DataFrame:
    best = F.max(F.struct(*ORDER_FIELDS, *FEED_COLUMNS)).alias("w")
    return items.groupBy("__name_key").agg(best).select("__name_key", *[F.col(f"w.{c}").alias(c) for c in (*ORDER_FIELDS, *FEED_COLUMNS)])

def _batch_path(base: str, batch_id: int) -> str:
    return f"{base}/batch={batch_id:012d}"

def start_feed_stream(
    spark: SparkSession,
    feed_source: str,
    stock_items: DataFrame,
    out_dir: str,
    files_per_batch: int = 1,
    available_now: bool = True,
):
    """Start the stream over Parquet files of feed rows in ``feed_source``; returns the query."""
    base_items = stock_items.checkpoint(eager=True)
    winners_dir, tables_dir, quarantine_dir = f"{out_dir}/winners", f"{out_dir}/stock_items", f"{out_dir}/quarantine"

    def apply(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_feed(batch).persist(StorageLevel.MEMORY_AND_DISK)
        malformed_parsed(parsed).write.mode("overwrite").parquet(_batch_path(quarantine_dir, batch_id))
        new = shred_parsed(parsed).where(F.col("stock_item_name").isNotNull()).withColumn(
            "__name_key", text_key(F.col("stock_item_name"))
        )
        previous = _batch_path(winners_dir, batch_id - 1)
        if batch_id > 0:
            new = new.select("__name_key", *ORDER_FIELDS, *FEED_COLUMNS).unionByName(spark.read.parquet(previous))
        _winners(new).write.mode("overwrite").parquet(_batch_path(winners_dir, batch_id))
        parsed.unpersist()
        winners = spark.read.parquet(_batch_path(winners_dir, batch_id)).select("__name_key", *FEED_COLUMNS)
        next_state(merge_feed(base_items, winners)).write.mode("overwrite").parquet(_batch_path(tables_dir, batch_id))
        record_commit(spark, tables_dir, batch_id)

    feed = spark.readStream.schema(FEED_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(feed_source)
    writer = feed.writeStream.foreachBatch(apply).option("checkpointLocation", f"{out_dir}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()

def latest_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """The stock item table written by the newest batch."""
    tables = f"{out_dir}/stock_items"
    return spark.read.parquet(_batch_path(tables, latest_commit(spark, tables)))

def item_feed_stream_upsert(
    spark: SparkSession, feed_source: str, stock_items: DataFrame, out_dir: str, files_per_batch: int = 1
) -> DataFrame:
    """Process every available feed file and return the resulting stock item table."""
    start_feed_stream(spark, feed_source, stock_items, out_dir, files_per_batch).awaitTermination()
    return latest_table(spark, out_dir)

