"""How stock items sell: the stock needed until a new delivery, and which items are bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradelake.session import work_dir
from tradelake.tables import Tables, one_row_per_key


def stock_peak_demand(stock_items: DataFrame, invoices: DataFrame, invoice_lines: DataFrame) -> DataFrame:
    """Per stock item, the most units sold within its lead time, and the first date that completes them.

    A sale counts from its day until the lead time is over: it adds its quantity on that day and takes it
    away again after the lead time. The running sum of these steps is the demand of the run that ends on a
    day, so no row is copied for each day of a run. Steps are first added up per item and day, which leaves
    the running sum at most two rows per item and calendar day, however often an item sells.
    Credit notes, lines without an invoice and quantities below 1 do not count; a lead time below 1 counts as 1.
    """
    sales = invoices.where(~F.coalesce("is_credit_note", F.lit(False))).select("invoice_id", "invoice_date")
    lines = one_row_per_key(invoice_lines.where("quantity >= 1"), "invoice_line_id", "invoice_id", "stock_item_id", "quantity")
    daily = lines.join(sales, "invoice_id").groupBy("stock_item_id", "invoice_date").agg(F.sum("quantity").alias("units"))
    leads = stock_items.select("stock_item_id", F.greatest("lead_time_days", F.lit(1)).cast("bigint").alias("lead"))
    day = F.unix_date("invoice_date").cast("bigint")
    steps = daily.join(leads, "stock_item_id").select(
        "stock_item_id",
        F.inline(
            F.array(
                F.struct(day.alias("day"), F.col("units").alias("step")),
                F.struct((day + F.col("lead")).alias("day"), (-F.col("units")).alias("step")),
            )
        ),
    )
    until_day = Window.partitionBy("stock_item_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    runs = steps.groupBy("stock_item_id", "day").agg(F.sum("step").alias("step")).withColumn("units", F.sum("step").over(until_day))
    peaks = runs.groupBy("stock_item_id").agg(F.max(F.struct("units", (-F.col("day")).alias("earliest"))).alias("peak"))
    return stock_items.select("stock_item_id", "lead_time_days").join(peaks, "stock_item_id", "left").select(
        "stock_item_id",
        "lead_time_days",
        F.coalesce("peak.units", F.lit(0)).cast("bigint").alias("peak_quantity"),
        F.date_from_unix_date((-F.col("peak.earliest")).cast("int")).alias("peak_date"),
    )


def stock_peak_demand_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return stock_peak_demand(t.stock_items, t.invoices, t.invoice_lines)


STOCK_PEAK_DEMAND_SQL = """
WITH lines AS (SELECT DISTINCT invoice_line_id, invoice_id, stock_item_id, quantity FROM invoice_lines WHERE quantity >= 1),
daily AS (
  SELECT l.stock_item_id, i.invoice_date AS d, sum(l.quantity) AS units
  FROM lines l JOIN invoices i USING (invoice_id) WHERE NOT coalesce(i.is_credit_note, false) GROUP BY 1, 2
), runs AS (
  SELECT s.stock_item_id, b.d, sum(a.units) AS units
  FROM stock_items s JOIN daily b USING (stock_item_id)
  JOIN daily a ON a.stock_item_id = b.stock_item_id AND a.d <= b.d AND a.d > b.d - greatest(s.lead_time_days, 1)
  GROUP BY 1, 2
), peaks AS (SELECT *, row_number() OVER (PARTITION BY stock_item_id ORDER BY units DESC, d) AS place FROM runs)
SELECT s.stock_item_id, s.lead_time_days, CAST(coalesce(p.units, 0) AS BIGINT) AS peak_quantity, p.d AS peak_date
FROM stock_items s LEFT JOIN peaks p ON p.stock_item_id = s.stock_item_id AND p.place = 1
"""


def items_bought_together(invoices: DataFrame, invoice_lines: DataFrame) -> DataFrame:
    """Every pair of stock items that share an invoice, with the number of such invoices and the lift.

    The lift tells how many times more often the two meet than if each were bought by chance. Invoices are
    first reduced to their different items, which are written once, as pairs and both counts read them.
    Pairing is a join of invoices with themselves, so an invoice of very many items is split over tasks and
    never held in memory; pairs are counted before they are shuffled.
    """
    baskets = invoice_lines.select("invoice_id", "stock_item_id").distinct().join(invoices.select("invoice_id"), "invoice_id", "left_semi")
    work_dir(invoices.sparkSession)
    baskets = baskets.checkpoint(eager=True)
    a = baskets.withColumnRenamed("stock_item_id", "item_a")
    b = baskets.withColumnRenamed("stock_item_id", "item_b")
    pairs = a.join(b, "invoice_id").where("item_a < item_b").groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("invoice_count"))
    sold = baskets.groupBy("stock_item_id").agg(F.count(F.lit(1)).cast("double").alias("n"))
    all_invoices = baskets.agg(F.count_distinct("invoice_id")).scalar()
    return (
        pairs.join(sold.select(F.col("stock_item_id").alias("item_a"), F.col("n").alias("n_a")), "item_a")
        .join(sold.select(F.col("stock_item_id").alias("item_b"), F.col("n").alias("n_b")), "item_b")
        .select("item_a", "item_b", "invoice_count", (F.col("invoice_count") * all_invoices.cast("double") / (F.col("n_a") * F.col("n_b"))).alias("lift"))
    )


def items_bought_together_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return items_bought_together(t.invoices, t.invoice_lines)


ITEMS_BOUGHT_TOGETHER_SQL = """
WITH baskets AS (SELECT DISTINCT invoice_id, stock_item_id FROM invoice_lines WHERE invoice_id IN (SELECT invoice_id FROM invoices)),
sold AS (SELECT stock_item_id, count(*) AS n FROM baskets GROUP BY 1),
pairs AS (
  SELECT a.stock_item_id AS item_a, b.stock_item_id AS item_b, count(*) AS invoice_count
  FROM baskets a JOIN baskets b ON a.invoice_id = b.invoice_id AND a.stock_item_id < b.stock_item_id GROUP BY 1, 2
)
SELECT item_a, item_b, invoice_count,
       CAST(invoice_count AS DOUBLE) * (SELECT count(DISTINCT invoice_id) FROM baskets) / (CAST(x.n AS DOUBLE) * y.n) AS lift
FROM pairs JOIN sold x ON x.stock_item_id = item_a JOIN sold y ON y.stock_item_id = item_b
"""
