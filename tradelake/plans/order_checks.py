"""Sales orders against their invoices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.tables import Tables, one_row_per_key


def order_invoice_reconciliation(order_lines: DataFrame, invoices: DataFrame, invoice_lines: DataFrame) -> DataFrame:
    """Orders and items whose picked quantity differs from the quantity invoiced for them.

    Repeated lines count once and NULL quantities as 0. Lines of missing invoices, and of invoices without
    an order, are left out. Both sides are stacked and summed in one aggregate, so neither is joined to the
    other.
    """
    orders = one_row_per_key(invoices, "invoice_id", "order_id").where(F.col("order_id").isNotNull())
    picked = one_row_per_key(order_lines, "order_line_id", "order_id", "stock_item_id", "picked_quantity").select(
        "order_id", "stock_item_id", F.col("picked_quantity").cast("bigint").alias("picked"), F.lit(0).cast("bigint").alias("invoiced")
    )
    invoiced = one_row_per_key(invoice_lines, "invoice_line_id", "invoice_id", "stock_item_id", "quantity").join(orders, "invoice_id").select(
        "order_id", "stock_item_id", F.lit(0).cast("bigint").alias("picked"), F.col("quantity").cast("bigint").alias("invoiced")
    )
    sums = picked.unionByName(invoiced).groupBy("order_id", "stock_item_id").agg(
        F.coalesce(F.sum("picked"), F.lit(0)).alias("picked_quantity"), F.coalesce(F.sum("invoiced"), F.lit(0)).alias("invoiced_quantity")
    )
    return sums.withColumn("difference", F.col("picked_quantity") - F.col("invoiced_quantity")).where("difference != 0")


def order_invoice_reconciliation_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return order_invoice_reconciliation(t.order_lines, t.invoices, t.invoice_lines)


ORDER_INVOICE_RECONCILIATION_SQL = """
WITH picked AS (
  SELECT order_id, stock_item_id, sum(coalesce(picked_quantity, 0)) AS n
  FROM (SELECT DISTINCT order_line_id, order_id, stock_item_id, picked_quantity FROM order_lines) GROUP BY 1, 2
), invoiced AS (
  SELECT i.order_id, l.stock_item_id, sum(coalesce(l.quantity, 0)) AS n
  FROM (SELECT DISTINCT invoice_line_id, invoice_id, stock_item_id, quantity FROM invoice_lines) l
  JOIN invoices i USING (invoice_id) WHERE i.order_id IS NOT NULL GROUP BY 1, 2
)
SELECT coalesce(p.order_id, v.order_id) AS order_id, coalesce(p.stock_item_id, v.stock_item_id) AS stock_item_id,
       CAST(coalesce(p.n, 0) AS BIGINT) AS picked_quantity, CAST(coalesce(v.n, 0) AS BIGINT) AS invoiced_quantity,
       CAST(coalesce(p.n, 0) - coalesce(v.n, 0) AS BIGINT) AS difference
FROM picked p FULL JOIN invoiced v ON p.order_id = v.order_id AND p.stock_item_id = v.stock_item_id
WHERE coalesce(p.n, 0) <> coalesce(v.n, 0)
"""
