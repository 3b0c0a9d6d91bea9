"""Calendar labels of invoice dates, as used by the monthly and quarterly reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.functions.dates import date_text, month_name, month_start, month_text, year_third
from tradelake.tables import Tables


def invoice_date_labels(invoices: DataFrame) -> DataFrame:
    """Year, quarter, month, day, month name, third of year, texts and month start of each invoice."""
    d = F.col("invoice_date")
    return invoices.select(
        "invoice_id",
        F.year(d).alias("sale_year"),
        F.quarter(d).alias("sale_quarter"),
        F.month(d).alias("sale_month"),
        F.dayofmonth(d).alias("sale_day"),
        month_name(d).alias("month_name"),
        year_third(d).alias("year_third"),
        date_text(d).alias("date_text"),
        month_text(d).alias("month_text"),
        month_start(d).alias("month_start"),
    )


INVOICE_DATE_LABELS_SQL = """
SELECT invoice_id, year(invoice_date) AS sale_year, quarter(invoice_date) AS sale_quarter,
       month(invoice_date) AS sale_month, day(invoice_date) AS sale_day, strftime(invoice_date, '%B') AS month_name,
       CASE WHEN invoice_date IS NULL THEN 0 WHEN month(invoice_date) <= 4 THEN 1
            WHEN month(invoice_date) <= 8 THEN 2 ELSE 3 END AS year_third,
       strftime(invoice_date, '%d.%m.%Y') AS date_text, strftime(invoice_date, '%Y%m') AS month_text,
       date_trunc('month', invoice_date)::DATE AS month_start
FROM invoices
"""


def invoice_date_labels_job(spark: SparkSession, folder: str) -> DataFrame:
    return invoice_date_labels(Tables(spark, folder).invoices)
