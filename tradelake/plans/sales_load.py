"""Loading and enriching sales: the clean invoice-line snapshot and invoices with their names."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.session import new_location
from tradelake.sources.files import storage_of
from tradelake.tables import INVOICE_LINES_SCHEMA, Tables, codes_of_type, customers_once, table_path


class SchemaMismatch(ValueError):
    """Stored files do not carry the declared schema."""


def column_names(spark: SparkSession, path: str) -> DataFrame:
    """(file, columns) of the Parquet files under a path, read by tasks from the files' footers alone."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            files = batch.column(0).to_pylist()
            columns = []
            for file in files:
                storage, place = storage_of(file)
                with storage.open_input_file(place) as source:
                    columns.append(pq.read_schema(source).names)
            yield pa.RecordBatch.from_arrays([pa.array(files, pa.string()), pa.array(columns, pa.list_(pa.string()))], ["file", "columns"])

    return spark.read.format("binaryFile").load(path).select("path").mapInArrow(read, "file string, columns array<string>")


def read_declared(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read Parquet files with a declared schema; a file with other column names or types fails the read.

    Merging the schemas of all files shows further columns, and fails on other types. A column that a file lacks
    would read as NULL, so each file's own column names are checked too. Both read footers, no rows.
    """
    declared = spark.createDataFrame([], schema).schema
    found = spark.read.option("mergeSchema", True).parquet(path).schema
    mismatched = [f.name for f in declared.fields if f.name not in found.fieldNames() or found[f.name].dataType != f.dataType]
    if mismatched or len(found.fields) != len(declared.fields):
        raise SchemaMismatch(f"files at {path} do not match the declared schema: {mismatched or found.simpleString()}")
    missing = F.array_except(F.array(*map(F.lit, declared.names)), "columns")
    lacking = column_names(spark, path).select("file", missing.alias("missing")).where(F.size("missing") > 0).first()
    if lacking:
        raise SchemaMismatch(f"{lacking.file} lacks the columns {sorted(lacking.missing)}")
    return spark.read.schema(declared).parquet(path)


def classify_lines(invoices: DataFrame, lines: DataFrame) -> DataFrame:
    """Collapse exact repeats and mark each distinct line row: loaded, conflicting id or orphan.

    One aggregate per line id gathers its distinct row versions (so collapsing repeats and finding
    conflicting ids share a single shuffle); more than one version marks them all as conflicting.
    Adds ``invoice_month`` (from the invoice) and ``problem`` (NULL for lines to load).
    """
    cols = lines.columns
    versions = lines.groupBy("invoice_line_id").agg(F.collect_set(F.struct(*cols)).alias("versions"))
    distinct = versions.select(
        F.explode("versions").alias("row"), (F.size("versions") > F.lit(1)).alias("__conflict")
    ).select(*[F.col(f"row.{c}").alias(c) for c in cols], "__conflict")
    months = invoices.select("invoice_id", F.date_format("invoice_date", "yyyy-MM").alias("invoice_month"), F.lit(True).alias("__known"))
    return (
        distinct.join(months, "invoice_id", "left")
        .withColumn(
            "problem",
            F.when(F.col("__conflict"), F.lit("conflicting_line_id")).when(F.col("__known").isNull(), F.lit("missing_invoice")),
        )
        .drop("__conflict", "__known")
    )


def sales_snapshot_load(spark: SparkSession, invoices: DataFrame, lines_path: str, out_dir: str) -> DataFrame:
    """Load invoice lines into a clean table laid out by invoice month; quarantine the rest.

    Returns the loaded lines, one per invoice line id, read back from the clean table.
    """
    lines = read_declared(spark, lines_path, INVOICE_LINES_SCHEMA)
    marked = classify_lines(invoices, lines)
    marked.write.parquet(f"{out_dir}/_classified")
    stored = spark.read.parquet(f"{out_dir}/_classified")
    stored.where(F.col("problem").isNotNull()).drop("invoice_month").write.parquet(f"{out_dir}/quarantine")
    clean = stored.where(F.col("problem").isNull()).drop("problem")
    # range partitioning splits a month holding many lines over several writers
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    clean.repartitionByRange(n, "invoice_month", "invoice_line_id").write.partitionBy("invoice_month").parquet(
        f"{out_dir}/invoice_lines"
    )
    return spark.read.parquet(f"{out_dir}/invoice_lines").select(*lines.columns)


def sales_snapshot_load_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return sales_snapshot_load(spark, t.invoices, table_path(folder, "invoice_lines"), new_location(spark, "sales_snapshot"))


SALES_SNAPSHOT_LOAD_SQL = """
WITH d AS (SELECT DISTINCT * FROM invoice_lines),
c AS (SELECT invoice_line_id FROM d GROUP BY 1 HAVING count(*) > 1)
SELECT * FROM d
WHERE invoice_line_id NOT IN (SELECT invoice_line_id FROM c) AND invoice_id IN (SELECT invoice_id FROM invoices)
"""


def invoice_enriched(
    invoices: DataFrame, customers: DataFrame, people: DataFrame, ref_codes: DataFrame
) -> DataFrame:
    """Each invoice with customer, bill-to customer, salesperson and delivery method names.

    Adaptive execution splits the partition of a customer that holds a large share of the invoices.
    """
    names = customers_once(customers, "customer_id", "customer_name")
    inv = invoices.select("invoice_id", "invoice_date", "customer_id", "bill_to_customer_id", "salesperson_person_id", "delivery_method_id")
    payers = names.select(F.col("customer_id").alias("bill_to_customer_id"), F.col("customer_name").alias("bill_to_name"))
    sales = people.select(F.col("person_id").alias("salesperson_person_id"), F.col("full_name").alias("salesperson_name"))
    methods = codes_of_type(ref_codes, "delivery_method").select(
        F.col("code_id").alias("delivery_method_id"), F.col("name").alias("delivery_method")
    )
    return (
        inv.join(names, "customer_id", "left")
        .join(payers, "bill_to_customer_id", "left")
        .join(sales, "salesperson_person_id", "left")
        .join(methods, "delivery_method_id", "left")
        .select("invoice_id", "invoice_date", "customer_name", "bill_to_name", "salesperson_name", "delivery_method")
    )


def invoice_enriched_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return invoice_enriched(t.invoices, t.customers, t.people, t.ref_codes)


INVOICE_ENRICHED_SQL = """
WITH cust AS (SELECT DISTINCT customer_id, customer_name FROM customers)
SELECT i.invoice_id, i.invoice_date, c.customer_name, b.customer_name AS bill_to_name, p.full_name AS salesperson_name,
       m.name AS delivery_method
FROM invoices i
LEFT JOIN cust c ON c.customer_id = i.customer_id
LEFT JOIN cust b ON b.customer_id = i.bill_to_customer_id
LEFT JOIN people p ON p.person_id = i.salesperson_person_id
LEFT JOIN ref_codes m ON m.code_type = 'delivery_method' AND m.code_id = i.delivery_method_id
"""
