"""Customer bulk copy: export to delimited files, clone the table's schema, load the files back,
and read tables by catalog name."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tradelake.session import new_location
from tradelake.sources.catalog import quote, read_in_database, register_table
from tradelake.sources.delimited import read_delimited, write_delimited
from tradelake.tables import Tables, table_path

SALES_DATABASE = "sales"


def clone_schema(spark: SparkSession, source: DataFrame, name: str, location: str) -> DataFrame:
    """Create an empty Parquet table ``name`` at ``location`` with exactly the source's columns."""
    spark.catalog.createTable(name, path=location, source="parquet", schema=source.schema)
    return spark.table(name)


def load_delimited_into(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Parse delimited files with the table's schema and append them to the table."""
    target = spark.table(table)
    rows = read_delimited(spark, path, target.schema)
    rows.write.mode("append").insertInto(table)
    spark.catalog.refreshTable(table)
    return spark.table(table)


def customer_bulk_copy(spark: SparkSession, customers: DataFrame, work: str) -> DataFrame:
    """Export customers to delimited files, clone the table, import the files into the clone."""
    files = f"{work}/files"
    write_delimited(customers, files)
    name = f"{SALES_DATABASE}.customers_copy_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote(SALES_DATABASE)} LOCATION '{work}/sales_db'")
    clone_schema(spark, customers, name, f"{work}/clone")
    return load_delimited_into(spark, files, name)


def customer_bulk_copy_job(spark: SparkSession, folder: str) -> DataFrame:
    return customer_bulk_copy(spark, Tables(spark, folder).customers, new_location(spark, "customer_bulk_copy"))


def customer_delimited_export(spark: SparkSession, customers: DataFrame, path: str) -> DataFrame:
    """Write customers as delimited files under ``path``; return the files read back with the schema."""
    write_delimited(customers, path)
    return read_delimited(spark, path, customers.schema)


def customer_delimited_export_job(spark: SparkSession, folder: str) -> DataFrame:
    customers = Tables(spark, folder).customers
    return customer_delimited_export(spark, customers, new_location(spark, "customer_delimited"))


def customer_schema_clone_job(spark: SparkSession, folder: str) -> DataFrame:
    customers = Tables(spark, folder).customers
    work = new_location(spark, "customer_clone")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote(SALES_DATABASE)} LOCATION '{work}/sales_db'")
    name = f"{SALES_DATABASE}.customers_clone_{uuid.uuid4().hex[:12]}"
    return clone_schema(spark, customers, name, f"{work}/clone")


def catalog_table_read(spark: SparkSession, folder: str, name: str = "customers") -> DataFrame:
    """Register the customer table as ``sales.customers`` and read it back by ``name``.

    ``name`` may be ``customers``, ``sales.customers`` or ``spark_catalog.sales.customers``; the
    current catalog and database are set to ``spark_catalog.sales`` first.
    """
    work = new_location(spark, "catalog")
    register_table(spark, SALES_DATABASE, "customers", table_path(folder, "customers"), f"{work}/sales_db")
    return read_in_database(spark, name, SALES_DATABASE, "spark_catalog")


def catalog_table_read_job(spark: SparkSession, folder: str) -> DataFrame:
    """Customer keys and names read through the three-part name."""
    return catalog_table_read(spark, folder, "spark_catalog.sales.customers").select("customer_id", "customer_name")


CUSTOMERS_AS_STORED_SQL = "SELECT * FROM customers"
CUSTOMER_SCHEMA_CLONE_SQL = "SELECT * FROM customers WHERE false"
CATALOG_TABLE_READ_SQL = "SELECT customer_id, customer_name FROM customers"
