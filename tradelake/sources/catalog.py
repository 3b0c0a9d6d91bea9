"""Catalog tables: register stored tables under database names, resolve one-, two- and three-part
names, and create the hotel database with its typed tables.

Tables are external Parquet tables over existing folders, or managed tables under a database
location chosen by the caller; nothing is copied to register a table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def register_table(spark: SparkSession, database: str, table: str, path: str, location: str) -> str:
    """Register the Parquet folder ``path`` as ``database.table`` (creating the database at ``location``)."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote(database)} LOCATION '{location}'")
    name = f"{quote(database)}.{quote(table)}"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} USING parquet LOCATION '{path}'")
    # an existing registration is pointed at the given folder (metadata only; no files move)
    spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
    spark.sql(f"REFRESH TABLE {name}")
    return f"{database}.{table}"


def read_by_name(spark: SparkSession, name: str) -> DataFrame:
    """Read a table by a one-, two- or three-part name against the current catalog and database.

    An unknown name raises an analysis error.
    """
    return spark.table(name)


def read_in_database(spark: SparkSession, name: str, database: str, catalog: str = "spark_catalog") -> DataFrame:
    """Resolve ``name`` with ``catalog.database`` as the current namespace, then restore the old one."""
    old_catalog, old_database = spark.catalog.currentCatalog(), spark.catalog.currentDatabase()
    try:
        spark.catalog.setCurrentCatalog(catalog)
        spark.catalog.setCurrentDatabase(database)
        return read_by_name(spark, name)
    finally:
        spark.catalog.setCurrentCatalog(old_catalog)
        spark.catalog.setCurrentDatabase(old_database)


# Hotel tables: declared types, NOT NULL columns and defaults. Keys, uniqueness, references and
# checks are enforced by the contract jobs (Parquet tables do not enforce them) and are recorded as
# table properties.
HOTEL_DDL = {
    "employees": (
        "employee_id BIGINT NOT NULL, fio STRING NOT NULL, job_title STRING",
        {"primary_key": "employee_id", "max_length": "fio:100,job_title:50"},
    ),
    "services": (
        "service_id BIGINT NOT NULL, name_of_service STRING NOT NULL, is_extra_service BOOLEAN",
        {"primary_key": "service_id", "max_length": "name_of_service:100"},
    ),
    "guests": (
        "guest_id BIGINT NOT NULL, fio STRING NOT NULL, email STRING, phone STRING",
        {"primary_key": "guest_id", "max_length": "fio:100,email:100,phone:50"},
    ),
    "rooms": (
        "room_id BIGINT NOT NULL, number STRING NOT NULL, category STRING NOT NULL DEFAULT 'Первая категория', "
        "employee_id BIGINT NOT NULL, floor INT, beds INT",
        {
            "primary_key": "room_id",
            "unique": "number",
            "max_length": "number:100,category:20",
            "foreign_keys": "employee_id->employees.employee_id",
        },
    ),
    "tariffs": (
        "tariff_id BIGINT NOT NULL, price DECIMAL(19,4) NOT NULL, begin_date DATE DEFAULT current_date(), "
        "end_date DATE, service_id BIGINT NOT NULL",
        {"primary_key": "tariff_id", "foreign_keys": "service_id->services.service_id"},
    ),
    "bookings": (
        "booking_id BIGINT NOT NULL, create_date DATE, begin_date DATE, end_date DATE, guest_id BIGINT NOT NULL, "
        "room_id BIGINT NOT NULL, service_id BIGINT NOT NULL",
        {
            "primary_key": "booking_id",
            "foreign_keys": "guest_id->guests.guest_id,room_id->rooms.room_id,service_id->services.service_id",
            "check": "create_date <= begin_date",
        },
    ),
    "booking_services": (
        "booking_service_id BIGINT NOT NULL, booking_id BIGINT NOT NULL, service_id BIGINT NOT NULL",
        {
            "primary_key": "booking_service_id",
            "foreign_keys": "booking_id->bookings.booking_id,service_id->services.service_id",
            "check": "service_id IS NOT NULL",
        },
    ),
}


def create_hotel_tables(spark: SparkSession, database: str, location: str) -> list[str]:
    """Create the hotel database and its seven typed tables (Parquet, with defaults and properties)."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote(database)} LOCATION '{location}'")
    names = []
    for table, (columns, props) in HOTEL_DDL.items():
        properties = ", ".join(f"'contract.{k}' = '{v}'" for k, v in props.items())
        spark.sql(
            f"CREATE TABLE {quote(database)}.{quote(table)} ({columns}) USING parquet TBLPROPERTIES ({properties})"
        )
        names.append(f"{database}.{table}")
    return names
