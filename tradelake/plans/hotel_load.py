"""Loading the hotel database so that every stored reference holds."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.plans.hotel import (
    HOTEL_FLAGS_SQL,
    RELATIONS,
    TABLE_KEYS,
    booking_check_rules,
    hotel_column_check,
    hotel_foreign_key_check,
    hotel_primary_key_check,
    hotel_tables,
    hotel_tables_create,
    room_number_unique_check,
)
from tradelake.session import new_location
from tradelake.tables import Tables

LOADED_RELATIONS = [
    *RELATIONS,
    ("booking_services.booking_id", "booking_services", "booking_service_id", "booking_id", "bookings", "booking_id"),
]


class BrokenReference(ValueError):
    """A row to load refers to a row that is not loaded."""


def rule_failures(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, row_key) of rows that break a column, key, room number or booking rule by themselves."""
    bookings = booking_check_rules(tables["bookings"]).select(
        F.when(F.col("rule") == "service_not_null", "booking_services").otherwise("bookings").alias("table_name"), "row_key"
    )
    return (
        hotel_column_check(tables).select("table_name", "row_key")
        .unionByName(hotel_primary_key_check(tables).select("table_name", F.col("key_value").alias("row_key")))
        .unionByName(room_number_unique_check(tables["rooms"]).select(F.lit("rooms").alias("table_name"), F.col("room_id").alias("row_key")))
        .unionByName(bookings)
        .distinct()
    )


def hotel_database_load(spark: SparkSession, tables: dict[str, DataFrame], database: str, out_dir: str) -> DataFrame:
    """Create the hotel database from the rows that keep all rules; return the keys of the others with the cause.

    A row that breaks a rule is set aside for 'rule'; one that refers to a missing row or to one set aside, for
    'reference'. Tables are written in the order of their references, each against the parents already written,
    so a chain of any length falls in one pass. Exact repeats of a row count once. All rows are
    kept under ``<out_dir>/checked/<table>``, by cause. The database is only created once no reference fails.
    """
    once = {name: rows.distinct() for name, rows in tables.items()}
    rule_failures(once).write.parquet(f"{out_dir}/rule_failures")
    failures = spark.read.parquet(f"{out_dir}/rule_failures")

    loaded, aside = {}, []
    for name, key in TABLE_KEYS.items():  # parents stand before the tables that refer to them
        broken = failures.where(F.col("table_name") == name).select(F.col("row_key").alias("__key"), F.lit(True).alias("__broken"))
        rows = once[name].join(broken, F.col(key).eqNullSafe(F.col("__key")), "left").drop("__key")
        held = F.lit(True)
        for i, (_, child, _, column, parent, parent_key) in enumerate(LOADED_RELATIONS):
            if child == name:
                parents = loaded[parent].select(F.col(parent_key).alias(f"__parent_{i}"))
                rows = rows.join(parents, F.col(column) == F.col(f"__parent_{i}"), "left")
                held = held & F.col(f"__parent_{i}").isNotNull()
        cause = F.when(F.col("__broken"), "rule").when(~held, "reference").otherwise("none")
        place = f"{out_dir}/checked/{name}"
        rows.select(*tables[name].columns, cause.alias("cause")).write.partitionBy("cause").parquet(place)
        checked = spark.read.schema(f"{tables[name].schema.toDDL()}, cause string").parquet(place)
        loaded[name] = checked.where("cause = 'none'").drop("cause")
        aside.append(checked.where("cause <> 'none'").select(F.lit(name).alias("table_name"), F.col(key).alias("row_key"), "cause"))

    if not hotel_foreign_key_check(loaded, LOADED_RELATIONS).isEmpty():
        raise BrokenReference(f"rows under {out_dir}/checked refer to rows that are not loaded")
    hotel_tables_create(spark, loaded, database, f"{out_dir}/database")
    found = aside[0]
    for part in aside[1:]:
        found = found.unionByName(part)
    return found.distinct()


def hotel_database_load_job(spark: SparkSession, folder: str) -> DataFrame:
    tables = hotel_tables(Tables(spark, folder))
    return hotel_database_load(spark, tables, f"hotel_{uuid.uuid4().hex[:12]}", new_location(spark, "hotel_load"))


HOTEL_DATABASE_LOAD_SQL = f"""
{HOTEL_FLAGS_SQL},
r_employees AS (SELECT employee_id AS k, employee_id IS NULL OR employee_id IN (SELECT k FROM dup_employees) OR fio IS NULL
                       OR length(fio) > 100 OR length(job_title) > 50 AS bad FROM employees),
r_services AS (SELECT service_id AS k, service_id IS NULL OR service_id IN (SELECT k FROM dup_services) OR name_of_service IS NULL
                      OR length(name_of_service) > 100 AS bad FROM services),
r_guests AS (SELECT guest_id AS k, guest_id IS NULL OR guest_id IN (SELECT k FROM dup_guests) OR fio IS NULL OR length(fio) > 100
                    OR length(email) > 100 OR length(phone) > 50 AS bad FROM guests_d),
r_rooms AS (SELECT room_id AS k, employee_id, room_id IS NULL OR room_id IN (SELECT k FROM dup_rooms) OR number IS NULL
                   OR length(number) > 100 OR category IS NULL OR length(category) > 20 OR employee_id IS NULL
                   OR lower(rtrim(number)) IN (SELECT n FROM dup_numbers) AS bad FROM rooms_d),
r_bookings AS (SELECT booking_id AS k, guest_id, room_id, service_id, booking_id IS NULL OR booking_id IN (SELECT k FROM dup_bookings)
                      OR guest_id IS NULL OR room_id IS NULL OR service_id IS NULL OR create_date > begin_date AS bad FROM bookings_d),
r_bs AS (SELECT booking_service_id AS k, booking_id, service_id, booking_service_id IS NULL OR booking_service_id IN (SELECT k FROM dup_bs)
                OR booking_id IS NULL OR service_id IS NULL AS bad FROM bs),
in_employees AS (SELECT k FROM r_employees WHERE NOT coalesce(bad, false)),
in_services AS (SELECT k FROM r_services WHERE NOT coalesce(bad, false)),
in_guests AS (SELECT k FROM r_guests WHERE NOT coalesce(bad, false)),
in_rooms AS (SELECT k FROM r_rooms WHERE NOT coalesce(bad, false) AND employee_id IN (SELECT k FROM in_employees)),
in_bookings AS (SELECT k FROM r_bookings WHERE NOT coalesce(bad, false) AND guest_id IN (SELECT k FROM in_guests)
                AND room_id IN (SELECT k FROM in_rooms) AND service_id IN (SELECT k FROM in_services)),
in_bs AS (SELECT k FROM r_bs WHERE NOT coalesce(bad, false) AND booking_id IN (SELECT k FROM in_bookings)
          AND service_id IN (SELECT k FROM in_services)),
fates AS (
  SELECT 'employees' AS table_name, k, bad, k IN (SELECT k FROM in_employees) AS loaded FROM r_employees
  UNION ALL SELECT 'services', k, bad, k IN (SELECT k FROM in_services) FROM r_services
  UNION ALL SELECT 'guests', k, bad, k IN (SELECT k FROM in_guests) FROM r_guests
  UNION ALL SELECT 'rooms', k, bad, k IN (SELECT k FROM in_rooms) FROM r_rooms
  UNION ALL SELECT 'bookings', k, bad, k IN (SELECT k FROM in_bookings) FROM r_bookings
  UNION ALL SELECT 'booking_services', k, bad, k IN (SELECT k FROM in_bs) FROM r_bs
)
SELECT DISTINCT table_name, k AS row_key, CASE WHEN bad THEN 'rule' ELSE 'reference' END AS cause
FROM fates WHERE NOT coalesce(loaded, false)
"""
