"""Moving the lodging service from bookings to rooms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.session import new_location
from tradelake.tables import Tables, codes_of_type, one_row_per_key


def room_services(bookings: DataFrame, ref_codes: DataFrame) -> DataFrame:
    """Per room: the service on most of its bookings (the lowest of equals) and how many services they hold.

    Repeated bookings count once; values that are no service are ignored.
    """
    services = codes_of_type(ref_codes, "service").select(F.col("code_id").alias("service_id")).distinct()
    booked = one_row_per_key(bookings, "booking_id", "room_id", "service_id").join(services, "service_id", "left_semi")
    return (
        booked.groupBy("room_id", "service_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("room_id")
        .agg(F.max_by("service_id", F.struct("n", -F.col("service_id"))).alias("service_id"), F.count(F.lit(1)).alias("service_count"))
    )


def room_service_move(spark: SparkSession, rooms: DataFrame, bookings: DataFrame, ref_codes: DataFrame, out_dir: str) -> DataFrame:
    """Write rooms with their service and bookings without it; return the new rooms.

    A booking whose service is not that of its room would lose it, so it goes, as stored, to
    ``<out_dir>/set_aside`` instead of ``<out_dir>/bookings``.
    """
    room_services(bookings, ref_codes).write.parquet(f"{out_dir}/room_services")
    found = spark.read.parquet(f"{out_dir}/room_services")
    rooms.join(found, "room_id", "left").select(
        *[F.col(c) for c in rooms.columns], "service_id", F.coalesce("service_count", F.lit(0)).alias("service_count")
    ).write.parquet(f"{out_dir}/rooms")
    theirs = found.select("room_id", F.col("service_id").alias("__room_service"))
    placed = bookings.join(theirs, "room_id", "left")
    differs = F.col("service_id").isNotNull() & ~F.col("service_id").eqNullSafe(F.col("__room_service"))
    placed.where(~differs).select(*[c for c in bookings.columns if c != "service_id"]).write.parquet(f"{out_dir}/bookings")
    placed.where(differs).select(*bookings.columns).write.parquet(f"{out_dir}/set_aside")
    return spark.read.parquet(f"{out_dir}/rooms")


def room_service_move_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    rooms = t.rooms.select("room_id", "number", "category", "employee_id", "floor", "beds")
    return room_service_move(spark, rooms, t.bookings, t.ref_codes, new_location(spark, "room_services"))


ROOM_SERVICE_MOVE_SQL = """
WITH booked AS (
  SELECT room_id, service_id, count(*) AS n FROM (SELECT DISTINCT booking_id, room_id, service_id FROM bookings)
  WHERE service_id IN (SELECT code_id FROM ref_codes WHERE code_type = 'service') GROUP BY 1, 2
), placed AS (
  SELECT *, row_number() OVER (PARTITION BY room_id ORDER BY n DESC, service_id) AS place, count(*) OVER (PARTITION BY room_id) AS kinds
  FROM booked
)
SELECT r.room_id, r.number, r.category, r.employee_id, r.floor, r.beds, p.service_id, coalesce(p.kinds, 0) AS service_count
FROM rooms r LEFT JOIN placed p ON p.room_id = r.room_id AND p.place = 1
"""
