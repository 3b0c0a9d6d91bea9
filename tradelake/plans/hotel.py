"""The hotel: its tables taken from the operational extract, their contract checks, reports,
validation with quarantine, key assignment, defaults and a date-clustered booking layout.

Hotel tables here: employees are people flagged as employees (fio = full_name); services are the
'service' reference codes (name_of_service = name, is_extra_service = flag); guests; rooms; bookings;
booking services are the elements of each booking's nested service list, with its booking id.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.operators.contracts import (
    apply_defaults,
    column_rule_violations,
    foreign_key_violations_by_child,
    primary_key_violations,
    unique_text_violations,
)
from tradelake.operators.numbering import assign_identity
from tradelake.session import new_location
from tradelake.sources.catalog import create_hotel_tables
from tradelake.sources.layout import clustered_write, read_clustered
from tradelake.tables import Tables, codes_of_type, employees, one_row_per_key

DEFAULT_CATEGORY = "Первая категория"  # the rooms table's default category ("first category")

TABLE_KEYS = {
    "employees": "employee_id",
    "services": "service_id",
    "guests": "guest_id",
    "rooms": "room_id",
    "bookings": "booking_id",
    "booking_services": "booking_service_id",
}


def hotel_tables(t: Tables) -> dict[str, DataFrame]:
    """The six hotel tables in their hotel shape, taken from the extract's tables."""
    bookings = t.bookings
    return {
        "employees": employees(t.people).select(
            F.col("person_id").alias("employee_id"), F.col("full_name").alias("fio"), "job_title"
        ),
        "services": codes_of_type(t.ref_codes, "service").select(
            F.col("code_id").alias("service_id"), F.col("name").alias("name_of_service"), F.col("flag").alias("is_extra_service")
        ),
        "guests": t.guests.select("guest_id", "fio", "email", "phone"),
        "rooms": t.rooms.select("room_id", "number", "category", "employee_id", "floor", "beds"),
        "bookings": bookings.select(
            "booking_id", "create_date", "begin_date", "end_date", "guest_id", "room_id", "service_id", "services", "created_at"
        ),
        "booking_services": booking_services_flatten(bookings),
    }


def booking_services_flatten(bookings: DataFrame) -> DataFrame:
    """The booking-to-service bridge: one row per element of each booking's service list."""
    return bookings.select("booking_id", F.explode("services").alias("s")).select(
        F.col("s.booking_service_id").alias("booking_service_id"), "booking_id", F.col("s.service_id").alias("service_id")
    )


def booking_services_flatten_job(spark: SparkSession, folder: str) -> DataFrame:
    return booking_services_flatten(Tables(spark, folder).bookings)


BOOKING_SERVICES_FLATTEN_SQL = """
SELECT s.booking_service_id, booking_id, s.service_id FROM (SELECT booking_id, unnest(services) AS s FROM bookings)
"""

# --------------------------------------------------------------------------- column rules

NOT_NULL = {
    "employees": ["fio"],
    "services": ["name_of_service"],
    "guests": ["fio"],
    "rooms": ["number", "category", "employee_id"],
    "bookings": ["guest_id", "room_id", "service_id"],
    "booking_services": ["booking_id", "service_id"],
}

MAX_LENGTH = {
    "employees": {"fio": 100, "job_title": 50},
    "services": {"name_of_service": 100},
    "guests": {"fio": 100, "email": 100, "phone": 50},
    "rooms": {"number": 100, "category": 20},
}


def hotel_column_check(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows breaking a NOT NULL rule or a text length limit: (table_name, row_key, column_name, rule)."""
    parts = [
        column_rule_violations(tables[name], name, key, NOT_NULL[name], MAX_LENGTH.get(name, {}))
        for name, key in TABLE_KEYS.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def hotel_column_check_job(spark: SparkSession, folder: str) -> DataFrame:
    return hotel_column_check(hotel_tables(Tables(spark, folder)))


_HOTEL_VIEWS_SQL = """
WITH employees AS (SELECT person_id AS employee_id, full_name AS fio, job_title FROM people WHERE is_employee),
services AS (SELECT code_id AS service_id, name AS name_of_service, flag AS is_extra_service FROM ref_codes WHERE code_type = 'service'),
booking_services AS (SELECT s.booking_service_id, booking_id, s.service_id FROM (SELECT booking_id, unnest(services) AS s FROM bookings))
"""

HOTEL_COLUMN_CHECK_SQL = _HOTEL_VIEWS_SQL + """
SELECT DISTINCT * FROM (
  SELECT 'employees' AS table_name, employee_id AS row_key, 'fio' AS column_name, 'not_null' AS rule FROM employees WHERE fio IS NULL
  UNION ALL SELECT 'employees', employee_id, 'fio', 'max_length' FROM employees WHERE length(fio) > 100
  UNION ALL SELECT 'employees', employee_id, 'job_title', 'max_length' FROM employees WHERE length(job_title) > 50
  UNION ALL SELECT 'services', service_id, 'name_of_service', 'not_null' FROM services WHERE name_of_service IS NULL
  UNION ALL SELECT 'services', service_id, 'name_of_service', 'max_length' FROM services WHERE length(name_of_service) > 100
  UNION ALL SELECT 'guests', guest_id, 'fio', 'not_null' FROM guests WHERE fio IS NULL
  UNION ALL SELECT 'guests', guest_id, 'fio', 'max_length' FROM guests WHERE length(fio) > 100
  UNION ALL SELECT 'guests', guest_id, 'email', 'max_length' FROM guests WHERE length(email) > 100
  UNION ALL SELECT 'guests', guest_id, 'phone', 'max_length' FROM guests WHERE length(phone) > 50
  UNION ALL SELECT 'rooms', room_id, 'number', 'not_null' FROM rooms WHERE number IS NULL
  UNION ALL SELECT 'rooms', room_id, 'number', 'max_length' FROM rooms WHERE length(number) > 100
  UNION ALL SELECT 'rooms', room_id, 'category', 'not_null' FROM rooms WHERE category IS NULL
  UNION ALL SELECT 'rooms', room_id, 'category', 'max_length' FROM rooms WHERE length(category) > 20
  UNION ALL SELECT 'rooms', room_id, 'employee_id', 'not_null' FROM rooms WHERE employee_id IS NULL
  UNION ALL SELECT 'bookings', booking_id, 'guest_id', 'not_null' FROM bookings WHERE guest_id IS NULL
  UNION ALL SELECT 'bookings', booking_id, 'room_id', 'not_null' FROM bookings WHERE room_id IS NULL
  UNION ALL SELECT 'bookings', booking_id, 'service_id', 'not_null' FROM bookings WHERE service_id IS NULL
  UNION ALL SELECT 'booking_services', booking_service_id, 'booking_id', 'not_null' FROM booking_services WHERE booking_id IS NULL
  UNION ALL SELECT 'booking_services', booking_service_id, 'service_id', 'not_null' FROM booking_services WHERE service_id IS NULL
)
"""

# --------------------------------------------------------------------------- keys


def hotel_primary_key_check(tables: dict[str, DataFrame]) -> DataFrame:
    """Key values that are NULL or held by several rows, per hotel table, with their row count."""
    out = None
    for name, key in TABLE_KEYS.items():
        part = primary_key_violations(tables[name], name, key)
        out = part if out is None else out.unionByName(part)
    return out


def hotel_primary_key_check_job(spark: SparkSession, folder: str) -> DataFrame:
    return hotel_primary_key_check(hotel_tables(Tables(spark, folder)))


HOTEL_PRIMARY_KEY_CHECK_SQL = _HOTEL_VIEWS_SQL + """
SELECT * FROM (
  SELECT 'employees' AS table_name, employee_id AS key_value, count(*) AS row_count FROM employees GROUP BY 2
  UNION ALL SELECT 'services', service_id, count(*) FROM services GROUP BY 2
  UNION ALL SELECT 'guests', guest_id, count(*) FROM guests GROUP BY 2
  UNION ALL SELECT 'rooms', room_id, count(*) FROM rooms GROUP BY 2
  UNION ALL SELECT 'bookings', booking_id, count(*) FROM bookings GROUP BY 2
  UNION ALL SELECT 'booking_services', booking_service_id, count(*) FROM booking_services GROUP BY 2
) WHERE key_value IS NULL OR row_count > 1
"""


def room_number_unique_check(rooms: DataFrame) -> DataFrame:
    """Rooms whose number equals another row's, ignoring case and trailing blanks."""
    return unique_text_violations(rooms, "number", ["room_id", "number"])


def room_number_unique_check_job(spark: SparkSession, folder: str) -> DataFrame:
    return room_number_unique_check(Tables(spark, folder).rooms)


ROOM_NUMBER_UNIQUE_CHECK_SQL = """
SELECT room_id, number FROM rooms
WHERE number IS NOT NULL
  AND lower(rtrim(number)) IN (SELECT lower(rtrim(number)) FROM rooms WHERE number IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
"""

# --------------------------------------------------------------------------- references and checks

RELATIONS = [
    ("rooms.employee_id", "rooms", "room_id", "employee_id", "employees", "employee_id"),
    ("bookings.guest_id", "bookings", "booking_id", "guest_id", "guests", "guest_id"),
    ("bookings.room_id", "bookings", "booking_id", "room_id", "rooms", "room_id"),
    ("bookings.service_id", "bookings", "booking_id", "service_id", "services", "service_id"),
    ("booking_services.service_id", "booking_services", "booking_service_id", "service_id", "services", "service_id"),
]


def hotel_foreign_key_check(tables: dict[str, DataFrame], relations: list[tuple[str, ...]] = RELATIONS) -> DataFrame:
    """Child rows whose reference has no parent: (relation, child_key, missing_value).

    Each child table is scanned once for all of its references (see
    :func:`foreign_key_violations_by_child`).
    """
    by_child: dict[tuple[str, str], list] = {}
    for relation, child, child_key, column, parent, parent_key in relations:
        by_child.setdefault((child, child_key), []).append((relation, column, tables[parent], parent_key))
    out = None
    for (child, child_key), refs in by_child.items():
        part = foreign_key_violations_by_child(tables[child], child_key, refs)
        out = part if out is None else out.unionByName(part)
    return out.distinct()


def hotel_foreign_key_check_job(spark: SparkSession, folder: str) -> DataFrame:
    return hotel_foreign_key_check(hotel_tables(Tables(spark, folder)))


HOTEL_FOREIGN_KEY_CHECK_SQL = _HOTEL_VIEWS_SQL + """
SELECT DISTINCT * FROM (
  SELECT 'rooms.employee_id' AS relation, room_id AS child_key, employee_id AS missing_value FROM rooms
  WHERE employee_id IS NOT NULL AND employee_id NOT IN (SELECT employee_id FROM employees WHERE employee_id IS NOT NULL)
  UNION ALL SELECT 'bookings.guest_id', booking_id, guest_id FROM bookings
  WHERE guest_id IS NOT NULL AND guest_id NOT IN (SELECT guest_id FROM guests WHERE guest_id IS NOT NULL)
  UNION ALL SELECT 'bookings.room_id', booking_id, room_id FROM bookings
  WHERE room_id IS NOT NULL AND room_id NOT IN (SELECT room_id FROM rooms WHERE room_id IS NOT NULL)
  UNION ALL SELECT 'bookings.service_id', booking_id, service_id FROM bookings
  WHERE service_id IS NOT NULL AND service_id NOT IN (SELECT service_id FROM services WHERE service_id IS NOT NULL)
  UNION ALL SELECT 'booking_services.service_id', booking_service_id, service_id FROM booking_services
  WHERE service_id IS NOT NULL AND service_id NOT IN (SELECT service_id FROM services WHERE service_id IS NOT NULL)
)
"""


def booking_check_rules(bookings: DataFrame) -> DataFrame:
    """Bookings created after they begin, and booking service elements without a service.

    One scan: each booking yields its date failure (a NULL date passes, as a check constraint does)
    and one failure per service element without a service, then the failures are exploded.
    """
    def failure(rule: str, key) -> F.Column:
        return F.struct(F.lit(rule).alias("rule"), key.cast("bigint").alias("row_key"))

    late = ~F.coalesce(F.col("create_date") <= F.col("begin_date"), F.lit(True))
    date_failure = F.when(late, F.array(failure("create_before_begin", F.col("booking_id")))).otherwise(
        F.array().cast("array<struct<rule:string,row_key:bigint>>")
    )
    element_failures = F.transform(
        F.filter(F.coalesce(F.col("services"), F.array()), lambda e: e["service_id"].isNull()),
        lambda e: failure("service_not_null", e["booking_service_id"]),
    )
    found = bookings.select(F.explode(F.concat(date_failure, element_failures)).alias("f"))
    return found.select("f.rule", "f.row_key").distinct()


def booking_check_rules_job(spark: SparkSession, folder: str) -> DataFrame:
    return booking_check_rules(Tables(spark, folder).bookings)


BOOKING_CHECK_RULES_SQL = """
SELECT DISTINCT * FROM (
  SELECT 'create_before_begin' AS rule, booking_id AS row_key FROM bookings WHERE create_date > begin_date
  UNION ALL
  SELECT 'service_not_null', s.booking_service_id FROM (SELECT unnest(services) AS s FROM bookings) WHERE s.service_id IS NULL
)
"""

# --------------------------------------------------------------------------- reports


def occupied_rooms(bookings: DataFrame, rooms: DataFrame, at: dt.datetime) -> DataFrame:
    """Bookings active at instant ``at`` (begin <= at <= end, dates taken as midnight) with their room."""
    instant = F.to_timestamp_ntz(F.lit(at.strftime("%Y-%m-%d %H:%M:%S.%f")), F.lit("yyyy-MM-dd HH:mm:ss.SSSSSS"))
    active = bookings.where(
        (F.col("begin_date").cast("timestamp_ntz") <= instant) & (instant <= F.col("end_date").cast("timestamp_ntz"))
    ).select("booking_id", "begin_date", "end_date", "room_id")
    room = one_row_per_key(rooms, "room_id", "category", "number")
    return active.join(room, "room_id").select("booking_id", "begin_date", "end_date", "room_id", "category", "number").orderBy(
        "category"
    )


TEST_INSTANT = dt.datetime(2015, 6, 15, 12, 0, 0)


def occupied_rooms_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return occupied_rooms(t.bookings, t.rooms, TEST_INSTANT)


OCCUPIED_ROOMS_SQL = """
SELECT b.booking_id, b.begin_date, b.end_date, b.room_id, r.category, r.number
FROM bookings b JOIN (SELECT DISTINCT room_id, category, number FROM rooms) r USING (room_id)
WHERE CAST(b.begin_date AS TIMESTAMP) <= TIMESTAMP '2015-06-15 12:00:00'
  AND TIMESTAMP '2015-06-15 12:00:00' <= CAST(b.end_date AS TIMESTAMP)
"""


def room_month_occupancy(rooms: DataFrame, bookings: DataFrame) -> DataFrame:
    """Nights per room and month: booked in all, occupied, and booked more than once.

    A booking holds the nights from its begin date to the one before its end date.
    """
    stays = one_row_per_key(bookings, "booking_id", "room_id", "begin_date", "end_date").where("begin_date < end_date")
    nights = stays.select("room_id", F.explode(F.sequence("begin_date", F.date_sub("end_date", 1))).alias("night"))
    return (
        nights.groupBy("room_id", "night")
        .agg(F.count(F.lit(1)).alias("stays"))
        .groupBy("room_id", F.trunc("night", "MM").alias("month_start"))
        .agg(
            F.sum("stays").alias("booked_nights"),
            F.count(F.lit(1)).alias("occupied_nights"),
            F.count_if(F.col("stays") > 1).alias("overbooked_nights"),
        )
        .join(one_row_per_key(rooms, "room_id", "number"), "room_id")
        .select("room_id", "number", "month_start", "booked_nights", "occupied_nights", "overbooked_nights")
    )


def room_month_occupancy_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return room_month_occupancy(t.rooms, t.bookings)


ROOM_MONTH_OCCUPANCY_SQL = """
WITH stays AS (SELECT DISTINCT booking_id, room_id, begin_date, end_date FROM bookings WHERE begin_date < end_date),
nights AS (
  SELECT room_id, CAST(night AS DATE) AS night, count(*) AS n
  FROM (SELECT room_id, unnest(range(begin_date, end_date, INTERVAL 1 DAY)) AS night FROM stays) GROUP BY 1, 2
)
SELECT room_id, number, CAST(date_trunc('month', night) AS DATE) AS month_start, sum(n) AS booked_nights,
       count(*) AS occupied_nights, count(*) FILTER (n > 1) AS overbooked_nights
FROM nights JOIN (SELECT DISTINCT room_id, number FROM rooms) USING (room_id) GROUP BY 1, 2, 3
"""


def staff_room_guests(people: DataFrame, rooms: DataFrame, bookings: DataFrame, guests: DataFrame) -> DataFrame:
    """Each employee's rooms with their bookings and guest names, over all dates."""
    staff = employees(people).select(F.col("person_id").alias("employee_id"), F.col("full_name").alias("employee_name"))
    room = one_row_per_key(rooms, "room_id", "number", "category", "employee_id")
    guest = one_row_per_key(guests, "guest_id", "fio").withColumnRenamed("fio", "guest_name")
    return (
        staff.join(room, "employee_id")
        .join(bookings.select("booking_id", "room_id", "guest_id"), "room_id")
        .join(guest, "guest_id", "left")
        .select("employee_id", "employee_name", "number", "category", "booking_id", "guest_name")
        .orderBy("employee_name", "number")
    )


def staff_room_guests_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return staff_room_guests(t.people, t.rooms, t.bookings, t.guests)


STAFF_ROOM_GUESTS_SQL = """
SELECT p.person_id AS employee_id, p.full_name AS employee_name, r.number, r.category, b.booking_id, g.fio AS guest_name
FROM people p
JOIN (SELECT DISTINCT room_id, number, category, employee_id FROM rooms) r ON r.employee_id = p.person_id
JOIN bookings b ON b.room_id = r.room_id
LEFT JOIN (SELECT DISTINCT guest_id, fio FROM guests) g ON g.guest_id = b.guest_id
WHERE p.is_employee
"""

# --------------------------------------------------------------------------- inserts


ROOM_COLUMNS = ["room_id", "number", "category", "employee_id", "floor", "beds"]
ROOM_TYPES = {"room_id": "bigint", "number": "string", "category": "string", "employee_id": "bigint", "floor": "int", "beds": "int"}


def room_category_defaults(batches: list[DataFrame]) -> DataFrame:
    """New room rows from insert batches; a batch that omits ``category`` gets the default category."""
    out = None
    for rows in batches:
        filled = apply_defaults(rows, ROOM_COLUMNS, {"category": F.lit(DEFAULT_CATEGORY)}, ROOM_TYPES)
        out = filled if out is None else out.unionByName(filled)
    return out


BOOKING_ORDER = ["created_at", "guest_id", "room_id", "begin_date"]


def booking_identity_assign(new_bookings: DataFrame, high_water_mark: int) -> DataFrame:
    """Keys high-water mark + 1, + 2, ... for new bookings in (created_at, guest, room, begin) order."""
    keyed = assign_identity(new_bookings.withColumn("booking_id", F.lit(None).cast("bigint")), "booking_id", BOOKING_ORDER, high_water_mark)
    return keyed.select("booking_id", "create_date", "begin_date", "end_date", "guest_id", "room_id", "service_id", "created_at")


# --------------------------------------------------------------------------- validation


def failed_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, key_value, rule) for every row key some check reports, on collapsed tables."""
    columns = hotel_column_check(tables).select("table_name", F.col("row_key").alias("key_value"), F.concat_ws(":", "rule", "column_name").alias("rule"))
    keys = hotel_primary_key_check(tables).select("table_name", "key_value", F.lit("primary_key").alias("rule"))
    numbers = room_number_unique_check(tables["rooms"]).select(
        F.lit("rooms").alias("table_name"), F.col("room_id").alias("key_value"), F.lit("unique_number").alias("rule")
    )
    refs = hotel_foreign_key_check(tables).select(
        F.split("relation", r"\.").getItem(0).alias("table_name"), F.col("child_key").alias("key_value"), F.concat(F.lit("foreign_key:"), "relation").alias("rule")
    )
    checks = booking_check_rules(tables["bookings"]).select(
        F.when(F.col("rule") == "service_not_null", F.lit("booking_services")).otherwise(F.lit("bookings")).alias("table_name"),
        F.col("row_key").alias("key_value"),
        F.col("rule"),
    )
    found = columns.unionByName(keys).unionByName(numbers).unionByName(refs).unionByName(checks)
    # a booking fails when one of its service elements fails
    failed_elements = found.where(F.col("table_name") == "booking_services").select("key_value").distinct()
    element_fail = tables["booking_services"].join(
        failed_elements, F.col("booking_service_id").eqNullSafe(F.col("key_value")), "left_semi"
    ).select(F.lit("bookings").alias("table_name"), F.col("booking_id").alias("key_value"), F.lit("service_element").alias("rule"))
    return found.unionByName(element_fail).distinct()


def hotel_contract_validation(spark: SparkSession, tables: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Check every hotel table, write clean tables and quarantined rows (with their failed rules).

    Exact repeated rows are collapsed first and the collapsed tables are checkpointed, so every check
    and the written output see the same rows. The failures are computed and checkpointed before any
    output is written, so a check that cannot run leaves nothing behind. Each table is written once,
    split into ``<out_dir>/<table>/quarantined=false`` (the clean table) and ``quarantined=true``
    (failing rows with ``failed_rules``). Returns per table the rows in, kept and quarantined.
    """
    collapsed = {name: df.distinct().checkpoint(eager=True) for name, df in tables.items()}
    failures = (
        failed_keys(collapsed)
        .groupBy("table_name", "key_value")
        .agg(F.sort_array(F.collect_set("rule")).alias("failed_rules"))
        .checkpoint(eager=True)
    )
    for name, key in TABLE_KEYS.items():
        mine = failures.where(F.col("table_name") == name).select(F.col("key_value").alias(key), "failed_rules")
        rows = collapsed[name]
        rules = F.when(F.col(f"r.{key}").isNull(), F.array(F.lit("primary_key"))).otherwise(F.col("f.failed_rules"))
        marked = rows.alias("r").join(mine.alias("f"), F.col(f"r.{key}").eqNullSafe(F.col(f"f.{key}")), "left").select(
            "r.*", rules.alias("failed_rules"), rules.isNotNull().alias("quarantined")
        )
        marked.write.partitionBy("quarantined").parquet(f"{out_dir}/{name}")
    written = None
    for name in TABLE_KEYS:
        part = spark.read.parquet(f"{out_dir}/{name}").select(F.lit(name).alias("table_name"), "quarantined")
        written = part if written is None else written.unionByName(part)
    counts = written.groupBy("table_name").agg(
        F.count_if(~F.col("quarantined")).alias("rows_kept"), F.count_if(F.col("quarantined")).alias("rows_quarantined")
    )
    return counts.select(
        "table_name",
        (F.col("rows_kept") + F.col("rows_quarantined")).cast("bigint").alias("rows_in"),
        F.col("rows_kept").cast("bigint"),
        F.col("rows_quarantined").cast("bigint"),
    )


def clean_table(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """A validated hotel table without its quarantined rows."""
    return spark.read.parquet(f"{out_dir}/{name}/quarantined=false").drop("failed_rules")


def hotel_contract_validation_job(spark: SparkSession, folder: str) -> DataFrame:
    return hotel_contract_validation(spark, hotel_tables(Tables(spark, folder)), new_location(spark, "hotel_validation"))


# --------------------------------------------------------------------------- catalog and layout


def hotel_tables_create(spark: SparkSession, tables: dict[str, DataFrame], database: str, location: str) -> DataFrame:
    """Create the hotel database and its typed tables, load the hotel rows, return each table's row count."""
    names = create_hotel_tables(spark, database, location)
    for name in names:
        table = name.split(".", 1)[1]
        if table in tables:
            target = spark.table(name)
            rows = tables[table].select(*[F.col(c).cast(target.schema[c].dataType) for c in target.columns])
            rows.write.mode("append").insertInto(name)
    counts = [
        spark.table(n).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n.split(".", 1)[1]).alias("table_name"), "row_count")
        for n in names
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def with_held_references(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The tables without rows that refer, directly or through other rows, to one that is not there.

    Parents come first, and a booking with a service element of a missing service goes as a whole, so no row
    is left behind by a later step.
    """

    def referring(child: str, column: str, parent: str) -> DataFrame:
        keys = held[parent].select(F.col(TABLE_KEYS[parent]).alias("__key"))
        return held[child].join(keys, F.col(column) == F.col("__key"), "left_semi")

    held = dict(tables)
    held["rooms"] = referring("rooms", "employee_id", "employees")
    services = held["services"].select(F.col("service_id").alias("__key"))
    lost = held["booking_services"].join(services, F.col("service_id") == F.col("__key"), "left_anti")
    held["bookings"] = held["bookings"].join(lost.select("booking_id").distinct(), "booking_id", "left_anti")
    for column, parent in (("room_id", "rooms"), ("guest_id", "guests"), ("service_id", "services")):
        held["bookings"] = referring("bookings", column, parent)
    held["booking_services"] = referring("booking_services", "booking_id", "bookings")
    return held


def hotel_tables_create_job(spark: SparkSession, folder: str) -> DataFrame:
    """The hotel database with the rows that pass :func:`hotel_contract_validation` and whose references hold."""
    checked = new_location(spark, "hotel_checked")
    tables = hotel_tables(Tables(spark, folder))
    hotel_contract_validation(spark, tables, checked)
    clean = with_held_references({name: clean_table(spark, checked, name) for name in tables})
    return hotel_tables_create(spark, clean, f"hotel_{uuid.uuid4().hex[:12]}", new_location(spark, "hotel_db"))


BOOKING_COLUMNS = [
    "booking_id", "create_date", "begin_date", "end_date", "guest_id", "room_id", "service_id", "created_at", "services",
]


def bookings_clustered_write(spark: SparkSession, bookings: DataFrame, path: str) -> DataFrame:
    """Write bookings by month of begin date, sorted by begin date; return the table read back."""
    clustered_write(bookings, "begin_date", path)
    return read_clustered(spark, path).select(*BOOKING_COLUMNS)


def bookings_clustered_write_job(spark: SparkSession, folder: str) -> DataFrame:
    return bookings_clustered_write(spark, Tables(spark, folder).bookings, new_location(spark, "bookings_by_month"))


BOOKINGS_CLUSTERED_WRITE_SQL = """
SELECT booking_id, create_date, begin_date, end_date, guest_id, room_id, service_id, created_at, services FROM bookings
"""


HOTEL_FLAGS_SQL = """
WITH employees AS (SELECT DISTINCT person_id AS employee_id, full_name AS fio, job_title FROM people WHERE is_employee),
services AS (SELECT DISTINCT code_id AS service_id, name AS name_of_service, flag AS is_extra_service
             FROM ref_codes WHERE code_type = 'service'),
guests_d AS (SELECT DISTINCT guest_id, fio, email, phone FROM guests),
rooms_d AS (SELECT DISTINCT room_id, number, category, employee_id, floor, beds FROM rooms),
bookings_d AS (SELECT DISTINCT booking_id, create_date, begin_date, end_date, guest_id, room_id, service_id, services, created_at
               FROM bookings),
bs AS (SELECT DISTINCT s.booking_service_id, booking_id, s.service_id FROM (SELECT booking_id, unnest(services) AS s FROM bookings)),
dup_employees AS (SELECT employee_id AS k FROM employees GROUP BY 1 HAVING count(*) > 1),
dup_services AS (SELECT service_id AS k FROM services GROUP BY 1 HAVING count(*) > 1),
dup_guests AS (SELECT guest_id AS k FROM guests_d GROUP BY 1 HAVING count(*) > 1),
dup_rooms AS (SELECT room_id AS k FROM rooms_d GROUP BY 1 HAVING count(*) > 1),
dup_bookings AS (SELECT booking_id AS k FROM bookings_d GROUP BY 1 HAVING count(*) > 1),
dup_bs AS (SELECT booking_service_id AS k FROM bs GROUP BY 1 HAVING count(*) > 1),
dup_numbers AS (SELECT lower(rtrim(number)) AS n FROM rooms_d WHERE number IS NOT NULL GROUP BY 1 HAVING count(*) > 1),
bad_bs AS (
  SELECT booking_service_id AS k, booking_id FROM bs
  WHERE booking_service_id IS NULL OR booking_service_id IN (SELECT k FROM dup_bs)
     OR booking_id IS NULL OR service_id IS NULL
     OR NOT EXISTS (SELECT 1 FROM services s WHERE s.service_id = bs.service_id)
),
flags AS (
  SELECT 'employees' AS table_name,
         employee_id IS NULL OR employee_id IN (SELECT k FROM dup_employees) OR fio IS NULL
         OR length(fio) > 100 OR length(job_title) > 50 AS bad, employee_id AS k
  FROM employees
  UNION ALL
  SELECT 'services', service_id IS NULL OR service_id IN (SELECT k FROM dup_services) OR name_of_service IS NULL
         OR length(name_of_service) > 100, service_id
  FROM services
  UNION ALL
  SELECT 'guests', guest_id IS NULL OR guest_id IN (SELECT k FROM dup_guests) OR fio IS NULL OR length(fio) > 100
         OR length(email) > 100 OR length(phone) > 50, guest_id
  FROM guests_d
  UNION ALL
  SELECT 'rooms', room_id IS NULL OR room_id IN (SELECT k FROM dup_rooms) OR number IS NULL OR length(number) > 100
         OR category IS NULL OR length(category) > 20 OR employee_id IS NULL
         OR lower(rtrim(number)) IN (SELECT n FROM dup_numbers)
         OR NOT EXISTS (SELECT 1 FROM employees e WHERE e.employee_id = r.employee_id), room_id
  FROM rooms_d r
  UNION ALL
  SELECT 'bookings', booking_id IS NULL OR booking_id IN (SELECT k FROM dup_bookings)
         OR guest_id IS NULL OR room_id IS NULL OR service_id IS NULL
         OR create_date > begin_date
         OR (guest_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM guests_d g WHERE g.guest_id = b.guest_id))
         OR (room_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM rooms_d r WHERE r.room_id = b.room_id))
         OR (service_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM services s WHERE s.service_id = b.service_id))
         OR booking_id IN (SELECT booking_id FROM bad_bs WHERE booking_id IS NOT NULL), booking_id
  FROM bookings_d b
  UNION ALL
  SELECT 'booking_services', booking_service_id IS NULL OR booking_service_id IN (SELECT k FROM bad_bs WHERE k IS NOT NULL), booking_service_id
  FROM bs
)"""

HOTEL_CONTRACT_VALIDATION_SQL = f"""
{HOTEL_FLAGS_SQL}
SELECT table_name, count(*) AS rows_in, count(*) FILTER (WHERE NOT coalesce(bad, false)) AS rows_kept,
       count(*) FILTER (WHERE coalesce(bad, false)) AS rows_quarantined
FROM flags GROUP BY table_name
"""


HOTEL_TABLES_CREATE_SQL = f"""
{HOTEL_FLAGS_SQL},
kept AS (SELECT table_name AS t, k FROM flags WHERE NOT coalesce(bad, false)),
rooms_in AS (SELECT room_id FROM rooms_d WHERE room_id IN (SELECT k FROM kept WHERE t = 'rooms')
             AND employee_id IN (SELECT k FROM kept WHERE t = 'employees')),
lost AS (SELECT booking_id FROM bs WHERE booking_service_id IN (SELECT k FROM kept WHERE t = 'booking_services')
         AND service_id NOT IN (SELECT k FROM kept WHERE t = 'services')),
bookings_in AS (SELECT booking_id FROM bookings_d WHERE booking_id IN (SELECT k FROM kept WHERE t = 'bookings')
                AND guest_id IN (SELECT k FROM kept WHERE t = 'guests') AND room_id IN (SELECT room_id FROM rooms_in)
                AND service_id IN (SELECT k FROM kept WHERE t = 'services') AND booking_id NOT IN (SELECT booking_id FROM lost)),
bs_in AS (SELECT booking_id FROM bs WHERE booking_service_id IN (SELECT k FROM kept WHERE t = 'booking_services')
          AND booking_id IN (SELECT booking_id FROM bookings_in))
SELECT t AS table_name, count(*) AS row_count FROM kept WHERE t IN ('employees', 'services', 'guests') GROUP BY t
UNION ALL SELECT 'rooms', count(*) FROM rooms_in
UNION ALL SELECT 'bookings', count(*) FROM bookings_in
UNION ALL SELECT 'booking_services', count(*) FROM bs_in
UNION ALL SELECT 'tariffs', 0
"""
