import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same_bag, physical_plan
from tradelake.operators.contracts import foreign_key_violations_by_child
from tradelake.plans import hotel
from tradelake.sources.layout import clustered_write
from tradelake.tables import Tables

CASES = [
    (hotel.booking_services_flatten_job, hotel.BOOKING_SERVICES_FLATTEN_SQL),
    (hotel.hotel_column_check_job, hotel.HOTEL_COLUMN_CHECK_SQL),
    (hotel.hotel_primary_key_check_job, hotel.HOTEL_PRIMARY_KEY_CHECK_SQL),
    (hotel.room_number_unique_check_job, hotel.ROOM_NUMBER_UNIQUE_CHECK_SQL),
    (hotel.hotel_foreign_key_check_job, hotel.HOTEL_FOREIGN_KEY_CHECK_SQL),
    (hotel.booking_check_rules_job, hotel.BOOKING_CHECK_RULES_SQL),
    (hotel.occupied_rooms_job, hotel.OCCUPIED_ROOMS_SQL),
    (hotel.room_month_occupancy_job, hotel.ROOM_MONTH_OCCUPANCY_SQL),
    (hotel.staff_room_guests_job, hotel.STAFF_ROOM_GUESTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_mid, job, sql):
    assert assert_same_bag(job(spark, sf_mid), sf_mid, sql) > 0


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same_bag(job(spark, odd_dir), odd_dir, sql)


def test_active_booking_ends_just_after_midnight(spark):
    bookings = spark.createDataFrame(
        [(1, dt.date(2015, 6, 1), dt.date(2015, 6, 15), 10), (2, dt.date(2015, 6, 15), dt.date(2015, 6, 16), 10),
         (3, None, dt.date(2015, 7, 1), 10), (4, dt.date(2015, 6, 1), dt.date(2015, 7, 1), 99)],
        "booking_id long, begin_date date, end_date date, room_id long",
    )
    rooms = spark.createDataFrame([(10, "101", "Lux"), (10, "101", "Lux")], "room_id long, number string, category string")
    at_noon = [r.booking_id for r in hotel.occupied_rooms(bookings, rooms, dt.datetime(2015, 6, 15, 12)).collect()]
    at_midnight = [r.booking_id for r in hotel.occupied_rooms(bookings, rooms, dt.datetime(2015, 6, 15)).collect()]
    assert at_noon == [2] and sorted(at_midnight) == [1, 2]


def test_defaults_fill_only_omitted_columns(spark):
    omitted = spark.createDataFrame([(1, "101", 5, 1, 2)], "room_id long, number string, employee_id long, floor int, beds int")
    explicit = spark.createDataFrame([(2, "102", None, 5, 1, 2)], "room_id long, number string, category string, employee_id long, floor int, beds int")
    rows = {r.room_id: r.category for r in hotel.room_category_defaults([omitted, explicit]).collect()}
    assert rows == {1: hotel.DEFAULT_CATEGORY, 2: None}


def test_identity_is_gapless_after_the_mark(spark, sf_mid):
    b = Tables(spark, sf_mid).bookings
    new = b.drop("booking_id", "services")
    keyed = hotel.booking_identity_assign(new, 1_000_000)
    ids = sorted(r[0] for r in keyed.select("booking_id").collect())
    assert ids == list(range(1_000_001, 1_000_001 + b.count()))
    ordered = keyed.orderBy("booking_id").select(*hotel.BOOKING_ORDER).collect()
    keys = [tuple((v is None, v) for v in r) for r in ordered]
    assert keys == sorted(keys)


def test_validation_partitions_every_row(spark, odd_dir, tmp_path):
    t = Tables(spark, odd_dir)
    tables = hotel.hotel_tables(t)
    out = {r.table_name: r for r in hotel.hotel_contract_validation(spark, tables, str(tmp_path / "v")).collect()}
    assert set(out) == set(hotel.TABLE_KEYS)
    for name, r in out.items():
        assert r.rows_in == tables[name].distinct().count()
        assert r.rows_kept + r.rows_quarantined == r.rows_in
    clean = hotel.clean_table(spark, str(tmp_path / "v"), "bookings")
    # no kept booking is reported by any booking check
    bad = hotel.booking_check_rules(tables["bookings"]).where("rule = 'create_before_begin'").select(F.col("row_key").alias("booking_id"))
    assert clean.join(bad, "booking_id", "left_semi").count() == 0
    assert out["bookings"].rows_quarantined > 0


def test_tables_create(spark, sf_mid, tmp_path):
    t = Tables(spark, sf_mid)
    counts = {r.table_name: r.row_count for r in hotel.hotel_tables_create(spark, hotel.hotel_tables(t), "hotel_test_db", str(tmp_path / "db")).collect()}
    assert counts["rooms"] == t.rooms.count() and counts["tariffs"] == 0
    assert counts["booking_services"] == hotel.booking_services_flatten(t.bookings).count()
    spark.sql("INSERT INTO hotel_test_db.rooms (room_id, number, employee_id, floor, beds) VALUES (999999, 'X1', 1, 1, 1)")
    row = spark.sql("SELECT category FROM hotel_test_db.rooms WHERE room_id = 999999").first()
    assert row.category == hotel.DEFAULT_CATEGORY


def test_clustered_write_keeps_rows_and_prunes(spark, odd_dir, tmp_path):
    from tradelake.sources.layout import read_date_range

    b = Tables(spark, odd_dir).bookings
    path = str(tmp_path / "b")
    back = hotel.bookings_clustered_write(spark, b, path).select(*b.columns)
    assert back.exceptAll(b).count() == 0 and b.exceptAll(back).count() == 0
    one_month = read_date_range(spark, path, "begin_date", dt.date(2015, 3, 1), dt.date(2015, 3, 31))
    plan = physical_plan(one_month)
    assert "PartitionFilters: [isnotnull(begin_month" in plan and "2015-03" in plan
    files = [r[0] for r in one_month.select(F.input_file_name()).distinct().collect()]
    assert files and all("begin_month=2015-03" in f for f in files)
    want = b.where(F.col("begin_date").between(dt.date(2015, 3, 1), dt.date(2015, 3, 31)))
    assert one_month.exceptAll(want).count() == 0 and want.exceptAll(one_month).count() == 0


@pytest.mark.parametrize("which", ["sf_mid", "sf_big"])
def test_validation_counts_match_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert assert_same_bag(hotel.hotel_contract_validation_job(spark, folder), folder, hotel.HOTEL_CONTRACT_VALIDATION_SQL) == 6


def test_tables_create_counts_match_sql(spark, sf_mid):
    assert assert_same_bag(hotel.hotel_tables_create_job(spark, sf_mid), sf_mid, hotel.HOTEL_TABLES_CREATE_SQL) == 7


def test_validation_sees_creation_times_and_elements_without_a_key(spark, odd_dir, tmp_path):
    tables = hotel.hotel_tables(Tables(spark, odd_dir))
    out = str(tmp_path / "first")
    hotel.hotel_contract_validation(spark, tables, out)
    good = hotel.clean_table(spark, out, "bookings").limit(3).collect()
    again = good[1].asDict() | {"created_at": good[1].created_at + dt.timedelta(seconds=1)}
    keyless = good[2].asDict() | {"services": [(None, good[2].service_id)]}
    bookings = spark.createDataFrame([good[0].asDict(), good[1].asDict(), again, keyless], tables["bookings"].schema)
    changed = tables | {"bookings": bookings, "booking_services": hotel.booking_services_flatten(bookings)}
    hotel.hotel_contract_validation(spark, changed, str(tmp_path / "second"))
    assert [r.booking_id for r in hotel.clean_table(spark, str(tmp_path / "second"), "bookings").collect()] == [good[0].booking_id]


def test_one_hot_date_is_written_by_several_tasks(spark, tmp_path):
    rows = spark.range(20000).select("id", F.when(F.col("id") % 10 > 0, F.lit(dt.date(2015, 3, 1))).alias("day"))
    clustered_write(rows, "day", str(tmp_path / "t"), partitions=8)
    files = spark.read.parquet(str(tmp_path / "t")).where("day IS NOT NULL").groupBy(F.input_file_name()).count()
    assert files.agg(F.max("count")).first()[0] < 5000


def test_small_parents_are_checked_without_a_shuffle(spark, sf_mid):
    tables = hotel.hotel_tables(Tables(spark, sf_mid))
    references = [("room", "room_id", tables["rooms"], "room_id"), ("service", "service_id", tables["services"], "service_id")]
    plan = physical_plan(foreign_key_violations_by_child(tables["bookings"], "booking_id", references))
    assert plan.count("BroadcastHashJoin") >= 2 and "SortMergeJoin" not in plan


def test_rows_go_with_what_they_refer_to(spark):
    # made-up hotel tables: employee 2, service 8 and guest 6 are missing
    tables = {
        "employees": spark.createDataFrame([(1,)], "employee_id long"),
        "services": spark.createDataFrame([(7,)], "service_id long"),
        "guests": spark.createDataFrame([(5,)], "guest_id long"),
        "rooms": spark.createDataFrame([(10, 1), (11, 2)], "room_id long, employee_id long"),
        "bookings": spark.createDataFrame(
            [(1, 10, 5, 7), (2, 11, 5, 7), (3, 10, 6, 7), (4, 10, 5, 8), (5, 10, 5, 7)],
            "booking_id long, room_id long, guest_id long, service_id long",
        ),
        "booking_services": spark.createDataFrame(
            [(1, 1, 7), (2, 2, 7), (3, 5, 8), (4, 5, 7)], "booking_service_id long, booking_id long, service_id long"
        ),
    }
    held = hotel.with_held_references(tables)
    assert [r.room_id for r in held["rooms"].collect()] == [10]
    assert [r.booking_id for r in held["bookings"].collect()] == [1]
    assert [r.booking_service_id for r in held["booking_services"].collect()] == [1]
