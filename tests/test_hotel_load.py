"""Loading the hotel so that references hold, and charging its bookings."""

import datetime as dt
from decimal import Decimal

import pytest

from tests.oracle import assert_same_bag
from tradelake.plans import hotel, hotel_load
from tradelake.plans.booking_charges import booking_charges
from tradelake.tables import Tables


@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_matches_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    assert assert_same_bag(hotel_load.hotel_database_load_job(spark, path), path, hotel_load.HOTEL_DATABASE_LOAD_SQL) > 0


def test_a_faulty_employee_takes_rooms_bookings_and_services_along(spark, odd_dir, tmp_path):
    tables = hotel.hotel_tables(Tables(spark, odd_dir))
    shape = {name: rows.schema for name, rows in tables.items()}
    day = dt.date(2020, 1, 1)
    made_up = {
        "employees": [(1, "A", None), (2, None, None)],
        "services": [(1, "Stay", False)],
        "guests": [(1, "G", None, None), (1, "G", None, None)],
        "rooms": [(1, "1", "x", 1, 1, 1), (2, "2", "x", 2, 1, 1)],
        "bookings": [(1, day, day, day, 1, 1, 1, [], None), (2, day, day, day, 1, 2, 1, [], None)],
        "booking_services": [(1, 1, 1), (2, 2, 1), (3, 1, None), (4, 1, 77)],
    }
    tables = {name: spark.createDataFrame(rows, shape[name]) for name, rows in made_up.items()}
    aside = hotel_load.hotel_database_load(spark, tables, "hotel_chain_test", str(tmp_path / "load"))
    assert {tuple(r) for r in aside.collect()} == {
        ("employees", 2, "rule"), ("rooms", 2, "reference"), ("bookings", 2, "reference"),
        ("booking_services", 2, "reference"), ("booking_services", 3, "rule"), ("booking_services", 4, "reference"),
    }
    kept = {name: [r[0] for r in spark.table(f"hotel_chain_test.{name}").collect()] for name in made_up}
    assert kept == {name: [1] for name in made_up}


def test_splitting_a_tariff_changes_no_charge(spark):
    day = dt.date.fromisoformat
    bookings = [
        (1, day("2019-12-30"), day("2020-01-03"), 1, [(1, 2), (2, None)]),
        (1, day("2019-12-30"), day("2020-01-03"), 1, [(1, 2), (2, None)]),
        (2, None, day("2020-01-03"), 1, [(3, 1)]),
        (3, day("2020-01-05"), day("2020-01-05"), None, []),
        (4, day("2020-01-05"), day("2020-01-07"), 9, None),
    ]
    shape = "booking_id bigint, begin_date date, end_date date, service_id bigint, services array<struct<booking_service_id:bigint,service_id:bigint>>"
    bookings = spark.createDataFrame(bookings, shape)
    whole = [(Decimal(5), day("2019-12-31"), day("2020-01-01"), 1), (Decimal(7), day("2020-01-02"), None, 1), (Decimal(3), day("2019-01-01"), None, 2)]
    split = [*whole[:1], (Decimal(7), day("2020-01-02"), day("2020-01-02"), 1), (Decimal(7), day("2020-01-03"), None, 1), whole[2]]
    for tariffs in (whole, split):
        found = booking_charges(bookings, spark.createDataFrame(tariffs, "price decimal(19,4), begin_date date, end_date date, service_id bigint"))
        assert sorted(tuple(r) for r in found.collect()) == [(1, 4, 17, 3, 2), (2, 0, 0, 0, 1), (3, 0, 0, 0, 0), (4, 2, 0, 0, 2)]
