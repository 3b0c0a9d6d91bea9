import glob
import os

import pytest

from tradelake.plans import customer_files as cf
from tradelake.sources.delimited import BadDelimitedValue, read_delimited, write_delimited
from tradelake.tables import Tables


def same_bag(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_bulk_copy_round_trip(spark, request, which, tmp_path):
    customers = Tables(spark, request.getfixturevalue(which)).customers
    copy = cf.customer_bulk_copy(spark, customers, str(tmp_path / "copy"))
    assert copy.schema == customers.schema
    assert same_bag(copy, customers)


def test_written_bytes(spark, tmp_path):
    df = spark.createDataFrame(
        [(1, "", None, True, "Ёлка \"x\""), (2, "a", "b", False, None)],
        "id long, s string, t string, flag boolean, u string",
    )
    write_delimited(df, str(tmp_path / "out"))
    text = "".join(open(p, "rb").read().decode("utf-16-le") for p in sorted(glob.glob(str(tmp_path / "out" / "part-*"))))
    lines = [line for line in text.split("\r\n") if line]
    assert sorted(lines) == sorted(['1%$ty&""%$ty&\\N%$ty&1%$ty&"Ёлка \\"x\\""', "2%$ty&a%$ty&b%$ty&0%$ty&\\N"])
    back = read_delimited(spark, str(tmp_path / "out"), df.schema)
    assert sorted(back.collect()) == sorted(df.collect())


def test_unsafe_values_are_refused(spark, tmp_path):
    for bad in ["line\nbreak", "has %$ty& inside", "\\N"]:
        df = spark.createDataFrame([(1, bad)], "id long, s string")
        with pytest.raises(BadDelimitedValue):
            write_delimited(df, str(tmp_path / f"x{abs(hash(bad))}"))


def test_malformed_lines_fail_the_load(spark, tmp_path):
    folder = tmp_path / "bad"
    os.makedirs(folder)
    schema = "id long, s string, d date"
    (folder / "short.csv").write_bytes("1%$ty&a\r\n".encode("utf-16-le"))
    with pytest.raises(Exception):
        read_delimited(spark, str(folder), spark.createDataFrame([], schema).schema).collect()
    os.remove(folder / "short.csv")
    (folder / "value.csv").write_bytes("x%$ty&a%$ty&2015-01-01\r\n".encode("utf-16-le"))
    with pytest.raises(Exception):
        read_delimited(spark, str(folder), spark.createDataFrame([], schema).schema).collect()


def test_clone_is_empty_with_same_columns(spark, sf_mid):
    clone = cf.customer_schema_clone_job(spark, sf_mid)
    customers = Tables(spark, sf_mid).customers
    assert clone.schema == customers.schema and clone.count() == 0


def test_catalog_names_resolve_to_one_table(spark, sf_mid, sf_small):
    cf.catalog_table_read(spark, sf_small)
    a = cf.catalog_table_read(spark, sf_mid, "customers")
    b = cf.catalog_table_read(spark, sf_mid, "sales.customers")
    c = cf.catalog_table_read(spark, sf_mid, "spark_catalog.sales.customers")
    customers = Tables(spark, sf_mid).customers
    for df in (a, b, c):
        assert df.columns == customers.columns and same_bag(df, customers)
    with pytest.raises(Exception):
        cf.catalog_table_read(spark, sf_mid, "sales.no_such_table")
    assert spark.catalog.currentDatabase() == "default"


def test_round_trip_is_zone_free(spark, tmp_path):
    import datetime as dt

    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        # a wall-clock time inside a daylight-saving gap of the session zone
        df = spark.createDataFrame(
            [(1, dt.datetime(2015, 3, 8, 2, 30, 0, 120000), dt.date(2015, 3, 8)), (2, dt.datetime(2015, 1, 1), None)],
            "id long, ts timestamp_ntz, d date",
        )
        write_delimited(df, str(tmp_path / "tz"))
        assert sorted(read_delimited(spark, str(tmp_path / "tz"), df.schema).collect()) == sorted(df.collect())
        text = "".join(open(p, "rb").read().decode("utf-16-le") for p in glob.glob(str(tmp_path / "tz" / "part-*")))
        assert "2015-03-08 02:30:00.120000" in text and "2015-01-01 00:00:00.000000" in text
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
