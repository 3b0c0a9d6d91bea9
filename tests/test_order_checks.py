import pytest

from tests.oracle import assert_same_bag
from tradelake.plans import order_checks, room_services
from tradelake.plans.word_lists import TextTooLong, insert_word_lists
from tradelake.tables import Tables

CASES = [
    (order_checks.order_invoice_reconciliation_job, order_checks.ORDER_INVOICE_RECONCILIATION_SQL),
    (room_services.room_service_move_job, room_services.ROOM_SERVICE_MOVE_SQL),
]


@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, request, job, sql, folder):
    path = request.getfixturevalue(folder)
    assert assert_same_bag(job(spark, path), path, sql) > 0


def test_no_booking_is_lost_when_services_move(spark, odd_dir, tmp_path):
    t = Tables(spark, odd_dir)
    out = str(tmp_path / "moved")
    rooms = room_services.room_service_move(spark, t.rooms, t.bookings, t.ref_codes, out)
    kept, aside = spark.read.parquet(f"{out}/bookings"), spark.read.parquet(f"{out}/set_aside")
    assert "service_id" not in kept.columns
    assert kept.count() + aside.count() == t.bookings.count()
    agreeing = aside.join(rooms.select("room_id", "service_id"), ["room_id", "service_id"], "left_semi")
    assert aside.count() > 0 and agreeing.count() == 0


def test_literal_insert_is_all_or_nothing(spark, tmp_path):
    stored = str(tmp_path / "stored")
    spark.createDataFrame([("a,b",), (None,), ("x" * 300,)], "data string").write.parquet(stored)
    added = insert_word_lists(spark, stored, ["a,b", "a,b", "x" * 255], str(tmp_path / "next"))
    assert sorted(r.data for r in added.where("action = 'INSERT'").collect()) == ["a,b", "a,b", "x" * 255]
    assert added.where("action IS NULL").count() == 3
    with pytest.raises(TextTooLong):
        insert_word_lists(spark, stored, ["ok", "x" * 256], str(tmp_path / "refused"))
    assert not (tmp_path / "refused").exists()
