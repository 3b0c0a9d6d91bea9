import pytest
from pyspark.sql import functions as F

from tradelake.operators.changes import ChangeConflict, change_rows, next_state
from tradelake.plans import customer_changes as cc
from tradelake.tables import Tables


def test_sequence_end_state(spark, sf_mid, tmp_path):
    customers = Tables(spark, sf_mid).customers
    out = cc.customer_change_sequence(spark, customers, str(tmp_path / "seq"))
    final = out["customers"]
    base_max = customers.agg(F.max("customer_id")).first()[0]
    new = final.where(F.col("customer_id") > base_max).orderBy("customer_id").collect()
    assert len(new) == 4
    names = [r.customer_name for r in new]
    assert sum(n.endswith(" Test update Test merge update") for n in names) == 1
    assert sum(n.endswith(" Test Test merge update") for n in names) == 3
    assert min(r.customer_id for r in new) == base_max + 2
    old = final.where(F.col("customer_id") <= base_max)
    assert old.exceptAll(customers).count() == 0 and customers.exceptAll(old).count() == 0
    assert out["inserted"].count() == 5
    assert out["merged"].where("action = 'UPDATE'").count() == 4
    assert out["merged"].where("action = 'INSERT'").count() == 0


def test_insert_keys_follow_source_ids(spark, sf_mid):
    customers = Tables(spark, sf_mid).customers
    rows = change_rows(cc.customer_test_insert(customers)).orderBy("customer_id").collect()
    base = customers.agg(F.max("customer_id")).first()[0]
    assert [r.customer_id for r in rows] == [base + i for i in range(1, 6)]
    assert all(r.customer_name.endswith(" Test") for r in rows)


def test_merge_inserts_unmatched_and_rejects_double_match(spark):
    schema = "customer_id long, customer_name string, phone_number string"
    target = spark.createDataFrame([(1, "Alpha", "1"), (2, "beta ", "2"), (3, None, "3")], schema)
    source = spark.createDataFrame([(None, "ALPHA", "9"), (None, "Zeta", "8"), (None, "Gamma", "7"), (None, None, "6")], schema)
    changed = cc.customer_merge_upsert(target, source)
    state = {r.customer_id: (r.customer_name, r.phone_number) for r in next_state(changed).collect()}
    assert state[1] == ("ALPHA Test merge update", "1")
    assert state[2] == ("beta ", "2") and state[3] == (None, "3")
    # unmatched rows are inserted by name order: NULL name last, then Gamma, Zeta
    assert state[4] == ("Gamma", "7") and state[5] == ("Zeta", "8") and state[6] == (None, "6")
    clash = spark.createDataFrame([(None, "beta", "1"), (None, "BETA", "2")], schema)
    with pytest.raises(ChangeConflict):
        cc.customer_merge_upsert(target, clash)


def test_delete_and_update_touch_only_the_lowest_match(spark):
    schema = "customer_id long, customer_name string"
    df = spark.createDataFrame([(7, "a TEST"), (7, "a TEST"), (9, "b test"), (3, None), (1, "plain")], schema)
    deleted = change_rows(cc.customer_test_delete(df)).collect()
    assert [r.customer_id for r in deleted] == [7, 7]
    updated = next_state(cc.customer_test_update(df)).orderBy("customer_id", "customer_name").collect()
    assert [r.customer_name for r in updated if r.customer_id == 7] == ["a TEST update", "a TEST update"]
    assert [r.customer_name for r in updated if r.customer_id == 9] == ["b test"]


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_insert_job_matches_sql(spark, request, which):
    from tests.oracle import assert_same_bag

    folder = request.getfixturevalue(which)
    assert assert_same_bag(cc.customer_test_insert_job(spark, folder), folder, cc.CUSTOMER_TEST_INSERT_SQL) == 5


def test_insert_literal_values(spark):
    from tradelake.operators.changes import insert_values

    # made-up rows for the test
    target = spark.createDataFrame([(1, "x", 5)], "id long, name string, n int")
    changed = insert_values(target, [(2, "b,a,c"), (3, None)], ["id", "name"])
    assert sorted(tuple(r) for r in next_state(changed).collect()) == [(1, "x", 5), (2, "b,a,c", None), (3, None, None)]
    assert change_rows(changed).count() == 2


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_sequence_job_matches_sql(spark, request, which):
    from tests.oracle import assert_same_bag

    folder = request.getfixturevalue(which)
    assert assert_same_bag(cc.customer_change_sequence_job(spark, folder), folder, cc.CUSTOMER_CHANGE_SEQUENCE_SQL) > 0
