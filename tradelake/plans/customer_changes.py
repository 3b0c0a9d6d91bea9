"""The customer change exercise: insert test copies, delete one, update one, merge by name.

Each step is a pure function from the current customer table to a changed frame (next state plus
an ``action`` column, see :mod:`tradelake.operators.changes`). The sequence job writes every state
to its own new folder and reads it back before the next step, so a step never reads a path it is
writing and each state is a stable snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.functions.text import contains_ci, text_key
from tradelake.operators.changes import (
    ACTION,
    change_rows,
    check_new_keys,
    delete_rows,
    insert_rows,
    merge_rows,
    next_state,
    update_rows,
    write_snapshot,
)
from tradelake.operators.numbering import high_water_mark
from tradelake.session import new_location
from tradelake.tables import Tables, customers_once

MATCH_WORD = "test"


def customer_test_insert(customers: DataFrame, n: int = 5, after: int | None = None) -> DataFrame:
    """Copy the ``n`` lowest-keyed customers back in under new keys, with ' Test' appended to the name.

    New keys lie above the high-water mark (``after`` or the highest key) and follow the source key.
    """
    lowest = customers.select("customer_id").distinct().orderBy("customer_id").limit(n)
    source = (
        customers_once(customers)
        .join(lowest, "customer_id", "left_semi")
        .withColumn("customer_name", F.concat(F.col("customer_name"), F.lit(" Test")))
        .withColumnRenamed("customer_id", "source_customer_id")
    )
    return insert_rows(customers, source, "customer_id", ["source_customer_id"], after)


def lowest_matching_id(customers: DataFrame, word: str = MATCH_WORD):
    """Smallest customer id whose name contains ``word`` (case ignored), or None."""
    return customers.where(contains_ci(F.col("customer_name"), word)).agg(F.min("customer_id")).first()[0]


def customer_test_delete(customers: DataFrame, word: str = MATCH_WORD) -> DataFrame:
    """Delete every row of the lowest-keyed customer whose name contains ``word``."""
    target = lowest_matching_id(customers, word)
    return delete_rows(customers, F.col("customer_id") == F.lit(target) if target is not None else F.lit(False))


def customer_test_update(customers: DataFrame, word: str = MATCH_WORD) -> DataFrame:
    """Append ' update' to the name of every row of the lowest-keyed customer matching ``word``."""
    target = lowest_matching_id(customers, word)
    hit = F.col("customer_id") == F.lit(target) if target is not None else F.lit(False)
    return update_rows(customers, hit, {"customer_name": F.concat(F.col("customer_name"), F.lit(" update"))})


def customer_merge_upsert(customers: DataFrame, source: DataFrame, after: int | None = None) -> DataFrame:
    """Merge ``source`` customer rows into ``customers`` by name (case and trailing blanks ignored).

    Matched customers are renamed to source name + ' Test merge update'; unmatched source rows are
    inserted with new keys in order of name. Two source rows matching one customer is an error.
    """
    cols = customers.columns
    target = customers.withColumn("__name_key", text_key(F.col("customer_name")))
    src = source.select(*[c for c in cols if c != "customer_id"]).withColumn("__name_key", text_key(F.col("customer_name")))
    changed = merge_rows(
        target,
        src,
        "__name_key",
        updates={"customer_name": F.concat(F.col("s.customer_name"), F.lit(" Test merge update"))},
        inserts={c: F.col(f"s.{c}") for c in cols if c != "customer_id"},
        key="customer_id",
        insert_order=["customer_name"],
        after=after,
    )
    return changed.drop("__name_key")


def customers_matching(customers: DataFrame, word: str = MATCH_WORD) -> DataFrame:
    """The customers whose name contains ``word``, case ignored: the merge source of the sequence."""
    return customers.where(contains_ci(F.col("customer_name"), word))


def _step(changed: DataFrame, previous: DataFrame, location: str) -> tuple[DataFrame, DataFrame]:
    check_new_keys(changed, previous, "customer_id")
    stored = write_snapshot(changed, location)
    return next_state(stored), change_rows(stored)


def customer_change_sequence(spark: SparkSession, customers: DataFrame, out_dir: str) -> dict[str, DataFrame]:
    """Insert five test copies, delete one, update one, merge the test customers back by name.

    Every intermediate state is written to its own folder under ``out_dir``; the change rows of the
    insert and merge steps are kept with them. Keys assigned on insert are never reused because the
    high-water mark is carried through the steps. Returns the final state and the change rows.
    """
    mark = high_water_mark(customers, "customer_id")
    state, inserted = _step(customer_test_insert(customers, after=mark), customers, f"{out_dir}/1_insert")
    mark = high_water_mark(state, "customer_id", mark)
    state, deleted = _step(customer_test_delete(state), state, f"{out_dir}/2_delete")
    state, updated = _step(customer_test_update(state), state, f"{out_dir}/3_update")
    state, merged = _step(customer_merge_upsert(state, customers_matching(state), after=mark), state, f"{out_dir}/4_merge")
    state.write.parquet(f"{out_dir}/customers")
    final = spark.read.parquet(f"{out_dir}/customers")
    return {"customers": final, "inserted": inserted, "deleted": deleted, "updated": updated, "merged": merged}


def customer_change_sequence_job(spark: SparkSession, folder: str) -> DataFrame:
    out = new_location(spark, "customer_change_sequence")
    return customer_change_sequence(spark, Tables(spark, folder).customers, out)["customers"]


def customer_test_insert_job(spark: SparkSession, folder: str) -> DataFrame:
    """Insert the test copies, write the next customer snapshot, return the inserted rows."""
    customers = Tables(spark, folder).customers
    _, inserted = _step(customer_test_insert(customers), customers, new_location(spark, "customer_test_insert"))
    return inserted.select(*customers.columns, ACTION)


TEST_COPIES_CTE_SQL = """
WITH mark AS (SELECT max(customer_id) AS mx FROM customers),
lowest AS (SELECT DISTINCT customer_id FROM customers ORDER BY customer_id LIMIT 5),
src AS (SELECT DISTINCT * FROM customers WHERE customer_id IN (SELECT customer_id FROM lowest)),
inserted AS (
  SELECT * REPLACE ((SELECT mx FROM mark) + row_number() OVER (ORDER BY customer_id) AS customer_id,
                    customer_name || ' Test' AS customer_name)
  FROM src
)
"""

CUSTOMER_TEST_INSERT_SQL = TEST_COPIES_CTE_SQL + "SELECT *, 'INSERT' AS action FROM inserted"

# The states of the change sequence as SQL common table expressions
CHANGE_STATES_CTE_SQL = TEST_COPIES_CTE_SQL + """,
after_insert AS (SELECT * FROM customers UNION ALL SELECT * FROM inserted),
deleted_id AS (SELECT min(customer_id) AS id FROM after_insert WHERE customer_name ILIKE '%test%'),
after_delete AS (SELECT * FROM after_insert WHERE customer_id IS DISTINCT FROM (SELECT id FROM deleted_id)),
updated_id AS (SELECT min(customer_id) AS id FROM after_delete WHERE customer_name ILIKE '%test%'),
after_update AS (
  SELECT * REPLACE (CASE WHEN customer_id = (SELECT id FROM updated_id) THEN customer_name || ' update'
                         ELSE customer_name END AS customer_name)
  FROM after_delete
)
"""

# The merge source is the test customers themselves, so every one of them is renamed and none inserted
CUSTOMER_CHANGE_SEQUENCE_SQL = CHANGE_STATES_CTE_SQL + """
SELECT * REPLACE (CASE WHEN customer_name ILIKE '%test%' THEN customer_name || ' Test merge update'
                       ELSE customer_name END AS customer_name)
FROM after_update
"""
