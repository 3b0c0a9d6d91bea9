"""Demand for stock items, pairs bought together, their versions and list prices."""

import datetime as dt

import pytest

from tests.oracle import assert_same_bag
from tradelake.plans import item_demand

CASES = [
    (item_demand.stock_peak_demand_job, item_demand.STOCK_PEAK_DEMAND_SQL),
    (item_demand.items_bought_together_job, item_demand.ITEMS_BOUGHT_TOGETHER_SQL),
]


@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, request, job, sql, folder):
    path = request.getfixturevalue(folder)
    assert assert_same_bag(job(spark, path), path, sql) > 0


def test_demand_runs_over_days_without_sales(spark):
    items = spark.createDataFrame([(1, 3), (2, 0), (3, 2**31 - 1)], "stock_item_id bigint, lead_time_days int")
    days = {1: "2020-01-01", 2: "2020-01-03", 3: "2020-01-04", 4: "2020-01-04"}
    invoices = spark.createDataFrame(
        [(i, dt.date.fromisoformat(d), i == 4) for i, d in days.items()], "invoice_id bigint, invoice_date date, is_credit_note boolean"
    )
    lines = [(1, 1, 1, 5), (2, 2, 1, 5), (3, 3, 1, 5), (3, 3, 1, 5), (4, 4, 1, 99), (5, 1, 2, 7), (6, 3, 2, 7), (7, 9, 1, 99), (8, 1, 3, -1), (9, 1, 3, None)]
    lines = spark.createDataFrame(lines, "invoice_line_id bigint, invoice_id bigint, stock_item_id bigint, quantity int")
    found = {r.stock_item_id: (r.peak_quantity, r.peak_date) for r in item_demand.stock_peak_demand(items, invoices, lines).collect()}
    assert found == {1: (10, dt.date(2020, 1, 3)), 2: (7, dt.date(2020, 1, 1)), 3: (0, None)}


def apply_one_by_one(items, changes):
    """Versions by plain replay of all changes, the reference for the windowed form."""
    history = {}
    for key, (known, values) in items.items():
        history[key] = [(None, values)] if known else []
        mine = sorted((c for c in changes if c[0] == key), key=lambda c: c[1:4])
        last = {c[1]: c[4] for c in mine}
        for received, state in last.items():
            if not history[key] or history[key][-1][1] != state:
                history[key].append((received, state))
    return history
