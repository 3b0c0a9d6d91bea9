from pyspark.sql import functions as F

from tradelake.streaming.monthly_sales import latest_result, near_ids, start_monthly_sales_stream


def test_near_ids_hold_all_ids_and_skip_what_lies_between(spark):
    ids = [3, None, *range(1_000_000, 1_000_500), 1_000_700]
    frame = spark.createDataFrame([(at,) for at in ids], "invoice_id long")
    near = near_ids(frame, "invoice_id")
    assert frame.where(near).count() == len(ids) - 1
    assert spark.range(1_100_000).withColumnRenamed("id", "invoice_id").where(near).count() < 1000
    assert frame.where(near_ids(frame.where("false"), "invoice_id")).count() == 0


def test_batches_of_old_new_and_unknown_invoices_add_up(spark, tmp_path):
    """Made-up lines: a late one for an old invoice, one of no invoice, one without a price."""
    invoices = spark.sql(
        "SELECT * FROM VALUES (1L, DATE'2020-01-05'), (2L, DATE'2020-01-09'), (900L, DATE'2021-03-01'), (901L, DATE'2021-04-01') "
        "AS t(invoice_id, invoice_date)"
    )
    source, out = str(tmp_path / "lines"), str(tmp_path / "out")
    batches = [
        [(1, "2.50", "5.00"), (77, "9.00", "9.00")],
        [(900, "4.00", "4.00"), (2, "3.50", "7.00")],
        [(None, "1.00", "1.00"), (900, None, "0.01")],
    ]
    for number, lines in enumerate(batches):
        made = spark.createDataFrame(lines, "invoice_id long, unit_price string, extended_price string")
        prices = {name: F.col(name).cast("decimal(18,2)") for name in ("unit_price", "extended_price")}
        made.withColumns(prices).coalesce(1).write.mode("append").parquet(source)
        if number:  # the first run takes two files, each later one what has come since
            start_monthly_sales_stream(spark, source, invoices, f"{out}/result", f"{out}/progress").awaitTermination()
    found = {(row[0], row[1]): (row[2], str(row[3])) for row in latest_result(spark, f"{out}/result").collect()}
    assert found == {(2020, 1): (3.0, "12.00"), (2021, 3): (4.0, "4.01"), (2021, 4): (None, "None")}
