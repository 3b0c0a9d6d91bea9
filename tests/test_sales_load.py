import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same_bag, physical_plan, spark_rows
from tradelake.plans import sales_load as sl
from tradelake.tables import INVOICE_LINES_SCHEMA, Tables

CASES = [
    (sl.sales_snapshot_load_job, sl.SALES_SNAPSHOT_LOAD_SQL),
    (sl.invoice_enriched_job, sl.INVOICE_ENRICHED_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_mid, job, sql):
    assert assert_same_bag(job(spark, sf_mid), sf_mid, sql) > 0


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same_bag(job(spark, odd_dir), odd_dir, sql)


def test_loaded_and_quarantined_cover_distinct_rows(spark, odd_dir, tmp_path):
    t = Tables(spark, odd_dir)
    out = str(tmp_path / "load")
    loaded = sl.sales_snapshot_load(spark, t.invoices, f"{odd_dir}/invoice_lines.parquet", out)
    held = spark.read.parquet(f"{out}/quarantine").drop("problem")
    both = loaded.unionByName(held)
    distinct = t.invoice_lines.distinct()
    assert both.exceptAll(distinct).count() == 0 and distinct.exceptAll(both).count() == 0
    assert loaded.select("invoice_line_id").distinct().count() == loaded.count()


def test_mismatched_files_fail(spark, tmp_path):
    spark.createDataFrame([(1, "x")], "invoice_line_id long, description string").write.parquet(str(tmp_path / "bad"))
    with pytest.raises(sl.SchemaMismatch):
        sl.read_declared(spark, str(tmp_path / "bad"), "invoice_line_id bigint, description int")


def test_one_file_without_a_column_fails(spark, odd_dir, tmp_path):
    lines = Tables(spark, odd_dir).invoice_lines.limit(50)
    path = str(tmp_path / "lines")
    lines.write.parquet(path)
    assert sl.read_declared(spark, path, INVOICE_LINES_SCHEMA).count() == 50
    lines.withColumn("extended_price", F.lit(None).cast("decimal(18,2)")).write.mode("append").parquet(path)
    assert sl.read_declared(spark, path, INVOICE_LINES_SCHEMA).count() == 100
    lines.drop("extended_price").write.mode("append").parquet(path)
    with pytest.raises(sl.SchemaMismatch, match="extended_price"):
        sl.read_declared(spark, path, INVOICE_LINES_SCHEMA)
