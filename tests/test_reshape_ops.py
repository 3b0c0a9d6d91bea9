import pytest
from pyspark.sql import functions as F

from tradelake.operators.reshape import TooManyLabels, discover_labels, pivot_sum, unpivot_non_null


def test_pivot_sum_cells_and_labels(spark):
    # made-up rows: a NULL label key, labels that contain dots and brackets
    df = spark.createDataFrame(
        [("m1", "a.b", 1), ("m1", "a.b", 2), ("m2", "c]", 5), ("m2", None, 7)], "month string, k string, q long"
    )
    labels = discover_labels(df.withColumn("label", F.upper("k")), "k", "label", 10)
    assert labels == [("a.b", "A.B"), ("c]", "C]")]
    wide = pivot_sum(df, ["month"], "k", labels, F.col("q"))
    assert wide.columns == ["month", "A.B", "C]"]
    assert sorted(tuple(r) for r in wide.collect()) == [("m1", 3, None), ("m2", None, 5)]
    with pytest.raises(TooManyLabels):
        discover_labels(df.withColumn("label", F.col("k")), "k", "label", 1)


def test_unpivot_drops_nulls_keeps_empty(spark):
    df = spark.createDataFrame([(1, "x", None), (2, "", "y")], "id long, a string, b string")
    got = sorted(tuple(r) for r in unpivot_non_null(df, ["id"], ["a", "b"], "source_column", "value").collect())
    assert got == [(1, "a", "x"), (2, "a", ""), (2, "b", "y")]


def test_pivot_plan_has_no_expression_per_column(spark):
    """A plan that repeats an expression for each of many labels fills the driver."""
    df = spark.createDataFrame([("m1", "a", 1), ("m1", "b", 2), ("m2", "b", 5)], "month string, k string, q long")
    wide = pivot_sum(df, ["month"], "k", [("a", "same"), ("b", "same")], F.col("q"))
    assert wide.columns == ["month", "same", "same"]
    assert sorted(tuple(r) for r in wide.collect()) == [("m1", 1, 2), ("m2", None, 5)]
    many = pivot_sum(df, ["month"], "k", [("a", "A"), *((f"k{i}", f"K{i}") for i in range(300))], F.col("q"))
    plan = many._jdf.queryExecution().optimizedPlan()
    assert plan.nodeName() == "MapInArrow"
    assert sorted((r["month"], r["A"], r["K299"]) for r in many.collect()) == [("m1", 1, None), ("m2", None, None)]
