from pyspark.sql import functions as F

from tradelake.operators.contracts import (
    apply_defaults,
    check_violations,
    column_rule_violations,
    foreign_key_violations,
    max_length_violations,
    not_null_violations,
    primary_key_violations,
    unique_text_violations,
)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_column_rules_in_one_scan_equal_the_separate_checks(spark):
    # made-up rows: NULLs, an over-long value counted with its trailing blanks
    df = spark.createDataFrame([(1, None, "ab"), (2, "x" * 4 + " ", None), (3, "ok", "abc"), (None, None, None)], "id long, a string, b string")
    one = column_rule_violations(df, "t", "id", ["a"], {"a": 4, "b": 2})
    separate = not_null_violations(df, "t", "id", ["a"]).unionByName(max_length_violations(df, "t", "id", {"a": 4, "b": 2}))
    assert rows(one) == rows(separate)
    want = [("t", 1, "a", "not_null"), ("t", 2, "a", "max_length"), ("t", 3, "b", "max_length"), ("t", None, "a", "not_null")]
    assert rows(one) == sorted(want, key=repr)


def test_primary_key_reports_nulls_and_repeats(spark):
    df = spark.createDataFrame([(1,), (1,), (2,), (None,), (None,)], "id long")
    got = {(r.key_value, r.row_count) for r in primary_key_violations(df, "t", "id").collect()}
    assert got == {(1, 2), (None, 2)}


def test_unique_text_ignores_case_and_trailing_blanks(spark):
    df = spark.createDataFrame([(1, "101"), (2, "101 "), (3, "A1"), (4, "a1"), (5, "B"), (6, None), (7, None)], "id long, number string")
    assert sorted(r.id for r in unique_text_violations(df, "number", ["id"]).collect()) == [1, 2, 3, 4]


def test_foreign_keys_skip_null_children(spark):
    child = spark.createDataFrame([(1, 10), (2, None), (3, 99)], "id long, parent_id long")
    parent = spark.createDataFrame([(10,)], "pid long")
    assert rows(foreign_key_violations(child, "c.parent_id", "id", "parent_id", parent, "pid")) == [("c.parent_id", 3, 99)]


def test_checks_fail_only_on_false(spark):
    df = spark.createDataFrame([(1, 1, 2), (2, 3, 2), (3, None, 2)], "id long, a int, b int")
    assert rows(check_violations(df, "a_le_b", "id", F.col("a") <= F.col("b"))) == [("a_le_b", 2)]


def test_defaults_only_for_omitted_columns(spark):
    df = spark.createDataFrame([(1, None)], "id long, note string")
    out = apply_defaults(df, ["id", "note", "kind"], {"kind": F.lit("std"), "note": F.lit("x")}, {"id": "bigint", "note": "string", "kind": "string"})
    assert out.collect()[0].asDict() == {"id": 1, "note": None, "kind": "std"}


def test_references_of_one_child_in_one_pass_equal_separate_checks(spark):
    from tradelake.operators.contracts import foreign_key_violations_by_child

    child = spark.createDataFrame([(1, 10, 5), (2, None, 6), (3, 99, None), (4, 10, 7)], "id long, a long, b long")
    pa = spark.createDataFrame([(10,)], "pid long")
    pb = spark.createDataFrame([(5,), (6,)], "qid long")
    together = foreign_key_violations_by_child(child, "id", [("c.a", "a", pa, "pid"), ("c.b", "b", pb, "qid")])
    apart = foreign_key_violations(child, "c.a", "id", "a", pa, "pid").unionByName(foreign_key_violations(child, "c.b", "id", "b", pb, "qid"))
    assert rows(together) == rows(apart) == sorted([("c.a", 3, 99), ("c.b", 4, 7)], key=repr)
