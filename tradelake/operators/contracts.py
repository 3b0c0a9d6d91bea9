"""Table contracts checked as whole-table jobs that return the violating rows.

Parquet tables accept NULLs in NOT NULL columns and have no key, unique or check constraints, so the
rules are enforced by these jobs before a write. Every check is one scan (plus one aggregate or one
anti join), so it runs distributed over any table size.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelake.functions.text import text_key


def not_null_violations(df: DataFrame, table: str, key: str, columns: Sequence[str]) -> DataFrame:
    """(table_name, row_key, column_name, rule='not_null') for each NULL in ``columns``."""
    parts = [
        df.where(F.col(c).isNull()).select(
            F.lit(table).alias("table_name"), F.col(key).alias("row_key"), F.lit(c).alias("column_name"), F.lit("not_null").alias("rule")
        )
        for c in columns
    ]
    return _union(parts)


def max_length_violations(df: DataFrame, table: str, key: str, limits: Mapping[str, int]) -> DataFrame:
    """(table_name, row_key, column_name, rule='max_length') for text longer than its limit.

    Length counts characters, trailing blanks included.
    """
    parts = [
        df.where(F.length(F.col(c)) > F.lit(n)).select(
            F.lit(table).alias("table_name"), F.col(key).alias("row_key"), F.lit(c).alias("column_name"), F.lit("max_length").alias("rule")
        )
        for c, n in limits.items()
    ]
    return _union(parts)


def column_rule_violations(
    df: DataFrame, table: str, key: str, not_null: Sequence[str], limits: Mapping[str, int]
) -> DataFrame:
    """NOT NULL and length violations of one table in a single scan.

    Each row yields an array of its (column_name, rule) failures, which is exploded; rows without
    failures yield nothing. Output: (table_name, row_key, column_name, rule).
    """
    checks = [F.when(F.col(c).isNull(), F.struct(F.lit(c).alias("column_name"), F.lit("not_null").alias("rule"))) for c in not_null]
    checks += [
        F.when(F.length(F.col(c)) > F.lit(n), F.struct(F.lit(c).alias("column_name"), F.lit("max_length").alias("rule")))
        for c, n in limits.items()
    ]
    failed = F.filter(F.array(*checks), lambda v: v.isNotNull())
    return (
        df.select(F.col(key).alias("row_key"), failed.alias("failed"))
        .where(F.size("failed") > F.lit(0))
        .select(F.lit(table).alias("table_name"), "row_key", F.explode("failed").alias("v"))
        .select("table_name", "row_key", "v.column_name", "v.rule")
    )


def primary_key_violations(df: DataFrame, table: str, key: str) -> DataFrame:
    """(table_name, key_value, row_count) for key values that are NULL or held by several rows."""
    counts = df.groupBy(F.col(key).alias("key_value")).agg(F.count(F.lit(1)).alias("row_count"))
    return counts.where(F.col("key_value").isNull() | (F.col("row_count") > F.lit(1))).select(
        F.lit(table).alias("table_name"), "key_value", "row_count"
    )


def unique_text_violations(df: DataFrame, column: str, keep: Sequence[str]) -> DataFrame:
    """Rows whose ``column`` equals another row's, ignoring case and trailing blanks; NULLs not compared."""
    keyed = df.where(F.col(column).isNotNull()).withColumn("__text_key", text_key(F.col(column)))
    shared = keyed.groupBy("__text_key").count().where(F.col("count") > F.lit(1)).select("__text_key")
    return keyed.join(shared, "__text_key", "left_semi").select(*keep)


def foreign_key_violations(
    child: DataFrame, relation: str, child_key: str, column: str, parent: DataFrame, parent_key: str
) -> DataFrame:
    """(relation, child_key, missing_value) for non-NULL child values with no parent row."""
    parents = parent.select(F.col(parent_key).alias(column))
    return (
        child.where(F.col(column).isNotNull())
        .join(parents, column, "left_anti")
        .select(F.lit(relation).alias("relation"), F.col(child_key).alias("child_key"), F.col(column).alias("missing_value"))
    )


def foreign_key_violations_by_child(
    child: DataFrame, child_key: str, references: Sequence[tuple[str, str, DataFrame, str]]
) -> DataFrame:
    """Several references of one child table checked in one scan of it.

    ``references`` holds (relation, column, parent, parent_key). Each parent is looked up by itself, so
    Spark broadcasts the small ones and the child is shuffled only for the large ones. Output as
    :func:`foreign_key_violations`.
    """
    rows = child.select(
        F.col(child_key).alias("child_key"),
        *[F.col(column).cast("bigint").alias(f"value_{i}") for i, (_, column, _, _) in enumerate(references)],
    )
    missing = []
    for i, (relation, _, parent, parent_key) in enumerate(references):
        known = parent.select(F.col(parent_key).cast("bigint").alias(f"value_{i}")).distinct().withColumn(f"known_{i}", F.lit(True))
        rows = rows.join(known, f"value_{i}", "left")
        missing.append(
            F.when(
                F.col(f"value_{i}").isNotNull() & F.col(f"known_{i}").isNull(),
                F.struct(F.lit(relation).alias("relation"), F.col(f"value_{i}").alias("missing_value")),
            )
        )
    return rows.select("child_key", F.explode(F.array_compact(F.array(*missing))).alias("m")).select(
        "m.relation", "child_key", "m.missing_value"
    )


def check_violations(df: DataFrame, rule: str, key: str, predicate: Column) -> DataFrame:
    """(rule, row_key) for rows where ``predicate`` is false; an unknown (NULL) result passes."""
    return df.where(~F.coalesce(predicate, F.lit(True))).select(F.lit(rule).alias("rule"), F.col(key).alias("row_key"))


def apply_defaults(rows: DataFrame, columns: Sequence[str], defaults: Mapping[str, Column], types: Mapping[str, str]) -> DataFrame:
    """Rows of an insert that may omit columns: an omitted column takes its default (or NULL).

    A column present in ``rows`` keeps its values, explicit NULLs included.
    """
    return rows.select(
        *[
            F.col(c) if c in rows.columns else defaults.get(c, F.lit(None)).cast(types[c]).alias(c)
            for c in columns
        ]
    )


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
