"""Table changes as pure transformations: each returns the next table state with an ``action`` column.

``action`` is ``'INSERT'``, ``'UPDATE'`` or ``'DELETE'`` for the affected rows and NULL for untouched
ones, so the change rows (the ``OUTPUT`` of the change) and the next state come from the same frame.
Parquet tables cannot be updated in place; :func:`write_snapshot` writes a state to a new folder and
reads it back, which also cuts the lineage between successive changes.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelake.operators.numbering import assign_identity, high_water_mark

ACTION = "action"


class ChangeConflict(ValueError):
    """A change would break the table's key rules; nothing is written."""


def _typed_null(df: DataFrame, name: str) -> Column:
    return F.lit(None).cast(df.schema[name].dataType)


def insert_rows(
    target: DataFrame,
    new_rows: DataFrame,
    key: str,
    order: Sequence[str],
    after: int | None = None,
) -> DataFrame:
    """Append ``new_rows`` with keys above the high-water mark, numbered in ``order``.

    ``new_rows`` carries the target's columns (its key column, if any, is replaced). Returns the next
    state with ``action`` = 'INSERT' on the new rows.
    """
    mark = high_water_mark(target, key, after or 0)
    cols = [c for c in target.columns]
    extra = [o.split()[0] for o in order if o.split()[0] not in cols]
    source = new_rows.select(*[c for c in cols if c != key], *extra)
    keyed = assign_identity(source.withColumn(key, F.lit(None).cast("bigint")), key, order, mark)
    inserted = keyed.select(*cols).withColumn(ACTION, F.lit("INSERT"))
    return target.withColumn(ACTION, F.lit(None).cast("string")).unionByName(inserted)


def insert_values(target: DataFrame, rows: Sequence[Sequence], columns: Sequence[str] | None = None) -> DataFrame:
    """Append literal rows given in the order of ``columns`` (default: all target columns).

    Omitted columns are NULL. Returns the next state with ``action`` = 'INSERT' on the new rows.
    """
    spark = target.sparkSession
    names = list(columns or target.columns)
    schema = ", ".join(f"`{c}` {target.schema[c].dataType.simpleString()}" for c in names)
    new = spark.createDataFrame([tuple(r) for r in rows], schema)
    filled = new.select(*[F.col(c) if c in names else _typed_null(target, c).alias(c) for c in target.columns])
    return target.withColumn(ACTION, F.lit(None).cast("string")).unionByName(filled.withColumn(ACTION, F.lit("INSERT")))


def delete_rows(target: DataFrame, hit: Column) -> DataFrame:
    """Mark rows where ``hit`` is true as deleted; an unknown (NULL) test keeps the row."""
    return target.withColumn(ACTION, F.when(F.coalesce(hit, F.lit(False)), F.lit("DELETE")))


def update_rows(target: DataFrame, hit: Column, assignments: Mapping[str, Column]) -> DataFrame:
    """Apply ``assignments`` to rows where ``hit`` is true, all computed from the old values."""
    hit = F.coalesce(hit, F.lit(False))
    return target.withColumns(
        {**{c: F.when(hit, e).otherwise(F.col(c)) for c, e in assignments.items()}, ACTION: F.when(hit, F.lit("UPDATE"))}
    )


def merge_rows(
    target: DataFrame,
    source: DataFrame,
    match_key: str,
    updates: Mapping[str, Column],
    inserts: Mapping[str, Column],
    key: str,
    insert_order: Sequence[str],
    after: int | None = None,
    one_source_per_target: bool = True,
) -> DataFrame:
    """Merge ``source`` into ``target`` on ``match_key`` (a column both carry; NULL never matches).

    Matched target rows get ``updates`` (expressions over ``t.<col>`` and ``s.<col>``); unmatched
    source rows become new rows from ``inserts`` (expressions over ``s.<col>``; missing columns are
    NULL) with keys above the high-water mark in ``insert_order`` (columns of the new rows); other
    target rows stay. Both joins have the source or fewer rows on one side, so a small source is
    broadcast and the target is not shuffled. With ``one_source_per_target`` a target matched by several source rows is an error.
    """
    # the source keys found in the target: no more than the source, whatever the size of the target
    hits = target.select(F.col(match_key).alias("__hit")).join(
        source.select(F.col(match_key).alias("__hit")), "__hit", "left_semi"
    ).distinct()
    s = source.withColumn("__in_s", F.lit(True)).alias("s")
    matches = F.col(f"s.{match_key}") == F.col("__hit")

    if one_source_per_target:
        # all source rows with one key match the same targets, so a repeated matching key is a clash
        clash = s.join(hits, matches, "left_semi").groupBy(match_key).count().where(F.col("count") > F.lit(1))
        if clash.limit(1).count() > 0:
            raise ChangeConflict("several source rows match one target row")

    cols = target.columns
    in_s = F.col("s.__in_s").isNotNull()
    kept = target.alias("t").join(s, F.col(f"t.{match_key}") == F.col(f"s.{match_key}"), "left").select(
        *[F.when(in_s, updates[c]).otherwise(F.col(f"t.{c}")).alias(c) if c in updates else F.col(f"t.{c}").alias(c) for c in cols],
        F.when(in_s, F.lit("UPDATE")).alias(ACTION),
    )
    order_cols = [o.split()[0] for o in insert_order]
    new = s.join(hits, matches, "left_anti").select(
        *[(inserts[c] if c in inserts else _typed_null(target, c)).cast(target.schema[c].dataType).alias(c) for c in cols],
        *[F.col(f"s.{c}").alias(f"__order_{c}") for c in order_cols if c not in cols],
    )
    order = [o if o.split()[0] in cols else "__order_" + o for o in insert_order]
    mark = high_water_mark(target, key, after or 0)
    keyed = assign_identity(new, key, order, mark).select(*cols).withColumn(ACTION, F.lit("INSERT"))
    return kept.unionByName(keyed)


def next_state(changed: DataFrame) -> DataFrame:
    """The table after the change: deleted rows removed, the action column dropped."""
    return changed.where(F.col(ACTION).isNull() | (F.col(ACTION) != F.lit("DELETE"))).drop(ACTION)


def change_rows(changed: DataFrame) -> DataFrame:
    """The affected rows with their action (new values for inserts and updates, old for deletes)."""
    return changed.where(F.col(ACTION).isNotNull())


def check_new_keys(changed: DataFrame, previous: DataFrame, key: str) -> None:
    """Refuse a change whose inserted keys collide with keys already in the table."""
    inserted = changed.where(F.col(ACTION) == F.lit("INSERT")).select(key)
    if inserted.join(previous.select(key), key, "left_semi").limit(1).count() > 0:
        raise ChangeConflict(f"inserted {key} values collide with existing ones")


def write_snapshot(changed: DataFrame, path: str) -> DataFrame:
    """Write a changed table (with its action column) to a new folder and read it back."""
    changed.write.mode("errorifexists").parquet(path)
    return changed.sparkSession.read.parquet(path)
