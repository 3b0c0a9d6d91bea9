"""Helpers shared by the text operators."""

from __future__ import annotations

import gc
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tradelake.session import new_location, work_dir

ROW = "__row"


def map_texts(
    docs: DataFrame,
    task: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    columns: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    also: tuple[str, ...] = (),
) -> DataFrame:
    """Run ``task`` over (id, text as UTF-8 bytes, ``also``) of every document.

    Only these columns reach Python, so further columns may have any name. A missing text arrives as
    an empty one. The result has the id under its own name and type, then ``columns``.

    Python processes outlive their tasks, so each task ends by giving back the memory that Arrow holds in reserve.
    """

    def tidy(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from task(batches)
        pa.default_memory_pool().release_unused()

    schema = StructType([StructField("id", docs.schema[id_col].dataType), *StructType.fromDDL(columns)])
    rows = docs.select(
        F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"), *also
    )
    return rows.mapInArrow(tidy, schema).withColumnRenamed("id", id_col)


def map_rows(
    docs: DataFrame, task: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], columns: str, text_col: str = "text"
) -> DataFrame:
    """Run ``task`` as in :func:`map_texts`, with the whole row as the id; it comes back as the column ``row``.

    So a task may judge or leave out rows by their text, and nothing has to be matched to them afterwards.
    """
    return map_texts(docs.select(F.struct(*map(quoted, docs.columns)).alias("row"), quoted(text_col).alias("text")), task, columns, "row")


def quoted(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")


def texts(batch: pa.RecordBatch) -> Iterator[str]:
    """The texts of a batch; bytes that are no UTF-8 become replacement characters."""
    return (value.as_py().decode("utf-8", "replace") for value in batch.column("text"))


def with_columns(batch: pa.RecordBatch, schema: list[tuple[str, pa.DataType]], *values) -> pa.RecordBatch:
    """The ids of ``batch`` beside newly computed columns."""
    arrays = [pa.array(column, type=kind) for column, (_, kind) in zip(values, schema, strict=True)]
    return pa.RecordBatch.from_arrays([batch.column("id"), *arrays], ["id", *(name for name, _ in schema)])


def whole_groups(batches: Iterator[pa.RecordBatch], *keys: str) -> Iterator[pa.RecordBatch]:
    """Sorted batches cut anew so that rows of equal ``keys`` are never in two of them."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(key).to_numpy(zero_copy_only=False) for key in keys]
        changes = np.flatnonzero(np.logical_or.reduce([column[1:] != column[:-1] for column in columns]))
        start = int(changes[-1]) + 1 if len(changes) else 0
        if start or (held and last != [column[0] for column in columns]):
            if full := [*held, *([batch.slice(0, start)] if start else [])]:
                yield pa.concat_batches(full)
            held = []
        held.append(batch.slice(start))
        last = [column[-1] for column in columns]
    if held:
        yield pa.concat_batches(held)


def free_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of finished steps.

    It does so once Python and the JVM of the driver have collected the frames and plans that refer to them. A driver
    with little to do may not collect garbage for a long time, and the files of all steps would then fill the disks
    together.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def kept(frame: DataFrame) -> DataFrame:
    """The frame written once to the shared checkpoint folder, so that later steps don't compute it again."""
    work_dir(frame.sparkSession)
    return frame.checkpoint(eager=True)


def stored(frame: DataFrame, label: str) -> DataFrame:
    """The frame written as Parquet to the shared work folder and read again, so that Spark knows its size."""
    spark = frame.sparkSession
    place = new_location(spark, label)
    frame.write.parquet(place)
    return spark.read.schema(frame.schema).parquet(place)


def numbered(frame: DataFrame) -> DataFrame:
    """The frame with a number of its own for each row in the column ``ROW``, the same whenever it is read.

    Rows of files are numbered by their file, in the order of its name, and their place in it, so nothing is
    copied; the list of files that goes to the tasks is one that Spark holds for the frame anyway. Other frames
    are written first.
    """
    try:
        frame.select("_metadata.row_index")
    except AnalysisException:
        frame = stored(frame, "numbered")
    own_file = F.xxhash64("_metadata.file_path")
    files = [row[1] for row in sorted(frame.select("_metadata.file_path", own_file).distinct().collect())]
    numbers = frame.sparkSession.createDataFrame(list(zip(files, range(len(files)), strict=True)), "__file long, __number long")
    place = F.shiftleft("__number", 40) + F.col("__index")
    rows = frame.select("*", own_file.alias("__own_file"), F.col("_metadata.row_index").alias("__index"))
    rows = rows.join(F.broadcast(numbers), F.col("__own_file") == F.col("__file"))
    return rows.select(*map(quoted, frame.columns), place.alias(ROW))
