"""Wide-character delimited text with a multi-character separator, lossless for typed tables.

Format: UTF-16 little-endian, lines ended by CR LF, no header, columns in table order separated by
``%$ty&``. Dates are ``yyyy-MM-dd``, timestamps ``yyyy-MM-dd HH:mm:ss.SSSSSS``, booleans 0/1,
decimals keep their scale and binary is hex. NULL is written as ``\\N`` and the empty string as a
quoted empty field, so the two stay apart. Values holding a line break, the separator or the NULL
marker are refused before anything is written.

Reading parses every field as text with the declared column count (a line with another field count
fails the load) and converts each field to its type; a field that does not convert fails the load
too, inside the same distributed pass (as a parse error under ANSI mode, or through the explicit check
otherwise). Dates and zone-free timestamps are parsed without any time-zone conversion.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SEPARATOR = "%$ty&"
NULL_MARK = "\\N"
ENCODING = "UTF-16LE"
LINE_END = "\r\n"
DATE_FORMAT = "yyyy-MM-dd"
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

_OPTIONS = {
    "sep": SEPARATOR,
    "encoding": ENCODING,
    "lineSep": LINE_END,
    "nullValue": NULL_MARK,
    "header": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


class BadDelimitedValue(ValueError):
    """A value cannot be written losslessly in the delimited format."""


def _as_text(field: T.StructField) -> Column:
    c = F.col(field.name)
    t = field.dataType
    if isinstance(t, T.StringType):
        return c
    if isinstance(t, T.BooleanType):
        return F.when(c, F.lit("1")).when(~c, F.lit("0"))
    if isinstance(t, T.DateType):
        return c.cast("string")
    if isinstance(t, T.TimestampNTZType):
        # the string form drops trailing zeros of the fraction; pad it to six digits, zone-free
        text = c.cast("string")
        return F.when(F.instr(text, ".") == 0, F.concat(text, F.lit(".000000"))).otherwise(F.rpad(text, 26, "0"))
    if isinstance(t, T.TimestampType):
        return F.date_format(c, TIMESTAMP_FORMAT)
    if isinstance(t, T.BinaryType):
        return F.hex(c)
    return c.cast("string")


def _from_text(field: T.StructField) -> Column:
    raw = F.col(field.name)
    t = field.dataType
    if isinstance(t, T.StringType):
        return raw
    if isinstance(t, T.BooleanType):
        parsed = F.when(raw == "1", F.lit(True)).when(raw == "0", F.lit(False))
    elif isinstance(t, T.DateType):
        parsed = F.to_date(raw, DATE_FORMAT)
    elif isinstance(t, T.TimestampNTZType):
        parsed = F.to_timestamp_ntz(raw, F.lit(TIMESTAMP_FORMAT))
    elif isinstance(t, T.TimestampType):
        parsed = F.try_to_timestamp(raw, F.lit(TIMESTAMP_FORMAT))
    elif isinstance(t, T.BinaryType):
        parsed = F.try_to_binary(raw, F.lit("hex"))
    else:
        parsed = raw.try_cast(t)
    failure = F.raise_error(F.concat(F.lit(f"unparsable value for {field.name}: "), raw))
    return F.when(raw.isNotNull() & parsed.isNull(), failure.cast(t)).otherwise(parsed).alias(field.name)


def refuse_unsafe_values(df: DataFrame) -> None:
    """Fail if any text value holds a line break or the separator, or equals the NULL marker."""
    strings = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    if not strings:
        return
    unsafe = F.lit(False)
    for c in strings:
        col = F.col(c)
        unsafe = unsafe | col.contains("\n") | col.contains("\r") | col.contains(SEPARATOR) | (col == F.lit(NULL_MARK))
    bad = df.where(unsafe).limit(1).count()
    if bad:
        raise BadDelimitedValue("a value holds a line break or the separator, or equals the NULL marker")


def write_delimited(df: DataFrame, path: str) -> None:
    """Write ``df`` in the delimited format to a new folder (one or more part files)."""
    refuse_unsafe_values(df)
    df.select(*[_as_text(f).alias(f.name) for f in df.schema.fields]).write.options(**_OPTIONS).mode("errorifexists").csv(path)


def read_delimited(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read delimited files with a declared schema; malformed lines or values fail the load."""
    text_schema = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    raw = spark.read.schema(text_schema).options(**_OPTIONS, mode="FAILFAST", multiLine="false").csv(path)
    return raw.select(*[_from_text(f) for f in schema.fields])
