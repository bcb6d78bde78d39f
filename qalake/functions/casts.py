"""Lenient casts from raw (inferred) types to the conformed types.

Raw months are typed by whatever read them: nullable integers arrive as doubles or
as text such as ``12.0``, all-empty columns as doubles, times as text. Each cast
looks at the source type and never fails a job on a bad value; it gives NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from qalake.functions.time import parse_time

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType,
            T.DoubleType, T.DecimalType)


def cast_int(col: Column, source: T.DataType) -> Column:
    """To a 32-bit integer: fractions truncate toward zero; NaN, junk text and
    values outside the 32-bit range give NULL. Text loses its plain fraction and goes
    through a wide decimal, so that ``'12.0'``, ``'12.99999999999'`` and ``'1.2e1'`` give 12."""
    if isinstance(source, T.IntegerType):
        return col
    if isinstance(source, T.StringType):
        whole = F.regexp_replace(col, r"^(\s*[+-]?[0-9]+)\.[0-9]*\s*$", "$1")
        return whole.try_cast("decimal(38,27)").try_cast("int")
    if isinstance(source, T.BooleanType):
        return col.cast("int")
    if isinstance(source, _NUMERIC):
        return col.try_cast("int")
    return F.lit(None).cast("int")


def cast_timestamp(col: Column, source: T.DataType) -> Column:
    """To a timestamp. Text may end in `` UTC``, ``Z`` or ``±HH:MM``; text without a
    zone is read as UTC (the session zone); text that is not a time gives NULL."""
    if isinstance(source, T.TimestampType):
        return col
    if isinstance(source, T.StringType):
        return parse_time(col)
    if isinstance(source, (T.TimestampNTZType, T.DateType)):
        return col.try_cast("timestamp")
    # An all-empty raw column is typed double and holds no time.
    return F.lit(None).cast("timestamp")


def cast_boolean(col: Column, source: T.DataType) -> Column:
    """To a boolean: ``true`` or ``false`` in any case; anything else is NULL."""
    if isinstance(source, T.BooleanType):
        return col
    if isinstance(source, T.StringType):
        low = F.lower(col)
        return F.when(low == "true", F.lit(True)).when(low == "false", F.lit(False))
    return F.lit(None).cast("boolean")


def cast_string(col: Column, source: T.DataType) -> Column:
    """To text, kept exactly as it is when it already is text."""
    if isinstance(source, T.StringType):
        return col
    return col.cast("string")


def cast_to(col: Column, source: T.DataType, target: T.DataType) -> Column:
    """Dispatch to the lenient cast for a conformed target type."""
    if isinstance(target, T.IntegerType):
        return cast_int(col, source)
    if isinstance(target, T.TimestampType):
        return cast_timestamp(col, source)
    if isinstance(target, T.BooleanType):
        return cast_boolean(col, source)
    if isinstance(target, T.StringType):
        return cast_string(col, source)
    return col.try_cast(target)
