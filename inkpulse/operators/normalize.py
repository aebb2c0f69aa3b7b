"""Whole-table normalisation of nested rows before they land in the lake.

Both transforms walk the schema once on the driver and emit one projection;
the rows themselves never leave the executors. Null structs stay null, null and
empty arrays stay distinct and element order is kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_TIMESTAMPS = (T.TimestampType, T.TimestampNTZType)


def _has(dtype: T.DataType, predicate) -> bool:
    if predicate(dtype):
        return True
    if isinstance(dtype, T.StructType):
        return any(_has(f.dataType, predicate) for f in dtype.fields)
    if isinstance(dtype, T.ArrayType):
        return _has(dtype.elementType, predicate)
    if isinstance(dtype, T.MapType):
        return _has(dtype.valueType, predicate)
    return False


def _is_timestamp(dtype: T.DataType) -> bool:
    return isinstance(dtype, _TIMESTAMPS)


def _truncate(col: Column, dtype: T.DataType) -> Column:
    if not _has(dtype, _is_timestamp):
        return col
    if isinstance(dtype, _TIMESTAMPS):
        return F.date_trunc("second", col).cast(dtype)
    if isinstance(dtype, T.StructType):
        rebuilt = F.struct(*[_truncate(col[f.name], f.dataType).alias(f.name) for f in dtype.fields])
        return F.when(col.isNull(), F.lit(None).cast(dtype)).otherwise(rebuilt)
    if isinstance(dtype, T.ArrayType):
        return F.transform(col, lambda x: _truncate(x, dtype.elementType))
    if isinstance(dtype, T.MapType):
        return F.transform_values(col, lambda _, v: _truncate(v, dtype.valueType))
    return col


def normalize_timestamps(df: DataFrame) -> DataFrame:
    """Cut every timestamp, at any depth, to whole seconds (toward the past).

    Other values and the null structure are untouched; applying it twice is
    the same as applying it once.
    """
    return df.select(
        *[_truncate(F.col(f"`{f.name}`"), f.dataType).alias(f.name) for f in df.schema.fields]
    )


def _is_wrapper(dtype: T.DataType, key: str) -> bool:
    return (
        isinstance(dtype, T.StructType)
        and len(dtype.fields) == 1
        and dtype.fields[0].name == key
    )


def _date_value(text: Column) -> Column:
    """An Extended JSON date: ISO-8601 text, or {"$numberLong": millis} kept as text."""
    millis = F.get_json_object(text, "$['$numberLong']").cast("long")
    return F.when(text.startswith("{"), F.timestamp_millis(millis)).otherwise(
        text.cast("timestamp")
    )


def _unwrap(col: Column, dtype: T.DataType) -> Column:
    if _is_wrapper(dtype, "$oid"):
        return F.lower(col["$oid"].cast("string"))
    if _is_wrapper(dtype, "$date"):
        inner = dtype.fields[0].dataType
        value = col["$date"]
        if isinstance(inner, T.StringType):
            return _date_value(value)
        if isinstance(inner, T.StructType):
            return F.timestamp_millis(value["$numberLong"].cast("long"))
        return F.timestamp_millis(value.cast("long"))
    if isinstance(dtype, T.StructType):
        if not _has(dtype, lambda d: _is_wrapper(d, "$oid") or _is_wrapper(d, "$date")):
            return col
        rebuilt = F.struct(*[_unwrap(col[f.name], f.dataType).alias(f.name) for f in dtype.fields])
        return F.when(col.isNull(), F.lit(None)).otherwise(rebuilt)
    if isinstance(dtype, T.ArrayType):
        return F.transform(col, lambda x: _unwrap(x, dtype.elementType))
    return col


def normalize_documents(df: DataFrame) -> DataFrame:
    """Flatten Extended JSON wrappers at any depth and cut dates to whole seconds.

    ``{"$oid": hex}`` becomes the lower-case hex text, which joins to the ids the
    relational tables hold; ``{"$date": ...}`` becomes a timestamp. A null
    wrapper gives null.
    """
    flat = df.select(
        *[_unwrap(F.col(f"`{f.name}`"), f.dataType).alias(f.name) for f in df.schema.fields]
    )
    return normalize_timestamps(flat)


def extended_json_schema(schema: T.StructType, object_ids: set[str]) -> T.StructType:
    """The Extended JSON form of a document schema, for reading an export.

    Text fields whose path is in object_ids, such as ``author.id`` or, for the
    elements of an array, ``edits.by``, are ``{"$oid": text}`` wrappers. Every
    timestamp is a ``{"$date": ...}`` wrapper, whose value may be ISO-8601 text
    or ``{"$numberLong": text}``; both are read as text.
    """

    def wrapped(name: str) -> T.StructType:
        return T.StructType([T.StructField(name, T.StringType())])

    def convert(dtype: T.DataType, path: str) -> T.DataType:
        if path in object_ids:
            return wrapped("$oid") if not isinstance(dtype, T.ArrayType) else T.ArrayType(wrapped("$oid"))
        if isinstance(dtype, _TIMESTAMPS):
            return wrapped("$date")
        if isinstance(dtype, T.StructType):
            return fields(dtype, f"{path}.")
        if isinstance(dtype, T.ArrayType):
            return T.ArrayType(convert(dtype.elementType, path))
        return dtype

    def fields(struct: T.StructType, prefix: str) -> T.StructType:
        return T.StructType([T.StructField(f.name, convert(f.dataType, prefix + f.name)) for f in struct.fields])

    return fields(schema, "")


def conform_to(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select and cast the columns of a declared schema, in its order."""
    return df.select(*[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in schema.fields])
