"""Joins against lookup tables whose size in memory is checked before broadcasting."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, MapType, StringType, StructType

# Lookup tables up to this many bytes are broadcast; larger ones are shuffled.
DEFAULT_BROADCAST_BYTES = 64 << 20

# What Spark keeps besides the values: a row's header and its hash table slot,
# and the offset and length of a nested or variable-length value.
ROW_BYTES = 32
VALUE_BYTES = 8


def _value_bytes(value: Column, kind: DataType) -> Column:
    """Bytes that ``value`` takes in a row, as a column."""
    if isinstance(kind, (StringType, BinaryType)):
        return F.coalesce(F.octet_length(value), F.lit(0)) + VALUE_BYTES
    if isinstance(kind, ArrayType):
        if isinstance(kind.elementType, (StringType, BinaryType, ArrayType, MapType, StructType)):
            items = F.aggregate(value, F.lit(0).cast("bigint"), lambda total, x: total + _value_bytes(
                x, kind.elementType).cast("bigint"))
        else:
            items = F.size(value) * VALUE_BYTES
        return F.coalesce(items, F.lit(0)) + VALUE_BYTES
    if isinstance(kind, MapType):
        return (_value_bytes(F.map_keys(value), ArrayType(kind.keyType))
                + _value_bytes(F.map_values(value), ArrayType(kind.valueType)))
    if isinstance(kind, StructType):
        return reduce(Column.__add__, [_value_bytes(value[f.name], f.dataType) for f in kind],
                      F.lit(VALUE_BYTES))
    return F.lit(VALUE_BYTES)


def table_bytes(df: DataFrame) -> int:
    """About how many bytes ``df`` takes in memory; runs one aggregate over it."""
    widths = [_value_bytes(F.col(f"`{f.name}`"), f.dataType) for f in df.schema]
    width = reduce(Column.__add__, widths, F.lit(ROW_BYTES)).cast("bigint")
    return df.agg(F.sum(width)).collect()[0][0] or 0


def broadcast_if_small(lookup: DataFrame, max_bytes: int = DEFAULT_BROADCAST_BYTES,
                       known_bytes: int | None = None) -> DataFrame:
    """``broadcast(lookup)`` when it takes at most ``max_bytes`` in memory, else as is.

    Measuring runs a job; pass ``known_bytes`` when the size is already known.
    Above the limit Spark plans a shuffle join.
    """
    size = known_bytes if known_bytes is not None else table_bytes(lookup)
    return F.broadcast(lookup) if size <= max_bytes else lookup
