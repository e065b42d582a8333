"""Join helpers that keep broadcasts behind a measured size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Bytes above which a side is joined by shuffle instead of broadcast.
BROADCAST_BYTES = 64 << 20
FIXED_WIDTH = 16  # of a number, date or null marker in a row held in memory


def _width(value: Column, kind: T.DataType) -> Column:
    """Bytes that a value takes in memory, roughly and not too few."""
    if isinstance(kind, (T.StringType, T.BinaryType)):
        return FIXED_WIDTH + F.coalesce(F.octet_length(value), F.lit(0))
    if isinstance(kind, T.ArrayType):
        each = F.aggregate(value, F.lit(0).cast("long"), lambda a, x: a + _width(x, kind.elementType)) \
            if isinstance(kind.elementType, (T.StringType, T.BinaryType, T.ArrayType, T.StructType)) \
            else F.size(value) * 8
        return FIXED_WIDTH + F.coalesce(F.greatest(each, F.lit(0)), F.lit(0))
    if isinstance(kind, T.StructType):
        return sum((_width(value[f.name], f.dataType) for f in kind.fields), F.lit(FIXED_WIDTH))
    return F.lit(FIXED_WIDTH)


def measured_bytes(df: DataFrame) -> int:
    """Size of all rows in memory, by one aggregation."""
    row = sum((_width(F.col(f"`{f.name}`"), f.dataType) for f in df.schema.fields), F.lit(FIXED_WIDTH))
    return df.agg(F.coalesce(F.sum(row.cast("long")), F.lit(0))).first()[0]


def broadcast_if_small(df: DataFrame, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast only when its rows take at most ``max_bytes``.

    The measurement is one cheap job over a side that is already small or
    written; above the limit the join falls back to a shuffle join, where
    adaptive execution still splits skewed partitions.
    """
    return F.broadcast(df) if measured_bytes(df) <= max_bytes else df
