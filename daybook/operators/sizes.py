"""Check whether a growing table is still small enough to broadcast, or cheap to rescan."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

# Spark compares its broadcast threshold with compressed file sizes. Uncompressed rows may exceed
# the threshold by this factor, which allows 160 MB at the default setting.
MAX_EXPANSION = 16

# Fixed bytes per value in a row, excluding variable-length data such as text or elements.
_SLOT_BYTES = 8


def is_estimated_broadcastable(df: DataFrame) -> bool:
    """Return whether Spark's file-based size estimate is within the session's broadcast threshold.

    This triggers no job but is no guarantee: a few megabytes of Parquet can hold gigabytes of rows.
    """
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(str(estimated_bytes)) <= _get_broadcast_threshold(df)


def fits_broadcast(df: DataFrame) -> bool:
    """Measure whether ``df`` fits a broadcast, provided :func:`is_estimated_broadcastable`."""
    if not is_estimated_broadcastable(df):
        return False
    row_bytes = sum(
        (_estimate_bytes(df[field.name], field.dataType) for field in df.schema),
        _SLOT_BYTES,
    )
    (total_bytes,) = df.coalesce(1).select(F.sum(F.lit(row_bytes))).first()
    return (total_bytes or 0) <= _get_broadcast_threshold(df) * MAX_EXPANSION


def is_plain_scan(df: DataFrame) -> bool:
    """Return whether ``df`` only projects one table, with no filter, join or aggregation."""
    plan = df._jdf.queryExecution().optimizedPlan()
    source = plan.child() if plan.nodeName() == "Project" else plan
    return source.children().isEmpty()


def _get_broadcast_threshold(df: DataFrame) -> int:
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def _estimate_bytes(value: Column, data_type: DataType) -> Column | int:
    match data_type:
        case StringType() | BinaryType():
            return F.zeroifnull(F.octet_length(value)) + _SLOT_BYTES
        case StructType():
            return sum(
                (
                    _estimate_bytes(value[field.name], field.dataType)
                    for field in data_type
                ),
                _SLOT_BYTES,
            )
        case ArrayType() | MapType():
            # Each element takes at least one character when cast to a string.
            return _estimate_bytes(value.cast("string"), StringType()) * _SLOT_BYTES
        case _:
            return _SLOT_BYTES
