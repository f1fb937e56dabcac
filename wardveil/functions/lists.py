"""Expressions for nested columns. Null arrays are treated as empty."""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from wardveil.functions import ColumnOrName


def array_length(array: ColumnOrName) -> Column:
    """Return the number of elements, or 0 for a null array."""
    return F.coalesce(F.array_size(array), F.lit(0))


def find_first(array: ColumnOrName, predicate: Callable[[Column], Column]) -> Column:
    """Return the first element matching the predicate, or null."""
    return F.get(F.filter(array, predicate), 0)


def array_literal(values: Sequence[object], element_type: str) -> Column:
    """Build an array literal, sent to the JVM as one JSON string rather than element by element."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def is_nested(data_type: DataType) -> bool:
    """Return whether the data type is an array, map or struct."""
    return isinstance(data_type, (ArrayType, MapType, StructType))


def to_lossless_json(value: ColumnOrName) -> Column:
    """Serialize a nested value to JSON, preserving microseconds in ``timestamp_ntz`` values."""
    return F.to_json(value, {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"})
