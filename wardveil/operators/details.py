"""Masking for detail records (addresses, attributes, observations) stored as arrays of structs.

The arrays are transformed within the parent row, so no join or shuffle is needed.
"""

from collections.abc import Callable, Collection, Iterable, Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from wardveil.functions.conditions import is_one_of
from wardveil.functions.dates import subtract_days, as_timestamp_ntz
from wardveil.functions.draws import KeyedRandom
from wardveil.functions.text import pseudonym

_MIN_PHONE_NUMBER = 10**9
_PHONE_COUNT = 9 * 10**9


@dataclass(frozen=True)
class TypedList:
    """Describes an array column whose structs have a type field and a value field."""

    column: str
    type_field: str
    value_field: str
    ignore_case: bool = False

    def has_type(self, element: Column, *types: str) -> Column:
        return is_one_of(element[self.type_field], types, self.ignore_case)


def unnest(
    df: DataFrame, column: str, position_col: str, keep_empty: bool = False
) -> DataFrame:
    """Explode an array column into one row per element and add a 1-based position column.

    With ``keep_empty``, rows with a null or empty array get position 0 and a null element.
    """
    explode = F.posexplode_outer if keep_empty else F.posexplode
    other_cols = [name for name in df.columns if name != column]
    return df.select(
        *other_cols, explode(column).alias(position_col, column)
    ).withColumn(position_col, F.coalesce(F.col(position_col) + 1, F.lit(0)))


def set_element_fields(
    df: DataFrame, column: str, values: Mapping[str, object]
) -> DataFrame:
    """Set fields in every array element to constants or to expressions over the parent row."""
    schema = df.schema[column].dataType.elementType
    updates = {
        name: F.lit(value).cast(schema[name].dataType) for name, value in values.items()
    }

    def update_element(element: Column) -> Column:
        return F.struct(
            *(updates.get(name, element[name]).alias(name) for name in schema.names)
        )

    return df.withColumn(column, F.transform(column, update_element))


def mask_address(
    df: DataFrame,
    column: str,
    key_col: str,
    line_fields: Iterable[str],
    null_fields: Iterable[str] = (),
    timestamp_fields: Iterable[str] = (),
    today: date | None = None,
) -> DataFrame:
    """Pseudonymize address lines, clear ``null_fields`` and set ``timestamp_fields`` to today."""
    values = {
        **{line: pseudonym(f"{line}-", key_col) for line in line_fields},
        **dict.fromkeys(null_fields),
        **{field: as_timestamp_ntz(today) for field in timestamp_fields},
    }
    return set_element_fields(df, column, values)


def set_by_type(
    df: DataFrame,
    details: TypedList,
    type_name: str,
    value_fn: Callable[[Column], Column],
) -> DataFrame:
    """Apply ``value_fn`` to the value of each element of the given type."""

    def update_element(element: Column) -> Column:
        updated = element.withField(
            details.value_field, value_fn(element[details.value_field])
        )
        return F.when(details.has_type(element, type_name), updated).otherwise(element)

    return df.withColumn(details.column, F.transform(details.column, update_element))


def mask_attribute_by_type(
    df: DataFrame,
    details: TypedList,
    type_name: str,
    prefix: str,
    key_col: str,
    skip_null: bool = False,
) -> DataFrame:
    """Pseudonymize values of the given type, including nulls unless ``skip_null`` is set."""
    masked = pseudonym(prefix, key_col)
    return set_by_type(
        df,
        details,
        type_name,
        lambda value: F.when(value.isNotNull(), masked) if skip_null else masked,
    )


def randomize_phone_attribute(
    df: DataFrame, details: TypedList, type_name: str, key_col: str, rng: KeyedRandom
) -> DataFrame:
    """Overwrite every value of the given type with an independent random ten-digit number."""

    def update_element(element: Column, position: Column) -> Column:
        phone_number = _MIN_PHONE_NUMBER + rng.below(
            _PHONE_COUNT, type_name, key_col, position
        )
        updated = element.withField(details.value_field, phone_number.cast("string"))
        return F.when(details.has_type(element, type_name), updated).otherwise(element)

    return df.withColumn(details.column, F.transform(details.column, update_element))


def drop_attributes_by_type(
    df: DataFrame, details: TypedList, types: Collection[str]
) -> DataFrame:
    """Remove elements of the given types. Elements with a null type are kept."""
    filtered = F.filter(
        details.column, lambda element: ~details.has_type(element, *types)
    )
    return df.withColumn(details.column, filtered)


def parent_shift_days(parent_col: str, max_days: int, rng: KeyedRandom) -> Column:
    """Return the date shift in days for each parent key, or 0 if the key is null."""
    days = rng.below(max_days + 1, f"{parent_col} shift", parent_col)
    return F.when(F.col(parent_col).isNotNull(), days).otherwise(0).cast("int")


def _has_dates(data_type: DataType) -> bool:
    if isinstance(data_type, ArrayType):
        return _has_dates(data_type.elementType)
    if isinstance(data_type, StructType):
        return any(_has_dates(field.dataType) for field in data_type)
    return isinstance(data_type, (DateType, TimestampType, TimestampNTZType))


def _shift_nested_dates(value: Column, data_type: DataType, days: Column) -> Column:
    if isinstance(data_type, ArrayType):
        return F.transform(
            value,
            lambda element: _shift_nested_dates(element, data_type.elementType, days),
        )
    if not isinstance(data_type, StructType):
        return subtract_days(value, days)
    result = value
    for field in data_type:
        if _has_dates(field.dataType):
            result = result.withField(
                field.name, _shift_nested_dates(value[field.name], field.dataType, days)
            )
    return result


def shift_dates_by_parent(
    df: DataFrame, parent_col: str, max_days: int, rng: KeyedRandom
) -> DataFrame:
    """Shift all dates, including nested ones, back by one random offset per parent key.

    Intervals between rows with the same parent are preserved. Dates are detected by data type, so
    a date column added to the table later is also shifted and cannot leak the offset.
    """
    shifted_cols = {
        field.name: _shift_nested_dates(
            F.col(field.name), field.dataType, F.col("_days")
        )
        for field in df.schema
        if _has_dates(field.dataType)
    }
    days = parent_shift_days(parent_col, max_days, rng)
    return df.withColumn("_days", days).withColumns(shifted_cols).drop("_days")
