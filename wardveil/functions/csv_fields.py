"""Strict parsing of single-line RFC 4180 records and their field values.

Spark's ``from_csv`` repairs malformed quoting and cannot count fields. Loaders must reject
malformed lines instead, so lines are validated and split with regular expressions. All quantifiers
are possessive, so matching takes linear time and cannot overflow the stack on long lines.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardveil.functions import ColumnOrName, as_column

_FIELD = r'"(?:[^"]++|"")*+"|[^",]*+'
_RECORD = rf"\A(?:{_FIELD})(?:,(?:{_FIELD}))*+\z"
_DECIMAL = r"\A-?[0-9]++(?:\.[0-9]++)?\z"
_TIMESTAMP = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def split_record(line: ColumnOrName) -> Column:
    """Split a line into fields, preserving quotes; null if the quoting is malformed."""
    line = as_column(line)
    quoted_fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(f",({_FIELD})"), 1
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(_RECORD), quoted_fields
    )


def unquote(field: Column) -> Column:
    """Strip enclosing quotes and unescape doubled quotes in a field from ``split_record``."""
    inner = F.substring(field, 2, F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def quote(text: Column) -> Column:
    """Quote and escape text as a CSV field, preserving nulls."""
    return F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))


def parse_strict_number(text: ColumnOrName) -> Column:
    """Parse digits with an optional minus sign and fraction as a double; null for other input."""
    text = as_column(text)
    return F.when(text.rlike(_DECIMAL), text.try_cast("double"))


def parse_strict_timestamp(text: ColumnOrName) -> Column:
    """Parse a valid ``yyyy-MM-dd HH:mm:ss`` string as ``timestamp_ntz``; null for other input."""
    text = as_column(text)
    return F.when(text.rlike(_TIMESTAMP), text.try_cast("timestamp_ntz"))
