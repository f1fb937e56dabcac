"""String expressions shared by masking, loading and auditing."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardveil.functions import ColumnOrName, as_column


def folded(text: ColumnOrName) -> Column:
    """Normalize a manually entered key for comparison by trimming spaces and lowercasing."""
    return F.lower(F.trim(text))


def empty_to_null(text: ColumnOrName) -> Column:
    """Replace empty strings with null."""
    return F.when(as_column(text) != "", as_column(text))


def initial(text: ColumnOrName) -> Column:
    """Return the first character in uppercase; null for empty or null text."""
    return empty_to_null(F.upper(F.substring(text, 1, 1)))


def pseudonym(prefix: str, key: ColumnOrName) -> Column:
    """Build a pseudonym that reveals only the row key. A null key yields just the prefix."""
    return F.concat_ws("", F.lit(prefix), as_column(key).cast("string"))


def full_name(*parts: ColumnOrName) -> Column:
    """Join name parts with spaces. Null parts become empty strings, so their separators remain."""
    return F.concat_ws(" ", *(F.coalesce(part, F.lit("")) for part in parts))


def replace_json_strings(text: ColumnOrName, field: str, replacement: str) -> Column:
    """Replace every complete JSON string value of ``field`` with ``replacement``.

    Uses a regex instead of parsing, which preserves formatting and also handles truncated
    documents. Possessive quantifiers prevent stack overflows on long strings.
    """
    pattern = rf'(?s)("{re.escape(field)}"\s*+:\s*+)"(?:[^"\\]++|\\.)*+"'
    escaped = replacement.replace("\\", "\\\\").replace("$", "\\$")
    return F.regexp_replace(text, pattern, f'$1"{escaped}"')
