"""Column masking operators. As stateless projections, they work on batch and streaming data.

Every mask preserves the row count, column order and column types. ``where`` restricts a mask to
matching rows, which is needed for tables that hold several record types.
"""

from collections.abc import Collection, Iterable, Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardveil.functions import ColumnOrName, as_column
from wardveil.functions.conditions import first_match, is_one_of
from wardveil.functions.dates import subtract_days
from wardveil.functions.draws import KeyedRandom
from wardveil.functions.text import pseudonym, replace_json_strings

# Birthdate shift limits as (minimum age in days, maximum shift in days), oldest band first.
# Younger patients get smaller shifts because their care depends more on their exact age.
AGE_BANDS = ((15 * 365 + 1, 182), (5 * 365, 91), (0, 30))

AgeBands = Sequence[tuple[int, int]]


def _combine_conditions(where: Column | None, condition: Column) -> Column:
    return condition if where is None else where & condition


def set_where(
    df: DataFrame, values: Mapping[str, object], where: Column | None = None
) -> DataFrame:
    """Set columns to literals or expressions, all evaluated against the original row."""
    updates = {}
    for name, value in values.items():
        expr = F.lit(value).cast(df.schema[name].dataType)
        updates[name] = (
            expr if where is None else F.when(where, expr).otherwise(F.col(name))
        )
    return df.withColumns(updates)


def suppress_columns(
    df: DataFrame, columns: Iterable[str], where: Column | None = None
) -> DataFrame:
    """Set columns to null. Without ``where``, the original values are never read."""
    return set_where(df, dict.fromkeys(columns), where)


def copy_column(
    df: DataFrame, source: str, targets: Iterable[str], where: Column | None = None
) -> DataFrame:
    """Overwrite each target column with the source column."""
    return set_where(df, dict.fromkeys(targets, F.col(source)), where)


def pseudonymize(
    df: DataFrame, prefixes: Mapping[str, str], key: str, where: Column | None = None
) -> DataFrame:
    """Set each column to its prefix followed by the row's key, overwriting nulls too."""
    return set_where(
        df, {name: pseudonym(prefix, key) for name, prefix in prefixes.items()}, where
    )


def pseudonymize_except(
    df: DataFrame,
    column: str,
    prefix: str,
    key: str,
    allowlist: Collection[str],
    ignore_case: bool = False,
    where: Column | None = None,
) -> DataFrame:
    """Pseudonymize a column, leaving nulls and values in ``allowlist`` unchanged."""
    should_mask = F.col(column).isNotNull() & ~is_one_of(column, allowlist, ignore_case)
    return pseudonymize(
        df, {column: prefix}, key, _combine_conditions(where, should_mask)
    )


def reset_credentials(
    df: DataFrame,
    values: Mapping[str, str | None],
    login: str,
    allowlist: Collection[str] = (),
    ignore_case: bool = False,
    where: Column | None = None,
) -> DataFrame:
    """Overwrite the credentials of every account whose login is not in ``allowlist``.

    Accounts without a login are also reset: their real passwords must not reach a test system.
    """
    return set_where(
        df,
        values,
        _combine_conditions(where, ~is_one_of(login, allowlist, ignore_case)),
    )


def mask_config_secrets(
    df: DataFrame,
    key: str,
    value: str,
    by_suffix: Mapping[str, str],
    where: Column | None = None,
) -> DataFrame:
    """Mask the values in a key-value table whose key ends with a given suffix, ignoring case."""
    rules = [
        (F.lower(key).endswith(suffix.lower()), mask)
        for suffix, mask in by_suffix.items()
    ]
    return set_where(df, {value: first_match(rules, F.col(value))}, where)


def mask_party_names(
    df: DataFrame, column: str, key: str, prefixes: Mapping[str, Column]
) -> DataFrame:
    """Pseudonymize a name with the first prefix whose condition matches, or leave it unchanged."""
    rules = [
        (condition, pseudonym(prefix, key)) for prefix, condition in prefixes.items()
    ]
    return set_where(df, {column: first_match(rules, F.col(column))})


def redact_payload_field(
    df: DataFrame, column: str, field: str, token: str, where: Column | None = None
) -> DataFrame:
    """Replace every string value of ``field`` in a JSON payload, leaving the rest unchanged."""
    return set_where(df, {column: replace_json_strings(column, field, token)}, where)


def jitter_date(
    df: DataFrame, column: str, key: str, max_days: Column | int, rng: KeyedRandom
) -> DataFrame:
    """Shift a date or timestamp back by 0 to ``max_days`` whole days, chosen randomly per key."""
    shift_days = rng.below(F.lit(max_days) + 1, column, key)
    return set_where(df, {column: subtract_days(column, shift_days)})


def max_birthdate_shift(
    birthdate: ColumnOrName, today: date, bands: AgeBands = AGE_BANDS
) -> Column:
    """Return the maximum birthdate shift in days. Future birthdates use the youngest age band."""
    age_days = F.datediff(F.lit(today), birthdate)
    *older_bands, (_, youngest_max_days) = bands
    rules = [(age_days >= min_age, max_days) for min_age, max_days in older_bands]
    return first_match([*rules, (as_column(birthdate).isNotNull(), youngest_max_days)])


def jitter_birthdate(
    df: DataFrame,
    column: str,
    key: str,
    today: date,
    rng: KeyedRandom,
    bands: AgeBands = AGE_BANDS,
) -> DataFrame:
    """Shift birthdates back by a random number of days, capped by the age band as of ``today``."""
    return jitter_date(df, column, key, max_birthdate_shift(column, today, bands), rng)


def randomize_flag(df: DataFrame, column: str, key: str, rng: KeyedRandom) -> DataFrame:
    """Set a flag to 0 or 1 with equal probability, regardless of its original value."""
    return set_where(df, {column: rng.below(2, column, key)})
