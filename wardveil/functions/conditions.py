"""Null-safe predicates and ordered CASE WHEN rules."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardveil.functions import ColumnOrName, as_column


def holds(condition: ColumnOrName) -> Column:
    """Treat a null condition as false, so that it is safe to negate."""
    return as_column(condition).eqNullSafe(True)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR; false if there are none."""
    return reduce(or_, conditions, F.lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND; true if there are none."""
    return reduce(and_, conditions, F.lit(True))


def is_one_of(
    text: ColumnOrName, values: Iterable[str], ignore_case: bool = False
) -> Column:
    """Return whether the text equals any of the values; false for null text."""
    if ignore_case:
        return holds(F.lower(text).isin([value.lower() for value in values]))
    return holds(as_column(text).isin(list(values)))


def contains_any(
    text: ColumnOrName, substrings: Iterable[str], ignore_case: bool = False
) -> Column:
    """Return whether the text contains any of the literal substrings; false for null text."""
    if ignore_case:
        return contains_any(
            F.lower(text), [substring.lower() for substring in substrings]
        )
    return holds(
        any_of(as_column(text).contains(substring) for substring in substrings)
    )


def first_match(
    rules: Sequence[tuple[Column, object]], otherwise: object = None
) -> Column:
    """Return the value of the first matching ``(condition, value)`` rule."""
    case_expr = F.when(*rules[0])
    for condition, value in rules[1:]:
        case_expr = case_expr.when(condition, value)
    return case_expr.otherwise(otherwise)


def first_label(rules: Mapping[str, Column], otherwise: object = None) -> Column:
    """Return the label of the first matching rule."""
    return first_match(
        [(condition, label) for label, condition in rules.items()], otherwise
    )
