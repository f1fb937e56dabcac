"""Tests for column expressions against pure-Python reference implementations."""

import csv
import itertools
import json
import re
from collections import Counter
from datetime import date, datetime
from decimal import ROUND_HALF_UP, ROUND_UP, Decimal

import pytest
from pyspark.sql import functions as F

from tests.support import SECRET, create_df, collect_tuples
from wardveil.errors import MissingSettingError
from wardveil.functions import csv_fields, measures
from wardveil.functions.dates import Period, subtract_days
from wardveil.functions.draws import KeyedRandom
from wardveil.functions.text import full_name, replace_json_strings


def evaluate_expression(spark, expression, values, data_type="string"):
    df = create_df(spark, f"n int, value {data_type}", enumerate(values))
    return [result for _, result in collect_tuples(df.select("n", expression))]


def parse_csv_record(line):
    """Parse an RFC 4180 record character by character, returning None if it is malformed."""
    fields, state = [""], "start"
    for character in line:
        if state == "quoted":
            state = "closed" if character == '"' else "quoted"
            fields[-1] += character if state == "quoted" else ""
        elif character == ",":
            fields, state = [*fields, ""], "start"
        elif character == '"' and state != "bare":
            fields[-1] += '"' if state == "closed" else ""
            state = "quoted"
        elif character == '"' or state == "closed":
            return None
        else:
            fields[-1], state = fields[-1] + character, "bare"
    return None if state == "quoted" else fields


def test_split_record_matches_reference_parser_on_all_short_lines(spark):
    lines = [
        "".join(chars) for n in range(8) for chars in itertools.product('a,"', repeat=n)
    ]
    lines += [' "a"', '"a" ', "é, \t,\\", '"a\nb",c', '"a"\n']
    fields = F.transform(csv_fields.split_record("value"), csv_fields.unquote)
    assert evaluate_expression(spark, fields, lines) == [
        parse_csv_record(line) for line in lines
    ]


def test_long_lines_do_not_cause_regex_stack_overflow(spark):
    line = '"' + 'x""' * 40_000 + '",' + "a," * 100_000
    fields = F.transform(csv_fields.split_record("value"), csv_fields.unquote)
    assert evaluate_expression(spark, fields, [line]) == list(csv.reader([line]))


def test_parse_strict_number_accepts_only_plain_decimals(spark):
    invalid = ["", "1e3", "+1", ".5", "5.", "4,5", "NaN", "1\n", "1d", "٣"]
    actual = evaluate_expression(
        spark, csv_fields.parse_strict_number("value"), ["-3.50", "007", *invalid]
    )
    assert actual == [-3.5, 7.0] + [None] * len(invalid)


def test_timestamp_parsing_is_strict_and_timezone_naive(spark):
    dst_gap_timestamp = "2022-09-11 00:30:00"
    invalid = [
        "2022-02-30 00:00:00",
        "2022-01-01 24:00:00",
        "2022-01-01 00:00:60",
        "2022-01-01",
    ]
    invalid += ["2022-1-01 00:00:00", "2022-01-01T00:00:00", "0000-01-01 00:00:00"]
    actual = evaluate_expression(
        spark, csv_fields.parse_strict_timestamp("value"), [dst_gap_timestamp, *invalid]
    )
    assert actual == [datetime(2022, 9, 11, 0, 30)] + [None] * len(invalid)


def test_replaces_only_complete_json_strings_of_target_field(spark):
    # The malformed JSON documents are synthetic.
    cases = {
        '{"id": "a", "x": {"id":"b"}}': '{"id": "$1", "x": {"id":"$1"}}',
        '{"id"\n:\t"", "next": "kept"}': '{"id"\n:\t"$1", "next": "kept"}',
        r'{"id": "a\"b\\", "next": "kept"}': '{"id": "$1", "next": "kept"}',
        '{"id": "a", "id": "cut': '{"id": "$1", "id": "cut',
        json.dumps({"id": '\\"' * 100_000}): '{"id": "$1"}',
    }
    unchanged = ['{"id": 7}', '{"id": null}', '{"Id": "a"}', '{"uid": "a"}', "", None]
    actual = evaluate_expression(
        spark, replace_json_strings("value", "id", "$1"), [*cases, *unchanged]
    )
    assert actual == [*cases.values(), *unchanged]


def test_full_name_keeps_both_spaces_when_middle_name_is_null(spark):
    assert evaluate_expression(
        spark, full_name(F.lit("A"), "value", F.lit("B")), [None]
    ) == ["A  B"]


def test_subtract_days_preserves_type_and_time_of_day(spark):
    shifted_col = subtract_days("value", F.lit(10))
    assert evaluate_expression(
        spark, shifted_col, [date(2022, 1, 5), None], "date"
    ) == [date(2021, 12, 26), None]
    timestamp = datetime(2022, 9, 15, 23, 59, 59, 1)
    assert evaluate_expression(spark, shifted_col, [timestamp], "timestamp_ntz") == [
        timestamp.replace(day=5)
    ]


def test_period_includes_entire_first_and_last_day(spark):
    period = Period(date(2022, 9, 15), 90)
    assert (period.first_day, period.shifted(-1).last_day) == (
        date(2022, 6, 18),
        date(2022, 6, 17),
    )
    boundaries = [
        "06-17 23:59:59.999999",
        "06-18 00:00",
        "09-15 23:59:59.999999",
        "09-16 00:00",
    ]
    values = [datetime.fromisoformat(f"2022-{boundary}") for boundary in boundaries]
    actual = evaluate_expression(
        spark, period.contains("value"), values, "timestamp_ntz"
    )
    assert actual == [False, True, True, False]


@pytest.mark.parametrize(
    ("divide", "rounding"),
    [
        (measures.divide_rounding_up, ROUND_UP),
        (measures.divide_rounding_half_up, ROUND_HALF_UP),
    ],
)
def test_rounded_division_matches_python_decimal(spark, divide, rounding):
    magnitudes = ["0", "0.01", "1.50", "3", "4.50", "9", "300000000000.01"]
    values = [sign * Decimal(magnitude) for magnitude in magnitudes for sign in (1, -1)]
    pairs_df = create_df(
        spark, "a decimal(34,2), b decimal(24,2)", itertools.product(values, values)
    )
    for a, b, actual in pairs_df.select(
        "a", "b", divide(F.col("a"), F.col("b"))
    ).collect():
        assert actual == ((a / b).to_integral_value(rounding) if b else None), (a, b)


def drawn(spark, rng, purpose, partitions=1):
    df = spark.range(6000).repartition(partitions)
    return [
        value
        for _, value in collect_tuples(df.select("id", rng.below(6, purpose, "id")))
    ]


def test_keyed_random_is_uniform_deterministic_and_independent(spark):
    baseline = drawn(spark, KeyedRandom(SECRET), "a")
    assert baseline == drawn(spark, KeyedRandom(SECRET), "a", partitions=7)
    for other in (
        drawn(spark, KeyedRandom(SECRET), "b"),
        drawn(spark, KeyedRandom("another"), "a"),
    ):
        pair_counts = Counter(zip(baseline, other))
        assert len(pair_counts) == 36
        assert all(110 < count < 230 for count in pair_counts.values())


def test_query_plan_does_not_leak_secret_or_derived_key(spark, capsys):
    spark.range(1).select(KeyedRandom(SECRET).number("a", "id").alias("drawn")).explain(
        True
    )
    plan = capsys.readouterr().out
    assert "sha2" in plan and SECRET not in plan and not re.search("[0-9a-f]{32}", plan)


def test_keyed_random_rejects_blank_secret():
    with pytest.raises(MissingSettingError):
        KeyedRandom(" ")
