"""Tests for column expressions on inputs where they differ from the closest Spark built-in."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import array, lit

from rentframe.functions import aggregates, dates, domains, numbers, text
from rentframe.schema import FEATURES, RATINGS
from rentframe.sources.sizes import create_literal_table


@pytest.fixture
def evaluate(spark):
    """Return a helper that evaluates an expression on a ``value`` column in a time zone with DST."""
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "America/New_York")

    def evaluate_expression(expression, data_type, *values):
        df = create_literal_table(
            session, [(value,) for value in values], f"value {data_type}"
        )
        return [row[0] for row in df.select(expression).collect()]

    return evaluate_expression


def test_capitalize_lowercases_all_but_first_character(evaluate):
    actual = evaluate(
        text.capitalize("value"), "string", "ÉLU VAR", "anne-MARIE", " JO", "", None
    )
    assert actual == ["Élu var", "Anne-marie", " jo", "", None]


def test_collate_ci_ai_ignores_case_and_accents_but_not_spaces(evaluate):
    actual = evaluate(
        text.collate_ci_ai("value") == "elan",
        "string",
        "ÉLAN",
        "élan",
        "elan ",
        "e-lan",
        None,
    )
    assert actual == [True, True, False, False, None]


def test_full_name_propagates_nulls(evaluate):
    assert evaluate(text.full_name("value", lit("Day")), "string", "Jo ", None) == [
        "Jo  Day",
        None,
    ]


def test_lower_bytes_lowercases_only_when_given_charset(evaluate):
    assert evaluate(text.lower_bytes("value"), "binary", b"Old Town") == [b"Old Town"]
    assert evaluate(
        text.lower_bytes("value", "ISO-8859-1"), "binary", b"Old Town", b"\xc9"
    ) == ["old town", "é"]


def test_words_splits_each_column_into_alphanumeric_tokens(evaluate):
    actual = evaluate(
        text.words(lit("The End"), "value"), "string", "CAFÉ's_2nd\n港-lit", "...", None
    )
    assert actual == [
        ["the", "end", "café", "s", "2nd", "港", "lit"],
        ["the", "end"],
        ["the", "end"],
    ]


def test_parse_time_accepts_only_valid_timestamps_in_expected_format(evaluate):
    inputs = [
        "2024-2-9 08:30:00",
        "2023-02-29 00:00:00",
        "2024-02-09",
        "2024-02-09 08:30:00\n",
        "0999-01-01 00:00:00",
    ]
    assert evaluate(dates.parse_time("value"), "string", *inputs) == [
        datetime(2024, 2, 9, 8, 30),
        *[None] * 4,
    ]


def test_timestamp_functions_ignore_dst_gap(evaluate):
    dst_gap_time = datetime(2024, 3, 10, 2, 30, 0, 500)
    midnight = dates.time_literal(date(2024, 3, 10))
    assert evaluate(dates.format_time("value"), "timestamp_ntz", dst_gap_time) == [
        "2024-03-10 02:30:00.000500"
    ]
    assert evaluate(
        dates.seconds_between(midnight, "value"), "timestamp_ntz", datetime(2024, 3, 11)
    ) == [86400]


def test_month_name_is_not_abbreviated(evaluate):
    assert evaluate(dates.month_name("value"), "int", 5, 9, None) == [
        "May",
        "September",
        None,
    ]


@pytest.mark.parametrize(
    ("as_of", "first", "last"),
    [
        (date(2020, 3, 31), date(2020, 2, 1), date(2020, 2, 29)),
        (date(2024, 1, 1), date(2023, 12, 1), date(2023, 12, 31)),
    ],
)
def test_previous_month_bounds(evaluate, as_of, first, last):
    assert evaluate(array(*dates.previous_month_bounds(as_of)), "int", 0) == [
        [first, last]
    ]


def test_in_months_includes_entire_last_day(evaluate):
    timestamps = [
        datetime(2024, 1, 31, 23, 59),
        datetime(2024, 2, 1),
        datetime(2024, 2, 29, 23, 59),
        datetime(2024, 3, 1),
    ]
    assert evaluate(
        dates.in_months("value", [date(2024, 2, 1)]), "timestamp_ntz", *timestamps
    ) == [False, True, True, False]


def test_month_range_spans_years_and_rejects_reversed_bounds():
    assert dates.month_range(date(2023, 12, 31), date(2024, 1, 2)) == [
        date(2023, 12, 1),
        date(2024, 1, 1),
    ]
    with pytest.raises(ValueError, match="comes before"):
        dates.month_range(date(2024, 2, 1), date(2024, 1, 1))


def test_rounded_ratio_rounds_half_away_from_zero(evaluate):
    ratio = numbers.rounded_ratio(lit(Decimal(1)), "value", 2)
    actual = evaluate(ratio, "decimal(5,2)", Decimal(8), Decimal(-8), Decimal(0))
    assert actual == [Decimal("0.13"), Decimal("-0.13"), None]


def test_is_finite(evaluate):
    actual = evaluate(
        numbers.is_finite("value"), "double", 1e308, float("nan"), float("-inf"), None
    )
    assert actual == [True, False, False, None]


def test_ordinal_follows_declared_order(evaluate):
    assert evaluate(
        domains.ordinal("value", RATINGS), "string", "G", "NC-17", "g", None
    ) == [1, 5, 0, 0]


def test_parse_members_deduplicates_and_follows_declared_order(evaluate):
    actual = evaluate(
        domains.parse_members("value", FEATURES),
        "string",
        "Deleted Scenes,Trailers,Trailers",
        "",
        None,
    )
    assert actual == [["Trailers", "Deleted Scenes"], [], None]


def test_distinct_entries(evaluate):
    actual = evaluate(
        domains.distinct_entries("value"), "array<string>", ["a", None, "A", "a"], None
    )
    assert actual == [["a", "A"], []]


@pytest.mark.parametrize(
    ("options", "expected"),
    [
        ({}, "9,10,10"),
        ({"separator": "; ", "distinct": True}, "9; 10"),
        ({"order_by": ["backwards"]}, "10,10,9"),
        ({"order_by": ["backwards"], "distinct": True}, "10,9"),
    ],
)
def test_group_concat(spark, options, expected):
    rows = [
        ("full", 10, 1),
        ("full", 9, 3),
        ("full", None, 0),
        ("full", 10, 2),
        ("empty", None, 0),
    ]
    df = create_literal_table(spark, rows, "name string, value int, backwards int")
    result_df = df.groupBy("name").agg(aggregates.group_concat("value", **options))
    assert dict(result_df.collect()) == {"full": expected, "empty": None}
