"""Tests for column expression helpers."""

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, bit_or, col

from creditloom.functions import amounts, codes, instants, month_sets
from creditloom.functions.latest import latest_non_null
from tests.support import create_df, collect_sorted_rows, session_settings


@pytest.fixture(params=["UTC", "America/New_York"])
def any_time_zone(spark, request):
    with session_settings(spark, {"spark.sql.session.timeZone": request.param}):
        yield


def evaluate_expression(spark, data_type, inputs, expression):
    """Evaluate ``expression`` with ``inputs`` as column ``x`` and return the results in input order."""
    df = create_df(spark, f"place int, x {data_type}", enumerate(inputs))
    return [value for _, value in collect_sorted_rows(df.select("place", expression))]


def test_elapsed_days_are_floored(spark, any_time_zone):
    start = datetime(2025, 3, 8, 23)
    expected_days = {
        timedelta(hours=-1): -1,
        timedelta(days=-1): -1,
        timedelta(days=-1, microseconds=-1): -2,
        timedelta(hours=2): 0,
        timedelta(days=1, microseconds=-1): 0,
        timedelta(days=1): 1,
        timedelta(days=200_000, microseconds=-1): 199_999,
    }
    elapsed = instants.elapsed_days(instants.timestamp_literal(start), col("x"))
    end_times = [start + delta for delta in expected_days]
    assert evaluate_expression(spark, "timestamp_ntz", [*end_times, None], elapsed) == [
        *expected_days.values(),
        None,
    ]


def test_timestamp_literal_converts_aware_datetime_to_utc(spark, any_time_zone):
    ist_timestamp = datetime(
        2025, 7, 1, tzinfo=timezone(timedelta(hours=5, minutes=30))
    )
    (utc_timestamp,) = evaluate_expression(
        spark, "int", [0], instants.timestamp_literal(ist_timestamp)
    )
    assert utc_timestamp == datetime(2025, 6, 30, 18, 30)


def test_parse_timestamp_parses_valid_strings_and_returns_null_otherwise(
    spark, any_time_zone
):
    # The malformed dates are synthetic test data.
    valid_cases = {
        "1980-05-02": datetime(1980, 5, 2),
        "  1980-05-02 ": datetime(1980, 5, 2),
        "1980-05-02 00:00:00+05:30": datetime(1980, 5, 1, 18, 30),
        "1980-05-02T23:00:00-00:30": datetime(1980, 5, 2, 23, 30),
        "2025-03-09T02:30:00Z": datetime(2025, 3, 9, 2, 30),
        "1678-01-01 00:00:00+18:00": datetime(1677, 12, 31, 6),
        "2261-12-31": datetime(2261, 12, 31),
    }
    invalid_inputs = [
        *(
            "1677-12-31",
            "2262-01-01",
            "0000-00-00",
            "1981-02-29",
            "1980-5-2",
            "١٩٨٠-05-02",
        ),
        *(
            "1980-05-02\n",
            "\t1980-05-02",
            "1980-05-02Z",
            "1980-05-02 10:00",
            "",
            "about 40",
            None,
        ),
        *("1980-05-02 24:00:00", "1980-05-02 10:00:60", "1980-05-02 10:00:00.5"),
        *("1980-05-02 10:00:00+18:01", "1980-05-02 10:00:00+05:60"),
    ]
    inputs = [*valid_cases, *invalid_inputs]
    parsed = evaluate_expression(
        spark, "string", inputs, instants.parse_timestamp(col("x"))
    )
    assert parsed == [*valid_cases.values(), *[None] * len(invalid_inputs)]


def test_money_ratio_rounds_half_to_even_and_returns_null_for_zero_denominator(spark):
    df = create_df(
        spark,
        "place int, part double, whole double",
        [
            (0, 12345.0, 1e5),
            (1, 12355.0, 1e5),
            (2, 3525.8, 4000.0),
            (3, 1.0, 0.0),
            (4, None, 1.0),
        ],
    )
    ratios_df = df.select("place", amounts.money_ratio("part", "whole"))
    assert [value for _, value in collect_sorted_rows(ratios_df)] == [
        0.1234,
        0.1236,
        0.8814,
        None,
        None,
    ]


def test_sum_money_is_exact_and_preserves_fractional_cents(spark):
    df = create_df(
        spark,
        "key int, x double",
        [(1, 0.1), (1, 0.2), (1, -0.3), (2, 0.004), (2, 0.001), (3, None)],
    )
    totals_df = df.groupBy("key").agg(amounts.sum_money(col("x")))
    assert collect_sorted_rows(totals_df) == [
        (1, 0.0),
        (2, pytest.approx(0.005)),
        (3, 0.0),
    ]


def test_clip_at_zero_preserves_null(spark):
    clipped = evaluate_expression(
        spark, "double", [-1.0, 2.0, None], amounts.clip_at_zero(col("x"))
    )
    assert clipped == [0.0, 2.0, None]


def test_performing_classification_requires_exact_match_on_standard(spark):
    df = create_df(
        spark, "npa_classification string", [["standard"], ["Standard"], [None]]
    )
    assert df.filter(codes.is_non_performing()).count() == 2


def test_burden_level_ignores_case_but_not_whitespace(spark):
    tiers = ["low", "VERY_HIGH", "HIGH ", "UNRATED", None]
    levels = evaluate_expression(spark, "string", tiers, codes.burden_level(col("x")))
    assert levels == [1, 4, None, None, None]


def test_latest_non_null_skips_null_values_and_treats_null_timestamps_as_latest(spark):
    df = create_df(
        spark,
        "key int, moment int, x string",
        [
            *[(1, 1, "a"), (1, 2, "b"), (1, 3, None)],
            *[(2, None, "a"), (2, 9, "z")],
            *[(3, 5, "B"), (3, 5, "a")],
            (4, 1, None),
        ],
    )
    latest_df = df.groupBy("key").agg(latest_non_null(col("x"), col("moment")))
    assert collect_sorted_rows(latest_df) == [(1, "b"), (2, "a"), (3, "a"), (4, None)]


def test_month_sets_count_distinct_months_across_bitset_words(spark):
    timestamp_rows = [
        [datetime(year, month, 28)]
        for year in range(2015, 2030)
        for month in range(1, 13)
    ]
    df = create_df(
        spark, "x timestamp_ntz", timestamp_rows * 2 + [[datetime(9999, 12, 31)]]
    )
    month = month_sets.month_number(col("x"))
    bitmasks_df = df.groupBy(month_sets.month_word_index(month)).agg(
        bit_or(month_sets.month_bitmask(month)).alias("months")
    )
    assert collect_sorted_rows(bitmasks_df.agg(F.sum(bit_count("months")))) == [
        (len(timestamp_rows) + 1,)
    ]
