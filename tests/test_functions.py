"""Test column expressions against hand-computed results. Invalid cell values are synthetic."""

from __future__ import annotations

import math
from datetime import datetime

import pytest
from pyspark.sql.functions import array, col

from batchlens.functions import cells, clock, naming
from batchlens.functions.columns import correlation, is_finite
from tests.support import parse_time, make_df, rows_of


def evaluate_expression(spark, expression, cases: dict, data_type: str) -> dict:
    input_df = make_df(spark, [(value,) for value in cases], f"x {data_type}")
    return dict(rows_of(input_df.select("x", expression)))


@pytest.mark.parametrize("zone", ["UTC", "Europe/Copenhagen", "Asia/Kathmandu"])
def test_round_to_minute_rounds_half_up_in_any_time_zone(spark, zone):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", zone)
    cases = {
        parse_time("00:10:29.999999"): parse_time("00:10"),
        parse_time("00:10:30"): parse_time("00:11"),
        parse_time("01:59:45"): parse_time("02:00"),
        parse_time("02:15:40.5"): parse_time("02:16"),
        parse_time("23:59:30"): parse_time("24:00"),
        datetime(1969, 12, 31, 23, 58, 29): datetime(1969, 12, 31, 23, 58),
    }
    key_round_trip = clock.minute_from_key(clock.minute_key("x"))
    for expression in (clock.round_to_minute("x"), key_round_trip):
        assert evaluate_expression(session, expression, cases, "timestamp_ntz") == cases


@pytest.mark.parametrize("seconds", [clock.MINUTE, clock.HOUR, 512 * clock.HOUR])
def test_period_window_start_matches_truncate_time(spark, seconds):
    times = dict.fromkeys(
        [parse_time("02:30:01"), datetime(1950, 5, 5, 5), datetime(9000, 1, 1)]
    )
    window_starts = evaluate_expression(
        spark, clock.period_window("x", seconds).start, times, "timestamp_ntz"
    )
    assert window_starts == evaluate_expression(
        spark, clock.truncate_time("x", seconds), times, "timestamp_ntz"
    )


def test_durations_ignore_daylight_saving_and_truncate_toward_zero(spark):
    start = clock.timestamp_ntz_lit(parse_time("01:00"))
    durations = array(
        clock.seconds_between(start, "x"), clock.whole_seconds_between(start, "x")
    )
    cases = {
        parse_time("04:00:00.75"): [10800.75, 10800],
        parse_time("00:59:58.25"): [-1.75, -1],
    }
    assert evaluate_expression(spark, durations, cases, "timestamp_ntz") == cases


def test_duration_text(spark):
    cases = {
        90_061: "1 days 01:01:01",
        7500: "0 days 02:05:00",
        -61: "-0 days 00:01:01",
        None: None,
    }
    assert (
        evaluate_expression(spark, clock.duration_text("x"), cases, "bigint") == cases
    )


def test_parse_time_accepts_only_valid_timestamps_in_expected_format(spark):
    invalid = [
        "2023-02-29 00:00:00",
        "2024-03-31 24:00:00",
        "2024-03-31 02:30",
        "2024-03-31 02:30:00 ",
        "2024-03-31 02:30:00\r",
        "2024-03-31 02:30:00+01",
        "2024-03-31 02:30:00.",
        "2024-3-31 02:30:00",
    ]
    cases = {
        "2024-03-31 02:30:00": parse_time("02:30"),
        "2024-03-31T02:30:00.25": parse_time("02:30:00.25"),
        **dict.fromkeys(invalid),
    }
    assert evaluate_expression(spark, cells.parse_time("x"), cases, "string") == cases


def test_parse_number_accepts_only_decimal_literals(spark):
    invalid = ["6,5", "Infinity", "1f", "0x10", "1e", " 1", "+", "."]
    cases = {
        "6.5": 6.5,
        "-.5": -0.5,
        "+7.": 7.0,
        "25E-1": 2.5,
        **dict.fromkeys(invalid),
    }
    assert evaluate_expression(spark, cells.parse_number("x"), cases, "string") == cases


def test_missing_value_tokens_require_exact_match(spark):
    cases = {
        "": None,
        "NA": None,
        "-1.#QNAN": None,
        "na": "na",
        "NA ": "NA ",
        "None": "None",
    }
    assert (
        evaluate_expression(spark, cells.null_if_missing("x"), cases, "string") == cases
    )


def test_parse_sensor_from_filename(spark):
    unknown = [
        "400E_ph1.csv",
        "400E_Flow1.csv",
        "400E_PH1.csv.bak",
        "400E.v2_PH1",
        "400EPH1",
    ]
    cases = {"400E_1_PH1.csv": "ph1", "400E_Temp2": "temp2", "400E.v2_PH2.txt": "ph2"}
    cases.update(dict.fromkeys(unknown))
    assert (
        evaluate_expression(
            spark, cells.parse_sensor_from_filename("x"), cases, "string"
        )
        == cases
    )


def test_is_production_excludes_only_idle_and_test_batches(spark):
    cases = {
        **dict.fromkeys(["KV1", "nan", "test_1", " TEST1", ""], True),
        **dict.fromkeys([None, "NaN", "TEST", "TEST_1"], False),
    }
    assert (
        evaluate_expression(spark, naming.is_production("x"), cases, "string") == cases
    )


def test_is_finite(spark):
    df = make_df(
        spark, [(1e308,), (math.nan,), (math.inf,), (-math.inf,), (None,)], "x double"
    )
    assert rows_of(df.where(is_finite("x"))) == [(1e308,)]


def test_correlation_with_a_constant_is_null(spark):
    df = make_df(spark, [(0.1, 1.0), (0.1, 2.0), (0.1, 4.0)], "x double, y double")
    result = df.agg(correlation("x", "y"), correlation("y", -col("y")))
    assert rows_of(result) == [(None, pytest.approx(-1))]
