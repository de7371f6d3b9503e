"""Test values at and just beyond each threshold. Expected results are hand-computed without SQL."""

from __future__ import annotations

import math
from datetime import date, datetime

import pytest

from batchlens.catalog import QUERIES
from tests.support import assert_same_rows, parse_time, minute, write_tables

TICK = "00.000001"


@pytest.fixture
def check(spark, tmp_path):
    """Return a helper that runs a query on the given rows and checks the selected columns."""

    def assert_query_result(
        name: str, columns: str, expected: list[tuple], options=None, **tables
    ) -> None:
        result_df = QUERIES[name](
            spark, write_tables(tmp_path, **tables), **(options or {})
        )
        assert_same_rows(result_df.select(*columns.split()), expected)

    return assert_query_result


def make_readings(sensor: str, values, unit: int = 1, step: float = 1) -> list[tuple]:
    return [
        (unit, sensor, minute(step * i), float(value)) for i, value in enumerate(values)
    ]


def make_cultivation_tables(*batch_ids: str) -> dict[str, list[tuple]]:
    """Build rows for one all-day cultivation batch per unit, numbering units from 1."""
    intervals = [
        (unit, unit, minute(0), minute(1440)) for unit in range(1, len(batch_ids) + 1)
    ]
    return {
        "batch_info": [
            (*interval, batch_id) for interval, batch_id in zip(intervals, batch_ids)
        ],
        "batch_phase": [(*interval, "cultivation") for interval in intervals],
    }


def test_gap_exceeds_180_seconds_and_counts_other_readings_with_30_second_margin(check):
    ph1_times = ["00:00", "00:03", f"00:06:{TICK}"]
    ph2_times = ["00:03:30", "00:03:30.000001", "00:05:30", "00:05:30.000001"]
    readings = [(1, "ph1", parse_time(t), 7.0) for t in ph1_times] + [
        (1, "ph2", parse_time(t), 7.0) for t in ph2_times
    ]
    readings.append((1, "ph1", parse_time("00:04"), math.nan))
    expected = [("ph1", parse_time("00:03"), 180.000001, 2)]
    columns = "sensor gap_start gap_seconds other_readings"
    check("logging_gaps", columns, expected, readings=readings)


def test_stuck_run_requires_ten_readings_at_most_ten_minutes_apart(check):
    interrupted_run = [
        *make_readings("temp1", [30] * 9),
        (1, "temp1", parse_time(f"00:18:{TICK}"), 30.0),
    ]
    readings = (
        make_readings("ph1", [7] * 10, step=10)
        + make_readings("ph2", [7] * 9 + [8])
        + interrupted_run
    )
    check("stuck_sensor_runs", "sensor reading_count", [("ph1", 10)], readings=readings)


def test_spike_must_strictly_exceed_minimum_threshold_and_six_mads(check):
    def make_spike_readings(unit: int, spike: float, noise: float) -> list[tuple]:
        return make_readings("temp1", [-noise] * 5 + [spike, 0] + [noise] * 4, unit)

    readings = (
        make_spike_readings(1, 1.2, 0)
        + make_spike_readings(2, 1.25, 0)
        + make_spike_readings(3, 3, 0.5)
        + make_spike_readings(4, 3.25, 0.5)
    )
    readings += make_readings("temp1", [0] * 4 + [50] + [0] * 9, unit=5)
    expected = [(2, 0.0, 0.0), (4, 0.0, 0.5)]
    check(
        "reading_spikes", "unit_id local_median local_mad", expected, readings=readings
    )


def test_operating_limits_are_inclusive(check):
    readings = make_readings("temp1", [29, 28.5, 28, 39.5, 39]) + make_readings(
        "ph1", [5.9, 7.5]
    )
    expected = [("low", minute(1), 2, 28.0), ("high", minute(3), 1, 39.5)]
    columns = "side start_ts reading_count peak_value"
    check(
        "limit_excursions",
        columns,
        expected,
        readings=readings,
        **make_cultivation_tables("KV1"),
    )


def test_episode_requires_five_minutes_over_tolerance_at_most_three_minutes_apart(
    check,
):
    def make_twin_readings(
        unit: int, difference: float, count: int, step: int
    ) -> list[tuple]:
        baseline = make_readings("temp1", [0] * count, unit, step)
        return baseline + make_readings("temp2", [difference] * count, unit, step)

    readings = (
        make_twin_readings(1, -0.75, 5, 3)
        + make_twin_readings(2, 0.6, 5, 1)
        + make_twin_readings(3, 1, 4, 1)
        + make_twin_readings(4, 1, 5, 4)
    )
    tables = make_cultivation_tables(*"ABCD")
    columns = "unit_id minute_count max_abs_difference"
    check("disagreement_episodes", columns, [(1, 5, 0.75)], readings=readings, **tables)


def test_mean_equal_to_control_limit_is_in_control(check):
    # Product KV has moving ranges of 0, 0, 0, 0 and 6. Both limits for ZZ equal its constant mean.
    means = {
        "KV1": 1,
        "KV2": 1,
        "KV3": 1,
        "KV4": 1,
        "KV5": 1,
        "KV6": 7,
        "ZZ1": 4,
        "ZZ2": 4,
        "Q": 9,
    }
    readings = [
        (unit, "ph1", minute(0), float(m)) for unit, m in enumerate(means.values(), 1)
    ]
    expected = [(f"KV{n}", n, 2 + 2.66 * 1.2, n == 6) for n in range(1, 7)]
    expected += [("ZZ1", 1, 4.0, False), ("ZZ2", 2, 4.0, False), ("Q", 1, None, False)]
    columns = "batch_id sequence_no upper_limit out_of_control"
    check(
        "batch_control_chart",
        columns,
        expected,
        readings=readings,
        **make_cultivation_tables(*means),
    )


def test_deviation_requires_two_other_batches_at_same_minute(check):
    readings = make_readings("ph1", [1, 4, 9], 1) + make_readings("ph1", [2, 4, 0], 2)
    readings += make_readings("ph1", [6, 4], 3, step=0.5)
    deviations = {"KV1": 3.0, "KV2": 1.5, "KV3": 4.5}
    expected = [
        (batch_id, 2, deviation / math.sqrt(2), deviation)
        for batch_id, deviation in deviations.items()
    ]
    tables = make_cultivation_tables("KV1", "KV2", "KV3")
    columns = "batch_id minutes_compared rms_deviation max_deviation"
    check("golden_batch_deviation", columns, expected, readings=readings, **tables)


def test_utilization_counts_overlaps_once_and_splits_at_midnight(check):
    batches = [
        (1, 1, parse_time("20:00"), datetime(2099, 1, 1), None),
        (2, 1, parse_time("22:00"), parse_time("23:30"), "TEST1"),
        (3, 1, parse_time("23:00"), parse_time("24:30:00.5"), "KV1"),
    ]
    readings = [
        (1, "ph1", parse_time("21:00"), math.nan),
        (1, "ph1", parse_time("26:00"), 7.0),
    ]
    expected = [
        (date(2024, 3, 31), 3600.0, 3600.0, 3600.0),
        (date(2024, 4, 1), 1800.5, 0.0, 5399.5),
    ]
    columns = "calendar_day production_seconds test_seconds idle_seconds"
    check(
        "unit_daily_utilization",
        columns,
        expected,
        readings=readings,
        batch_info=batches,
    )


def test_start_time_ties_resolve_to_active_batch_with_highest_id(check):
    batches = [
        (1, 1, minute(1), minute(3), "outer"),
        (2, 1, minute(1), minute(2), "inner"),
    ]
    expected = list(zip(map(minute, range(5)), [None, "inner", "inner", "outer", None]))
    readings = make_readings("ph1", [7] * 5)
    check(
        "readings_in_context",
        "ts batch_id",
        expected,
        readings=readings,
        batch_info=batches,
    )


def test_contiguous_batches_have_no_overlap_or_gap(check):
    intervals = [("00:00", "01:00"), ("01:00", "02:00"), (f"02:00:{TICK}", "03:00")]
    intervals += [("02:59:59", "04:00"), ("04:00", "04:00")]
    batches = [
        (i, 1, parse_time(start), parse_time(end), "KV")
        for i, (start, end) in enumerate(intervals)
    ]
    expected = [(2, "gap", 1e-6), (3, "overlap", 1.0)]
    check(
        "batch_timeline_audit",
        "id finding length_seconds",
        expected,
        batch_info=batches,
    )


def test_nearest_reading_is_within_60_seconds_and_ties_prefer_earlier(check):
    readings = [
        (1, "ph1", parse_time(t), 7.0) for t in ("01:00", "01:02", "05:00", "09:00")
    ]
    readings += [
        (1, "ph2", parse_time(t), 7.0) for t in ("01:01", "04:59", f"09:01:{TICK}")
    ]
    expected = [(60.0,), (-60.0,), (None,)]
    check("nearest_reading_difference", "offset_seconds", expected, readings=readings)


def test_grid_interpolates_gaps_up_to_ten_minutes(check):
    readings = [
        *make_readings("ph1", [0, 5], step=10),
        (1, "ph1", parse_time(f"00:20:{TICK}"), 9.0),
    ]
    expected = [(minute(step), step / 2) for step in range(11)]
    check(
        "minute_grid_interpolation", "grid_ts linear_value", expected, readings=readings
    )


def test_reading_weight_is_capped_at_300_seconds(check):
    readings = [
        (1, "ph1", minute(m), value) for m, value in ((0, 2.0), (1, 8.0), (60, 50.0))
    ]
    columns = "covered_seconds weighted_mean plain_mean"
    tables = make_cultivation_tables("KV1")
    check(
        "time_weighted_batch_means",
        columns,
        [(360.0, 7.0, 20.0)],
        readings=readings,
        **tables,
    )


def test_rolling_window_lookback_is_exactly_14_minutes(check):
    readings = [(1, "ph1", minute(m), 0.0) for m in (350, 364, 365)]
    readings += [
        (1, "ph2", minute(m), d) for m, d in ((350, 1.0), (364, 3.0), (365, 7.0))
    ]
    expected = [(1, 1.0), (2, 2.0), (2, 5.0)]
    check(
        "rolling_difference", "window_count rolling_mean", expected, readings=readings
    )


def test_on_time_delay_is_0_to_60_minutes_and_max_session_gap_is_180_seconds(check):
    times = [("01:00", "01:00"), ("01:03", "02:03"), (f"01:06:{TICK}", "01:07")]
    times += [("01:04", f"02:04:{TICK}"), (f"01:05:{TICK}", "01:05")]
    feed = [
        (i, 1, "ph1", parse_time(ts), 7.0, parse_time(received))
        for i, (ts, received) in enumerate(times)
    ]
    check("feed_delivery_report", "late_count ahead_count", [(1, 1)], reading_feed=feed)
    sessions = [(parse_time("01:00"), 2), (parse_time(f"01:06:{TICK}"), 1)]
    check(
        "stream_logging_sessions",
        "session_start reading_count",
        sessions,
        reading_feed=feed,
    )


@pytest.mark.parametrize(
    ("aggregate", "expected"), [("avg", [5.0, 65.0]), ("sum", [10.0, 130.0])]
)
def test_phases_with_subsecond_duration_difference_are_aggregated_separately(
    check, aggregate, expected
):
    intervals = [("00:00", "00:10:00.2"), ("00:20", "00:30:00.7")]
    check(
        "avg_per_batch",
        f"batch_duration {aggregate}_temp1",
        [(600, value) for value in expected],
        {"aggregate": aggregate},
        readings=make_readings("temp1", [0, 10, 60, 70], step=10),
        batch_info=[(1, 1, minute(0), minute(20), "KV1")],
        batch_phase=[
            (i, 1, parse_time(start), parse_time(end), "cultivation")
            for i, (start, end) in enumerate(intervals)
        ],
    )


def test_eleven_character_batch_id_is_parsed_but_fails_length_check(check):
    text = "StartDate\tEndDate\tBatchID\n\t\tKV00000001\n\t\tKV000000001\n\t\tNA\n"
    inbox = [(1, 1, 1, "batch_info.csv", minute(0), text)]
    ids = [("KV00000001",), ("KV000000001",), (None,)]
    check("scan_batch_info", "batch_id", ids, inbox_files=inbox)
    check("check_batch_id_length", "batch_id", ids[1:2], inbox_files=inbox)
