"""Test the skew-safe operators against naive reference implementations."""

from __future__ import annotations

import statistics
from datetime import datetime
from itertools import groupby

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, count, floor
from batchlens.operators.groups import GROUP_LIMIT_SETTING, aggregate_with_median
from batchlens.operators.intervals import (
    join_interval_union,
    join_intervals,
    with_innermost_intervals,
)
from batchlens.operators.neighbours import find_nearest_neighbours
from batchlens.operators.ordered import SlicedSeries, max_of, min_of, row_count
from batchlens.operators.runs import find_runs, merge_runs
from tests.support import assert_same_rows, make_df, minute, rows_of

few_examples = settings(max_examples=6, deadline=None, derandomize=True, database=None)

# Half-hour timestamps often fall on bin and slice boundaries.
half_hours = st.integers(-8, 60).map(lambda step: minute(30 * step))
bounds = st.one_of(
    half_hours, half_hours, st.sampled_from([None, datetime(2099, 12, 31)])
)
units = st.integers(1, 2)
series = st.dictionaries(
    st.tuples(units, half_hours), st.sampled_from([1.0, 2.0]), min_size=25
)

SERIES_DDL = "unit_id bigint, ts timestamp_ntz, value double"


def group_by_unit(values: dict) -> list[list[tuple]]:
    rows = sorted((*key, value) for key, value in values.items())
    return [list(unit_rows) for _, unit_rows in groupby(rows, lambda row: row[0])]


def make_series_df(spark, values: dict):
    return make_df(spark, [(*key, value) for key, value in values.items()], SERIES_DDL)


@few_examples
@given(series, st.lists(st.tuples(units, bounds, bounds), min_size=12, max_size=25))
@example(
    {
        (unit, minute(720 * step)): 1.0
        for unit in (1, 2)
        for step in range(-40_000, 4000, 7)
    },
    [
        (1, datetime(1969, 12, 30), minute(0)),
        (1, minute(720 * 5), datetime(2099, 12, 31)),
        (1, minute(720 * 600), minute(720 * 705)),
        (2, minute(-720 * 3000), minute(720 * 2000)),
        (2, minute(-720 * 3000), datetime(9999, 12, 31)),
    ],
)
def test_interval_joins_match_naive_range_join(spark, values, intervals):
    points_df = make_series_df(spark, values).drop("value")
    intervals_df = make_df(
        spark,
        [
            (interval_id, interval_id % 2, *interval)
            for interval_id, interval in enumerate(intervals)
        ],
        "id bigint, owner bigint, unit_id bigint, start_date timestamp_ntz, end_date timestamp_ntz",
    )
    matches_by_point = {
        (unit, ts): [
            (start, interval_id)
            for interval_id, (interval_unit, start, end) in enumerate(intervals)
            if interval_unit == unit and start and end and start <= ts <= end
        ]
        for unit, ts in values
    }
    pairs = [
        (*point, interval_id)
        for point, matches in matches_by_point.items()
        for _, interval_id in matches
    ]

    assert_same_rows(
        join_intervals(points_df, intervals_df).select("unit_id", "ts", "id"), pairs
    )
    assert_same_rows(
        join_interval_union(points_df, intervals_df, ["owner"]),
        {(unit, ts, interval_id % 2) for unit, ts, interval_id in pairs},
    )
    assert_same_rows(
        with_innermost_intervals(points_df, {"span": intervals_df}).select(
            "unit_id", "ts", "span.id"
        ),
        [
            (*point, max(matches)[1] if matches else None)
            for point, matches in matches_by_point.items()
        ],
    )


@pytest.mark.parametrize("slicing", ["time", "range"])
@few_examples
@given(series)
def test_running_aggregates_across_slice_boundaries(strained_spark, slicing, values):
    df = make_series_df(strained_spark, values)
    if slicing == "time":
        sliced = SlicedSeries.by_time(df, ["unit_id"], "ts")
    else:
        sliced = SlicedSeries.by_range(df, ["unit_id"], ["ts"])
    forward = sliced.with_preceding(position=row_count(), previous=max_of("ts"))

    expected = []
    for unit_rows in group_by_unit(values):
        times = [None, *(ts for _, ts, _ in unit_rows), None]
        expected += [
            (*row, i, times[i], times[i + 2]) for i, row in enumerate(unit_rows)
        ]
    assert_same_rows(
        forward.backwards().with_preceding(next=min_of("ts")).result(), expected
    )


@few_examples
@given(series)
@example({(1, minute(30 * step)): float(step) for step in range(40)})
def test_neighbourhoods_and_row_at_across_slice_boundaries(spark, values):
    sliced = SlicedSeries.by_time(make_series_df(spark, values), ["unit_id"], "ts")
    expected = [
        (*unit_rows[i], [value for _, _, value in unit_rows[i - 2 : i + 3]])
        for unit_rows in group_by_unit(values)
        for i in range(2, len(unit_rows) - 2)
    ]
    assert_same_rows(sliced.neighbourhoods("value", 2, "around"), expected)
    assert_same_rows(
        sliced.row_at(lambda size: floor(size / 2)),
        [unit_rows[len(unit_rows) // 2] for unit_rows in group_by_unit(values)],
    )


@few_examples
@given(series)
@example({(1, minute(30 * step)): 1.0 for step in range(60)})
def test_find_runs_across_slice_boundaries(spark, values):
    runs = []
    for unit_rows in group_by_unit(values):
        for index, (unit, ts, value) in enumerate(unit_rows):
            if (
                index
                and runs[-1][1] == value
                and (ts - runs[-1][3]).total_seconds() <= 7200
            ):
                runs[-1][3:] = [ts, runs[-1][4] + 1]
            else:
                runs.append([unit, value, ts, ts, 1])

    df = make_series_df(spark, values)
    is_multi_row = col("run_length") > 1
    result = find_runs(df, ["unit_id"], "ts", "value", "value", 7200, keep=is_multi_row)
    assert_same_rows(
        result.drop("run_min", "run_max"), [run for run in runs if run[4] > 1]
    )


def test_run_min_and_max_ignore_nulls_and_earlier_runs(spark):
    states = ["a", "a", "a", None, None, "b", "b", "b", "a"]
    values = [9.0, None, 1.0, None, None, None, 5.0, 4.0, 7.0]
    times = [minute(354 + step) for step in range(9)]
    df = make_df(
        spark, zip(times, states, values), "ts timestamp_ntz, mode string, value double"
    )
    expected = [
        ("a", times[0], times[2], 3, 1.0, 9.0),
        (None, times[3], times[4], 2, None, None),
        ("b", times[5], times[7], 3, 4.0, 5.0),
        ("a", times[8], times[8], 1, 7.0, 7.0),
    ]
    assert_same_rows(find_runs(df, [], "ts", "mode", "value"), expected)


def test_merge_runs_combines_nested_and_nearby_runs(spark):
    intervals = [
        (0, 2000, 5),
        (0, 1, 1),
        (900, 901, 2),
        (2003, 2004, 1),
        (2008, 2009, 7),
    ]
    runs = make_df(
        spark,
        [(1, minute(start), minute(end), length) for start, end, length in intervals],
        "unit_id bigint, run_start timestamp_ntz, run_end timestamp_ntz, run_length bigint",
    )
    expected = [(1, minute(0), minute(2004), 9), (1, minute(2008), minute(2009), 7)]
    assert_same_rows(merge_runs(runs, ["unit_id"], max_step_seconds=180), expected)


def test_medians_are_exact_for_small_and_large_groups(spark):
    session = spark.newSession()
    session.conf.set(GROUP_LIMIT_SETTING, "4")
    groups = [
        [3.0],
        [1.0, 2.0],
        [5.0] * 9,
        [*range(100)],
        [*range(101)],
        [1.0, 9.0] * 8,
        [],
    ]
    rows = [(key, value) for key, values in enumerate(groups) for value in values]
    rows += [(key, None) for key in (3, 6) for _ in range(30)]

    df = make_df(session, rows, "key bigint, value double")
    result = aggregate_with_median(df, ["key"], [count("value")], "value", "median")
    expected = [
        (key, len(values), float(statistics.median(values)) if values else None)
        for key, values in enumerate(groups)
    ]
    assert_same_rows(result, expected)


@pytest.mark.parametrize(
    ("size", "recall"), [(1, 1), (3, 1), (9, 0.9), (200, 0.95), (3000, 0.95)]
)
def test_nearest_neighbours_against_brute_force(spark, size, recall):
    points = np.random.default_rng(7).standard_t(3, size=(size, 8))
    points[: size // 3] = points[0]
    df = make_df(spark, enumerate(points.tolist()), "id bigint, point array<double>")
    result = rows_of(find_nearest_neighbours(df, k=3, block_size=256))

    k = min(3, size - 1)
    assert sorted(row[:2] for row in result) == [
        (i, n + 1) for i in range(size) for n in range(k)
    ]
    assert (
        len(
            {
                (point_id, neighbour_id)
                for point_id, _, neighbour_id, _ in result
                if point_id != neighbour_id
            }
        )
        == size * k
    )
    hits = 0
    for point_id, _, neighbour_id, distance in result:
        distances = np.linalg.norm(points - points[point_id], axis=1)
        assert distance == pytest.approx(distances[neighbour_id])
        hits += distance <= np.partition(distances, k)[k] + 1e-12
    assert hits >= recall * len(result)
