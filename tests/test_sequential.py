"""Test iterative and sequential jobs against plain loops. strained_spark forces their large-input paths."""

from __future__ import annotations

import math
from itertools import pairwise

import numpy as np
import pandas as pd
import pytest

from batchlens.operators.cultivation import get_production_readings
from batchlens.operators.groups import GROUP_LIMIT_SETTING
from batchlens.plans.batches import warping
from batchlens.plans.batches.clipping import clipped_means
from batchlens.plans.history.compression import compress_readings, thin_readings
from batchlens.plans.twins.calibration import fit_huber_lines, robust_pair_calibration
from batchlens.plans.twins.change_points import difference_change_points, level_segments
from batchlens.plans.twins.trends import difference_drift_monitor
from batchlens.schemas import READINGS, TWIN_KEY
from batchlens.sources.store import TableStore
from tests.support import (
    to_pandas,
    assert_same_rows,
    run_sql_definition,
    make_df,
    minute,
    rows_of,
    run_sql,
)


def with_group_limit(spark, max_rows: int):
    session = spark.newSession()
    session.conf.set(GROUP_LIMIT_SETTING, str(max_rows))
    return session


def load_grouped_series(
    table_dir: str, name: str, keys: list[str], order_by: str = "date"
):
    return (
        run_sql_definition(table_dir, name)
        .to_pandas()
        .sort_values(order_by)
        .groupby(keys)
    )


def test_drift_monitor_matches_reference_ewma_and_cusum(either_spark, awkward_dir):
    expected = []
    for key, group in load_grouped_series(awkward_dir, "minute_differences", TWIN_KEY):
        slack = {"temp": 0.3, "ph": 0.05}[key[1]]
        previous_date = None
        for date, diff in zip(group.date, group.difference):
            if previous_date is None or date - previous_date > pd.Timedelta(hours=1):
                ewma, cusum_high, cusum_low = diff, 0.0, 0.0
            ewma = 0.1 * diff + 0.9 * ewma
            cusum_high = max(cusum_high + diff - slack, 0.0)
            cusum_low = max(cusum_low - diff - slack, 0.0)
            previous_date = date
            expected.append(
                (int(key[0]), key[1], date.to_pydatetime(), ewma, cusum_high, cusum_low)
            )
    assert_same_rows(difference_drift_monitor(either_spark, awkward_dir), expected)


@pytest.mark.parametrize("limit", [1, 1000])
def test_clipping_iterates_and_retains_values_at_threshold(spark, limit):
    groups = [
        [0.1] * 7,
        [37.1] * 9 + [37.3],
        [0.0] * 20 + [1.0, 100.0, 1e4, 1e4],
        [5.0],
    ]
    rows = [(key, value) for key, values in enumerate(groups) for value in values]
    session = with_group_limit(spark, limit)
    result = clipped_means(make_df(session, rows, "k bigint, value double"), ["k"])
    assert_same_rows(
        result,
        [
            (0, 7, 0, 0.1, 0),
            (1, 10, 0, 37.12, 0),
            (2, 20, 4, 0.0, 3),
            (3, 1, 0, 5.0, 0),
        ],
    )


def segment(
    values: np.ndarray, penalty: float, offset: int = 0
) -> list[tuple[int, int]]:
    def cost(part):
        return ((part - part.mean()) ** 2).sum()

    splits = range(10, len(values) - 9)
    gains = [
        round(cost(values) - cost(values[:split]) - cost(values[split:]), 9)
        for split in splits
    ]
    if not gains or max(gains) <= penalty:
        return [(offset, offset + len(values))]
    split = splits[gains.index(max(gains))]
    return segment(values[:split], penalty, offset) + segment(
        values[split:], penalty, offset + split
    )


def test_change_points_match_recursive_binary_segmentation(spark, awkward_dir):
    expected = []
    for key, group in load_grouped_series(
        awkward_dir, "phase_differences", ["phase_id", "sensor_type"]
    ):
        dates, values = [
            date.to_pydatetime() for date in group.date
        ], group.difference.to_numpy()
        expected += [
            (
                int(key[0]),
                key[1],
                dates[start],
                dates[end - 1],
                end - start,
                float(values[start:end].mean()),
            )
            for start, end in segment(values, {"temp": 3.0, "ph": 0.1}[key[1]])
        ]
    assert len(expected) > len({row[:2] for row in expected})
    assert_same_rows(difference_change_points(spark, awkward_dir), expected)


@pytest.mark.parametrize("limit", [35, 1000])
def test_segmentation_is_independent_of_group_limit_and_breaks_ties_by_earliest_split(
    spark, limit
):
    signals = [
        [0] * 14 + [9] * 8 + [0] * 14,
        [0] * 40 + [2] * 45 + [7] * 12,
        [1] * 50,
        [0, 9] * 9,
    ]
    rows = [
        (key, "temp", minute(20 * step), float(value))
        for key, signal in enumerate(signals)
        for step, value in enumerate(signal)
    ]
    ddl = "k bigint, sensor_type string, date timestamp_ntz, difference double"
    result = level_segments(
        make_df(with_group_limit(spark, limit), rows, ddl), ["k", "sensor_type"]
    )
    expected = [
        (key, minute(20 * start), end - start)
        for key, signal in enumerate(signals)
        for start, end in segment(np.array(signal, dtype=float), 3.0)
    ]
    assert (0, minute(14 * 20), 10) in expected
    assert_same_rows(result.select("k", "first_date", "minute_count"), expected)


def dtw_distance(first: list[float], second: list[float]) -> float:
    previous_row = [0.0] + [math.inf] * len(second)
    for a in first:
        row = [math.inf]
        for j, b in enumerate(second):
            row.append(abs(a - b) + min(previous_row[j], previous_row[j + 1], row[j]))
        previous_row = row
    return previous_row[-1]


@pytest.mark.parametrize("tiled", [False, True])
def test_warping_distance_matches_reference_dtw(spark, awkward_dir, tiled):
    curves = run_sql(
        awkward_dir,
        """-- uses: owned_readings
        SELECT product, min(ts), unit_id, batch_id, list(value ORDER BY ts)
        FROM (SELECT product, unit_id, batch_id, min(ts) AS ts, avg(value) AS value
              FROM owned_readings WHERE sensor = 'ph1'
              GROUP BY 1, 2, 3, time_bucket(INTERVAL 5 MINUTE, ts))
        GROUP BY 1, 3, 4""",
    )
    expected = [
        (*batch[2:4], *previous[2:4], dtw_distance(batch[4], previous[4]))
        for previous, batch in pairwise(sorted(rows_of(curves)))
        if previous[0] == batch[0]
    ]
    if tiled:
        batch_readings = get_production_readings(TableStore(spark, awkward_dir)).where(
            "sensor = 'ph1'"
        )
        result = warping.distances_to_previous(batch_readings, tile_points=40)
    else:
        result = warping.batch_warping_distance(spark, awkward_dir)
    assert_same_rows(result, expected)


def test_warping_tiles_propagate_costs_vertically_horizontally_and_diagonally(spark):
    first, second = np.random.default_rng(3).normal(size=(2, 11)).tolist()
    curves = {"KV1": first, "KV2": second[:9], "KV3": second[:9]}
    rows = [
        (1, name, minute(5 * i), v)
        for name in curves
        for i, v in enumerate(curves[name])
    ]
    batch_readings = make_df(
        spark, rows, "unit_id bigint, batch_id string, ts timestamp_ntz, value double"
    )
    result = warping.distances_to_previous(batch_readings, tile_points=4).select(
        "batch_id", "distance"
    )
    assert_same_rows(result, [("KV2", dtw_distance(first, second[:9])), ("KV3", 0.0)])


@pytest.mark.parametrize(
    "inputs",
    [("spark", "small_dir"), ("strained_spark", "small_dir"), ("spark", "awkward_dir")],
    ids="-".join,
)
def test_calibration_minimizes_huber_loss(inputs, request):
    session, table_dir = map(request.getfixturevalue, inputs)
    fits = to_pandas(robust_pair_calibration(session, table_dir))
    fits = fits.set_index(TWIN_KEY)
    checked_count = 0
    for key, group in load_grouped_series(table_dir, "minute_differences", TWIN_KEY):
        if len(group) < 30:
            continue
        fit = fits.loc[key]
        delta = {"temp": 0.1, "ph": 0.02}[key[1]]
        checked_count = checked_count + 1
        x = (group.value1 - group.value1.mean()).to_numpy()
        y = group.value2.to_numpy()
        perturbations = np.array([0, 1e-2, -1e-2, 1e-4, -1e-4, 1e-6, -1e-6])
        predictions = (fit.fitted_y + perturbations)[:, None, None] + (
            fit.gain + perturbations
        )[:, None] * x
        abs_errors = np.abs(y - predictions)
        losses = np.where(
            abs_errors <= delta, abs_errors**2 / 2, delta * (abs_errors - delta / 2)
        ).mean(axis=2)

        assert (fit.pair_count, fit.mean_x) == (
            len(group),
            pytest.approx(group.value1.mean()),
        )
        assert fit.mean_loss == pytest.approx(losses[0, 0], rel=1e-9)
        assert fit.mean_loss <= losses.min() * (1 + 1e-9)
    assert checked_count == len(fits) > 0


def test_huber_fit_terminates_on_exact_large_magnitude_and_degenerate_series(spark):
    series = {
        1: [(x, 2.0 * x + 1) for x in range(40)],
        2: [(1e15 * x / 7, 1e15 * x / 3) for x in range(40)],
        3: [(5.0, y) for y in range(40)],
        4: [(x, x) for x in range(29)],
    }
    rows = [
        (unit, "ph", minute(step), float(x), float(y))
        for unit, points in series.items()
        for step, (x, y) in enumerate(points)
    ]
    ddl = "unit_id bigint, sensor_type string, date timestamp_ntz, value1 double, value2 double"
    fits = fit_huber_lines(make_df(spark, rows, ddl))
    assert_same_rows(fits.select("unit_id", "gain"), [(1, 2.0), (2, 7 / 3)])


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir"])
def test_compressed_readings_reconstruct_series_within_tolerance(
    spark, tables, request
):
    table_dir = request.getfixturevalue(tables)
    compressed = to_pandas(compress_readings(spark, table_dir))
    retained_count = 0
    for (_, sensor), group in load_grouped_series(
        table_dir, "finite_readings", ["unit_id", "sensor"], "ts"
    ):
        if sensor == "flow1":
            continue
        is_retained = (
            group.merge(compressed, how="left", indicator=True)._merge == "both"
        ).to_numpy()
        seconds = (group.ts - group.ts.iloc[0]).dt.total_seconds().to_numpy()
        is_outage = np.diff(seconds) > 600
        interpolated = np.interp(
            seconds, seconds[is_retained], group.value[is_retained]
        )
        retained_count += is_retained.sum()

        assert (
            is_retained[0]
            and is_retained[-1]
            and is_retained[:-1][is_outage].all()
            and is_retained[1:][is_outage].all()
        )
        assert (
            np.abs(interpolated - group.value).max()
            <= (0.25 if "temp" in sensor else 0.05) + 1e-9
        )
    assert retained_count == len(compressed)
    assert (
        tables == "awkward_dir"
        or retained_count
        < run_sql_definition(table_dir, "finite_readings").num_rows / 4
    )


def test_thinning_reduces_linear_series_to_endpoints(spark):
    ramp = [(1, "temp1", minute(step), 20 + step / 8) for step in range(100)]
    assert_same_rows(
        thin_readings(make_df(spark, ramp, READINGS.ddl)), [ramp[0], ramp[-1]]
    )


OSCILLATING_VALUES = "29.96 30.19 30.13 30.02 30.06 30.21 30.23 30.15 29.95 29.73 29.81 29.96 29.93 29.77 29.9"


@pytest.mark.parametrize(
    ("values", "kept"),
    [([30.0] * 10, 2), ([*map(float, OSCILLATING_VALUES.split())], 3)],
)
def test_thinning_retains_fewest_readings_for_segments_spanning_midnight(
    spark, values, kept
):
    rows = [
        (1, "temp1", minute(1440 * day + 1435 + step), value)
        for day in range(20)
        for step, value in enumerate(values)
    ]
    assert thin_readings(make_df(spark, rows, READINGS.ddl)).count() == 20 * kept


def test_thinning_is_independent_of_shuffle_partitions_and_arrow_batch_size(spark):
    random_walk = 30 + np.cumsum(np.random.default_rng(2).normal(0, 0.05, 5000))
    rows = [(1, "temp1", minute(step), value) for step, value in enumerate(random_walk)]
    custom_session = spark.newSession()
    custom_session.conf.set("spark.sql.shuffle.partitions", "13")
    custom_session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1")
    results = [
        rows_of(thin_readings(make_df(session, rows, READINGS.ddl)))
        for session in (spark, custom_session)
    ]
    assert_same_rows(*results, tolerance=0)
    assert len(results[0]) < len(rows) / 20
