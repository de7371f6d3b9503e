"""Test that sketch estimates stay within their stated error bounds of the exact results."""

from __future__ import annotations

import math

import pytest

from batchlens.plans.history import sketches
from tests.support import rows_of, run_sql

RANK_ERROR = 0.002


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def table_dir(request):
    return request.getfixturevalue(request.param)


def assert_within_rank_error(estimates, quantiles, sorted_values):
    for estimate, quantile in zip(estimates, quantiles, strict=True):
        min_rank = max(math.floor((quantile - RANK_ERROR) * len(sorted_values)), 1)
        max_rank = min(
            math.ceil((quantile + RANK_ERROR) * len(sorted_values)), len(sorted_values)
        )
        assert sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]


def index_by_key(rows, key_length: int) -> dict:
    return {row[:key_length]: row[key_length:] for row in rows_of(rows)}


def test_sensor_quantiles(spark, table_dir):
    sql = """-- uses: finite_readings
        SELECT unit_id, sensor, list(value ORDER BY value)
        FROM finite_readings GROUP BY sensor, ROLLUP (unit_id)"""
    exact = index_by_key(run_sql(table_dir, sql), 2)
    approximate = index_by_key(sketches.approx_sensor_quantiles(spark, table_dir), 2)

    assert approximate.keys() == exact.keys()
    for key, (count, min_value, *estimates, max_value) in approximate.items():
        [values] = exact[key]
        assert (count, min_value, max_value) == (len(values), values[0], values[-1])
        assert_within_rank_error(estimates, [0.01, 0.25, 0.5, 0.75, 0.99], values)


def test_difference_quantiles(spark, table_dir):
    sql = """-- uses: twin_pairs
        SELECT sensor_type, date_trunc('month', date)::DATE, list_sort(list(abs(difference)))
        FROM twin_pairs WHERE isfinite(difference) GROUP BY 1, 2"""
    exact = index_by_key(run_sql(table_dir, sql), 2)
    approximate = index_by_key(
        sketches.approx_difference_quantiles(spark, table_dir), 2
    )

    assert approximate.keys() == exact.keys()
    for key, (count, *estimates, max_value) in approximate.items():
        [abs_differences] = exact[key]
        assert (count, max_value) == (len(abs_differences), abs_differences[-1])
        assert_within_rank_error(estimates, [0.5, 0.95, 0.99], abs_differences)


def test_logged_minutes(spark, table_dir):
    sql = """
        SELECT grain, if(grain = 'all', NULL, date_trunc(grain, ts)::DATE), sensor,
               count(*), count(DISTINCT (unit_id, date_trunc('minute', ts)))
        FROM (SELECT *, unnest(['month', 'year', 'all']) AS grain
              FROM (FROM readings UNION ALL BY NAME FROM reading_feed))
        WHERE unit_id IS NOT NULL AND ts IS NOT NULL AND isfinite(value)
          AND sensor IN ('temp1', 'temp2', 'ph1', 'ph2')
        GROUP BY 1, 2, 3"""
    exact = index_by_key(run_sql(table_dir, sql), 3)
    approximate = index_by_key(sketches.approx_logged_minutes(spark, table_dir), 3)

    assert approximate == {
        key: (row_count, pytest.approx(minute_count, rel=0.05, abs=2))
        for key, (row_count, minute_count) in exact.items()
    }
