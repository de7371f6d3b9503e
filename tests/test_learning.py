"""Evaluate models on held-out rows and check that those rows do not leak into training."""

from __future__ import annotations

from functools import partial

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from batchlens.plans.learning import detector, estimates, outcomes, regimes
from batchlens.plant import SENSORS
from batchlens.runtime import run_concurrently
from batchlens.schemas import BATCH_KEY, BATCH_PHASE, READINGS
from batchlens.sources.store import TableStore, read_table
from tests.awkward_plant import generate_edge_case_tables
from tests.support import (
    to_pandas,
    assert_same_rows,
    run_sql_definition,
    make_df,
    minute,
    rows_of,
    run_sql,
    write_tables,
)

MEANS_DDL = "unit_id bigint, batch_id string, " + ", ".join(
    f"{col} double" for col in regimes.MEAN_COLUMNS
)


def root_mean_square(errors) -> float:
    return float(np.sqrt(np.mean(np.square(errors))))


def standardize(values: pd.DataFrame) -> pd.DataFrame:
    return (values - values.mean()) / values.std(ddof=0)


@pytest.fixture(scope="module")
def labels(medium_dir):
    return run_sql(medium_dir, "FROM batch_labels").to_pandas()


@pytest.fixture(scope="module")
def batches(medium_dir):
    values = (
        run_sql_definition(medium_dir, "owned_readings")
        .to_pandas()
        .groupby([*BATCH_KEY, "sensor"])
        .value
    )
    stats = {"avg": values.mean().unstack(), "stddev": values.std(ddof=0).unstack()}
    columns = {
        f"{name}_{sensor}": stats[name][sensor] for name in stats for sensor in SENSORS
    }
    return pd.DataFrame(columns).dropna()


def test_classifier_detects_faults_and_saved_model_reproduces_scores(
    spark, medium_dir, labels, tmp_path
):
    scored = to_pandas(
        outcomes.probe_fault_classifier(spark, medium_dir, str(tmp_path))
    )
    scored = scored.merge(labels, validate="one_to_one")
    held_out = scored[scored.held_out].groupby("probe_fault").fault_probability
    margins = np.subtract.outer(
        *(held_out.get_group(fault).to_numpy() for fault in (True, False))
    )

    assert len(scored) == len(labels)
    assert (scored.predicted_fault == (scored.fault_probability >= 0.5)).all()
    assert np.mean(margins > 0) >= 0.8

    rescored = outcomes.PROBE_FAULT_MODEL.score(
        TableStore(spark, medium_dir), str(tmp_path)
    )
    joined = to_pandas(rescored).merge(scored)
    assert len(joined) > 100 and (joined.prediction == joined.fault_probability).all()


def test_yield_regression_beats_mean_baseline(spark, medium_dir, labels):
    scored = to_pandas(outcomes.batch_yield_regression(spark, medium_dir)).merge(labels)
    train_mean = scored.yield_g_l[~scored.held_out].mean()
    held_out = scored[scored.held_out].dropna(subset="yield_g_l")
    rmse = root_mean_square(held_out.predicted_yield - held_out.yield_g_l)
    assert rmse <= 0.7 * root_mean_square(train_mean - held_out.yield_g_l)


def test_held_out_labels_do_not_affect_predictions(
    spark, strained_spark, awkward_dir, tmp_path
):
    tables = generate_edge_case_tables(seed=1)
    tables["batch_labels"] = [
        (*row[:3], True, 999.0, True) if row[5] else row
        for row in tables["batch_labels"][::-1]
    ]
    inputs = [(spark, awkward_dir), (strained_spark, write_tables(tmp_path, **tables))]
    queries = [outcomes.probe_fault_classifier, outcomes.batch_yield_regression]
    jobs = [partial(query, *args) for query in queries for args in inputs]
    faults, perturbed_faults, yields, perturbed_yields = map(
        rows_of, run_concurrently(spark, jobs)
    )

    assert_same_rows(perturbed_faults, faults)
    assert_same_rows(perturbed_yields, yields)
    assert len(faults) == len(yields) == len(tables["batch_labels"])
    assert all(0 <= row[2] <= 1 for row in faults) and all(
        0 <= row[2] <= 44 for row in yields
    )


def test_detects_cultivation_in_held_out_hours(spark, medium_dir):
    result = detector.cultivation_detector(spark, medium_dir).toArrow()
    sql = """-- uses: finite_readings
        SELECT DISTINCT unit_id, date,
               EXISTS (FROM batch_phase p WHERE p.unit_id = r.unit_id
                       AND p.batch_phase = 'cultivation' AND date BETWEEN start_date AND end_date),
               hour(date) % 4 = 0
        FROM finite_readings r"""
    assert_same_rows(
        result.drop_columns("cultivation_probability"), run_sql(medium_dir, sql)
    )

    held_out = result.to_pandas().query("held_out")
    is_correct = (held_out.cultivation_probability >= 0.5) == held_out.recorded
    assert is_correct.groupby(held_out.recorded).mean().mean() >= 0.8


def test_held_out_phase_records_do_not_affect_detection(spark, tmp_path):
    rows = [
        (1, "temp1", minute(step), 37.0 if step % 120 > 40 else 22.0)
        for step in range(720)
    ]
    readings = make_df(spark, [*rows, (2, "flow1", minute(0), 1.0)], READINGS.ddl)
    phases = [
        (i, 1, minute(120 * i + 41), minute(120 * i + 119), "cultivation")
        for i in range(6)
    ]
    perturbed_phases = [*phases, (9, 1, minute(240), minute(299), "cultivation")]
    original, perturbed = (
        detector.detect_cultivation(
            readings, make_df(spark, phase_rows, BATCH_PHASE.ddl), str(tmp_path)
        )
        for phase_rows in (phases, perturbed_phases)
    )
    assert_same_rows(perturbed.drop("recorded"), original.drop("recorded"))
    assert original.where("cultivation_probability BETWEEN 0 AND 1").count() == 721


def test_backfill_beats_twin_value_baseline(spark, medium_dir):
    predictions = to_pandas(estimates.soft_sensor_backfill(spark, medium_dir)).dropna()
    for _, group in predictions.groupby(predictions.sensor.str[:-1]):
        median_abs_error = (group.estimated_value - group.actual_value).abs().median()
        assert (
            median_abs_error
            <= 0.8 * (group.twin_value - group.actual_value).abs().median()
        )


def test_backfill_covers_missing_and_held_out_minutes_without_leakage(
    spark, awkward_dir
):
    readings = read_table(spark, awkward_dir, READINGS)
    original = estimates.backfill_from_twin(readings)
    sql = """-- uses: twin_means
        FROM (SELECT unit_id, sensor_type || '1', date, value2 AS twin, value1 AS own
              FROM twin_means
              UNION ALL SELECT unit_id, sensor_type || '2', date, value1, value2 FROM twin_means)
        WHERE twin IS NOT NULL AND (own IS NULL OR minute(date) >= 50)"""
    finite_df = original.where("abs(estimated_value) < 1e9")
    assert_same_rows(finite_df.drop("estimated_value"), run_sql(awkward_dir, sql))

    shift = expr("if(sensor = 'ph1' AND minute(ts + INTERVAL 30 SECOND) >= 50, 5, 0)")
    perturbed = estimates.backfill_from_twin(
        readings.withColumn("value", F.col("value") + shift)
    )
    assert_same_rows(
        *(
            df.where("sensor = 'ph1'").drop("actual_value")
            for df in (perturbed, original)
        )
    )


def test_forecast_beats_persistence_baseline(spark, medium_dir):
    predictions = to_pandas(estimates.reading_forecast(spark, medium_dir)).dropna()
    for _, group in predictions.groupby(predictions.sensor.str[:-1]):
        rmse = root_mean_square(group.forecast_value - group.actual_value)
        assert rmse <= 0.95 * root_mean_square(group.current_value - group.actual_value)


def test_forecast_covers_the_last_quarter_of_every_series(strained_spark, awkward_dir):
    sql = """-- uses: finite_readings
        WITH means AS (
          SELECT unit_id, sensor, date, avg(value) AS v FROM finite_readings GROUP BY ALL)
        SELECT a.*, b.v
        FROM means a LEFT JOIN means b
          ON (b.unit_id, b.sensor, b.date) = (a.unit_id, a.sensor, a.date + INTERVAL 5 MINUTE)
        QUALIFY row_number() OVER (PARTITION BY a.unit_id, a.sensor ORDER BY a.date DESC)
                <= count(*) OVER (PARTITION BY a.unit_id, a.sensor) // 4"""
    result = estimates.reading_forecast(strained_spark, awkward_dir)
    finite_df = result.where("abs(forecast_value) < 1e9")
    assert_same_rows(finite_df.drop("forecast_value"), run_sql(awkward_dir, sql))


def test_forecast_has_no_lookahead_bias(spark):
    def get_first_forecasts(level_shift: float):
        values = np.sin(np.arange(400) / 9) + level_shift * (np.arange(400) > 301)
        rows = [(1, "ph1", minute(step), value) for step, value in enumerate(values)]
        result = estimates.forecast_readings(make_df(spark, rows, READINGS.ddl))
        return sorted(rows_of(result.select("date", "forecast_value")))[:2]

    assert_same_rows(
        get_first_forecasts(level_shift=50), get_first_forecasts(level_shift=0)
    )


def test_similar_batches_match_exact_nearest_neighbours(spark, medium_dir, batches):
    points = standardize(batches)
    expected = []
    for key, point in points.iterrows():
        distances = np.sqrt(((points.drop(key) - point) ** 2).sum(axis=1)).nsmallest(3)
        for rank, (neighbour_key, distance) in enumerate(distances.items(), start=1):
            expected.append((*key, rank, *neighbour_key, distance))
    assert_same_rows(regimes.similar_batches(spark, medium_dir), expected)


def test_clusters_are_compact_and_converged(spark, medium_dir, batches):
    result = to_pandas(regimes.batch_clusters(spark, medium_dir)).set_index(BATCH_KEY)
    points = standardize(batches[regimes.MEAN_COLUMNS]).loc[result.index]
    centroids = points.groupby(result.cluster_id).mean().to_numpy()
    distances = np.linalg.norm(points.to_numpy()[:, None] - centroids, axis=2)

    assert len(result) == len(batches) and set(result.cluster_id) == set(range(5))
    assert np.allclose(
        result.distance, distances[np.arange(len(result)), result.cluster_id]
    )
    assert np.mean(distances.argmin(axis=1) == result.cluster_id) >= 0.95
    assert (result.distance**2).sum() <= 0.3 * points.size


def test_anomaly_scores_are_squared_mahalanobis_distances(spark, medium_dir, batches):
    means = batches[regimes.MEAN_COLUMNS]
    residuals = means - means.groupby(lambda key: key[1][:2]).transform("mean")
    precision = np.linalg.inv(residuals.cov(ddof=0))
    scores = [(key, float(row @ precision @ row)) for key, row in residuals.iterrows()]
    expected = [(*key, score, score > 13.28) for key, score in scores]
    assert_same_rows(regimes.batch_anomaly_scores(spark, medium_dir), expected)


@pytest.mark.parametrize(
    "means",
    [
        [(30.1, 30.1, 7.1, 7.1)],
        [(30.1, 30.1, 7.1, 7.1)] * 7,
        [(30.0 + i, 30.1 + i, 7.0 + i % 2, 7.0 + i % 3) for i in range(9)],
    ],
    ids=["alone", "identical", "collinear"],
)
def test_degenerate_batches_are_clustered_but_have_null_anomaly_scores(spark, means):
    df = make_df(spark, [(1, f"KV{i}", *row) for i, row in enumerate(means)], MEANS_DDL)
    assert rows_of(regimes.score_anomalies(df).drop(*BATCH_KEY)) == [
        (None, False)
    ] * len(means)
    assert regimes.cluster_batches(df).where("distance < 9").count() == len(means)
