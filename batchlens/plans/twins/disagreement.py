"""Magnitude, duration and drift rate of twin sensor disagreement per batch and cultivation."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    regr_intercept,
    regr_slope,
)

from batchlens.functions.clock import HOUR, MINUTE, seconds_between
from batchlens.functions.columns import correlation, root_mean_square
from batchlens.functions.naming import lookup_by_sensor_type
from batchlens.operators.cultivation import (
    SPAN_KEY,
    expand_spans_to_phases,
    filter_phases_by_name,
    get_production_readings,
    join_readings_to_spans,
)
from batchlens.operators.runs import find_runs
from batchlens.operators.twins import minute_differences
from batchlens.plant import TWIN_TOLERANCE
from batchlens.runtime import broadcast_if_small, materialize
from batchlens.schemas import BATCH_KEY, BATCH_PHASE, READINGS
from batchlens.sources.store import TableStore, read_tables

MIN_EPISODE_MINUTES = 5
MAX_EPISODE_STEP_SECONDS = 3 * MINUTE
MIN_DRIFT_MINUTES = 10

SPAN_TYPE_KEY = [*SPAN_KEY, "sensor_type"]


def differences_by_span(readings: DataFrame, phases: DataFrame) -> DataFrame:
    """Compute the per-minute twin differences within each distinct phase span."""
    return minute_differences(join_readings_to_spans(readings, phases), by=SPAN_KEY)


def rank_batches(
    batch_readings: DataFrame, tolerance: Mapping[str, float] = TWIN_TOLERANCE
) -> DataFrame:
    """Compute disagreement metrics per batch, ranked across all units by minutes out of tolerance.

    Ranks are derived from a histogram of those minute counts to avoid a global sort of the batches.
    """
    batches = materialize(
        minute_differences(batch_readings, by=BATCH_KEY)
        .groupBy(*BATCH_KEY, "sensor_type")
        .agg(
            count("*").alias("minute_count"),
            avg("difference").alias("mean_difference"),
            root_mean_square("difference").alias("rms_difference"),
            F.max(F.abs("difference")).alias("max_abs_difference"),
            count_if(_exceeds_tolerance(tolerance)).alias("minutes_over"),
        )
    )
    rank_key = ["sensor_type", "minutes_over"]
    running_count = F.sum("count").over(
        Window.partitionBy("sensor_type").orderBy(desc("minutes_over"))
    )
    rank = (running_count - col("count") + 1).alias("worst_rank")
    ranks = batches.groupBy(*rank_key).count().select(*rank_key, rank)
    return batches.join(broadcast_if_small(ranks), rank_key).select(
        *batches.columns, "worst_rank"
    )


def find_episodes(
    readings: DataFrame,
    phases: DataFrame,
    tolerance: Mapping[str, float] = TWIN_TOLERANCE,
) -> DataFrame:
    """Find sustained runs of minutes in which the absolute twin difference exceeds tolerance."""
    episodes = find_runs(
        differences_by_span(readings, phases),
        SPAN_TYPE_KEY,
        "date",
        state=_exceeds_tolerance(tolerance),
        value=F.abs("difference"),
        max_step_seconds=MAX_EPISODE_STEP_SECONDS,
        keep=col("state") & (col("run_length") >= MIN_EPISODE_MINUTES),
    )
    return expand_spans_to_phases(episodes, phases).select(
        "phase_id",
        "sensor_type",
        col("run_start").alias("first_date"),
        "unit_id",
        col("run_end").alias("last_date"),
        col("run_length").alias("minute_count"),
        col("run_max").alias("max_abs_difference"),
    )


def fit_drift(readings: DataFrame, phases: DataFrame) -> DataFrame:
    """Fit a least-squares regression of the twin difference on hours since each phase started."""
    hours = col("hours")
    difference = col("difference")
    fits = (
        differences_by_span(readings, phases)
        .withColumn("hours", seconds_between("start_date", "date") / HOUR)
        .groupBy(*SPAN_TYPE_KEY)
        .agg(
            count("*").alias("minute_count"),
            regr_slope(difference, hours).alias("drift_per_hour"),
            regr_intercept(difference, hours).alias("start_difference"),
            F.pow(correlation(difference, hours), 2).alias("r_squared"),
        )
        .where(col("minute_count") >= MIN_DRIFT_MINUTES)
    )
    metric_cols = ["minute_count", "drift_per_hour", "start_difference", "r_squared"]
    return expand_spans_to_phases(fits, phases).select(
        "phase_id", "sensor_type", "unit_id", *metric_cols
    )


def _exceeds_tolerance(tolerance: Mapping[str, float]) -> Column:
    return F.abs("difference") > lookup_by_sensor_type(tolerance)


def batch_disagreement_ranking(spark: SparkSession, table_dir: str) -> DataFrame:
    """Rank production batches by twin disagreement, with rank 1 as the worst.

    ``worst_rank`` is based on ``minutes_over``, the minutes out of tolerance, within each sensor
    type. Tied batches share a rank.
    """
    return rank_batches(get_production_readings(TableStore(spark, table_dir)))


def disagreement_episodes(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return the periods of sustained twin disagreement in each cultivation.

    An episode is at least five consecutive minutes out of tolerance. Data gaps of up to two minutes
    are allowed, but a single minute within tolerance ends the episode.
    """
    readings, phases = read_tables(spark, table_dir, READINGS, BATCH_PHASE)
    return find_episodes(readings, filter_phases_by_name(phases))


def difference_drift_per_phase(spark: SparkSession, table_dir: str) -> DataFrame:
    """Estimate the twin drift rate per cultivation to identify sensors that need calibration.

    Phases with fewer than ten minutes of data are excluded. A low ``r_squared`` means that the
    difference does not follow a linear trend; it is null if the difference is constant.
    """
    readings, phases = read_tables(spark, table_dir, READINGS, BATCH_PHASE)
    return fit_drift(readings, filter_phases_by_name(phases))
