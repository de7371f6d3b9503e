"""Impute a sensor's readings from its twin, and forecast them from its own recent history.

Both jobs hold out some minutes and return the actual value alongside the estimate, so every run
can be evaluated.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat,
    first,
    inline,
    lag,
    lit,
    median,
    minute,
    percentile_approx,
    sort_array,
    struct,
    when,
)

from batchlens.functions.clock import (
    HOUR,
    MINUTE,
    minute_key,
    minute_from_key,
    period_index,
    add_seconds,
)
from batchlens.functions.columns import finite_or_null, integer_divide
from batchlens.functions.naming import get_sensor_type
from batchlens.operators.cultivation import finite_readings
from batchlens.operators.ordered import (
    IS_OWN_SLICE,
    SlicedSeries,
    slice_window,
    slice_with_overlap,
)
from batchlens.operators.twins import twin_means
from batchlens.runtime import broadcast_if_small, materialize
from batchlens.schemas import READINGS, SERIES_KEY, TWIN_KEY
from batchlens.sources.store import read_table

# The backfill holds out each hour from this minute onwards.
FIRST_HELD_OUT_MINUTE = 50

# The forecast splits each series into this many parts and holds out the last one.
FORECAST_PARTS = 4
HORIZON_MINUTES = 5
LOOKBACK_MINUTES = 15

_LOOKBACK_STEPS = 6
_RIDGE_PENALTY = 1e-3


def backfill_from_twin(readings: DataFrame) -> DataFrame:
    """Impute each missing or held-out minute mean as the twin sensor's value plus an offset.

    The offset is the median difference over the surrounding hour. If that hour has no data, it
    falls back to the median hourly offset for the day, and then for the unit.
    """
    # Shift the hourly buckets so that each is centred on its held-out minutes.
    hour_centre = (FIRST_HELD_OUT_MINUTE * MINUTE + HOUR) // 2
    hour = period_index(add_seconds("date", HOUR + HOUR // 2 - hour_centre), HOUR)
    minute_means = materialize(twin_means(readings).withColumn("hour", hour))
    minute_means = minute_means.withColumn("day", integer_divide("hour", 24))
    is_held_out = minute("date") >= FIRST_HELD_OUT_MINUTE
    hourly_offsets = materialize(
        minute_means.where(~is_held_out)
        .groupBy(*TWIN_KEY, "day", "hour")
        .agg(median("difference").alias("hour_offset"))
    )
    median_offset = percentile_approx("hour_offset", 0.5)
    daily_offsets = hourly_offsets.groupBy(*TWIN_KEY, "day").agg(
        median_offset.alias("day_offset")
    )
    unit_offsets = hourly_offsets.groupBy(*TWIN_KEY).agg(
        median_offset.alias("unit_offset")
    )
    offset = coalesce("hour_offset", "day_offset", "unit_offset", lit(0.0))
    sensor_structs = [
        struct(
            concat("sensor_type", lit(str(sensor_no))).alias("sensor"),
            col(f"value{twin_no}").alias("twin_value"),
            col(f"value{sensor_no}").alias("actual_value"),
            lit(sensor_no - twin_no).alias("sign"),
        )
        for sensor_no, twin_no in ((1, 2), (2, 1))
    ]
    estimate = finite_or_null(col("twin_value") + col("sign") * offset)
    return (
        minute_means.select(
            *TWIN_KEY, "day", "hour", "date", inline(array(*sensor_structs))
        )
        .where(
            col("twin_value").isNotNull() & (is_held_out | col("actual_value").isNull())
        )
        .join(hourly_offsets, [*TWIN_KEY, "day", "hour"], "left")
        .join(daily_offsets, [*TWIN_KEY, "day"], "left")
        .join(broadcast_if_small(unit_offsets), TWIN_KEY, "left")
        .select(
            *SERIES_KEY,
            "date",
            "twin_value",
            "actual_value",
            coalesce(estimate, "twin_value").alias("estimated_value"),
        )
    )


def forecast_readings(readings: DataFrame) -> DataFrame:
    """Forecast each series' holdout period with one linear autoregressive model per sensor type.

    The features are three-minute rolling medians, so a spike is neither propagated nor mistaken
    for the start of a trend.
    """
    examples = materialize(_forecast_examples(_with_holdout_flag(readings)))
    train_df = examples.where(col("teaches") & col("sensor_type").isNotNull())
    predicted_deltas = [
        when(col("sensor_type") == sensor_type, _dot(weights))
        for sensor_type, weights in _fit_ridge_regression(train_df).items()
    ]
    forecast = finite_or_null(
        col("current_value") + coalesce(*predicted_deltas, lit(0.0))
    )
    return examples.where("held_out").select(
        *SERIES_KEY,
        "date",
        "current_value",
        "actual_value",
        coalesce(forecast, "current_value").alias("forecast_value"),
    )


def _with_holdout_flag(readings: DataFrame) -> DataFrame:
    means = materialize(
        finite_readings(readings)
        .groupBy(*SERIES_KEY, minute_key("ts").alias("date"))
        .agg(avg("value").alias("value"))
        .withColumn("date", minute_from_key("date"))
    )
    cutoffs = (
        SlicedSeries.by_time(means, SERIES_KEY, "date")
        .row_at(
            lambda row_count: row_count - integer_divide(row_count, FORECAST_PARTS) - 1
        )
        .select(*SERIES_KEY, col("date").alias("last_training_date"))
    )
    is_held_out = col("date") > col("last_training_date")
    return means.join(broadcast_if_small(cutoffs), SERIES_KEY).withColumn(
        "held_out", is_held_out
    )


def _forecast_examples(means: DataFrame) -> DataFrame:
    window = slice_window(SERIES_KEY, "minute")
    horizon_window = window.rangeBetween(HORIZON_MINUTES, HORIZON_MINUTES)
    oldest_lag_minute = lag("minute", _LOOKBACK_STEPS).over(window)
    has_recent_history = col("minute") - oldest_lag_minute <= LOOKBACK_MINUTES

    def lag_delta(steps: int) -> Column:
        """Return the lagged mean minus the current mean, or 0 just after an outage."""
        delta = lag("value", steps).over(window) - col("value")
        return when(has_recent_history, delta).otherwise(0.0)

    lag_deltas = col("course")
    features = [
        sort_array(F.slice(lag_deltas, start, 3))[1].alias(name)
        for start, name in enumerate(_feature_names(), start=1)
    ]
    return (
        slice_with_overlap(
            means, "date", LOOKBACK_MINUTES * MINUTE, HORIZON_MINUTES * MINUTE
        )
        .withColumn("minute", period_index("date", MINUTE))
        .withColumns(
            {
                "course": array(*map(lag_delta, range(_LOOKBACK_STEPS + 1))),
                "actual_value": first("value").over(horizon_window),
                "teaches": ~first("held_out").over(horizon_window),
            }
        )
        .where(IS_OWN_SLICE)
        .select(
            *SERIES_KEY,
            get_sensor_type().alias("sensor_type"),
            "date",
            "held_out",
            "teaches",
            col("value").alias("current_value"),
            "actual_value",
            *features,
        )
    )


def _feature_names() -> list[str]:
    return [f"median_{steps}_back" for steps in range(1, _LOOKBACK_STEPS)]


def _dot(weights: list[float]) -> Column:
    return sum(col(name) * weight for name, weight in zip(_feature_names(), weights))


def _fit_ridge_regression(train_df: DataFrame) -> dict[str, list[float]]:
    """Fit a ridge regression per sensor type, aggregating the normal equations in a single pass."""
    features = [col(name) for name in _feature_names()]
    target = col("actual_value") - col("current_value")
    normal_equations = train_df.groupBy("sensor_type").agg(
        array(*(array(*(F.sum(a * b) for b in features)) for a in features)),
        array(*(F.sum(a * target) for a in features)),
    )
    weights = {}
    for sensor_type, gram, moments in normal_equations.collect():
        if 0 < (penalty := _RIDGE_PENALTY * np.trace(gram)) < np.inf:
            regularised_gram = np.array(gram) + penalty * np.eye(len(features))
            weights[sensor_type] = np.linalg.solve(regularised_gram, moments).tolist()
    return weights


def soft_sensor_backfill(spark: SparkSession, table_dir: str) -> DataFrame:
    """Impute missing probe readings so that batches with a missing sensor can still be assessed.

    Returns a row for each minute where only the sensor's twin has data, and for the last ten
    minutes of every hour, where the estimates can be evaluated against ``actual_value``.
    """
    return backfill_from_twin(read_table(spark, table_dir, READINGS))


def reading_forecast(spark: SparkSession, table_dir: str) -> DataFrame:
    """Forecast each sensor five minutes ahead for early warning.

    Returns one row per minute in the last quarter of each series, which is held out of training.
    ``actual_value`` is the value observed at the forecast horizon.
    """
    return forecast_readings(read_table(spark, table_dir, READINGS))
