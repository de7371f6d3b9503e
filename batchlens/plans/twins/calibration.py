"""Linear regression of sensor 2 on sensor 1 that is robust to spikes and faulty batches.

The fit minimises the Huber loss. Every series, regardless of length, is initialised with a gain of
1 and its median offset, then refined by distributed iterations over all its rows. Each iteration
keeps the best of three candidate steps: an iteratively reweighted least squares (IRLS) step, which
guarantees descent, and two steps progressively closer to Newton's method, which converges once the
set of outliers is stable.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    inline,
    lit,
    percentile_approx,
    struct,
    try_divide,
    when,
)

from batchlens.functions.columns import clamp, has_multiple_values
from batchlens.functions.naming import lookup_by_sensor_type
from batchlens.operators.twins import minute_differences
from batchlens.operators.versions import deduplicate_by_key
from batchlens.runtime import broadcast_if_small, materialize
from batchlens.schemas import READINGS, TWIN_KEY
from batchlens.sources.store import read_table

# Residuals above these thresholds are penalised linearly instead of quadratically.
HUBER_THRESHOLD = {"temp": 0.1, "ph": 0.02}
MIN_PAIRS = 30

# A fit has converged once a step's relative loss reduction falls below this tolerance.
_PASS_TOLERANCE = 1e-11
_NEGLIGIBLE_LOSS = 1e-24

# Fraction of the outliers' IRLS weight included in the Hessian for each candidate step.
_DAMPING_FACTORS = (1.0, 0.2, 0.001)

_FIT_COLUMNS = [*TWIN_KEY, "pair_count", "mean_x", "threshold"]


def fit_huber_lines(
    pairs: DataFrame, threshold: Mapping[str, float] = HUBER_THRESHOLD
) -> DataFrame:
    """Fit ``value2 = fitted_y + gain * (value1 - mean_x)`` per unit and sensor type."""
    pairs = materialize(pairs.select(*TWIN_KEY, "value1", "value2"))
    offset = percentile_approx(col("value2") - col("value1"), 0.5, 100)
    initial_fit = struct(
        (avg("value1") + offset).alias("fitted_y"), lit(1.0).alias("gain")
    )
    active = (
        pairs.groupBy(*TWIN_KEY)
        .agg(
            count("*").alias("pair_count"),
            avg("value1").alias("mean_x"),
            has_multiple_values("value1").alias("x_varies"),
            array(initial_fit).alias("trials"),
        )
        .where(col("x_varies") & (col("pair_count") >= MIN_PAIRS))
        .withColumns(
            {
                "threshold": lookup_by_sensor_type(threshold),
                "mean_loss": lit(float("inf")),
            }
        )
    )
    converged = []
    while True:
        candidates = active.select(
            *_FIT_COLUMNS, col("mean_loss").alias("last_loss"), inline("trials")
        )
        best_fits = materialize(
            _select_best_fits(pairs.join(broadcast_if_small(candidates), TWIN_KEY))
        )
        converged.append(best_fits.where(~col("improves")))
        active = best_fits.where("improves")
        if active.isEmpty():
            return reduce(DataFrame.union, converged).select(
                *TWIN_KEY, "pair_count", "mean_x", "gain", "fitted_y", "mean_loss"
            )


def _select_best_fits(pairs: DataFrame) -> DataFrame:
    """Select the lowest-loss fit for each series.

    ``trials`` holds the next candidate fits, and ``improves`` is false once the fit has converged.
    """
    x = col("value1") - col("mean_x")
    threshold = col("threshold")
    residual = col("value2") - col("fitted_y") - col("gain") * x
    clipped_residual = clamp(residual, -threshold, threshold)
    is_outlier = F.abs(residual) > threshold
    weights = {
        "inner": (~is_outlier).cast("double"),
        "outer": when(is_outlier, threshold / F.abs(residual)).otherwise(0.0),
    }
    stats = pairs.groupBy(*_FIT_COLUMNS, "last_loss", "fitted_y", "gain").agg(
        avg(clipped_residual * (residual - clipped_residual / 2)).alias("mean_loss"),
        avg(clipped_residual).alias("pull"),
        avg(clipped_residual * x).alias("turn"),
        *(
            avg(weight * term).alias(f"{name}{power}")
            for name, weight in weights.items()
            for power, term in enumerate((1.0, x, x * x))
        ),
    )
    steps = [_parameter_updates(damping) for damping in _DAMPING_FACTORS]
    loss = col("mean_loss")
    guaranteed_decrease = (steps[0][0] * col("pull") + steps[0][1] * col("turn")) / 2
    # If the last iteration did not reduce the loss, the fit is limited by floating-point precision.
    improves = loss < col("last_loss")
    improves &= coalesce(
        guaranteed_decrease > _PASS_TOLERANCE * loss + _NEGLIGIBLE_LOSS, lit(False)
    )
    candidates = [
        struct(
            (col("fitted_y") + delta_y).alias("fitted_y"),
            (col("gain") + delta_gain).alias("gain"),
        )
        for delta_y, delta_gain in steps
    ]
    best_fits = deduplicate_by_key(
        stats.dropna(subset="gain"), _FIT_COLUMNS, ["mean_loss"], keep="first"
    )
    return best_fits.withColumns({"improves": improves, "trials": array(*candidates)})


def _parameter_updates(damping: float) -> tuple[Column, Column]:
    """Solve the weighted normal equations for the ``fitted_y`` and ``gain`` updates."""
    w, wx, wxx = (
        col(f"inner{power}") + damping * col(f"outer{power}") for power in range(3)
    )
    delta_gain = try_divide(w * col("turn") - wx * col("pull"), w * wxx - wx * wx)
    return try_divide(col("pull") - delta_gain * wx, w), delta_gain


def robust_pair_calibration(spark: SparkSession, table_dir: str) -> DataFrame:
    """Fit a robust linear regression of each unit's sensor 2 on its sensor 1.

    Healthy twins have a ``gain`` near 1 and a ``fitted_y`` near ``mean_x``. A fit requires at least
    30 paired minutes over which sensor 1 is not constant.
    """
    return fit_huber_lines(minute_differences(read_table(spark, table_dir, READINGS)))
