"""Detect cultivation from temperature and pH alone to find missing or incorrect phase records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, coalesce, col, hour, lit, when

from batchlens.functions.clock import DAY, MINUTE, period_index
from batchlens.operators.cultivation import with_cultivation_flag
from batchlens.operators.ordered import IS_OWN_SLICE, slice_window, slice_with_overlap
from batchlens.operators.twins import compute_minute_means
from batchlens.plans.learning.forests import Forest
from batchlens.plant import SENSOR_TYPES, twins_of
from batchlens.runtime import materialize, output_folder
from batchlens.schemas import BATCH_PHASE, READINGS
from batchlens.sources.store import read_tables

# Every fourth hour of the day is held out of training for evaluation.
HELD_OUT_EVERY_HOURS = 4

# Feature windows around each minute, as inclusive (start, end) offsets in minutes.
CONTEXT_WINDOWS = {
    "long_before": (-30, -16),
    "before": (-15, -6),
    "just_before": (-5, -1),
    "just_after": (1, 5),
    "after": (6, 15),
}

DETECTOR = Forest(
    [f"{kind}_{name}" for kind in SENSOR_TYPES for name in ("level", *CONTEXT_WINDOWS)],
    prior=0.5,
    trees=10,
    depth=8,
    min_leaf_rows=20,
)


def build_minute_features(readings: DataFrame) -> DataFrame:
    """Compute temperature and pH per unit and minute, and each window mean's delta from them."""
    levels = {
        f"{kind}_level": _mean_ignoring_nulls(*twins_of(kind)) for kind in SENSOR_TYPES
    }
    window = slice_window(["unit_id"], "minute")
    deltas = {
        f"{kind}_{name}": avg(f"{kind}_level").over(window.rangeBetween(*bounds))
        - col(f"{kind}_level")
        for kind in SENSOR_TYPES
        for name, bounds in CONTEXT_WINDOWS.items()
    }
    starts, ends = zip(*CONTEXT_WINDOWS.values())
    minute_means = compute_minute_means(readings).withColumns(
        {"minute": period_index("date", MINUTE), **levels}
    )
    return (
        slice_with_overlap(
            minute_means, "date", -min(starts) * MINUTE, max(ends) * MINUTE, DAY
        )
        .withColumns(deltas)
        .where(IS_OWN_SLICE)
        .select("unit_id", "date", *levels, *deltas)
    )


def detect_cultivation(
    readings: DataFrame, batch_phase: DataFrame, model_dir: str
) -> DataFrame:
    """Return the recorded state and predicted cultivation probability for each minute.

    Class weights are balanced, so both states count equally in training regardless of frequency.
    """
    features = materialize(build_minute_features(readings))
    features = with_cultivation_flag(features, batch_phase, "recorded").withColumn(
        "held_out", hour("date") % HELD_OUT_EVERY_HOURS == 0
    )
    train_df = features.where(~col("held_out"))
    recorded = col("recorded")
    pos_rate = train_df.agg(avg(recorded.cast("double"))).first()[0]
    weight = (
        when(recorded, 1 - pos_rate).otherwise(pos_rate)
        if 0 < (pos_rate or 0) < 1
        else lit(1.0)
    )
    train_df = train_df.withColumns(
        {"label": recorded.cast("double"), "weight": weight}
    )
    scored = DETECTOR.train_and_predict(
        train_df, features, ["unit_id", "date"], model_dir
    )
    probability = col("prediction").alias("cultivation_probability")
    return scored.select("unit_id", "date", recorded, "held_out", probability)


def _mean_ignoring_nulls(first_col: str, second_col: str) -> Column:
    return coalesce((col(first_col) + col(second_col)) / 2, first_col, second_col)


def cultivation_detector(
    spark: SparkSession, table_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train the detector, save it under ``models/``, and score every logged minute.

    Long periods in which ``cultivation_probability`` disagrees with ``recorded`` suggest an
    incorrect phase record.
    """
    model_dir = f"{output_folder(spark, output_dir)}/models/cultivation"
    return detect_cultivation(
        *read_tables(spark, table_dir, READINGS, BATCH_PHASE), model_dir
    )
