"""Batch means and their comparison across products and units.

Unlike the summary report, these jobs count each finite reading once per batch, even if the batch's
intervals are duplicated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    grouping,
    lit,
    try_divide,
    when,
)

from batchlens.functions.clock import MINUTE, seconds_between
from batchlens.functions.columns import clamp
from batchlens.functions.naming import extract_product_code
from batchlens.operators.cultivation import get_production_readings
from batchlens.operators.ordered import SlicedSeries, last_row, row_count, sum_of
from batchlens.runtime import broadcast_if_small, materialize
from batchlens.schemas import BATCH_SENSOR_KEY
from batchlens.sources.store import TableStore

MAX_HOLD_SECONDS = 5 * MINUTE

# Three standard deviations, estimated from the mean two-point moving range (3 / 1.128).
CONTROL_LIMIT_FACTOR = 2.66


def batch_means(readings_df: DataFrame) -> DataFrame:
    """Compute the mean and earliest timestamp per batch and sensor, and add the product code."""
    return (
        readings_df.groupBy(*BATCH_SENSOR_KEY)
        .agg(avg("value").alias("mean_value"), F.min("ts").alias("first_ts"))
        .withColumn("product", extract_product_code())
    )


def time_weighted_means(
    readings_df: DataFrame, max_hold_seconds: int = MAX_HOLD_SECONDS
) -> DataFrame:
    """Compute means weighted by the time to the next reading, capped at ``max_hold_seconds``."""
    gap_seconds = seconds_between("previous.ts", "ts")
    hold_seconds = when(gap_seconds > max_hold_seconds, max_hold_seconds).otherwise(
        gap_seconds
    )
    totals_df = SlicedSeries.by_time(
        readings_df, BATCH_SENSOR_KEY, "ts"
    ).aggregate_steps(
        covered_seconds=sum_of(hold_seconds),
        weighted_sum=sum_of(hold_seconds * col("previous.value")),
        plain_sum=sum_of("value"),
        reading_count=row_count(),
    )
    return totals_df.select(
        *BATCH_SENSOR_KEY,
        "covered_seconds",
        try_divide("weighted_sum", "covered_seconds").alias("weighted_mean"),
        (col("plain_sum") / col("reading_count")).alias("plain_mean"),
    )


def roll_up_means(means_df: DataFrame) -> DataFrame:
    """Aggregate batch means per sensor at the product-unit, product, unit and fleet levels."""
    by_product = grouping("product") == 0
    by_unit = grouping("unit_id") == 0
    level = (
        when(by_product & by_unit, "product_unit")
        .when(by_product, "product")
        .when(by_unit, "unit")
        .otherwise("fleet")
    )
    grouping_sets = [("product", "unit_id"), ("product",), ("unit_id",), ()]
    rollup_df = means_df.groupingSets(
        [(*columns, "sensor") for columns in grouping_sets],
        "product",
        "unit_id",
        "sensor",
    ).agg(
        level.alias("level"),
        count("*").alias("batch_count"),
        avg("mean_value").alias("mean_value"),
        F.min("mean_value").alias("min_value"),
        F.max("mean_value").alias("max_value"),
    )
    return rollup_df.select(
        "level", *(name for name in rollup_df.columns if name != "level")
    )


def control_chart(means_df: DataFrame) -> DataFrame:
    """Build an individuals control chart of successive batch means per product and sensor."""
    chart_keys = ["product", "sensor"]
    order = ["first_ts", "unit_id", "batch_id"]
    mean = col("mean_value")
    points_df = materialize(
        SlicedSeries.by_range(means_df, chart_keys, order)
        .with_preceding(earlier=row_count(), previous=last_row(*order, "mean_value"))
        .result()
        .select(
            *BATCH_SENSOR_KEY,
            "product",
            (col("earlier") + 1).alias("sequence_no"),
            mean,
            F.abs(mean - col("previous.mean_value")).alias("moving_range"),
        )
    )
    # Clamp so that rounding error can't put identical means outside their control limits.
    centre = clamp(avg(mean), F.min(mean), F.max(mean))
    margin = CONTROL_LIMIT_FACTOR * avg("moving_range")
    limits_df = points_df.groupBy(*chart_keys).agg(
        centre.alias("centre"),
        (centre - margin).alias("lower_limit"),
        (centre + margin).alias("upper_limit"),
    )
    is_out_of_control = coalesce(
        ~mean.between(col("lower_limit"), col("upper_limit")), lit(False)
    )
    return points_df.join(broadcast_if_small(limits_df), chart_keys).select(
        *points_df.columns,
        "centre",
        "lower_limit",
        "upper_limit",
        is_out_of_control.alias("out_of_control"),
    )


def time_weighted_batch_means(spark: SparkSession, table_dir: str) -> DataFrame:
    """Compute time-weighted cultivation means, which logger bursts and outages don't bias.

    Each value is carried forward to the next reading, for at most five minutes. ``covered_seconds``
    is the total time covered, and ``plain_mean`` is the unweighted mean for comparison.
    """
    return time_weighted_means(get_production_readings(TableStore(spark, table_dir)))


def product_unit_rollup(spark: SparkSession, table_dir: str) -> DataFrame:
    """Roll up batch means across products and units, with subtotals and a fleet total.

    Batches are weighted equally, regardless of duration. ``level`` indicates which of ``product``
    and ``unit_id`` a row is grouped by.
    """
    return roll_up_means(
        batch_means(get_production_readings(TableStore(spark, table_dir)))
    )


def batch_control_chart(spark: SparkSession, table_dir: str) -> DataFrame:
    """Check each product's batch means against control limits.

    Batches are numbered across all units in order of their first reading. The limits are ``centre``
    plus or minus 2.66 times the mean moving range, so they are null for a product with one batch.
    """
    return control_chart(
        batch_means(get_production_readings(TableStore(spark, table_dir)))
    )
