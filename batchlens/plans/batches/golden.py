"""Golden batch analysis: each product's typical cultivation curve and per-batch deviations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, stddev_samp

from batchlens.functions.clock import MINUTE, whole_seconds_between
from batchlens.functions.columns import root_mean_square, integer_divide
from batchlens.functions.naming import extract_product_code
from batchlens.operators.cultivation import get_production_readings
from batchlens.operators.groups import aggregate_with_median
from batchlens.runtime import broadcast_if_small, materialize
from batchlens.schemas import BATCH_KEY, BATCH_SENSOR_KEY, Table
from batchlens.sources.store import TableStore

MIN_BATCHES = 3
PROFILE_KEY = ["product", "sensor", "elapsed_minute"]

GOLDEN_PROFILE = Table(
    "golden_profile",
    "product string, sensor string, elapsed_minute bigint, batch_count bigint, "
    "mean_value double, median_value double, stddev_value double",
)


def batch_curves(readings_df: DataFrame) -> DataFrame:
    """Average ``value`` per batch, sensor and nearest minute since the batch's first reading."""
    starts_df = readings_df.groupBy(*BATCH_KEY).agg(F.min("ts").alias("first_ts"))
    elapsed = integer_divide(
        whole_seconds_between("first_ts", "ts") + MINUTE // 2, MINUTE
    )
    return (
        readings_df.join(broadcast_if_small(starts_df), BATCH_KEY)
        .groupBy(*BATCH_SENSOR_KEY, elapsed.alias("elapsed_minute"))
        .agg(avg("value").alias("value"))
        .withColumn("product", extract_product_code())
    )


def golden_profile(curves_df: DataFrame, min_batches: int = MIN_BATCHES) -> DataFrame:
    """Compute mean, median and stddev for profile points with at least ``min_batches`` batches."""
    aggregates = [
        count("*").alias("batch_count"),
        avg("value").alias("mean_value"),
        stddev_samp("value").alias("stddev_value"),
    ]
    points_df = materialize(curves_df.select(*PROFILE_KEY, "value"))
    profile_df = aggregate_with_median(
        points_df, PROFILE_KEY, aggregates, "value", "median_value"
    )
    return GOLDEN_PROFILE.conform(profile_df.where(col("batch_count") >= min_batches))


def deviations_from_peers(
    curves_df: DataFrame, min_batches: int = MIN_BATCHES
) -> DataFrame:
    """Compute each curve's deviation from the mean of the other batches of its product.

    This leave-one-out mean subtracts the batch's value from the product total to avoid a self-join.
    """
    curves_df = materialize(curves_df)
    totals_df = (
        curves_df.groupBy(*PROFILE_KEY)
        .agg(count("*").alias("batch_count"), F.sum("value").alias("total"))
        .where(col("batch_count") >= min_batches)
    )
    deviation = col("value") - (col("total") - col("value")) / (col("batch_count") - 1)
    return (
        curves_df.join(broadcast_if_small(totals_df), PROFILE_KEY)
        .groupBy(*BATCH_SENSOR_KEY)
        .agg(
            count("*").alias("minutes_compared"),
            root_mean_square(deviation).alias("rms_deviation"),
            F.max(F.abs(deviation)).alias("max_deviation"),
        )
    )


def golden_batch_profile(
    spark: SparkSession, table_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and store each product's typical cultivation curve and its standard deviation.

    Returns one row per product, sensor and minute since a batch's first reading, where at least
    three batches contribute.
    """
    store = TableStore(spark, table_dir).writing_to(output_dir)
    return store.save(
        GOLDEN_PROFILE, golden_profile(batch_curves(get_production_readings(store)))
    )


def golden_batch_deviation(spark: SparkSession, table_dir: str) -> DataFrame:
    """Compare each batch's cultivation curve with the other batches of its product.

    Returns the RMS and maximum absolute deviation per batch and sensor, over the minutes for which
    at least two other batches have data.
    """
    return deviations_from_peers(
        batch_curves(get_production_readings(TableStore(spark, table_dir)))
    )
