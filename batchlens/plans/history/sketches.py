"""Fleet-wide estimates from mergeable sketches, whose size doesn't grow with the history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    map_from_arrays,
    percentile_approx,
    trunc,
    xxhash64,
)

from batchlens.functions.clock import MINUTE, period_index
from batchlens.functions.messages import is_valid_message
from batchlens.operators.cultivation import finite_readings
from batchlens.operators.twins import join_twin_readings, split_twin_readings
from batchlens.schemas import READING_FEED, READINGS, SERIES_KEY
from batchlens.sources.store import read_table, read_tables

# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
# HyperLogLog distinct counts use 2 ** 14 registers, for a standard error of 0.8 percent.
DISTINCT_PRECISION = 14


def sensor_quantiles(
    readings: DataFrame, percentiles: Sequence[int] = (1, 25, 50, 75, 99)
) -> DataFrame:
    """Compute each sensor's min, max and quantiles per unit and fleet-wide (null ``unit_id``)."""
    return (
        finite_readings(readings)
        .groupingSets([SERIES_KEY, ["sensor"]], *SERIES_KEY)
        .agg(
            count("*").alias("reading_count"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            _sketch_quantiles("value", percentiles),
        )
        .select(
            *SERIES_KEY,
            "reading_count",
            "min_value",
            *_quantile_columns(percentiles),
            "max_value",
        )
    )


def difference_quantiles(
    readings: DataFrame, percentiles: Sequence[int] = (50, 95, 99)
) -> DataFrame:
    """Estimate fleet-wide quantiles of the absolute twin difference per sensor type and month."""
    return (
        join_twin_readings(*split_twin_readings(finite_readings(readings)))
        .groupBy("sensor_type", _month_of("date").alias("month_start"))
        .agg(
            count("*").alias("pair_count"),
            F.max(F.abs("difference")).alias("max_abs_difference"),
            _sketch_quantiles(F.abs("difference"), percentiles),
        )
        .select(
            "sensor_type",
            "month_start",
            "pair_count",
            *_quantile_columns(percentiles),
            "max_abs_difference",
        )
    )


def logged_minutes(readings: DataFrame) -> DataFrame:
    """Estimate each sensor's distinct unit-minutes by month, by year and overall.

    Rows are aggregated once into monthly HyperLogLog sketches, which are merged for coarser grains.
    """
    unit_minute = xxhash64("unit_id", period_index("ts", MINUTE))
    periods = {"month": col("month"), "year": trunc("month", "year"), "all": lit(None)}
    grains = map_from_arrays(lit(list(periods)), array(*periods.values()))
    return (
        readings.where(is_valid_message())
        .groupBy("sensor", _month_of("ts").alias("month"))
        .agg(
            count("*").alias("row_count"),
            hll_sketch_agg(unit_minute, DISTINCT_PRECISION).alias("sketch"),
        )
        .select("*", explode(grains).alias("grain", "period_start"))
        .groupBy("grain", "period_start", "sensor")
        .agg(
            F.sum("row_count").alias("row_count"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("logged_minutes"),
        )
    )


def _month_of(time_col: str) -> Column:
    return trunc(col(time_col).cast("date"), "month")


def _sketch_quantiles(value: Column | str, percentiles: Sequence[int]) -> Column:
    fractions = [percent / 100 for percent in percentiles]
    return percentile_approx(value, fractions, QUANTILE_ACCURACY).alias("quantiles")


def _quantile_columns(percentiles: Sequence[int]) -> list[Column]:
    return [
        col("quantiles")[i].alias(f"p{percent:02d}")
        for i, percent in enumerate(percentiles)
    ]


def approx_sensor_quantiles(spark: SparkSession, table_dir: str) -> DataFrame:
    """Estimate each sensor's quantiles over the full history, as a basis for alarm limits.

    Count, min and max are exact. Rows with a null ``unit_id`` cover the whole fleet.
    """
    return sensor_quantiles(read_table(spark, table_dir, READINGS))


def approx_difference_quantiles(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return monthly fleet-wide quantiles and maxima of the absolute twin sensor difference.

    All pairs of finite twin readings with the same nearest minute count, even outside a batch.
    """
    return difference_quantiles(read_table(spark, table_dir, READINGS))


def approx_logged_minutes(spark: SparkSession, table_dir: str) -> DataFrame:
    """Estimate the unit-minutes each sensor covers across stored readings and the live feed.

    ``logged_minutes`` is an approximate distinct count, unaffected by duplicates; ``row_count`` is
    exact and includes them.
    """
    readings, feed = read_tables(spark, table_dir, READINGS, READING_FEED)
    return logged_minutes(readings.union(READINGS.conform(feed)))
