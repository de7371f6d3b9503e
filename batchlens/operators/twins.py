"""Align twin sensor readings on the nearest minute to absorb a few seconds of clock skew."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    inline,
    lit,
    struct,
    when,
)

from batchlens.functions.clock import minute_key, minute_from_key
from batchlens.functions.columns import is_finite
from batchlens.functions.naming import get_sensor_type
from batchlens.plant import SENSOR_TYPES, SENSORS, twins_of


def select_sensors(readings_df: DataFrame, *sensors: str) -> DataFrame:
    """Filter readings to the given sensors, raising ``ValueError`` for an unknown name."""
    if unknown := set(sensors) - set(SENSORS):
        raise ValueError(
            f"unknown sensors {sorted(unknown)}; expected some of {SENSORS}"
        )
    return readings_df.where(col("sensor").isin(*sensors))


def pivot_by_sensor(
    agg_func: Callable[[Column], Column], alias_template: str = "{}"
) -> list[Column]:
    """Return one aggregate of ``value`` per sensor, to pivot with a single shuffle."""
    return [
        agg_func(when(col("sensor") == sensor, col("value"))).alias(
            alias_template.format(sensor)
        )
        for sensor in SENSORS
    ]


def split_twin_readings(
    readings_df: DataFrame, sensor_types: Sequence[str] = SENSOR_TYPES
) -> tuple[DataFrame, DataFrame]:
    """Split readings into those from sensor 1 and those from sensor 2 of each type."""
    first_sensors, second_sensors = zip(*map(twins_of, sensor_types))
    return select_sensors(readings_df, *first_sensors), select_sensors(
        readings_df, *second_sensors
    )


def join_twin_readings(sensor1_df: DataFrame, sensor2_df: DataFrame) -> DataFrame:
    """Join sensor 1 and sensor 2 readings on unit, sensor type and nearest minute (``date``).

    Non-key columns present on both sides get a numeric suffix, as in ``ts1`` and ``ts2``.
    ``difference`` is sensor 2 minus sensor 1. The join key covers one minute of one unit, so
    fan-out depends on the logging rate rather than the length of the history.
    """
    join_keys = ["date", "unit_id", "sensor_type"]
    shared_cols = (set(sensor1_df.columns) & set(sensor2_df.columns)) - set(join_keys)

    def prepare_for_join(df: DataFrame, suffix: int) -> DataFrame:
        return (
            df.withColumns({"sensor_type": get_sensor_type(), "date": minute_key("ts")})
            .drop("sensor")
            .withColumnsRenamed({name: f"{name}{suffix}" for name in shared_cols})
        )

    pairs_df = prepare_for_join(sensor2_df, 2).join(
        prepare_for_join(sensor1_df, 1).hint("merge"), join_keys
    )
    difference = col("value2") - col("value1")
    return pairs_df.withColumns(
        {"date": minute_from_key("date"), "difference": difference}
    )


def compute_minute_means(
    readings_df: DataFrame, by: Sequence[str] = ("unit_id",)
) -> DataFrame:
    """Average the finite readings per ``by`` and nearest minute, with one column per sensor."""
    return (
        readings_df.where(is_finite("value"))
        .groupBy(*by, minute_key("ts").alias("date"))
        .agg(*pivot_by_sensor(avg), count("*").alias("reading_count"))
        .withColumn("date", minute_from_key("date"))
    )


def twin_means(readings_df: DataFrame, by: Sequence[str] = ("unit_id",)) -> DataFrame:
    """Return one row per ``by``, ``sensor_type`` and minute in which either twin sensor has data.

    ``value1`` and ``value2`` are the sensors' means and ``difference`` is ``value2 - value1``.
    """
    twin_structs = [
        struct(
            lit(sensor_type).alias("sensor_type"),
            col(twins_of(sensor_type)[0]).alias("value1"),
            col(twins_of(sensor_type)[1]).alias("value2"),
        )
        for sensor_type in SENSOR_TYPES
    ]
    return (
        compute_minute_means(readings_df, by)
        .select(*by, "date", inline(array(*twin_structs)))
        .where(coalesce("value1", "value2").isNotNull())
        .withColumn("difference", col("value2") - col("value1"))
    )


def minute_differences(
    readings_df: DataFrame, by: Sequence[str] = ("unit_id",)
) -> DataFrame:
    """Return :func:`twin_means` for the minutes in which both twin sensors have data."""
    return twin_means(readings_df, by).where(col("difference").isNotNull())
