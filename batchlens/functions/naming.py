"""Classify batch ids and sensor names by naming convention. String comparisons are exact."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, substring, when

from batchlens import plant
from batchlens.functions.columns import ColumnOrName, as_column


def is_idle(batch_id: ColumnOrName = "batch_id") -> Column:
    """Check whether a batch row represents idle time between two batches."""
    return as_column(batch_id).isNull() | (as_column(batch_id) == plant.IDLE_BATCH_ID)


def is_test(batch_id: ColumnOrName = "batch_id") -> Column:
    """Check whether a batch is a test run; null if the id is null."""
    return as_column(batch_id).startswith(plant.TEST_BATCH_PREFIX)


def is_production(batch_id: ColumnOrName = "batch_id") -> Column:
    return ~is_idle(batch_id) & ~is_test(batch_id)


def extract_product_code(batch_id: ColumnOrName = "batch_id") -> Column:
    return substring(batch_id, 1, plant.PRODUCT_CODE_LENGTH)


def get_sensor_type(sensor: ColumnOrName = "sensor") -> Column:
    """Return ``temp`` or ``ph``, or null for an unknown sensor."""
    sensor = as_column(sensor)
    return coalesce(
        *(when(sensor.isin(*plant.twins_of(name)), name) for name in plant.SENSOR_TYPES)
    )


def lookup_by_sensor_type(
    limits: Mapping[str, float], sensor_type: ColumnOrName = "sensor_type"
) -> Column:
    """Look up the value in ``limits`` for each row's sensor type."""
    sensor_type = as_column(sensor_type)
    return coalesce(
        *(when(sensor_type == name, float(limits[name])) for name in limits)
    )
