"""Validation rules for live feed messages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, when

from batchlens.functions.clock import HOUR, add_seconds
from batchlens.functions.columns import finite_or_null
from batchlens.functions.naming import get_sensor_type

MESSAGE_ORDER = ["received_at", "message_id"]
MAX_DELAY_SECONDS = HOUR


def invalid_reason() -> Column:
    """Return the reason a message fails validation, or null if it is valid."""
    return (
        when(col("unit_id").isNull(), "missing_unit")
        .when(col("ts").isNull(), "missing_timestamp")
        .when(get_sensor_type().isNull(), "unknown_sensor")
        .when(finite_or_null("value").isNull(), "value_not_finite")
    )


def is_valid_message() -> Column:
    return invalid_reason().isNull()


def is_late() -> Column:
    return col("received_at") > add_seconds("ts", MAX_DELAY_SECONDS)


def is_early() -> Column:
    """Check whether a message arrived before its event time, which implies logger clock skew."""
    return col("received_at") < col("ts")


def live_rejection_reason() -> Column:
    """Return the rejection reason for an invalid, late or early message, or null otherwise."""
    return coalesce(invalid_reason(), when(is_late(), "late").when(is_early(), "early"))
