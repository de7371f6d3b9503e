"""Delivery reliability metrics for the live feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from batchlens.functions.clock import interval_to_seconds
from batchlens.functions.messages import (
    MESSAGE_ORDER,
    is_early,
    is_late,
    is_valid_message,
)
from batchlens.operators.ordered import SlicedSeries, last_row
from batchlens.runtime import materialize
from batchlens.schemas import READING_FEED, READING_KEY
from batchlens.sources.store import read_table


def delivery_report(feed: DataFrame) -> DataFrame:
    """Count rows and distinct, invalid, late, early and correction messages per unit and day received."""
    messages = materialize(feed.groupBy(*feed.columns).agg(count("*").alias("copies")))
    valid = (
        SlicedSeries.by_range(
            messages.where(is_valid_message()), READING_KEY, MESSAGE_ORDER
        )
        .with_preceding(previous=last_row(*MESSAGE_ORDER, "value"))
        .result()
        .withColumns(
            {
                "delay": col("received_at") - col("ts"),
                "is_late": is_late(),
                "is_early": is_early(),
                "corrects": col("value") != col("previous.value"),
            }
        )
    )
    return (
        valid.unionByName(messages.where(~is_valid_message()), allowMissingColumns=True)
        .groupBy("unit_id", col("received_at").cast("date").alias("received_day"))
        .agg(
            F.sum("copies").alias("row_count"),
            count("*").alias("message_count"),
            count_if(col("delay").isNull()).alias("unusable_count"),
            count_if("is_late").alias("late_count"),
            count_if("is_early").alias("ahead_count"),
            count_if("corrects").alias("corrected_count"),
            interval_to_seconds(F.max("delay")).alias("max_delay_seconds"),
        )
    )


def feed_delivery_report(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return daily delivery metrics for each unit's live feed.

    Only ``row_count`` includes duplicate deliveries. A message is late after an hour, and is a
    correction if it changes the previous value sent for the same reading key.
    """
    return delivery_report(read_table(spark, table_dir, READING_FEED))
