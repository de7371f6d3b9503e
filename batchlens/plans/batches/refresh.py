"""Incremental refresh of the batch means table from late-arriving readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from batchlens.functions.messages import MESSAGE_ORDER, is_valid_message
from batchlens.operators.cultivation import get_production_readings
from batchlens.operators.versions import filter_new_rows, deduplicate_by_key
from batchlens.runtime import materialize
from batchlens.schemas import (
    BATCH_SENSOR_KEY,
    READING_FEED,
    READING_KEY,
    READINGS,
    Table,
)
from batchlens.sources.store import TableStore

BATCH_MEANS = Table(
    "batch_means",
    "unit_id bigint, batch_id string, sensor string, reading_count bigint, mean_value double, "
    "added_count bigint, value_sum double",
    key=tuple(BATCH_SENSOR_KEY),
)

_BUILD_MARKER = "batch_means"


def build_batch_means(store: TableStore) -> None:
    """Backfill the table from the stored readings, unless the backfill is already committed."""
    store.create(BATCH_MEANS)
    if not store.has_commit(_BUILD_MARKER):
        with store.commit(_BUILD_MARKER) as commit:
            commit.append(
                BATCH_MEANS,
                _sum_totals(_as_totals(get_production_readings(store), added=0)),
            )


def add_late_readings(feed_df: DataFrame, store: TableStore) -> None:
    """Append new readings from the feed and upsert the means of the affected batches.

    Both writes share one commit, which makes the refresh idempotent: the next run finds these
    readings already stored and doesn't count them again.
    """
    valid_df = feed_df.where(is_valid_message())
    latest_df = deduplicate_by_key(valid_df, READING_KEY, MESSAGE_ORDER)
    stored_df = store.read(READINGS, store.scope(valid_df, "ts"))
    new_df = materialize(
        READINGS.conform(filter_new_rows(latest_df, stored_df, READING_KEY))
    )
    if new_df.isEmpty():
        return
    increments_df = materialize(
        _sum_totals(_as_totals(get_production_readings(store, new_df), added=1))
    )
    affected_df = store.read(BATCH_MEANS).join(
        increments_df, BATCH_SENSOR_KEY, "left_semi"
    )
    with store.commit() as commit:
        commit.append(READINGS, new_df)
        commit.upsert(BATCH_MEANS, _sum_totals(affected_df.unionByName(increments_df)))


def _as_totals(readings_df: DataFrame, added: int) -> DataFrame:
    return readings_df.withColumns(
        {"reading_count": lit(1), "added_count": lit(added), "value_sum": col("value")}
    )


def _sum_totals(totals_df: DataFrame) -> DataFrame:
    return (
        totals_df.groupBy(*BATCH_SENSOR_KEY)
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("reading_count", "added_count", "value_sum")
            )
        )
        .withColumn("mean_value", col("value_sum") / col("reading_count"))
    )


def refresh_batch_summary(
    spark: SparkSession, table_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the batch means table if needed, refresh it from the feed, and return it.

    Only readings not already stored are ingested from the feed; ``added_count`` counts them per
    batch and sensor. For corrections to stored values, see ``upsert_feed_readings``.
    """
    store = TableStore(spark, table_dir).writing_to(output_dir)
    build_batch_means(store)
    add_late_readings(store.read(READING_FEED), store)
    return store.read(BATCH_MEANS).drop("value_sum")
