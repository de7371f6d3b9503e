"""Timestamp alignment and response lag between twin sensors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_if,
    create_map,
    desc,
    explode,
    last,
    lit,
    struct,
    when,
)

from batchlens.functions.clock import (
    MINUTE,
    interval_lit,
    minute_key,
    period_index,
    period_window,
    seconds_between,
)
from batchlens.functions.columns import correlation
from batchlens.functions.naming import get_sensor_type
from batchlens.operators.cultivation import finite_readings
from batchlens.operators.groups import aggregate_with_median
from batchlens.operators.ordered import IS_OWN_SLICE, slice_window, slice_with_overlap
from batchlens.operators.twins import select_sensors, twin_means, split_twin_readings
from batchlens.plant import SENSORS
from batchlens.runtime import materialize
from batchlens.schemas import READINGS, TWIN_KEY
from batchlens.sources.store import read_table

MAX_PARTNER_SECONDS = MINUTE
MAX_LAG_MINUTES = 5
MIN_LAG_PAIRS = 10


def pair_with_nearest(
    readings: DataFrame, max_seconds: int = MAX_PARTNER_SECONDS
) -> DataFrame:
    """As-of join each sensor 2 reading to the nearest sensor 1 reading, the earlier one on a tie.

    Both sensors are sorted into one sequence, so the only candidates are the previous and next
    sensor 1 readings, found with a forward fill and a backward fill.
    """
    is_sensor1 = col("sensor").endswith("1")
    candidate = last(when(is_sensor1, struct("ts", "value")), ignorenulls=True)
    frame_bounds = (Window.unboundedPreceding, Window.currentRow)
    asc_window = slice_window(TWIN_KEY, "ts", "sensor").rowsBetween(*frame_bounds)
    desc_window = slice_window(TWIN_KEY, desc("ts"), "sensor").rowsBetween(
        *frame_bounds
    )
    ts = col("ts")
    earlier = col("earlier")
    later = col("later")
    nearest = when(
        earlier.isNull() | (later.ts - ts < ts - earlier.ts), later
    ).otherwise(earlier)
    twins = select_sensors(readings, *SENSORS).withColumn(
        "sensor_type", get_sensor_type()
    )
    return (
        slice_with_overlap(
            finite_readings(twins), "ts", before=max_seconds, after=max_seconds
        )
        .withColumns(
            {
                "earlier": candidate.over(asc_window),
                "later": candidate.over(desc_window),
            }
        )
        .where(col(IS_OWN_SLICE) & ~is_sensor1)
        .withColumn(
            "partner",
            when(F.abs(ts - nearest.ts) <= interval_lit(max_seconds), nearest),
        )
        .select(
            *TWIN_KEY,
            ts,
            col("partner.ts").alias("partner_ts"),
            seconds_between("partner.ts", ts).alias("offset_seconds"),
            (col("value") - col("partner.value")).alias("difference"),
        )
    )


def compare_alignments(readings: DataFrame) -> DataFrame:
    """Compare how well twin readings match on truncated versus rounded minutes."""
    minute_by_alignment = create_map(
        lit("cut"), col("cut"), lit("nearest"), col("nearest")
    )
    sensor1_readings, sensor2_readings = (
        df.withColumn("cut", period_window("ts", MINUTE).start)
        .withColumn("nearest", minute_key("ts"))
        .select(
            "unit_id",
            get_sensor_type().alias("sensor_type"),
            explode(minute_by_alignment).alias("alignment", "minute"),
            col("ts").alias(f"ts{sensor}"),
            col("value").alias(f"value{sensor}"),
        )
        for sensor, df in enumerate(
            split_twin_readings(finite_readings(readings)), start=1
        )
    )
    keys = [*TWIN_KEY, "alignment"]
    pairs = materialize(
        sensor2_readings.join(
            sensor1_readings.hint("merge"), ["minute", *keys], "left"
        ).select(
            *keys,
            seconds_between("ts1", "ts2").alias("offset"),
            F.abs(col("value2") - col("value1")).alias("size"),
        )
    )
    aggregates = [
        count("offset").alias("pair_count"),
        count_if(col("offset").isNull()).alias("unpaired_count"),
        avg("size").alias("mean_abs_difference"),
    ]
    return aggregate_with_median(
        pairs, keys, aggregates, "offset", "median_offset_seconds"
    ).select(
        *keys,
        "pair_count",
        "unpaired_count",
        "median_offset_seconds",
        "mean_abs_difference",
    )


def correlate_at_lags(readings: DataFrame, max_lag: int = MAX_LAG_MINUTES) -> DataFrame:
    """Cross-correlate sensor 1 with sensor 2 at each lag from ``-max_lag`` to ``max_lag``.

    A window collects the nearby sensor 2 values, so rows are exploded only after the shuffle.
    """
    lag_window = slice_window(TWIN_KEY, "minute").rangeBetween(-max_lag, max_lag)
    partner = when(col("value2").isNotNull(), struct("minute", "value2"))
    lag = (col("partner.minute") - col("minute")).cast("int")
    overlap = max_lag * MINUTE
    return (
        slice_with_overlap(twin_means(readings), "date", before=overlap, after=overlap)
        .withColumn("minute", period_index("date", MINUTE))
        .withColumn("partners", collect_list(partner).over(lag_window))
        .where(col(IS_OWN_SLICE) & col("value1").isNotNull())
        .withColumn("partner", explode("partners"))
        .groupBy(*TWIN_KEY, lag.alias("lag_minutes"))
        .agg(
            count("*").alias("pair_count"),
            correlation("value1", "partner.value2").alias("correlation"),
        )
        .where(col("pair_count") >= MIN_LAG_PAIRS)
    )


def nearest_reading_difference(spark: SparkSession, table_dir: str) -> DataFrame:
    """Compute twin differences by nearest timestamp, without dropping or duplicating pairs.

    Returns exactly one row per finite sensor 2 reading. The partner columns are null if sensor 1
    has no finite reading within a minute of it.
    """
    return pair_with_nearest(read_table(spark, table_dir, READINGS))


def minute_alignment_comparison(spark: SparkSession, table_dir: str) -> DataFrame:
    """Compare truncating and rounding to the minute for matching each unit's twin readings.

    Returns two rows per unit and sensor type: ``cut`` (truncated) and ``nearest`` (rounded). The
    better method leaves fewer sensor 2 readings unmatched. ``median_offset_seconds`` is the median
    logging delay of sensor 2 relative to sensor 1.
    """
    return compare_alignments(read_table(spark, table_dir, READINGS))


def sensor_lag_correlation(spark: SparkSession, table_dir: str) -> DataFrame:
    """Cross-correlate twin sensors; a peak at a positive lag means sensor 2 responds later.

    Returns one row per unit, sensor type and lag of up to five minutes with at least ten pairs.
    """
    return correlate_at_lags(read_table(spark, table_dir, READINGS))
