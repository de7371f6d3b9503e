"""Rolling statistics, drift monitoring and downsampling of a unit's full twin difference history.

The input has one row per unit, sensor type and minute: the difference between the twins' means.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lag,
    lead,
    lit,
    row_number,
    stddev_samp,
    when,
)

from batchlens.functions.clock import HOUR, MINUTE, period_index, add_seconds
from batchlens.functions.naming import lookup_by_sensor_type
from batchlens.operators.downsampling import downsample_m4
from batchlens.operators.ordered import (
    IS_OWN_SLICE,
    SLICE,
    slice_window,
    slice_with_overlap,
)
from batchlens.operators.twins import minute_differences
from batchlens.runtime import broadcast_if_small, materialize
from batchlens.schemas import READINGS, TWIN_KEY
from batchlens.sources.store import read_table

ROLLING_MINUTES = 15
CHART_PIXELS = 1300

# Drift monitor parameters: the EWMA weight of the latest minute, the CUSUM slack (allowed
# difference per minute), and the data gap after which the state resets.
EWMA_ALPHA = 0.1
CUSUM_SLACK = {"temp": 0.3, "ph": 0.05}
RESTART_SECONDS = HOUR

_SIGNS = {"high": 1, "low": -1}
_INITIAL_STATE_COLUMNS = ("smoothed_start", "high_start", "low_start")


def rolling_statistics(
    differences: DataFrame, window_minutes: int = ROLLING_MINUTES
) -> DataFrame:
    """Compute the mean and standard deviation over a trailing time window, without filling gaps."""
    trailing_window = slice_window(TWIN_KEY, "minute").rangeBetween(
        1 - window_minutes, 0
    )
    statistics = {
        "window_count": count("*").over(trailing_window),
        "rolling_mean": avg("difference").over(trailing_window),
        "rolling_stddev": stddev_samp("difference").over(trailing_window),
    }
    return (
        slice_with_overlap(differences, "date", before=(window_minutes - 1) * MINUTE)
        .withColumn("minute", period_index("date", MINUTE))
        .withColumns(statistics)
        .where(IS_OWN_SLICE)
        .select(*TWIN_KEY, "date", "difference", *statistics)
    )


def monitor_drift(
    differences: DataFrame, slack: Mapping[str, float] = CUSUM_SLACK
) -> DataFrame:
    """Compute the EWMA and the upper and lower CUSUM for each series.

    Each statistic is a recurrence that reduces to ``decay * initial + partial`` or
    ``max(initial + rise, partial)``. This lets each time slice compute partial results
    independently. The initial states are then propagated using one row per slice and joined back.
    """
    partials = materialize(_compute_slice_partials(differences, slack))
    slice_ends = partials.where("ends_slice").withColumns(
        dict.fromkeys(_INITIAL_STATE_COLUMNS, lit(0.0))
    )
    initial_states = (
        slice_ends.repartition(*TWIN_KEY)
        .sortWithinPartitions(*TWIN_KEY, SLICE)
        .mapInArrow(_propagate_slice_state, slice_ends.schema)
        .select(*TWIN_KEY, SLICE, *_INITIAL_STATE_COLUMNS)
    )

    def get_initial_value(name: str) -> Column:
        return when(col("continues"), col(f"{name}_start")).otherwise(0.0)

    return partials.join(broadcast_if_small(initial_states), [*TWIN_KEY, SLICE]).select(
        *TWIN_KEY,
        "date",
        (col("decay") * get_initial_value("smoothed") + col("smoothed_own")).alias(
            "smoothed"
        ),
        *(
            greatest(
                get_initial_value(side) + col(f"{side}_rise"), f"{side}_own"
            ).alias(f"{side}_sum")
            for side in _SIGNS
        ),
    )


def _compute_slice_partials(
    differences: DataFrame, slack: Mapping[str, float]
) -> DataFrame:
    window = slice_window(TWIN_KEY, "date")
    within_max_gap = col("date") <= add_seconds(
        lag("date").over(window), RESTART_SECONDS
    )
    segment_window = slice_window([*TWIN_KEY, "restarts"], "date")
    running_window = segment_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    decay = col("decay")
    difference = col("difference")
    weight = when(col("is_restart"), 1.0).otherwise(EWMA_ALPHA)
    running_sums = {
        f"{side}_rise": F.sum(sign * difference - lookup_by_sensor_type(slack)).over(
            running_window
        )
        for side, sign in _SIGNS.items()
    }
    partials = {
        f"{side}_own": col(f"{side}_rise") - F.min(f"{side}_rise").over(running_window)
        for side in _SIGNS
    }
    partials["smoothed_own"] = decay * F.sum(weight * difference / decay).over(
        running_window
    )
    return (
        slice_with_overlap(differences, "date", before=RESTART_SECONDS)
        .withColumn("is_restart", ~coalesce(within_max_gap, lit(False)))
        .where(IS_OWN_SLICE)
        .withColumns(
            {
                "restarts": count_if("is_restart").over(window),
                "ends_slice": lead("date").over(window).isNull(),
            }
        )
        .withColumns(
            {
                "decay": F.pow(1 - EWMA_ALPHA, row_number().over(segment_window)),
                **running_sums,
            }
        )
        .withColumns({"continues": col("restarts") == 0, **partials})
        .select(
            *TWIN_KEY,
            SLICE,
            "date",
            "ends_slice",
            "continues",
            "decay",
            *running_sums,
            *partials,
        )
    )


def _propagate_slice_state(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Fill in each slice's initial state by scanning the slices' last rows in order.

    Every series begins with a restart, so state left over from the previous series is ignored.
    """
    state = zero_state = (0.0, 0.0, 0.0)
    for batch in batches:
        slice_ends = batch.to_pylist()
        for row in slice_ends:
            row.update(zip(_INITIAL_STATE_COLUMNS, state))
            smoothed, high, low = state if row["continues"] else zero_state
            state = (
                row["decay"] * smoothed + row["smoothed_own"],
                max(high + row["high_rise"], row["high_own"]),
                max(low + row["low_rise"], row["low_own"]),
            )
        yield pa.RecordBatch.from_pylist(slice_ends, batch.schema)


def _load_minute_differences(spark: SparkSession, table_dir: str) -> DataFrame:
    return minute_differences(read_table(spark, table_dir, READINGS))


def rolling_difference(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return each unit's twin difference with its trailing 15-minute mean and standard deviation.

    ``window_count`` is the number of minutes with data. When it is 1, ``rolling_stddev`` is null.
    """
    return rolling_statistics(_load_minute_differences(spark, table_dir))


def difference_chart_downsample(spark: SparkSession, table_dir: str) -> DataFrame:
    """Downsample each unit's full difference history to the chart width, preserving peaks.

    Returns one row per unit, sensor type and non-empty ``pixel`` column (up to 1,300).
    """
    downsampled = downsample_m4(
        _load_minute_differences(spark, table_dir), TWIN_KEY, "difference", CHART_PIXELS
    )
    return downsampled.drop("last_date")


def difference_drift_monitor(spark: SparkSession, table_dir: str) -> DataFrame:
    """Compute running statistics that detect small, persistent shifts in the twin difference.

    ``smoothed`` is the EWMA. ``high_sum`` and ``low_sum`` are the upper and lower CUSUM of
    deviations beyond the slack. All three reset after a gap of more than one hour.
    """
    return monitor_drift(_load_minute_differences(spark, table_dir))
