"""Twin sensor fusion: per-minute temperature and pH estimates with fault isolation.

Twins that agree are averaged. If only one reports, its value is used, unless it is a
``lone_spike``, which is replaced by the rolling median. When twins disagree, the first of these
fault indicators that flags exactly one sensor marks it as the suspect, and the other's value is
used:

``frozen``        the value has been constant for several minutes
``noisy``         the value repeatedly takes large steps up and down
``spike``         the value is far from the sensor's own rolling median
``jumped``        its level shifted much more than its twin's at the onset of the disagreement
``out_of_range``  the value is outside the operating range during a cultivation

Slow drift can't be attributed with only two sensors, so such minutes are marked ``undecided`` and
averaged.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    get,
    last,
    least,
    lit,
    size,
    sort_array,
    struct,
    try_element_at,
    when,
    zip_with,
)

from batchlens.functions.clock import MINUTE, period_index
from batchlens.functions.columns import integer_divide
from batchlens.functions.naming import lookup_by_sensor_type
from batchlens.operators.cultivation import with_cultivation_flag
from batchlens.operators.ordered import (
    IS_OWN_SLICE,
    SlicedSeries,
    max_of,
    slice_window,
    slice_with_overlap,
)
from batchlens.operators.twins import twin_means
from batchlens.plant import LOWER_LIMITS, TWIN_TOLERANCE, UPPER_LIMITS
from batchlens.runtime import materialize
from batchlens.schemas import BATCH_PHASE, READINGS, TWIN_KEY
from batchlens.sources.store import read_tables

# Number of minutes before and after each row used to assess a sensor's behaviour.
CONTEXT_MINUTES = 3
# A level shift must exceed the twin's by this factor to count as a jump.
CLEAR_RATIO = 3.0

_TWINS = ((1, 2), (2, 1))


def fuse_twins(
    readings: DataFrame,
    batch_phase: DataFrame,
    tolerance: Mapping[str, float] = TWIN_TOLERANCE,
) -> DataFrame:
    """Return both means, the verdict, suspect and estimate per unit, sensor type and minute."""
    threshold = lookup_by_sensor_type(tolerance)
    means = materialize(_with_context_windows(twin_means(readings), threshold))
    conflicts = with_cultivation_flag(
        _with_onset(means.where("disagree")), batch_phase, "growing"
    )
    consistent = _check_unpaired_values(means.where(~col("disagree")), threshold)
    estimate = coalesce(
        "stand_in",
        *(
            when(col("blamed") == sensor, col(f"value{twin}"))
            for sensor, twin in _TWINS
        ),
        (col("value1") + col("value2")) / 2,
        "value1",
        "value2",
    )
    return consistent.unionByName(
        _resolve_disagreements(conflicts, threshold), allowMissingColumns=True
    ).select(
        *TWIN_KEY,
        "date",
        "value1",
        "value2",
        "verdict",
        concat("sensor_type", col("blamed").cast("string")).alias("suspect"),
        estimate.alias("best_estimate"),
    )


def _with_context_windows(means: DataFrame, threshold: Column) -> DataFrame:
    """Collect each sensor's means ``before`` and ``after`` every conflicting or unpaired minute."""
    base_window = slice_window(TWIN_KEY, "minute")
    windows = {
        "before": base_window.rangeBetween(-CONTEXT_MINUTES, -1),
        "after": base_window.rangeBetween(1, CONTEXT_MINUTES),
    }
    disagree = col("disagree")
    needs_context = disagree | col("difference").isNull()
    context_cols = {
        f"{side}{sensor}": when(
            needs_context, collect_list(f"value{sensor}").over(window)
        )
        for sensor, _ in _TWINS
        for side, window in windows.items()
    }
    known_state = when(col("difference").isNotNull(), disagree)
    previously_disagreed = last(known_state, ignorenulls=True).over(windows["before"])
    context_cols["begins"] = ~coalesce(previously_disagreed, lit(False))
    overlap = CONTEXT_MINUTES * MINUTE
    return (
        slice_with_overlap(means, "date", overlap, overlap)
        .withColumn("minute", period_index("date", MINUTE))
        .withColumn("disagree", coalesce(F.abs("difference") > threshold, lit(False)))
        .withColumns(context_cols)
        .where(IS_OWN_SLICE)
        .select(*TWIN_KEY, "date", "value1", "value2", disagree, *context_cols)
    )


def _check_unpaired_values(means: DataFrame, threshold: Column) -> DataFrame:
    """Classify non-conflicting minutes; unpaired spikes get the rolling median as ``stand_in``."""
    only_sensor = when(col("value2").isNull(), 1).when(col("value1").isNull(), 2)
    values = coalesce(
        *(when(only_sensor == sensor, _window_values(sensor)) for sensor, _ in _TWINS)
    )
    deviation = F.abs(coalesce("value1", "value2") - _array_median(values))
    is_spike = (size(values) > 2) & (deviation > threshold)
    verdict_cols = {
        "verdict": when(only_sensor.isNull(), "agree")
        .when(is_spike, "lone_spike")
        .otherwise("single"),
        "blamed": when(is_spike, only_sensor),
        "stand_in": when(is_spike, _array_median(values)),
    }
    return means.withColumns(verdict_cols)


def _with_onset(conflicts: DataFrame) -> DataFrame:
    """Add ``onset``: each sensor's level shift at the start of the disagreement, forward-filled."""

    def level_shift(sensor: int) -> Column:
        """Return the smaller of the immediate and sustained shifts, to exclude ramps and noise."""
        value = col(f"value{sensor}")
        before = col(f"before{sensor}")
        immediate = F.abs(value - try_element_at(before, lit(-1)))
        sustained = F.abs(
            _array_median(concat(array(value), f"after{sensor}"))
            - _array_median(before)
        )
        return least(immediate, sustained).alias(f"shift{sensor}")

    onset = when(col("begins"), struct("date", level_shift(1), level_shift(2)))
    filled = SlicedSeries.by_time(conflicts, TWIN_KEY, "date").with_preceding(
        onset=max_of(onset)
    )
    return filled.result().withColumn("onset", coalesce(onset, "onset"))


def _resolve_disagreements(conflicts: DataFrame, threshold: Column) -> DataFrame:
    faults1, faults2 = (
        _fault_indicators(sensor, twin, threshold) for sensor, twin in _TWINS
    )
    rules = []
    for name in faults1:
        flagged1, flagged2 = (
            coalesce(faults[name], lit(False)) for faults in (faults1, faults2)
        )
        suspect = when(flagged1, 1).otherwise(2).alias("blamed")
        rules.append(
            when(flagged1 != flagged2, struct(lit(name).alias("verdict"), suspect))
        )
    classified = conflicts.withColumn("ruling", coalesce(*rules))
    return classified.select(*TWIN_KEY, "date", "value1", "value2", "ruling.*").fillna(
        {"verdict": "undecided"}
    )


def _fault_indicators(sensor: int, twin: int, threshold: Column) -> dict[str, Column]:
    value = col(f"value{sensor}")
    shift = col(f"onset.shift{sensor}")
    flatline = array_repeat(value, CONTEXT_MINUTES)
    values = _window_values(sensor)
    deltas = zip_with(
        values, F.slice(values, 2, 2 * CONTEXT_MINUTES), lambda a, b: b - a
    )
    rise_count = size(F.filter(deltas, lambda delta: delta > threshold / 2))
    drop_count = size(F.filter(deltas, lambda delta: delta < -threshold / 2))
    in_range = value.between(
        lookup_by_sensor_type(LOWER_LIMITS), lookup_by_sensor_type(UPPER_LIMITS)
    )
    return {
        "frozen": (col(f"before{sensor}") == flatline)
        | (col(f"after{sensor}") == flatline),
        "noisy": least(rise_count, drop_count) > 1,
        "spike": F.abs(value - _array_median(values)) > threshold,
        "jumped": (shift > threshold / 2)
        & (shift > CLEAR_RATIO * col(f"onset.shift{twin}")),
        "out_of_range": col("growing") & ~in_range,
    }


def _window_values(sensor: int) -> Column:
    return concat(f"before{sensor}", array(f"value{sensor}"), f"after{sensor}")


def _array_median(values: Column) -> Column:
    return get(sort_array(values), integer_divide(size(values), 2).cast("int"))


def fuse_twin_sensors(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return the best estimate of each unit's temperature and pH per minute.

    ``verdict`` is ``agree``, ``single``, ``undecided`` or the fault detected in the ``suspect``.
    """
    return fuse_twins(*read_tables(spark, table_dir, READINGS, BATCH_PHASE))
