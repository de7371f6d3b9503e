"""Change point detection on the twin sensor difference using binary segmentation.

Each segment is split recursively at the point that most reduces the sum of squared deviations, as
long as that reduction (the gain) exceeds a penalty. Segments too large for a single task are split
in distributed passes until they fit.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    avg,
    col,
    collect_list,
    count,
    explode,
    inline,
    lit,
    pandas_udf,
    sequence,
    sort_array,
    struct,
    when,
)

from batchlens.functions.columns import integer_divide
from batchlens.functions.naming import lookup_by_sensor_type
from batchlens.operators.cultivation import (
    expand_spans_to_phases,
    filter_phases_by_name,
)
from batchlens.operators.groups import get_group_limit, split_large_groups
from batchlens.operators.ordered import SlicedSeries, row_count, sum_of
from batchlens.operators.versions import deduplicate_by_key
from batchlens.plans.twins.disagreement import SPAN_TYPE_KEY, differences_by_span
from batchlens.runtime import broadcast_if_small, materialize
from batchlens.schemas import BATCH_PHASE, READINGS
from batchlens.sources.store import read_tables

SPLIT_PENALTY = {"temp": 3.0, "ph": 0.1}
MIN_SEGMENT_MINUTES = 10

# Gains within this relative tolerance are treated as ties, to absorb floating-point error.
_TIE_TOLERANCE = 1e-11


def level_segments(
    differences: DataFrame,
    keys: Sequence[str],
    penalty: Mapping[str, float] = SPLIT_PENALTY,
) -> DataFrame:
    """Split each series into constant-mean segments; ``keys`` must include ``sensor_type``."""
    keys = list(keys)
    series = materialize(differences.select(*keys, "date", "difference"))
    small_groups, large_groups = split_large_groups(series, keys)
    labelled = _segment_in_tasks(
        small_groups.withColumn("start", lit(0)), keys, penalty
    )
    if large_groups is not None:
        presplit = _split_large_segments(large_groups, keys, penalty)
        labelled = labelled.union(
            _segment_in_tasks(presplit.where("fits_in_task"), keys, penalty)
        )
        labelled = labelled.union(
            presplit.where("NOT fits_in_task").select(labelled.columns)
        )
    segments = labelled.groupBy(*keys, "start").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        count("*").alias("minute_count"),
        avg("difference").alias("mean_difference"),
    )
    return segments.drop("start")


def _split_gain(left_cusum, left_size, size):
    """Compute a split's gain from the left side's sum of deviations from the segment mean."""
    return left_cusum * left_cusum * size / left_size / (size - left_size)


def _ties_with(gain, max_gain):
    """Check whether ``gain`` is within tolerance of ``max_gain``. Accepts numbers or columns."""
    return gain >= max_gain * (1 - _TIE_TOLERANCE)


def _binary_segmentation(values: np.ndarray, penalty: float) -> np.ndarray:
    """Return the start index of each value's final segment."""
    segment_starts = np.zeros(len(values), dtype=np.int32)
    pending = [(0, len(values))]
    while pending:
        start, end = pending.pop()
        left_sizes = np.arange(
            MIN_SEGMENT_MINUTES, end - start - MIN_SEGMENT_MINUTES + 1
        )
        cusum = np.cumsum(values[start:end] - values[start:end].mean())
        gains = _split_gain(cusum[left_sizes - 1], left_sizes, end - start)
        if gains.max(initial=0.0) > penalty:
            split_index = start + left_sizes[np.argmax(_ties_with(gains, gains.max()))]
            pending += [(start, split_index), (split_index, end)]
        else:
            segment_starts[start:end] = start
    return segment_starts


def _segment_in_tasks(
    df: DataFrame, keys: list[str], penalty: Mapping[str, float]
) -> DataFrame:
    """Segment each group in a pandas UDF and set each row's ``start`` to its final segment start."""

    @pandas_udf("array<int>")
    def label_segments(series: pd.Series, penalties: pd.Series) -> pd.Series:
        return pd.Series(map(_binary_segmentation, series, penalties))

    return (
        df.groupBy(*keys, "start")
        .agg(sort_array(collect_list(struct("date", "difference"))).alias("minute"))
        .withColumn(
            "part", label_segments("minute.difference", lookup_by_sensor_type(penalty))
        )
        .select(*keys, "start", inline(arrays_zip("minute", "part")))
        .select(*keys, (col("start") + col("part")).alias("start"), "minute.*")
    )


def _split_large_segments(
    df: DataFrame, keys: list[str], penalty: Mapping[str, float]
) -> DataFrame:
    """Label each row with the ``start`` of a segment that either ``fits_in_task`` or is final.

    Row positions and prefix sums are computed once, so a segment is defined by its endpoints alone.
    Each pass then splits every oversized segment once without shuffling the per-minute rows.
    """
    max_rows = get_group_limit(df.sparkSession)
    fits_in_task = col("end") - col("start") <= max_rows
    prefix_sums = materialize(
        SlicedSeries.by_time(df, keys, "date")
        .with_preceding(place=row_count(), sum=sum_of("difference"))
        .result()
    )
    pending = df.groupBy(*keys).agg(
        lit(0).cast("long").alias("start"),
        lit(0.0).alias("start_sum"),
        count("*").alias("end"),
        F.sum("difference").alias("end_sum"),
    )
    child_bounds = array(
        struct(
            "start", "start_sum", col("place").alias("end"), col("sum").alias("end_sum")
        ),
        struct(
            col("place").alias("start"), col("sum").alias("start_sum"), "end", "end_sum"
        ),
    )
    should_split = col("saving") > lookup_by_sensor_type(penalty)
    completed = []
    while not pending.isEmpty():
        assigned = _assign_segments(prefix_sums, pending, keys, max_rows)
        splits = materialize(
            _find_best_splits(assigned.select(*pending.columns, "place", "sum"), keys)
        )
        children = splits.where(should_split).select(*keys, inline(child_bounds))
        completed += [
            splits.where(~should_split).select(children.columns),
            children.where(fits_in_task),
        ]
        pending = children.where(~fits_in_task)
    segments = reduce(DataFrame.union, completed).withColumn(
        "fits_in_task", fits_in_task
    )
    return _assign_segments(prefix_sums, segments, keys, max_rows)


def _assign_segments(
    df: DataFrame, segments: DataFrame, keys: list[str], bin_size: int
) -> DataFrame:
    bins = sequence(
        integer_divide("start", bin_size), integer_divide(col("end") - 1, bin_size)
    )
    segments = broadcast_if_small(segments.withColumn("stride", explode(bins)))
    return (
        df.withColumn("stride", integer_divide("place", bin_size))
        .join(segments, [*keys, "stride"])
        .where(col("place").between(col("start"), col("end") - 1))
    )


def _find_best_splits(df: DataFrame, keys: list[str]) -> DataFrame:
    """Return each segment's maximum gain (``saving``) and the ``place`` and ``sum`` at that split."""
    left_size = col("place") - col("start")
    size = col("end") - col("start")
    mean = (col("end_sum") - col("start_sum")) / size
    gain = when(
        left_size.between(MIN_SEGMENT_MINUTES, size - MIN_SEGMENT_MINUTES),
        _split_gain(col("sum") - col("start_sum") - left_size * mean, left_size, size),
    ).otherwise(0.0)
    segment_key = [*keys, "start"]
    splits = df.withColumn("saving", gain)
    max_gains = broadcast_if_small(
        splits.groupBy(*segment_key).agg(F.max("saving").alias("greatest"))
    )
    tied = splits.join(max_gains, segment_key).where(
        _ties_with(col("saving"), col("greatest"))
    )
    return deduplicate_by_key(
        tied.withColumn("saving", col("greatest")), segment_key, ["place"], keep="first"
    )


def difference_change_points(spark: SparkSession, table_dir: str) -> DataFrame:
    """Split each cultivation's twin difference into constant-mean segments at its change points.

    A split leaves at least ten minutes on either side. A phase without a change point has a single
    row per sensor type.
    """
    readings, phases = read_tables(spark, table_dir, READINGS, BATCH_PHASE)
    phases = filter_phases_by_name(phases)
    segments = level_segments(differences_by_span(readings, phases), SPAN_TYPE_KEY)
    return expand_spans_to_phases(segments, phases).select(
        "phase_id",
        "sensor_type",
        "first_date",
        "last_date",
        "minute_count",
        "mean_difference",
    )
