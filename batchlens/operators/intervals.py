"""Range joins between points in time and closed intervals of the same unit.

A plain ``BETWEEN`` join compares every point of a unit with every interval of that unit in a single
task. This module assigns both sides to hourly bins and joins on unit and bin, with the exact bounds
as a residual condition. Each point has exactly one bin, so there are no duplicate pairs, and a
skewed unit is spread over one join key per hour.

A running batch has an end date decades in the future and must not explode into a million bins. So
an eight-day *block* is only split into hours if one of the unit's intervals starts or ends in it.
Any other block is a single bin, as is a *superblock* (the ``_era`` column) of 64 such blocks. Both
sides look up the bin size in a bitmask per unit and superblock, built from the intervals alone.

Intervals have the columns ``unit_id``, ``start_date`` and ``end_date``. An interval with reversed
or null bounds matches nothing. Apart from ``unit_id``, the two sides must not share column names.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_list,
    date_from_unix_date,
    desc,
    explode,
    expr,
    get,
    getbit,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    unix_date,
    when,
)

from batchlens.functions.clock import (
    DAY,
    HOUR,
    MICROSECOND,
    period_index,
    period_start,
    period_window,
    add_seconds,
    timestamp_ntz_lit,
)
from batchlens.functions.columns import integer_divide
from batchlens.runtime import broadcast_if_small, materialize

BIN_SECONDS = HOUR
_BLOCK_DAYS = 8
_SUPERBLOCK_DAYS = 64 * _BLOCK_DAYS
_PRECEDING_FRAME = (Window.unboundedPreceding, -1)


def join_intervals(
    points: DataFrame,
    intervals: DataFrame,
    time: str = "ts",
    how: str = "inner",
    many_points: bool = True,
) -> DataFrame:
    """Join each point to every interval that contains it; ``how`` is a Spark join type.

    With ``many_points``, the binned intervals are sized first and broadcast if small enough, to
    avoid shuffling the points. Disable it for sparse points (about as few as batches), where
    block-sized bins are sufficient and the size check can be skipped.
    """
    if not many_points:
        blocks = _steps(_epoch_day("start_date"), _epoch_day("end_date"), _BLOCK_DAYS)
        bins = intervals.where("start_date <= end_date").withColumn("_bin", blocks)
        binned_points = points.withColumn(
            "_point_bin", _floor_day(_epoch_day(time), _BLOCK_DAYS)
        )
        return _join_bins(binned_points, bins, how, _interval_contains(time))
    points, bins = _assign_bins(points, intervals, time)
    return _join_bins(points, broadcast_if_small(bins), how, _interval_contains(time))


def join_interval_union(
    points: DataFrame, intervals: DataFrame, owner: Sequence[str], time: str = "ts"
) -> DataFrame:
    """Join each point exactly once to every ``owner`` key that has an interval containing it.

    An owner's intervals may be duplicated or overlap. Overlaps are trimmed within each bin before
    the join, which avoids deduplicating the much larger set of points.
    """
    group_keys = ["unit_id", *owner, "_bin"]
    preceding_window = (
        Window.partitionBy(*group_keys)
        .orderBy("start_date")
        .rowsBetween(*_PRECEDING_FRAME)
    )
    first_uncovered = add_seconds(F.max("end_date").over(preceding_window), MICROSECOND)
    points, bins = _assign_bins(points, intervals, time)
    disjoint_intervals = (
        bins.groupBy(*group_keys, greatest("start_date", "_bin").alias("start_date"))
        .agg(F.max("end_date").alias("end_date"))
        .withColumn("start_date", greatest("start_date", first_uncovered))
        .where(col("start_date") <= col("end_date"))
    )
    joined = _join_bins(
        points,
        broadcast_if_small(disjoint_intervals),
        "inner",
        _interval_contains(time),
    )
    return joined.drop("start_date", "end_date")


def with_innermost_intervals(
    points: DataFrame, intervals_by_kind: Mapping[str, DataFrame], time: str = "ts"
) -> DataFrame:
    """Add a struct column per interval kind with the latest-starting interval containing the point.

    Ties are broken by the largest ``id``. Each point is joined once, to short arrays of candidate
    intervals for its bin. Intervals that a higher-priority one fully covers within the bin are
    pruned, so duplicates and overlapping open-ended intervals don't grow the arrays.
    """
    intervals = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        (df.withColumn("_kind", lit(kind)) for kind, df in intervals_by_kind.items()),
    )
    other_cols = [
        name for name in intervals.columns if name not in ("_kind", "start_date", "id")
    ]
    clipped_start = greatest("start_date", "_bin").alias("_entry")
    clipped_end = least("end_date", add_seconds("_bin", BIN_SECONDS)).alias("_reach")
    priority_window = (
        Window.partitionBy("unit_id", "_bin", "_kind", "_entry")
        .orderBy(desc("_interval"))
        .rowsBetween(*_PRECEDING_FRAME)
    )

    def collect_candidates(kind: str) -> Column:
        collected = collect_list(when(col("_kind") == kind, col("_interval")))
        return sort_array(collected, asc=False).alias(kind)

    def find_first_match(kind: str) -> Column:
        return get(
            F.filter(kind, lambda x: col(time).between(x.start_date, x.end_date)), 0
        )

    points, bins = _assign_bins(points, intervals, time)
    candidates = (
        bins.groupBy("unit_id", "_bin", "_kind", clipped_start, clipped_end)
        .agg(F.max(struct("start_date", "id", *other_cols)).alias("_interval"))
        .withColumn("_hidden", col("_reach") <= F.max("_reach").over(priority_window))
        .where(~coalesce("_hidden", lit(False)))
        .groupBy("unit_id", "_bin")
        .agg(*map(collect_candidates, intervals_by_kind))
    )
    joined = _join_bins(points, broadcast_if_small(candidates), "left", lit(True))
    return joined.withColumns(
        {kind: find_first_match(kind) for kind in intervals_by_kind}
    )


def _interval_contains(time: str) -> Column:
    return col(time).between(col("start_date"), col("end_date"))


def _assign_bins(
    points: DataFrame, intervals: DataFrame, time: str
) -> tuple[DataFrame, DataFrame]:
    """Add ``_point_bin`` to the points and explode each interval to one row per ``_bin`` it overlaps.

    A bin is identified by its start time. The intervals, often the result of another join, are
    materialized because both the bitmasks and the bins read them.
    """
    intervals = materialize(intervals.where("start_date <= end_date"))
    day = col("_day")
    superblock = _floor_day(day, _SUPERBLOCK_DAYS)
    block = _floor_day(day, _BLOCK_DAYS)
    bit_index = integer_divide(day - superblock, _BLOCK_DAYS).cast("int")
    masks = broadcast_if_small(
        intervals.withColumn(
            "_day", explode(array(_epoch_day("start_date"), _epoch_day("end_date")))
        )
        .groupBy("unit_id", superblock.alias("_era"))
        .agg(
            bit_or(call_function("shiftleft", lit(1).cast("long"), bit_index)).alias(
                "_mask"
            )
        )
    )
    has_mask = col("_mask").isNotNull()
    is_hourly = has_mask & (getbit("_mask", bit_index) == 1)
    coarse_bin = date_from_unix_date(when(has_mask, block).otherwise(superblock)).cast(
        "timestamp_ntz"
    )
    # Keep the join key non-nullable, or Spark evaluates it twice: in the join and in a null filter.
    point_bin = coalesce(when(is_hourly, col("_hour")), coarse_bin, timestamp_ntz_lit())

    binned_points = (
        points.withColumn(
            "_hour",
            period_window(coalesce(time, timestamp_ntz_lit()), BIN_SECONDS).start,
        )
        .withColumn("_day", _epoch_day(time))
        .withColumn("_era", superblock)
        .join(masks, ["unit_id", "_era"], "left")
        .withColumn("_point_bin", point_bin)
    )

    first_day = greatest("_era", _epoch_day("start_date"))
    clipped_end_day = least(col("_era") + _SUPERBLOCK_DAYS - 1, _epoch_day("end_date"))
    last_day = when(has_mask, clipped_end_day).otherwise(first_day)
    last_time = when(
        is_hourly, add_seconds(coarse_bin, _BLOCK_DAYS * DAY - 1)
    ).otherwise(coarse_bin)
    hours = sequence(
        period_index(greatest(coarse_bin, "start_date"), BIN_SECONDS),
        period_index(least(last_time, "end_date"), BIN_SECONDS),
    )
    bins = (
        intervals.withColumn(
            "_era",
            _steps(_epoch_day("start_date"), _epoch_day("end_date"), _SUPERBLOCK_DAYS),
        )
        .join(masks, ["unit_id", "_era"], "left")
        .withColumn("_day", _steps(first_day, last_day, _BLOCK_DAYS))
        .withColumn("_bin", explode(hours))
        .select(*intervals.columns, period_start("_bin", BIN_SECONDS).alias("_bin"))
    )
    return binned_points.select(*points.columns, "_point_bin"), bins


def _epoch_day(time: str) -> Column:
    return unix_date(col(time).cast("date"))


def _floor_day(day: Column, period_days: int) -> Column:
    return day - pmod(day, lit(period_days))


def _steps(first_day: Column, last_day: Column, period_days: int) -> Column:
    """Explode an inclusive day range into the start day of each period that it overlaps."""
    return explode(
        sequence(_floor_day(first_day, period_days), last_day, lit(period_days))
    )


def _join_bins(
    points: DataFrame, bins: DataFrame, how: str, residual: Column
) -> DataFrame:
    join_condition = expr("unit_id = _unit_id AND _point_bin = _bin") & residual
    joined = points.join(
        bins.withColumnRenamed("unit_id", "_unit_id"), join_condition, how
    )
    return joined.drop("_unit_id", "_point_bin", "_bin")
