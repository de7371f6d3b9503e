"""Whole-group operations on skewed data, where some groups may be too large for a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, median

from batchlens.functions.columns import integer_divide
from batchlens.operators.ordered import SlicedSeries, sum_of
from batchlens.runtime import broadcast_if_small, materialize

GROUP_LIMIT_SETTING = "spark.batchlens.maxGroupRows"
DEFAULT_GROUP_LIMIT = 200_000


def get_group_limit(spark: SparkSession) -> int:
    """Return the maximum number of rows per group that a task may hold in memory."""
    return int(spark.conf.get(GROUP_LIMIT_SETTING, str(DEFAULT_GROUP_LIMIT)))


def split_large_groups(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into the rows of groups within the size limit and the rows of groups above it.

    The second DataFrame has a ``group_size`` column. It is None if no group exceeds the limit, so
    the caller can skip its distributed code path.
    """
    group_sizes = df.groupBy(*keys).agg(count("*").alias("group_size"))
    large_groups = materialize(
        group_sizes.where(col("group_size") > get_group_limit(df.sparkSession))
    )
    if large_groups.isEmpty():
        return df, None
    large_groups = broadcast_if_small(large_groups)
    return df.join(large_groups, list(keys), "left_anti"), materialize(
        df.join(large_groups, list(keys))
    )


def aggregate_with_median(
    df: DataFrame,
    keys: Sequence[str],
    aggregates: Sequence[Column],
    value_col: str,
    median_col: str,
) -> DataFrame:
    """Return ``df.groupBy(keys).agg(*aggregates)`` plus the exact median of ``value_col``.

    Spark's ``median`` buffers each group in one task, so it is only used for small groups. Values
    in large groups are ranked with a distributed sort. The median ignores nulls and is returned as
    ``median_col``.
    """
    small_df, large_df = split_large_groups(df, keys)
    result = small_df.groupBy(*keys).agg(
        *aggregates, median(value_col).alias(median_col)
    )
    if large_df is None:
        return result
    medians = (
        _find_middle_values(large_df, keys, value_col)
        .groupBy(*keys)
        .agg(avg(value_col).alias(median_col))
    )
    large_aggregates = large_df.groupBy(*keys).agg(*aggregates)
    return result.unionByName(large_aggregates.join(medians, list(keys), "left"))


def _find_middle_values(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return the one or two distinct middle values of each sorted group."""
    histogram = df.where(col(value_col).isNotNull()).groupBy(*keys, value_col).count()
    ranked = SlicedSeries.by_range(histogram, keys, [value_col])
    totals = ranked.rows.groupBy(*keys).agg(F.sum("count").alias("total"))
    lower_rank = integer_divide(col("total") - 1, 2)
    upper_rank = integer_divide("total", 2)
    return (
        ranked.with_preceding(below=sum_of("count"))
        .result()
        .join(broadcast_if_small(totals), list(keys))
        .where(
            (col("below") <= upper_rank) & (col("below") + col("count") > lower_rank)
        )
    )
