"""Window functions over series that are too large for a single task.

``Window.partitionBy(unit)`` sends a unit's whole history to a single task. Instead, a series is
split into ordered *slices*, and windows are partitioned by series and slice. Dependencies across
slices are handled in one of two ways:

* for a bounded lookback or lookahead, rows near a boundary are replicated into the adjacent slice
  (:func:`slice_with_overlap`);
* otherwise each slice is aggregated to one row, a window runs over these partial aggregates, and
  its result is joined back (:class:`SlicedSeries`).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    col,
    desc,
    first,
    greatest,
    lag,
    lead,
    least,
    lit,
    row_number,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from batchlens.functions.clock import HOUR, period_window
from batchlens.functions.columns import ColumnOrName, as_column
from batchlens.runtime import broadcast_if_small, materialize

SLICE = "_slice"
IS_OWN_SLICE = "_at_home"
SLICE_SECONDS = 6 * HOUR


def time_slice(time_col: ColumnOrName) -> Column:
    return period_window(time_col, SLICE_SECONDS).start


def slice_window(keys: Sequence[str], *order: ColumnOrName) -> WindowSpec:
    """Return an ordered window partitioned by series keys and slice."""
    return Window.partitionBy(*keys, SLICE).orderBy(*order)


def slice_with_overlap(
    df: DataFrame,
    time_col: str,
    before: int = 0,
    after: int = 0,
    slice_seconds: int = SLICE_SECONDS,
) -> DataFrame:
    """Assign rows to time slices that are extended by ``before`` and ``after`` seconds.

    ``IS_OWN_SLICE`` is false for the replicated rows; filter on it once the windows are computed.
    """
    slice_seconds = max(slice_seconds, 2 * (before + after))
    own_slice = col("_home")
    padded_slice = col("_visited")
    is_own_slice = (padded_slice.start <= own_slice.start) & (
        own_slice.end <= padded_slice.end
    )
    return (
        df.withColumn("_home", period_window(time_col, slice_seconds))
        .withColumn("_visited", period_window(time_col, slice_seconds, before, after))
        .withColumns({SLICE: padded_slice.start, IS_OWN_SLICE: is_own_slice})
        .drop("_home", "_visited")
    )


@dataclass(frozen=True)
class MergeableAggregate:
    """An aggregate over a column, with a function that merges two partial results."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def sum_of(value: ColumnOrName) -> MergeableAggregate:
    """Return a mergeable sum that is 0 for empty input."""
    return MergeableAggregate(
        as_column(value), F.sum, lambda a, b: zeroifnull(a) + zeroifnull(b)
    )


def row_count(condition: Column | bool = True) -> MergeableAggregate:
    return sum_of(lit(condition).cast("int"))


def max_of(value: ColumnOrName) -> MergeableAggregate:
    return MergeableAggregate(as_column(value), F.max, greatest)


def min_of(value: ColumnOrName) -> MergeableAggregate:
    return MergeableAggregate(as_column(value), F.min, least)


def last_row(*columns: str) -> MergeableAggregate:
    """Aggregate to the last row as a struct. ``columns`` must start with the sort columns."""
    return max_of(struct(*columns))


@dataclass(frozen=True)
class SlicedSeries:
    """A DataFrame of series, identified by non-null ``keys`` and totally ordered by ``order``."""

    rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    descending: bool = False

    @classmethod
    def by_time(cls, df: DataFrame, keys: Sequence[str], time_col: str) -> SlicedSeries:
        """Slice into fixed time windows. Needs no shuffle and suits a bounded event rate."""
        return cls(df.withColumn(SLICE, time_slice(time_col)), keys, [time_col])

    @classmethod
    def by_range(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> SlicedSeries:
        """Slice into evenly sized range partitions, regardless of skew.

        Range boundaries are sampled, so the result is checkpointed to keep them stable.
        """
        sliced_df = df.repartitionByRange(*keys, *order).withColumn(
            SLICE, spark_partition_id()
        )
        return cls(materialize(sliced_df), keys, order)

    def backwards(self) -> SlicedSeries:
        """Return the series with its sort direction reversed, so that later rows come first."""
        return replace(self, descending=not self.descending)

    def with_preceding(self, **aggregates: MergeableAggregate) -> SlicedSeries:
        """Add one column per aggregate, computed over all preceding rows of the series."""
        frame = (Window.unboundedPreceding, -1)
        sort = desc if self.descending else asc
        preceding_slices = (
            Window.partitionBy(*self.keys).orderBy(sort(SLICE)).rowsBetween(*frame)
        )
        preceding_rows = slice_window(self.keys, *map(sort, self.order)).rowsBetween(
            *frame
        )
        slice_aggs = []
        carry_cols = {}
        local_cols = {}
        combined_cols = {}
        for name, agg in aggregates.items():
            slice_aggs.append(agg.aggregate(agg.value).alias(name))
            carry_cols[f"_carried_{name}"] = agg.aggregate(col(name)).over(
                preceding_slices
            )
            local_cols[name] = agg.aggregate(agg.value).over(preceding_rows)
            combined_cols[name] = agg.combine(col(f"_carried_{name}"), col(name))
        slices_df = (
            self.rows.groupBy(*self.keys, SLICE)
            .agg(*slice_aggs)
            .withColumns(carry_cols)
        )
        result_df = (
            self.rows.withColumns(local_cols)
            .join(
                slices_df.drop(*aggregates).hint("merge"), [*self.keys, SLICE], "left"
            )
            .withColumns(combined_cols)
            .drop(*carry_cols)
        )
        return replace(self, rows=result_df)

    def aggregate_steps(self, **aggregates: MergeableAggregate) -> DataFrame:
        """Aggregate each series to one row. Expressions may use the ``previous`` row, a struct.

        Runs in a single pass. Each slice is partially aggregated without its first row, which is
        paired with the last row of the previous slice in the final aggregation.
        """
        row = struct(
            *(name for name in self.rows.columns if name not in (*self.keys, SLICE))
        )
        local_window = slice_window(self.keys, *self.order)
        is_first = col("previous").isNull()
        is_last = lead(lit(False), default=True).over(local_window)
        series_window = Window.partitionBy(*self.keys).orderBy(SLICE)
        partial_aggs, final_aggs = [], []
        for name, agg in aggregates.items():
            partial_aggs.append(
                agg.aggregate(when(~is_first, agg.value)).alias(f"_{name}")
            )
            final_aggs.append(
                agg.aggregate(agg.combine(col(f"_{name}"), agg.value)).alias(name)
            )
        return (
            self.rows.withColumns(
                {"previous": lag(row).over(local_window), "_is_last": is_last}
            )
            .groupBy(*self.keys, SLICE)
            .agg(
                *partial_aggs,
                first(when(is_first, row), ignorenulls=True).alias("_first"),
                first(when(col("_is_last"), row), ignorenulls=True).alias("_last"),
            )
            .withColumn("previous", lag("_last").over(series_window))
            .select("*", "_first.*")
            .groupBy(*self.keys)
            .agg(*final_aggs)
        )

    def row_at(self, position: Callable[[Column], Column]) -> DataFrame:
        """Return the row of each series at the zero-based index ``position(series size)``.

        Rows are counted per slice first, so only the slice containing the target row is sorted.
        """
        series_window = Window.partitionBy(*self.keys)
        slice_offset = F.sum("count").over(series_window.orderBy(SLICE)) - col("count")
        target_slices_df = (
            self.rows.groupBy(*self.keys, SLICE)
            .count()
            .withColumn(
                "_wanted",
                position(F.sum("count").over(series_window)) - slice_offset + 1,
            )
            .where(col("_wanted").between(1, col("count")))
            .drop("count")
        )
        return (
            self.rows.join(broadcast_if_small(target_slices_df), [*self.keys, SLICE])
            .withColumn(
                "_number", row_number().over(slice_window(self.keys, *self.order))
            )
            .where("_number = _wanted")
            .select(self.result().columns)
        )

    def neighbourhoods(self, value_col: str, radius: int, output_col: str) -> DataFrame:
        """Return rows with ``radius`` rows on both sides, adding that window's values as an array.

        Interior rows are computed within their slice. Boundary rows use a second window over only
        the first and last ``2 * radius`` rows of each slice. ``value_col`` must not contain nulls.
        """

        def collect_values(window: WindowSpec) -> Column:
            return array(
                *(
                    lead(value_col, offset).over(window)
                    for offset in range(-radius, radius + 1)
                )
            )

        def has_full_frame(window: WindowSpec, num_rows: int) -> Column:
            ends_exist = (
                lead(value_col, offset).over(window).isNotNull()
                for offset in (-num_rows, num_rows)
            )
            return least(*ends_exist)

        local_window = slice_window(self.keys, *self.order)
        series_window = Window.partitionBy(*self.keys).orderBy(*self.order)
        interior_df = self.rows.withColumns(
            {
                output_col: collect_values(local_window),
                "_inner": has_full_frame(local_window, radius),
            }
        )
        boundary_df = (
            self.rows.withColumns(
                {
                    "_inner": has_full_frame(local_window, radius),
                    "_core": has_full_frame(local_window, 2 * radius),
                }
            )
            .where(~col("_core"))
            .withColumns(
                {
                    output_col: collect_values(series_window),
                    "_full": has_full_frame(series_window, radius),
                }
            )
            .where(col("_full") & ~col("_inner"))
        )
        columns = [*self.result().columns, output_col]
        return (
            interior_df.where("_inner")
            .select(columns)
            .union(boundary_df.select(columns))
        )

    def result(self) -> DataFrame:
        return self.rows.drop(SLICE)
