"""Run detection (gaps and islands) and interval merging for series of any length."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lag,
    lead,
    lit,
    row_number,
    struct,
    when,
)

from batchlens.functions.clock import add_seconds
from batchlens.functions.columns import ColumnOrName, as_column
from batchlens.operators.ordered import (
    SLICE,
    SlicedSeries,
    max_of,
    slice_window,
    time_slice,
)
from batchlens.runtime import materialize

_TASK_ROWS = 1_000_000


def find_runs(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    state: ColumnOrName,
    value: ColumnOrName,
    max_step_seconds: int | None = None,
    keep: Column | None = None,
    expected_rows: int | None = None,
) -> DataFrame:
    """Find the maximal runs of consecutive rows with the same ``state`` in each series.

    A gap longer than ``max_step_seconds`` also ends a run. The result has the keys, ``state``,
    ``run_start``, ``run_end``, ``run_length``, and ``run_min`` and ``run_max`` of ``value``, for
    the runs that satisfy ``keep``.

    Runs are first detected within time slices. Interior runs are complete and are filtered early;
    only the first and last run of each slice are candidates for merging across slices.

    Pass ``expected_rows`` when the row count is cheap to obtain, to bound the number of rows each
    task sorts. Otherwise the session's partitioning applies.
    """
    keep = lit(True) if keep is None else keep
    points_df = df.select(
        *keys,
        time_slice(time_col).alias(SLICE),
        col(time_col).alias("run_end"),
        as_column(state).alias("state"),
        as_column(value).alias("_value"),
    )
    if expected_rows is not None:
        parallelism = df.sparkSession.sparkContext.defaultParallelism
        num_partitions = max(parallelism, expected_rows // _TASK_ROWS + 1)
        points_df = points_df.repartition(num_partitions, *keys, SLICE)
    partial_runs_df = (
        _find_runs_per_slice(points_df, keys, max_step_seconds)
        .where(col("_at_border") | keep)
        .withColumn("_final_in", when(~col("_at_border"), col(SLICE)))
    )
    runs_df = _merge_partial_runs(
        partial_runs_df, [*keys, "_final_in"], max_step_seconds
    )
    return runs_df.where(keep).drop("_final_in")


def _is_run_start(
    start_col: str, window: WindowSpec, max_step_seconds: int | None
) -> Column:
    previous_end = lag("run_end").over(window)
    is_start = previous_end.isNull() | ~col("state").eqNullSafe(
        lag("state").over(window)
    )
    if max_step_seconds is None:
        return is_start
    return is_start | (col(start_col) > add_seconds(previous_end, max_step_seconds))


def _find_runs_per_slice(
    points_df: DataFrame, keys: Sequence[str], max_step_seconds: int | None
) -> DataFrame:
    """Return the last row of each run within a slice, with the run's aggregates.

    A series that changes state often has nearly as many runs as rows. A ``groupBy`` would hold
    them all in a task's memory at once, whereas running aggregates buffer only one slice.
    """
    window = slice_window(keys, "run_end")
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    is_start, row_num, start_row_num, value = map(
        col, ("_opens", "_number", "_first", "_value")
    )

    def get_run_extremum(agg_func: Callable[[Column], Column], rank: Column) -> Column:
        """Return the current run's min or max. ``rank`` gives it precedence over earlier runs."""
        ranked_value = when(value.isNotNull(), struct(rank.alias("rank"), value))
        extremum = agg_func(ranked_value).over(running_window)
        return when(extremum["rank"] == rank, extremum["_value"])

    numbered_df = points_df.withColumns(
        {
            "_opens": _is_run_start("run_end", window, max_step_seconds),
            "_number": row_number().over(window),
        }
    )
    run_stats_df = numbered_df.withColumns(
        {
            "_first": F.max(when(is_start, row_num)).over(running_window),
            "run_start": F.max(when(is_start, col("run_end"))).over(running_window),
            "_next_opens": lead(is_start).over(window),
        }
    ).withColumns(
        {
            "run_length": (row_num - start_row_num + 1).cast("long"),
            "run_min": get_run_extremum(F.min, -start_row_num),
            "run_max": get_run_extremum(F.max, start_row_num),
            "_at_border": (start_row_num == 1) | col("_next_opens").isNull(),
        }
    )
    return run_stats_df.where(coalesce("_next_opens", lit(True)))


def _merge_partial_runs(
    partial_runs_df: DataFrame, keys: Sequence[str], max_step_seconds: int | None
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy("run_start")
    in_same_slice = col(SLICE).eqNullSafe(lag(SLICE).over(window))
    is_start = _is_run_start("run_start", window, max_step_seconds) | in_same_slice
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        partial_runs_df.withColumn("_opens", is_start.cast("int"))
        .withColumn("_run", F.sum("_opens").over(running_window))
        .groupBy(*keys, "_run", "state")
        .agg(
            F.min("run_start").alias("run_start"),
            F.max("run_end").alias("run_end"),
            F.sum("run_length").alias("run_length"),
            F.min("run_min").alias("run_min"),
            F.max("run_max").alias("run_max"),
        )
        .drop("_run")
    )


def merge_runs(
    runs_df: DataFrame, keys: Sequence[str], max_step_seconds: int
) -> DataFrame:
    """Merge the runs of a series that overlap or are at most ``max_step_seconds`` apart.

    Input and output have the keys, ``run_start``, ``run_end`` and ``run_length``, which is summed.
    """
    aggregates = [
        F.max("run_end").alias("run_end"),
        F.sum("run_length").alias("run_length"),
    ]
    starts_df = materialize(runs_df.groupBy(*keys, "run_start").agg(*aggregates))
    is_start = coalesce(
        col("run_start") > add_seconds("_reach", max_step_seconds), lit(True)
    )
    new_run_start = when(is_start, col("run_start"))
    return (
        SlicedSeries.by_time(starts_df, keys, "run_start")
        .with_preceding(_reach=max_of("run_end"))
        .with_preceding(_opened_at=max_of(new_run_start))
        .result()
        .groupBy(*keys, coalesce(new_run_start, "_opened_at").alias("run_start"))
        .agg(*aggregates)
    )
