"""Table partitioning and partition pruning."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, least, lit, pmod, trunc

from batchlens.functions.columns import ColumnOrName, as_column
from batchlens.schemas import Table

BUCKET, PERIOD = "unit_bucket", "partition_date"


def partition_columns(table: Table, buckets: int) -> dict[str, Column]:
    """Return a table's partition columns. Null times, as in open alerts, map to the last period."""
    if table.time_column is None:
        return {BUCKET: _bucket(buckets)} if "unit_id" in table.key else {}
    day = _day(table.time_column)
    period = day if table.period == "day" else trunc(day, "month")
    return {BUCKET: _bucket(buckets), PERIOD: period}


@dataclass(frozen=True)
class Scope:
    """The units and dates that a job needs, stored as sorted, disjoint date ranges per bucket."""

    buckets: int
    days: Mapping[int, list[tuple[date, date]]]
    unit_ids: tuple[int, int] | None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        start_time: ColumnOrName,
        end_time: ColumnOrName,
        buckets: int,
    ) -> Scope:
        """Build a scope from the units and time ranges in ``df``; null times map to ``date.max``.

        Collects at most one row per bucket and start date to the driver.
        """
        extents = (
            df.dropna(subset="unit_id")
            .groupBy(_bucket(buckets), _day(start_time))
            .agg(F.max(_day(end_time)), F.min("unit_id"), F.max("unit_id"))
            .collect()
        )
        ranges_by_bucket: dict[int, list[tuple[date, date]]] = {}
        for bucket, start, end, *_ in sorted(extents):
            ranges = ranges_by_bucket.setdefault(bucket, [])
            if ranges and (start - ranges[-1][1]).days <= 1:
                ranges[-1] = ranges[-1][0], max(end, ranges[-1][1])
            else:
                ranges.append((start, max(start, end)))
        unit_ids = [unit_id for extent in extents for unit_id in extent[3:]]
        return cls(
            buckets,
            ranges_by_bucket,
            (min(unit_ids), max(unit_ids)) if unit_ids else None,
        )

    @property
    def first_day(self) -> date:
        return min(ranges[0][0] for ranges in self.days.values())

    def touched(self, table: Table, bucket: int, periods: list[date]) -> list[date]:
        """Return the bucket's ``periods`` (given as start dates) that overlap this scope."""
        ranges = self.days[bucket]
        starts = [_period_start(table, start) for start, _ in ranges]
        positions = [bisect_right(starts, period) for period in periods]
        return [
            period
            for period, pos in zip(periods, positions)
            if pos and period <= ranges[pos - 1][1]
        ]

    def bounding_box(self, table: Table, columns: list[str]) -> Column:
        """Build a fixed-size predicate that Spark can push down to a scan with these columns."""
        if not self.days:
            return lit(False)
        predicate = col("unit_id").between(*self.unit_ids)
        last_day = max(ranges[-1][1] for ranges in self.days.values())
        if table.time_column is not None:
            predicate &= _day(table.time_column).between(
                _date_literal(self.first_day), _date_literal(last_day)
            )
        if PERIOD in columns:
            first_period = _period_start(table, self.first_day)
            predicate &= col(PERIOD).between(
                _date_literal(first_period), _date_literal(last_day)
            )
        return predicate


def _bucket(buckets: int) -> Column:
    return pmod(F.hash(col("unit_id").cast("long")), lit(buckets))


def _day(timestamp: ColumnOrName) -> Column:
    return greatest(
        least(as_column(timestamp).cast("date"), _date_literal(date.max)),
        _date_literal(date.min),
    )


def _date_literal(day: date) -> Column:
    return expr(f"DATE '{day}'")


def _period_start(table: Table, day: date) -> date:
    return day if table.period == "day" else day.replace(day=1)
