"""Window functions over ordered groups that may be heavily skewed.

A standard window sends each group to one task. Here, oversized groups are range-partitioned
instead. Each range is scanned independently, and a one-row summary per range supplies the state
needed from the preceding and following ranges. The result is the same as with a standard window.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    first,
    greatest,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
)

from transitloom.operators.joins import (
    broadcast_if_small,
    find_skewed_keys,
    join_null_safe,
)
from transitloom.session import num_shuffle_partitions, rows_per_task
from transitloom.storage.scratch import materialize


@dataclass(frozen=True)
class WindowScan:
    """A window computation that can be evaluated per range of a group and then merged.

    Attributes:
        value: The input expression, evaluated per row.
        local: The window function applied within one range.
        summary: The aggregate that summarises a range, given the value and sort key.
        carried: The window function applied to the summaries of the other ranges.
        combine: Merges the local result with the carried result.
    """

    value: Column
    local: Callable[[str, WindowSpec], Column]
    summary: Callable[[Column, Column], Column]
    carried: Callable[[str, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def previous_non_null(expr: str) -> WindowScan:
    """Build a scan for the SQL expression's nearest non-null value before the current row."""
    return _neighbour_scan(expr, "lag", max_by)


def next_non_null(expr: str) -> WindowScan:
    """Build a scan for the SQL expression's nearest non-null value after the current row."""
    return _neighbour_scan(expr, "lead", min_by)


def running_first(expr: str) -> WindowScan:
    """Build a scan for the SQL expression's first non-null value through the current row."""
    first_non_null = partial(first, ignorenulls=True)
    scan = _running_scan(
        expr, first_non_null, lambda local, carried: coalesce(carried, local)
    )
    return replace(scan, summary=partial(_boundary_value, min_by))


def running_sum(expr: str) -> WindowScan:
    """Build a scan for the cumulative sum of a non-null SQL expression through the current row."""
    return _running_scan(
        expr, F.sum, lambda local, carried: local + coalesce(carried, lit(0))
    )


def running_max(expr: str) -> WindowScan:
    """Build a scan for the SQL expression's maximum non-null value through the current row."""
    return _running_scan(expr, F.max, greatest)


def position() -> WindowScan:
    """Build a scan for the 1-based row number within each group."""
    return running_sum("1L")


@dataclass(frozen=True)
class GroupOrdering:
    """Grouping keys and the sort columns that give each group a deterministic order.

    Attributes:
        oversized: The groups too large for one task, identified by some or all of the keys, or
            None if there are none.
    """

    keys: Sequence[str]
    order: Sequence[str]
    oversized: DataFrame | None

    def scan(self, df: DataFrame, **scans: WindowScan) -> DataFrame:
        """Add one column for each scan.

        If any groups were split, the result also has a range ID column that later scans reuse.
        """
        df = df.withColumns({name: scan.value for name, scan in scans.items()})
        if self.oversized is None:
            return self._scan_within(df, self.keys, scans)
        regular_df, oversized_df = self._cut(df, self.oversized)
        regular_result = self._scan_within(regular_df, self.keys, scans)
        # Range bounds come from a sample, so materialize the ranges before they are read twice.
        oversized_result = self._scan_in_ranges(materialize(oversized_df), scans)
        # The planner can infer that the range ID is always null in one branch and never in the
        # other, so a later scan reads each branch without computing the other.
        return regular_result.withColumn(self._range, F.expr("int(NULL)")).unionByName(
            oversized_result.fillna({self._range: 0})
        )

    @property
    def _range(self) -> str:
        return "_".join(["range_of", *self.keys, *self.order])

    def _cut(self, df: DataFrame, oversized: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split the rows into regular and oversized groups, adding a range ID to the latter."""
        if self._range in df.columns:
            return df.filter(f"{self._range} IS NULL"), df.filter(
                f"{self._range} IS NOT NULL"
            )
        regular_df, oversized_df = (
            join_null_safe(df, oversized, oversized.columns, how)
            for how in ("anti", "semi")
        )
        ranges = oversized_df.repartitionByRange(
            num_shuffle_partitions(df.sparkSession), *self.keys, *self.order
        )
        return regular_df, ranges.withColumn(self._range, spark_partition_id())

    def _scan_within(
        self, df: DataFrame, keys: Sequence[str], scans: dict[str, WindowScan]
    ) -> DataFrame:
        window = Window.partitionBy(*keys).orderBy(*self.order)
        return df.withColumns(
            {name: scan.local(name, window) for name, scan in scans.items()}
        )

    def _scan_in_ranges(
        self, ranges: DataFrame, scans: dict[str, WindowScan]
    ) -> DataFrame:
        range_keys = [*self.keys, self._range]
        sort_key = struct(*self.order)
        summaries = ranges.groupBy(*range_keys).agg(
            *(
                scan.summary(col(name), sort_key).alias(name)
                for name, scan in scans.items()
            )
        )
        summary_window = Window.partitionBy(*self.keys).orderBy(self._range)
        carried = summaries.select(
            *range_keys,
            *(
                scan.carried(name, summary_window).alias(f"carried_{name}")
                for name, scan in scans.items()
            ),
        )
        joined = join_null_safe(
            self._scan_within(ranges, range_keys, scans), carried, range_keys
        )
        combined_columns = {
            name: scan.combine(col(name), col(f"carried_{name}"))
            for name, scan in scans.items()
        }
        return joined.withColumns(combined_columns).select(*ranges.columns)


def find_oversized_groups(df: DataFrame, *keys: str) -> DataFrame | None:
    """Return the keys that exceed the per-task row limit, or None if there are none.

    Pass the cheapest DataFrame whose groups are at least as large as those to be sorted.
    """
    skewed_keys = find_skewed_keys(df, keys, rows_per_task(df.sparkSession))
    return (
        None if skewed_keys is None else broadcast_if_small(skewed_keys.select(*keys))
    )


def _neighbour_scan(
    expr: str, function_name: str, pick: Callable[[Column, Column], Column]
) -> WindowScan:
    def nearest_non_null(name: str, window: WindowSpec) -> Column:
        return F.expr(f"{function_name}({name}) IGNORE NULLS").over(window)

    return WindowScan(
        F.expr(expr),
        nearest_non_null,
        partial(_boundary_value, pick),
        nearest_non_null,
        coalesce,
    )


def _boundary_value(
    pick: Callable[[Column, Column], Column], column: Column, order: Column
) -> Column:
    """Return the first or last non-null value in a range, depending on ``pick``."""
    return pick(column, when(column.isNotNull(), order))


def _running_scan(
    expr: str,
    aggregate: Callable[..., Column],
    combine: Callable[[Column, Column], Column],
) -> WindowScan:
    def aggregate_up_to(frame_end: int) -> Callable[[str, WindowSpec], Column]:
        return lambda name, window: aggregate(name).over(
            window.rowsBetween(Window.unboundedPreceding, frame_end)
        )

    return WindowScan(
        F.expr(expr),
        aggregate_up_to(0),
        lambda column, _: aggregate(column),
        aggregate_up_to(-1),
        combine,
    )
