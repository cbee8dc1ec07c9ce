"""Joins and unions that stay safe when a key is hot or a side is larger than expected."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, expr, pmod, xxhash64

from transitloom.session import num_shuffle_partitions, rows_per_task
from transitloom.storage.scratch import materialize

_BROADCAST_BYTES = 64 * 2**20
_ROW_OVERHEAD_BYTES = 64
_ROWS_PER_SALT = 512
# A key at the size limit is expected to show this many rows in the sample that looks for it.
_SAMPLE_HITS_AT_LIMIT = 64


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """All rows of frames that have the same column names."""
    return reduce(DataFrame.unionByName, frames)


def fits_broadcast(rows: DataFrame) -> bool:
    """Measure the rows, and say whether every executor can hold them."""
    size = f"sum(octet_length(string(struct(*))) + {_ROW_OVERHEAD_BYTES})"
    return (rows.selectExpr(size).first()[0] or 0) <= _BROADCAST_BYTES


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Measure the rows and mark them for broadcast if they fit. Otherwise the join shuffles.

    For short lists drawn from tables that look large to the planner. Left to itself, it would
    shuffle the other side of the join before it learned their real size.
    """
    return broadcast(rows) if fits_broadcast(rows) else force_shuffle_join(rows)


def force_shuffle_join(rows: DataFrame) -> DataFrame:
    """Make the next join of the rows shuffle both sides.

    The planner judges a side by the compressed files behind it, so it would collect rows on the
    driver that were expanded from a small table, or that compress very well.
    """
    return rows.hint("merge")


def shuffle_if_large(rows: DataFrame) -> DataFrame:
    """Measure the rows, and leave their next join to the planner only if they fit a broadcast."""
    return rows if fits_broadcast(rows) else force_shuffle_join(rows)


class SkewAwareLookup:
    """A table with few rows per key, to be joined to large tables in which some keys are hot.

    It is measured once and broadcast if it fits. Otherwise the hot keys are salted.
    """

    def __init__(self, table: DataFrame, *keys: str):
        self._table = table
        self._keys = list(keys)
        self.is_small = fits_broadcast(table)

    def join(self, rows: DataFrame, how: str = "inner") -> DataFrame:
        """Join the rows, as the left side, with the table."""
        if self.is_small:
            return rows.join(broadcast(self._table), self._keys, how)
        crowded = find_skewed_keys(rows, self._keys, rows_per_task(rows.sparkSession))
        return join_with_salts(rows, self._table, self._keys, crowded, how=how)


def join_sparse(
    rows: DataFrame, few: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join a large table with a list of exceptions, leaving most of its rows where they lie.

    The list is broadcast if it fits. Otherwise only the rows whose first key it has are shuffled.

    Args:
        few: Rows that are cheap to read again.
        how: ``left``, ``semi`` or ``anti``.
    """
    if fits_broadcast(few):
        return rows.join(broadcast(few), list(keys), how)
    concerned = SkewAwareLookup(few.select(keys[0]).distinct(), keys[0])
    joined = concerned.join(rows, "semi").join(force_shuffle_join(few), list(keys), how)
    if how == "semi":
        return joined
    return joined.unionByName(concerned.join(rows, "anti"), allowMissingColumns=True)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """An equi-join in which null matches null. The key columns are those of the left side."""
    renamed = {key: f"matched_{key}" for key in keys}
    condition = " AND ".join(f"{key} <=> {other}" for key, other in renamed.items())
    joined = left.join(right.withColumnsRenamed(renamed), expr(condition), how)
    return joined.drop(*renamed.values())


def find_skewed_keys(
    rows: DataFrame, keys: Sequence[str], limit: int
) -> DataFrame | None:
    """The keys with more rows than the limit and the ``n_parts`` they need, or None if all fit.

    Sizes are estimated from a sample of the key columns. They pick a plan, never a result.
    """
    fraction = min(1.0, _SAMPLE_HITS_AT_LIMIT / limit)
    crowded = (
        rows.select(*keys)
        .sample(fraction=fraction, seed=0)
        .groupBy(*keys)
        .agg(expr(f"ceil(count(*) / {limit * fraction}D) AS n_parts"))
        .filter("n_parts > 1")
    )
    return materialize_if_nonempty(crowded)


def materialize_if_nonempty(rows: DataFrame) -> DataFrame | None:
    """The rows materialized, or None if there are none, as is usual for exceptional cases."""
    return None if rows.isEmpty() else materialize(rows)


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    condition: Column | None = None,
    how: str = "inner",
) -> DataFrame:
    """A many-to-many equi-join that spreads the matches of a crowded key over many tasks.

    Adaptive execution measures skew by input bytes, so it misses a key with few rows but many
    matches. Here a sample of the left rows finds the keys that need ``join_in_parts``.
    """
    crowded = find_skewed_keys(left, keys, _ROWS_PER_SALT)
    return join_with_salts(left, right, keys, crowded, condition, how)


def join_with_salts(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    crowded: DataFrame | None,
    condition: Column | None = None,
    how: str = "inner",
) -> DataFrame:
    """Deal the left rows of crowded keys into parts, copy their right rows to each, and join.

    Args:
        crowded: Keys with their ``n_parts``, or None. Other keys get one part and no copies.
        condition: A further test on each match. Apart from the keys, names must not clash.
        how: ``inner``, ``left``, ``semi`` or ``anti``. Also ``right``, if there is no condition and
            every crowded key has left rows.
    """
    keys, salts = list(keys), []
    if crowded is not None:
        salt = pmod(xxhash64(*_hashable_columns(left)), expr("coalesce(n_parts, 1)"))
        every_salt = expr("explode(sequence(0L, coalesce(n_parts, 1) - 1))")
        left = left.join(crowded, keys, "left").select(
            *left.columns, salt.alias("salt")
        )
        right = right.join(crowded, keys, "left").withColumn("salt", every_salt)
        # Small inputs would be broadcast or coalesced, which leaves the matches in one task again.
        width, salts = num_shuffle_partitions(left.sparkSession), ["salt"]
        left, right = (
            it.repartition(width, *keys, "salt").hint("merge") for it in (left, right)
        )
    renamed = {key: f"matched_{key}" for key in keys + salts}
    matches = expr(" AND ".join(f"{key} = {other}" for key, other in renamed.items()))
    if condition is not None:
        matches &= condition
    joined = left.join(right.withColumnsRenamed(renamed), matches, how)
    if how == "right":
        joined = joined.withColumns({key: col(renamed[key]) for key in keys})
        joined = (
            joined.filter("salt IS NOT NULL OR n_parts IS NULL") if salts else joined
        )
    return joined.drop("salt", "n_parts", *renamed.values())


def _hashable_columns(rows: DataFrame) -> list[str]:
    return [
        name
        for name, kind in rows.dtypes
        if "map<" not in kind and "variant" not in kind
    ]
