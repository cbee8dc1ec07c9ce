"""Co-locate each feed's rows in one partition, so that all later steps share one shuffle.

``feed_id`` is the first column of every key, so data partitioned by it can be joined, grouped and
sorted by stop, trip or route without another shuffle. Feeds whose row count is too large for one
task are handled separately and shuffled by the full key of each step.
"""

from __future__ import annotations

from contextlib import AbstractContextManager
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from transitloom.operators.joins import union_all
from transitloom.session import default_settings, num_shuffle_partitions, rows_per_task


class FeedLayout:
    """A partitioning plan based on each feed's total row count across the given tables.

    Records which feeds fit in a single task and how many partitions those feeds need.

    Attributes:
        large: The IDs of feeds too large for one task. Their size means that there are few of them.
    """

    def __init__(self, *tables: DataFrame):
        spark = tables[0].sparkSession
        max_rows = rows_per_task(spark)
        feed_ids = union_all(df.select("feed_id") for df in tables)
        large_feed_id = expr(f"if(count > {max_rows}, feed_id, NULL)")
        row_counts = dict(
            feed_ids.groupBy("feed_id")
            .count()
            .groupBy(large_feed_id)
            .sum("count")
            .collect()
        )
        n_small_feed_rows = row_counts.pop(None, 0)
        self.large = sorted(row_counts)
        # Unlike a join, a filter is pushed down to the scan, so no row is cleaned in both branches.
        self._is_large = col("feed_id").isNotNull() & col("feed_id").isin(self.large)
        n_cores = min(
            spark.sparkContext.defaultParallelism, num_shuffle_partitions(spark)
        )
        # Round up to a power of two so each task maps to few directories of a feed-bucketed table.
        self._width = (
            1 << (max(ceil(n_small_feed_rows / max_rows), n_cores) - 1).bit_length()
        )

    def gathered(self, df: DataFrame) -> DataFrame:
        """Return the rows of feeds that fit in one task, repartitioned by ``feed_id``."""
        return df.filter(~self._is_large).repartition(self._width, "feed_id")

    def set_apart(self, df: DataFrame) -> DataFrame:
        """Return the rows of the ``large`` feeds."""
        return df.filter(self._is_large)

    def parts(self, df: DataFrame) -> list[DataFrame]:
        """Split the rows into small feeds (``gathered``) and, if any, large feeds (``set_apart``)."""
        return (
            [self.gathered(df), self.set_apart(df)]
            if self.large
            else [self.gathered(df)]
        )


def copartitioned_joins(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which co-partitioned tables join without reshuffling on all join keys."""
    return default_settings(
        spark, {"spark.sql.requireAllClusterKeysForCoPartition": "false"}
    )
