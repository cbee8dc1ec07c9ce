"""Sort reports and select the top rows per feed, with deterministic tie-breaking."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, row_number


def sort_report(df: DataFrame, metric: Column, *tie_breakers: str) -> DataFrame:
    """Sort by feed, then by the metric in its specified direction, then by the tie-breakers."""
    return df.orderBy("feed_id", metric, *tie_breakers)


def top_k(df: DataFrame, k: int, metric: Column, *tie_breakers: str) -> DataFrame:
    """Return the first ``k`` rows of each feed, ordered as in ``sort_report``.

    Spark applies the limit in each task before the shuffle, so even a huge feed shuffles few rows.
    """
    rank = row_number().over(
        Window.partitionBy("feed_id").orderBy(metric, *tie_breakers)
    )
    top_rows = df.withColumn("rank", rank).filter(col("rank") <= k).drop("rank")
    return sort_report(top_rows, metric, *tie_breakers)
