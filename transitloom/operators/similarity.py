"""Exact set similarity join that avoids comparing every pair of sets with a common item.

Uses the prefix filtering of Xiao, Wang, Lin and Yu, "Efficient Similarity Joins for Near
Duplicate Detection" (2008). Two sufficiently similar sets must share one of their rarest items,
so a very frequent item, such as a central station, generates no candidate pairs by itself.
Identical sets are deduplicated before comparison.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, expr

from transitloom.functions.fingerprints import set_fingerprint
from transitloom.operators.joins import salted_join
from transitloom.operators.ordering import (
    GroupOrdering,
    find_oversized_groups,
    position,
)
from transitloom.storage.scratch import materialize

_SET_KEY = ["feed_id", "set_id"]
_ITEM_KEY = ["feed_id", "item"]
# Prevents floating-point error from rounding a product such as 0.4 * 5 up past its exact value.
_EPSILON = 1e-9


def find_similar_sets(members: DataFrame, min_similarity: float) -> DataFrame:
    """Return all pairs of sets within a feed whose Jaccard similarity meets a positive threshold.

    Args:
        members: ``feed_id``, ``set_id`` and ``item``. Duplicate rows are ignored.

    Returns:
        ``feed_id``, ``set_a`` < ``set_b``, ``n_shared``, ``n_union`` and ``similarity``.
    """
    if not 0 < min_similarity <= 1:
        raise ValueError("min_similarity must be above 0 and at most 1")
    members = materialize(members.distinct())
    fingerprints = members.groupBy(*_SET_KEY).agg(
        set_fingerprint("item").alias("content"), count("*").alias("size")
    )
    sets = materialize(
        with_canonical_ids(fingerprints, ["feed_id", "content"]).drop("content")
    )
    canonical_members = members.join(
        sets.filter("set_id = original").select(*_SET_KEY, "size"), _SET_KEY
    )

    overlaps = (
        _candidate_pairs(canonical_members, min_similarity)
        .join(
            members.withColumnRenamed("set_id", "original_a"), ["feed_id", "original_a"]
        )
        .join(
            members.withColumnRenamed("set_id", "original_b"),
            [*_ITEM_KEY, "original_b"],
            "semi",
        )
        .groupBy("feed_id", "original_a", "original_b", "total_size")
        .agg(count("*").alias("n_shared"))
        .selectExpr("* EXCEPT (total_size)", "total_size - n_shared AS n_union")
    )
    self_pairs = sets.filter("set_id = original AND n_copies > 1").selectExpr(
        "feed_id",
        "set_id AS original_a",
        "set_id AS original_b",
        "size AS n_shared",
        "size AS n_union",
    )
    similar_pairs = (
        overlaps.unionByName(self_pairs)
        .withColumn("similarity", expr("n_shared / n_union"))
        .filter(col("similarity") >= min_similarity)
    )
    return expand_duplicate_pairs(materialize(similar_pairs), sets, scope=["feed_id"])


def with_canonical_ids(sets: DataFrame, content_cols: Sequence[str]) -> DataFrame:
    """Add ``original`` (the smallest ``set_id`` with the same content) and ``n_copies``."""
    groups = sets.groupBy(*content_cols).agg(
        F.min("set_id").alias("original"), count("*").alias("n_copies")
    )
    return sets.join(groups, list(content_cols))


def expand_duplicate_pairs(
    pairs: DataFrame, id_mapping: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Expand pairs of canonical sets into pairs of all their duplicates, with the same metrics.

    Args:
        pairs: The scope columns, ``original_a``, ``original_b`` and any metrics, one row per pair.
            A canonical set paired with itself represents the pairs among its own duplicates.
        id_mapping: The scope columns, ``set_id`` and ``original``. Canonical sets map to themselves.

    Returns:
        The scope columns, ``set_a`` < ``set_b``, and the metrics.
    """
    mapping_a, mapping_b = (
        id_mapping.selectExpr(
            *scope, f"original AS original_{side}", f"set_id AS copy_{side}"
        )
        for side in "ab"
    )
    metric_cols = [
        name
        for name in pairs.columns
        if name not in (*scope, "original_a", "original_b")
    ]
    is_unique_pair = expr("original_a != original_b OR copy_a < copy_b")
    left_expanded = pairs.join(mapping_a, [*scope, "original_a"])
    expanded = salted_join(
        left_expanded, mapping_b, [*scope, "original_b"], is_unique_pair
    )
    return expanded.selectExpr(
        *scope,
        "least(copy_a, copy_b) AS set_a",
        "greatest(copy_a, copy_b) AS set_b",
        *metric_cols,
    )


def _candidate_pairs(members: DataFrame, threshold: float) -> DataFrame:
    """Return the pairs that pass the prefix and size filters, the smaller set as ``original_a``."""
    item_frequencies = members.groupBy(*_ITEM_KEY).agg(count("*").alias("n_sets"))
    frequency_order = GroupOrdering(
        _SET_KEY, ["n_sets", "item"], find_oversized_groups(members, *_SET_KEY)
    )
    ranked = materialize(
        frequency_order.scan(members.join(item_frequencies, _ITEM_KEY), rank=position())
    )

    def select_prefix(side: str, min_overlap_ratio: float) -> DataFrame:
        """Select enough of each set's rarest items that the rest cannot reach the minimum overlap."""
        prefix_length = (
            col("size") - ceil(col("size") * min_overlap_ratio - _EPSILON) + 1
        )
        return ranked.filter(col("rank") <= prefix_length).selectExpr(
            *_ITEM_KEY, f"set_id AS original_{side}", f"size AS size_{side}"
        )

    smaller = select_prefix("a", 2 * threshold / (1 + threshold))
    larger = select_prefix("b", threshold)
    size_filter = col("size_a") >= col("size_b") * threshold - _EPSILON
    is_ordered = expr(
        "size_a < size_b OR (size_a = size_b AND original_a < original_b)"
    )
    return (
        salted_join(larger, smaller, _ITEM_KEY, size_filter & is_ordered)
        .selectExpr(
            "feed_id", "original_a", "original_b", "size_a + size_b AS total_size"
        )
        .distinct()
    )
