"""Detect near-duplicate feeds with locality-sensitive hashing (LSH), avoiding a cross join.

Each feed is represented as a set of (stop, departure time) pairs. Candidates come from banded
MinHash signatures, built with one hash per row as in Li, Owen and Zhang, "One Permutation Hashing"
(2012). Their similarity is then estimated with theta sketches, which are exact for small feeds.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, pmod

from transitloom.operators.joins import salted_join
from transitloom.operators.similarity import expand_duplicate_pairs, with_canonical_ids
from transitloom.storage.scratch import materialize, materialize_together
from transitloom.tasks.signatures import band_buckets
from transitloom.timetable.tables import TimetableSource, open_timetable

# Two feeds share a band with probability 0.999 at similarity 0.7, and below 0.01 at 0.3.
_BANDS = 128
_BINS_PER_BAND = 8
# A sketch of 2**11 hashes takes 16 kB and estimates similarity to within about 0.01.
_LOG_SKETCH_SIZE = 11


def similar_feeds(
    spark: SparkSession, source: TimetableSource, min_similarity: float = 0.6
) -> DataFrame:
    """Find near-duplicate feeds within and across publishers, with their Jaccard similarity.

    Identical feeds are always found. Recall starts to drop below a similarity of about 0.65.
    """
    items = (
        open_timetable(spark, source)
        .cleaned("stop_times")
        .filter("stop_id IS NOT NULL AND departure_time IS NOT NULL")
        .selectExpr("feed_id AS set_id", "xxhash64(stop_id, departure_time) AS item")
    )
    sketch_agg = expr(f"theta_sketch_agg(item, {_LOG_SKETCH_SIZE}) AS sketch")
    sketches = items.groupBy("set_id").agg(sketch_agg)
    lsh_buckets, sketches = materialize_together(with_lsh_buckets(items), sketches)
    id_mapping = materialize(_with_verified_canonical_ids(lsh_buckets, sketches))

    # Deduplicate identical feeds first, so that many copies of one feed cannot skew a bucket.
    canonical_buckets = lsh_buckets.join(
        id_mapping.filter("set_id = original"), "set_id", "semi"
    )
    scored_pairs = _estimate_similarity(candidate_pairs(canonical_buckets), sketches)
    self_pairs = id_mapping.filter("set_id != original").selectExpr(
        "original", "original AS same", "1D"
    )
    matches = scored_pairs.filter(col("similarity") >= min_similarity).union(
        self_pairs.distinct()
    )
    return expand_duplicate_pairs(materialize(matches), id_mapping).toDF(
        "feed_id_a", "feed_id_b", "similarity"
    )


def with_lsh_buckets(items: DataFrame) -> DataFrame:
    """Compute the LSH band ``buckets`` of each ``set_id`` from its hashed ``item`` values."""
    return (
        items.groupBy("set_id", pmod("item", _BANDS * _BINS_PER_BAND))
        .agg(F.min("item").alias("item"))
        .groupBy("set_id")
        .agg(collect_list("item").alias("items"))
        .mapInArrow(
            partial(band_buckets, n_bands=_BANDS, bins_per_band=_BINS_PER_BAND),
            "set_id string, buckets array<long>",
        )
    )


def candidate_pairs(lsh_buckets: DataFrame) -> DataFrame:
    """Return the pairs of sets that share at least one of their ``buckets``."""
    left, right = (
        lsh_buckets.selectExpr(
            f"set_id AS original_{side}", "explode(buckets) AS bucket"
        )
        for side in "ab"
    )
    pairs = salted_join(left, right, ["bucket"], expr("original_a < original_b"))
    return pairs.drop("bucket").distinct()


def _with_verified_canonical_ids(
    lsh_buckets: DataFrame, sketches: DataFrame
) -> DataFrame:
    """Map each set to its canonical ID, ``original``.

    This is the smallest ID with the same signature if their estimated similarity is 1, and the
    set's own ID otherwise.
    """
    signatures = lsh_buckets.selectExpr("set_id", "xxhash64(buckets) AS signature")
    candidates = with_canonical_ids(signatures, ["signature"])
    pairs = candidates.filter("set_id != original").select("original", "set_id")
    duplicates = _estimate_similarity(
        pairs.toDF("original_a", "original_b"), sketches
    ).filter("similarity = 1")
    matched = lsh_buckets.join(duplicates, expr("set_id = original_b"), "left")
    return matched.selectExpr("set_id", "coalesce(original_a, set_id) AS original")


def _estimate_similarity(pairs: DataFrame, sketches: DataFrame) -> DataFrame:
    for side in "ab":
        pairs = pairs.join(sketches.toDF(f"original_{side}", side), f"original_{side}")
    intersection_size = "theta_sketch_estimate(theta_intersection(a, b))"
    union_size = f"theta_sketch_estimate(theta_union(a, b, {_LOG_SKETCH_SIZE + 2}))"
    similarity = f"least(1, {intersection_size} / {union_size}) AS similarity"
    return pairs.selectExpr("original_a", "original_b", similarity)
