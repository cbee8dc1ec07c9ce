"""Join the n-grams of a corpus with a lookup table that may be far too large to broadcast.

Exploding to one row per word would multiply the data size. Instead, texts are processed in blocks,
and each block sends one packed *request* to each shard of the table. The responses are regrouped
with the block's *header*, which holds its few small passthrough columns. The texts themselves are
read once and never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, pmod, struct
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from transitloom.llm.tasks import questions
from transitloom.llm.tasks.memory import release_memory
from transitloom.llm.tasks.questions import (
    CACHE_BITS,
    BLOOM_FILTER_BITS,
    BLOOM_FILTER_SHIFTS,
    KeyExtractor,
)
from transitloom.session import rows_per_task

# Shards are replicated to keep about this many text partitions per replica, which bounds the
# request volume per task.
_PARTITIONS_PER_SHARD = 2
# Only cache keys whose expected count exceeds both 1 and this fraction of the total count.
_MIN_CACHED_FREQUENCY = 2**-23


def transform_text_column(
    texts: DataFrame,
    result_cols: Sequence[str],
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Replace ``text`` with result columns, temporarily aliasing the others to avoid collisions."""
    texts = texts.drop(*result_cols)
    safe_names = (
        name if name == "text" else f"column_{i}"
        for i, name in enumerate(texts.columns)
    )
    return transform(texts.toDF(*safe_names)).toDF(
        *texts.drop("text").columns, *result_cols
    )


def query_shards(
    texts: DataFrame,
    shards: DataFrame,
    n_shards: int,
    build_requests: Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    handle_requests: Callable[[pa.Table, pa.Table], pa.Table],
) -> DataFrame:
    """Route each block's lookup requests to the shards. Callers group the responses by ``block``.

    Args:
        shards: Rows with a ``shard`` number.
        build_requests: Builds the requests for one partition of texts.
        handle_requests: Returns the responses to a group of requests, given their shard's rows.
    """
    n_replicas = (
        math.ceil(texts.rdd.getNumPartitions() / (n_shards * _PARTITIONS_PER_SHARD))
        or 1
    )
    requests = texts.mapInArrow(build_requests, questions.REQUEST_SCHEMA).withColumn(
        "copy", pmod("block", n_replicas)
    )
    shard_replicas = shards.withColumn(
        "copy", expr(f"explode(sequence(0L, {n_replicas - 1}L))")
    )
    cogrouped = requests.groupBy("shard", "copy").cogroup(
        shard_replicas.groupBy("shard", "copy")
    )
    return cogrouped.applyInArrow(handle_requests, questions.RESPONSE_SCHEMA)


def sum_weights(
    texts: DataFrame, table: DataFrame, weights: Sequence[str], keys_of: KeyExtractor
) -> DataFrame:
    """Sum the weights of all keys in each text. Keys missing from the table contribute zero.

    Two fixed-size structures are broadcast as optimisations that don't affect the result. A cache
    resolves hot keys map-side to prevent shard skew, and a Bloom filter skips most missing keys.

    Args:
        texts: ``text`` and a few small passthrough columns.
        table: A unique ``key``, its expected frequency as ``count``, and the weight columns. It is
            scanned several times.
        keys_of: Extracts the lookup keys from a block.

    Returns:
        The columns of ``texts`` except ``text``, followed by ``n_tokens`` and the weight sums.
    """
    spark = texts.sparkSession
    table = table.select(
        "key", "count", array(*weights).cast("array<double>").alias("weights")
    )
    n_keys, total_count = table.agg(count("*"), F.sum("count")).first()
    n_shards = math.ceil(n_keys / rows_per_task(spark)) or 1
    hot_keys = table.filter(
        col("count") > max(1, (total_count or 0) * _MIN_CACHED_FREQUENCY)
    )
    sc = spark.sparkContext
    cache_and_filter = sc.broadcast(
        (
            *_build_hot_key_cache(hot_keys, len(weights)),
            _build_bloom_filter(table, n_keys),
        )
    )
    release_memory()
    shards = table.drop("count").mapInArrow(
        partial(questions.pack_weights, n_shards=n_shards),
        "shard int, keys binary, weights binary",
    )
    build_requests = partial(
        questions.ask_weights,
        keys_of=keys_of,
        summaries=cache_and_filter,
        n_shards=n_shards,
    )
    handle_requests = partial(questions.answer_weights, n_weights=len(weights))
    sum_fields = [StructField(name, DoubleType()) for name in weights]
    output_fields = [
        *texts.drop("text").schema,
        StructField("n_tokens", LongType()),
        *sum_fields,
    ]
    responses = query_shards(texts, shards, n_shards, build_requests, handle_requests)
    return responses.groupBy("block").applyInArrow(
        lambda block_responses: questions.merge_weights(block_responses, weights),
        StructType(output_fields),
    )


def _build_hot_key_cache(
    table: DataFrame, n_weights: int
) -> tuple[np.ndarray, np.ndarray]:
    """Build a direct-mapped cache holding the most frequent key per slot and its weights."""
    entries = (
        table.groupBy(pmod("key", 2**CACHE_BITS).alias("slot"))
        .agg(F.max(struct("count", "key", "weights")).alias("best"))
        .select("slot", "best.key", "best.weights")
        .toArrow()
    )
    # Empty slots hold a sentinel key that maps to a different slot, so they never match.
    keys = np.arange(1, 2**CACHE_BITS + 1)
    weights = np.zeros((2**CACHE_BITS, n_weights))
    slots = entries["slot"].to_numpy()
    keys[slots] = entries["key"].to_numpy()
    weights[slots] = (
        entries["weights"].combine_chunks().flatten().to_numpy().reshape(-1, n_weights)
    )
    return keys.view(np.uint64), weights


def _build_bloom_filter(table: DataFrame, n_keys: int) -> np.ndarray | None:
    """Build a Bloom filter of the keys, or return None if there are enough to saturate it."""
    if n_keys > 16 * 2**BLOOM_FILTER_BITS:
        return None
    mask_expr = " | ".join(
        f"shiftleft(1L, int(shiftright(key, {shift}) & 63))"
        for shift in BLOOM_FILTER_SHIFTS
    )
    slot = pmod("key", 2**BLOOM_FILTER_BITS).alias("slot")
    slot_masks = table.groupBy(slot).agg(expr(f"bit_or({mask_expr}) AS bits")).toArrow()
    bloom_filter = np.zeros(2**BLOOM_FILTER_BITS, np.int64)
    bloom_filter[slot_masks["slot"].to_numpy()] = slot_masks["bits"].to_numpy()
    return bloom_filter.view(np.uint64)
