"""Mix sources by temperature sampling and allocate a token budget in shuffled blocks, without UDFs.

A source with a fraction ``p`` of all tokens gets a weight proportional to ``p ** exponent``. An
exponent of 1 preserves the natural distribution, and 0 weights all sources equally.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    expr,
    floor,
    least,
    lit,
    pmod,
    regexp_count,
    shiftright,
    struct,
    xxhash64,
)

from transitloom.llm.corpus import ASCII_WHITESPACE
from transitloom.operators.joins import SkewAwareLookup, broadcast_if_small
from transitloom.storage.scratch import materialize, short_lived_scratch

# Each aggregation pass evaluates every midpoint reachable within this many bisection steps.
_BISECTIONS_PER_PASS = 4
_N_PASSES = 5
_BUCKET_BITS = 10


@dataclass(frozen=True)
class MixtureConfig:
    """Configuration for mixing sources.

    Attributes:
        entropy: Minimum entropy of the source weights, as a fraction of the entropy of uniform
            weights. The distribution is flattened only as far as needed to reach it.
        max_epochs: Maximum number of passes over a source. Takes precedence over ``entropy``.
        budget: Number of tokens to allocate. Defaults to the corpus size and is capped at what the
            corpus can supply within ``max_epochs``.
        block_tokens: Mean number of tokens per block. Blocks are the unit of shuffling.
    """

    entropy: float = 0.999
    max_epochs: float = 4.0
    budget: int | None = None
    block_tokens: int = 2**16
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 <= self.entropy <= 1:
            raise ValueError("The entropy is a fraction between 0 and 1.")
        if self.max_epochs <= 0 or self.block_tokens <= 0 or (self.budget or 0) < 0:
            raise ValueError(
                "Epochs and blocks must be positive, and the budget not negative."
            )


class _ExponentMetrics(NamedTuple):
    """Metrics for a candidate exponent.

    ``boost`` is the smallest source's upsampling factor: its weight divided by its token share.
    """

    entropy: float
    boost: float


def mix_sources(docs: DataFrame, config: MixtureConfig = MixtureConfig()) -> DataFrame:
    """Return one row per sampled document occurrence, with the ``doc`` struct and its position.

    Each source is hash-partitioned into blocks, which are reshuffled every ``epoch`` and read until
    the next document would exceed the source's quota. Sample counts within a source therefore
    differ by at most one, and each source falls short of its quota by less than one document.
    Sorting by ``position`` interleaves the blocks of all sources according to their ``weight``.
    The output also includes the selected ``exponent``, ``block`` and ``n_tokens``.

    Tokens are whitespace-delimited words. Null texts and texts without tokens are dropped. A null
    source is treated as its own source. Rows with the same source, id and text are all counted and
    are included or excluded together. The result is independent of partitioning and other columns.

    Args:
        docs: DataFrame with ``doc_id``, ``text``, ``source`` and any other columns.
    """
    keyed_docs = docs.select(
        struct("*").alias("doc"),
        struct("source").alias("origin"),
        xxhash64("doc_id", "text", lit(config.seed)).alias("draw"),
        regexp_count("text", lit(f"[^{ASCII_WHITESPACE}]+"))
        .cast("long")
        .alias("n_tokens"),
    ).filter(col("doc.text").rlike(f"[^{ASCII_WHITESPACE}]"))
    with short_lived_scratch(docs.sparkSession) as persist:
        doc_sizes = materialize(
            keyed_docs.groupBy("origin", "draw").agg(
                F.sum("n_tokens").alias("n_tokens")
            )
        )
        source_sizes = materialize(
            doc_sizes.groupBy("origin").agg(F.sum("n_tokens").alias("available"))
        )
        sources = SkewAwareLookup(
            persist(compute_source_weights(source_sizes, config)), "origin"
        )
        schedule = broadcast_if_small(
            persist(
                _schedule_blocks(
                    _assign_blocks(doc_sizes, sources, config), config.seed
                )
            )
        )
    return (
        _assign_blocks(keyed_docs, sources, config)
        .join(schedule, ["origin", "block"])
        .filter("draw <= last_draw")
        .select("doc", "n_tokens", "exponent", "weight", "epoch", "block", "position")
    )


def compute_source_weights(source_sizes: DataFrame, config: MixtureConfig) -> DataFrame:
    """Add the ``exponent``, ``weight`` and token ``quota`` to each source.

    Sources are never collected to the driver, so this scales to one source per web host.

    Args:
        source_sizes: One row per source, with a positive token count in ``available``.
    """
    total_tokens = source_sizes.agg(F.sum("available")).first()[0] or 0
    requested_tokens = total_tokens if config.budget is None else config.budget
    budget = min(requested_tokens, math.floor(config.max_epochs * total_tokens))

    def exceeds_max_epochs(metrics: _ExponentMetrics) -> bool:
        return metrics.boost * budget / total_tokens > config.max_epochs

    def reaches_limit(metrics: _ExponentMetrics) -> bool:
        return metrics.entropy >= config.entropy or exceeds_max_epochs(metrics)

    exponent = 1.0
    if total_tokens and not reaches_limit(*_evaluate_exponents(source_sizes, [1.0])):
        low, high = _bisect_exponent(source_sizes, reaches_limit)
        exponent = (
            high
            if exceeds_max_epochs(*_evaluate_exponents(source_sizes, [low]))
            else low
        )
    raw_weight = F.pow("available", exponent)
    weight = raw_weight / (source_sizes.agg(F.sum(raw_weight)).first()[0] or 1)
    # The epsilon stops floating-point error from flooring an integer quota one token too low.
    quota = least(weight * budget * (1 + 1e-14), col("available") * config.max_epochs)
    return source_sizes.withColumns(
        {"exponent": lit(exponent), "weight": weight, "quota": floor(quota)}
    )


def _bisect_exponent(
    source_sizes: DataFrame, predicate: Callable[[_ExponentMetrics], bool]
) -> tuple[float, float]:
    """Return the two exponents that bracket the point where ``predicate`` becomes false."""
    low, width, n_steps = 0.0, 1.0, 2**_BISECTIONS_PER_PASS
    for _ in range(_N_PASSES):
        width /= n_steps
        metrics = _evaluate_exponents(
            source_sizes, [low + i * width for i in range(1, n_steps)]
        )
        low += width * sum(map(predicate, metrics))
    return low, low + width


def _evaluate_exponents(
    source_sizes: DataFrame, exponents: list[float]
) -> list[_ExponentMetrics]:
    weight = "pow(available, exponent)"
    entropy = f"ln(sum({weight})) - sum({weight} * ln({weight})) / sum({weight})"
    metrics = (
        source_sizes.select("available", explode(lit(exponents)).alias("exponent"))
        .groupBy("exponent")
        .agg(
            expr(f"coalesce(try_divide({entropy}, ln(count(*))), 1) AS entropy"),
            expr(
                f"min({weight}) / sum({weight}) * sum(available) / min(available) AS boost"
            ),
        )
    )
    return [_ExponentMetrics(row.entropy, row.boost) for row in metrics.collect()]


def _assign_blocks(
    df: DataFrame, sources: SkewAwareLookup, config: MixtureConfig
) -> DataFrame:
    n_blocks = ceil(col("available") / config.block_tokens)
    return sources.join(df).withColumn("block", pmod("draw", n_blocks))


def _schedule_blocks(doc_sizes: DataFrame, seed: int) -> DataFrame:
    """Return one row per scheduled block and epoch, with its ``position`` and ``last_draw``.

    ``last_draw`` is the largest document hash in the block that fits within the source's quota.
    """
    block_epochs = (
        doc_sizes.filter("quota > 0")
        .groupBy("origin", "available", "quota", "block")
        .agg(F.sum("n_tokens").alias("size"), F.max("draw").alias("last_draw"))
        .withColumn(
            "epoch", expr("explode(sequence(0, int((quota - 1) div available)))")
        )
        .withColumn("turn", xxhash64("origin", "epoch", "block", lit(seed)))
    )
    scheduled = materialize(
        _with_token_offsets(block_epochs)
        .withColumn("room", expr("quota - epoch * available - before"))
        .filter("room > 0")
        .withColumn("position", expr("1 - (room - least(size, room) / 2) / quota"))
    )
    block_keys = ["origin", "block", "epoch", "position"]
    over_quota = broadcast_if_small(
        scheduled.filter("size > room").select(*block_keys, "room")
    )
    block_window = Window.partitionBy(*block_keys).orderBy("draw")
    truncated = (
        doc_sizes.join(over_quota, ["origin", "block"])
        .withColumn("used", F.sum("n_tokens").over(block_window))
        .filter("used <= room")
        .groupBy(*block_keys)
        .agg(F.max("draw").alias("last_draw"))
    )
    return (
        scheduled.filter("size <= room")
        .select(*block_keys, "last_draw")
        .unionByName(truncated)
    )


def _with_token_offsets(block_epochs: DataFrame) -> DataFrame:
    """Add ``before``, the number of tokens that precede each block in its epoch.

    Uses a two-level prefix sum over range buckets (``rack``), so no single task has to process all
    the blocks of a source.
    """
    bucket_keys = ["origin", "epoch", "rack"]
    bucketed = block_epochs.withColumn("rack", shiftright("turn", 64 - _BUCKET_BITS))

    def sum_preceding(window: Window) -> Column:
        return F.sum("size").over(window) - col("size")

    bucket_offsets = (
        bucketed.groupBy(*bucket_keys)
        .agg(F.sum("size").alias("size"))
        .select(
            *bucket_keys,
            sum_preceding(Window.partitionBy("origin", "epoch").orderBy("rack")).alias(
                "base"
            ),
        )
    )
    offset = sum_preceding(Window.partitionBy(*bucket_keys).orderBy("turn", "block"))
    return bucketed.join(bucket_offsets, bucket_keys).withColumn(
        "before", col("base") + offset
    )
