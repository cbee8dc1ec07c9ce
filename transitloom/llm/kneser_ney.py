"""Interpolated modified Kneser-Ney language models, with multiple models stored in one table.

Estimation follows Chen and Goodman, "An Empirical Study of Smoothing Techniques for Language
Modeling" (1998). Parameters are stored so that scoring needs no backoff lookups: an n-gram's
``weight`` is the gain in its last word's log probability over the lower-order n-gram, plus its log
backoff weight as a context. The log probability of a text is then the sum of the weights of all its
known n-grams plus one ``floor`` per token, so each shard can compute its partial sum independently.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, expr, lit, try_divide, when

from transitloom.llm.sharding import sum_weights
from transitloom.llm.tasks.ngrams import model_keys, training_grams
from transitloom.operators.joins import SkewAwareLookup, union_all
from transitloom.storage.scratch import materialize, release, short_lived_scratch


@dataclass(frozen=True)
class KneserNeyModel:
    """One or more trained Kneser-Ney language models.

    Attributes:
        weights: The ``key``, ``count`` and ``weight`` of every n-gram in every model.
        floors: Each ``model`` with its ``floor``, the log10 probability of an unknown word.
    """

    order: int
    weights: DataFrame
    floors: DataFrame

    def score(self, texts: DataFrame) -> DataFrame:
        """Replace ``text`` with ``n_tokens`` and ``log10_probability`` under the row's ``model``.

        The probability is null if the model had no training text. A word repeated three or more
        times in a row is treated as unknown from the third occurrence on.
        """
        sums = sum_weights(
            texts, self.weights, ["weight"], partial(model_keys, order=self.order)
        )
        return (
            SkewAwareLookup(self.floors, "model")
            .join(sums, "left")
            .withColumn("log10_probability", expr("weight + n_tokens * floor"))
            .drop("weight", "floor")
        )


def train(
    texts: DataFrame, order: int = 3, vocabulary_size: int = 10**8
) -> KneserNeyModel:
    """Train one model on the ``text`` of each distinct value of the ``model`` column (long).

    Args:
        vocabulary_size: Number of possible words, over which the probability mass reserved for
            unknown words is spread. Must be at least the number of distinct tokens in any model.
    """
    with short_lived_scratch(texts.sparkSession) as persist:
        counts = materialize(_adjusted_counts(texts, order))
        discounts = SkewAwareLookup(
            materialize(_estimate_discounts(counts)), "model", "n"
        )
        discounted = discounts.join(counts).select(
            *counts.columns, expr("discounts[int(least(count, 3)) - 1] AS discount")
        )
        contexts = materialize(
            discounted.groupBy("context", "n").agg(
                F.sum("count").alias("total"),
                expr("sum(discount) / sum(count) AS passed_down"),
            )
        )
        terms = materialize(
            discounted.join(contexts, ["context", "n"]).selectExpr(
                "n",
                "key",
                "shorter",
                "count",
                "(count - discount) / total AS own",
                "passed_down",
            )
        )
        release(counts)
        backoff_weights = contexts.filter("n > 1").selectExpr(
            "context AS key", "total AS count", "log10(passed_down) AS weight"
        )
        weights = (
            union_all(
                [
                    backoff_weights,
                    *_compute_backoff_gains(terms, order, vocabulary_size),
                ]
            )
            .groupBy("key")
            .agg(F.max("count").alias("count"), F.sum("weight").alias("weight"))
        )
        floors = contexts.filter("n = 1").selectExpr(
            "context AS model", f"log10(passed_down / {vocabulary_size}) AS floor"
        )
        return KneserNeyModel(order, persist(weights), persist(floors))


def _adjusted_counts(texts: DataFrame, order: int) -> DataFrame:
    """Return raw counts for the highest order and continuation counts for lower orders.

    An n-gram's continuation count is the number of distinct words that precede it.
    """
    cols = [
        "model",
        *(f"{kind}_{n}" for n in range(1, order + 1) for kind in ("gram", "context")),
    ]
    ngrams = texts.select("model", "text").mapInArrow(
        partial(training_grams, order=order), ", ".join(f"{name} long" for name in cols)
    )
    counts_by_order = []
    for n in range(order, 0, -1):
        ngrams = ngrams.groupBy(*cols[: 2 * n + 1]).count()
        lower_order_col = f"gram_{n - 1}" if n > 1 else "model"
        aliases = (
            f"gram_{n} AS key",
            f"context_{n} AS context",
            f"{lower_order_col} AS shorter",
        )
        counts_by_order.append(
            ngrams.selectExpr("model", f"{n} AS n", *aliases, "count")
        )
    return union_all(counts_by_order)


def _estimate_discounts(counts: DataFrame) -> DataFrame:
    """Estimate the discounts for counts of 1, 2 and 3+, per model and order.

    Falls back to half the count when the data is too sparse for a valid estimate.
    """
    count_of_counts = {k: count_if(col("count") == k) for k in (1, 2, 3, 4)}
    ratio = try_divide(count_of_counts[1], count_of_counts[1] + 2 * count_of_counts[2])
    estimates = {
        k: k - (k + 1) * ratio * try_divide(count_of_counts[k + 1], count_of_counts[k])
        for k in (1, 2, 3)
    }
    discounts = (
        when((estimate > 0) & (estimate < k), estimate).otherwise(k / 2)
        for k, estimate in estimates.items()
    )
    return counts.groupBy("model", "n").agg(array(*discounts).alias("discounts"))


def _compute_backoff_gains(
    terms: DataFrame, order: int, vocabulary_size: int
) -> list[DataFrame]:
    """Return each n-gram's log10 probability gain over backing off, one DataFrame per order."""
    order_terms = terms.filter("n = 1").withColumn("lower", lit(1 / vocabulary_size))
    terms_by_order = [order_terms]
    for n in range(2, order + 1):
        lower_probs = order_terms.selectExpr(
            "key AS shorter", "own + passed_down * lower AS lower"
        )
        order_terms = terms.filter(f"n = {n}").join(lower_probs, "shorter")
        terms_by_order.append(order_terms)
    gain_expr = "log10(1 + own / (passed_down * lower)) AS weight"
    return [df.selectExpr("key", "count", gain_expr) for df in terms_by_order]
