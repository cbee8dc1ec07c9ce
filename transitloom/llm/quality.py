"""Filter documents by their perplexity under a language model trained on trusted text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    percentile_approx,
    pmod,
    row_number,
    sqrt,
    struct,
    xxhash64,
)

from transitloom.llm import kneser_ney
from transitloom.llm.corpus import select_kept_documents, row_key, use_small_batches
from transitloom.operators.joins import SkewAwareLookup, broadcast_if_small
from transitloom.session import num_shuffle_partitions
from transitloom.storage.scratch import materialize, short_lived_scratch

# Bounds the relative rank error at 0.1% while keeping each task's quantile sketch small.
_QUANTILE_ACCURACY = 1_000


def classify_quality(
    docs: DataFrame,
    labels: DataFrame,
    order: int = 3,
    max_trusted: int = 1000,
    quantile: float = 0.9,
    tolerance: float = 20.0,
    token_deviation: float = 3.0,
) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``n_tokens``, ``perplexity``, ``threshold`` and ``kept``.

    Each language's trusted sample is split into two folds, with one Kneser-Ney model per fold. A
    text is scored by the other fold's model, so neither it nor its duplicates leak into training.
    It is kept if its perplexity is at most a multiple of a perplexity quantile computed over all
    trusted texts in that language.

    Every input row is returned with its ``row_key``, including duplicates. Null or empty texts are
    rejected. A null language is treated as a separate language. If no trusted text is available,
    the perplexity or threshold is null and the document is kept. Other columns are ignored.

    Args:
        docs: ``doc_id``, ``text`` and ``lang``.
        labels: ``doc_id`` and ``quality``. An id is trusted if all its non-null labels are 1.
        max_trusted: Maximum number of training documents per language. Scores and quantiles are
            always computed without sampling.
        tolerance: The threshold as a multiple of the quantile. It allows for good texts that quote
            another language; junk typically has a perplexity thousands of times higher.
        token_deviation: Standard deviation of a single token's log10 probability. The mean over
            fewer tokens has a larger standard error, so short texts get a wider margin.
    """
    trusted_ids = (
        labels.groupBy("doc_id")
        .agg(expr("min(quality) = 1 AS trusted"))
        .filter("trusted")
    )
    with short_lived_scratch(docs.sparkSession) as keep_result, use_small_batches(
        docs.sparkSession
    ):
        trusted_ids = broadcast_if_small(materialize(trusted_ids))
        sample = _sample_trusted_texts(
            docs.select("doc_id", "lang", "text"), trusted_ids, max_trusted
        )
        model = kneser_ney.train(sample.select("text", _model_key(0)), order)
        texts = docs.select(row_key().alias("row_key"), "lang", "text", _model_key(1))
        scores = materialize(
            model.score(texts.select("row_key.*", "lang", "text", "model"))
            .withColumn("surprise", expr("-log10_probability / n_tokens"))
            .withColumn("language", struct("lang"))
        )
        lang_quantiles = materialize(
            scores.join(trusted_ids, "doc_id", "semi")
            .groupBy("language", "text_hash")
            .agg(F.min("surprise").alias("surprise"))
            .groupBy("language")
            .agg(
                percentile_approx("surprise", quantile, _QUANTILE_ACCURACY).alias(
                    "typical"
                )
            )
        )
        margin = token_deviation / sqrt("n_tokens")
        classified = (
            SkewAwareLookup(lang_quantiles, "language")
            .join(scores, "left")
            .select(
                "doc_id",
                "lang",
                "n_tokens",
                F.pow(10, "surprise").alias("perplexity"),
                (tolerance * F.pow(10, col("typical") + margin)).alias("threshold"),
                expr(
                    "n_tokens > 1 AND coalesce(perplexity <= threshold, true) AS kept"
                ),
                struct("doc_id", "text_hash").alias("row_key"),
            )
        )
        return keep_result(classified)


def drop_low_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the deduplicated rows that pass ``classify_quality``, with all their columns."""
    return select_kept_documents(docs, classify_quality(docs, labels))


def _model_key(fold_offset: int) -> Column:
    """Return the model key for a text's language and fold: offset 0 for its own, 1 for the other."""
    fold = pmod(F.hash("text"), 2)
    return xxhash64("lang", (fold + fold_offset) % 2).alias("model")


def _sample_trusted_texts(
    docs: DataFrame, trusted_ids: DataFrame, size: int
) -> DataFrame:
    """Sample up to ``size`` distinct trusted texts per language, shuffling only sampled texts."""
    candidates = docs.join(trusted_ids, "doc_id", "semi").selectExpr(
        "doc_id", "struct(lang) AS language"
    )
    lang_counts = SkewAwareLookup(
        materialize(candidates.groupBy("language").count()), "language"
    )
    hash_bucket = pmod(xxhash64("doc_id"), col("count"))
    rank = row_number().over(
        Window.partitionBy("language").orderBy(hash_bucket, "doc_id")
    )
    # Pre-filter so that only about 2 * size rows per language reach the window, regardless of skew.
    sampled_ids = materialize(
        lang_counts.join(candidates)
        .filter(hash_bucket < 2 * size)
        .withColumn("rank", rank)
        .filter(col("rank") <= size)
        .select("doc_id")
    )
    texts = docs.join(broadcast_if_small(sampled_ids), "doc_id", "semi").select(
        "lang", "text"
    )
    return texts.repartition(
        num_shuffle_partitions(docs.sparkSession), "text"
    ).distinct()
