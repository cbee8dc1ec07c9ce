"""Score texts with a full-corpus n-gram model stored in a log-frequency Bloom filter."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial
from itertools import batched

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    expr,
    inline,
    lit,
    octet_length,
)

from transitloom.llm.sharding import query_shards, transform_text_column, sum_weights
from transitloom.llm.tasks import bloom
from transitloom.llm.tasks.arrays import lengths_to_offsets, unpack
from transitloom.llm.tasks.bloom import BloomConfig
from transitloom.llm.tasks.ngrams import unigram_keys
from transitloom.session import rows_per_task
from transitloom.storage.scratch import materialize

# For task sizing: a packed n-gram is far cheaper than a row and covers several bytes of text.
_TEXT_BYTES_PER_ROW = 32
# The filter is collected and broadcast sequentially, in chunks of about this size.
_VOLUME_BYTES = 8 * 2**20


@dataclass(frozen=True)
class BloomModel:
    """A trained n-gram language model backed by a sharded Bloom filter.

    Text is split on ASCII whitespace, A-Z is lowercased and an end token is appended, so a null or
    empty text has one token. Scoring returns every row, including duplicates. Other columns are
    passed through and should be few and small; any that share a result's name are overwritten.

    Attributes:
        pages: One row per n-gram ``shard``, with the ``bits`` of its filter page and its
            ``unigrams`` with their exact ``counts``.
        n_tokens: Number of training tokens.
        n_types: Number of distinct training tokens.
        n_bytes: Total size of the filter.
    """

    settings: BloomConfig
    pages: DataFrame
    n_shards: int
    n_tokens: int
    n_types: int
    n_bytes: int

    def score(self, texts: DataFrame, broadcast_bytes: int = 128 * 2**20) -> DataFrame:
        """Replace ``text`` with ``score``, its log10 probability under the model.

        Args:
            broadcast_bytes: A filter up to this size is broadcast, which avoids a shuffle. A larger
                one stays distributed, and lookups are shuffled to its shards. Both strategies give
                the same scores.
        """
        can_broadcast = self.n_bytes <= broadcast_bytes
        return transform_text_column(
            texts, ["score"], self._by_broadcast if can_broadcast else self._by_join
        )

    def baseline(self, texts: DataFrame) -> DataFrame:
        """Replace ``text`` with ``n_tokens``, ``n_known`` (tokens in vocabulary) and ``base_score``.

        The base score is the log10 probability under a unigram model with exact counts and add-one
        smoothing, i.e. the model's score without context or count quantisation.
        """
        vocabulary = self.pages.select(
            inline(arrays_zip("unigrams", "counts"))
        ).selectExpr(
            "unigrams AS key",
            "counts AS count",
            "1 AS n_known",
            "log10(counts + 1) AS base_score",
        )
        weight_cols = ["n_known", "base_score"]
        sum_unigram_weights = partial(
            sum_weights, table=vocabulary, weights=weight_cols, keys_of=unigram_keys
        )
        sums = transform_text_column(
            texts, ["n_tokens", *weight_cols], sum_unigram_weights
        )
        base_score = col("base_score") - col("n_tokens") * math.log10(self._mass)
        return sums.withColumns(
            {"n_known": expr("bigint(n_known)"), "base_score": base_score}
        )

    @property
    def _mass(self) -> int:
        """The add-one smoothing denominator, including one count for the unknown token."""
        return self.n_tokens + self.n_types + 1

    def _by_broadcast(self, texts: DataFrame) -> DataFrame:
        n_chunks = self.n_bytes // _VOLUME_BYTES + 1
        broadcast_chunks = {
            shard_ids[0]: texts.sparkSession.sparkContext.broadcast(
                self._volume(shard_ids)
            )
            for shard_ids in batched(
                range(self.n_shards), math.ceil(self.n_shards / n_chunks)
            )
        }
        score_partition = partial(
            bloom.score_texts,
            volumes=broadcast_chunks,
            n_shards=self.n_shards,
            settings=self.settings,
            mass=self._mass,
        )
        return texts.mapInArrow(
            score_partition, texts.drop("text").schema.add("score", "double")
        )

    def _by_join(self, texts: DataFrame) -> DataFrame:
        settings, denominator = self.settings, self._mass
        build_requests = partial(
            bloom.ask_levels, order=settings.order, n_shards=self.n_shards
        )
        handle_requests = partial(bloom.answer_levels, settings=settings)
        responses = query_shards(
            texts,
            self.pages.select("shard", "bits"),
            self.n_shards,
            build_requests,
            handle_requests,
        )
        return responses.groupBy("block").applyInArrow(
            lambda block_responses: bloom.score_responses(
                block_responses, settings, denominator
            ),
            texts.drop("text").schema.add("score", "double"),
        )

    def _volume(self, shard_ids: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
        """Collect the bits and page offsets for a range of shards, treating all others as empty."""
        chunk_pages = self.pages.filter(
            col("shard").between(shard_ids[0], shard_ids[-1])
        )
        pages = (
            chunk_pages.select("shard", "n_words", "bits").toArrow().sort_by("shard")
        )
        page_sizes = np.zeros(self.n_shards, np.int64)
        page_sizes[pages["shard"].to_numpy()] = pages["n_words"].to_numpy()
        return unpack(pages["bits"], np.uint64), lengths_to_offsets(page_sizes)


def train(docs: DataFrame, settings: BloomConfig = BloomConfig()) -> BloomModel:
    """Count all n-grams in ``text`` exactly and store the quantised counts in a Bloom filter.

    Nothing is pruned. The filter grows with the corpus, so its false positive rate stays constant.
    With no training text, all tokens are unknown and every text has probability 1.
    """
    texts = docs.select("text")
    total_bytes = F.sum(coalesce(octet_length("text"), lit(0)) + 2)
    equivalent_rows = (
        (texts.agg(total_bytes).first()[0] or 1) * settings.order / _TEXT_BYTES_PER_ROW
    )
    n_shards = math.ceil(equivalent_rows / rows_per_task(docs.sparkSession))
    count_ngrams = partial(bloom.count_grams, order=settings.order, n_shards=n_shards)
    counts_by_shard = texts.mapInArrow(count_ngrams, bloom.COUNTS_SCHEMA).groupBy(
        "shard"
    )
    pages = materialize(
        counts_by_shard.applyInArrow(
            lambda counts: bloom.build_filter_page(counts, settings), bloom.PAGES_SCHEMA
        )
    )
    totals = pages.selectExpr(
        "sum(aggregate(counts, 0L, (total, count) -> total + count))",
        "sum(size(counts))",
        "sum(n_words) * 8",
    ).first()
    return BloomModel(settings, pages, n_shards, *(total or 0 for total in totals))
