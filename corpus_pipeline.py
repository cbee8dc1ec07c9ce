"""Convert a directory of raw documents into a filtered, deduplicated, balanced, tokenized corpus.

Each stage consumes the full output of the previous stage. All stages except the last preserve their
input columns, regardless of column names. Empty input produces empty output.

A stage's final pass over the texts is lazy and runs only when its result is written. A stage called
on its own therefore leaves the configs that limit this pass's memory on the session, unless they
are already set. These configs affect only memory use, never the output rows. ``run`` writes the
results itself and leaves the session config unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from transitloom.llm.corpus import (
    SMALL_BATCH_CONF,
    SMALL_READ_CONF,
    read_table,
    use_small_batches,
)
from transitloom.llm.exact_duplicates import drop_exact_duplicates
from transitloom.llm.mixing import mix_sources
from transitloom.llm.near_duplicates import drop_near_duplicates
from transitloom.llm.quality import drop_low_quality
from transitloom.llm.queries import default_tokenizer_path
from transitloom.llm.tokenizing import encode
from transitloom.session import set_defaults
from transitloom.storage.scratch import release, short_lived_scratch


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null or empty texts, and texts too dissimilar to trusted texts in the same language."""
    set_defaults(spark, SMALL_READ_CONF)
    return drop_low_quality(docs, read_table(spark, sf_dir, "labels"))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts ignoring whitespace. Keep the longest, breaking ties by lowest ID."""
    set_defaults(spark, SMALL_READ_CONF)
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest ID in each near-duplicate cluster. Texts without words are not clustered."""
    set_defaults(spark, SMALL_READ_CONF)
    return drop_near_duplicates(docs)


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones, emitting one row per sampled occurrence."""
    set_defaults(spark, SMALL_READ_CONF)
    return mix_sources(docs).select("doc.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row and verify the token IDs. A null text produces no tokens."""
    set_defaults(spark, SMALL_BATCH_CONF)
    return encode(docs, default_tokenizer_path())


STAGES = [
    ("quality", filter_quality),
    ("exact_duplicates", remove_exact_copies),
    ("near_duplicates", remove_near_copies),
    ("mixing", balance_sources),
    ("tokenizing", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result to Parquet and reading it back."""
    docs = read_table(spark, sf_dir, "documents")
    materialized_dfs: list[DataFrame] = []
    for _, stage in STAGES:
        with short_lived_scratch(spark) as materialize, use_small_batches(spark):
            docs = materialize(stage(spark, docs, sf_dir))
        release(*materialized_dfs)
        materialized_dfs = [docs]
    return docs
