"""Streaming exact deduplication of documents, ignoring whitespace, over an unbounded file source.

Streaming state is stored in RocksDB with no TTL. For each digest it holds an *anchor*: the id and
locator (file path and row index) of the first document seen with that digest. Texts are never
stored in state. When a digest repeats, both texts are fetched by locator and compared in full, so a
hash collision cannot cause a document to be dropped.

Each micro-batch upserts its documents into a ledger table, which can be queried at any time for the
documents to keep. Input files must not be modified or moved once read, because the locators
reference them.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    current_timestamp,
    explode,
    expr,
    length,
    lit,
    replace,
    sha2,
    struct,
)
from pyspark.sql.streaming import StreamingQuery

from transitloom.llm.corpus import ASCII_WHITESPACE, select_kept_documents, row_key
from transitloom.operators.joins import broadcast_if_small, salted_join
from transitloom.session import default_settings
from transitloom.storage.scratch import materialize, scratch_path, short_lived_scratch
from transitloom.storage.store import Store
from transitloom.streaming.runner import read_file_stream, start_query
from transitloom.streaming.upserts import UpsertTable

_SCHEMA = "doc_id long, text string"
_LEDGER = UpsertTable("ledger", ["locator"])
# Text lookups prune by file path for up to this many files. Above that, all files are scanned.
_MAX_EXPLICIT_FILES = 10_000


def sha256(text: Column) -> Column:
    """Return the SHA-256 digest of the text's UTF-8 bytes as lowercase hex."""
    return sha2(text, 256)


def start_deduplication_stream(
    spark: SparkSession,
    inbox: str,
    store: Store,
    interval: str | None = None,
    digest: Callable[[Column], Column] = sha256,
) -> StreamingQuery:
    """Start the deduplication query, resuming from the checkpoint in the store.

    Args:
        inbox: Directory or glob of Parquet files with ``doc_id`` (long) and ``text`` columns.
        interval: Trigger interval. If omitted, the query processes the available files and stops.
        digest: Hash function for the state key. It must not change for a given store. A weak hash
            affects performance but not correctness.
    """
    incoming_docs = read_file_stream(spark, inbox, _SCHEMA).select(
        digest(_normalised_text()).alias("digest"),
        _row_locator().alias("locator"),
        row_key().alias("row_key"),
        coalesce(length("text"), lit(0)).alias("n_chars"),
    )
    # In a stream this is the batch timestamp, so a replayed batch selects the same anchors.
    timestamped_docs = incoming_docs.withColumn("seen_at", current_timestamp())
    first_seen = F.min(struct("seen_at", "row_key.doc_id", "locator"))
    anchors = timestamped_docs.groupBy("digest").agg(first_seen.alias("anchor"))
    changes = incoming_docs.unionByName(anchors, allowMissingColumns=True)
    state_store_conf = {
        "spark.sql.streaming.stateStore.unloadOnCommit": str(interval is None)
    }
    with default_settings(spark, state_store_conf):
        return start_query(
            changes, store, partial(_process_batch, inbox, store), interval
        )


def read_dedup_decisions(store: Store) -> DataFrame:
    """Return the keep/drop decision for every document ingested so far, including duplicates.

    Texts are duplicates if they are identical after removing all ASCII whitespace; null is treated
    as empty. Each duplicate group keeps the row with the most code points, breaking ties by
    smallest id, nulls last. Among identical rows, exactly one is marked ``kept``.

    Returns:
        ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``digest``, ``row_key`` and ``locator``.
    """
    entries = materialize(_LEDGER.read(store)).withColumn(
        "content", struct("digest", "variant")
    )
    sort_key = expr("struct(-n_chars, row_key.doc_id IS NULL, row_key.doc_id, locator)")
    groups = entries.groupBy("content").agg(
        F.min(sort_key).alias("keeper"), count("*").alias("group_size")
    )
    return salted_join(entries, groups, ["content"]).select(
        "row_key.doc_id",
        col("keeper.doc_id").alias("keep_id"),
        "group_size",
        expr("locator = keeper.locator AS kept"),
        "digest",
        "row_key",
        "locator",
    )


def find_exact_duplicates(spark: SparkSession, inbox: str) -> DataFrame:
    """Process the files in ``inbox`` with fresh state and return ``read_dedup_decisions``."""
    with short_lived_scratch(spark) as persist:
        store = Store(spark, scratch_path(spark))
        start_deduplication_stream(spark, inbox, store).awaitTermination()
        return persist(read_dedup_decisions(store))


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows that ``read_dedup_decisions`` marks as kept, with all their columns."""
    spark = docs.sparkSession
    with short_lived_scratch(spark) as persist:
        inbox = scratch_path(spark)
        docs.select(col("doc_id").cast("long"), "text").write.parquet(inbox)
        decisions = persist(
            find_exact_duplicates(spark, inbox).select("row_key", "kept")
        )
    return select_kept_documents(docs, decisions)


def _process_batch(inbox: str, store: Store, changes: DataFrame) -> None:
    """Verify digest matches against their anchors and upsert the batch into the ledger."""
    changes = materialize(changes)
    incoming_docs = changes.filter("anchor IS NULL").drop("anchor")
    anchors = changes.filter("anchor IS NOT NULL").selectExpr(
        "digest", "anchor.locator AS anchor"
    )
    digest_matches = materialize(
        salted_join(incoming_docs.select("digest", "locator"), anchors, ["digest"])
        .filter("locator != anchor")
        .select("locator", "anchor")
    )
    collisions = broadcast_if_small(
        materialize(_find_hash_collisions(inbox, digest_matches))
    )
    _LEDGER.upsert(store, incoming_docs.join(collisions, "locator", "left"))


def _find_hash_collisions(inbox: str, digest_matches: DataFrame) -> DataFrame:
    """Return the matches whose normalised text (``variant``) differs from their anchor's."""
    locators = digest_matches.select(
        explode(array("locator", "anchor")).alias("locator")
    )
    texts = materialize(_fetch_normalised_texts(inbox, locators))
    anchor_texts = texts.selectExpr("locator AS anchor", "variant AS original")
    text_pairs = salted_join(digest_matches, anchor_texts, ["anchor"]).join(
        texts, "locator"
    )
    return text_pairs.filter("variant != original").select("locator", "variant")


def _fetch_normalised_texts(inbox: str, locators: DataFrame) -> DataFrame:
    """Read the normalised text at each ``locator`` into a ``variant`` column."""
    docs = locators.sparkSession.read.schema(_SCHEMA).parquet(inbox)
    files = locators.select("locator.file").distinct().take(_MAX_EXPLICIT_FILES + 1)
    if len(files) <= _MAX_EXPLICIT_FILES:
        docs = docs.filter(col("_metadata.file_path").isin([row.file for row in files]))
    return (
        docs.select(_row_locator().alias("locator"), "text")
        .join(broadcast_if_small(locators.distinct()), "locator", "semi")
        .select("locator", _normalised_text().alias("variant"))
    )


def _row_locator() -> Column:
    return expr("struct(_metadata.file_path AS file, _metadata.row_index AS row)")


def _normalised_text() -> Column:
    """Remove all ASCII whitespace from ``text``, treating null as empty.

    Literal replacements operate on bytes and are several times faster than a single regex.
    """
    text = coalesce("text", lit(""))
    return reduce(lambda acc, char: replace(acc, lit(char)), ASCII_WHITESPACE, text)
