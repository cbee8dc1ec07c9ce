"""Cluster near-duplicate texts using a multi-index Hamming join on b-bit MinHash signatures.

Signatures within the Hamming distance set by ``MinHashConfig`` are guaranteed to share an index
*bucket*, and every edge is verified on the full shingle sets. Only the connected components are
needed, so the full list of pairs is never enumerated:

1. Documents with identical shingle sets are collapsed into one *node*.
2. Each node is compared with the one central node it shares the most buckets with. This connects
   any number of near duplicates of a text in linear time.
3. A passage common to many documents creates oversized buckets of otherwise dissimilar nodes. Nodes
   are pruned from these buckets if they have too many unique shingles to match any other member.
4. Buckets that still span multiple components are split into *tiles* of bounded size, in which all
   remaining pairs are compared. No pair is missed, and no bucket has to fit in a single task.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    lit,
    max_by,
    monotonically_increasing_id,
)

from transitloom.llm.corpus import select_kept_documents, row_key, use_small_batches
from transitloom.llm.tasks import minhash
from transitloom.llm.tasks.minhash import MinHashConfig
from transitloom.operators.components import connected_components
from transitloom.operators.joins import broadcast_if_small
from transitloom.session import num_shuffle_partitions, rows_per_task
from transitloom.storage.scratch import materialize, short_lived_scratch

# For task sizing, roughly this many packed index entries cost as much as one row.
_ENTRIES_PER_ROW = 4
_MEMBER_COLUMNS = ["key", "node", "component"]


def find_near_duplicates(
    docs: DataFrame, scheme: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id``, ``kept`` and ``row_key`` for every row.

    Each text is represented by its set of word shingles, with ASCII letters lowercased; a text
    shorter than the shingle size forms a single shingle. Sets that meet the similarity threshold
    are connected. Each connected component is identified by its smallest document id, and that
    document is kept. Shingles are compared by their 64-bit hashes.

    Null texts and texts without words match nothing. Duplicate rows get the same result. A
    component's id is null only if all its document ids are null. Other columns are ignored.

    Args:
        docs: DataFrame with ``doc_id`` and ``text`` columns.
    """
    texts = docs.select(row_key().alias("row_key"), "text")
    with short_lived_scratch(docs.sparkSession) as persist, use_small_batches(
        docs.sparkSession
    ):
        sketches = _compute_sketches(texts, scheme)
        representatives = materialize(
            sketches.filter("n_shingles > 0")
            .groupBy("fingerprint")
            .agg(F.min("row").alias("node"))
        )
        nodes = sketches.withColumnRenamed("row", "node")
        nodes = nodes.join(
            broadcast_if_small(representatives.select("node")), "node", "semi"
        )
        components = _NodeLinker(nodes, texts, scheme).components(
            representatives.count()
        )
        fingerprint_components = representatives.join(components, "node", "left")
        members = materialize(
            sketches.join(fingerprint_components, "fingerprint", "left").selectExpr(
                "row_key", "n_shingles", "coalesce(component, node, row) AS component"
            )
        )
        labels = members.groupBy("component").agg(
            F.min("row_key.doc_id").alias("component_id")
        )
        is_kept = expr("row_key.doc_id <=> component_id AS kept")
        labelled = members.join(materialize(labels), "component")
        return persist(
            labelled.select(
                "row_key.doc_id", "n_shingles", "component_id", is_kept, "row_key"
            )
        )


def drop_near_duplicates(
    docs: DataFrame, scheme: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return each component's kept document with all its columns. Duplicate rows appear once."""
    return select_kept_documents(docs, find_near_duplicates(docs, scheme))


def _compute_sketches(texts: DataFrame, scheme: MinHashConfig) -> DataFrame:
    """Compute ``n_shingles``, ``fingerprint``, ``signature`` and a unique ``row`` id per text."""
    schema = texts.drop("text").schema.add("n_shingles", "long")
    schema = schema.add("fingerprint", "binary").add("signature", "binary")
    sketches = texts.mapInArrow(partial(minhash.sketch_texts, scheme=scheme), schema)
    return materialize(sketches.withColumn("row", monotonically_increasing_id()))


class _NodeLinker:
    """Builds the similarity graph of nodes from their sketches and source texts."""

    def __init__(self, nodes: DataFrame, texts: DataFrame, scheme: MinHashConfig):
        self._nodes = nodes
        self._texts = texts
        self._scheme = scheme
        self._entries_per_shard = _ENTRIES_PER_ROW * rows_per_task(nodes.sparkSession)
        self._part_size = math.isqrt(rows_per_task(nodes.sparkSession)) // 2 + 1

    def components(self, n_nodes: int) -> DataFrame:
        """Return the connected ``component`` of every ``node`` with at least one edge."""
        entries = materialize(self._shared_entries(n_nodes))
        edges = self._confirm(self._likeliest_pairs(entries))
        initial_components = broadcast_if_small(
            materialize(connected_components(edges))
        )
        members = entries.join(initial_components, "node", "left")
        members = members.withColumn("component", coalesce("component", "node"))
        tiles = self._tiles(self._thin_out(_filter_unresolved_buckets(members)))
        signatures = tiles.join(
            self._nodes.select("node", "n_shingles", "signature"), "node"
        )
        compare_fn = partial(minhash.compare_signatures, scheme=self._scheme)
        candidates = _map_sorted_groups(
            signatures, "tile", compare_fn, "cell long, node long"
        ).distinct()
        return connected_components(edges.unionByName(self._confirm(candidates)))

    def _shared_entries(self, n_nodes: int) -> DataFrame:
        """Return the ``key`` and ``node`` of every index entry in a bucket of two or more nodes."""
        n_shards = n_nodes * self._scheme.n_keys // self._entries_per_shard + 1
        shard_fn = partial(
            minhash.deal_index_keys, scheme=self._scheme, n_shards=n_shards
        )
        shards = self._nodes.select("node", "signature").mapInArrow(
            shard_fn, minhash.ENTRIES_SCHEMA
        )
        return shards.groupBy("shard").applyInArrow(
            minhash.shared_entries, "key long, node long"
        )

    def _likeliest_pairs(self, entries: DataFrame) -> DataFrame:
        """Pair each node with its most frequent bucket leader, if they share enough buckets.

        Each pair forms one candidate group (``cell``). A bucket's leader is its node with the most
        shared keys, which is the closest to the original text.
        """
        leader = max_by("node", col("count") * 2**32 + F.hash("node")).alias("leader")
        entries_with_counts = entries.join(entries.groupBy("node").count(), "node")
        leaders = materialize(entries_with_counts.groupBy("key").agg(leader))
        return (
            entries.join(leaders, "key")
            .filter("node != leader")
            .groupBy("node", "leader")
            .count()
            .filter(col("count") >= self._scheme.n_keys / 10)
            .groupBy(col("node").alias("cell"))
            .agg(max_by("leader", "count").alias("leader"))
            .select("cell", explode(array("cell", "leader")).alias("node"))
        )

    def _thin_out(self, members: DataFrame) -> DataFrame:
        """Prune nodes from oversized buckets if they share too few shingles with the rest."""
        is_oversized = col("n_others") > self._part_size
        if members.filter(is_oversized).isEmpty():
            return members
        node_metadata = self._described(members.filter(is_oversized))
        n_shards = (
            node_metadata.agg(F.sum("n_shingles")).first()[0] // self._entries_per_shard
            + 1
        )
        eligible_nodes = (
            self._sets(node_metadata)
            .mapInArrow(
                partial(minhash.deal_shingles, n_shards=n_shards),
                minhash.ENTRIES_SCHEMA,
            )
            .groupBy("shard")
            .applyInArrow(minhash.count_shared, "node long, count long")
            .groupBy("node")
            .agg(F.sum("count").alias("n_shared"))
            .join(node_metadata, "node")
            .filter(f"100 * n_shared >= {self._scheme.percent} * n_shingles")
        )
        retained = members.filter(is_oversized).join(
            materialize(eligible_nodes), "node", "semi"
        )
        return members.filter(~is_oversized).unionByName(
            _filter_unresolved_buckets(retained)
        )

    def _tiles(self, members: DataFrame) -> DataFrame:
        """Hash-partition each bucket's nodes into parts and replicate each part to its tiles.

        A ``tile`` is a pair of parts. In a large bucket, the largest component (``core``) gets its
        own parts, which are not paired with each other, so the work is linear for a huge component
        with only a few other nodes.
        """
        part_size = self._part_size
        partitioned = members.selectExpr(
            "*",
            f"ceil(n_others / {part_size}) AS n_outer",
            f"if(n_core + n_others > {part_size}, ceil(n_core / {part_size}), 0) AS n_inner",
            "n_inner > 0 AND component = core AS is_inner",
            "if(is_inner, n_outer + pmod(hash(node), n_inner), pmod(hash(node), n_outer)) AS part",
        )
        partners = expr("explode(sequence(0L, n_outer - 1 + if(is_inner, 0, n_inner)))")
        tile = "xxhash64(key, least(part, partner), greatest(part, partner)) AS tile"
        return partitioned.withColumn("partner", partners).selectExpr(
            tile, "part", *_MEMBER_COLUMNS
        )

    def _confirm(self, candidates: DataFrame) -> DataFrame:
        """Verify each candidate group (``cell``) against the full shingle sets.

        Returns edges that yield the same connected components as all matching pairs in the group.
        """
        candidates = materialize(candidates)
        with_shingles = candidates.join(self._sets(self._described(candidates)), "node")
        verify_fn = partial(minhash.confirm_links, percent=self._scheme.percent)
        edges = _map_sorted_groups(
            with_shingles, "cell", verify_fn, "from_node long, to_node long"
        )
        return materialize(edges.distinct().withColumn("area", lit(0)))

    def _described(self, df: DataFrame) -> DataFrame:
        """Return the distinct nodes in ``df`` with their ``row_key`` and ``n_shingles``."""
        matched_nodes = self._nodes.join(df.select("node").distinct(), "node")
        return materialize(matched_nodes.select("node", "row_key", "n_shingles"))

    def _sets(self, node_metadata: DataFrame) -> DataFrame:
        """Recompute the ``shingles`` of the given nodes from their texts."""
        shingle_fn = partial(minhash.shingle_texts, scheme=self._scheme)
        return materialize(
            self._texts.join(broadcast_if_small(node_metadata), "row_key")
            .select("node", "text")
            .mapInArrow(shingle_fn, "node long, shingles binary")
            .dropDuplicates(["node"])
        )


def _filter_unresolved_buckets(members: DataFrame) -> DataFrame:
    """Return the members of buckets that span multiple components, with the largest as ``core``."""
    buckets = (
        members.groupBy("key", "component")
        .count()
        .groupBy("key")
        .agg(
            max_by("component", "count").alias("core"),
            F.max("count").alias("n_core"),
            expr("sum(count) - max(count) AS n_others"),
        )
        .filter("n_others > 0")
    )
    return materialize(
        members.select(*_MEMBER_COLUMNS).join(materialize(buckets), "key")
    )


def _map_sorted_groups(
    df: DataFrame, key: str, func: Callable, schema: str
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, partitioning and sorting so each group is contiguous."""
    n_partitions = num_shuffle_partitions(df.sparkSession)
    return (
        df.repartition(n_partitions, key)
        .sortWithinPartitions(key)
        .mapInArrow(func, schema)
    )
