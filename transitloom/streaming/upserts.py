"""Keyed tables that streaming queries update incrementally."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, count, lit, max_by, struct

from transitloom.operators.joins import SkewAwareLookup, union_all
from transitloom.operators.locality import FeedLayout
from transitloom.storage.scratch import materialize
from transitloom.storage.store import Snapshot, Store


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table: batches append changed rows and reads return the latest row per key.

    Each change holds the full new value for its key, so upserts are idempotent. The table is
    compacted whenever the change log outgrows the base table, which keeps the compaction cost
    proportional to the volume of changes.

    Attributes:
        visible: A SQL predicate. A key whose latest row fails it is treated as deleted.
        merge: Optional aggregate function per column, used to merge changes into a key's values
            instead of overwriting them. Must be insensitive to duplicates, like ``min``.
    """

    name: str
    key: Sequence[str]
    visible: str = "true"
    merge: Mapping[str, Callable[[str], Column]] | None = None

    def upsert(self, store: Store, changes: DataFrame) -> None:
        """Upsert ``changes``, which must contain at most one row per key."""
        txn = store.begin()
        versioned = changes.withColumn(
            "version", lit(txn.base.version + 1).cast("long")
        )
        if txn.base.n_rows(self._changes) > txn.base.n_rows(self._settled):
            txn.write(
                self._settled,
                self._latest(union_all([versioned, *self._stored(txn.base)])),
            )
            txn.commit(drop=[self._changes])
        else:
            txn.write(self._changes, versioned)
            txn.commit(append=[self._changes])

    def read(self, store: Store) -> DataFrame:
        """Return the current row for each key that is not deleted."""
        stored_dfs = self._stored(store.snapshot())
        if not stored_dfs:
            raise LookupError(
                f"No batch has been written to {self.name} in {store.folder.path}"
            )
        return self._latest(union_all(stored_dfs)).drop("version")

    @property
    def _settled(self) -> str:
        return f"{self.name}_settled"

    @property
    def _changes(self) -> str:
        return f"{self.name}_changes"

    def _stored(self, snapshot: Snapshot) -> list[DataFrame]:
        return [
            snapshot.read(name)
            for name in (self._settled, self._changes)
            if name in snapshot
        ]

    def _latest(self, df: DataFrame) -> DataFrame:
        if self.merge:
            agg_fns = {**self.merge, "version": F.max}
            agg_exprs = (agg_fn(name).alias(name) for name, agg_fn in agg_fns.items())
            return df.groupBy(*self.key).agg(*agg_exprs).filter(self.visible)
        values = struct(*(name for name in df.columns if name not in self.key))
        latest = df.groupBy(*self.key).agg(max_by(values, "version").alias("latest"))
        return latest.select(*self.key, "latest.*").filter(self.visible)


@dataclass(frozen=True)
class DistinctCounts:
    """Distinct row counts per key across all batches. Rows containing a null are ignored.

    Each batch appends its unseen rows and their counts in a single commit, so writes are
    idempotent. Previously seen rows are shuffled only for the feeds present in the batch.
    """

    name: str
    key: Sequence[str]
    counter: str

    def add(self, store: Store, df: DataFrame) -> None:
        """Deduplicate ``df`` against earlier batches and add the new rows to the counts."""
        txn = store.begin()
        df = materialize(df).dropna()
        flagged = df.withColumn("is_new", lit(True))
        if txn.base.n_rows(self._seen):
            feed_lookup = SkewAwareLookup(df.select("feed_id").distinct(), "feed_id")
            seen = feed_lookup.join(txn.base.read(self._seen), "semi")
            flagged = flagged.unionByName(seen.withColumn("is_new", lit(False)))
        is_new = bool_and("is_new").alias("is_new")
        parts = FeedLayout(flagged).parts(flagged)
        deduplicated = union_all(
            part.groupBy(*df.columns).agg(is_new) for part in parts
        )
        txn.write(self._seen, deduplicated.filter("is_new").drop("is_new"))
        counts = (
            txn.read(self._seen).groupBy(*self.key).agg(count("*").alias(self.counter))
        )
        txn.write(self._counts, counts)
        txn.commit(append=[self._seen, self._counts])

    def read(self, store: Store) -> DataFrame:
        """Return the current count for each key."""
        counts = store.snapshot().read(self._counts)
        return counts.groupBy(*self.key).agg(F.sum(self.counter).alias(self.counter))

    @property
    def _seen(self) -> str:
        return f"{self.name}_seen"

    @property
    def _counts(self) -> str:
        return f"{self.name}_counts"
