"""Warehouse layout for loaded feeds: 13 data tables and three metadata tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from transitloom.model import LOOKUPS
from transitloom.storage.store import Snapshot

# One row per feed, with its delivery metadata and status: published, rejected or unreadable.
FEED_STATUS = "feed_status"
# Failure reasons for each rejected or unreadable feed.
VIOLATIONS = "violations"
# Tombstones for feeds replaced by a refresh. Their rows stay on disk until the next compaction.
RETIRED_FEEDS = "retired_feeds"


def read_active_table(snapshot: Snapshot, name: str) -> DataFrame:
    """Read a stored table, excluding the rows of retired feeds."""
    df = snapshot.read(name)
    if name in LOOKUPS or not snapshot.n_rows(RETIRED_FEEDS):
        return df
    return df.join(snapshot.read(RETIRED_FEEDS), "feed_id", "anti")


def published_feeds(snapshot: Snapshot) -> DataFrame:
    """Return the delivery metadata of the published feeds."""
    return snapshot.read(FEED_STATUS).filter("status = 'published'").drop("status")
