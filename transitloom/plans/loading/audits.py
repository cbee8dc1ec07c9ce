"""Validate feeds and count their rows, either before loading or in a store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from transitloom.model import LOOKUPS
from transitloom.operators.joins import SkewAwareLookup
from transitloom.plans.loading.tables import store_unchecked
from transitloom.plans.quality.constraints import (
    UNREADABLE,
    find_all_violations,
    find_constraint_violations,
    count_violations,
)
from transitloom.plans.quality.inputs import sizes_of_all_tables, table_presence
from transitloom.sources.archives import Archives
from transitloom.sources.opening import stored_feed_ids, open_raw, read_stored_feeds
from transitloom.sources.raw import is_landing_folder, read_partner_feeds, read_register
from transitloom.sources.warehouse import VIOLATIONS
from transitloom.storage.scratch import scratch_path
from transitloom.storage.store import Store, publish_table

_CONSTRAINT_COUNTERS = ["n_not_null", "n_primary_key", "n_domain", "n_foreign_key"]


def archive_audit(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Validate zipped feeds without loading them, and report everything that would block a load.

    Returns one row per input table of a readable archive, with its ``status`` as in
    ``table_presence``, its row count and its violation counts by type. An unreadable archive yields
    a single row. ``accepted`` indicates whether a load would publish the feed. Only ``violations``
    is published.

    Args:
        source: A folder of archives, or a landing folder with its zipped and partner feeds.
    """
    raw = _all_archives(spark, source).unpack()
    violations = publish_table(find_all_violations(raw), VIOLATIONS, output).filter(
        raw.policy.rejects()
    )
    unreadable_ids = raw.failures.select("feed_id").distinct()
    tables = table_presence(spark, raw).join(unreadable_ids, "feed_id", "anti")
    count_cols = [*_CONSTRAINT_COUNTERS, "n_raw_value"]
    readable_df = _with_violation_counts(
        tables, violations, count_cols, verdict="accepted"
    )
    unreadable_df = unreadable_ids.selectExpr(
        "feed_id", f"'{UNREADABLE}' AS status", "false AS accepted"
    )
    return readable_df.unionByName(unreadable_df, allowMissingColumns=True).select(
        "feed_id", "table_name", "status", "accepted", "row_count", *count_cols
    )


def store_verify(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Verify a store using only its rows: count all 13 tables and find constraint violations.

    A feed with at least one stored row is marked ``passed`` if none of its tables has a blocking
    violation. The store is not modified; all violations are published to the output as
    ``violations``.

    Args:
        source: A published or unvalidated store. Other sources are first stored without validation.
    """
    snapshot = Store(spark, source).snapshot()
    if not snapshot.version:
        raw = open_raw(spark, source)
        delivered_feeds = raw.only(raw.deliveries.select("feed_id"))
        snapshot = store_unchecked(Store(spark, scratch_path(spark)), delivered_feeds)
    stored_feeds = read_stored_feeds(snapshot)
    violations = publish_table(
        find_constraint_violations(stored_feeds), VIOLATIONS, output
    )
    lookup_sizes = {
        name: snapshot.read(name).count() if name in snapshot else 0 for name in LOOKUPS
    }
    tables = sizes_of_all_tables(
        stored_feed_ids(snapshot), stored_feeds.table, lookup_sizes
    )
    blocking_violations = violations.filter(stored_feeds.policy.rejects())
    return _with_violation_counts(
        tables, blocking_violations, _CONSTRAINT_COUNTERS, verdict="passed"
    ).select("feed_id", "table_name", "passed", "row_count", *_CONSTRAINT_COUNTERS)


def _all_archives(spark: SparkSession, source: str) -> Archives:
    if not is_landing_folder(spark, source):
        return Archives.in_folder(spark, source)
    register = read_register(spark, source)
    partner_feeds = read_partner_feeds(spark, source)
    if partner_feeds is not None:
        registered_ids = SkewAwareLookup(register.select("feed_id"), "feed_id")
        register = register.unionByName(registered_ids.join(partner_feeds, "anti"))
    return Archives.in_register(register)


def _with_violation_counts(
    tables: DataFrame, violations: DataFrame, count_cols: list[str], verdict: str
) -> DataFrame:
    """Add violation counts per feed and table, and a flag that is true if the feed has none."""
    join_key = ["feed_id", "table_name"]
    counts = violations.groupBy(*join_key).agg(*map(count_violations, count_cols))
    failed_feeds = violations.select("feed_id", lit(False).alias(verdict)).distinct()
    joined = tables.join(counts, join_key, "left").join(failed_feeds, "feed_id", "left")
    return joined.fillna(0, count_cols).fillna({verdict: True})
