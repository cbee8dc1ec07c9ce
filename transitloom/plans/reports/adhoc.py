"""Run ad hoc SQL against the published tables, exposed as temporary views."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from transitloom.model import STORED_TABLES
from transitloom.plans.loading.etl import load_feeds
from transitloom.sources.opening import open_raw
from transitloom.sources.warehouse import read_active_table
from transitloom.storage.store import Snapshot, Store, open_output

AGENCY_WORKLOAD = """
    WITH trip_sizes AS (
        SELECT feed_id, trip_id, count(*) AS n_stop_times FROM stop_times GROUP BY ALL
    ),
    route_sizes AS (
        SELECT feed_id, route_id, count(trip_id) AS n_trips, sum(n_stop_times) AS n_stop_times
        FROM trips LEFT JOIN trip_sizes USING (feed_id, trip_id)
        GROUP BY ALL
    )
    SELECT agency.feed_id, agency.agency_id, agency_name,
           count(routes.agency_id) AS n_routes,
           coalesce(sum(n_trips), 0) AS n_trips,
           coalesce(sum(n_stop_times), 0) AS n_stop_times
    FROM agency
    LEFT JOIN routes ON routes.feed_id = agency.feed_id AND routes.agency_id = agency.agency_id
    LEFT JOIN route_sizes
        ON route_sizes.feed_id = routes.feed_id AND route_sizes.route_id = routes.route_id
    WHERE agency.agency_id IS NOT NULL
    GROUP BY ALL
"""

_COMMENT_PATTERN = r"--[^\n]*|/\*.*?\*/"
_QUOTED_PATTERN = (
    r"""\b[rR]'[^']*'|\b[rR]"[^"]*"|'(?:\\.|[^'\\])*'|"(?:\\.|[^"\\])*"|`[^`]*`"""
)
_STATEMENT_PATTERN = re.compile(
    f"(?:{_COMMENT_PATTERN}|{_QUOTED_PATTERN}|[^;])+", re.DOTALL
)


def feed_sql(
    spark: SparkSession,
    source: str,
    sql: str = AGENCY_WORKLOAD,
    output: str | None = None,
) -> DataFrame:
    """Query the published tables. By default, count routes, trips and stop times per agency.

    Args:
        source: A store, or a landing folder whose unpacked feeds are first loaded to ``output``.
        sql: One or more statements. The result of the last one is returned.
    """
    snapshot = Store(spark, source).snapshot()
    if not snapshot.version:
        snapshot = load_feeds(
            open_output(spark, output, "feeds").begin(), open_raw(spark, source)
        )
    return run_sql(snapshot, sql)[-1]


def run_sql(snapshot: Snapshot, sql: str) -> list[DataFrame]:
    """Run semicolon-separated statements and return the result of each."""
    statements = split_statements(sql)
    if not statements:
        raise ValueError("The SQL text has no statement")
    register_views(snapshot)
    return [snapshot.store.spark.sql(statement) for statement in statements]


def register_views(snapshot: Snapshot) -> None:
    """Register a snapshot's tables as temporary views, so that all statements see the same data."""
    for name in snapshot.tables:
        df = (
            read_active_table(snapshot, name)
            if name in STORED_TABLES
            else snapshot.read(name)
        )
        df.createOrReplaceTempView(name)


def split_statements(sql: str) -> list[str]:
    """Split on semicolons outside quotes and comments, dropping comment-only fragments."""
    fragments = (fragment.strip() for fragment in _STATEMENT_PATTERN.findall(sql))
    return [
        fragment
        for fragment in fragments
        if re.sub(_COMMENT_PATTERN, "", fragment, flags=re.DOTALL).strip()
    ]
