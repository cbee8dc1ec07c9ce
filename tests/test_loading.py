"""End-to-end load tests. The invalid feeds are synthetic, each with one deliberate change."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from tests.support.comparison import (
    assert_same_rows,
    query,
    run_reference_sql,
    to_tuples,
)
from tests.support.landing import (
    HARBOUR_FEED,
)
from transitloom.model import TABLES
from transitloom.operators import joins
from transitloom.plans.history.snapshots import feed_diff
from transitloom.plans.loading import tables
from transitloom.plans.reports.exports import feed_reports
from transitloom.sources.archives import Archives
from transitloom.sources.warehouse import FEED_STATUS
from transitloom.storage.store import Store
from transitloom.streaming.deliveries import stream_feed_etl


def feed_with_appended_lines(filename: str, lines: str) -> dict[str, str]:
    return HARBOUR_FEED | {filename: HARBOUR_FEED[filename] + lines}


def feed_with_replaced_text(filename: str, old: str, new: str) -> dict[str, str]:
    return HARBOUR_FEED | {filename: HARBOUR_FEED[filename].replace(old, new)}


def feed_with_renamed_file(old_name: str, new_name: str) -> dict[str, str]:
    return {
        new_name if name == old_name else name: text
        for name, text in HARBOUR_FEED.items()
    }


def feed_with_fare_rules(rules: str) -> dict[str, str]:
    return HARBOUR_FEED | {
        "fare_attributes.txt": "fare_id\nf",
        "fare_rules.txt": f"fare_id,route_id\n{rules}",
    }


# Maps each feed ID to its files and the validation rule it violates (None if it passes).
FEED_VARIANTS = {
    "plain": (HARBOUR_FEED, None),
    "stop-named-NA": (feed_with_appended_lines("stops.txt", "H,NA"), "not_null"),
    "junk-sequence": (
        feed_with_appended_lines("stop_times.txt", "t1,,,A,abc"),
        "not_null",
    ),
    "repeated-call": (
        feed_with_appended_lines("stop_times.txt", "t1,,,A,1.0"),
        "primary_key",
    ),
    "padded-period": (
        feed_with_appended_lines("frequencies.txt", "t1,06:00:00"),
        "primary_key",
    ),
    "two-rules-one-route": (feed_with_fare_rules("f,007\nf,007"), "primary_key"),
    "two-rules-no-route": (feed_with_fare_rules("f,\nf,"), None),
    "agencies-without-id": (feed_with_appended_lines("agency.txt", ",One\n,Two"), None),
    "direction-2": (feed_with_appended_lines("trips.txt", "007,WK,t5,2"), "domain"),
    "monday-2": (feed_with_replaced_text("calendar.txt", "WK,1", "WK,2"), "domain"),
    "unknown-stop": (
        feed_with_appended_lines("stop_times.txt", "t1,,,a,9"),
        "foreign_key",
    ),
    "unknown-mode": (feed_with_appended_lines("routes.txt", "700,E1"), "foreign_key"),
    "bad-hour": (
        feed_with_appended_lines("stop_times.txt", "t1,7h:00:00,,A,9"),
        "clock",
    ),
    "fraction-in-alias": (
        feed_with_appended_lines("stop_times.txt", "t1,,,A,9,0.5"),
        "integral",
    ),
    "no-clock-header": (
        feed_with_replaced_text("stop_times.txt", "arrival_time", "arrival"),
        "missing_input",
    ),
    "misnamed-file": (
        feed_with_renamed_file("stop_times.txt", "stop_times.TXT"),
        "missing_input",
    ),
    "inner-folder": (
        {f"gtfs/{name}": text for name, text in HARBOUR_FEED.items()},
        None,
    ),
    "header-only-periods": (HARBOUR_FEED | {"frequencies.txt": "trip_id\n"}, None),
    "both-drop-offs": (
        feed_with_replaced_text(
            "stop_times.txt", "drop_off_time", "drop_off_time,drop_off_type"
        ),
        None,
    ),
    "impossible-values": (
        feed_with_replaced_text("calendar.txt", "20250101", "20250230"),
        None,
    ),
}


def assert_deliveries_match_registry(store: Store, landing_dir: str) -> None:
    expected = query(
        landing_dir,
        """SELECT feed_id, publisher_id, coalesce(published_at, received_at), received_at
           FROM feeds WHERE archive IS NOT NULL ORDER BY ALL""",
    )
    assert (
        sorted(to_tuples(store.snapshot().read(FEED_STATUS).drop("status"))) == expected
    )


@pytest.mark.parametrize("job", [feed_diff])
def test_job_matches_reference_when_feed_list_exceeds_broadcast_limit(
    cramped, awkward, monkeypatch, job
):
    monkeypatch.setattr(joins, "_BROADCAST_BYTES", 0)
    assert_same_rows(job(cramped, awkward).toArrow(), run_reference_sql(job, awkward))


def test_table_load_overwrites_previous_load_and_records_row_count(
    spark, awkward, nothing, tmp_path
):
    output_dir = str(tmp_path)
    loaded_df = tables.load_shapes(spark, awkward, output_dir)
    assert loaded_df.count() == Store(spark, output_dir).snapshot().n_rows("shapes") > 0
    empty_df = tables.load_shapes(spark, nothing, output_dir)
    assert empty_df.isEmpty() and empty_df.schema == TABLES["shapes"].schema
    assert [
        tables.seed_lookups(spark, nothing, output_dir).count() for _ in range(2)
    ] == [12, 12]
