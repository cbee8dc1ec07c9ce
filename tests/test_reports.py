"""Test the standard reports against hand-computed results, and the store access interfaces."""

from __future__ import annotations

import re

import pytest

from tests.support.comparison import run_reference_sql
from tests.support.landing import HARBOUR_FEED, make_folder_feed, write_landing
from transitloom.catalog import all_jobs
from transitloom.cli import main
from transitloom.plans.reports import adhoc, standard
from transitloom.plans.reports.exports import read_exported_calls, route_calls_export
from transitloom.storage.store import Store

EXPECTED_RESULTS = {
    "trips_per_route": [
        ("007", "Ring", "Bus", 2),
        ("N1", "Night, east", "Bus", 1),
        ("F1", "Island", "Ferry", 0),
    ],
    "busiest_stops": [
        ("A", "Quay", 3),
        ("B", "Market", 2),
        ("C", "School", 1),
        ("D", "Depot", 1),
        ("E", "Mill", 1),
    ],
    "stops_per_route": [
        ("007", "Ring", 3),
        ("N1", "Night, east", 2),
        ("X1", "Untyped", 2),
    ],
    "route_service_span": [
        ("X1", "Untyped", None, None),
        ("007", "Ring", "06:00:00", "10:05:00"),
        ("N1", "Night, east", "23:50:00", "25:10:00"),
    ],
    "route_avg_headway": [("N1", "Night, east", None), ("007", "Ring", 10.3)],
}


@pytest.fixture(scope="module")
def landed(tmp_path_factory) -> str:
    return write_landing(
        tmp_path_factory.mktemp("landed"), [make_folder_feed("harbour", HARBOUR_FEED)]
    )


def test_split_statements_ignores_semicolons_in_quotes_and_comments():
    first = "-- it's; a comment\nSELECT ';', \"a;b\", `c;d`, 'e\\';' /* f; */"
    second = "SELECT r'\\'"
    assert adhoc.split_statements(f"{first};\n;{second}; -- the end; really") == [
        first,
        second,
    ]


def test_reading_one_exported_feed_uses_partition_pruning(
    spark, awkward, tmp_path, capsys
):
    exported_df = route_calls_export(spark, awkward, str(tmp_path))
    feed_df = read_exported_calls(Store(spark, str(tmp_path)), "021")
    assert feed_df.count() == exported_df.filter("feed_id = '021'").count() > 0
    feed_df.explain("formatted")
    assert re.search(
        r"PartitionFilters: .*\(bucket#\d+ = \d+\)", capsys.readouterr().out
    )


@pytest.mark.parametrize("name", ["visits_per_stop", "busiest_routes"])
def test_multi_feed_reports_are_globally_sorted(spark, awkward, capsys, name):
    report_df = all_jobs()[name](spark, awkward)
    report_df.explain()
    assert capsys.readouterr().out.count("rangepartitioning") == 1
    rows = report_df.toArrow().to_pylist()
    assert rows == run_reference_sql(all_jobs()[name], awkward).to_pylist()
    assert len({row["feed_id"] for row in rows}) > 2


@pytest.mark.parametrize(
    "arguments", [["no_such_job", "x"], ["busiest_stops", "x", "top=1"]]
)
def test_cli_reports_unknown_job_or_parameter(arguments):
    with pytest.raises(SystemExit, match="no (job|parameter)"):
        main(["run", *arguments])
