"""Test that tables that scale with the input are not broadcast, even if their files are small."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrameWriter

from transitloom.catalog import all_jobs
from transitloom.operators import joins
from transitloom.session import ROWS_PER_TASK

JOBS = all_jobs()


@pytest.fixture
def eager(spark, monkeypatch):
    """Return a session where every table qualifies for auto-broadcast but fails our size check."""
    monkeypatch.setattr(joins, "_BROADCAST_BYTES", 0)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1g")
    return session


@pytest.fixture
def broadcast_by(eager, small_sample, monkeypatch, capsys):
    """Return a function that finds a job's broadcast columns, including in materialized steps."""
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, path):
        writer._df.explain("formatted")
        original_write(writer, path)

    def get_broadcast_columns(job_name: str, **options) -> set[str]:
        JOBS[job_name](eager, small_sample, **options).explain("formatted")
        broadcast_inputs = re.findall(
            r"\) BroadcastExchange\nInput (.*)", capsys.readouterr().out
        )
        return set(re.findall(r"(\w+)#", " ".join(broadcast_inputs)))

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    return get_broadcast_columns


def test_earliest_arrival_does_not_broadcast_trips_or_runs(broadcast_by):
    assert not {"trip_id", "run_start_secs"} & broadcast_by("earliest_arrival")


def test_expand_frequencies_does_not_broadcast_periods_or_runs(broadcast_by):
    assert not broadcast_by("expand_frequencies")


def test_peak_vehicles_does_not_broadcast_trips_or_runs(broadcast_by):
    assert not {"trip_id", "run_start_secs"} & broadcast_by("peak_vehicles")


@pytest.mark.parametrize(
    "name", ["route_daily_service", "route_vehicle_km", "feed_service_window"]
)
def test_expanded_calendars_and_run_totals_are_not_broadcast(broadcast_by, name):
    assert not {"service_date", "month_start", "n_runs"} & broadcast_by(name)


def test_stop_centrality_does_not_broadcast_nodes_of_large_network(eager, broadcast_by):
    eager.conf.set(ROWS_PER_TASK, 100)
    assert not {"node", "to_node"} & broadcast_by("stop_centrality", n_steps=2)


def test_sharded_fewest_rides_does_not_broadcast_visited_nodes(eager, broadcast_by):
    eager.conf.set(ROWS_PER_TASK, 400)
    assert not {"known_node", "area", "n_rides", "trip_id"} & broadcast_by(
        "fewest_rides"
    )
