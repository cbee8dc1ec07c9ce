"""Test the query plan properties that determine whether jobs scale to large inputs."""

from __future__ import annotations

import re

import pytest
from transitloom.catalog import all_jobs
from transitloom.sources.opening import open_raw

JOBS = all_jobs()


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture(scope="module")
def no_broadcasts(spark):
    """Return a session with automatic broadcast joins disabled, to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session


def test_cleaning_stop_times_needs_no_shuffle_or_python_udf(
    no_broadcasts, small_sample, plan_of
):
    plan = plan_of(open_raw(no_broadcasts, small_sample).cleaned("stop_times"))
    assert "hashpartitioning" not in plan and "Python" not in plan


@pytest.mark.parametrize(
    "name", ["trip_summary", "interpolate_stop_times", "check_time_order"]
)
def test_calls_are_shuffled_once(no_broadcasts, small_sample, plan_of, name):
    plan = plan_of(JOBS[name](no_broadcasts, small_sample))
    assert len(re.findall(r"\) Exchange\nInput .*stop_sequence", plan)) == 1


def test_busiest_stops_applies_partial_top_n_before_shuffle(
    spark, small_sample, plan_of
):
    plan = plan_of(JOBS["busiest_stops"](spark, small_sample))
    assert "row_number(), 5, Partial" in plan
    assert "ReadSchema: struct<feed_id:string,stop_id:string>" in plan


def test_feed_filter_is_pushed_down_to_every_scan(spark, small_sample, plan_of):
    plan = plan_of(
        JOBS["route_daily_service"](spark, small_sample).filter("feed_id = '21'")
    )
    assert plan.count("EqualTo(feed_id,21)") == plan.count("ReadSchema") == 5


@pytest.mark.parametrize(
    "name",
    [
        "trips_per_route",
        "stops_per_route",
        "route_service_span",
        "route_avg_headway",
        "check_foreign_keys",
        "route_fares",
        "peak_vehicles",
    ],
)
def test_jobs_use_equi_joins_and_no_python_udfs(
    no_broadcasts, small_sample, plan_of, name
):
    plan = plan_of(JOBS[name](no_broadcasts, small_sample))
    assert not re.search("Cartesian|Broadcast|Python|SinglePartition", plan)


def test_distances_are_interpolated_per_pattern_before_joining_calls(
    no_broadcasts, small_sample, plan_of
):
    plan = plan_of(JOBS["locate_calls_on_shapes"](no_broadcasts, small_sample))
    shuffle_inputs = re.findall(r"\) Exchange\nInput (.*stop_sequence#.*)", plan)
    assert len(shuffle_inputs) == 1 and "along_m" not in shuffle_inputs[0]
