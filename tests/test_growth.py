"""Test shuffles, sorts and state size on the largest table, which drive job cost at scale."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrameWriter

from tests.support.comparison import assert_same_rows, run_reference_sql
from tests.support.landing import HARBOUR_FEED, Feed, make_folder_feed, write_landing
from transitloom.catalog import all_jobs
from transitloom.operators import joins
from transitloom.session import ROWS_PER_TASK
from transitloom.sources.opening import open_raw
from transitloom.storage.store import Store
from transitloom.streaming.runner import read_cleaned_stream, replay, start_query
from transitloom.timetable.tables import open_timetable

JOBS = all_jobs()


@pytest.fixture
def session(spark):
    """Return a session with automatic broadcast joins disabled, to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session


@pytest.fixture
def harbour(tmp_path) -> str:
    return write_landing(
        tmp_path / "landing", [make_folder_feed("harbour", HARBOUR_FEED)]
    )


@pytest.fixture
def plans_of(session, harbour, monkeypatch, capsys):
    """Return a function that captures the query plans of a job's result and intermediate writes."""
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, path):
        writer._df.explain("formatted")
        original_write(writer, path)

    def capture_plans(job_name: str, source=harbour) -> str:
        JOBS[job_name](session, source).explain("formatted")
        return capsys.readouterr().out

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    return capture_plans


def find_shuffles_with_column(column: str, plans: str) -> list[str]:
    return re.findall(rf"\) Exchange\nInput (.*\b{column}#.*)", plans)


@pytest.mark.parametrize("how", ["left", "semi", "anti"])
def test_sparse_join_matches_plain_join_without_broadcast(session, monkeypatch, how):
    monkeypatch.setattr(joins, "_BROADCAST_BYTES", 0)
    keys = ["feed_id", "id"]
    df = session.sql(
        "VALUES ('a', 1), ('a', 1), ('a', 2), ('a', NULL), ('b', 1), (NULL, 1)"
    )
    df = df.toDF(*keys)
    sparse_df = session.sql("VALUES ('a', 1, 'x')").toDF(*keys, "note")
    expected = df.join(sparse_df, keys, how).toArrow()
    assert_same_rows(joins.join_sparse(df, sparse_df, keys, how).toArrow(), expected)


def test_hourly_calls_stream_uses_no_state_store(cramped, awkward, tmp_path):
    job = JOBS["stream_stop_hourly_calls"]
    assert_same_rows(
        job(cramped, awkward, str(tmp_path)).toArrow(), run_reference_sql(job, awkward)
    )
    assert (tmp_path / "progress" / "commits").exists()
    assert not (tmp_path / "progress" / "state").exists()


def test_export_shuffles_calls_once(plans_of):
    assert (
        len(find_shuffles_with_column("stop_sequence", plans_of("route_calls_export")))
        == 1
    )


def test_oversized_feed_is_processed_separately_and_fully_exported(session, tmp_path):
    session.conf.set(ROWS_PER_TASK, 40)
    stop_times_csv = HARBOUR_FEED["stop_times.txt"] + "".join(
        f"t4,,,A,{i},\n" for i in range(3, 50)
    )
    large_feed = make_folder_feed(
        "large", HARBOUR_FEED | {"stop_times.txt": stop_times_csv}
    )
    folder = write_landing(
        tmp_path, [make_folder_feed("small", HARBOUR_FEED), large_feed]
    )
    parts = open_timetable(session, folder).parts("stop_times")
    assert [part.cleaned("stop_times").count() for part in parts] == [9, 56]
    job = JOBS["route_calls_export"]
    assert_same_rows(job(session, folder).toArrow(), run_reference_sql(job, folder))


def test_replay_batching_avoids_partitioned_write_sort(session, awkward, monkeypatch):
    original_partition_by = DataFrameWriter.partitionBy
    partition_columns = []

    def spy_partition_by(writer, *columns):
        partition_columns.extend(columns)
        return original_partition_by(writer, *columns)

    monkeypatch.setattr(DataFrameWriter, "partitionBy", spy_partition_by)
    job = JOBS["stream_orphan_calls"]
    assert_same_rows(job(session, awkward).toArrow(), run_reference_sql(job, awkward))
    assert not partition_columns


def test_stream_splits_large_file_across_tasks(session, tmp_path):
    session.conf.set("spark.sql.files.minPartitionNum", 1)
    df = session.range(0, 900_000, 1, 1).selectExpr("sha2(string(id), 256) AS trip_id")
    df.write.option("parquet.block.size", 2**20).parquet(
        f"{tmp_path}/raw_stop_times.parquet"
    )
    partition_sizes = []

    def record_partition_sizes(batch_df):
        counts_df = (
            batch_df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
        )
        partition_sizes.extend(n_rows for _, n_rows in counts_df.collect())

    def start_stream(inbox):
        return start_query(
            read_cleaned_stream(session, inbox, "stop_times"),
            store,
            record_partition_sizes,
            None,
        )

    store = Store(session, str(tmp_path / "store"))
    replay(store, str(tmp_path), ["stop_times"], start_stream)
    assert sum(partition_sizes) == 900_000 and max(partition_sizes) < 200_000


def test_run_time_model_shuffles_calls_once_and_predicts_per_feature_cell(
    plans_of, awkward
):
    plans = plans_of("predict_run_times", awkward)
    assert len(find_shuffles_with_column("stop_sequence", plans)) == 1
    udf_outputs = re.findall(r"Output .*UDF.*", plans)
    assert udf_outputs and not any("trip_id" in columns for columns in udf_outputs)


def test_route_features_are_computed_within_feed_partitions(plans_of):
    partition_keys = re.findall(
        r"hashpartitioning\((.*?)\)", plans_of("predict_route_mode")
    )
    assert partition_keys and not re.search(
        "stop_id|trip_id|route_id", " ".join(partition_keys)
    )


def test_validation_rules_run_only_on_selected_feeds(session, harbour, plans_of):
    selected_feeds = open_raw(session, harbour).only(
        session.sql("SELECT 'harbour' AS feed_id")
    )
    plans = plans_of("check_raw_values", selected_feeds)
    assert "LeftSemi" in plans and not re.search("Condition : .*RLIKE", plans)


def test_primary_key_check_counts_keys_only_in_trips_with_duplicates(
    session, tmp_path, plans_of
):
    valid_sequences = [0, 63, 64, -1, -64, 2**63 - 1, -(2**63), None, None]
    sequences_by_trip = {
        "sound": valid_sequences,
        "faulty": [*valid_sequences, 63, "63.0", -1],
        None: [1, 1],
    }
    rows = [
        {"trip_id": trip_id, "stop_sequence": str(sequence)}
        for trip_id in sequences_by_trip
        for sequence in sequences_by_trip[trip_id]
    ]
    folder = write_landing(tmp_path / "keys", [Feed("f", tables={"stop_times": rows})])
    duplicates_df = JOBS["check_primary_key"](session, folder).select(
        "bad_value", "second_value", "n_rows"
    )
    assert sorted(map(tuple, duplicates_df.collect())) == [
        ("faulty", "-1", 2),
        ("faulty", "63", 3),
    ]
    assert "LeftSemi" in plans_of("check_primary_key", folder)


def test_trip_fares_shuffle_calls_once(plans_of):
    assert len(find_shuffles_with_column("stop_sequence", plans_of("trip_fares"))) == 1


def test_fares_for_oversized_trips_match_reference(cramped, awkward):
    job = JOBS["trip_fares"]
    assert_same_rows(job(cramped, awkward).toArrow(), run_reference_sql(job, awkward))


def test_foreign_keys_are_aggregated_before_labels_are_added(plans_of):
    stack_exprs = re.findall(r"Arguments: stack\(.*", plans_of("feed_sql"))
    assert stack_exprs and not re.search("column_names|parent", " ".join(stack_exprs))


def test_archive_export_avoids_per_record_regex(plans_of):
    plan_sections = plans_of("feed_archive_export").split(") Project")
    projections = [
        section.partition(" AS record#")[0]
        for section in plan_sections
        if " AS record#" in section
    ]
    assert projections and not re.search("regexp_replace|RLIKE", " ".join(projections))


def test_speed_check_shuffles_calls_once(plans_of):
    assert (
        len(find_shuffles_with_column("stop_sequence", plans_of("check_travel_speed")))
        == 1
    )


def test_network_components_shuffle_calls_once_without_computing_times(plans_of):
    plans = plans_of("network_components")
    assert (
        len(find_shuffles_with_column("stop_sequence", plans)) == 1
        and "arrival_secs" not in plans
    )
