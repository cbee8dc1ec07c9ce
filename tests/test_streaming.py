"""What streams show between batches, and after a failure."""

from __future__ import annotations

from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import StreamingQueryException

from tests.support.comparison import assert_same_rows, run_reference_sql, to_tuples
from tests.support.landing import HARBOUR_FEED, Feed, write_landing, build_zip
from transitloom.catalog import all_jobs
from transitloom.cli import main
from transitloom.sources.warehouse import FEED_STATUS
from transitloom.storage.store import Run, Store
from transitloom.streaming import calls, deliveries


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))


def crash_before_checkpoint(monkeypatch, start) -> None:
    """Run a batch whose rows are published, but whose progress is never saved."""
    commit = Run.commit

    def commit_and_fail(run, **options):
        commit(run, **options)
        raise OSError("made-up failure")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Run, "commit", commit_and_fail)
        start().awaitTermination()


def test_a_late_trip_clears_its_finding(store, tmp_path):
    def arrive(part: str, stop_times: str, trips: str) -> dict:
        ids = {"stop_times": stop_times, "trips": trips}
        tables = {name: [{"trip_id": it} for it in ids[name]] for name in ids}
        inbox = write_landing(tmp_path / "inbox", [Feed("f", tables=tables)], part)
        main(["follow", "orphan_calls", inbox, store.folder.path])
        return dict(to_tuples(calls.ORPHAN_CALLS.read(store).drop("feed_id")))

    assert arrive("first", stop_times="aab", trips="c") == {"a": 2, "b": 1}
    assert arrive("second", stop_times="bc", trips="a") == {"b": 2}
    assert arrive("third", stop_times="a", trips="bb") == {}


def test_a_repeated_batch_counts_nothing_twice(store, tmp_path, monkeypatch):
    def arrive(part: str, *clocks: str) -> str:
        call = {"trip_id": "t", "stop_sequence": "1", "stop_id": "s"}
        rows = [call | {"departure_time": clock} for clock in clocks]
        return write_landing(
            tmp_path / "inbox", [Feed("f", tables={"stop_times": rows})], part
        )

    inbox = arrive("first", "8:00:00", "25:00:00")
    crash_before_checkpoint(
        monkeypatch, lambda: calls.start_stop_hourly_calls(store, inbox)
    )
    calls.start_stop_hourly_calls(
        store, arrive("second", "08:00:00", "8:30:00")
    ).awaitTermination()
    assert sorted(to_tuples(calls.STOP_HOURLY_CALLS.read(store))) == [
        ("f", "s", 8, 2),
        ("f", "s", 25, 1),
    ]


def test_a_repeated_batch_or_delivery_stores_nothing_twice(
    store, tmp_path, monkeypatch
):
    first, second = (
        Feed(feed_id, archive=build_zip(HARBOUR_FEED))
        for feed_id in ("first", "second")
    )
    inbox = write_landing(tmp_path / "inbox", [first], "first")
    crash_before_checkpoint(
        monkeypatch, lambda: deliveries.start_feed_etl(store, inbox)
    )
    write_landing(tmp_path / "inbox", [first, second, second], "second")
    deliveries.start_feed_etl(store, inbox).awaitTermination()

    statuses = store.snapshot().read(FEED_STATUS).select("feed_id", "status")
    assert sorted(to_tuples(statuses)) == [
        ("first", "published"),
        ("second", "published"),
    ]
    sizes = store.snapshot().read("stop_times").groupBy("feed_id").count()
    assert dict(to_tuples(sizes)) == {"first": 9, "second": 9}


def test_every_replay_goes_on_after_a_failure_and_can_be_repeated(
    spark, awkward, tmp_path, monkeypatch
):
    commit, n_commits = Run.commit, Counter()

    def fail_in_second_batch(run, **options):
        n_commits[run.base.store.folder.path] += 1
        if n_commits[run.base.store.folder.path] == 2:
            raise OSError("made-up failure")
        return commit(run, **options)

    monkeypatch.setattr(Run, "commit", fail_in_second_batch)
    feed_ids = [f"{number:02}" for number in range(12)]
    zips = write_landing(
        tmp_path / "zips",
        [Feed(it, archive=build_zip(HARBOUR_FEED)) for it in feed_ids],
    )

    def rehearse(job) -> None:
        source = zips if job is deliveries.stream_feed_etl else awkward
        output = str(tmp_path / job.__name__)
        with pytest.raises(StreamingQueryException, match="made-up failure"):
            job(spark, source, output)
        for _ in range(2):
            rows = job(spark, source, output)
            if source is zips:
                assert sorted(to_tuples(rows)) == [
                    (it, "published", 4, 9, 30) for it in feed_ids
                ]
            else:
                assert_same_rows(rows.toArrow(), run_reference_sql(job, source))
        with pytest.raises(ValueError, match="holds a replay"):
            job(spark, awkward if source is zips else zips, output)

    jobs = [job for name, job in all_jobs().items() if name.startswith("stream_")]
    with ThreadPoolExecutor(len(jobs)) as pool:
        assert len(list(pool.map(rehearse, jobs))) == 6
