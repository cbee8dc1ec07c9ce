"""Test archive reading against Python's ZIP and CSV readers. All corrupt inputs are synthetic."""

from __future__ import annotations

import csv
import io
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support.comparison import assert_same_rows, to_tuples
from tests.support.landing import (
    HARBOUR_FEED,
    Feed,
    parse_csv,
    read_table_members,
    write_archives,
    write_landing,
    build_zip,
)
from transitloom.model import TABLES
from transitloom.plans.loading.scans import feed_archive_scan, feed_csv_scan
from transitloom.sources import archives
from transitloom.tasks import unzip
from transitloom.tasks.feed_files import StorageError


def assert_scans_match(spark, folder: str, contents: dict[str, bytes]) -> None:
    expected_members, expected_records = [], []
    for feed_id, content in contents.items():
        table_members = read_table_members(content)
        if table_members is None:
            expected_members.append((feed_id, None, "unreadable", None, None, None))
        for name, (path, text) in (table_members or {}).items():
            header, rows = parse_csv(text)
            expected_members += (
                [(feed_id, name, "ok", path, header, len(rows))] if header else []
            )
            expected_records += [
                (feed_id, name, [*map(row.get, TABLES[name].raw_columns)])
                for row in rows
            ]
    for job, expected in (
        (feed_archive_scan, expected_members),
        (feed_csv_scan, expected_records),
    ):
        actual = job(spark, folder).toArrow()
        assert_same_rows(
            actual, pa.table(list(map(list, zip(*expected))), schema=actual.schema)
        )


def test_sample_archives(spark, medium_sample):
    registry = pq.read_table(f"{medium_sample}/feeds.parquet").to_pylist()
    contents = {
        row["feed_id"]: row["archive"] for row in registry if row["archive"] is not None
    }
    assert_scans_match(spark, medium_sample, contents)


def test_csv_quoting_variants(spark, tmp_path):
    rng = Random(0)
    unquoted = ["", " ", "a", " a ", "NA", "007", "a\\", 'a"b', "\ta", "é🚏"]
    quoted = ['""', ' "a"', '"a" ', '"a"b"', '"a,b"', '""""', '"a""b"', '"a\\"', '" a"']
    fields = [*unquoted, *quoted, '"a\nb"', '"a\r\n\r\n b"', '"\n"', '"\n""\n"']
    column_names = [
        *TABLES["stops"].raw_columns,
        '"stop_id"',
        " stop_name",
        "stop_url ",
        "Stop_Id",
        "",
    ]

    def generate_csv() -> str:
        lines = [",".join(rng.choices(fields, k=rng.randint(1, 9))) for _ in range(60)]
        header = ",".join(rng.sample(column_names, 7))
        body = rng.choice(["\n", "\r\n"]).join([header, *lines])
        return rng.choice(["", "\ufeff", "\n  \n"]) + body + rng.choice(["", "\n"])

    contents = {
        str(index): build_zip({"stops.txt": generate_csv()}) for index in range(30)
    }
    assert_scans_match(spark, write_archives(tmp_path, contents), contents)


def test_selects_last_member_with_exact_file_name(spark, tmp_path):
    members = {
        "old/stops.txt": b"\xff not UTF-8",
        "new/stops.txt": "stop_id\nA\n",
        "routes.TXT": "route_id\n1\n",
        "a/trips.txt": "trip_id\n1\n",
        "b/trips.txt": "",
        "shapes.txt": "shape_id\n",
        "notes.txt": '"never closed',
    }
    folder = write_archives(
        tmp_path, {"feed": build_zip(members), "bare": build_zip({"notes.md": "x"})}
    )
    assert sorted(to_tuples(feed_archive_scan(spark, folder))) == [
        ("feed", "shapes", "ok", "shapes.txt", ["shape_id"], 0),
        ("feed", "stops", "ok", "new/stops.txt", ["stop_id"], 1),
    ]


def test_corrupt_archive_yields_one_status_row_and_no_records(spark, tmp_path):
    valid_zip = build_zip(HARBOUR_FEED)
    corrupt_zips = {
        "empty": b"",
        "no-zip": b"<html>404</html>",
        "cut-off": valid_zip[: len(valid_zip) // 2],
        "garbled": valid_zip[:50] + bytes(10) + valid_zip[60:],
        "latin": build_zip(
            HARBOUR_FEED | {"trips.txt": "trip_id\nKöln\n".encode("latin-1")}
        ),
        "open-quote": build_zip(HARBOUR_FEED | {"trips.txt": 'trip_id\n"t1\nt2\n'}),
    }
    folder = write_archives(tmp_path, corrupt_zips | {"good": valid_zip})
    unreadable_df = feed_archive_scan(spark, folder).filter("feed_id != 'good'")
    expected = [
        (feed_id, None, "unreadable", None, None, None)
        for feed_id in sorted(corrupt_zips)
    ]
    assert sorted(to_tuples(unreadable_df)) == expected
    assert to_tuples(feed_csv_scan(spark, folder).select("feed_id").distinct()) == [
        ("good",)
    ]


def test_random_archive_corruption_does_not_fail_task(tmp_path):
    rng = Random(0)
    valid_zip = build_zip(HARBOUR_FEED)
    requests = []
    for index in range(3_000):
        corrupt_zip = bytearray(valid_zip)
        for _ in range(3):
            corrupt_zip[rng.randrange(len(valid_zip))] = rng.randrange(256)
        (tmp_path / str(index)).write_bytes(corrupt_zip)
        identifiers = dict.fromkeys(["feed_id", "file_name"], str(index))
        requests.append({**identifiers, "is_folder": False, "tables": list(TABLES)})
    batches = unzip.unpack(
        [pa.RecordBatch.from_pylist(requests)], f"file:{tmp_path}", False
    )
    assert len(pa.Table.from_batches(batches)["error"].drop_null()) > 1_000


def test_storage_error_is_not_treated_as_corrupt_archive(tmp_path):
    request = {
        "feed_id": "gone",
        "file_name": "gone.zip",
        "is_folder": False,
        "tables": ["stops"],
    }
    with pytest.raises(StorageError):
        list(
            unzip.unpack(
                [pa.RecordBatch.from_pylist([request])], f"file:{tmp_path}", True
            )
        )


def test_large_archive_is_split_into_per_table_requests(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(archives, "_ARCHIVE_BYTES_PER_TASK", 500)
    monkeypatch.setattr(unzip, "_BLOCK_CHARS", 8_000)
    stops = "stop_id,stop_name\n" + "".join(
        f'{stop_id},"Two\nlines"\n' for stop_id in range(3_000)
    )
    contents = {
        "large": build_zip(HARBOUR_FEED | {"stops.txt": stops}),
        "broken": bytes(1_000),
    }
    folder = write_archives(tmp_path, contents)
    assert archives.Archives.in_folder(spark, folder).requests.count() == 2 * len(
        TABLES
    )
    assert_scans_match(spark, folder, contents)


def test_unpacked_folder_matches_equivalent_archive(spark, tmp_path):
    (tmp_path / "my feeds" / "harbour" / "inner").mkdir(parents=True)
    for name, text in HARBOUR_FEED.items():
        (tmp_path / "my feeds" / "harbour" / "inner" / name).write_text(text)
    equivalent_zip = build_zip(
        {f"inner/{name}": text for name, text in HARBOUR_FEED.items()}
    )
    assert_scans_match(spark, str(tmp_path / "my feeds"), {"harbour": equivalent_zip})


def test_discovers_archives_with_unusual_file_names(spark, tmp_path):
    content = build_zip({"agency.txt": HARBOUR_FEED["agency.txt"]})
    feed_id_by_file = {
        "_night.zip": "_night",
        ".zip": "",
        "LOUD.ZIP": "LOUD",
        "bare": "bare",
    }
    feed_id_by_file |= {name: f"./{name}" for name in ("a b.zip", "a%20b.zip")}
    for name in feed_id_by_file:
        (tmp_path / name).write_bytes(content)
    (tmp_path / "_SUCCESS").touch()
    (tmp_path / "notes.txt").write_text("No archive")
    assert_scans_match(
        spark, str(tmp_path), dict.fromkeys(feed_id_by_file.values(), content)
    )


def test_handles_records_longer_than_buffer(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(unzip, "_RECORD_CHARS", 100)
    stops = f'stop_id,stop_desc\nA,"{"line\n" * 200}"\nB,{"x" * 1_000}\n'
    contents = {"long": build_zip({"stops.txt": stops})}
    assert_scans_match(spark, write_archives(tmp_path, contents), contents)
    folder = write_archives(
        tmp_path, {"long": build_zip({"stops.txt": f'{stops}C,"never closed'})}
    )
    assert feed_archive_scan(spark, folder).first().status == "unreadable"


def test_partitions_are_balanced_by_bytes(spark):
    size_expr = "if(id % 100 = 0, 4000000, 20000) AS n_bytes"
    name_exprs = (f"string(id) AS {column}" for column in ("feed_id", "file_name"))
    manifest_df = spark.range(40_000).selectExpr(
        *name_exprs, "false AS is_folder", size_expr
    )
    partitioned_df = archives.Archives(manifest_df, "unused").requests.selectExpr(
        "spark_partition_id() AS task", "bigint(feed_id) AS id", size_expr
    )
    partition_sizes = [
        n_bytes
        for _, n_bytes in partitioned_df.groupBy("task").sum("n_bytes").collect()
    ]
    assert (
        len(partition_sizes) > 70
        and max(partition_sizes) < 3 * archives._ARCHIVE_BYTES_PER_TASK
    )


def test_feed_ids_round_trip_through_file_names(spark, tmp_path):
    feed_ids = [
        "21",
        "021",
        "",
        "../up",
        "a b+c",
        "_x",
        ".x",
        "50%25",
        "ü:*?",
        "x.zip",
        "A",
        "a",
    ]
    content = build_zip({"agency.txt": HARBOUR_FEED["agency.txt"]})
    folder = write_landing(
        tmp_path, [Feed(feed_id, archive=content) for feed_id in feed_ids]
    )
    assert_scans_match(spark, folder, dict.fromkeys(feed_ids, content))


@settings(database=None, deadline=None)
@given(st.lists(st.lists(st.text('ab ,"\n\r'), min_size=2, max_size=4)))
def test_split_records_matches_csv_writer_boundaries(rows):
    def serialize_row(row: list[str]) -> str:
        buffer = io.StringIO()
        csv.writer(buffer).writerow(row)
        return buffer.getvalue()

    records = list(map(serialize_row, rows))
    lines = io.StringIO("".join(records), newline="\n")
    actual = list(unzip.split_records(lines, check_ahead=lambda: None))
    assert actual == [record.removesuffix("\r\n") for record in records]
