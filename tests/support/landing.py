"""Build small test feeds and write them as ZIP archives or to a landing folder."""

from __future__ import annotations

import csv
import io
import zipfile
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from transitloom.model import TABLES

# A synthetic feed that is valid but contains several edge-case values.
HARBOUR_FEED = {
    "agency.txt": "agency_id,agency_name,agency_timezone\nHB,Harbour Lines,Europe/Oslo\n",
    "routes.txt": """route_type,route_id,agency_id,route_long_name,unknown_column
3,007,HB,Ring,x
3.0,N1,HB,"Night, east",x
4,F1,HB,Island,x
abc,X1,,Untyped,x
""",
    "stops.txt": """stop_id,stop_name,stop_lat,stop_lon
A,Quay,59.5,10.25
B, Market,59.75,10.5
C,School,north,
D,Depot
E,Mill,59.25,10.75
F,Mill,59.25,10.75
G,Unused,59.0,10.0
""",
    "calendar.txt": """\
service_id,monday,tuesday,wednesday,thursday,friday,saturday,sunday,start_date,end_date
WK,1,1,1,1,1,0,0,20250101,20251231
""",
    "trips.txt": """route_id,service_id,trip_id,direction_id,shape_id
007,WK,t1,0,no_such_shape
007,WK,t2,1,
N1,WK,t3,,
X1,WK,t4,NA,
""",
    "stop_times.txt": """trip_id,arrival_time,departure_time,stop_id,stop_sequence,drop_off_time
t1,5:59:00,6:00:00,A,1,0
t1,,,B,2,
t1,6:20:00,6:21:00,A,3,1
t2,9:50:00,9:50:00,A,1,
t2,10:05:00,10:06:00,C,2,
t3,23:50:00,23:50:00,B,1,
t3,25:10:00,25:10:00,D,2,
t4,,,E,1,
t4,,,F,2,
""",
    "frequencies.txt": """trip_id,start_time,end_time,headway_secs
t1,6:00:00,7:00:00,600
t1,7:00:00,22:00:00,630
t2,9:00:00,10:00:00,
t3,23:00:00,26:00:00,
""",
}

_FILE_STRUCT = pa.struct({"name": pa.string(), "header": pa.list_(pa.string())})
REGISTRY_SCHEMA = pa.schema(
    {
        "feed_id": pa.string(),
        "publisher_id": pa.int64(),
        "source_url": pa.string(),
        "published_at": pa.timestamp("us"),
        "received_at": pa.timestamp("us"),
        "files": pa.list_(_FILE_STRUCT),
        "archive": pa.binary(),
    }
)


@dataclass
class Feed:
    """A feed snapshot: either raw ``tables`` with their ``files`` metadata, or an ``archive``."""

    feed_id: str
    publisher_id: int = 1
    received_at: datetime = datetime(2025, 3, 1)
    published_at: datetime | None = None
    source_url: str | None = None
    tables: dict[str, list[dict]] = field(default_factory=dict)
    files: list[dict] | None = None
    archive: bytes | None = None


def make_folder_feed(feed_id: str, csv_files: Mapping[str, str], **metadata) -> Feed:
    """Build an unpacked feed from a mapping of file names to CSV text."""
    feed = Feed(feed_id, files=[], **metadata)
    for name, text in csv_files.items():
        header, rows = parse_csv(text)
        feed.files.append({"name": name, "header": header})
        feed.tables[name.removesuffix(".txt")] = rows
    return feed


def parse_csv(text: str) -> tuple[list[str], list[dict]]:
    """Parse CSV text with the standard library reader and return the header and rows."""
    last_line = ""

    def iter_lines() -> Iterable[str]:
        nonlocal last_line
        for last_line in io.StringIO(text.removeprefix("\ufeff"), newline="\n"):
            yield last_line

    reader = csv.reader(iter_lines(), skipinitialspace=True)
    header, *records = [record for record in reader if last_line.strip(" \r\n")] or [[]]
    column_indices = {name: header.index(name) for name in header}
    return header, [
        {
            name: record[index] or None
            for name, index in column_indices.items()
            if index < len(record)
        }
        for record in records
    ]


def build_zip(members: Mapping[str, str | bytes]) -> bytes:
    """Build an in-memory ZIP archive containing the given members in order."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def read_table_members(archive: bytes) -> dict[str, tuple[str, str]] | None:
    """Map each table name to its ZIP member's path and text, or return None if unreadable."""
    try:
        with zipfile.ZipFile(io.BytesIO(archive)) as zip_file:
            last_member_by_name = {
                member.filename.split("/")[-1]: member for member in zip_file.infolist()
            }
            return {
                name: (member.filename, zip_file.read(member).decode())
                for name in TABLES
                if (member := last_member_by_name.get(f"{name}.txt"))
            }
    except (zipfile.BadZipFile, UnicodeDecodeError):
        return None


def write_landing(folder: Path, feeds: Iterable[Feed], part: str = "part") -> str:
    """Write one Parquet part file per table to a landing folder and return the folder path."""
    feeds = list(feeds)
    tables = {
        "feeds": pa.Table.from_pylist([vars(feed) for feed in feeds], REGISTRY_SCHEMA)
    }
    for name, table in TABLES.items():
        rows = [
            {**row, "feed_id": feed.feed_id}
            for feed in feeds
            for row in feed.tables.get(name, ())
        ]
        schema = pa.schema(dict.fromkeys(table.raw_schema.names, pa.string()))
        tables[f"raw_{name}"] = pa.Table.from_pylist(rows, schema)
    for name, rows in tables.items():
        (folder / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
        pq.write_table(rows, folder / f"{name}.parquet" / f"{part}.parquet")
    return str(folder)


def write_archives(folder: Path, archives: Mapping[str, bytes]) -> str:
    """Write each archive as ``<feed_id>.zip`` and return the folder path."""
    folder.mkdir(parents=True, exist_ok=True)
    for feed_id, content in archives.items():
        (folder / f"{feed_id}.zip").write_bytes(content)
    return str(folder)
