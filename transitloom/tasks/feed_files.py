"""Access feed files on shared storage from Python workers, which cannot use Hadoop file systems."""

from __future__ import annotations

import io
import re
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import batched
from urllib.parse import quote, unquote
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs

ENTRY_SCHEMA = pa.schema(
    {
        "feed_id": pa.string(),
        "file_name": pa.string(),
        "is_folder": pa.bool_(),
        "n_bytes": pa.int64(),
        "received_at": pa.timestamp("us"),
    }
)

_ENTRIES_PER_BATCH = 10_000
_ZIP_SIGNATURES = (b"PK\x03\x04", b"PK\x05\x06")


class StorageError(Exception):
    """A storage I/O failure. It does not imply a corrupt feed, so the task fails and is retried."""


def resolve_file_system(location: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path for a fully qualified Hadoop path."""
    scheme, authority, path = re.fullmatch(
        r"(?s)([^:]+):(?://([^/]*))?(.*)", location
    ).groups()
    if scheme == "file":
        return fs.LocalFileSystem(), path
    scheme = {"s3a": "s3", "s3n": "s3"}.get(scheme, scheme)
    return fs.FileSystem.from_uri(f"{scheme}://{authority or ''}{quote(path)}")


class StoredFile(io.RawIOBase):
    """A seekable file that raises ``StorageError`` to distinguish I/O failures from corruption."""

    def __init__(self, system: fs.FileSystem, path: str):
        self._file = None
        self._position = 0
        self._file = _call_with_storage_errors(system.open_input_file, path)

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        origins = {
            io.SEEK_SET: 0,
            io.SEEK_CUR: self._position,
            io.SEEK_END: self._file.size(),
        }
        if origins[whence] + offset < 0:
            raise OSError("offset before the start of the file")
        self._position = origins[whence] + offset
        return self._position

    def readinto(self, buffer) -> int:
        if self._position >= self._file.size():
            return 0
        data = _call_with_storage_errors(
            self._file.read_at, len(buffer), self._position
        )
        buffer[: len(data)] = data
        self._position += len(data)
        return len(data)

    def close(self) -> None:
        if self._file is not None:
            self._file.close()
        super().close()


def list_entries(_: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    """List a folder's direct children with a single listing call, without opening any files."""
    system, parent = resolve_file_system(folder)
    for file_infos in batched(
        system.get_file_info(fs.FileSelector(parent)), _ENTRIES_PER_BATCH
    ):
        entries = [
            {
                "file_name": info.base_name,
                "is_folder": not info.is_file,
                **_total_size_and_mtime([info]),
            }
            for info in file_infos
        ]
        yield pa.RecordBatch.from_pylist(entries, ENTRY_SCHEMA)


def keep_feeds(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    """Filter entries to feeds and set ``feed_id``. Subfolders are listed for size and mtime."""
    system, parent = resolve_file_system(folder)
    for batch in batches:
        feeds = [
            feed
            for entry in batch.to_pylist()
            if (feed := _as_feed_entry(entry, system, parent))
        ]
        yield pa.RecordBatch.from_pylist(feeds, ENTRY_SCHEMA)


def write_files(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    """Write each row's ``content`` to ``file_name`` if absent, and yield the remaining columns."""
    system, parent = resolve_file_system(folder)
    for batch in batches:
        system.create_dir(parent)
        for name, content in zip(
            batch["file_name"].to_pylist(), batch["content"], strict=True
        ):
            if not system.get_file_info(f"{parent}/{name}").is_file:
                with whole_file(system, parent, name) as stream:
                    stream.write(content.as_buffer())
        yield batch.drop_columns("content")


@contextmanager
def whole_file(
    system: fs.FileSystem, parent: str, name: str
) -> Iterator[pa.NativeFile]:
    """Write to a temp file and rename on success, so failed tasks never publish partial files."""
    temp_path = f"{parent}/.{uuid4().hex}.draft"
    with system.open_output_stream(temp_path, compression=None) as stream:
        yield stream
    system.move(temp_path, f"{parent}/{name}")


def _as_feed_entry(entry: dict, system: fs.FileSystem, parent: str) -> dict | None:
    name = entry["file_name"]
    path = f"{parent}/{entry['file_name']}"
    if entry["is_folder"]:
        if name.startswith((".", "_")):
            return None
        file_infos = system.get_file_info(fs.FileSelector(path, recursive=True))
        stats = _total_size_and_mtime(file_infos)
        return entry | stats | {"feed_id": unquote(name)} if stats else None
    if name.lower().endswith(".zip"):
        return entry | {"feed_id": unquote(name[: -len(".zip")])}
    if name.endswith(".draft"):
        return None
    with system.open_input_file(path) as file:
        return (
            entry | {"feed_id": unquote(name)}
            if file.read(4) in _ZIP_SIGNATURES
            else None
        )


def _total_size_and_mtime(entries: list[fs.FileInfo]) -> dict:
    """Return the total size and latest mtime of the files in ``entries``, or ``{}`` if none."""
    files = [entry for entry in entries if entry.is_file]
    if not files:
        return {}
    latest_mtime_us = max(file.mtime_ns for file in files) // 1_000
    return {"n_bytes": sum(file.size for file in files), "received_at": latest_mtime_us}


def _call_with_storage_errors(operation, *args):
    try:
        return operation(*args)
    except OSError as error:
        raise StorageError(str(error)) from error
