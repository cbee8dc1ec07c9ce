"""Decompress a feed's tables and split them into blocks of complete CSV records.

A compressed ZIP member must be read sequentially, so this is the only non-splittable step.
It does minimal work and buffers one block at a time; Spark distributes and parses the blocks.
"""

from __future__ import annotations

import io
import lzma
import re
import struct
import zipfile
import zlib
from collections.abc import Callable, Iterable, Iterator
from contextlib import ExitStack
from functools import partial
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs

from transitloom.tasks.feed_files import StorageError, StoredFile, resolve_file_system

# Each member yields rows with ``records``, then a trailer row with ``row_count`` or ``error``.
BLOCK_SCHEMA = pa.schema(
    {
        "feed_id": pa.string(),
        "table_name": pa.string(),
        "member_name": pa.string(),
        "header": pa.string(),
        "first_record": pa.int64(),
        "records": pa.list_(pa.string()),
        "row_count": pa.int64(),
        "error": pa.string(),
    }
)

_BLOCK_CHARS = 2 * 2**20
_READ_BUFFER_BYTES = 2**20
# Once a record reaches this size, scan the file for an unclosed quote before buffering more.
_RECORD_CHARS = 16 * 2**20

_FIELD_PATTERN = r' *+(?:"(?:[^"]++|"")*+"|(?!"))[^,]*+'
_ENDS_OUTSIDE_QUOTES = re.compile(f"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+")
_UNCLOSED_QUOTE_MESSAGE = "the file ends inside quotes"

# Raised by the ZIP reader and its codecs on truncated, encrypted, corrupt or misencoded data.
_CORRUPTION_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)

_Members = list[tuple[str, Callable[[], BinaryIO]]]


def unpack(
    batches: Iterator[pa.RecordBatch], folder: str, with_records: bool
) -> Iterator[pa.RecordBatch]:
    """Extract the requested feeds into rows matching ``BLOCK_SCHEMA``.

    Each request has a ``feed_id``, the ``tables`` to read, and a ``file_name`` inside ``folder``.
    The name refers to a ZIP file, or to an extracted feed if ``is_folder`` is set.
    """
    storage = resolve_file_system(folder)
    buffered_rows, n_chars = [], 0
    for batch in batches:
        for request in batch.to_pylist():
            for row in _unpack_feed(request, storage):
                if with_records or "records" not in row:
                    buffered_rows.append({"feed_id": request["feed_id"], **row})
                    n_chars += len(row.get("header", "")) + sum(
                        map(len, row.get("records", ()))
                    )
                if n_chars >= _BLOCK_CHARS:
                    yield pa.RecordBatch.from_pylist(buffered_rows, BLOCK_SCHEMA)
                    buffered_rows, n_chars = [], 0
    if buffered_rows:
        yield pa.RecordBatch.from_pylist(buffered_rows, BLOCK_SCHEMA)


def split_records(
    lines: Iterable[str], check_ahead: Callable[[], None]
) -> Iterator[str]:
    """Yield CSV records, joining multiline fields, stripping line endings and skipping blank lines.

    Args:
        check_ahead: Called at most once, when a record reaches ``_RECORD_CHARS``. Must raise if the
            file ends inside quotes, so an unclosed quote doesn't load the whole file into memory.
    """
    buffered_lines = []
    n_chars = 0
    quotes_checked = False
    for line in lines:
        if buffered_lines or '"' in line:
            in_quotes = _ends_inside_quotes(line, starts_inside=bool(buffered_lines))
            buffered_lines.append(line)
            n_chars += len(line)
            if in_quotes:
                if n_chars >= _RECORD_CHARS and not quotes_checked:
                    check_ahead()
                    quotes_checked = True
                continue
            line = "".join(buffered_lines)
            buffered_lines = []
            n_chars = 0
        record = line.removesuffix("\n").removesuffix("\r")
        if record.strip(" "):
            yield record
    if buffered_lines:
        raise ValueError(_UNCLOSED_QUOTE_MESSAGE)


def _ends_inside_quotes(line: str, starts_inside: bool) -> bool:
    if '"' not in line:
        return starts_inside
    return not _ENDS_OUTSIDE_QUOTES.fullmatch(f'"{line}' if starts_inside else line)


def _check_quotes(opener: Callable[[], BinaryIO]) -> None:
    in_quotes = False
    with _open_text(opener) as text:
        for line in text:
            in_quotes = _ends_inside_quotes(line, in_quotes)
    if in_quotes:
        raise ValueError(_UNCLOSED_QUOTE_MESSAGE)


def _open_text(opener: Callable[[], BinaryIO]) -> io.TextIOWrapper:
    return io.TextIOWrapper(opener(), encoding="utf-8-sig", newline="\n")


def _unpack_feed(request: dict, storage: tuple[fs.FileSystem, str]) -> Iterator[dict]:
    with ExitStack() as exit_stack:
        try:
            members = _list_members(request, storage, exit_stack)
        except _CORRUPTION_ERRORS as error:
            yield {"error": _format_error(error)}
            return
        last_by_file_name = {
            path.rpartition("/")[2]: (path, opener) for path, opener in members
        }
        for table in request["tables"]:
            if f"{table}.txt" in last_by_file_name:
                path, opener = last_by_file_name[f"{table}.txt"]
                for row in _read_member(opener):
                    yield {"table_name": table, "member_name": path, **row}


def _list_members(
    request: dict, storage: tuple[fs.FileSystem, str], exit_stack: ExitStack
) -> _Members:
    system, parent = storage
    path = f"{parent}/{request['file_name']}"
    if request["is_folder"]:
        return _list_files(system, path)
    stream = exit_stack.enter_context(_open_stored_file(system, path))
    archive = exit_stack.enter_context(zipfile.ZipFile(stream))
    return [
        (member.filename, partial(archive.open, member))
        for member in archive.infolist()
    ]


def _list_files(system: fs.FileSystem, folder: str) -> _Members:
    try:
        entries = system.get_file_info(fs.FileSelector(folder, recursive=True))
    except OSError as error:
        raise StorageError(str(error)) from error
    paths = sorted(entry.path for entry in entries if entry.is_file)
    return [
        (path[len(folder) + 1 :], partial(_open_stored_file, system, path))
        for path in paths
    ]


def _open_stored_file(system: fs.FileSystem, path: str) -> BinaryIO:
    return io.BufferedReader(StoredFile(system, path), _READ_BUFFER_BYTES)


def _read_member(opener: Callable[[], BinaryIO]) -> Iterator[dict]:
    try:
        with _open_text(opener) as text:
            records = split_records(text, partial(_check_quotes, opener))
            header = next(records, None)
            if header is None:
                return
            n_records = 0
            while block := _next_block(records):
                yield {"header": header, "first_record": n_records, "records": block}
                n_records += len(block)
            yield {"header": header, "row_count": n_records}
    except _CORRUPTION_ERRORS as error:
        yield {"error": _format_error(error)}


def _next_block(records: Iterator[str]) -> list[str]:
    block, n_chars = [], 0
    for record in records:
        block.append(record)
        n_chars += len(record)
        if n_chars >= _BLOCK_CHARS:
            break
    return block


def _format_error(error: Exception) -> str:
    return f"{type(error).__name__}: {error}"
