"""Write ZIP files from chunks that were compressed in parallel across tasks.

Deflate streams that end on a byte boundary can be concatenated, so the single task that writes an
archive only has to copy the compressed chunks and add the ZIP headers.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterable, Iterator, Mapping
from itertools import chain, groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa

from transitloom.tasks.feed_files import resolve_file_system, whole_file

# ZIP header fields: version 4.5 (ZIP64), data descriptor flag, deflate, and a timestamp of
# 1980-01-01 00:00. A size of 0xFFFFFFFF means the actual value is in the ZIP64 extra field.
_ZIP_VERSION = 45
_COMMON_FIELDS = struct.pack("<5H", _ZIP_VERSION, 0x08, 8, 0, 0x21)
_ZIP64_SENTINEL = 0xFFFFFFFF
_LAST_DEFLATE_BLOCK = b"\x03\x00"


class _Member(NamedTuple):
    name: bytes
    checksum: int
    n_bytes: int
    n_packed: int
    offset: int


def deflate_chunk(content: bytes) -> dict:
    """Compress one chunk of a ZIP member and return it with its CRC-32 and uncompressed size."""
    compressor = zlib.compressobj(wbits=-zlib.MAX_WBITS)
    compressed = compressor.compress(content) + compressor.flush(zlib.Z_SYNC_FLUSH)
    return {
        "checksum": zlib.crc32(content),
        "n_bytes": len(content),
        "packed": compressed,
    }


def deflate_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compress each batch's ``record`` values into one chunk per ``feed_id`` and ``table_name``."""
    for batch in filter(len, batches):
        grouped = pa.table(batch).group_by(["feed_id", "table_name"], use_threads=False)
        chunks = grouped.aggregate([("record", "list")]).to_pylist()
        for chunk in chunks:
            chunk.update(deflate_chunk("".join(chunk.pop("record_list")).encode()))
        yield pa.RecordBatch.from_pylist(chunks)


def write_archives(
    batches: Iterator[pa.RecordBatch], folder: str, headers: Mapping[str, str]
) -> Iterator[pa.RecordBatch]:
    """Write chunks to ZIP archives and yield each archive's ``file_name`` and ``n_bytes``.

    Chunks must be sorted by file and table. An empty chunk is a placeholder that ensures a table
    gets a ZIP member even if it has no rows.
    """
    system, parent = resolve_file_system(folder)
    chunks = (chunk for batch in batches for chunk in batch.to_pylist())
    for file_name, file_chunks in groupby(chunks, itemgetter("file_name")):
        system.create_dir(parent)
        with whole_file(system, parent, file_name) as stream:
            members = [
                _write_member(
                    stream,
                    f"{name}.txt",
                    chain([deflate_chunk(headers[name].encode())], table_chunks),
                )
                for name, table_chunks in groupby(file_chunks, itemgetter("table_name"))
            ]
            _write_central_directory(stream, members)
            n_bytes = stream.tell()
        yield pa.record_batch({"file_name": [file_name], "n_bytes": [n_bytes]})


def _write_member(stream: pa.NativeFile, name: str, chunks: Iterable[dict]) -> _Member:
    offset = stream.tell()
    extra = struct.pack("<2H2Q", 1, 16, 0, 0)
    sizes = struct.pack(
        "<3L2H", 0, _ZIP64_SENTINEL, _ZIP64_SENTINEL, len(name), len(extra)
    )
    stream.write(b"PK\x03\x04" + _COMMON_FIELDS + sizes + name.encode() + extra)
    start, checksum, n_bytes = stream.tell(), 0, 0
    for chunk in filter(itemgetter("packed"), chunks):
        stream.write(chunk["packed"])
        # CRC-32 is linear, so checksums can be combined using zeros in place of the chunk's data.
        zeros = bytes(chunk["n_bytes"])
        checksum = zlib.crc32(zeros, checksum) ^ zlib.crc32(zeros) ^ chunk["checksum"]
        n_bytes += chunk["n_bytes"]
    stream.write(_LAST_DEFLATE_BLOCK)
    compressed_size = stream.tell() - start
    stream.write(
        b"PK\x07\x08" + struct.pack("<L2Q", checksum, compressed_size, n_bytes)
    )
    return _Member(name.encode(), checksum, n_bytes, compressed_size, offset)


def _write_central_directory(stream: pa.NativeFile, members: list[_Member]) -> None:
    start = stream.tell()
    for name, checksum, *zip64_fields in members:
        extra = struct.pack("<2H3Q", 1, 24, *zip64_fields)
        stream.write(b"PK\x01\x02" + struct.pack("<H", _ZIP_VERSION) + _COMMON_FIELDS)
        stream.write(
            struct.pack(
                "<3L2H",
                checksum,
                _ZIP64_SENTINEL,
                _ZIP64_SENTINEL,
                len(name),
                len(extra),
            )
        )
        stream.write(struct.pack("<3H2L", 0, 0, 0, 0, _ZIP64_SENTINEL) + name + extra)
    end, count = stream.tell(), len(members)
    zip64_end_record = struct.pack(
        "<2H2L4Q", _ZIP_VERSION, _ZIP_VERSION, 0, 0, count, count, end - start, start
    )
    stream.write(
        b"PK\x06\x06" + struct.pack("<Q", len(zip64_end_record)) + zip64_end_record
    )
    stream.write(b"PK\x06\x07" + struct.pack("<LQL", 0, end, 1))
    end_record = struct.pack(
        "<4H2LH", 0, 0, count, count, end - start, _ZIP64_SENTINEL, 0
    )
    stream.write(b"PK\x05\x06" + end_record)
