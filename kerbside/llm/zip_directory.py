"""Locate ZIP members using range reads, following the .ZIP File Format Specification."""

import struct
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa

from kerbside.llm.task_files import read_range

STORED, DEFLATED = 0, 8


class _RecordFormat(NamedTuple):
    """A ZIP record's signature and ``struct`` format, with unused fields skipped."""

    signature: bytes
    layout: str

    @property
    def size(self) -> int:
        return struct.calcsize(self.layout)


_EOCD = _RecordFormat(b"PK\x05\x06", "<12xIIH")
_ZIP64_LOCATOR = _RecordFormat(b"PK\x06\x07", "<8xQ4x")
_ZIP64_EOCD = _RecordFormat(b"PK\x06\x06", "<40xQQ")
_CENTRAL_DIRECTORY_HEADER = _RecordFormat(b"PK\x01\x02", "<10xH4xIIIHHH8xI")
_LOCAL_HEADER = _RecordFormat(b"PK\x03\x04", "<26xHH")

_ZIP64_EXTRA_FIELD_ID = 1
_ZIP64_SENTINEL = 0xFFFFFFFF
_MAX_COMMENT_BYTES = 0xFFFF
_CHUNK_BYTES = 256 * 1024


class Member(NamedTuple):
    name: str
    method: int
    checksum: int
    size: int
    stored_size: int
    header_offset: int


def list_members(file: pa.NativeFile) -> Iterator[Member]:
    """Yield a ``Member`` for each central directory entry."""
    size, offset = _find_central_directory(file)
    directory, pos = read_range(file, offset, size), 0
    while pos < size:
        method, checksum, stored_size, member_size, *lengths, header_offset = (
            _unpack_fields(_CENTRAL_DIRECTORY_HEADER, directory, pos)
        )
        name_offset = pos + _CENTRAL_DIRECTORY_HEADER.size
        extra_offset = name_offset + lengths[0]
        name = directory[name_offset:extra_offset].decode(errors="replace")
        extra = directory[extra_offset : extra_offset + lengths[1]]
        yield Member(
            name,
            method,
            checksum,
            *_resolve_zip64_values([member_size, stored_size, header_offset], extra),
        )
        pos = name_offset + sum(lengths)


def get_data_offset(file: pa.NativeFile, member: Member) -> int:
    """Return the byte offset of a member's data.

    Reads the local header because its field lengths can differ from the central directory entry's.
    """
    header_size = _LOCAL_HEADER.size
    lengths = _unpack_fields(
        _LOCAL_HEADER, read_range(file, member.header_offset, header_size)
    )
    return member.header_offset + header_size + sum(lengths)


def stream_member(file: pa.NativeFile, member: Member) -> Iterator[bytes]:
    """Yield a member's uncompressed content in chunks, verifying its CRC-32 at the end."""
    if member.method not in (STORED, DEFLATED):
        raise ValueError(
            f"{member.name} uses the unsupported compression method {member.method}"
        )
    data_offset = get_data_offset(file, member)
    checksum = 0
    decompressor = zlib.decompressobj(-zlib.MAX_WBITS)
    for pos in range(0, member.stored_size, _CHUNK_BYTES):
        chunk = read_range(
            file, data_offset + pos, min(_CHUNK_BYTES, member.stored_size - pos)
        )
        chunk = decompressor.decompress(chunk) if member.method == DEFLATED else chunk
        checksum = zlib.crc32(chunk, checksum)
        yield chunk
    if checksum != member.checksum:
        raise ValueError(f"{member.name} fails its checksum")


def _unpack_fields(
    record: _RecordFormat, data: bytes, offset: int = 0
) -> tuple[int, ...]:
    if (
        not data.startswith(record.signature, offset)
        or len(data) < offset + record.size
    ):
        raise ValueError(
            f"the ZIP record {record.signature!r} is not where it should be"
        )
    return struct.unpack_from(record.layout, data, offset)


def _find_central_directory(file: pa.NativeFile) -> tuple[int, int]:
    """Return the central directory's size and offset."""
    eocd_size = _EOCD.size
    locator_size = _ZIP64_LOCATOR.size
    tail_size = min(file.size(), locator_size + eocd_size + _MAX_COMMENT_BYTES)
    tail = read_range(file, file.size() - tail_size, tail_size)

    # The signature can also appear in the archive comment, so only accept an EOCD record
    # whose comment ends at EOF.
    pos = max(len(tail) - eocd_size + len(_EOCD.signature), 0)
    while (pos := tail.rfind(_EOCD.signature, 0, pos)) >= 0:
        size, offset, comment_length = _unpack_fields(_EOCD, tail, pos)
        if pos + eocd_size + comment_length != len(tail):
            continue
        if pos < locator_size or not tail.startswith(
            _ZIP64_LOCATOR.signature, pos - locator_size
        ):
            return size, offset
        (zip64_eocd_offset,) = _unpack_fields(_ZIP64_LOCATOR, tail, pos - locator_size)
        return _unpack_fields(
            _ZIP64_EOCD, read_range(file, zip64_eocd_offset, _ZIP64_EOCD.size)
        )
    raise ValueError("the file has no ZIP directory")


def _resolve_zip64_values(values: list[int], extra: bytes) -> list[int]:
    """Replace 32-bit overflow sentinels with the 64-bit values from the ZIP64 extra field."""
    pos = 0
    while pos + 4 <= len(extra):
        field_id, size = struct.unpack_from("<HH", extra, pos)
        if field_id == _ZIP64_EXTRA_FIELD_ID:
            zip64_values = iter(
                struct.unpack_from(f"<{values.count(_ZIP64_SENTINEL)}Q", extra, pos + 4)
            )
            return [
                next(zip64_values) if value == _ZIP64_SENTINEL else value
                for value in values
            ]
        pos += 4 + size
    return values
