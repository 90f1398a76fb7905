"""Locate and read ZIP archive members using range reads (PKWARE's APPNOTE, section 4.3)."""

import struct
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa

STORED, DEFLATED = 0, 8

_ZIP64_EXTRA_ID = 0x0001
_SEE_ZIP64 = 0xFFFFFFFF
_UTF8_FLAG = 0x800
_MAX_COMMENT_BYTES = 0xFFFF
_CHUNK_BYTES = 1024 * 1024


class ArchiveError(ValueError):
    """Raised when an archive is truncated, corrupt, or in a format that does not support range reads."""


class _RecordFormat:
    """A ZIP record type, defined by its signature and a ``struct`` layout that skips unused fields."""

    def __init__(self, signature: bytes, layout: str):
        self.signature = signature
        self._layout = layout
        self.size = struct.calcsize(layout)

    def fields(self, data: bytes, offset: int = 0) -> tuple:
        if not data.startswith(self.signature, offset) or offset + self.size > len(
            data
        ):
            raise ArchiveError(f"The ZIP record {self.signature!r} is missing.")
        return struct.unpack_from(self._layout, data, offset)

    def read(self, source: pa.NativeFile, offset: int) -> tuple:
        return self.fields(source.read_at(self.size, offset))


_EOCD = _RecordFormat(b"PK\x05\x06", "<12xIIH")
_ZIP64_LOCATOR = _RecordFormat(b"PK\x06\x07", "<8xQ4x")
_ZIP64_EOCD = _RecordFormat(b"PK\x06\x06", "<40xQQ")
_CENTRAL_HEADER = _RecordFormat(b"PK\x01\x02", "<8xHH8xIIHHH8xI")
_LOCAL_HEADER = _RecordFormat(b"PK\x03\x04", "<26xHH")


@dataclass(frozen=True)
class Member:
    name: str
    method: int
    n_bytes: int
    header_at: int

    def data_at(self, source: pa.NativeFile) -> int:
        """Return the offset of the member's data. The local header may be longer than the central header."""
        return (
            self.header_at
            + _LOCAL_HEADER.size
            + sum(_LOCAL_HEADER.read(source, self.header_at))
        )

    def content(self, source: pa.NativeFile) -> Iterator[bytes]:
        """Return an iterator over the member's decompressed chunks."""
        if self.method not in (STORED, DEFLATED):
            raise ArchiveError(
                f"{self.name} is packed by the unknown method {self.method}."
            )
        start = self.data_at(source)
        end = start + self.n_bytes
        chunks = (
            source.read_at(min(_CHUNK_BYTES, end - offset), offset)
            for offset in range(start, end, _CHUNK_BYTES)
        )
        return inflate(chunks, -zlib.MAX_WBITS) if self.method == DEFLATED else chunks


def inflate(chunks: Iterable[bytes], wbits: int) -> Iterator[bytes]:
    """Decompress one or more concatenated streams."""
    decompressor = zlib.decompressobj(wbits)
    for chunk in chunks:
        while chunk:
            decompressor = (
                zlib.decompressobj(wbits) if decompressor.eof else decompressor
            )
            yield decompressor.decompress(chunk)
            chunk = decompressor.unused_data


def _find_eocd_offset(tail: bytes) -> int:
    """Return the offset of the end of central directory (EOCD) record in ``tail``.

    The archive comment may also contain the signature, so only accept a record whose comment ends at EOF.
    """
    offset = len(tail) - _EOCD.size + 1
    while (
        offset > 0
        and (
            offset := tail.rfind(_EOCD.signature, 0, offset + len(_EOCD.signature) - 1)
        )
        >= 0
    ):
        if offset + _EOCD.size + _EOCD.fields(tail, offset)[-1] == len(tail):
            return offset
    raise ArchiveError("The file has no ZIP directory.")


def _locate_central_directory(source: pa.NativeFile) -> tuple[int, int]:
    """Return the size and offset of the central directory."""
    locator_size = _ZIP64_LOCATOR.size
    tail_size = min(source.size(), locator_size + _EOCD.size + _MAX_COMMENT_BYTES)
    tail = source.read_at(tail_size, source.size() - tail_size)
    eocd_offset = _find_eocd_offset(tail)
    if eocd_offset >= locator_size and tail.startswith(
        _ZIP64_LOCATOR.signature, eocd_offset - locator_size
    ):
        return _ZIP64_EOCD.read(
            source, *_ZIP64_LOCATOR.fields(tail, eocd_offset - locator_size)
        )
    return _EOCD.fields(tail, eocd_offset)[:2]


def _resolve_zip64_values(values: tuple[int, ...], extra: bytes) -> list[int]:
    """Replace values that overflowed 32 bits with their counterparts from the ZIP64 extra field."""
    zip64_values = []
    while len(extra) >= 4:
        header_id, n_bytes = struct.unpack_from("<HH", extra)
        if header_id == _ZIP64_EXTRA_ID:
            zip64_values = list(struct.unpack_from(f"<{n_bytes // 8}Q", extra, 4))
        extra = extra[4 + n_bytes :]
    return [
        zip64_values.pop(0) if value == _SEE_ZIP64 and zip64_values else value
        for value in values
    ]


def iter_members(source: pa.NativeFile) -> Iterator[Member]:
    """Yield a ``Member`` for each central directory entry."""
    directory = source.read_at(*_locate_central_directory(source))
    offset = 0
    while offset < len(directory):
        (
            flags,
            method,
            compressed_size,
            file_size,
            name_len,
            extra_len,
            comment_len,
            header_offset,
        ) = _CENTRAL_HEADER.fields(directory, offset)
        extra_offset = offset + _CENTRAL_HEADER.size + name_len
        name = directory[extra_offset - name_len : extra_offset].decode(
            "utf-8" if flags & _UTF8_FLAG else "cp437"
        )
        _, compressed_size, header_offset = _resolve_zip64_values(
            (file_size, compressed_size, header_offset),
            directory[extra_offset : extra_offset + extra_len],
        )
        yield Member(name, method, compressed_size, header_offset)
        offset = extra_offset + extra_len + comment_len
