"""Locate the members of a ZIP file from its central directory, using a few range reads."""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa

STORED, DEFLATED = 0, 8
# Read in large chunks, since each read is a separate request on an object store.
CHUNK_BYTES = 256 << 10
# Signature and struct layout of each ZIP record type. Pad bytes skip the unused fields.
END_OF_CENTRAL_DIR = b"PK\x05\x06", struct.Struct("<4s8xIIH")
ZIP64_LOCATOR = b"PK\x06\x07", struct.Struct("<4s4xQ4x")
ZIP64_END_OF_CENTRAL_DIR = b"PK\x06\x06", struct.Struct("<4s36xQQ")
CENTRAL_HEADER = b"PK\x01\x02", struct.Struct("<4s4xHH4xIIIHHH8xI")
LOCAL_HEADER = b"PK\x03\x04", struct.Struct("<4s22xHH")
ZIP64_EXTRA = 0x0001
MOVED_TO_ZIP64 = 0xFFFFFFFF
LONGEST_COMMENT = 0xFFFF
UTF8_FLAG = 0x0800


def _unpack(
    record_type: tuple[bytes, struct.Struct], data: bytes, offset: int = 0
) -> tuple:
    signature, layout = record_type
    if not data.startswith(signature, offset) or len(data) < offset + layout.size:
        raise ValueError(f"damaged ZIP file: the record {signature} is missing")
    return layout.unpack_from(data, offset)[1:]


def _read_record(
    record_type: tuple[bytes, struct.Struct], file: pa.NativeFile, offset: int
) -> tuple:
    return _unpack(record_type, file.read_at(record_type[1].size, offset))


@dataclass(frozen=True)
class ZipMember:
    name: str
    method: int
    stored_size: int
    header_offset: int
    checksum: int

    def data_offset(self, file: pa.NativeFile) -> int:
        """Return the offset of the member's data. This must read the local header, which has its own extra fields."""
        return (
            self.header_offset
            + LOCAL_HEADER[1].size
            + sum(_read_record(LOCAL_HEADER, file, self.header_offset))
        )

    def chunks(self, file: pa.NativeFile) -> Iterator[bytes]:
        """Yield the member's decompressed content in chunks, then verify its CRC-32 against the central directory."""
        if self.method not in (STORED, DEFLATED):
            raise ValueError(
                f"{self.name} is compressed in a way that is not supported"
            )
        stream = file.get_stream(self.data_offset(file), self.stored_size)
        checksum = 0
        chunks = iter(lambda: stream.read(CHUNK_BYTES), b"")
        if self.method == DEFLATED:
            chunks = map(zlib.decompressobj(-zlib.MAX_WBITS).decompress, chunks)
        for chunk in chunks:
            checksum = zlib.crc32(chunk, checksum)
            yield chunk
        if checksum != self.checksum:
            raise ValueError(
                f"damaged ZIP file: {self.name} does not match its checksum"
            )


def _locate_directory(file: pa.NativeFile) -> tuple[int, int]:
    """Return the central directory's size and offset, using the ZIP64 end record if present."""
    (signature, eocd_layout), locator_size = END_OF_CENTRAL_DIR, ZIP64_LOCATOR[1].size
    tail_size = min(file.size(), locator_size + eocd_layout.size + LONGEST_COMMENT)
    tail = file.read_at(tail_size, file.size() - tail_size)
    pos = max(len(tail) - eocd_layout.size + len(signature), 0)
    # The archive comment may also contain the signature, so accept only a record whose comment ends at EOF.
    while (pos := tail.rfind(signature, 0, pos)) >= 0:
        size, offset, comment_size = _unpack(END_OF_CENTRAL_DIR, tail, pos)
        if pos + eocd_layout.size + comment_size != len(tail):
            continue
        if pos >= locator_size and tail.startswith(
            ZIP64_LOCATOR[0], pos - locator_size
        ):
            return _read_record(
                ZIP64_END_OF_CENTRAL_DIR,
                file,
                *_unpack(ZIP64_LOCATOR, tail, pos - locator_size),
            )
        return size, offset
    raise ValueError("not a ZIP file, or one that was cut off")


def _apply_zip64_extra(values: list[int], extra: bytes) -> list[int]:
    """Replace values that overflowed 32 bits with their 64-bit values from the ZIP64 extra field."""
    pos = 0
    while pos + 4 <= len(extra):
        tag, size = struct.unpack_from("<HH", extra, pos)
        if tag == ZIP64_EXTRA:
            zip64_values = iter(struct.unpack_from(f"<{size // 8}Q", extra, pos + 4))
            return [
                next(zip64_values) if value == MOVED_TO_ZIP64 else value
                for value in values
            ]
        pos += 4 + size
    return values


def read_directory(file: pa.NativeFile) -> dict[str, ZipMember]:
    directory = file.read_at(*_locate_directory(file))
    members = {}
    pos = 0
    while pos < len(directory):
        header = _unpack(CENTRAL_HEADER, directory, pos)
        (
            flags,
            method,
            checksum,
            stored_size,
            size,
            name_size,
            extra_size,
            comment_size,
            offset,
        ) = header
        name_pos = pos + CENTRAL_HEADER[1].size
        extra_pos = name_pos + name_size
        name = directory[name_pos:extra_pos].decode(
            "utf-8" if flags & UTF8_FLAG else "cp437"
        )
        _, stored_size, offset = _apply_zip64_extra(
            [size, stored_size, offset], directory[extra_pos : extra_pos + extra_size]
        )
        members[name] = ZipMember(name, method, stored_size, offset, checksum)
        pos = extra_pos + extra_size + comment_size
    return members
