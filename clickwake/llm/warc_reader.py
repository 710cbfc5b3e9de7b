"""Read WARC records from ZIP packages (the WACZ layout) without extracting them.

A package contains archives under `archive/`, stored without ZIP compression, and CDXJ indexes under
`indexes/`. `read_indexes` parses the indexes into a DataFrame of byte ranges, which can be filtered
as usual. `read_records` distributes those ranges across the cluster and fetches them with range
reads, so even a single large package is read by many tasks in parallel.
"""

from __future__ import annotations

import gzip
import itertools
import json
import zlib
from collections.abc import Iterable, Iterator
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwake.llm.workers import map_partitions
from clickwake.llm.zip_directory import STORED, ZipMember, read_directory
from clickwake.session import get_shuffle_partitions
from clickwake.storage import resolve_arrow_path

LOCATION_SCHEMA = "package STRING, url STRING, offset BIGINT, length BIGINT"
RECORD_SCHEMA = "warc_head STRING, http_head STRING, payload BINARY"
# Records that start in the same byte range of a package go to one task, which coalesces nearby reads.
READ_RANGE_BYTES = 4 << 20
MAX_GAP_BYTES = 64 << 10
GZIP_MAGIC = b"\x1f\x8b"
GZIP_WBITS = 16 + zlib.MAX_WBITS
HEADER_TERMINATOR = b"\r\n\r\n"


def list_packages(
    spark: SparkSession, folder: str, pattern: str = "*.wacz"
) -> DataFrame:
    """Recursively list the `package` paths in a folder written by an external tool."""
    files_df = spark.read.load(
        folder, "binaryFile", pathGlobFilter=pattern, recursiveFileLookup=True
    )
    return files_df.select(F.col("path").alias("package"))


def _decompress_gzip(chunks: Iterable[bytes]) -> Iterator[bytes]:
    """Decompress a multi-member gzip stream. Member boundaries need not align with chunk boundaries."""
    decompressor = None
    for chunk in chunks:
        while chunk:
            decompressor = decompressor or zlib.decompressobj(GZIP_WBITS)
            yield decompressor.decompress(chunk)
            chunk = decompressor.unused_data
            decompressor = None if decompressor.eof else decompressor
    if decompressor:
        raise ValueError("a gzipped index is cut off")


def _read_index_chunks(file: pa.NativeFile, index: ZipMember) -> Iterator[bytes]:
    return (
        _decompress_gzip(index.chunks(file))
        if index.name.endswith(".gz")
        else index.chunks(file)
    )


def _parse_index_entries(chunks: Iterable[bytes]) -> Iterator[dict]:
    partial_line = b""
    for chunk in itertools.chain(chunks, [b"\n"]):
        *lines, partial_line = (partial_line + chunk).split(b"\n")
        yield from (
            json.loads(line.split(b" ", 2)[2])
            for line in lines
            if line.strip() and not line.startswith(b"!")
        )


def _read_package_locations(package: str, file: pa.NativeFile) -> Iterator[tuple]:
    members = read_directory(file)
    archives = {
        name.removeprefix("archive/"): (member.data_offset(file), member.stored_size)
        for name, member in members.items()
        if name.startswith("archive/") and member.method == STORED
    }
    indexes = [
        member
        for name, member in members.items()
        if name.startswith("indexes/")
        and name.removesuffix(".gz").endswith((".cdx", ".cdxj"))
    ]
    if not indexes:
        raise ValueError("the package has no index")
    for index in indexes:
        for entry in _parse_index_entries(_read_index_chunks(file, index)):
            archive_offset, archive_size = archives.get(entry["filename"], (0, 0))
            offset = int(entry["offset"])
            length = int(entry["length"])
            if not 0 <= offset < offset + length <= archive_size:
                raise ValueError(
                    f"{index.name} points outside the stored archives: {entry}"
                )
            yield package, entry.get("url"), archive_offset + offset, length


def _open(package: str) -> pa.NativeFile:
    filesystem, path = resolve_arrow_path(package)
    return filesystem.open_input_file(path)


def _read_locations(packages: Iterator[dict]) -> Iterator[tuple]:
    for package in map(itemgetter("package"), packages):
        with _open(package) as file:
            try:
                yield from _read_package_locations(package, file)
            except (ValueError, LookupError, zlib.error) as error:
                raise ValueError(f"{package}: {error}") from error


def read_indexes(packages: DataFrame) -> DataFrame:
    """Return the `package`, `url`, byte `offset` and `length` of every indexed record.

    Package paths are deduplicated and nulls are skipped. A package that is corrupt, has no index or
    contains a ZIP-compressed archive fails the job to avoid silently losing records.
    """
    partitioned_df = (
        packages.select("package")
        .dropna()
        .repartition(get_shuffle_partitions(packages.sparkSession), "package")
    )
    return map_partitions(partitioned_df.distinct(), _read_locations, LOCATION_SCHEMA)


def _split_record(raw: bytes) -> tuple[str, str | None, bytes]:
    header, _, body = (
        gzip.decompress(raw) if raw.startswith(GZIP_MAGIC) else raw
    ).partition(HEADER_TERMINATOR)
    fields = {
        name: value.strip()
        for name, _, value in (
            line.partition(b":") for line in header.lower().split(b"\r\n")
        )
    }
    length = int(fields.get(b"content-length", -1))
    if not header.startswith(b"WARC/") or not 0 <= length <= len(body):
        raise ValueError(
            f"an index points at something that is no whole WARC record: {header[:80]}"
        )
    if not fields.get(b"content-type", b"").startswith(b"application/http"):
        return header.decode(errors="replace"), None, body[:length]
    http_header, _, payload = body[:length].partition(HEADER_TERMINATOR)
    return header.decode(errors="replace"), http_header.decode("latin-1"), payload


def _coalesce_ranges(locations: Iterable[dict]) -> Iterator[list[range]]:
    group = []
    for location in locations:
        span = range(location["offset"], location["offset"] + location["length"])
        if group and (
            span.start - group[-1].stop > MAX_GAP_BYTES
            or span.stop - group[0].start > READ_RANGE_BYTES
        ):
            yield group
            group = []
        group.append(span)
    yield group


def _fetch_records(locations: Iterator[dict]) -> Iterator[tuple]:
    for package, package_locations in itertools.groupby(
        locations, itemgetter("package")
    ):
        with _open(package) as file:
            for ranges in _coalesce_ranges(package_locations):
                base_offset = ranges[0].start
                data = file.read_at(
                    max(span.stop for span in ranges) - base_offset, base_offset
                )
                yield from (
                    _split_record(
                        data[span.start - base_offset : span.stop - base_offset]
                    )
                    for span in ranges
                )


def extract_header(header_column: str, name: str) -> Column:
    """Return the value of the first header field called `name` in `header_column`, or null if missing or empty."""
    return F.nullif(
        F.regexp_extract(header_column, rf"(?i)\n\Q{name}\E:[ \t]*([^\r\n]*)", 1),
        F.lit(""),
    )


def read_records(locations: DataFrame) -> DataFrame:
    """Read one row per location, with `record_type`, `record_id`, `url`, `warc_head`, `http_head` and `payload`.

    Use `extract_header` to get other WARC or HTTP header fields. A record without an HTTP message has
    a null `http_head` and its entire content block as the payload; a revisit record's payload is empty.
    Payloads are never truncated or decoded. Empty input returns an empty DataFrame.
    """
    num_partitions = get_shuffle_partitions(locations.sparkSession)
    partitioned_df = locations.select("package", "offset", "length").repartition(
        num_partitions, "package", F.floor(F.col("offset") / READ_RANGE_BYTES)
    )
    return map_partitions(
        partitioned_df.sortWithinPartitions("package", "offset"),
        _fetch_records,
        RECORD_SCHEMA,
    ).select(
        extract_header("warc_head", "WARC-Type").alias("record_type"),
        extract_header("warc_head", "WARC-Record-ID").alias("record_id"),
        extract_header("warc_head", "WARC-Target-URI").alias("url"),
        "*",
    )
