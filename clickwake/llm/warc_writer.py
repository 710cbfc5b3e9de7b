"""Write web pages as WARC records to indexed ZIP packages, deduplicating identical payloads.

Spark builds the records, and each task streams its partition to uniquely named packages. The package
manifest is committed like any other table, so orphan files from failed tasks are never read.
"""

from __future__ import annotations

import gzip
import hashlib
import itertools
import json
import zipfile
from collections.abc import Iterator
from datetime import UTC, datetime
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwake.llm.rows import column, join_by_key, row_key, sanitize_text
from clickwake.llm.workers import map_partitions
from clickwake.plans.groups import with_group_stats
from clickwake.plans.reuse import block_filter_pushdown, materialized
from clickwake.storage import Folder, resolve_arrow_path

PAGE_ID = "WARC-Page-ID"
REFERS_TO_PAGE_ID = "WARC-Refers-To-Page-ID"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
ARCHIVE = "data.warc.gz"
INDEX = "indexes/index.cdxj"
MANIFEST = "manifest"
MAX_PACKAGE_BYTES = 1 << 30
# The index is sorted in memory, so also roll over to a new package when the index reaches this size.
MAX_INDEX_BYTES = 32 << 20


def _record_id(page_id: Column, digest: Column) -> Column:
    """Build a deterministic UUID, so a revisit record can reference its response without a join."""
    md5_hex = F.md5(F.concat_ws(" ", page_id.cast("string"), digest))
    return F.regexp_replace(
        md5_hex, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _build_header_block(first_line: str, fields: dict[str, Column | str]) -> Column:
    """Build a header block as a binary column, omitting null fields."""
    lines = (
        F.concat(F.lit(f"{name}: "), F.lit(value).cast("string"))
        for name, value in fields.items()
    )
    return F.concat_ws("\r\n", F.lit(first_line), *lines, F.lit("\r\n")).cast("binary")


def _to_single_line(text: Column) -> Column:
    for char in " \t\r\n":
        text = F.replace(text, F.lit(char), F.lit(f"%{ord(char):02X}"))
    return text


def _build_records(captures_df: DataFrame, captured_at: datetime) -> DataFrame:
    """Serialise each capture to a complete WARC `record`, along with its index fields."""
    url = _to_single_line(F.coalesce(F.nullif("url", F.lit("")), F.lit("about:blank")))
    is_revisit = F.col("is_revisit")
    digest = F.concat(F.lit("sha256:"), "digest")
    http_header = _build_header_block(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": F.col("size")},
    )
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id(F.col("id"), digest),
        "WARC-Date": f"{captured_at:%Y-%m-%dT%H:%M:%SZ}",
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": digest,
        PAGE_ID: _to_single_line(F.col("id").cast("string")),
        "WARC-Profile": F.when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, _record_id(F.col("first_id"), digest)),
        REFERS_TO_PAGE_ID: _to_single_line(F.col("first_id").cast("string")),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": F.octet_length(http_header) + F.octet_length("payload"),
    }
    host, path_and_query = (
        F.regexp_extract(F.lower(url), r"^(?:\w+://(?:www\.)?([^/?#]*))?([^#]*)", group)
        for group in (1, 2)
    )
    return captures_df.select(
        F.concat(
            _build_header_block("WARC/1.1", fields),
            http_header,
            "payload",
            F.lit(b"\r\n\r\n"),
        ).alias("record"),
        F.concat(
            F.array_join(F.reverse(F.split(host, r"\.")), ","),
            F.lit(")"),
            path_and_query,
        ).alias("sort_key"),
        url.alias("url"),
        F.when(is_revisit, "warc/revisit").otherwise("text/html").alias("mime"),
        digest.alias("digest"),
    )


def _write_package(
    package: zipfile.ZipFile,
    records: Iterator[dict],
    captured_at: datetime,
    package_bytes: int,
) -> None:
    """Write records until the package reaches a size limit, then append its index and `datapackage.json`."""
    index_lines, offset, index_size, checksum, timestamp = (
        [],
        0,
        0,
        hashlib.sha256(),
        f"{captured_at:%Y%m%d%H%M%S}",
    )
    with package.open(f"archive/{ARCHIVE}", "w", force_zip64=True) as archive:
        for entry in records:
            compressed = gzip.compress(entry.pop("record"), compresslevel=1, mtime=0)
            archive.write(compressed)
            checksum.update(compressed)
            entry |= {
                "status": 200,
                "filename": ARCHIVE,
                "offset": offset,
                "length": len(compressed),
            }
            index_lines.append(
                f"{entry.pop('sort_key')} {timestamp} {json.dumps(entry)}\n".encode()
            )
            offset, index_size = offset + len(compressed), index_size + len(
                index_lines[-1]
            )
            if offset >= package_bytes or index_size >= MAX_INDEX_BYTES:
                break
    index = b"".join(sorted(index_lines))
    package.writestr(INDEX, index)
    resources = [
        {
            "name": path.rpartition("/")[2],
            "path": path,
            "hash": f"sha256:{hasher.hexdigest()}",
            "bytes": size,
        }
        for path, hasher, size in (
            (f"archive/{ARCHIVE}", checksum, offset),
            (INDEX, hashlib.sha256(index), len(index)),
        )
    ]
    package.writestr(
        "datapackage.json",
        json.dumps({"profile": "data-package", "resources": resources}),
    )


def _build_captures(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Classify pages as responses or revisits. Revisits need only metadata, so finding them shuffles no payloads."""
    join_key = row_key("id", "payload")
    metadata = {"digest": F.sha2("payload", 256), "size": F.octet_length("payload")}
    candidates_df = (
        pages.withColumns({**metadata, "row_key": join_key})
        .where(F.col("size") >= min_revisit_bytes)
        .drop("payload")
    )
    grouped_df = with_group_stats(
        materialized(candidates_df, "payloads"),
        ["digest"],
        "row_key",
        first_id=F.col("id"),
    )
    revisits_df = materialized(
        grouped_df.where("NOT id <=> first_id").drop("group_size"), "revisits"
    )
    responses_df = block_filter_pushdown(
        join_by_key(
            pages, join_key, revisits_df.select("row_key"), "left_anti"
        ).withColumns(metadata)
    )
    return responses_df.withColumn("is_revisit", F.lit(False)).unionByName(
        revisits_df.withColumns({"is_revisit": F.lit(True), "payload": F.lit(b"")}),
        allowMissingColumns=True,
    )


def write_packages(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 100,
    package_bytes: int = MAX_PACKAGE_BYTES,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Write one WARC record per row to a new folder on shared storage, and return the committed package paths.

    The payload is the full HTML in UTF-8; null is treated as empty. Identical payloads of at least
    `min_revisit_bytes` are deduplicated: the page with the smallest id is the response, and the others
    become revisit records. Null ids sort last and are omitted from the header. Duplicate rows produce
    duplicate records. A null or empty URL becomes `about:blank`, and whitespace in URLs is
    percent-encoded. Empty input produces no packages.
    """
    spark, captured_at = pages.sparkSession, (captured_at or datetime.now()).astimezone(
        UTC
    )
    folder = Folder(spark, folder).uri()
    pages = pages.select(
        column(id_column).alias("id"),
        column(url_column).alias("url"),
        sanitize_text(html_column).cast("binary").alias("payload"),
    )

    def write_partition(records: Iterator[dict]) -> Iterator[tuple[str]]:
        filesystem, path = resolve_arrow_path(folder)
        filesystem.create_dir(path)
        for first_record in records:
            filename = f"{uuid4().hex}.wacz"
            with filesystem.open_output_stream(
                f"{path}/{filename}", buffer_size=1 << 20
            ) as file:
                with zipfile.ZipFile(file, "w") as package:
                    _write_package(
                        package,
                        itertools.chain([first_record], records),
                        captured_at,
                        package_bytes,
                    )
            yield (f"{folder}/{filename}",)

    records_df = _build_records(_build_captures(pages, min_revisit_bytes), captured_at)
    map_partitions(records_df, write_partition, "package STRING").write.parquet(
        f"{folder}/{MANIFEST}"
    )
    return list_committed_packages(spark, folder)


def list_committed_packages(spark: SparkSession, folder: str) -> DataFrame:
    """Return the `package` paths that `write_packages` committed to the folder's manifest."""
    return spark.read.schema("package STRING").parquet(f"{folder}/{MANIFEST}")
