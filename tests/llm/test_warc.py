"""Tests for reading and writing WACZ packages. All pages and corrupt packages are synthetic."""

from __future__ import annotations

import gzip
import json
import random
import zipfile
from collections import Counter

import pyarrow as pa
import pytest

from clickwake.llm.queries import ARCHIVED_PAGES_SQL, archive_pages
from clickwake.llm.warc_reader import (
    extract_header,
    list_packages,
    read_indexes,
    read_records,
)
from clickwake.llm.warc_writer import PAGE_ID, write_packages, list_committed_packages
from clickwake.llm.zip_directory import (
    CHUNK_BYTES,
    ZIP64_END_OF_CENTRAL_DIR,
    read_directory,
)
from tests.llm.support import (
    PAGE_COLUMNS,
    assert_equals_sql,
    create_documents_df,
    prose,
)
from tests.support import to_multiset, write_stream_file

HTML = [
    None,
    "",
    "é" * 50,
    "é" * 50,
    "x" * 99,
    "x" * 99,
    "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\x00" * 9,
]
HTML += [prose(random.Random(1), 400_000), *["<p>hot</p>" * 30] * 40]
ROWS = [(100 - i, f"https://example.org/{i}", html) for i, html in enumerate(HTML)]
EDGE_CASE_URL_ROWS = [
    (200, None, "a"),
    (201, "", "b"),
    (202, "http://é/ a\r\nWARC-Type: forged", "c"),
]


def record(url: str, body: bytes) -> bytes:
    header = f"WARC/1.0\r\nwarc-type: resource\r\nWARC-Target-URI: {url}\r\ncontent-length: {len(body)}\r\n\r\n"
    return header.encode() + body + b"\r\n\r\n"


def write_third_party_package(
    path,
    bodies_by_url: dict[str, bytes],
    index="index.cdx",
    archive_method=zipfile.ZIP_STORED,
    overshoot=0,
):
    archive, index_lines = b"", ["!meta 0 {}"]
    for url, body in bodies_by_url.items():
        length = len(record(url, body)) + overshoot
        entry = {
            "url": url,
            "filename": "é.warc",
            "offset": str(len(archive)),
            "length": length,
        }
        archive += record(url, body)
        index_lines.append(f"key 20250301000000 {json.dumps(entry)}")
    with zipfile.ZipFile(path, "w") as package:
        package.comment = b"PK\x05\x06" + bytes(40)
        package.writestr("pages/pages.jsonl", "{}" * 50)
        package.writestr("archive/é.warc", archive, archive_method)
        if index.endswith(".gz"):
            package.writestr(
                f"indexes/{index}",
                b"".join(gzip.compress(f"{line}\n".encode()) for line in index_lines),
            )
        else:
            package.writestr(
                f"indexes/{index}", "\n".join(index_lines), zipfile.ZIP_DEFLATED
            )


def test_payloads_round_trip_via_response_or_revisit_records(
    spark, tmp_path, either_plan
):
    rows = (
        ROWS
        + EDGE_CASE_URL_ROWS
        + [
            (None, "no:id", HTML[-1]),
            (None, "no:id", "only here" * 20),
            ROWS[2],
            ROWS[3],
        ]
    )
    output_dir = tmp_path / "with space"
    write_packages(
        create_documents_df(spark, rows, PAGE_COLUMNS),
        str(output_dir),
        package_bytes=4000,
    )
    (output_dir / "left-by-a-lost-task.wacz").write_bytes(b"PK")
    records_df = read_records(
        read_indexes(list_committed_packages(spark, str(output_dir)))
    ).select(
        "*",
        extract_header("warc_head", PAGE_ID).cast("long").alias("page"),
        extract_header("warc_head", "WARC-Refers-To").alias("origin"),
    )
    records = records_df.collect()
    payloads = {
        row.record_id: row.payload.decode()
        for row in records
        if row.record_type == "response"
    }
    restored = Counter(
        (row.page, payloads[row.origin or row.record_id]) for row in records
    )
    assert restored == Counter((page_id, html or "") for page_id, _, html in rows)
    assert Counter(row.payload for row in records if row.record_type == "revisit") == {
        b"": 42
    }
    edge_case_urls = {row.url for row in records if row.page in (200, 201, 202)}
    assert edge_case_urls == {"about:blank", "http://é/%20a%0D%0AWARC-Type:%20forged"}


def test_packages_are_readable_by_standard_tools(spark, tmp_path):
    assert (
        write_packages(
            create_documents_df(spark, ROWS, PAGE_COLUMNS),
            str(tmp_path),
            package_bytes=2000,
        ).count()
        > 6
    )
    for path in tmp_path.glob("*.wacz"):
        with zipfile.ZipFile(path) as package:
            assert package.testzip() is None
            assert gzip.decompress(package.read("archive/data.warc.gz")).startswith(
                b"WARC/1.1\r\n"
            )
            index_lines = package.read("indexes/index.cdxj").splitlines()
            assert index_lines == sorted(index_lines) and index_lines[0].startswith(
                b"org,example)/"
            )


@pytest.mark.parametrize("zip64, index", [(False, "index.cdx"), (True, "index.cdx.gz")])
def test_reads_only_selected_records_from_third_party_package(
    spark, tmp_path, monkeypatch, zip64, index
):
    if zip64:
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    path = tmp_path / "foreign.wacz"
    write_third_party_package(path, {"a:": b"first", "b:": b"second", "c:": b""}, index)
    assert (ZIP64_END_OF_CENTRAL_DIR[0] in path.read_bytes()) == zip64
    path.write_bytes(
        path.read_bytes().replace(
            record("b:", b"second"), bytes(len(record("b:", b"second")))
        )
    )
    selected_df = read_indexes(list_packages(spark, str(tmp_path))).where("url <> 'b:'")
    records_df = read_records(selected_df).select(
        "record_type", "url", "http_head", "payload"
    )
    assert set(to_multiset(records_df)) == {
        ("resource", "a:", None, b"first"),
        ("resource", "c:", None, b""),
    }


@pytest.mark.parametrize(
    "flaw",
    [
        {"index": "other.txt"},
        {"archive_method": zipfile.ZIP_DEFLATED},
        {"overshoot": 1},
    ],
)
def test_package_without_range_read_support_raises_with_filename(spark, tmp_path, flaw):
    write_third_party_package(tmp_path / "flawed.wacz", {"a:": b"body"}, **flaw)
    with pytest.raises(Exception, match="flawed.wacz"):
        read_indexes(list_packages(spark, str(tmp_path))).collect()


@pytest.mark.parametrize(
    "old, new",
    [(b"\norg,", b"\n!rg,"), (b'"offset"', b'"offsex"')],
    ids=["hidden", "garbled"],
)
def test_corrupt_index_line_raises_with_filename(spark, tmp_path, old, new):
    write_packages(
        create_documents_df(spark, ROWS[:3], PAGE_COLUMNS).coalesce(1), str(tmp_path)
    )
    [path] = tmp_path.glob("*.wacz")
    path.write_bytes(path.read_bytes().replace(old, new, 1))
    with pytest.raises(Exception, match=path.name):
        read_indexes(list_committed_packages(spark, str(tmp_path))).collect()


@pytest.mark.parametrize("method", [zipfile.ZIP_STORED, zipfile.ZIP_DEFLATED])
def test_reads_multi_chunk_gzipped_index_and_rejects_truncation(
    spark, tmp_path, method
):
    def round_trip_index(index: bytes):
        with zipfile.ZipFile(tmp_path / "long.wacz", "w") as package:
            package.writestr("archive/a.warc", bytes(9000))
            package.writestr("indexes/index.cdx.gz", index, method)
        return read_indexes(list_packages(spark, str(tmp_path))).collect()

    entries = (
        {"url": str(offset), "filename": "a.warc", "offset": offset, "length": 1}
        for offset in range(9000)
    )
    index = b"".join(
        gzip.compress(f"key 0 {json.dumps(entry)}\n".encode()) for entry in entries
    )
    assert len(index) > 2 * CHUNK_BYTES
    assert sorted(int(row.url) for row in round_trip_index(index)) == list(range(9000))
    with pytest.raises(Exception, match="long.wacz: a gzipped index is cut off"):
        round_trip_index(index[:-20])


@pytest.mark.parametrize("kept_bytes", [0, 3, 200])
def test_rejects_truncated_zip_file(tmp_path, kept_bytes):
    write_third_party_package(tmp_path / "whole.wacz", {"a:": b"body"})
    with pytest.raises(ValueError, match="ZIP"):
        read_directory(
            pa.BufferReader((tmp_path / "whole.wacz").read_bytes()[:kept_bytes])
        )


@pytest.mark.parametrize("rows", [[], ROWS + EDGE_CASE_URL_ROWS], ids=["empty", "odd"])
def test_small_tables_match_reference_sql(spark, tmp_path, rows):
    write_stream_file(tmp_path / "pages.parquet", rows, PAGE_COLUMNS)
    assert_equals_sql(
        archive_pages(spark, str(tmp_path)), str(tmp_path), "pages", ARCHIVED_PAGES_SQL
    )


def test_sample_matches_reference_sql(spark, sample_dir):
    assert_equals_sql(
        archive_pages(spark, sample_dir), sample_dir, "pages", ARCHIVED_PAGES_SQL
    )
