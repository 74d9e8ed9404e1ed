"""Tests for WARC I/O. All pages and archives are synthetic, and some archives are intentionally corrupt."""

import gzip
import hashlib
import tracemalloc
from datetime import datetime, timezone

import pytest

from cotally.llm import plans, plans_sql, warc_files
from cotally.llm.warc import (
    archive_pages,
    extract_header_field,
    build_page_chunks,
    build_record_index,
)
from cotally.llm.warc_files import read_chunks, write_chunks
from tests.llm.support import with_conflicting_columns
from tests.support import (
    assert_same_table,
    configured,
    data_dir,
    create_df,
    collect_sorted_rows,
    run_sql,
)

PAGES_SCHEMA = "page_id bigint, url string, html string"


def sha1_hex(data: bytes) -> str:
    return hashlib.sha1(data).hexdigest()


def build_resource_record(payload: bytes, extra_headers: str = "") -> bytes:
    header = f"WARC/1.0\r\nwarc-type: resource\r\nwarc-record-id: <urn:x>\r\n{extra_headers}content-length: {len(payload)}"
    return header.encode() + b"\r\n\r\n" + payload + b"\r\n\r\n"


def test_archived_pages_query_matches_reference_sql(spark):
    folder = data_dir("sf0.001")
    assert_same_table(
        plans.archived_pages(spark, folder).toArrow(),
        run_sql(plans_sql.ARCHIVED_PAGES, folder),
    )


def test_edge_case_pages_round_trip_in_chunks_with_running_digests(spark, tmp_path):
    htmls = [
        None,
        "",
        "x" * 999,
        "x" * 999,
        *["é" * 500] * 3,
        "\r\n\r\nWARC/1.1\r\n\0",
        "漢字 long" * 300_000,
    ]
    urls = [
        None,
        "",
        "http://a.test/a b\r\nWARC-Type: revisit",
        *(f"http://a.test/é{n}" for n in range(3, 9)),
    ]
    rows = [
        *zip(range(9), urls, htmls),
        (None, "http://a.test", "no id"),
        *[(9, "http://a.test", "twice")] * 2,
    ]
    pages_df = with_conflicting_columns(
        create_df(spark, rows, PAGES_SCHEMA), "payload", "capture"
    )
    folder = str(tmp_path / "my archives")
    assert write_chunks(build_page_chunks(pages_df, chunk_bytes=70_001), folder) == len(
        rows
    )

    chunks_df = read_chunks(spark, folder, chunk_bytes=500_000)
    index_rows = build_record_index(chunks_df).collect()
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in rows]
    actual = [
        (row.page_id, row.payload_bytes, row.payload_digest, row.error)
        for row in index_rows
    ]
    assert sorted(actual, key=str) == sorted(
        ((n, len(data), sha1_hex(data), None) for n, data in payloads), key=str
    )
    assert {
        row.page_id: row.refers_to
        for row in index_rows
        if row.record_type != "response"
    } == {4: 6, 5: 6}
    records_by_page_id = {row.page_id: row for row in index_rows}
    assert [records_by_page_id[n].url for n in (0, 2)] == [
        "about:blank",
        "http://a.test/a%20b%0D%0AWARC-Type:%20revisit",
    ]
    revisits_df = chunks_df.select(
        extract_header_field("warc_head", "WARC-Refers-To"), "bytes_so_far"
    ).dropna()
    assert (
        collect_sorted_rows(revisits_df) == [(records_by_page_id[6].record_id, 0)] * 2
    )

    reassembled = b""
    for chunk_no, chunk in enumerate(
        chunks_df.filter(
            chunks_df.record_id == records_by_page_id[8].record_id
        ).collect()
    ):
        reassembled += chunk.data
        assert len(chunk.data) <= 500_000 and (chunk.chunk_no, chunk.sha1_so_far) == (
            chunk_no,
            sha1_hex(reassembled),
        )
    assert reassembled == htmls[8].encode()


def test_archives_follow_warc_format_and_can_be_copied_in_chunks(spark, tmp_path):
    fetched_at = datetime(2025, 1, 6, 12, 30, tzinfo=timezone.utc)
    pages_df = create_df(
        spark,
        [(1, "http://a.test", "<p>hello</p>", fetched_at)],
        f"{PAGES_SCHEMA}, seen timestamp",
    )
    with configured(spark, {"spark.sql.codegen.wholeStage": False}):
        archive_pages(pages_df, str(tmp_path / "first"), fetched_at="seen")
    write_chunks(
        read_chunks(spark, str(tmp_path / "first"), chunk_bytes=5),
        str(tmp_path / "copy"),
    )
    copied, original = (
        gzip.decompress(path.read_bytes())
        for path in sorted(tmp_path.glob("*/*.warc.gz"))
    )
    header, _, block = original.partition(b"\r\n\r\n")
    assert original == copied and block.startswith(b"HTTP/1.1 200 OK\r\n")
    assert block.endswith(b"\r\n\r\n<p>hello</p>\r\n\r\n")
    expected = {
        b"WARC/1.1",
        b"WARC-Date: 2025-01-06T12:30:00Z",
        b"Content-Length: %d" % (len(block) - 4),
    }
    assert expected < set(header.split(b"\r\n"))
    with pytest.raises(FileExistsError):
        write_chunks(
            read_chunks(spark, str(tmp_path / "first")), str(tmp_path / "copy")
        )


def test_corruption_is_reported_without_losing_earlier_records(spark, tmp_path):
    (tmp_path / "a.warc").write_bytes(
        build_resource_record(b"whole") + build_resource_record(b"x" * 100)[:-50]
    )
    (tmp_path / "b.warc.gz").write_bytes(
        gzip.compress(build_resource_record(b"whole"))
        + gzip.compress(build_resource_record(b"lost"))[:-20]
    )
    (tmp_path / "c.warc").write_bytes(
        build_resource_record(
            b"changed", f"WARC-Payload-Digest: sha1:{sha1_hex(b'original')}\r\n"
        )
    )
    index_df = build_record_index(read_chunks(spark, str(tmp_path))).selectExpr(
        "payload_bytes", "error IS NULL"
    )
    assert collect_sorted_rows(index_df) == [
        (None, False),
        (None, False),
        (5, True),
        (5, True),
        (7, False),
    ]


def test_large_record_is_streamed_with_bounded_memory(tmp_path):
    (tmp_path / "huge.warc.gz").write_bytes(
        gzip.compress(build_resource_record(bytes(40_000_000)), 1)
    )
    tracemalloc.start()
    n_bytes = sum(
        len(row["data"])
        for row in warc_files._iter_archive_chunks(
            f"file:{tmp_path}/huge.warc.gz", 2**18
        )
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert n_bytes == 40_000_000 and peak_bytes < 5_000_000


def test_empty_input_produces_empty_archive(spark, tmp_path):
    assert (
        archive_pages(create_df(spark, [], PAGES_SCHEMA), str(tmp_path / "none")) == 0
    )
    assert build_record_index(read_chunks(spark, str(tmp_path / "none"))).count() == 0
