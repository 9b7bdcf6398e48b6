"""Test that pages round-trip through chunked WARC writes and reads."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import tracemalloc
from collections import defaultdict

import pytest

from racetrace.llm.queries import archive_round_trip
from racetrace.llm.warc import write_pages_to_warc, parse_archived_pages
from racetrace.llm.warc_files import read_archives, stream_chunks, write_archives
from tests.llm.support import with_conflicting_columns, records, read_parquet_rows
from tests.support import make_df, collect_tuples

PAGES_SCHEMA = "page_id bigint, url string, html string"

# Two of these pages contain synthetic header lines to test header injection.
EDGE_CASE_PAGES = [
    (1, "https://a.example/", "same é" * 10),
    (7, "https://b.example/", "same é" * 10),
    (7, "https://b.example/", "same é" * 10),
    (None, "https://c.example/", "same é" * 10),
    (2, None, None),
    (3, "https://d.example/\r\nWARC-Type: revisit", ""),
    (4, "https://e.example/", "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"),
    (5, "https://f.example/", "x" * 64),
    (6, "https://g.example/", "😀 long " * 3000),
]


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def reference_warc_record(payload: bytes) -> bytes:
    header = f"WARC/1.0\r\nWARC-Type: resource\r\nwarc-record-id: <urn:x>\r\nContent-Length: {len(payload)}\r\n\r\n"
    return header.encode() + payload + b"\r\n\r\n"


@pytest.fixture(scope="module")
def odd_archives(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("archives") / "odd pages"
    write_pages_to_warc(
        with_conflicting_columns(make_df(spark, PAGES_SCHEMA, EDGE_CASE_PAGES)),
        str(archive_dir),
        chunk_bytes=32,
    )
    return archive_dir


def test_stored_pages_round_trip(spark, small_dir):
    payloads = {
        row["page_id"]: row["html"].encode()
        for row in read_parquet_rows(small_dir, "pages")
    }
    actual = collect_tuples(
        archive_round_trip(spark, small_dir).select(
            "page_id", "payload_bytes", "payload_digest"
        )
    )
    assert actual == [
        (page_id, len(payload), digest(payload))
        for page_id, payload in sorted(payloads.items())
    ]


def test_duplicates_become_revisit_records_referring_to_largest_id(spark, odd_archives):
    pages_by_id = {
        row["page_id"]: row
        for row in records(
            parse_archived_pages(read_archives(spark, str(odd_archives)))
        )
    }
    assert {
        page_id: row["refers_to"]
        for page_id, row in pages_by_id.items()
        if row["record_type"] == "revisit"
    } == {
        None: 7,
        1: 7,
        2: 3,
    }
    for page_id, _, html in EDGE_CASE_PAGES:
        payload, row = (html or "").encode(), pages_by_id[page_id]
        assert (row["payload_bytes"], row["payload_digest"], row["verified"]) == (
            len(payload),
            digest(payload),
            True,
        )
    content = b"".join(
        gzip.decompress(file.read_bytes()) for file in odd_archives.glob("*.warc.gz")
    )
    assert (
        content.count(b"WARC-Record-ID"),
        content.count(EDGE_CASE_PAGES[0][2].encode()),
    ) == (8, 1)


def test_chunks_include_cumulative_payload_digest(spark, odd_archives):
    payloads = defaultdict(bytes)
    for chunk in sorted(
        records(read_archives(spark, str(odd_archives), 50)),
        key=lambda row: row["chunk_no"],
    ):
        payloads[chunk["record_id"]] += chunk["data"]
        prefix = payloads[chunk["record_id"]]
        assert len(chunk["data"]) <= 50 and (chunk["end_offset"], chunk["digest"]) == (
            len(prefix),
            digest(prefix),
        )
    assert set(payloads.values()) == {
        (html or "").encode() for _, _, html in EDGE_CASE_PAGES
    }


def test_writer_accepts_shuffled_chunks_and_raises_on_missing_chunk(
    spark, odd_archives, tmp_path
):
    chunks_df = read_archives(spark, str(odd_archives), 100)
    write_archives(chunks_df.repartition(4), str(tmp_path / "copy"), archive_bytes=1)
    assert len(list((tmp_path / "copy").glob("*.warc.gz"))) == 8
    (tmp_path / "copy" / "abandoned-attempt.warc.gz").write_bytes(b"half a file")
    assert collect_tuples(
        read_archives(spark, str(tmp_path / "copy"), 100)
    ) == collect_tuples(chunks_df)
    with pytest.raises(Exception, match="out of sequence"):
        write_archives(chunks_df.where("chunk_no != 3"), str(tmp_path / "broken"))


def test_small_duplicates_remain_responses_and_empty_input_writes_no_records(
    spark, tmp_path
):
    write_pages_to_warc(
        make_df(spark, PAGES_SCHEMA, EDGE_CASE_PAGES),
        str(tmp_path / "some"),
        min_revisit_bytes=70,
    )
    revisits_df = parse_archived_pages(
        read_archives(spark, str(tmp_path / "some"))
    ).where("record_type = 'revisit'")
    assert collect_tuples(revisits_df.select("page_id")) == [(None,), (1,)]
    write_pages_to_warc(make_df(spark, PAGES_SCHEMA, []), str(tmp_path / "none"))
    assert (
        records(parse_archived_pages(read_archives(spark, str(tmp_path / "none"))))
        == []
    )


def test_reads_external_files_without_manifest(spark, tmp_path):
    (tmp_path / "plain.warc").write_bytes(reference_warc_record(b"one"))
    (tmp_path / "packed.warc.gz").write_bytes(
        gzip.compress(reference_warc_record(b"two"))
    )
    assert collect_tuples(read_archives(spark, str(tmp_path)).select("data")) == [
        (b"one",),
        (b"two",),
    ]


@pytest.mark.parametrize(
    "content",
    [reference_warc_record(b"payload")[:-6], reference_warc_record(b"payload")[1:]],
)
def test_corrupt_file_raises(content):
    with pytest.raises(ValueError, match="declared length|not a WARC header"):
        list(stream_chunks(io.BytesIO(content), 4))


def test_reader_does_not_load_whole_record_into_memory():
    payload = bytes(32 << 20)
    stream = gzip.GzipFile(
        fileobj=io.BytesIO(gzip.compress(reference_warc_record(payload), 1))
    )
    tracemalloc.start()
    actual = [
        (size, payload_digest)
        for chunk, size, payload_digest in stream_chunks(stream, 1 << 14)
        if chunk.is_last
    ]
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert actual == [(len(payload), digest(payload))] and peak_bytes < 1 << 20
