import gzip
import hashlib
from collections import Counter

import duckdb
import pytest

from nightmart.llm import warc
from nightmart.llm.warc_records import Capture, read_record, write_record
from tests.llm.corpora import with_conflicting_columns

# Synthetic pages. The first payload is exactly 1,000 bytes, and the last mimics a WARC record.
LARGE, SMALL = "é" * 500, "x" * 999
PAGES = [
    (1, "http://a.example/", LARGE),
    (1, "http://a.example/", LARGE),
    (9, None, LARGE),
    (9, None, LARGE),
    (4, "http://b.example/ü x\r\nWARC-Type: revisit", LARGE),
    (5, "", SMALL),
    (6, "http://c.example/", SMALL),
    (7, "http://d.example/", None),
    (8, "http://e.example/", ""),
    (10, "http://f.example/", "long " * 2_000_000),
    (11, "http://g.example/", "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"),
]


def make_pages_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(2)
    )


def test_pages_round_trip_with_payload_deduplication(either_spark, tmp_path):
    crawl_dir = tmp_path / "a crawl"
    null_id_pages = [
        (None, "no id", "x"),
        (None, None, LARGE),
        *[(None, None, "y" * 1000)] * 2,
    ]
    index_df = warc.write_archives(
        make_pages_df(either_spark, PAGES + null_id_pages),
        str(crawl_dir),
        file_bytes=1000,
    )
    expected = [
        (
            page_id,
            url,
            *(("revisit", 9) if page_id in (1, 4) else ("response", None)),
            (html or "").encode(),
        )
        for page_id, url, html in PAGES
    ]
    expected += [
        (None, "no id", "response", None, b"x"),
        (None, None, "revisit", 9, LARGE.encode()),
    ]
    expected += [(None, None, "response", None, b"y" * 1000)] * 2
    assert Counter(warc.read_pages(index_df, str(crawl_dir)).collect()) == Counter(
        expected
    )

    archives = {
        path.name: path.read_bytes() for path in (crawl_dir / "archives").iterdir()
    }
    entries = index_df.collect()
    assert len(archives) > 2 and sum(entry.length for entry in entries) == sum(
        map(len, archives.values())
    )
    for entry in entries:
        record = gzip.decompress(
            archives[entry.file][entry.offset : entry.offset + entry.length]
        )
        assert record.startswith(
            f"WARC/1.1\r\nWARC-Type: {entry.record_type}\r\n".encode()
        )
        assert (LARGE.encode() in record) == (entry.page_id == 9)


def test_reads_only_selected_records_and_their_revisit_targets(spark, tmp_path):
    index_df = warc.write_archives(make_pages_df(spark, PAGES), str(tmp_path))
    # Zero out the other records so that any attempt to parse them fails.
    for entry in index_df.filter("page_id NOT IN (4, 6, 9)").collect():
        with open(tmp_path / "archives" / entry.file, "r+b") as archive:
            archive.seek(entry.offset)
            archive.write(bytes(entry.length))
    rows = warc.read_pages(
        index_df.filter("page_id IN (4, 6)"), str(tmp_path)
    ).collect()
    assert {row.page_id: row.payload.decode() for row in rows} == {4: LARGE, 6: SMALL}


def test_coalesces_nearby_ranges_up_to_request_size_limit():
    ranges = [
        (0, 10),
        (0, 10),
        (10, 5),
        (900, 5),
        (10**6, 3 * 2**20),
        (10**6 + 3 * 2**20, 3 * 2**20),
    ]
    requests = warc.coalesce_ranges(
        {"offset": offset, "length": length} for offset, length in ranges
    )
    assert list(map(len, requests)) == [4, 1, 1]


def test_payload_digest_mismatch_raises():
    page = Capture(1, None, hashlib.sha1(b"promised").hexdigest())
    with pytest.raises(ValueError, match="digest"):
        read_record(write_record(page, b"delivered", "2024-05-01T00:00:00Z"))


def test_empty_input_produces_empty_index(spark, tmp_path):
    assert warc.read_pages(
        warc.write_archives(make_pages_df(spark, []), str(tmp_path)), str(tmp_path)
    ).isEmpty()
