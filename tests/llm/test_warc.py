import gzip
import hashlib
from collections import Counter
from datetime import UTC, datetime

import pytest
from pyspark.errors import AnalysisException, PythonException

from panelworks.llm.warc import WarcCollection, coalesce_ranges
from tests.llm.corpus import (
    collect_by_id,
    generate_text,
    records,
    table,
    with_conflicting_columns,
)

PAGE_SCHEMA = "page_id BIGINT, url STRING, html STRING"
# Synthetic page content that mimics the boundary between two WARC records.
FAKE_WARC_HEADER = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"


def write_collection(spark, output_dir, pages, **options):
    collection = WarcCollection(spark, str(output_dir))
    collection.write(
        with_conflicting_columns(
            table(spark, PAGE_SCHEMA, pages), "payload", "offset", "record_type"
        ),
        **options,
    )
    return collection


def test_round_trips_edge_case_long_and_duplicate_pages(spark, tmp_path):
    html_100_bytes = "é" * 50
    html_99_bytes = "x" * 99
    pages = [
        (5, "https://a.example/5", html_100_bytes),
        *[(3, "https://a.example/3", html_100_bytes)] * 2,
        (None, "https://a.example/none", html_100_bytes),
        (6, "https://a.example/6", html_99_bytes),
        (7, None, html_99_bytes),
        (8, "https://a.example/\r\nWARC-Type: é", FAKE_WARC_HEADER),
        (0, "", None),
        (-9, "https://a.example/long", generate_text(1, 700_000)),
    ]
    rows = records(write_collection(spark, tmp_path / "with space", pages).read_pages())
    expected = Counter((page_id, (html or "").encode()) for page_id, _, html in pages)
    assert Counter((row["page_id"], row["payload"]) for row in rows) == expected
    revisits = [
        (row["page_id"], row["refers_to"])
        for row in rows
        if row["record_type"] == "revisit"
    ]
    assert Counter(revisits) == Counter([(5, 3), (3, 3), (None, 3)])
    urls = {row["page_id"]: row["url"] for row in rows}
    assert (urls[7], urls[8], urls[0]) == (
        None,
        "https://a.example/%0D%0AWARC-Type:%20%C3%A9",
        "",
    )


def test_index_covers_valid_warc_archives_without_gaps_or_overlaps(spark, tmp_path):
    pages = [
        (page_id, f"https://a.example/{page_id}", generate_text(page_id % 30, 40))
        for page_id in range(50)
    ]
    options = {"captured_at": datetime(2024, 3, 21, tzinfo=UTC), "archive_bytes": 3000}
    entries = sorted(
        records(write_collection(spark, tmp_path, pages, **options).index()),
        key=lambda entry: entry["offset"],
    )
    archives = {
        path.name: path.read_bytes() for path in (tmp_path / "archives").iterdir()
    }
    end_offsets = Counter()
    for entry in entries:
        assert entry["offset"] == end_offsets[entry["archive"]]
        end_offsets[entry["archive"]] += entry["length"]
        record = gzip.decompress(
            archives[entry["archive"]][entry["offset"] :][: entry["length"]]
        )
        header, _, block = record.decode().partition("\r\n\r\n")
        _, url, html = pages[entry["page_id"]]
        content_length = len(block.removesuffix("\r\n\r\n").encode())
        required_headers = {
            f"WARC-Target-URI: {url}",
            "WARC-Date: 2024-03-21T00:00:00Z",
            f"Content-Length: {content_length}",
        }
        assert header.startswith("WARC/1.1\r\n") and required_headers <= set(
            header.split("\r\n")
        )
        assert (entry["url"], entry["payload_digest"]) == (
            url,
            hashlib.sha256(html.encode()).hexdigest(),
        )
        assert (html in block) == (entry["page_id"] < 30)
    assert len(archives) > 3 and end_offsets == {
        name: len(content) for name, content in archives.items()
    }


def test_reads_only_selected_ranges_and_detects_corruption(spark, tmp_path):
    collection = write_collection(
        spark,
        tmp_path,
        [(page_id, None, generate_text(page_id % 20, 40)) for page_id in range(30)],
    )
    corrupted_entry = collect_by_id(collection.index(), "page_id")[10]
    with (tmp_path / "archives" / corrupted_entry["archive"]).open("r+b") as archive:
        archive.seek(corrupted_entry["offset"] + corrupted_entry["length"] // 2)
        archive.write(b"deliberate damage")
    selected_rows = collect_by_id(
        collection.read_pages("page_id IN (9, 11, 25)"), "page_id"
    )
    pages = {page_id: row["payload"].decode() for page_id, row in selected_rows.items()}
    assert pages == {
        page_id: generate_text(page_id % 20, 40) for page_id in (9, 11, 25)
    }
    with pytest.raises(PythonException, match="DamagedRecordError"):
        collection.read_pages("page_id = 10").collect()


def test_coalesce_ranges_respects_max_gap_and_max_read():
    ranges = [(0, 10), (15, 10), (31, 9), (40, 60), (100, 1)]
    entries = [{"offset": offset, "length": length} for offset, length in ranges]
    groups = coalesce_ranges(entries, max_gap=5, max_read=50)
    assert [[entry["offset"] for entry in group] for group in groups] == [
        [0, 15],
        [31],
        [40],
        [100],
    ]


def test_empty_collection_round_trips_and_rejects_overwrite(spark, tmp_path):
    assert records(write_collection(spark, tmp_path, []).read_pages()) == []
    with pytest.raises(AnalysisException, match="already exists"):
        write_collection(spark, tmp_path, [])
