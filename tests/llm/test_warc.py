import base64
import gzip
import hashlib
import io
import random
from collections import Counter
from datetime import datetime, timezone

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from goingconcern.llm import queries
from goingconcern.llm.capture_index import index_captures, url_key
from goingconcern.llm.loser_tree import merge_runs
from goingconcern.llm.warc import write_archives
from goingconcern.llm.warc_records import (
    CorruptArchiveError,
    compress_record,
    read_records,
)
from goingconcern.session import create_local_df
from tests.llm.corpora import generate_text, read_stored_rows, count_row_occurrences

PAGE_SCHEMA = "page_id long, url string, html string"


def get_payload_length_and_digest(html):
    data = (html or "").encode()
    return len(data), base64.b32encode(hashlib.sha1(data).digest()).decode()


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.integers(0, 20)).map(sorted), max_size=13))
def test_loser_tree_merges_any_number_of_runs(runs):
    assert list(merge_runs(runs)) == sorted(item for run in runs for item in run)


@pytest.mark.parametrize(
    ("url", "key"),
    [
        ("https://www.Example.org/a/?y=2&x=1#top", "org,example)/a?x=1&y=2"),
        ("http://user@blog.example.org:80", "org,example,blog)/"),
        ("http://example.org:8080?q", "org,example:8080)/?q"),
        ("Not a URL", "not a url"),
    ],
)
def test_url_key(url, key):
    assert url_key(url) == key


def test_edge_case_pages_round_trip(spark, tmp_path):
    # Synthetic pages: one payload mimics a WARC record and one URL attempts header injection.
    nested_record = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\né\r\n\r\n"
    long_text = generate_text(0, 400_000)
    rows = [
        ((7, "http://a.example/", "same"), "revisit", 3),
        ((3, "http://b.example/", "same"), "response", None),
        ((3, "http://b.example/", "same"), "response", None),
        ((None, "http://c.example/", "same"), "revisit", 3),
        ((-1, None, None), "response", None),
        ((4, "", ""), "revisit", -1),
        (
            (5, "http://d.example/ü x\r\nWARC-Type: revisit", nested_record),
            "response",
            None,
        ),
        ((6, "http://e.example/", long_text), "response", None),
    ]
    pages_df = create_local_df(spark, [page for page, _, _ in rows], PAGE_SCHEMA)
    write_archives(
        pages_df.withColumns({"content": F.lit(1), "own": F.lit(2)}), str(tmp_path)
    )
    index_df = index_captures(spark, str(tmp_path))
    columns = "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    assert count_row_occurrences(index_df, *columns) == Counter(
        (page[0], *get_payload_length_and_digest(page[2]), record_type, refers_to)
        for page, record_type, refers_to in rows
    )

    def read_indexed_record(row):
        member = (tmp_path / row.file).read_bytes()[
            row.offset : row.offset + row.length
        ]
        assert gzip.decompress(member).startswith(b"WARC/1.1\r\n")
        return next(read_records(io.BytesIO(member)))

    records = {row.page_id: read_indexed_record(row) for row in index_df.collect()}
    assert (
        records[5].block.endswith(nested_record.encode())
        and b"same" not in records[7].block
    )
    assert records[7].headers["warc-refers-to"] == records[3].headers["warc-record-id"]


def test_small_payloads_are_never_revisits(spark, tmp_path):
    rows = [(1, "u", "abc"), (2, "u", "abc"), (3, "u", "abcd"), (4, "u", "abcd")]
    write_archives(
        create_local_df(spark, rows, PAGE_SCHEMA), str(tmp_path), min_revisit_bytes=4
    )
    revisits_df = index_captures(spark, str(tmp_path)).filter("record_type = 'revisit'")
    assert count_row_occurrences(revisits_df, "page_id", "refers_to") == Counter(
        [(4, 3)]
    )


def test_index_is_sorted_and_hot_url_is_spread_across_partitions(spark, tmp_path):
    rng = random.Random(0)
    rows = [
        (
            page_id,
            f"http://site{rng.randrange(40) * (page_id % 2)}.example/",
            str(page_id),
            datetime.fromtimestamp(rng.randrange(300), timezone.utc),
        )
        for page_id in range(2000)
    ]
    pages_df = create_local_df(spark, rows, f"{PAGE_SCHEMA}, fetched timestamp")
    write_archives(pages_df, str(tmp_path), time_col="fetched", file_bytes=50_000)
    index_df = index_captures(spark, str(tmp_path), run_entries=37, part_entries=200)
    index_df = index_df.withColumn("second", F.unix_seconds("captured_at"))
    index_rows = sorted(index_df.collect(), key=lambda row: (row.part, row.position))
    assert [(row.url_key, row.second) for row in index_rows] == sorted(
        (url_key(url), fetched_at.timestamp()) for _, url, _, fetched_at in rows
    )
    assert max(Counter(row.part for row in index_rows).values()) < 700


def test_detects_corrupt_records():
    member = compress_record(
        {"WARC-Type": "resource"}, generate_text(0, 100).encode(), 1
    )
    # Deliberate corruption: truncation, overwritten bytes, and modified content in a valid gzip member.
    altered_member = gzip.compress(gzip.decompress(member)[:-5] + b"?\r\n\r\n")
    for corrupt_member in (
        member[:-9],
        member[:60] + b"damage" + member[66:],
        altered_member,
    ):
        with pytest.raises(CorruptArchiveError):
            list(read_records(io.BytesIO(member + corrupt_member)))


def test_empty_table(spark, tmp_path):
    write_archives(create_local_df(spark, [], PAGE_SCHEMA), str(tmp_path))
    assert not count_row_occurrences(index_captures(spark, str(tmp_path)))


def test_query_matches_brute_force(spark, small_dir):
    first_id_by_payload, expected = {}, Counter()
    for page_id, html in sorted(
        read_stored_rows(small_dir, "pages", "page_id", "html")
    ):
        first_id = first_id_by_payload.setdefault(html or "", page_id)
        type_and_reference = (
            ("response", None) if first_id == page_id else ("revisit", first_id)
        )
        expected[
            (page_id, *get_payload_length_and_digest(html), *type_and_reference)
        ] += 1
    result_df = queries.archived_captures(spark, small_dir)
    assert count_row_occurrences(result_df, *result_df.columns[:5]) == expected


def test_hot_payload_duplicates_refer_to_single_response(spark, tmp_path, small_salts):
    rows = [
        (n, f"http://a.example/{n}", "same" if n % 2 else f"page {n}")
        for n in range(200)
    ]
    write_archives(create_local_df(spark, rows, PAGE_SCHEMA), str(tmp_path))
    assert count_row_occurrences(
        index_captures(spark, str(tmp_path)), "page_id", "refers_to"
    ) == Counter((n, 1 if n % 2 and n > 1 else None) for n in range(200))
