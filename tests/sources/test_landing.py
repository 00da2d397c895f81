import gzip
from datetime import date

import pytest

from goingconcern.schema import RATIOS
from goingconcern.sources import feeds, landing
from goingconcern.sources.blocks import BLOCK_BYTES
from goingconcern.sources.inputs import read_source
from goingconcern.sources.listing import list_files
from tests.support import (
    get_largest_partition_share,
    make_source_df,
    collect_sorted_tuples,
    write_files,
)

LINE_COLUMNS = (
    "file_id",
    "file_path",
    "feed",
    "landed_at",
    "line_no",
    "raw_line",
    "reason",
    "values",
)


def parse(spark, feed, content):
    file_row = {"file_path": "a.txt", "feed": feed, "content": content}
    return landing.parse_files(make_source_df(spark, "landing_files", [file_row]))


def test_malformed_line_is_rejected_without_affecting_later_lines(spark):
    # Lines 4 to 6 are intentionally malformed.
    lines_df = parse(
        spark,
        "bankruptcies",
        '\ufeffFiled-On|"Company ID"|bankrupt|BANKRUPT\r\n'
        '2024-02-29|"a|""b"""| 1 |0\r\n'
        "\r\n"
        '2024-01-01|"open|1|0\r\n'
        "TOTAL|2\r\n"
        "2024-01-01|c|1|0|\r\n"
        '2024-02-30|""|yes|1',
    )
    assert collect_sorted_tuples(feeds.parse_filings(lines_df, [])) == [
        (None, None, None),
        ('a|"b"', 1, date(2024, 2, 29)),
    ]
    assert collect_sorted_tuples(landing.select_rejected_lines(lines_df, [])) == [
        (4, '2024-01-01|"open|1|0', "broken_quoting"),
        (5, "TOTAL|2", "too_few_fields"),
        (6, "2024-01-01|c|1|0|", "too_many_fields"),
    ]


def test_profile_columns_follow_training_order_regardless_of_header(spark):
    content = (
        "tax_rate,company,desk,net_worth_to_assets,company_id\n0, Ök ,x,n/a,id_1\n"
    )
    profiles_df = feeds.parse_profiles(parse(spark, "profiles", content), [])
    assert profiles_df.columns == ["company_id", "company", *RATIOS, "missing_ratios"]
    assert collect_sorted_tuples(
        profiles_df, "company", "tax_rate", "missing_ratios"
    ) == [(" Ök ", 0.0, 21)]


def test_large_file_in_table_is_parsed_across_partitions(spark):
    contents = ["id\nsmall\n", "id\n" + "same\n" * 800 + "cut,off\n"]
    rows = [{"feed": "ratios", "content": content} for content in contents]
    files_df = make_source_df(spark, "landing_files", rows)
    lines_df = landing.parse_files(files_df, one_task_bytes=100)
    assert get_largest_partition_share(lines_df) < 0.25
    assert collect_sorted_tuples(lines_df, *LINE_COLUMNS) == collect_sorted_tuples(
        landing.parse_files(files_df), *LINE_COLUMNS
    )


@pytest.mark.parametrize("block_bytes", [BLOCK_BYTES, 1000, 97])
def test_parse_folder_matches_parse_files_at_any_block_size(
    spark, odd_dir, tmp_path, block_bytes
):
    files_df = read_source(spark, odd_dir, "landing_files")
    folder = write_files(
        tmp_path / "in box+",
        dict(collect_sorted_tuples(files_df, "file_path", "content")),
    )
    lines_df = landing.parse_folder(spark, folder, files_df, block_bytes).filter(
        "line_no IS NOT NULL"
    )
    assert collect_sorted_tuples(lines_df, *LINE_COLUMNS) == collect_sorted_tuples(
        landing.parse_files(files_df), *LINE_COLUMNS
    )


@pytest.mark.parametrize("block_bytes", [BLOCK_BYTES, 1])
def test_trailing_carriage_return_is_preserved_at_any_block_size(
    spark, tmp_path, block_bytes
):
    # Both files are intentionally truncated between CR and LF.
    contents = {"ratios/a.csv": 'id\r\nwhole\r\n"cut"\r', "ratios/b.csv": "id\r\ncut\r"}
    lines_df = landing.parse_folder(
        spark, write_files(tmp_path, contents), block_bytes=block_bytes
    )
    assert collect_sorted_tuples(lines_df, "line_no", "raw_line", "reason") == [
        (2, "cut\r", None),
        (2, "whole", None),
        (3, '"cut"\r', "broken_quoting"),
    ]


def test_every_file_is_loaded_or_reported_regardless_of_name(spark, tmp_path):
    loaded_files = [
        "Mixed.Csv",
        "_late.csv",
        "_desk/z.txt",
        ".dot.csv",
        "a:b [1] 5%.TXT",
        "desk/ok.csv",
    ]
    skip_reasons = {
        "notes.md": "unsupported_type",
        "_temporary/0/part.csv": "unfinished_write",
    }
    contents = dict.fromkeys([*loaded_files, *skip_reasons], "id\nid_1\n") | {
        "empty.csv": "",
        "_SUCCESS": "",
    }
    write_files(tmp_path / "ratios", contents)
    (tmp_path / "ratios/packed.csv.gz").write_bytes(gzip.compress(b"id\nid_1\n"))
    lines_df = landing.parse_folder(spark, str(tmp_path))
    expected = (
        dict.fromkeys([*loaded_files, "packed.csv.gz"])
        | skip_reasons
        | {"empty.csv": "empty_file"}
    )
    assert collect_sorted_tuples(lines_df, "file_path", "feed", "reason") == sorted(
        (f"ratios/{name}", "ratios", reason) for name, reason in expected.items()
    )


def test_lists_all_files_in_wide_directory_tree(spark, tmp_path):
    contents = {f"{n % 2}/{n % 300}/deep/{n}.csv": "x" * n for n in range(600)}
    files_df = list_files(spark, write_files(tmp_path, contents))
    assert collect_sorted_tuples(files_df, "file_path", "size") == sorted(
        (k, len(v)) for k, v in contents.items()
    )
