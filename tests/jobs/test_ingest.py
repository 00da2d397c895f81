import os

from goingconcern.jobs.ingest import ingest_folder, ingest_log_table
from tests.stops import stopped_before_commit_of
from tests.support import collect_sorted_tuples, write_files

ENTRY_COLUMNS = ("file_path", "run_no", "loaded_records", "rejected_records")

# The last line is intentionally truncated.
CSV_CONTENT = "Total Asset Turnover|ID\n0.1|a\n0.2\n"


def test_ingests_each_file_exactly_once(lake, tmp_path):
    folder = write_files(tmp_path / "in box", {"ratios/a [1].txt": CSV_CONTENT})
    ingest_folder(folder, lake)
    write_files(tmp_path / "in box", {"ratios/copied/long_ago.txt": CSV_CONTENT})
    os.utime(f"{folder}/ratios/copied/long_ago.txt", (1_000, 1_000))
    with stopped_before_commit_of("ingested_files"):
        ingest_folder(folder, lake)
    assert [ingest_folder(folder, lake) for _ in range(2)] == [3, 4]

    assert collect_sorted_tuples(ingest_log_table(lake).read(), *ENTRY_COLUMNS) == [
        ("ratios/a [1].txt", 1, 1, 1),
        ("ratios/copied/long_ago.txt", 2, 1, 1),
    ]
    records = lake.log("raw", "ratios_records").read()
    assert (
        collect_sorted_tuples(records, "id", "total_asset_turnover")
        == [("a", "0.1")] * 2
    )
    assert (
        collect_sorted_tuples(lake.log("quarantine", "landed_lines").read(), "raw_line")
        == [("0.2",)] * 2
    )


def test_ingest_log_records_every_file(lake, tmp_path):
    contents = {
        "ratios/empty.csv": "",
        "ratios/a.pdf": "?",
        "memos/_desk/_memo.Txt": CSV_CONTENT,
    }
    ingest_folder(write_files(tmp_path / "in", contents), lake)
    assert collect_sorted_tuples(
        ingest_log_table(lake).read(), *ENTRY_COLUMNS, "skipped"
    ) == [
        ("memos/_desk/_memo.Txt", 1, 1, 1, None),
        ("ratios/a.pdf", 1, 0, 0, "unsupported_type"),
        ("ratios/empty.csv", 1, 0, 0, "empty_file"),
    ]
    assert collect_sorted_tuples(
        lake.log("raw", "other_lines").read(), "feed", "raw_line"
    ) == [("memos", "0.1|a")]
