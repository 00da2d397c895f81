import os

from goingconcern.jobs.consolidate import run_consolidation
from tests.support import collect_sorted_tuples, write_files


def test_keeps_latest_record_per_feed_and_quarantines_invalid_lines(
    spark, lake, tmp_path
):
    # The second file deliberately includes a line with a missing ID and a truncated line.
    contents = {
        "financials/z_first.csv": "company_id,tax_rate\na,0.1\nb,0.1\n",
        "financials/new/second.txt": "Tax Rate|Company-ID\n0.2|a\n0.3|a\n0.4|\n0.5\n",
        "ratios/desk.txt": "ID\tTotal_Asset_Turnover\nb\tN/A\nc\t0.7\n",
        "bankruptcies/court.txt": "company_id|bankrupt\na|0\nc| 1\nstranger|1\n",
        "profiles/new.csv": "company_id\nignored\n",
    }
    landing_dir = write_files(tmp_path / "landing", contents)
    os.utime(f"{landing_dir}/financials/z_first.csv", (1_000, 1_000))
    quarantine_table = lake.snapshot("quarantine", "lines")

    companies_df = run_consolidation(
        spark, landing_dir, lake.snapshot("cleaned", "all"), quarantine_table
    )

    assert collect_sorted_tuples(
        companies_df, "company_id", "tax_rate", "total_asset_turnover", "bankrupt"
    ) == [
        ("a", 0.3, None, 0),
        ("b", 0.1, None, 0),
        ("c", None, 0.7, 1),
    ]
    assert collect_sorted_tuples(
        quarantine_table.read(), "file_path", "line_no", "raw_line", "reason"
    ) == [
        ("financials/new/second.txt", 4, "0.4|", "missing_id"),
        ("financials/new/second.txt", 5, "0.5", "too_few_fields"),
    ]
