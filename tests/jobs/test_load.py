from decimal import Decimal

import pytest

from goingconcern.jobs import load
from goingconcern.schema import DEBT, FEED_COLUMNS, PROFITABILITY, RATIOS
from goingconcern.session import create_local_df
from goingconcern.sources.tables import AppendTable
from tests.stops import (
    inject_failure,
    raises_injected_failure,
    stopped_before_commit_of,
)
from tests.support import collect_sorted_tuples, write_files

RATIO = "0.641804491"


@pytest.fixture
def target(spark, tmp_path):
    return AppendTable(spark, str(tmp_path / "unified"))


@pytest.fixture
def deliver(tmp_path):
    def write_feed_files(file_name, **ids_by_feed):
        for feed, ids in ids_by_feed.items():
            key_col, *ratio_cols = FEED_COLUMNS[feed]
            lines = [
                [key_col, *ratio_cols],
                *([company_id, *[RATIO] * len(ratio_cols)] for company_id in ids),
            ]
            write_files(tmp_path / feed, {file_name: "\n".join(map(",".join, lines))})

    return write_feed_files


@pytest.fixture
def run(spark, tmp_path, target):
    folders = str(tmp_path / "financials"), str(tmp_path / "ratios")
    return lambda **options: load.run_load(
        spark, "nightly", *folders, target, **options
    )


def test_load_preserves_all_rows_and_decimal_precision(deliver, run, target):
    deliver("deep/down/a.csv", financials=["a", "a", "b", ""], ratios=["a", "c", ""])
    run()
    assert target.read().columns == ["company_id", *RATIOS]
    assert collect_sorted_tuples(target.read(), "company_id", DEBT, PROFITABILITY) == [
        (None, None, Decimal(RATIO)),
        (None, None, Decimal(RATIO)),
        (None, RATIO, None),
        ("a", RATIO, Decimal(RATIO)),
        ("a", RATIO, Decimal(RATIO)),
        ("b", RATIO, None),
    ]


def test_incremental_load_reads_only_new_files(deliver, run, target):
    deliver("1.csv", financials=["a", "b"], ratios=["a"])
    run()
    deliver("2.csv", ratios=["b"])
    run()
    run()
    assert collect_sorted_tuples(load.get_run_history("nightly", target)) == [
        (1, 2, 1, 1, 2, 2),
        (2, 0, 1, 0, 1, 3),
        (3, 0, 0, 0, 0, 3),
    ]


def test_rerun_without_bookmarks_duplicates_rows(deliver, run, target):
    deliver("1.csv", financials=["a"], ratios=["a"])
    run(bookmarks=False)
    run(bookmarks=False)
    doubled_ratio = 2 * Decimal(RATIO)
    assert collect_sorted_tuples(load.company_totals(target.read())) == [
        ("a", 2, doubled_ratio, doubled_ratio)
    ]


@pytest.mark.parametrize(
    "unfinished", ["nightly-run-1", "_bookmarks/nightly/committed"]
)
def test_interrupted_run_recovers_without_data_loss_or_duplicates(
    deliver, run, target, unfinished
):
    deliver("1.csv", financials=["a"], ratios=["a"])
    with stopped_before_commit_of(unfinished):
        run()
    deliver("2.csv", financials=["b"], ratios=["b"])
    assert [run().totals["table_rows"] for _ in range(2)] == [1, 2]
    assert collect_sorted_tuples(target.read(), "company_id") == [("a",), ("b",)]


def test_quarantines_invalid_lines_and_files_without_failing_load(
    deliver, run, target, tmp_path
):
    deliver("_late.Csv", financials=["a"], ratios=["a"])
    # These files are intentionally malformed.
    header = ",".join(FEED_COLUMNS["ratios"])
    write_files(
        tmp_path / "ratios",
        {"cut.csv": f"{header}\nb,1", "odd.csv": "x\n", "a.xls": "?"},
    )
    assert run().totals["table_rows"] == 1
    assert collect_sorted_tuples(
        load.load_quarantine_table("nightly", target).read(), "file_path", "reason"
    ) == [
        ("a.xls", "unsupported_type"),
        ("cut.csv", "too_few_fields"),
        ("odd.csv", "absent_column id"),
    ]


def test_rerun_succeeds_after_unreadable_file_is_removed(deliver, run, tmp_path):
    deliver("1.csv", financials=["a"], ratios=["a"])
    write_files(tmp_path / "ratios", {"2.csv.gz": "made up, and not compressed at all"})
    with pytest.raises(Exception, match="inflate"):
        run()
    (tmp_path / "ratios" / "2.csv.gz").unlink()
    assert run().totals["table_rows"] == 1


def test_source_files_are_not_reread_after_staging(deliver, run, target, tmp_path):
    deliver("1.csv", financials=["a"], ratios=["a"])
    with stopped_before_commit_of("nightly-run-1"):
        run()
    deliver("1.csv", financials=["overwritten"], ratios=[])
    assert run().totals["matched_rows"] == 1
    assert collect_sorted_tuples(target.read(), "company_id") == [("a",)]


def test_external_load_writes_exactly_once_after_interruption(spark, deliver, tmp_path):
    deliver("1.csv", financials=["a", "b"], ratios=["a"])
    folders = (str(tmp_path / name) for name in ("financials", "ratios"))
    job_args = (
        "nightly",
        *folders,
        "orc",
        {"path": str(tmp_path / "orc")},
        str(tmp_path / "staging"),
    )
    with stopped_before_commit_of("nightly/taken"):
        load.run_external_load(spark, *job_args)
    assert collect_sorted_tuples(
        load.run_external_load(spark, *job_args), "company_id"
    ) == [("a",), ("b",)]


def test_failed_staged_load_leaves_target_unchanged(spark, tmp_path):
    options = {"path": str(tmp_path / "outside")}
    staging_dir = str(tmp_path / "staging")
    source_df = create_local_df(
        spark, [("a", Decimal("0.5")), ("", None)], "ID string, ratio decimal(18,9)"
    )
    load.run_staged_load(source_df, "orc", options, staging_dir)
    with raises_injected_failure():
        load.run_staged_load(
            inject_failure(source_df.repartition(2), "id = 'a'"),
            "orc",
            options,
            staging_dir,
        )
    with stopped_before_commit_of("outside"):
        load.run_staged_load(source_df, "orc", options, staging_dir)

    target_df = AppendTable(spark, options["path"], file_format="orc").read()
    expected_totals = [("id", 2, 0, None), ("ratio", 2, 1, Decimal("0.5"))]
    assert collect_sorted_tuples(load.control_totals(target_df)) == expected_totals
