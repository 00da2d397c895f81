from decimal import Decimal

import pytest

from goingconcern.jobs import upsert
from goingconcern.schema import DEBT, PROFITABILITY
from tests.made_up_tables import day
from tests.stops import stopped_before_commit_of
from tests.support import with_read_counter, make_source_df, collect_sorted_tuples


def statement(row_id, company_id, export_day, debt):
    return {
        "row_id": row_id,
        "company_id": company_id,
        "exported_at": day(export_day),
        DEBT: debt,
    }


@pytest.fixture
def target(lake):
    return lake.keyed("warehouse", "companies", ["company_id"])


def test_late_partial_interrupted_and_repeated_loads_keep_one_row_per_company(
    spark, lake, target
):
    quarantine = lake.log("quarantine", "rows")

    def upsert_batch(statements, ratio_rows):
        financials = make_source_df(spark, "financials", statements)
        upsert.run_upsert(
            financials, make_source_df(spark, "ratios", ratio_rows), target, quarantine
        )

    def read_current_rows():
        return collect_sorted_tuples(
            upsert.read_current_companies(target), "company_id", DEBT, PROFITABILITY
        )

    upsert_batch([statement(1, "a", 9, "newer")], [{"id": "b", PROFITABILITY: "0.2"}])
    late_batch = (
        [
            statement(2, "a", 2, "older"),
            statement(3, "b", 2, "0.3"),
            statement(4, None, 2, "0.4"),
        ],
        [{"row_id": 3, "id": "a", PROFITABILITY: "0.1"}, {"row_id": 4, "id": None}],
    )
    with stopped_before_commit_of("warehouse"):
        upsert_batch(*late_batch)
    assert read_current_rows() == [("a", "newer", None), ("b", None, Decimal("0.2"))]

    for _ in range(2):
        upsert_batch(*late_batch)
        assert read_current_rows() == [
            ("a", "newer", Decimal("0.1")),
            ("b", "0.3", Decimal("0.2")),
        ]
    assert collect_sorted_tuples(quarantine.read(), "source_table", "row_id") == [
        ("financials", 4),
        ("ratios", 4),
    ]
    assert not list(target.versions.latest().folder.names("*/*/*.parquet"))


def test_incremental_upsert_reads_input_once_with_edge_case_rows(spark, lake, target):
    quarantine = lake.log("quarantine", "rows")

    def upsert_and_count_reads(statements, ratio_rows):
        read_counter = spark.sparkContext.accumulator(0)
        financials = with_read_counter(
            make_source_df(spark, "financials", statements), read_counter
        )
        ratios = with_read_counter(
            make_source_df(spark, "ratios", ratio_rows), read_counter
        )
        upsert.run_upsert(financials, ratios, target, quarantine)
        return read_counter.value

    upsert_and_count_reads(
        [statement(1, "a", 1, "old"), statement(2, "b", 1, "kept")], []
    )
    statements = [
        statement(3, "a", 2, None),
        statement(4, "", 2, ""),
        statement(5, None, 2, "1"),
    ]
    ratio_rows = [
        {"row_id": 1, "id": "b", PROFITABILITY: "n/a"},
        {"row_id": 5, "id": None},
    ]
    assert upsert_and_count_reads(statements * 2, ratio_rows * 2) == 10
    assert upsert_and_count_reads([], []) == 0
    current_rows = collect_sorted_tuples(
        upsert.read_current_companies(target), "company_id", DEBT, PROFITABILITY
    )
    assert current_rows == [("", "", None), ("a", None, None), ("b", "kept", None)]
    assert collect_sorted_tuples(quarantine.read(), "source_table", "row_id") == [
        ("financials", 5),
        ("ratios", 5),
    ]


def test_change_log_records_upsert_outcome_per_company(spark, target):
    initial_batch = [
        statement(row_id, company_id, 5, "0.1")
        for row_id, company_id in enumerate("abcd")
    ]
    upsert.upsert_statements(make_source_df(spark, "financials", initial_batch), target)
    batch = [
        statement(10, "a", 4, "0.2"),
        statement(11, "b", 5, "0.1"),
        statement(12, "c", 6, None),
        statement(13, "e", 1, "0.5"),
        statement(14, None, 9, "0.6"),
    ]
    change_log = upsert.upsert_statements(
        make_source_df(spark, "financials", batch), target
    )
    assert collect_sorted_tuples(change_log) == [
        ("a", 0, 10, 1, "stale"),
        ("b", 1, 11, 0, "unchanged"),
        ("c", 2, 12, 1, "updated"),
        ("e", None, 13, None, "inserted"),
    ]
    current_row_ids = dict(collect_sorted_tuples(target.read(), "company_id", "row_id"))
    assert current_row_ids == {"a": 0, "b": 11, "c": 12, "d": 3, "e": 13}
