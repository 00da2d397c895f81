from decimal import Decimal

from goingconcern.jobs.upsert import read_current_companies
from goingconcern.schema import DEBT, PROFITABILITY
from goingconcern.sources.tables import KeyedTable
from goingconcern.streaming.unify import live_companies, run_unify
from tests.made_up_tables import day
from tests.stops import stopped_before_commit_of
from tests.support import with_read_counter, collect_sorted_tuples


def test_merges_out_of_order_sources_and_filings_across_restart(spark, deliver, lake):
    def run_batch(financials=(), ratios=(), filings=()):
        streams = deliver("financials", financials), deliver("ratios", ratios)
        run_unify(*streams, deliver("bankruptcies", filings), lake, "live")

    def collect_companies():
        companies_df = read_current_companies(live_companies(lake))
        return collect_sorted_tuples(
            companies_df, "company_id", DEBT, PROFITABILITY, "bankrupt"
        )

    run_batch(
        financials=[{"company_id": "a", DEBT: "newer", "exported_at": day(9)}],
        filings=[{"company_id": "filed_first", "bankrupt": 1}],
    )
    with stopped_before_commit_of("live_companies"):
        run_batch(
            financials=[{"row_id": 2, "company_id": "a", DEBT: "older"}, {"row_id": 3}],
            ratios=[{"id": "filed_first", PROFITABILITY: "0.5"}],
        )
    assert collect_companies() == [("a", "newer", None, 0)]

    run_batch(filings=[{"filing_id": 2, "company_id": "a", "bankrupt": 1}])
    assert collect_companies() == [
        ("a", "newer", None, 1),
        ("filed_first", None, Decimal("0.5"), 1),
    ]
    assert collect_sorted_tuples(
        lake.log("raw", "financials_arrivals").read(), "row_id"
    ) == [(1,), (2,), (3,)]
    assert spark.table("live").count() == 2


def test_edge_case_batches_are_read_once_and_lookup_keys_are_persisted(
    spark, deliver, lake, monkeypatch
):
    original_lookup = KeyedTable.lookup
    keys_persisted = []

    def spy_lookup(table, keys_df):
        keys_persisted.append(keys_df.storageLevel.useDisk)
        return original_lookup(table, keys_df)

    def run_and_count_reads(financials=(), ratios=(), filings=()):
        read_counter = spark.sparkContext.accumulator(0)
        tables = {"financials": financials, "ratios": ratios, "bankruptcies": filings}
        run_unify(
            *(
                with_read_counter(deliver(*table), read_counter)
                for table in tables.items()
            ),
            lake
        )
        return read_counter.value

    def make_filing(filing_id, company_id, bankrupt):
        return {"filing_id": filing_id, "company_id": company_id, "bankrupt": bankrupt}

    monkeypatch.setattr(KeyedTable, "lookup", spy_lookup)
    financial_rows = [
        {"row_id": 1, "company_id": "a", DEBT: None},
        {"row_id": 2, "company_id": None},
    ]
    assert (
        run_and_count_reads(
            financial_rows * 2,
            filings=[make_filing(1, "", 1), make_filing(2, "unknown", 1)],
        )
        == 6
    )
    later_filings = [
        make_filing(3, "unknown", 1),
        make_filing(4, None, 1),
        make_filing(5, "a", None),
        make_filing(6, "", 0),
    ]
    assert run_and_count_reads(ratios=[{"id": ""}] * 2, filings=later_filings * 2) == 10
    assert run_and_count_reads() == 0

    assert keys_persisted == [True] * 4
    companies_df = read_current_companies(live_companies(lake))
    assert collect_sorted_tuples(companies_df, "company_id", DEBT, "bankrupt") == [
        ("", None, 1),
        ("a", None, 0),
    ]
    assert lake.log("raw", "financials_arrivals").read().count() == 4
