import re

from goingconcern.operators.companies import build_company_table
from goingconcern.schema import DEBT, PROFITABILITY
from goingconcern.sources.inputs import read_labelled_sources
from tests.made_up_tables import day
from tests.support import make_source_df, collect_sorted_tuples


def test_keeps_latest_export_per_source_and_one_label_per_company(spark):
    financials = [
        {"company_id": "a", DEBT: "0.2", "exported_at": day(9)},
        {"company_id": "a", DEBT: "0.9", "exported_at": day(2), "landed_at": day(30)},
        {"company_id": "tied", DEBT: "0.3"},
        {"company_id": "tied", DEBT: "N/A"},
        {"company_id": None, DEBT: "0.5"},
    ]
    ratios = [{"id": "a", PROFITABILITY: "0.7"}, {"id": "A", PROFITABILITY: "0.1"}]
    filings = [
        {"company_id": "a", "bankrupt": 0},
        {"company_id": "a", "bankrupt": 1},
        {"company_id": "a", "bankrupt": 1},
        {"company_id": "tied", "bankrupt": 2},
        {"company_id": "stranger", "bankrupt": 1},
    ]
    companies_df = build_company_table(
        make_source_df(spark, "financials", financials),
        make_source_df(spark, "ratios", ratios),
        make_source_df(spark, "bankruptcies", filings),
        [DEBT, PROFITABILITY],
    )
    assert collect_sorted_tuples(companies_df) == [
        ("A", None, 0.1, 0),
        ("a", 0.2, 0.7, 1),
        ("tied", None, None, 0),
    ]


def test_combines_sources_in_one_shuffle_with_column_pruning(spark, small_dir, capsys):
    build_company_table(
        *read_labelled_sources(spark, small_dir), features=[DEBT]
    ).explain("formatted")
    plan = capsys.readouterr().out
    assert len(re.findall(r"^\(\d+\) \w*Exchange", plan, re.MULTILINE)) == 1
    assert "partial_max_by" in plan
    assert "EqualTo(bankrupt,1)" in plan
    assert PROFITABILITY not in plan
