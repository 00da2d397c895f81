"""Check queries against hand-computed results on synthetic rows with ties, boundary values and nulls."""

from datetime import date, timedelta
from math import log, sqrt

import pytest

from goingconcern.plans import cleaning, exploration, files, monitoring
from goingconcern.schema import (
    ANALYST_RATIOS,
    DEBT,
    LIQUIDITY,
    NET_WORTH,
    PROFITABILITY,
)
from tests.made_up_tables import day, write_tables
from tests.support import assert_same_rows

# Values are (liquidity, profitability, debt), with medians 0.5, 0.5 and 0.3; a, b and f are bankrupt.
COMPANIES = {
    "a": ("0", "0.25", "1"),
    "b": ("0.5", "0.25", "0.3"),
    "c": (" .5", "0.75", "0.3"),
    "d": ("1", "0.75", "-0.01"),
    "e": ("3", "N/A", "0"),
    "f": (None, "", "NaN"),
}


@pytest.fixture(scope="module")
def six_companies(tmp_path_factory):
    statements = [
        {"company_id": k, LIQUIDITY: v[0], DEBT: v[2]} for k, v in COMPANIES.items()
    ]
    filings = [
        ("a", 1, date(2024, 4, 1)),
        ("a", 1, date(2024, 3, 31)),
        ("a", 0, date(2023, 1, 1)),
        ("b", 1, date(2024, 4, 1)),
        ("b", 1, None),
        ("c", 0, date(2024, 5, 1)),
        ("f", 1, None),
        ("stranger", 1, date(2024, 9, 9)),
    ]
    tied_profile = {
        "row_id": 2,
        "company_id": "p",
        "company": "P",
        LIQUIDITY: "0.5",
        DEBT: "-1",
    }
    tables = {
        "financials": [{"company_id": "a", LIQUIDITY: "9", DEBT: "9"}, *statements],
        "ratios": [
            {"id": key, PROFITABILITY: values[1]} for key, values in COMPANIES.items()
        ],
        "bankruptcies": [
            dict(zip(("company_id", "bankrupt", "filed_on"), row)) for row in filings
        ],
        "company_profiles": [
            {"company_id": "q", LIQUIDITY: "4", PROFITABILITY: ".25"},
            tied_profile,
            tied_profile,
        ],
    }
    return write_tables(tmp_path_factory.mktemp("six"), tables)


@pytest.fixture
def expect(spark, six_companies, tmp_path):
    """Return a helper that checks a query's output on the given tables, defaulting to `six_companies`."""

    def assert_query_result(query, expected, condition="true", **tables):
        data_dir = write_tables(tmp_path, tables) if tables else six_companies
        assert_same_rows(query(spark, data_dir).filter(condition).collect(), expected)

    return assert_query_result


def test_company_at_median_is_in_high_cohort(expect):
    known_rows = [
        ("low", "low", 1, 1, 1.0),
        ("high", "low", 1, 1, 1.0),
        ("high", "high", 2, 0, 0.0),
    ]
    unknown_rows = [("high", "unknown", 1, 0, 0.0), ("unknown", "unknown", 1, 1, 1.0)]
    expect(exploration.risk_cohorts, known_rows + unknown_rows)


def test_debt_band_boundaries(expect):
    expected = [
        (-1, 1, 0, 0.0),
        (0, 1, 0, 0.0),
        (3, 2, 1, 0.5),
        (10, 1, 1, 1.0),
        (99, 1, 1, 1.0),
    ]
    expect(exploration.debt_bands, expected)


def test_heatmap_excludes_companies_with_null_coordinates(expect):
    bankrupt_cells = [(0, 12, 1, 1, 1.0, 1.0), (25, 12, 1, 1, 1.0, 0.3)]
    solvent_cells = [(25, 37, 1, 0, 0.0, 0.3), (50, 37, 1, 0, 0.0, -0.01)]
    expect(exploration.risk_heatmap, bankrupt_cells + solvent_cells)


def test_findings_use_strict_median_comparisons(expect):
    a_only_segments = ("low_liquidity", "high_debt", "low_both", "low_both_high_debt")
    expected = [
        ("all", 6, 3, 0.5, 1.0, 1.0),
        ("low_profitability", 2, 2, 1.0, 2.0, 2 / 3),
    ]
    expect(
        exploration.eda_findings_report,
        expected + [(s, 1, 1, 1.0, 2.0, 1 / 3) for s in a_only_segments],
    )


def test_bankruptcy_date_is_earliest_positive_filing(expect):
    a_metrics = (1, 0.0, 0.25, 1.0)
    b_metrics = (1, 0.5, 0.25, 0.3)
    expected = [("2024-03", "month", *a_metrics), ("2024-Q1", "quarter", *a_metrics)]
    expected += [("2024-04", "month", *b_metrics), ("2024-Q2", "quarter", *b_metrics)]
    expected += [
        ("2024", "year", 2, 0.25, 0.25, 0.65),
        ("all", "all", 3, 0.25, 0.25, 0.65),
    ]
    expect(
        exploration.filings_dashboard,
        [*expected, ("unknown", "unknown", 1, None, None, None)],
    )


def test_indicators_rank_by_absolute_correlation_then_name(expect):
    # Liquidity: class means 0.25 and 1.5, class variances 0.125 and 1.75,
    # sums of squared deviations 5.5 (feature) and 1.2 (label).
    expected = [
        (PROFITABILITY, 4, -1.0, None, 1),
        (DEBT, 5, 0.664 / sqrt(0.67448 * 1.2), (0.65 - 0.29 / 3) / sqrt(0.8281 / 6), 2),
        (LIQUIDITY, 5, -1.5 / sqrt(5.5 * 1.2), -1.25 / sqrt(0.9375), 3),
        ("borrowing_dependency", 0, None, None, 4),
    ]
    expect(exploration.indicator_rank, expected, "strength_rank <= 4")


def test_roc_auc_gives_tied_pairs_half_weight(expect):
    expected = [(LIQUIDITY, 2, 3, 0.5 / 6, 2 / 3), (DEBT, 2, 3, 5.5 / 6, 2 / 3)]
    expected += [(PROFITABILITY, 2, 2, 0.0, 1.0), ("tax_rate", 0, 0, None, None)]
    expect(
        exploration.indicator_auc, expected, "auc IS NOT NULL OR feature = 'tax_rate'"
    )


def test_outliers_are_strictly_outside_iqr_fences(expect):
    expect(exploration.ratio_outliers, [("e", LIQUIDITY, 3.0, -1.0, 2.5, "high")])
    statements = [
        {"company_id": str(value), DEBT: str(value)} for value in (-6, 1, 2, 3, 9)
    ]
    expected = [("-6", DEBT, -6.0, -5.0, 9.0, "low")]
    expect(exploration.ratio_outliers, expected, financials=statements)


def test_peer_percentiles_include_ties(expect):
    expected = [("p", "P", 0.6, None, 0.0), ("q", None, 1.0, 0.5, None)]
    expect(monitoring.profile_peer_percentiles, expected)


def test_drift_sums_over_all_ten_bins(expect):
    # (company count, profile count) per liquidity bin. The bin edges are 0 0 .5 .5 .5 .5 1 1 3.
    bin_counts = [
        (1, 0),
        (0, 0),
        (2, 1),
        (0, 0),
        (0, 0),
        (0, 0),
        (1, 0),
        (0, 0),
        (1, 0),
        (0, 1),
    ]
    proportions = [
        ((baseline + 0.5) / 10, (current + 0.5) / 7) for baseline, current in bin_counts
    ]
    psi = sum((a - b) * log(a / b) for a, b in proportions)
    expected = [(LIQUIDITY, 5, 2, psi), ("tax_rate", 0, 0, None)]
    expect(
        monitoring.scoring_input_drift,
        expected,
        f"feature IN ('{LIQUIDITY}', 'tax_rate')",
    )


HISTORY = [
    {
        "row_id": 9,
        "company_id": "a",
        "exported_at": day(1),
        DEBT: "0.30",
        NET_WORTH: "0.7",
    },
    {
        "row_id": 2,
        "company_id": "a",
        "exported_at": day(2),
        DEBT: "3e-1",
        "tax_rate": "0.1",
    },
    {
        "row_id": 3,
        "company_id": "a",
        "exported_at": day(2),
        DEBT: "1",
        NET_WORTH: ".70",
    },
    {
        "row_id": 3,
        "company_id": "a",
        "exported_at": day(2),
        DEBT: "1",
        NET_WORTH: ".70",
    },
    {
        "row_id": 4,
        "company_id": "a",
        "exported_at": day(3),
        DEBT: "0.5",
        NET_WORTH: "n/a",
    },
    {"row_id": 5, "company_id": None, DEBT: "0.25", NET_WORTH: "0.5"},
    {"row_id": 6, "company_id": None, DEBT: "0.5", NET_WORTH: "0.5000009"},
]


def test_restatements_compare_parsed_values_in_export_order(expect):
    expect(
        cleaning.restated_values, [("a", DEBT, 4, 2, 0.3, 0.5, 0.7)], financials=HISTORY
    )


def test_identity_check_covers_distinct_rows_with_both_ratios(expect):
    expected = [(3, "a", 1.0, 0.7, 0.7), (5, None, 0.25, 0.5, -0.25)]
    expect(cleaning.identity_check, expected, financials=HISTORY)


def test_forward_fills_each_column_independently(expect):
    ratios = (0.7, *[None] * 8, 0.5, None, None, None, 0.1, None)
    expect(cleaning.fill_from_earlier_rows, [("a", 4, *ratios, 2)], financials=HISTORY)


def test_row_is_late_only_when_delay_exceeds_one_day(expect):
    late_row = {"row_id": 2, "id": "a", "landed_at": day(2) + timedelta(seconds=1)}
    ratios = [{"row_id": 1, "id": None, "landed_at": day(2)}, late_row, late_row]
    ratios.append(
        {"id": "a", "source_file": "next.csv", **dict.fromkeys(ANALYST_RATIOS, "1")}
    )
    expected = [
        ("ratios", "export.csv", 3, 1, 1, 2, 0, 1),
        ("ratios", "next.csv", 1, 0, 0, 0, 1, 0),
    ]
    expect(cleaning.delivery_quality_report, expected, ratios=ratios)


def test_header_audit_normalises_to_snake_case(expect):
    contents = ['﻿"Company ID"|bankrupt|BANKRUPT|"z|y"|desk\r\nx', ""]
    landing_files = [
        {"feed": "bankruptcies", "content": content} for content in contents
    ]
    expected = [
        (1, "bankruptcies", 5, 3, "filed_on", "desk,z_y", "bankrupt"),
        (2, "bankruptcies", 0, 0, "bankrupt,company_id,filed_on", "", ""),
    ]
    expect(files.header_audit, expected, landing_files=landing_files)


def test_duplicate_files_require_same_feed_and_identical_content(expect):
    landing_files = [
        {
            "file_path": path,
            "feed": feed,
            "content": content,
            "landed_at": day(landed_on),
        }
        for path, feed, content, landed_on in [
            ("late", "ratios", "id\n", 5),
            ("first", "ratios", "id\n", 1),
            ("tied", "ratios", "id\n", 1),
            ("crlf", "ratios", "id\r\n", 1),
            ("other feed", "profiles", "id\n", 1),
        ]
    ]
    expected = [(3, "tied", "ratios", 2, 2), (1, "late", "ratios", 2, 3)]
    expect(files.redelivered_files, expected, landing_files=landing_files)


def test_lead_time_uses_only_final_warning_streak(expect):
    scores_by_company = {
        "warned": {1: 0.9, 2: 0.1, 3: 0.5, 4: 1.5, 5: 0.7, 10: 0.0},
        "withdrawn": {1: 0.9, 9: 0.4},
        "missed": {1: 0.49},
        "unscored": {1: float("nan"), 10: 0.9},
    }
    log_rows = [
        {
            "company_id": company_id,
            "scored_at": day(scored_on),
            "probability": probability,
        }
        for company_id, scores_by_day in scores_by_company.items()
        for scored_on, probability in scores_by_day.items()
    ]
    filed_on = date(2024, 1, 10)
    filings = [
        {"company_id": company_id, "bankrupt": 1, "filed_on": filed_on}
        for company_id in scores_by_company
    ]
    expected = [
        ("warned", filed_on, 4, 3, "warned", day(3), 7),
        ("withdrawn", filed_on, 2, 1, "withdrawn", None, None),
        ("missed", filed_on, 1, 0, "missed", None, None),
        ("unscored", filed_on, 0, 0, "unscored", None, None),
    ]
    expect(
        monitoring.warning_lead_time,
        expected,
        endpoint_log=log_rows,
        bankruptcies=filings,
    )
