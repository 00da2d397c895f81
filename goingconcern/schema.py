"""Column names and types for the source and warehouse schemas."""

from collections.abc import Iterable

# Financial statement ratios, in warehouse column order.
STATEMENT_RATIOS = (
    "net_worth_to_assets",
    "retained_earnings_to_total_assets",
    "working_capital_to_total_assets",
    "working_capital_to_equity",
    "equity_to_longterm_liability",
    "current_liabilities_to_equity",
    "liability_to_equity",
    "current_liability_to_current_assets",
    "borrowing_dependency",
    "debt_ratio_percentage",
    "persistent_eps",
    "per_share_net_profit_pre_tax",
    "operating_profit_per_share",
    "tax_rate",
    "operating_gross_margin",
)

# Analyst-derived ratios, in warehouse column order.
ANALYST_RATIOS = (
    "net_income_to_total_assets",
    "roa_before_interest_percent_after_tax",
    "net_profit_before_tax_to_paid_in_capital",
    "net_income_to_stockholders_equity",
    "operating_profit_paid_in_capital",
    "total_asset_turnover",
    "total_expense_to_assets",
)

RATIOS = STATEMENT_RATIOS + ANALYST_RATIOS

LIQUIDITY = "working_capital_to_total_assets"
PROFITABILITY = "net_income_to_total_assets"
DEBT = "debt_ratio_percentage"
NET_WORTH = "net_worth_to_assets"
EXPENSES = "total_expense_to_assets"

# Ratios highlighted in reports, keyed by the names that analysts use.
INDICATORS = {"liquidity": LIQUIDITY, "profitability": PROFITABILITY, "debt": DEBT}
INDICATOR_RATIOS = tuple(INDICATORS.values())

# Source ratios have nine decimal places; an unparameterized DECIMAL would round them to 0 or 1.
RATIO_DECIMAL = "decimal(18,9)"

# Sort keys for finding a company's latest record; higher values are more recent.
RECENCY_ORDER = ("exported_at", "row_id")

# Expected columns in each feed's landing files.
FEED_COLUMNS = {
    "financials": ("company_id", *STATEMENT_RATIOS),
    "ratios": ("id", *ANALYST_RATIOS),
    "bankruptcies": ("company_id", "bankrupt", "filed_on"),
    "profiles": ("company_id", "company", *RATIOS),
}


def columns_ddl(columns: Iterable[str], data_type: str = "string") -> str:
    """Build a DDL schema string for columns that share a data type."""
    return ", ".join(f"{column} {data_type}" for column in columns)


def _feed_table_ddl(feed: str) -> str:
    return (
        f"row_id bigint, {columns_ddl(FEED_COLUMNS[feed])}, "
        "source_file string, exported_at timestamp_ntz, landed_at timestamp_ntz"
    )


SOURCE_SCHEMAS = {
    "financials": _feed_table_ddl("financials"),
    "ratios": _feed_table_ddl("ratios"),
    "company_profiles": _feed_table_ddl("profiles"),
    "bankruptcies": (
        "filing_id bigint, company_id string, bankrupt int, filed_on date, landed_at timestamp_ntz"
    ),
    "endpoint_log": (
        "request_id bigint, company_id string, model_name string, probability double, "
        "scored_at timestamp_ntz, landed_at timestamp_ntz"
    ),
    "landing_files": (
        "file_id bigint, file_path string, feed string, landed_at timestamp_ntz, content string"
    ),
}
