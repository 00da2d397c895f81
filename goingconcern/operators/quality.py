"""Detect invalid or inconsistent values, and compute data quality metrics per delivery."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from goingconcern.functions.numbers import parse_double, parse_doubles, count_nulls
from goingconcern.operators.latest import get_latest_per_company
from goingconcern.operators.long_form import feature_name
from goingconcern.operators.ordered import OrderedGroups, preceding_sum, previous_value
from goingconcern.schema import DEBT, NET_WORTH, RECENCY_ORDER

# Measures that the vendor and the analysts both report: (statement ratio, analyst ratio).
SHARED_MEASURES = {
    "operating_profit": (
        "operating_profit_per_share",
        "operating_profit_paid_in_capital",
    ),
    "pre_tax_profit": (
        "per_share_net_profit_pre_tax",
        "net_profit_before_tax_to_paid_in_capital",
    ),
}


def _is_unparsable(name: str) -> Column:
    return F.isnull(parse_double(name)) & F.expr(f"coalesce(trim({name}), '') != ''")


def split_valid_and_rejected(
    df: DataFrame, key: str, columns: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into valid and rejected, rejecting null ids and unparsable numbers."""
    is_invalid = F.isnull(key) | F.array_contains(
        F.array(*map(_is_unparsable, columns)), True
    )
    return df.filter(~is_invalid), df.filter(is_invalid)


def find_invalid_cells(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Return one row per cell that fails ``split_valid_and_rejected``, with its raw value."""
    checked_cols = [key, *columns]
    is_id = F.col("feature_no") == 0
    cells_df = df.select(
        "row_id",
        F.col(key).alias("company_id"),
        F.posexplode(F.array(*checked_cols)).alias("feature_no", "raw_value"),
    )
    is_invalid = F.when(is_id, F.isnull("raw_value")).otherwise(
        _is_unparsable("raw_value")
    )
    return cells_df.filter(is_invalid).select(
        "row_id",
        "company_id",
        feature_name(checked_cols, "column_name"),
        "raw_value",
        F.when(is_id, "missing_id").otherwise("not_a_number").alias("reason"),
    )


def find_accounting_identity_violations(
    financials_df: DataFrame, tolerance: float = 1e-6
) -> DataFrame:
    """Find statements whose debt and net worth, as fractions of assets, don't sum to 1."""
    ratios_df = financials_df.select(
        "row_id",
        "company_id",
        parse_double(DEBT).alias("debt"),
        parse_double(NET_WORTH).alias("net_worth"),
    )
    residuals_df = ratios_df.withColumn("gap", F.col("debt") + F.col("net_worth") - 1)
    return residuals_df.filter(F.abs("gap") > tolerance).distinct()


def find_source_mismatches(
    df: DataFrame,
    measures: Mapping[str, tuple[str, str]] = SHARED_MEASURES,
    tolerance: float = 0.025,
) -> DataFrame:
    """Find the companies and measures where the two sources differ by more than ``tolerance``."""
    pairs = (
        F.struct(
            F.lit(measure).alias("measure"),
            F.col(statement_col).alias("financial_value"),
            F.col(analyst_col).alias("ratio_value"),
            (F.col(statement_col) - F.col(analyst_col)).alias("gap"),
        )
        for measure, (statement_col, analyst_col) in measures.items()
    )
    return df.select("company_id", F.inline(F.array(*pairs))).filter(
        F.abs("gap") > tolerance
    )


def summarise_restatements(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Summarise numeric changes between consecutive statements per company and string column."""
    statements_df = (
        df.filter(F.isnotnull("company_id"))
        .select("company_id", *RECENCY_ORDER, *parse_doubles(columns))
        .distinct()
    )
    history_df = OrderedGroups.of(statements_df, ["company_id"], RECENCY_ORDER).measure(
        statement_no=preceding_sum(F.lit(1)),
        **{f"previous_{name}": previous_value(F.col(name)) for name in columns},
    )
    pairs_sql = ", ".join(
        f"struct({i} AS feature_no, previous_{name} AS old, {name} AS new)"
        for i, name in enumerate(columns)
    )
    transitions_df = (
        history_df.filter("statement_no > 0")
        .selectExpr("company_id", "statement_no", f"inline(array({pairs_sql}))")
        .filter("old IS NOT NULL AND new IS NOT NULL")
    )
    summary_df = transitions_df.groupBy("company_id", "feature_no").agg(
        (F.count("*") + 1).alias("reports"),
        F.count_if(F.col("old") != F.col("new")).alias("changes"),
        F.min_by("old", "statement_no").alias("earliest_value"),
        F.max_by("new", "statement_no").alias("latest_value"),
        F.max(F.abs(F.col("new") - F.col("old"))).alias("largest_step"),
    )
    return summary_df.filter("changes > 0").select(
        "company_id", feature_name(columns, "column_name"), *summary_df.columns[2:]
    )


def compute_delivery_quality(
    df: DataFrame, key: str, columns: Sequence[str], late_after_hours: int = 24
) -> DataFrame:
    """Count duplicate, null-id, incomplete, current and late rows per ``source_file``."""
    df = df.withColumnRenamed(key, "company_id")
    is_late = F.expr(
        f"landed_at > exported_at + INTERVAL {late_after_hours} HOURS"
    ).alias("late")
    delivered_df = (
        df.select(
            "source_file", "row_id", "company_id", is_late, *parse_doubles(columns)
        )
        .groupBy(
            "source_file",
            "row_id",
            "late",
            F.isnull("company_id").alias("null_id"),
            (count_nulls(columns) > 0).alias("incomplete"),
        )
        .agg(F.count("*").alias("copies"))
    )
    latest_df = get_latest_per_company(df, ["source_file"]).withColumnRenamed(
        "company_id", "current"
    )
    return (
        delivered_df.unionByName(latest_df, allowMissingColumns=True)
        .groupBy("source_file")
        .agg(
            F.sum("copies").alias("row_count"),
            F.sum(F.col("copies") - 1).alias("repeated_rows"),
            F.count_if("null_id").alias("null_id_rows"),
            F.count_if("incomplete").alias("incomplete_rows"),
            F.count("current").alias("current_rows"),
            F.count_if("late").alias("late_rows"),
        )
    )
