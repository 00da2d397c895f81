"""Queries that audit join keys across statements, analyst ratios and filings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goingconcern.functions.numbers import parse_double
from goingconcern.operators import joins
from goingconcern.operators.companies import audit_labels
from goingconcern.schema import LIQUIDITY, PROFITABILITY
from goingconcern.sources.inputs import read_labelled_sources, read_ratio_sources


def outer_join_keep_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join both sources, coalescing the keys so ratios-only companies keep their ID."""
    financials_df, ratios_df = read_ratio_sources(spark, data_dir)
    liquidity_df = financials_df.select(
        "company_id",
        F.col("row_id").alias("financial_row_id"),
        parse_double(LIQUIDITY).alias("liquidity"),
    )
    profitability_df = ratios_df.select(
        "id",
        F.col("row_id").alias("ratio_row_id"),
        parse_double(PROFITABILITY).alias("profitability"),
    )
    match_kind = (
        F.when(F.isnull("ratio_row_id"), "financials_only")
        .when(F.isnull("financial_row_id"), "ratios_only")
        .otherwise("both")
    )
    return joins.full_outer_join(
        liquidity_df, profitability_df, "company_id", "id"
    ).select(
        F.coalesce("company_id", "id").alias("company_id"),
        "financial_row_id",
        "ratio_row_id",
        match_kind.alias("match_kind"),
        "liquidity",
        "profitability",
    )


def join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the companies and rows in both sources that are matched, unmatched or have a null ID."""
    return joins.compute_join_coverage(*read_ratio_sources(spark, data_dir))


def duplicate_key_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the outer join fan-out for each company with duplicate join keys."""
    return joins.compute_key_fanout(*read_ratio_sources(spark, data_dir))


def near_miss_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IDs that fail to join only because of case or leading and trailing spaces."""
    return joins.find_near_miss_ids(*read_ratio_sources(spark, data_dir))


def filing_label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive one label per company with filings, flagging conflicting filings and unknown IDs."""
    return audit_labels(*read_labelled_sources(spark, data_dir))
