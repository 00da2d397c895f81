"""Exploratory data analysis (EDA) queries that profile companies and bankruptcy indicators."""

from pyspark.sql import DataFrame, SparkSession

from goingconcern.functions.numbers import parse_doubles
from goingconcern.jobs.report import write_report
from goingconcern.jobs.views import publish_views
from goingconcern.operators import cohorts, statistics
from goingconcern.operators.companies import build_company_labels
from goingconcern.operators.correlation import correlate_features
from goingconcern.operators.separation import compute_class_separation
from goingconcern.plans.shared import (
    companies,
    load_labelled_companies,
    get_output_lake,
)
from goingconcern.schema import (
    ANALYST_RATIOS,
    DEBT,
    INDICATOR_RATIOS,
    LIQUIDITY,
    PROFITABILITY,
    STATEMENT_RATIOS,
)
from goingconcern.session import checkpoint
from goingconcern.sources.inputs import (
    read_labelled_sources,
    read_ratio_sources,
    read_source,
)

PROFILE_PERCENTILES = (1, 5, 25, 50, 75, 95, 99)

_HEALTHY_COMPANIES_SQL = """
    SELECT company_id,
           working_capital_to_total_assets AS liquidity,
           net_income_to_total_assets AS profitability,
           debt_ratio_percentage AS debt
    FROM company_features
    ANTI JOIN (SELECT company_id FROM company_labels WHERE bankrupt = 1) USING (company_id)
    WHERE working_capital_to_total_assets > (SELECT liquidity FROM indicator_medians)
      AND net_income_to_total_assets > (SELECT profitability FROM indicator_medians)
      AND debt_ratio_percentage < (SELECT debt FROM indicator_medians)
"""


def eda_findings_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the EDA report and return bankruptcy metrics segmented by the three risk indicators."""
    return write_report(
        checkpoint(load_labelled_companies(spark, data_dir)),
        get_output_lake(spark, out_dir),
    )


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the counts, range, mean and standard deviation of each ratio."""
    return statistics.profile_features(companies(spark, data_dir))


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each ratio's percentiles over all raw rows, as a low-cost profile of a delivery."""
    statement_percentiles_df, analyst_percentiles_df = (
        statistics.estimate_percentiles(
            df.select(parse_doubles(ratios)), ratios, PROFILE_PERCENTILES
        )
        for df, ratios in zip(
            read_ratio_sources(spark, data_dir), (STATEMENT_RATIOS, ANALYST_RATIOS)
        )
    )
    return statement_percentiles_df.union(analyst_percentiles_df)


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bankrupt and healthy companies and compute balanced class weights."""
    return statistics.compute_class_balance(
        build_company_labels(*read_labelled_sources(spark, data_dir))
    )


def indicator_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank ratios by absolute correlation with bankruptcy."""
    return statistics.rank_indicators(load_labelled_companies(spark, data_dir))


def indicator_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ratio's ROC AUC and Kolmogorov-Smirnov statistic, both robust to outliers."""
    return compute_class_separation(
        checkpoint(load_labelled_companies(spark, data_dir).drop("company_id"))
    )


def dispersion_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ratio's dispersion separately for bankrupt and healthy companies."""
    return statistics.compute_dispersion(
        checkpoint(load_labelled_companies(spark, data_dir))
    )


def histogram_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram for each ratio and class."""
    return statistics.compute_histograms(load_labelled_companies(spark, data_dir))


def ratio_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find extreme ratio outliers, which are likely data errors."""
    return statistics.find_outliers(checkpoint(companies(spark, data_dir)))


def feature_corr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise ratio correlations and flag highly correlated pairs as redundant."""
    return correlate_features(companies(spark, data_dir))


def risk_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bankruptcy rate for each combination of low/high liquidity and profitability."""
    return cohorts.aggregate_risk_cohorts(
        checkpoint(load_labelled_companies(spark, data_dir, [LIQUIDITY, PROFITABILITY]))
    )


def debt_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bankruptcy rate by debt ratio band."""
    return cohorts.aggregate_debt_bands(
        load_labelled_companies(spark, data_dir, [DEBT])
    )


def decile_bankruptcy_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bankruptcy rate by decile for each ratio."""
    return cohorts.compute_decile_rates(
        checkpoint(load_labelled_companies(spark, data_dir).drop("company_id"))
    )


def scatter_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible sample of 200 companies per class for indicator scatter plots."""
    return cohorts.sample_per_class(
        load_labelled_companies(spark, data_dir, INDICATOR_RATIOS)
    )


def risk_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bankruptcy rates on a 50 by 50 grid of liquidity and profitability bins."""
    return cohorts.aggregate_risk_grid(
        load_labelled_companies(spark, data_dir, INDICATOR_RATIOS)
    )


def filings_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bankrupt companies and average their ratios by filing month, quarter and year."""
    filings_df = read_source(spark, data_dir, "bankruptcies")
    return cohorts.aggregate_bankruptcies_by_period(
        companies(spark, data_dir, INDICATOR_RATIOS), filings_df
    )


def sql_company_screen(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run an analyst's SQL screen for liquid, profitable, low-debt companies with no bankruptcy."""
    companies_snapshot = get_output_lake(spark, out_dir).snapshot(
        "warehouse", "current_companies"
    )
    publish_views(*read_labelled_sources(spark, data_dir), companies_snapshot)
    return spark.sql(_HEALTHY_COMPANIES_SQL)
