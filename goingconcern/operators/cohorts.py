"""Compute bankruptcy rates by company cohort, and datasets for charts and dashboards.

The input is a labelled company table. Operators that need exact quantiles scan it several times,
so persist or checkpoint it first.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from goingconcern.functions.numbers import bin_index
from goingconcern.operators.long_form import feature_name, unpivot_non_null_features
from goingconcern.operators.quantiles import (
    compute_decile_edges,
    exact_medians,
    with_decile,
)
from goingconcern.schema import (
    DEBT,
    INDICATOR_RATIOS,
    INDICATORS,
    LIQUIDITY,
    PROFITABILITY,
    RATIOS,
)

MISSING_DEBT_BAND = 99


def _bankruptcy_rate_aggs() -> list[Column]:
    return [
        F.count("*").alias("companies"),
        F.sum("bankrupt").alias("bankrupt_companies"),
        F.avg("bankrupt").alias("bankruptcy_rate"),
    ]


def aggregate_risk_cohorts(companies: DataFrame) -> DataFrame:
    """Compute the bankruptcy rate by liquidity and profitability level ('low', 'high' or 'unknown')."""
    medians = exact_medians(companies, [LIQUIDITY, PROFITABILITY])

    def classify_ratio(ratio: str) -> Column:
        is_low = F.col(ratio) < medians[ratio]
        return F.when(is_low, "low").when(~is_low, "high").otherwise("unknown")

    return companies.groupBy(
        classify_ratio(LIQUIDITY).alias("liquidity_level"),
        classify_ratio(PROFITABILITY).alias("profitability_level"),
    ).agg(*_bankruptcy_rate_aggs())


def aggregate_debt_bands(companies: DataFrame) -> DataFrame:
    """Compute the bankruptcy rate by debt ratio, in bands of width 0.1."""
    band = F.coalesce(bin_index(F.col(DEBT), 10), F.lit(MISSING_DEBT_BAND))
    return companies.groupBy(band.alias("band")).agg(*_bankruptcy_rate_aggs())


def aggregate_risk_grid(companies: DataFrame, bins: int = 50) -> DataFrame:
    """Compute the bankruptcy rate and mean debt per non-empty cell of a liquidity-profitability grid.

    Binning keeps the scatter plot small enough to render regardless of the number of companies.
    """
    bin_cols = (
        bin_index(F.col(LIQUIDITY), bins).alias("liquidity_bin"),
        bin_index(F.col(PROFITABILITY), bins).alias("profitability_bin"),
    )
    plottable = companies.dropna(subset=[LIQUIDITY, PROFITABILITY])
    return plottable.groupBy(*bin_cols).agg(
        *_bankruptcy_rate_aggs(), F.avg(DEBT).alias("mean_debt")
    )


def compute_decile_rates(
    companies: DataFrame, features: Sequence[str] = RATIOS
) -> DataFrame:
    """Compute the bankruptcy rate by decile of each feature. Tied values share a decile."""
    feature_values = unpivot_non_null_features(companies, features, ["bankrupt"])
    rates = (
        with_decile(
            feature_values, compute_decile_edges(feature_values, ["feature_no"])
        )
        .groupBy("feature_no", "decile")
        .agg(
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            *_bankruptcy_rate_aggs(),
        )
    )
    return rates.select(feature_name(features), *rates.columns[1:])


def compute_risk_factor_lift(companies: DataFrame) -> DataFrame:
    """Compute bankruptcy lift for low liquidity, low profitability and high debt, alone and combined.

    Segments overlap. ``lift`` is a segment's bankruptcy rate divided by the overall base rate, and
    ``captured`` is its share of all bankruptcies.
    """
    medians = exact_medians(companies, INDICATOR_RATIOS)
    low_liquidity = F.col(LIQUIDITY) < medians[LIQUIDITY]
    low_profitability = F.col(PROFITABILITY) < medians[PROFITABILITY]
    high_debt = F.col(DEBT) > medians[DEBT]
    segments = {
        "all": F.lit(True),
        "low_liquidity": low_liquidity,
        "low_profitability": low_profitability,
        "high_debt": high_debt,
        "low_both": low_liquidity & low_profitability,
        "low_both_high_debt": low_liquidity & low_profitability & high_debt,
    }
    is_bankrupt = F.col("bankrupt") == 1
    segment_counts = (
        F.struct(
            F.lit(segment).alias("segment"),
            F.count_if(in_segment).alias("companies"),
            F.count_if(in_segment & is_bankrupt).alias("bankrupt_companies"),
        )
        for segment, in_segment in segments.items()
    )
    totals = companies.agg(
        F.array(*segment_counts).alias("segments"),
        F.avg("bankrupt").alias("base_rate"),
        F.count_if(is_bankrupt).alias("failures"),
    )
    rate = F.try_divide("bankrupt_companies", "companies")
    return totals.select("base_rate", "failures", F.inline("segments")).select(
        "segment",
        "companies",
        "bankrupt_companies",
        rate.alias("bankruptcy_rate"),
        F.try_divide(rate, "base_rate").alias("lift"),
        F.try_divide("bankrupt_companies", "failures").alias("captured"),
    )


def sample_per_class(companies: DataFrame, size: int = 200, seed: int = 0) -> DataFrame:
    """Deterministically sample up to ``size`` plottable companies per class by lowest id hash."""
    points = companies.dropna(subset=[LIQUIDITY, PROFITABILITY]).select(
        "company_id",
        "bankrupt",
        *(F.col(ratio).alias(name) for name, ratio in INDICATORS.items()),
    )
    id_hash = F.xxhash64(F.lit(seed), "company_id")
    non_bankrupt_sample, bankrupt_sample = (
        points.filter(F.col("bankrupt") == label)
        .orderBy(id_hash, "company_id")
        .limit(size)
        for label in (0, 1)
    )
    return non_bankrupt_sample.union(bankrupt_sample)


def aggregate_bankruptcies_by_period(
    companies: DataFrame, filings: DataFrame
) -> DataFrame:
    """Count bankrupt companies and average their indicators by month, quarter and year of first filing."""
    first_filing_date = F.min("filed_on").alias("day")
    bankruptcies = (
        filings.filter("bankrupt = 1").groupBy("company_id").agg(first_filing_date)
    )
    year = F.year("day")
    periods = {
        "month": F.format_string("%04d-%02d", year, F.month("day")),
        "quarter": F.format_string("%04d-Q%d", year, F.quarter("day")),
        "year": F.format_string("%04d", year),
    }
    periods = {
        grain: F.when(F.isnotnull("day"), period) for grain, period in periods.items()
    }
    periods |= {"unknown": F.when(F.isnull("day"), "unknown"), "all": F.lit("all")}
    return (
        companies.join(bankruptcies, "company_id")
        .withColumns(periods)
        .unpivot(list(INDICATOR_RATIOS), list(periods), "grain", "period")
        .filter(F.isnotnull("period"))
        .groupBy("period", "grain")
        .agg(
            F.count("*").alias("bankrupt_companies"),
            *(F.avg(ratio).alias(f"mean_{name}") for name, ratio in INDICATORS.items()),
        )
    )
