"""Descriptive statistics for each feature, overall and by class, and its association with bankruptcy.

The input is a company table with double feature columns and, for per-class statistics, ``bankrupt``.
Operators that need exact quantiles scan it several times, so persist or checkpoint it first.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from goingconcern.functions.numbers import bin_index
from goingconcern.operators.long_form import (
    reindex_by_feature,
    feature_name,
    unpivot_features,
    unpivot_non_null_features,
    rank_features,
)
from goingconcern.operators.quantiles import exact_quantiles, sketch_quantiles
from goingconcern.schema import RATIOS


def variance(value: Column) -> Column:
    """Return the sample variance, or exactly 0 for a constant column.

    Merging partial aggregates could otherwise leave a small floating-point error.
    """
    is_constant = (F.count(value) > 1) & (F.min(value) == F.max(value))
    return F.when(is_constant, 0.0).otherwise(F.var_samp(value))


def profile_features(
    companies_df: DataFrame, features: Sequence[str] = RATIOS
) -> DataFrame:
    """Compute each feature's non-null and null counts, range, mean and standard deviation."""
    summary_df = (
        unpivot_features(companies_df, features)
        .groupBy("feature_no")
        .agg(
            F.count("value").alias("present_count"),
            F.count_if(F.isnull("value")).alias("missing_count"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.avg("value").alias("mean_value"),
            F.sqrt(variance(F.col("value"))).alias("sd"),
        )
    )
    return reindex_by_feature(summary_df, features).fillna(
        0, ["present_count", "missing_count"]
    )


def estimate_percentiles(
    df: DataFrame, features: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Estimate each feature's percentiles in one pass, with a rank error within 0.1%."""
    values_df = unpivot_non_null_features(df, features)
    estimates_df = sketch_quantiles(
        values_df, ["feature_no"], [pct / 100 for pct in percentiles]
    )
    return (
        reindex_by_feature(estimates_df, features)
        .fillna(0, ["value_count"])
        .select("*", F.posexplode(F.lit(list(percentiles))).alias("at", "pct"))
        .select(
            "feature", "pct", "value_count", F.get("estimates", "at").alias("estimate")
        )
    )


def compute_class_balance(companies_df: DataFrame) -> DataFrame:
    """Compute the count, proportion and balanced class weight of both classes."""
    counts_df = companies_df.agg(
        F.count("*").alias("total"), F.expr("count_if(bankrupt = 1) AS failed")
    )
    classes_df = counts_df.selectExpr(
        "total", "posexplode(array(total - failed, failed)) AS (bankrupt, companies)"
    )
    return classes_df.select(
        "bankrupt",
        "companies",
        F.try_divide("companies", "total").alias("share"),
        F.try_divide("total", 2 * F.col("companies")).alias("class_weight"),
    )


def rank_indicators(
    companies_df: DataFrame, features: Sequence[str] = RATIOS
) -> DataFrame:
    """Compute each feature's label correlation and effect size, and rank by absolute correlation."""
    value, label = F.col("value"), F.col("bankrupt")
    bankrupt_value = F.when(label == 1, value)
    healthy_value = F.when(label == 0, value)
    correlation = F.try_divide(
        F.covar_samp(value, label), F.sqrt(variance(value) * variance(label))
    )
    pooled_sd = F.sqrt((variance(bankrupt_value) + variance(healthy_value)) / 2)
    summary_df = (
        unpivot_non_null_features(companies_df, features, ["bankrupt"])
        .groupBy("feature_no")
        .agg(
            F.count("*").alias("companies"),
            correlation.alias("correlation"),
            F.try_divide(F.avg(bankrupt_value) - F.avg(healthy_value), pooled_sd).alias(
                "effect_size"
            ),
        )
    )
    feature_stats_df = reindex_by_feature(summary_df, features).fillna(0, ["companies"])
    return rank_features(
        feature_stats_df, F.round(F.abs("correlation"), 9), "strength_rank"
    )


def compute_dispersion(
    companies_df: DataFrame, features: Sequence[str] = RATIOS
) -> DataFrame:
    """Compute the mean, standard deviation, range and exact quartiles per feature and class."""
    group_cols = ["feature_no", "bankrupt"]
    values_df = unpivot_non_null_features(companies_df, features, ["bankrupt"])
    summary_df = values_df.groupBy(*group_cols).agg(
        F.count("*").alias("companies"),
        F.avg("value").alias("mean_value"),
        F.sqrt(variance(F.col("value"))).alias("sd"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )
    quartiles_df = exact_quantiles(values_df, group_cols, [0.25, 0.5, 0.75])
    # Safe to broadcast: both sides have at most two rows per feature.
    return quartiles_df.join(F.broadcast(summary_df), group_cols).select(
        feature_name(features),
        "bankrupt",
        "companies",
        "mean_value",
        "sd",
        "min_value",
        F.col("quantiles")[0].alias("q1"),
        F.col("quantiles")[1].alias("median_value"),
        F.col("quantiles")[2].alias("q3"),
        "max_value",
    )


def compute_histograms(
    companies_df: DataFrame, features: Sequence[str] = RATIOS, num_bins: int = 100
) -> DataFrame:
    """Count companies per feature, class and non-empty bin, with each bin's share of the class."""
    counts_df = (
        unpivot_non_null_features(companies_df, features, ["bankrupt"])
        .groupBy(
            "feature_no", "bankrupt", bin_index(F.col("value"), num_bins).alias("bin")
        )
        .agg(F.count("*").alias("companies"))
    )
    class_window = Window.partitionBy("feature_no", "bankrupt")
    class_share = F.col("companies") / F.sum("companies").over(class_window)
    return counts_df.select(
        feature_name(features),
        "bankrupt",
        "bin",
        "companies",
        class_share.alias("class_share"),
    )


def find_outliers(
    companies_df: DataFrame, features: Sequence[str] = RATIOS, iqr_multiplier: float = 3
) -> DataFrame:
    """Return values more than ``iqr_multiplier`` interquartile ranges below Q1 or above Q3."""
    values_df = unpivot_non_null_features(companies_df, features, ["company_id"])
    q1 = F.col("quantiles")[0]
    q3 = F.col("quantiles")[1]
    fences_df = exact_quantiles(values_df, ["feature_no"], [0.25, 0.75]).select(
        "feature_no",
        (q1 - iqr_multiplier * (q3 - q1)).alias("lower_fence"),
        (q3 + iqr_multiplier * (q3 - q1)).alias("upper_fence"),
    )
    is_low = F.col("value") < F.col("lower_fence")
    is_high = F.col("value") > F.col("upper_fence")
    # Safe to broadcast: the Tukey fences have one row per feature.
    return (
        values_df.join(F.broadcast(fences_df), "feature_no")
        .filter(is_low | is_high)
        .select(
            "company_id",
            feature_name(features),
            F.col("value").alias("ratio_value"),
            "lower_fence",
            "upper_fence",
            F.when(is_low, "low").otherwise("high").alias("side"),
        )
    )
