"""Queries that monitor deployed models, their scoring inputs and the data sources."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goingconcern.functions.numbers import parse_doubles
from goingconcern.operators import evaluation, monitoring, replies
from goingconcern.operators.latest import get_latest_per_company
from goingconcern.plans.shared import companies
from goingconcern.schema import INDICATOR_RATIOS, RATIOS
from goingconcern.session import checkpoint
from goingconcern.sources.inputs import read_ratio_sources, read_source

_MODEL_KEYS = ("model_name",)


def confusion_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each deployed model's confusion matrix, accuracy, precision, recall and F1."""
    return evaluation.compute_confusion_metrics(
        _read_labelled_scores(spark, data_dir), _MODEL_KEYS
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each deployed model's precision, recall and F1 at thresholds in 1% steps."""
    sweep_df = evaluation.sweep_thresholds(
        _read_labelled_scores(spark, data_dir), _MODEL_KEYS, steps=100
    )
    threshold_pct = F.col("step").alias("threshold_pct")
    return sweep_df.select(
        *_MODEL_KEYS,
        threshold_pct,
        "tp",
        "fp",
        "fn",
        *evaluation.precision_recall_f1_columns()
    )


def best_f1_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact threshold that maximizes F1 for each deployed model."""
    return evaluation.find_best_threshold(
        _read_labelled_scores(spark, data_dir), _MODEL_KEYS
    )


def ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute threshold-independent metrics (ROC AUC, average precision) per deployed model."""
    return evaluation.compute_ranking_metrics(
        _read_labelled_scores(spark, data_dir), _MODEL_KEYS
    )


def probability_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each deployed model's predicted probabilities with observed bankruptcy rates."""
    return evaluation.compute_calibration(
        _read_labelled_scores(spark, data_dir), _MODEL_KEYS
    )


def risk_recommendation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each company's risk tier and recommendation from its latest valid probability."""
    return replies.build_recommendations(read_source(spark, data_dir, "endpoint_log"))


def warning_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each bankruptcy was preceded by a warning, and the lead time in days."""
    endpoint_log_df = read_source(spark, data_dir, "endpoint_log")
    return replies.compute_warning_lead_times(
        endpoint_log_df, read_source(spark, data_dir, "bankruptcies")
    )


def profile_peer_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each new company's liquidity, profitability and debt percentiles among known companies."""
    profiles_df = read_source(spark, data_dir, "company_profiles")
    latest_df = get_latest_per_company(profiles_df, ["company", *INDICATOR_RATIOS])
    return monitoring.compute_peer_percentiles(
        latest_df.select("company_id", "company", *parse_doubles(INDICATOR_RATIOS)),
        companies(spark, data_dir, INDICATOR_RATIOS),
    )


def scoring_input_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each ratio's drift in the scoring profiles, using known companies as the baseline."""
    profiles_df = read_source(spark, data_dir, "company_profiles")
    deduplicated_df = profiles_df.select("row_id", *parse_doubles(RATIOS)).distinct()
    baseline_df = checkpoint(companies(spark, data_dir).drop("company_id"))
    return monitoring.compute_input_drift(deduplicated_df, baseline_df)


def approx_reporting_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct company count for each source, by month and overall."""
    financials_df, ratios_df = read_ratio_sources(spark, data_dir)
    return monitoring.estimate_reporting_companies(
        {
            "financials": financials_df,
            "ratios": ratios_df.withColumnRenamed("id", "company_id"),
        }
    )


def _read_labelled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    scores_df = replies.get_latest_scores(read_source(spark, data_dir, "endpoint_log"))
    return replies.with_outcomes(
        scores_df, read_source(spark, data_dir, "bankruptcies")
    )
