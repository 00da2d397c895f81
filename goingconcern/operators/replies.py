"""Process scoring service logs, which may contain duplicate, late-arriving and failed replies."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goingconcern.functions.risk import (
    HIGH_RISK_THRESHOLD,
    is_valid_probability,
    recommendation_columns,
)
from goingconcern.operators.companies import filter_positive_filings
from goingconcern.operators.latest import get_latest_per_key
from goingconcern.session import checkpoint

# Sort key that orders replies from earliest to latest.
REPLY_ORDER = ("scored_at", "request_id")


def filter_valid_replies(log_df: DataFrame) -> DataFrame:
    """Keep replies with a non-null company ID and a valid probability."""
    return log_df.filter(
        F.isnotnull("company_id") & is_valid_probability(F.col("probability"))
    )


def get_latest_scores(log_df: DataFrame) -> DataFrame:
    """Return the latest valid probability for each model and company."""
    key_cols = ["model_name", "company_id"]
    replies_df = filter_valid_replies(log_df).select(
        *key_cols, "probability", *REPLY_ORDER
    )
    return get_latest_per_key(replies_df, key_cols, REPLY_ORDER).drop(*REPLY_ORDER)


def with_outcomes(scores_df: DataFrame, filings_df: DataFrame) -> DataFrame:
    """Add the 0/1 ``bankrupt`` label by company, deduplicating filings to avoid join fan-out."""
    bankruptcies_df = filter_positive_filings(filings_df).distinct()
    return scores_df.join(bankruptcies_df, "company_id", "left").fillna(0, ["bankrupt"])


def build_recommendations(
    log_df: DataFrame, threshold: float = HIGH_RISK_THRESHOLD
) -> DataFrame:
    """Build each company's recommendation from its latest valid reply; null if every call failed."""
    sort_key = F.when(
        is_valid_probability(F.col("probability")), F.struct(*REPLY_ORDER)
    )
    latest_reply = F.max_by(
        F.struct("model_name", "probability", "scored_at"), sort_key
    )
    return (
        log_df.filter(F.isnotnull("company_id"))
        .groupBy("company_id")
        .agg(latest_reply.alias("reply"))
        .select(
            "company_id",
            "reply.*",
            *recommendation_columns(F.col("reply.probability"), threshold)
        )
    )


def compute_warning_lead_times(
    log_df: DataFrame, filings_df: DataFrame, threshold: float = HIGH_RISK_THRESHOLD
) -> DataFrame:
    """Compute each bankrupt company's warning outcome and lead time before its first dated filing.

    ``outcome`` is 'unscored', 'missed', 'withdrawn' (the last reply did not warn) or 'warned'. The
    final run of warnings begins after the last below-threshold reply, so two aggregations find it
    without sorting a company's replies in a single task.
    """
    bankruptcies_df = (
        filings_df.filter(
            "bankrupt = 1 AND company_id IS NOT NULL AND filed_on IS NOT NULL"
        )
        .groupBy("company_id")
        .agg(F.min("filed_on").alias("first_filed_on"))
    )
    is_warning = F.col("warns")
    sort_key = F.col("reply")
    pre_filing_df = checkpoint(
        filter_valid_replies(log_df)
        .join(bankruptcies_df, "company_id")
        .filter(F.col("scored_at") < F.col("first_filed_on").cast("timestamp_ntz"))
        .select(
            "company_id",
            F.struct(*REPLY_ORDER).alias("reply"),
            (F.col("probability") >= threshold).alias("warns"),
        )
    )
    counts_df = checkpoint(
        pre_filing_df.distinct()
        .groupBy("company_id")
        .agg(
            F.count("*").alias("replies"),
            F.count_if(is_warning).alias("warnings"),
            F.max(F.when(~is_warning, sort_key)).alias("last_calm"),
        )
    )
    final_runs_df = (
        pre_filing_df.filter(is_warning)
        .join(counts_df, "company_id")
        .filter("last_calm IS NULL OR reply > last_calm")
        # Group by an expression of the join key so Spark can still split skewed join partitions.
        .groupBy(F.struct("company_id").alias("key"))
        .agg(F.min("reply.scored_at").alias("warned_since"))
        .select("key.company_id", "warned_since")
    )
    outcome = (
        F.when(F.isnull("replies"), "unscored")
        .when(F.col("warnings") == 0, "missed")
        .when(F.isnull("warned_since"), "withdrawn")
        .otherwise("warned")
    )
    return (
        bankruptcies_df.join(counts_df, "company_id", "left")
        .join(final_runs_df, "company_id", "left")
        .select(
            "company_id",
            "first_filed_on",
            F.zeroifnull("replies").alias("replies"),
            F.zeroifnull("warnings").alias("warnings"),
            outcome.alias("outcome"),
            "warned_since",
            F.datediff("first_filed_on", F.to_date("warned_since")).alias("lead_days"),
        )
    )
