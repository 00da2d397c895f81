"""Backtest recommendations at historical cutoff dates against subsequent bankruptcies."""

from collections.abc import Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goingconcern.functions.numbers import count_nulls
from goingconcern.functions.risk import recommendation_columns
from goingconcern.learning.features import count_classes
from goingconcern.learning.search import train
from goingconcern.learning.split import TRAIN
from goingconcern.operators.companies import build_company_table
from goingconcern.operators.replies import with_outcomes
from goingconcern.schema import RATIOS
from goingconcern.session import checkpoint, run_concurrently
from goingconcern.sources.tables import SnapshotTable


def run_backtest(
    financials_df: DataFrame,
    ratios_df: DataFrame,
    filings_df: DataFrame,
    cutoffs: Sequence[date],
    target: SnapshotTable,
    summary: SnapshotTable,
) -> DataFrame:
    """Write and return recommendations for the companies not yet bankrupt at each cutoff.

    To avoid data leakage, the model, imputation values and threshold use only rows that landed
    before the cutoff date. If those rows contain a single class, the recommendations are null.
    The subsequent bankruptcy rate per cutoff and recommendation is written to ``summary``.
    """
    tasks = (
        partial(_backtest_cutoff, cutoff, financials_df, ratios_df, filings_df)
        for cutoff in cutoffs
    )
    recommendations_df = reduce(DataFrame.union, run_concurrently(target.spark, tasks))
    result_df = target.replace(
        with_outcomes(recommendations_df, filings_df).selectExpr(
            *recommendations_df.columns, "bankrupt AS later_bankrupt"
        )
    )
    summary.replace(
        result_df.groupBy("cutoff", "recommendation").agg(
            F.count("*").alias("companies"),
            F.sum("later_bankrupt").alias("later_bankruptcies"),
            F.avg("later_bankrupt").alias("later_bankruptcy_rate"),
        )
    )
    return result_df


def _backtest_cutoff(cutoff: date, *sources: DataFrame) -> DataFrame:
    is_before_cutoff = F.col("landed_at") < F.lit(cutoff).cast("timestamp_ntz")
    companies_df = checkpoint(
        build_company_table(*(df.filter(is_before_cutoff) for df in sources))
    )
    solvent_df, (total_count, bankrupt_count) = companies_df.filter(
        "bankrupt = 0"
    ), count_classes(companies_df)
    if 0 < bankrupt_count < total_count:
        training, _ = train(companies_df.withColumn("split", F.lit(TRAIN)))
        scored_df = training.model().score(solvent_df)
        threshold = training.tuned_threshold()
    else:
        scored_df = solvent_df.withColumn("probability", F.lit(None).cast("double"))
        threshold = None
    return scored_df.select(
        F.lit(cutoff).alias("cutoff"),
        "company_id",
        count_nulls(RATIOS).alias("missing_ratios"),
        "probability",
        F.lit(threshold).cast("double").alias("threshold"),
        *recommendation_columns(F.col("probability"), threshold),
    ).drop("risk")
