"""Score profiles as they arrive, and raise one alert per High Risk profile."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goingconcern.functions.risk import HIGH_RISK_THRESHOLD
from goingconcern.learning.models import score_profiles
from goingconcern.learning.store import ModelStore
from goingconcern.session import checkpoint
from goingconcern.sources.tables import AppendTable, Lake
from goingconcern.streaming.batches import deduplicate_stream, run_batches


def profile_scores_table(lake: Lake) -> AppendTable:
    """Return the scores table: one row per ingested profile, with probability and alert flag."""
    return lake.log("monitoring", "profile_scores")


def alerts_table(lake: Lake) -> AppendTable:
    """Return the alerts table: one row per High Risk profile."""
    return lake.log("monitoring", "alerts")


def run_alerts(
    profiles_df: DataFrame,
    model_dir: str,
    lake: Lake,
    threshold: float | None = HIGH_RISK_THRESHOLD,
    every: str | None = None,
) -> None:
    """Score a profile stream with the default model in ``model_dir``, deduplicating by ``row_id``.

    If ``threshold`` is None, the threshold tuned during training is used. A model saved while the
    job is running is picked up on the next restart.
    """
    training_run = ModelStore(lake.spark, model_dir).load()
    threshold = training_run.tuned_threshold() if threshold is None else threshold
    scored_df = score_profiles(
        training_run.model(), profiles_df, ["row_id", "company_id", "company"]
    )
    deduplicated_df = deduplicate_stream(scored_df, "row_id").withColumn(
        "alert", F.col("probability") >= threshold
    )
    profile_scores_table(lake).create_if_absent(deduplicated_df.schema)
    alerts_table(lake).create_if_absent(deduplicated_df.drop("alert").schema)

    def process_batch(batch_df: DataFrame, label: str) -> None:
        batch_df = checkpoint(batch_df)
        profile_scores_table(lake).append(batch_df, label)
        alerts_table(lake).append(batch_df.filter("alert").drop("alert"), label)

    run_batches(deduplicated_df, process_batch, lake, "alerts", every)
