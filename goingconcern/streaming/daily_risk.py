"""A live dashboard of scoring requests, failures and High Risk predictions per model and day."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goingconcern.functions.risk import HIGH_RISK_THRESHOLD, is_valid_probability
from goingconcern.session import checkpoint
from goingconcern.sources.tables import Lake, SnapshotTable
from goingconcern.streaming.batches import deduplicate_stream, run_batches

_GROUP_KEYS = ("model_name", "scored_on")
_SUM_COLUMNS = ("requests", "failed_requests", "high_risk_requests", "probability_sum")


def dashboard_table(lake: Lake) -> SnapshotTable:
    """Return the dashboard table: one row per model and day.

    ``probability_sum`` is stored so that the mean can be updated incrementally.
    """
    return lake.snapshot("monitoring", "daily_risk")


def run_daily_risk(
    log: DataFrame,
    lake: Lake,
    threshold: float = HIGH_RISK_THRESHOLD,
    every: str | None = None,
) -> None:
    """Deduplicate a prediction stream and aggregate it by event date, including all late data."""
    table = dashboard_table(lake)

    def process_batch(batch_df: DataFrame, label: str) -> None:
        # Evaluate even a replayed batch that is already stored, so the streaming state advances.
        daily_df = checkpoint(
            _aggregate_daily_metrics(_to_request_metrics(batch_df, threshold))
        )
        table.replace(
            (
                _aggregate_daily_metrics(daily_df.union(table.read()))
                if table.exists()
                else daily_df
            ),
            label,
        )

    requests_df = log.select("request_id", "model_name", "scored_at", "probability")
    run_batches(
        deduplicate_stream(requests_df, "request_id"),
        process_batch,
        lake,
        "daily-risk",
        every,
    )


def _to_request_metrics(requests_df: DataFrame, threshold: float) -> DataFrame:
    probability = F.when(
        is_valid_probability(F.col("probability")), F.col("probability")
    )
    return requests_df.select(
        "model_name",
        F.col("scored_at").cast("date").alias("scored_on"),
        F.lit(1).alias("requests"),
        probability.isNull().cast("int").alias("failed_requests"),
        F.when(probability >= threshold, 1).otherwise(0).alias("high_risk_requests"),
        probability.alias("probability_sum"),
    )


def _aggregate_daily_metrics(metrics_df: DataFrame) -> DataFrame:
    daily_df = metrics_df.groupBy(*_GROUP_KEYS).agg(
        *(F.sum(name).alias(name) for name in _SUM_COLUMNS)
    )
    successful_requests = F.col("requests") - F.col("failed_requests")
    return daily_df.withColumn(
        "mean_probability", F.try_divide("probability_sum", successful_requests)
    )
