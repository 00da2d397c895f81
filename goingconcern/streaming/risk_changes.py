"""Detect when a model's rating of a company changes between Low Risk and High Risk.

The last accepted prediction per model and company is kept in a state table and prepended to the
new predictions. Changes are then derived from a running max and a running sum. Unlike a per-key
state function, this distributes a hot key (a frequently scored company) across many tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goingconcern.functions.risk import HIGH_RISK_THRESHOLD, risk_tier
from goingconcern.operators.ordered import OrderedGroups, preceding_max, preceding_sum
from goingconcern.operators.replies import REPLY_ORDER, filter_valid_replies
from goingconcern.session import checkpoint
from goingconcern.sources.tables import AppendTable, KeyedTable, Lake
from goingconcern.streaming.batches import run_batches

_STATE_KEYS = ("model_name", "company_id")
_ARRIVAL_ORDER = ("landed_at", "request_id")


def risk_changes_table(lake: Lake) -> AppendTable:
    """Return the change log: one row per tier change, numbered from 1 per model and company."""
    return lake.log("monitoring", "risk_changes")


def current_risk(lake: Lake) -> KeyedTable:
    """Return the state table: last accepted ``reply`` and total ``changes`` per model and company."""
    return lake.keyed("monitoring", "current_risk", _STATE_KEYS)


def run_risk_changes(
    log: DataFrame,
    lake: Lake,
    threshold: float = HIGH_RISK_THRESHOLD,
    every: str | None = None,
) -> None:
    """Track risk changes in a prediction stream whose batches arrive in ``landed_at`` order.

    A prediction is accepted only if it was scored after all earlier arrivals for its key, so
    duplicates and stale out-of-order predictions emit no change. Each (model, company) key starts
    at Low Risk and never expires.
    """
    state_table = current_risk(lake)

    def process_batch(batch_df: DataFrame, label: str) -> None:
        if state_table.has(label):
            return
        predictions_df = filter_valid_replies(batch_df)
        previous_state_df = (
            state_table.lookup(predictions_df) if state_table.exists() else None
        )
        changes_df, new_state_df = track_changes(
            predictions_df, previous_state_df, threshold
        )
        risk_changes_table(lake).create_and_append(changes_df, label)
        state_table.upsert(new_state_df, label)

    run_batches(log, process_batch, lake, "risk-changes", every)


def track_changes(
    predictions_df: DataFrame,
    previous_state_df: DataFrame | None,
    threshold: float = HIGH_RISK_THRESHOLD,
) -> tuple[DataFrame, DataFrame]:
    """Apply valid predictions to the previous state and return the risk changes and new state."""
    is_high_risk = (F.col("probability") >= threshold).alias("is_high")
    prediction = F.struct(*REPLY_ORDER, "probability", is_high_risk).alias("reply")
    events_df = predictions_df.select(
        *_STATE_KEYS, *_ARRIVAL_ORDER, prediction
    ).distinct()
    events_df = events_df.withColumn("changes", F.lit(None).cast("bigint"))
    if previous_state_df is not None:
        # State rows have a null arrival time, so they sort first.
        events_df = events_df.unionByName(previous_state_df, allowMissingColumns=True)

    ordered_events = OrderedGroups.of(events_df, _STATE_KEYS, _ARRIVAL_ORDER)
    tier_changed = F.col("reply.is_high") != F.coalesce("newest.is_high", F.lit(False))
    accepted_df = checkpoint(
        ordered_events.measure(newest=preceding_max(F.col("reply")))
        .filter("newest IS NULL OR reply > newest")
        .withColumn("changes", F.coalesce("changes", tier_changed.cast("bigint")))
        .drop("newest")
    )
    changes_df = (
        ordered_events.with_rows(accepted_df.filter("changes > 0"))
        .measure(earlier=preceding_sum(F.col("changes")))
        .filter(F.isnotnull("landed_at"))
        .select(
            "request_id",
            *_STATE_KEYS,
            "reply.scored_at",
            "reply.probability",
            risk_tier(F.col("reply.is_high")).alias("risk"),
            (F.col("earlier") + 1).alias("change_no"),
        )
    )
    new_state_df = accepted_df.groupBy(*_STATE_KEYS).agg(
        F.max("reply").alias("reply"), F.sum("changes").alias("changes")
    )
    return changes_df, new_state_df
