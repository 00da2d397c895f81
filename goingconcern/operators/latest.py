"""Deduplicate by keeping the latest row for each key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from goingconcern.functions.names import quoted
from goingconcern.schema import RECENCY_ORDER


def get_latest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **aggs: Column
) -> DataFrame:
    """Return the latest row by ``order`` for each key, plus any named aggregates in ``aggs``.

    Uses an aggregate instead of a window, so partial aggregation reduces a hot key to one row per
    task before the shuffle. Select the columns you need first; Spark can't prune through it.
    """
    value_cols_sql = ", ".join(
        quoted(name) for name in rows.columns if name not in keys
    )
    latest = F.max_by(F.expr(f"struct({value_cols_sql})"), F.struct(*order)).alias(
        "_latest"
    )
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggs.items()]
    return rows.groupBy(*keys).agg(latest, *agg_exprs).select(*keys, "_latest.*", *aggs)


def get_latest_per_company(
    rows: DataFrame, columns: Sequence[str], **aggs: Column
) -> DataFrame:
    """Return ``columns`` from each company's most recently exported row, excluding null ids."""
    required_cols = dict.fromkeys(["company_id", *columns, *RECENCY_ORDER])
    keyed_df = rows.filter(F.isnotnull("company_id")).selectExpr(*required_cols)
    latest_df = get_latest_per_key(keyed_df, ["company_id"], RECENCY_ORDER, **aggs)
    return latest_df.selectExpr("company_id", *columns, *aggs)
