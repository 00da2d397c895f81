"""Expose company data to analysts as SQL views."""

from pyspark.sql import DataFrame

from goingconcern.operators.companies import (
    VERSION_COLUMNS,
    merge_company_sources,
    union_company_sources,
    cast_features,
)
from goingconcern.operators.mapping import UNIFIED_MAPPING, apply_mapping
from goingconcern.operators.quantiles import exact_medians
from goingconcern.schema import INDICATOR_RATIOS, INDICATORS, columns_ddl
from goingconcern.session import create_local_df
from goingconcern.sources.tables import SnapshotTable


def publish_views(
    financials: DataFrame, ratios: DataFrame, filings: DataFrame, target: SnapshotTable
) -> None:
    """Write each company's current row to ``target`` and register these temporary views:

    * ``company_unified``: the 23 warehouse columns, as strings and decimals;
    * ``company_features``: the same ratios as doubles, so that comparisons are numeric;
    * ``company_labels``: ``company_id`` and ``bankrupt``;
    * ``indicator_medians``: one row with the exact median liquidity, profitability and debt,
      because Spark SQL's built-in ``median`` would collect every company into a single task.
    """
    current = merge_company_sources(
        union_company_sources(financials, ratios), filings
    ).drop(*VERSION_COLUMNS)
    stored = target.replace(current)
    features = cast_features(stored).drop("bankrupt")
    medians = exact_medians(features, INDICATOR_RATIOS).values()
    views = {
        "company_unified": apply_mapping(stored, UNIFIED_MAPPING),
        "company_features": features,
        "company_labels": stored.select("company_id", "bankrupt"),
        "indicator_medians": create_local_df(
            target.spark, [medians], columns_ddl(INDICATORS, "double")
        ),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
