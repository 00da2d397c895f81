"""Compute imputation medians once from existing companies and reuse them for later batches."""

from pyspark.sql import DataFrame

from goingconcern.operators.missing import fill_missing
from goingconcern.operators.quantiles import exact_medians
from goingconcern.schema import RATIOS
from goingconcern.session import create_local_df
from goingconcern.sources.tables import SnapshotTable


def save_medians(companies_df: DataFrame, medians_table: SnapshotTable) -> None:
    """Save each ratio's exact median. The input is scanned twice, so persist or checkpoint it."""
    medians = exact_medians(companies_df, RATIOS).items()
    medians_table.replace(
        create_local_df(
            medians_table.spark, medians, "feature string, median double"
        ).coalesce(1)
    )


def impute_with_saved_medians(df: DataFrame, medians_table: SnapshotTable) -> DataFrame:
    """Impute missing values in double-typed ratio columns. The batch never affects the medians."""
    return fill_missing(df, dict(medians_table.read().collect()))
