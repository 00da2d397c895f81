"""Extract each feed's records from parsed lines and cast them for downstream use."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from goingconcern.functions.numbers import (
    parse_date,
    parse_flag,
    parse_doubles,
    count_nulls,
)
from goingconcern.schema import RATIOS
from goingconcern.sources.landing import select_valid_records


def statements(
    lines_df: DataFrame, metadata_columns: Sequence[str] = ("file_id",)
) -> DataFrame:
    """Return financial statements with the vendor's raw string values."""
    return select_valid_records(lines_df, "financials", metadata_columns)


def parse_filings(
    lines_df: DataFrame, metadata_columns: Sequence[str] = ("file_id",)
) -> DataFrame:
    """Parse bankruptcy filings. Invalid dates and flags other than 0 or 1 become null."""
    return select_valid_records(lines_df, "bankruptcies", metadata_columns).withColumns(
        {"bankrupt": parse_flag("bankrupt"), "filed_on": parse_date("filed_on")}
    )


def parse_profiles(
    lines_df: DataFrame, metadata_columns: Sequence[str] = ("file_id",)
) -> DataFrame:
    """Parse profiles for scoring, with ratios as doubles in training order and their null count."""
    typed_df = select_valid_records(lines_df, "profiles", metadata_columns).select(
        *metadata_columns, "company_id", "company", *parse_doubles(RATIOS)
    )
    return typed_df.withColumn("missing_ratios", count_nulls(RATIOS))
