"""Profile, drop and impute missing ratios."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goingconcern.functions.numbers import parse_double, parse_doubles, count_nulls
from goingconcern.operators.long_form import reindex_by_feature, unpivot_features
from goingconcern.schema import RECENCY_ORDER


def profile_text(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the null, blank, numeric, unparsable and out-of-range values in each string column."""
    counts_df = (
        unpivot_features(df, columns)
        .withColumn("number", parse_double("value"))
        .groupBy("feature_no")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(F.isnull("value")).alias("nulls"),
            F.count_if(F.trim("value") == "").alias("blanks"),
            F.count("number").alias("numbers"),
            F.count_if(~F.col("number").between(0, 1)).alias("out_of_range"),
        )
    )
    return (
        reindex_by_feature(counts_df, columns, "column_name")
        .fillna(0)
        .selectExpr(
            "* EXCEPT (out_of_range)",
            "row_count - nulls - blanks - numbers AS unparsable",
            "out_of_range",
            "try_divide(row_count - numbers, row_count) AS missing_share",
        )
    )


def drop_incomplete(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Drop rows with any missing feature."""
    return df.dropna(subset=list(features))


def fill_missing(df: DataFrame, fill_values: Mapping[str, float | None]) -> DataFrame:
    """Impute nulls with each feature's fill value, counting them per row in ``filled_ratios``."""
    replacements = {
        name: float(value) for name, value in fill_values.items() if value is not None
    }
    counted_df = df.withColumn("filled_ratios", count_nulls(replacements))
    return counted_df.fillna(replacements) if replacements else counted_df


def fill_from_history(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the latest non-null parsed value of each string column per company.

    ``row_id`` identifies the company's latest row; ``filled_ratios`` counts values from older rows.
    """
    order_sql = ", ".join(RECENCY_ORDER)
    latest_non_null_exprs = (
        F.expr(
            f"max(if({name} IS NULL, NULL, struct({order_sql}, {name} AS value))) AS {name}"
        )
        for name in columns
    )
    filled_count_sql = " + ".join(
        f"if({name}.row_id != latest.row_id, 1, 0)" for name in columns
    )
    return (
        df.filter(F.isnotnull("company_id"))
        .select("company_id", *RECENCY_ORDER, *parse_doubles(columns))
        .groupBy("company_id")
        .agg(F.max(F.struct(*RECENCY_ORDER)).alias("latest"), *latest_non_null_exprs)
        .selectExpr(
            "company_id",
            "latest.row_id",
            *(f"{name}.value AS {name}" for name in columns),
            f"{filled_count_sql} AS filled_ratios",
        )
    )
