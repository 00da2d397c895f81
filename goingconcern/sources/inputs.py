"""Read source tables stored as ``<table>.parquet`` files or folders in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from goingconcern.schema import SOURCE_SCHEMAS


def read_source(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a source table with its declared schema."""
    return spark.read.schema(SOURCE_SCHEMAS[table]).parquet(
        f"{data_dir}/{table}.parquet"
    )


def read_ratio_sources(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the financial statements and analyst ratios."""
    return read_source(spark, data_dir, "financials"), read_source(
        spark, data_dir, "ratios"
    )


def read_labelled_sources(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Read the financial statements, analyst ratios and bankruptcy filings."""
    return *read_ratio_sources(spark, data_dir), read_source(
        spark, data_dir, "bankruptcies"
    )
