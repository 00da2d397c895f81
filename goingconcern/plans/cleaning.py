"""Queries that detect and handle missing, invalid, duplicate and inconsistent values."""

from collections.abc import Callable, Iterable
from functools import partial, reduce
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goingconcern.functions.names import standard_name
from goingconcern.functions.numbers import parse_doubles
from goingconcern.jobs.filling import impute_with_saved_medians, save_medians
from goingconcern.jobs.zones import validate_and_route_rows
from goingconcern.operators import missing, quality
from goingconcern.operators.latest import get_latest_per_company
from goingconcern.plans.shared import companies, get_output_lake
from goingconcern.schema import ANALYST_RATIOS, RATIOS, STATEMENT_RATIOS
from goingconcern.session import checkpoint, run_concurrently
from goingconcern.sources.inputs import read_source

_RATIO_COLUMNS = {
    "financials": STATEMENT_RATIOS,
    "ratios": ANALYST_RATIOS,
    "company_profiles": RATIOS,
}
_ID_COLUMNS = {"financials": "company_id", "ratios": "id"}


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, blank, unparsable and out-of-range values in each source ratio column."""

    def profile_table(table: str, df: DataFrame) -> DataFrame:
        return missing.profile_text(df, _RATIO_COLUMNS[table])

    return _union_table_reports(spark, data_dir, _RATIO_COLUMNS, profile_table)


def reject_values(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine rows with an unparsable ratio or a missing ID, and report each invalid value."""
    lake = get_output_lake(spark, out_dir)

    def validate_table(table: str, df: DataFrame) -> DataFrame:
        return validate_and_route_rows(
            df, _ID_COLUMNS[table], _RATIO_COLUMNS[table], lake, table
        )

    return _union_table_reports(spark, data_dir, _ID_COLUMNS, validate_table)


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep only companies that have all 22 ratios."""
    return missing.drop_incomplete(companies(spark, data_dir), RATIOS)


def fill_constant(
    spark: SparkSession, data_dir: str, constant: float = 0.0
) -> DataFrame:
    """Impute each company's missing ratios with a constant."""
    return missing.fill_missing(
        companies(spark, data_dir), dict.fromkeys(RATIOS, constant)
    )


def fill_median(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Impute missing profile ratios with the known companies' medians, which are saved for reuse."""
    medians_snapshot = get_output_lake(spark, out_dir).snapshot(
        "models", "ratio_medians"
    )
    save_medians(
        checkpoint(companies(spark, data_dir).drop("company_id")), medians_snapshot
    )
    profiles_df = read_source(spark, data_dir, "company_profiles")
    parsed_df = profiles_df.select("row_id", "company_id", *parse_doubles(RATIOS))
    return impute_with_saved_medians(parsed_df, medians_snapshot)


def fill_from_earlier_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's latest statement, forward-filling missing ratios from earlier ones."""
    return missing.fill_from_history(
        read_source(spark, data_dir, "financials"), STATEMENT_RATIOS
    )


def dedup_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate to each company's latest statement by export time, regardless of arrival order."""
    return get_latest_per_company(
        read_source(spark, data_dir, "financials"),
        ["row_id", *STATEMENT_RATIOS, "source_file", "exported_at"],
        dropped_rows=F.count("*") - 1,
    )


def restated_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise ratios whose values change between a company's successive statements."""
    return quality.summarise_restatements(
        read_source(spark, data_dir, "financials"), STATEMENT_RATIOS
    )


def name_standardise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each profile's raw and standardised company name."""
    return read_source(spark, data_dir, "company_profiles").select(
        "row_id",
        "company_id",
        "company",
        standard_name(F.col("company")).alias("standard_name"),
    )


def identity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find statements where the debt ratio and net worth to assets do not sum to 1."""
    return quality.find_accounting_identity_violations(
        read_source(spark, data_dir, "financials")
    )


def cross_source_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find companies whose comparable ratios differ between the vendor and analyst sources."""
    comparison_cols = list(chain(*quality.SHARED_MEASURES.values()))
    return quality.find_source_mismatches(companies(spark, data_dir, comparison_cols))


def delivery_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate, null-ID, incomplete, late and current rows in each delivered file."""

    def compute_table_quality(table: str, df: DataFrame) -> DataFrame:
        return quality.compute_delivery_quality(
            df, _ID_COLUMNS[table], _RATIO_COLUMNS[table]
        )

    return _union_table_reports(spark, data_dir, _ID_COLUMNS, compute_table_quality)


def _union_table_reports(
    spark: SparkSession,
    data_dir: str,
    tables: Iterable[str],
    report: Callable[[str, DataFrame], DataFrame],
) -> DataFrame:
    """Run ``report`` on each table and union the results with a leading ``source_table`` column."""

    def build_report(table: str) -> DataFrame:
        report_df = report(table, read_source(spark, data_dir, table))
        return report_df.select(F.lit(table).alias("source_table"), "*")

    return reduce(
        DataFrame.union,
        run_concurrently(spark, (partial(build_report, table) for table in tables)),
    )
