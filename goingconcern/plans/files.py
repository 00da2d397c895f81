"""Queries on raw, unparsed files in the landing zone."""

from pyspark.sql import DataFrame, SparkSession

from goingconcern.operators import file_audits
from goingconcern.operators.mapping import ANALYST_MAPPING, ColumnMapping, union_sources
from goingconcern.plans.shared import get_output_lake
from goingconcern.sources import landing
from goingconcern.sources.inputs import read_source


def header_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each file's missing, unexpected and colliding columns as a pre-load check."""
    files_df = read_source(spark, data_dir, "landing_files")
    return file_audits.audit_headers(landing.with_header(files_df))


def malformed_lines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine malformed lines with their line number and reason so senders can fix them."""
    rejected_df = landing.select_rejected_lines(
        landing.parse_files(read_source(spark, data_dir, "landing_files"))
    )
    quarantine_df = rejected_df.withColumn("line_no", rejected_df.line_no.cast("int"))
    return (
        get_output_lake(spark, out_dir)
        .snapshot("quarantine", "malformed_lines")
        .replace(quarantine_df)
    )


def redelivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files redelivered under a new path, which a path-based load would ingest twice."""
    return file_audits.find_redeliveries(read_source(spark, data_dir, "landing_files"))


def union_analyst_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map analyst files to a common schema and union them with the existing ratio rows."""
    lines_df = landing.parse_files(read_source(spark, data_dir, "landing_files"))
    sources = {
        "file": landing.select_valid_records(
            lines_df, "ratios", ["file_path AS source_file"]
        ),
        "table": read_source(spark, data_dir, "ratios"),
    }
    metadata_mappings = [
        ColumnMapping("source_file", "source_file"),
        ColumnMapping("id", "company_id"),
    ]
    return union_sources(sources, [*metadata_mappings, *ANALYST_MAPPING])
