"""Join financial statements and ratios, map the 23 columns and append them to the warehouse.

These jobs don't deduplicate, so duplicate join keys fan out. The id comes from the statement and
is null for unmatched ratio rows. Use ``jobs.upsert`` to keep one current row per company instead.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StructField

from goingconcern.functions.fields import CsvDialect
from goingconcern.functions.names import quoted
from goingconcern.operators.joins import full_outer_join, count_join_keys
from goingconcern.operators.mapping import UNIFIED_MAPPING, apply_mapping
from goingconcern.schema import EXPENSES, FEED_COLUMNS, PROFITABILITY, columns_ddl
from goingconcern.session import checkpoint, run_concurrently, create_local_df
from goingconcern.sources import landing
from goingconcern.sources.bookmark import Bookmark, Run
from goingconcern.sources.tables import AppendTable, SnapshotTable
from goingconcern.sources.warehouse import JdbcTable, open_target

_RUN_TOTALS = (
    "financial_rows",
    "ratio_rows",
    "matched_rows",
    "appended_rows",
    "table_rows",
)
_TOTAL_DECIMAL = "decimal(38,9)"


def join_sources(
    financials_df: DataFrame,
    ratios_df: DataFrame,
    key_counts_df: DataFrame | None = None,
) -> DataFrame:
    """Full outer join statements and ratios, and map them to the 23-column warehouse schema."""
    left_df = financials_df.selectExpr(*FEED_COLUMNS["financials"])
    right_df = ratios_df.selectExpr(*FEED_COLUMNS["ratios"])
    joined_df = full_outer_join(left_df, right_df, "company_id", "id", key_counts_df)
    return apply_mapping(joined_df, UNIFIED_MAPPING)


def list_source_files(
    spark: SparkSession, financials_dir: str, ratios_dir: str
) -> DataFrame:
    """List the files under both source folders, tagging each with its feed."""
    financial_files_df = landing.list_landed_files(spark, financials_dir).withColumn(
        "feed", F.lit("financials")
    )
    ratio_files_df = landing.list_landed_files(spark, ratios_dir).withColumn(
        "feed", F.lit("ratios")
    )
    return financial_files_df.union(ratio_files_df)


def run_load(
    spark: SparkSession,
    job_name: str,
    financials_dir: str,
    ratios_dir: str,
    target: AppendTable | JdbcTable,
    staging_dir: str | None = None,
    bookmarks: bool = True,
    dialect: CsvDialect = CsvDialect(),
    strict: bool = True,
) -> Run:
    """Load the files under both source folders into the target, creating it if absent.

    With ``bookmarks``, the load is incremental and skips files processed by this job's committed
    runs; otherwise it reprocesses all files. In both modes, an interrupted run can be restarted
    without losing or duplicating rows. Malformed lines and invalid files go to
    ``load_quarantine_table``; if ``strict``, so do files whose header is missing a column.

    If ``staging_dir`` is set (required for an external database), the joined rows are written there
    first, and the job state is stored there instead of in the target's folder.
    """
    state_dir = _job_state_dir(job_name, target, staging_dir)
    bookmark = Bookmark(spark, state_dir)
    parse = partial(landing.parse_listed, dialect=dialect, strict=strict)
    run = bookmark.begin(
        list_source_files(spark, financials_dir, ratios_dir), parse, bookmarks
    )

    label = f"{job_name}-{run.label}"
    financials_df, ratios_df = (
        landing.select_valid_records(run.lines, feed, [])
        for feed in ("financials", "ratios")
    )
    key_counts_df = checkpoint(
        count_join_keys(financials_df, ratios_df, "company_id", "id")
    )
    matched_rows = F.when(F.col("matched"), F.col("joined_rows"))
    join_totals_df = key_counts_df.agg(
        *map(F.sum, ("left_rows", "right_rows", matched_rows, "joined_rows"))
    ).fillna(0)

    def append_to_target() -> int:
        joined_df = join_sources(financials_df, ratios_df, key_counts_df)
        target.create_if_absent(joined_df.schema)
        if staging_dir:
            joined_df = SnapshotTable(spark, f"{state_dir}/staged_rows").replace(
                joined_df, label
            )
        target.append(joined_df, label)
        return target.row_count()

    def quarantine_rejected() -> int:
        quarantine = load_quarantine_table(job_name, target, staging_dir)
        quarantine.create_and_append(
            landing.select_rejected_lines(run.lines, ["feed", "file_path"]), label
        )
        return quarantine.read_load(label).count()

    join_totals, target_count, rejected_count = run_concurrently(
        spark, [join_totals_df.first, append_to_target, quarantine_rejected]
    )
    totals = dict(zip(_RUN_TOTALS, (*join_totals, target_count), strict=True))
    return bookmark.commit(run, totals | {"quarantined": rejected_count})


def run_external_load(
    spark: SparkSession,
    job_name: str,
    financials_dir: str,
    ratios_dir: str,
    target_format: str,
    options: Mapping[str, str],
    staging_dir: str,
) -> DataFrame:
    """Load new files into an external warehouse through staging, and return the target's rows.

    See ``open_target`` for formats and options. Columns missing from a file are loaded as null.
    """
    target = open_target(spark, target_format, options)
    run_load(
        spark, job_name, financials_dir, ratios_dir, target, staging_dir, strict=False
    )
    return target.read()


def load_quarantine_table(
    job_name: str, target: AppendTable | JdbcTable, staging_dir: str | None = None
) -> AppendTable:
    """Return the table of lines and files rejected by a load job, with their rejection reasons."""
    return AppendTable(
        target.spark, f"{_job_state_dir(job_name, target, staging_dir)}/quarantine"
    )


def get_run_history(
    job_name: str, target: AppendTable | JdbcTable, staging_dir: str | None = None
) -> DataFrame:
    """Return each committed run's read, matched and appended counts and final table row count."""
    runs = Bookmark(
        target.spark, _job_state_dir(job_name, target, staging_dir)
    ).history()
    return create_local_df(
        target.spark,
        [[run[name] for name in ("run_no", *_RUN_TOTALS)] for run in runs],
        f"run_no int, {columns_ddl(_RUN_TOTALS, 'bigint')}",
    )


def run_staged_load(
    df: DataFrame, target_format: str, options: Mapping[str, str], staging_dir: str
) -> DataFrame:
    """Load a DataFrame into a warehouse target through staged files, and return the target's rows.

    Staging runs the expensive computation first, so the warehouse is busy only during the copy. See
    ``open_target`` for formats and options. A failed load leaves the target's rows unchanged.
    """
    spark = df.sparkSession
    target = open_target(spark, target_format, options).create_if_absent(df.schema)
    target.append(SnapshotTable(spark, staging_dir).replace(df))
    return target.read()


def control_totals(df: DataFrame) -> DataFrame:
    """Compute each column's row count, null count and exact sum (decimals only) in one pass."""

    def build_totals(field: StructField) -> Column:
        quoted_col = quoted(field.name)
        total = (
            F.sum(quoted_col)
            if isinstance(field.dataType, DecimalType)
            else F.lit(None)
        )
        return F.struct(
            F.lit(field.name.lower()).alias("column_name"),
            F.expr("count(*) AS row_count"),
            F.expr(f"count(*) - count({quoted_col}) AS null_count"),
            total.cast(_TOTAL_DECIMAL).alias("total"),
        )

    return df.agg(F.array(*map(build_totals, df.schema)).alias("totals")).select(
        F.inline("totals")
    )


def company_totals(df: DataFrame) -> DataFrame:
    """Compute the row count and exact income and expense totals per company.

    Appending the same load twice doubles these totals.
    """
    return df.groupBy("company_id").agg(
        F.count("*").alias("row_count"),
        F.sum(PROFITABILITY).cast(_TOTAL_DECIMAL).alias("income_total"),
        F.sum(EXPENSES).cast(_TOTAL_DECIMAL).alias("expense_total"),
    )


def _job_state_dir(
    job_name: str, target: AppendTable | JdbcTable, staging_dir: str | None
) -> str:
    """Return the job's state folder, by default inside the target so both are deleted together."""
    if staging_dir:
        return f"{staging_dir}/{job_name}"
    if not isinstance(target, AppendTable):
        raise ValueError("A load into an outside database needs a staging folder")
    return (target.versions.root / "_bookmarks" / job_name).path
