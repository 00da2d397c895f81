"""Maintain one current row per company across late, partial or replayed loads."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goingconcern.operators.companies import (
    VERSION_COLUMNS,
    merge_company_sources,
    filter_positive_filings,
    union_company_sources,
)
from goingconcern.operators.latest import get_latest_per_company
from goingconcern.operators.mapping import UNIFIED_MAPPING, apply_mapping
from goingconcern.schema import RECENCY_ORDER, STATEMENT_RATIOS
from goingconcern.session import checkpoint, computed_once, run_concurrently
from goingconcern.sources.tables import AppendTable, KeyedTable


def run_upsert(
    financials: DataFrame,
    ratios: DataFrame,
    target: KeyedTable,
    quarantine: AppendTable,
) -> None:
    """Idempotently upsert one load and quarantine rows with a missing id."""
    upsert_task = partial(upsert_companies, financials, ratios, target)
    quarantine_task = partial(_quarantine_missing_ids, financials, ratios, quarantine)
    if not target.exists():
        # The initial load does no lookups, so materializing it would cost more than it saves.
        run_concurrently(target.spark, [upsert_task, quarantine_task])
        return
    with computed_once(financials), computed_once(ratios):
        quarantine_task()
        upsert_task()


def upsert_companies(
    financials: DataFrame,
    ratios: DataFrame,
    target: KeyedTable,
    filings: DataFrame | None = None,
    label: str | None = None,
    affected: DataFrame | None = None,
) -> None:
    """Merge incoming rows into the stored rows of the affected companies.

    Stored rows track a version for each of the two sources, so an older export never overwrites a
    newer one and a load from one source preserves the other's values. With ``filings``, the table
    also has a ``bankrupt`` label; they must include any earlier filings of companies new to the
    table. Pass every ``company_id`` in the rows and filings as ``affected`` if already available.
    """
    source_rows = apply_mapping(
        union_company_sources(financials, ratios), UNIFIED_MAPPING, keep=VERSION_COLUMNS
    )
    target.upsert(
        get_changed_companies(source_rows, target, filings, affected).drop("stored"),
        label,
    )


def get_changed_companies(
    source_rows: DataFrame,
    target: KeyedTable,
    filings: DataFrame | None,
    affected: DataFrame | None = None,
) -> DataFrame:
    """Return merged rows for the companies changed by the unioned source rows or filings.

    If the table exists, column ``stored`` holds each company's previous row, or null if it is new.
    """
    if not target.exists():
        return merge_company_sources(source_rows, filings)
    if affected is None:
        affected = source_rows.select("company_id")
        if filings is not None:
            affected = affected.union(filings.select("company_id"))
    tracked_columns = (
        VERSION_COLUMNS if filings is None else (*VERSION_COLUMNS, "bankrupt")
    )
    stored = target.lookup(affected).withColumn("stored", F.struct("*"))
    combined = source_rows.unionByName(stored, allowMissingColumns=True)
    merged = merge_company_sources(
        combined, filings, stored=F.any_value("stored", True)
    )
    return merged.filter(
        " OR ".join(f"NOT {name} <=> stored.{name}" for name in tracked_columns)
    )


def record_bankruptcies(
    filings: DataFrame, companies: DataFrame, bankruptcies_table: KeyedTable, label: str
) -> DataFrame:
    """Upsert a batch's bankruptcies; return them plus any earlier ones for ``companies``."""
    relevant_bankruptcies = batch_bankruptcies = filter_positive_filings(filings)
    if bankruptcies_table.exists():
        relevant_bankruptcies = batch_bankruptcies.union(
            bankruptcies_table.lookup(companies)
        )
    bankruptcies_table.upsert(batch_bankruptcies.distinct(), label)
    return relevant_bankruptcies


def read_current_companies(target: KeyedTable) -> DataFrame:
    """Read the upserted table without its version columns."""
    return target.read().drop(*VERSION_COLUMNS)


def upsert_statements(financials: DataFrame, target: KeyedTable) -> DataFrame:
    """Upsert each company's latest statement in the batch and return the outcome per company.

    The ``outcome`` is 'inserted', 'stale' (the stored row is newer and is kept), 'unchanged' or
    'updated'; ``changed_ratios`` counts the ratio strings that differ from the stored values.
    """
    batch = get_latest_per_company(financials, [*RECENCY_ORDER, *STATEMENT_RATIOS])
    stored = target.lookup(financials) if target.exists() else batch.limit(0)
    joined = checkpoint(
        batch.join(
            stored.select("company_id", F.struct("*").alias("stored")),
            "company_id",
            "left",
        )
    )
    changed_count_sql = " + ".join(
        f"int(NOT {name} <=> stored.{name})" for name in STATEMENT_RATIOS
    )
    is_stale = F.struct(*(f"stored.{name}" for name in RECENCY_ORDER)) > F.struct(
        *RECENCY_ORDER
    )
    outcome = (
        F.when(F.isnull("stored"), "inserted")
        .when(is_stale, "stale")
        .when(F.col("changed_ratios") == 0, "unchanged")
        .otherwise("updated")
    )
    changed_count = F.when(F.isnotnull("stored"), F.expr(changed_count_sql))
    outcomes = joined.withColumn("changed_ratios", changed_count).withColumn(
        "outcome", outcome
    )
    rows_to_upsert = outcomes.filter(
        "outcome != 'stale' AND NOT row_id <=> stored.row_id"
    )
    target.upsert(rows_to_upsert.select(batch.columns))
    return outcomes.select(
        "company_id",
        F.col("stored.row_id").alias("stored_row_id"),
        F.col("row_id").alias("batch_row_id"),
        "changed_ratios",
        "outcome",
    )


def _quarantine_missing_ids(
    financials: DataFrame, ratios: DataFrame, quarantine: AppendTable
) -> None:
    rejected_financials = financials.filter(F.isnull("company_id")).drop("company_id")
    rejected_ratios = ratios.filter(F.isnull("id")).drop("id")
    rejected = rejected_financials.withColumn(
        "source_table", F.lit("financials")
    ).unionByName(
        rejected_ratios.withColumn("source_table", F.lit("ratios")),
        allowMissingColumns=True,
    )
    already_quarantined = quarantine.create_if_absent(rejected.schema).read()
    quarantine.append(
        rejected.distinct().join(
            already_quarantined, ["source_table", "row_id"], "left_anti"
        )
    )
