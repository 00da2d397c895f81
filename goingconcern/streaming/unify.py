"""Incrementally update the labelled warehouse table from statement, ratio and filing streams."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goingconcern.jobs.upsert import record_bankruptcies, upsert_companies
from goingconcern.operators.companies import filter_positive_filings
from goingconcern.session import computed_once, run_concurrently
from goingconcern.sources.tables import KeyedTable, Lake
from goingconcern.streaming.batches import run_batches


def live_companies(lake: Lake, name: str | None = None) -> KeyedTable:
    """Return the table maintained by ``run_unify``, with an optional catalog ``name``."""
    return lake.keyed("warehouse", "live_companies", ["company_id"], name)


def run_unify(
    financials_df: DataFrame,
    ratios_df: DataFrame,
    filings_df: DataFrame,
    lake: Lake,
    name: str | None = None,
    every: str | None = None,
) -> None:
    """Append the three streams to ``raw/<table>_arrivals`` and upsert the affected companies.

    No join state is buffered in memory or expired: a company's financials and ratios are merged in
    the stored table, and a filing that precedes its company is kept in ``cleaned/failed_companies``
    until the company arrives.
    """
    streams = {
        "financials": financials_df,
        "ratios": ratios_df,
        "bankruptcies": filings_df,
    }
    companies_table = live_companies(lake, name)
    bankruptcies_table = lake.keyed("cleaned", "failed_companies", ["company_id"])

    def append_raw(batch_df: DataFrame, table: str, label: str) -> DataFrame:
        raw_table = lake.log("raw", f"{table}_arrivals")
        raw_table.create_and_append(
            batch_df.filter(F.isnotnull(table)).select(f"{table}.*"), label
        )
        return raw_table.read_load(label)

    def process_batch(batch_df: DataFrame, label: str) -> None:
        # Spark can't prune a micro-batch, so each append would otherwise reread all three streams.
        with computed_once(batch_df):
            new_filings_df = append_raw(batch_df, "bankruptcies", label)
            append_tasks = (
                partial(append_raw, batch_df, table, label)
                for table in ("financials", "ratios")
            )
            new_financials_df, new_ratios_df = run_concurrently(
                lake.spark, append_tasks
            )
        updated_ids_df = new_financials_df.select("company_id").union(
            new_ratios_df.select("id")
        )
        bankrupt_ids_df = filter_positive_filings(new_filings_df).select("company_id")
        affected_ids_df = updated_ids_df.union(bankrupt_ids_df).filter(
            F.isnotnull("company_id")
        )
        with computed_once(affected_ids_df):
            bankruptcies_df = record_bankruptcies(
                new_filings_df, affected_ids_df, bankruptcies_table, label
            )
            upsert_companies(
                new_financials_df,
                new_ratios_df,
                companies_table,
                bankruptcies_df,
                label,
                affected_ids_df,
            )

    # Union the three streams into one query so that the table has a single writer.
    struct_streams = (
        stream_df.select(F.struct("*").alias(table))
        for table, stream_df in streams.items()
    )
    combined_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), struct_streams
    )
    run_batches(combined_df, process_batch, lake, "unify", every)
