"""Publish the sources through the lake's raw, cleaned and training zones."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goingconcern.functions.numbers import parse_doubles, count_nulls
from goingconcern.operators.companies import filter_positive_filings
from goingconcern.operators.latest import get_latest_per_company
from goingconcern.operators.quality import find_invalid_cells, split_valid_and_rejected
from goingconcern.schema import ANALYST_RATIOS, RATIOS, STATEMENT_RATIOS
from goingconcern.session import run_concurrently, create_local_df
from goingconcern.sources.tables import Lake

ZONE_DATASETS = {
    "raw": ("financials", "ratios", "bankruptcies"),
    "cleaned": ("financials", "ratios", "bankruptcies"),
    "training": ("companies",),
}


def publish_zones(
    financials: DataFrame,
    ratios: DataFrame,
    filings: DataFrame,
    lake: Lake,
    run_id: str | None = None,
) -> DataFrame:
    """Write the three zones, each from the previous zone's stored output; return the training set.

    With a ``run_id``, datasets already published by that run are skipped.
    """

    def publish(zone: str, *datasets: DataFrame) -> list[DataFrame]:
        named_datasets = zip(ZONE_DATASETS[zone], datasets, strict=True)
        write_tasks = (
            partial(lake.snapshot(zone, name).replace, df, run_id)
            for name, df in named_datasets
        )
        return run_concurrently(lake.spark, write_tasks)

    financials, ratios, filings = publish("raw", financials, ratios, filings)
    cleaned = publish(
        "cleaned",
        _clean_source(financials, STATEMENT_RATIOS),
        _clean_source(ratios.withColumnRenamed("id", "company_id"), ANALYST_RATIOS),
        filter_positive_filings(filings).distinct(),
    )
    return publish("training", _build_training_set(*cleaned))[0]


def zone_inventory(lake: Lake) -> DataFrame:
    """Count the rows, distinct companies and null ratio values in each stored dataset."""
    datasets = [(zone, name) for zone, names in ZONE_DATASETS.items() for name in names]

    def count_nulls_per_row(index: int) -> DataFrame:
        df = (
            lake.snapshot(*datasets[index]).read().withColumnRenamed("id", "company_id")
        )
        null_count = count_nulls(name for name in df.columns if name in RATIOS)
        return df.select(
            F.lit(index).alias("number"), "company_id", null_count.alias("nulls")
        )

    totals = (
        reduce(DataFrame.union, map(count_nulls_per_row, range(len(datasets))))
        .groupBy("number")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("company_id").alias("companies"),
            F.sum("nulls").alias("null_ratios"),
        )
    )
    dataset_names = create_local_df(
        lake.spark,
        [(index, *dataset) for index, dataset in enumerate(datasets)],
        "number int, zone string, dataset string",
    )
    # Broadcast the totals (one row per dataset); the left join preserves empty datasets.
    return (
        dataset_names.join(F.broadcast(totals), "number", "left")
        .drop("number")
        .fillna(0)
    )


def validate_and_route_rows(
    df: DataFrame, key: str, columns: Sequence[str], lake: Lake, dataset: str
) -> DataFrame:
    """Write valid rows to the cleaned zone and quarantine the rest; return the invalid cells."""
    valid, rejected = split_valid_and_rejected(df, key, columns)
    _, quarantined = run_concurrently(
        lake.spark,
        [
            lambda: lake.snapshot("cleaned", f"{dataset}_rows").replace(valid),
            lambda: lake.snapshot("quarantine", f"{dataset}_rows").replace(rejected),
        ],
    )
    return find_invalid_cells(quarantined, key, columns)


def _clean_source(df: DataFrame, ratio_columns: Sequence[str]) -> DataFrame:
    return get_latest_per_company(df, ratio_columns).select(
        "company_id", *parse_doubles(ratio_columns)
    )


def _build_training_set(
    financials: DataFrame, ratios: DataFrame, bankruptcies: DataFrame
) -> DataFrame:
    """Merge three datasets, each unique by id, in one shuffle instead of one per join."""
    source_rows = financials.unionByName(ratios, allowMissingColumns=True).withColumn(
        "known", F.lit(1)
    )
    return (
        source_rows.unionByName(bankruptcies, allowMissingColumns=True)
        .groupBy("company_id")
        .agg(
            *(
                F.expr(f"max({name}) AS {name}")
                for name in (*RATIOS, "bankrupt", "known")
            )
        )
        .filter("known = 1")
        .drop("known")
        .fillna(0, ["bankrupt"])
    )
