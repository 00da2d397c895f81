"""Merge statements, analyst records and filings into one row per company.

A company is a non-null id in either ratio source. It takes the latest exported row from each
source, and is labelled bankrupt if any of its filings reports a bankruptcy.

The three sources are unioned and aggregated once instead of being deduplicated and then joined.
This needs a single shuffle and no broadcast. Partial aggregation reduces a company that is repeated
in every export to one row per task before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from goingconcern.functions.numbers import parse_doubles
from goingconcern.schema import ANALYST_RATIOS, RATIOS, RECENCY_ORDER, STATEMENT_RATIOS

# Each source's ratio columns, keyed by the version column that orders its rows by recency.
_RATIOS_BY_VERSION_COLUMN = {
    "statement_version": STATEMENT_RATIOS,
    "analyst_version": ANALYST_RATIOS,
}
VERSION_COLUMNS = tuple(_RATIOS_BY_VERSION_COLUMN)


def union_company_sources(
    financials: DataFrame,
    ratios: DataFrame,
    features: Sequence[str] = RATIOS,
    order: Sequence[str] = RECENCY_ORDER,
) -> DataFrame:
    """Union both sources' rows with non-null ids, filling the other source's columns with nulls."""

    def project_source(df: DataFrame, id_col: str, version_col: str) -> DataFrame:
        feature_cols = [
            name for name in _RATIOS_BY_VERSION_COLUMN[version_col] if name in features
        ]
        return df.filter(F.isnotnull(id_col)).selectExpr(
            f"{id_col} AS company_id",
            *feature_cols,
            f"struct({', '.join(order)}) AS {version_col}",
        )

    return project_source(financials, "company_id", "statement_version").unionByName(
        project_source(ratios, "id", "analyst_version"), allowMissingColumns=True
    )


def merge_company_sources(
    sources: DataFrame, filings: DataFrame | None = None, **extra_aggs: Column
) -> DataFrame:
    """Merge each company's latest record from each source, adding a label if given ``filings``.

    The merge is idempotent and order-independent, so the result can be unioned with new rows and
    merged again. Each entry in ``extra_aggs`` adds a named aggregate column.
    """
    columns = set(sources.columns)
    aggs = [aggregate.alias(name) for name, aggregate in extra_aggs.items()]
    for version_col, ratio_cols in _RATIOS_BY_VERSION_COLUMN.items():
        fields = ", ".join(
            name for name in (*ratio_cols, version_col) if name in columns
        )
        aggs.append(
            F.expr(f"max_by(struct({fields}), {version_col}) AS _{version_col}")
        )
    label_cols = []
    if filings is not None:
        sources = sources.unionByName(
            filter_positive_filings(filings), allowMissingColumns=True
        )
        aggs.append(F.expr("coalesce(max(bankrupt), 0) AS bankrupt"))
        label_cols = ["bankrupt"]
    return (
        sources.groupBy("company_id")
        .agg(*aggs)
        .filter("_statement_version IS NOT NULL OR _analyst_version IS NOT NULL")
        .select(
            "company_id",
            "_statement_version.*",
            "_analyst_version.*",
            *label_cols,
            *extra_aggs,
        )
    )


def cast_features(merged: DataFrame, features: Sequence[str] = RATIOS) -> DataFrame:
    """Select the id, the features as doubles (null if invalid or non-finite) and the label, if present."""
    label_cols = ["bankrupt"] if "bankrupt" in merged.columns else []
    return merged.select("company_id", *parse_doubles(features), *label_cols)


def build_company_table(
    financials: DataFrame,
    ratios: DataFrame,
    filings: DataFrame | None = None,
    features: Sequence[str] = RATIOS,
) -> DataFrame:
    """Return each company's id, features as doubles and, if given ``filings``, ``bankrupt`` label.

    Only the requested features are read and shuffled.
    """
    return cast_features(
        merge_company_sources(
            union_company_sources(financials, ratios, features), filings
        ),
        features,
    )


def filter_positive_filings(filings: DataFrame) -> DataFrame:
    """Return filings that report a bankruptcy for a non-null company id, without deduplicating."""
    return filings.filter("bankrupt = 1 AND company_id IS NOT NULL").select(
        "company_id", "bankrupt"
    )


def build_company_labels(
    financials: DataFrame, ratios: DataFrame, filings: DataFrame
) -> DataFrame:
    """Return each company's id and label without reading any ratio columns."""
    return (
        _known_ids(financials, ratios)
        .unionByName(filter_positive_filings(filings), allowMissingColumns=True)
        .groupBy("company_id")
        .agg(
            F.max("known").alias("known"),
            F.expr("coalesce(max(bankrupt), 0) AS bankrupt"),
        )
        .filter("known")
        .drop("known")
    )


def audit_labels(
    financials: DataFrame, ratios: DataFrame, filings: DataFrame
) -> DataFrame:
    """Summarize filings per company id, flagging label conflicts and whether the id is in a ratio source."""
    distinct_filings = (
        filings.filter(F.isnotnull("company_id")).drop("landed_at").distinct()
    )
    is_positive = F.col("bankrupt") == 1
    counts = (
        distinct_filings.unionByName(
            _known_ids(financials, ratios), allowMissingColumns=True
        )
        .groupBy("company_id")
        .agg(
            F.count("filing_id").alias("filings"),
            F.count_if(is_positive).alias("positive_filings"),
            F.count_if(F.col("bankrupt") == 0).alias("negative_filings"),
            F.min(F.when(is_positive, F.col("filed_on"))).alias("first_filed_on"),
            (F.count("known") > 0).alias("known"),
        )
    )
    n_positive = F.col("positive_filings")
    n_negative = F.col("negative_filings")
    return counts.filter("filings > 0").select(
        "company_id",
        n_positive,
        n_negative,
        (F.col("filings") - n_positive - n_negative).alias("invalid_filings"),
        F.when(n_positive > 0, 1).when(n_negative > 0, 0).alias("label"),
        "first_filed_on",
        ((n_positive > 0) & (n_negative > 0)).alias("conflicting"),
        "known",
    )


def _known_ids(financials: DataFrame, ratios: DataFrame) -> DataFrame:
    ids = financials.select("company_id").union(ratios.select("id"))
    return ids.filter(F.isnotnull("company_id")).withColumn("known", F.lit(True))
