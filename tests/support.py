"""Helpers for building small test inputs and comparing rows, ignoring order and rounding error."""

import math
from collections.abc import Iterable, Mapping, Sequence
from decimal import Decimal
from pathlib import Path
from typing import Any

import duckdb
import numpy as np
import pandas as pd
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goingconcern.schema import SOURCE_SCHEMAS
from tests.made_up_tables import Row, make_arrow_table


def make_source_df(spark: SparkSession, table: str, rows: Iterable[Row]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, rows), SOURCE_SCHEMAS[table])


def write_files(folder: Path, contents: Mapping[str, str]) -> str:
    for name, content in contents.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content.encode())
    return str(folder)


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sorted(map(tuple, selected_df.collect()), key=_sort_key)


def get_largest_partition_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition, with AQE coalescing disabled."""
    conf_key = "spark.sql.adaptive.coalescePartitions.enabled"
    df.sparkSession.conf.set(conf_key, "false")
    try:
        partition_ids = df.select("*", F.spark_partition_id().alias("task")).toArrow()[
            "task"
        ]
    finally:
        df.sparkSession.conf.unset(conf_key)
    return partition_ids.to_pandas().value_counts(normalize=True).max()


def with_read_counter(df: DataFrame, read_counter: Accumulator) -> DataFrame:
    """Wrap ``df`` so that ``read_counter`` is incremented each time a row is computed."""

    def count_rows(batches):
        for batch in batches:
            read_counter.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema)


def assert_same_rows(actual: Sequence[Sequence], expected: Sequence[Sequence]) -> None:
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for got, wanted in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert _is_close(got, wanted), f"{tuple(got)} != {tuple(wanted)}"


def run_sql(sql: str, data_dir: str) -> pd.DataFrame:
    """Run a DuckDB query against the source tables in ``data_dir`` and return the result."""
    with _connect_to_source_tables(data_dir) as connection:
        return connection.execute(sql).df()


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    with _connect_to_source_tables(data_dir) as connection:
        expected = connection.execute(sql).fetchall()
        assert df.columns == [column[0] for column in connection.description]
    assert_same_rows(df.collect(), expected)


def roc_area(labels: pd.Series, scores: pd.Series) -> float:
    """Compute ROC AUC as the fraction of correctly ranked bankrupt-healthy pairs; ties count half."""
    bankrupt_scores = scores[labels == 1].to_numpy()
    healthy_scores = scores[labels == 0].to_numpy()
    return (np.sign(bankrupt_scores[:, None] - healthy_scores[None, :]).mean() + 1) / 2


def f1(labels: pd.Series, predictions: pd.Series) -> float:
    return (
        2
        * ((labels == 1) & (predictions == 1)).sum()
        / (labels.sum() + predictions.sum())
    )


def _connect_to_source_tables(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table in SOURCE_SCHEMAS:
        connection.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
    return connection


def _sort_key(value: Any) -> tuple:
    if isinstance(value, (list, tuple)):
        return 2, [_sort_key(item) for item in value]
    if isinstance(value, float):
        return (3, 0) if math.isnan(value) else (1, float(f"{value:.7g}"))
    return (0, 0) if value is None else (1, value)


def _is_close(got: Any, wanted: Any) -> bool:
    if isinstance(got, (list, tuple)) and isinstance(wanted, (list, tuple)):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    if isinstance(got, float) and isinstance(wanted, (int, float, Decimal)):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-11)
    return got == wanted
