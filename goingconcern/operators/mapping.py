"""Declarative column mappings, and an audit for choosing their decimal type."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from goingconcern.functions.names import quoted, snake_case
from goingconcern.functions.numbers import parse_decimal, parse_double
from goingconcern.schema import ANALYST_RATIOS, RATIO_DECIMAL, STATEMENT_RATIOS
from goingconcern.session import create_local_df

_WIDEST_DECIMAL = "decimal(38,18)"


@dataclass(frozen=True)
class ColumnMapping:
    """A rule that renames column ``source`` to ``target`` and casts it to ``data_type``."""

    source: str
    target: str
    data_type: str = "string"


ANALYST_MAPPING = tuple(
    ColumnMapping(name, name, RATIO_DECIMAL) for name in ANALYST_RATIOS
)

# The 23 columns of the warehouse table. Statement ratios are kept as the vendor's raw strings.
UNIFIED_MAPPING = (
    *(ColumnMapping(name, name) for name in ("company_id", *STATEMENT_RATIOS)),
    *ANALYST_MAPPING,
)


def apply_mapping(
    df: DataFrame, mapping: Sequence[ColumnMapping], keep: Sequence[str] = ()
) -> DataFrame:
    """Select, rename and cast columns in mapping order; drop the rest except those in ``keep``.

    Source names are compared in lower snake case, so ``"Net Income"`` matches ``net_income``.
    Values that can't be cast become null. A missing or ambiguous source raises ``ValueError``.
    """
    targets = [entry.target.lower() for entry in mapping]
    if duplicates := sorted(
        {target for target in targets if targets.count(target) > 1}
    ):
        raise ValueError(
            f"The mapping names these targets more than once: {duplicates}"
        )
    fields = df.schema.fields
    mapped_cols = [
        _try_cast_field(_find_field(fields, m.source), m.data_type).alias(m.target)
        for m in mapping
    ]
    return df.select(*mapped_cols, *keep)


def union_sources(
    sources: Mapping[str, DataFrame], mapping: Sequence[ColumnMapping]
) -> DataFrame:
    """Map sources to a common schema and union them, tagging each row with its ``origin``."""
    mapped_dfs = (
        apply_mapping(df, mapping).select(F.lit(origin).alias("origin"), "*")
        for origin, df in sources.items()
    )
    return reduce(DataFrame.union, mapped_dfs)


def audit_decimal_types(
    df: DataFrame, columns: Sequence[str], decimal_types: Sequence[str]
) -> DataFrame:
    """Count overflowed, rounded and distinct values per string column and candidate type."""
    values = F.array(*(parse_decimal(name, _WIDEST_DECIMAL) for name in columns))
    casts = F.array(
        *(F.col("value").try_cast(t).try_cast(_WIDEST_DECIMAL) for t in decimal_types)
    )
    counts_df = (
        df.select(F.posexplode(values).alias("column_no", "value"))
        .filter(F.isnotnull("value"))
        .select("*", F.posexplode(casts).alias("type_no", "stored"))
        .groupBy("column_no", "type_no", "stored")
        .agg(
            F.count("*").alias("cells"), F.expr("count_if(stored != value) AS altered")
        )
        .groupBy("column_no", "type_no")
        .agg(
            F.sum("cells").alias("numbers"),
            F.sum(F.when(F.isnull("stored"), F.col("cells"))).alias("overflows"),
            F.sum("altered").alias("altered"),
            F.count("stored").alias("distinct_stored"),
        )
    )
    candidates_df = create_local_df(
        df.sparkSession,
        [
            (*column, *dtype)
            for column in enumerate(columns)
            for dtype in enumerate(decimal_types)
        ],
        "column_no int, column_name string, type_no int, target_type string",
    )
    join_keys = ["column_no", "type_no"]
    # Broadcast the counts (one row per column and type); the join adds columns with no numbers.
    return (
        candidates_df.join(F.broadcast(counts_df), join_keys, "left")
        .drop(*join_keys)
        .fillna(0)
    )


def _find_field(fields: Sequence[StructField], source: str) -> StructField:
    matches = [
        field for field in fields if snake_case(field.name) == snake_case(source)
    ]
    if not matches:
        raise ValueError(
            f"Column {source!r} is absent; there are {[f.name for f in fields]}"
        )
    if len(matches) > 1:
        raise ValueError(
            f"Column {source!r} is ambiguous; it matches {[f.name for f in matches]}"
        )
    return matches[0]


def _try_cast_field(field: StructField, data_type: str) -> Column:
    if isinstance(field.dataType, StringType):
        if data_type.lower().startswith("decimal"):
            return parse_decimal(field.name, data_type)
        if data_type.lower() == "double":
            return parse_double(field.name)
    return F.expr(f"try_cast({quoted(field.name)} AS {data_type})")
