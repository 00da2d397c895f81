"""Import a labelled training table written by this library or an external tool."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goingconcern.functions.numbers import parse_double, parse_doubles
from goingconcern.operators.mapping import ColumnMapping, apply_mapping
from goingconcern.schema import RATIOS
from goingconcern.sources.folders import Folder, escape_glob
from goingconcern.sources.tables import open_table


def import_labelled(
    spark: SparkSession, source: str, target_column: str = "bankrupt"
) -> DataFrame:
    """Load ``company_id``, the ratios as doubles, and ``target_column`` as ``bankrupt``.

    ``source`` is a catalog table name or, if it contains a slash, the path to a plain Parquet folder
    or a table written by this library. Columns are matched by name, ignoring order and case, and may
    be string or numeric. Raises an error if a column is missing or the target's distinct values are
    not exactly 0 and 1 (or false and true).
    """
    if "/" not in source:
        source_df = spark.table(source)
    elif table := open_table(Folder(spark, source)):
        source_df = table.read()
    else:
        source_df = spark.read.parquet(escape_glob(source))
    source_names = {
        "company_id": "company_id",
        **dict(zip(RATIOS, RATIOS, strict=True)),
        "label": target_column,
    }
    mapped_df = apply_mapping(
        source_df,
        [
            ColumnMapping(source_name, name)
            for name, source_name in source_names.items()
        ],
    )
    label = F.coalesce(
        parse_double("label"), F.col("label").try_cast("boolean").cast("double")
    )
    classes = [row[0] for row in mapped_df.select(label).distinct().take(3)]
    if set(classes) != {0, 1}:
        raise ValueError(
            f"Column {target_column!r} needs both classes 0 and 1 only, but has {classes}"
        )
    return mapped_df.select(
        "company_id", *parse_doubles(RATIOS), label.cast("int").alias("bankrupt")
    )
