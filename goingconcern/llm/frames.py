"""Shared DataFrame helpers for columns, Arrow conversion, hot keys and intermediate tables."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from goingconcern.session import new_scratch_folder, using_settings
from goingconcern.sources.folders import escape_glob

# Sentinel that replaces null IDs when ordering, so that nulls sort last.
MAX_ID = 2**63 - 1

MAX_HOT_KEYS = 1 << 21

_ROW_BATCH_SIZE = 256
_ROW_GROUP_BYTES = 16 << 20
_SHUFFLE_CLEANUP = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}

Store = Callable[[DataFrame], DataFrame]


def column(df: DataFrame, name: str) -> Column:
    """Return the column with this literal name, bound to ``df`` to stay unambiguous in joins."""
    return df["`" + name.replace("`", "``") + "`"]


def text_column(df: DataFrame, name: str) -> Column:
    """Cast a column to string, replacing invalid UTF-8 and converting nulls to empty strings."""
    return F.coalesce(F.make_valid_utf8(column(df, name).cast("string")), F.lit(""))


def id_column(df: DataFrame, name: str) -> Column:
    """Cast an ID column to long."""
    return column(df, name).cast("long")


def merge_columns(df: DataFrame, new_cols: Mapping[str, Column]) -> list[Column]:
    """Return the columns of ``df``, then ``new_cols``, which replace those of the same name."""
    passthrough_cols = [
        column(df, name) for name in df.columns if name.lower() not in new_cols
    ]
    return passthrough_cols + [expr.alias(name) for name, expr in new_cols.items()]


def total(df: DataFrame, expr: Column) -> int:
    """Return the sum of a column, or 0 if ``df`` is empty."""
    return df.agg(F.sum(expr)).first()[0] or 0


def unpack(table: pa.Table, *names: str) -> list[np.ndarray]:
    """Flatten each named numeric array column into a NumPy array."""
    return [pc.list_flatten(table[name]).to_numpy() for name in names]


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield rows as dictionaries, converting small slices at a time to limit memory use."""
    for batch in batches:
        for start in range(0, len(batch), _ROW_BATCH_SIZE):
            yield from batch.slice(start, _ROW_BATCH_SIZE).to_pylist()


def to_arrow_table(rows: Iterable[tuple], schema: pa.Schema) -> pa.Table:
    """Build an Arrow table from tuples of Python or NumPy values."""
    return pa.Table.from_struct_array(pa.array(list(rows), pa.struct(schema)))


def broadcast_hot_keys(counts: DataFrame, threshold: int) -> Broadcast:
    """Broadcast the sorted values of ``key`` whose total ``count`` exceeds ``threshold``.

    Only the top ``MAX_HOT_KEYS`` are included, which caps the broadcast at 16 MB. They are only
    used for load balancing, so results do not depend on which keys are selected.
    """
    totals = (
        counts.groupBy("key")
        .agg(F.sum("count").alias("count"))
        .filter(F.col("count") > threshold)
    )
    top_keys = totals.orderBy(F.desc("count"), "key").limit(MAX_HOT_KEYS).select("key")
    keys = np.sort(top_keys.toArrow()["key"].to_numpy())
    return counts.sparkSession.sparkContext.broadcast(keys)


def materialize(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet, by default to a shared scratch folder, and read it back.

    Shuffle files are cleaned up immediately, so a job only needs disk space for its largest step.
    """
    spark = df.sparkSession
    path = path or new_scratch_folder(spark)
    with using_settings(spark, _SHUFFLE_CLEANUP):
        df.write.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(
            path, compression="zstd"
        )
    return spark.read.schema(df.schema).parquet(escape_glob(path))


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[Store]:
    """Yield a ``materialize`` wrapper that writes to a new scratch folder, deleted on exit."""
    folder = new_scratch_folder(spark)
    table_ids = count()
    try:
        yield lambda df: materialize(df, f"{folder}/{next(table_ids)}")
    finally:
        hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(folder)
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )
