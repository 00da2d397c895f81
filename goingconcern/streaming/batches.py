"""Shared streaming helpers: file sources, deduplication and labelled micro-batches."""

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from goingconcern.schema import SOURCE_SCHEMAS
from goingconcern.session import using_settings
from goingconcern.sources.folders import Folder, escape_glob
from goingconcern.sources.tables import Lake

# Streaming state retains every ID seen, so use RocksDB to keep it off the JVM heap.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def file_stream_reader(spark: SparkSession, schema: str, **options) -> DataStreamReader:
    """Return a recursive reader that picks up every new file, regardless of modification time."""
    reader_options = {"recursiveFileLookup": True, "maxFileAge": "36500d", **options}
    return spark.readStream.schema(schema).options(**reader_options)


def read_inbox(spark: SparkSession, folder: str, table: str, **options) -> DataFrame:
    """Stream a source table from the Parquet files arriving in a folder."""
    return file_stream_reader(spark, SOURCE_SCHEMAS[table], **options).parquet(
        escape_glob(folder)
    )


def deduplicate_stream(stream_df: DataFrame, key: str) -> DataFrame:
    """Keep one row per key, from the first micro-batch containing that key. Keys never expire.

    Only keys are held in the state store. Each task deduplicates locally before the shuffle, so a
    heavily duplicated row does not cause skew.
    """

    def deduplicate_locally(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            batch.take(pc.index_in(pc.unique(batch[key]), batch[key]))
            for batch in batches
        )

    return stream_df.mapInArrow(deduplicate_locally, stream_df.schema).dropDuplicates(
        [key]
    )


def run_batches(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, str], None],
    lake: Lake,
    job_name: str,
    every: str | None = None,
) -> None:
    """Call ``process_batch(batch_df, label)`` for each micro-batch, checkpointing to the lake.

    By default this processes all available data and returns. If ``every`` sets a trigger interval,
    such as "30 seconds", it runs until stopped. On restart, an unfinished batch is replayed with
    the same rows and label, so a handler that writes under that label has exactly-once semantics.
    """
    checkpoint_dir = Folder(lake.spark, lake.path("checkpoints", job_name))
    start_markers = Folder(lake.spark, lake.path("ledger", "started_streams"))
    if start_markers.holds(job_name) and not checkpoint_dir.holds("metadata"):
        raise RuntimeError(
            f"The checkpoint {checkpoint_dir.path} is gone, so new batches would be taken for ones that "
            "are already stored. Restore it, or start in a new lake."
        )
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream_df.writeStream.option("checkpointLocation", checkpoint_dir.path)
        .foreachBatch(
            lambda batch_df, batch_id: process_batch(batch_df, f"{job_name}-{batch_id}")
        )
        .trigger(**trigger)
    )
    with using_settings(stream_df.sparkSession, _ROCKSDB_STATE_CONF):
        query = writer.start()
    try:
        if not start_markers.holds(job_name):
            start_markers.create_file(job_name)
        query.awaitTermination()
    finally:
        query.stop()
