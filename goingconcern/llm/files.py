"""Binary file I/O for Spark tasks, on any file system that PyArrow supports.

Each task attempt writes files with unique names. Spark then commits the list of files as a Parquet
*manifest* in the same folder. Readers only open files listed in the manifest, so the output of
failed or speculative attempts is never visible, and nothing has to be renamed or deleted.
"""

import uuid
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goingconcern.llm.frames import materialize
from goingconcern.session import get_parallelism
from goingconcern.sources.folders import Folder, escape_glob
from goingconcern.sources.listing import resolve_filesystem

T = TypeVar("T")

_BUFFER_BYTES = 1 << 20


def qualified(spark: SparkSession, folder: str) -> str:
    """Return a folder's fully qualified path, which Spark and every task resolve identically."""
    return Folder(spark, folder).qualified()


def open_file(path: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    fs, fs_path = resolve_filesystem(path)
    return fs.open_input_file(fs_path)


def read_text(path: str) -> str:
    """Read a small UTF-8 file into a string."""
    with open_file(path) as file:
        return file.read().decode()


def create_file(folder: str, stem: str, suffix: str) -> tuple[str, pa.NativeFile]:
    """Create a uniquely named file in ``folder`` and return its name and output stream."""
    fs, fs_path = resolve_filesystem(folder)
    fs.create_dir(fs_path)
    name = f"{stem}-{uuid.uuid4().hex[:12]}{suffix}"
    return name, fs.open_output_stream(f"{fs_path}/{name}", None, _BUFFER_BYTES)


def split_by_file_size(
    items: Iterable[T], get_size: Callable[[T], int], target_bytes: int
) -> Iterator[Iterator[T]]:
    """Split a stream of items into chunks of about ``target_bytes`` bytes, one per file."""
    total_bytes = 0

    def assign_file_index(item: T) -> int:
        nonlocal total_bytes
        file_idx, total_bytes = total_bytes // target_bytes, total_bytes + get_size(
            item
        )
        return file_idx

    return (chunk for _, chunk in groupby(items, assign_file_index))


def commit_manifest(files: DataFrame, folder: str) -> DataFrame:
    """Run the tasks that write ``files`` and commit the manifest. Fails if one already exists."""
    materialize(files, f"{folder}/manifest")
    return read_manifest(files.sparkSession, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per committed ``file``, with its fully qualified ``path``."""
    folder = qualified(spark, folder)
    manifest = spark.read.parquet(escape_glob(f"{folder}/manifest"))
    return manifest.withColumn("path", F.concat(F.lit(f"{folder}/"), "file"))


def repartition_by_file(manifest: DataFrame) -> DataFrame:
    """Repartition to about one file per task.

    Spark would otherwise partition by the size of the manifest itself and use too few tasks.
    """
    num_partitions = max(manifest.count(), get_parallelism(manifest.sparkSession))
    return manifest.repartitionByRange(num_partitions, "path")
