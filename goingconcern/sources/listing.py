"""Distributed file listing that returns a DataFrame of files.

Spark's built-in listing collects all paths on the driver, and skips empty files and names starting
with an underscore or a dot. Upstream senders use such names too, so files are listed with PyArrow.
"""

import os
from collections import deque
from collections.abc import Iterable, Iterator
from functools import cache

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from goingconcern.session import distribute_package, create_local_df
from goingconcern.sources.folders import Folder

_ENTRY_SCHEMA = "folder string, file_path string, size bigint, modified bigint"


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style path to a PyArrow filesystem and the path within it."""
    if path.startswith("file:") or "://" not in path:
        return fs.LocalFileSystem(), os.path.abspath(path.removeprefix("file:"))
    scheme, _, rest = path.partition("://")
    authority, _, relative_path = rest.partition("/")
    filesystem, root = _connect(f"{scheme.replace('s3a', 's3')}://{authority}/")
    return filesystem, f"{root.rstrip('/')}/{relative_path}"


@cache
def _connect(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri)


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """List files recursively, with ``path``, relative ``file_path``, ``size`` and ``modified_at``.

    A single task traverses breadth-first until it has enough subfolders to distribute across all
    tasks. Every action repeats the listing, so save or checkpoint the result before reusing it.
    """
    distribute_package(spark)
    num_partitions = spark.sparkContext.defaultParallelism

    def expand_root(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _expand_folders(batches, leave=16 * num_partitions)

    root_df = create_local_df(
        spark, [(Folder(spark, folder).qualified(), "", None, None)], _ENTRY_SCHEMA
    )
    entries_df = root_df.mapInArrow(expand_root, _ENTRY_SCHEMA).repartition(
        num_partitions, "file_path"
    )
    return entries_df.mapInArrow(_expand_folders, _ENTRY_SCHEMA).selectExpr(
        "concat(folder, '/', file_path) AS path",
        "file_path",
        "size",
        "timestamp_micros(modified) AS modified_at",
    )


def _expand_folders(
    batches: Iterable[pa.RecordBatch], leave: float = float("inf")
) -> Iterator[pa.RecordBatch]:
    """Expand folders (null ``size``) breadth-first, stopping once at least ``leave`` are queued."""
    for batch in batches:
        yield batch.filter(batch["size"].is_valid())
        folder_queue = deque(batch.filter(batch["size"].is_null()).to_pylist())
        while 0 < len(folder_queue) < leave:
            entries = list(_list_entries(**folder_queue.popleft()))
            folder_queue.extend(entry for entry in entries if "size" not in entry)
            yield pa.RecordBatch.from_pylist(
                [e for e in entries if "size" in e], batch.schema
            )
        yield pa.RecordBatch.from_pylist(list(folder_queue), batch.schema)


def _list_entries(folder: str, file_path: str, **_) -> Iterator[dict]:
    filesystem, fs_path = resolve_filesystem(f"{folder}/{file_path}")
    for info in filesystem.get_file_info(fs.FileSelector(fs_path.rstrip("/"))):
        entry = {
            "folder": folder,
            "file_path": f"{file_path}/{info.base_name}".lstrip("/"),
        }
        if info.type != fs.FileType.Directory:
            entry |= {"size": info.size or 0, "modified": (info.mtime_ns or 0) // 1000}
        yield entry
