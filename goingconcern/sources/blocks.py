"""Read lines from listed files in blocks, using the same code path for small and large files.

A line belongs to the block that contains the preceding line break. The first block also includes
the header.
"""

import math
from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from goingconcern.session import distribute_package
from goingconcern.sources.listing import resolve_filesystem

BLOCK_BYTES = 64 << 20

# Codecs by file extension. Compressed files are not splittable, so each is read by a single task.
COMPRESSIONS = {"gz": "gzip", "bz2": "bz2", "zst": "zstd"}

_CHUNK_BYTES = 4 << 20
_LINE_BYTES = 4 << 10
_LINES_SCHEMA = "header binary, first_line_no bigint, lines array<binary>"
_LINES_ARROW_TYPES = (pa.binary(), pa.int64(), pa.list_(pa.binary()))


def read_lines(
    files_df: DataFrame, quote: str | None, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Read files, replacing ``path`` and ``size`` with ``header``, ``first_line_no`` and ``lines``.

    ``files_df`` must be a materialized listing. Lines end in LF or CRLF, except between a pair of
    ``quote`` characters if one is given. Single-block files are read once. Larger files need an
    extra pass to compute each block's starting line number.
    """
    spark = files_df.sparkSession
    distribute_package(spark)
    metadata_schema = files_df.drop("path", "size").schema
    total_bytes, max_file_bytes = (
        files_df.agg(F.sum("size"), F.max("size")).fillna(0).first()
    )
    num_partitions = max(
        spark.sparkContext.defaultParallelism, math.ceil(total_bytes / BLOCK_BYTES)
    )

    is_compressed = F.lower(F.substring_index("path", ".", -1)).isin(*COMPRESSIONS)
    max_offset = F.when(is_compressed, 0).otherwise(
        F.greatest(F.col("size") - 1, F.lit(0))
    )
    blocks_df = files_df.withColumn(
        "start", F.explode(F.sequence(F.lit(0), max_offset, F.lit(block_bytes)))
    )
    if max_file_bytes > block_bytes:
        counts_df = _count_preceding_delimiters(
            blocks_df.filter("start > 0"), quote, block_bytes, num_partitions
        )
        blocks_df = blocks_df.join(counts_df, ["path", "start"], "left")

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, buffered_bytes = [], 0
            for block_index, block in enumerate(batch.to_pylist()):
                for header, line_no, lines in _read_block(block, quote, block_bytes):
                    rows.append((block_index, header, line_no, lines))
                    if (
                        buffered_bytes := buffered_bytes
                        + len(lines)
                        + sum(map(len, lines))
                    ) >= _CHUNK_BYTES:
                        yield _append_line_columns(
                            batch.select(metadata_schema.names), rows
                        )
                        rows, buffered_bytes = [], 0
            if rows:
                yield _append_line_columns(batch.select(metadata_schema.names), rows)

    return (
        blocks_df.repartition(num_partitions, "path", "start")
        .mapInArrow(
            read_partition, f"{metadata_schema.toNullable().toDDL()}, {_LINES_SCHEMA}"
        )
        .withColumn("header", F.col("header").cast("string"))
        .withColumn("lines", F.col("lines").cast("array<string>"))
    )


def _append_line_columns(batch: pa.RecordBatch, rows: list[tuple]) -> pa.RecordBatch:
    block_indices, *values = zip(*rows, strict=True)
    columns = [
        *batch.take(list(block_indices)).columns,
        *map(pa.array, values, _LINES_ARROW_TYPES),
    ]
    return pa.record_batch(
        columns, [*batch.schema.names, "header", "first_line_no", "lines"]
    )


def _count_preceding_delimiters(
    blocks_df: DataFrame, quote: str | None, block_bytes: int, num_partitions: int
) -> DataFrame:
    """Count the line breaks (``breaks``) and ``quotes`` that precede each block in its file."""

    def count_delimiters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in chain.from_iterable(batch.to_pylist() for batch in batches):
            with _open(block["path"], block["start"] - block_bytes) as stream:
                data = stream.read(block_bytes)
            even_breaks = len(_find_line_breaks(data, quote, 0))
            counts = {
                "own": _count_quotes(data, quote),
                "even": even_breaks,
                "odd": data.count(b"\n") - even_breaks,
            }
            yield pa.RecordBatch.from_pylist([block | counts])

    cumulative_window = Window.partitionBy("path").orderBy("start")
    return (
        blocks_df.select("path", "start")
        .repartition(num_partitions, "path", "start")
        .mapInArrow(
            count_delimiters,
            "path string, start bigint, own bigint, even bigint, odd bigint",
        )
        .withColumn("quotes", F.sum("own").over(cumulative_window))
        .withColumn("breaks", F.expr("if((quotes - own) % 2 = 0, even, odd)"))
        .select(
            "path",
            "start",
            "quotes",
            F.sum("breaks").over(cumulative_window).alias("breaks"),
        )
    )


def _detect_compression(path: str) -> str | None:
    return COMPRESSIONS.get(path.rpartition(".")[2].lower())


def _open(path: str, offset: int) -> pa.NativeFile:
    filesystem, fs_path = resolve_filesystem(path)
    if _detect_compression(path):
        return filesystem.open_input_stream(fs_path, _detect_compression(path))
    file = filesystem.open_input_file(fs_path)
    file.seek(offset)
    return file


def _count_quotes(data: bytes, quote: str | None) -> int:
    return data.count(quote.encode()) if quote else 0


def _find_line_breaks(
    data: bytes, quote: str | None, preceding_quotes: int
) -> list[int]:
    """Return the byte offsets of line feeds outside quotes."""
    byte_values = np.frombuffer(data, np.uint8)
    newline_offsets = np.flatnonzero(byte_values == ord("\n"))
    if quote:
        quote_counts = preceding_quotes + np.searchsorted(
            np.flatnonzero(byte_values == ord(quote)), newline_offsets
        )
        newline_offsets = newline_offsets[quote_counts % 2 == 0]
    return newline_offsets.tolist()


def _read_rest_of_line(
    stream: pa.NativeFile, partial_line: bytes, quote: str | None, quote_count: int
) -> bytes:
    while data := stream.read(max(_LINE_BYTES, len(partial_line))):
        for end in _find_line_breaks(data, quote, quote_count):
            return (partial_line + data[:end]).removesuffix(b"\r")
        partial_line = partial_line + data
        quote_count = quote_count + _count_quotes(data, quote)
    return partial_line


def _read_block(
    block: dict, quote: str | None, block_bytes: int
) -> Iterator[tuple[bytes, int, list[bytes]]]:
    """Yield a block's lines in chunks, as ``(header, first_line_no, lines)`` tuples."""
    path = block["path"]
    offset = block["start"]
    quote_count = block.get("quotes") or 0
    line_no = (block.get("breaks") or 0) + 1
    header = None
    # Every block after the first skips its leading line, which belongs to an earlier block.
    skip_lines = int(offset > 0)
    if offset:
        with _open(path, 0) as stream:
            header = _read_rest_of_line(stream, b"", quote, 0)
    with _open(path, offset) as stream:
        length = math.inf if _detect_compression(path) else block_bytes
        for lines in _iter_line_chunks(stream, length, quote, quote_count):
            header = lines[0] if header is None else header
            yield header, line_no + skip_lines, lines[skip_lines:]
            line_no, skip_lines = line_no + len(lines), 0


def _iter_line_chunks(
    stream: pa.NativeFile, length: float, quote: str | None, quote_count: int
) -> Iterator[list[bytes]]:
    """Yield the lines that overlap the next ``length`` bytes, one chunk at a time."""
    partial_line, lines = b"", []
    while length and (data := stream.read(min(length, _CHUNK_BYTES))):
        if lines:
            yield lines
        boundaries = [-1, *_find_line_breaks(data, quote, quote_count), len(data)]
        parts = [data[prev_end + 1 : end] for prev_end, end in pairwise(boundaries)]
        parts[0] = partial_line + parts[0]
        partial_line = parts.pop()
        lines = [part.removesuffix(b"\r") for part in parts]
        length = length - len(data)
        quote_count = quote_count + _count_quotes(data, quote)
    yield [*lines, _read_rest_of_line(stream, partial_line, quote, quote_count)]
