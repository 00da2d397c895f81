"""Build a global index of the captures in WARC archives, sorted by URL key and timestamp.

This is a distributed merge sort. Each archive is read once into locally sorted *runs*, which are
materialized. Sampled bounds range-partition the key space and split every run into one segment per
partition. A task then merges its partition's segments with a loser tree, so nothing is sorted
twice. Bounds use the full sort key, so even the captures of a single URL can span partitions.
"""

import math
import re
from bisect import bisect_right
from collections.abc import Iterator
from datetime import datetime, timedelta, timezone
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from goingconcern.llm import files, frames, warc
from goingconcern.llm.loser_tree import merge_runs
from goingconcern.llm.warc_records import (
    CorruptArchiveError,
    WarcRecord,
    digest,
    read_records,
    parse_message,
)
from goingconcern.session import get_parallelism, distribute_package

# Entries are compared as tuples, and the first four fields form a unique key.
_ENTRY_SCHEMA = pa.schema(
    {
        "url_key": pa.string(),
        "captured_at": pa.int64(),
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "url": pa.string(),
        "page_id": pa.int64(),
        "record_type": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "refers_to": pa.int64(),
    }
)
_SORT_KEY = _ENTRY_SCHEMA.names[:4]
_RUN_SCHEMA = pa.schema(
    {"size": pa.int64(), "entries": pa.list_(pa.struct(_ENTRY_SCHEMA))}
)
_SEGMENT_SCHEMA = pa.schema(
    {"part": pa.int64(), "entries": pa.list_(pa.struct(_ENTRY_SCHEMA))}
)
_INDEX_SCHEMA = pa.schema(
    [("part", pa.int64()), ("position", pa.int64()), *_ENTRY_SCHEMA]
)

_SAMPLES_PER_PARTITION = 16
# Caps the collected sample at a million keys, and the broadcast at a sixteenth of that.
_MAX_PARTITIONS = 1 << 16
_ENTRY_BATCH_SIZE = 256
_BUFFER_BYTES = 1 << 20
_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
_WEB_URL = re.compile(
    r"(https?)://(?:[^/?#]*@)?([^/?#]*?)(?::(\d*))?(/[^?#]*)?(?:\?([^#]*))?(?:#.*)?"
)
_DEFAULT_PORTS = {"http": "80", "https": "443"}


def index_captures(
    spark: SparkSession,
    folder: str,
    *,
    run_entries: int = 50_000,
    part_entries: int = 250_000,
) -> DataFrame:
    """Index the response and revisit records of the archives in ``folder``.

    Ordering by ``part`` and ``position`` sorts the rows by ``url_key`` and ``captured_at``, so each
    URL's captures are contiguous. Ties are broken by ``file`` and ``offset``, which together with
    ``length`` locate the record. Each row also has ``url``, ``page_id``, ``record_type``,
    ``refers_to`` and the full payload's ``payload_bytes`` and ``payload_digest``. A folder without
    records yields an empty DataFrame, and a corrupt record fails the read.
    """
    distribute_package(spark)

    def build_sorted_runs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for archive in frames.iter_rows(batches):
            entries = _read_entries(archive["path"], archive["file"])
            while run := sorted(islice(entries, run_entries)):
                yield from frames.to_arrow_table(
                    [(len(run), run)], _RUN_SCHEMA
                ).to_batches()

    archives = files.repartition_by_file(files.read_manifest(spark, folder))
    runs = frames.materialize(
        archives.mapInArrow(build_sorted_runs, from_arrow_schema(_RUN_SCHEMA))
    )
    bounds = spark.sparkContext.broadcast(_compute_partition_bounds(runs, part_entries))

    def split_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in (run for batch in batches for run in batch["entries"]):
            partitions = groupby(
                _iter_run_entries(run), lambda entry: bisect_right(bounds.value, entry)
            )
            segments = [
                (partition_id, list(entries)) for partition_id, entries in partitions
            ]
            yield from frames.to_arrow_table(segments, _SEGMENT_SCHEMA).to_batches()

    segments = runs.mapInArrow(split_runs, from_arrow_schema(_SEGMENT_SCHEMA))
    index = segments.groupBy("part").applyInArrow(
        _merge_partition, from_arrow_schema(_INDEX_SCHEMA)
    )
    return index.withColumn("captured_at", F.timestamp_micros("captured_at"))


def url_key(url: str) -> str:
    """Canonicalize a URL to a SURT-style sort key.

    For example, ``https://www.Example.org/a?y&x#top`` becomes ``org,example)/a?x&y``. Anything
    other than an HTTP(S) URL is only lowercased.
    """
    match = _WEB_URL.fullmatch(url.lower())
    if not match:
        return url.lower()
    scheme, host, port, path, query = match.groups("")
    host_key = ",".join(reversed(host.strip(".").removeprefix("www.").split(".")))
    if port not in ("", _DEFAULT_PORTS[scheme]):
        host_key += f":{port}"
    sorted_query = "?" + "&".join(sorted(query.split("&"))) if query else ""
    return f"{host_key}){path.rstrip('/') or '/'}{sorted_query}"


def _read_entries(path: str, file_name: str) -> Iterator[tuple]:
    with pa.BufferedInputStream(files.open_file(path), _BUFFER_BYTES) as stream:
        for record in read_records(stream):
            if record.headers["warc-type"] in ("response", "revisit"):
                yield _build_entry(record, file_name)


def _build_entry(record: WarcRecord, file_name: str) -> tuple:
    def get_int_header(name: str) -> int | None:
        return int(headers[name.lower()]) if name.lower() in headers else None

    headers = record.headers
    _, http_headers, payload = parse_message(record.block)
    if (
        headers["warc-type"] == "response"
        and digest(payload) != headers["warc-payload-digest"]
    ):
        raise CorruptArchiveError(
            f"The payload at byte {record.offset} of {file_name} has another digest"
        )
    captured_at = datetime.fromisoformat(headers["warc-date"].replace("Z", "+00:00"))
    return (
        url_key(headers["warc-target-uri"]),
        (captured_at - _EPOCH) // timedelta(microseconds=1),
        file_name,
        record.offset,
        record.length,
        headers["warc-target-uri"],
        get_int_header(warc.PAGE_ID),
        headers["warc-type"],
        int(http_headers["content-length"]),
        headers["warc-payload-digest"].removeprefix("sha1:"),
        get_int_header(warc.REFERS_TO_PAGE_ID),
    )


def _compute_partition_bounds(runs: DataFrame, part_entries: int) -> list[tuple]:
    num_entries = frames.total(runs, F.col("size"))
    num_partitions = min(
        max(math.ceil(num_entries / part_entries), get_parallelism(runs.sparkSession)),
        _MAX_PARTITIONS,
    )
    sample_modulus = math.ceil(
        max(num_entries, 1) / (num_partitions * _SAMPLES_PER_PARTITION)
    )
    keys = runs.select(F.inline("entries")).select(_SORT_KEY)
    sample = sorted(
        map(
            tuple,
            keys.where(F.pmod(F.xxhash64(*_SORT_KEY), sample_modulus) == 0).collect(),
        )
    )
    return [
        sample[len(sample) * i // num_partitions]
        for i in range(1, num_partitions)
        if sample
    ]


def _iter_run_entries(run: pa.ListScalar) -> Iterator[tuple]:
    """Yield a run's entries as tuples, converting them from Arrow in small batches."""
    for start in range(0, len(run), _ENTRY_BATCH_SIZE):
        fields = run.values.slice(start, _ENTRY_BATCH_SIZE).flatten()
        yield from zip(*(field.to_pylist() for field in fields), strict=True)


def _merge_partition(segments: pa.Table) -> pa.Table:
    partition_id = segments["part"][0].as_py()
    tables = []
    merged = merge_runs(map(_iter_run_entries, segments["entries"]))
    rows = ((partition_id, position, *entry) for position, entry in enumerate(merged))
    while batch := list(islice(rows, 16 * _ENTRY_BATCH_SIZE)):
        tables.append(frames.to_arrow_table(batch, _INDEX_SCHEMA))
    return pa.concat_tables(tables)
