"""Write web pages to WARC archives with payload deduplication."""

import re
import uuid
from collections.abc import Iterator
from datetime import datetime, timedelta
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goingconcern.llm import files, frames
from goingconcern.llm.hot_keys import HotKeys, estimate_key_bytes
from goingconcern.llm.warc_records import compress_record, digest, build_message
from goingconcern.session import distribute_package

# Extension headers for a record's page id and, in revisit records, the original page's id.
PAGE_ID = "X-Page-ID"
REFERS_TO_PAGE_ID = "X-Refers-To-Page-ID"

_IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_DEFAULT_URI = "about:blank"
_UNSAFE_IN_HEADER = re.compile(r"[\x00-\x20\x7f]")


def write_archives(
    pages: DataFrame,
    output_dir: str,
    *,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    time_col: str | None = None,
    min_revisit_bytes: int = 0,
    file_bytes: int = 1 << 30,
    level: int = 1,
) -> DataFrame:
    """Write one WARC record per row to ``output_dir`` and return the archive manifest.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest
    id gets a ``response`` record and the others get ``revisit`` records. Rows tied for that id are
    all responses, and null ids sort last. Null HTML defaults to an empty payload, a null URL to
    ``about:blank``, and a missing timestamp to the Unix epoch. Spaces and control characters in URLs
    are percent-encoded. Other columns are ignored. ``output_dir`` must be a new directory that all
    tasks can access.
    """
    spark = pages.sparkSession
    distribute_package(spark)
    output_dir = files.qualified(spark, output_dir)
    payload = frames.text_column(pages, html_col).cast("binary")
    capture_time = F.lit(None) if time_col is None else frames.column(pages, time_col)
    capture = F.struct(
        F.coalesce(frames.id_column(pages, id_col), F.lit(frames.MAX_ID)).alias("rank"),
        frames.id_column(pages, id_col).alias("page_id"),
        F.coalesce(F.unix_micros(capture_time.cast("timestamp")), F.lit(0)).alias(
            "time"
        ),
        frames.text_column(pages, url_col).alias("url"),
    )
    captures = pages.select(
        F.unhex(F.sha2(payload, 256)).alias("content"),
        capture.alias("own"),
        payload.alias("html"),
    )
    payload_size = F.octet_length("html")
    originals = frames.materialize(
        captures.filter(payload_size >= min_revisit_bytes)
        .groupBy("content")
        .agg(
            F.min("own").alias("original"),
            F.max("own.rank").alias("last"),
            estimate_key_bytes(payload_size),
        )
        .filter("original.rank < last")
        .drop("last")
    )
    original = F.when(F.col("original.rank") < F.col("own.rank"), F.col("original"))
    joined = HotKeys.of(originals, "content").join(
        captures, originals.drop("load"), "own", "left"
    )
    records = joined.withColumn("original", original)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        gzip_members = (
            compress_record(*_build_record(**row), level)
            for row in frames.iter_rows(batches)
        )
        for shard_index, shard in enumerate(
            files.split_by_file_size(gzip_members, len, file_bytes)
        ):
            name, stream = files.create_file(
                output_dir, f"pages-{partition_id:06d}-{shard_index:04d}", ".warc.gz"
            )
            with stream:
                sizes = [stream.write(member) for member in shard]
            yield pa.record_batch(
                {"file": [name], "records": [len(sizes)], "bytes": [sum(sizes)]}
            )

    manifest = records.mapInArrow(
        write_partition, "file string, records long, bytes long"
    )
    return files.commit_manifest(manifest, output_dir)


def _build_record(
    content: bytes, own: dict, html: bytes, original: dict | None
) -> tuple[dict, bytes]:
    """Build the headers and content block of a page's WARC record."""
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(own, content),
        "WARC-Date": _format_warc_date(own["time"]),
        "WARC-Target-URI": _escape_uri(own["url"]),
        "WARC-Payload-Digest": digest(html),
        "Content-Type": "application/http;msgtype=response",
        PAGE_ID: own["page_id"],
    }
    if original:
        headers |= {
            "WARC-Profile": _IDENTICAL_PAYLOAD,
            "WARC-Refers-To": _record_id(original, content),
            "WARC-Refers-To-Date": _format_warc_date(original["time"]),
            "WARC-Refers-To-Target-URI": _escape_uri(original["url"]),
            REFERS_TO_PAGE_ID: original["page_id"],
        }
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(html),
    }
    return headers, build_message(
        "HTTP/1.1 200 OK", http_headers, b"" if original else html
    )


def _record_id(capture: dict, content: bytes) -> str:
    """Return a deterministic id, so that a revisit can reference a record written by another task."""
    name = f"{capture['page_id']} {capture['time']} {content.hex()} {capture['url']}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _format_warc_date(microseconds: int) -> str:
    return (
        datetime(1970, 1, 1) + timedelta(microseconds=microseconds)
    ).isoformat() + "Z"


def _escape_uri(url: str) -> str:
    return _UNSAFE_IN_HEADER.sub(lambda match: quote(match[0]), url) or _DEFAULT_URI
