"""Prefiltering and span removal shared by the suffix-tree and suffix-array deduplicators.

Most text is unique, and indexing its suffixes would shuffle many times the corpus size. The
prefilter assigns each window an *anchor* (a minimizer): the minimum hash of its half-window n-grams.
Equal windows have equal anchors, so a window whose anchor occurs once is guaranteed to be unique.
Adjacent windows usually share an anchor, so only a small fraction of positions is shuffled. The
prefilter has no false negatives; the suffix index determines which candidates are true duplicates.

Anchors are shuffled without their positions. Each carries only its *home* group, the memory-sized
group that contains its text. Repeated anchors are shuffled back to that group, whose texts are
rescanned to locate them.

A *span* is a byte range in one text, packed as ``start << 32 | length``. (The JVM hashes a long by
XORing its halves, so packing start and end offsets would cause hash collisions in sets.)
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from goingconcern.llm import frames
from goingconcern.llm.arrays import (
    combine_hashes,
    mix64,
    concat_ranges,
    run_start_mask,
    find_runs,
)
from goingconcern.llm.exchange import Exchange, choose_group_count
from goingconcern.llm.frames import Store, id_column, text_column
from goingconcern.llm.texts import Bytes, Words, text_slices

SPANS_DDL = "array<struct<start:long,end:long>>"
SPAN_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
REMOVALS_SCHEMA = "doc_id long, row_key long, span long"

_ANCHORS_SCHEMA = "anchor array<int>, home array<int>, settled array<boolean>"
_CANDIDATES_SCHEMA = "anchor array<int>"
_PASSAGES_SCHEMA = "doc_id long, row_key long, start long, text binary, likeness int"
# Bytes of text whose anchors a task sorts at a time, both before and after the shuffle.
_PREFILTER_GROUP_BYTES = 8 << 20
_LOW_32_MASK = 0xFFFFFFFF


class Runs(NamedTuple):
    """Runs of adjacent windows that share an anchor, each covering the tokens ``first:stop``."""

    text: np.ndarray
    first: np.ndarray
    stop: np.ndarray
    anchor: np.ndarray


def anchor_runs(tokens: Bytes | Words, window: int, anchor_length: int) -> Runs:
    """Group each text's windows into runs by anchor, which depends only on window content."""
    gram_hashes = tokens.grams(anchor_length)
    minimizers = gram_hashes & ~_LOW_32_MASK | np.arange(len(gram_hashes))
    covered = 1
    grams_per_window = window - anchor_length + 1
    while covered < grams_per_window:
        step = min(covered, grams_per_window - covered)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        covered += step
    starts = tokens.bounds[:-1]
    stops = tokens.bounds[1:] - window + 1
    run_bounds = np.append(run_start_mask(minimizers), True)
    run_bounds[starts[stops > starts]] = run_bounds[stops[stops > starts]] = True
    run_bounds = np.flatnonzero(run_bounds)
    text_idx = np.searchsorted(tokens.bounds, run_bounds[:-1], "right") - 1
    in_bounds = run_bounds[:-1] < stops[text_idx]
    start = run_bounds[:-1][in_bounds]
    stop = run_bounds[1:][in_bounds] + window - 1
    return Runs(
        text_idx[in_bounds],
        start,
        stop,
        mix64(gram_hashes[minimizers[start] & _LOW_32_MASK]),
    )


def pack_spans(start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Pack start and end offsets into 64-bit spans."""
    return start << 32 | end - start


def unpack_spans(spans: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unpack spans into start and end offsets."""
    start = spans >> 32
    return start, start + (spans & _LOW_32_MASK)


def merge_spans(spans: np.ndarray, *keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans per key. Also return one input row index per result."""
    order = np.lexsort((spans, *keys))
    start, end = unpack_spans(spans[order])
    key_offset = (
        np.cumsum(run_start_mask(*(key[order] for key in keys))) << 32 if keys else 0
    )
    max_end = np.maximum.accumulate(key_offset + end)
    first_idx = np.flatnonzero(
        key_offset + start > np.append(-1, max_end[:-1])[: len(max_end)]
    )
    return (
        pack_spans(start[first_idx], np.maximum.reduceat(end, first_idx)),
        order[first_idx],
    )


def build_removals(
    doc_id: np.ndarray, row_key: np.ndarray, spans: np.ndarray
) -> pa.Table:
    """Build a ``REMOVALS_SCHEMA`` table of the spans to remove, merged per document."""
    merged, rows = merge_spans(spans, row_key, doc_id)
    return pa.table({"doc_id": doc_id[rows], "row_key": row_key[rows], "span": merged})


def find_candidate_passages(
    docs: DataFrame,
    id_col: str,
    text_col: str,
    tokenizer: type[Bytes | Words],
    window: int,
    store: Store,
) -> DataFrame:
    """Return passages ``(doc_id, row_key, start, text)`` covering all repeated windows.

    Likely duplicates are co-located so they can be resolved within a batch before the index shuffle.
    """
    if window < 1:
        raise ValueError(f"A repeat must have a length of at least 1, not {window}")
    texts = docs.select(
        id_column(docs, id_col).alias("doc_id"),
        _row_key(docs, id_col, text_col).alias("row_key"),
        text_column(docs, text_col).cast("binary").alias("text"),
    ).filter(F.col("doc_id").isNotNull())
    total_bytes = frames.total(texts, F.octet_length("text"))
    num_groups = choose_group_count(
        docs.sparkSession, total_bytes, _PREFILTER_GROUP_BYTES
    )
    anchor_exchange = Exchange.to(num_groups, _ANCHORS_SCHEMA)
    candidate_exchange = Exchange.to(num_groups, _CANDIDATES_SCHEMA)
    texts = texts.withColumn("group", F.pmod("row_key", F.lit(num_groups)).cast("int"))

    def emit_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_slices(batch["text"], _PREFILTER_GROUP_BYTES):
                yield _partition_anchors(
                    batch[chunk], tokenizer, window, anchor_exchange
                )

    def filter_anchors(group: pa.Table) -> pa.Table:
        return _find_repeated_anchors(group, candidate_exchange)

    def extract_passages(text_group: pa.Table, candidates: pa.Table) -> pa.Table:
        return _extract_passages(text_group, candidates, tokenizer, window)

    # An occurrence's target group depends on its batch, so task retries must see the same row order.
    sorted_texts = texts.sortWithinPartitions("group", "row_key")
    anchors = sorted_texts.mapInArrow(emit_anchors, anchor_exchange.schema)
    candidates = anchor_exchange.grouped(anchors).applyInArrow(
        filter_anchors, candidate_exchange.schema
    )
    text_groups = (
        candidate_exchange.placed(texts)
        .dropDuplicates(["group", "doc_id", "row_key"])
        .groupBy("group")
    )
    passages = text_groups.cogroup(candidate_exchange.grouped(candidates)).applyInArrow(
        extract_passages, _PASSAGES_SCHEMA
    )
    clustered = passages.hint("rebalance", "likeness").sortWithinPartitions("likeness")
    return store(clustered.drop("likeness"))


def join_removals(
    docs: DataFrame, id_col: str, text_col: str, removals: DataFrame
) -> tuple[DataFrame, Column]:
    """Left-join ``docs`` to ``REMOVALS_SCHEMA`` rows; return the result and its spans column."""
    by_document = removals.groupBy("doc_id", "row_key")
    spans = frames.materialize(by_document.agg(F.collect_set("span").alias("spans")))
    same_id = id_column(docs, id_col) == spans["doc_id"]
    same_text = _row_key(docs, id_col, text_col) == spans["row_key"]
    empty_spans = F.array().cast("array<long>")
    return docs.join(spans, same_id & same_text, "left"), F.coalesce(
        spans["spans"], empty_spans
    )


def remove_spans(
    texts: pa.Array, spans: pa.Array
) -> Iterator[tuple[bytes, list, list[bytes]]]:
    """Yield each text's bytes, the merged ``(start, end)`` ranges removed and the remaining parts."""
    for text, text_spans in zip(texts.cast(pa.large_binary()), spans, strict=True):
        data, removed = text.as_py(), _maximal_spans(text_spans)
        bounds = [0, *(offset for span in removed for offset in span), len(data)]
        yield data, removed, [
            data[a:b] for a, b in zip(bounds[::2], bounds[1::2], strict=True)
        ]


def _row_key(docs: DataFrame, id_col: str, text_col: str) -> Column:
    """Hash the id and text to distinguish different texts that share an id."""
    return F.xxhash64(id_column(docs, id_col), text_column(docs, text_col))


def _maximal_spans(spans: pa.ListScalar) -> list[tuple[int, int]]:
    if not len(spans):
        return []
    start, end = unpack_spans(merge_spans(spans.values.to_numpy())[0])
    return list(zip(start.tolist(), end.tolist(), strict=True))


def _compute_anchors(
    texts: pa.Array, tokenizer: type[Bytes | Words], window: int
) -> list[np.ndarray]:
    """Return the anchor, row index and span of every run, in input order."""
    results = [(np.empty(0, np.int64),) * 3]
    for chunk in text_slices(texts):
        tokens = tokenizer.of(texts[chunk])
        runs = anchor_runs(tokens, window, (window + 1) // 2)
        byte_ranges = tokens.extent(runs.text, runs.first, runs.stop)
        results.append((runs.anchor, chunk.start + runs.text, pack_spans(*byte_ranges)))
    return [np.concatenate(values) for values in zip(*results, strict=True)]


def _truncate_anchor(anchor: np.ndarray) -> np.ndarray:
    """Keep the high 32 bits, enough for a memory-sized group. Collisions only add candidates."""
    return (anchor >> 32).astype(np.int32)


def _partition_anchors(
    batch: pa.RecordBatch,
    tokenizer: type[Bytes | Words],
    window: int,
    exchange: Exchange,
) -> pa.RecordBatch:
    """Partition up to two occurrences of each anchor by hash for counting.

    Further occurrences are known candidates, so they are flagged and sent to their home group.
    """
    anchor, row_idx, _ = _compute_anchors(batch["text"], tokenizer, window)
    home_group = batch["group"].to_numpy()[row_idx]
    order = np.argsort(anchor)
    is_resolved = np.zeros(len(anchor), bool)
    is_resolved[order[2:]] = anchor[order[2:]] == anchor[order[:-2]]
    groups = np.where(is_resolved, home_group, anchor % exchange.groups)
    return exchange.pack(
        groups, anchor=_truncate_anchor(anchor), home=home_group, settled=is_resolved
    )


def _find_repeated_anchors(group: pa.Table, exchange: Exchange) -> pa.Table:
    anchor, home_group, is_resolved = frames.unpack(group, "anchor", "home", "settled")
    _, inverse, counts = np.unique(anchor, return_inverse=True, return_counts=True)
    is_candidate = is_resolved | (counts[inverse] > 1)
    return pa.table(
        exchange.pack(
            home_group[is_candidate].astype(np.int64), anchor=anchor[is_candidate]
        )
    )


def _extract_passages(
    text_group: pa.Table,
    candidates: pa.Table,
    tokenizer: type[Bytes | Words],
    window: int,
) -> pa.Table:
    texts = text_group["text"].combine_chunks()
    anchor, row_idx, span = _compute_anchors(texts, tokenizer, window)
    matches = np.flatnonzero(
        pc.is_in(_truncate_anchor(anchor), pc.list_flatten(candidates["anchor"]))
    )
    spans, first_idx = merge_spans(span[matches], row_idx[matches])
    rows, (starts, ends) = row_idx[matches[first_idx]], unpack_spans(spans)
    data = texts.to_pylist()
    passages = [
        data[row][start:end] for row, start, end in zip(rows, starts, ends, strict=True)
    ]
    return pa.table(
        {
            "doc_id": text_group["doc_id"].take(rows),
            "row_key": text_group["row_key"].take(rows),
            "start": starts,
            "text": pa.array(passages, pa.binary()),
            "likeness": _locality_key(np.minimum.reduceat(anchor[matches], first_idx)),
        }
    )


def _locality_key(min_anchor: np.ndarray) -> np.ndarray:
    """Return a clustering key that duplicate passages likely share. It does not affect results.

    Duplicates within a home group get different salts, which spreads a very common passage over
    many keys to avoid skew.
    """
    order = np.argsort(min_anchor, kind="stable")
    _, counts = find_runs(min_anchor[order])
    salt = np.empty_like(order)
    salt[order] = concat_ranges(np.zeros_like(counts), counts)
    return _truncate_anchor(combine_hashes(min_anchor, salt))
