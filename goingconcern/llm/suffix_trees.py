"""Deduplicate word sequences using a suffix tree partitioned by prefix.

The full suffix tree does not fit on one machine, but its subtrees are independent. Prefixes are
counted, and any prefix shared by too many suffixes is extended word by word until its subtree is
small. Each task then builds the subtrees for a memory-sized group of prefixes, top down. An internal
node at the window's depth is a repeated sequence, and its leaves are the occurrences. Overlapping
later occurrences are merged into maximal spans and removed.

Edges are labelled with 64-bit hashes of increasingly long word ranges, so each suffix is shuffled as
a few integers, and no branch is expanded beyond the window's depth.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goingconcern.llm import frames, repeats
from goingconcern.llm.arrays import (
    combine_hashes,
    lookup_sorted,
    segment_ids,
    run_start_mask,
    find_runs,
    stable_argsort,
)
from goingconcern.llm.exchange import Exchange, choose_group_count
from goingconcern.llm.texts import Words, text_slices, window_starts
from goingconcern.session import distribute_package

# A prefix is extended when its suffix count exceeds the bytes per group divided by this value.
_BYTES_PER_HOT_SUFFIX = 32
# A task reports a prefix only if it occurs at least this many times in one batch.
_MIN_REPORTED_COUNT = 4
_LEVELS = ("upper", "middle", "lower")
_SUFFIXES_SCHEMA = ", ".join(
    f"{name} array<long>" for name in ("doc_id", "row_key", "span", *_LEVELS)
)
# Sentinel label for every edge of an occurrence that is already known to be a duplicate.
_RESOLVED_MARKER = 0


def remove_repeated_words(
    docs: DataFrame,
    window: int = 20,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    group_bytes: int = 2 << 20,
) -> DataFrame:
    """Remove every sequence of ``window`` words that also starts earlier in the corpus.

    Earlier means in a document with a smaller id, or at a lower offset in the same one. Words are
    split on ASCII whitespace and compared without normalization. Adds ``n_words``, ``n_removed``,
    ``removed_spans`` (the merged byte ranges) and ``kept_text`` (the remaining words, space-joined).

    Null or blank text has no words. Rows that share an id are not deduplicated against each other,
    so duplicate rows get the same result. Rows with a null id have no words removed and do not
    affect other rows. Each task holds the suffixes of about ``group_bytes`` of text.
    """
    spark = docs.sparkSession
    distribute_package(spark)
    with frames.working_tables(spark) as store:
        passages = repeats.find_candidate_passages(
            docs, id_col, text_col, Words, window, store
        )
        removals = _find_later_occurrences(passages, window, group_bytes)
        joined, spans = repeats.join_removals(docs, id_col, text_col, removals)
    result_schema = f"n_words long, n_removed long, removed_spans {repeats.SPANS_DDL}, kept_text string"
    deduped = F.arrow_udf(_remove_word_spans, result_schema)(
        frames.text_column(docs, text_col), spans
    )
    col_names = ("n_words", "n_removed", "removed_spans", "kept_text")
    return joined.select(
        frames.merge_columns(docs, {name: deduped[name] for name in col_names})
    )


@dataclass(frozen=True)
class Frontier:
    """The internal nodes at one tree depth: leaf ``leaves[i]`` is a descendant of ``nodes[i]``."""

    nodes: np.ndarray
    leaves: np.ndarray

    def expand(self, labels: np.ndarray) -> "Frontier":
        """Return the child nodes with multiple leaves, given each leaf's next edge label."""
        order = np.argsort(labels[self.leaves])
        order = order[stable_argsort(self.nodes[order])]
        leaves = self.leaves[order]
        _, sizes = find_runs(self.nodes[order], labels[leaves])
        return Frontier(
            segment_ids(sizes[sizes > 1]), leaves[np.repeat(sizes > 1, sizes)]
        )


def find_deep_nodes(edge_labels: list[np.ndarray]) -> Frontier:
    """Build the tree top down and return the internal nodes at the deepest level."""
    num_leaves = len(edge_labels[0])
    frontier = Frontier(np.zeros(num_leaves, np.int64), np.arange(num_leaves))
    for labels in edge_labels:
        frontier = frontier.expand(labels)
    return frontier


def _find_later_occurrences(
    passages: DataFrame, window: int, group_bytes: int
) -> DataFrame:
    total_bytes = frames.total(passages, F.octet_length("text"))
    exchange = Exchange.to(
        choose_group_count(passages.sparkSession, total_bytes, group_bytes),
        _SUFFIXES_SCHEMA,
    )

    def count_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_slices(batch["text"], group_bytes):
                yield from _count_prefixes(Words.of(batch["text"][chunk]), window)

    counts = passages.select("text").mapInArrow(count_prefixes, "key long, count long")
    hot_keys = frames.broadcast_hot_keys(
        counts, total_bytes // exchange.groups // _BYTES_PER_HOT_SUFFIX
    )

    def emit_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_slices(batch["text"], group_bytes):
                yield _partition_suffixes(
                    batch[chunk], window, hot_keys.value, exchange
                )

    suffixes = passages.mapInArrow(emit_suffixes, exchange.schema)
    return exchange.grouped(suffixes).applyInArrow(
        _search_subtrees, repeats.REMOVALS_SCHEMA
    )


def _hash_prefixes(
    words: Words,
    starts: np.ndarray,
    window: int,
    is_hot: Callable[[np.ndarray], np.ndarray],
) -> np.ndarray:
    """Hash each suffix's shortest prefix that is not a hot key, falling back to the full window."""
    prefixes = np.zeros(len(starts), np.int64)
    active = np.arange(len(starts))
    for depth in range(window):
        prefixes[active] = combine_hashes(
            prefixes[active], words.hashes[starts[active] + depth]
        )
        active = active[is_hot(prefixes[active])]
        if not len(active):
            break
    return prefixes


def _count_prefixes(words: Words, window: int) -> list[pa.RecordBatch]:
    """Count prefixes of all lengths over distinct windows, since only those will be shuffled."""
    starts, _ = window_starts(words.bounds, window)
    starts = starts[np.unique(words.grams(window)[starts], return_index=True)[1]]
    count_batches = []

    def record_frequent_prefixes(prefixes: np.ndarray) -> np.ndarray:
        keys, inverse, counts = np.unique(
            prefixes, return_inverse=True, return_counts=True
        )
        is_frequent = counts >= _MIN_REPORTED_COUNT
        count_batches.append(
            pa.record_batch({"key": keys[is_frequent], "count": counts[is_frequent]})
        )
        return is_frequent[inverse]

    _hash_prefixes(words, starts, window, record_frequent_prefixes)
    return count_batches


def _partition_suffixes(
    batch: pa.RecordBatch, window: int, hot_keys: np.ndarray, exchange: Exchange
) -> pa.RecordBatch:
    """Partition suffixes by prefix, resolving duplicates within the batch before the shuffle."""
    words = Words.of(batch["text"])
    starts, counts = window_starts(words.bounds, window)
    passage_idx = segment_ids(counts)
    doc_id, row_key, offset = (
        batch[c].to_numpy()[passage_idx] for c in ("doc_id", "row_key", "start")
    )
    byte_start, byte_end = words.extent(passage_idx, starts, starts + window)
    span = repeats.pack_spans(offset + byte_start, offset + byte_end)
    edge_labels = [words.grams(max(window >> shift, 1))[starts] for shift in (2, 1, 0)]

    duplicates = _find_repeated_suffixes(edge_labels, doc_id, row_key, span)
    resolved_spans, rows = repeats.merge_spans(
        span[duplicates], passage_idx[duplicates]
    )
    unresolved = np.delete(np.arange(len(starts)), duplicates)
    prefixes = _hash_prefixes(
        words, starts[unresolved], window, lambda keys: lookup_sorted(hot_keys, keys)[0]
    )
    output_idx = np.append(unresolved, duplicates[rows])
    markers = np.full(len(resolved_spans), _RESOLVED_MARKER)
    return exchange.pack(
        np.append(prefixes, row_key[duplicates[rows]]) % exchange.groups,
        doc_id=doc_id[output_idx],
        row_key=row_key[output_idx],
        span=np.append(span[unresolved], resolved_spans),
        **{
            name: np.append(labels[unresolved], markers)
            for name, labels in zip(_LEVELS, edge_labels, strict=True)
        },
    )


def _find_repeated_suffixes(
    edge_labels: list[np.ndarray],
    doc_id: np.ndarray,
    row_key: np.ndarray,
    span: np.ndarray,
) -> np.ndarray:
    """Return the indices of suffixes that share a deepest-level node with an earlier suffix."""
    frontier = find_deep_nodes(edge_labels)
    leaves = frontier.leaves
    leaves = leaves[
        np.lexsort((span[leaves], row_key[leaves], doc_id[leaves], frontier.nodes))
    ]
    run_starts, sizes = find_runs(frontier.nodes)
    in_later_document = doc_id[leaves] > np.repeat(doc_id[leaves[run_starts]], sizes)
    return leaves[in_later_document | ~run_start_mask(frontier.nodes, row_key[leaves])]


def _search_subtrees(group: pa.Table) -> pa.Table:
    doc_id, row_key, span, *edge_labels = frames.unpack(
        group, "doc_id", "row_key", "span", *_LEVELS
    )
    is_duplicate = np.logical_and.reduce(
        [labels == _RESOLVED_MARKER for labels in edge_labels]
    )
    is_duplicate[_find_repeated_suffixes(edge_labels, doc_id, row_key, span)] = True
    return repeats.build_removals(
        doc_id[is_duplicate], row_key[is_duplicate], span[is_duplicate]
    )


def _remove_word_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    rows = []
    for data, removed, parts in repeats.remove_spans(texts, spans):
        kept_words = b" ".join(parts).split()
        num_removed = sum(len(data[start:end].split()) for start, end in removed)
        rows.append(
            (len(kept_words) + num_removed, num_removed, removed, b" ".join(kept_words))
        )
    count_fields = [("n_words", pa.int64()), ("n_removed", pa.int64())]
    return pa.array(
        rows,
        pa.struct(
            [
                *count_fields,
                ("removed_spans", repeats.SPAN_TYPE),
                ("kept_text", pa.string()),
            ]
        ),
    )
