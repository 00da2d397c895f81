"""Exact substring deduplication across documents using suffix arrays.

Text is split into overlapping *pieces*, each a run of windows that share an anchor. Pieces are
partitioned by anchor into memory-sized groups, so equal windows land in the same group. Each
group's suffixes are sorted by bucket-pointer refinement (Schürmann and Stoye, 2007), which makes
equal windows adjacent. They are compared byte for byte, so hash collisions cannot affect results.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goingconcern.llm import frames, repeats
from goingconcern.llm.arrays import (
    segment_offsets,
    lookup_sorted,
    mix64,
    segment_ids,
    concat_ranges,
    find_runs,
    slices_by_size,
)
from goingconcern.llm.exchange import Exchange, choose_group_count
from goingconcern.llm.texts import (
    Bytes,
    read_uint64_windows,
    text_slices,
    window_starts,
)
from goingconcern.session import distribute_package

# Number of leading bytes used to assign suffixes to their initial buckets.
_QGRAM_LENGTH = 7
# Number of suffixes refined per chunk before their updated pointers take effect.
_SLAB = 1 << 15
# An anchor is a hot key when its piece count exceeds the bytes per group divided by this value.
_BYTES_PER_HOT_PIECE = 32
# A task reports an anchor only if it has at least this many distinct pieces in one batch.
_MIN_REPORTED_COUNT = 4
_BATCH_BYTES = 2 << 20
_PIECES_SCHEMA = (
    "doc_id array<long>, row_key array<long>, span array<long>, text array<binary>"
)


def remove_repeated_bytes(
    docs: DataFrame,
    window: int = 50,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    group_bytes: int = 1 << 19,
) -> DataFrame:
    """Remove every ``window``-byte substring that also occurs in a document with a smaller id.

    Adds ``n_bytes``, ``n_removed``, ``removed_spans`` (the merged byte ranges), ``kept_bytes``
    and ``kept_text``, which also drops any partially removed multi-byte character.

    Null text is treated as empty. Duplicates within a document are kept. Rows that share an id are
    not deduplicated against each other, so duplicate rows get the same result. Rows with a null id
    are left intact and do not affect other rows. Each task sorts the pieces of about
    ``group_bytes`` of text.
    """
    spark = docs.sparkSession
    distribute_package(spark)
    with frames.working_tables(spark) as store:
        passages = repeats.find_candidate_passages(
            docs, id_col, text_col, Bytes, window, store
        )
        removals = _find_later_occurrences(passages, window, group_bytes)
        joined, spans = repeats.join_removals(docs, id_col, text_col, removals)
    text = frames.text_column(docs, text_col)
    result_schema = f"removed_spans {repeats.SPANS_DDL}, kept_bytes binary"
    deduped = F.arrow_udf(_remove_byte_spans, result_schema)(text, spans)
    output_cols = {
        "n_bytes": F.octet_length(text).cast("long"),
        "n_removed": (
            F.octet_length(text) - F.octet_length(deduped["kept_bytes"])
        ).cast("long"),
        "removed_spans": deduped["removed_spans"],
        "kept_bytes": deduped["kept_bytes"],
        "kept_text": F.arrow_udf(_remove_character_spans, "string")(text, spans),
    }
    return joined.select(frames.merge_columns(docs, output_cols))


def suffix_array(data: np.ndarray, depth: int | None = None) -> np.ndarray:
    """Build the suffix array of ``data``, sorted by at least the first ``depth`` bytes.

    Each suffix has a pointer to its bucket. An unsorted bucket is split by sorting on the pointers
    of the suffixes that start ``offset`` bytes later. Pointers are updated after each chunk, so
    later buckets are sorted by keys already refined in the same pass.
    """
    size = len(data)
    # The low byte sorts a suffix that ends within the q-gram before those that continue with zeros.
    gram_lengths = np.minimum(np.arange(size, 0, -1), _QGRAM_LENGTH).view(np.uint64)
    grams = (
        read_uint64_windows(data).byteswap() >> 8 * (8 - _QGRAM_LENGTH) << 8
        | gram_lengths
    )
    order = np.argsort(grams)
    pointers = np.zeros(size + 1, np.int64)

    def split_buckets(
        slots: np.ndarray, keys: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        run_starts, sizes = find_runs(keys)
        pointers[order[slots]] = np.repeat(slots[run_starts] + 1, sizes)
        return slots[run_starts[sizes > 1]], sizes[sizes > 1]

    def refine_buckets(slots: np.ndarray, offset: int) -> tuple[np.ndarray, np.ndarray]:
        suffixes = order[slots]
        keys = pointers[suffixes] << 32 | pointers[np.minimum(suffixes + offset, size)]
        key_order = np.argsort(keys)
        order[slots] = suffixes[key_order]
        return split_buckets(slots, keys[key_order])

    (starts, sizes), offset = (
        split_buckets(np.arange(size), grams[order]),
        _QGRAM_LENGTH,
    )
    while len(starts) and offset < (depth or size):
        chunks = slices_by_size(sizes, _SLAB)
        unsorted = [
            refine_buckets(concat_ranges(starts[chunk], sizes[chunk]), offset)
            for chunk in chunks
        ]
        starts, sizes = map(np.concatenate, zip(*unsorted, strict=True))
        offset *= 2
    return order


def _find_later_occurrences(
    passages: DataFrame, window: int, group_bytes: int
) -> DataFrame:
    total_bytes = frames.total(passages, F.octet_length("text"))
    exchange = Exchange.to(
        choose_group_count(passages.sparkSession, total_bytes, group_bytes),
        _PIECES_SCHEMA,
    )

    def count_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_slices(batch["text"], _BATCH_BYTES):
                yield _count_anchors(Bytes.of(batch["text"][chunk]), window)

    counts = passages.select("text").mapInArrow(count_anchors, "key long, count long")
    hot_keys = frames.broadcast_hot_keys(
        counts, total_bytes // exchange.groups // _BYTES_PER_HOT_PIECE
    )

    def emit_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_slices(batch["text"], _BATCH_BYTES):
                yield _partition_pieces(batch[chunk], window, hot_keys.value, exchange)

    def find_duplicates(group: pa.Table) -> pa.Table:
        return _search_pieces(group, window)

    pieces = passages.mapInArrow(emit_pieces, exchange.schema)
    return exchange.grouped(pieces).applyInArrow(
        find_duplicates, repeats.REMOVALS_SCHEMA
    )


def _split_into_pieces(source: Bytes, window: int) -> repeats.Runs:
    return repeats.anchor_runs(source, window, max(window // 3, 1))


def _dictionary_encode_pieces(
    source: Bytes, pieces: repeats.Runs
) -> pa.DictionaryArray:
    """Dictionary-encode the pieces' bytes so that duplicates are stored once."""
    lengths = pieces.stop - pieces.first
    width = int(lengths.max(initial=1))
    rows = sliding_window_view(np.pad(source.data, (0, width)), width)[pieces.first]
    data = rows[np.arange(width) < lengths[:, None]]
    return Bytes(data, segment_offsets(lengths)).to_arrow().dictionary_encode()


def _count_anchors(source: Bytes, window: int) -> pa.RecordBatch:
    pieces = _split_into_pieces(source, window)
    _, distinct_idx = np.unique(
        _dictionary_encode_pieces(source, pieces).indices.to_numpy(), return_index=True
    )
    keys, counts = np.unique(pieces.anchor[distinct_idx], return_counts=True)
    is_frequent = counts >= _MIN_REPORTED_COUNT
    return pa.record_batch({"key": keys[is_frequent], "count": counts[is_frequent]})


def _split_hot_pieces(
    source: Bytes, pieces: repeats.Runs, window: int, hot_keys: np.ndarray
) -> repeats.Runs:
    """Split pieces with hot anchors into single windows, each keyed by its full-window hash."""
    is_hot, _ = lookup_sorted(hot_keys, pieces.anchor)
    if not is_hot.any():
        return pieces
    counts = (pieces.stop - pieces.first)[is_hot] - window + 1
    starts = concat_ranges(pieces.first[is_hot], counts)
    anchor = mix64(source.grams(window)[starts])
    split_pieces = (
        np.repeat(pieces.text[is_hot], counts),
        starts,
        starts + window,
        anchor,
    )
    return repeats.Runs(
        *(np.append(a[~is_hot], b) for a, b in zip(pieces, split_pieces, strict=True))
    )


def _min_doc_ids(encoded: pa.DictionaryArray, doc_id: np.ndarray) -> np.ndarray:
    """Return the minimum document id for each distinct piece."""
    min_ids = np.full(len(encoded.dictionary), frames.MAX_ID)
    np.minimum.at(min_ids, encoded.indices.to_numpy(), doc_id)
    return min_ids


def _partition_pieces(
    batch: pa.RecordBatch, window: int, hot_keys: np.ndarray, exchange: Exchange
) -> pa.RecordBatch:
    """Partition pieces by anchor. Duplicates resolved in the batch are shuffled as spans only."""
    source = Bytes.of(batch["text"])
    pieces = _split_hot_pieces(
        source, _split_into_pieces(source, window), window, hot_keys
    )
    passage_idx = pieces.text
    encoded = _dictionary_encode_pieces(source, pieces)
    doc_id, row_key, offset = (
        batch[c].to_numpy()[passage_idx] for c in ("doc_id", "row_key", "start")
    )
    start, end = source.extent(passage_idx, pieces.first, pieces.stop)
    span = repeats.pack_spans(offset + start, offset + end)

    is_duplicate = doc_id > _min_doc_ids(encoded, doc_id)[encoded.indices.to_numpy()]
    duplicates = np.flatnonzero(is_duplicate)
    unresolved = np.flatnonzero(~is_duplicate)
    resolved_spans, rows = repeats.merge_spans(
        span[duplicates], passage_idx[duplicates]
    )
    output_idx = np.append(unresolved, duplicates[rows])
    empty_texts = pa.repeat(b"", len(resolved_spans))
    return exchange.pack(
        np.append(pieces.anchor[unresolved], row_key[duplicates[rows]])
        % exchange.groups,
        doc_id=doc_id[output_idx],
        row_key=row_key[output_idx],
        span=np.append(span[unresolved], resolved_spans),
        text=pa.concat_arrays(
            [encoded.take(unresolved).dictionary_decode(), empty_texts]
        ),
    )


def _same_as_previous(data: np.ndarray, starts: np.ndarray, window: int) -> np.ndarray:
    """Return a mask of the windows at ``starts`` whose bytes equal those of the previous entry."""
    limbs = read_uint64_windows(data)
    unused_bits = 8 * max(8 - window, 0)
    matches = np.arange(1, len(starts))
    for offset in (max(window - 8, 0), *range(0, window - 8, 8)):
        difference = (
            limbs[starts[matches] + offset] ^ limbs[starts[matches - 1] + offset]
        )
        matches = matches[difference << unused_bits == 0]
    is_equal = np.zeros(len(starts), bool)
    is_equal[matches] = True
    return is_equal


def _min_doc_id_per_window(
    source: Bytes, piece_doc_ids: np.ndarray, window: int
) -> np.ndarray:
    """For each window start, return the minimum document id of the pieces containing that window."""
    starts, _ = window_starts(source.bounds, window)
    is_window_start = np.zeros(len(source.data), bool)
    is_window_start[starts] = True
    order = suffix_array(source.data, window)
    order = order[is_window_start[order]]
    run_starts, sizes = find_runs(
        np.cumsum(~_same_as_previous(source.data, order, window))
    )
    min_ids = np.repeat(piece_doc_ids, np.diff(source.bounds))
    min_ids[order] = np.repeat(np.minimum.reduceat(min_ids[order], run_starts), sizes)
    return min_ids


def _search_pieces(group: pa.Table, window: int) -> pa.Table:
    doc_id, row_key, span = frames.unpack(group, "doc_id", "row_key", "span")
    encoded = pc.list_flatten(group["text"]).combine_chunks().dictionary_encode()
    source = Bytes.of(encoded.dictionary)
    dict_idx = encoded.indices.to_numpy()
    min_ids = _min_doc_id_per_window(source, _min_doc_ids(encoded, doc_id), window)

    counts = np.maximum(np.diff(source.bounds)[dict_idx] - window + 1, 0)
    piece_idx = segment_ids(counts)
    offsets = concat_ranges(np.zeros_like(counts), counts)
    duplicates = np.flatnonzero(
        min_ids[source.bounds[dict_idx][piece_idx] + offsets] < doc_id[piece_idx]
    )
    run_starts, lengths = find_runs(
        piece_idx[duplicates], duplicates - np.arange(len(duplicates))
    )
    piece_idx = piece_idx[duplicates[run_starts]]
    start = repeats.unpack_spans(span[piece_idx])[0] + offsets[duplicates[run_starts]]
    duplicate_spans = repeats.pack_spans(start, start + lengths + window - 1)
    rows = np.append(piece_idx, np.flatnonzero(counts == 0))
    return repeats.build_removals(
        doc_id[rows], row_key[rows], np.append(duplicate_spans, span[counts == 0])
    )


def _remove_byte_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    rows = [
        (removed, b"".join(parts))
        for _, removed, parts in repeats.remove_spans(texts, spans)
    ]
    fields = [("removed_spans", repeats.SPAN_TYPE), ("kept_bytes", pa.binary())]
    return pa.array(rows, pa.struct(fields))


def _remove_character_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    kept_parts = (parts for _, _, parts in repeats.remove_spans(texts, spans))
    rows = [
        "".join(part.decode(errors="ignore") for part in parts).encode()
        for parts in kept_parts
    ]
    return pa.array(rows, pa.string())
