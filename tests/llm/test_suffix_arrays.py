import hashlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from goingconcern.llm import queries, repeats, suffix_arrays
from goingconcern.llm.exchange import Exchange
from goingconcern.llm.suffix_arrays import remove_repeated_bytes, suffix_array
from goingconcern.llm.texts import Bytes
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_overlapping_documents,
    generate_text,
    read_stored_rows,
    count_row_occurrences,
)
from tests.support import get_largest_partition_share


def brute_force_deduplicate(rows, window):
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_ids = {}
    for doc_id, data in sorted(row for row in encoded if row[0] is not None):
        for start in range(len(data) - window + 1):
            first_ids.setdefault(data[start : start + window], doc_id)
    for doc_id, data in encoded:
        removed_mask = np.zeros(len(data), bool)
        for start in range(len(data) - window + 1 if doc_id is not None else 0):
            if first_ids[data[start : start + window]] < doc_id:
                removed_mask[start : start + window] = True
        num_spans = (np.diff(removed_mask.astype(int), prepend=0) == 1).sum()
        kept_bytes = np.frombuffer(data, np.uint8)[~removed_mask].tobytes()
        yield doc_id, len(data), removed_mask.sum(), num_spans, hashlib.sha256(
            kept_bytes
        ).hexdigest()


def collect_digests(result_df):
    summary_columns = "doc_id", "n_bytes", "n_removed"
    return count_row_occurrences(
        result_df, *summary_columns, F.size("removed_spans"), F.sha2("kept_bytes", 256)
    )


@pytest.fixture
def exchanged(monkeypatch):
    """Track the bytes shuffled by ``Exchange.grouped``, separately for ``anchors`` and ``pieces``."""
    shuffle_bytes = Counter()
    original_grouped = Exchange.grouped

    def record_shuffle_bytes(exchange, packed_df):
        shuffle_bytes[
            "pieces" if "text" in packed_df.columns else "anchors"
        ] += packed_df.toArrow().nbytes
        return original_grouped(exchange, packed_df)

    monkeypatch.setattr(Exchange, "grouped", record_shuffle_bytes)
    return shuffle_bytes


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from([b"\x00", b"a", b"\xff", b"a" * 9, b"abcabcab"]), max_size=40
    )
)
def test_suffix_array_is_lexicographically_sorted(parts):
    data = b"".join(parts)
    expected = sorted(range(len(data)), key=lambda start: data[start:])
    assert suffix_array(np.frombuffer(data, np.uint8)).tolist() == expected


def test_pointer_updates_within_a_pass_preserve_sort_order(monkeypatch):
    monkeypatch.setattr(suffix_arrays, "_SLAB", 3)
    data = " ".join(text for _, text in generate_overlapping_documents(0, 12)).encode()
    order = suffix_array(np.frombuffer(data, np.uint8), depth=50)
    prefixes = [data[start : start + 50] for start in order]
    assert prefixes == sorted(prefixes) and sorted(order) == list(range(len(data)))


def test_keeps_intra_document_repeats_and_drops_partial_utf8_from_text(spark):
    rows = [(1, "abcdé abcd"), (2, "xabcdèy")]
    result_df = remove_repeated_bytes(documents(spark, rows), window=4)
    assert count_row_occurrences(
        result_df, "doc_id", "kept_bytes", "kept_text"
    ) == Counter([(1, "abcdé abcd".encode(), "abcdé abcd"), (2, b"x\xa8y", "xy")])


@pytest.mark.parametrize("window", [3, 17, 50])
def test_edge_case_rows_match_brute_force(spark, window):
    rows = generate_overlapping_documents(window, 150)
    long_text = generate_text(1, 80_000)
    rows += [(5000 + index, text) for index, text in enumerate(EDGE_CASE_TEXTS * 2)]
    rows += rows[:5] + [
        (rows[6][0], rows[6][1] + " more"),
        (None, rows[7][1]),
        (None, None),
    ]
    rows += [(-100, long_text), (9000, long_text[300_000:] + long_text[:300])]
    docs_df = documents(spark, rows, "n_bytes", "spans", "row_key")
    result_df = remove_repeated_bytes(docs_df, window, group_bytes=20_000)
    assert collect_digests(result_df) == Counter(brute_force_deduplicate(rows, window))
    assert result_df.columns[:4] == ["doc_id", "text", "spans", "row_key"]


def test_deduplicates_line_shared_by_all_documents(spark):
    line = "this made-up line is in every document"
    rows = [
        (n, f"{generate_text(n, 9, 30)} {line} {generate_text(n + 5000, 9, 30)}")
        for n in range(1500)
    ]
    result_df = remove_repeated_bytes(documents(spark, rows), group_bytes=5000)
    assert collect_digests(result_df) == Counter(brute_force_deduplicate(rows, 50))


def test_empty_table(no_documents):
    assert not collect_digests(remove_repeated_bytes(no_documents))


def test_query_matches_brute_force(spark, small_dir):
    expected = brute_force_deduplicate(
        read_stored_rows(small_dir, "documents", "doc_id", "text"), 50
    )
    assert count_row_occurrences(queries.repeated_bytes(spark, small_dir)) == Counter(
        expected
    )


def test_multi_hop_shuffle_matches_brute_force(spark, several_hops):
    rows = generate_overlapping_documents(4, 150)
    assert collect_digests(remove_repeated_bytes(documents(spark, rows))) == Counter(
        brute_force_deduplicate(rows, 50)
    )


def test_anchor_shuffle_is_smaller_than_input_for_unique_text(spark, exchanged):
    rows = [(doc_id, generate_text(doc_id, 500)) for doc_id in range(100)]
    remove_repeated_bytes(documents(spark, rows))
    assert exchanged["anchors"] < sum(len(text.encode()) for _, text in rows)


def test_cross_batch_duplicates_are_resolved_before_shuffling_text(
    spark, exchanged, monkeypatch
):
    monkeypatch.setattr(suffix_arrays, "_BATCH_BYTES", 20_000)
    rows = [(doc_id, generate_text(doc_id % 200, 200)) for doc_id in range(400)]
    result_df = remove_repeated_bytes(documents(spark, rows))
    assert collect_digests(result_df) == Counter(brute_force_deduplicate(rows, 50))
    # Pieces overlap, so shuffling them for both copies would move five times the input size.
    assert exchanged["pieces"] < 3.5 * sum(len(text.encode()) for _, text in rows)


def test_passage_shared_by_all_documents_is_spread_across_partitions(spark):
    docs_df = documents(
        spark, [(doc_id, generate_text(0, 40)) for doc_id in range(2000)]
    )
    passages_df = repeats.find_candidate_passages(
        docs_df, "doc_id", "text", Bytes, 50, lambda df: df
    )
    assert get_largest_partition_share(passages_df) < 0.5


@pytest.mark.parametrize(
    "rows",
    [
        [
            (1, None),
            (2, ""),
            (3, "short"),
            (None, generate_text(0, 30)),
            (4, generate_text(0, 30)),
        ],
        [(1, generate_text(0, 30))] * 3
        + [(1, generate_text(1, 30))]
        + [(2, f"{generate_text(1, 30)} more")] * 2,
    ],
    ids=["no_suspects", "repeated_ids"],
)
def test_small_edge_case_inputs_match_brute_force(spark, rows):
    assert collect_digests(remove_repeated_bytes(documents(spark, rows))) == Counter(
        brute_force_deduplicate(rows, 50)
    )
