import hashlib
from collections import Counter

import numpy as np
import pytest

from goingconcern.llm import queries
from goingconcern.llm.suffix_trees import find_deep_nodes, remove_repeated_words
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_overlapping_documents,
    generate_text,
    read_stored_rows,
    count_row_occurrences,
)

COLUMNS = ("doc_id", "n_words", "n_removed", "kept_text")


def brute_force_deduplicate(rows, window):
    tokenized = [(doc_id, (text or "").encode().split()) for doc_id, text in rows]
    first_ids = {}
    for doc_id, words in sorted(row for row in tokenized if row[0] is not None):
        for start in range(len(words) - window + 1):
            first_ids.setdefault(tuple(words[start : start + window]), doc_id)
    for doc_id, words in tokenized:
        seen, removed_indices = set(), set()
        for start in range(len(words) - window + 1 if doc_id is not None else 0):
            ngram = tuple(words[start : start + window])
            if first_ids[ngram] < doc_id or ngram in seen:
                removed_indices.update(range(start, start + window))
            seen.add(ngram)
        kept_bytes = b" ".join(
            word for index, word in enumerate(words) if index not in removed_indices
        )
        yield doc_id, len(words), len(removed_indices), kept_bytes.decode()


def test_deep_nodes_group_suffixes_that_match_on_all_edges():
    deep_nodes = find_deep_nodes(
        [np.array([1, 1, 1, 2, 2, 3]), np.array([5, 6, 5, 5, 5, 5])]
    )
    assert sorted(zip(deep_nodes.nodes, deep_nodes.leaves)) == [
        (0, 0),
        (0, 2),
        (1, 3),
        (1, 4),
    ]


def test_removes_later_occurrences_regardless_of_whitespace(spark):
    rows = [(2, "x a\tb  c d y"), (1, "a b c d"), (3, "p q r s p q r")]
    result_rows = remove_repeated_words(documents(spark, rows), window=3).collect()
    actual = {
        row.doc_id: (row.kept_text, list(map(tuple, row.removed_spans)))
        for row in result_rows
    }
    assert actual == {
        1: ("a b c d", []),
        2: ("x y", [(2, 10)]),
        3: ("p q r s", [(8, 13)]),
    }


@pytest.mark.parametrize("window", [1, 7, 20])
def test_edge_case_rows_match_brute_force(spark, window):
    rows = generate_overlapping_documents(window, 150)
    long_text = generate_text(1, 150_000)
    rows += [(5000 + index, text) for index, text in enumerate(EDGE_CASE_TEXTS)]
    rows += rows[:5] + [
        (rows[6][0], rows[6][1] + " more"),
        (None, rows[7][1]),
        (None, None),
    ]
    rows += [(-100, long_text), (9000, long_text[400_000:] + " " + long_text[:300])]
    docs_df = documents(spark, rows, "n_words", "spans", "row_key", "a.b")
    result_df = remove_repeated_words(docs_df, window, group_bytes=20_000)
    assert count_row_occurrences(result_df, *COLUMNS) == Counter(
        brute_force_deduplicate(rows, window)
    )
    assert result_df.columns[:5] == ["doc_id", "text", "spans", "row_key", "a.b"]


def test_removes_all_duplicates_with_skewed_prefix(spark):
    common_prefix = generate_text(0, 17)
    rows = [
        (doc_id, f"{common_prefix} {generate_text(doc_id % 700, 6)}")
        for doc_id in range(1000)
    ]
    result_df = remove_repeated_words(documents(spark, rows), group_bytes=2000)
    assert count_row_occurrences(result_df, *COLUMNS) == Counter(
        brute_force_deduplicate(rows, 20)
    )


def test_empty_table(no_documents):
    assert not count_row_occurrences(remove_repeated_words(no_documents), *COLUMNS)


def test_query_matches_brute_force(spark, small_dir):
    expected = brute_force_deduplicate(
        read_stored_rows(small_dir, "documents", "doc_id", "text"), 20
    )
    digests = [
        (*row[:3], hashlib.sha256(row[3].encode()).hexdigest()) for row in expected
    ]
    assert count_row_occurrences(queries.repeated_words(spark, small_dir)) == Counter(
        digests
    )


def test_multi_hop_shuffle_matches_brute_force(spark, several_hops):
    rows = generate_overlapping_documents(4, 150)
    result_df = remove_repeated_words(documents(spark, rows))
    assert count_row_occurrences(result_df, *COLUMNS) == Counter(
        brute_force_deduplicate(rows, 20)
    )
