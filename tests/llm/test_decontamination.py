import numpy as np
import pytest

from goingconcern.llm import queries
from goingconcern.llm.bm25 import Bm25Index
from goingconcern.llm.decontamination import find_leaks
from goingconcern.session import create_local_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_stored_rows,
    count_row_occurrences,
)

ITEM_SCHEMA = "item_id long, text string"


def collect_leaked_items(result_df):
    return sorted(
        (row.doc_id, leak.item_id) for row in result_df.collect() for leak in row.leaks
    )


@pytest.mark.parametrize("block_items", [1, 8, 500])
@pytest.mark.parametrize("threshold", [0.1, 0.45, 0.9])
def test_block_max_wand_matches_brute_force_scoring(block_items, threshold):
    rng = np.random.default_rng(0)
    term_probabilities = 0.8 / np.arange(1, 401) ** 0.7
    weights = rng.random((300, 400)) * (rng.random((300, 400)) < term_probabilities)
    weights = weights[:, weights.any(axis=0)]
    query_terms = np.vstack(
        (rng.random((80, weights.shape[1])) < 0.03, weights[::9] > 0)
    )
    item_ids, term_ids = np.nonzero(weights)
    hits = Bm25Index(
        term_ids, item_ids, weights[item_ids, term_ids], block_items
    ).search(*np.nonzero(query_terms), threshold)
    scores = query_terms @ (weights / weights.sum(axis=1, keepdims=True)).T
    assert sorted(zip(hits.query, hits.item)) == sorted(
        zip(*np.nonzero(scores >= threshold))
    )
    assert hits.score == pytest.approx(scores[hits.query, hits.item])


def test_question_and_answer_overlap_are_scored_separately(spark):
    # The benchmark item is synthetic.
    question = "Which river runs through the old town of Velm?"
    answer = "It is the slow green Orn."
    rows = [(1, f"{question.upper()}\n> {answer}"), (2, question), (3, answer)]
    split_df = create_local_df(
        spark, [(7, question, answer)], f"{ITEM_SCHEMA}, answer string"
    )
    concatenated_df = create_local_df(spark, [(7, f"{question} {answer}")], ITEM_SCHEMA)
    for benchmark_df, answer_col in ((split_df, "answer"), (concatenated_df, None)):
        result_rows = find_leaks(
            documents(spark, rows), benchmark_df, answer_col=answer_col
        ).collect()
        assert {
            row.doc_id: [leak[:3] for leak in row.leaks] for row in result_rows
        } == {
            1: [(1.0, 1.0, 1.0)],
            2: [(0.6, 1.0, 0.0)],
            3: [],
        }


@pytest.mark.parametrize("shard_words", [700, 1_000_000])
def test_detects_items_at_any_offset_and_ignores_reordered_words(spark, shard_words):
    items = [(n, generate_text(n, 300 if n == 0 else 8 + n % 40)) for n in range(70)]
    rows = [
        (n, f"{generate_text(100 + n, 3 * n)} {text} {generate_text(200 + n, n % 7)}")
        for n, text in items
    ]
    rows += [(100 + n, " ".join(sorted(text.split()))) for n, text in items]
    rows.append((200, f"{items[1][1]} {generate_text(999, 200_000)} {items[2][1]}"))
    words = items[39][1].split()
    rows.append((201, " ".join([*words[:20], "changed", *words[21:40]])))
    benchmark_df = create_local_df(spark, items, ITEM_SCHEMA)
    result_df = find_leaks(
        documents(spark, rows), benchmark_df, shard_words=shard_words
    )
    assert collect_leaked_items(result_df) == [
        *((n, n) for n in range(70)),
        (200, 1),
        (200, 2),
        (201, 39),
    ]


def test_handles_edge_case_documents_and_items(spark):
    item = generate_text(0, 12)
    items = [
        (1, item),
        (1, item),
        (2, item),
        (3, None),
        (4, ""),
        (5, "a"),
        (None, generate_text(1, 9)),
    ]
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (50, item),
        (50, item),
        (51, generate_text(1, 9)),
    ]
    result_df = find_leaks(
        documents(spark, rows, "leaks", "words"),
        create_local_df(spark, items, ITEM_SCHEMA),
    )
    assert result_df.columns == ["doc_id", "text", "words", "contaminated", "leaks"]
    assert collect_leaked_items(result_df) == [
        (50, 1),
        (50, 1),
        (50, 2),
        (50, 2),
        (51, None),
    ]
    assert count_row_occurrences(result_df, "contaminated") == {
        (False,): len(EDGE_CASE_TEXTS),
        (True,): 3,
    }


def test_empty_tables(spark, no_documents):
    assert not find_leaks(
        no_documents, create_local_df(spark, [(1, generate_text(0, 9))], ITEM_SCHEMA)
    ).collect()
    result_df = find_leaks(
        documents(spark, [(1, "text")]), create_local_df(spark, [], ITEM_SCHEMA)
    )
    assert count_row_occurrences(result_df, "contaminated") == {(False,): 1}


def test_query_flags_documents_containing_benchmark_items(spark, medium_dir):
    items = read_stored_rows(medium_dir, "benchmark", "text")
    expected = {
        (doc_id, any(item in text for (item,) in items)): 1
        for doc_id, text in read_stored_rows(medium_dir, "documents", "doc_id", "text")
    }
    assert (
        count_row_occurrences(
            queries.benchmark_leaks(spark, medium_dir), "doc_id", "contaminated"
        )
        == expected
    )
