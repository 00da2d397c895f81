import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from goingconcern.llm import queries
from goingconcern.llm.arrays import mix64
from goingconcern.llm.components import connected_components
from goingconcern.llm.frames import working_tables
from goingconcern.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from goingconcern.llm.weighted_minhash import compute_signature
from goingconcern.session import create_local_df
from tests.llm.corpora import (
    documents,
    generate_text,
    read_stored_rows,
    count_row_occurrences,
)


def find_connected_components(nodes, edges):
    root_by_node = {node: node for node in nodes}
    for left, right in edges:
        low, high = sorted((root_by_node[left], root_by_node[right]))
        root_by_node = {
            node: low if root == high else root for node, root in root_by_node.items()
        }
    return root_by_node


def brute_force_clusters(rows):
    def count_shingles(text):
        words = text.lower().encode().split()
        return Counter(
            tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
        )

    shingle_counts = {text.strip(): count_shingles(text) for _, text in rows}
    doc_frequencies = Counter(
        shingle for counts in shingle_counts.values() for shingle in counts
    )
    idf = {
        key: 1 + math.log1p(math.log(len(shingle_counts) / n))
        for key, n in doc_frequencies.items()
    }
    weights = {
        doc_id: {
            key: count * idf[key] for key, count in shingle_counts[text.strip()].items()
        }
        for doc_id, text in rows
    }
    totals = {
        doc_id: sum(doc_weights.values()) for doc_id, doc_weights in weights.items()
    }

    def is_near_duplicate(a, b):
        overlap = sum(
            min(weights[a][key], weights[b][key])
            for key in weights[a].keys() & weights[b].keys()
        )
        return overlap / (totals[a] + totals[b] - overlap) >= 0.8

    root_by_doc = find_connected_components(
        weights, (pair for pair in combinations(weights, 2) if is_near_duplicate(*pair))
    )
    return Counter(
        (doc_id, root, doc_id == root) for doc_id, root in root_by_doc.items()
    )


def apply_random_edits(text, num_edits, rng):
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.getrandbits(32)}"
    return " ".join(words)


def make_documents_near_threshold():
    rng = random.Random(0)
    texts = [generate_text(0, 200)]
    for _ in range(220):
        texts.append(
            apply_random_edits(rng.choice(texts), rng.choice([0, 1, 3, 4, 5, 6]), rng)
        )
    texts += [generate_text(seed, 100) for seed in range(1, 60)]
    return list(zip(rng.sample(range(1000), len(texts)), texts))


@pytest.mark.parametrize("seed", range(3))
def test_signature_match_rate_approximates_weighted_jaccard(seed):
    rng = np.random.default_rng(seed)
    shingles = mix64(np.arange(600))
    weights = rng.lognormal(0, 1, 600)
    other_weights = (
        weights * rng.lognormal(0, 0.3 * (seed + 1), 600) * (np.arange(600) >= 40)
    )
    matches = compute_signature(shingles, weights, 4000) == compute_signature(
        shingles[40:], other_weights[40:], 4000
    )
    expected = (
        np.minimum(weights, other_weights).sum()
        / np.maximum(weights, other_weights).sum()
    )
    assert matches.mean() == pytest.approx(expected, abs=0.025)


@pytest.mark.parametrize("edges_per_task", [150, 10_000])
def test_connected_components_on_path_star_and_random_graphs(
    spark, small_salts, edges_per_task
):
    rng = random.Random(0)
    path = rng.sample(range(60), 60)
    edges = [*zip(path, path[1:]), *((199, leaf) for leaf in range(100, 200)), (7, 7)]
    edges += [(rng.randrange(300, 500), rng.randrange(300, 500)) for _ in range(150)]
    root_by_node = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    with working_tables(spark) as materialize:
        edges_df = create_local_df(spark, edges, "node long, root long")
        actual = count_row_occurrences(
            connected_components(edges_df, materialize, edges_per_task)
        )
    assert actual == Counter(
        (node, root) for node, root in root_by_node.items() if node != root
    )


@pytest.mark.parametrize("tile_shingles", [3000, 500_000])
def test_clusters_near_threshold_match_brute_force(spark, tile_shingles):
    rows = make_documents_near_threshold()
    clusters_df = find_near_duplicates(
        documents(spark, rows), tile_shingles=tile_shingles
    )
    assert count_row_occurrences(clusters_df) == brute_force_clusters(rows)


def test_salted_joins_produce_same_clusters(spark, small_salts):
    rows = make_documents_near_threshold()
    rows += [(doc_id, rows[0][1]) for doc_id in range(1000, 1030)]
    clusters_df = find_near_duplicates(documents(spark, rows), tile_shingles=10_000)
    assert count_row_occurrences(clusters_df) == brute_force_clusters(rows)


def test_deduplicates_edge_case_rows(spark):
    long_text = generate_text(0, 60_000)
    rows = [
        (3, None),
        (2, ""),
        (4, " \n"),
        (5, "Two words"),
        (6, "two  WORDS"),
        (7, "words two"),
    ]
    rows += [
        (8, "again"),
        (8, "again"),
        (8, "same id"),
        (None, "again"),
        (None, "alone"),
    ]
    rows += [
        (10, long_text),
        (9, apply_random_edits(long_text, 300, random.Random(0))),
        (11, long_text[:150_000]),
    ]
    docs_df = documents(spark, rows, "digest", "rank", "row", "class_id")
    assert count_row_occurrences(find_near_duplicates(docs_df)) == Counter(
        [
            (2, 2, True),
            (3, 2, False),
            (4, 2, False),
            (5, 5, True),
            (6, 5, False),
            (7, 7, True),
        ]
        + [(8, 8, True)] * 3
        + [
            (None, 8, False),
            (None, None, True),
            (9, 9, True),
            (10, 9, False),
            (11, 11, True),
        ]
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert count_row_occurrences(deduplicated_df, "doc_id", "text") == Counter(
        rows[n] for n in (1, 3, 5, 6, 8, 10, 12, 13)
    )


def test_empty_table(no_documents):
    assert not count_row_occurrences(find_near_duplicates(no_documents))


def test_query_matches_brute_force(spark, small_dir):
    rows = read_stored_rows(small_dir, "documents", "doc_id", "text")
    assert count_row_occurrences(
        queries.near_duplicate_classes(spark, small_dir)
    ) == brute_force_clusters(rows)


def test_multi_hop_shuffle_matches_brute_force(spark, small_dir, several_hops):
    rows = read_stored_rows(small_dir, "documents", "doc_id", "text")
    assert count_row_occurrences(
        find_near_duplicates(documents(spark, rows))
    ) == brute_force_clusters(rows)
