import math
from collections import Counter
from functools import reduce
from operator import add, mul

import numpy as np
import pytest
from pyspark.sql import functions as F

from goingconcern.llm import queries
from goingconcern.llm.neighbours import Quantised, nearest_neighbours
from goingconcern.session import create_local_df
from tests.llm.corpora import read_stored_rows, count_row_occurrences

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_neighbours(rows, every, k):
    for query_id, query in (row for row in rows if row[0] % every == 0):
        scored = [
            (-reduce(add, map(mul, query, vector)), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id and len(vector) == len(query)
        ]
        for rank, (negated_score, vec_id) in enumerate(sorted(scored)[:k], 1):
            yield query_id, rank, vec_id, -negated_score


def search(spark, rows, every, k, **options):
    vectors_df = create_local_df(spark, rows, VECTOR_SCHEMA).withColumns(
        {"id": F.lit(0), "score": F.lit("x")}
    )
    return count_row_occurrences(
        nearest_neighbours(
            vectors_df.filter(f"vec_id % {every} = 0"), vectors_df, k, **options
        )
    )


@pytest.mark.parametrize("dimensions", [1, 64, 1500])
def test_error_bounds_hold_and_are_tight_enough_to_prune(dimensions):
    vectors = np.random.default_rng(0).standard_t(3, (200, dimensions))
    estimates, error_bounds = Quantised.of(vectors).products(Quantised.of(vectors))
    assert (np.abs(estimates - vectors @ vectors.T) <= error_bounds).all()
    norms = np.linalg.norm(vectors, axis=1)
    assert np.median(error_bounds / np.outer(norms, norms)) < 0.1


def test_tiled_search_matches_brute_force_with_ties_and_varying_norms(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(900, 8)) * 10.0 ** rng.integers(-3, 3, (900, 1))
    vectors[::3] = vectors[0] * 1000
    vectors[1::30] = vectors[0] + rng.normal(size=(30, 8)) * 1e-9
    vectors[10], vectors[20] = vectors[10] * 1e60, vectors[20] * 1e-60
    rows = list(enumerate(vectors.tolist(), -100))
    assert search(spark, rows, 10, 7, block_values=600) == Counter(
        brute_force_neighbours(rows, 10, 7)
    )


def test_ignores_invalid_and_duplicate_rows(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (1, [-1.0, 2.0]),
        (2, [3.0, 1.0]),
        (4, [1.0]),
        (5, [2.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1.0, -math.inf],
    ]
    rows = [
        *valid_rows,
        valid_rows[0],
        (2, [9.0, 9.0]),
        (None, [5.0, 5.0]),
        *enumerate(invalid_vectors * 2, 10),
    ]
    assert search(spark, rows, 2, 20) == Counter(
        brute_force_neighbours(valid_rows, 2, 20)
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0])], [(1, [1.0]), (3, [2.0])]])
def test_no_queries_or_no_candidates(spark, rows):
    assert not search(spark, rows, 2, 5)


def test_query_has_full_recall(spark, medium_dir):
    result_df = queries.closest_embeddings(spark, medium_dir)
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "double",
    ]
    rows = read_stored_rows(medium_dir, "embeddings", "vec_id", "embedding")
    assert count_row_occurrences(result_df) == Counter(
        brute_force_neighbours(rows, 20, 20)
    )
