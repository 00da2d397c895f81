import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from goingconcern.llm import queries
from goingconcern.llm.packing import SEQUENCE_COSTS, best_fit, pack_sequences
from goingconcern.session import create_local_df
from tests.llm.corpora import count_row_occurrences

LENGTH_SCHEMA = "doc_id long, n_tokens long"


def brute_force_packing(lengths, costs):
    bins, assignments = [], []
    for length in lengths:
        candidate_bins = [open_bin for open_bin in bins if open_bin["room"] >= length]
        if not candidate_bins:
            size = min(
                (s for s in costs if s >= length), key=lambda s: (costs[s] / s, -s)
            )
            bins.append({"room": size, "number": len(bins), "used": 0})
        best_bin = min(
            candidate_bins or bins[-1:],
            key=lambda open_bin: (open_bin["room"], -open_bin["used"]),
        )
        assignments.append(best_bin["number"])
        best_bin.update(room=best_bin["room"] - length, used=len(assignments))
    return assignments


def validate_and_get_fill_ratio(pieces):
    """Validate each sequence's offsets and capacity, then return total tokens divided by total capacity."""
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: (piece.position, piece.n_tokens)):
        assert piece.position == sum(
            previous.n_tokens for previous in sequences[piece.sequence_id]
        )
        sequences[piece.sequence_id].append(piece)
    for sequence in sequences.values():
        total_tokens = sum(piece.n_tokens for piece in sequence)
        assert {piece.capacity for piece in sequence} == {
            min(s for s in SEQUENCE_COSTS if s >= total_tokens)
        }
    return sum(p.n_tokens for p in pieces) / sum(
        sequence[0].capacity for sequence in sequences.values()
    )


def test_best_fit_opens_cheapest_bin_size_and_shrinks_bins_after_packing():
    bins, positions, sizes = best_fit(
        [12, 6, 5, 4, 2, 2, 2], {4: 5.0, 8: 8.0, 16: 20.0}
    )
    assert bins.tolist() == [0, 1, 2, 0, 1, 2, 3]
    assert positions.tolist() == [0, 0, 0, 12, 6, 5, 0]
    assert sizes.tolist() == [16, 8, 8, 4]


@pytest.mark.parametrize("seed", range(5))
def test_best_fit_matches_brute_force(seed):
    lengths = sorted(random.Random(seed).choices(range(65), k=400), reverse=True)
    costs = {16: 20.0, 32: 33.0, 64: 80.0}
    assert best_fit(lengths, costs)[0].tolist() == brute_force_packing(lengths, costs)


def test_preserves_all_tokens_for_edge_case_rows(spark):
    rows = [(1, None), (2, 0), (3, -5), (4, 8191), (5, 8192), (6, 20_000)]
    rows += [(None, 9), (7, 3), (7, 3)]
    docs_df = create_local_df(spark, rows, LENGTH_SCHEMA).withColumns(
        {"piece": F.lit(1), "length": F.lit("x")}
    )
    packed_df = pack_sequences(docs_df)
    assert count_row_occurrences(
        packed_df, "doc_id", "piece", "token_start", "n_tokens"
    ) == Counter(
        [(1, 0, 0, 1), (2, 0, 0, 1), (3, 0, 0, 1), (4, 0, 0, 8192), (None, 0, 0, 10)]
        + [(5, 0, 0, 8192), (5, 1, 8192, 1), (7, 0, 0, 4), (7, 0, 0, 4)]
        + [(6, 0, 0, 8192), (6, 1, 8192, 8192), (6, 2, 16_384, 3617)]
    )
    assert validate_and_get_fill_ratio(packed_df.collect()) > 0.9


def test_packing_with_many_duplicates_is_dense_and_independent_of_partitioning(spark):
    rng = random.Random(0)
    rows = [(n, int(rng.lognormvariate(6, 1.2))) for n in range(4000)] + [
        (1, 299)
    ] * 2000
    docs_df = create_local_df(spark, rows, LENGTH_SCHEMA)
    packed_rows = pack_sequences(docs_df, group_pieces=700).collect()
    assert sum(piece.n_tokens for piece in packed_rows) == sum(
        length + 1 for _, length in rows
    )
    assert validate_and_get_fill_ratio(packed_rows) > 0.98
    repacked_df = pack_sequences(docs_df.repartition(5), group_pieces=700)
    assert count_row_occurrences(repacked_df) == Counter(map(tuple, packed_rows))


def test_accepts_empty_table_and_rejects_empty_costs(spark):
    assert not count_row_occurrences(
        pack_sequences(create_local_df(spark, [], LENGTH_SCHEMA))
    )
    with pytest.raises(ValueError, match="at least one"):
        pack_sequences(create_local_df(spark, [], LENGTH_SCHEMA), {})


def test_query_packs_all_tokens(spark, small_dir):
    token_counts_df = queries.document_token_counts(spark, small_dir)
    packed_df = queries.packed_documents(spark, small_dir)
    packed_counts_df = (
        packed_df.groupBy("doc_id")
        .agg(F.sum("n_tokens") - 1)
        .toDF("doc_id", "n_tokens")
    )
    assert count_row_occurrences(packed_counts_df) == count_row_occurrences(
        token_counts_df, "doc_id", "n_tokens"
    )
    assert validate_and_get_fill_ratio(packed_df.collect()) > 0.97
