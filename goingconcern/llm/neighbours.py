"""Exact nearest-neighbour search by inner product, as a block matrix join on int8-quantised vectors.

Each query block is paired with each vector block to form a *tile*. Within a tile, the product of
the int8 codes estimates every score, and the norms of the quantisation errors bound its error.
Only pairs that could still be in a query's top k are rescored in double precision. The per-tile
lists are merged with heaps. The bounds always hold, so the result matches a brute-force search.
"""

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from goingconcern.llm import frames
from goingconcern.llm.arrays import segment_offsets, concat_ranges, find_runs
from goingconcern.session import distribute_package

_TOP_K_SCHEMA = "query_id long, vec_ids array<long>, scores array<double>"
_QUERY_BATCH_SIZE = 128
_LISTS_PER_BATCH = 1024
# Allows for single-precision rounding error in the estimates and bounds.
_ROUNDING_TOLERANCE = 1e-5
_UNDERFLOW_TOLERANCE = 1e-30


def nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 20,
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    block_values: int = 1 << 20,
) -> DataFrame:
    """Return each query's top ``k`` vectors by inner product, excluding the one with its own id.

    The output columns are ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``; other input
    columns are ignored. Ties go to the smaller id. Rows are dropped if the id is null, or if the
    vector is null, empty, all zeros or has a null or non-finite element. Duplicate ids keep the
    smallest vector. Only vectors of the same dimension are compared. Each block holds about
    ``block_values`` elements.
    """
    if k < 1:
        raise ValueError(f"Ask for at least one neighbour, not {k}")
    distribute_package(vectors.sparkSession)
    queries, vectors = (
        _prepare_vectors(df, id_col, vector_col) for df in (queries, vectors)
    )
    element_counts = [
        frames.total(df, F.col("dimensions")) for df in (queries, vectors)
    ]
    num_vector_blocks = max(math.ceil(element_counts[1] / block_values), 1)
    min_query_blocks = math.ceil(
        vectors.sparkSession.sparkContext.defaultParallelism / num_vector_blocks
    )
    num_query_blocks = max(
        math.ceil(element_counts[0] / block_values), min_query_blocks
    )

    def assign_block(num_blocks: int) -> Column:
        return F.pmod(F.xxhash64("id"), num_blocks).cast("int")

    def explode_blocks(num_blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))

    def search_tile(query_block: pa.Table, vector_block: pa.Table) -> pa.Table:
        return _search_tile(query_block, vector_block, k)

    def merge_top_k(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _merge_top_k(batches, k)

    tile_keys = ["dimensions", "down", "across"]
    left = queries.withColumns(
        {
            "down": assign_block(num_query_blocks),
            "across": explode_blocks(num_vector_blocks),
        }
    )
    right = vectors.withColumns(
        {
            "down": explode_blocks(num_query_blocks),
            "across": assign_block(num_vector_blocks),
        }
    )
    tile_top_k = (
        left.groupBy(tile_keys)
        .cogroup(right.groupBy(tile_keys))
        .applyInArrow(search_tile, _TOP_K_SCHEMA)
    )
    top_k = (
        tile_top_k.repartition("query_id")
        .sortWithinPartitions("query_id")
        .mapInArrow(merge_top_k, _TOP_K_SCHEMA)
    )
    return top_k.select(
        "query_id", F.posexplode(F.arrays_zip("vec_ids", "scores"))
    ).select(
        "query_id",
        (F.col("pos") + 1).alias("rank"),
        F.col("col.vec_ids").alias("vec_id"),
        F.col("col.scores").alias("score"),
    )


@dataclass(frozen=True)
class Quantised:
    """Vectors approximated as ``scale * codes``, with their norms and quantisation error norms."""

    codes: np.ndarray
    scale: np.ndarray
    norm: np.ndarray
    error: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> "Quantised":
        """Quantise each vector to 255 levels, scaled by its largest absolute value."""
        scale = np.maximum(np.abs(vectors).max(axis=1) / 127, _UNDERFLOW_TOLERANCE)
        codes = np.rint(vectors / scale[:, None]).astype(np.int8)
        norm = np.linalg.norm(vectors, axis=1)
        residual_norm = np.linalg.norm(vectors - scale[:, None] * codes, axis=1)
        error = residual_norm + _ROUNDING_TOLERANCE * norm + _UNDERFLOW_TOLERANCE
        return cls(
            codes, *(values.astype(np.float32) for values in (scale, norm, error))
        )

    def products(self, other: "Quantised") -> tuple[np.ndarray, np.ndarray]:
        """Return estimates of all pairwise inner products and an error bound for each."""
        # Floats represent these sums of int8 products exactly, and float matmul is much faster.
        dtype = np.float32 if self.codes.shape[1] * 127**2 < 2**24 else np.float64
        estimates = self.codes.astype(dtype) @ other.codes.astype(dtype).T
        estimates *= self.scale[:, None]
        estimates *= other.scale
        error_factors = np.column_stack((self.norm + self.error, self.error))
        return estimates, error_factors @ np.stack((other.error, other.norm))


def _prepare_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    vector = frames.column(df, vector_col)
    is_finite = F.forall(
        vector, lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    is_valid = (
        is_finite
        & F.exists(vector, lambda x: x != 0)
        & frames.id_column(df, id_col).isNotNull()
    )
    by_id = df.filter(is_valid).groupBy(frames.id_column(df, id_col).alias("id"))
    deduplicated = by_id.agg(F.min(vector).alias("vector"))
    return frames.materialize(deduplicated.withColumn("dimensions", F.size("vector")))


def _to_ids_and_matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    table = table.sort_by("id")
    (values,) = frames.unpack(table, "vector")
    return table["id"].to_numpy(), values.astype(np.float64).reshape(len(table), -1)


def _first_n_per_group(group_ids: np.ndarray, n: int) -> np.ndarray:
    """Return the indices of the first ``n`` entries in each run of equal values."""
    starts, lengths = find_runs(group_ids)
    return concat_ranges(starts, np.minimum(lengths, n))


def _search_tile(query_block: pa.Table, vector_block: pa.Table, k: int) -> pa.Table:
    pairs = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    if len(query_block) and len(vector_block):
        pairs += _find_top_k_pairs(
            *_to_ids_and_matrix(query_block), *_to_ids_and_matrix(vector_block), k
        )
    query_ids, vec_ids, scores = map(np.concatenate, zip(*pairs, strict=True))
    starts, lengths = find_runs(query_ids)
    offsets = segment_offsets(lengths).astype(np.int32)
    list_arrays = [
        pa.ListArray.from_arrays(offsets, values) for values in (vec_ids, scores)
    ]
    return pa.table(
        [query_ids[starts], *list_arrays], ["query_id", "vec_ids", "scores"]
    )


def _find_top_k_pairs(
    query_ids: np.ndarray,
    queries: np.ndarray,
    vec_ids: np.ndarray,
    vectors: np.ndarray,
    k: int,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    # Identical vectors tie for every query, so only their k + 1 smallest ids can reach the top k.
    _, group_ids = np.unique(
        vectors.view(f"V{vectors.strides[0]}").ravel(), return_inverse=True
    )
    order = np.argsort(group_ids, kind="stable")
    candidates = order[_first_n_per_group(group_ids[order], k + 1)]
    vec_ids = vec_ids[candidates]
    vectors = vectors[candidates]
    # Scaling a query, or all vectors uniformly, preserves the ranking and keeps estimates in range.
    quantised_vectors = Quantised.of(vectors / np.abs(vectors).max())
    for start in range(0, len(queries), _QUERY_BATCH_SIZE):
        query_batch = queries[start : start + _QUERY_BATCH_SIZE]
        quantised_queries = Quantised.of(
            query_batch / np.abs(query_batch).max(axis=1, keepdims=True)
        )
        estimates, errors = quantised_queries.products(quantised_vectors)
        # Cut off at rank k + 1, since the query itself may be among the top matches.
        cutoff_idx = max(len(vec_ids) - k - 1, 0)
        lower_bound = np.partition(estimates - errors, cutoff_idx, axis=1)[
            :, cutoff_idx, None
        ]
        row, column = np.nonzero(estimates + errors >= lower_bound)
        is_not_self = query_ids[start + row] != vec_ids[column]
        row = row[is_not_self]
        column = column[is_not_self]
        scores = np.zeros(len(row))
        for dimension in range(vectors.shape[1]):
            scores += query_batch[row, dimension] * vectors[column, dimension]
        top_k = np.lexsort((vec_ids[column], -scores, row))[_first_n_per_group(row, k)]
        yield query_ids[start + row[top_k]], vec_ids[column[top_k]], scores[top_k]


def _merge_top_k(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    def iter_merged_rows() -> Iterator[dict]:
        for query_id, query_rows in groupby(
            frames.iter_rows(batches), itemgetter("query_id")
        ):
            heap: list[tuple[float, int]] = []
            for row in query_rows:
                _update_top_k_heap(heap, row["scores"], row["vec_ids"], k)
            scores, negated_ids = zip(*sorted(heap, reverse=True), strict=True)
            yield {
                "query_id": query_id,
                "vec_ids": [-x for x in negated_ids],
                "scores": scores,
            }

    rows = iter_merged_rows()
    while batch := list(islice(rows, _LISTS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(batch)


def _update_top_k_heap(
    heap: list[tuple[float, int]], scores: list[float], vec_ids: list[int], k: int
) -> None:
    """Merge candidates into a min-heap of the top ``k``. Candidates must be sorted best first."""
    for score, vec_id in zip(scores, vec_ids, strict=True):
        entry = score, -vec_id
        if len(heap) < k:
            heapq.heappush(heap, entry)
        elif heapq.heappushpop(heap, entry) is entry:
            return
