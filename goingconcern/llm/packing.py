"""Pack documents into variable-length training sequences using best-fit-decreasing bin packing.

Each piece goes into the open sequence where it leaves the least free space. If none fits, a new
sequence is opened at the size with the lowest cost per token that can hold the piece. Finally, each
sequence is shrunk to the cheapest size that holds its contents (Crainic et al., 2011).
"""

import math
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Mapping, Sequence
from types import MappingProxyType

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goingconcern.llm import frames
from goingconcern.session import distribute_package

# Cost by sequence length: a fixed overhead, a per-token term and a quadratic attention term.
SEQUENCE_COSTS = MappingProxyType(
    {size: 96 + size + size**2 / 32_768 for size in (512, 1024, 2048, 4096, 8192)}
)

_PLACEMENT_COLUMNS = (
    "piece",
    "token_start",
    "n_tokens",
    "sequence_id",
    "capacity",
    "position",
)


def pack_sequences(
    docs: DataFrame,
    costs: Mapping[int, float] = SEQUENCE_COSTS,
    *,
    id_col: str = "doc_id",
    length_col: str = "n_tokens",
    end_tokens: int = 1,
    group_pieces: int = 20_000,
) -> DataFrame:
    """Pack all tokens of every row into sequences of the lengths listed in ``costs``.

    A document is split only if it exceeds the maximum sequence length, into full-length pieces and
    a remainder. The output has one row per ``piece``, with ``id_col``, its ``token_start`` in the
    document, its ``n_tokens``, and its ``position`` in sequence ``sequence_id`` of length
    ``capacity``. Other input columns are ignored.

    ``end_tokens`` is added to each document's length. Null and negative lengths count as 0, and
    empty pieces are still assigned a position. Duplicate rows and null ids are packed like any
    other row; ties in length go to the smaller id. Pieces are hash-partitioned into groups of about
    ``group_pieces``, each of which leaves roughly one sequence partially filled.
    """
    costs = dict(costs)
    if min(costs, default=0) < 1:
        raise ValueError("Permit at least one sequence length, and only positive ones")
    distribute_package(docs.sparkSession)
    max_length = max(costs)
    length = (
        F.greatest(frames.column(docs, length_col).cast("long"), F.lit(0)) + end_tokens
    )
    doc_lengths = frames.materialize(
        docs.groupBy(
            frames.id_column(docs, id_col).alias("doc_id"), length.alias("length")
        )
        .agg(F.count("*").alias("copies"))
        .withColumn(
            "pieces", F.greatest(F.ceil(F.col("length") / max_length), F.lit(1))
        )
    )
    num_pieces = frames.total(doc_lengths, F.col("copies") * F.col("pieces"))
    num_groups = max(math.ceil(num_pieces / group_pieces), 1)
    token_start = F.col("piece") * max_length
    pieces = _explode_pieces(doc_lengths, group_pieces).select(
        F.pmod(F.xxhash64("doc_id", "length", "number"), num_groups).alias("group"),
        "doc_id",
        "piece",
        token_start.alias("token_start"),
        F.least(F.col("length") - token_start, F.lit(max_length)).alias("n_tokens"),
    )

    def pack_group(group: pa.Table) -> pa.Table:
        sort_keys = [
            ("n_tokens", "descending"),
            ("doc_id", "ascending"),
            ("piece", "ascending"),
        ]
        group = group.sort_by(sort_keys)
        bin_ids, positions, capacities = best_fit(group["n_tokens"].to_pylist(), costs)
        placements = (
            bin_ids * num_groups + group["group"][0].as_py(),
            capacities[bin_ids],
            positions,
        )
        return pa.table(
            [*group.drop_columns("group").columns, *placements],
            ["doc_id", *_PLACEMENT_COLUMNS],
        )

    schema = ", ".join(f"{name} long" for name in ("doc_id", *_PLACEMENT_COLUMNS))
    return (
        pieces.groupBy("group")
        .applyInArrow(pack_group, schema)
        .withColumnRenamed("doc_id", id_col)
    )


def best_fit(
    lengths: Sequence[int], costs: Mapping[int, float]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pack items in order, returning each item's bin and position and each bin's final capacity."""
    by_unit_cost = sorted(costs, key=lambda size: (costs[size] / size, -size))
    by_cost = sorted(costs, key=lambda size: (costs[size], size))
    free_spaces: list[int] = []
    bins_by_free_space: defaultdict[int, list[int]] = defaultdict(list)
    loads, bin_ids, positions = [], [], []
    for length in lengths:
        best_idx = bisect_left(free_spaces, length)
        if best_idx < len(free_spaces):
            free_space = free_spaces[best_idx]
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                del free_spaces[best_idx]
        else:
            free_space = next(size for size in by_unit_cost if size >= length)
            bin_id = len(loads)
            loads.append(0)
        bin_ids.append(bin_id)
        positions.append(loads[bin_id])
        loads[bin_id] += length
        if not bins_by_free_space[free_space - length]:
            insort(free_spaces, free_space - length)
        bins_by_free_space[free_space - length].append(bin_id)
    capacities = [next(size for size in by_cost if size >= load) for load in loads]
    return (
        np.array(bin_ids, np.int64),
        np.array(positions, np.int64),
        np.array(capacities, np.int64),
    )


def _explode_pieces(doc_lengths: DataFrame, batch_size: int) -> DataFrame:
    """Emit one numbered row per piece of each document copy.

    Exploding in batches spreads a heavily duplicated row across many tasks.
    """
    last_index = F.col("copies") * F.col("pieces") - 1
    batch_indices = F.sequence(
        "first", F.least(F.col("first") + batch_size - 1, last_index)
    )
    return (
        doc_lengths.withColumn(
            "first", F.explode(F.sequence(F.lit(0), last_index, F.lit(batch_size)))
        )
        .repartition("doc_id", "length", "first")
        .withColumn("number", F.explode(batch_indices))
        .withColumn("piece", F.col("number") % F.col("pieces"))
    )
