"""Discretise training vectors into blocks of bin indices, one byte per row and feature."""

import math
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from goingconcern.learning.families import VECTOR_COLUMN
from goingconcern.learning.features import TrainingSet
from goingconcern.session import distribute_package

# About 50,000 rows per block, so the working arrays fit in a core's CPU cache.
_BATCHES_PER_BLOCK = 5

# Blocks are so fast to read that launch overhead would dominate smaller tasks.
_COMPANIES_PER_TASK = 1_000_000


class Block(NamedTuple):
    """A batch of rows: ``bins`` by feature, ``labels`` (1 if bankrupt, else -1) and current margins."""

    bins: np.ndarray
    labels: np.ndarray
    margins: np.ndarray | None = None

    def take(self, indices: np.ndarray) -> "Block":
        """Return a block containing only the rows at ``indices``."""
        margins = None if self.margins is None else self.margins[indices]
        return Block(self.bins.take(indices, axis=1), self.labels[indices], margins)


def binned(
    data: TrainingSet, bins: int, seed: int
) -> tuple[list[np.ndarray], RDD[Block]]:
    """Split each feature into about ``bins`` bins; return the edges and all rows as cached blocks.

    The edges match MLlib's candidate split thresholds and are likewise computed from a sample of
    about ``bins`` squared rows. A value equal to an edge falls in the lower bin.
    """
    distribute_package(data.vectors.sparkSession)
    values = vector_to_array(VECTOR_COLUMN).alias("values")
    fraction = min(max(bins**2, 10_000) / data.companies, 1.0)
    sample = _to_feature_matrix(
        _sample_like_mllib(data.vectors, fraction, seed).select(values).toArrow()
    )
    edges = [
        _compute_bin_edges(
            feature_values, fraction * data.companies, min(bins, data.companies)
        )
        for feature_values in sample
    ]
    blocks = (
        data.vectors.select("bankrupt", values)
        .mapInArrow(partial(_pack_blocks, edges), "bins binary, labels binary")
        .repartition(math.ceil(data.companies / _COMPANIES_PER_TASK))
        .rdd.map(_unpack_block)
    )
    blocks.persist(StorageLevel.MEMORY_AND_DISK).count()
    return edges, blocks


def _sample_like_mllib(vectors: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Sample the same rows as MLlib's trees for this seed; PySpark's samplers select other rows."""
    spark = vectors.sparkSession
    rng = getattr(spark._jvm, "org.apache.spark.util.random.XORShiftRandom")(seed)
    jdf = vectors.select(VECTOR_COLUMN)._jdf
    sampled_rdd = jdf.javaRDD().sample(False, fraction, rng.nextInt())
    return DataFrame(
        jdf.sparkSession().createDataFrame(sampled_rdd, jdf.schema()), spark
    )


def _to_feature_matrix(rows: pa.Table) -> np.ndarray:
    return rows["values"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1).T


def _compute_bin_edges(
    sample: np.ndarray, expected_size: float, bins: int
) -> np.ndarray:
    """Select bin edges from the midpoints between adjacent distinct values.

    The number of zeros is inferred as ``expected_size`` minus the number of non-zero values.
    """
    values, counts = np.unique(sample[sample != 0], return_counts=True)
    if (zero_count := expected_size - counts.sum()) > 100 * np.finfo(
        float
    ).eps * counts.sum():
        index = np.searchsorted(values, 0)
        values = np.insert(values, index, 0)
        counts = np.insert(counts.astype(float), index, zero_count)
    midpoints = (values[:-1] + values[1:]) / 2
    if len(midpoints) < bins:
        return midpoints
    target_count = bin_size = expected_size / bins
    edge_indices = []
    cumulative_counts = np.cumsum(counts).tolist()
    for index in range(len(midpoints)):
        if abs(cumulative_counts[index] - target_count) < abs(
            cumulative_counts[index + 1] - target_count
        ):
            edge_indices.append(index)
            target_count += bin_size
    return midpoints[edge_indices]


def _pack_blocks(
    edges: Sequence[np.ndarray], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    while block_batches := list(islice(batches, _BATCHES_PER_BLOCK)):
        rows = pa.Table.from_batches(block_batches)
        bins = np.array(
            list(map(np.searchsorted, edges, _to_feature_matrix(rows))), np.uint8
        )
        labels = (2 * rows["bankrupt"].to_numpy() - 1).astype(np.int8)
        yield pa.record_batch({"bins": [bins.tobytes()], "labels": [labels.tobytes()]})


def _unpack_block(row: Row) -> Block:
    labels = np.frombuffer(row.labels, np.int8)
    return Block(np.frombuffer(row.bins, np.uint8).reshape(-1, len(labels)), labels)
