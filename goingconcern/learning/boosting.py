"""Fit gradient-boosted trees on large datasets and return them as a standard MLlib model.

``GBTClassifier`` caches several objects per row, plus new ones for each tree. This module grows the
same trees from byte blocks shared by all fits on a training set. Each tree level is one Spark job,
whose tasks aggregate residuals into histograms by node, feature and bin.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any, NamedTuple

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.sql import SparkSession

from goingconcern.learning.binning import Block, binned
from goingconcern.learning.features import TrainingSet
from goingconcern.session import new_scratch_folder, create_local_df
from goingconcern.sources.folders import Folder, escape_glob

# Every job reapplies the trees added since the last cache; cache the margins after this many.
_TREES_PER_CACHE = 7

# A node's histogram takes about 5 KB per feature and task. Above the driver limit, histograms are
# merged in a shuffle first.
_NODES_PER_JOB = 32
_SUMS_TO_DRIVER = 128

_NODE_SCHEMA = (
    "treeID int, nodeData struct<id: int, prediction: double, impurity: double, "
    "impurityStats: array<double>, rawCount: bigint, gain: double, leftChild: int, "
    "rightChild: int, split: struct<featureIndex: int, "
    "leftCategoriesOrThreshold: array<double>, numCategories: int>>"
)


class Split(NamedTuple):
    """A split rule: rows with a feature bin <= ``last_bin`` go to ``left``, others to ``left + 1``."""

    feature: int
    last_bin: int
    gain: float
    left: int


class Node(NamedTuple):
    """A tree node with its row count, sum of residuals and sum of squared residuals."""

    size: float
    total: float
    squares: float
    split: Split | None = None

    @property
    def mean(self) -> float:
        return self.total / self.size

    @property
    def variance(self) -> float:
        return (self.squares - self.total * self.total / self.size) / self.size


@dataclass(frozen=True)
class Tree:
    """A regression tree's nodes, root first, and its weight in the ensemble."""

    nodes: list[Node]
    weight: float


def fit_boosted_trees(
    data: TrainingSet, settings: GBTClassifier
) -> GBTClassificationModel:
    """Fit the same model as the ``settings`` estimator, up to rounding and ties between splits."""
    edges, blocks = data.derived(binned, settings.getMaxBins(), settings.getSeed())
    bins = 1 + max(map(len, edges))
    trees, latest, cached_rdds = [], (), []
    try:
        for _ in range(settings.getMaxIter()):
            if len(latest) == _TREES_PER_CACHE:
                blocks, latest = blocks.map(partial(_update_margins, latest)), ()
                cached_rdds.append(blocks.persist(StorageLevel.MEMORY_AND_DISK))
            nodes = _grow_tree(blocks, bins, latest, settings)
            trees.append(Tree(nodes, settings.getStepSize() if trees else 1.0))
            latest += (trees[-1],)
            if len(cached_rdds) > 1:
                cached_rdds.pop(0).unpersist()
    finally:
        for rdd in cached_rdds:
            rdd.unpersist()
    return _to_mllib_model(data.vectors.sparkSession, trees, edges, settings)


def _grow_tree(
    blocks: RDD[Block], bins: int, latest: Sequence[Tree], settings: GBTClassifier
) -> list[Node]:
    """Fit one tree to the residuals after adding the ``latest`` trees to the blocks' margins.

    Uses histogram subtraction: only the smaller child of a split is aggregated, and its sibling's
    histogram is derived from the parent's.
    """
    nodes, pending = [Node(0, 0, 0)], []

    def aggregate_histograms(leaves: list[int]) -> np.ndarray:
        block_histograms = blocks.map(
            partial(_build_histograms, latest, nodes, leaves, bins)
        )
        fits_on_driver = len(leaves) * blocks.getNumPartitions() <= _SUMS_TO_DRIVER
        return block_histograms.treeReduce(np.add, depth=1 if fits_on_driver else 3)

    def split_node(number: int, histogram: np.ndarray, remaining_depth: int) -> None:
        if not remaining_depth or abs(nodes[number].variance) < np.finfo(float).eps:
            return
        if best_split := _find_best_split(
            nodes[number], histogram, settings.getMinInstancesPerNode()
        ):
            (*rule, children), left = best_split, len(nodes)
            nodes[number] = nodes[number]._replace(split=Split(*rule, left))
            nodes.extend(children)
            if remaining_depth > 1:
                smaller, larger = sorted(
                    (left, left + 1), key=lambda child: nodes[child].size
                )
                pending.append((smaller, larger, histogram, remaining_depth - 1))

    (root_histogram,) = aggregate_histograms([0])
    nodes[0] = Node(*root_histogram[:, 0].sum(axis=1).tolist())
    split_node(0, root_histogram, settings.getMaxDepth())
    while pending:
        # Process the deepest nodes first to limit the parent histograms held in memory.
        batch = [pending.pop() for _ in pending[:_NODES_PER_JOB]]
        histograms = aggregate_histograms([smaller for smaller, *_ in batch])
        for (smaller, larger, parent_histogram, remaining_depth), histogram in zip(
            batch, histograms, strict=True
        ):
            sibling_histogram = parent_histogram - histogram
            split_node(smaller, histogram, remaining_depth)
            # Zero out rounding errors that the subtraction leaves in empty bins.
            split_node(
                larger, sibling_histogram * (sibling_histogram[0] > 0), remaining_depth
            )
    return nodes


def _assign_leaves(
    nodes: Sequence[Node], bins: np.ndarray, number: int = 0
) -> np.ndarray:
    """Return the index of the leaf each row reaches, starting from node ``number``."""
    if (split := nodes[number].split) is None:
        return np.full(
            () if number else bins.shape[1], number, np.min_scalar_type(len(nodes))
        )
    left = _assign_leaves(nodes, bins, split.left)
    right = _assign_leaves(nodes, bins, split.left + 1)
    # Use a branchless select instead of np.where, which branches on every row.
    return left ^ (left ^ right) * (bins[split.feature] > split.last_bin).view(np.uint8)


def _update_margins(trees: Sequence[Tree], block: Block) -> Block:
    margins = block.margins
    for tree in trees:
        node_values = np.array([node.mean * tree.weight for node in tree.nodes])
        margin_delta = node_values.take(_assign_leaves(tree.nodes, block.bins))
        margins = margin_delta if margins is None else margins + margin_delta
    return block._replace(margins=margins)


def _compute_residuals(block: Block) -> np.ndarray:
    """Return the negative gradient of the logistic loss, or the labels for the first tree."""
    labels = block.labels.astype(float)
    if block.margins is None:
        return labels
    return 4 * labels / (1 + np.exp(2 * labels * block.margins))


def _build_histograms(
    latest: Sequence[Tree],
    nodes: Sequence[Node],
    leaves: list[int],
    bins: int,
    block: Block,
) -> np.ndarray:
    """Compute each leaf's row count, residual sum and squared residual sum by feature and bin."""
    leaf_offsets = np.full(len(nodes), -1)
    leaf_offsets[leaves] = np.arange(len(leaves)) * bins
    row_offsets = leaf_offsets.take(_assign_leaves(nodes, block.bins))
    if len(active_indices := np.flatnonzero(row_offsets >= 0)) < len(row_offsets):
        block = block.take(active_indices)
        row_offsets = row_offsets[active_indices]
    residuals = _compute_residuals(_update_margins(latest, block))
    stat_weights = None, residuals, residuals * residuals
    histograms = np.empty((len(leaves), len(stat_weights), len(block.bins), bins))
    for feature, feature_bins in enumerate(block.bins):
        flat_indices = row_offsets + feature_bins
        for stat_index, weights in enumerate(stat_weights):
            flat_histogram = np.bincount(flat_indices, weights, len(leaves) * bins)
            histograms[:, stat_index, feature] = flat_histogram.reshape(-1, bins)
    return histograms


def _find_best_split(node: Node, histogram: np.ndarray, min_size: int) -> tuple | None:
    """Return the feature, bin, gain and children of the split that reduces variance most.

    Ties go to the first split. Returns None if no valid split has a positive gain.
    """
    cumulative = histogram.cumsum(axis=2)
    child_stats = cumulative, cumulative[:, :, -1:] - cumulative
    left, right = (Node(*stats) for stats in child_stats)
    with np.errstate(divide="ignore", invalid="ignore"):
        gains = node.variance - left.size / node.size * left.variance
        gains -= right.size / node.size * right.variance
    gains[np.minimum(left.size, right.size) < min_size] = 0
    feature, last_bin = divmod(int(gains.argmax()), gains.shape[1])
    if (gain := float(gains[feature, last_bin])) <= 0:
        return None
    return (
        feature,
        last_bin,
        gain,
        [Node(*stats[:, feature, last_bin].tolist()) for stats in child_stats],
    )


def _to_mllib_model(
    spark: SparkSession,
    trees: Sequence[Tree],
    edges: Sequence[np.ndarray],
    settings: GBTClassifier,
) -> GBTClassificationModel:
    """Write the trees in MLlib's model format and load them, the only way to import prebuilt trees."""

    def build_metadata(class_name: str, **fields: Any) -> str:
        header = {
            "class": f"org.apache.spark.ml.{class_name}",
            "sparkVersion": spark.version,
        }
        defaults = {
            "uid": settings.uid,
            "timestamp": 0,
            "paramMap": {},
            "defaultParamMap": {},
        }
        return json.dumps(header | defaults | fields)

    def build_node_row(number: int, node: Node) -> tuple:
        summary = (number, node.mean, node.variance, list(node[:3]), int(node.size))
        if node.split is None:
            return (*summary, -1.0, -1, -1, (-1, [], -1))
        feature, last_bin, gain, left = node.split
        return (
            *summary,
            gain,
            left,
            left + 1,
            (feature, [edges[feature][last_bin]], -1),
        )

    params = {param.name: value for param, value in settings.extractParamMap().items()}
    sizes = {"numFeatures": len(edges), "numTrees": len(trees)}
    model_metadata = build_metadata(
        "classification.GBTClassificationModel", paramMap=params, **sizes
    )
    tree_metadata = build_metadata("regression.DecisionTreeRegressionModel")
    tree_rows = [
        (tree_id, tree_metadata, tree.weight) for tree_id, tree in enumerate(trees)
    ]
    node_rows = [
        (tree_id, build_node_row(*indexed_node))
        for tree_id, tree in enumerate(trees)
        for indexed_node in enumerate(tree.nodes)
    ]
    tables = {
        "treesMetadata": create_local_df(
            spark, tree_rows, "_1 int, _2 string, _3 double"
        ),
        "data": create_local_df(spark, node_rows, _NODE_SCHEMA),
    }
    folder = Folder(spark, new_scratch_folder(spark))
    (folder / "metadata").create_file("part-00000", model_metadata)
    for name, df in tables.items():
        df.coalesce(1).write.parquet((folder / name).path)
    return GBTClassificationModel.load(escape_glob(folder.path))
