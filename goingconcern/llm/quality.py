"""A fastText-style quality classifier on averaged subword embeddings (Joulin et al., 2016).

Each text is a bag of hashed words, word bigrams and character n-grams. Their embeddings are
averaged, and a softmax layer maps the average to probabilities of low and high quality. Training
runs SGD on shards of the labelled texts in parallel and averages the weights after each round.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from goingconcern.llm import frames
from goingconcern.llm.arrays import combine_hashes, mix64, segment_ids
from goingconcern.llm.texts import Words, text_slices, window_starts
from goingconcern.session import checkpoint, distribute_package

_LONGEST_NGRAM = 4
_MULTIPLIER = np.uint32(0x9E3779B1)
# Two features have fixed buckets: the end-of-text marker and a consecutively repeated word.
_END_OF_TEXT, _STUTTER = 0, 1
_SLICE_BYTES = 1 << 16
_MODEL_PARTS = 32


@dataclass(frozen=True)
class Training:
    """Training hyperparameters. ``max_documents`` caps the sample of labelled documents.

    In each round, every shard of about ``shard_documents`` documents runs ``steps`` SGD steps,
    rounded up to whole epochs.
    """

    max_documents: int = 16_000
    bucket_bits: int = 18
    dimensions: int = 8
    shard_documents: int = 1500
    rounds: int = 2
    steps: int = 4500
    learning_rate: float = 4.0
    seed: int = 0


@dataclass(frozen=True)
class QualityModel:
    """Model weights: one embedding per feature bucket, followed by the two softmax layer rows."""

    vectors: np.ndarray

    @property
    def embeddings(self) -> np.ndarray:
        return self.vectors[:-2]

    @property
    def output(self) -> np.ndarray:
        return self.vectors[-2:]

    def score(
        self, docs: DataFrame, threshold: float = 0.3, *, text_col: str = "text"
    ) -> DataFrame:
        """Add ``score`` (probability of high quality) and ``predicted`` (1 if ``score >= threshold``).

        The score depends only on the full text, so duplicates get the same score. Null and empty
        texts are scored on the end-of-text feature alone. No shuffle is required.
        """
        distribute_package(docs.sparkSession)
        # Averaging and the output layer are both linear, so each embedding is projected only once.
        projected = self.embeddings @ (self.output[1] - self.output[0])
        margins_bc = docs.sparkSession.sparkContext.broadcast(projected)

        def predict_proba(texts: pa.Array) -> pa.Array:
            logits = np.zeros(len(texts))
            for chunk in text_slices(texts, _SLICE_BYTES):
                logits[chunk] = _mean_margins(texts[chunk], margins_bc.value)
            return pa.array((1 + np.tanh(logits / 2)) / 2)

        score = F.arrow_udf(predict_proba, "double")(frames.text_column(docs, text_col))
        output_cols = {"score": score, "predicted": (score >= threshold).cast("int")}
        return docs.select(frames.merge_columns(docs, output_cols))


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    config: Training = Training(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> QualityModel:
    """Fit a binary classifier to the 0/1 ``labels``, on a sample of documents chosen by id hash.

    Null ids and other label values are ignored. For duplicate ids, the labels are averaged and the
    lexicographically smallest text is used. With no labelled documents, every score is 0.5. The
    model is independent of the input partitioning.
    """
    spark = docs.sparkSession
    distribute_package(spark)
    label = frames.column(labels, label_col).cast("double")
    targets = (
        labels.select(
            frames.id_column(labels, id_col).alias("doc_id"), label.alias("label")
        )
        .filter(F.col("doc_id").isNotNull() & F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("label").alias("target"))
        .orderBy(F.xxhash64("doc_id", F.lit(config.seed)), "doc_id")
        .limit(config.max_documents)
    )
    texts = docs.select(
        frames.id_column(docs, id_col).alias("doc_id"),
        frames.text_column(docs, text_col).alias("text"),
    )
    examples = checkpoint(
        texts.join(F.broadcast(targets), "doc_id")
        .groupBy("doc_id", "target")
        .agg(F.min("text").alias("text"))
    )
    num_shards = max(math.ceil(examples.count() / config.shard_documents), 1)
    sharded = examples.withColumn(
        "shard", F.pmod(F.xxhash64("doc_id"), num_shards).cast("int")
    )
    shards = sharded.repartitionById(num_shards, "shard").groupBy("shard")
    shape = (2**config.bucket_bits + 2, config.dimensions)
    weights = (
        np.random.default_rng(config.seed).uniform(-1, 1, shape) / config.dimensions
    )
    model = QualityModel(weights.astype(np.float32))
    model.output[:] = 0
    for round_idx in range(config.rounds):
        model = _train_shards(shards, model, config, round_idx)
    return model


def features(
    texts: pa.Array, bucket_bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the text index and hash bucket of every occurrence, one feature type at a time."""
    yield np.arange(len(texts)), np.full(len(texts), _END_OF_TEXT)

    words = Words.of(texts)
    bucket_mask = 2**bucket_bits - 1
    yield segment_ids(np.diff(words.bounds)), mix64(words.hashes) & bucket_mask
    starts, counts = window_starts(words.bounds, 2)
    first = words.hashes[starts]
    second = words.hashes[starts + 1]
    yield segment_ids(counts), np.where(
        first == second, _STUTTER, combine_hashes(first, second) & bucket_mask
    )

    # Whitespace marks word boundaries, so an n-gram may start or end with it.
    padded = [f" {text} " for text in texts.to_pylist()]
    code_points = np.maximum(
        np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32), 32
    )
    text_indices = segment_ids(np.array(list(map(len, padded))))
    is_non_space = code_points > 32
    hashes = code_points * _MULTIPLIER
    for length in range(2, _LONGEST_NGRAM + 1):
        hashes = (
            (hashes ^ hashes >> 15)[:-1] + code_points[length - 1 :]
        ) * _MULTIPLIER
        inner_masks = [
            is_non_space[offset : offset + len(hashes)]
            for offset in range(1, length - 1)
        ]
        ngram_starts = np.flatnonzero(
            np.logical_and.reduce(inner_masks or [is_non_space[:-1] | is_non_space[1:]])
        )
        yield text_indices[ngram_starts], hashes[ngram_starts] >> (32 - bucket_bits)


def _mean_margins(texts: pa.Array, margins: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(texts))
    counts = np.zeros(len(texts))
    for text_indices, buckets in features(texts, len(margins).bit_length() - 1):
        sums += np.bincount(text_indices, margins.take(buckets), len(texts))
        counts += np.diff(np.searchsorted(text_indices, np.arange(len(texts) + 1)))
    return sums / counts


def _iter_feature_bags(
    texts: pa.Array, bucket_bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each text's distinct feature buckets and their relative frequencies."""
    for chunk in text_slices(texts, _SLICE_BYTES):
        packed_keys = [
            text_indices << 32 | buckets
            for text_indices, buckets in features(texts[chunk], bucket_bits)
        ]
        keys, counts = np.unique(np.concatenate(packed_keys), return_counts=True)
        boundaries = np.flatnonzero(np.diff(keys >> 32)) + 1
        for text_keys, text_counts in zip(
            np.split(keys, boundaries), np.split(counts, boundaries), strict=True
        ):
            yield text_keys.astype(np.int32), (text_counts / text_counts.sum()).astype(
                np.float32
            )


def _train_shards(
    shards: GroupedData, model: QualityModel, config: Training, round_idx: int
) -> QualityModel:
    weights_bc = shards.session.sparkContext.broadcast(model.vectors)

    def train_shard(shard: pa.Table) -> pa.Table:
        local_model = QualityModel(weights_bc.value.copy())
        _run_sgd(local_model, shard.sort_by("doc_id"), config, round_idx)
        parts = [
            part.tobytes() for part in np.array_split(local_model.vectors, _MODEL_PARTS)
        ]
        shard_ids = pa.repeat(shard["shard"][0], _MODEL_PARTS)
        return pa.table(
            {"shard": shard_ids, "part": range(_MODEL_PARTS), "vectors": parts}
        )

    trained_parts = shards.applyInArrow(
        train_shard, "shard int, part long, vectors binary"
    )
    averaged_parts = (
        trained_parts.groupBy("part")
        .applyInArrow(_average_weights, "part long, vectors binary")
        .collect()
    )
    weights_bc.destroy()
    weights = np.frombuffer(
        b"".join(row.vectors for row in sorted(averaged_parts)), np.float32
    )
    return (
        QualityModel(weights.reshape(model.vectors.shape)) if averaged_parts else model
    )


def _average_weights(copies: pa.Table) -> pa.Table:
    """Average one part of the model across shards, summing in shard order for determinism."""
    weights = copies.sort_by("shard")["vectors"]
    mean = sum(np.frombuffer(copy.as_buffer(), np.float32) for copy in weights) / len(
        copies
    )
    return pa.table({"part": copies["part"][:1], "vectors": [mean.tobytes()]})


def _run_sgd(
    model: QualityModel, shard: pa.Table, config: Training, round_idx: int
) -> None:
    """Run per-document SGD in place, with a learning rate that decays to zero over all rounds."""
    bags = list(_iter_feature_bags(shard["text"].combine_chunks(), config.bucket_bits))
    targets = shard["target"].to_numpy()
    target_probs = np.column_stack((1 - targets, targets)).astype(np.float32)
    rng = np.random.default_rng((config.seed, round_idx))
    epochs = math.ceil(config.steps / len(bags))
    doc_order = np.concatenate([rng.permutation(len(bags)) for _ in range(epochs)])
    progress = (round_idx + np.arange(len(doc_order)) / len(doc_order)) / config.rounds
    embeddings = model.embeddings
    output = model.output
    for doc_idx, lr in zip(
        doc_order, (config.learning_rate * (1 - progress)).tolist(), strict=True
    ):
        buckets, frequencies = bags[doc_idx]
        vectors = embeddings.take(buckets, axis=0)
        hidden = frequencies @ vectors
        logits = output @ hidden
        exp_logits = np.exp(logits - logits.max())
        scaled_error = lr * (target_probs[doc_idx] - exp_logits / exp_logits.sum())
        embeddings[buckets] = vectors + np.outer(frequencies, scaled_error @ output)
        output += np.outer(scaled_error, hidden)
