"""Task-local weighted MinHash utilities: shingle weights, signatures and similarity."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from goingconcern.llm.arrays import (
    segment_offsets,
    combine_hashes,
    mix64,
    concat_ranges,
)
from goingconcern.llm.texts import Words, ngram_hashes, text_slices

_SHINGLE_BATCH_SIZE = 256


def count_shingles(
    texts: pa.Array, shingle_size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each text's sorted, distinct word shingle hashes and their frequencies.

    A text with fewer than ``shingle_size`` words is a single shingle, and a blank text has none.
    """
    for chunk in text_slices(texts):
        words = Words.of(texts[chunk])
        ngrams = words.grams(shingle_size)
        offsets = words.bounds.tolist()
        for start, stop in zip(offsets, offsets[1:], strict=False):
            if stop - start >= shingle_size:
                shingles = ngrams[start : stop - shingle_size + 1]
            else:
                shingles = ngram_hashes(words.hashes[start:stop], max(stop - start, 1))
            yield np.unique(shingles, return_counts=True)


def inverse_document_frequency(doc_freqs: np.ndarray, n_docs: int) -> np.ndarray:
    """Compute shingle IDF from document frequencies, damped by a second logarithm.

    A cluster of near-duplicates lowers the IDF of its shared text, which gives more weight to each
    member's edits. Without damping, the largest clusters would go undetected.
    """
    return 1 + np.log1p(np.log(n_docs / doc_freqs))


def compute_signature(
    shingles: np.ndarray, weights: np.ndarray, n_samples: int
) -> np.ndarray:
    """Compute a non-empty set's signature by improved consistent weighted sampling (Ioffe, 2010).

    Each sample is a hash of one shingle and a quantized level of its weight. The probability that
    two sets collide on a sample equals their weighted Jaccard similarity.
    """
    seeds = mix64(np.arange(3 * n_samples)).reshape(3, n_samples, 1)
    min_cost = np.full(n_samples, np.inf, np.float32)
    signature = np.zeros(n_samples, np.int64)
    for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
        chunk = slice(start, start + _SHINGLE_BATCH_SIZE)
        random_bits = mix64(seeds ^ shingles[chunk]).view(np.uint32)
        uniform = ((random_bits >> 9).view(np.int32).astype(np.float32) + 0.5) / (
            1 << 23
        )
        step, scale = -np.log(uniform[:2, :, ::2] * uniform[:2, :, 1::2])
        shift = uniform[2, :, ::2]
        level = np.floor(np.log(weights[chunk], dtype=np.float32) / step + shift)
        cost = np.log(scale) - step * (level - shift + 1)
        best = cost.argmin(axis=1)
        improved = np.flatnonzero(cost[np.arange(n_samples), best] < min_cost)
        min_cost[improved] = cost[improved, best[improved]]
        signature[improved] = combine_hashes(
            shingles[chunk][best[improved]],
            level[improved, best[improved]].astype(np.int64),
        )
    return signature


def compute_band_keys(signature: np.ndarray, n_bands: int) -> np.ndarray:
    """Return one hash key per LSH band of a signature, seeded with the band index."""
    keys = np.arange(n_bands)
    for row in signature.reshape(-1, n_bands):
        keys = combine_hashes(keys, row)
    return keys


@dataclass(frozen=True)
class WeightedSets:
    """Weighted shingle sets in CSR layout. ``totals`` also includes shingles unique to each set."""

    shingles: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray
    totals: np.ndarray

    def __getitem__(self, row: int) -> tuple[np.ndarray, np.ndarray]:
        row_slice = slice(self.bounds[row], self.bounds[row + 1])
        return self.shingles[row_slice], self.weights[row_slice]

    def overlaps(self, row: int, other_rows: np.ndarray) -> np.ndarray:
        """Return the weighted intersection (sum of minimum weights) of ``row`` with each of ``other_rows``."""
        shingles, weights = self[row]
        sizes = self.bounds[other_rows + 1] - self.bounds[other_rows]
        other_indices = concat_ranges(self.bounds[other_rows], sizes)
        positions = np.searchsorted(shingles, self.shingles[other_indices]).clip(
            max=len(shingles) - 1
        )
        min_weights = np.minimum(weights[positions], self.weights[other_indices])
        shared_weights = min_weights * (
            shingles[positions] == self.shingles[other_indices]
        )
        return np.add.reduceat(
            shared_weights, segment_offsets(sizes)[:-1], dtype=np.float64
        )


def weighted_jaccard(
    overlap: np.ndarray, total: np.ndarray, other_total: np.ndarray
) -> np.ndarray:
    """Compute weighted Jaccard similarity: the sum of minimum weights over the sum of maximum weights."""
    return overlap / (total + other_total - overlap)
