"""A BM25 inverted index, searched by block-max WAND (Ding and Suel, 2011).

Scores are normalized by each item's score against its own text, so one threshold suits short and
long items. Queries are processed as a batch, so cursor updates are vectorized.
"""

from typing import NamedTuple

import numpy as np

from goingconcern.llm.arrays import (
    segment_ids,
    concat_ranges,
    find_runs,
    stable_argsort,
)

_K1, _B = 1.2, 0.75
# Upper bounds are compared with a tolerance so that rounding errors never prune a hit.
_SCORE_TOLERANCE = 1e-6


class Hits(NamedTuple):
    """Search results as parallel arrays of query ID, item ID and normalized score."""

    query: np.ndarray
    item: np.ndarray
    score: np.ndarray


def term_weights(
    term_freq: np.ndarray,
    relative_length: np.ndarray,
    doc_freq: np.ndarray,
    num_items: int,
) -> np.ndarray:
    """Compute BM25 weights from term frequency, relative item length and document frequency."""
    idf = np.log1p((num_items - doc_freq + 0.5) / (doc_freq + 0.5))
    return (
        idf
        * term_freq
        * (_K1 + 1)
        / (term_freq + _K1 * (1 - _B + _B * relative_length))
    )


class Bm25Index:
    """Posting lists sorted by item and split into blocks that span ``block_items`` item IDs."""

    def __init__(
        self,
        term: np.ndarray,
        item: np.ndarray,
        weight: np.ndarray,
        block_items: int = 32,
    ):
        """Build the index from distinct postings. Term IDs must be contiguous from 0."""
        order = np.lexsort((item, term))
        term, self._item = term[order], item[order]
        self._impact = (weight / np.bincount(item, weight)[item])[order]
        self._block_items = block_items
        self._first, self._size = find_runs(term, self._item // block_items)
        self._block_max = np.maximum.reduceat(self._impact, self._first)
        self._list_max = np.maximum.reduceat(self._impact, find_runs(term)[0])
        keys = term[self._first] << 32 | self._item[self._first] // block_items
        self._keys = np.append(keys, np.iinfo(np.int64).max)

    def search(self, query: np.ndarray, term: np.ndarray, threshold: float) -> Hits:
        """Return all hits scoring at least ``threshold``, given each query's distinct terms."""
        hits = [Hits(query[:0], query[:0], np.zeros(0))]
        cursor = np.searchsorted(self._keys, np.arange(len(self._list_max)) << 32)[term]
        num_blocks = int(self._item.max(initial=0)) // self._block_items + 1
        while len(query):
            order = stable_argsort(
                query * num_blocks + (self._keys[cursor] & 0xFFFFFFFF)
            )
            query, cursor = query[order], cursor[order]
            term = self._keys[cursor] >> 32
            block = self._keys[cursor] & 0xFFFFFFFF
            pivot = self._pivots(query, term, block, threshold)
            active = pivot >= 0
            query = query[active]
            cursor = cursor[active]
            term = term[active]
            pivot = pivot[active]

            target = term << 32 | pivot
            lagging = np.flatnonzero(self._keys[cursor] < target)
            cursor[lagging] = np.searchsorted(self._keys, target[lagging])
            aligned = np.flatnonzero(self._keys[cursor] == target)
            block_bound = np.bincount(query[aligned], self._block_max[cursor[aligned]])
            to_score = aligned[
                block_bound[query[aligned]] >= threshold - _SCORE_TOLERANCE
            ]
            hits.append(
                self._score(
                    query[to_score], cursor[to_score], pivot[to_score], threshold
                )
            )

            cursor[aligned] += 1
            has_next = self._keys[cursor] >> 32 == term
            query, cursor = query[has_next], cursor[has_next]
        return Hits(*map(np.concatenate, zip(*hits, strict=True)))

    def _pivots(
        self, query: np.ndarray, term: np.ndarray, block: np.ndarray, threshold: float
    ) -> np.ndarray:
        """Return the pivot block of each cursor's query, or -1 if it has none.

        The pivot is the first block where the cumulative posting list maxima reach ``threshold``.
        """
        starts, sizes = find_runs(query)
        cum_bound = np.append(0, np.cumsum(self._list_max[term]))
        pivot_idx = (
            np.searchsorted(cum_bound, cum_bound[starts] + threshold - _SCORE_TOLERANCE)
            - 1
        )
        pivot = block.take(np.maximum(pivot_idx, starts), mode="clip")
        return np.repeat(np.where(pivot_idx < starts + sizes, pivot, -1), sizes)

    def _score(
        self, query: np.ndarray, cursor: np.ndarray, block: np.ndarray, threshold: float
    ) -> Hits:
        """Score each query's current block and return the items that reach ``threshold``."""
        starts, sizes = find_runs(query)
        postings = concat_ranges(self._first[cursor], self._size[cursor])
        row_start = (segment_ids(sizes) - block) * self._block_items
        flat_idx = np.repeat(row_start, self._size[cursor]) + self._item[postings]
        scores = np.bincount(flat_idx, self._impact[postings])
        hit_idx = np.flatnonzero((scores >= threshold) & (scores > 0))
        row, offset = np.divmod(hit_idx, self._block_items)
        item = block[starts[row]] * self._block_items + offset
        return Hits(query[starts[row]], item, scores[hit_idx])
