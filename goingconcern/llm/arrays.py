"""Hashing and run-length helpers for the numpy arrays inside one task."""

from collections.abc import Iterator

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one, so that every output bit depends on every input bit."""
    mixed = values.view(np.uint64) + GOLDEN_RATIO_64
    mixed ^= mixed >> 30
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed.view(np.int64)


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """The hash of one hashed thing followed by another."""
    return mix64(first.view(np.uint64) * GOLDEN_RATIO_64 + second.view(np.uint64))


def segment_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where stretches of these lengths begin when laid end to end, and where the last one ends."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """For stretches laid end to end, the number of the stretch at each position."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All of ``range(start, start + length)``, one after the other."""
    bounds = segment_offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Which rows differ from the row before them."""
    heads = np.zeros(len(columns[0]), bool)
    heads[:1] = True
    for column in columns:
        heads[1:] |= column[1:] != column[:-1]
    return heads


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and lengths of the runs of equal neighbouring rows."""
    starts = np.flatnonzero(run_start_mask(*columns))
    return starts, np.diff(starts, append=len(columns[0]))


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """A stable ``argsort`` of keys from 0 up, several times faster if they fit 31 bits."""
    if keys.max(initial=0) >> 31:
        return np.argsort(keys, kind="stable")
    return np.sort(keys.astype(np.int64) << 32 | np.arange(len(keys))) & 0xFFFFFFFF


def lookup_sorted(
    sorted_keys: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Which of ``keys`` occur in ``sorted_keys``, and the places of those that do."""
    if not len(sorted_keys):
        return np.zeros(len(keys), bool), np.empty(0, np.int64)
    places = np.searchsorted(sorted_keys, keys)
    found = sorted_keys.take(places, mode="clip") == keys
    return found, places[found]


def slices_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive slices whose sizes add up to ``limit`` at most; a larger item stands alone."""
    bounds, start = segment_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1, int(np.searchsorted(bounds, bounds[start] + limit, "right")) - 1
        )
        yield slice(start, stop)
        start = stop
