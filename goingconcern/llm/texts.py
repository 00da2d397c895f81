"""Represent a batch of texts as flat arrays of bytes or word hashes."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from goingconcern.llm.arrays import (
    GOLDEN_RATIO_64,
    segment_offsets,
    combine_hashes,
    mix64,
    concat_ranges,
    slices_by_size,
)

# Bytes of text to process at a time when the intermediate arrays should fit in the CPU cache.
CACHED_BYTES = 1 << 18

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def text_slices(texts: pa.Array, target_bytes: int = CACHED_BYTES) -> Iterator[slice]:
    """Return consecutive slices of about ``target_bytes`` each, without splitting any text."""
    return slices_by_size(pc.binary_length(texts).to_numpy() + 1, target_bytes)


def read_uint64_windows(data: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset, zero-padding past the end."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


@dataclass(frozen=True)
class Bytes:
    """Texts concatenated in one buffer: text ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Bytes":
        """Create a view of a string or binary array, which must not contain nulls."""
        texts = texts.cast(pa.large_binary())
        _, offsets, data = texts.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    def to_arrow(self) -> pa.Array:
        """Convert the texts to an Arrow binary array."""
        buffers = [None, pa.py_buffer(self.bounds), pa.py_buffer(self.data)]
        texts = pa.Array.from_buffers(pa.large_binary(), len(self.bounds) - 1, buffers)
        return texts.cast(pa.binary())

    def grams(self, length: int) -> np.ndarray:
        """Return a fast hash of every n-gram of ``length`` bytes in the buffer."""
        limbs = read_uint64_windows(self.data) & _LOW_BYTE_MASKS[min(length, 8)]
        limbs ^= limbs >> 29
        hashes = np.zeros(max(len(limbs) - length + 1, 0), np.uint64)
        for offset in (*range(0, length - 8, 8), max(length - 8, 0)):
            hashes += limbs[offset : offset + len(hashes)]
            hashes *= GOLDEN_RATIO_64
        return hashes.view(np.int64)

    def extent(
        self, text_idx: np.ndarray, start: np.ndarray, stop: np.ndarray
    ) -> tuple:
        """Convert buffer ranges to byte offsets relative to the start of each text."""
        return start - self.bounds[text_idx], stop - self.bounds[text_idx]


@dataclass(frozen=True)
class Words:
    """Tokenized texts: the word hashes of text ``i`` are ``hashes[bounds[i]:bounds[i + 1]]``."""

    source: Bytes
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Tokenize on ASCII whitespace, without normalization."""
        source = Bytes.of(texts)
        return cls._marked(source, (source.data != 32) & (source.data - 9 > 4))

    @classmethod
    def folded(cls, texts: pa.Array) -> "Words":
        """Lowercase the texts and tokenize on whitespace and punctuation."""
        source = Bytes.of(pc.utf8_lower(texts))
        data = source.data
        in_word = (data - ord("a") < 26) | (data - ord("0") < 10) | (data > 127)
        # In UTF-8, Latin-1 punctuation begins with C2, General Punctuation with E2 80, CJK with E3 80.
        latin = np.flatnonzero(data == 0xC2)
        three_byte = np.flatnonzero((data[:-1] - 0xE2 < 2) & (data[1:] == 0x80))
        in_word[
            np.concatenate(
                (latin, latin + 1, three_byte, three_byte + 1, three_byte + 2)
            )
        ] = False
        return cls._marked(source, in_word)

    @classmethod
    def _marked(cls, source: Bytes, in_word: np.ndarray) -> "Words":
        continues_word = np.zeros(len(in_word) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[source.bounds] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        hashes = _hash_byte_ranges(source.data, starts, ends - starts)
        return cls(source, starts, ends, hashes, np.searchsorted(starts, source.bounds))

    def grams(self, length: int) -> np.ndarray:
        """Return a 64-bit hash of every n-gram of ``length`` words in the flat array."""
        return ngram_hashes(self.hashes, length)

    def extent(
        self, text_idx: np.ndarray, start: np.ndarray, stop: np.ndarray
    ) -> tuple:
        """Convert word ranges to byte offsets relative to the start of each text."""
        return self.source.extent(text_idx, self.starts[start], self.ends[stop - 1])


def ngram_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash every window of ``length`` consecutive hashes using recursive doubling."""
    if length == 1:
        return hashes
    if length % 2:
        return combine_hashes(
            ngram_hashes(hashes, length - 1)[:-1], hashes[length - 1 :]
        )
    half_hashes = ngram_hashes(hashes, length // 2)
    return combine_hashes(half_hashes[: -(length // 2)], half_hashes[length // 2 :])


def window_starts(bounds: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start of each ``length``-token window within a text, and the count per text."""
    counts = np.maximum(np.diff(bounds) - length + 1, 0)
    return concat_ranges(bounds[:-1], counts), counts


def _hash_byte_ranges(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    limbs = read_uint64_windows(data)
    hashes = mix64(limbs[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]) + lengths
    long_idx = np.flatnonzero(lengths > 8)
    counts = (lengths[long_idx] - 1) // 8
    offsets = 8 * concat_ranges(np.ones_like(counts), counts)
    limb_sizes = np.minimum(np.repeat(lengths[long_idx], counts) - offsets, 8)
    tails = (
        limbs[np.repeat(starts[long_idx], counts) + offsets]
        & _LOW_BYTE_MASKS[limb_sizes]
    )
    hashes[long_idx] += np.add.reduceat(
        combine_hashes(mix64(tails), offsets), segment_offsets(counts)[:-1]
    )
    return hashes
