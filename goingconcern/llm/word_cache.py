"""Cache tokenization results per distinct word, since a few words make up most of any text."""

import string
from collections.abc import Callable, Iterable, Sequence
from itertools import islice
from typing import Generic, TypeVar

import numpy as np
import pyarrow as pa

from goingconcern.llm.texts import Bytes

T = TypeVar("T")

# Bytes of text per batched cache lookup.
BATCH_BYTES = 8 << 20

_MAX_WORDS = 800_000
_MAX_WORD_BYTES = 48
_WORD_DELIMITERS = b" \n" + string.punctuation.encode()
# UTF-8 lead bytes of all non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)


class WordCache(Generic[T]):
    """A size-bounded cache of per-word ``compute`` results.

    A word begins at a space or line feed, or at punctuation that follows an ASCII letter. Standard
    BPE pre-tokenizer patterns split at these positions regardless of context.
    Text is never split within a run of whitespace, or at a character used in ``special_tokens``.
    """

    def __init__(
        self, compute: Callable[[list[str]], Iterable[T]], special_tokens: Sequence[str]
    ):
        self._compute = compute
        delimiters = set(_WORD_DELIMITERS) - set("".join(special_tokens).encode())
        self._is_mark = bytes(byte in delimiters for byte in range(256))
        # The tokenizer treats whitespace before a special token as trailing whitespace.
        self._soft_leads = [
            *_UNICODE_SPACE_LEAD_BYTES,
            *{token.encode()[0] for token in special_tokens if token},
        ]
        self._known: dict[bytes, T] = {}

    def look_up(self, texts: pa.Array) -> tuple[list[T], np.ndarray, np.ndarray]:
        """Return the distinct words' values, each word's index into them, and per-text word offsets."""
        source = Bytes.of(texts)
        word_offsets = self._cuts(source)
        words = Bytes(source.data, word_offsets).to_arrow().dictionary_encode()
        distinct_words = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        values = list(map(self._known.get, distinct_words))
        cache_misses = [index for index, value in enumerate(values) if value is None]
        if len(self._known) + len(cache_misses) > _MAX_WORDS:
            # Frequent words are cached early, so keep the older half and evict the rest.
            self._known = dict(islice(self._known.items(), _MAX_WORDS // 2))
        computed = self._compute(
            [distinct_words[index].decode() for index in cache_misses]
        )
        for index, value in zip(cache_misses, computed, strict=True):
            values[index] = value
            if len(distinct_words[index]) <= _MAX_WORD_BYTES:
                self._known[distinct_words[index]] = value
        return (
            values,
            words.indices.to_numpy(),
            np.searchsorted(word_offsets, source.bounds),
        )

    def _cuts(self, source: Bytes) -> np.ndarray:
        data = source.data
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[source.bounds] = True
        candidates = np.flatnonzero(
            np.frombuffer(data.tobytes().translate(self._is_mark), bool)
        )
        prev_byte = data.take(candidates - 1)
        next_byte = data.take(candidates + 1, mode="clip")
        next_is_nonspace = (
            (next_byte > 32)
            & ~np.isin(next_byte, self._soft_leads)
            & ~is_boundary[candidates + 1]
        )
        prev_is_nonspace = (prev_byte > 32) & (prev_byte < 128)
        prev_is_letter = (prev_byte | 32) - ord("a") < 26
        is_boundary[
            candidates[
                np.where(
                    data[candidates] <= 32,
                    prev_is_nonspace | next_is_nonspace,
                    prev_is_letter,
                )
            ]
        ] = True
        return np.flatnonzero(is_boundary)
