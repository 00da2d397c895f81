"""Count BPE tokens without materializing them.

A word's symbols are stored in a linked list, and mergeable adjacent pairs in a min-heap ordered by
rank. Each merge removes one symbol, so the token count is the initial length minus the merge count.
"""

import json
import re
from collections.abc import Sequence
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from goingconcern.llm import frames
from goingconcern.llm.arrays import segment_offsets
from goingconcern.llm.files import read_text
from goingconcern.llm.texts import text_slices
from goingconcern.llm.word_cache import BATCH_BYTES, WordCache
from goingconcern.session import distribute_package

# Byte-level vocabularies map space and non-printable bytes to code points starting at U+0100.
_UNICODE_TO_BYTE = dict(
    enumerate((b for b in range(256) if b == 32 or not chr(b).isprintable()), 256)
)


def count_tokens(
    docs: DataFrame, tokenizer_path: str, *, text_col: str = "text"
) -> DataFrame:
    """Add ``n_tokens``, each text's untruncated token count under a byte-level BPE ``tokenizer.json``.

    BOS and EOS tokens are not added. A special token that appears in the text counts as one token.
    Null or empty texts have zero tokens, and duplicate rows are counted independently. No shuffle
    is required. The tokenizer is broadcast, so executors do not need access to its file.
    """
    spark = docs.sparkSession
    distribute_package(spark)
    definition = read_text(tokenizer_path)
    _require_byte_level(json.loads(definition))
    broadcast_definition = spark.sparkContext.broadcast(definition)

    def count_batch(texts: pa.Array) -> pa.Array:
        counter = _get_cached_counter(broadcast_definition.value)
        counts = np.zeros(len(texts), np.int64)
        for chunk in text_slices(texts, BATCH_BYTES):
            counts[chunk] = counter.count(texts[chunk])
        return pa.array(counts)

    n_tokens = F.arrow_udf(count_batch, "long")(frames.text_column(docs, text_col))
    return docs.select(frames.merge_columns(docs, {"n_tokens": n_tokens}))


class BpeMerges:
    """Ranked BPE merge rules. Symbols have integer ids, and a single byte's id is its value."""

    def __init__(self, pairs: Sequence[tuple[bytes, bytes]]):
        symbol_ids = {bytes([byte]): byte for byte in range(256)}
        self._results = [
            symbol_ids.setdefault(left + right, len(symbol_ids))
            for left, right in pairs
        ]
        # An extra sentinel symbol, which never merges, terminates the linked list at both ends.
        self._partners: list[dict[int, int]] = [{} for _ in range(len(symbol_ids) + 1)]
        for rank, (left, right) in enumerate(pairs):
            self._partners[symbol_ids[left]][symbol_ids[right]] = rank

    def count(self, word: bytes) -> int:
        """Count the symbols that remain after repeatedly merging the lowest-ranked, leftmost pair."""
        merge_ranks = self._partners
        merged_ids = self._results
        size = len(word)
        symbols = [*word, -1]
        next_index = [*range(1, size + 2)]
        prev_index = [*range(-1, size)]
        ranks = [
            *(merge_ranks[left].get(right) for left, right in pairwise(symbols)),
            None,
        ]
        heap = [
            rank * size + left for left, rank in enumerate(ranks) if rank is not None
        ]
        heapify(heap)
        n_merges = 0
        while heap:
            rank, left = divmod(heappop(heap), size)
            if ranks[left] != rank:
                continue
            n_merges += 1
            merged = symbols[left] = merged_ids[rank]
            before, right = prev_index[left], next_index[left]
            after = next_index[left] = next_index[right]
            prev_index[after], ranks[right] = left, None
            rank = ranks[before] = merge_ranks[symbols[before]].get(merged)
            if rank is not None:
                heappush(heap, rank * size + before)
            rank = ranks[left] = merge_ranks[merged].get(symbols[after])
            if rank is not None:
                heappush(heap, rank * size + left)
        return size - n_merges


class TokenCounter:
    """Counts tokens in batches of texts using the merge rules of a tokenizer definition."""

    def __init__(self, definition: dict):
        merges = definition["model"]["merges"]
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge for merge in merges
        )
        self._merges = BpeMerges(
            [
                (_symbols_to_bytes(left), _symbols_to_bytes(right))
                for left, right in pairs
            ]
        )
        self._split = ByteLevel(add_prefix_space=False).pre_tokenize_str
        special_tokens = [token["content"] for token in definition["added_tokens"]]
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self._special = re.compile("|".join(map(re.escape, longest_first)) or "(?!)")
        self._cache = WordCache(
            lambda words: list(map(self._count_word, words)), special_tokens
        )

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        counts, word_indices, text_offsets = self._cache.look_up(texts)
        return np.diff(
            segment_offsets(np.array(counts, np.int64)[word_indices])[text_offsets]
        )

    def _count_word(self, word: str) -> int:
        if word.removeprefix(" ").isalpha() and not self._special.search(word):
            return self._merges.count(word.encode())
        segments = self._special.split(word)
        pieces = (piece for segment in segments for piece, _ in self._split(segment))
        return (
            len(segments)
            - 1
            + sum(self._merges.count(_symbols_to_bytes(piece)) for piece in pieces)
        )


def _symbols_to_bytes(symbols: str) -> bytes:
    return symbols.translate(_UNICODE_TO_BYTE).encode("latin-1")


@lru_cache(maxsize=1)
def _get_cached_counter(definition: str) -> TokenCounter:
    """Return a counter cached per worker, so that its tasks share one word cache."""
    return TokenCounter(json.loads(definition))


def _require_byte_level(definition: dict) -> None:
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("lstrip", "rstrip", "single_word")
    if (
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or definition["normalizer"]
        or any(map(model.get, model_options))
        or any(
            token[option]
            for token in definition["added_tokens"]
            for option in token_options
        )
    ):
        raise ValueError(
            "Only plain byte-level BPE tokenizers without a normalizer can be counted"
        )
