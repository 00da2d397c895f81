"""Detect benchmark contamination in training documents.

Every passage of every document is run as a query against a BM25 index of the benchmark items. This
retrieves items whose rare words appear in the passage, in any order. Each candidate is then
verified by the exact n-gram overlap of its question and answer with the document.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from goingconcern.llm import frames
from goingconcern.llm.arrays import (
    segment_offsets,
    combine_hashes,
    lookup_sorted,
    segment_ids,
    concat_ranges,
    run_start_mask,
    find_runs,
)
from goingconcern.llm.bm25 import Bm25Index, Hits, term_weights
from goingconcern.llm.texts import Words, ngram_hashes, text_slices, window_starts
from goingconcern.session import checkpoint, distribute_package

_SCORE_FIELDS = ("overlap", "question_overlap", "answer_overlap", "score")
_LEAKS_TYPE = pa.list_(
    pa.struct(
        [*((name, pa.float64()) for name in _SCORE_FIELDS), ("item_id", pa.int64())]
    )
)
_BEFORE_LAST_SENTENCE = r"(?s)^(.*[.?!\n]\s)\s*\S"


@dataclass(frozen=True)
class LeakCriteria:
    """Thresholds for leak detection.

    An item is retrieved if a passage reaches ``min_score`` of the item's own BM25 score. It counts
    as leaked if n-grams of ``run_words`` words shared with the document cover at least
    ``min_overlap`` of it.
    """

    min_score: float = 0.3
    min_overlap: float = 0.5
    run_words: int = 5
    passage_words: int = 128


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    criteria: LeakCriteria = LeakCriteria(),
    *,
    text_col: str = "text",
    item_id_col: str = "item_id",
    question_col: str = "text",
    answer_col: str | None = None,
    shard_words: int = 1_000_000,
) -> DataFrame:
    """Add a ``contaminated`` flag and a ``leaks`` array of leaked items, by descending overlap.

    Case and punctuation are ignored. Without ``answer_col``, an item's last sentence is its answer.
    Passages overlap and are at least twice as long as any item, so an item always fits within one.

    Null or empty texts are never flagged, and nothing is flagged if there are no items. Items
    shorter than ``run_words`` words are too short to indicate a leak and are skipped; duplicate
    items count once. The overlap of an empty question or answer is null. Each row is evaluated
    independently.

    The documents are not shuffled. The index is broadcast in shards of about ``shard_words`` words,
    which all use the statistics of the whole benchmark.
    """
    distribute_package(docs.sparkSession)
    question, answer = _question_and_answer(items, question_col, answer_col)
    hash_terms_udf = F.arrow_udf(_hash_terms, "array<long>")
    tokenized = items.select(
        frames.id_column(items, item_id_col).alias("item_id"),
        F.size(hash_terms_udf(question)).alias("question_words"),
        F.concat(hash_terms_udf(question), hash_terms_udf(answer)).alias("words"),
    )
    valid_items = checkpoint(tokenized.distinct()).where(
        F.size("words") >= criteria.run_words
    )
    text = frames.text_column(docs, text_col)
    shard_leaks = [
        _search_leaks(shard, text)
        for shard in _broadcast_index_shards(valid_items, criteria, shard_words)
    ]
    leaks = F.sort_array(
        F.concat(F.array().cast(from_arrow_type(_LEAKS_TYPE)), *shard_leaks), asc=False
    )
    return docs.select(
        frames.merge_columns(docs, {"contaminated": F.size(leaks) > 0, "leaks": leaks})
    )


class ItemIndex:
    """A search index over one shard of a benchmark's items."""

    def __init__(
        self,
        items: pa.Table,
        holders: pa.Table,
        count: int,
        mean_words: float,
        criteria: LeakCriteria,
    ):
        self._evidence = criteria
        self._ids = items["item_id"].to_pylist()
        self._question_words = items["question_words"].to_numpy()
        self._lengths = pc.list_value_length(items["words"]).to_numpy().astype(np.int64)
        (words,) = frames.unpack(items, "words")
        self._runs = ngram_hashes(words, criteria.run_words)
        self._vocabulary = pd.Index(holders["word"].to_numpy())
        pairs = segment_ids(self._lengths) << 32 | self._vocabulary.get_indexer(words)
        pairs, term_freq = np.unique(pairs, return_counts=True)
        item, term = pairs >> 32, pairs & 0xFFFFFFFF
        relative_length = self._lengths[item] / mean_words
        weight = term_weights(
            term_freq, relative_length, holders["count"].to_numpy()[term], count
        )
        self._index = Bm25Index(term, item, weight, max(32, math.isqrt(len(items))))

    def leaks(self, texts: pa.Array) -> list[list[tuple]]:
        """Return each text's leaks as a list of tuples matching ``_LEAKS_TYPE``."""
        words = Words.folded(texts)
        hits = self._retrieve(words)
        lengths = self._lengths[hits.item]
        question_words = self._question_words[hits.item]
        cum_covered = segment_offsets(self._covered(words, hits))
        starts = segment_offsets(lengths)
        item_matches = np.diff(cum_covered[starts])
        question_matches = (
            cum_covered[starts[:-1] + question_words] - cum_covered[starts[:-1]]
        )
        doc_leaks = [[] for _ in range(len(texts))]
        for hit in np.flatnonzero(item_matches / lengths >= self._evidence.min_overlap):
            overlaps = (
                _safe_divide(item_matches[hit], lengths[hit]),
                _safe_divide(question_matches[hit], question_words[hit]),
                _safe_divide(
                    item_matches[hit] - question_matches[hit],
                    lengths[hit] - question_words[hit],
                ),
            )
            doc_leaks[hits.query[hit]].append(
                (*overlaps, hits.score[hit], self._ids[hits.item[hit]])
            )
        return doc_leaks

    def _retrieve(self, words: Words) -> Hits:
        """Retrieve candidate items for each text, keeping each item's highest passage score."""
        stride = self._evidence.passage_words // 2
        lengths = np.diff(words.bounds)
        passage_counts = np.maximum((lengths - 1) // stride, 1)
        terms = self._vocabulary.get_indexer(words.hashes)
        in_vocab = np.flatnonzero(terms >= 0)
        doc_idx = segment_ids(lengths)[in_vocab]
        stride_idx = (in_vocab - words.bounds[doc_idx]) // stride
        first_passage = segment_offsets(passage_counts)[doc_idx]
        # Passages overlap: a word is in the one starting at its stride index and the previous one.
        passage_ids = first_passage + np.clip(
            [stride_idx - 1, stride_idx], 0, passage_counts[doc_idx] - 1
        )
        pairs = np.sort(passage_ids << 32 | terms[in_vocab], axis=None)
        pairs = pairs[run_start_mask(pairs)]
        hits = self._index.search(
            pairs >> 32, pairs & 0xFFFFFFFF, self._evidence.min_score
        )
        doc_idx = segment_ids(passage_counts)[hits.query]
        order = np.lexsort((-hits.score, hits.item, doc_idx))
        best = order[find_runs(doc_idx[order], hits.item[order])[0]]
        return Hits(doc_idx[best], hits.item[best], hits.score[best])

    def _covered(self, words: Words, hits: Hits) -> np.ndarray:
        """Return a mask of the retrieved items' words covered by an n-gram shared with the text."""
        ngram_size = self._evidence.run_words
        lengths = self._lengths[hits.item]
        starts, counts = window_starts(words.bounds, ngram_size)
        doc_keys = combine_hashes(words.grams(ngram_size)[starts], segment_ids(counts))
        counts = lengths - ngram_size + 1
        item_ngrams = self._runs[
            concat_ranges(segment_offsets(self._lengths)[hits.item], counts)
        ]
        lookup_keys = combine_hashes(item_ngrams, np.repeat(hits.query, counts))
        match_starts = concat_ranges(segment_offsets(lengths)[:-1], counts)[
            lookup_sorted(np.sort(doc_keys), lookup_keys)[0]
        ]
        covered = np.zeros(lengths.sum(), bool)
        covered[np.add.outer(match_starts, np.arange(ngram_size))] = True
        return covered


def _safe_divide(numerator: int, denominator: int) -> float | None:
    return numerator / denominator if denominator else None


def _question_and_answer(
    items: DataFrame, question_col: str, answer_col: str | None
) -> tuple[Column, Column]:
    text = frames.text_column(items, question_col)
    if answer_col is not None:
        return text, frames.text_column(items, answer_col)
    prefix = F.regexp_extract(text, _BEFORE_LAST_SENTENCE, 1)
    question = F.when(prefix != "", prefix).otherwise(text)
    return question, F.substr(text, F.length(question) + 1)


def _hash_terms(texts: pa.Array) -> pa.Array:
    words = Words.folded(texts)
    return pa.ListArray.from_arrays(words.bounds.astype(np.int32), words.hashes)


def _broadcast_index_shards(
    items: DataFrame, criteria: LeakCriteria, shard_words: int
) -> Iterator[Broadcast]:
    length = F.size("words")
    num_items, total_words, max_words = items.agg(
        F.count("*"), F.sum(length), F.max(length)
    ).first()
    if not num_items:
        return
    criteria = replace(
        criteria, passage_words=max(criteria.passage_words, 2 * max_words)
    )
    num_shards = math.ceil(total_words / shard_words)
    items = items.withColumn(
        "shard", F.pmod(F.xxhash64("item_id", "words"), num_shards)
    )
    doc_freqs = checkpoint(
        items.select("shard", F.explode(F.array_distinct("words")).alias("word"))
        .groupBy("word")
        .agg(F.count("*").alias("count"), F.collect_set("shard").alias("shards"))
    )
    for shard in range(num_shards):
        shard_items = items.where(F.col("shard") == shard).toArrow().sort_by("item_id")
        shard_freqs = (
            doc_freqs.where(F.array_contains("shards", shard)).drop("shards").toArrow()
        )
        if len(shard_items):
            index = ItemIndex(
                shard_items,
                shard_freqs.sort_by("word"),
                num_items,
                total_words / num_items,
                criteria,
            )
            yield items.sparkSession.sparkContext.broadcast(index)


def _search_leaks(index: Broadcast, text: Column) -> Column:
    def search(texts: pa.Array) -> pa.Array:
        doc_leaks = [
            leaks
            for chunk in text_slices(texts)
            for leaks in index.value.leaks(texts[chunk])
        ]
        return pa.array(doc_leaks, _LEAKS_TYPE)

    return F.arrow_udf(search, from_arrow_type(_LEAKS_TYPE))(text)
