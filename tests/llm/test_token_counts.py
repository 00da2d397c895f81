import json
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from goingconcern.llm import queries, word_cache
from goingconcern.llm.token_counts import BpeMerges, TokenCounter, count_tokens
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    FRAGMENTS,
    documents,
    generate_text,
    read_stored_rows,
    count_row_occurrences,
)


@pytest.fixture(scope="module")
def library_count(byte_tokenizer):
    tokenizer = Tokenizer.from_file(byte_tokenizer)
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@pytest.fixture(scope="module")
def counter(byte_tokenizer):
    return TokenCounter(json.loads(Path(byte_tokenizer).read_text()))


def test_bpe_merges_lowest_rank_first_and_leftmost_on_ties():
    assert BpeMerges([(b"b", b"c"), (b"a", b"b"), (b"ab", b"c")]).count(b"abc") == 2
    assert BpeMerges([(b"a", b"a"), (b"aa", b"a")]).count(b"aaa") == 1
    assert BpeMerges([(b"a", b"a"), (b"a", b"aa")]).count(b"aaa") == 2
    assert BpeMerges([]).count(b"") == 0


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3)).map("".join))
)
@example(texts=["\n\n<|endoftext|>"])
def test_counts_match_tokenizers_library(counter, library_count, texts):
    assert counter.count(pa.array(texts, pa.string())).tolist() == list(
        map(library_count, texts)
    )


def test_full_cache_does_not_affect_counts(counter, library_count, monkeypatch):
    monkeypatch.setattr(word_cache, "_MAX_WORDS", 10)
    for text in (generate_text(seed, 50, 40) for seed in range(5)):
        assert counter.count(pa.array([text])).tolist() == [library_count(text)]


def test_counts_tokens_for_edge_case_rows(spark, byte_tokenizer, library_count):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (4, "a"),
        (None, "no id"),
        (99, generate_text(0, 200_000)),
    ]
    result_df = count_tokens(
        documents(spark, rows, "N_Tokens", "other"), byte_tokenizer
    )
    assert result_df.columns == ["doc_id", "text", "other", "n_tokens"]
    expected = Counter((doc_id, library_count(text)) for doc_id, text in rows)
    assert count_row_occurrences(result_df, "doc_id", "n_tokens") == expected


def test_empty_table(no_documents, byte_tokenizer):
    assert not count_row_occurrences(count_tokens(no_documents, byte_tokenizer))


def test_rejects_non_byte_level_tokenizer(no_documents, word_tokenizer):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(no_documents, word_tokenizer)


def test_query_matches_tokenizers_library(spark, small_dir, library_count):
    expected = Counter(
        (doc_id, len(text.encode()), library_count(text), library_count(text) > 512)
        for doc_id, text in read_stored_rows(small_dir, "documents", "doc_id", "text")
    )
    assert (
        count_row_occurrences(queries.document_token_counts(spark, small_dir))
        == expected
    )
