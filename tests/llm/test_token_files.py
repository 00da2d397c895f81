import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException, PythonException
from tokenizers import Tokenizer

from goingconcern.llm import files, queries
from goingconcern.llm.seekable import CorruptFile, FrameReader
from goingconcern.llm.token_files import Encoder, read_token_files, write_token_files
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    FRAGMENTS,
    documents,
    generate_text,
    read_stored_rows,
    count_row_occurrences,
)


@pytest.fixture(scope="module")
def library_ids(word_tokenizer):
    tokenizer = Tokenizer.from_file(word_tokenizer)
    return lambda text: (*tokenizer.encode(text or "", add_special_tokens=False).ids, 2)


@pytest.fixture(scope="module")
def encoder(word_tokenizer):
    return Encoder(files.read_text(word_tokenizer), 2, by_word=True)


def decode_token_ids(row):
    return tuple(np.frombuffer(row.ids, "<u4").tolist())


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3)).map("".join))
)
def test_per_word_encoding_matches_full_text_encoding(encoder, library_ids, texts):
    encoded = encoder.encode(pa.array(texts, pa.string()))
    assert [tuple(np.frombuffer(ids, "<u2")) for ids in encoded] == list(
        map(library_ids, texts)
    )


@pytest.mark.parametrize("by_word", [False, True])
def test_edge_case_rows_round_trip_in_id_order(
    spark, tmp_path, word_tokenizer, library_ids, by_word
):
    rows = [(-7 * index, text) for index, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (5, "twice"),
        (5, "twice"),
        (5, "same id"),
        (None, "no id"),
        (3, generate_text(0, 100_000)),
    ]
    docs_df = documents(spark, rows, "start", "file")
    output_dir = str(tmp_path / "odd [name]")
    write_token_files(
        docs_df, output_dir, word_tokenizer, 2, by_word=by_word, file_bytes=100_000
    )
    result_rows = read_token_files(spark, output_dir).orderBy("start").collect()
    assert Counter(
        (row.doc_id, decode_token_ids(row)) for row in result_rows
    ) == Counter((doc_id, library_ids(text)) for doc_id, text in rows)
    assert [row.doc_id for row in result_rows] == [
        *sorted(row.doc_id for row in result_rows[:-1]),
        None,
    ]
    end_offsets = np.cumsum([row.n_tokens for row in result_rows]).tolist()
    assert [row.start for row in result_rows] == [0, *end_offsets[:-1]]


def test_large_token_ids_use_uint32_and_are_readable_with_standard_zstd(
    spark, tmp_path, word_tokenizer
):
    write_token_files(
        documents(spark, [(1, ""), (1, "")]), str(tmp_path), word_tokenizer, 70_000
    )
    (file,) = tmp_path.glob("*.zst")
    stream = zstandard.ZstdDecompressor().stream_reader(
        file.read_bytes(), read_across_frames=True
    )
    assert np.frombuffer(stream.read(), "<u4").tolist() == [70_000, 70_000]
    assert file.read_bytes().endswith(bytes.fromhex("03000000 80 b1ea928f"))


def test_only_requested_frames_are_decompressed(
    spark, tmp_path, word_tokenizer, library_ids
):
    rows = [(doc_id, generate_text(doc_id, 40)) for doc_id in range(200)]
    write_token_files(documents(spark, rows), str(tmp_path), word_tokenizer, 2)
    # Deliberately corrupt the first document's frame.
    first_file = min(tmp_path.glob("*.zst"))
    first_file.write_bytes(
        first_file.read_bytes()[:30] + b"damage" + first_file.read_bytes()[36:]
    )

    selected_rows = read_token_files(spark, str(tmp_path), [1, 2, 150, 999]).collect()
    assert {row.doc_id: decode_token_ids(row) for row in selected_rows} == {
        doc_id: library_ids(rows[doc_id][1]) for doc_id in (1, 2, 150)
    }
    with pytest.raises(PythonException, match="CorruptFile"):
        read_token_files(spark, str(tmp_path), [0]).collect()


def test_ignores_orphan_files_and_rejects_overwrite(spark, tmp_path, word_tokenizer):
    docs_df = documents(spark, [(1, "one")])
    (tmp_path / "tokens-000000-0000-lost.zst").write_bytes(b"left by a failed attempt")
    write_token_files(docs_df, str(tmp_path), word_tokenizer, 2)
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(docs_df, str(tmp_path), word_tokenizer, 2)
    assert read_token_files(spark, str(tmp_path)).count() == 1


def test_rejects_file_without_seek_table():
    with pytest.raises(CorruptFile):
        FrameReader(pa.BufferReader(zstandard.compress(b"no table")))


def test_empty_table(spark, no_documents, tmp_path, word_tokenizer):
    write_token_files(no_documents, str(tmp_path), word_tokenizer, 2)
    assert not count_row_occurrences(read_token_files(spark, str(tmp_path)))


def test_query_matches_tokenizers_library(spark, small_dir, library_ids):
    expected, start = Counter(), 0
    for doc_id, text in sorted(
        read_stored_rows(small_dir, "documents", "doc_id", "text")
    ):
        ids = np.array(library_ids(text), "<u4")
        expected[doc_id, start, len(ids), zlib.crc32(ids)] += 1
        start += len(ids)
    assert count_row_occurrences(queries.stored_token_ids(spark, small_dir)) == expected
