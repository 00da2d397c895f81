import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from goingconcern.llm.arrays import slices_by_size, stable_argsort
from goingconcern.llm.repeats import anchor_runs, pack_spans, merge_spans, unpack_spans
from goingconcern.llm.texts import Bytes, Words

TEXTS = st.lists(st.text("ab \né\x00", max_size=60), max_size=6)


@settings(deadline=None, database=None)
@given(TEXTS)
def test_word_hashes_match_iff_words_are_equal(texts):
    words = Words.of(pa.array(texts, pa.string()))
    expected = [text.encode().split() for text in texts]
    assert np.diff(words.bounds).tolist() == [len(doc_words) for doc_words in expected]
    all_words = [word for doc_words in expected for word in doc_words]
    assert (
        len(set(zip(all_words, words.hashes)))
        == len(set(all_words))
        == len(set(words.hashes))
    )


def test_normalised_words_ignore_case_and_punctuation():
    words = Words.folded(pa.array(["¿“Déjà-VU”, said Ñ。", "déjà vu said ñ"]))
    assert words.bounds.tolist() == [0, 4, 8]
    assert words.hashes[:4].tolist() == words.hashes[4:].tolist()


@settings(deadline=None, database=None)
@given(TEXTS, st.integers(1, 20))
def test_each_window_has_one_content_defined_anchor(texts, window):
    source = Bytes.of(pa.array(texts, pa.string()))
    anchors, starts = {}, []
    for _, run_start, run_stop, anchor in zip(
        *anchor_runs(source, window, (window + 1) // 2)
    ):
        for start in range(run_start, run_stop - window + 1):
            starts.append(start)
            assert (
                anchors.setdefault(bytes(source.data[start : start + window]), anchor)
                == anchor
            )
    text_bounds = zip(source.bounds, source.bounds[1:])
    assert starts == [
        start for a, b in text_bounds for start in range(a, b - window + 1)
    ]


def test_merges_adjacent_spans_only_within_same_document():
    spans = pack_spans(np.array([5, 0, 9, 1, 2]), np.array([8, 5, 12, 3, 20]))
    doc_ids = np.array([7, 7, 7, 7, -1])
    merged, row_indices = merge_spans(spans, doc_ids)
    assert list(zip(doc_ids[row_indices], *unpack_spans(merged))) == [
        (-1, 2, 20),
        (7, 0, 8),
        (7, 9, 12),
    ]


def test_oversized_item_gets_separate_slice():
    slices = list(slices_by_size(np.array([2, 3, 9, 1, 1]), 5))
    assert slices == [slice(0, 2), slice(2, 3), slice(3, 5)]


def test_stable_argsort_handles_small_and_large_keys():
    for max_key in (9, 2**40):
        assert stable_argsort(np.array([max_key, 0, max_key, 0])).tolist() == [
            1,
            3,
            0,
            2,
        ]
