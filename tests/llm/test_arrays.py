"""Test the NumPy text helpers against pure Python equivalents."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from filmlake.llm import arrays

TEXTS = st.lists(
    st.none() | st.text("abAB \t\n\x00é水", max_size=60), min_size=2, max_size=8
)


@settings(deadline=None)
@given(TEXTS)
def test_word_spans_match_bytes_split_and_hashes_identify_distinct_words(texts):
    data, offsets = arrays.encode_texts(
        pa.array(texts, pa.string())[1:], arrays.ASCII_LOWER
    )
    starts, ends = arrays.find_word_spans(data)
    actual = [data[start:end].tobytes() for start, end in zip(starts, ends)]
    expected = [(text or "").encode().lower().split() for text in texts[1:]]
    assert actual == [word for words in expected for word in words]
    assert np.diff(np.searchsorted(starts, offsets)).tolist() == list(
        map(len, expected)
    )

    hashes = arrays.hash_spans(data, starts, ends).tolist()
    assert len(set(hashes)) == len(set(actual)) == len(set(zip(actual, hashes)))


def test_long_word_hash_depends_on_chunk_order():
    data, _ = arrays.encode_texts(
        pa.array(["x" * 8 + "a" * 8 + "b" * 8, "x" * 8 + "b" * 8 + "a" * 8])
    )
    assert len(set(arrays.hash_spans(data, *arrays.find_word_spans(data)))) == 2


def test_slices_cover_all_rows_and_isolate_oversized_text():
    texts = pa.array(["a" * 400, None, "b" * 5_000, "", "c" * 700, "d" * 700])
    assert list(arrays.slice_by_text_bytes(texts, 1_000)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
        slice(5, 6),
    ]


def test_empty_lists_sum_to_zero():
    assert arrays.RaggedArray(
        np.array([1, 2, 4]), np.array([0, 0, 2, 2, 3, 3])
    ).sums().tolist() == [0, 3, 0, 4, 0]
