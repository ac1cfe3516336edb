"""Tests comparing the flat-array text representation with plain Python strings."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from spendlens.llm.texts import ROW_BITS, RangeHasher, Texts, binary_array, iter_slices
from tests.llm.corpus import split_words

TEXTS_STRATEGY = st.lists(
    st.none() | st.text("ab é😀\n\t\x00\x1f", max_size=12), max_size=8
)


@given(TEXTS_STRATEGY, st.integers(1, 30))
@settings(deadline=None, database=None)
def test_slicing_preserves_texts_and_words(texts, slice_size):
    actual_texts, actual_words = [], []
    for row_offset, text_slice in iter_slices(
        pa.array(["skipped", *texts])[1:], slice_size
    ):
        assert row_offset == len(actual_texts)
        actual_texts += [
            text.decode()
            for text in binary_array(text_slice.data, text_slice.bounds).to_pylist()
        ]
        words = text_slice.words()
        vocabulary, codes = words.encoded()
        flat_words = [word.decode() for word in vocabulary.take(codes).to_pylist()]
        actual_words += [
            flat_words[start:end] for start, end in zip(words.bounds, words.bounds[1:])
        ]
    assert actual_texts == [text or "" for text in texts]
    assert actual_words == [split_words(text) for text in texts]


def test_slice_row_count_is_bounded():
    sizes = [len(texts) for _, texts in iter_slices(pa.array([""] * 5000))]
    assert sizes == [1 << ROW_BITS, 5000 - (1 << ROW_BITS)]


def test_range_hash_depends_only_on_content():
    hasher = RangeHasher(Texts.of(pa.array(["abc abd abc"])).data)
    first_hash, other_hash, duplicate_hash = hasher(
        np.array([0, 4, 8]), np.array([3, 7, 11])
    )
    assert first_hash == duplicate_hash != other_hash
