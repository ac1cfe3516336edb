"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8
from tokenizers import Tokenizer, pre_tokenizers

from spendlens.llm.texts import (
    SPACE,
    Texts,
    binary_array,
    lengths_to_offsets,
    concat_ranges,
    iter_slices,
)

ID_TYPE = np.dtype("<u4")

_SLICE_BYTES = 2 << 20
_MAX_CACHED_IDS = 4 << 20
_WORDS_PER_CALL = 256
# UTF-8 lead bytes of the non-ASCII whitespace characters.
_WHITESPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]


def tokenize_into_pieces(
    documents: DataFrame, tokenizer_file: str, *, capacity: int, end_id: int
) -> DataFrame:
    """Return ``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` for each document piece.

    Each document is encoded as its token ids followed by ``end_id``, in little-endian uint32.
    Documents longer than ``capacity`` ids are split into full pieces, with any remainder first.
    Null or empty text yields only ``end_id``, and special tokens that appear in the text are
    encoded as plain text. Rows with null or duplicate ids are kept. ``tokenizer_file`` is a
    ``tokenizers`` file on the driver.
    """
    broadcast_tokenizer = documents.sparkSession.sparkContext.broadcast(
        Tokenizer.from_file(tokenizer_file).to_str()
    )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(broadcast_tokenizer.value)
        for batch in batches:
            for start_row, texts in iter_slices(batch["text"], _SLICE_BYTES):
                ids, bounds = encoder.encode(texts)
                terminated_ids = np.insert(ids, bounds[1:], end_id)
                yield _build_piece_batch(
                    batch["doc_id"][start_row:],
                    terminated_ids,
                    np.diff(bounds) + 1,
                    capacity,
                )

    text = make_valid_utf8("text").alias("text")
    return documents.select(col("doc_id").cast("bigint"), text).mapInArrow(
        tokenize_partition,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


class Encoder:
    """Tokenizer wrapper that caches token ids per distinct word without changing the output.

    Caching applies to plain byte-level tokenizers, whose tokens never cross a word boundary.
    Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        pre_tokenizer = tokenizer.pre_tokenizer
        self._keeps_words_apart = (
            isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and tokenizer.normalizer is None
            and all(
                token.special for token in tokenizer.get_added_tokens_decoder().values()
            )
        )
        vocabulary = tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._forget()

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        if self._keeps_words_apart:
            return self._encode_by_word(texts)
        encoded = list(self._encode_whole(texts))
        return np.fromiter(chain(*encoded), ID_TYPE), lengths_to_offsets(
            np.array(list(map(len, encoded)))
        )

    def _encode_by_word(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        boundaries = _find_word_boundaries(texts)
        words = binary_array(texts.data, boundaries).dictionary_encode()
        cache_indices = self._learn(words.dictionary)[words.indices.to_numpy()]
        lengths = np.diff(self._word_bounds)[cache_indices]
        ids = self._word_ids[concat_ranges(self._word_bounds[cache_indices], lengths)]
        return (
            ids,
            lengths_to_offsets(lengths)[np.searchsorted(boundaries, texts.bounds)],
        )

    def _forget(self) -> None:
        self._words = pa.array([], pa.large_binary())
        self._word_ids, self._word_bounds = np.zeros(0, ID_TYPE), np.zeros(1, np.int64)

    def _learn(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each distinct word, tokenizing and caching any misses."""
        if len(self._word_ids) > _MAX_CACHED_IDS:
            self._forget()
        cache_indices = np.array(pc.index_in(words, self._words).fill_null(-1))
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        ids, end_offsets = self._encode_each(Texts.of(new_words))
        self._word_bounds = np.concatenate(
            [self._word_bounds, len(self._word_ids) + end_offsets]
        )
        self._word_ids = np.concatenate([self._word_ids, ids])
        self._words = pa.concat_arrays([self._words, new_words])
        return cache_indices

    def _encode_each(self, words: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all words and each word's end offset.

        The pre-tokenizer always splits before a word with a leading space, so consecutive such
        words are tokenized as one string, which is much faster.
        """
        joins_previous = _is_word_start(words.data)[words.bounds[:-1]] & (
            np.diff(words.bounds) > 1
        )
        joins_previous[::_WORDS_PER_CALL] = False
        word_batches = Texts(words.data, words.bounds[np.append(~joins_previous, True)])
        ids = np.fromiter(
            chain.from_iterable(self._encode_whole(word_batches)), ID_TYPE
        )
        return ids, np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), words.bounds[1:]
        )

    def _encode_whole(self, texts: Texts) -> Iterator[list[int]]:
        for text in (
            binary_array(texts.data, texts.bounds).cast(pa.large_string()).to_pylist()
        ):
            yield self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
                0
            ].ids


def _find_word_boundaries(texts: Texts) -> np.ndarray:
    """Return offsets where the byte-level pre-tokenizer is guaranteed to split: text boundaries,
    word starts, and wherever an ASCII letter is followed by an ASCII non-letter."""
    is_letter = (texts.data | 0x20) - np.uint8(ord("a")) < 26
    is_boundary = np.append(_is_word_start(texts.data), True)
    is_boundary[1:-1] |= is_letter[:-1] & ~is_letter[1:] & (texts.data[1:] < 0x80)
    # Ignore the lookahead at the last byte of each text, since it reads into the next text.
    is_boundary[texts.bounds - 1] = False
    is_boundary[texts.bounds] = True
    return np.flatnonzero(is_boundary)


def _is_word_start(data: np.ndarray) -> np.ndarray:
    """Return a mask of the spaces and line feeds that are followed by non-whitespace."""
    is_start = (data == SPACE) | (data == ord("\n"))
    is_start[:-1] &= (data[1:] > SPACE) & ~np.isin(
        data[1:], _WHITESPACE_LEAD_BYTES, kind="sort"
    )
    is_start[-1:] = False
    return is_start


def _build_piece_batch(
    doc_ids: pa.Array, ids: np.ndarray, doc_lengths: np.ndarray, capacity: int
) -> pa.RecordBatch:
    piece_counts = -(-doc_lengths // capacity)
    doc_index = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    piece_index = concat_ranges(0, piece_counts)
    end = (
        doc_lengths[doc_index] - (piece_counts[doc_index] - 1 - piece_index) * capacity
    )
    length = np.minimum(end, capacity)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_index),
            "piece": piece_index.astype(np.int32),
            "start": end - length,
            "length": length,
            "ids": binary_array(
                ids, lengths_to_offsets(length) * ID_TYPE.itemsize
            ).cast(pa.binary()),
        }
    )
