"""Text columns as flat NumPy arrays, for vectorized processing in slices of about 1 MB."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

SLICE_BYTES = 1 << 20
# Cap the rows per slice so that a row index and a key can be packed into one 64-bit integer.
ROW_BITS = 12

WHITESPACE = b" \t\n\v\f\r"
SPACE = ord(" ")

# Odd 64-bit multipliers for the polynomial hash and its final mixing step.
_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_MIX_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)


@dataclass(frozen=True)
class Texts:
    """UTF-8 texts in a contiguous buffer. Text ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Texts":
        """Build from an Arrow column, treating nulls as empty strings."""
        _, offsets, data = (
            column := column.cast(pa.large_binary()).fill_null(b"")
        ).buffers()
        bounds = np.frombuffer(offsets or bytes(8), np.int64)[column.offset :][
            : len(column) + 1
        ]
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def lowered(self) -> "Texts":
        """Return the texts with ASCII letters lowercased."""
        return Texts(np.frombuffer(self.data.tobytes().lower(), np.uint8), self.bounds)

    def terminated(self, suffix: bytes) -> "Texts":
        """Return the texts with ``suffix`` appended to each."""
        positions = np.repeat(self.bounds[1:], len(suffix))
        data = np.insert(
            self.data, positions, np.frombuffer(suffix * len(self), np.uint8)
        )
        return Texts(data, self.bounds + len(suffix) * np.arange(len(self) + 1))

    def words(self, separators: bytes = WHITESPACE) -> "Words":
        """Split the texts into words on any byte in ``separators``, which must include a space."""
        terminated = self.terminated(b" ")
        to_spaces = bytes.maketrans(separators, b" " * len(separators))
        data = np.frombuffer(terminated.data.tobytes().translate(to_spaces), np.uint8)
        in_word = data != SPACE
        is_word_end = np.roll(in_word, 1) & ~in_word
        normalized = data[in_word | is_word_end]
        return Words(
            normalized,
            np.concatenate([[0], np.flatnonzero(normalized == SPACE) + 1]),
            np.searchsorted(np.flatnonzero(is_word_end), terminated.bounds),
        )


@dataclass(frozen=True)
class Words:
    """Words in a contiguous buffer, each followed by a single space.

    Word ``j`` starts at ``data[offsets[j]]``, and text ``i`` starts at word ``bounds[i]``.
    """

    data: np.ndarray
    offsets: np.ndarray
    bounds: np.ndarray

    def runs(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of each ``length``-gram within a text."""
        return sliding_window_starts(self.bounds, length)

    def joined(self, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Join the words of each span with single spaces. Spans may overlap."""
        words = binary_array(self.data, self.offsets).take(
            concat_ranges(starts, lengths)
        )
        spans = pa.LargeListArray.from_arrays(lengths_to_offsets(lengths), words)
        return pc.binary_slice(
            pc.binary_join(spans, pa.scalar(b"", pa.large_binary())), 0, -1
        )

    def encoded(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the vocabulary and each word's index into it."""
        encoded = binary_array(self.data, self.offsets).dictionary_encode()
        return pc.binary_slice(encoded.dictionary, 0, -1), encoded.indices.to_numpy()


class RangeHasher:
    """Computes a 64-bit polynomial hash of any byte range of an array in constant time."""

    def __init__(self, data: np.ndarray):
        def compute_powers(base: int) -> np.ndarray:
            return np.cumprod(np.full(len(data) + 1, base, np.uint64))

        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(compute_powers(_HASH_BASE)[:-1] * data, out=self._sums[1:])
        self._inverse_powers = compute_powers(pow(_HASH_BASE, -1, 1 << 64))

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        hashes = (self._sums[ends] - self._sums[starts]) * self._inverse_powers[starts]
        hashes ^= hashes >> np.uint64(32)
        hashes *= _HASH_MIX_MULTIPLIER
        return hashes ^ hashes >> np.uint64(32)


def iter_slices(
    column: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[tuple[int, Texts]]:
    """Yield ``(start_row, texts)`` for consecutive slices of about ``slice_bytes`` bytes.

    A text that exceeds the limit gets its own slice.
    """
    texts, start = Texts.of(column), 0
    while start < len(texts):
        max_end = (
            np.searchsorted(texts.bounds, texts.bounds[start] + slice_bytes, "right")
            - 1
        )
        end = int(np.clip(max_end, start + 1, start + (1 << ROW_BITS)))
        bounds = texts.bounds[start : end + 1]
        yield start, Texts(texts.data[bounds[0] : bounds[-1]], bounds - bounds[0])
        start = end


def map_texts(
    func: Callable[[Texts], pa.Array], text: Column | str, result_type: str
) -> Column:
    """Apply ``func`` to each slice in an Arrow UDF. It must return one value per text."""

    def process_batch(column: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(texts) for _, texts in iter_slices(column)])

    return arrow_udf(process_batch, result_type)(text)


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap ``data`` as a zero-copy Arrow binary array with the given value ``offsets``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    return np.repeat(starts - lengths_to_offsets(lengths)[:-1], lengths) + np.arange(
        lengths.sum()
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def sliding_window_starts(
    bounds: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the group index and start index of every sliding window that fits within a group."""
    window_counts = np.maximum(np.diff(bounds) - window_size + 1, 0)
    return np.repeat(np.arange(len(window_counts)), window_counts), concat_ranges(
        bounds[:-1], window_counts
    )
