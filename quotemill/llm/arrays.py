"""NumPy views of Arrow text columns for vectorized processing of document batches."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from quotemill.llm.expressions import WHITE_SPACE

# Lookup table indexed by byte value: 1 for word bytes, 0 for whitespace.
NON_WHITE_SPACE_MASK = bytes(chr(value) not in WHITE_SPACE for value in range(256))

# Odd multipliers with well-distributed bits, from the SplitMix64 generator.
HASH_MULTIPLIERS = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixing function in which every output bit depends on every input bit."""
    values = values.astype(np.uint64)
    for multiplier in HASH_MULTIPLIERS[1:]:
        values ^= values >> 32
        values *= multiplier
    values ^= values >> 32
    return values


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` into one array."""
    ends = sizes.cumsum()
    shifts = (starts - ends + sizes).repeat(sizes)
    return shifts + np.arange(len(shifts))


def runs(is_run_start: np.ndarray, n_items: int) -> tuple[np.ndarray, np.ndarray]:
    """Return run start indices and lengths, given a run-start flag for every item after the first."""
    is_boundary = np.ones(n_items + 1, bool)
    is_boundary[1:-1] = is_run_start
    bounds = is_boundary.nonzero()[0]
    return bounds[:-1], bounds[1:] - bounds[:-1]


def find_equal_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start indices and lengths of runs of equal values."""
    return runs(values[1:] != values[:-1], len(values))


def slice_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Group consecutive items into slices whose sizes sum to about ``target_size``. Items are never split."""
    starts, _ = find_equal_runs(sizes_to_offsets(sizes)[:-1] // target_size)
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(sizes)])
    )


def slice_by_bytes(texts: pa.Array, target_bytes: int) -> Iterator[slice]:
    """Split a text column into slices of about ``target_bytes`` bytes."""
    return slice_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), target_bytes)


def split_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches so each holds about ``target_bytes`` bytes of ``text``, bounding memory use per task."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_by_bytes(batch["text"], target_bytes)
    )


@dataclass(frozen=True)
class WordSpans:
    """Byte ranges of the words in a batch of texts. Text ``i`` spans words ``offsets[i]`` to ``offsets[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


class TextBuffer:
    """Contiguous buffer of texts. Text ``i`` is ``data[offsets[i]:offsets[i + 1]]``; nulls are treated as empty."""

    def __init__(self, column: pa.Array | pa.ChunkedArray) -> None:
        column = column.cast(pa.large_binary()).fill_null(b"")
        column = (
            column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
        )
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        self.data: bytes = data[bounds[0] : bounds[-1]].to_pybytes() if data else b""
        self.offsets = bounds - bounds[0]

    def octets(self) -> np.ndarray:
        """Return the little-endian uint64 starting at each byte offset, zero-padded at the end of the buffer."""
        return np.ndarray(len(self.data), "<u8", self.data + bytes(8), strides=(1,))

    def pieces(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Extract the given byte ranges as a binary column."""
        return pa.array(
            [
                self.data[start:end]
                for start, end in zip(starts.tolist(), ends.tolist())
            ],
            pa.binary(),
        )

    def without(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Return the texts as a binary column with the given byte ranges removed. Ranges must be sorted and disjoint."""
        retained_ranges = zip([0, *ends.tolist()], [*starts.tolist(), len(self.data)])
        offsets = (
            self.offsets
            - sizes_to_offsets(ends - starts)[np.searchsorted(starts, self.offsets)]
        )
        return to_binary_array(
            b"".join(self.data[start:end] for start, end in retained_ranges), offsets
        )

    def words(self, word_byte_mask: bytes = NON_WHITE_SPACE_MASK) -> WordSpans:
        """Split each text into word spans, where a word is a maximal run of bytes set in ``word_byte_mask``."""
        in_word = np.frombuffer(
            b"\0" + self.data.translate(word_byte_mask) + b"\0", bool
        )
        prev_in_word = in_word[:-1]
        next_in_word = in_word[1:]
        is_boundary = prev_in_word != next_in_word
        is_boundary[self.offsets] = True
        starts = np.flatnonzero(is_boundary & next_in_word)
        ends = np.flatnonzero(is_boundary & prev_in_word)
        return WordSpans(starts, ends, np.searchsorted(starts, self.offsets))

    def hashes(self, words: WordSpans) -> np.ndarray:
        """Hash each word to 64 bits. Words up to 16 bytes are read as two integers; longer ones are hashed one by one."""
        octets = self.octets()
        sizes = words.ends - words.starts
        mask = _LOW_BYTE_MASKS[np.minimum(sizes, 8)]
        head = octets[words.starts] & mask
        tail = octets[np.maximum(words.ends - 8, words.starts)] & mask
        hashes = mix64(
            mix64(head) + tail + sizes.astype(np.uint64) * HASH_MULTIPLIERS[0]
        )
        long_indices = np.flatnonzero(sizes > 16)
        spans = zip(
            words.starts[long_indices].tolist(), words.ends[long_indices].tolist()
        )
        hashes[long_indices] = np.fromiter(
            (xxhash.xxh3_64_intdigest(self.data[a:b]) for a, b in spans), np.uint64
        )
        return hashes


def to_binary_array(data: bytes, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a byte buffer and its offsets, without copying ``data``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def window_positions(offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and start position of every sliding window of ``width`` items that fits within one text."""
    counts = np.maximum(np.diff(offsets) - width + 1, 0)
    return np.arange(len(counts)).repeat(counts), concat_ranges(offsets[:-1], counts)
