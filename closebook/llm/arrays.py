"""Vectorised kernels for batches of text: byte buffers, word splitting, n-grams and hashing."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Limit the input per kernel call, because temporary arrays take about 20 times the input size.
SLICE_BYTES = 1 << 20
_BYTES_PER_ROW = 64

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def iter_text_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[slice]:
    """Iterate over consecutive row slices of about `size` bytes, without splitting any text."""
    row_bytes = (
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
        + _BYTES_PER_ROW
    )
    starts = np.flatnonzero(
        np.diff(counts_to_offsets(row_bytes)[:-1] // size, prepend=-1)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in iter_text_slices(batch[column], size):
            yield batch[row_slice]


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def counts_to_parent_indices(counts: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the segment lengths."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + count)` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, so that every output bit depends on every input bit."""
    mixed = values.astype(np.uint64) + _HASH_MULTIPLIER
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    return mixed ^ (mixed >> np.uint64(31))


def top_bits(hashes: np.ndarray, bits: int) -> np.ndarray:
    return (hashes >> np.uint64(64 - bits)).view(np.int64)


def byte_lookup_table(byte_values: Iterable[int]) -> np.ndarray:
    """Build a 256-entry boolean lookup table that is true for `byte_values`."""
    table = np.zeros(256, bool)
    table[list(byte_values)] = True
    return table


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == 32) | (data - np.uint8(9) < 5)


def is_utf8_start_byte(data: np.ndarray) -> np.ndarray:
    return data & 0xC0 != 0x80


class TextBuffer:
    """A contiguous buffer of UTF-8 texts. Text `i` is `data[bounds[i]:bounds[i + 1]]`."""

    def __init__(self, texts: pa.Array) -> None:
        texts = texts.fill_null("").cast(pa.large_string())
        _, offsets, data = texts.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
        self.data = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]]
        self.bounds = bounds - bounds[0]

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes selected by `mask` in each text."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.bounds))

    def runs(self, mask: np.ndarray) -> ByteSpans:
        """Return the maximal runs of bytes selected by `mask`, split at text boundaries."""
        continues_run = np.zeros(len(mask) + 1, bool)
        continues_run[1:-1] = mask[1:] & mask[:-1]
        continues_run[self.bounds] = False
        starts = np.flatnonzero(mask & ~continues_run[:-1])
        ends = np.flatnonzero(mask & ~continues_run[1:]) + 1
        return ByteSpans(self, starts, ends)

    def words(self) -> ByteSpans:
        return self.runs(~is_space(self.data))


class ByteSpans:
    """Byte ranges in a `TextBuffer`, such as words or lines; `counts` is the spans per text."""

    def __init__(self, texts: TextBuffer, starts: np.ndarray, ends: np.ndarray) -> None:
        self.texts = texts
        self.starts = starts
        self.ends = ends
        self.lengths = ends - starts
        self.counts = np.diff(np.searchsorted(starts, texts.bounds))

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each span, reading it in 8-byte chunks."""
        padded = np.concatenate([self.texts.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
        hashes = uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(self.lengths, 8)]
        hashes += self.lengths.view(np.uint64) * _HASH_MULTIPLIER

        long_spans = np.flatnonzero(self.lengths > 8)
        chunk_counts = (self.lengths[long_spans] - 1) // 8
        span_idx = np.repeat(long_spans, chunk_counts)
        offsets = 8 * concat_ranges(1, chunk_counts)
        chunks = uint64_view[self.starts[span_idx] + offsets]
        chunks &= _LOW_BYTE_MASKS[np.minimum(self.lengths[span_idx] - offsets, 8)]
        np.add.at(
            hashes, span_idx, mix64(chunks + offsets.view(np.uint64) * _HASH_MULTIPLIER)
        )
        return mix64(hashes)


def dictionary_encode_lists(
    lists: pa.ListArray,
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Dictionary-encode non-empty strings, returning indices, per-list counts and dictionary."""
    items = lists.flatten()
    non_empty = pc.greater(pc.binary_length(items), 0)
    parent_indices = pc.list_parent_indices(lists).filter(non_empty).to_numpy()
    encoded = items.filter(non_empty).dictionary_encode()
    return (
        encoded.indices.to_numpy(),
        np.bincount(parent_indices, minlength=len(lists)),
        encoded.dictionary,
    )


class SlidingWindows:
    """Sliding windows (n-grams) of `width` values within each text, given per-text value counts.

    With `pad`, a text with fewer than `width` values is zero-padded to produce exactly one window.
    """

    def __init__(
        self, values: np.ndarray, counts: np.ndarray, width: int, pad: bool = False
    ):
        if pad:
            pad_counts = np.maximum(width - counts, 0)
            values = np.insert(values, np.repeat(np.cumsum(counts), pad_counts), 0)
            counts = counts + pad_counts
        self.values, self.width = values, width
        self.counts = np.maximum(counts - width + 1, 0)
        self.starts = concat_ranges(counts_to_offsets(counts)[:-1], self.counts)

    def hashes(self) -> np.ndarray:
        """Compute a hash of each window. The values must already be hashes."""
        num_positions = max(len(self.values) - self.width + 1, 0)
        combined = np.zeros(num_positions, np.uint64)
        for offset in range(self.width):
            combined *= _HASH_MULTIPLIER
            combined += self.values[offset : offset + num_positions]
        return mix64(combined[self.starts])

    def numbers(self, across_texts: bool) -> np.ndarray:
        """Dictionary-encode windows of 32-bit values as zero-based, collision-free ids."""
        rows = np.zeros((len(self.starts), self.width + 1), np.int32)
        for offset in range(self.width):
            rows[:, offset] = self.values[self.starts + offset]
        if not across_texts:
            rows[:, -1] = counts_to_parent_indices(self.counts)
        key_type = pa.binary(4 * (self.width + 1))
        keys = pa.Array.from_buffers(
            key_type, len(rows), [None, pa.py_buffer(rows.ravel())]
        )
        return keys.dictionary_encode().indices.to_numpy()
