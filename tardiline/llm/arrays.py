"""Vectorized NumPy operations on Arrow text batches, avoiding per-byte and per-word Python loops.

A ragged array is a pair of flat values and offsets: row i is `values[offsets[i]:offsets[i + 1]]`.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BATCH_BYTES = 4 << 20
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch], column: str, limit: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield slices with at most `limit` bytes or list elements in `column`. An oversized row gets its own slice."""
    for batch in batches:
        _, offsets = (
            flat_lists if pa.types.is_list(batch[column].type) else flat_bytes
        )(batch[column])
        start = 0
        while start < batch.num_rows:
            end = max(
                start + 1,
                int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
            )
            yield batch.slice(start, end - start)
            start = end


def split_batches_by_key(
    batches: Iterable[pa.RecordBatch], *key_cols: str
) -> Iterator[pa.RecordBatch]:
    """Split each batch wherever the value of any key column changes."""
    for batch in filter(len, batches):
        key_changed = np.any(
            [
                np.asarray(pc.not_equal(batch[name][1:], batch[name][:-1]))
                for name in key_cols
            ],
            axis=0,
        )
        for start, end in pairwise([0, *np.flatnonzero(key_changed) + 1, len(batch)]):
            yield batch[start:end]


def flat_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a string or binary array without nulls as a ragged byte array, without copying the bytes."""
    if not len(strings):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    is_large = pa.types.is_large_string(strings.type) or pa.types.is_large_binary(
        strings.type
    )
    _, offset_buffer, data = strings.buffers()
    offsets = np.frombuffer(
        offset_buffer,
        np.int64 if is_large else np.int32,
        strings.offset + len(strings) + 1,
    )
    offsets = offsets[strings.offset :].astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Convert a ragged array of any fixed-width type to an Arrow binary array with one value per row."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Convert a ragged array to an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flat_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Convert a numeric Arrow list array to a ragged array, treating null lists as empty."""
    return lists.flatten().to_numpy(), lengths_to_offsets(
        pc.list_value_length(lists).fill_null(0).to_numpy()
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to ragged array offsets."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value in a ragged array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def local_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the position of each ragged array value within its row."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def concatenate_entries(
    entries: pa.Array, indices: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Look up a ragged array of indices in `entries` and concatenate the resulting bytes for each row."""
    data, entry_offsets = flat_bytes(entries.take(indices))
    return data, entry_offsets[offsets]


def lower_ascii_bytes(data: np.ndarray) -> np.ndarray:
    """Lowercase the ASCII letters in UTF-8 bytes."""
    return data | (data - np.uint8(ord("A")) < 26) * np.uint8(32)


def is_word_byte(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are not ASCII whitespace."""
    return (data != ord(" ")) & (data - np.uint8(ord("\t")) > 4)


def word_spans(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start and length of each word, plus the offsets that group the words by text."""
    in_word = is_word_byte(data)
    is_continuation = np.zeros(len(data) + 1, bool)
    is_continuation[1:-1] = in_word[1:] & in_word[:-1]
    is_continuation[offsets] = False
    starts = np.flatnonzero(in_word & ~is_continuation[:-1])
    lengths = np.flatnonzero(in_word & ~is_continuation[1:]) + 1 - starts
    return starts, lengths, np.searchsorted(starts, offsets)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 output function, a bijective mixer of unsigned 64-bit integers."""
    mixed = values + _GOLDEN
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def sliding_number_view(data: np.ndarray, dtype: str) -> np.ndarray:
    """Return a strided view whose element i is the `dtype` value starting at byte i, zero-padded at the end."""
    padded = np.concatenate([data, np.zeros(np.dtype(dtype).itemsize, np.uint8)])
    return np.ndarray(len(data) + 1, dtype, padded, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each span, in 8-byte blocks."""
    blocks = sliding_number_view(data, "<u8")
    hashes = splitmix64(
        blocks[starts] & _LOW_BYTES[np.minimum(lengths, 8)]
    ) + lengths.astype(np.uint64)
    long_spans = np.flatnonzero(lengths > 8)
    if len(long_spans):
        offsets = lengths_to_offsets((lengths[long_spans] - 1) // 8)
        span_idx = long_spans[parent_indices(offsets)]
        byte_pos = 8 * local_indices(offsets) + 8
        tail_blocks = (
            blocks[starts[span_idx] + byte_pos]
            & _LOW_BYTES[np.minimum(lengths[span_idx] - byte_pos, 8)]
        )
        hashes[long_spans] += np.add.reduceat(
            splitmix64(splitmix64(tail_blocks) + byte_pos.astype(np.uint64)),
            offsets[:-1],
        )
    return hashes


class StringIndex:
    """Maps byte strings to sequential ids in insertion order, using a fraction of the memory of a `dict`.

    Hash matches are verified by comparing bytes. On a hash collision, lookups of the later string simply miss.
    """

    def __init__(self) -> None:
        self.strings = pa.array([], pa.large_binary())
        self._hashes = np.zeros(0, np.uint64)
        self._numbers = np.zeros(0, np.int32)

    def add(self, strings: pa.LargeBinaryArray) -> None:
        """Add strings to the index, assigning them the next sequential ids."""
        hashes, order = self._sorted_hashes(strings)
        insert_positions = np.searchsorted(self._hashes, hashes, "right")
        self._hashes = np.insert(self._hashes, insert_positions, hashes)
        self._numbers = np.insert(
            self._numbers, insert_positions, order + len(self.strings)
        )
        self.strings = pa.concat_arrays([self.strings, strings])

    def find(self, strings: pa.LargeBinaryArray) -> np.ndarray:
        """Return the id of each string, or -1 if it is not found."""
        ids = np.full(len(strings), -1, np.int32)
        if len(self.strings):
            hashes, order = self._sorted_hashes(strings)
            ids[order] = self._numbers.take(
                np.searchsorted(self._hashes, hashes), mode="clip"
            )
            ids[
                pc.not_equal(self.strings.take(ids), strings).to_numpy(
                    zero_copy_only=False
                )
            ] = -1
        return ids

    @staticmethod
    def _sorted_hashes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = flat_bytes(strings)
        hashes = hash_spans(data, offsets[:-1], np.diff(offsets))
        order = np.argsort(hashes)
        return hashes[order], order
