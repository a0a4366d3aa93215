"""Chunk-level caching so that each distinct word is tokenized only once.

Subword tokenizers pre-tokenize text with a regex and never merge across the resulting boundaries. Each batch is
therefore split into chunks at positions where the common patterns always split. The distinct chunks are looked up
in a per-worker cache, and only cache misses are sent to the tokenizer.
"""

from collections.abc import Callable, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from tardiline.llm import arrays

CACHE_BYTES = 48 << 20


class WorkerSingleton[T]:
    """An object built lazily from broadcast arguments, once per Python worker, and reused across tasks."""

    def __init__(
        self, spark: SparkSession, factory: Callable[..., T], *arguments: object
    ) -> None:
        self._build = factory
        self._shared = spark.sparkContext.broadcast({"arguments": arguments})

    def get(self) -> T:
        """Return this worker's instance, which is released when the worker drops the broadcast."""
        state = self._shared.value
        if "built" not in state:
            state["built"] = self._build(*state["arguments"])
            del state["arguments"]
        return state["built"]


def find_chunk_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of valid chunk boundaries over all byte positions, including the end position.

    A boundary falls between an ASCII letter and an ASCII non-letter, or before a space followed by a visible ASCII
    character. Both rules depend only on the bytes from one before the position to one after it.
    """
    is_letter = (data | 32) - np.uint8(ord("a")) < 26
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_letter[:-1] & ~is_letter[1:] & (data[1:] < 128)
    is_boundary[:-2] |= (data[:-1] == ord(" ")) & (
        data[1:] - np.uint8(ord("!")) <= ord("~") - ord("!")
    )
    is_boundary[[0, -1]] = True
    return is_boundary


def to_ragged_ids(id_lists: Sequence[Sequence[int]]) -> tuple[np.ndarray, np.ndarray]:
    """Convert lists of token ids to a ragged array of (values, offsets)."""
    offsets = arrays.lengths_to_offsets(
        np.fromiter(map(len, id_lists), np.int64, len(id_lists))
    )
    return np.fromiter(chain.from_iterable(id_lists), np.int32, offsets[-1]), offsets


class ChunkCache:
    """Caches token ids by chunk. The cache is cleared when full, which does not affect results.

    `encode` maps an Arrow array of chunks to a ragged array of 32-bit ids.
    """

    def __init__(
        self,
        encode: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]],
        limit: int = CACHE_BYTES,
    ) -> None:
        self.encode, self._limit = encode, limit
        self._clear()

    def encode_texts(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode a ragged array of UTF-8 texts into a ragged array of token ids."""
        is_boundary = find_chunk_boundaries(data)
        is_boundary[offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        chunks = arrays.binary_array(data, chunk_offsets).dictionary_encode()
        return self.encode_chunks(chunks, np.searchsorted(chunk_offsets, offsets))

    def encode_chunks(
        self, chunks: pa.DictionaryArray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts that are already split into chunks; `offsets` delimits the chunks of each text."""
        if self._ids.nbytes + self._known.strings.nbytes > self._limit:
            self._clear()
        cache_indices = self._known.find(chunks.dictionary)
        misses = np.flatnonzero(cache_indices < 0)
        if len(misses):
            new_chunks = chunks.dictionary.take(misses)
            encoded = arrays.binary_array(*self.encode(new_chunks))
            cache_indices[misses] = len(self._ids) + np.arange(len(new_chunks))
            self._ids = pa.concat_arrays([self._ids, encoded])
            self._known.add(new_chunks)
            # Otherwise Arrow's pool retains the memory of the replaced arrays, several times the cache size.
            pa.default_memory_pool().release_unused()
        id_bytes, byte_offsets = arrays.concatenate_entries(
            self._ids.take(cache_indices), chunks.indices, offsets
        )
        return id_bytes.view(np.int32), byte_offsets // 4

    def _clear(self) -> None:
        self._known = arrays.StringIndex()
        self._ids = pa.array([], pa.large_binary())
