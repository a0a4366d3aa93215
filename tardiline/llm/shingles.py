"""Compute word shingle sets and their one-permutation MinHash sketches for batches of texts."""

import numpy as np
import pyarrow as pa
import xxhash

from tardiline.llm import arrays

_MULTIPLIER = np.uint64(0xD1342543DE82EF95)
_PROBES_AT_ONCE = 8


def shingle_sets(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes, in a ragged array of values and offsets.

    ASCII letters are lowercased and words are split on ASCII whitespace. A text shorter than `words` words produces
    one shingle, and a text with no words produces none.
    """
    data, offsets = arrays.flat_bytes(texts)
    starts, lengths, word_offsets = arrays.word_spans(data, offsets)
    hashes = arrays.splitmix64(
        arrays.hash_spans(arrays.lower_ascii_bytes(data), starts, lengths)
    )
    # Zero-pad each text so that a short text's shingle does not extend into the next text.
    padded = np.insert(hashes, np.repeat(word_offsets[1:], words - 1), 0)
    combined = _combine_hashes(
        [padded[shift : len(padded) - (words - 1) + shift] for shift in range(words)]
    )

    n_words = np.diff(word_offsets)
    offsets = arrays.lengths_to_offsets(np.maximum(n_words - (words - 1), n_words > 0))
    text_starts = word_offsets[:-1] + (words - 1) * np.arange(len(n_words))
    shingles = combined[
        np.repeat(text_starts, np.diff(offsets)) + arrays.local_indices(offsets)
    ]
    for text_shingles in np.split(shingles, offsets[1:-1]):
        text_shingles.sort()
    distinct_indices = np.flatnonzero(_run_start_mask(shingles, offsets))
    return shingles[distinct_indices], np.searchsorted(distinct_indices, offsets)


def fingerprints(shingles: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return a 128-bit digest of each shingle set."""
    return pa.array(
        [
            xxhash.xxh3_128_digest(hashes)
            for hashes in np.split(shingles, offsets[1:-1])
        ],
        pa.binary(),
    )


def sketches(shingles: np.ndarray, offsets: np.ndarray, bins: int) -> np.ndarray:
    """Return a MinHash signature of `bins` values per set; two sets match in a bin with their Jaccard probability.

    One-permutation hashing splits the range of a single hash into bins (Li, Owen and Zhang, 2012). Empty bins are
    densified by copying the first filled bin in a per-bin random probe sequence shared by all sets (Shrivastava, 2017).
    """
    bin_ids = ((shingles >> np.uint64(32)) * np.uint64(bins) >> np.uint64(32)).astype(
        np.int64
    )
    min_indices = np.flatnonzero(_run_start_mask(bin_ids, offsets))
    cells = (
        arrays.parent_indices(np.searchsorted(min_indices, offsets)),
        bin_ids[min_indices],
    )
    signatures, is_filled = (
        np.zeros((len(offsets) - 1, bins), dtype) for dtype in (np.uint64, bool)
    )
    signatures[cells], is_filled[cells] = shingles[min_indices], True

    rows, empty_bins = np.nonzero(~is_filled & is_filled.any(axis=1, keepdims=True))
    probe_keys = np.arange(bins, dtype=np.uint64)[:, None] << np.uint64(32) | np.arange(
        _PROBES_AT_ONCE, dtype=np.uint64
    )
    while len(rows):
        probed_bins = (arrays.splitmix64(probe_keys) % np.uint64(bins)).astype(
            np.int64
        )[empty_bins]
        hits = is_filled[rows[:, None], probed_bins]
        found = hits.any(axis=1)
        signatures[rows[found], empty_bins[found]] = signatures[
            rows[found], probed_bins[found, hits[found].argmax(axis=1)]
        ]
        rows = rows[~found]
        empty_bins = empty_bins[~found]
        probe_keys = probe_keys + np.uint64(_PROBES_AT_ONCE)
    return signatures


def band_buckets(signatures: np.ndarray, bands: int) -> np.ndarray:
    """Return `bands` LSH bucket ids per signature, each a hash of the band's index and bin values."""
    band_ids = np.broadcast_to(
        np.arange(bands, dtype=np.uint64), (len(signatures), bands)
    )
    return _combine_hashes(
        [band_ids, *np.split(signatures, signatures.shape[1] // bands, axis=1)]
    ).view(np.int64)


def _combine_hashes(parts: list[np.ndarray]) -> np.ndarray:
    combined = parts[0].copy()
    for part in parts[1:]:
        combined *= _MULTIPLIER
        combined += part
    return arrays.splitmix64(combined)


def _run_start_mask(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    is_start = np.ones(len(values) + 1, bool)
    is_start[1:-1] = values[1:] != values[:-1]
    is_start[offsets] = True
    return is_start[:-1]
