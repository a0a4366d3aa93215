"""Test the vectorized batch helpers against plain Python equivalents."""

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from tardiline.llm import arrays
from tardiline.llm.chunks import ChunkCache, to_ragged_ids

TEXT_LISTS_STRATEGY = st.lists(
    st.text("aZé \t\n\x0b\x1c.", max_size=30), min_size=1, max_size=6
)


@given(TEXT_LISTS_STRATEGY)
def test_word_spans_match_python_split(texts):
    data, offsets = arrays.flat_bytes(pa.array(["skipped", *texts]).slice(1))
    starts, lengths, word_offsets = arrays.word_spans(data, offsets)
    words = [
        arrays.lower_ascii_bytes(data)[start : start + length].tobytes()
        for start, length in zip(starts, lengths)
    ]
    words_by_text = [
        words[start:end] for start, end in zip(word_offsets, word_offsets[1:])
    ]
    assert words_by_text == [text.encode().lower().split() for text in texts]


def test_hash_spans_depends_on_every_byte_and_position():
    base = b"abcdefgh" * 40
    strings = [base[:i] + b"?" + base[i + 1 :] for i in range(len(base))] + [
        b"",
        b"\0",
        b"\0\0",
        b"\1",
        base,
    ]
    data, offsets = arrays.flat_bytes(pa.array(strings * 2))
    hashes, duplicate_hashes = np.split(
        arrays.hash_spans(data, offsets[:-1], np.diff(offsets)), 2
    )
    assert len(set(hashes)) == len(strings)
    assert (hashes == duplicate_hashes).all()


def test_string_index_handles_hash_collisions(monkeypatch):
    monkeypatch.setattr(
        arrays, "hash_spans", lambda data, starts, lengths: lengths.astype(np.uint64)
    )
    index = arrays.StringIndex()
    index.add(pa.array([b"one", b"three"], pa.large_binary()))
    assert index.find(
        pa.array([b"three", b"two", b"one", b"eleven"], pa.large_binary())
    ).tolist() == [1, -1, 0, -1]


def test_splits_batches_by_byte_size_and_keeps_oversized_rows_intact():
    batch = pa.record_batch({"text": ["ab", "cd", "efghij", "", "k"]})
    sub_batches = arrays.split_batches_by_size([batch], "text", 4)
    assert [sub_batch["text"].to_pylist() for sub_batch in sub_batches] == [
        ["ab", "cd"],
        ["efghij"],
        ["", "k"],
    ]


@given(st.lists(TEXT_LISTS_STRATEGY, max_size=4))
def test_chunk_cache_overflow_does_not_change_token_ids(batches):
    cache = ChunkCache(lambda chunks: to_ragged_ids(chunks.to_pylist()), limit=100)
    for texts in batches:
        encoded = arrays.list_array(
            *cache.encode_texts(*arrays.flat_bytes(pa.array(texts)))
        )
        assert encoded.to_pylist() == [list(text.encode()) for text in texts]
