"""Tests that token files round-trip the tokenizer's output exactly."""

import json
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tardiline.llm import queries
from tardiline.llm.corpus import get_tokenizer_path
from tardiline.llm.token_files import (
    pack,
    read_shard,
    read_token_files,
    unpack,
    write_token_files,
)
from tests.llm.samples import documents, in_order, make_edge_case_rows, generate_text
from tests.support import configured, connect_duckdb, sample_data_dir, values

ROWS = make_edge_case_rows() + [(1000 - i, generate_text(40, i)) for i in range(60)]


@pytest.fixture(scope="module")
def vocabulary():
    return get_tokenizer_path(queries.WORD_VOCABULARY)


@pytest.fixture(scope="module")
def encode(vocabulary):
    tokenizer = Tokenizer.from_file(vocabulary)
    tokenizer.encode_special_tokens = True
    return lambda text: np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
    )


@pytest.fixture(scope="module")
def folder(spark, vocabulary, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("tokens") / "with space"
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        write_token_files(
            documents(spark, ROWS),
            str(output_dir),
            vocabulary,
            end_id=1,
            shard_tokens=300,
        )
    return output_dir


@given(
    st.lists(
        st.integers(0, 2**32 - 1)
        | st.sampled_from([255, 256, 65_535, 65_536, 2**24 - 1, 2**24])
    )
)
def test_pack_round_trips_and_uses_minimal_bytes(numbers):
    control, data = pack(np.array(numbers, np.uint32))
    assert unpack(control, data, len(numbers)).tolist() == numbers
    assert (
        len(data)
        == sum(max(1, (number.bit_length() + 7) // 8) for number in numbers)
        + -len(numbers) % 4
    )


def test_packed_group_byte_layout():
    control, data = pack(np.array([1, 0x0302, 0x060504, 0x0A090807], np.uint32))
    assert (control.tolist(), data.tolist()) == ([0b11_10_01_00], list(range(1, 11)))


def test_rows_round_trip_in_id_order_with_contiguous_offsets(spark, folder, encode):
    stored = values(
        read_token_files(spark, str(folder)), "start", "n_tokens", "doc_id", "ids"
    )
    assert in_order(row[2:] for row in stored) == in_order(
        (doc_id, encode(text).tobytes()) for doc_id, text in ROWS
    )
    offsets, lengths, (first_doc_id, *doc_ids), _ = zip(*stored)
    assert list(offsets) == [0, *np.cumsum(lengths)[:-1]]
    assert (first_doc_id, doc_ids) == (None, sorted(doc_ids))


def test_shards_can_be_read_in_name_order_without_spark(spark, folder):
    rank_to_id = json.loads((folder / "manifest.json").read_text())["id_of_rank"]
    shards = sorted((folder / "shards").iterdir())
    stream = np.concatenate(
        [
            read_shard(shard.read_bytes(), np.array(rank_to_id, "<u4"))[1]
            for shard in shards
        ]
    )
    assert len(shards) > 8
    assert stream.tobytes() == b"".join(
        ids for _, ids in values(read_token_files(spark, str(folder)), "start", "ids")
    )
    counts = Counter(stream.tolist())
    assert rank_to_id == sorted(
        counts, key=lambda token_id: (-counts[token_id], token_id)
    )
    assert sum(shard.stat().st_size for shard in shards) < 1.5 * len(stream)


def test_rejects_corrupt_shards_and_existing_output(spark, folder, vocabulary):
    # The shard is corrupted on purpose.
    content = min((folder / "shards").iterdir()).read_bytes()
    for corrupted in (b"", content[:-1], content[:-1] + bytes([content[-1] ^ 1])):
        with pytest.raises(ValueError, match="damaged"):
            read_shard(corrupted, np.arange(50_000))
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, ROWS), str(folder), vocabulary, end_id=1)


def test_interrupted_write_can_be_retried(spark, vocabulary, encode, tmp_path):
    (tmp_path / "shards").mkdir()
    (tmp_path / "shards/0000009-0000000.tok").write_bytes(b"made-up remains")
    write_token_files(
        documents(spark, [(1, "again")]), str(tmp_path), vocabulary, end_id=1
    )
    assert values(read_token_files(spark, str(tmp_path)), "ids") == [
        encode("again").tobytes()
    ]


def test_empty_input_writes_empty_dataset(spark, vocabulary, tmp_path):
    write_token_files(documents(spark, []), str(tmp_path), vocabulary, end_id=1)
    assert read_token_files(spark, str(tmp_path)).isEmpty()


def test_sample_document_digests_match_tokenizer(spark, encode):
    expected, offset = [], 0
    rows = (
        connect_duckdb(sample_data_dir("sf0.001"))
        .sql("SELECT doc_id, text FROM documents ORDER BY 1")
        .fetchall()
    )
    for doc_id, text in rows:
        token_ids = encode(text)
        expected.append((doc_id, offset, len(token_ids), zlib.crc32(token_ids)))
        offset += len(token_ids)
    assert (
        values(queries.token_file_digests(spark, sample_data_dir("sf0.001")))
        == expected
    )
