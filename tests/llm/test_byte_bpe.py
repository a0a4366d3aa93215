"""Test byte-level BPE against tiktoken as the reference implementation."""

from hashlib import sha256

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tardiline.llm import arrays, queries
from tardiline.llm.byte_bpe import SPLIT_PATTERN, ByteBpe, PrefixEncoder, read_ranks
from tardiline.llm.chunks import ChunkCache, to_ragged_ids
from tardiline.llm.corpus import get_tokenizer_path
from tests.llm.samples import documents, in_order, make_edge_case_rows
from tests.support import connect_duckdb, sample_data_dir, values

EDGE_CASE_TEXT_STRATEGY = st.text("aabels't  \n\n\t1.,é日\xa0\x1c", max_size=30)


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(get_tokenizer_path(queries.BYTE_VOCABULARY))


def make_tiktoken_encoder(ranks):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(scope="module")
def expected(ranks):
    return make_tiktoken_encoder(ranks)


@pytest.fixture(scope="module")
def encoder(ranks):
    return PrefixEncoder(ranks)


@pytest.fixture(scope="module")
def codec(spark):
    return ByteBpe(spark, get_tokenizer_path(queries.BYTE_VOCABULARY))


@settings(max_examples=400, deadline=None)
@given(text=EDGE_CASE_TEXT_STRATEGY | st.text())
def test_full_and_chunked_encoding_match_tiktoken(encoder, expected, text):
    cache = ChunkCache(
        lambda chunks: to_ragged_ids(
            [expected(chunk.decode()) for chunk in chunks.to_pylist()]
        )
    )
    assert encoder.ids(encoder.table(text)) == expected(text)
    assert cache.encode_texts(*arrays.flat_bytes(pa.array([text])))[
        0
    ].tolist() == expected(text)


def test_prefix_table_encodes_every_prefix_of_a_word(encoder, expected):
    word = "internationalisationsbestrebungen"
    table = encoder.table(word)
    assert all(
        encoder.ids(table[:end]) == expected(word[:end]) for end in range(len(word) + 1)
    )


@settings(deadline=None)
@given(
    st.lists(st.text("ab", min_size=2, max_size=4), unique=True, max_size=12),
    st.text("ab", max_size=14),
)
def test_arbitrary_merge_order_matches_tiktoken(tokens, text):
    vocabulary = [*(bytes([byte]) for byte in range(256)), *map(str.encode, tokens)]
    ranks = {token: rank for rank, token in enumerate(vocabulary)}
    encoder = PrefixEncoder(ranks)
    assert encoder.ids(encoder.table(text)) == make_tiktoken_encoder(ranks)(text)


@settings(max_examples=600, deadline=None)
@given(
    before=EDGE_CASE_TEXT_STRATEGY,
    removed=EDGE_CASE_TEXT_STRATEGY,
    added=EDGE_CASE_TEXT_STRATEGY,
    after=EDGE_CASE_TEXT_STRATEGY,
)
def test_incremental_edit_matches_full_recompute(
    encoder, before, removed, added, after
):
    old = before + removed + after
    new = before + added + after
    assert encoder.edit(
        old, encoder.table(old), len(before), len(before + removed), added
    ) == (new, encoder.table(new))


def test_edit_recomputes_only_nearby_entries(encoder):
    text = "many words " * 500
    table = [-2] * 2700 + encoder.table(text)[2700:2800] + [-2] * 2700
    assert encoder.edit(text, table, 2750, 2752, "changed")[1].count(-2) == 5400


def test_edge_case_rows_round_trip(spark, codec, expected):
    decoded_df = codec.decode(codec.encode(documents(spark, make_edge_case_rows())))
    assert values(decoded_df) == in_order(
        (doc_id, expected(text or ""), (text or "").encode())
        for doc_id, text in make_edge_case_rows()
    )
    assert codec.decode(codec.encode(documents(spark, []))).isEmpty()


def test_stored_prefix_tables_support_appends_and_replacements(spark, codec, expected):
    stored_df = codec.tabulate(
        documents(spark, [(1, "The intern"), (2, "naïve café"), (3, None)])
    )
    is_replaced = F.col("doc_id") == 2
    edits = {
        "start": F.when(is_replaced, 1),
        "end": F.when(is_replaced, 5),
        "replacement": F.lit("ational"),
    }
    expected_texts = ["The international", "national café", "ational"]
    assert [
        row[1:]
        for row in values(
            codec.edit(stored_df.withColumns(edits)), "doc_id", "text", "ids"
        )
    ] == [(text, expected(text)) for text in expected_texts]


def test_sample_document_digests_match_tiktoken(spark, expected):
    rows = (
        connect_duckdb(sample_data_dir("sf0.001"))
        .sql("SELECT doc_id, text FROM documents ORDER BY 1")
        .fetchall()
    )
    assert values(queries.byte_bpe_digests(spark, sample_data_dir("sf0.001"))) == [
        (
            doc_id,
            len(ids),
            sha256(",".join(map(str, ids)).encode()).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )
        for doc_id, text in rows
        for ids in [expected(text)]
    ]
