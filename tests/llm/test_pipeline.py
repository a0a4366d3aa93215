"""Tests for each stage of the corpus pipeline, using synthetic documents."""

from collections import Counter
from hashlib import sha256

import pytest

import corpus_pipeline
from tardiline.operators.scratch import materialize
from tests.llm.samples import documents, make_edge_case_rows, generate_text, words
from tests.support import values

CLEAN_ROWS = [
    (100 + i, generate_text(100, i + 1), "north", "ab"[i % 2]) for i in range(60)
]
DIRTY_ROWS = [
    (200, "12 34", "north", "a"),
    (201, None, None, None),
    (202, CLEAN_ROWS[0][1].upper(), "north", "a"),
    (203, CLEAN_ROWS[1][1] + " one more", None, "b"),
    CLEAN_ROWS[2],
]


def run_stages_individually(spark, docs_df):
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        docs_df = results[name] = materialize(stage(spark, docs_df, "unused"), name)
    return results


@pytest.fixture(scope="module")
def results(spark):
    return run_stages_individually(spark, documents(spark, CLEAN_ROWS + DIRTY_ROWS))


def test_each_filter_drops_only_expected_rows(spark, results):
    expected_counts = Counter(row[0] for row in CLEAN_ROWS + DIRTY_ROWS)
    for name, dropped_ids in [
        ("language_id", [200, 201]),
        ("exact_dedup", [100, 102]),
        ("near_dedup", [203]),
    ]:
        expected_counts -= Counter(dropped_ids)
        assert Counter(values(results[name], "doc_id")) == expected_counts
    assert [df.columns for df in results.values()][:-1] == [
        documents(spark, []).columns
    ] * 4


def test_source_mix_is_applied_and_every_copy_is_encoded(results):
    mixed_rows = values(results["source_mix"], "doc_id", "source", "text")
    assert Counter(source for _, source, text in mixed_rows for _ in words(text)) == {
        "a": 2000,
        "b": 4000,
    }
    digests = [
        (doc_id, sha256(text.encode()).hexdigest()) for doc_id, _, text in mixed_rows
    ]
    assert values(results["byte_bpe"], "doc_id", "decoded_sha256") == digests


def test_pipeline_handles_edge_case_rows(spark, tmp_path):
    documents(spark, [(*row, "north") for row in make_edge_case_rows()]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    texts_with_letters = {
        tuple(words(text))
        for _, text in make_edge_case_rows()
        if any(map(str.isalpha, text or ""))
    }
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == len(texts_with_letters)


def test_language_filter_warns_and_keeps_unlabelled_corpus(spark):
    unlabelled_df = documents(spark, [row[:2] for row in CLEAN_ROWS + DIRTY_ROWS])
    with pytest.warns(UserWarning, match="no text has a label"):
        assert (
            corpus_pipeline.filter_by_language(spark, unlabelled_df, "unused").count()
            == len(CLEAN_ROWS + DIRTY_ROWS) - 2
        )


@pytest.mark.filterwarnings("ignore:no text has a label")
def test_all_stages_handle_empty_input(spark):
    assert all(
        df.isEmpty()
        for df in run_stages_individually(spark, documents(spark, [])).values()
    )
