"""Tests for language identification: phrase counts against a naive parser, and held-out accuracy."""

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tardiline.llm import queries
from tardiline.llm.arrays import flat_bytes
from tardiline.llm.language_id import (
    PhraseCounter,
    identify_languages,
    split_into_windows,
    filter_by_language_score,
    build_reference_texts,
)
from tests.llm.samples import documents, make_edge_case_rows, generate_text
from tests.support import sample_data_dir, values

SYLLABLES = {
    "north": "ka lo mi ren tu",
    "south": "ka lo mé ran ut",
    "east": "да ло ми рен",
}


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (doc_id, generate_text(80, doc_id, SYLLABLES[lang]), lang)
        for doc_id, lang in enumerate([*SYLLABLES] * 20)
    ]
    return documents(
        spark,
        [
            *rows,
            (None, None, "mute"),
            (70, "123", "mute"),
            (71, "unlabelled", None),
            rows[0],
        ],
    )


@pytest.fixture(scope="module")
def references(labelled):
    return build_reference_texts(labelled)


def naive_phrase_count(reference, text):
    n_phrases, start = 0, 0
    while start < len(text):
        end = start + 1
        while end < len(text) and text[start : end + 1] in reference:
            end += 1
        n_phrases, start = n_phrases + 1, end
    return n_phrases


def assert_phrase_counts_match_naive(reference, texts):
    counts = PhraseCounter(reference.encode()).count(
        *split_into_windows(*flat_bytes(pa.array(texts)))
    )
    assert counts.tolist() == [naive_phrase_count(reference, text) for text in texts]


@given(
    st.text("abc", min_size=1, max_size=40),
    st.text("abcd", min_size=1, max_size=40),
    st.integers(1, 60),
)
def test_phrase_counter_uses_longest_match_in_reference(reference, text, repeats):
    assert_phrase_counts_match_naive(reference, [text, text * repeats])


def test_matches_span_window_boundaries():
    reference = f"{generate_text(2000, 1)} {'z' * 7}"
    texts = [generate_text(50 * seed, seed) for seed in range(2, 40)] + [
        reference,
        "z" * 256,
        *["z" * 5000] * 40,
    ]
    assert_phrase_counts_match_naive(reference, texts)


def test_shared_training_header_does_not_affect_predictions(spark):
    langs = [*SYLLABLES] * 500
    header = "We use cookies. " * 23
    rows = [
        (doc_id, header + generate_text(60, doc_id, SYLLABLES[lang]), lang)
        for doc_id, lang in enumerate(langs)
    ]
    held_out_df = documents(
        spark,
        [
            (doc_id, generate_text(30, -doc_id - 0.5, SYLLABLES[lang]))
            for doc_id, lang in enumerate(langs[:150])
        ],
    )
    result_df = identify_languages(
        held_out_df, build_reference_texts(documents(spark, rows))
    )
    assert values(result_df, "doc_id", "lang_pred") == list(enumerate(langs[:150]))


def test_ties_are_broken_alphabetically(spark):
    result_df = identify_languages(
        documents(spark, [(1, "kalo")]), dict.fromkeys(["west", "east"], b" kalo ")
    )
    assert values(result_df) == [(1, "east", 0.5)]


def test_accuracy_on_held_out_sample_documents(spark):
    data_dir = sample_data_dir("sf0.01")
    result_df = queries.document_languages(spark, data_dir).join(
        spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id"
    )
    result_df = result_df.drop("text").toArrow().to_pandas()
    assert len(result_df) == 1000
    assert result_df.held_out.mean() == pytest.approx(1 / 3, abs=0.05)
    assert (result_df.lang_pred == result_df.lang)[result_df.held_out].mean() > 0.98
    assert result_df.score.between(0, 1).all()


def test_prediction_uses_full_text_and_ignores_case_and_label(spark, references):
    mostly_south = f"{generate_text(3000, 1, SYLLABLES['north'])} {generate_text(9000, 2, SYLLABLES['south'])}"
    uppercase_east = generate_text(9, 3, SYLLABLES["east"]).upper()
    rows = [
        (1, mostly_south, "north"),
        (2, uppercase_east, "north"),
        (3, "REN!! TUMI!!", "east"),
    ]
    assert values(
        identify_languages(documents(spark, rows), references), "doc_id", "lang_pred"
    ) == [
        (1, "south"),
        (2, "east"),
        (3, "north"),
    ]


def test_only_texts_without_letters_are_undetermined(spark, references):
    actual = values(
        identify_languages(documents(spark, make_edge_case_rows()), references)
    )
    assert len(actual) == len(make_edge_case_rows())
    assert all(0 <= score <= 1 for *_, score in actual)
    expected = [
        (doc_id, "und", 0)
        for doc_id, text in make_edge_case_rows()
        if not any(map(str.isalpha, text or ""))
    ]
    assert [row for row in actual if row[1] not in SYLLABLES] == expected


def test_reference_sample_is_bounded_and_independent_of_partitioning(
    labelled, references
):
    assert references.keys() == SYLLABLES.keys()
    capped_references = build_reference_texts(
        labelled, documents_per_language=5, total_bytes=6000
    )
    assert capped_references == build_reference_texts(
        labelled.repartition(7), documents_per_language=5, total_bytes=6000
    )
    full_texts = {f" {text}".encode() for text in values(labelled, "text")}
    for reference in capped_references.values():
        assert (
            1000
            < len(reference)
            == 1 + sum(len(text) for text in full_texts if text in reference)
            <= 2000
        )
    assert {
        reference[:-1]
        for reference in build_reference_texts(labelled, total_bytes=9).values()
    } < full_texts


def test_filter_drops_only_texts_without_a_known_language(spark, references):
    input_df = documents(
        spark,
        [
            (1, "kalo"),
            (1, "kalo"),
            (None, "ми"),
            (2, None),
            (3, "42"),
            (4, "日本語のテキスト"),
        ],
    )
    filtered_df = filter_by_language_score(input_df, references)
    assert (filtered_df.columns, values(filtered_df, "doc_id")) == (
        input_df.columns,
        [1, 1, None],
    )


def test_handles_empty_training_set_and_empty_input(spark, references):
    assert build_reference_texts(documents(spark, [])) == {}
    assert values(identify_languages(documents(spark, [(1, "text")]), {})) == [
        (1, "und", 0)
    ]
    assert identify_languages(documents(spark, []), references).isEmpty()
