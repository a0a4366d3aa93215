"""Tests for near-duplicate detection against a brute-force pairwise comparison."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tardiline.llm import crowds, queries, shingles
from tardiline.llm.components import merge_components, empty_labels
from tardiline.llm.near_dedup import (
    SimilaritySettings,
    drop_near_duplicates,
    find_near_duplicates,
)
from tardiline.llm.sql import NEAR_DUPLICATES
from tests.llm.samples import documents, in_order, make_edge_case_rows, words
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    make_df,
    sample_data_dir,
    collect_stage_metrics,
    values,
)


def make_word_sequence(start, end, prefix="w"):
    return " ".join(f"{prefix}{i}" for i in range(start, end))


def brute_force_dedup(rows, shingle_size):
    token_lists = [words(text) for _, text in rows]
    shingle_sets = [
        {
            tuple(tokens[i : i + shingle_size])
            for i in range(max(bool(tokens), len(tokens) - shingle_size + 1))
        }
        for tokens in token_lists
    ]
    components = [{i} for i in range(len(rows))]
    for i, left in enumerate(shingle_sets):
        for j, right in enumerate(shingle_sets[:i]):
            if left and 100 * len(left & right) >= 80 * len(left | right):
                for member in (merged := components[i] | components[j]):
                    components[member] = merged
    min_ids = [
        min({rows[member][0] for member in component} - {None}, default=None)
        for component in components
    ]
    return in_order(
        (doc_id, len(shingle_set), min_id, doc_id == min_id)
        for (doc_id, _), shingle_set, min_id in zip(rows, shingle_sets, min_ids)
    )


def make_near_duplicate_rows():
    """Build a chain of overlapping texts, copies near the similarity threshold, and texts sharing only a passage."""
    rng = random.Random(2)
    texts = [
        make_word_sequence(9 * step, 9 * step + 100, "chain") for step in range(25)
    ]
    for _ in range(120):
        edited_words = make_word_sequence(0, 90, "copy").split()
        for pos in rng.sample(range(0, 90, 6), rng.randint(0, 4)):
            edited_words[pos] = "edit"
        texts.append(" ".join(edited_words))
    texts += [
        f"{make_word_sequence(0, 80, 'passage')} {make_word_sequence(0, rng.randint(5, 40), f'own{i}-')}"
        for i in range(80)
    ]
    texts += [
        make_word_sequence(0, 104),
        make_word_sequence(0, 84),
        make_word_sequence(0, 104, "v"),
        make_word_sequence(0, 83, "v"),
    ]
    rng.shuffle(texts)
    return list(enumerate(texts, start=100))


@pytest.mark.parametrize(("n_words", "shared"), [(4, 3), (40, 30), (4000, 3000)])
def test_minhash_estimates_jaccard_similarity_for_sparse_and_dense_sets(
    n_words, shared
):
    texts = [
        make_word_sequence(0, size, f"pair{pair}-")
        for pair in range(60)
        for size in (n_words, shared)
    ]
    signatures = shingles.sketches(*shingles.shingle_sets(pa.array(texts), 1), bins=160)
    assert (signatures[0::2] == signatures[1::2]).mean() == pytest.approx(
        0.75, abs=0.02
    )
    assert not np.intersect1d(signatures[0], signatures[2]).size


def test_components_match_brute_force(spark):
    rows = [
        *make_near_duplicate_rows(),
        *make_edge_case_rows(),
        (None, make_word_sequence(0, 104)),
    ]
    assert values(find_near_duplicates(documents(spark, rows))) == brute_force_dedup(
        rows, 5
    )


def test_finds_all_duplicates_when_documents_share_one_lsh_bucket(spark, monkeypatch):
    monkeypatch.setattr(
        shingles,
        "band_buckets",
        lambda signatures, bands: np.zeros((len(signatures), bands), np.int64),
    )
    rows = make_near_duplicate_rows()
    assert values(
        find_near_duplicates(documents(spark, rows), SimilaritySettings(4, bands=1))
    ) == brute_force_dedup(rows, 4)


def make_templated_rows(n_rows):
    """Build rows from a single template in which every tenth word takes one of two values."""
    rng = random.Random(n_rows)
    texts = (
        " ".join(f"w{pos}-{rng.randrange(2) * (pos % 10 == 5)}" for pos in range(200))
        for _ in range(n_rows)
    )
    return list(enumerate(texts))


def test_intersection_sizes_are_exact_for_common_and_rare_shingles():
    rng = random.Random(4)
    sets = [
        {
            *rng.sample(range(2500), 2000),
            *rng.sample(range(-9999, 0), rng.randrange(300)),
        }
        for _ in range(70)
    ]
    actual = crowds.intersection_sizes(
        *(
            pa.array(map(list, side), pa.list_(pa.int64()))
            for side in (sets[:30], sets[25:])
        )
    )
    assert actual.tolist() == [
        [len(left & right) for right in sets[25:]] for left in sets[:30]
    ]


def test_finds_all_duplicates_when_large_group_spans_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(crowds, "_MOST_BLOCK_SETS", 40)
    rows = make_templated_rows(200)
    assert values(find_near_duplicates(documents(spark, rows))) == brute_force_dedup(
        rows, 5
    )


def test_shuffle_records_scale_roughly_linearly_with_group_size(spark):
    def count_shuffle_records(n_rows):
        input_df = documents(spark, make_templated_rows(n_rows))
        stages = collect_stage_metrics(
            spark, lambda: find_near_duplicates(input_df, SimilaritySettings(7))
        )
        return sum(stage.shuffleWriteRecords() for stage in stages)

    assert count_shuffle_records(1200) < 2.4 * count_shuffle_records(600)


def test_sample_document_duplicates_match_reference_sql(spark):
    expected = (
        connect_duckdb(sample_data_dir("sf0.01")).sql(NEAR_DUPLICATES).to_arrow_table()
    )
    assert_same_rows(
        queries.near_duplicates(spark, sample_data_dir("sf0.01")), expected
    )


def test_deduplication_keeps_smallest_id_and_all_texts_without_words(spark):
    input_df = documents(
        spark,
        [
            (3, make_word_sequence(0, 50)),
            (2, make_word_sequence(0, 52).upper()),
            (4, None),
            (5, None),
            (6, "other"),
        ],
    )
    deduplicated_df = drop_near_duplicates(input_df)
    assert (deduplicated_df.columns, values(deduplicated_df, "doc_id")) == (
        input_df.columns,
        [2, 4, 5, 6],
    )
    assert drop_near_duplicates(documents(spark, [])).isEmpty()


def test_long_path_merged_in_two_batches_forms_one_component(spark):
    path = [*range(40, 60), *random.Random(3).sample(range(40), 40)]
    edges = list(zip(path, path[1:]))
    labels_df = merge_components(
        empty_labels(spark),
        make_df(spark, "a bigint, b bigint", [*edges[::2], (90, 91)]),
    )
    labels_df = merge_components(
        labels_df, make_df(spark, "a bigint, b bigint", edges[1::2])
    )
    assert values(labels_df) == [*((node, 0) for node in range(1, 60)), (91, 90)]
