"""Test frequent phrase and collocation mining against brute-force n-gram counts."""

import random
import re
from collections import Counter
from functools import reduce

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tardiline.llm.collocations import mine_collocations, score_phrases
from tardiline.llm.frequent_phrases import (
    MisraGries,
    PhraseCounts,
    count_frequent_phrases,
)
from tardiline.llm.queries import phrase_collocations
from tardiline.llm.sql import PHRASE_COLLOCATIONS
from tests.llm.samples import documents, make_edge_case_rows, generate_text
from tests.support import (
    assert_same_rows,
    configured,
    connect_duckdb,
    make_df,
    sample_data_dir,
    collect_stage_metrics,
    values,
)


def reference_ngram_counts(rows, max_words=4):
    counts = Counter()
    for _, text, lang in rows:
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").encode().lower().decode()
        ):
            words = re.findall(r"[^\x20\x09]+", segment)
            for n_words in range(1, max_words + 1):
                phrases = zip(*(words[offset:] for offset in range(n_words)))
                counts.update(
                    ("und" if lang is None else lang, phrase) for phrase in phrases
                )
    return counts


def reference_collocations(rows, min_count, top):
    counts, ranked = reference_ngram_counts(rows), []
    for language in sorted({lang for lang, _ in counts}):
        freq = {
            phrase: count
            for (lang, phrase), count in counts.items()
            if lang == language
        }
        total_words = sum(count for phrase, count in freq.items() if len(phrase) == 1)
        candidates = {
            phrase
            for phrase, count in freq.items()
            if len(phrase) > 1 and count >= min_count
        }
        subphrase_pairs = (
            (parent, parent[i:j])
            for parent in candidates
            for j in range(len(parent) + 1)
            for i in range(j)
        )
        subsumed = {
            sub
            for parent, sub in subphrase_pairs
            if sub != parent and 100 * freq[parent] >= 80 * freq[sub]
        }
        scored = []
        for phrase in candidates - subsumed:
            split_counts = [
                (freq[phrase[:k]], freq[phrase[k:]]) for k in range(1, len(phrase))
            ]
            score, _, weakest_split = min(
                (2_000_000 * freq[phrase] // sum(split), k, split)
                for k, split in enumerate(split_counts)
            )
            scored.append(
                (" ".join(phrase), freq[phrase], *weakest_split, total_words, score)
            )
        scored.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
        ranked += [(language, rank, *row) for rank, row in enumerate(scored[:top], 1)]
    return ranked


def make_corpus():
    rng = random.Random(3)
    tokens = [
        *"a b c É é New York CITY 日本".split(),
        "new york",
        "x y z w",
        *".,;:!?\n\r\x0b\x0c\t\xa0",
    ]
    rows = [
        (
            doc_id,
            " ".join(rng.choices(tokens, k=rng.randint(0, 90))),
            rng.choice(["en", "sv", "", "und", None]),
        )
        for doc_id in range(300)
    ]
    tied_rows = [(0, "tie one. tie two.ｚ ｚ!🚌 🚌,glued,glued", "xx")] * 5
    return [
        *rows,
        *tied_rows,
        (1, "ha " * 40, "xx"),
        *((*row, "odd") for row in make_edge_case_rows()),
    ]


@given(
    st.lists(st.lists(st.integers(0, 30), max_size=40), max_size=8), st.integers(1, 12)
)
def test_merged_summaries_keep_every_frequent_key(partitions, threshold):
    exact_counts = Counter(key for partition in partitions for key in partition)
    capacity = exact_counts.total() // threshold + 1
    summaries = [
        MisraGries.of(
            np.array(partition, np.uint32), np.ones(len(partition), np.uint32)
        )
        for partition in partitions
    ]
    partial_merges = (
        reduce(
            lambda acc, x: acc.merge(x, capacity), summaries[offset::2], MisraGries()
        )
        for offset in (0, 1)
    )
    merged = MisraGries.merge(*partial_merges, capacity)
    counters = dict(zip(merged.keys.tolist(), merged.counters.tolist()))
    assert len(counters) <= capacity and merged.error < threshold
    assert all(
        0 <= count - counters.get(key, 0) <= merged.error
        for key, count in exact_counts.items()
    )
    assert {key for key, count in exact_counts.items() if count >= threshold} <= set(
        merged.survivors(threshold).tolist()
    )


@pytest.mark.parametrize(("min_count", "top"), [(2, 10_000), (5, 7)])
def test_collocations_match_reference(spark, min_count, top):
    result_df = mine_collocations(documents(spark, make_corpus()), min_count, top=top)
    assert values(result_df) == reference_collocations(make_corpus(), min_count, top)


def test_keeps_phrase_at_threshold_that_occurs_once_per_block(spark):
    rows = [
        (
            doc_id,
            f"{generate_text(300, doc_id)}. just enough. {'one short' * (doc_id > 0)}",
            "en",
        )
        for doc_id in range(30)
    ]
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}):
        counts = count_frequent_phrases(documents(spark, rows), partition_mass=2000)
    expected = {
        " ".join(phrase): count
        for (_, phrase), count in reference_ngram_counts(rows).items()
        if count >= 30
    }
    assert dict(values(counts.phrases, "phrase", "count")) == expected
    assert expected["just enough"] == 30 and "one short" not in expected


def test_larger_corpus_adds_tasks_without_extra_shuffles(spark):
    def get_post_shuffle_task_counts(n_rows):
        docs_df = documents(
            spark, [(doc_id, "to be or not " * 25, "en") for doc_id in range(n_rows)]
        )
        stages = collect_stage_metrics(
            spark, lambda: count_frequent_phrases(docs_df, partition_mass=101)
        )
        return sorted(
            stage.numTasks() for stage in stages if stage.shuffleReadRecords()
        )

    small = get_post_shuffle_task_counts(40)
    large = get_post_shuffle_task_counts(80)
    assert (small.count(40), large.count(80), len(large)) == (2, 2, len(small))


def test_phrases_shared_by_all_blocks_are_not_shuffled_as_one_row_per_block(spark):
    rows = [
        (doc_id, " ".join(f"w{word}" for word in range(2000)), "en")
        for doc_id in range(30)
    ]
    results = []
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}):
        stages = collect_stage_metrics(
            spark,
            lambda: results.append(count_frequent_phrases(documents(spark, rows))),
        )
    expected = [
        (lang, " ".join(phrase), len(phrase), count)
        for (lang, phrase), count in reference_ngram_counts(rows).items()
    ]
    assert values(results[0].phrases) == sorted(expected)
    assert sum(stage.shuffleWriteRecords() for stage in stages) < len(expected)


def test_scores_are_exact_beyond_64_bits(spark):
    phrase_count = 3 * 10**18
    left_count = 9 * 10**18
    right_count = 3 * 10**18 + 1
    rows = [
        ("en", "x y", 2, phrase_count),
        ("en", "x", 1, left_count),
        ("en", "y", 1, right_count),
    ]
    phrases_df = make_df(
        spark, "lang string, phrase string, n_words int, count bigint", rows
    )
    assert values(score_phrases(PhraseCounts(phrases_df, None)), "score") == [499_999]


@pytest.mark.parametrize("rows", [[], [(None, None, None), (1, " .\n", "en")]])
def test_corpus_without_words_returns_no_rows(spark, rows):
    assert values(mine_collocations(documents(spark, rows), min_count=1)) == []


def test_sample_corpus_matches_sql_reference(spark):
    data_dir = sample_data_dir("sf0.01")
    expected = connect_duckdb(data_dir).sql(PHRASE_COLLOCATIONS).to_arrow_table()
    assert expected.num_rows
    assert_same_rows(phrase_collocations(spark, data_dir), expected)
