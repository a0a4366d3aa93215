"""Tests for attention gradients against finite differences, and scores against naive counts and held-out text."""

import math
import random
import subprocess
import sys
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
import tiktoken
from pyspark import cloudpickle

from tardiline.llm import lm_scoring, queries
from tardiline.llm.attention import Network
from tardiline.llm.byte_bpe import read_ranks
from tardiline.llm.corpus import get_tokenizer_path
from tardiline.llm.lm_scoring import TrainingSettings, train_language_model
from tests.llm.samples import documents, in_order, make_edge_case_rows, words
from tests.support import connect_duckdb, sample_data_dir, values

SMALL_NETWORK = Network(inputs=9, width=4, hidden=5, classes=3, context=6, stride=4)
TRAINING_CONFIG = TrainingSettings(passes=32, common_words=4)
WORD_PAIRS = {"red": "fox", "blue": "bird", "green": "frog", "black": "cat"}


def phrases(seed, pairs=WORD_PAIRS):
    """Generate text in which each animal depends only on the colour three words earlier."""
    return " ".join(
        f"{colour} is the {pairs[colour]}"
        for colour in random.Random(seed).choices(list(pairs), k=50)
    )


def unigram_baseline(training, texts):
    counts = Counter(token for text in training for token in [*words(text), None])
    total = counts.total()
    for text in texts:
        tokens = [*words(text), None]
        score = sum(
            math.log10((counts[token] + 0.5) / (total + 0.5 * (len(counts) + 1)))
            for token in tokens
        )
        yield len(tokens), sum(token in counts for token in tokens), total, score


@pytest.fixture(scope="module")
def weights():
    return 0.4 * np.random.default_rng(0).standard_normal(
        len(SMALL_NETWORK.initial_weights(0))
    )


@pytest.fixture(scope="module")
def training():
    return [(doc_id, phrases(doc_id)) for doc_id in range(100)] + [
        row for row in make_edge_case_rows() if len(row[1] or "") < 5000
    ]


@pytest.fixture(scope="module")
def model(spark, training):
    return train_language_model(
        documents(spark, training),
        get_tokenizer_path(queries.BYTE_VOCABULARY),
        TRAINING_CONFIG,
    )


@pytest.mark.parametrize("n", [5, 101])
def test_gradients_match_finite_differences(weights, n):
    rng = np.random.default_rng(1)
    inputs = rng.integers(9, size=(n, 6))
    targets = rng.integers(3, size=(n, 4))
    loss_mask = rng.random((n, 4)) < 0.8

    def compute_loss(params):
        return -np.log(SMALL_NETWORK.probabilities(params, inputs, targets))[
            loss_mask
        ].mean()

    expected = [
        (compute_loss(weights + step) - compute_loss(weights - step)) / 2e-6
        for step in 1e-6 * np.eye(len(weights))
    ]
    np.testing.assert_allclose(
        SMALL_NETWORK.gradient(weights, inputs, targets, loss_mask),
        expected,
        rtol=1e-5,
        atol=1e-7,
    )


def test_predictions_stay_normalised_and_causal_with_large_logits(weights):
    large_weights = (12 * weights).astype(np.float32)
    inputs = np.random.default_rng(2).integers(9, size=(60, 6))
    inputs[30:, :4] = inputs[:30, :4]
    class_probs = np.stack(
        [
            SMALL_NETWORK.probabilities(large_weights, inputs, np.full((60, 4), target))
            for target in range(3)
        ]
    )
    assert (class_probs > 0).all()
    np.testing.assert_allclose(class_probs.sum(axis=0), 1, rtol=1e-5)
    np.testing.assert_allclose(
        class_probs[:, :30, :2], class_probs[:, 30:, :2], rtol=1e-3
    )


def test_predictions_are_normalised_and_causal(weights):
    inputs = np.array([[1, 2, 3, 4, 5, 6], [1, 2, 3, 4, 8, 8], [7, 2, 3, 4, 5, 6]])
    class_probs = np.stack(
        [
            SMALL_NETWORK.probabilities(weights, inputs, np.full((3, 4), target))
            for target in range(3)
        ]
    )
    np.testing.assert_allclose(class_probs.sum(axis=0), 1)
    baseline, suffix_changed, prefix_changed = class_probs[0]
    assert np.isclose(baseline, suffix_changed, rtol=1e-12).tolist() == [
        True,
        True,
        False,
        False,
    ]
    assert (baseline != prefix_changed).all()


def test_pickled_task_runs_on_worker_without_package_installed(weights):
    inputs = np.arange(6)[None]
    targets = np.ones((1, 4), int)

    def task():
        return SMALL_NETWORK.gradient(weights, inputs, targets, targets > 0).sum()

    worker_script = "import pickle, sys; sys.modules['tardiline'] = None; print(pickle.load(sys.stdin.buffer)())"
    output = subprocess.check_output(
        [sys.executable, "-c", worker_script], input=cloudpickle.dumps(task)
    )
    assert float(output) == pytest.approx(task())


def test_overlapping_windows_predict_each_token_and_eos_once():
    windows, loss_mask, offsets = SMALL_NETWORK.windows(
        np.arange(1, 13), np.array([0, 9, 9, 12]), filler=0
    )
    assert windows[:, -4:][loss_mask].tolist() == [*range(1, 10), 0, 0, 10, 11, 12, 0]
    assert offsets.tolist() == [0, 3, 4, 5]
    assert windows[[1, 4]].tolist() == [[2, 3, 4, 5, 6, 7, 8], [0, 0, 0, 10, 11, 12, 0]]


def test_token_probabilities_sum_to_one_within_each_class(model):
    np.testing.assert_allclose(
        np.bincount(model.vocabulary.classes, 10**model.vocabulary.log_shares), 1
    )


def test_attention_learns_non_adjacent_dependencies(spark, model):
    swapped_pairs = dict(zip(WORD_PAIRS, reversed(WORD_PAIRS.values())))
    held_out_df = documents(
        spark, [(1, phrases(900)), (2, phrases(900, swapped_pairs))]
    )
    (_, original_score), (_, swapped_score) = values(
        model.score(held_out_df), "doc_id", "score"
    )
    assert swapped_score + 50 < original_score < 50 * math.log10(1 / 4) * 0.9


def test_baseline_is_exact_for_edge_case_rows_with_small_broadcast_vocabulary(
    spark, model, training
):
    rows = [*make_edge_case_rows(), (99, phrases(7))]
    actual = values(model.score(documents(spark, rows)))
    expected = unigram_baseline(
        [text for _, text in training], [text for _, text in rows]
    )
    expected = in_order((row[0], *baseline) for row, baseline in zip(rows, expected))
    assert [row[:-1] for row in actual] == list(map(pytest.approx, expected))
    assert all(-math.inf < score < 0 for *_, score in actual)
    scores_by_id = {doc_id: score for doc_id, *_, score in actual}
    assert [scores_by_id[2], scores_by_id[4]] == pytest.approx(
        [scores_by_id[3]] * 2, rel=1e-5
    )


def test_scores_match_token_by_token_reference_implementation(spark, model):
    ranks = read_ranks(get_tokenizer_path(queries.BYTE_VOCABULARY))
    network = TRAINING_CONFIG.network
    vocabulary = model.vocabulary
    split_pattern = r" ?\p{L}+| ?\p{N}+| ?[^ \p{L}\p{N}]+"
    encoding = tiktoken.Encoding(
        "plain", pat_str=split_pattern, mergeable_ranks=ranks, special_tokens={}
    )
    eos_id = len(ranks)

    def compute_expected_score(text):
        tokens = [
            token
            for word in words(text)
            for token in encoding.encode_ordinary(f" {word.decode()}")
        ] + [eos_id]
        history = [eos_id] * (network.context + 1 - network.stride)
        log_prob = 0.0
        for pos, token in enumerate(tokens):
            context_tokens = history[pos - pos % network.stride :]
            inputs = vocabulary.rows[
                [context_tokens + [0] * (network.context - len(context_tokens))]
            ]
            probs = network.probabilities(
                model.weights, inputs, vocabulary.classes[[[token] * network.stride]]
            )
            log_prob += (
                math.log10(probs[0, pos % network.stride])
                + vocabulary.log_shares[token]
            )
            history.append(token)
        return log_prob

    texts = [None, "x", phrases(3), "Ünseen WORDS, 12 345.6 日本語 " * 9]
    scores = [
        score
        for _, score in values(
            model.score(documents(spark, list(enumerate(texts)))), "doc_id", "score"
        )
    ]
    assert scores == pytest.approx(list(map(compute_expected_score, texts)), rel=1e-4)


def test_shards_in_same_task_train_independently(spark, training, monkeypatch):
    def train_weights(max_tasks):
        monkeypatch.setattr(lm_scoring, "_MOST_TASKS", max_tasks)
        tokenizer_path = get_tokenizer_path(queries.BYTE_VOCABULARY)
        return train_language_model(
            documents(spark, training),
            tokenizer_path,
            TrainingSettings(shard_words=4000),
        ).weights

    assert (train_weights(2) == train_weights(64)).all()


def test_rounds_cover_each_text_once_and_respect_shard_limit(spark):
    input_df = spark.range(500).selectExpr("string(id) AS text", "id AS lot")
    rounds = [
        values(round_df)
        for round_df in lm_scoring._split_into_rounds(
            input_df, n_shards=11, round_shards=4
        )
    ]
    assert [len({shard for shard, _ in rows}) for rows in rounds] == [4, 4, 3]
    assert sorted(int(text) for rows in rounds for _, text in rows) == list(range(500))


def test_more_rounds_per_epoch_improve_held_out_score(spark, training):
    def train_and_score(round_shards):
        settings = TrainingSettings(shard_words=4000, round_shards=round_shards)
        trained_model = train_language_model(
            documents(spark, training),
            get_tokenizer_path(queries.BYTE_VOCABULARY),
            settings,
        )
        return trained_model.score(documents(spark, [(1, phrases(900))])).first().score

    assert train_and_score(2) > train_and_score(100) + 1


def test_model_is_independent_of_partitioning(spark, model, training):
    repartitioned_df = documents(spark, training).repartition(5)
    retrained_model = train_language_model(
        repartitioned_df, get_tokenizer_path(queries.BYTE_VOCABULARY), TRAINING_CONFIG
    )
    assert (retrained_model.weights == model.weights).all()


def test_handles_empty_training_set_and_empty_input(spark, model):
    tokenizer_path = get_tokenizer_path(queries.BYTE_VOCABULARY)
    untrained_model = train_language_model(
        documents(spark, []), tokenizer_path, replace(TRAINING_CONFIG, seed=1)
    )
    ((*counts, score),) = values(untrained_model.score(documents(spark, [(1, "word")])))
    assert counts == [1, 2, 0, 0, 0]
    assert score == pytest.approx(-2 * math.log10(50_000), abs=1)
    assert model.score(documents(spark, [])).isEmpty()


def test_sample_document_scores_against_unigram_baseline(spark):
    rows = (
        connect_duckdb(sample_data_dir("sf0.001"))
        .sql("SELECT doc_id, text FROM documents ORDER BY 1")
        .fetchall()
    )
    held_out = [zlib.crc32(str(doc_id).encode()) % 5 == 1 for doc_id, _ in rows]
    expected = unigram_baseline(
        [text for (_, text), is_held_out in zip(rows, held_out) if not is_held_out],
        [text for _, text in rows],
    )
    actual = values(queries.language_model_scores(spark, sample_data_dir("sf0.001")))
    assert [row[1:-1] for row in actual] == [
        pytest.approx((is_held_out, *baseline))
        for is_held_out, baseline in zip(held_out, expected)
    ]
    # The model scores every subword of an out-of-vocabulary word, while the baseline applies one fixed penalty.
    assert sum(row[-1] for row in actual if row[1]) > 1.4 * sum(
        row[-2] for row in actual if row[1]
    )
