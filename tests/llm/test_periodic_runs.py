"""Tests for periodic run detection against a brute-force search over all periods and positions."""

import random
from fractions import Fraction
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tardiline.llm.periodic_runs import (
    RepetitionSettings,
    find_periodic_runs,
    z_function,
)
from tardiline.llm.queries import periodic_run_digests
from tests.llm.samples import EDGE_CASE_TEXTS, documents, in_order, make_edge_case_rows
from tests.support import values


def split(text):
    return [word.decode() for word in (text or "").encode().split()]


def reference_runs(words, repetition=RepetitionSettings()):
    """Return (start, period, length) for each run, using the smallest period if a span has several."""
    word_ids = np.unique(np.array(words, object), return_inverse=True)[1]
    periods = {}
    for period in range(1, len(words) // repetition.min_repeats + 1):
        edges = np.flatnonzero(
            np.diff(
                word_ids[period:] == word_ids[:-period], prepend=False, append=False
            )
        )
        starts = edges[::2]
        lengths = edges[1::2] - edges[::2] + period
        meets_min_length = lengths >= max(
            repetition.min_words, repetition.min_repeats * period
        )
        for span in zip(
            starts[meets_min_length].tolist(), lengths[meets_min_length].tolist()
        ):
            periods.setdefault(span, period)
    return sorted(
        (start, period, length) for (start, length), period in periods.items()
    )


def reference_collapse(words, runs):
    dropped_indices = {
        i
        for start, period, length in runs
        for i in range(start + period, start + length)
    }
    return " ".join(word for i, word in enumerate(words) if i not in dropped_indices)


def reference_digests(doc_id, words):
    runs = reference_runs(words)
    start, period, length = max(
        runs, key=lambda run: Fraction(run[2], run[1]), default=(None, None, None)
    )
    texts = "".join(
        f"{run[0]},{run[2]},{run[1]}\n" for run in runs
    ), reference_collapse(words, runs)
    top_run_stats = start, length, period, 1000 * length // period if runs else None
    return (
        doc_id,
        len(runs),
        *top_run_stats,
        *(sha256(text.encode()).hexdigest() for text in texts),
    )


def generate_nested_repeats(rng, depth=3):
    """Generate a word sequence with nested repeats truncated at random positions."""
    if not depth:
        return rng.choices("abc", k=rng.randint(1, 3))
    pattern = [
        word
        for _ in range(rng.randint(1, 2))
        for word in generate_nested_repeats(rng, rng.randrange(depth))
    ]
    return (pattern * 7)[
        : rng.randint(len(pattern), 7 * len(pattern))
    ] + generate_nested_repeats(rng, depth - 1)


def make_repetitive_rows():
    rng = random.Random(5)
    previous, fibonacci = ["a"], ["a", "b"]
    while len(fibonacci) < 600:
        previous, fibonacci = fibonacci, fibonacci + previous
    texts = [generate_nested_repeats(rng) for _ in range(400)] + [
        rng.choices("ab", k=size) for size in range(120)
    ]
    texts += [["a"] * size for size in (*range(12), 1000)] + [fibonacci]
    # Cover runs at the minimum length and one word below it, at every offset from the boundaries.
    texts += [
        [
            *map(str, range(100, 100 + offset)),
            *(str(i % period) for i in range(4 * period - shortfall)),
        ]
        for period in (2, 3, 4, 7, 8)
        for offset in range(3 * period + 1)
        for shortfall in (0, 1)
    ]
    return [
        (doc_id, rng.choice([" ", "\n\t"]).join(words))
        for doc_id, words in enumerate(texts, 100)
    ]


@given(st.lists(st.integers(0, 1), min_size=1, max_size=30))
def test_z_function_returns_common_prefix_lengths(words):
    expected = [
        max(n for n in range(len(words) + 1) if words[i : i + n] == words[:n])
        for i in range(len(words))
    ]
    assert z_function(words, len(words) + 1) == [*expected, 0]


@pytest.mark.parametrize(
    "repetition",
    [RepetitionSettings(), RepetitionSettings(2, 2), RepetitionSettings(20, 3)],
)
def test_runs_and_collapsed_text_match_brute_force(spark, repetition):
    rows = [*make_repetitive_rows(), *enumerate(EDGE_CASE_TEXTS)]
    actual = {
        row.doc_id: row
        for row in find_periodic_runs(documents(spark, rows), repetition).collect()
    }
    assert len(actual) == len(rows)
    for doc_id, text in rows:
        runs = reference_runs(split(text), repetition)
        assert (actual[doc_id].runs, actual[doc_id].collapsed) == (
            runs,
            reference_collapse(split(text), runs),
        ), text


def test_digests_handle_edge_cases_ties_and_duplicates(spark):
    tied = "a b " * 6 + "| " + "c " * 6
    rows = [
        *make_edge_case_rows(),
        (7, tied),
        (7, tied),
        (7, "x " * 9),
        (None, "é É " * 5),
        *make_repetitive_rows()[:50],
    ]
    expected = in_order(reference_digests(doc_id, split(text)) for doc_id, text in rows)
    assert values(periodic_run_digests(documents(spark, rows))) == expected


def test_long_runs_are_fully_merged(spark):
    pattern = [f"w{i}" for i in range(20_000)]
    rows = [
        (1, " ".join(["intro", *pattern * 4, *pattern[:7], "outro"])),
        (2, "la " * 50_000),
    ]
    actual = find_periodic_runs(documents(spark, rows)).orderBy("doc_id").collect()
    assert [row.runs for row in actual] == [[(1, 20_000, 80_007)], [(0, 1, 50_000)]]
    assert [row.collapsed for row in actual] == [
        " ".join(["intro", *pattern, "outro"]),
        "la",
    ]


def test_empty_input_returns_no_rows(spark):
    assert values(periodic_run_digests(documents(spark, []))) == []
