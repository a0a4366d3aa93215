"""Tests for source mixing: hand-computed targets, sampling rates and rounding."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from tardiline.llm import queries
from tardiline.llm.mixing import apply_mix, round_robin_weights, named_weights, plan_mix
from tardiline.llm.sql import SOURCE_SIZES
from tests.llm.samples import documents, make_edge_case_rows, words
from tests.support import assert_same_rows, connect_duckdb, sample_data_dir, values


def test_sample_source_sizes_are_within_tolerance_of_targets(spark):
    mix = queries.source_mix(spark, sample_data_dir("sf0.01")).toArrow()
    expected_sizes = (
        connect_duckdb(sample_data_dir("sf0.01")).sql(SOURCE_SIZES).to_arrow_table()
    )
    assert_same_rows(mix.select(expected_sizes.column_names), expected_sizes)
    mix = mix.to_pandas()
    source_totals = mix.groupby("source").agg(
        target=("target", "first"), taken=("taken", "sum")
    )
    np.testing.assert_allclose(
        source_totals.target, np.resize([1, 2, 3], 20) * mix["size"].sum() / 39
    )
    np.testing.assert_allclose(source_totals.taken, source_totals.target, rtol=0.005)
    assert (mix.taken <= 3 * mix["size"]).all()


def test_rates_are_exponentially_tilted_and_independent_of_partitioning(spark):
    rng = random.Random(1)
    sources = ["hot"] * 1500 + ["mid"] * 400 + ["tiny"] * 10 + [None] * 10
    input_df = documents(
        spark,
        [
            (doc_id, "w " * rng.randint(1, 60), None, source)
            for doc_id, source in enumerate(sources)
        ],
    )
    plan = plan_mix(input_df, round_robin_weights([1, 1, 5])).toArrow()
    assert_same_rows(
        plan_mix(input_df.repartition(5), round_robin_weights([1, 1, 5])), plan
    )

    plan = plan.to_pandas().fillna({"source": "null"})
    sizes, targets = (
        plan.groupby("source")[column].first() for column in ("source_size", "target")
    )
    capped_targets = 3 * sizes[["null", "tiny"]]
    assert targets.to_dict() == {
        **capped_targets,
        **dict.fromkeys(["hot", "mid"], (sizes.sum() - capped_targets.sum()) / 2),
    }
    assert ((plan.copies - plan.rate).abs() < 1).all()
    for source, rows in plan.groupby("source"):
        assert rows.rate @ rows["size"] == pytest.approx(targets[source], rel=2e-5)
        assert rows.copies @ rows["size"] == pytest.approx(targets[source], rel=1e-3)
        tilts = (np.log(rows.rate) / rows["size"])[rows.rate < 3]
        np.testing.assert_allclose(tilts, tilts.mean())


def find_root(increasing_fn, low, high):
    for _ in range(200):
        middle = (low + high) / 2
        low, high = (middle, high) if increasing_fn(middle) < 0 else (low, middle)
    return high


def test_targets_and_rates_match_bisection_solution(spark):
    rng = random.Random(2)
    doc_counts = {"a": 900, "b": 3, "c": 60, "d": 300, "é": 40, None: 5}
    sizes = {
        source: np.array([rng.randint(1, 40) for _ in range(count)])
        for source, count in doc_counts.items()
    }
    rows = [(source, size) for source in doc_counts for size in sizes[source].tolist()]
    input_df = documents(
        spark,
        [
            (doc_id, "w " * size, None, source)
            for doc_id, (source, size) in enumerate(rows)
        ],
    )

    def compute_targets(scale):
        return [
            min(3 * doc_sizes.sum(), weight * scale)
            for doc_sizes, weight in zip(sizes.values(), [1, 2, 3] * 2)
        ]

    total = sum(size for _, size in rows)
    expected = []
    for doc_sizes, target in zip(
        sizes.values(),
        compute_targets(
            find_root(lambda scale: sum(compute_targets(scale)) - total, 0, total)
        ),
    ):
        tilt = find_root(
            lambda tilt: np.minimum(3, np.exp(tilt * doc_sizes)) @ doc_sizes - target,
            -5,
            5,
        )
        expected += [(target, rate) for rate in np.minimum(3, np.exp(tilt * doc_sizes))]
    actual = values(
        plan_mix(input_df, round_robin_weights([1, 2, 3])), "doc_id", "target", "rate"
    )
    np.testing.assert_allclose([row[1:] for row in actual], expected, rtol=1e-3)


def test_plans_and_applies_mix_for_edge_case_rows(spark):
    rows = [
        (doc_id, text, None, ["a", "b", None][len(text or "") % 3])
        for doc_id, text in make_edge_case_rows()
    ]
    input_df = documents(
        spark,
        [*rows, (90, "left out", None, "unweighed"), (91, None, None, "wordless")],
    )
    plan_df = plan_mix(
        input_df, named_weights({"a": 1, "b": 2, None: 1}), budget=2
    ).cache()
    plan_rows = values(plan_df, "doc_id", "size", "copies", "rate")
    sizes = [(doc_id, len(words(text))) for doc_id, text in make_edge_case_rows()]
    assert Counter(row[:2] for row in plan_rows) == Counter([*sizes, (90, 2), (91, 0)])
    assert all(
        math.floor(rate) <= copies <= math.ceil(rate) <= 3
        for *_, copies, rate in plan_rows
    )
    assert values(plan_df.where("doc_id >= 90"), "doc_id", "copies") == [
        (90, 0),
        (91, 1),
    ]

    mixed_df = apply_mix(input_df, plan_df)
    assert mixed_df.columns == input_df.columns
    assert Counter(values(mixed_df, "doc_id")) == Counter(
        row[0] for row in plan_rows for _ in range(row[2])
    )


def test_handles_empty_input_and_null_text_and_rejects_negative_weights(spark):
    assert plan_mix(documents(spark, []), round_robin_weights([1])).isEmpty()
    assert values(
        plan_mix(documents(spark, [(1, None)]), named_weights({}, 1)),
        "target",
        "copies",
    ) == [(0, 1)]
    with pytest.raises(ValueError, match="negative"):
        plan_mix(documents(spark, [(1, "word")]), round_robin_weights([-1]))
