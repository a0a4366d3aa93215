"""Tests for the prediction jobs, using a model bundle trained on the sample data."""

import json
import shutil
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from tardiline import cli
from tardiline.prediction.sql import INFERENCE_FEATURES, JOURNEY_HOPS, RESOLVE_DIRECTION
from tests.support import connect_duckdb, sample_data_dir, values


@pytest.fixture(scope="module")
def source():
    return sample_data_dir("sf0.01")


def run_reference_sql(source, statement):
    return connect_duckdb(source).sql(statement).to_arrow_table()


def inject_failure(df):
    return df.filter(F.raise_error(F.lit("made-up fault")).isNull())


def test_cli_options_match_job_parameters():
    parse_args = cli.build_parser().parse_args
    options = parse_args(
        ["train-model", "in", "out", "--max-trees", "200", "--no-validate"]
    )
    assert (options.max_trees, options.step, options.validate) == (200, 0.08, False)
    assert (
        parse_args(
            ["build-daily-facts", "in", "out", "--before", "2024-02-29"]
        ).before.month
        == 2
    )
    with pytest.raises(SystemExit):
        parse_args(["predict-requests", "in", "out"])
