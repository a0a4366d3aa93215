"""Tests for model retraining and promotion, using a synthetic town dataset with no snow on the first day."""

import shutil
from dataclasses import replace
from datetime import datetime

import numpy as np
import pytest

from tardiline import cli
from tardiline.prediction.promotion import TrainingHistory
from tardiline.segments.features import TARGET
from tests.support import values
from tests.town import N_TRIPS, write_town_dataset

FIRST_DAY_OVER = datetime(2024, 1, 2)
CUT_OFF = datetime(2024, 3, 1)
TRAINING_TRIPS = 60


@pytest.fixture(scope="module")
def town(spark, tmp_path_factory):
    """Yield the town dataset directory. The training table is built once and reused across runs."""
    write_town_dataset(data_dir := tmp_path_factory.mktemp("town"))
    history = TrainingHistory.read(spark, str(data_dir))
    assert not history.records.schedule.stop_lists.isEmpty()
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(TrainingHistory, "read", lambda *_: history)
        yield str(data_dir)


def test_cli_parses_cut_off_and_leaf_sizes():
    argv = [
        "retrain-model",
        "in",
        "out",
        "--cut-off",
        "2024-03-01",
        "--leaf-sizes",
        "5",
        "80",
    ]
    options = cli.build_parser().parse_args(argv)
    assert (
        options.cut_off,
        options.leaf_sizes,
        options.patience,
        options.max_depth,
    ) == (CUT_OFF, [5, 80], 20, None)
