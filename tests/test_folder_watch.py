"""Tests for incremental file listing and the batches it produces."""

import os

import pytest

from tardiline.sources.listing import scan_folders, init_known_folders
from tardiline.streaming import folder_watch
from tardiline.streaming.folder_watch import FolderWatcher
from tests.support import values

OLD_MTIME = 1_000_000


def create_landing_files(base_dir, *paths, folder_time=None):
    for path in paths:
        (base_dir / path).parent.mkdir(parents=True, exist_ok=True)
        (base_dir / path).touch()
        os.utime(base_dir / path, (OLD_MTIME, OLD_MTIME))
        if folder_time:
            os.utime((base_dir / path).parent, (folder_time, folder_time))


def deliveries(spark, base_dir, **options):
    """Start a new watcher and return the file paths it emits, keyed by batch ID."""
    watcher = FolderWatcher(
        spark, str(base_dir), "in", str(base_dir / "state"), **options
    )
    return {
        batch_id: values(batch_df, "file_path")
        for batch_df, batch_id in watcher.deliveries()
    }


def test_scan_lists_only_new_and_modified_folders(spark, tmp_path):
    create_landing_files(
        tmp_path, "in/a/deep/1", "in/a/2", "in/b/3", "in/4", folder_time=OLD_MTIME
    )
    initial = scan_folders(
        init_known_folders(spark, ["in", "absent"]), str(tmp_path), 3600
    )
    assert (initial.n_opened, initial.files.count()) == (4, 4)
    unchanged = scan_folders(initial.folders, str(tmp_path), 3600)
    assert (unchanged.n_opened, values(unchanged.files), values(unchanged.folders)) == (
        0,
        [],
        values(initial.folders),
    )

    create_landing_files(
        tmp_path, "in/a/deep/new/5", "in/a/deep/6", folder_time=OLD_MTIME + 1
    )
    updated = scan_folders(unchanged.folders, str(tmp_path), 3600)
    assert (updated.n_opened, values(updated.files, "file_path")) == (
        2,
        ["in/a/deep/1", "in/a/deep/6", "in/a/deep/new/5"],
    )


def test_folder_with_unchanged_mtime_is_eventually_rescanned(spark, tmp_path):
    create_landing_files(tmp_path, "in/a", folder_time=OLD_MTIME)
    deliveries(spark, tmp_path)
    create_landing_files(tmp_path, "in/b", folder_time=OLD_MTIME)
    assert deliveries(spark, tmp_path) == {0: ["in/a"]}
    assert deliveries(spark, tmp_path, reopen_seconds=0) == {0: ["in/a"], 1: ["in/b"]}


@pytest.mark.parametrize(("module", "step"), [(folder_watch, "write_parquet")])
def test_crash_during_state_write_does_not_lose_or_duplicate_files(
    spark, tmp_path, monkeypatch, module, step
):
    create_landing_files(tmp_path, "in/a", folder_time=OLD_MTIME)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(module, step, lambda *_: 1 / 0)
        deliveries(spark, tmp_path)
    assert deliveries(spark, tmp_path) == {0: ["in/a"]}
