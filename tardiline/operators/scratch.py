"""Intermediate tables in the cluster's shared checkpoint directory.

A materialized table survives executor loss, supports column pruning, and gives the planner accurate size statistics,
so it is broadcast only if it is actually small.
"""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from itertools import count

from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession

from tardiline import files

_CHECKPOINT_INTERVAL = 10

_scoped_dirs: ContextVar[list[str] | None] = ContextVar("scratch_folders", default=None)


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create a directory that is deleted when the enclosing `scratch_scope` ends or, without one, when Spark exits."""
    scratch_dir = f"{_get_shared_root(spark)}/tardiline-{label}-{uuid.uuid4().hex}"
    fs, path = files.get_fs_and_path(spark, scratch_dir)
    fs.mkdirs(path)
    created_dirs = _scoped_dirs.get()
    if created_dirs is None:
        fs.deleteOnExit(path)
    else:
        created_dirs.append(scratch_dir)
    return scratch_dir


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch directories created in this context on exit, so that they don't accumulate in long runs."""
    created_dirs: list[str] = []
    token = _scoped_dirs.set(created_dirs)
    try:
        yield
    finally:
        _scoped_dirs.reset(token)
        _delete_dirs(spark, created_dirs)


def materialize(
    df: DataFrame, label: str, session: SparkSession | None = None
) -> DataFrame:
    """Write `df` to a scratch Parquet table and read it back in `session`, which defaults to the session of `df`."""
    spark = session or df.sparkSession
    scratch_dir = create_scratch_dir(spark, label)
    df.write.mode("append").parquet(scratch_dir)
    return spark.read.schema(df.schema).parquet(scratch_dir)


def enable_checkpoints(spark: SparkSession) -> None:
    """Set a shared checkpoint directory, if none is set, so that Spark's iterative algorithms can truncate lineage."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(_get_shared_root(spark))
        fs, path = files.get_fs_and_path(spark, spark.sparkContext.getCheckpointDir())
        fs.deleteOnExit(path)


@contextmanager
def rolling_checkpoint(
    spark: SparkSession,
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a `checkpoint` function for loops. Each result is valid until the next call or until the context exits.

    Spark itself deletes a checkpoint only after the driver garbage-collects it, which may take hours.
    """
    checkpoint_dirs: list[str] = []

    def checkpoint(df: DataFrame) -> DataFrame:
        checkpointed_df = df.checkpoint()
        _delete_dirs(spark, checkpoint_dirs)
        checkpoint_dirs[:] = [
            checkpointed_df._jdf.logicalPlan().rdd().getCheckpointFile().get()
        ]
        return checkpointed_df

    enable_checkpoints(spark)
    try:
        yield checkpoint
    finally:
        _delete_dirs(spark, checkpoint_dirs)


@contextmanager
def rolling_cache(spark: SparkSession) -> Iterator[Callable[[RDD], RDD]]:
    """Yield a `cache` function for loop states. Each must derive from the last and be computed before the next call.

    At most two states are cached at once, and none after exit. States are checkpointed periodically to truncate lineage.
    """
    cached_rdds: list[RDD] = []
    checkpoint_dirs: list[str] = []
    iteration_counter = count()

    def evict(keep: int) -> None:
        if cached_rdds and cached_rdds[-1].isCheckpointed():
            _delete_dirs(spark, checkpoint_dirs)
            checkpoint_dirs[:] = [cached_rdds[-1].getCheckpointFile()]
        while len(cached_rdds) > keep:
            cached_rdds.pop(0).unpersist()

    def cache(state: RDD) -> RDD:
        evict(keep=1)
        cached_rdds.append(state.persist(StorageLevel.MEMORY_AND_DISK_DESER))
        if next(iteration_counter) % _CHECKPOINT_INTERVAL == 0:
            state.checkpoint()
        return state

    enable_checkpoints(spark)
    try:
        yield cache
    finally:
        evict(keep=0)
        _delete_dirs(spark, checkpoint_dirs)


def _delete_dirs(spark: SparkSession, directories: list[str]) -> None:
    for directory in directories:
        fs, path = files.get_fs_and_path(spark, directory)
        fs.delete(path, True)


def _get_shared_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root.rstrip("/")
    if re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        return tempfile.gettempdir()
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder that every executor can reach"
    )
