"""Distributed file listing, so that a large landing area's file names are never collected on a single node.

Listing can be incremental. Adding an entry to a folder updates its modification time (mtime), so a folder whose mtime
is unchanged since the previous scan is skipped. Object stores have no folder mtimes, so their folders are always listed.
"""

import time
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import batched

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tardiline import files
from tardiline.operators.joins import get_shuffle_partitions
from tardiline.operators.scratch import materialize
from tardiline.schemas import TableSchema, columns_of_type

# Each folder's mtime at its last listing (`changed_at`) and the time of that listing (`opened_at`), in epoch seconds.
KNOWN_FOLDERS = TableSchema(
    "known_folders",
    {"file_path": "string", **columns_of_type("double", "changed_at", "opened_at")},
)

_FILE = "file"
_SUBFOLDER = "subfolder"
_OPENED = "opened"
_UNCHANGED = "unchanged"
_FOLDER_SCHEMA = pa.schema(
    {"file_path": pa.string(), "changed_at": pa.float64(), "opened_at": pa.float64()}
)
_ENTRY_SCHEMA = pa.schema(
    [*_FOLDER_SCHEMA, ("size_bytes", pa.int64()), ("kind", pa.string())]
)
_ENTRIES_PER_BATCH = 10_000
_FILESYSTEMS_WITH_FOLDER_MTIME = ("local", "hdfs")

# Coarse timestamps or clock skew can hide back-to-back changes, so an mtime this close to the listing is not trusted.
_MTIME_GRACE_SECONDS = 60


@dataclass(frozen=True)
class FolderScan:
    """Materialized scan result: `files` from the `n_opened` listed folders, and all `folders` as `KNOWN_FOLDERS`."""

    files: DataFrame
    folders: DataFrame
    n_opened: int


def list_files(
    spark: SparkSession, folder: str, subfolders: Sequence[str]
) -> DataFrame:
    """Recursively list the files in the subfolders, returning `file_path` (relative to `folder`) and `size_bytes`.

    Unlike Spark's own listing, this includes empty files. Like Spark, it skips names that start with a dot or an
    underscore. The folders at each depth are distributed across tasks. A missing subfolder is treated as empty.
    """
    return scan_folders(init_known_folders(spark, subfolders), folder).files


def init_known_folders(spark: SparkSession, subfolders: Sequence[str]) -> DataFrame:
    """Create a `KNOWN_FOLDERS` table for the given paths, with null timestamps."""
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [{"file_path": path} for path in subfolders], _FOLDER_SCHEMA
        )
    )


def scan_folders(
    known_folders: DataFrame, folder: str, reopen_seconds: float = 0
) -> FolderScan:
    """List the known folders under `folder` that have changed, and recurse into any new subfolders.

    A folder last listed at least `reopen_seconds` ago is treated as changed. Deleted folders are dropped.
    """
    scan_fn = partial(
        _scan_folder_batches,
        files.resolve_pyarrow_uri(known_folders.sparkSession, folder),
        reopen_seconds,
    )
    pending = known_folders
    n_pending = max(1, known_folders.count())
    levels = []
    n_opened = 0
    kind = F.col("kind")
    while n_pending:
        repartitioned = pending.repartition(
            min(n_pending, get_shuffle_partitions(known_folders)), "file_path"
        )
        level = materialize(
            repartitioned.mapInArrow(scan_fn, from_arrow_schema(_ENTRY_SCHEMA)),
            "listing",
        )
        levels.append(level)
        pending = level.where(kind == _SUBFOLDER).join(
            known_folders, "file_path", "anti"
        )
        counts = dict(
            pending.unionByName(level.where(kind == _OPENED))
            .groupBy(kind)
            .count()
            .collect()
        )
        n_pending = counts.get(_SUBFOLDER, 0)
        n_opened = n_opened + counts.get(_OPENED, 0)
    entries = reduce(DataFrame.union, levels)
    listed_files = entries.where(kind == _FILE).select("file_path", "size_bytes")
    return FolderScan(
        listed_files,
        entries.where(kind.isin(_OPENED, _UNCHANGED)).select(*KNOWN_FOLDERS.columns),
        n_opened,
    )


def _scan_folder_batches(
    location: str, reopen_seconds: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, root = FileSystem.from_uri(location)
    folders = (folder for batch in batches for folder in batch.to_pylist())
    entries = (
        entry
        for folder in folders
        for entry in _scan_folder(filesystem, root, folder, reopen_seconds)
    )
    for entry_batch in batched(entries, _ENTRIES_PER_BATCH):
        yield pa.RecordBatch.from_pylist(entry_batch, _ENTRY_SCHEMA)


def _scan_folder(
    filesystem: FileSystem, root: str, folder_state: dict, reopen_seconds: float
) -> Iterator[dict]:
    """Yield an entry for the folder itself and, if it needs listing, entries for its children.

    The mtime is read before listing so that a concurrent change is not missed.
    """
    path, now = folder_state["file_path"], time.time()
    folder_info = filesystem.get_file_info(f"{root}/{path}")
    if folder_info.type != FileType.Directory:
        return
    changed_at = (
        folder_info.mtime_ns / 1e9
        if folder_info.mtime_ns
        and filesystem.type_name in _FILESYSTEMS_WITH_FOLDER_MTIME
        else None
    )
    mtime_unchanged = (
        changed_at is not None and changed_at == folder_state["changed_at"]
    )
    opened_at = folder_state["opened_at"]
    if (
        mtime_unchanged
        and changed_at + _MTIME_GRACE_SECONDS
        < opened_at
        <= now
        < opened_at + reopen_seconds
    ):
        yield folder_state | {"kind": _UNCHANGED}
        return
    yield {
        "file_path": path,
        "kind": _OPENED,
        "changed_at": changed_at,
        "opened_at": now,
    }
    for entry in filesystem.get_file_info(
        FileSelector(folder_info.path, allow_not_found=True)
    ):
        if entry.type in (
            FileType.File,
            FileType.Directory,
        ) and not entry.base_name.startswith((".", "_")):
            child_path = f"{path}/{entry.base_name}".removeprefix("/")
            yield {
                "file_path": child_path,
                "kind": _FILE if entry.is_file else _SUBFOLDER,
                "size_bytes": entry.size,
            }
