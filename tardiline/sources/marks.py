"""A commit marker for a multi-part output folder, recording whether the last save completed."""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from json import JSONDecodeError

from pyspark.sql import SparkSession

from tardiline import files

PART_COMPLETE = "whole"
PART_OMITTED = "left_out"
_INCOMPLETE = "unfinished"
_MARKER_FILE = "parts.json"


class IncompleteSaveError(FileNotFoundError):
    """A save was interrupted, so the folder's parts may be missing or inconsistent."""


@contextmanager
def saving(
    spark: SparkSession, folder: str, parts: Iterable[str], left_out: Iterable[str] = ()
) -> Iterator[None]:
    """Mark `parts` as incomplete until the block that writes them succeeds. Until then, `read_part_statuses` raises."""
    statuses = _read(spark, folder) or {}
    files.write_json(
        spark, f"{folder}/{_MARKER_FILE}", statuses | dict.fromkeys(parts, _INCOMPLETE)
    )
    yield
    statuses |= dict.fromkeys(parts, PART_COMPLETE) | dict.fromkeys(
        left_out, PART_OMITTED
    )
    files.write_json(spark, f"{folder}/{_MARKER_FILE}", statuses)


def read_part_statuses(spark: SparkSession, folder: str) -> dict[str, str]:
    """Map each part to `PART_COMPLETE` or `PART_OMITTED`. Empty for a manually created folder with no marker file."""
    statuses = _read(spark, folder)
    if statuses is None or _INCOMPLETE in statuses.values():
        raise IncompleteSaveError(f"saving into {folder} was cut short; save it again")
    return statuses


def _read(spark: SparkSession, folder: str) -> dict[str, str] | None:
    try:
        return (
            files.read_json(spark, f"{folder}/{_MARKER_FILE}")
            if files.exists(spark, f"{folder}/{_MARKER_FILE}")
            else {}
        )
    except JSONDecodeError:
        return None
