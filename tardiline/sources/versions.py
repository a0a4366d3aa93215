"""A directory of numbered versions, one of which is active.

Each version is written to its own directory and is immutable. The active version is encoded in the name of the latest
empty pointer file in `in_service`. Creating that file is the last step of a save and is atomic on every storage
backend, so readers see either the complete old version or the complete new one, even if a save is interrupted.
Concurrent writers are not supported.
"""

import re
from dataclasses import dataclass

from pyspark.sql import SparkSession

from tardiline import files
from tardiline.sources.marks import read_part_statuses


@dataclass(frozen=True)
class VersionStore:
    """Manages the versions in a directory, which does not have to exist yet."""

    spark: SparkSession
    folder: str

    def location(self, version: int) -> str:
        return f"{self.folder}/versions/{version}"

    def unused(self) -> int:
        """Return the next version number, skipping those used by earlier saves, including failed ones."""
        names = files.list_dir(self.spark, f"{self.folder}/versions")
        return 1 + max((int(name) for name in names if name.isdecimal()), default=0)

    def history(self) -> list[int]:
        """Return the versions in activation order. A reactivated version is listed again."""
        return [version for _, version in self._switches()]

    def in_service(self) -> int | None:
        return next(reversed(self.history()), None)

    def current_location(self) -> str:
        """Return the active version's path, or `folder` itself if there is none (e.g. it is a version directory)."""
        version = self.in_service()
        return self.folder if version is None else self.location(version)

    def put_in_service(self, version: int) -> None:
        """Activate a version unless it is already active. Raise `FileNotFoundError` if it is missing or incomplete."""
        if not read_part_statuses(self.spark, self.location(version)):
            raise FileNotFoundError(f"{self.folder} has no saved version {version}")
        sequence_number, active_version = max(self._switches(), default=(0, None))
        if active_version != version:
            files.touch(
                self.spark, f"{self._pointers}/{sequence_number + 1}-version-{version}"
            )

    def _switches(self) -> list[tuple[int, int]]:
        """Return sorted (sequence number, version) pairs. The sequence has gaps if old pointer files were deleted."""
        matches = (
            re.fullmatch(r"(\d+)-version-(\d+)", name)
            for name in files.list_dir(self.spark, self._pointers)
        )
        return sorted((int(match[1]), int(match[2])) for match in matches if match)

    @property
    def _pointers(self) -> str:
        return f"{self.folder}/in_service"
