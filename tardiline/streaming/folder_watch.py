"""Watch a landing directory for new files using a distributed, incremental listing.

Spark's file source lists the whole directory on every trigger, tracks every file name in a single process and emits
no row for zero-byte files. Here, each poll lists only the directories that changed, and seen paths are kept in a table.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tardiline import files
from tardiline.operators.key_ranges import build_key_range_filter
from tardiline.operators.scratch import materialize
from tardiline.schemas import TableSchema, columns_of_type
from tardiline.sources.landing import landing_from_listing
from tardiline.sources.listing import KNOWN_FOLDERS, scan_folders, init_known_folders
from tardiline.sources.sinks import read_parquet, write_parquet
from tardiline.streaming.stores import MergedLog

ARRIVED_FILES = TableSchema(
    "arrived_files",
    {"file_path": "string", **columns_of_type("bigint", "size_bytes", "delivery")},
)
REOPEN_SECONDS = 3600

_WHOLE = "_WHOLE"


class FolderWatcher:
    """Assigns each file under a landing area's `subfolder` to one numbered delivery, tracked in the `state` directory.

    Files are identified by path alone, so they should be moved into place atomically; their modification times are
    ignored. Every directory is listed again after `reopen_seconds`, which bounds the latency on mounts that do not
    update directory modification times. With 0, every poll lists all directories.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        subfolder: str,
        state: str,
        reopen_seconds: int = REOPEN_SECONDS,
    ) -> None:
        self.spark = spark
        self._folder = folder
        self._subfolder = subfolder
        self._reopen_seconds = reopen_seconds
        self._arrived = MergedLog(
            spark, state, ARRIVED_FILES, lambda df: df, "file_path"
        )
        self._folders = KNOWN_FOLDERS.location(state)

    def deliveries(self) -> Iterator[tuple[DataFrame, int]]:
        """Yield (landing DataFrame, delivery ID) for the last delivery and then for a new one, if there are new files.

        The last delivery is replayed in case its consumer crashed. The directory is polled only when the consumer
        requests the next item, so no delivery is created while another is still being processed.
        """
        last_delivery_id = self._arrived.last_batch()
        if last_delivery_id >= 0:
            yield self._delivery(last_delivery_id), last_delivery_id
        if self._look(last_delivery_id + 1):
            yield self._delivery(last_delivery_id + 1), last_delivery_id + 1

    def _delivery(self, number: int) -> DataFrame:
        arrived_files = self._arrived.rows(
            lambda df: df.filter(F.col("delivery") == number), number
        )
        return landing_from_listing(arrived_files.drop("delivery"), self._folder)

    def _look(self, delivery_id: int) -> bool:
        """Poll for new files, record them and return whether there were any.

        Directory modification times are saved last, because they imply that the files have been recorded.
        """
        scan = scan_folders(self._known_folders(), self._folder, self._reopen_seconds)
        if not scan.n_opened:
            return False
        path_range_filter = build_key_range_filter(scan.files, "file_path")
        seen_files = self._arrived.rows(
            lambda df: df.filter(path_range_filter), delivery_id - 1
        )
        new_files = materialize(
            scan.files.join(seen_files, "file_path", "anti"), "arrived-files"
        )
        if has_new_files := not new_files.isEmpty():
            self._arrived.add(
                new_files.withColumn("delivery", F.lit(delivery_id).cast("bigint")),
                delivery_id,
            )
        write_parquet(scan.folders, self._folders)
        files.touch(self.spark, f"{self._folders}/{_WHOLE}")
        return has_new_files

    def _known_folders(self) -> DataFrame:
        """Load the known directories. If the last write was interrupted, return only the root to force a full scan."""
        root_df = init_known_folders(self.spark, [self._subfolder])
        if not files.exists(self.spark, f"{self._folders}/{_WHOLE}"):
            return root_df
        stored_df = read_parquet(self.spark, self._folders, KNOWN_FOLDERS.ddl)
        return stored_df.unionByName(
            root_df.join(
                stored_df.filter(F.col("file_path") == self._subfolder),
                "file_path",
                "anti",
            )
        )
