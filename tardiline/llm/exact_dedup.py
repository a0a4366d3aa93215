"""Exact deduplication as a stateful stream, using only DataFrame operations.

A RocksDB state store keeps one entry per SHA-256 digest, with no expiry: the location of the first text with that
digest, the row to keep, and the row count. It stores no text. When a digest repeats, the first text is read from its
file and compared in full, so even a hash collision cannot merge different texts. Repeated digests from all micro-batches
of one `catch_up` call are verified together, so a backlog reads no file more often than a single batch would.
Fetched texts are cached in a table sorted by digest, so later duplicates do not reopen old files.

Texts are equal if they are identical after ASCII lowercasing; null is treated as the empty string. Among duplicates,
the row with the largest `doc_id` is kept, with null ids sorting lowest. Rows are identified by file and position, so
exactly one of several identical rows is kept. Very long texts are compared in full, and empty input yields no rows.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tardiline.files import (
    ANY_FILE_AGE,
    escape_glob,
    list_dir,
    list_subdirs_with_file,
    touch,
)
from tardiline.llm.corpus import (
    broadcast_if_small,
    lower_ascii,
    text_or_empty,
    null_safe_anti_join,
)
from tardiline.operators.joins import join_null_safe
from tardiline.operators.key_ranges import build_key_range_filter
from tardiline.operators.scratch import materialize, create_scratch_dir, scratch_scope
from tardiline.sources.sinks import empty_table, write_parquet, write_sorted

_STATE_STORE_CONF = {
    "providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Otherwise state stores retain their memory long after the stream has stopped.
    "unloadOnCommit": "true",
    "rocksdb.changelogCheckpointing.enabled": "true",
    "rocksdb.boundedMemoryUsage": "true",
    "rocksdb.maxMemoryUsageMB": "64",
    # Otherwise each partition's state store preallocates megabytes of disk while still empty.
    "rocksdb.allowFAllocate": "false",
    "rocksdb.trackTotalNumberOfRows": "false",
}
_ROW_REF_TYPE = "struct<doc_id: bigint, file: string, position: bigint>"
_WHOLE = "_WHOLE"
_LEDGER_SCHEMA = f"digest string, row {_ROW_REF_TYPE}, keeper {_ROW_REF_TYPE}, copies bigint, other_text string"
_FIRST_TEXTS_SCHEMA = "digest string, first_text string"


def sha256(text: Column) -> Column:
    """Return the SHA-256 digest as a lowercase hex string."""
    return F.sha2(text, 256)


@dataclass(frozen=True)
class ExactDeduplicator:
    """Incrementally deduplicates `source`, a Parquet file or directory, storing its state and ledger in `folder`.

    Ingested files must not be moved or deleted, because the state references their rows. New files are picked up
    regardless of modification time. Each micro-batch reads up to `files_per_batch` files.
    """

    spark: SparkSession
    source: str
    folder: str
    files_per_batch: int = 2000
    digest: Callable[[Column], Column] = sha256

    def catch_up(self) -> None:
        """Ingest the files added since the last call. An interrupted micro-batch is retried on the next call."""
        session = self._stateful_session()
        schema = (
            self.spark.read.parquet(escape_glob(self.source))
            .select("doc_id", "text")
            .schema
        )
        # Unlike a plain path, a glob pattern can refer to a single file as well as a directory.
        parent, _, name = escape_glob(self.source.rstrip("/")).rpartition("/")
        pattern = f"{parent}/{{{name}}}" if parent else f"{{{name}}}"
        reader = session.readStream.schema(schema).options(
            maxFilesPerTrigger=self.files_per_batch, **ANY_FILE_AGE
        )
        digest = self.digest(F.col("text")).alias("digest")
        arrival = F.current_timestamp().alias("arrival")
        rows = _select_row_ref_and_text(reader.parquet(pattern)).select(
            "row", "row.file", digest, arrival
        )
        # The per-file grouping set records which files each micro-batch ingested.
        entries = rows.groupingSets([["digest"], ["file"]], "digest", "file").agg(
            F.min(F.struct("arrival", "row"))["row"].alias("first"),
            F.max("row").alias("keeper"),
            F.count("*").alias("copies"),
        )
        writer = entries.writeStream.outputMode("update").option(
            "checkpointLocation", f"{self.folder}/state"
        )
        writer.foreachBatch(self._record).trigger(
            availableNow=True
        ).start().awaitTermination()
        self._check_hits()

    def decisions(self) -> DataFrame:
        """Return `doc_id`, `keep_id`, `group_size`, `kept`, `text_sha256`, `file` and `position` per ingested row."""
        ledger = self._read_parts("ledger", _LEDGER_SCHEMA, self._checked_batches())
        latest_aggs = [
            F.max("keeper").alias("last_keeper"),
            F.max("copies").alias("last_copies"),
        ]
        hits = (
            ledger.filter("copies > 1")
            .groupBy("digest")
            .agg(*latest_aggs, F.count("other_text").alias("collisions"))
        )
        hits = materialize(hits, "hit-digests")
        groups = (
            hits.filter("collisions = 0")
            .drop("collisions")
            .withColumn("other_text", F.lit(None).cast("string"))
        )
        collisions = hits.filter("collisions > 0")
        if not collisions.isEmpty():
            by_text = ledger.join(collisions, "digest", "left_semi").groupBy(
                "digest", "other_text"
            )
            regrouped = by_text.agg(
                F.max("row").alias("last_keeper"), F.count("*").alias("last_copies")
            )
            groups = groups.unionByName(regrouped)
        canonical_row = F.coalesce("last_keeper", "row")
        return join_null_safe(ledger, groups, ["digest", "other_text"]).select(
            "row.doc_id",
            canonical_row["doc_id"].alias("keep_id"),
            F.coalesce("last_copies", F.lit(1)).alias("group_size"),
            (canonical_row == F.col("row")).alias("kept"),
            F.col("digest").alias("text_sha256"),
            "row.file",
            "row.position",
        )

    def survivors(self) -> DataFrame:
        """Return the source rows with all their columns, excluding those that `decisions` marks as duplicates."""
        duplicates = materialize(
            self.decisions().filter(~F.col("kept")).select("file", "position"), "copies"
        )
        source_df = self.spark.read.parquet(escape_glob(self.source))
        metadata = source_df.metadataColumn("_metadata")
        return null_safe_anti_join(
            source_df, duplicates, [metadata["file_path"], metadata["row_index"]]
        )

    def _record(self, entries: DataFrame, batch_id: int) -> None:
        """Write a micro-batch's input files and repeated digests."""
        write_parquet(
            entries.filter("copies > 1 OR file IS NOT NULL"),
            f"{self.folder}/batches/{batch_id}",
        )

    def _checked_batches(self) -> list[tuple[int, int]]:
        """Return the first and last batch id of each committed ledger part."""
        names = list_subdirs_with_file(self.spark, f"{self.folder}/ledger", _WHOLE)
        return [tuple(map(int, name.split("-"))) for name in names]

    def _check_hits(self) -> None:
        """Verify pending batches' digest matches against the first-seen texts, and append their rows to the ledger."""
        last_checked_id = max((last for _, last in self._checked_batches()), default=-1)
        pending_ids = [
            batch_id
            for batch_id in map(int, list_dir(self.spark, f"{self.folder}/batches"))
            if batch_id > last_checked_id
        ]
        if not pending_ids:
            return
        batch_range = min(pending_ids), max(pending_ids)
        part_path = self._part("ledger", batch_range)
        with scratch_scope(self.spark):
            entries = self.spark.read.parquet(
                *(
                    escape_glob(f"{self.folder}/batches/{batch_id}")
                    for batch_id in pending_ids
                )
            )
            latest_entry = F.max(F.struct("copies", "first", "keeper")).alias("entry")
            hits = (
                entries.filter("file IS NULL")
                .groupBy("digest")
                .agg(latest_entry)
                .select("digest", "entry.*")
            )
            hits = materialize(hits, "hit-digests")
            new_rows = self._read(
                _collect_file_paths(entries.filter("file IS NOT NULL"))
            )
            hashed = new_rows.withColumn("digest", self.digest(F.col("text")))
            text_to_verify = F.when(F.col("row") != F.col("first"), F.col("text"))
            annotated = hashed.join(
                broadcast_if_small(hits), "digest", "left"
            ).withColumn("text", text_to_verify)
            annotated = materialize(annotated, "hits")

            is_collision = ~F.col("text").eqNullSafe(F.col("first_text"))
            verified = annotated.filter("text IS NOT NULL").join(
                self._first_texts(hits, batch_range), "digest", "left"
            )
            verified = verified.withColumn(
                "other_text", F.when(is_collision, F.col("text"))
            )
            rows = verified.unionByName(
                annotated.filter("text IS NULL"), allowMissingColumns=True
            )
            ledger = rows.select("digest", "row", "keeper", "copies", "other_text")
            write_parquet(ledger, part_path)
        touch(self.spark, f"{part_path}/{_WHOLE}")

    def _first_texts(self, hits: DataFrame, batch_range: tuple[int, int]) -> DataFrame:
        """Return the first-seen text of each repeated digest, fetching and caching missing ones under `batch_range`."""
        cached = empty_table(self.spark, _FIRST_TEXTS_SCHEMA)
        to_fetch = hits.select("digest", "first")
        if checked_ranges := self._checked_batches():
            candidates = self._read_parts(
                "first_texts", _FIRST_TEXTS_SCHEMA, checked_ranges
            ).filter(build_key_range_filter(hits, "digest"))
            cached = materialize(
                candidates.join(
                    broadcast_if_small(hits.select("digest")), "digest", "semi"
                ),
                "kept-texts",
            )
            to_fetch = materialize(to_fetch.join(cached, "digest", "anti"), "new-hits")
        texts = self._read(_collect_file_paths(to_fetch.select("first.file"))).toDF(
            "first", "first_text"
        )
        fetched = texts.join(broadcast_if_small(to_fetch), "first").select(
            "digest", "first_text"
        )
        write_sorted(fetched, self._part("first_texts", batch_range), "digest")
        return self._read_parts(
            "first_texts", _FIRST_TEXTS_SCHEMA, [batch_range]
        ).unionByName(cached)

    def _part(self, table: str, batch_range: tuple[int, int]) -> str:
        return f"{self.folder}/{table}/{batch_range[0]}-{batch_range[1]}"

    def _read_parts(
        self, table: str, schema: str, batch_ranges: Sequence[tuple[int, int]]
    ) -> DataFrame:
        paths = [
            escape_glob(self._part(table, batch_range)) for batch_range in batch_ranges
        ]
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else empty_table(self.spark, schema)
        )

    def _read(self, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return _select_row_ref_and_text(
                self.spark.read.parquet(escape_glob(self.source))
            ).limit(0)
        return _select_row_ref_and_text(
            self.spark.read.parquet(*(escape_glob(unquote(path)) for path in paths))
        )

    def _stateful_session(self) -> SparkSession:
        """Create a session with the caller's config, so the state store settings don't affect the caller's streams."""
        session = self.spark.newSession()
        settings = {
            f"spark.sql.streaming.stateStore.{name}": value
            for name, value in _STATE_STORE_CONF.items()
        }
        for name, value in (settings | self.spark.conf.getAll).items():
            if name in settings or session.conf.isModifiable(name):
                session.conf.set(name, value)
        return session


def find_exact_duplicates(spark: SparkSession, source: str) -> ExactDeduplicator:
    """Run the deduplicator once over an entire Parquet table, storing its state in a scratch directory."""
    deduplicator = ExactDeduplicator(
        spark, source, create_scratch_dir(spark, "exact-dedup")
    )
    deduplicator.catch_up()
    return deduplicator


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Return one full row per distinct text. The input is written out first, because the state references files."""
    spark = documents.sparkSession
    source = create_scratch_dir(spark, "documents")
    documents.write.mode("append").parquet(source)
    return find_exact_duplicates(spark, source).survivors()


def _select_row_ref_and_text(df: DataFrame) -> DataFrame:
    """Select `row`, a struct of document id, file and position, and the normalized `text`."""
    metadata = df.metadataColumn("_metadata")
    doc_id = F.col("doc_id").cast("bigint").alias("doc_id")
    row_ref = F.struct(
        doc_id,
        metadata["file_path"].alias("file"),
        metadata["row_index"].alias("position"),
    )
    return df.select(row_ref.alias("row"), lower_ascii(text_or_empty()).alias("text"))


def _collect_file_paths(df: DataFrame) -> list[str]:
    return [row.file for row in df.select("file").distinct().collect()]
