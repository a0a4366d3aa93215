"""A persistent manifest of the dates in each input file, so that each file is scanned for dates only once.

A file is identified by its path, size and modification time. Each run that finds new files appends one part to the
manifest; entries for files that have since been modified or deleted are ignored. A date's fingerprint sums its row
checksums, so it changes with any late-arriving row, however old the date, but not when the same rows are rewritten
to different files.
"""

import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce
from typing import Self
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tardiline import files
from tardiline.functions.checksums import rows_checksum
from tardiline.operators.scratch import materialize
from tardiline.schemas import TableSchema
from tardiline.sources.sinks import empty_table, write_parquet
from tardiline.sources.tables import conform_to_schema, table_location

_FILE_KEY = ["table", "file", "size", "changed_at"]
_ENTRY_SCHEMA = "table string, file string, size bigint, changed_at bigint, date date, n bigint, checksum decimal(38, 0)"
_WHOLE = "_WHOLE"


@dataclass(frozen=True)
class DatedTable:
    """An input table and a transform that selects its relevant rows and adds `date`, without joins or aggregations."""

    table: TableSchema
    dated: Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class DateInput:
    """The names of the `tables` that have rows for a date, and a `fingerprint` of all those rows."""

    tables: frozenset[str]
    fingerprint: str


@dataclass(frozen=True)
class Manifest:
    """The current files of a set of input tables, and the dates each file contains."""

    folder: str
    tables: Sequence[DatedTable]
    locations: Mapping[str, str]
    listing: DataFrame

    @classmethod
    def update(
        cls,
        spark: SparkSession,
        folder: str,
        source_folder: str,
        tables: Sequence[DatedTable],
    ) -> Self:
        """List the tables' files in `source_folder` and add any new or modified ones to the manifest in `folder`."""
        locations = {
            dated_table.table.name: table_location(
                spark, source_folder, dated_table.table
            )
            for dated_table in tables
        }
        listings = (
            spark.read.load(location, "binaryFile").select(*_file_key_columns(name))
            for name, location in locations.items()
        )
        manifest = cls(
            folder,
            tables,
            locations,
            materialize(reduce(DataFrame.union, listings), "input-files"),
        )
        manifest._add(manifest.listing.join(manifest._recorded(), _FILE_KEY, "anti"))
        return manifest

    def dates(self) -> dict[date, DateInput]:
        """Return the table names and fingerprint for every date that appears in any table."""
        fingerprint = F.concat_ws("_", F.sum("n"), F.sum("checksum"))
        date_rows = (
            self.entries()
            .groupBy("date")
            .agg(F.collect_set("table"), fingerprint)
            .collect()
        )
        return {
            day: DateInput(frozenset(tables), fingerprint)
            for day, tables, fingerprint in date_rows
        }

    def entries(self) -> DataFrame:
        """Return the row count `n` and `checksum` per `table`, `file` and `date`, for current files only."""
        return (
            self._recorded().dropna(subset="date").join(self.listing, _FILE_KEY, "semi")
        )

    def read(self, dates: Collection[date]) -> dict[str, DataFrame]:
        """Return each table by name, reading only the files that contain any of the given dates."""
        dfs_by_table = self._read_files(
            self.entries().filter(F.col("date").isin(list(dates)))
        )
        spark = self.listing.sparkSession
        return {
            dated_table.table.name: empty_table(spark, dated_table.table.ddl)
            for dated_table in self.tables
        } | dfs_by_table

    def _recorded(self) -> DataFrame:
        spark = self.listing.sparkSession
        folder = self.folder
        part_paths = [
            files.escape_glob(f"{folder}/{name}")
            for name in files.list_subdirs_with_file(spark, folder, _WHOLE)
        ]
        return (
            spark.read.schema(_ENTRY_SCHEMA).parquet(*part_paths).distinct()
            if part_paths
            else empty_table(spark, _ENTRY_SCHEMA)
        )

    def _add(self, new_files: DataFrame) -> None:
        """Append entries for new files. Each also gets a null-date entry, so files with no dates are not rescanned."""
        dfs_by_table = self._read_files(new_files)
        entries = new_files
        for dated_table in self.tables:
            if (name := dated_table.table.name) in dfs_by_table:
                dated_df = dated_table.dated(dfs_by_table[name])
                aggregates = F.count("*").alias("n"), rows_checksum(
                    *dated_df.columns
                ).alias("checksum")
                by_file_and_date = (
                    dated_df.select("*", *_file_key_columns(name))
                    .dropna(subset="date")
                    .groupBy(*_FILE_KEY, "date")
                )
                entries = entries.unionByName(
                    by_file_and_date.agg(*aggregates), allowMissingColumns=True
                )
        if dfs_by_table:
            part_path = f"{self.folder}/{uuid.uuid4().hex}"
            write_parquet(entries.hint("rebalance"), part_path)
            files.touch(entries.sparkSession, f"{part_path}/{_WHOLE}")

    def _read_files(self, selected_files: DataFrame) -> dict[str, DataFrame]:
        """Read the selected files into one DataFrame per table, omitting tables with no selected files.

        File paths are collected to the driver only when a subset of a table's files is selected.
        """
        spark = self.listing.sparkSession
        dfs_by_table = {}
        flagged_files = self.listing.join(
            selected_files.select(
                *_FILE_KEY, F.lit(True).alias("is_chosen")
            ).distinct(),
            _FILE_KEY,
            "left",
        )
        selected_fractions = dict(
            flagged_files.groupBy("table")
            .agg(F.count("is_chosen") / F.count("*"))
            .collect()
        )
        for table in (
            dated_table.table
            for dated_table in self.tables
            if selected_fractions.get(dated_table.table.name)
        ):
            reader = spark.read
            paths = [self.locations[table.name]]
            if selected_fractions[table.name] < 1:
                table_files = flagged_files.filter(
                    F.col("is_chosen") & (F.col("table") == table.name)
                ).select("file")
                reader = reader.option("basePath", self.locations[table.name])
                paths = [
                    files.escape_glob(unquote(uri)) for (uri,) in table_files.collect()
                ]
            dfs_by_table[table.name] = conform_to_schema(reader.parquet(*paths), table)
        return dfs_by_table


def _file_key_columns(table_name: str) -> list[Column]:
    metadata = F.col("_metadata")
    key_columns = [
        F.lit(table_name),
        metadata.file_path,
        metadata.file_size,
        F.unix_micros(metadata.file_modification_time),
    ]
    return [column.alias(name) for column, name in zip(key_columns, _FILE_KEY)]
