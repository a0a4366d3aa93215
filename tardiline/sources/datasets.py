"""Read raw training datasets: top-level folders that each contain an extracted GTFS schedule and stop event CSVs."""

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tardiline.operators.ordered import next_row, position, scan_groups
from tardiline.operators.scratch import materialize
from tardiline.schemas import (
    STOP_EVENTS,
    STOP_TIMES,
    STOPS,
    TRIPS,
    TableSchema,
    columns_of_type,
)
from tardiline.sources.deliveries import read_records
from tardiline.sources.landing import EVENTS, GTFS

ROUTES = TableSchema(
    "routes",
    {
        **columns_of_type(
            "string", "route_id", "route_short_name", "route_long_name", "route_type"
        ),
        "line_no": "bigint",
    },
)


@dataclass(frozen=True)
class DatasetTableSpec:
    """Specification of a dataset table: its primary key, other required columns and record number column."""

    table: TableSchema
    key: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    number: str = "record_no"
    titles: dict[str, str] = field(default_factory=dict)

    @property
    def stored(self) -> TableSchema:
        """The stored schema, including the record number column."""
        return TableSchema(
            self.table.name, {**self.table.columns, self.number: "bigint"}
        )


TABLE_SPECS = (
    DatasetTableSpec(TRIPS, ("trip_id",), ("route_id",)),
    DatasetTableSpec(ROUTES, ("route_id",), number="line_no"),
    DatasetTableSpec(STOPS, ("stop_id",), number="line_no"),
    DatasetTableSpec(STOP_TIMES, ("trip_id", "stop_sequence"), ("stop_id",)),
    DatasetTableSpec(
        STOP_EVENTS, number="event_no", titles={"event_time": "timestamp"}
    ),
)


def select_dataset_files(landing: DataFrame) -> DataFrame:
    """Return the files under top-level folders, adding their `dataset` and target `table` (null if none matches)."""
    relative_path = F.regexp_extract("file_path", r"(?s)\A[^/]+/(.*)\z", 1)
    gtfs_table = F.regexp_extract(
        relative_path, rf"\A{GTFS}/(trips|routes|stops|stop_times)\.txt\z", 1
    )
    table = F.when(
        relative_path.rlike(rf"\A{EVENTS}/[^/]*\.csv\z"), STOP_EVENTS.name
    ).when(gtfs_table != "", gtfs_table)
    return landing.filter(relative_path != "").withColumns(
        {"dataset": F.substring_index("file_path", "/", 1), "table": table}
    )


def find_missing_tables(dataset_files: DataFrame) -> DataFrame:
    """Return the `missing` table names for each `dataset` in the output of `select_dataset_files`."""
    missing = F.array_except(
        F.lit([spec.table.name for spec in TABLE_SPECS]), F.collect_set("table")
    )
    return dataset_files.groupBy("dataset").agg(missing.alias("missing"))


def validate_records(dataset_files: DataFrame, spec: DatasetTableSpec) -> DataFrame:
    """Return one table's typed records across all datasets, with `dataset` and a rejection `reason` (null if valid).

    Records are numbered across a dataset's files in path order. For duplicate keys, all but the last valid record
    are marked as superseded.
    """
    records = read_records(
        dataset_files.filter(F.col("table") == spec.table.name), spec.table, spec.titles
    )
    records = materialize(
        records.withColumn("dataset", F.substring_index("file_path", "/", 1)), "records"
    )
    if not spec.key:
        numbered = scan_groups(
            records, ["dataset"], ["file_path", "record_no"], {spec.number: position()}
        )
        return numbered.select(
            "dataset", *spec.stored.columns, F.lit(None).cast("string").alias("reason")
        )
    missing_value_reason = F.coalesce(
        *(F.when(F.isnull(name), f"no_{name}") for name in (*spec.key, *spec.required))
    )
    flagged = records.withColumns(
        {"gap": missing_value_reason, spec.number: F.col("record_no")}
    )
    with_next_record = scan_groups(
        flagged,
        ["dataset", *spec.key, "gap"],
        ["record_no"],
        {"later": next_row("record_no")},
    )
    reason = F.coalesce("gap", F.when(F.col("later").isNotNull(), "superseded"))
    return with_next_record.select(
        "dataset", *spec.stored.columns, reason.alias("reason")
    )
