"""Idempotent table writers, and matching readers that load the data back unchanged."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from tardiline import files

_PAGE_ROWS = 256

# RFC 4180 quoting, with whitespace and line endings preserved.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}

# Multiline CSV files are not splittable and are each read by a single task, so cap their size.
_CSV_RECORDS_PER_FILE = 2_000_000

# Unquoted empty fields are read as null regardless of `nullValue`. Setting it to a sentinel that never occurs in
# the data (Unicode noncharacters) stops quoted empty strings from becoming null as well.
_CSV_NULL_SENTINEL = "\ufdd0\ufdd1\ufdd2"


def write_parquet(
    rows: DataFrame, location: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the table at `location` with ZSTD-compressed Parquet and return the stored table."""
    _write_parquet(rows, location, partition_by, overwrite="static")
    return read_parquet(rows.sparkSession, location, rows.schema)


def write_sorted(rows: DataFrame, location: str, sort_key: str) -> None:
    """Like `write_parquet`, but sort each file by `sort_key` and use small pages so filters on it can skip pages."""
    writer = _safe_overwrite_writer(
        rows.sortWithinPartitions(sort_key), location
    ).option("parquet.page.row.count.limit", _PAGE_ROWS)
    writer.parquet(location, compression="zstd")


def write_partitions(
    rows: DataFrame, location: str, partition_by: Sequence[str]
) -> None:
    """Overwrite only the partitions present in `rows`, using dynamic partition overwrite."""
    _write_parquet(rows, location, partition_by, overwrite="dynamic")


def replace_partitions(
    rows: DataFrame,
    location: str,
    partition_by: Sequence[str],
    partitions: Iterable[tuple],
) -> None:
    """Like `write_partitions`, but also truncate any of `partitions` that receive no rows, so no stale data remains.

    `rows` is evaluated twice. Partition values must not need escaping: dates, numbers or alphanumeric strings.
    """
    spark = rows.sparkSession
    non_empty_partitions = {
        tuple(values) for values in rows.select(*partition_by).distinct().collect()
    }
    write_partitions(rows, location, partition_by)
    for values in set(partitions) - non_empty_partitions:
        partition_path = "/".join(
            [
                location,
                *(f"{name}={value}" for name, value in zip(partition_by, values)),
            ]
        )
        if files.exists(spark, partition_path):
            write_parquet(rows.drop(*partition_by).limit(0), partition_path)


def read_parquet(
    spark: SparkSession, location: str, schema: StructType | str
) -> DataFrame:
    """Read a Parquet table with the schema's types and column order, or return an empty table if it does not exist."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    if not files.exists(spark, location):
        return empty_table(spark, struct_type)
    return spark.read.schema(struct_type).parquet(location).select(*struct_type.names)


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from query plans."""
    return spark.createDataFrame([], schema).limit(0)


def write_csv(rows: DataFrame, location: str) -> DataFrame:
    """Overwrite `location` with CSV files that each have a header and return the stored table."""
    _safe_overwrite_writer(rows, location).options(
        **_CSV_OPTIONS, maxRecordsPerFile=_CSV_RECORDS_PER_FILE
    ).csv(location)
    return read_csv(rows.sparkSession, location, rows.schema)


def read_csv(
    spark: SparkSession, location: str | list[str], schema: StructType | str
) -> DataFrame:
    """Read the output of `write_csv`, keeping nulls and empty strings distinct. A header mismatch is an error."""
    reader = spark.read.schema(schema).options(**_CSV_OPTIONS)
    return reader.csv(
        location,
        multiLine=True,
        enforceSchema=False,
        nullValue=_CSV_NULL_SENTINEL,
        mode="FAILFAST",
    )


def write_json_lines(rows: DataFrame, location: str) -> DataFrame:
    """Overwrite `location` with JSON Lines files and return the stored table."""
    _safe_overwrite_writer(rows, location).json(location)
    return rows.sparkSession.read.schema(rows.schema).json(location)


def write_text_lines(lines: DataFrame, location: str) -> None:
    """Overwrite `location` with text files holding the lines of a single string column."""
    _safe_overwrite_writer(lines, location).text(location)


def _write_parquet(
    rows: DataFrame, location: str, partition_by: Sequence[str], overwrite: str
) -> None:
    if partition_by:
        # Rebalance to avoid small files while still splitting skewed partitions across tasks.
        rows = rows.hint("rebalance", *partition_by)
    writer = _safe_overwrite_writer(rows, location).options(
        compression="zstd", partitionOverwriteMode=overwrite
    )
    writer.partitionBy(*partition_by).parquet(location)


def _safe_overwrite_writer(rows: DataFrame, location: str) -> DataFrameWriter:
    """Return a writer in overwrite mode, raising if `location` contains anything other than Spark output."""
    if not files.contains_only_spark_output(rows.sparkSession, location):
        raise FileExistsError(
            f"{location} holds something other than a job's output and is left alone"
        )
    return rows.write.mode("overwrite")
