"""Read and validate the input tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tardiline import files
from tardiline.schemas import TableSchema
from tardiline.sources.sinks import read_csv

_INTEGER_TYPES = {"tinyint", "smallint", "int", "bigint"}
_COMPATIBLE_TYPES = {
    "int": _INTEGER_TYPES,
    "bigint": _INTEGER_TYPES,
    "double": {"float", *_INTEGER_TYPES},
}


class SchemaError(ValueError):
    """Raised when an input is missing a required column or has a column of an incompatible type."""


def read_table(spark: SparkSession, data_dir: str, table: TableSchema) -> DataFrame:
    """Read a table from a data directory and conform it to its schema."""
    return conform_to_schema(
        spark.read.parquet(table_location(spark, data_dir, table)), table
    )


def table_location(spark: SparkSession, data_dir: str, table: TableSchema) -> str:
    """Return the path of a table.

    This is the partition `<data_dir>/table=<name>` for an imported dataset, and otherwise the file or directory
    `<data_dir>/<name>.parquet`.
    """
    partition_path = table.partition(data_dir)
    return (
        partition_path
        if files.exists(spark, partition_path)
        else table.location(data_dir)
    )


def read_csv_table(spark: SparkSession, path: str, table: TableSchema) -> DataFrame:
    """Read CSV files that share a header, which may omit optional columns or include extra ones."""
    header = spark.read.csv(path, header=True).columns or list(table.columns)
    schema = ", ".join(
        f"`{name}` {table.columns.get(name, 'string')}" for name in header
    )
    return conform_to_schema(read_csv(spark, path, schema), table)


def conform_to_schema(df: DataFrame, table: TableSchema) -> DataFrame:
    """Validate `df` against the table schema, cast compatible types, add missing optional columns and drop extras."""
    actual_types = {name.lower(): dtype for name, dtype in df.dtypes}
    errors = []
    for name, dtype in table.columns.items():
        if name not in actual_types:
            if name not in table.optional:
                errors.append(f"column {name} is missing")
        elif actual_types[name] not in {
            dtype,
            "void",
            *_COMPATIBLE_TYPES.get(dtype, ()),
        }:
            errors.append(f"column {name} is {actual_types[name]}, not {dtype}")
    if errors:
        raise SchemaError(f"{table.name}: {'; '.join(errors)}")

    def conform_column(name: str, dtype: str) -> Column | str:
        if actual_types.get(name) == dtype:
            return name
        return (
            (F.col(name) if name in actual_types else F.lit(table.optional[name]))
            .cast(dtype)
            .alias(name)
        )

    return df.select(
        *(conform_column(name, dtype) for name, dtype in table.columns.items())
    )
