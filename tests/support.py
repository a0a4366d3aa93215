"""Helpers shared by the tests."""

import math
import os
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from itertools import takewhile
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tardiline.schemas import TableSchema


def sample_data_dir(scale_factor: str) -> str:
    """Return the directory of sample tables for the given scale factor."""
    base_dir = os.environ.get("TEST_DATA_DIR")
    if not base_dir:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds the sample tables sf0.001, sf0.01 and sf0.1"
        )
    return f"{base_dir}/{scale_factor}"


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in `data_dir`."""
    conn = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        conn.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return conn


def make_df(
    spark: SparkSession, schema: TableSchema | str, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    """Create a DataFrame from tuples or mappings. Columns missing from a mapping are null."""
    ddl = schema if isinstance(schema, str) else schema.ddl
    return spark.createDataFrame(_to_arrow_table(ddl, rows), ddl)


def write_test_table(
    data_dir: Path, table: TableSchema, rows: Iterable[Mapping | tuple]
) -> None:
    """Write rows as a Parquet table in `data_dir`."""
    data_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(table.ddl, rows), table.location(str(data_dir)))


def values(df: DataFrame, *columns: str) -> list:
    """Collect sorted values if one column is given, otherwise sorted tuples (all columns by default)."""
    rows = _sorted_rows(df.select(*columns or df.columns).toArrow())
    return [row[0] for row in rows] if len(columns) == 1 else rows


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order and small floating-point differences."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert actual.column_names == expected.column_names, (
        actual.column_names,
        expected.column_names,
    )
    assert actual.schema.types == expected.schema.types, (
        actual.schema.types,
        expected.schema.types,
    )
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    for row, expected_row in zip(
        _sorted_rows(actual, floats_last=True), _sorted_rows(expected, floats_last=True)
    ):
        assert all(map(_values_match, row, expected_row)), f"{row} != {expected_row}"


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by `explain("formatted")`."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily set Spark config options, resetting them to their defaults on exit."""
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in settings:
            spark.conf.unset(key)


def run_concurrently(func: Callable, cases: Iterable) -> dict[object, Future]:
    """Run `func` on each case in a thread pool. A failure is raised only by that case's `Future.result()`."""
    with ThreadPoolExecutor(5) as pool:
        return {case: pool.submit(func, case) for case in cases}


def collect_stage_metrics(spark: SparkSession, action: Callable[[], object]) -> list:
    """Run `action` and return Spark's metrics, such as `inputRecords()`, for each stage it triggers."""
    sc = spark.sparkContext._jsc.sc()

    def iter_stages_newest_first() -> Iterator:
        sc.listenerBus().waitUntilEmpty()
        no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        stages = (
            sc.statusStore()
            .stageList(None, False, False, no_quantiles, None)
            .iterator()
        )
        while stages.hasNext():
            yield stages.next()

    last_stage_id = next((stage.stageId() for stage in iter_stages_newest_first()), -1)
    action()
    return list(
        takewhile(
            lambda stage: stage.stageId() > last_stage_id, iter_stages_newest_first()
        )
    )


def get_data_file_mtimes(data_dir: Path) -> dict[Path, int]:
    """Return the modification time of each data file under `data_dir`, keyed by relative path."""
    return {
        path.relative_to(data_dir): path.stat().st_mtime_ns
        for path in data_dir.rglob("part-*")
    }


def _to_arrow_table(ddl: str, rows: Iterable[Mapping | tuple]) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def _sorted_rows(table: pa.Table, floats_last: bool = False) -> list[tuple]:
    column_order = range(table.num_columns)
    if floats_last:
        column_order = sorted(
            column_order, key=lambda i: pa.types.is_floating(table.schema.types[i])
        )
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(
        rows, key=lambda row: [(row[i] is None, row[i]) for i in column_order]
    )


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted
