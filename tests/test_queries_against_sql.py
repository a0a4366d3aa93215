"""Compare every query that has a reference SQL statement with DuckDB's result.

Data quality issues are first injected into the sample tables: missing values, duplicate rows, and skew that gives
one trip a third of all stop events.
"""

import importlib
import math
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from tardiline.operators.ordered import MIN_BLOCK_ROWS_SETTING
from tests.support import (
    assert_same_rows,
    configured,
    connect_duckdb,
    physical_plan,
    run_concurrently,
    sample_data_dir,
)

PACKAGES = (
    "sources",
    "realtime",
    "warehouse",
    "network",
    "segments",
    "model",
    "prediction",
    "plans",
)

# Table name -> (non-nullable columns, whether duplicate rows are allowed).
TABLES = {
    "raw_files": (("file_path", "file_bytes"), False),
    "feed_snapshots": (
        ("snapshot_path", "feed", "feed_date", "is_corrupt", "landed_at"),
        False,
    ),
    "delay_log": ((), True),
    "daily_trips": (("feed_date",), True),
    "daily_routes": (("feed_date", "line_no"), False),
    "daily_stop_times": (("feed_date",), True),
    "weather_hours": ((), True),
    "sky_hours": ((), True),
    "stop_events": (("event_no",), False),
    "trips": (("trip_id", "route_id"), False),
    "stop_times": (("trip_id", "stop_id", "stop_sequence"), False),
    "stops": (("stop_id", "line_no"), False),
    "journey_requests": (("request_id",), False),
}


def discover_sql_queries():
    for package in PACKAGES:
        queries, statements = (
            importlib.import_module(f"tardiline.{package}.{module}")
            for module in ("queries", "sql")
        )
        for name, query in vars(queries).items():
            if getattr(query, "__module__", None) == queries.__name__ and hasattr(
                statements, name.upper()
            ):
                yield query, getattr(statements, name.upper())


SQL_QUERIES = dict(discover_sql_queries())


@pytest.fixture(scope="module")
def rough_data(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("rough")
    rng = random.Random(11)
    for name, (non_nullable_columns, allow_duplicates) in TABLES.items():
        table = pq.read_table(f"{sample_data_dir('sf0.001')}/{name}.parquet")
        rows = table.to_pylist()
        if name == "stop_events":
            hot_key_rows = [
                row for row in rows if row["trip_id"] == rows[100]["trip_id"]
            ]
            rows += [
                rng.choice(hot_key_rows) | {"event_no": -i}
                for i in range(1, len(rows) // 2)
            ]
        if allow_duplicates:
            rows += [dict(row) for row in rng.sample(rows, len(rows) // 8)]
        for row in rows:
            for column in table.column_names:
                if column not in non_nullable_columns and rng.random() < 0.02:
                    row[column] = (
                        rng.choice([None, math.nan, -math.inf])
                        if isinstance(row[column], float)
                        else None
                    )
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


@pytest.fixture(scope="module")
def plans():
    """Accumulate the physical plans of all query results and materialized intermediate tables."""
    return []


@pytest.fixture(scope="module")
def results(spark, rough_data, plans):
    original_write = DataFrameWriter.parquet

    def record_plan_and_write(writer, *args, **kwargs):
        plans.append(physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    def run_query(query):
        result_df = query(spark, rough_data)
        plans.append(physical_plan(result_df))
        return result_df.toArrow()

    with configured(
        spark, {MIN_BLOCK_ROWS_SETTING: "2"}
    ), pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
        return run_concurrently(run_query, SQL_QUERIES)


@pytest.mark.parametrize("query", SQL_QUERIES)
def test_query_matches_reference_sql(rough_data, results, query):
    expected = connect_duckdb(rough_data).sql(SQL_QUERIES[query]).to_arrow_table()
    assert expected.num_rows > 0
    assert_same_rows(results[query].result(), expected)


@pytest.mark.parametrize(
    "slow_step", ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"]
)
def test_physical_plans_avoid_expensive_operators(results, plans, slow_step):
    assert len(plans) > 2 * len(results)
    assert not [plan for plan in plans if slow_step in plan]
