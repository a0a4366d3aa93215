"""Query wrappers for jobs. Each runs a job on a data directory, writes to scratch space and returns the output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tardiline.operators.scratch import create_scratch_dir
from tardiline.plans import datasets, ingest, warehouse
from tardiline.plans.job import Outcome, get_report_path
from tardiline.schemas import EVENT_WEATHER, TableSchema, columns_of_type

_TRAINING_REPORT = TableSchema(
    "training_report",
    {
        "model_type": "string",
        "n_segments": "bigint",
        **columns_of_type(
            "double",
            "baseline_mae",
            "cv_mae_rate_sec_per_min_mean",
            "cv_mae_rate_sec_per_min_std",
        ),
        **columns_of_type("double", "cv_r2_mean", "cv_r2_std"),
    },
)


def archives_to_completed_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the completed stops extracted from the realtime archives."""
    return ingest.extract_completed_stops(spark, data_dir, _output(spark)).table


def schedule_archives_to_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all records ingested from the schedule archives, with the columns that the warehouse uses."""
    output = _output(spark)
    ingest.store_schedules(spark, data_dir, output)
    records_df = ingest.union_tables(ingest.read_stored_schedules(spark, output)).drop(
        "route_short_name"
    )
    metadata_cols = ["feed", "feed_date", "table_name"]
    return records_df.select(
        *metadata_cols,
        *(name for name in records_df.columns if name not in metadata_cols),
    )


def weather_csv_to_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stations' weather files as one typed table."""
    return ingest.convert_weather(spark, data_dir, _output(spark)).table


def import_training_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all records imported from the raw training datasets."""
    return datasets.import_training_files(spark, data_dir, _output(spark)).table.select(
        *("dataset", "table_name", "record_no"),
        *("trip_id", "route_id", "direction_id", "route_short_name", "route_long_name"),
        *(
            "stop_id",
            "stop_name",
            "stop_lat",
            "stop_lon",
            "stop_sequence",
            "arrival_time",
            "departure_time",
        ),
        *("event_time", "arrival_delay_sec", "departure_delay_sec", *EVENT_WEATHER),
    )


def clean_delay_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned delay records for the snow season."""
    return warehouse.clean_history(spark, data_dir, _output(spark)).table


def daily_delay_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the winter delays joined to the daily schedule and hourly weather."""
    return warehouse.build_daily_facts(spark, data_dir, _output(spark)).table


def archives_to_daily_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed's delay facts, built directly from its raw archives."""
    return warehouse.build_warehouse(spark, data_dir, _output(spark)).table


def run_adherence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every scheduled run with its coverage in the delay log and its start and end delays."""
    return warehouse.measure_adherence(spark, data_dir, _output(spark)).table


def _output(spark: SparkSession) -> str:
    return create_scratch_dir(spark, "output")


def _with_totals(backtest: Outcome) -> DataFrame:
    metric_types = {"n_scored": "bigint", "mae_sec": "double", "r2": "double"}
    return backtest.table.withColumns(
        {
            name: F.lit(backtest.report[name]).cast(dtype)
            for name, dtype in metric_types.items()
        }
    )
