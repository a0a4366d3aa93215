"""The job that imports raw training files into per-dataset data directories."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tardiline import files
from tardiline.operators.concurrent import run_concurrently
from tardiline.operators.scratch import materialize
from tardiline.plans.ingest import union_tables
from tardiline.plans.job import Outcome, count_by, job
from tardiline.schemas import TRAINING_FILES
from tardiline.sources.datasets import (
    TABLE_SPECS,
    DatasetTableSpec,
    select_dataset_files,
    validate_records,
    find_missing_tables,
)
from tardiline.sources.landing import read_landing
from tardiline.sources.sinks import (
    read_parquet,
    write_json_lines,
    write_parquet,
    write_partitions,
)

_DATASETS_DIR = "datasets"
_QUARANTINE_DIR = "quarantined_records"


@job
def import_training_files(spark: SparkSession, source: str, output: str) -> Outcome:
    """Build the model's typed tables from directories with a schedule in `gtfs/` and stop events in `events/*.csv`.

    Each complete dataset is written to its `get_dataset_dir` path, overwriting any earlier import. Records with a missing
    key, or superseded by a later duplicate, go to `quarantined_records`; datasets missing a table are listed in
    `incomplete_datasets`. All datasets share one query plan per table. The result table comes from `read_imported`.
    """
    dataset_files = select_dataset_files(
        read_landing(spark, source, "", table=TRAINING_FILES)
    )
    datasets_df = materialize(find_missing_tables(dataset_files), "datasets")
    incomplete_df = write_json_lines(
        datasets_df.filter(F.size("missing") > 0), f"{output}/incomplete_datasets"
    )
    complete_df = datasets_df.filter(F.size("missing") == 0).select("dataset")
    importable_files = dataset_files.join(complete_df, "dataset", "semi")
    counts = run_concurrently(
        spark,
        *(
            partial(_import_table, importable_files, complete_df, spec, output)
            for spec in TABLE_SPECS
        ),
    )
    report = {"n_datasets": complete_df.count(), "n_incomplete": incomplete_df.count()}
    return Outcome(
        read_imported(spark, output),
        report | {spec.table.name: n for spec, n in zip(TABLE_SPECS, counts)},
    )


def get_dataset_dir(spark: SparkSession, output: str, dataset: str) -> str:
    """Return the data directory of an imported dataset."""
    return files.get_partition_path(
        spark, f"{output}/{_DATASETS_DIR}", "dataset", dataset
    )


def read_imported(spark: SparkSession, output: str) -> DataFrame:
    """Read all imported records, keyed by `dataset`, `table_name` and `record_no`. Columns of other tables are null."""

    def read_table(part: DatasetTableSpec) -> DataFrame:
        df = read_parquet(
            spark,
            f"{output}/{_DATASETS_DIR}",
            f"dataset string, table string, {part.stored.ddl}",
        )
        return (
            df.filter(F.col("table") == part.table.name)
            .drop("table")
            .withColumnRenamed(part.number, "record_no")
        )

    return union_tables({spec.table.name: read_table(spec) for spec in TABLE_SPECS})


def read_quarantine(spark: SparkSession, output: str) -> DataFrame:
    """Read the quarantined records, each serialized as JSON alongside its rejection `reason`."""
    schema = (
        "dataset string, table string, record_no bigint, reason string, record string"
    )
    return read_parquet(spark, f"{output}/{_QUARANTINE_DIR}", schema)


def _import_table(
    delivered: DataFrame, datasets: DataFrame, part: DatasetTableSpec, output: str
) -> dict[str, int]:
    validated_df = materialize(validate_records(delivered, part), "judged-records")
    _overwrite_table(
        validated_df.filter(F.isnull("reason")).drop("reason"),
        datasets,
        part,
        f"{output}/{_DATASETS_DIR}",
    )
    if part.key:
        record_json = F.to_json(F.struct(*part.table.columns)).alias("record")
        record_no = F.col(part.number).alias("record_no")
        rejected_df = validated_df.dropna(subset="reason").select(
            "dataset", record_no, "reason", record_json
        )
        _overwrite_table(
            rejected_df,
            datasets,
            part,
            f"{output}/{_QUARANTINE_DIR}",
            even_if_empty=False,
        )
    return count_by(validated_df.fillna({"reason": "stored"}), "reason")


def _overwrite_table(
    df: DataFrame,
    datasets: DataFrame,
    part: DatasetTableSpec,
    root: str,
    even_if_empty: bool = True,
) -> None:
    """Overwrite this table's partition in every given dataset, including those that now have no rows for it."""
    spark = df.sparkSession
    write_partitions(
        df.withColumn("table", F.lit(part.table.name)), root, ["dataset", "table"]
    )
    for (dataset,) in datasets.join(
        df.select("dataset").distinct(), "dataset", "anti"
    ).toLocalIterator():
        partition_dir = part.table.partition(
            files.get_partition_path(spark, root, "dataset", dataset)
        )
        if even_if_empty or files.exists(spark, partition_dir):
            write_parquet(df.drop("dataset").limit(0), partition_dir)
