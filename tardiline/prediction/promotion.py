"""Retrain on an extended history and promote the new model only if it outperforms the serving model.

A candidate is saved as a bundle version and reloaded for evaluation. The decision is recorded under a digest of the
input before the serving pointer is updated, so reruns are idempotent and complete any interrupted promotion.
"""

import hashlib
from dataclasses import asdict, dataclass
from datetime import datetime
from json import JSONDecodeError
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tardiline import files
from tardiline.functions.checksums import rows_checksum
from tardiline.model.boosting import Boosting
from tardiline.model.examples import prepare_training_data
from tardiline.model.fitting import TuningResult, tune_and_refit
from tardiline.model.validation import split_by_trip, trips_from
from tardiline.operators.concurrent import run_concurrently
from tardiline.operators.medians import exact_median
from tardiline.prediction.bundle import Bundle
from tardiline.prediction.lookups import RouteLookups
from tardiline.schemas import STOPS, TableSchema, columns_of_type
from tardiline.segments.features import TARGET, with_history_by_time
from tardiline.segments.records import TripRecords
from tardiline.sources.sinks import read_parquet, write_parquet
from tardiline.sources.tables import read_table
from tardiline.sources.versions import VersionStore

_RATE_COLUMNS = ("old_rate", "new_rate")
COMPARISON = TableSchema(
    "comparison",
    {
        "trip_id": "string",
        "segment_no": "int",
        **columns_of_type("double", TARGET, *_RATE_COLUMNS),
    },
)
VALIDATION_CURVES = "validation_curves.parquet"


@dataclass(frozen=True)
class Candidate:
    """A bundle trained on trips before a cutoff, with its tuning result and the later, held-out segments."""

    bundle: Bundle
    tuning: TuningResult
    held_out: DataFrame
    baseline_rate: float

    def add_version(self, folder: str) -> int:
        """Save the bundle as a new version, with the validation error for every leaf size and boosting round tried."""
        version = self.bundle.add_version(folder)
        location = VersionStore(self.held_out.sparkSession, folder).location(version)
        write_parquet(self.tuning.curves(), f"{location}/{VALIDATION_CURVES}")
        return version


@dataclass(frozen=True)
class TrainingHistory:
    """A data folder's records and their materialized training table, with point-in-time correct edge history."""

    records: TripRecords
    stops: DataFrame
    features: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> Self:
        records = TripRecords.read(spark, folder)
        stops = read_table(spark, folder, STOPS)
        return cls(records, stops, records.stored_features(stops, with_history_by_time))

    def digest(self, cutoff: datetime, config: Boosting) -> str:
        """Hash the input rows, cutoff and config to identify a retraining run, independent of file layout."""
        tables = (
            self.records.events,
            self.records.schedule.trips,
            self.records.schedule.stop_times,
            self.stops,
        )
        checksums = [df.agg(rows_checksum(*df.columns)).first()[0] for df in tables]
        return hashlib.sha256(repr((checksums, cutoff, config)).encode()).hexdigest()[
            :32
        ]

    def candidate(self, cutoff: datetime, config: Boosting) -> Candidate | None:
        """Tune and fit on trips that started before the cutoff or at an unknown time; return None if there are none."""
        held_out_trips = trips_from(self.features, cutoff)
        train_df, held_out_df = split_by_trip(self.features, held_out_trips)
        if train_df.isEmpty():
            return None
        train_segments = self.records.stored_segments.join(
            held_out_trips, "trip_id", "anti"
        )
        (tuning, model), lookups, baseline_rate = run_concurrently(
            train_df.sparkSession,
            lambda: tune_and_refit(prepare_training_data(train_df, config).examples(0)),
            lambda: RouteLookups.learn(self.records.schedule, train_segments),
            lambda: exact_median(train_df, TARGET),
        )
        return Candidate(Bundle(model, lookups), tuning, held_out_df, baseline_rate)


@dataclass(frozen=True)
class PromotionDecision:
    """A candidate's tuning summary and results against the serving model. MAEs are None without held-out segments."""

    old_version: int
    new_version: int
    leaf_rows: int
    best_round: int
    rounds_tried: int
    baseline_rate: float
    old_mae: float | None
    new_mae: float | None
    promoted: bool

    @classmethod
    def read(cls, versions: VersionStore, digest: str) -> Self | None:
        """Return the decision recorded for an input digest, or None if the file is missing or truncated."""
        path = _get_decision_path(versions, digest)
        try:
            return (
                cls(**files.read_json(versions.spark, path))
                if files.exists(versions.spark, path)
                else None
            )
        except JSONDecodeError:
            return None

    def carry_out(self, versions: VersionStore) -> None:
        """Promote a winning candidate, unless it has already served or the model it outperformed has been replaced."""
        if (
            self.promoted
            and versions.in_service() == self.old_version
            and self.new_version not in versions.history()
        ):
            versions.put_in_service(self.new_version)

    def comparison(self, versions: VersionStore) -> DataFrame:
        """Read the `COMPARISON` table of both models' predicted rates for every held-out segment."""
        return read_parquet(
            versions.spark,
            COMPARISON.location(versions.location(self.new_version)),
            COMPARISON.ddl,
        )


def evaluate_candidate(
    candidate: Candidate, versions: VersionStore, digest: str
) -> PromotionDecision:
    """Save the candidate, compare it with the serving version, and record whether its MAE is strictly lower."""
    spark = versions.spark
    old_version = versions.in_service()
    new_version = candidate.add_version(versions.folder)
    scored_df = candidate.held_out
    for rate_col, version in zip(_RATE_COLUMNS, (old_version, new_version)):
        scored_df = Bundle.load(spark, versions.location(version)).model.score(
            scored_df, rate_col
        )
    scored_df = write_parquet(
        scored_df.select(*COMPARISON.columns),
        COMPARISON.location(versions.location(new_version)),
    )
    old_mae, new_mae = scored_df.agg(
        *(
            F.avg(F.abs(scored_df[rate_col] - scored_df[TARGET]))
            for rate_col in _RATE_COLUMNS
        )
    ).first()

    best_trial = candidate.tuning.best
    decision = PromotionDecision(
        old_version=old_version,
        new_version=new_version,
        leaf_rows=best_trial.leaf_rows,
        best_round=best_trial.best_round,
        rounds_tried=len(best_trial.validation_errors),
        baseline_rate=candidate.baseline_rate,
        old_mae=old_mae,
        new_mae=new_mae,
        promoted=new_mae is not None and new_mae < old_mae,
    )
    files.write_json(spark, _get_decision_path(versions, digest), asdict(decision))
    return decision


def _get_decision_path(versions: VersionStore, digest: str) -> str:
    return f"{versions.folder}/decisions/{digest}.json"
