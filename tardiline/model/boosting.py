"""Gradient-boosted trees that minimise the absolute error of the delay rate.

The rate is modelled as `centre + spread * sinh(scale * sum of the trees)`. This link function is strictly increasing,
so no target is clipped and each gradient (the sign of the residual) is the same as on the rate itself. It is needed
because MLlib's first tree fits means regardless of the loss and would otherwise overfit to outliers.
"""

from dataclasses import asdict, dataclass
from typing import Self

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tardiline import files
from tardiline.functions.numbers import finite
from tardiline.model.encoding import ENCODINGS_SCHEMA, NUM_LEVELS, CategoryEncodings
from tardiline.operators.concurrent import run_concurrently
from tardiline.sources.sinks import read_parquet, write_parquet

CATEGORICAL = "categorical"
TARGET_ENCODED = "target_encoded"

# Default maximum tree depth and number of trees for each model type.
PRESETS = {
    CATEGORICAL: {"max_depth": 8, "max_trees": 1200},
    TARGET_ENCODED: {"max_depth": 10, "max_trees": 600},
}
# Row and column subsampling rates per tree, keyed by `sampled`. Sampling also limits trees to 64 leaves.
_SAMPLING_PARAMS = {
    False: {"row_share": 1.0, "column_share": 1.0},
    True: {"row_share": 0.9, "column_share": 0.9, "max_depth": 6},
}

NUMERIC_FEATURES = (
    "hour",
    "is_rush",
    "dow",
    "is_weekend",
    "temp_c",
    "wind_ms",
    "visibility_km",
    "is_rain",
    "is_snow",
    "sched_hop_min",
    "distance_km",
    "headway_min",
    "lag1_inc_sec",
    "origin_dep_delay_sec",
    "edge_hist_rate_mean",
)

MODEL_DIR = "model"
_SCHEMA_FILE = "feature_schema.json"
_ENCODINGS_DIR = "encodings"

# Sentinel for missing numeric features. It is below any real value, so a split can isolate it.
MISSING_VALUE = -1e9


class MissingModelError(FileNotFoundError):
    """Raised when a model directory is missing an artifact required for scoring."""


@dataclass(frozen=True)
class Boosting:
    """Training hyperparameters. Depth, tree count and subsampling default to the `model_type` and `sampled` presets.

    Each value in `leaf_sizes` (minimum rows per leaf) is evaluated on the validation trips. Training stops early
    once `patience` consecutive trees fail to reduce the validation error by the fraction `min_gain`.
    """

    model_type: str = CATEGORICAL
    max_depth: int | None = None
    max_trees: int | None = None
    patience: int = 10
    min_gain: float = 0.001
    leaf_sizes: tuple[int, ...] = (10, 50)
    step: float = 0.08
    sampled: bool = False
    row_share: float | None = None
    column_share: float | None = None
    seed: int = 42

    def __post_init__(self) -> None:
        if self.model_type not in PRESETS:
            raise ValueError(
                f"model_type must be {CATEGORICAL} or {TARGET_ENCODED}, not {self.model_type}"
            )
        if min(self.leaf_sizes, default=0) < 1 or self.patience < 1:
            raise ValueError(
                "patience and every leaf size must be at least 1, and there must be a leaf size"
            )
        object.__setattr__(self, "leaf_sizes", tuple(sorted(set(self.leaf_sizes))))
        for name, preset in (
            PRESETS[self.model_type] | _SAMPLING_PARAMS[self.sampled]
        ).items():
            if getattr(self, name) is None:
                object.__setattr__(self, name, preset)


@dataclass(frozen=True)
class FeatureSchema:
    """A model's ordered input features, its encoding for unseen categories, and its link function parameters.

    Each feature in `digits` is expanded into that many nominal columns, one per digit of its encoding.
    """

    model_type: str
    features: list[str]
    digits: dict[str, int]
    unseen_code: float
    label_centre: float
    label_spread: float
    label_scale: float

    def columns(self) -> list[tuple[str, int | None]]:
        """Return (feature, place value) for each feature vector column. The place value is None for numeric columns."""
        place_values = {
            name: [NUM_LEVELS**exponent for exponent in range(num_digits)]
            for name, num_digits in self.digits.items()
        }
        return [
            (name, place_value)
            for name in self.features
            for place_value in place_values.get(name, [None])
        ]

    def assemble(self, encoded_df: DataFrame) -> DataFrame:
        """Add the dense vector column `_features`, leaving existing columns unchanged."""
        input_cols, attrs = [], {}
        for index, (feature, place_value) in enumerate(self.columns()):
            if place_value:
                input_cols.append(
                    (F.floor(F.col(feature) / place_value) % NUM_LEVELS).cast("double")
                )
                attrs.setdefault("nominal", []).append(
                    {"idx": index, "num_vals": NUM_LEVELS}
                )
            else:
                input_cols.append(
                    F.coalesce(
                        finite(F.col(feature).cast("double")), F.lit(MISSING_VALUE)
                    )
                )
                attrs.setdefault("numeric", []).append({"idx": index})
        # `VectorAssembler` would produce the same metadata, but it boxes every value when building the vector.
        metadata = {"ml_attr": {"attrs": attrs, "num_attrs": len(input_cols)}}
        return encoded_df.select(
            "*",
            array_to_vector(F.array(*input_cols)).alias("_features", metadata=metadata),
        )

    def label_of(self, rate: Column) -> Column:
        """Transform a rate into the label that the ensemble is trained to predict."""
        return (
            F.asinh((rate - self.label_centre) / self.label_spread) / self.label_scale
        )

    def rate_of(self, label: Column) -> Column:
        """Transform a label back into a rate. Inverse of `label_of`."""
        return self.label_centre + self.label_spread * F.sinh(self.label_scale * label)


@dataclass(frozen=True)
class DelayModel:
    """A fitted tree ensemble with the feature schema and category encodings used to train it."""

    trees: GBTRegressionModel
    schema: FeatureSchema
    codes: CategoryEncodings

    def score(self, df: DataFrame, output_col: str = "predicted_rate") -> DataFrame:
        """Add the predicted rate, which is finite even for missing features and unseen categories."""
        return self.score_encoded(self.codes.encode(df), output_col).select(
            *df.columns, output_col
        )

    def score_encoded(self, encoded_df: DataFrame, output_col: str) -> DataFrame:
        """Add the predicted rate to rows whose categorical features are already encoded."""
        scored_df = self.trees.transform(self.schema.assemble(encoded_df))
        return scored_df.select(
            *encoded_df.columns,
            self.schema.rate_of(F.col("_label_estimate")).alias(output_col),
        )

    def save(self, path: str) -> None:
        """Overwrite the model at `path`. The schema file is cleared first, so an interrupted save cannot be loaded."""
        spark = self.codes.table.sparkSession
        trees_path = f"{path}/{MODEL_DIR}"
        schema_path = f"{path}/{_SCHEMA_FILE}"
        if files.exists(spark, trees_path) and not files.exists(spark, schema_path):
            raise FileExistsError(
                f"{trees_path} is not a saved delay model and is left alone"
            )
        files.write_json(spark, schema_path, None)
        run_concurrently(
            spark,
            lambda: self.trees.write().overwrite().save(trees_path),
            lambda: write_parquet(self.codes.table, f"{path}/{_ENCODINGS_DIR}"),
        )
        files.write_json(spark, schema_path, asdict(self.schema))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        schema, encodings = load_schema_and_encodings(spark, path)
        return cls(GBTRegressionModel.load(f"{path}/{MODEL_DIR}"), schema, encodings)


def load_schema_and_encodings(
    spark: SparkSession, path: str
) -> tuple[FeatureSchema, CategoryEncodings]:
    """Check that all artifacts of a saved model exist, then load its feature schema and category encodings."""
    for artifact in (MODEL_DIR, _SCHEMA_FILE, _ENCODINGS_DIR):
        if not files.exists(spark, f"{path}/{artifact}"):
            raise MissingModelError(
                f"{path} holds no trained model: {artifact} is missing"
            )
    fields = files.read_json(spark, f"{path}/{_SCHEMA_FILE}")
    if fields is None:
        raise MissingModelError(
            f"{path} holds no trained model: saving it was cut short"
        )
    schema = FeatureSchema(**fields)
    encodings_df = read_parquet(spark, f"{path}/{_ENCODINGS_DIR}", ENCODINGS_SCHEMA)
    return schema, CategoryEncodings(encodings_df, schema.unseen_code)
