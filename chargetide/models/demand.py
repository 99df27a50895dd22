"""Gradient-boosted tree model that predicts slot utilization from the other columns of the analytical base."""

import logging
import uuid

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, sqrt, try_divide

from chargetide.columns import NETWORK_KEYS, SLOT_KEYS, Keys
from chargetide.frames import alias_columns, create_single_row_df
from chargetide.functions.numeric import clamp, finite_or_null
from chargetide.models.boosting import (
    BoostedEnsemble,
    fit_boosted_trees,
    build_round_schedule,
)
from chargetide.models.fitting import feature_array, feature_vector
from chargetide.operators.evaluation import accuracy_aggregates
from chargetide.operators.pricing import predicted_queue
from chargetide.operators.splits import TEST, TRAIN, stratified_split
from chargetide.operators.utilization import LOAD_COLUMNS
from chargetide.settings import DEFAULTS, Settings
from chargetide.sources.storage import Folder, MissingInputError, materialize

log = logging.getLogger(__name__)

TARGET = "mean_utilization"
FEATURES = (*SLOT_KEYS, "is_weekend", "is_peak_hour", *LOAD_COLUMNS)

# Maximum acceptable RMSE, as a fraction of the RMSE of a baseline that always predicts the training mean:
# for held-out slots of the training networks, and for unseen networks.
HELD_OUT_BOUND = 0.6
NEW_NETWORK_BOUND = 0.85

LEARNING_CURVE_SCHEMA = "tree_count int, train_rows bigint, test_rows bigint, train_rmse double, test_rmse double, is_best boolean"
_MANIFEST_SCHEMA = "features array<string>, training_mean double, trees_folder string"


class NotTrainedError(RuntimeError):
    """Raised when a model is used before it has been trained."""


class NoTrainingDataError(ValueError):
    """Raised when the training data has no labeled rows or none of the model's features."""


class DemandModel:
    """Global model for all series, trained on the configured features that are present in the training data."""

    def __init__(
        self, settings: Settings = DEFAULTS, features: Keys = FEATURES
    ) -> None:
        if TARGET in features:
            raise ValueError(
                f"{TARGET} is what the model predicts, and cannot also be a feature"
            )
        self.settings = settings
        self.features = tuple(features)
        self.trees: GBTRegressionModel | None = None
        self.training_mean: float | None = None
        self._boosted: BoostedEnsemble | None = None

    def fit(self, train_df: DataFrame, keys: Keys = NETWORK_KEYS) -> "DemandModel":
        """Train the full ensemble on the base rows with a finite utilization, and return this model."""
        examples = self._training_examples(train_df, keys)
        self._boosted = fit_boosted_trees(
            examples,
            [*keys, "time_step"],
            self.settings,
            build_round_schedule(self.settings),
        )
        self.trees = self._boosted.as_model(train_df.sparkSession)
        return self

    def learning_curve(
        self, train_df: DataFrame, test_df: DataFrame, keys: Keys = NETWORK_KEYS
    ) -> DataFrame:
        """Boost one tree per round, starting from the training mean, and return train and test RMSE per round.

        Every tree is weighted by ``tree_rate``, and predictions are not clipped. ``is_best`` marks the lowest test
        RMSE, preferring fewer trees on ties. These trees are for evaluation only; use :meth:`fit` for prediction.
        """

        def center_labels(examples: DataFrame) -> DataFrame:
            return examples.withColumn("label", col("label") - self.training_mean)

        splits = {
            TRAIN: center_labels(self._training_examples(train_df, keys)),
            TEST: center_labels(self._examples(test_df, keys)),
        }
        schedule = [(1, self.settings.tree_rate)] * self.settings.trees
        model = fit_boosted_trees(
            splits[TRAIN], [*keys, "time_step"], self.settings, schedule
        ).as_model(train_df.sparkSession)
        tree_counts = np.arange(self.settings.trees + 1, dtype=np.int32)
        row_counts = {}
        errors = {}
        for name, examples in splits.items():
            row_count, baseline_mse = examples.agg(
                count("*"), avg(F.pow("label", 2))
            ).first()
            row_counts[f"{name}_rows"] = np.full(len(tree_counts), row_count)
            # Round off floating-point noise from distributed sums so that reruns select the same best iteration.
            errors[f"{name}_rmse"] = np.sqrt(
                [baseline_mse, *model.evaluateEachIteration(examples, "squared")]
            ).round(12)
        curve = {
            "tree_count": tree_counts,
            **row_counts,
            **errors,
            "is_best": tree_counts == errors["test_rmse"].argmin(),
        }
        return train_df.sparkSession.createDataFrame(
            pa.table(curve), LEARNING_CURVE_SCHEMA
        )

    def predict(self, slots: DataFrame) -> DataFrame:
        """Add the predicted utilization ``u_pred`` in [0, 1], the queue ``q_pred`` and ``congestion_prob``."""
        if self._boosted and self._boosted.is_large:
            inputs = feature_array(map(col, self.features))
            predictions = slots.withColumn(
                "prediction", self._boosted.prediction(inputs)
            )
        else:
            predictions = self._trained().transform(
                slots.withColumn("features", self._vector())
            )
        return _with_congestion_forecast(
            predictions.select(
                *slots.columns, clamp(col("prediction"), 0.0, 1.0).alias("u_pred")
            )
        )

    def error_report(
        self, predictions: DataFrame, bound: float = HELD_OUT_BOUND
    ) -> DataFrame:
        """Return one row with the tree count, accuracy metrics, and whether the error ratio is within ``bound``."""
        num_trees = self.trees.getNumTrees if self.trees else 0
        metrics = accuracy_aggregates(TARGET, "u_pred")
        baseline_rmse = sqrt(avg(F.pow(col(TARGET) - lit(self.training_mean), 2)))
        ratio = try_divide(metrics["rmse"], baseline_rmse)
        bound_check = {
            "error_ratio": ratio,
            "bound": lit(bound),
            "within_bound": metrics["rmse"] <= bound * baseline_rmse,
        }
        return predictions.agg(
            lit(num_trees).alias("trees"), *alias_columns(metrics | bound_check)
        )

    def save(self, folder: Folder) -> DataFrame:
        """Save the model and return its manifest, which is written last so readers never load a partial model."""
        trees_folder = f"trees-{uuid.uuid4().hex}"
        self._trained().save(folder.path(trees_folder))
        manifest = {
            "features": list(self.features),
            "training_mean": self.training_mean,
            "trees_folder": trees_folder,
        }
        folder.write_json(create_single_row_df(folder.spark, **manifest), "manifest")
        return folder.read_json("manifest", _MANIFEST_SCHEMA)

    @classmethod
    def load(cls, folder: Folder) -> "DemandModel":
        """Load the most recently saved model from a folder."""
        if folder.finished_at("manifest") is None:
            raise MissingInputError(
                f"{folder.root} holds no demand model; run train_demand_model first"
            )
        manifest = folder.read_json("manifest", _MANIFEST_SCHEMA).first()
        model = cls(features=manifest.features)
        model.trees = GBTRegressionModel.load(folder.path(manifest.trees_folder))
        model.training_mean = manifest.training_mean
        return model

    def _trained(self) -> GBTRegressionModel:
        if self.trees is None:
            raise NotTrainedError("Train the demand model before using it")
        return self.trees

    def _training_examples(self, train_df: DataFrame, keys: Keys) -> DataFrame:
        """Restrict ``features`` to the available columns, set ``training_mean``, and return the training examples."""
        self.features = tuple(
            name for name in self.features if name in train_df.columns
        )
        row_count, self.training_mean = (
            filter_labeled_rows(train_df).agg(count("*"), avg(TARGET)).first()
        )
        if not row_count or not self.features:
            raise NoTrainingDataError(
                "The demand model needs at least one training row and one feature"
            )
        return self._examples(train_df, keys)

    def _examples(self, slots: DataFrame, keys: Keys) -> DataFrame:
        labeled_df = filter_labeled_rows(slots).withColumns(
            {"features": self._vector(), "label": col(TARGET)}
        )
        inputs = feature_array(map(col, self.features)).alias("inputs")
        return labeled_df.select(*keys, "time_step", "features", inputs, "label")

    def _vector(self) -> Column:
        return feature_vector(map(col, self.features))


def _with_congestion_forecast(predictions: DataFrame) -> DataFrame:
    return predictions.withColumns(
        {"q_pred": predicted_queue(predictions), "congestion_prob": col("u_pred")}
    )


def filter_labeled_rows(base: DataFrame) -> DataFrame:
    """Return the rows with a finite, non-null target."""
    return base.filter(finite_or_null(col(TARGET)).isNotNull())


def split_and_predict(
    base: DataFrame, model: DemandModel, keys: Keys = NETWORK_KEYS
) -> DataFrame:
    """Apply a stratified train/test split, fit the model on the training rows only, and score both splits."""
    split_df = materialize(stratified_split(base, keys, model.settings))
    train_df = filter_labeled_rows(split_df.filter(col("split_name") == TRAIN))
    if train_df.isEmpty():
        log.warning("No series has enough slots to train the demand model")
        return _with_congestion_forecast(train_df.withColumn("u_pred", lit(0.0)))
    return model.fit(train_df, keys).predict(split_df)
