"""Train models on a labelled DataFrame using MLlib's distributed estimators."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.ml import Estimator, PipelineModel, classification, regression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, avg, col, count
from pyspark.sql.types import AtomicType, DoubleType, FloatType, NumericType, StructType

from lakekit.functions.columns import column, collection_literal, finite_or_null
from lakekit.models.features import (
    FEATURES_COLUMN,
    Encoding,
    fit_feature_pipeline,
    is_supported_feature_type,
)
from lakekit.models.model import (
    CLASSIFICATION,
    PREDICTION_COLUMN,
    PROBABILITY_COLUMN,
    REGRESSION,
    Model,
    ModelCard,
)
from lakekit.operators.sizing import ensure_parallelism
from lakekit.scratch import cached
from lakekit.session import run_concurrently

_TARGET_COLUMN = "_target"
_COLUMN_PARAMS = {
    "featuresCol": FEATURES_COLUMN,
    "labelCol": _TARGET_COLUMN,
    "predictionCol": PREDICTION_COLUMN,
    "probabilityCol": PROBABILITY_COLUMN,
    "rawPredictionCol": "_margins",
}

# Estimator class and default hyperparameters, keyed by model type and algorithm.
_ESTIMATORS = {
    (CLASSIFICATION, "linear"): (
        classification.LogisticRegression,
        {"regParam": 0.01, "tol": 1e-4},
    ),
    (CLASSIFICATION, "forest"): (
        classification.RandomForestClassifier,
        {"numTrees": 40, "seed": 1},
    ),
    (CLASSIFICATION, "boosting"): (
        classification.GBTClassifier,
        {"maxDepth": 3, "seed": 1},
    ),
    (CLASSIFICATION, "naive_bayes"): (classification.NaiveBayes, {}),
    (REGRESSION, "linear"): (regression.LinearRegression, {"regParam": 0.01}),
    (REGRESSION, "forest"): (
        regression.RandomForestRegressor,
        {"numTrees": 40, "seed": 1},
    ),
    (REGRESSION, "boosting"): (regression.GBTRegressor, {"maxDepth": 3, "seed": 1}),
}


@dataclass(frozen=True)
class Learner:
    """An algorithm and its MLlib hyperparameters (`settings`).

    `algorithm` is `linear`, `forest`, `boosting` or, for text and categorical features, `naive_bayes`.
    """

    algorithm: str = "linear"
    settings: Mapping[str, Any] = field(default_factory=dict)

    def __str__(self) -> str:
        return f"{self.algorithm}({', '.join(f'{key}={value}' for key, value in self.settings.items())})"

    def estimator(self, model_type: str) -> Estimator:
        if (model_type, self.algorithm) not in _ESTIMATORS:
            raise ValueError(
                f"There is no {self.algorithm!r} learner for the model type {model_type!r}"
            )
        estimator_cls, defaults = _ESTIMATORS[model_type, self.algorithm]
        estimator = estimator_cls(**{**defaults, **self.settings})
        for name, value in _COLUMN_PARAMS.items():
            if estimator.hasParam(name):
                estimator.set(estimator.getParam(name), value)
        return estimator


@dataclass(frozen=True)
class TrainingTask:
    """The label and features to train on. Features default to all non-label columns of a supported type.

    String columns are treated as categorical, except those in `text_features`, which are tokenised into words.
    A classification label with more than `max_classes` distinct values is rejected.
    """

    name: str
    label: str
    model_type: str = CLASSIFICATION
    features: Sequence[str] = ()
    text_features: Sequence[str] = ()
    description: str = ""
    encoding: Encoding = Encoding()
    max_classes: int = 1000

    def checked_features(self, schema: StructType) -> list[str]:
        """Validate the task against `schema`, without reading any data, and return the feature column names."""
        if self.model_type not in (CLASSIFICATION, REGRESSION):
            raise ValueError(f"Unknown model type {self.model_type!r}")
        requested = list(dict.fromkeys([*self.features, *self.text_features]))
        if missing_cols := [
            name for name in [self.label, *requested] if name not in schema.names
        ]:
            raise ValueError(f"The table has no columns {missing_cols}")
        if self.label in requested:
            raise ValueError(f"The label {self.label} cannot also be a feature")
        label_type = schema[self.label].dataType
        if not isinstance(
            label_type, NumericType if self.model_type == REGRESSION else AtomicType
        ):
            raise ValueError(
                f"A {label_type.simpleString()} label does not suit {self.model_type}"
            )
        features = requested or [
            f.name
            for f in schema
            if f.name != self.label and is_supported_feature_type(f.dataType)
        ]
        if not features:
            raise ValueError("The table has no column that can be a feature")
        return features


def has_label(df: DataFrame, label: str) -> Column:
    """Return a predicate for rows that have a label. Null, NaN and infinite labels count as missing."""
    is_floating = isinstance(df.schema[label].dataType, (FloatType, DoubleType))
    return (finite_or_null(column(label)) if is_floating else column(label)).isNotNull()


def _compute_class_label_stats(df: DataFrame, label: str, max_classes: int) -> dict:
    counts_df = df.groupBy(column(label).alias("value")).agg(count("*").alias("n"))
    counts = (
        counts_df.orderBy("value")
        .limit(max_classes + 1)
        .select(col("value").cast("string"), "n")
        .collect()
    )
    if not 2 <= len(counts) <= max_classes:
        raise ValueError(
            f"The training rows must hold from 2 to {max_classes} values of {label}"
        )
    return {
        "n_train": sum(row.n for row in counts),
        "naive_guess": max(counts, key=lambda row: row.n).value,
        "classes": [row.value for row in counts],
    }


def _compute_numeric_label_stats(df: DataFrame, label: str) -> dict:
    value = column(label).cast("double")
    n_train, mean, has_variance = df.agg(
        count("*"), avg(value), F.min(value) < F.max(value)
    ).first()
    if not has_variance:
        raise ValueError(f"The training rows must hold at least 2 values of {label}")
    return {"n_train": n_train, "naive_guess": mean}


def fit_models(
    df: DataFrame, task: TrainingTask, learners: Sequence[Learner]
) -> list[Model]:
    """Fit one model per learner on the labelled rows. All models share one scan and feature pipeline."""
    features = task.checked_features(df.schema)
    estimators = [learner.estimator(task.model_type) for learner in learners]
    train_df = df.filter(has_label(df, task.label)).select(
        *map(column, [*features, task.label])
    )
    with cached(ensure_parallelism(train_df)) as train_df:
        if task.model_type == CLASSIFICATION:
            label_stats = _compute_class_label_stats(
                train_df, task.label, task.max_classes
            )
            classes = collection_literal(label_stats["classes"], "array<string>")
            target = array_position(classes, column(task.label).cast("string")) - 1
        else:
            label_stats, target = _compute_numeric_label_stats(
                train_df, task.label
            ), column(task.label)
        pipeline = fit_feature_pipeline(
            train_df, features, task.text_features, task.encoding
        )
        # Drop the vector metadata: it names every feature and would be serialised with each task of each iteration.
        features_df = pipeline.apply(train_df).withMetadata(FEATURES_COLUMN, {})
        with cached(
            features_df.select(
                FEATURES_COLUMN, target.cast("double").alias(_TARGET_COLUMN)
            )
        ) as prepared_df:
            models = run_concurrently(
                df.sparkSession,
                lambda estimator: estimator.fit(prepared_df),
                estimators,
            )

    def build_card(learner: Learner) -> ModelCard:
        return ModelCard(
            name=task.name,
            model_type=task.model_type,
            label=task.label,
            label_type=df.schema[task.label].dataType.simpleString(),
            features=features,
            description=task.description,
            learner=str(learner),
            term_sources=pipeline.term_sources,
            **label_stats,
        )

    return [
        Model(build_card(learner), PipelineModel([*pipeline.stages, model]))
        for learner, model in zip(learners, models)
    ]
