"""Multi-model workflows: training queues, model selection, walk-forward training and per-segment models."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, count, lit, zeroifnull

from lakekit.functions.columns import (
    column,
    collection_literal,
    create_small_df,
    union_by_name,
)
from lakekit.functions.times import moment
from lakekit.lake import Table
from lakekit.lake.names import SPACE_SEPARATOR, resolve_groups
from lakekit.models.evaluation import evaluate
from lakekit.models.model import CLASSIFICATION, REGRESSION, Model
from lakekit.models.registry import Models
from lakekit.models.training import Learner, TrainingTask, fit_models, has_label
from lakekit.scratch import materialize_splits
from lakekit.session import run_concurrently

MAX_MODELS = 1000

log = logging.getLogger(__name__)


def _collect_model_rows(df: DataFrame, max_models: int) -> list[Row]:
    rows = df.take(max_models + 1)
    if len(rows) > max_models:
        raise ValueError(
            f"This would train more than {max_models} models: raise `max_models` or divide the work"
        )
    return rows


@dataclass(frozen=True)
class TrainingTable:
    """A table available to training requests, with its allowed `features` and a model type for each of its `labels`.

    Rows matching `is_training` form the training set, and rows matching its negation form the test set.
    """

    table: Table
    features: Sequence[str]
    labels: Mapping[str, str]
    is_training: Column


def _resolve_training_request(
    request: Row, space: str, tables: Sequence[TrainingTable]
) -> tuple[TrainingTask, TrainingTable]:
    table_key = space, request.data_source.table_name
    source = next(
        (
            candidate
            for candidate in tables
            if (candidate.table.dataset.space, candidate.table.name) == table_key
        ),
        None,
    )
    if source is None:
        raise ValueError(
            f"No table {request.data_source.table_name} of the space {space} is open to experiments"
        )
    features = request.data_source.feature_columns
    if not features or not set(features) <= set(source.features):
        raise ValueError(
            f"The features must be some of {list(source.features)}, not {features}"
        )
    if source.labels.get(request.label_column) != request.model_type:
        raise ValueError(
            f"{request.label_column} is not a label for {request.model_type}"
        )
    description = request.description or ""
    return (
        TrainingTask(
            request.model_name,
            request.label_column,
            request.model_type,
            features,
            (),
            description,
        ),
        source,
    )


def process_training_queue(
    registry: Models,
    requests_df: DataFrame,
    tables: Sequence[TrainingTable],
    max_models: int = MAX_MODELS,
) -> DataFrame:
    """Run every request to a terminal status. Failures are isolated per request and reported by `Models.status`.

    A request has a `model_name`, `label_column`, `model_type`, `description`, and a `data_source` with
    `group_names`, `table_name` and `feature_columns`. The table is looked up only in the space the groups resolve to.
    `metric` is test accuracy or R squared, reported alongside the naive `baseline`.
    """

    def process_request(request: Row) -> tuple:
        groups = [
            group
            for group in request.data_source.group_names or ()
            if group is not None
        ]
        space = SPACE_SEPARATOR.join(
            resolve_groups(registry.lake.user, registry.lake.default_space, groups)
        )
        try:
            with registry.experiment(request.model_name) as run_info:
                task, source = _resolve_training_request(request, space, tables)
                df = source.table.read()
                [model] = fit_models(df.filter(source.is_training), task, [Learner()])
                run_info.update(
                    evaluate(model, df.filter(~source.is_training)),
                    n_train=model.card.n_train,
                )
                run_info["version"] = registry.save(model, run_info)
        except Exception:
            log.info("Experiment %s failed", request.model_name, exc_info=True)
        status = registry.status(request.model_name)
        metric = "r2" if request.model_type == REGRESSION else "accuracy"
        report_keys = ["status", "n_train", "n_test", f"baseline_{metric}", metric]
        return (
            request.model_name,
            request.model_type,
            space,
            *map(status.get, report_keys),
        )

    spark = requests_df.sparkSession
    results = run_concurrently(
        spark,
        process_request,
        _collect_model_rows(
            requests_df.fillna({"model_type": CLASSIFICATION}), max_models
        ),
    )
    metric_fields = "n_train long, n_test long, baseline double, metric double"
    schema = f"model_name string, model_type string, space_name string, status string, {metric_fields}"
    return create_small_df(spark, results, schema)


def select_best_learner(
    registry: Models,
    task: TrainingTask,
    learners: Sequence[Learner],
    train_df: DataFrame,
    validation_df: DataFrame,
    test_df: DataFrame,
) -> DataFrame:
    """Train a binary classifier with each learner, then test and save only the one with the best validation AUC.

    Returns one row per `candidate`, numbered from 1. Ties go to the first candidate.
    """
    spark = train_df.sparkSession
    with registry.experiment(task.name) as run_info:
        candidates = fit_models(train_df, task, learners)
        validation_metrics = run_concurrently(
            spark,
            lambda model: evaluate(model, validation_df, with_auc=True),
            candidates,
        )
        best_index = max(
            range(len(candidates)),
            key=lambda index: validation_metrics[index]["auc"] or 0,
        )
        run_info.update(
            evaluate(candidates[best_index], test_df, with_auc=True),
            n_train=candidates[best_index].card.n_train,
        )
        run_info["version"] = registry.save(candidates[best_index], run_info)

    def build_result_row(index: int) -> tuple:
        card = candidates[index].card
        metrics = validation_metrics[index]
        is_best = index == best_index
        row_counts = card.n_train, metrics["n_test"], run_info["n_test"]
        return (
            index + 1,
            card.learner,
            *row_counts,
            metrics["auc"],
            is_best,
            run_info["auc"] if is_best else None,
        )

    count_fields = "n_train long, n_valid long, n_test long"
    schema = f"candidate int, settings string, {count_fields}, valid_auc double, chosen boolean, test_auc double"
    return create_small_df(spark, map(build_result_row, range(len(candidates))), schema)


def run_walk_forward_training(
    registry: Models,
    task: TrainingTask,
    df: DataFrame,
    time_col: str,
    periods: Sequence[tuple[date, date]],
) -> list[dict]:
    """For each period, train on all earlier rows and test on the rows in [start, end).

    Models are saved as versions under one name, oldest first. Returns the `Models.get` metadata for each version.
    """

    def train_for_period(period: tuple[date, date]) -> tuple[Model, dict]:
        start, end = map(moment, period)
        [model] = fit_models(df.filter(column(time_col) < start), task, [Learner()])
        metrics = evaluate(
            model,
            df.filter((column(time_col) >= start) & (column(time_col) < end)),
            with_auc=True,
        )
        return model, {**metrics, "trained_before": period[0]}

    with registry.experiment(task.name) as run_info:
        results = run_concurrently(df.sparkSession, train_for_period, sorted(periods))
        versions = [registry.save(model, metrics) for model, metrics in results]
        run_info.update(results[-1][1], version=versions[-1])
    return [registry.get(task.name, version) for version in versions]


def _split_by_segment(
    df: DataFrame, segment_col: str, values: Sequence[str]
) -> list[DataFrame]:
    """Return a DataFrame of rows matching none of `values`, followed by one DataFrame per value."""
    split_index = array_position(
        collection_literal(values, "array<string>"), column(segment_col)
    )
    return materialize_splits(df, zeroifnull(split_index), len(values) + 1)


@dataclass(frozen=True)
class SegmentModels:
    """One model per sufficiently frequent value of the string column `segment`, plus a global fallback model."""

    segment: str
    overall: Model
    by_value: dict[str, Model]

    @classmethod
    def train(
        cls,
        registry: Models,
        task: TrainingTask,
        df: DataFrame,
        segment_col: str,
        min_rows: int,
        max_models: int = MAX_MODELS,
    ) -> "SegmentModels":
        """Train a global model, plus one per segment with at least `min_rows` labelled rows and two distinct labels.

        Each model is a separate distributed fit, so a skewed segment cannot overload a single Spark task. Models
        are saved as `<name>` and `<name>/<value>`.
        """
        label = column(task.label)
        labelled_df = df.filter(has_label(df, task.label))
        is_eligible = (count("*") >= min_rows) & (F.min(label) < F.max(label))
        eligibility_df = (
            labelled_df.dropna(subset=segment_col)
            .groupBy(segment_col)
            .agg(is_eligible.alias("_enough"))
        )
        values = sorted(
            row[0]
            for row in _collect_model_rows(eligibility_df.filter("_enough"), max_models)
        )
        _, *segment_dfs = _split_by_segment(labelled_df, segment_col, values)
        names = [task.name, *(f"{task.name}/{value}" for value in values)]

        def train_and_save(name: str, train_df: DataFrame) -> Model:
            with registry.experiment(name) as run_info:
                [model] = fit_models(train_df, replace(task, name=name), [Learner()])
                run_info.update(
                    n_train=model.card.n_train, version=registry.save(model)
                )
            return model

        global_model, *segment_models = run_concurrently(
            df.sparkSession,
            lambda job: train_and_save(*job),
            zip(names, [labelled_df, *segment_dfs]),
        )
        return cls(segment_col, global_model, dict(zip(values, segment_models)))

    def score(self, df: DataFrame) -> DataFrame:
        """Score each row with its segment's model or the fallback, adding `has_own_model` and the model's `n_train`."""
        segment_dfs = _split_by_segment(df, self.segment, list(self.by_value))
        return union_by_name(
            model.score(segment_df).withColumns(
                {
                    "has_own_model": lit(model is not self.overall),
                    "n_train": lit(model.card.n_train).cast("long"),
                }
            )
            for model, segment_df in zip(
                [self.overall, *self.by_value.values()], segment_dfs
            )
        )
