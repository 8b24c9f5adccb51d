"""Model evaluation on held-out data. Undefined metrics are returned as None."""

import math
from collections import Counter

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, floor, lit, var_pop, when

from lakekit.functions.columns import column
from lakekit.models.model import REGRESSION, Model
from lakekit.models.training import has_label
from lakekit.scratch import cached

THRESHOLD_PERCENTS = range(0, 100, 10)


def evaluate(model: Model, df: DataFrame, with_auc: bool = False) -> dict:
    """Compute metrics over the labelled rows, whose count is reported as `n_test`.

    Returns `rmse`, `mae` and `r2` for regressors, or `accuracy` and `confusion` counts for classifiers, along with
    `baseline_` metrics for the model's naive prediction. Binary classifiers also get counts at ten `thresholds`
    and, if `with_auc` is set, the exact `auc`, which requires sorting all scores.
    """
    labelled_df = df.filter(has_label(df, model.card.label))
    scored_df = model.score(labelled_df.withColumn("_actual", column(model.card.label)))
    if model.card.model_type == REGRESSION:
        return _compute_regression_metrics(model, scored_df)
    score = col("score") if len(model.card.classes) == 2 else lit(0.0)
    predictions_df = scored_df.select("_actual", "prediction", score.alias("score"))
    if not with_auc or len(model.card.classes) > 2:
        return _compute_classification_metrics(model, predictions_df)
    with cached(predictions_df):
        metrics = _compute_classification_metrics(model, predictions_df)
        is_positive = col("_actual").cast("string") == model.card.classes[1]
        score_label_df = predictions_df.select(
            "score", is_positive.cast("double").alias("label")
        )
        auc_evaluator = BinaryClassificationEvaluator(
            rawPredictionCol="score", numBins=0
        )
        has_both_classes = metrics["n_positive"] and metrics["n_negative"]
        return metrics | {
            "auc": auc_evaluator.evaluate(score_label_df) if has_both_classes else None
        }


def _compute_regression_metrics(model: Model, scored_df: DataFrame) -> dict:
    label = col("_actual").cast("double")
    error = col("prediction") - label
    baseline_error = model.card.naive_guess - label
    n_test, variance, mse, mae, baseline_mse = scored_df.agg(
        count("*"),
        var_pop(label),
        avg(error * error),
        avg(F.abs(error)),
        avg(baseline_error * baseline_error),
    ).first()

    def sqrt_or_none(value: float | None) -> float | None:
        return None if value is None else math.sqrt(value)

    return {
        "n_test": n_test,
        "test_stddev": sqrt_or_none(variance),
        "rmse": sqrt_or_none(mse),
        "mae": mae,
        "r2": 1 - mse / variance if variance else None,
        "baseline_rmse": sqrt_or_none(baseline_mse),
        "baseline_r2": 1 - baseline_mse / variance if variance else None,
    }


def _compute_classification_metrics(model: Model, scored_df: DataFrame) -> dict:
    """Derive all metrics from a single aggregation by label, prediction and score bucket."""
    card = model.card
    label = col("_actual").cast("string")
    score = col("score")
    # Labels unseen in training are grouped under null, so the model's classes bound the number of groups.
    groups = (
        scored_df.groupBy(
            when(label.isin(card.classes), label).alias("label"),
            col("prediction").cast("string").alias("predicted"),
            (floor(score * 10) * 10).alias("percent"),
        )
        .agg(count("*").alias("n"), F.sum(score).alias("score_sum"))
        .collect()
    )
    n_test = sum(group.n for group in groups)

    def compute_rate(total: float) -> float | None:
        return total / n_test if n_test else None

    confusion = Counter()
    for group in groups:
        confusion[group.label, group.predicted] += group.n
    metrics = {
        "n_test": n_test,
        "accuracy": compute_rate(
            sum(group.n for group in groups if group.label == group.predicted)
        ),
        "baseline_accuracy": compute_rate(
            sum(group.n for group in groups if group.label == card.naive_guess)
        ),
        "confusion": [
            {"label": pair[0], "prediction": pair[1], "n_rows": n}
            for pair, n in confusion.most_common()
        ],
    }
    if len(card.classes) > 2:
        return metrics

    def count_at_or_above(percent: int, is_positive: bool) -> int:
        return sum(
            group.n
            for group in groups
            if group.percent >= percent
            and (group.label == card.classes[1]) == is_positive
        )

    n_positive = count_at_or_above(0, True)
    n_negative = count_at_or_above(0, False)
    return metrics | {
        "n_positive": n_positive,
        "n_negative": n_negative,
        "actual_rate": compute_rate(n_positive),
        "predicted_rate": compute_rate(sum(group.score_sum for group in groups)),
        "thresholds": [
            {
                "percent": percent,
                "true_positives": count_at_or_above(percent, True),
                "false_positives": count_at_or_above(percent, False),
            }
            for percent in THRESHOLD_PERCENTS
        ],
    }
