"""Linear model explanations: global coefficients and per-row feature contributions."""

from collections.abc import Sequence

import numpy as np
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel, HashingTF
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    col,
    concat,
    count,
    covar_pop,
    expr,
    get,
    inline_outer,
    lit,
    reverse,
    sort_array,
    struct,
    transform,
    try_element_at,
    unwrap_udt,
    zeroifnull,
    zip_with,
)

from lakekit.functions.columns import (
    column,
    evaluate_once,
    collection_literal,
    finite_or_null,
    create_small_df,
)
from lakekit.models.features import TOKENS_COLUMN, term_column
from lakekit.models.model import Model


def fit_least_squares(
    df: DataFrame, label_col: str, feature_cols: Sequence[str]
) -> DataFrame:
    """Fit ordinary least squares on rows whose values are all finite, in the columns' original units.

    Returns one row per `term`, intercept first, with its `coefficient` and the fit's `n_rows` and `r2`. Spark
    computes all means and covariances in one pass, leaving one equation per term to solve on the driver.
    """
    finite_df = df.select(
        *(
            finite_or_null(column(name)).alias(name)
            for name in [*feature_cols, label_col]
        )
    ).dropna()
    columns = [column(name) for name in finite_df.columns]
    covariances = array(*(array(*(covar_pop(a, b) for b in columns)) for a in columns))
    n_rows, means, cov_matrix = finite_df.agg(
        count("*"), array(*map(avg, columns)), covariances
    ).first()
    coefficients, r2 = (
        _solve_normal_equations(np.array(means), np.array(cov_matrix))
        if n_rows
        else ([None] * len(columns), None)
    )
    result_rows = [
        (term, coefficient, n_rows, r2)
        for term, coefficient in zip(["intercept", *feature_cols], coefficients)
    ]
    return create_small_df(
        df.sparkSession,
        result_rows,
        "term string, coefficient double, n_rows long, r2 double",
    )


def _solve_normal_equations(
    means: np.ndarray, covariances: np.ndarray
) -> tuple[list[float], float | None]:
    """Return coefficients and R squared. The label must be last. Features are standardised for numerical stability."""
    feature_cov = covariances[:-1, :-1]
    label_cov = covariances[:-1, -1]
    label_variance = covariances[-1, -1]
    stddevs = np.sqrt(np.diag(feature_cov))
    stddevs[stddevs == 0] = 1
    slopes = (
        np.linalg.lstsq(
            feature_cov / np.outer(stddevs, stddevs), label_cov / stddevs, rcond=None
        )[0]
        / stddevs
    )
    r2 = float(slopes @ label_cov / label_variance) if label_variance else None
    return [float(means[-1] - slopes @ means[:-1]), *slopes.tolist()], r2


def _compute_feature_contributions(
    model: Model, df: DataFrame
) -> tuple[DataFrame, list[Column]]:
    """Return the preprocessed DataFrame and an expression for each feature's contribution to the linear predictor."""
    stages, card = model.stages.stages, model.card
    if (
        not isinstance(stages[-1], (LogisticRegressionModel, LinearRegressionModel))
        or len(card.classes) > 2
    ):
        raise ValueError(
            "Only linear regressors and linear classifiers of two classes can be explained"
        )
    weights = stages[-1].coefficients.toArray().tolist()
    vocabulary = next(
        (
            stage.vocabulary
            for stage in stages
            if isinstance(stage, CountVectorizerModel)
        ),
        [],
    )
    token_weights = collection_literal(
        dict(zip(vocabulary, weights[len(card.term_sources) :])), "map<string,double>"
    )
    bucket_weights = collection_literal(
        weights[len(card.term_sources) + len(vocabulary) :], "array<double>"
    )

    prepared_df = stages[0].transform(df)
    contributions = []
    for index, feature in enumerate(card.features):
        terms = [
            col(term_column(i)) * weights[i]
            for i, name in enumerate(card.term_sources)
            if name == feature
        ]
        if vocabulary:
            tokens_col, hashed_col = f"_tokens_{index}", f"_hashed_{index}"
            prepared_df = prepared_df.withColumn(
                tokens_col,
                expr(
                    f"filter({TOKENS_COLUMN}, token -> startswith(token, '{index}:'))"
                ),
            )
            terms.append(
                _array_sum(
                    transform(
                        tokens_col, lambda token: try_element_at(token_weights, token)
                    )
                )
            )
            for hasher in (stage for stage in stages if isinstance(stage, HashingTF)):
                prepared_df = hasher.transform(
                    prepared_df,
                    {hasher.inputCol: tokens_col, hasher.outputCol: hashed_col},
                )
                buckets, counts = (
                    unwrap_udt(hashed_col)[name] for name in ("indices", "values")
                )
                terms.append(
                    _array_sum(
                        zip_with(
                            buckets,
                            counts,
                            lambda bucket, n: get(bucket_weights, bucket) * n,
                        )
                    )
                )
        contributions.append(sum(terms, lit(0.0)))
    return prepared_df, contributions


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + zeroifnull(x))


def explain_scores(
    model: Model, df: DataFrame, baseline_df: DataFrame, k: int = 3
) -> DataFrame:
    """Score `df` and return each row's top `k` positive and top `k` negative feature contributions.

    A `contribution` is the feature's effect relative to its mean over `baseline_df`, usually the training set.
    It is in log-odds for classifiers and in label units for regressors. For a linear model this is exact, and
    all contributions sum to the total difference from the baseline. `place` is the rank within each `direction`.
    """
    prepared_df, contributions = _compute_feature_contributions(model, df)
    baseline_means = (
        _compute_feature_contributions(model, baseline_df)[0]
        .agg(*map(avg, contributions))
        .first()
    )
    effects = [
        struct(
            (contribution - baseline_mean).alias("contribution"),
            lit(feature).alias("feature"),
            column(feature).cast("string").alias("feature_value"),
        )
        for feature, contribution, baseline_mean in zip(
            model.card.features, contributions, baseline_means
        )
    ]
    ascending_effects = evaluate_once(sort_array(array(*effects))).alias("_effects")
    ranked_df = prepared_df.select(*map(column, df.columns), ascending_effects)

    def get_top_reasons(sorted_effects: Column, sign: int, direction: str) -> Column:
        def build_reason(effect: Column, index: Column) -> Column:
            details = (
                effect[name].alias(name)
                for name in ("feature", "feature_value", "contribution")
            )
            return struct(
                lit(direction).alias("direction"), (index + 1).alias("place"), *details
            )

        return transform(
            F.slice(
                F.filter(
                    sorted_effects, lambda effect: effect["contribution"] * sign > 0
                ),
                1,
                k,
            ),
            build_reason,
        )

    reasons = concat(
        get_top_reasons(reverse("_effects"), 1, "raised"),
        get_top_reasons(col("_effects"), -1, "lowered"),
    )
    return model.score(ranked_df).select("*", inline_outer(reasons)).drop("_effects")
