import math
import random
from datetime import date

import pytest
from pyspark.ml import PipelineModel

from lakekit import DataSource, Encoding, Learner, Model, Models
from lakekit.models.evaluation import evaluate
from lakekit.models.explanation import explain_scores
from lakekit.models.training import TrainingTask, fit_models
from tests.support import reference_roc_auc, assert_rows_equal, reopen_lake

FEATURES_SCHEMA = (
    "x double, kind string, series array<float>, topics array<string>, day date"
)
EDGE_CASE_ROWS = [
    (None, None, None, None, None),
    (math.nan, "unseen", [], [], date.max),
    (math.inf, "", [None, math.nan, 1e30, 1.0], [None, "unseen"], None),
    (-1e300, "a", [1.0], ["t", "t"], date(2024, 1, 1)),
]


@pytest.fixture
def examples(frame):
    """Build sample data where `value` depends only on `x` and `kind`, and labels `is_high` and `size` on `value`."""
    rng, rows = random.Random(3), []
    for _ in range(300):
        x, kind = rng.uniform(0, 10), rng.choice("ab")
        value = 2 * x + 10 * (kind == "b") + rng.gauss(0, 1)
        noise_features = (
            [rng.random()],
            [rng.choice("tu")],
            date(2024, 1, rng.randrange(1, 8)),
        )
        rows.append(
            (
                x,
                kind,
                *noise_features,
                value,
                value > 15,
                10 if value > 20 else 2 if value > 10 else 1,
            )
        )
    rows += [(*edge_case, math.nan, None, None) for edge_case in EDGE_CASE_ROWS]
    return frame(
        f"{FEATURES_SCHEMA}, value double, is_high boolean, size int", *rows
    ).coalesce(2)


def fit(
    df, label: str, model_type: str = "CLASSIFICATION", learner: Learner = Learner()
) -> Model:
    return fit_models(
        df, TrainingTask("m", label, model_type, df.columns[:5]), [learner]
    )[0]


def test_model_saved_by_name_scores_identically_after_reload(
    spark, lake, frame, examples, tmp_path
):
    lake.table("crm", "t", groups=["growth"]).write(examples.drop("value", "size"))
    source = {"dataset": "crm", "table": "t", "groups": ["growth"]}
    trained_model = Models(lake).train(
        "Who is high?", source, "is_high", description="about"
    )
    assert source["groups"] == ["growth"]

    models = Models(reopen_lake(lake))
    assert models.wait("Who is high?") == {
        "status": "SUCCEEDED",
        "n_train": 300,
        "version": 1,
    }
    assert models.get("Who is high?")["description"] == "about"
    model_dir = models.download("Who is high?", tmp_path / "copy")
    unlabeled_df = frame(FEATURES_SCHEMA, *EDGE_CASE_ROWS)
    scored_df = (
        Model.load(spark, model_dir).score(unlabeled_df).select("score", "prediction")
    )
    assert_rows_equal(
        scored_df, trained_model.score(unlabeled_df).select("score", "prediction")
    )
    assert [
        0 <= score <= 1 and prediction == (score >= 0.5)
        for score, prediction in scored_df.collect()
    ] == [True] * 4
    assert (
        PipelineModel.load(f"{model_dir}/stages").transform(unlabeled_df).count() == 4
    )


def test_model_versions_are_retained_and_name_resolves_to_latest(lake, examples):
    models = Models(lake)
    lake.table("crm", "t").write(examples)
    for features in (["x"], ["x", "kind"]):
        source = DataSource(
            "crm",
            "t",
            features=features,
            train_where="day(day) < 6",
            test_where="day(day) >= 6",
        )
        models.train("m", source, "value", "REGRESSION")
    assert models.get("m", 1)["r2"] < 0.8 < 0.95 < models.get("m")["r2"]
    assert models.load("m").card.features == ["x", "kind"]
    with pytest.raises(LookupError):
        models.get("m", 3)


def test_status_tracks_experiment_lifecycle(lake):
    models = Models(lake)
    assert models.status("m")["status"] == "FAILED"
    with models.experiment("m"):
        assert models.status("m") == {"status": "IN_PROGRESS"}
        with pytest.raises(TimeoutError):
            models.wait("m", timeout_seconds=0)
    assert models.status("m") == {"status": "SUCCEEDED"}


@pytest.mark.parametrize(
    ("changes", "label", "model_type", "complaint"),
    [
        ({"table": "missing"}, "size", "CLASSIFICATION", "no table"),
        ({}, "missing", "CLASSIFICATION", "no columns"),
        ({}, "size", "FORECAST", "Unknown model type"),
        ({}, "kind", "REGRESSION", "does not suit"),
        ({"features": ["x", "size"]}, "size", "CLASSIFICATION", "also be a feature"),
        ({"train_where": "is_high"}, "is_high", "CLASSIFICATION", "values of is_high"),
        ({"train_where": "false"}, "value", "REGRESSION", "values of value"),
    ],
)
def test_invalid_training_request_raises_and_records_error(
    lake, examples, changes, label, model_type, complaint
):
    lake.table("crm", "t").write(examples)
    with pytest.raises((ValueError, LookupError), match=complaint):
        Models(lake).train(
            "m", {"dataset": "crm", "table": "t", **changes}, label, model_type
        )
    status = Models(lake).status("m")
    assert status["status"] == "FAILED"
    assert complaint in status["error"]


@pytest.mark.parametrize("algorithm", ["linear", "forest"])
def test_predictions_preserve_label_type_and_values(examples, algorithm):
    model = fit(
        examples.where("day < '2024-01-06'"), "size", learner=Learner(algorithm)
    )
    assert model.card.classes == ["1", "2", "10"]
    assert_rows_equal(
        model.score(examples).select("prediction").distinct(), [(1,), (2,), (10,)]
    )
    metrics = evaluate(model, examples.where("day >= '2024-01-06'"))
    assert metrics["accuracy"] > 0.8 > metrics["baseline_accuracy"]
    assert sum(cell["n_rows"] for cell in metrics["confusion"]) == metrics["n_test"]


def test_metrics_match_reference_calculation(examples):
    [model] = fit_models(
        examples, TrainingTask("m", "is_high", features=["kind", "topics"]), [Learner()]
    )
    label_score_pairs = (
        model.score(examples).select("is_high", "score").dropna().collect()
    )
    metrics = evaluate(model, examples, with_auc=True)
    assert metrics["auc"] == pytest.approx(reference_roc_auc(label_score_pairs))
    for entry in metrics["thresholds"]:
        flagged = [
            label
            for label, score in label_score_pairs
            if score >= entry["percent"] / 100
        ]
        assert (entry["true_positives"], entry["false_positives"]) == (
            flagged.count(True),
            flagged.count(False),
        )
    empty_metrics = evaluate(model, examples.limit(0), with_auc=True)
    assert (
        empty_metrics["n_test"],
        empty_metrics["accuracy"],
        empty_metrics["auc"],
    ) == (0, None, None)


def test_all_null_feature_predicts_label_mean(frame):
    df = frame("x double, y double", (None, 1.0), (None, 3.0))
    [model] = fit_models(df, TrainingTask("m", "y", "REGRESSION"), [Learner()])
    assert model.score(df).first().prediction == pytest.approx(2)


def test_predictive_out_of_vocabulary_token_affects_score(spark):
    wide_expr = "transform(sequence(0, 699), n -> string(id % 100 * 700 + n)) AS wide"
    train_df = spark.range(400).selectExpr(
        wide_expr, "if(id < 3, array('rare'), array()) AS kind", "id < 3 AS label"
    )
    [model] = fit_models(
        train_df, TrainingTask("m", "label"), [Learner(settings={"maxIter": 10})]
    )
    assert "1:rare" not in model.stages.stages[1].vocabulary
    test_df = spark.range(50, 51).selectExpr(
        wide_expr, "explode(array(array('rare'), array('unseen'))) AS kind"
    )
    scores = dict(model.score(test_df).selectExpr("kind[0]", "score").collect())
    assert scores["rare"] > 2 * scores["unseen"]


@pytest.mark.parametrize(("clamp", "expected"), [(False, 2000), (True, 198)])
def test_values_outside_training_range_are_clamped_only_when_enabled(
    spark, frame, clamp, expected
):
    task = TrainingTask("m", "y", "REGRESSION", encoding=Encoding(clamp=clamp))
    [model] = fit_models(
        spark.range(100).selectExpr("id AS x", "2 * id AS y"), task, [Learner()]
    )
    assert model.score(frame("x long", [1000])).first().prediction == pytest.approx(
        expected, rel=0.01
    )


def test_array_elements_beyond_entry_limit_affect_prediction(spark, frame):
    task = TrainingTask("m", "y", "REGRESSION", encoding=Encoding(array_entries=1))
    [model] = fit_models(
        spark.range(100).selectExpr("array(0, 2 * id) AS x", "id AS y"),
        task,
        [Learner()],
    )
    assert model.score(
        frame("x array<long>", [[0, 0, 150]])
    ).first().prediction == pytest.approx(50, rel=0.01)


def test_holdout_rows_are_excluded_from_training(spark, lake):
    lake.table("crm", "t").write(
        spark.range(100).selectExpr("nullif(id, 0) AS x", "id AS y")
    )
    Models(lake).train(
        "m", DataSource("crm", "t", test_where="x >= 80"), "y", "REGRESSION"
    )
    assert [Models(lake).status("m")[name] for name in ("n_train", "n_test")] == [
        80,
        20,
    ]


@pytest.mark.parametrize(
    "encoding", [Encoding(), Encoding(vocabulary_size=3, hashed_buckets=64)]
)
def test_contributions_sum_to_mean_centered_log_odds(examples, encoding):
    train_df = examples.dropna(subset="is_high")
    [model] = fit_models(
        examples,
        TrainingTask("m", "is_high", features=examples.columns[:5], encoding=encoding),
        [Learner()],
    )
    explanations = explain_scores(model, train_df, train_df, k=5).toPandas()
    per_row = explanations.groupby("x").agg(
        score=("score", "first"), total=("contribution", "sum")
    )
    log_odds = (per_row.score / (1 - per_row.score)).map(math.log)
    assert list(per_row.total) == pytest.approx(
        list(log_odds - log_odds.mean()), abs=1e-6
    )
    kind_explanations = explanations[explanations.feature == "kind"]
    assert set(zip(kind_explanations.feature_value, kind_explanations.direction)) == {
        ("a", "lowered"),
        ("b", "raised"),
    }
