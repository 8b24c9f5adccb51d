"""Test model jobs by their accuracy on holdout data, since they have no exact expected output."""

import math

import numpy as np
import pytest

from lakekit.jobs import models as jobs
from lakekit.jobs.streams import stream_score_leads
from tests.support import reference_roc_auc, assert_rows_equal, query_duckdb

TEST_LEADS_SQL = "FROM crm_leads WHERE created_at >= '2024-10-01'"
TRAIN_LEADS_SQL = "FROM crm_leads WHERE created_at < '2024-10-01'"


def fetch_first_row(data_dir: str, sql: str) -> tuple:
    return tuple(query_duckdb(data_dir, sql).to_pylist()[0].values())


@pytest.fixture(scope="module")
def conversions(spark, data_dir):
    return jobs.train_classifier(spark, data_dir).collect()


def test_conversion_classifier_meets_min_auc_on_holdout(conversions, data_dir):
    assert_rows_equal(
        [row[:2] for row in conversions],
        query_duckdb(data_dir, f"SELECT lead_id, converted {TEST_LEADS_SQL}"),
    )
    assert all(
        0 <= row.score <= 1 and row.prediction == (row.score >= 0.5)
        for row in conversions
    )
    assert (
        reference_roc_auc([(row.converted, row.score) for row in conversions]) >= 0.70
    )


@pytest.mark.parametrize(
    ("job", "leads"),
    [
        (jobs.score_table_with_saved_model, "FROM crm_leads"),
        (stream_score_leads, TEST_LEADS_SQL),
    ],
)
def test_saved_model_scores_match_trained_model(
    spark, data_dir, conversions, job, leads
):
    scored_rows = job(spark, data_dir).collect()
    assert_rows_equal(
        [row[:2] for row in scored_rows],
        query_duckdb(data_dir, f"SELECT lead_id, created_at {leads}"),
    )
    scores = {row.lead_id: row.score for row in scored_rows}
    assert [scores[row.lead_id] for row in conversions] == pytest.approx(
        [row.score for row in conversions], abs=1e-9
    )


def test_threshold_counts_match_scores(spark, data_dir, conversions):
    def count_flagged(percent: int, label: bool) -> int:
        return sum(
            row.converted is label and row.score >= percent / 100 for row in conversions
        )

    totals = count_flagged(0, True), count_flagged(0, False)
    expected = [
        (percent, *totals, count_flagged(percent, True), count_flagged(percent, False))
        for percent in range(0, 100, 10)
    ]
    assert_rows_equal(jobs.evaluate_classifier(spark, data_dir), expected)
    assert max(tp / totals[0] - fp / totals[1] for *_, tp, fp in expected) >= 0.28


def test_explanations_cover_all_leads_including_edge_cases(spark, awkward_dir):
    explanations = (
        jobs.explain_lead_scores(spark, awkward_dir).toPandas().sort_values("place")
    )
    assert set(explanations.lead_id) == set(
        query_duckdb(awkward_dir, TEST_LEADS_SQL)["lead_id"].to_pylist()
    )
    assert explanations.score.between(0, 1).all()
    assert (
        (explanations.contribution > 0) == (explanations.direction == "raised")
    ).all()
    for _, group in explanations.groupby(["lead_id", "direction"]):
        assert list(group.place) == [1, 2, 3][: len(group)]
        assert group.contribution.abs().is_monotonic_decreasing


def test_deal_value_regression_metrics_match_predictions(spark, data_dir):
    predictions = jobs.train_regressor(spark, data_dir).toPandas()
    assert len(predictions) == len(query_duckdb(data_dir, TEST_LEADS_SQL))
    assert np.isfinite(predictions.prediction).all()
    labeled = predictions.dropna()
    errors = labeled.prediction - labeled.deal_value
    label_std = labeled.deal_value.std(ddof=0)
    rmse = math.sqrt((errors**2).mean())
    n_train, train_mean = fetch_first_row(
        data_dir, f"SELECT count(deal_value), avg(deal_value) {TRAIN_LEADS_SQL}"
    )
    baseline_rmse = math.sqrt(((labeled.deal_value - train_mean) ** 2).mean())
    metrics = jobs.evaluate_regressor(spark, data_dir).first()
    expected = (
        n_train,
        len(labeled),
        label_std,
        baseline_rmse,
        rmse,
        errors.abs().mean(),
        1 - (rmse / label_std) ** 2,
    )
    assert tuple(metrics) == pytest.approx(expected)
    assert metrics.r2 >= 0.55


def test_plan_tier_classifier_meets_min_accuracy(spark, data_dir):
    predictions = jobs.train_multiclass_classifier(spark, data_dir).toPandas()
    assert predictions.confidence.between(0.25, 1).all()
    labeled = predictions.dropna(subset="plan_tier")
    assert (labeled.prediction == labeled.plan_tier).mean() >= 0.54


def test_ticket_queue_classifier_meets_min_accuracy(spark, data_dir):
    predictions = jobs.train_text_classifier(spark, data_dir).toPandas()
    assert predictions.prediction.notna().all()
    labeled = predictions.dropna(subset="queue_name")
    assert (labeled.prediction == labeled.queue_name).mean() >= 0.65


def test_invalid_experiments_do_not_affect_valid_ones(spark, data_dir):
    results = jobs.run_experiment_queue(spark, data_dir).collect()
    expected_sql = f"""
        SELECT model_name, coalesce(model_type, 'CLASSIFICATION') AS kind,
               array_to_string(list_concat(['users', 'analyst_01'], data_source.group_names), '__') AS space,
               if(data_source.table_name = 'crm_leads' AND space SIMILAR TO 'users__analyst_01(__growth(__north)?)?'
                  AND list_has_all({jobs.LEAD_FEATURES}, data_source.feature_columns)
                  AND kind = map_from_entries({list(jobs.LEAD_LABELS.items())})[label_column], 'SUCCEEDED', 'FAILED')
        FROM experiments
    """
    assert_rows_equal(
        [row[:4] for row in results], query_duckdb(data_dir, expected_sql)
    )
    for row in results:
        assert (
            row.metric >= row.baseline - 0.02
            if row.status == "SUCCEEDED"
            else row[4:] == (None,) * 4
        )


def test_tuning_evaluates_only_best_candidate_on_test_set(spark, data_dir):
    candidates = jobs.tune_classifier(spark, data_dir).collect()
    best = max(candidates, key=lambda row: (row.valid_auc, -row.candidate))
    assert len({row.settings for row in candidates}) == 4
    assert [row for row in candidates if row.chosen or row.test_auc is not None] == [
        best
    ]
    assert (best.n_train + best.n_valid,) == fetch_first_row(
        data_dir, f"SELECT count(converted) {TRAIN_LEADS_SQL}"
    )
    assert best.test_auc >= 0.70


def test_large_regions_get_their_own_model(spark, data_dir):
    scored_rows = jobs.train_models_per_region(spark, data_dir).collect()
    expected_sql = f"""
        SELECT lead_id, if(n >= 200, 'region', 'overall'), if(n >= 200, n, (SELECT count(converted) {TRAIN_LEADS_SQL}))
        FROM ({TEST_LEADS_SQL})
        LEFT JOIN (SELECT region_name, count(converted) AS n {TRAIN_LEADS_SQL} GROUP BY ALL) USING (region_name)
    """
    assert_rows_equal(
        [(row.lead_id, row.model_scope, row.n_train) for row in scored_rows],
        query_duckdb(data_dir, expected_sql),
    )
    assert (
        reference_roc_auc([(row.converted, row.score) for row in scored_rows]) >= 0.68
    )


def test_quarterly_models_generalize_to_next_quarter(spark, data_dir):
    versions = jobs.retrain_model_by_quarter(spark, data_dir).collect()
    assert [row.n_train + row.n_test for row in versions[:-1]] == [
        row.n_train for row in versions[1:]
    ]
    assert all(
        row.auc >= 0.67 and abs(row.actual_rate - row.predicted_rate) <= 0.10
        for row in versions
    )


def test_linear_fit_matches_numpy_lstsq(spark, awkward_dir):
    values = query_duckdb(
        awkward_dir,
        "SELECT 1, employees, budget, site_visits, had_demo::INT, deal_value FROM crm_leads",
    )
    matrix = values.to_pandas().to_numpy(float)
    matrix = matrix[np.isfinite(matrix).all(axis=1)]
    coefficients, [residual], *_ = np.linalg.lstsq(
        matrix[:, :-1], matrix[:, -1], rcond=None
    )
    fit = jobs.fit_value_drivers(spark, awkward_dir).collect()
    assert [row.coefficient for row in fit] == pytest.approx(
        list(coefficients), rel=1e-9
    )
    assert fit[0][2:] == pytest.approx(
        (len(matrix), 1 - residual / len(matrix) / matrix[:, -1].var())
    )


def test_churn_features_match_reference_and_model_meets_min_auc(spark, data_dir):
    buyers = jobs.predict_churn_from_lake(spark, data_dir).collect()
    expected_sql = """
        SELECT contact_id, count(*), DATE '2024-10-01' - max(purchased_at)::DATE,
               (SELECT count(DISTINCT interaction_id) FROM crm_interactions i
                WHERE i.contact_id = p.contact_id AND DATE '2024-10-01' - received_at::DATE BETWEEN 1 AND 90),
               NOT EXISTS (FROM crm_purchases l
                           WHERE l.contact_id = p.contact_id
                               AND l.purchased_at::DATE - DATE '2024-10-01' BETWEEN 0 AND 89)
        FROM crm_purchases p
        WHERE contact_id IS NOT NULL AND purchased_at < '2024-10-01'
        GROUP BY contact_id
    """
    assert_rows_equal([row[:5] for row in buyers], query_duckdb(data_dir, expected_sql))
    assert reference_roc_auc([(row.churned, row.score) for row in buyers]) >= 0.72
