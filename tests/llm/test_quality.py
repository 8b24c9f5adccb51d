import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from lakekit.llm import jobs
from lakekit.llm.quality import (
    QualityModel,
    describe,
    document_statistics,
    isotonic_fit,
    text_statistics,
)
from tests.llm.odd_rows import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    with_conflicting_columns,
)
from tests.support import reference_roc_auc, assert_rows_equal

LABELS_SCHEMA = "doc_id long, quality int"


def fit_quality_model(documents_df, labels_df, **fit_kwargs) -> QualityModel:
    return QualityModel.fit(
        documents_df.withColumn("statistics", document_statistics()),
        labels_df,
        **fit_kwargs,
    )


@pytest.fixture(scope="module")
def scores(spark, data_dir):
    return {row.doc_id: row for row in jobs.score_quality(spark, data_dir).collect()}


def test_holdout_auc_and_accuracy_exceed_thresholds(spark, data_dir, corpus, scores):
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").collect()
    holdout = [
        (bool(label.quality), scores[label.doc_id])
        for label in labels
        if scores[label.doc_id].held_out
    ]
    assert scores.keys() == corpus.keys()
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, row in scores.items()
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
        for row in scores.values()
    )
    assert reference_roc_auc([(label, row.score) for label, row in holdout]) > 0.95
    assert np.mean([label == row.predicted for label, row in holdout]) > 0.95


def test_holdout_labels_do_not_leak_into_scores(spark, data_dir, scores, tmp_path):
    labels_df = spark.read.parquet(f"{data_dir}/labels.parquet")
    flipped_label = when(jobs.is_held_out(), 1 - col("quality")).otherwise(
        col("quality")
    )
    labels_df.withColumn("quality", flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    (tmp_path / "documents.parquet").symlink_to(f"{data_dir}/documents.parquet")
    new_scores = dict(
        jobs.score_quality(spark, str(tmp_path)).select("doc_id", "score").collect()
    )
    assert new_scores == pytest.approx(
        {doc_id: row.score for doc_id, row in scores.items()}, abs=1e-5
    )


def test_distributed_ridge_weights_satisfy_normal_equations(frame, corpus):
    documents = list(corpus.items())[:60]
    labels = np.array([doc_id % 2 for doc_id, _ in documents])
    labels_df = frame(LABELS_SCHEMA, *((doc_id, doc_id % 2) for doc_id, _ in documents))
    model = fit_quality_model(
        frame(DOCUMENTS_SCHEMA, *documents).repartition(5),
        labels_df,
        n_features=20,
        penalty=0.5,
    )
    features = model.features(
        pa.array(
            [list(text_statistics(text.encode()).values()) for _, text in documents]
        )
    )
    assert (features.T @ features + 0.5 * np.eye(21)) @ model.weights == pytest.approx(
        features.T @ labels
    )


def test_describe_computes_statistics_only_for_labeled_documents(frame):
    stats_df = describe(
        frame(DOCUMENTS_SCHEMA, *EDGE_CASE_DOCUMENTS),
        frame(LABELS_SCHEMA, (4, 1), (4, 0), (7, 1), (None, 1)),
    )
    assert_rows_equal(stats_df.select("doc_id"), [(4,), (7,), (7,), (7,)])


def test_describe_keeps_all_documents_when_label_join_would_shuffle(frame, as_if_large):
    assert describe(
        frame(DOCUMENTS_SCHEMA, *EDGE_CASE_DOCUMENTS), frame(LABELS_SCHEMA, (4, 1))
    ).count() == len(EDGE_CASE_DOCUMENTS)


def test_isotonic_fit_pools_adjacent_violators_weighted_by_count():
    knots, probabilities = isotonic_fit(
        np.arange(4.0), np.array([0.0, 3, 0, 2]), np.array([2.0, 3, 1, 2])
    )
    assert (knots.tolist(), probabilities.tolist()) == ([0, 1.25, 3], [0, 0.75, 1])


def test_edge_case_rows_and_labels_produce_valid_scores(frame):
    df = with_conflicting_columns(frame(DOCUMENTS_SCHEMA, *EDGE_CASE_DOCUMENTS))
    labels_df = frame(
        LABELS_SCHEMA,
        (1, 0),
        (2, 0),
        (3, 0),
        (4, None),
        (5, 7),
        (6, 1),
        (6, 0),
        (7, 1),
        (None, 1),
        (99, 1),
    )
    scored_df = fit_quality_model(df, labels_df).score(df)
    assert scored_df.columns == df.columns
    assert_rows_equal(
        scored_df.filter("score BETWEEN 0 AND 1").select("doc_id", "text"),
        EDGE_CASE_DOCUMENTS,
    )
    scores_by_id = dict(scored_df.select("doc_id", "score").collect())
    assert scores_by_id[1] == scores_by_id[2] < scores_by_id[2**63 - 1]


@pytest.mark.parametrize(
    ("labels", "score"), [([], 1.0), ([(4, 0)], 0.0), ([(4, 1), (5, 1)], 1.0)]
)
def test_scores_are_constant_with_fewer_than_two_classes(frame, labels, score):
    df = frame(DOCUMENTS_SCHEMA, *EDGE_CASE_DOCUMENTS[:5])
    assert_rows_equal(
        fit_quality_model(df, frame(LABELS_SCHEMA, *labels)).score(df).select("score"),
        [(score,)] * 5,
    )


def test_empty_input_returns_no_scores(frame):
    assert (
        fit_quality_model(frame(DOCUMENTS_SCHEMA), frame(LABELS_SCHEMA, (1, 1)))
        .score(frame(DOCUMENTS_SCHEMA))
        .collect()
        == []
    )
