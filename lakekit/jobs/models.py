"""Model training and scoring jobs. Models train on rows before `CUTOFF_DATE` and score or are tested on later rows."""

from dataclasses import replace
from datetime import date, timedelta
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when

from lakekit.crm.revenue import build_churn_examples
from lakekit.functions.columns import create_small_df, union_by_name
from lakekit.functions.times import moment
from lakekit.jobs.workspace import (
    DATASET,
    DERIVED,
    input_path,
    create_crm_dataset,
    create_lake,
    read_input,
    read_inputs,
    register_inputs,
)
from lakekit.models.experiments import (
    SegmentModels,
    TrainingTable,
    select_best_learner,
    run_walk_forward_training,
    process_training_queue,
)
from lakekit.models.explanation import explain_scores, fit_least_squares
from lakekit.models.model import CLASSIFICATION, REGRESSION, Model
from lakekit.models.registry import DataSource, Models
from lakekit.models.training import Learner, TrainingTask
from lakekit.operators.profiling import category_drift
from lakekit.operators.sizing import ensure_parallelism
from lakekit.scratch import new_scratch_path
from lakekit.sources.creation import register_table

CUTOFF_DATE = date(2024, 10, 1)
EARLIER_CUTOFF_DATE = date(2024, 7, 1)
TRAIN_LEADS_FILTER = f"created_at < TIMESTAMP_NTZ '{CUTOFF_DATE}'"
TEST_LEADS_FILTER = f"created_at >= TIMESTAMP_NTZ '{CUTOFF_DATE}'"

LEAD_CATEGORIES = ["lead_source", "industry", "region_name"]
LEAD_FEATURES = [
    *LEAD_CATEGORIES,
    "employees",
    "budget",
    "site_visits",
    "had_demo",
    "weekly_minutes",
    "topics",
]
LEAD_LABELS = {
    "converted": CLASSIFICATION,
    "plan_tier": CLASSIFICATION,
    "deal_value": REGRESSION,
}
LEADS_SOURCE = DataSource(
    DATASET, "crm_leads", features=LEAD_FEATURES, train_where=TRAIN_LEADS_FILTER
)
GROUPS_WITH_LEADS = [[], ["growth"], ["growth", "north"]]
LEADS_SOURCE_WITH_TEST_SPLIT = replace(LEADS_SOURCE, test_where=TEST_LEADS_FILTER)
CONVERSION_TASK = TrainingTask(
    "lead_conversion",
    "converted",
    features=LEAD_FEATURES,
    description="The chance that a lead signs",
)

CANDIDATE_LEARNERS = [
    Learner("linear", {"regParam": 0.01}),
    Learner("linear", {"regParam": 0.2}),
    Learner("linear", {"regParam": 0.01, "elasticNetParam": 1.0}),
    Learner("forest", {"numTrees": 40, "maxDepth": 6}),
]


def setup_leads_lake(spark: SparkSession, data_dir: str) -> tuple[Models, DataFrame]:
    """Register the leads table in a new lake, and return the model registry and the leads."""
    lake = register_inputs(create_lake(spark), data_dir, LEADS_SOURCE.table).lake
    return Models(lake), LEADS_SOURCE.read(lake)


def train_conversion_model(models: Models, source: DataSource = LEADS_SOURCE) -> Model:
    return models.train(
        CONVERSION_TASK.name,
        source,
        CONVERSION_TASK.label,
        description=CONVERSION_TASK.description,
    )


def train_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the lead conversion classifier and score the test leads."""
    models, leads = setup_leads_lake(spark, data_dir)
    scored = train_conversion_model(models).score(leads.filter(TEST_LEADS_FILTER))
    return scored.select("lead_id", "converted", "score", "prediction")


def train_multiclass_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a plan tier classifier and predict which plan to offer each test lead."""
    models, leads = setup_leads_lake(spark, data_dir)
    model = models.train(
        "plan_fit", LEADS_SOURCE, "plan_tier", description="The plan to offer first"
    )
    return model.score(leads.filter(TEST_LEADS_FILTER)).select(
        "lead_id", "plan_tier", "prediction", "confidence"
    )


def train_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a deal value regressor and score the test leads."""
    models, leads = setup_leads_lake(spark, data_dir)
    model = models.train(
        "deal_value",
        LEADS_SOURCE,
        "deal_value",
        REGRESSION,
        "The amount that a lead will be quoted",
    )
    return model.score(leads.filter(TEST_LEADS_FILTER)).select(
        "lead_id", "deal_value", "prediction"
    )


def train_text_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a routing classifier on ticket subject and body, and predict the queue for each test ticket."""
    lake = register_inputs(create_lake(spark), data_dir, "support_tickets").lake
    is_train = col("opened_at") < moment(CUTOFF_DATE)
    source = DataSource(
        DATASET,
        "support_tickets",
        text_features=["subject", "body"],
        train_where=is_train,
    )
    model = Models(lake).train(
        "ticket_routing",
        source,
        "queue_name",
        description="The queue for a ticket",
        learner=Learner("naive_bayes"),
    )
    test_df = ensure_parallelism(source.read(lake).filter(~is_train))
    return model.score(test_df).select("ticket_id", "queue_name", "prediction")


def evaluate_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count true and false positives on the test leads at each of ten score thresholds."""
    models, _ = setup_leads_lake(spark, data_dir)
    train_conversion_model(models, LEADS_SOURCE_WITH_TEST_SPLIT)
    metrics = models.status(CONVERSION_TASK.name)
    totals = metrics["n_positive"], metrics["n_negative"]
    rows = [
        (
            threshold["percent"],
            *totals,
            threshold["true_positives"],
            threshold["false_positives"],
        )
        for threshold in metrics["thresholds"]
    ]
    counts_schema = (
        "n_positive long, n_negative long, true_positives long, false_positives long"
    )
    return create_small_df(spark, rows, f"threshold_percent int, {counts_schema}")


def evaluate_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the deal value model's test metrics alongside a baseline that always predicts the mean."""
    models, _ = setup_leads_lake(spark, data_dir)
    models.train("deal_value", LEADS_SOURCE_WITH_TEST_SPLIT, "deal_value", REGRESSION)
    metrics = models.status("deal_value")
    column_types = dict.fromkeys(["n_train", "n_test"], "long")
    column_types |= dict.fromkeys(
        ["test_stddev", "baseline_rmse", "rmse", "mae", "r2"], "double"
    )
    return create_small_df(
        spark,
        [[metrics[name] for name in column_types]],
        ", ".join(map(" ".join, column_types.items())),
    )


def score_table_with_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the conversion model, load it from the exported files, and write a table of scores for all leads."""
    models, leads = setup_leads_lake(spark, data_dir)
    train_conversion_model(models)
    model = Model.load(
        spark, models.download(CONVERSION_TASK.name, new_scratch_path(spark, "model"))
    )
    scores = model.score(leads.drop(*LEAD_LABELS)).select(
        "lead_id", "created_at", "score", "prediction"
    )
    return models.lake.table(DATASET, "lead_scores", DERIVED).write(scores).read()


def explain_lead_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three positive and top three negative feature contributions to each test lead's score."""
    models, leads = setup_leads_lake(spark, data_dir)
    train_df = leads.filter(TRAIN_LEADS_FILTER).dropna(subset=CONVERSION_TASK.label)
    contributions = explain_scores(
        train_conversion_model(models),
        ensure_parallelism(leads.filter(TEST_LEADS_FILTER)),
        train_df,
    )
    return contributions.select(
        "lead_id",
        "score",
        "direction",
        "place",
        "feature",
        "feature_value",
        "contribution",
    )


def run_experiment_queue(
    spark: SparkSession, data_dir: str, user: str = "analyst_01"
) -> DataFrame:
    """Process a user's training requests in `experiments`, and report the space, status and test metric of each."""
    lake = create_lake(spark, user, default_space=())
    leads_path = input_path(data_dir, LEADS_SOURCE.table)
    tables = [
        register_table(lake, DATASET, LEADS_SOURCE.table, leads_path, groups=groups)
        for groups in GROUPS_WITH_LEADS
    ]
    training_tables = [
        TrainingTable(table, LEAD_FEATURES, LEAD_LABELS, expr(TRAIN_LEADS_FILTER))
        for table in tables
    ]
    return process_training_queue(
        Models(lake), read_input(spark, data_dir, "experiments"), training_tables
    )


def tune_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate four candidate conversion models on the quarter before `CUTOFF_DATE`, and test only the best."""
    models, leads = setup_leads_lake(spark, data_dir)
    pre_cutoff_df = leads.filter(TRAIN_LEADS_FILTER)
    is_train = col("created_at") < moment(EARLIER_CUTOFF_DATE)
    train_df = pre_cutoff_df.filter(is_train)
    validation_df = pre_cutoff_df.filter(~is_train)
    test_df = leads.filter(TEST_LEADS_FILTER)
    return select_best_learner(
        models, CONVERSION_TASK, CANDIDATE_LEARNERS, train_df, validation_df, test_df
    )


def train_models_per_region(
    spark: SparkSession, data_dir: str, min_leads: int = 200
) -> DataFrame:
    """Score the test leads with per-region conversion models, falling back to the overall model for small regions."""
    models, leads = setup_leads_lake(spark, data_dir)
    region_models = SegmentModels.train(
        models,
        CONVERSION_TASK,
        leads.filter(TRAIN_LEADS_FILTER),
        "region_name",
        min_leads,
    )
    scope = (
        when(col("has_own_model"), "region").otherwise("overall").alias("model_scope")
    )
    scored = region_models.score(leads.filter(TEST_LEADS_FILTER))
    return scored.select(
        "lead_id", "region_name", "converted", scope, "n_train", "score"
    )


def retrain_model_by_quarter(
    spark: SparkSession, data_dir: str, year: int = 2024
) -> DataFrame:
    """Save a new version of the conversion model after each quarter, and test it on the following quarter."""
    models, leads = setup_leads_lake(spark, data_dir)
    quarters = list(
        pairwise(
            [
                date(year, 4, 1),
                date(year, 7, 1),
                date(year, 10, 1),
                date(year + 1, 1, 1),
            ]
        )
    )
    versions = run_walk_forward_training(
        models, CONVERSION_TASK, leads, "created_at", quarters
    )
    metric_names = ["n_train", "n_test", "actual_rate", "predicted_rate", "auc"]
    rows = [
        (start, *map(version.get, metric_names))
        for (start, _), version in zip(quarters, versions)
    ]
    metrics_schema = "actual_rate double, predicted_rate double, auc double"
    return create_small_df(
        spark, rows, f"cut date, n_train long, n_test long, {metrics_schema}"
    )


def fit_value_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the marginal effect of employees, budget, site visits and a demo on deal value, by least squares."""
    leads = read_input(spark, data_dir, LEADS_SOURCE.table)
    return fit_least_squares(
        leads, "deal_value", ["employees", "budget", "site_visits", "had_demo"]
    )


def feature_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report categorical feature drift between the conversion model's training data and the leads it scores."""
    is_train = expr(TRAIN_LEADS_FILTER) & col(CONVERSION_TASK.label).isNotNull()
    return category_drift(
        read_input(spark, data_dir, LEADS_SOURCE.table),
        LEAD_CATEGORIES,
        is_train,
        expr(TEST_LEADS_FILTER),
    )


def predict_churn_from_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on churn after `EARLIER_CUTOFF_DATE`, and write each buyer's probability of churning after `CUTOFF_DATE`."""
    purchases, interactions = read_inputs(
        spark, data_dir, "crm_purchases", "crm_interactions"
    ).values()
    crm = create_crm_dataset(spark)
    features = ["n_purchases", "recency_days", "n_recent"]
    examples = union_by_name(
        build_churn_examples(purchases, interactions, cutoff, timedelta(days=90))
        for cutoff in (EARLIER_CUTOFF_DATE, CUTOFF_DATE)
    )
    table = crm.table("churn_examples", DERIVED).write(
        examples, {"partition_by": ["cut"]}, rebalance=False
    )
    source = DataSource(
        DATASET,
        table.name,
        features=features,
        train_where=col("cut") == EARLIER_CUTOFF_DATE,
    )
    model = Models(crm.lake).train(
        "churn", source, "churned", description="No purchase in the next 90 days"
    )
    scores = model.score(table.read().filter(col("cut") == CUTOFF_DATE)).select(
        "contact_id", *features, "churned", "score"
    )
    return crm.table("churn_scores", DERIVED).write(scores).read()
