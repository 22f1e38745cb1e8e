"""Predict from a goal's stored document whether subsequent syncs will report it as closed.

The model is a logistic regression. Features come only from the stored document; responses
are used only for labels.
"""

from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    lit,
    tanh,
    try_divide,
    unix_seconds,
    when,
)

from gleanery.functions import json_values as J
from gleanery.operators.ordered import with_preceding_sum
from gleanery.plans.goals import feeds
from gleanery.plans.goals.feeds import CLOSED, GOALS, OPEN
from gleanery.plans.goals.scorecards import (
    DAY_SECONDS,
    epoch_seconds,
    with_metric_progress,
)
from gleanery.plans.goals.shapes import valid_documents
from gleanery.plans.models import load_model, save_model
from gleanery.session import stage
from gleanery.sources.store import Store

MODEL_NAME = "closure"

# Goals whose ID is divisible by this are held out of training for evaluation.
_HOLDOUT_MODULUS = 4
_RIDGE_PENALTY = 0.01


def goal_features(goals_raw: DataFrame, as_of: datetime) -> DataFrame:
    """Return `goal_id` and `features`, a numeric array without nulls, for each valid open goal.

    The features describe the goal's progress, its metrics, and its dates relative to `as_of`.
    """
    date_columns = ("goal_start_date", "goal_target_date", "goal_modified_at")
    goals = valid_documents(
        goals_raw, GOALS, "goal_status", "goal_progress", *date_columns, with_list=True
    )

    def months_until(column_name: str) -> Column:
        seconds = unix_seconds(column_name)
        return when(seconds > 0, (seconds - epoch_seconds(as_of)) / (30 * DAY_SECONDS))

    start, target, modified = map(months_until, date_columns)
    reported_progress = _clip_to_unit_interval(
        J.parse_number(col("goal_progress")).cast("double") / 100
    )
    raw_features = [
        coalesce(reported_progress, "attainment"),
        coalesce("attainment", reported_progress),
        try_divide("reached", "measured"),
        _clip_to_unit_interval(try_divide(-start, target - start)),
        tanh(target),
        tanh(modified),
    ]
    imputed_features = [coalesce(feature, lit(0.0)) for feature in raw_features]
    missing_indicators = [feature.isNull().cast("double") for feature in raw_features]
    return with_metric_progress(goals.where(col("goal_status") == OPEN)).select(
        col("key").alias("goal_id"),
        array(*imputed_features, *missing_indicators).alias("features"),
    )


def _clip_to_unit_interval(ratio: Column) -> Column:
    return when(ratio < 0, 0.0).when(ratio > 1, 1.0).otherwise(ratio)


def closure_labels(responses: DataFrame) -> DataFrame:
    """Label each goal in `responses` by whether its latest version came from the closed feed."""
    latest_status = F.max(feeds.load_order())["goal_status"]
    versions_by_goal = feeds.extract_versions(responses, GOALS).groupBy(
        col("key").alias("goal_id")
    )
    return versions_by_goal.agg(latest_status.eqNullSafe(CLOSED).alias("closed"))


def fit(training_set: DataFrame) -> PipelineModel:
    """Fit the model on goals with `features` and `closed` columns. Both classes must be present."""
    examples = training_set.select(
        _feature_vector(), col("closed").cast("double").alias("label")
    )
    regression = LogisticRegression(
        featuresCol="vector", regParam=_RIDGE_PENALTY, tol=1e-4
    )
    return Pipeline(stages=[regression]).fit(examples)


def predict(goals: DataFrame, model: PipelineModel) -> DataFrame:
    """Add `score`, the predicted probability that the goal closes."""
    score = vector_to_array("probability")[1].alias("score")
    return model.transform(goals.select("*", _feature_vector())).select(
        *goals.columns, score
    )


def _feature_vector() -> Column:
    return array_to_vector("features").alias("vector")


def train_closure_model(
    goals_raw: DataFrame, responses: DataFrame, store: Store, as_of: datetime
) -> DataFrame:
    """Train and save the model, score every open goal with the saved copy, and return `closure_scores`.

    To avoid label leakage, `goals_raw` must be a snapshot from before `responses` were loaded.
    If the training set lacks either class, no model is fitted and every goal is scored with the
    smoothed base rate. Training and holdout metrics are written to `closure_model_quality`.
    """
    goals = stage(
        goal_features(goals_raw, as_of)
        .withColumn("held_out", col("goal_id") % _HOLDOUT_MODULUS == 0)
        .join(closure_labels(responses), "goal_id", "left")
    )
    training_set = goals.where(~col("held_out") & col("closed").isNotNull())
    example_count, closed_count = training_set.agg(
        count("*"), count_if("closed")
    ).first()
    with store.commit() as commit:
        if 0 < closed_count < example_count:
            save_model(commit, MODEL_NAME, fit(training_set))
            scored = predict(goals, load_model(commit, MODEL_NAME))
        else:
            scored = goals.withColumn(
                "score", lit((closed_count + 1) / (example_count + 2))
            )
        scores = commit.replace("closure_scores", scored.drop("features"))
        commit.replace("closure_model_quality", compute_auc(scores))
    return scores


def compute_auc(scores: DataFrame) -> DataFrame:
    """Compute ROC AUC separately for the training and holdout sets.

    `auc` is the probability that a closed goal scores higher than an open one, with ties counted as half.
    """
    counts_by_score = (
        scores.where(col("closed").isNotNull())
        .groupBy("held_out", "score")
        .agg(count_if("closed").alias("closed"), count_if(~col("closed")).alias("open"))
    )
    negatives_below = col("total_before") + col("open") / 2
    concordant_pairs = F.sum(col("closed") * negatives_below)
    total_pairs = F.sum("closed") * 1.0 * F.sum("open")
    return (
        with_preceding_sum(counts_by_score, "held_out", ["score"], "open")
        .groupBy("held_out")
        .agg(
            (F.sum("closed") + F.sum("open")).alias("goals"),
            try_divide(concordant_pairs, total_pairs).alias("auc"),
        )
    )
