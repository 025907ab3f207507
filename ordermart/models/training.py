"""Shared model utilities: the time-based train/test cutoff, model persistence and metrics."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from ordermart.session import create_small_dataframe
from ordermart.sources.store import DraftVersion, Version

log = logging.getLogger(__name__)

# Models are trained on data before this date and evaluated on data from this date onward.
DEFAULT_CUTOFF = date(2018, 6, 1)
METRICS = "metrics"


def fit_and_store(
    draft: DraftVersion,
    stages: Sequence,
    train_df: DataFrame,
    fallback_labels: Sequence[float] = (),
) -> PipelineModel:
    """Fit the pipeline, save the model to the draft version and return the reloaded model.

    A new shop may have no training data yet. In that case the model is fitted to one row of null
    features per fallback label, so it always predicts the mean of those labels.
    """
    if fallback_labels and train_df.isEmpty():
        labels = create_small_dataframe(
            train_df.sparkSession, zip(fallback_labels), "label double"
        )
        train_df = train_df.unionByName(labels, allowMissingColumns=True)
    draft.notes["model"] = draft.new_part("model")
    Pipeline(stages=list(stages)).fit(train_df).save(
        draft.store.folder.path(draft.notes["model"])
    )
    return load_model(draft)


def load_model(version: Version) -> PipelineModel:
    """Load the model saved with a version."""
    return PipelineModel.load(version.store.folder.path(version.notes["model"]))


def publish_with_metrics(draft: DraftVersion, **metrics: float | None) -> Version:
    """Log a model's metrics, write them to the ``metrics`` table and publish the draft."""
    log.info("Metrics of %s: %s", draft.store.folder.location, metrics)
    rows = [
        (name, None if value is None else float(value))
        for name, value in metrics.items()
    ]
    metrics_df = create_small_dataframe(
        draft.store.spark, rows, "metric string, value double"
    )
    draft.write(METRICS, metrics_df.coalesce(1))
    return draft.publish()


def positive_probability() -> Column:
    """Return a binary classifier's predicted probability of the positive class (label 1)."""
    return vector_to_array(col("probability"))[1]


def area_under_roc(
    scored: DataFrame, label_col: str, probability_col: str
) -> float | None:
    """Compute ROC AUC over labelled rows. Return None unless both classes are present."""
    labelled = scored.selectExpr(
        f"double({label_col}) AS label", probability_col
    ).dropna(subset="label")
    if labelled.select("label").distinct().count() < 2:
        return None
    return BinaryClassificationEvaluator(rawPredictionCol=probability_col).evaluate(
        labelled
    )
