"""Predict a product's category from its numeric attributes."""

from __future__ import annotations

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    avg,
    coalesce,
    count,
    expr,
    isnotnull,
    lit,
    ln,
    nanvl,
)

from ordermart.models.training import publish_with_metrics
from ordermart.operators.joins import union_all
from ordermart.schemas import MEASURE, PRODUCTS
from ordermart.session import run_concurrently, materialize
from ordermart.sources.store import Store
from ordermart.warehouse.dimensions import with_category

PREDICTIONS = "predictions"
_MEASURES = [column.name for column in PRODUCTS.schema if column.dataType == MEASURE]


def _with_features(products: DataFrame) -> DataFrame:
    """Add a vector of log measures. Nulls and zeros count as missing and are mean-imputed."""
    log_cols = [ln(name) for name in _MEASURES]
    means = products.agg(*map(avg, log_cols)).collect()[0]
    imputed = (
        coalesce(col, lit(mean or 0.0))
        for col, mean in zip(log_cols, means, strict=True)
    )
    return products.withColumn("features", array_to_vector(array(*imputed)))


def _predict_fold(products: DataFrame, fold: int) -> DataFrame:
    test_df = products.where(F.col("fold") == fold)
    train_df = products.where((F.col("fold") != fold) & isnotnull("known_category"))
    if train_df.isEmpty():
        return test_df.selectExpr(
            "product_id",
            "known_category",
            "string(NULL) AS predicted_category",
            "double(NULL) AS confidence",
        )
    indexer = StringIndexer(inputCol="known_category", outputCol="label").fit(train_df)
    model = NaiveBayes(modelType="gaussian").fit(indexer.transform(train_df))
    label_converter = IndexToString(
        inputCol="prediction", outputCol="predicted_category", labels=indexer.labels
    )
    # Zero-variance features give NaN probabilities, so fall back to a uniform probability.
    max_probability = array_max(vector_to_array(F.col("probability")))
    confidence = nanvl(max_probability, lit(1 / model.numClasses)).alias("confidence")
    return label_converter.transform(model.transform(test_df)).select(
        "product_id", "known_category", "predicted_category", confidence
    )


def suggest_categories(
    products: DataFrame, translations: DataFrame, dest: str, folds: int = 5
) -> DataFrame:
    """Write a predicted category for every product, along with its known category, if any.

    Predictions are out-of-fold: each fold is scored by a model trained on the others. A product's
    own label never leaks into its prediction, and the published accuracy is cross-validated.
    """
    spark = products.sparkSession
    prepared = materialize(
        with_category(_with_features(products), translations, fallback=None).selectExpr(
            "product_id",
            "category_english AS known_category",
            "features",
            f"pmod(xxhash64(product_id), {folds}) AS fold",
        )
    )
    predictions = run_concurrently(
        spark, lambda fold: _predict_fold(prepared, fold), range(folds)
    )
    draft = Store(spark, dest).current().draft()
    stored = draft.write(PREDICTIONS, union_all(predictions))
    per_category = (
        stored.where("known_category IS NOT NULL")
        .groupBy("known_category")
        .agg(
            count("*").alias("size"),
            expr("count_if(predicted_category = known_category) AS hits"),
        )
    )
    metrics = per_category.selectExpr(
        "sum(hits) / sum(size) AS accuracy",
        "max(size) / sum(size) AS commonest_category_share",
    )
    publish_with_metrics(draft, **metrics.collect()[0].asDict())
    return stored
