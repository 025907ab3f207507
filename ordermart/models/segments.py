"""Segment buyers by k-means clustering on recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from operator import itemgetter

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_min, expr, lit, struct

from ordermart.models.training import publish_with_metrics
from ordermart.session import run_concurrently, materialize, create_small_dataframe
from ordermart.sources.store import Store, Version

SCALING, CENTRES = "scaling", "centres"
# Order counts and spend are long-tailed, so log-transform them before clustering.
RFM_FEATURES = {
    "recency": "double(recency_days)",
    "frequency": "ln(frequency)",
    "spend": "ln(monetary)",
}
_VALID_RFM_FILTER = "recency_days IS NOT NULL AND monetary > 0"


def _standardize_features(scaling: list[tuple]) -> list[Column]:
    """Scale each feature to zero mean and unit variance, given (feature, mean, stddev) rows."""
    stats = {name: (mean, stddev) for name, mean, stddev in scaling}
    return [
        (expr(sql) - stats[name][0]) / stats[name][1] if stats[name][1] else lit(0.0)
        for name, sql in RFM_FEATURES.items()
    ]


def fit_segments(
    buyers: DataFrame, dest: str, segments: int = 4, restarts: int = 4
) -> Version:
    """Cluster the output of `compute_rfm_measures` and publish scaling statistics and centres.

    k-means can converge to a poor local optimum, so it runs with several seeds and the model with
    the lowest cost is kept. Segments are numbered in ascending order of spend.
    """
    spark = buyers.sparkSession
    buyers = buyers.where(_VALID_RFM_FILTER)
    stat_exprs = (
        f"struct('{name}', avg({sql}), stddev_pop({sql}))"
        for name, sql in RFM_FEATURES.items()
    )
    count, *scaling = buyers.selectExpr("count(*)", *stat_exprs).collect()[0]

    centres, unexplained_variance = [], None
    if count:
        features = array_to_vector(array(*_standardize_features(scaling)))
        train_df = materialize(buyers.select(features.alias("features")))
        models = run_concurrently(
            spark,
            lambda seed: KMeans(k=segments, seed=seed, maxIter=100, tol=5e-3).fit(
                train_df
            ),
            range(restarts),
        )
        best_model = min(models, key=lambda model: model.summary.trainingCost)
        centres = sorted(
            (centre.tolist() for centre in best_model.clusterCenters()),
            key=itemgetter(-1),
        )
        total_sum_squares = count * sum(1 for _, _, stddev in scaling if stddev)
        unexplained_variance = (
            best_model.summary.trainingCost / total_sum_squares
            if total_sum_squares
            else 0.0
        )

    draft = Store(spark, dest).current().draft()
    tables = {
        SCALING: create_small_dataframe(
            spark, scaling, "axis string, mean double, deviation double"
        ),
        CENTRES: create_small_dataframe(
            spark, enumerate(centres, 1), "segment int, centre array<double>"
        ),
    }
    run_concurrently(
        spark, lambda name: draft.write(name, tables[name].coalesce(1)), tables
    )
    return publish_with_metrics(draft, unexplained_variance=unexplained_variance)


def assign_segments(buyers: DataFrame, model: Version) -> DataFrame:
    """Assign each buyer with a purchase date and positive spend to the nearest stored segment."""
    features = _standardize_features(model.read(SCALING).collect())

    def distance_to(segment: int, centre: list[float]) -> Column:
        squared_distance = sum(
            (x - c) ** 2 for x, c in zip(features, centre, strict=True)
        )
        return struct(squared_distance.alias("distance"), lit(segment).alias("segment"))

    distances = [distance_to(*row) for row in model.read(CENTRES).collect()]
    nearest = (
        array_min(array(*distances))["segment"] if distances else lit(None).cast("int")
    )
    return buyers.where(_VALID_RFM_FILTER).withColumn("segment", nearest)
