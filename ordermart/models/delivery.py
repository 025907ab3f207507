"""Predict at purchase time whether an order will be late and how long delivery will take.

To avoid leakage, features use only what is known at purchase time: the order items, the customer
and seller addresses and the estimated delivery date. Order status and later timestamps are used
only for labels.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, SQLTransformer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count

from ordermart.models import training
from ordermart.models.training import DEFAULT_CUTOFF
from ordermart.session import scratch_table
from ordermart.sources.store import Store
from ordermart.warehouse.geography import with_distance
from ordermart.warehouse.star import LiveStar

PREDICTIONS = "predictions"

# greatest() skips nulls, so missing values are imputed as 0, with an indicator where it matters.
# Mistyped dates produce spans of years; the log transform limits the effect of these outliers.
_NUMERIC_FEATURES = {
    "log_promise": "log1p(greatest(promised_days, 0))",
    "no_promise": "promised_days IS NULL",
    "distance": "greatest(distance_km, 0) / 1000",
    "log_distance": "log1p(greatest(distance_km, 0))",
    "no_distance": "distance_km IS NULL",
    "crosses_border": "from_other_state IS TRUE",
    "log_items": "ln(greatest(items, 1))",
    "log_freight": "ln(greatest(top_freight, 1))",
    "log_weight": "ln(greatest(top_weight_g, 1))",
}
_LOCATION_FEATURES = ["customer_state", "seller_state"]


def build_order_features(
    star: LiveStar, locations: DataFrame | None = None
) -> DataFrame:
    """Return features and the ``is_late`` and ``actual_days`` labels, one row per dated order."""
    order_cols = [
        "date_key",
        "delivered_date",
        "estimated_delivery_date",
        "is_late",
        "customer_state",
    ]
    shipments = star.orders(
        *order_cols,
        "customer_zip_code_prefix",
        "seller_zip_code_prefix",
        "seller_state",
        items=count("*"),
        first_item=F.min("order_item_id"),
        top_freight=F.max("freight_value"),
        top_weight_g=F.max("weight_g"),
        using=["weight_g"],
    ).where("date_key IS NOT NULL")
    if locations is None:
        shipments = shipments.selectExpr("*", "double(NULL) AS distance_km")
    else:
        shipments = with_distance(shipments, locations)
    return shipments.groupBy("order_id", *order_cols).agg(
        F.expr("datediff(delivered_date, date_key) AS actual_days"),
        F.expr("datediff(estimated_delivery_date, date_key) AS promised_days"),
        F.expr("min_by(seller_state, first_item) AS seller_state"),
        F.expr("any(seller_state <> customer_state) AS from_other_state"),
        F.expr("max(distance_km) AS distance_km"),
        F.expr("sum(items) AS items"),
        F.expr("max(top_freight) AS top_freight"),
        F.expr("max(top_weight_g) AS top_weight_g"),
    )


def _build_feature_stages() -> list:
    """Build the feature stages saved with the model. Feature hashing handles unseen states."""
    numeric_sql = ", ".join(
        f"double({expr}) AS {name}" for name, expr in _NUMERIC_FEATURES.items()
    )
    return [
        SQLTransformer(statement=f"SELECT *, {numeric_sql} FROM __THIS__"),
        FeatureHasher(
            inputCols=_LOCATION_FEATURES, outputCol="places", numFeatures=512
        ),
        VectorAssembler(inputCols=[*_NUMERIC_FEATURES, "places"], outputCol="features"),
    ]


def predict_lateness(
    star: LiveStar, dest: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Train on orders before ``cutoff`` and predict the late-delivery probability of the rest."""
    orders = scratch_table(build_order_features(star), "features")
    draft = Store(orders.sparkSession, dest).current().draft()
    train_df = orders.where(f"date_key < '{cutoff}' AND is_late IS NOT NULL")
    estimator = LogisticRegression(
        family="binomial", regParam=0.002, maxIter=30, tol=1e-4
    )
    model = training.fit_and_store(
        draft,
        [*_build_feature_stages(), estimator],
        train_df.selectExpr("*", "double(is_late) label"),
        [0, 1],
    )
    predictions = model.transform(orders.where(f"date_key >= '{cutoff}'"))
    probability = training.positive_probability().alias("late_probability")
    scored = draft.write(
        PREDICTIONS, predictions.select("order_id", "is_late", probability)
    )
    training.publish_with_metrics(
        draft,
        area_under_roc=training.area_under_roc(scored, "is_late", "late_probability"),
    )
    return scored


def predict_delivery_days(
    star: LiveStar,
    locations: DataFrame | None,
    dest: str,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Train on orders before ``cutoff`` and predict the delivery time in days of the rest."""
    orders = scratch_table(build_order_features(star, locations), "features")
    draft = Store(orders.sparkSession, dest).current().draft()
    train_df = orders.where(f"date_key < '{cutoff}' AND actual_days IS NOT NULL")
    labelled = train_df.selectExpr("*", "double(actual_days) AS label")
    # Huber loss needs no capping of long deliveries and is robust to outliers like mistyped years.
    estimator = LinearRegression(loss="huber", regParam=0.001, maxIter=60, tol=1e-5)
    model = training.fit_and_store(
        draft, [*_build_feature_stages(), estimator], labelled, [0]
    )
    predictions = model.transform(orders.where(f"date_key >= '{cutoff}'"))
    scored = draft.write(
        PREDICTIONS,
        predictions.selectExpr(
            "order_id", "actual_days", "greatest(prediction, 0) AS predicted_days"
        ),
    )
    training_mean = train_df.agg(avg("actual_days")).scalar()
    errors = scored.agg(
        F.expr("avg(abs(actual_days - predicted_days)) AS mean_absolute_error"),
        avg(F.abs(col("actual_days") - training_mean)).alias(
            "baseline_mean_absolute_error"
        ),
    )
    training.publish_with_metrics(draft, **errors.collect()[0].asDict())
    return scored
