"""Test model holdout accuracy on the supplied tables and output validity on the messy dataset."""

import math
import random
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import expr, lit

from ordermart import LiveStar, Staging, Store
from ordermart.models import delivery, demand, recommendations
from ordermart.models.product_categories import suggest_categories
from ordermart.models.training import METRICS, load_model
from ordermart.schemas import ORDER_ITEMS, ORDERS, PRODUCTS, REVIEWS, TRANSLATIONS
from ordermart.session import create_small_dataframe
from ordermart.specs import expand_query
from tests.shops import row
from tests.support import (
    column,
    make_dataframe,
    collect_rows,
    fetch_sql_rows,
    require_supplied_data_dir,
)


@pytest.fixture(scope="module")
def large():
    return require_supplied_data_dir("sf0.1")


@pytest.fixture(params=["large", "messy"])
def shop(request, folders, large):
    """Return a data directory and whether it contains signal that a model should learn."""
    return (large, True) if request.param == "large" else (folders["messy"], False)


def read_metrics(spark, dest):
    return dict(collect_rows(Store(spark, dest).read(METRICS)))


def area_under_roc(rows):
    labeled_pdf = pd.DataFrame(
        [row[1:] for row in rows if row[1] is not None], columns=["yes", "chance"]
    )
    positives = labeled_pdf.yes.sum()
    u_statistic = (
        labeled_pdf.chance.rank()[labeled_pdf.yes].sum()
        - positives * (positives + 1) / 2
    )
    return u_statistic / positives / (len(labeled_pdf) - positives)


def fetch_holdout_orders(data_dir, label):
    query = f"SELECT DISTINCT order_id, {label} FROM fact_rows WHERE date_key >= '2018-06-01'"
    return fetch_sql_rows(data_dir, expand_query(query))


def test_post_purchase_columns_do_not_leak_into_predictions(spark, dest):
    staging = Staging.open(spark, require_supplied_data_dir("sf0.01"))
    predictions_df = delivery.predict_lateness(LiveStar(staging), dest)
    post_purchase_columns = [
        name for name in ORDERS.columns[2:-1] if name != "order_purchase_timestamp"
    ]
    masked_df = staging[ORDERS].withColumns(
        {
            name: lit(None).cast(ORDERS.schema[name].dataType)
            for name in post_purchase_columns
        }
    )
    features_df = delivery.build_order_features(
        LiveStar(staging.replacing(ORDERS, masked_df))
    )
    rescored_rows = (
        load_model(Store(spark, dest).current()).transform(features_df).collect()
    )
    probabilities = {row.order_id: row.probability[1] for row in rescored_rows}
    assert all(
        probabilities[row.order_id] == row.late_probability
        for row in predictions_df.collect()
    )


def test_model_predicts_long_delivery_times_despite_date_outliers(spark, dest):
    staging = Staging.open(spark, require_supplied_data_dir("sf0.01"))
    days_expr = "if(pmod(hash(order_id), 50) = 0, 9000, 198 + pmod(hash(order_id), 5))"
    delivered_at = expr(f"timestampadd(DAY, {days_expr}, order_purchase_timestamp)")
    delayed_orders_df = staging[ORDERS].withColumn(
        "order_delivered_customer_date", delivered_at
    )
    predictions_df = delivery.predict_delivery_days(
        LiveStar(staging.replacing(ORDERS, delayed_orders_df)), None, dest
    )
    assert np.median(column(predictions_df, "predicted_days")) == pytest.approx(
        200, abs=3
    )


def test_recommendations_match_brute_force_scoring(spark):
    rng = random.Random(2)
    categories = {f"p{n:02d}": rng.choice("aaabbc") for n in range(70)}
    history_sizes = [70, 66, 40] + [rng.randint(1, 5) for _ in range(40)]
    histories = {
        f"u{n}": rng.sample(sorted(categories), size)
        for n, size in enumerate(history_sizes)
    }
    purchases = [
        (buyer, product, categories[product])
        for buyer in histories
        for product in histories[buyer]
    ]
    product_counts = Counter(row[1] for row in purchases)
    category_counts = Counter(row[2] for row in purchases)

    history_df = create_small_dataframe(
        spark,
        purchases,
        "customer_unique_id string, product_id string, category_english string",
    )
    rankings = recommendations.build_popularity_rankings(history_df)
    actual = defaultdict(list)
    for buyer, _, product, score in sorted(
        collect_rows(recommendations.recommend(history_df, rankings, loyalty=0.25))
    ):
        actual[buyer].append((product, score))
    for buyer, products in histories.items():
        buyer_category_counts = Counter(
            categories[product_id] for product_id in products
        )
        scores = {
            candidate: 0.75 * product_counts[candidate] / len(purchases)
            + 0.25
            * buyer_category_counts[category]
            / len(products)
            * product_counts[candidate]
            / category_counts[category]
            for candidate, category in categories.items()
            if candidate not in products
        }
        top_scores = sorted(scores.values(), reverse=True)[:10]
        assert [score for _, score in actual[buyer]] == pytest.approx(top_scores)
        assert [scores[product] for product, _ in actual[buyer]] == pytest.approx(
            top_scores
        )


@pytest.mark.parametrize("count", [1, 2, 12])
def test_product_label_does_not_leak_into_its_own_prediction(spark, small, dest, count):
    unique_category_rows = [
        row(PRODUCTS, f"p{n}", f"only{n}", n + 1) for n in range(count)
    ]
    products_df = make_dataframe(spark, PRODUCTS, unique_category_rows)
    for _, label, predicted, confidence in collect_rows(
        suggest_categories(products_df, small[TRANSLATIONS], dest)
    ):
        assert predicted != label
        assert confidence is None if predicted is None else 0 <= confidence <= 1


def test_forecast_extrapolates_linear_trend(spark, small, dest):
    start = date(2018, 1, 1)
    week_starts = [str(start + timedelta(weeks=week)) for week in range(10)]
    orders_df = make_dataframe(
        spark, ORDERS, [row(ORDERS, day, "c1", "delivered", day) for day in week_starts]
    )
    item_keys = [
        (day, n) for week, day in enumerate(week_starts) for n in range(week + 1)
    ]
    items_df = make_dataframe(
        spark, ORDER_ITEMS, [row(ORDER_ITEMS, *key, "p1", "s1") for key in item_keys]
    )
    staging = small.replacing(ORDERS, orders_df).replacing(ORDER_ITEMS, items_df)
    forecast_df = demand.forecast_demand(
        LiveStar(staging), dest, start + timedelta(weeks=10), 2
    )
    assert column(forecast_df.orderBy("week_start"), "forecast_items") == pytest.approx(
        [11, 12]
    )
