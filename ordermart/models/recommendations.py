"""Product recommendations for each buyer.

About 90% of buyers have a single order, which is too sparse for a latent factor model, but they do
buy again from the same categories. A product's score is therefore the probability that it is the
buyer's next purchase under a simple mixture model: with probability ``loyalty`` they pick a
category they have bought from and a product by its popularity in that category, and otherwise any
product by its overall popularity.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    collect_list,
    desc,
    expr,
    row_number,
    struct,
)

from ordermart.models.training import DEFAULT_CUTOFF, publish_with_metrics
from ordermart.operators.joins import (
    join_with_prefilter,
    join_groups,
    matching,
    apply_bloom_filter,
)
from ordermart.operators.ordering import GroupWindow, group_sum, group_row_number
from ordermart.reports.customers import PERSON_ID_COLUMN
from ordermart.session import run_concurrently, scratch_table
from ordermart.sources.store import Store
from ordermart.warehouse.star import Star

RECOMMENDATIONS = "recommendations"
DEFAULT_CATEGORY_AFFINITY = 0.3
_PAGE_SIZE = 16
# Each page lookup explodes into its products, so size tasks by row count instead of shuffle bytes.
_VISITS_PER_TASK = 50_000


def build_popularity_rankings(history: DataFrame) -> DataFrame:
    """Build paginated product rankings by buyer count, per category and overall.

    ``history`` has one row per buyer and product, with the product's ``category_english``. In the
    result, ``shelf`` is the category, or null for the overall ranking.
    """
    popularity = history.groupBy("product_id", "category_english").agg(
        F.count("*").alias("buyers")
    )
    exploded = popularity.selectExpr(
        "explode(array(category_english, NULL)) AS shelf", "product_id", "buyers"
    )
    ranked = GroupWindow(["shelf"], [desc("buyers"), "product_id"]).add(
        exploded, place=group_row_number(), shelf_buyers=group_sum(col("buyers"))
    )
    product = struct(
        "place",
        "product_id",
        expr("buyers / shelf_buyers AS shelf_share"),
        (col("buyers") / history.agg(F.count("*")).scalar()).alias("overall_share"),
    )
    pages = (
        ranked.select(
            "shelf",
            expr(f"(place - 1) DIV {_PAGE_SIZE} AS page"),
            product.alias("product"),
        )
        .groupBy("shelf", "page")
        .agg(collect_list("product").alias("products"))
    )
    return scratch_table(pages, "shelves")


def recommend(
    history: DataFrame,
    rankings: DataFrame,
    count: int = 10,
    loyalty: float = DEFAULT_CATEGORY_AFFINITY,
) -> DataFrame:
    """Return the top ``count`` products that each buyer in ``history`` has not purchased.

    This avoids scoring every buyer against every product. If a buyer has purchased n products in a
    ranking, their best candidates are in its top ``count`` + n, so pruning the rest is exact.
    Page lookups are partitioned by buyer before being exploded, so candidates are never shuffled.
    """
    purchases = history.selectExpr(
        PERSON_ID_COLUMN, "explode(array(category_english, NULL)) AS shelf"
    )
    purchases = purchases.groupBy(PERSON_ID_COLUMN, "shelf").agg(
        F.count("*").alias("owned")
    )
    totals = purchases.where("shelf IS NULL").selectExpr(
        PERSON_ID_COLUMN, "owned AS all_owned"
    )
    lookups = join_groups(purchases, totals, [PERSON_ID_COLUMN]).selectExpr(
        PERSON_ID_COLUMN,
        "shelf",
        f"owned + {count} AS depth",
        "if(shelf IS NULL, 0, owned / all_owned) AS taste",
        f"explode(sequence(0, (owned + {count - 1}) DIV {_PAGE_SIZE})) AS page",
    )
    lookups = scratch_table(lookups, "visits")
    # Most buyers need only the first page of each ranking, so broadcast those. Products on later
    # pages are shuffled with their lookups, as are purchases that could be among the candidates.
    first_pages = rankings.where("page = 0").withColumnRenamed("products", "leaders")
    later_lookups = lookups.where("page > 0")
    later_pages = scratch_table(
        matching(rankings, later_lookups, ["shelf", "page"]), "pages"
    )
    candidates = first_pages.union(later_pages).selectExpr("inline(leaders)")
    exclusions = apply_bloom_filter(history, candidates, ["product_id"]).selectExpr(
        PERSON_ID_COLUMN, "product_id AS bought"
    )
    parallelism = history.sparkSession.sparkContext.defaultParallelism
    partitioned = (
        join_groups(later_lookups, later_pages, ["shelf", "page"])
        .unionByName(lookups.where("page = 0"), allowMissingColumns=True)
        .unionByName(exclusions, allowMissingColumns=True)
        .repartition(
            max(lookups.count() // _VISITS_PER_TASK, parallelism), PERSON_ID_COLUMN
        )
    )
    score = (
        f"{loyalty}D * taste * shelf_share + {1 - loyalty}D * overall_share AS score"
    )
    product = "coalesce(bought, product_id) AS product_id"
    is_purchased = "bought IS NOT NULL"
    scores = (
        join_groups(partitioned, broadcast(first_pages), ["shelf", "page"], "left")
        .selectExpr(
            PERSON_ID_COLUMN,
            "depth",
            "taste",
            "bought",
            "inline_outer(coalesce(products, leaders))",
        )
        .where(f"{is_purchased} OR place <= depth")
        .selectExpr(PERSON_ID_COLUMN, product, score, f"{is_purchased} AS is_owned")
        .groupBy(PERSON_ID_COLUMN, "product_id")
        .agg(F.max("score").alias("score"), bool_or("is_owned").alias("is_owned"))
        .where("NOT is_owned")
    )
    rank = row_number().over(
        Window.partitionBy(PERSON_ID_COLUMN).orderBy(desc("score"), "product_id")
    )
    ranked = scores.select(
        PERSON_ID_COLUMN, rank.alias("recommendation_rank"), "product_id", "score"
    )
    return ranked.where(col("recommendation_rank") <= count)


def recommend_and_evaluate(
    star: Star,
    dest: str,
    cutoff: date = DEFAULT_CUTOFF,
    count: int = 10,
    loyalty: float = DEFAULT_CATEGORY_AFFINITY,
) -> DataFrame:
    """Write recommendations trained on data before ``cutoff``, and their hit rate on later data.

    The baseline for comparison recommends the most popular products to every buyer.
    """
    items = (
        star.sales()
        .items(PERSON_ID_COLUMN, "product_id", "category_english", "date_key")
        .dropna()
    )
    first_purchases = scratch_table(
        items.groupBy(PERSON_ID_COLUMN, "product_id", "category_english").agg(
            F.min("date_key").alias("day")
        )
    )
    history = first_purchases.where(col("day") < cutoff)
    rankings = build_popularity_rankings(history)
    draft = Store(first_purchases.sparkSession, dest).current().draft()
    stored = draft.write(RECOMMENDATIONS, recommend(history, rankings, count, loyalty))

    holdout = scratch_table(
        matching(
            first_purchases.where(col("day") >= cutoff), history, [PERSON_ID_COLUMN]
        )
    )
    baseline = recommend(
        matching(history, holdout, [PERSON_ID_COLUMN]), rankings, count, loyalty=0.0
    )

    def count_matching_buyers(df: DataFrame) -> int:
        join_keys = [PERSON_ID_COLUMN, "product_id"]
        matched = join_with_prefilter(
            df, holdout.select(*join_keys), join_keys, "left_semi"
        )
        return matched.select(PERSON_ID_COLUMN).distinct().count()

    evaluated_buyers, hits, baseline_hits = run_concurrently(
        first_purchases.sparkSession, count_matching_buyers, (holdout, stored, baseline)
    )
    publish_with_metrics(
        draft,
        judged_buyers=evaluated_buyers,
        hit_rate=hits / evaluated_buyers if evaluated_buyers else None,
        baseline_hit_rate=(
            baseline_hits / evaluated_buyers if evaluated_buyers else None
        ),
    )
    return stored
