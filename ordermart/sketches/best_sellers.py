"""Find heavy-hitter products and sellers by units sold, in one pass with bounded memory."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from ordermart.warehouse.star import Star


def estimate_best_sellers(star: Star, min_share: float = 0.002) -> DataFrame:
    """Return all products and sellers with at least ``min_share`` of the units sold.

    False positives are possible, but none has a share below half of ``min_share``.
    A frequent-items sketch with m counters has a maximum error of 3.5 / m of total units. It is
    sized to keep the error below ``min_share / 4``, and the filter threshold is set midway
    between ``min_share / 2`` and ``min_share``.
    """
    num_counters = math.ceil(16 / min_share)
    num_candidates = math.ceil(2 / min_share)
    top_k = (
        star.sales()
        .items("product_id", "seller_id")
        .selectExpr(
            "count(*) AS all_units",
            f"approx_top_k(product_id, {num_candidates}, {num_counters}) AS product",
            f"approx_top_k(seller_id, {num_candidates}, {num_counters}) AS seller",
        )
    )
    return (
        top_k.unpivot("all_units", ["product", "seller"], "kind", "leaders")
        .selectExpr("kind", "inline(leaders) AS (entity_id, units_sold)", "all_units")
        .where(f"units_sold >= all_units * {0.75 * min_share}")
        .drop("all_units")
    )
