"""Row-level audits of staging and landed records for constraint violations and dropped rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, expr, isnull

from ordermart.functions.money import coalesce_zero, total
from ordermart.functions.orders import day_of, month_of
from ordermart.ingest import records as landed
from ordermart.operators.constraints import find_orphan_keys
from ordermart.operators.joins import join_groups, union_all
from ordermart.schemas import (
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    REVIEWS,
    SELLERS,
    STAGING_TABLES,
    TOTAL,
    Table,
)
from ordermart.session import create_small_dataframe
from ordermart.sources.staging import Staging
from ordermart.warehouse.dimensions import DEFAULT_CALENDAR, Calendar
from ordermart.warehouse.star import Star

KEYED_TABLES = tuple(table for table in STAGING_TABLES if table.key)
# Key columns, plus customer_unique_id, which is required to publish the customer dimension.
REQUIRED_COLUMNS = {
    **{table: table.key for table in KEYED_TABLES},
    CUSTOMERS: ("customer_id", "customer_unique_id"),
}
# (child, parent) table pairs, joined on the parent's key.
FOREIGN_KEY_RELATIONSHIPS = (
    (ORDER_ITEMS, ORDERS),
    (PAYMENTS, ORDERS),
    (REVIEWS, ORDERS),
    (ORDER_ITEMS, PRODUCTS),
    (ORDER_ITEMS, SELLERS),
    (ORDERS, CUSTOMERS),
)


def find_duplicate_keys(staging: Staging, records_df: DataFrame) -> DataFrame:
    """Return the keys that would be duplicated if all valid landed records were staged."""

    def select_staged_keys(table: Table) -> DataFrame:
        key_id, key_no = (*table.key, "int(NULL)")[:2]
        return staging[table].selectExpr(
            f"'{table.name}' AS table_name",
            f"{key_id} AS key_id",
            f"{key_no} AS key_no",
            "true AS is_staged",
        )

    validated_df = landed.validate_records(
        landed.filter_by_target(records_df, *KEYED_TABLES)
    )
    incoming_df = landed.with_record_key(
        validated_df.where("reason IS NULL")
    ).selectExpr("target_table AS table_name", "key_id", "key_no", "false AS is_staged")
    return (
        union_all([incoming_df, *map(select_staged_keys, KEYED_TABLES)])
        .groupBy("table_name", "key_id", "key_no")
        .agg(
            expr("count_if(is_staged) AS staged_rows"),
            expr("count_if(NOT is_staged) AS incoming_rows"),
        )
        .where("staged_rows + incoming_rows > 1")
    )


def count_missing_required_fields(records_df: DataFrame) -> DataFrame:
    """Count the nulls in each required column across well-formed landed records."""

    def build_null_flags_sql(table: Table) -> str:
        required_cols = REQUIRED_COLUMNS[table]
        entries = (
            f"'{name}', {landed.cell_sql(table, name)} IS NULL"
            for name in required_cols
        )
        return f"map({', '.join(entries)})"

    validated_df = landed.validate_records(
        landed.filter_by_target(records_df, *KEYED_TABLES)
    )
    well_formed_df = validated_df.where(
        isnull("reason") | ~col("reason").isin(*landed.STRUCTURAL_ERROR_REASONS)
    )
    fields_df = well_formed_df.selectExpr(
        "target_table AS table_name",
        f"explode({landed.case_by_table(KEYED_TABLES, build_null_flags_sql)}) AS (column_name, is_empty)",
    )
    placeholders_df = create_small_dataframe(
        records_df.sparkSession,
        [
            (table.name, name, None)
            for table, names in REQUIRED_COLUMNS.items()
            for name in names
        ],
        "table_name string, column_name string, is_empty boolean",
    )
    return (
        fields_df.unionByName(placeholders_df)
        .groupBy("table_name", "column_name")
        .agg(
            count("is_empty").alias("rows_checked"),
            count_if("is_empty").alias("null_rows"),
        )
    )


def find_foreign_key_violations(
    staging: Staging, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return orphan foreign keys and purchase dates outside the calendar range."""

    def format_violations(counts_df: DataFrame, child: Table, column: str) -> DataFrame:
        return counts_df.selectExpr(
            f"'{child.name}' AS child_table",
            f"'{column}' AS child_column",
            f"string({counts_df.columns[0]}) AS missing_value",
            "count AS child_rows",
        )

    violations = [
        format_violations(
            find_orphan_keys(staging[child], staging[parent], parent.key[0]),
            child,
            parent.key[0],
        )
        for child, parent in FOREIGN_KEY_RELATIONSHIPS
    ]
    dates_df = staging[ORDERS].select(
        day_of("order_purchase_timestamp").alias("date_key")
    )
    out_of_range_df = dates_df.where(~calendar.contains()).groupBy("date_key").count()
    return union_all(
        [
            *violations,
            format_violations(out_of_range_df, ORDERS, "order_purchase_timestamp"),
        ]
    )


def dropped_items(staging: Staging) -> DataFrame:
    """Return the staged items dropped by the fact table's inner joins, with a flag per cause."""

    def with_match_flag(df: DataFrame, parent: Table, flag_col: str) -> DataFrame:
        parent_keys_df = staging[parent].selectExpr(*parent.key, f"true AS {flag_col}")
        return df.join(parent_keys_df, list(parent.key), "left")

    orders_df = with_match_flag(
        staging[ORDERS], CUSTOMERS, "customer_found"
    ).selectExpr("order_id", "customer_found IS NULL AS lacks_customer")
    items_df = with_match_flag(staging[ORDER_ITEMS], SELLERS, "seller_found")
    items_df = with_match_flag(items_df, PRODUCTS, "product_found").join(
        orders_df, "order_id", "left"
    )
    return items_df.selectExpr(
        *ORDER_ITEMS.key,
        "lacks_customer IS NULL AS missing_order",
        "lacks_customer IS TRUE AS missing_customer",
        "product_found IS NULL AS missing_product",
        "seller_found IS NULL AS missing_seller",
        "price",
        "freight_value",
    ).where("missing_order OR missing_customer OR missing_product OR missing_seller")


def find_unreconciled_payments(
    items_df: DataFrame, payments_df: DataFrame
) -> DataFrame:
    """Return orders whose payments differ from price plus freight, or with no items or payments."""
    billed_amount = coalesce_zero("price") + coalesce_zero("freight_value")
    billed_df = items_df.select("order_id", billed_amount.alias("billed"))
    paid_df = payments_df.select(
        "order_id", coalesce_zero("payment_value").alias("paid")
    )
    order_totals_df = (
        billed_df.unionByName(paid_df, allowMissingColumns=True)
        .groupBy("order_id")
        .agg(total("billed").alias("billed"), total("paid").alias("paid"))
    )
    return order_totals_df.where("billed IS DISTINCT FROM paid").selectExpr(
        "*",
        f"CAST(paid - billed AS {TOTAL.simpleString()}) AS difference",
        """CASE
            WHEN billed IS NULL THEN 'no_items'
            WHEN paid IS NULL THEN 'no_payments'
            WHEN paid > billed THEN 'overpaid'
            ELSE 'underpaid'
        END AS finding""",
    )


def compute_control_totals(star: Star) -> DataFrame:
    """Compute counts and the price total per customer state, joining on every fact foreign key.

    Two builds from the same staging data produce the same totals regardless of surrogate keys,
    unless an item was dropped, duplicated or linked to the wrong customer, product or seller.
    """
    star = star.linked()
    state = col("customer_state").alias("state")
    items_df = star.items("customer_state", "price", "order_id", "customer_unique_id")
    totals_df = items_df.groupBy(state).agg(
        count("*").alias("fact_rows"),
        count_distinct("order_id").alias("orders"),
        count_distinct("customer_unique_id").alias("persons"),
        total("price").alias("price_total"),
    )
    for name, column in {"products": "product_id", "sellers": "seller_id"}.items():
        # Repartition by the id alone so its rows for all states are co-located and compress well.
        combinations_df = star.combinations("customer_state", column).repartition(
            column
        )
        counts_df = combinations_df.groupBy(state).agg(
            count_distinct(column).alias(name)
        )
        totals_df = join_groups(totals_df, counts_df, ["state"])
    return totals_df.select(
        "state", "fact_rows", "orders", "products", "sellers", "persons", "price_total"
    )


def compute_monthly_control_totals(fact_df: DataFrame) -> DataFrame:
    """Compute monthly counts and sums to detect dropped, duplicated or re-keyed fact rows."""
    by_month = fact_df.groupBy(month_of().alias("month"))
    totals_df = by_month.agg(
        count("*").alias("fact_rows"),
        total("price").alias("price_total"),
        total("freight_value").alias("freight_total"),
        F.sum(col("fact_key").cast("decimal(38,0)")).alias("key_total"),
    )
    # Count distinct orders separately to avoid shuffling partial sums for every order.
    order_counts_df = by_month.agg(count_distinct("order_id").alias("order_count"))
    return join_groups(totals_df, order_counts_df, ["month"]).select(
        "month", "fact_rows", "order_count", "price_total", "freight_total", "key_total"
    )
