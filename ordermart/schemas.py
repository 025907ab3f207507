"""Explicit schemas and constraints for the staging and warehouse tables. No schema is inferred."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from ordermart.sources.buckets import BucketLayout

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
AMOUNT = DecimalType(10, 2)
TOTAL = DecimalType(20, 2)
MEASURE = DecimalType(18, 4)


@dataclass(frozen=True, eq=False)
class Table:
    """A table's name, schema and constraints.

    Parquet does not enforce constraints, so jobs validate them before publishing a table.
    ``parents`` maps each foreign key column to the referenced table, which uses the same column
    name. ``layout`` defines the bucketing, so an update reads only the buckets containing its IDs.
    """

    name: str
    schema: StructType
    key: tuple[str, ...] = ()
    natural_key: tuple[str, ...] = ()
    also_required: tuple[str, ...] = ()
    parents: Mapping[str, str] = field(default_factory=dict)
    layout: BucketLayout | None = None

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def unique_keys(self) -> list[tuple[str, ...]]:
        return [key for key in (self.key, self.natural_key) if key]

    @property
    def required(self) -> tuple[str, ...]:
        return self.key + self.natural_key + self.also_required


def _build_schema(**column_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


_ORDER_ID_LAYOUT = BucketLayout("order_id")
_ORDER_COLUMNS = {
    "order_id": TEXT,
    "customer_id": TEXT,
    "order_status": TEXT,
    "order_purchase_timestamp": TIMESTAMP,
    "order_approved_at": TIMESTAMP,
    "order_delivered_carrier_date": TIMESTAMP,
    "order_delivered_customer_date": TIMESTAMP,
    "order_estimated_delivery_date": TIMESTAMP,
}

CUSTOMERS = Table(
    "raw_customers",
    _build_schema(
        customer_id=TEXT,
        customer_unique_id=TEXT,
        customer_zip_code_prefix=TEXT,
        customer_city=TEXT,
        customer_state=TEXT,
    ),
    key=("customer_id",),
    layout=BucketLayout("customer_id"),
)
ORDERS = Table(
    "raw_orders",
    _build_schema(**_ORDER_COLUMNS),
    key=("order_id",),
    layout=_ORDER_ID_LAYOUT,
)
ORDER_ITEMS = Table(
    "raw_order_items",
    _build_schema(
        order_id=TEXT,
        order_item_id=INT,
        product_id=TEXT,
        seller_id=TEXT,
        shipping_limit_date=TIMESTAMP,
        price=AMOUNT,
        freight_value=AMOUNT,
    ),
    key=("order_id", "order_item_id"),
    layout=_ORDER_ID_LAYOUT,
)
PRODUCTS = Table(
    "raw_products",
    # The "lenght" misspelling matches these two headers in the source extracts.
    _build_schema(
        product_id=TEXT,
        product_category_name=TEXT,
        product_name_lenght=MEASURE,
        product_description_lenght=MEASURE,
        product_photos_qty=MEASURE,
        product_weight_g=MEASURE,
        product_length_cm=MEASURE,
        product_height_cm=MEASURE,
        product_width_cm=MEASURE,
    ),
    key=("product_id",),
    layout=BucketLayout("product_id"),
)
SELLERS = Table(
    "raw_sellers",
    _build_schema(
        seller_id=TEXT, seller_zip_code_prefix=TEXT, seller_city=TEXT, seller_state=TEXT
    ),
    key=("seller_id",),
    layout=BucketLayout("seller_id"),
)
PAYMENTS = Table(
    "raw_order_payments",
    _build_schema(
        order_id=TEXT,
        payment_sequential=INT,
        payment_type=TEXT,
        payment_installments=INT,
        payment_value=AMOUNT,
    ),
    key=("order_id", "payment_sequential"),
    layout=_ORDER_ID_LAYOUT,
)
REVIEWS = Table(
    "raw_order_reviews",
    _build_schema(
        review_id=TEXT,
        order_id=TEXT,
        review_score=INT,
        review_comment_title=TEXT,
        review_comment_message=TEXT,
        review_creation_date=TIMESTAMP,
        review_answer_timestamp=TIMESTAMP,
    ),
    layout=_ORDER_ID_LAYOUT,
)
TRANSLATIONS = Table(
    "raw_category_translation",
    _build_schema(product_category_name=TEXT, product_category_name_english=TEXT),
    key=("product_category_name",),
)

# Listed in the load order of the files in an extract delivery.
STAGING_TABLES = (
    CUSTOMERS,
    ORDERS,
    ORDER_ITEMS,
    PRODUCTS,
    SELLERS,
    PAYMENTS,
    REVIEWS,
    TRANSLATIONS,
)

EXTRACT_RECORDS = Table(
    "extract_records",
    _build_schema(
        record_id=BIGINT,
        delivery_id=BIGINT,
        target_table=TEXT,
        header_text=TEXT,
        record_text=TEXT,
        received_at=TIMESTAMP,
    ),
    key=("record_id",),
)
ORDER_UPDATES = Table(
    "order_updates",
    _build_schema(
        update_id=BIGINT,
        **_ORDER_COLUMNS,
        is_deleted=BOOLEAN,
        changed_at=TIMESTAMP,
        received_at=TIMESTAMP,
    ),
)


def _define_change_feed(name: str, table: Table) -> Table:
    """Define a CDC feed of ``table``'s full-row post-images, with increasing ``update_id``."""
    column_types = {column.name: column.dataType for column in table.schema}
    return Table(
        name, _build_schema(update_id=BIGINT, **column_types, received_at=TIMESTAMP)
    )


CUSTOMER_UPDATES = _define_change_feed("customer_updates", CUSTOMERS)
PRODUCT_UPDATES = _define_change_feed("product_updates", PRODUCTS)
SELLER_UPDATES = _define_change_feed("seller_updates", SELLERS)
ZIP_POINTS = Table(
    "zip_points",
    _build_schema(zip_code_prefix=TEXT, lat=DOUBLE, lng=DOUBLE, city=TEXT, state=TEXT),
)
CATEGORY_TREE = Table(
    "category_tree", _build_schema(category_name=TEXT, parent_name=TEXT)
)

_CALENDAR_COLUMNS = {
    "year": INT,
    "quarter": INT,
    "month": INT,
    "month_name": TEXT,
    "day": INT,
    "day_of_week": INT,
    "day_name": TEXT,
    "is_weekend": BOOLEAN,
}

DIM_DATE = Table(
    "dim_date",
    _build_schema(date_key=DATE, **_CALENDAR_COLUMNS),
    key=("date_key",),
    also_required=tuple(_CALENDAR_COLUMNS),
)
DIM_CUSTOMER = Table(
    "dim_customer",
    _build_schema(
        customer_key=BIGINT,
        customer_id=TEXT,
        customer_unique_id=TEXT,
        city=TEXT,
        state=TEXT,
    ),
    key=("customer_key",),
    natural_key=("customer_id",),
    also_required=("customer_unique_id",),
    layout=CUSTOMERS.layout,
)
DIM_PRODUCT = Table(
    "dim_product",
    _build_schema(
        product_key=BIGINT,
        product_id=TEXT,
        category_english=TEXT,
        weight_g=MEASURE,
        length_cm=MEASURE,
        height_cm=MEASURE,
        width_cm=MEASURE,
    ),
    key=("product_key",),
    natural_key=("product_id",),
    layout=PRODUCTS.layout,
)
DIM_SELLER = Table(
    "dim_seller",
    _build_schema(seller_key=BIGINT, seller_id=TEXT, city=TEXT, state=TEXT),
    key=("seller_key",),
    natural_key=("seller_id",),
    layout=SELLERS.layout,
)
FACT = Table(
    "fact_order_items",
    _build_schema(
        fact_key=BIGINT,
        order_id=TEXT,
        order_item_id=INT,
        date_key=DATE,
        customer_key=BIGINT,
        product_key=BIGINT,
        seller_key=BIGINT,
        order_status=TEXT,
        price=AMOUNT,
        freight_value=AMOUNT,
        order_payment_total=TOTAL,
        review_score=INT,
        delivered_date=DATE,
        estimated_delivery_date=DATE,
        is_late=BOOLEAN,
    ),
    key=("fact_key",),
    natural_key=("order_id", "order_item_id"),
    parents={
        "date_key": DIM_DATE.name,
        "customer_key": DIM_CUSTOMER.name,
        "product_key": DIM_PRODUCT.name,
        "seller_key": DIM_SELLER.name,
    },
    layout=BucketLayout("order_id", sort_by=("order_status", "date_key")),
)
# Staged items not yet in the fact table, with the order's customer ID and the missing parents.
WAITING_ITEMS = Table(
    "waiting_items",
    StructType([*ORDER_ITEMS.schema, *_build_schema(customer_id=TEXT, missing=TEXT)]),
    layout=_ORDER_ID_LAYOUT,
)

DIMENSION_SOURCES = {
    DIM_CUSTOMER: CUSTOMERS,
    DIM_PRODUCT: PRODUCTS,
    DIM_SELLER: SELLERS,
}
DIMENSION_FEEDS = {
    DIM_CUSTOMER: CUSTOMER_UPDATES,
    DIM_PRODUCT: PRODUCT_UPDATES,
    DIM_SELLER: SELLER_UPDATES,
}
KEYED_DIMENSIONS = tuple(DIMENSION_SOURCES)
DIMENSIONS = (DIM_DATE, *KEYED_DIMENSIONS)
WAREHOUSE_TABLES = (*DIMENSIONS, FACT)
