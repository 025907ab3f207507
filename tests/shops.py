"""Synthetic source tables for tests: a small, hand-checkable dataset and a messy random one."""

from __future__ import annotations

import csv
import io
import random
from datetime import datetime, timedelta

from ordermart import schemas
from ordermart.functions.csv_text import BYTE_ORDER_MARK
from ordermart.schemas import Table

Tables = dict[Table, list[dict]]

# Unique customer ID, state, status, purchase time, delivery time, estimated delivery date,
# and items as (product, price, freight).
_SMALL_ORDERS = [
    (
        "u1",
        "SP",
        "delivered",
        "2017-11-05",
        "2017-11-15 23:30:00",
        "2017-11-15",
        [("p1", 100, 10), ("p2", 100, 10)],
    ),
    (
        "u1",
        "RJ",
        "delivered",
        "2018-02-10",
        "2018-02-25",
        "2018-02-20",
        [("p3", 60, 5)],
    ),
    (
        "u2",
        "SP",
        "delivered",
        "2017-11-30 23:59:59",
        "2017-12-08",
        "2017-12-11",
        [("p4", 20, 2.5), ("p4", 20, 2.5)],
    ),
    ("u3", "RJ", "shipped", "2017-12-01", None, "2017-12-20", [("p5", 10, 1)]),
    ("u4", "SP", "delivered", "2017-12-24", "2018-01-05", None, [("p6", 80, 9)]),
    (
        "u5",
        "MG",
        "delivered",
        "2018-03-03",
        "2018-03-09",
        "2018-03-13",
        [("p7", 30, 3)],
    ),
    (
        "u6",
        "SP",
        "canceled",
        "2018-04-01",
        "2018-04-12",
        "2018-04-10",
        [("p1", 500, 50)],
    ),
    ("u7", "MG", None, "2018-01-15", None, "2018-01-30", [("p2", 70, 7)]),
]


def row(table: Table, *values) -> dict:
    """Build a row dict by mapping the values to the table's leading columns."""
    return dict(zip(table.columns, values))


def build_small_shop() -> Tables:
    """Build a ten-item dataset with a missing month, tied revenues and a canceled latest order."""
    tables = {table: [] for table in schemas.STAGING_TABLES}

    def add_row(table: Table, *values) -> None:
        tables[table].append(row(table, *values))

    for n, (unique_id, state, status, purchased, delivered, eta, items) in enumerate(
        _SMALL_ORDERS, 1
    ):
        add_row(schemas.CUSTOMERS, f"c{n}", unique_id, None, None, state)
        add_row(
            schemas.ORDERS,
            f"o{n}",
            f"c{n}",
            status,
            purchased,
            None,
            None,
            delivered,
            eta,
        )
        for item_id, (product, price, freight) in enumerate(items, 1):
            add_row(
                schemas.ORDER_ITEMS,
                f"o{n}",
                item_id,
                product,
                "s1",
                None,
                price,
                freight,
            )
    for n, category in enumerate(["ferramentas"] * 5 + ["jogos", None], 1):
        add_row(schemas.PRODUCTS, f"p{n}", category)
    add_row(schemas.TRANSLATIONS, "ferramentas", "tools")
    add_row(schemas.SELLERS, "s1", "01001", "town", "SP")
    for order_id, payment_seq, amount in [("o1", 1, 200), ("o1", 2, 20), ("o2", 1, 65)]:
        add_row(schemas.PAYMENTS, order_id, payment_seq, "card", 1, amount)
    for order_id, score, created_at, answered_at in [
        ("o1", 2, "2017-11-16", None),
        ("o1", 5, "2017-11-20", None),
        ("o2", 1, None, None),
        ("o2", 4, "2018-02-26", None),
        ("o3", 3, "2017-12-09", "2017-12-10"),
        ("o3", 4, "2017-12-09", "2017-12-11"),
    ]:
        add_row(
            schemas.REVIEWS, None, order_id, score, None, None, created_at, answered_at
        )
    return tables


# Synthetic edge-case and deliberately malformed strings.
EDGE_CASE_STRINGS = [
    "",
    " ",
    "NA",
    "null",
    "a,b",
    'say "hi"',
    '"',
    "back\\slash\\",
    "x\ny",
    "x\r\ny",
    "é😀",
]
_EDGE_CASES_BY_TYPE = {
    "int": ["1.0", "+1", " 1", "1\n", "2147483648", "-2147483648", "007", "١"],
    "decimal": [
        "1e3",
        ".5",
        "5.",
        "1,5",
        "NaN",
        "0.005",
        "-0.005",
        "99999999.995",
        "99999999.994",
    ],
    "timestamp_ntz": [
        "2018-02-30",
        "2018-1-1",
        "2018-01-01T00:00:00",
        "2018-01-01 24:00:00",
        "2018-01-01 00:00:00.5",
        "2017-10-15 00:30:00",
        "1500-02-28",
    ],
}


class _MessyShopGenerator:
    """Generate random tables with widespread nulls, ties, orphaned foreign keys and data skew."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)
        # The last two IDs sort in opposite order by code point and by UTF-16 code unit.
        edge_case_ids = ["", " ", "Ｚ", "😀"]
        self.orders = [f"o{n}" for n in range(150)] + edge_case_ids
        self.customers = [f"c{n}" for n in range(150)] + edge_case_ids
        self.products = [f"p{n}" for n in range(40)] + edge_case_ids
        self.sellers = [f"s{n}" for n in range(8)] + edge_case_ids
        self.categories = [
            "toys",
            "Toys",
            "toys ",
            "",
            "unknown",
            "books",
            "maps",
            "a/b=c",
        ]
        self.pools = {
            "order_id": [*self.orders, "ghost"],
            "customer_id": [*self.customers, "ghost"],
            "product_id": [*self.products, "ghost"],
            "seller_id": [*self.sellers, "ghost"],
            "customer_unique_id": [f"u{n}" for n in range(50)] + edge_case_ids,
            "order_status": [
                "delivered",
                "shipped",
                "canceled",
                "unavailable",
                "Canceled",
                "",
            ],
            "category_name": self.categories,
            "parent_name": [*self.categories, "root"],
            "name_english": ["games", "reading"],
            "state": ["AA", "aa", "AA ", ""],
            "prefix": ["01001", "1001", "20000", "30000"],
            "lat": [-23.5, 0.0, -0.0, 12.25, -90.0, 91.0, float("nan")],
            "lng": [-46.5, 0.0, 180.0, -3.125, 181.0, float("inf")],
            "review_score": [5, 4, 3, 2, 1, 0, 6, -(2**31)],
            "is_deleted": [False, False, True],
        }

    def value(self, name: str, data_type) -> object:
        if self.random.random() < 0.06:
            return None
        pool = next(
            (pool for suffix, pool in self.pools.items() if name.endswith(suffix)), None
        )
        if pool:
            return pool[0] if self.random.random() < 0.33 else self.random.choice(pool)
        if data_type == schemas.TIMESTAMP and self.random.random() < 0.03:
            return self.random.choice(
                [datetime(1, 1, 2), datetime(9999, 12, 31, 23, 59, 59)]
            )
        if data_type == schemas.TIMESTAMP:
            days = self.random.choice(
                [-700, -30, -1, 0, 0, 1, 17, 92, 167, 243, 330, 442, 443]
            )
            seconds = self.random.choice([0, 0, 0.25, 1800, 86399])
            return datetime(2017, 10, 15) + timedelta(days=days, seconds=seconds)
        if data_type == schemas.TEXT:
            return self.random.choice(EDGE_CASE_STRINGS)
        if data_type == schemas.INT:
            return self.random.randint(0, 3)
        return self.random.choice([0, 0.01, 0.05, 10, 10, -10, 19.99, 99999999.99])

    def row(self, table: Table, **overrides) -> dict:
        values = {
            field.name: self.value(field.name, field.dataType) for field in table.schema
        }
        return values | overrides

    def record(
        self, table: Table, header: list[str], corrupt: bool, record_id: int
    ) -> str | None:
        values = self.row(table)
        if not corrupt:
            values |= dict(zip(table.key, [f"new{record_id}", 1]))
        for name in header:
            type_name = table.schema[name].dataType.typeName().replace("integer", "int")
            if (
                corrupt
                and type_name in _EDGE_CASES_BY_TYPE
                and self.random.random() < 0.15
            ):
                values[name] = self.random.choice(_EDGE_CASES_BY_TYPE[type_name])
        text = self.line([values[name] for name in header])
        malformed = [None, "", f"{text},", f'"{text}', f"{text}\n", f'{text}x"']
        return (
            self.random.choice(malformed)
            if corrupt and self.random.random() < 0.2
            else text
        )

    def line(self, fields: list) -> str:
        out = io.StringIO()
        csv.writer(
            out, quoting=self.random.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        ).writerow(fields)
        return out.getvalue().removesuffix("\r\n")

    def extract_records(self) -> list[dict]:
        records = []
        for delivery_id in range(1, 16):
            for table in schemas.STAGING_TABLES:
                corrupt = self.random.random() < 0.4
                header = self.random.sample(table.columns, len(table.columns))
                if corrupt and self.random.random() < 0.3:
                    header.pop()
                header_text = self.random.choice(["", BYTE_ORDER_MARK]) + self.line(
                    header
                )
                if corrupt and self.random.random() < 0.2:
                    header_text += self.random.choice(
                        [",note", f",{header[0]}", " ", '"']
                    )
                table_name = (
                    table.name if self.random.random() < 0.96 else table.name.upper()
                )
                for _ in range(self.random.randint(1, 9)):
                    record_id = len(records) + 1
                    text = self.record(table, header, corrupt, record_id)
                    values = (
                        record_id,
                        delivery_id,
                        table_name,
                        header_text,
                        text,
                        "2018-01-01",
                    )
                    records.append(row(schemas.EXTRACT_RECORDS, *values))
        return records

    def tables(self) -> Tables:
        def make_keyed_rows(table: Table, ids: list) -> list[dict]:
            return [self.row(table, **{table.key[0]: key}) for key in ids]

        def make_sequenced_rows(table: Table, count: int) -> list[dict]:
            rows = [self.row(table, **{table.key[1]: n}) for n in range(count)]
            return [record for record in rows if record["order_id"] is not None]

        def with_duplicates(rows: list[dict]) -> list[dict]:
            return rows + self.random.choices(rows, k=len(rows) // 5)

        def make_unkeyed_rows(table: Table, count: int) -> list[dict]:
            return with_duplicates([self.row(table) for _ in range(count)])

        arrivals = ["2017-10-16", "2017-10-16 00:30:00", "2018-10-01"]
        updates = [
            self.row(
                schemas.ORDER_UPDATES,
                update_id=n,
                received_at=self.random.choice(arrivals),
            )
            for n in range(150)
        ]
        orders = make_keyed_rows(schemas.ORDERS, self.orders)
        orders[0] |= {"customer_id": "c1", "order_status": "delivered"}
        return {
            schemas.CUSTOMERS: make_keyed_rows(schemas.CUSTOMERS, self.customers),
            schemas.ORDERS: orders,
            schemas.PRODUCTS: make_keyed_rows(schemas.PRODUCTS, self.products),
            schemas.SELLERS: make_keyed_rows(schemas.SELLERS, self.sellers),
            schemas.TRANSLATIONS: make_keyed_rows(
                schemas.TRANSLATIONS, ["toys", "books", "maps", "unused"]
            ),
            schemas.ORDER_ITEMS: make_sequenced_rows(schemas.ORDER_ITEMS, 700),
            schemas.PAYMENTS: make_sequenced_rows(schemas.PAYMENTS, 200),
            schemas.REVIEWS: make_unkeyed_rows(schemas.REVIEWS, 400),
            schemas.ZIP_POINTS: make_unkeyed_rows(schemas.ZIP_POINTS, 80),
            schemas.CATEGORY_TREE: make_unkeyed_rows(schemas.CATEGORY_TREE, 10),
            schemas.ORDER_UPDATES: with_duplicates(updates),
            schemas.EXTRACT_RECORDS: self.extract_records(),
            **{
                feed: with_duplicates([self.row(feed, update_id=n) for n in range(25)])
                for feed in schemas.DIMENSION_FEEDS.values()
            },
        }


def build_messy_shop(seed: int) -> Tables:
    """Build random tables that satisfy their primary keys but violate other data quality rules."""
    return _MessyShopGenerator(seed).tables()
