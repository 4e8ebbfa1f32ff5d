"""Declared schemas of every input table; nothing is inferred.

Money is DECIMAL(10,2) so that sums stay exact; timestamps are UTC instants.
"""

from __future__ import annotations

from pyspark.sql.types import (DecimalType, IntegerType, LongType, StringType,
                               StructField, StructType, TimestampType, DoubleType)

MONEY = DecimalType(10, 2)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


CUSTOMERS = _schema(("id", LongType()), ("email", StringType()), ("name", StringType()),
                    ("tier", StringType()), ("created_at", TimestampType()))
PRODUCTS = _schema(("id", LongType()), ("sku", StringType()), ("name", StringType()),
                   ("category", StringType()), ("price", MONEY), ("cost", MONEY),
                   ("created_at", TimestampType()))
SHOP_ORDERS = _schema(("id", LongType()), ("customer_id", LongType()), ("status", StringType()),
                      ("created_at", TimestampType()), ("updated_at", TimestampType()))
ORDER_ITEMS = _schema(("id", LongType()), ("order_id", LongType()), ("product_id", LongType()),
                      ("quantity", IntegerType()), ("unit_price", MONEY))
INVENTORY = _schema(("product_id", LongType()), ("warehouse_id", StringType()),
                    ("quantity", IntegerType()), ("updated_at", TimestampType()))

CHANGE_LOG = _schema(("seq", LongType()), ("txn_id", LongType()), ("commit_ts", TimestampType()),
                     ("table_name", StringType()), ("op", StringType()), ("row_key", StringType()),
                     ("before", StringType()), ("after", StringType()))
TOPIC_MESSAGES = _schema(("topic", StringType()), ("kafka_partition", IntegerType()),
                         ("kafka_offset", LongType()), ("msg_key", StringType()),
                         ("value", StringType()), ("broker_ts", TimestampType()))

PROBE_COMMITS = _schema(("probe_id", LongType()), ("product_id", LongType()),
                        ("warehouse_id", StringType()), ("commit_ts", TimestampType()))
PROBE_ARRIVALS = _schema(("probe_id", LongType()), ("path", StringType()),
                         ("seen_ts", TimestampType()))
QUERY_TIMINGS = _schema(("timing_id", LongType()), ("query", StringType()), ("path", StringType()),
                        ("run", IntegerType()), ("seconds", DoubleType()))
REFRESH_INTERVALS = _schema(("query", StringType()), ("path", StringType()),
                            ("interval_ms", LongType()))

TABLE_SCHEMAS: dict[str, StructType] = {
    "customers": CUSTOMERS,
    "products": PRODUCTS,
    "shop_orders": SHOP_ORDERS,
    "order_items": ORDER_ITEMS,
    "inventory": INVENTORY,
    "change_log": CHANGE_LOG,
    "topic_messages": TOPIC_MESSAGES,
    "probe_commits": PROBE_COMMITS,
    "probe_arrivals": PROBE_ARRIVALS,
    "query_timings": QUERY_TIMINGS,
    "refresh_intervals": REFRESH_INTERVALS,
}

# Primary key columns of the five base tables.
TABLE_KEYS: dict[str, list[str]] = {
    "customers": ["id"],
    "products": ["id"],
    "shop_orders": ["id"],
    "order_items": ["id"],
    "inventory": ["product_id", "warehouse_id"],
}

BASE_TABLES = ["customers", "products", "shop_orders", "order_items", "inventory"]

# Raw topic name of each base table on the direct ingestion path.
TOPIC_OF_TABLE = {
    "customers": "cdc.shop.customers",
    "products": "cdc.shop.products",
    "shop_orders": "cdc.shop.orders",
    "order_items": "cdc.shop.order_items",
    "inventory": "cdc.shop.inventory",
}
TABLE_OF_TOPIC = {topic: table for table, topic in TOPIC_OF_TABLE.items()}
