"""Retail data products built from the five base tables.

Each builder takes a ``RetailTables`` and returns a DataFrame; none runs an
action except where a rank over a whole table needs a materialized input, or a
lookup table's row count decides a broadcast. Money travels as exact integer
cents (longs, so sums stay in the fast fixed-width aggregation path) through
every join and aggregate and becomes a double only in the final projection.

Plan shape: line items (the largest table) join orders on ``order_id`` by a
shuffle join; products (bounded in size) and customers are joined as broadcast
lookups after a row-count check, and by shuffle joins beyond it. Aggregates are
grouped on their natural keys with partial (map-side) aggregation, so a hot
customer or product costs one row per task in the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailflow.functions import (as_money_double, bucket_of_cents, cents, computed_tier, from_cents,
                                  iso_weekday, sunday_weekday, ts_literal)
from retailflow.operators.joins import dealt_out, lookup_side
from retailflow.operators.ranking import global_rank
from retailflow.sources.tables import RetailTables

DEFAULT_AS_OF = "2025-01-01 00:00:00"
HISTOGRAM_WINDOW_DAYS = 90
BUCKET_WIDTH = 50


def _orders(t: RetailTables) -> DataFrame:
    return t.shop_orders.select(F.col("id").alias("order_id"), "customer_id", "status",
                                F.col("created_at").alias("order_created_at"),
                                F.col("updated_at").alias("order_updated_at"))


def _products(t: RetailTables) -> DataFrame:
    return t.products.select(F.col("id").alias("product_id"), "sku",
                             F.col("name").alias("product_name"), "category",
                             cents(F.col("price")).alias("_price"), cents(F.col("cost")).alias("_cost"))


def _customers(t: RetailTables) -> DataFrame:
    return t.customers.select(F.col("id").alias("customer_id"),
                              F.col("email").alias("customer_email"),
                              F.col("tier").alias("customer_tier"))


def line_cents(quantity: str = "quantity", price: str = "unit_price"):
    """Exact line amount ``quantity * unit_price`` in cents."""
    return F.col(quantity).cast("long") * cents(F.col(price))


def order_detail_exact(t: RetailTables) -> DataFrame:
    """Order detail with money kept as exact cents (``_unit_price``, ``_subtotal``,
    ``_price``, ``_cost``) for exact downstream sums; read where it is stored."""
    if t.detail is not None:
        return t.detail
    items = t.order_items.select(F.col("id").alias("line_item_id"), "order_id", "product_id",
                                 "quantity", cents(F.col("unit_price")).alias("_unit_price"))
    # Customers join the orders, so that lines never travel by customer, where one account may hold many.
    orders = _orders(t).join(lookup_side(_customers(t), rows_at_most=t.row_bound("customers")), "customer_id")
    lines = items.join(orders, "order_id")
    lines = lines.join(lookup_side(_products(t), rows_at_most=t.row_bound("products")), "product_id")
    return lines.withColumn("_subtotal", F.col("quantity").cast("long") * F.col("_unit_price"))


def finish_order_detail(exact: DataFrame) -> DataFrame:
    unit_price = F.col("_unit_price")
    margin = unit_price - F.col("_cost")
    return exact.select(
        "line_item_id", "order_id", "customer_id", "status", "order_created_at",
        "order_updated_at", "product_id", "quantity",
        from_cents(unit_price).alias("unit_price"),
        from_cents(F.col("_subtotal")).alias("subtotal"),
        "sku", "product_name", "category",
        from_cents(F.col("_price")).alias("current_price"),
        "customer_email", "customer_tier",
        from_cents(F.col("_cost")).alias("unit_cost"),
        from_cents(margin * F.col("quantity")).alias("line_margin"),
        F.when(unit_price > 0, from_cents(margin) / from_cents(unit_price))
         .otherwise(F.lit(0.0)).alias("margin_pct"),
    )


def exact_of_detail(detail: DataFrame) -> DataFrame:
    """``order_detail_exact`` of stored order detail: prices have two decimals, so their cents are exact."""
    held = {name: F.round(F.col(c) * 100).cast("long") for name, c in
            {"_unit_price": "unit_price", "_price": "current_price", "_cost": "unit_cost"}.items()}
    rows = detail.select("line_item_id", "order_id", "customer_id", "status", "order_created_at", "order_updated_at",
                         "product_id", "quantity", "sku", "product_name", "category", "customer_email", "customer_tier",
                         *[c.alias(name) for name, c in held.items()])
    return rows.withColumn("_subtotal", F.col("quantity").cast("long") * F.col("_unit_price"))


def order_detail(t: RetailTables) -> DataFrame:
    """One enriched row per order line whose order, product and customer exist."""
    return finish_order_detail(order_detail_exact(t))


def order_summary_exact(t: RetailTables) -> DataFrame:
    return summarize_orders(order_detail_exact(t))


def summarize_orders(detail: DataFrame) -> DataFrame:
    """Order summary, with exact cents, of exact order detail."""
    return (detail
            .groupBy("order_id", "customer_id", "status", "order_created_at", "customer_tier")
            .agg(F.max("order_updated_at").alias("order_updated_at"),
                 F.sum("_subtotal").alias("_order_total"),
                 F.sum("quantity").cast("bigint").alias("total_items"),
                 F.count(F.lit(1)).alias("line_item_count")))


def order_summary(t: RetailTables) -> DataFrame:
    """One row per order that has lines: totals, counts, status, dates, tier."""
    return finish_order_summary(order_summary_exact(t))


def finish_order_summary(exact: DataFrame) -> DataFrame:
    return exact.select(
        "order_id", "customer_id", "status", "order_created_at", "order_updated_at",
        "customer_tier", from_cents(F.col("_order_total")).alias("order_total"),
        "total_items", "line_item_count")


def histogram_of_totals(orders: DataFrame, total: str, width: int = BUCKET_WIDTH) -> DataFrame:
    """Buckets of order totals given in cents: bucket, order_count, total_revenue."""
    return (orders.groupBy(bucket_of_cents(F.col(total), width).alias("bucket"))
            .agg(F.count(F.lit(1)).alias("order_count"),
                 from_cents(F.sum(total)).alias("total_revenue")))


def trailing_window(ts: str, as_of: str, days: int, strict: bool = False):
    """Predicate ``ts >= as_of - days`` (``>`` when strict); later rows also count."""
    start = ts_literal(as_of) - F.expr(f"INTERVAL {int(days)} DAYS")
    return F.col(ts) > start if strict else F.col(ts) >= start


def revenue_histogram(t: RetailTables, as_of: str = DEFAULT_AS_OF,
                      days: int = HISTOGRAM_WINDOW_DAYS) -> DataFrame:
    """50-dollar buckets of order totals over orders of the trailing window.

    A pure function of ``as_of``: moving it makes old orders leave without any
    new input.
    """
    recent = order_summary_exact(t).where(trailing_window("order_created_at", as_of, days))
    return histogram_of_totals(recent, "_order_total")


def product_catalog(t: RetailTables) -> DataFrame:
    return t.products.select(
        F.col("id").alias("product_id"), "sku", "name", "category",
        as_money_double(F.col("price")).alias("price"),
        as_money_double(F.col("cost")).alias("cost"),
        as_money_double(F.col("price") - F.col("cost")).alias("margin"),
        "created_at")


def units_sold_by_product(order_items: DataFrame) -> DataFrame:
    """Total quantity per product over all lines, pre-aggregated before any join."""
    return (order_items.groupBy("product_id")
            .agg(F.sum("quantity").cast("bigint").alias("_units")))


def inventory_position(t: RetailTables) -> DataFrame:
    """Stock per product and warehouse with product attributes and units sold."""
    return stock_positions(t, units_sold_by_product(t.order_items))


def stock_positions(t: RetailTables, units: DataFrame) -> DataFrame:
    """``inventory_position`` with the units sold per product (``_units``) given."""
    stock = t.inventory.join(lookup_side(_products(t), rows_at_most=t.row_bound("products")), "product_id")
    stock = stock.join(units, "product_id", "left")
    sold = F.coalesce(F.col("_units"), F.lit(0))
    return stock.select(
        "product_id", "warehouse_id", "quantity", "updated_at", "sku", "product_name", "category",
        from_cents(F.col("_price")).alias("price"),
        from_cents(F.col("_cost")).alias("cost"),
        sold.cast("double").alias("total_units_sold"),
        F.when(sold > 0, F.col("quantity") / sold).alias("stock_to_sales_ratio"))


def lines_by_buyer(t: RetailTables, how: str = "inner") -> DataFrame:
    """Order lines with their order's customer for ``product_sales``. The number of tasks
    grows with the lines, so that none sorts or groups more of them on larger tables."""
    rows = t.row_bound("order_items")
    items = dealt_out(t.order_items.select("order_id", "product_id", "quantity", "unit_price"), rows, "order_id")
    orders = dealt_out(t.shop_orders.select(F.col("id").alias("order_id"), "customer_id"), rows, "order_id")
    return dealt_out(items.join(orders, "order_id", how), rows, "product_id", "customer_id")


def product_sales(lines: DataFrame) -> DataFrame:
    """Per product over lines carrying (product_id, order_id, customer_id, quantity,
    unit_price): units, exact revenue, distinct buyers and repeat buyers.

    The per-(product, customer) step is keyed by both columns, so a product that
    holds a large share of all lines still spreads over many tasks. A buyer with two
    orders has a lowest and a highest that differ, so no task holds the orders one by one.
    """
    per_buyer = (lines.groupBy("product_id", "customer_id")
                 .agg(F.sum("quantity").alias("_units"),
                      F.sum(line_cents()).alias("_revenue"),
                      (F.min("order_id") < F.max("order_id")).alias("_again")))
    return (per_buyer.groupBy("product_id")
            .agg(F.sum("_units").cast("bigint").alias("_units"),
                 F.sum("_revenue").alias("_revenue"),
                 F.count("customer_id").alias("_buyers"),
                 F.count(F.when(F.col("customer_id").isNotNull() & F.col("_again"), 1))
                  .alias("_repeat")))


def rank_in_category(df: DataFrame, units: str = "total_units_sold") -> DataFrame:
    """RANK by units sold, descending, within the exact category text.

    The input has one row per product, and the product table is bounded, so a
    window partitioned by category is small.
    """
    w = Window.partitionBy("category").orderBy(F.col(units).desc())
    return df.withColumn("category_sales_rank", F.rank().over(w).cast("int"))


def finish_product_stats(products: DataFrame, stats: DataFrame) -> DataFrame:
    joined = products.join(stats, "product_id", "left")
    buyers = F.coalesce(F.col("_buyers"), F.lit(0))
    repeat = F.coalesce(F.col("_repeat"), F.lit(0))
    out = joined.select(
        "*",
        F.coalesce(F.col("_units"), F.lit(0)).cast("double").alias("total_units_sold"),
        from_cents(F.coalesce(F.col("_revenue"), F.lit(0))).alias("total_revenue"),
        buyers.cast("bigint").alias("buyer_count"),
        repeat.cast("bigint").alias("repeat_buyer_count"),
        F.when(buyers > 0, repeat / buyers).otherwise(F.lit(0.0)).alias("repeat_buyer_rate"))
    return rank_in_category(out)


def product_performance(t: RetailTables) -> DataFrame:
    """Per product: units, revenue, buyers, repeat buyers and rank in category."""
    products = t.products.select(F.col("id").alias("product_id"), "sku", "name", "category",
                                 as_money_double(F.col("price")).alias("price"),
                                 as_money_double(F.col("cost")).alias("cost"))
    out = finish_product_stats(products, product_sales(lines_by_buyer(t)))
    return out.select("product_id", "sku", "name", "category", "price", "cost",
                      "total_units_sold", "total_revenue", "buyer_count", "repeat_buyer_count",
                      "repeat_buyer_rate", "category_sales_rank")


def customer_profile_unranked(t: RetailTables) -> DataFrame:
    """Customer profiles without the spend rank; ``_spend_exact`` holds the exact spend."""
    orders = t.shop_orders.select(F.col("id").alias("order_id"), "customer_id", "created_at")
    order_stats = (orders.groupBy("customer_id")
                   .agg(F.count_distinct("order_id").alias("lifetime_order_count"),
                        F.max("created_at").alias("last_order_date")))
    lines = (t.order_items.select("order_id", "product_id", "quantity", "unit_price")
             .join(orders.select("order_id", "customer_id"), "order_id")
             .join(lookup_side(t.products.select(F.col("id").alias("product_id"), "category"),
                               rows_at_most=t.row_bound("products")), "product_id", "left"))
    # Two-level aggregate instead of a distinct count: (customer, category) first.
    per_category = (lines.groupBy("customer_id", "category")
                    .agg(F.sum(line_cents()).alias("_spend")))
    line_stats = (per_category.groupBy("customer_id")
                  .agg(F.sum("_spend").alias("_spend"),
                       F.count("category").alias("distinct_categories_purchased")))
    customers = t.customers.select(F.col("id").alias("customer_id"), "email", "name", "tier",
                                   "created_at")
    profile = (customers.join(order_stats, "customer_id", "left")
               .join(line_stats, "customer_id", "left"))
    spend = F.coalesce(F.col("_spend"), F.lit(0).cast("long"))
    orders_n = F.coalesce(F.col("lifetime_order_count"), F.lit(0))
    return profile.select(
        "customer_id", "email", "name", "tier", "created_at",
        orders_n.cast("bigint").alias("lifetime_order_count"),
        spend.alias("_spend_exact"),
        from_cents(spend).alias("lifetime_spend"),
        computed_tier(spend).alias("computed_tier"),
        F.when(orders_n > 0, from_cents(spend) / orders_n).alias("avg_order_value"),
        F.coalesce(F.col("distinct_categories_purchased"), F.lit(0))
         .cast("bigint").alias("distinct_categories_purchased"),
        "last_order_date")


def customer_profile(t: RetailTables) -> DataFrame:
    """One profile per customer, ranked by lifetime spend over all customers."""
    ranked = global_rank(customer_profile_unranked(t), "_spend_exact", "spend_rank")
    return ranked.drop("_spend_exact")


def customer_order_activity(t: RetailTables, profiles: DataFrame | None = None) -> DataFrame:
    """Order lines with the customer's profile metrics: the per-customer serving view.

    ``profiles``: the tables' ``customer_profile``, where it is at hand.
    """
    # Profiles join the orders, so that lines stay where they are, dealt out by order.
    orders = t.shop_orders.select(F.col("id").alias("order_id"), "customer_id")
    return activity_of(order_detail(t), orders.join(customer_profile(t) if profiles is None else profiles, "customer_id"), "order_id")


def activity_of(detail: DataFrame, profiles: DataFrame, key: str = "customer_id") -> DataFrame:
    """``customer_order_activity`` from finished order detail and customer profiles,
    given per customer or, with that ``key``, per order."""
    profile = profiles.select(key, "computed_tier", "avg_order_value",
                                         "distinct_categories_purchased", "last_order_date",
                                         "spend_rank")
    return detail.join(profile, key).select(
        "line_item_id", "order_id", "customer_id", "status", "order_created_at", "product_id",
        "quantity", "unit_price", "subtotal", "sku", "category", "current_price",
        "customer_tier", "computed_tier", "avg_order_value", "distinct_categories_purchased",
        "last_order_date", "spend_rank")


def sales_by_weekday(exact_detail: DataFrame, weekday) -> DataFrame:
    return (exact_detail.groupBy("category", "customer_tier",
                                 weekday(F.col("order_created_at")).alias("day_of_week"))
            .agg(from_cents(F.sum("_subtotal")).alias("revenue"),
                 F.count(F.lit(1)).alias("line_item_count")))


def sales_by_dim(t: RetailTables) -> DataFrame:
    """Revenue and lines by category, tier and weekday (0=Sunday .. 6=Saturday)."""
    return sales_by_weekday(order_detail_exact(t), sunday_weekday)


def sales_by_dim_iso(t: RetailTables) -> DataFrame:
    """Revenue and lines by category, tier and ISO weekday (1=Monday .. 7=Sunday)."""
    return sales_by_weekday(order_detail_exact(t), iso_weekday)


def total_per_order(order_items: DataFrame) -> DataFrame:
    """Exact total per order, summed before any join: an order's lines mostly lie together."""
    return order_items.groupBy("order_id").agg(F.sum(line_cents()).alias("_order_total"))


def order_totals_exact(t: RetailTables) -> DataFrame:
    per_order = total_per_order(t.order_items)
    orders = t.shop_orders.select(F.col("id").alias("order_id"), "customer_id",
                                  F.col("created_at").alias("order_created_at"))
    customers = t.customers.select(F.col("id").alias("customer_id"),
                                   F.col("tier").alias("customer_tier"))
    return (per_order.join(orders, "order_id")
            .join(lookup_side(customers, rows_at_most=t.row_bound("customers")), "customer_id"))


def order_totals(t: RetailTables) -> DataFrame:
    """One row per order with lines and an existing customer, with its exact total."""
    return order_totals_exact(t).select(
        "order_id", "customer_id", "customer_tier", "order_created_at",
        from_cents(F.col("_order_total")).alias("order_total"))


def customer_spend(t: RetailTables) -> DataFrame:
    """Exact spend per customer, in cents, over lines joined to their order."""
    return (total_per_order(t.order_items)
            .join(t.shop_orders.select(F.col("id").alias("order_id"), "customer_id"), "order_id")
            .groupBy("customer_id")
            .agg(F.sum("_order_total").alias("_spend")))


def customer_rank(t: RetailTables) -> DataFrame:
    """Rank of buying customers by lifetime spend; customers without lines are absent."""
    return finish_customer_rank(customer_spend(t))


def finish_customer_rank(spend: DataFrame) -> DataFrame:
    """``customer_rank`` from exact spend per customer (``_spend``)."""
    ranked = global_rank(spend, "_spend", "spend_rank")
    return ranked.select("customer_id", from_cents(F.col("_spend")).alias("total_spend"),
                         "spend_rank")
