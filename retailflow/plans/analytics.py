"""Analytical queries over the data products and base tables.

Cohorts attach each row to its customer's first order with a grouped minimum
joined back by customer (never a window partitioned by customer, which would
put every order of a heavy buyer into one task). Distinct counts are keyed by
(group, customer) so partial aggregation spreads them. Top-k reports end in
``orderBy(...).limit(k)``, planned as a distributed take-ordered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailflow.functions import (bucket_of_cents, cents, from_cents, iso_weekday, month_start,
                                  rounded_ratio, utc_date)
from retailflow.operators.joins import lookup_side
from retailflow.plans import products as P
from retailflow.sources.tables import RetailTables

SECONDS_PER_PERIOD = 30 * 86400
MICROS_PER_PERIOD = SECONDS_PER_PERIOD * 1_000_000


def with_first_order(rows: DataFrame, customer: str, ts: str) -> DataFrame:
    """Add ``_first``: the customer's earliest ``ts`` among ``rows``.

    A grouped minimum joined back by customer. The minimum side has one row per
    customer, so a customer with a large share of all rows is a skewed join key
    that adaptive execution splits, instead of one window task holding them all.
    """
    firsts = rows.groupBy(customer).agg(F.min(ts).alias("_first"))
    return rows.join(firsts, customer)


def _cohort_counts(rows: DataFrame, customer: str, period) -> DataFrame:
    return (rows.groupBy(month_start(F.col("_first")).alias("cohort_month"),
                         period.cast("int").alias("months_after_first"))
            .agg(F.count_distinct(customer).alias("customers")))


def elapsed_periods(ts: str) -> F.Column:
    """Whole 30-day periods of elapsed time between ``_first`` and ``ts``."""
    diff = F.unix_micros(F.col(ts)) - F.unix_micros(F.col("_first"))
    return F.floor(diff / F.lit(MICROS_PER_PERIOD))


def day_periods(ts: str) -> F.Column:
    """Calendar-day difference (UTC dates) between ``_first`` and ``ts``, over 30."""
    return F.floor(F.datediff(utc_date(F.col(ts)), utc_date(F.col("_first"))) / F.lit(30))


def cohort_elapsed_of(rows: DataFrame, customer: str, ts: str) -> DataFrame:
    rows = with_first_order(rows.select(customer, ts), customer, ts)
    period = elapsed_periods(ts)
    return _cohort_counts(rows.where(period.between(0, 3)), customer, period)


def cohort_days_of(rows: DataFrame, customer: str, ts: str) -> DataFrame:
    rows = with_first_order(rows.select(customer, ts), customer, ts)
    return _cohort_counts(rows, customer, day_periods(ts))


def cohort_elapsed(t: RetailTables) -> DataFrame:
    """First-order month cohorts x 30-day elapsed periods 0..3, from all orders."""
    return cohort_elapsed_of(t.shop_orders, "customer_id", "created_at")


def orders_with_lines(t: RetailTables) -> DataFrame:
    """Customer and instant of each order in order detail. Its lines lie together there and
    become one row before any row travels by customer."""
    return P.order_detail_exact(t).select("customer_id", "order_created_at").distinct()


def cohort_elapsed_detail(t: RetailTables) -> DataFrame:
    """The same cohorts from orders that have lines, products and a customer."""
    return cohort_elapsed_of(orders_with_lines(t), "customer_id", "order_created_at")


def cohort_days(t: RetailTables) -> DataFrame:
    """First-order month cohorts x calendar-day difference / 30, from all orders."""
    return cohort_days_of(t.shop_orders, "customer_id", "created_at")


def cohort_days_totals(t: RetailTables) -> DataFrame:
    return cohort_days_of(P.order_totals_exact(t), "customer_id", "order_created_at")


RETENTION_DAYS = (30, 60, 90)


def cohort_windows(t: RetailTables) -> DataFrame:
    """Customers active 1-30, 1-60 and 1-90 days after their cohort month start.

    The windows nest, so one minimum of days per customer answers all three.
    """
    rows = with_first_order(orders_with_lines(t), "customer_id", "order_created_at")
    rows = rows.withColumn("cohort_month", month_start(F.col("_first")))
    kept = rows.where(F.col("order_created_at") >= F.col("cohort_month") + F.expr("INTERVAL 1 DAY"))
    days = F.datediff(utc_date(F.col("order_created_at")), utc_date(F.col("cohort_month")))
    per_customer = (kept.groupBy("cohort_month", "customer_id")
                    .agg(F.min(days).alias("_days")))
    aggs = [F.count(F.lit(1)).alias("cohort_size")]
    aggs += [F.count(F.when(F.col("_days").between(1, n), 1)).alias(f"retained_{n}d")
             for n in RETENTION_DAYS]
    out = per_customer.groupBy("cohort_month").agg(*aggs)
    rates = [rounded_ratio(F.col(f"retained_{n}d") * 1000, F.col("cohort_size"), 10)
             .alias(f"retention_rate_{n}d_pct") for n in RETENTION_DAYS]
    return out.select("cohort_month", "cohort_size",
                      *[f"retained_{n}d" for n in RETENTION_DAYS], *rates)


def sales_by_dim_named_days(t: RetailTables, as_of: str = P.DEFAULT_AS_OF, days: int = 90) -> DataFrame:
    """Trailing-window sales by category, tier and ISO weekday with its English name."""
    rows = P.order_detail_exact(t).where(P.trailing_window("order_created_at", as_of, days))
    ts = F.col("order_created_at")
    return (rows.groupBy("category", "customer_tier", iso_weekday(ts).alias("day_of_week"),
                         F.date_format(ts, "EEEE").alias("day_name"))
            .agg(F.count_distinct("order_id").alias("order_count"),
                 F.sum("quantity").cast("bigint").alias("units_sold"),
                 F.sum("_subtotal").alias("_revenue"),
                 F.count(F.lit(1)).alias("_lines"))
            .select("category", "customer_tier", "day_of_week", "day_name", "order_count",
                    "units_sold", from_cents(F.col("_revenue")).alias("revenue"),
                    rounded_ratio(F.col("_revenue"), F.col("_lines"), 100).alias("avg_line_item_value")))


def top_customers(t: RetailTables, k: int = 10) -> DataFrame:
    """The ``k`` customers with the greatest lifetime spend over all order lines."""
    per_customer = (P.order_detail_exact(t).groupBy("customer_id")
                    .agg(F.max("customer_email").alias("customer_email"),
                         F.max("customer_tier").alias("customer_tier"),
                         F.count_distinct("order_id").alias("total_orders"),
                         F.sum("quantity").cast("bigint").alias("total_units"),
                         F.sum("_subtotal").alias("_spend"),
                         F.count(F.lit(1)).alias("_lines"),
                         F.min("order_created_at").alias("first_order_at"),
                         F.max("order_created_at").alias("last_order_at")))
    out = per_customer.select(
        "customer_id", "customer_email", "customer_tier", "total_orders", "total_units",
        from_cents(F.col("_spend")).alias("lifetime_spend"),
        rounded_ratio(F.col("_spend"), F.col("_lines"), 100).alias("avg_line_item_value"),
        rounded_ratio(F.col("_spend"), F.col("total_orders"), 100).alias("avg_order_value"),
        "first_order_at", "last_order_at")
    return out.orderBy(F.col("lifetime_spend").desc(), F.col("customer_id").asc()).limit(k)


def category_30d(t: RetailTables, as_of: str = P.DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """Sales per category over the trailing window, revenue descending."""
    rows = P.order_detail_exact(t).where(P.trailing_window("order_created_at", as_of, days))
    out = (rows.groupBy("category")
           .agg(F.count_distinct("order_id").alias("order_count"),
                F.sum("quantity").cast("bigint").alias("units_sold"),
                F.sum("_subtotal").alias("_revenue"),
                F.sum("_unit_price").alias("_prices"),
                F.count(F.lit(1)).alias("_lines")))
    out = out.select("category", "order_count", "units_sold",
                     from_cents(F.col("_revenue")).alias("revenue"),
                     rounded_ratio(F.col("_prices"), F.col("_lines"), 100).alias("avg_unit_price"),
                     rounded_ratio(F.col("_revenue"), F.col("order_count"), 100).alias("avg_order_value"))
    return out.orderBy(F.col("revenue").desc(), F.col("category").asc())


LOW_STOCK_LIMIT = 10
CRITICAL_STOCK = 5


def low_stock(t: RetailTables) -> DataFrame:
    """Stock positions below ten units with value and status, stockouts first."""
    pos = P.inventory_position(t).where(F.col("quantity") < LOW_STOCK_LIMIT)
    # Value from the exact price: quantity * price has two decimals.
    prices = t.products.select(F.col("id").alias("product_id"), cents(F.col("price")).alias("_price"))
    pos = pos.join(lookup_side(prices, rows_at_most=t.row_bound("products")), "product_id")
    status = (F.when(F.col("quantity") == 0, "OUT_OF_STOCK")
              .when(F.col("quantity") <= CRITICAL_STOCK, "CRITICAL").otherwise("LOW"))
    out = pos.select("category", "product_id", "sku", "product_name", "warehouse_id", "quantity",
                     "price", from_cents(F.col("quantity").cast("long") * F.col("_price")).alias("inventory_value"),
                     "updated_at", status.alias("stock_status"))
    return out.orderBy("category", "quantity", "product_id", "warehouse_id")


def histogram_base(t: RetailTables, as_of: str = P.DEFAULT_AS_OF, days: int = 90) -> DataFrame:
    """Order-total histogram of the trailing window from base orders and lines."""
    orders = (t.shop_orders.where(P.trailing_window("created_at", as_of, days))
              .select(F.col("id").alias("order_id")))
    per_order = (t.order_items.join(orders, "order_id")
                 .groupBy("order_id")
                 .agg(F.sum(P.line_cents()).alias("_total")))
    return P.histogram_of_totals(per_order, "_total")


def _detail_totals(t: RetailTables, as_of: str, days: int, strict: bool) -> DataFrame:
    rows = P.order_detail_exact(t).where(P.trailing_window("order_created_at", as_of, days, strict))
    return rows.groupBy("order_id").agg(F.sum("_subtotal").alias("_total"))


def histogram_detail(t: RetailTables, as_of: str = P.DEFAULT_AS_OF, days: int = 90) -> DataFrame:
    """Order-total histogram over order detail created strictly after the window start."""
    return P.histogram_of_totals(_detail_totals(t, as_of, days, strict=True), "_total")


def histogram_totals(t: RetailTables, as_of: str = P.DEFAULT_AS_OF, days: int = 90) -> DataFrame:
    rows = P.order_totals_exact(t).where(P.trailing_window("order_created_at", as_of, days))
    return P.histogram_of_totals(rows, "_order_total")


def histogram_report(t: RetailTables, as_of: str = P.DEFAULT_AS_OF, days: int = 90) -> DataFrame:
    """Analyst histogram with bucket start and end labels and revenue in cents."""
    totals = _detail_totals(t, as_of, days, strict=False)
    start = bucket_of_cents(F.col("_total"))
    out = (totals.groupBy(start.alias("bucket_start"))
           .agg(F.count(F.lit(1)).alias("order_count"), F.sum("_total").alias("_revenue")))
    return (out.select("bucket_start", (F.col("bucket_start") + F.lit(49.99)).alias("bucket_end"),
                       "order_count", from_cents(F.col("_revenue")).alias("bucket_revenue"))
            .orderBy("bucket_start"))


def line_histogram(t: RetailTables) -> DataFrame:
    """Histogram of single line subtotals, all lines, no time window."""
    rows = P.order_detail_exact(t)
    return (rows.groupBy(bucket_of_cents(F.col("_subtotal")).alias("bucket_start"))
            .agg(F.count(F.lit(1)).alias("line_count"),
                 from_cents(F.sum("_subtotal")).alias("bucket_revenue")))


def benchmark_params(t: RetailTables) -> DataFrame:
    """The keys that parameterize the lookup queries, as one row.

    Four single-row aggregates are stacked and folded into one row by one more
    aggregate, so no join is needed.
    """
    per_customer = t.shop_orders.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"))
    busiest = per_customer.agg(F.max_by("customer_id", F.struct(F.col("n"), -F.col("customer_id")))
                               .alias("busiest_customer_id"))
    first_order = t.shop_orders.agg(F.min("id").alias("first_order_id"))
    first_sku = t.products.agg(F.min_by("sku", "id").alias("first_sku"))
    per_warehouse = t.inventory.groupBy("warehouse_id").agg(F.count(F.lit(1)).alias("n"))
    top_wh = (per_warehouse.orderBy(F.col("n").desc(), F.col("warehouse_id").asc()).limit(1)
              .select(F.col("warehouse_id").alias("top_warehouse_id")))
    cols = {"busiest_customer_id": "bigint", "first_order_id": "bigint",
            "first_sku": "string", "top_warehouse_id": "string"}

    def widen(df: DataFrame) -> DataFrame:
        return df.select(*[(F.col(c) if c in df.columns else F.lit(None)).cast(t_).alias(c)
                           for c, t_ in cols.items()])

    stacked = widen(busiest).unionByName(widen(first_order)).unionByName(widen(first_sku)) \
        .unionByName(widen(top_wh))
    return stacked.agg(*[F.max(c).alias(c) for c in cols])


def table_counts(t: RetailTables) -> DataFrame:
    def count_of(df: DataFrame, name: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count")
    return (count_of(t.shop_orders, "orders").unionByName(count_of(t.order_items, "items"))
            .unionByName(count_of(t.customers, "customers")))


def most_sold_product(t: RetailTables) -> int | None:
    """Product with the most order lines, ties to the smaller id (a scalar lookup key)."""
    per_product = t.order_items.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    row = per_product.orderBy(F.col("n").desc(), F.col("product_id").asc()).select("product_id").first()
    return None if row is None else row[0]


def recent_product_lines(t: RetailTables, product_id: int | None = None, k: int = 5) -> DataFrame:
    """The ``k`` most recent order lines of one product with its current price."""
    if product_id is None:
        product_id = most_sold_product(t)
    rows = P.order_detail(t).where(F.col("product_id") == F.lit(product_id))
    return (rows.orderBy(F.col("order_created_at").desc(), F.col("order_id").desc(),
                         F.col("line_item_id").desc()).limit(k)
            .select("line_item_id", "order_id", "product_name", "current_price", "quantity",
                    "order_created_at"))


def sold_products(t: RetailTables, k: int = 50) -> DataFrame:
    """The ``k`` smallest product ids that appear in order detail."""
    return (P.order_detail_exact(t).select("product_id").distinct()
            .orderBy("product_id").limit(k))
