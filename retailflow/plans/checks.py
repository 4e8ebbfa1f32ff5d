"""Data checks over the snapshot tables and the data products.

Every check is an aggregate that returns one row (check_name, passed, measured
or violations); nothing is collected to the driver. Checks of one job are
stacked with ``unionByName`` into a single result.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailflow.operators.joins import lookup_side
from retailflow.plans import products as P
from retailflow.sources.tables import RetailTables


def _stack(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _row(df: DataFrame, name: str, measured: Column, passed: Column) -> DataFrame:
    """One check row from a single-row aggregate ``df``."""
    return df.select(F.lit(name).alias("check_name"), F.coalesce(passed, F.lit(False)).alias("passed"),
                     measured.cast("double").alias("measured"))


def repeated_key_values(df: DataFrame, keys: list[str]) -> DataFrame:
    """Single row ``n``: how many key values occur more than once."""
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_c"))
    return per_key.agg(F.count(F.when(F.col("_c") > 1, 1)).alias("n"))


SERVED_KEYS = {
    "order_detail": ["line_item_id"],
    "order_summary": ["order_id"],
    "inventory_position": ["product_id", "warehouse_id"],
    "sales_by_dim": ["category", "customer_tier", "day_of_week"],
    "revenue_histogram": ["bucket"],
}


def served_products(t: RetailTables) -> dict[str, DataFrame]:
    return {
        "order_detail": P.order_detail(t),
        "order_summary": P.order_summary(t),
        "inventory_position": P.inventory_position(t),
        "sales_by_dim": P.sales_by_dim(t),
        "revenue_histogram": P.revenue_histogram(t),
    }


def check_product_keys_unique(t: RetailTables, served: dict[str, DataFrame] | None = None) -> DataFrame:
    served = served or served_products(t)
    rows = []
    for name, keys in SERVED_KEYS.items():
        counted = repeated_key_values(served[name], keys)
        rows.append(_row(counted, f"unique_{name}", F.col("n"), F.col("n") == 0))
    return _stack(rows)


def check_sales_reconcile(t: RetailTables) -> DataFrame:
    exact = P.order_detail_exact(t)
    a = P.sales_by_dim(t).agg(F.sum("revenue").alias("a"))
    b = exact.agg(F.sum(F.col("_subtotal").cast("double") / 100.0).alias("b"))
    both = _stack([a.select(F.col("a"), F.lit(None).cast("double").alias("b")),
                   b.select(F.lit(None).cast("double").alias("a"), F.col("b"))]).agg(
        F.max("a").alias("a"), F.max("b").alias("b"))
    measured = F.when(F.col("b") != 0, F.abs(F.col("a") - F.col("b")) / F.col("b"))
    passed = (F.col("b") > 0) & (F.col("a") > 0) & (measured < 0.01)
    return _row(both, "sales_by_dim_vs_order_detail", measured, passed)


def check_histogram_subset(t: RetailTables, as_of: str = P.DEFAULT_AS_OF) -> DataFrame:
    h = P.revenue_histogram(t, as_of).agg(F.sum("total_revenue").alias("h"))
    s = P.order_summary(t).agg(F.sum("order_total").alias("s"))
    both = _stack([h.select("h", F.lit(None).cast("double").alias("s")),
                   s.select(F.lit(None).cast("double").alias("h"), "s")]).agg(
        F.max("h").alias("h"), F.max("s").alias("s"))
    measured = F.when(F.col("s") != 0, F.col("h") / F.col("s"))
    passed = (F.col("s") > 0) & (F.col("h") > 0) & (F.col("h") <= F.col("s") * 1.001)
    return _row(both, "histogram_within_total", measured, passed)


def check_value_ranges(t: RetailTables, as_of: str = P.DEFAULT_AS_OF) -> DataFrame:
    dims = P.sales_by_dim(t)
    hist = P.revenue_histogram(t, as_of)
    off_grid = F.abs(F.col("bucket") - F.round(F.col("bucket") / 50) * 50) > 0.01
    checks = [
        (dims.agg(F.count(F.when(~F.col("day_of_week").between(0, 6), 1)).alias("n")), "dow_in_range"),
        (hist.agg(F.count(F.when((F.col("bucket") < 0) | off_grid, 1)).alias("n")), "bucket_multiple_of_50"),
        (hist.agg(F.count(F.when(F.col("order_count") <= 0, 1)).alias("n")), "bucket_count_positive"),
    ]
    return _stack([_row(df, name, F.col("n"), F.col("n") == 0) for df, name in checks])


MIN_ROWS = {"sales_by_dim_rows": 50, "histogram_buckets": 5, "order_detail_categories": 3}


def check_min_rows(t: RetailTables) -> DataFrame:
    measures = [
        (P.sales_by_dim(t).agg(F.count(F.lit(1)).alias("n")), "sales_by_dim_rows"),
        (P.revenue_histogram(t).agg(F.count(F.lit(1)).alias("n")), "histogram_buckets"),
        (P.order_detail_exact(t).agg(F.count_distinct("category").alias("n")), "order_detail_categories"),
    ]
    return _stack([_row(df, name, F.col("n"), F.col("n") >= MIN_ROWS[name]) for df, name in measures])


# The product categories every complete sales table must contain, exact text.
EXPECTED_CATEGORIES = ["Electronics", "Apparel", "Home", "Sports", "Food"]


def check_category_domain(t: RetailTables) -> DataFrame:
    spark = t.products.sparkSession
    expected = spark.createDataFrame([(c,) for c in EXPECTED_CATEGORIES], "category string")
    present = P.sales_by_dim(t).select("category").distinct()
    missing = expected.join(present, "category", "left_anti").agg(F.count(F.lit(1)).alias("n"))
    return _row(missing, "expected_categories_present", F.col("n"), F.col("n") == 0)


def _mismatches(served: DataFrame, fresh: DataFrame, keys: list[str], text: list[str],
                numbers: list[str]) -> DataFrame:
    """Single row ``n``: keys missing on one side or differing in any value
    (texts exactly, numbers by more than 0.01; two nulls agree)."""
    s = served.select(*keys, F.struct(*text, *numbers).alias("_s"))
    f = fresh.select(*keys, F.struct(*text, *numbers).alias("_f"))
    both = s.join(f, keys, "full_outer")
    differs = F.col("_s").isNull() | F.col("_f").isNull()
    for c in text:
        differs = differs | ~F.col(f"_s.{c}").eqNullSafe(F.col(f"_f.{c}"))
    for c in numbers:
        a, b = F.col(f"_s.{c}").cast("double"), F.col(f"_f.{c}").cast("double")
        one_null = a.isNull() != b.isNull()
        differs = differs | one_null | F.coalesce(F.abs(a - b) > 0.01, F.lit(False))
    return both.agg(F.count(F.when(differs, 1)).alias("n"))


def source_lines(t: RetailTables) -> DataFrame:
    """Order lines with amounts and names straight from the source tables."""
    # Accounts join the orders and products go to every task, so that lines move once, by order.
    owners = t.shop_orders.select(F.col("id").alias("order_id"), F.col("customer_id").alias("_account")).join(
        t.customers.select(F.col("id").alias("_account"), F.col("email").alias("customer_email")), "_account")
    goods = t.products.select(F.col("id").alias("product_id"), F.col("name").alias("product_name"))
    return (t.order_items.join(owners, "order_id").join(lookup_side(goods, rows_at_most=t.row_bound("products")), "product_id")
            .select(F.col("id").alias("line_item_id"), (F.col("quantity") * F.col("unit_price")).alias("subtotal"),
                    "product_name", "customer_email", "order_id", "product_id", "quantity"))


def check_row_match(t: RetailTables, served: dict[str, DataFrame]) -> DataFrame:
    """Served product rows (order_detail, inventory_position, customer_profile)
    against a fresh computation from the source tables."""
    items, orders = t.order_items, t.shop_orders
    detail = _mismatches(served["order_detail"], source_lines(t), ["line_item_id"],
                         ["product_name", "customer_email"], ["subtotal", "order_id", "product_id", "quantity"])
    units = items.groupBy("product_id").agg(F.sum("quantity").alias("_u"))
    fresh_stock = (t.inventory.join(t.products.select(F.col("id").alias("product_id")), "product_id")
                   .join(units, "product_id", "left")
                   .select("product_id", "warehouse_id",
                           F.coalesce(F.col("_u"), F.lit(0)).alias("total_units_sold"),
                           F.when(F.col("_u") > 0, F.col("quantity") / F.col("_u")).alias("stock_to_sales_ratio")))
    stock = _mismatches(served["inventory_position"], fresh_stock, ["product_id", "warehouse_id"], [],
                        ["total_units_sold", "stock_to_sales_ratio"])
    spend = (items.join(orders.select(F.col("id").alias("order_id"), "customer_id"), "order_id")
             .groupBy("customer_id").agg(F.sum(F.col("quantity") * F.col("unit_price")).alias("_s")))
    fresh_spend = (t.customers.select(F.col("id").alias("customer_id"))
                   .join(spend, "customer_id", "left")
                   .select("customer_id", F.coalesce(F.col("_s"), F.lit(0)).alias("lifetime_spend")))
    lifetime = _mismatches(served["customer_profile"], fresh_spend, ["customer_id"], [], ["lifetime_spend"])
    return _stack([_row(df, name, F.col("n"), F.col("n") == 0) for df, name in
                   [(detail, "order_detail"), (stock, "inventory_position"), (lifetime, "lifetime_spend")]])


def data_quality_suite(t: RetailTables) -> DataFrame:
    """The schema's key, reference and value constraints, one pass/fail row each."""
    def violations_of_unique(df: DataFrame, keys: list[str]) -> DataFrame:
        per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_c"))
        return per_key.agg(F.coalesce(F.sum(F.when(F.col("_c") > 1, F.col("_c"))), F.lit(0)).alias("v"))

    def violations_of_reference(df: DataFrame, col: str, target: DataFrame) -> DataFrame:
        ids = target.select(F.col("id").alias(col)).where(F.col(col).isNotNull()).distinct()
        dangling = df.select(col).join(ids, col, "left_anti")
        return dangling.agg(F.count(F.lit(1)).alias("v"))

    def violations_of_value(df: DataFrame, ok: Column) -> DataFrame:
        return df.agg(F.count(F.when(~F.coalesce(ok, F.lit(False)), 1)).alias("v"))

    checks = [
        ("unique_customer_id", violations_of_unique(t.customers, ["id"])),
        ("unique_product_id", violations_of_unique(t.products, ["id"])),
        ("unique_product_sku", violations_of_unique(t.products, ["sku"])),
        ("unique_order_id", violations_of_unique(t.shop_orders, ["id"])),
        ("unique_item_id", violations_of_unique(t.order_items, ["id"])),
        ("unique_inventory_key", violations_of_unique(t.inventory, ["product_id", "warehouse_id"])),
        ("fk_order_customer", violations_of_reference(t.shop_orders, "customer_id", t.customers)),
        ("fk_item_order", violations_of_reference(t.order_items, "order_id", t.shop_orders)),
        ("fk_item_product", violations_of_reference(t.order_items, "product_id", t.products)),
        ("fk_inventory_product", violations_of_reference(t.inventory, "product_id", t.products)),
        ("item_quantity_positive", violations_of_value(t.order_items, F.col("quantity") > 0)),
        ("inventory_quantity_nonnegative", violations_of_value(t.inventory, F.col("quantity") >= 0)),
    ]
    return _stack([df.select(F.lit(name).alias("check_name"), (F.col("v") == 0).alias("passed"),
                             F.col("v").cast("bigint").alias("violations")) for name, df in checks])


def write_check_results(results: DataFrame, path: str) -> DataFrame:
    """Append check rows with the run id and time to a results table; return
    this run's rows as read back, so the checks are computed only once."""
    run_id = uuid.uuid4().hex
    (results.withColumn("run_id", F.lit(run_id)).withColumn("run_at", F.current_timestamp())
     .write.mode("append").parquet(path))
    written = results.sparkSession.read.parquet(path)
    return written.where(F.col("run_id") == run_id).select(*results.columns)
