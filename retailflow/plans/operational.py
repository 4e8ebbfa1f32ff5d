"""Operational lookups, each parameterized by one key (a SKU or a customer id).

The key is a literal in the plan, so the filter reaches the parquet scan (and,
on the clustered copies written by ``retailflow.sinks.layouts``, skips row
groups). Where a rank over all rows is needed the rank is computed first and
the key filter applied after it. Each lookup has several forms that return the
same rows from different tables, mirroring the serving paths: a maintained
product, the base tables, small keyed lookup tables, and a flat deduplicated
line table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailflow.functions import cents, computed_tier, from_cents
from retailflow.operators.joins import among, lookup_side
from retailflow.plans import products as P
from retailflow.sources.tables import RetailTables

STOCK_COLUMNS = ["warehouse_id", "quantity", "product_name", "category", "price", "cost",
                 "total_units_sold", "stock_to_sales_ratio"]
DETAIL_COLUMNS = ["line_item_id", "order_id", "customer_id", "status", "order_created_at",
                  "order_updated_at", "product_id", "quantity", "unit_price", "subtotal", "sku",
                  "product_name", "category", "current_price", "customer_email", "customer_tier"]
PROFILE_COLUMNS = ["computed_tier", "avg_order_value", "distinct_categories_purchased",
                   "last_order_date", "spend_rank"]
PRODUCT_STAT_COLUMNS = ["sku", "category", "total_units_sold", "total_revenue", "buyer_count",
                        "repeat_buyer_count", "repeat_buyer_rate", "category_sales_rank"]


def first_sku(t: RetailTables) -> str | None:
    """SKU of the product with the lowest id (the default lookup key)."""
    row = t.products.agg(F.min_by("sku", "id")).first()
    return None if row is None else row[0]


def busiest_customer(t: RetailTables) -> int | None:
    """Customer with the most orders, ties to the lowest id (the default lookup key)."""
    per_customer = t.shop_orders.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"))
    row = per_customer.agg(F.max_by("customer_id", F.struct(F.col("n"), -F.col("customer_id")))).first()
    return None if row is None else row[0]


def _stock_finish(stock: DataFrame, units_col: str) -> DataFrame:
    sold = F.coalesce(F.col(units_col), F.lit(0))
    return stock.select(
        "warehouse_id", "quantity", "product_name", "category",
        from_cents(F.col("_price")).alias("price"), from_cents(F.col("_cost")).alias("cost"),
        sold.cast("double").alias("total_units_sold"),
        F.when(sold > 0, F.col("quantity") / sold).alias("stock_to_sales_ratio"))


def inventory_lookup(t: RetailTables, sku: str | None = None) -> DataFrame:
    """Stock per warehouse for one SKU, read from the inventory_position product."""
    sku = first_sku(t) if sku is None else sku
    return P.inventory_position(t).where(F.col("sku") == F.lit(sku)).select(*STOCK_COLUMNS)


def inventory_lookup_base(t: RetailTables, sku: str | None = None) -> DataFrame:
    """The same lookup from base tables; lines are cut to the SKU's product before summing."""
    sku = first_sku(t) if sku is None else sku
    product = (t.products.where(F.col("sku") == F.lit(sku))
               .select(F.col("id").alias("product_id"), F.col("name").alias("product_name"),
                       "category", cents(F.col("price")).alias("_price"), cents(F.col("cost")).alias("_cost")))
    product = lookup_side(product)
    units = (t.order_items.join(product.select("product_id"), "product_id", "left_semi")
             .groupBy("product_id").agg(F.sum("quantity").alias("_units")))
    stock = t.inventory.join(product, "product_id").join(units, "product_id", "left")
    return _stock_finish(stock, "_units")


def inventory_lookup_dict(t: RetailTables, sku: str | None = None) -> DataFrame:
    """The same lookup through two keyed lookup tables with defaults for misses:
    SKU to product attributes, product to units sold."""
    sku = first_sku(t) if sku is None else sku
    by_sku = lookup_side(t.products.select("sku", F.col("id").alias("product_id"),
                                           F.col("name").alias("product_name"), "category",
                                           cents(F.col("price")).alias("_price"),
                                           cents(F.col("cost")).alias("_cost")),
                         rows_at_most=t.row_bound("products"))
    units_by_product = lookup_side(P.units_sold_by_product(t.order_items))
    product = by_sku.where(F.col("sku") == F.lit(sku)).drop("sku")
    stock = (t.inventory.join(product, "product_id")
             .join(units_by_product, "product_id", "left"))
    return _stock_finish(stock, "_units")


def of_customer(t: RetailTables, customer_id: int) -> RetailTables:
    """The tables cut to one customer's orders. Their lines are picked where they lie,
    so the table of all lines does not travel."""
    orders = t.shop_orders.where(F.col("customer_id") == F.lit(customer_id))
    return t.with_tables(shop_orders=orders, order_items=among(t.order_items, orders, {"order_id": "id"}),
                         customers=t.customers.where(F.col("id") == F.lit(customer_id)))


def point_rank(spend: DataFrame, customer_id: int, value: str = "_spend", own: DataFrame | None = None) -> DataFrame:
    """RANK of one customer by ``value`` descending among all rows of ``spend``,
    as a one-row DataFrame (customer_id, spend_rank).

    rank = 1 + number of rows with a greater value, so one lookup needs one
    filtered read for the customer's value and one counting aggregate, not a
    rank over the whole table. No row when the customer is absent. ``own``: the
    customer's row of ``spend``, where less than the whole table gives it.
    """
    row = (spend if own is None else own).where(F.col("customer_id") == F.lit(customer_id)).select(value).first()
    if row is None:
        return spend.sparkSession.createDataFrame([], "customer_id bigint, spend_rank int")
    mine = row[0]
    higher = spend.agg(F.count(F.when(F.col(value) > F.lit(mine), 1)).alias("_higher"))
    return higher.select(F.lit(customer_id).cast("bigint").alias("customer_id"),
                         (F.col("_higher") + 1).cast("int").alias("spend_rank"))


def _newest_first(df: DataFrame) -> DataFrame:
    return df.orderBy(F.col("order_created_at").desc(), F.col("line_item_id").asc())


def customer_orders(t: RetailTables, customer_id: int | None = None) -> DataFrame:
    """Lines of one customer with profile metrics and the rank over all customers."""
    customer_id = busiest_customer(t) if customer_id is None else customer_id
    detail = P.order_detail(t).where(F.col("customer_id") == F.lit(customer_id))
    profiles = P.customer_profile_unranked(t)
    rank = point_rank(profiles, customer_id, "_spend_exact")
    profile = (profiles.where(F.col("customer_id") == F.lit(customer_id))
               .join(rank, "customer_id").select("customer_id", *PROFILE_COLUMNS))
    out = detail.join(profile, "customer_id").select(*DETAIL_COLUMNS, "line_margin", *PROFILE_COLUMNS)
    return _newest_first(out)


def customer_orders_base(t: RetailTables, customer_id: int | None = None) -> DataFrame:
    """Lines of one customer with metrics from base tables; rank over buying customers."""
    customer_id = busiest_customer(t) if customer_id is None else customer_id
    narrowed = of_customer(t, customer_id)
    rank = point_rank(P.customer_spend(t), customer_id, own=P.customer_spend(narrowed))
    exact = P.order_detail_exact(narrowed)
    metrics = (exact.groupBy("customer_id")
               .agg(F.count_distinct("order_id").alias("_orders"),
                    F.sum("_subtotal").alias("_spend"),
                    F.count_distinct("category").alias("distinct_categories_purchased"),
                    F.max("order_created_at").alias("last_order_date"))
               .select("customer_id", computed_tier(F.col("_spend")).alias("computed_tier"),
                       (from_cents(F.col("_spend")) / F.col("_orders")).alias("avg_order_value"),
                       "distinct_categories_purchased", "last_order_date"))
    detail = P.finish_order_detail(exact)
    out = (detail.join(metrics, "customer_id").join(rank, "customer_id")
           .select(*DETAIL_COLUMNS, "line_margin", *PROFILE_COLUMNS))
    return _newest_first(out)


def customer_orders_flat(t: RetailTables, customer_id: int | None = None) -> DataFrame:
    """Lines of one customer from the flat line table, ranked by spend over that table."""
    customer_id = busiest_customer(t) if customer_id is None else customer_id
    flat = P.order_detail_exact(t)
    spend = flat.groupBy("customer_id").agg(F.sum("_subtotal").alias("_spend"))
    rank = point_rank(spend, customer_id)
    detail = P.finish_order_detail(flat.where(F.col("customer_id") == F.lit(customer_id)))
    out = detail.join(rank, "customer_id").select(*DETAIL_COLUMNS, "line_margin", "spend_rank")
    return _newest_first(out)


def customer_orders_prefiltered(t: RetailTables, customer_id: int | None = None,
                                ranks: DataFrame | None = None) -> DataFrame:
    """Lines of one customer: lines cut to the customer's orders by a semi-join
    before any other join; rank read from a precomputed customer_rank table
    (left join, so a customer missing there has a null rank)."""
    customer_id = busiest_customer(t) if customer_id is None else customer_id
    narrowed = of_customer(t, customer_id)
    if ranks is None:
        # Without a served rank table, the rank of one customer is computed directly.
        ranks = point_rank(P.customer_spend(t), customer_id, own=P.customer_spend(narrowed))
    detail = P.order_detail(narrowed)
    rank = ranks.where(F.col("customer_id") == F.lit(customer_id)).select("customer_id", "spend_rank")
    out = detail.join(rank, "customer_id", "left").select(*DETAIL_COLUMNS, "spend_rank")
    return _newest_first(out)


def product_lookup(t: RetailTables, sku: str | None = None) -> DataFrame:
    """Sales statistics and in-category rank of one SKU from product_performance."""
    sku = first_sku(t) if sku is None else sku
    return (P.product_performance(t).where(F.col("sku") == F.lit(sku))
            .select(*PRODUCT_STAT_COLUMNS))


def product_lookup_base(t: RetailTables, sku: str | None = None) -> DataFrame:
    """The same statistics from base tables, reading only the lines of products
    in the SKU's category (the rank needs nothing else)."""
    sku = first_sku(t) if sku is None else sku
    categories = t.products.where(F.col("sku") == F.lit(sku)).select("category").distinct()
    bound = t.row_bound("products")
    peers = t.products.join(lookup_side(categories, rows_at_most=bound), "category", "left_semi")
    peer_ids = lookup_side(peers.select(F.col("id").alias("product_id")), rows_at_most=bound)
    items = t.order_items.join(peer_ids, "product_id", "left_semi")
    narrowed = t.with_tables(products=peers, order_items=items)
    return (P.product_performance(narrowed).where(F.col("sku") == F.lit(sku))
            .select(*PRODUCT_STAT_COLUMNS))


def product_lookup_flat(t: RetailTables, sku: str | None = None) -> DataFrame:
    """Statistics of one SKU from the flat line table; only sold products are ranked."""
    sku = first_sku(t) if sku is None else sku
    flat = P.order_detail_exact(t).select("sku", "category", "order_id", "customer_id",
                                          "quantity", "_subtotal")
    sold = flat.groupBy("sku", "category").agg(F.sum("quantity").cast("double").alias("total_units_sold"),
                                               F.sum("_subtotal").alias("_revenue"))
    ranked = P.rank_in_category(sold).where(F.col("sku") == F.lit(sku))
    # All rows take part in the rank; buyers are told apart for this SKU's lines only.
    per_buyer = (flat.where(F.col("sku") == F.lit(sku)).groupBy(F.col("category").alias("_category"), "customer_id")
                 .agg((F.min("order_id") < F.max("order_id")).alias("_again")))
    buyers = (per_buyer.groupBy("_category")
              .agg(F.count("customer_id").alias("_buyers"),
                   F.count(F.when(F.col("customer_id").isNotNull() & F.col("_again"), 1)).alias("_repeat")))
    stats = ranked.join(buyers, F.col("category").eqNullSafe(F.col("_category")))
    return stats.select(
        "sku", "category", "total_units_sold", from_cents(F.col("_revenue")).alias("total_revenue"),
        F.col("_buyers").cast("bigint").alias("buyer_count"),
        F.col("_repeat").cast("bigint").alias("repeat_buyer_count"),
        F.when(F.col("_buyers") > 0, F.col("_repeat") / F.col("_buyers"))
         .otherwise(F.lit(0.0)).alias("repeat_buyer_rate"), "category_sales_rank")
