"""Incremental maintenance of data products inside the change-log stream.

Each maintainer turns the product's previous version into the next one from the
base tables before (``old``) and after (``new``) a micro-batch and the batch's
decoded changes. Linear aggregates move by signed deltas; non-linear ones
(distinct counts, ranks) are recomputed only for the keys the batch touches.
The result is written as a new version, so a retried batch recomputes the same
version from the same previous one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailflow.functions import sunday_weekday
from retailflow.operators.changes import keyed_upserts
from retailflow.operators.ranking import global_rank
from retailflow.plans import products as P
from retailflow.sources.tables import RetailTables


def _union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _ids(df: DataFrame, col: str) -> DataFrame:
    """Non-null values of ``col`` as a one-column key set named ``_k``."""
    return df.select(F.col(col).alias("_k")).where(F.col("_k").isNotNull())


def _having(df: DataFrame, col: str, keys: DataFrame) -> DataFrame:
    """Rows of ``df`` whose ``col`` is in the key set ``keys`` (column ``_k``)."""
    return df.join(keys, F.col(col) == F.col("_k"), "left_semi")


def _lacking(df: DataFrame, col: str, keys: DataFrame) -> DataFrame:
    return df.join(keys, F.col(col) == F.col("_k"), "left_anti")


def touched_orders(old: RetailTables, changes: dict[str, DataFrame]) -> DataFrame:
    """Orders whose own row, lines or customer changed in the batch."""
    items = changes["order_items"]
    line_orders = _ids(items, "order_id").unionByName(
        _ids(items.where(F.col("_before").isNotNull()), "_before.order_id"))
    order_rows = _ids(changes["shop_orders"], "id")
    customers = _ids(changes["customers"], "id")
    by_customer = _ids(_having(old.shop_orders, "customer_id", customers), "id")
    return _union_all([line_orders, order_rows, by_customer]).distinct()


def touched_lines(old: RetailTables, new: RetailTables, changes: dict[str, DataFrame]) -> DataFrame:
    """Line ids whose order-detail row may differ between ``old`` and ``new``."""
    orders = touched_orders(old, changes)
    products = _ids(changes["products"], "id").distinct()
    parts = [_ids(changes["order_items"], "id")]
    for t in (old, new):
        parts.append(_ids(_having(t.order_items, "order_id", orders), "id"))
        parts.append(_ids(_having(t.order_items, "product_id", products), "id"))
    return _union_all(parts).distinct()


class SalesByDim:
    """sales_by_dim by signed deltas over a table of exact per-group partial sums."""

    name = "sales_by_dim"
    GROUP = ["category", "customer_tier", "day_of_week"]

    def _partials(self, t: RetailTables, lines: DataFrame | None = None, sign: int = 1) -> DataFrame:
        detail = P.order_detail_exact(t)
        if lines is not None:
            detail = _having(detail, "line_item_id", lines)
        return (detail.groupBy("category", "customer_tier",
                               sunday_weekday(F.col("order_created_at")).alias("day_of_week"))
                .agg((F.sum("_subtotal") * sign).alias("revenue_cents"),
                     (F.count(F.lit(1)) * sign).alias("line_item_count")))

    def initial(self, t: RetailTables) -> DataFrame:
        return self._partials(t)

    def update(self, previous: DataFrame, old: RetailTables, new: RetailTables,
               changes: dict[str, DataFrame]) -> DataFrame:
        lines = touched_lines(old, new, changes)
        delta = self._partials(new, lines, 1).unionByName(self._partials(old, lines, -1))
        merged = (previous.unionByName(delta).groupBy(*self.GROUP)
                  .agg(F.sum("revenue_cents").alias("revenue_cents"),
                       F.sum("line_item_count").alias("line_item_count")))
        # Groups left with no lines are deleted.
        return merged.where(F.col("line_item_count") != 0)

    @staticmethod
    def finish(partials: DataFrame) -> DataFrame:
        return partials.select("category", "customer_tier", "day_of_week",
                               (F.col("revenue_cents").cast("double") / 100.0).alias("revenue"),
                               F.col("line_item_count").cast("bigint").alias("line_item_count"))


PROFILE_COLUMNS = ["customer_id", "lifetime_order_count", "lifetime_spend", "computed_tier",
                   "avg_order_value", "distinct_categories_purchased", "last_order_date"]


class CustomerProfile:
    """customer_profile by recomputing only touched customers, then re-ranking all."""

    name = "customer_profile"

    def initial(self, t: RetailTables) -> DataFrame:
        return P.customer_profile(t).select(*PROFILE_COLUMNS, "spend_rank")

    def update(self, previous: DataFrame, old: RetailTables, new: RetailTables,
               changes: dict[str, DataFrame]) -> DataFrame:
        orders = touched_orders(old, changes)
        products = _ids(changes["products"], "id").distinct()
        parts = [_ids(changes["customers"], "id")]
        for t in (old, new):
            parts.append(_ids(_having(t.shop_orders, "id", orders), "customer_id"))
            bought = _ids(_having(t.order_items, "product_id", products), "order_id")
            parts.append(_ids(_having(t.shop_orders, "id", bought), "customer_id"))
        touched = _union_all(parts).distinct()
        narrowed = new.with_tables(customers=_having(new.customers, "id", touched),
                                   shop_orders=_having(new.shop_orders, "customer_id", touched))
        fresh = P.customer_profile_unranked(narrowed).select(*PROFILE_COLUMNS)
        kept = _lacking(previous.select(*PROFILE_COLUMNS), "customer_id", touched)
        current = kept.unionByName(fresh)
        # Spend came from exact cents, so the double converts back exactly.
        spend = F.round(F.col("lifetime_spend") * 100).cast("long")
        ranked = global_rank(current.withColumn("_spend", spend), "_spend", "spend_rank")
        return ranked.drop("_spend")


STAT_COLUMNS = ["product_id", "category", "total_units_sold", "total_revenue", "buyer_count",
                "repeat_buyer_count", "repeat_buyer_rate"]


class ProductPerformance:
    """product_performance recomputing touched products and ranks of touched categories."""

    name = "product_performance"

    def initial(self, t: RetailTables) -> DataFrame:
        return P.product_performance(t).select(*STAT_COLUMNS, "category_sales_rank")

    def update(self, previous: DataFrame, old: RetailTables, new: RetailTables,
               changes: dict[str, DataFrame]) -> DataFrame:
        items = changes["order_items"]
        orders = _ids(changes["shop_orders"], "id").distinct()
        parts = [_ids(changes["products"], "id"), _ids(items, "product_id"),
                 _ids(items.where(F.col("_before").isNotNull()), "_before.product_id")]
        for t in (old, new):
            parts.append(_ids(_having(t.order_items, "order_id", orders), "product_id"))
        touched = _union_all(parts).distinct()
        narrowed = new.with_tables(products=_having(new.products, "id", touched),
                                   order_items=_having(new.order_items, "product_id", touched))
        fresh = P.product_performance(narrowed).select(*STAT_COLUMNS)
        kept = _lacking(previous.select(*STAT_COLUMNS), "product_id", touched)
        # Keep only products that still exist.
        kept = _having(kept, "product_id", _ids(new.products, "id"))
        current = kept.unionByName(fresh)
        categories = _union_all([_having(previous, "product_id", touched).select(F.col("category").alias("_c")),
                                 fresh.select(F.col("category").alias("_c"))]).distinct()
        in_touched = F.col("category").eqNullSafe(F.col("_c"))
        rerank = current.join(categories, in_touched, "left_semi")
        unchanged = _ids(current.join(categories, in_touched, "left_anti"), "product_id")
        stable = _having(previous, "product_id", unchanged)
        return stable.select(*STAT_COLUMNS, "category_sales_rank").unionByName(
            P.rank_in_category(rerank).select(*STAT_COLUMNS, "category_sales_rank"))


POSITION_COLUMNS = ["product_id", "warehouse_id", "quantity", "updated_at", "total_units_sold",
                    "stock_to_sales_ratio"]


class InventoryPosition:
    """inventory_position upserting touched stock rows and products with new sales."""

    name = "inventory_position"

    def initial(self, t: RetailTables) -> DataFrame:
        return P.inventory_position(t).select(*POSITION_COLUMNS)

    def update(self, previous: DataFrame, old: RetailTables, new: RetailTables,
               changes: dict[str, DataFrame]) -> DataFrame:
        items = changes["order_items"]
        parts = [_ids(changes["products"], "id"), _ids(changes["inventory"], "product_id"),
                 _ids(items, "product_id"), _ids(items.where(F.col("_before").isNotNull()), "_before.product_id")]
        touched = _union_all(parts).distinct()
        narrowed = new.with_tables(products=_having(new.products, "id", touched),
                                   inventory=_having(new.inventory, "product_id", touched),
                                   order_items=_having(new.order_items, "product_id", touched))
        fresh = P.inventory_position(narrowed).select(*POSITION_COLUMNS)
        kept = _lacking(previous, "product_id", touched)
        return kept.unionByName(fresh)

    @staticmethod
    def upserts(previous: DataFrame, current: DataFrame) -> DataFrame:
        """Keyed upserts and deletes for the stock positions a batch changed."""
        return keyed_upserts(previous, current, ["product_id", "warehouse_id"])





class SpendPartials:
    """Net spend change per customer and commit day from the order-line changes of
    each micro-batch, merged into a table of mergeable partial sums (cents).

    A change whose log position was received by an earlier batch (a redelivery)
    is skipped, so partials never overcount; a retried batch recomputes its
    version from the same previous one. A line whose order has not been seen yet
    stays pending under its order id until a later batch names the order's
    customer. Lifetime spend = snapshot spend + the sum of the partials (see
    ``retailflow.plans.current.customer_spend_merged``).
    """

    name = "customer_spend_partials"
    store = None
    version = 0

    def initial(self, t: RetailTables) -> DataFrame:
        return t.customers.sparkSession.createDataFrame(
            [], "customer_id bigint, commit_day date, delta_cents bigint, changes bigint, "
                "pending_order bigint")

    def update(self, previous: DataFrame, old: RetailTables, new: RetailTables,
               changes: dict[str, DataFrame]) -> DataFrame:
        from retailflow.plans.current import line_effects, order_owner
        store, version = self.store, self.version
        batch = store.received(after=version - 1, upto=version)
        earlier = store.received(upto=version - 1).select("seq").distinct()
        fresh = batch.join(earlier, "seq", "left_anti")
        effects = (line_effects(fresh).dropDuplicates(["seq"])
                   .groupBy("order_id", F.to_date("commit_ts").alias("commit_day"))
                   .agg(F.sum("_effect").alias("delta_cents"), F.count(F.lit(1)).alias("changes")))
        waiting = (previous.where(F.col("pending_order").isNotNull())
                   .select(F.col("pending_order").alias("order_id"), "commit_day", "delta_cents", "changes"))
        owners = order_owner(store.snapshot, store.received(upto=version))
        placed = effects.unionByName(waiting).join(owners, "order_id", "left")
        resolved = placed.where(F.col("customer_id").isNotNull()).select(
            "customer_id", "commit_day", "delta_cents", "changes", F.lit(None).cast("bigint").alias("pending_order"))
        pending = placed.where(F.col("customer_id").isNull()).select(
            "customer_id", "commit_day", "delta_cents", "changes", F.col("order_id").alias("pending_order"))
        merged = (previous.where(F.col("pending_order").isNull()).unionByName(resolved)
                  .groupBy("customer_id", "commit_day")
                  .agg(F.sum("delta_cents").alias("delta_cents"), F.sum("changes").alias("changes"))
                  .withColumn("pending_order", F.lit(None).cast("bigint")))
        return merged.unionByName(pending)

    @staticmethod
    def finish(partials: DataFrame) -> DataFrame:
        return partials.where(F.col("pending_order").isNull()).select(
            "customer_id", "commit_day", (F.col("delta_cents").cast("double") / 100.0).alias("spend_delta"),
            F.col("changes").cast("bigint").alias("changes"))


ALL = {m.name: m for m in (SalesByDim(), CustomerProfile(), ProductPerformance(), InventoryPosition(),
                           SpendPartials())}
