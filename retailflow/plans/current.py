"""Current tables rebuilt from the snapshot and the change log, and the jobs that
compare states before and after the log (change feeds, upserts, retractions,
price fan-out, mergeable spend partials).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailflow.functions import cents, epoch_ms_or_zero, from_cents, is_json_object, iso_or_zero, utc_date
from retailflow.operators.changes import apply_changes, change_feed, keyed_upserts, vanished_keys
from retailflow.operators.dedup import latest_by_key
from retailflow.operators.joins import lookup_side
from retailflow.plans import products as P
from retailflow.sources.changes import (distinct_log, image_fields, image_timestamp_texts,
                                        valid_changes, with_parsed_image)
from retailflow.sources.schemas import BASE_TABLES, TABLE_KEYS
from retailflow.sources.tables import RetailTables

LOG_END_AS_OF = "2025-01-15 00:00:00"


def current_table(snapshot: DataFrame, change_log: DataFrame, table: str,
                  keep_deleted: bool = False, rows_at_most: int | None = None) -> DataFrame:
    """One base table with every valid change of the log applied in log order.

    Redelivered copies need no removal first: they are identical and share a log
    position, so folding by position yields the same row either way.
    """
    if rows_at_most is None:  # a count on the scanned column, without decoding images
        rows_at_most = change_log.where(F.col("table_name") == table).count()
    changes = valid_changes(change_log, table, distinct=False)
    return apply_changes(snapshot, changes, TABLE_KEYS[table], keep_deleted, rows_at_most)


def change_counts(change_log: DataFrame) -> dict[str, int]:
    """Log rows per table (at most five rows reach the driver)."""
    rows = change_log.groupBy("table_name").agg(F.count(F.lit(1)).alias("n")).collect()
    return {r["table_name"]: r["n"] for r in rows}


def current_tables(t: RetailTables, change_log: DataFrame) -> RetailTables:
    """All five base tables brought current by the change log.

    Row bounds carry over: a current table holds at most its snapshot rows plus
    one row per change of that table.
    """
    counted = change_counts(change_log)

    def bound(name: str):
        return lambda: t.row_bound(name) + counted.get(name, 0)

    return RetailTables(**{name: current_table(getattr(t, name), change_log, name, rows_at_most=counted.get(name, 0))
                           for name in BASE_TABLES},
                        bounds={name: bound(name) for name in BASE_TABLES})


def unwrap_envelope(change_log: DataFrame) -> DataFrame:
    """Order change records as flat after-image rows; deletes and broken records dropped."""
    log = distinct_log(change_log.where(F.col("table_name") == "shop_orders"))
    log = log.where(F.col("op").isin("c", "u") & F.col("after").isNotNull()
                    & is_json_object(F.col("after")))
    log = with_parsed_image(log, "after", "shop_orders", "_a")
    return log.select("seq", *image_fields("_a", "shop_orders"))


def latest_orders_by_version(change_log: DataFrame) -> DataFrame:
    """One row per order id: greatest updated_at, ties to the greater seq."""
    rows = unwrap_envelope(change_log)
    latest = latest_by_key(rows, "id", ["updated_at", "seq"])
    return latest.select("id", "seq", "customer_id", "status", "created_at", "updated_at")


def current_orders_keep_deleted(t: RetailTables, change_log: DataFrame) -> DataFrame:
    return current_table(t.shop_orders, change_log, "shop_orders", keep_deleted=True)


SUMMARY_COLUMNS = ["order_id", "customer_id", "status", "order_created_at", "order_updated_at",
                   "customer_tier", "order_total", "total_items", "line_item_count"]


def change_feed_order_summary(t: RetailTables, change_log: DataFrame) -> DataFrame:
    """Signed row differences of order_summary between the snapshot and the log's end."""
    old = P.order_summary(t)
    new = P.order_summary(current_tables(t, change_log))
    feed = change_feed(old.select(*SUMMARY_COLUMNS), new.select(*SUMMARY_COLUMNS))
    return feed.select("order_id", "diff", *SUMMARY_COLUMNS[1:])


def serving_upserts(t: RetailTables, change_log: DataFrame) -> DataFrame:
    """Keyed upserts and deletes turning the snapshot's order_summary into the new one."""
    cols = ["order_id", "status", "order_total", "total_items", "line_item_count",
            "customer_id", "order_created_at", "order_updated_at", "customer_tier"]
    old = P.order_summary(t).select(*cols)
    new = P.order_summary(current_tables(t, change_log)).select(*cols)
    return keyed_upserts(old, new, ["order_id"]).select("order_id", "op", *cols[1:])


def histogram_retractions(t: RetailTables, change_log: DataFrame,
                          old_as_of: str = P.DEFAULT_AS_OF, new_as_of: str = LOG_END_AS_OF) -> DataFrame:
    """Histogram buckets that vanish when the window moves to the log's end."""
    old = P.revenue_histogram(t, old_as_of)
    new = P.revenue_histogram(current_tables(t, change_log), new_as_of)
    return vanished_keys(old, new, ["bucket"])


def histogram_states(t: RetailTables, change_log: DataFrame, old_as_of: str = P.DEFAULT_AS_OF,
                     new_as_of: str = LOG_END_AS_OF) -> tuple[DataFrame, DataFrame]:
    """The revenue histogram over the snapshot, and over the current tables at the log's end."""
    return (P.revenue_histogram(t, old_as_of),
            P.revenue_histogram(current_tables(t, change_log), new_as_of))


def sales_by_dim_states(t: RetailTables, change_log: DataFrame,
                        iso: bool = False) -> tuple[DataFrame, DataFrame]:
    """Sales by category, tier and weekday over the snapshot and over the current tables."""
    plan = P.sales_by_dim_iso if iso else P.sales_by_dim
    return plan(t), plan(current_tables(t, change_log))


def order_detail_price_fanout(t: RetailTables, change_log: DataFrame) -> DataFrame:
    """Snapshot lines of products whose price changed, with old and current price
    beside the line's own locked unit_price."""
    now = current_table(t.products, change_log, "products").select(
        F.col("id").alias("product_id"), F.col("price").alias("current_price"))
    before = t.products.select(F.col("id").alias("product_id"), F.col("price").alias("old_price"))
    changed = before.join(now, "product_id").where(~F.col("old_price").eqNullSafe(F.col("current_price")))
    lines = t.order_items.select(F.col("id").alias("line_item_id"), "product_id", "unit_price")
    changed = lookup_side(changed)
    return lines.join(changed, "product_id").select(
        "line_item_id", "product_id", "unit_price", "old_price", "current_price")


def order_owner(t: RetailTables, change_log: DataFrame) -> DataFrame:
    """order_id -> customer_id from the snapshot orders and every valid order image."""
    logged = valid_changes(change_log, "shop_orders").select(
        F.coalesce("id", "_before.id").alias("order_id"),
        F.coalesce("customer_id", "_before.customer_id").alias("customer_id"), F.col("seq").alias("_seq"))
    snap = t.shop_orders.select(F.col("id").alias("order_id"), "customer_id",
                                F.lit(-(2 ** 63)).alias("_seq"))
    owners = snap.unionByName(logged).where(F.col("customer_id").isNotNull())
    return latest_by_key(owners, "order_id", "_seq").select("order_id", "customer_id")


def line_effects(change_log: DataFrame) -> DataFrame:
    """Signed spend effect of each valid order-line change, in cents."""
    items = valid_changes(change_log, "order_items")
    after = F.col("quantity").cast("long") * cents(F.col("unit_price"))
    before = F.col("_before.quantity").cast("long") * cents(F.col("_before.unit_price"))
    zero = F.lit(0).cast("long")
    effect = (F.when(F.col("op") == "c", F.coalesce(after, zero))
              .when(F.col("op") == "d", -F.coalesce(before, zero))
              .otherwise(F.coalesce(after, zero) - F.coalesce(before, zero)))
    order_id = F.coalesce(F.col("order_id"), F.col("_before.order_id"))
    return items.select("seq", "commit_ts", order_id.alias("order_id"), effect.alias("_effect"))


def customer_spend_partials_exact(t: RetailTables, change_log: DataFrame) -> DataFrame:
    effects = line_effects(change_log).join(order_owner(t, change_log), "order_id")
    return (effects.groupBy("customer_id", utc_date(F.col("commit_ts")).alias("commit_day"))
            .agg(F.sum("_effect").alias("_delta"), F.count(F.lit(1)).alias("changes")))


def customer_spend_partials(t: RetailTables, change_log: DataFrame) -> DataFrame:
    """Net spend change per customer and commit day from order-line changes."""
    return customer_spend_partials_exact(t, change_log).select(
        "customer_id", "commit_day", from_cents(F.col("_delta")).alias("spend_delta"), "changes")


def customer_spend_merged(t: RetailTables, change_log: DataFrame) -> DataFrame:
    """Snapshot spend plus all partials, finished into one lifetime spend per customer."""
    snapshot = P.customer_spend(t).select("customer_id", F.col("_spend").alias("_amount"))
    partials = customer_spend_partials_exact(t, change_log).select(
        "customer_id", F.col("_delta").alias("_amount"))
    merged = snapshot.unionByName(partials).groupBy("customer_id").agg(F.sum("_amount").alias("_s"))
    return merged.select("customer_id", from_cents(F.col("_s")).alias("lifetime_spend"))


def decode_timestamps(change_log: DataFrame) -> DataFrame:
    """Each distinct timestamp text of the change images under both decoding rules."""
    texts = image_timestamp_texts(change_log)
    return texts.select("text", iso_or_zero(F.col("text")).alias("iso_or_zero"),
                        epoch_ms_or_zero(F.col("text")).alias("epoch_ms_or_zero"))

