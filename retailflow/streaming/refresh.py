"""Recompute-and-replace refresh of served tables.

``refresh_data_products`` builds every data product from one snapshot and
publishes them as one version: each product is written to its own version
folder and a single manifest commit makes the whole release visible at once,
while the previous release stays readable until then. Order detail is computed
once, and the products derived from it read the written copy (its prices as exact
cents again) instead of repeating the joins.

``ScheduledRefresh`` runs one Structured Streaming query per served table with a
processing-time trigger (1, 5, 30 and 30 seconds by default). The trigger only
paces the work: each micro-batch recomputes its table from the current inputs
and replaces the served version.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow.functions import sunday_weekday
from retailflow.plans import direct as D
from retailflow.plans import products as P
from retailflow.sinks import versions
from retailflow.sources.tables import RetailTables
from retailflow.sources.topics import direct_tables

RELEASE_PRODUCTS = ["order_detail", "order_summary", "customer_profile", "product_catalog",
                    "inventory_position", "product_performance", "customer_order_activity",
                    "sales_by_dim", "revenue_histogram"]


def _next_version(spark: SparkSession, root: str) -> int:
    found = versions.latest_manifest(spark, root)
    return 0 if found is None else found[0] + 1


def refresh_data_products(t: RetailTables, root: str, as_of: str = P.DEFAULT_AS_OF) -> DataFrame:
    """Build and publish every data product as one version; row count per product."""
    spark = t.products.sparkSession
    version = _next_version(spark, root)
    written: dict[str, int] = {}

    def publish(name: str, df: DataFrame) -> DataFrame:
        versions.write_version(df, root, name, version)
        written[name] = version
        return spark.read.parquet(versions.version_path(root, name, version))

    detail = publish("order_detail", P.order_detail(t))
    exact = P.exact_of_detail(detail)
    summary_exact = (exact.groupBy("order_id", "customer_id", "status", "order_created_at", "customer_tier")
                     .agg(F.max("order_updated_at").alias("order_updated_at"),
                          F.sum("_subtotal").alias("_order_total"),
                          F.sum("quantity").cast("bigint").alias("total_items"),
                          F.count(F.lit(1)).alias("line_item_count")))
    publish("order_summary", summary_exact.select(
        "order_id", "customer_id", "status", "order_created_at", "order_updated_at", "customer_tier",
        (F.col("_order_total").cast("double") / 100.0).alias("order_total"), "total_items", "line_item_count"))
    recent = summary_exact.where(P.trailing_window("order_created_at", as_of, P.HISTOGRAM_WINDOW_DAYS))
    publish("revenue_histogram", P.histogram_of_totals(recent, "_order_total"))
    publish("sales_by_dim", P.sales_by_weekday(exact, sunday_weekday))
    profile = publish("customer_profile", P.customer_profile(t))
    publish("product_catalog", P.product_catalog(t))
    publish("inventory_position", P.inventory_position(t))
    publish("product_performance", P.product_performance(t))
    activity = detail.join(profile.select("customer_id", "computed_tier", "avg_order_value",
                                          "distinct_categories_purchased", "last_order_date", "spend_rank"),
                           "customer_id").select(
        "line_item_id", "order_id", "customer_id", "status", "order_created_at", "product_id", "quantity",
        "unit_price", "subtotal", "sku", "category", "current_price", "customer_tier", "computed_tier",
        "avg_order_value", "distinct_categories_purchased", "last_order_date", "spend_rank")
    publish("customer_order_activity", activity)
    versions.commit(spark, root, version, written)
    return release_counts(spark, root)


def release_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows of each product of the committed release."""
    found = versions.latest_manifest(spark, root)
    frames = []
    for name in RELEASE_PRODUCTS:
        v = found[1]["tables"][name]
        frames.append(spark.read.parquet(versions.version_path(root, name, v))
                      .agg(F.count(F.lit(1)).alias("row_count"))
                      .select(F.lit(name).alias("product"), "row_count"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def read_product(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A product of the committed release."""
    return versions.read_latest(spark, root, name)


# Served tables of the analytical store, refreshed over the direct-path tables.
SCHEDULE: dict[str, tuple[int, Callable[[RetailTables, DataFrame], DataFrame]]] = {
    "customer_rank": (1, lambda t, m: P.customer_rank(t)),
    "product_category_rank": (5, lambda t, m: D.product_category_rank(m)),
    "order_totals": (30, lambda t, m: P.order_totals(t)),
    "sales_by_dim_iso": (30, lambda t, m: P.sales_by_dim_iso(t)),
}


class ScheduledRefresh:
    """One processing-time-triggered query per served table."""

    def __init__(self, spark: SparkSession, messages: DataFrame, root: str,
                 schedule: dict | None = None):
        self.spark = spark
        self.messages = messages
        self.root = root.rstrip("/")
        self.schedule = schedule or SCHEDULE
        self.queries = {}

    def refresh(self, name: str, batch_id: int) -> None:
        _, build = self.schedule[name]
        table_root = f"{self.root}/{name}"
        version = int(batch_id)
        df = build(direct_tables(self.messages), self.messages)
        versions.write_version(df, table_root, name, version)
        versions.commit(self.spark, table_root, version, {name: version})

    def start(self) -> None:
        for name, (seconds, _) in self.schedule.items():
            ticks = self.spark.readStream.format("rate").option("rowsPerSecond", 1).load()
            self.queries[name] = (ticks.writeStream
                                  .foreachBatch(lambda df, bid, n=name: self.refresh(n, bid))
                                  .option("checkpointLocation", f"{self.root}/_checkpoint/{name}")
                                  .trigger(processingTime=f"{seconds} seconds")
                                  .queryName(f"refresh_{name}").start())

    def wait_for_first_versions(self, timeout_s: float = 600) -> None:
        deadline = time.time() + timeout_s
        pending = set(self.schedule)
        while pending and time.time() < deadline:
            for name in list(pending):
                q = self.queries[name]
                if q.exception():
                    raise q.exception()
                if versions.latest_manifest(self.spark, f"{self.root}/{name}") is not None:
                    pending.discard(name)
            if pending:
                time.sleep(0.5)
        if pending:
            raise TimeoutError(f"no version within {timeout_s} s of: {', '.join(sorted(pending))}")

    def stop(self) -> None:
        for q in self.queries.values():
            q.stop()

    def summary(self) -> DataFrame:
        frames = []
        for name, (seconds, _) in self.schedule.items():
            found = versions.latest_manifest(self.spark, f"{self.root}/{name}")
            if found is None:
                raise LookupError(f"{name} has no committed version")
            v = found[1]["tables"][name]
            frames.append(self.spark.read.parquet(versions.version_path(f"{self.root}/{name}", name, v))
                          .agg(F.count(F.lit(1)).alias("row_count"))
                          .select(F.lit(name).alias("served_table"), F.lit(seconds).alias("interval_s"),
                                  F.lit(int(v)).cast("bigint").alias("version"), "row_count"))
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out
