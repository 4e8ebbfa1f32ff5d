"""Timed runs of the six benchmark queries on every serving path.

Serving paths, as the same questions are answered from different tables:

* ``base_oltp`` - straight from the normalized base tables;
* ``maintained_view`` - from the published data products (see
  ``retailflow.streaming.refresh``), filtered by key;
* ``olap_via_views`` - from flat deduplicated tables fed by the products
  (order detail lines, served pre-aggregates);
* ``olap_direct`` - from the tables rebuilt directly from raw topic messages.

The flat order lines and the direct tables are stored once, as a serving store holds
them, and every run reads them there.

Each run executes the whole plan with the ``noop`` sink (nothing is collected)
and records one timing row, the schema ``retailflow.plans.metrics`` reads.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow.plans import analytics as A
from retailflow.plans import direct as D
from retailflow.plans import operational as O
from retailflow.plans import products as P
from retailflow.sinks import versions
from retailflow.sources.schemas import BASE_TABLES
from retailflow.sources.tables import RetailTables
from retailflow.sources.topics import direct_tables
from retailflow.streaming.refresh import read_product, refresh_data_products


@dataclass
class SuiteContext:
    spark: SparkSession
    base: RetailTables
    flat: RetailTables
    direct: RetailTables
    messages: DataFrame
    release_root: str
    sku: str
    customer_id: int

    def product(self, name: str) -> DataFrame:
        return read_product(self.spark, self.release_root, name)


def _sku(ctx: SuiteContext):
    return F.col("sku") == F.lit(ctx.sku)


def _customer(ctx: SuiteContext):
    return F.col("customer_id") == F.lit(ctx.customer_id)


SUITE: dict[tuple[str, str], Callable[[SuiteContext], DataFrame]] = {
    ("inventory_lookup", "base_oltp"): lambda c: O.inventory_lookup_base(c.base, c.sku),
    ("inventory_lookup", "maintained_view"): lambda c: c.product("inventory_position").where(_sku(c)),
    ("inventory_lookup", "olap_via_views"): lambda c: O.inventory_lookup_dict(c.base, c.sku),
    ("inventory_lookup", "olap_direct"): lambda c: O.inventory_lookup_dict(c.direct, c.sku),
    ("customer_orders", "base_oltp"): lambda c: O.customer_orders_base(c.base, c.customer_id),
    ("customer_orders", "maintained_view"): lambda c: c.product("customer_order_activity").where(_customer(c)),
    ("customer_orders", "olap_via_views"): lambda c: O.customer_orders_flat(c.flat, c.customer_id),
    ("customer_orders", "olap_direct"): lambda c: O.customer_orders_prefiltered(c.direct, c.customer_id),
    ("product_performance", "base_oltp"): lambda c: O.product_lookup_base(c.base, c.sku),
    ("product_performance", "maintained_view"): lambda c: c.product("product_performance").where(_sku(c)),
    ("product_performance", "olap_via_views"): lambda c: O.product_lookup_flat(c.flat, c.sku),
    ("product_performance", "olap_direct"): lambda c: D.product_category_rank(c.messages, c.direct).where(_sku(c)),
    ("revenue_histogram", "base_oltp"): lambda c: A.histogram_base(c.base),
    ("revenue_histogram", "maintained_view"): lambda c: A.histogram_detail(c.flat),
    ("revenue_histogram", "olap_via_views"): lambda c: c.product("revenue_histogram").orderBy("bucket"),
    ("revenue_histogram", "olap_direct"): lambda c: A.histogram_totals(c.direct),
    ("cross_dimensional", "base_oltp"): lambda c: P.sales_by_dim_iso(c.base),
    ("cross_dimensional", "maintained_view"): lambda c: A.sales_by_dim_named_days(c.flat),
    ("cross_dimensional", "olap_via_views"): lambda c: c.product("sales_by_dim").orderBy("category"),
    ("cross_dimensional", "olap_direct"): lambda c: D.sales_by_dim_direct(c.messages, c.direct),
    ("cohort_retention", "base_oltp"): lambda c: A.cohort_elapsed(c.base),
    ("cohort_retention", "maintained_view"): lambda c: A.cohort_elapsed_detail(c.flat),
    ("cohort_retention", "olap_via_views"): lambda c: A.cohort_days_totals(c.base),
    ("cohort_retention", "olap_direct"): lambda c: A.cohort_days(c.direct),
}


def stored_direct_tables(spark: SparkSession, messages: DataFrame, root: str, version: int) -> RetailTables:
    """The tables that the raw topics give, written below ``root`` and read back."""
    tables = direct_tables(messages)
    paths = {name: versions.write_version(getattr(tables, name), f"{root}/direct", name, version) for name in BASE_TABLES}
    return replace(tables, **{name: spark.read.parquet(path) for name, path in paths.items()})


def run_suite(spark: SparkSession, base: RetailTables, messages: DataFrame, release_root: str,
              repeats: int = 3) -> DataFrame:
    """Time every (query, path) ``repeats`` times; one row per run."""
    refresh_data_products(base, release_root)
    flat = replace(base, detail=P.exact_of_detail(read_product(spark, release_root, "order_detail")))
    direct = stored_direct_tables(spark, messages, release_root, versions.latest_manifest(spark, release_root)[0])
    ctx = SuiteContext(spark, base, flat, direct, messages, release_root,
                       O.first_sku(base), O.busiest_customer(base))
    rows = []
    timing_id = 0
    for run in range(1, repeats + 1):
        for (query, path), build in SUITE.items():
            started = time.perf_counter()
            build(ctx).write.format("noop").mode("overwrite").save()
            timing_id += 1
            rows.append((timing_id, query, path, run, time.perf_counter() - started))
    return spark.createDataFrame(rows, "timing_id bigint, query string, path string, run int, seconds double")
