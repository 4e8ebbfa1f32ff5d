"""Runnable jobs: each reads the tables of one folder and returns its result.

Every function takes ``(spark, folder)``, where ``folder`` holds the input tables
as ``<name>.parquet``, and returns a DataFrame without collecting it. Jobs with
parameters (an as-of instant, a key) use the defaults documented on the builder;
call the builders in ``retailflow.plans`` directly to pass other values.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from retailflow.plans import analytics, checks, current, direct, divergence, history, metrics, operational, products, serving
from retailflow.sources import changes, topics
from retailflow.session import checkpoint_root
from retailflow.sources.tables import read_table, scan_retail
from retailflow import suite
from retailflow.sinks import layouts, mirror, upserts
from retailflow.sinks.versions import write_version
from retailflow.streaming import maintainers, refresh
from retailflow.streaming.change_store import transaction_visibility
from retailflow.streaming.topic_ingest import ingest_topics
from retailflow.streaming.cdc_sync import CdcSync, stream_source_path, sync_changes
from retailflow.streaming.live_products import LiveProducts


def order_detail(spark: SparkSession, folder: str) -> DataFrame:
    return products.order_detail(scan_retail(spark, folder))


def order_summary(spark: SparkSession, folder: str) -> DataFrame:
    return products.order_summary(scan_retail(spark, folder))


def revenue_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return products.revenue_histogram(scan_retail(spark, folder))


def customer_profile(spark: SparkSession, folder: str) -> DataFrame:
    return products.customer_profile(scan_retail(spark, folder))


def product_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return products.product_catalog(scan_retail(spark, folder))


def inventory_position(spark: SparkSession, folder: str) -> DataFrame:
    return products.inventory_position(scan_retail(spark, folder))


def product_performance(spark: SparkSession, folder: str) -> DataFrame:
    return products.product_performance(scan_retail(spark, folder))


def customer_order_activity(spark: SparkSession, folder: str) -> DataFrame:
    return products.customer_order_activity(scan_retail(spark, folder))


def sales_by_dim(spark: SparkSession, folder: str) -> DataFrame:
    return products.sales_by_dim(scan_retail(spark, folder))


def sales_by_dim_iso(spark: SparkSession, folder: str) -> DataFrame:
    return products.sales_by_dim_iso(scan_retail(spark, folder))


def order_totals(spark: SparkSession, folder: str) -> DataFrame:
    return products.order_totals(scan_retail(spark, folder))


def customer_rank(spark: SparkSession, folder: str) -> DataFrame:
    return products.customer_rank(scan_retail(spark, folder))


def cohort_elapsed(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.cohort_elapsed(scan_retail(spark, folder))


def cohort_elapsed_detail(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.cohort_elapsed_detail(scan_retail(spark, folder))


def cohort_days(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.cohort_days(scan_retail(spark, folder))


def cohort_days_totals(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.cohort_days_totals(scan_retail(spark, folder))


def cohort_windows(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.cohort_windows(scan_retail(spark, folder))


def sales_by_dim_named_days(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.sales_by_dim_named_days(scan_retail(spark, folder))


def top_customers(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.top_customers(scan_retail(spark, folder))


def category_30d(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.category_30d(scan_retail(spark, folder))


def low_stock(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.low_stock(scan_retail(spark, folder))


def histogram_base(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.histogram_base(scan_retail(spark, folder))


def histogram_detail(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.histogram_detail(scan_retail(spark, folder))


def histogram_totals(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.histogram_totals(scan_retail(spark, folder))


def histogram_report(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.histogram_report(scan_retail(spark, folder))


def line_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.line_histogram(scan_retail(spark, folder))


def benchmark_params(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.benchmark_params(scan_retail(spark, folder))


def table_counts(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.table_counts(scan_retail(spark, folder))


def recent_product_lines(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.recent_product_lines(scan_retail(spark, folder))


def sold_products(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.sold_products(scan_retail(spark, folder))


def inventory_lookup(spark: SparkSession, folder: str) -> DataFrame:
    return operational.inventory_lookup(scan_retail(spark, folder))


def inventory_lookup_base(spark: SparkSession, folder: str) -> DataFrame:
    return operational.inventory_lookup_base(scan_retail(spark, folder))


def inventory_lookup_dict(spark: SparkSession, folder: str) -> DataFrame:
    return operational.inventory_lookup_dict(scan_retail(spark, folder))


def customer_orders(spark: SparkSession, folder: str) -> DataFrame:
    return operational.customer_orders(scan_retail(spark, folder))


def customer_orders_base(spark: SparkSession, folder: str) -> DataFrame:
    return operational.customer_orders_base(scan_retail(spark, folder))


def customer_orders_flat(spark: SparkSession, folder: str) -> DataFrame:
    return operational.customer_orders_flat(scan_retail(spark, folder))


def customer_orders_prefiltered(spark: SparkSession, folder: str) -> DataFrame:
    return operational.customer_orders_prefiltered(scan_retail(spark, folder))


def product_lookup(spark: SparkSession, folder: str) -> DataFrame:
    return operational.product_lookup(scan_retail(spark, folder))


def product_lookup_base(spark: SparkSession, folder: str) -> DataFrame:
    return operational.product_lookup_base(scan_retail(spark, folder))


def product_lookup_flat(spark: SparkSession, folder: str) -> DataFrame:
    return operational.product_lookup_flat(scan_retail(spark, folder))


def _log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "change_log")


def decode_change_log(spark: SparkSession, folder: str) -> DataFrame:
    return changes.decode_change_log(_log(spark, folder))


def kept(df: DataFrame, name: str, target: str | None) -> DataFrame:
    """Written as one batch of a table of its own; a retry replaces the batch."""
    target = target or scratch_target(df.sparkSession, name)
    return df.sparkSession.read.parquet(write_version(df, target, name, 0))


def quarantine_broken(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Broken change records, kept in their own table."""
    return kept(changes.quarantine_broken(_log(spark, folder)), "quarantine", target)


def decode_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    return current.decode_timestamps(_log(spark, folder))


def unwrap_envelope(spark: SparkSession, folder: str) -> DataFrame:
    return current.unwrap_envelope(_log(spark, folder))


def latest_orders_by_version(spark: SparkSession, folder: str) -> DataFrame:
    return current.latest_orders_by_version(_log(spark, folder))


def current_orders(spark: SparkSession, folder: str) -> DataFrame:
    return current.current_table(read_table(spark, folder, "shop_orders"), _log(spark, folder), "shop_orders")


def current_order_items(spark: SparkSession, folder: str) -> DataFrame:
    return current.current_table(read_table(spark, folder, "order_items"), _log(spark, folder), "order_items")


def current_customers(spark: SparkSession, folder: str) -> DataFrame:
    return current.current_table(read_table(spark, folder, "customers"), _log(spark, folder), "customers")


def current_products(spark: SparkSession, folder: str) -> DataFrame:
    return current.current_table(read_table(spark, folder, "products"), _log(spark, folder), "products")


def current_inventory(spark: SparkSession, folder: str) -> DataFrame:
    return current.current_table(read_table(spark, folder, "inventory"), _log(spark, folder), "inventory")


def current_orders_keep_deleted(spark: SparkSession, folder: str) -> DataFrame:
    return current.current_orders_keep_deleted(scan_retail(spark, folder), _log(spark, folder))


def change_feed_order_summary(spark: SparkSession, folder: str) -> DataFrame:
    return current.change_feed_order_summary(scan_retail(spark, folder), _log(spark, folder))


def serving_upsert_sink(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Keyed upserts and deletes of order_summary; also written as upsert messages."""
    rows = current.serving_upserts(scan_retail(spark, folder), _log(spark, folder))
    target = target or scratch_target(spark, "order-summary-upserts")
    upserts.write_upsert_batch(upserts.upsert_messages(rows, ["order_id"]), target, 0)
    return rows.select("order_id", "op", "status", "order_total", "total_items", "line_item_count")


def histogram_served(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Revenue histogram as a keyed consumer of the upsert sink holds it: the snapshot's
    buckets delivered whole, then the upserts and deletes for the window at the log's
    end; read back latest per bucket by arrival, deletes applied, sorted by bucket."""
    old, new = current.histogram_states(scan_retail(spark, folder), _log(spark, folder))
    target = target or scratch_target(spark, "histogram-served")
    return upserts.deliver_and_read(spark, old, new, ["bucket"], target).orderBy("bucket")


def sales_by_dim_served(spark: SparkSession, folder: str, target: str | None = None,
                        iso: bool = False) -> DataFrame:
    """Sales by category, tier and weekday as delivered through the upsert sink:
    snapshot groups first, then the keyed changes the change log makes to them."""
    old, new = current.sales_by_dim_states(scan_retail(spark, folder), _log(spark, folder), iso)
    target = target or scratch_target(spark, "sales-by-dim-served")
    keys = ["category", "customer_tier", "day_of_week"]
    return upserts.deliver_and_read(spark, old, new, keys, target).orderBy(*keys)


def histogram_retractions(spark: SparkSession, folder: str) -> DataFrame:
    return current.histogram_retractions(scan_retail(spark, folder), _log(spark, folder))


def order_detail_price_fanout(spark: SparkSession, folder: str) -> DataFrame:
    return current.order_detail_price_fanout(scan_retail(spark, folder), _log(spark, folder))


def customer_spend_partials(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Spend changes per customer and day, kept as one batch of partial sums."""
    partials = current.customer_spend_partials(scan_retail(spark, folder), _log(spark, folder))
    return kept(partials, "spend-partials", target)


def customer_spend_merged(spark: SparkSession, folder: str) -> DataFrame:
    return current.customer_spend_merged(scan_retail(spark, folder), _log(spark, folder))


def order_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every past state of each order with the period in which it was valid."""
    return history.order_history(read_table(spark, folder, "shop_orders"), _log(spark, folder))


def order_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """How many orders placed on a day reached each status, and how long that took."""
    return history.order_funnel(_log(spark, folder))


def path_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """Rows on which tables rebuilt from raw topics disagree with those kept from the change log."""
    return divergence.path_divergence(scan_retail(spark, folder), _log(spark, folder), _topics(spark, folder))


def _topics(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "topic_messages")


def latest_by_arrival_topic(spark: SparkSession, folder: str) -> DataFrame:
    return direct.latest_by_arrival_topic(_topics(spark, folder))


def dedup_gap(spark: SparkSession, folder: str) -> DataFrame:
    return topics.dedup_gap(_topics(spark, folder))


def order_totals_direct(spark: SparkSession, folder: str) -> DataFrame:
    return direct.order_totals_direct(_topics(spark, folder))


def sales_by_dim_direct(spark: SparkSession, folder: str) -> DataFrame:
    return direct.sales_by_dim_direct(_topics(spark, folder))


def product_category_rank(spark: SparkSession, folder: str) -> DataFrame:
    return direct.product_category_rank(_topics(spark, folder))


def check_epoch_all_or_none(spark: SparkSession, folder: str) -> DataFrame:
    return direct.check_epoch_all_or_none(_topics(spark, folder))


def check_product_keys_unique(spark: SparkSession, folder: str) -> DataFrame:
    return checks.check_product_keys_unique(scan_retail(spark, folder))


def check_sales_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    return checks.check_sales_reconcile(scan_retail(spark, folder))


def check_histogram_subset(spark: SparkSession, folder: str) -> DataFrame:
    return checks.check_histogram_subset(scan_retail(spark, folder))


def check_value_ranges(spark: SparkSession, folder: str) -> DataFrame:
    return checks.check_value_ranges(scan_retail(spark, folder))


def check_min_rows(spark: SparkSession, folder: str) -> DataFrame:
    return checks.check_min_rows(scan_retail(spark, folder))


def check_category_domain(spark: SparkSession, folder: str) -> DataFrame:
    return checks.check_category_domain(scan_retail(spark, folder))


def check_row_match(spark: SparkSession, folder: str, release: str | None = None) -> DataFrame:
    """Products of a published release against the source tables; a new release is
    published where none is named."""
    t = scan_retail(spark, folder)
    if release is None:
        release = scratch_target(spark, "checked-release")
        refresh.refresh_data_products(t, release)
    names = ("order_detail", "inventory_position", "customer_profile")
    return checks.check_row_match(t, {name: refresh.read_product(spark, release, name) for name in names})


def data_quality_suite(spark: SparkSession, folder: str, results: str | None = None) -> DataFrame:
    """Key, reference and value constraints of the snapshot; results are also
    appended with the run time to a results table."""
    out = checks.data_quality_suite(scan_retail(spark, folder))
    return checks.write_check_results(out, results or scratch_target(spark, "quality-results"))


def _probes(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, folder, "probe_commits"), read_table(spark, folder, "probe_arrivals")


def freshness_lag(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.freshness_lag(*_probes(spark, folder))


def freshness_summary(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.freshness_summary(*_probes(spark, folder))


def propagation_timeline(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.propagation_timeline(*_probes(spark, folder))


def latency_stats(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.latency_stats(read_table(spark, folder, "query_timings"))


def best_path(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.best_path(read_table(spark, folder, "query_timings"))


def reaction_time(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.reaction_time(read_table(spark, folder, "query_timings"),
                                 read_table(spark, folder, "refresh_intervals"),
                                 *_probes(spark, folder))


def scratch_target(spark: SparkSession, name: str) -> str:
    """A new folder for a job's output below the session's shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/retailflow-{name}-{uuid.uuid4().hex[:12]}"


def cdc_sync(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Stream the change log onto the snapshot; per table: live rows and log counts."""
    target = target or scratch_target(spark, "cdc-sync")
    sync = sync_changes(spark, scan_retail(spark, folder), stream_source_path(folder, "change_log"), target)
    return sync.summary()


def _maintained(spark: SparkSession, folder: str, maintainer, target: str | None) -> DataFrame:
    target = target or scratch_target(spark, maintainer.name)
    sync = sync_changes(spark, scan_retail(spark, folder), stream_source_path(folder, "change_log"),
                        target, maintainers=[maintainer])
    return sync.product(maintainer.name)


def sales_by_dim_incremental(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """sales_by_dim kept current by signed deltas while the change log streams in."""
    return maintainers.SalesByDim.finish(_maintained(spark, folder, maintainers.SalesByDim(), target))


def customer_profile_incremental(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """customer_profile kept current by recomputing touched customers per micro-batch."""
    return _maintained(spark, folder, maintainers.CustomerProfile(), target)


def product_performance_incremental(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """product_performance kept current by recomputing touched products and categories."""
    out = _maintained(spark, folder, maintainers.ProductPerformance(), target)
    return out.drop("category")


def inventory_position_incremental(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """inventory_position kept current as stock moves, lines arrive and prices change."""
    return _maintained(spark, folder, maintainers.InventoryPosition(), target)


def stock_position_upserts(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Keyed upserts and deletes of stock positions (product, warehouse) that the
    inventory maintainer emits per micro-batch while the change log streams in; a
    keyed consumer replaying them in batch order onto the snapshot positions holds
    the maintained state."""
    m = maintainers.InventoryPosition()
    target = target or scratch_target(spark, "stock-position-upserts")
    sync = sync_changes(spark, scan_retail(spark, folder), stream_source_path(folder, "change_log"),
                        target, maintainers=[m])
    return sync.upsert_log(m.name).orderBy("batch_version", "product_id", "warehouse_id")


def _live(spark: SparkSession, folder: str, names: list[str], target: str | None, final_as_of: str | None = None) -> CdcSync:
    """Stream the change log onto the snapshot, with these products kept current."""
    target = target or scratch_target(spark, "live")
    return sync_changes(spark, scan_retail(spark, folder), stream_source_path(folder, "change_log"), target,
                        products=LiveProducts(names, final_as_of=final_as_of))


def live_data_products(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """All data products kept current together from the change log; per product its
    rows, and the keys that came and went since the snapshot."""
    sync = _live(spark, folder, refresh.RELEASE_PRODUCTS, target, current.LOG_END_AS_OF)
    return sync.products.key_changes(sync.store, sync.live_root, refresh.RELEASE_PRODUCTS)


def order_summary_incremental(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """order_summary kept current by signed differences of changed order lines."""
    return _live(spark, folder, ["order_summary"], target).live("order_summary")


def order_detail_served(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """The flat table of order lines, filled after the snapshot from keyed upserts and
    deletes alone: a price change reaches every line of the product as a message."""
    return _live(spark, folder, ["order_detail"], target).live("order_detail")


def inventory_position_served(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """The flat table of stock positions, filled after the snapshot from keyed upserts and deletes alone."""
    return _live(spark, folder, ["inventory_position"], target).live("inventory_position")


def customer_rank_incremental(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """customer_rank kept current from running spend totals per customer."""
    return _live(spark, folder, ["customer_rank"], target).live("customer_rank")


def business_events(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Events that services react to, each written once: low stock, completed orders, changed spend tiers."""
    return _live(spark, folder, ["business_events"], target).live("business_events")


def revenue_histogram_incremental(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """The 90-day revenue histogram as of every midnight while changes stream in and old orders leave."""
    return _live(spark, folder, ["daily_histogram"], target, current.LOG_END_AS_OF).live("daily_histogram")


def serving_release(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Serving products published by lookup key; per product its rows, and those of one key found in the release."""
    return serving.release_report(scan_retail(spark, folder), target or scratch_target(spark, "serving"))


def mirror_snapshot(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Clean mirrors of the snapshot with rejected rows quarantined; counts per table."""
    target = target or scratch_target(spark, "mirror")
    return mirror.mirror_snapshot(scan_retail(spark, folder), target)


def orders_month_partitioned(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Orders written partitioned by order month, read back from the written folder."""
    target = target or scratch_target(spark, "orders-by-month")
    layouts.write_month_partitioned(read_table(spark, folder, "shop_orders"), target)
    return spark.read.parquet(target)


def clustered_copies(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Copies of orders, lines and products sorted by their access keys."""
    target = target or scratch_target(spark, "clustered")
    return layouts.write_clustered_copies(scan_retail(spark, folder), target)


def topic_ingest(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Stream the raw topics into per-table raw tables; counts per topic."""
    target = target or scratch_target(spark, "topics")
    return ingest_topics(spark, stream_source_path(folder, "topic_messages"), target).summary()


def refresh_data_products(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """All data products published as one version; rows per product."""
    target = target or scratch_target(spark, "release")
    return refresh.refresh_data_products(scan_retail(spark, folder), target)


def scheduled_refresh(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Start the timed refresh of the served tables, wait for a first version of
    each, stop, and report the served versions."""
    target = target or scratch_target(spark, "scheduled")
    job = refresh.ScheduledRefresh(spark, _topics(spark, folder), target)
    job.start()
    try:
        job.wait_for_first_versions()
    finally:
        job.stop()
    return job.summary()


def query_suite(spark: SparkSession, folder: str, target: str | None = None, repeats: int = 2) -> DataFrame:
    """Timed runs of the six benchmark queries on every serving path."""
    target = target or scratch_target(spark, "suite")
    return suite.run_suite(spark, scan_retail(spark, folder), _topics(spark, folder), target, repeats)


def txn_atomic_visibility(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Stream the change log and report, per committed version, transactions
    visible in part (always 0)."""
    target = target or scratch_target(spark, "txn-visibility")
    sync = sync_changes(spark, scan_retail(spark, folder), stream_source_path(folder, "change_log"), target)
    return transaction_visibility(sync.store, _log(spark, folder))
