"""Jobs whose output is not a fixed table: they run over the given tables and
their results keep the promised properties."""

import os
import tempfile
from dataclasses import replace

from pyspark.sql import functions as F

from retailflow import jobs
from retailflow.plans import analytics, metrics, products
from retailflow.sources.tables import scan_retail
from tests.conftest import folder

SF = "sf0.001"


def test_scheduled_refresh_serves_every_table(spark):
    out = jobs.scheduled_refresh(spark, folder(SF)).toPandas()
    assert sorted(out["served_table"]) == ["customer_rank", "order_totals", "product_category_rank",
                                          "sales_by_dim_iso"]
    assert dict(zip(out["served_table"], out["interval_s"])) == {
        "customer_rank": 1, "product_category_rank": 5, "order_totals": 30, "sales_by_dim_iso": 30}
    assert (out["row_count"] > 0).all()


def test_query_suite_times_every_query_on_every_path(spark):
    timings = jobs.query_suite(spark, folder(SF), repeats=1)
    rows = timings.toPandas()
    assert len(rows) == 24
    assert rows["seconds"].gt(0).all()
    stats = metrics.latency_stats(timings).toPandas()
    assert len(stats) == 24 and stats["runs"].eq(1).all()


def test_no_transaction_is_visible_in_part(spark):
    out = jobs.txn_atomic_visibility(spark, folder(SF)).toPandas()
    assert len(out) >= 1
    assert out["partial_transactions"].eq(0).all()
    assert out["visible_transactions"].iloc[-1] > 0


def test_clustered_copies_are_sorted_by_their_keys(spark):
    root = tempfile.mkdtemp(prefix="clustered-")
    summary = jobs.clustered_copies(spark, folder(SF), os.path.join(root, "c")).toPandas()
    assert set(summary["copy"]) == {"orders_by_customer", "items_by_product", "items_by_order",
                                    "products_by_sku"}
    copy = spark.read.parquet(summary.set_index("copy").loc["items_by_product", "path"])
    assert copy.count() == spark.read.parquet(os.path.join(folder(SF), "order_items.parquet")).count()
    # Files hold disjoint, ordered key ranges.
    ranges = (copy.groupBy(F.input_file_name().alias("f"))
              .agg(F.min("product_id").alias("lo"), F.max("product_id").alias("hi"))
              .orderBy("lo").toPandas())
    assert (ranges["lo"].iloc[1:].values >= ranges["hi"].iloc[:-1].values).all()


def test_orders_month_partitions_prune(spark, capsys):
    root = tempfile.mkdtemp(prefix="months-")
    df = jobs.orders_month_partitioned(spark, folder(SF), os.path.join(root, "o"))
    capsys.readouterr()
    df.where(F.col("ym") == 202406).explain()
    plan = capsys.readouterr().out
    assert "PartitionFilters" in plan and "202406" in plan


def test_stored_order_detail_answers_without_joins(spark):
    base = scan_retail(spark, folder(SF))
    path = os.path.join(tempfile.mkdtemp(prefix="detail-"), "d")
    products.order_detail(base).write.parquet(path)
    flat = replace(base, detail=products.exact_of_detail(spark.read.parquet(path)))
    exact = products.order_detail_exact(base)
    assert exact.exceptAll(products.order_detail_exact(flat).select(*exact.columns)).isEmpty()
    histogram = analytics.histogram_detail(flat)
    assert "Join" not in histogram._jdf.queryExecution().optimizedPlan().toString()
    assert sorted(histogram.collect()) == sorted(analytics.histogram_detail(base).collect())
    assert flat.with_tables(products=base.products).detail is None
