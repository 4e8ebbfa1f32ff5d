"""Lookups read the published release, open only files that can hold their key, and a damaged release is noticed."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from retailflow import jobs
from retailflow.plans import operational, serving
from retailflow.sinks import versions
from retailflow.sources.tables import scan_retail
from retailflow.streaming import refresh
from tests.conftest import folder
from tests.frames import assert_same_rows

SF = "sf0.01"


@pytest.fixture(scope="module")
def release(spark):
    root = tempfile.mkdtemp(prefix="release-")
    adaptive = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(adaptive, "false")  # small tables would become one file
    try:
        serving.publish_release(scan_retail(spark, folder(SF)), root)
    finally:
        spark.conf.set(adaptive, "true")
    return root


def test_lookups_equal_those_over_the_source_tables(spark, release):
    t = scan_retail(spark, folder(SF))
    shop = t.shop_orders.select("customer_id").distinct().orderBy("customer_id").limit(2).toPandas()["customer_id"]
    for customer in [operational.busiest_customer(t), *map(int, shop)]:
        found = serving.lookup(spark, release, "customer_order_activity", customer)
        want = operational.customer_orders(t, customer)
        shared = [c for c in found.columns if c in want.columns]
        assert_same_rows(found.select(shared).toPandas(), want.select(shared).toPandas())
    for sku in [operational.first_sku(t), "no such sku"]:
        for product, job in (("inventory_position", operational.inventory_lookup), ("product_performance", operational.product_lookup)):
            found, want = serving.lookup(spark, release, product, sku), job(t, sku)
            assert_same_rows(found.select(want.columns).toPandas(), want.toPandas())
    assert serving.lookup(spark, release, "customer_profile", None).count() == 0


def test_a_lookup_opens_only_files_that_can_hold_its_key(spark, release):
    index = versions.read_latest(spark, release, "customer_profile_index").toPandas()
    assert len(index) > 4
    key = int(index["first_key"].median())
    opened = serving.lookup(spark, release, "customer_profile", key).inputFiles()
    assert 1 <= len(opened) <= 2


def test_an_altered_row_of_the_release_is_found(spark):
    root, t = tempfile.mkdtemp(prefix="damaged-"), scan_retail(spark, folder("sf0.001"))
    refresh.refresh_data_products(t, root)
    assert jobs.check_row_match(spark, folder("sf0.001"), root).where("not passed").count() == 0
    detail = refresh.read_product(spark, root, "order_detail")
    line = detail.agg(F.min("line_item_id")).first()[0]
    versions.write_version(detail.withColumn("subtotal", F.col("subtotal") + F.when(F.col("line_item_id") == line, 1).otherwise(0)), root, "order_detail", 1)
    tables = versions.latest_manifest(spark, root)[1]["tables"]
    versions.commit(spark, root, 1, tables | {"order_detail": 1})
    failed = jobs.check_row_match(spark, folder("sf0.001"), root).where("not passed").collect()
    assert [(r.check_name, r.measured) for r in failed] == [("order_detail", 1.0)]


def test_the_report_counts_published_and_found_rows(spark):
    report = {r["product"]: r for r in jobs.serving_release(spark, os.path.join(folder("odd"))).collect()}
    t = scan_retail(spark, folder("odd"))
    assert report["customer_profile"].row_count == t.customers.count() and report["customer_profile"].lookup_rows == 1
    assert report["customer_order_activity"].lookup_rows == operational.customer_orders(t).count()
    assert report["inventory_position"].lookup_rows == operational.inventory_lookup(t).count()
