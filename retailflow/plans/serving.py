"""The serving release: products laid out by the key that lookups use.

Each product is written sorted by its lookup column, and an index beside it says
which keys each file can hold. One commit publishes all products. A lookup reads the
index, opens only the files whose range holds its key, and never touches the source
tables; a key with many rows spreads over several files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow.plans import operational
from retailflow.plans import products as P
from retailflow.sinks import versions
from retailflow.sources.tables import RetailTables

#: Lookup column of each product, and the column that orders and splits the rows of one key.
SERVED = {
    "customer_order_activity": ("customer_id", "line_item_id"),
    "customer_profile": ("customer_id", "spend_rank"),
    "inventory_position": ("sku", "warehouse_id"),
    "product_performance": ("sku", "product_id"),
}


def publish_release(t: RetailTables, root: str) -> int:
    """Write the four products over ``t`` and publish them together; the new version."""
    spark = t.products.sparkSession
    found = versions.latest_manifest(spark, root)
    version = found[0] + 1 if found else 0

    def publish(name: str, rows: DataFrame) -> DataFrame:
        key, second = SERVED[name]
        laid_out = rows.repartitionByRange(key, second).sortWithinPartitions(key, second)
        written = spark.read.parquet(versions.write_version(laid_out, root, name, version))
        files = written.select(F.col("_metadata.file_name").alias("file"), F.col(key).alias("key"))
        index = files.groupBy("file").agg(F.min("key").alias("first_key"), F.max("key").alias("last_key"), F.count("*").alias("row_count"))
        versions.write_version(index.coalesce(1), root, f"{name}_index", version)
        return written

    profiles = publish("customer_profile", P.customer_profile(t))
    publish("customer_order_activity", P.activity_of(P.order_detail(t), profiles))
    publish("inventory_position", P.inventory_position(t))
    publish("product_performance", P.product_performance(t))
    versions.commit(spark, root, version, {n: version for name in SERVED for n in (name, f"{name}_index")})
    return version


def lookup(spark: SparkSession, root: str, product: str, key: int | str | None) -> DataFrame:
    """Rows of a published product with this lookup key; none for a null key."""
    version = versions.latest_manifest(spark, root)[1]["tables"][product]
    folder = versions.version_path(root, product, version)
    index = versions.read_latest(spark, root, f"{product}_index")
    files = [r.file for r in index.where(F.lit(key).between(F.col("first_key"), F.col("last_key"))).select("file").collect()]
    if not files:
        return spark.read.parquet(folder).where("false")
    return spark.read.parquet(*[f"{folder}/{f}" for f in files]).where(F.col(SERVED[product][0]) == F.lit(key))


def release_report(t: RetailTables, root: str, customer_id: int | None = None, sku: str | None = None) -> DataFrame:
    """Publish a release and look one customer and one SKU up in it: by default the
    customer with the most orders and the SKU of the first product."""
    spark = t.products.sparkSession
    publish_release(t, root)
    keys = {"customer_id": operational.busiest_customer(t) if customer_id is None else customer_id,
            "sku": operational.first_sku(t) if sku is None else sku}
    out = None
    for name, (column, _) in SERVED.items():
        rows = versions.read_latest(spark, root, f"{name}_index").agg(F.coalesce(F.sum("row_count"), F.lit(0)).alias("row_count"))
        found = lookup(spark, root, name, keys[column]).agg(F.count("*").alias("lookup_rows"))
        row = rows.crossJoin(found).select(F.lit(name).alias("product"), "row_count", F.lit(keys[column]).cast("string").alias("lookup_key"), "lookup_rows")  # one row each
        out = row if out is None else out.unionByName(row)
    return out
