"""Physical layouts that make the common reads cheap.

* Month partitions: order facts partitioned by ``ym = year*100 + month`` of the
  order's creation, so a filter on ``ym`` prunes whole folders. Rewrites replace
  only the months present in the written data (dynamic partition overwrite).
* Clustered copies: a table range-partitioned and sorted by its access key, so
  each parquet row group covers a narrow key range and a key lookup skips the
  rest by min/max statistics. The caller picks the copy that matches its key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailflow.sources.tables import RetailTables


def year_month(ts: Column) -> Column:
    return (F.year(ts) * 100 + F.month(ts)).cast("int")


def dealt_by_month(df: DataFrame, key: str) -> DataFrame:
    """``df`` in ranges of ``ym`` and ``key``: a busy month is shared by several tasks,
    and a task writes files for few months."""
    return df.repartitionByRange("ym", key)


def write_month_partitioned(df: DataFrame, path: str, ts: str = "created_at") -> None:
    """Write ``df`` partitioned by the UTC month of ``ts``; months not present in
    ``df`` keep their files."""
    (dealt_by_month(df.withColumn("ym", year_month(F.col(ts))), ts)
       .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy("ym").parquet(path))


def month_range(first: str, last: str) -> Column:
    """Predicate on ``ym`` for creation dates between two dates (inclusive months),
    so partition pruning applies to a date-range read."""
    start = int(first[:4]) * 100 + int(first[5:7])
    end = int(last[:4]) * 100 + int(last[5:7])
    return F.col("ym").between(start, end)


def write_clustered(df: DataFrame, path: str, keys: Sequence[str], partitions: int | None = None) -> None:
    """Write a copy of ``df`` range-partitioned and sorted by ``keys``."""
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
       .write.mode("overwrite").parquet(path))


# Copies of the base tables and the key each is sorted by.
CLUSTERED_COPIES = {
    "orders_by_customer": ("shop_orders", ["customer_id", "id"]),
    "items_by_product": ("order_items", ["product_id", "order_id", "id"]),
    "items_by_order": ("order_items", ["order_id", "id"]),
    "products_by_sku": ("products", ["sku"]),
}


def write_clustered_copies(t: RetailTables, root: str) -> DataFrame:
    """Write every clustered copy under ``root``; one summary row per copy."""
    spark = t.products.sparkSession
    rows = []
    for name, (table, keys) in CLUSTERED_COPIES.items():
        path = f"{root.rstrip('/')}/{name}"
        write_clustered(getattr(t, table), path, keys)
        rows.append((name, table, ",".join(keys), path))
    summary = spark.createDataFrame(rows, "copy string, source_table string, sort_keys string, path string")
    counts = None
    for name, _, _, path in rows:
        c = spark.read.parquet(path).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("copy"), "row_count")
        counts = c if counts is None else counts.unionByName(c)
    return summary.join(counts, "copy")


def read_copy(spark, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}")
