"""Clean mirrors of the snapshot tables.

Rows breaking a declared constraint go to a quarantine folder with their table
name and reason instead of failing the load: a null in any column, a key value
held by more than one row (every copy is rejected), a line quantity of 0 or
less, a negative stock quantity. Mirrors of orders and lines are partitioned by
order month. Every run overwrites the mirrors, so reruns never add copies.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailflow.sinks.layouts import dealt_by_month, year_month
from retailflow.sources.schemas import BASE_TABLES, TABLE_KEYS
from retailflow.sources.tables import RetailTables

VALUE_RULES: dict[str, Callable[[], Column]] = {
    "order_items": lambda: F.col("quantity") > 0,
    "inventory": lambda: F.col("quantity") >= 0,
}


def with_reject_reason(df: DataFrame, table: str) -> DataFrame:
    """``df`` plus ``_reason``: the first broken constraint, null for clean rows."""
    keys = TABLE_KEYS[table]
    # Keys held by several rows. The aggregate has one row per key; joined back by
    # key, a hot key is a skewed join key that adaptive execution splits.
    repeated = (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_copies"))
                .where(F.col("_copies") > 1))
    flagged = df.join(repeated, keys, "left")
    any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in df.columns])
    reason = F.when(any_null, F.lit("null_column")).when(F.col("_copies").isNotNull(), F.lit("duplicate_key"))
    if table in VALUE_RULES:
        reason = reason.when(~VALUE_RULES[table](), F.lit("value_out_of_range"))
    return flagged.withColumn("_reason", reason).select(*df.columns, "_reason")


def mirror_snapshot(t: RetailTables, root: str) -> DataFrame:
    """Write clean mirrors and a quarantine under ``root``; counts per table."""
    root = root.rstrip("/")
    spark = t.products.sparkSession
    # One month per order id, so that a repeated order never repeats its lines.
    months = t.shop_orders.groupBy(F.col("id").alias("order_id")).agg(F.min(year_month(F.col("created_at"))).alias("ym"))
    quarantine = []
    for table in BASE_TABLES:
        rows = with_reject_reason(getattr(t, table), table)
        clean = rows.where(F.col("_reason").isNull()).drop("_reason")
        path = f"{root}/mirror/{table}"
        if table == "shop_orders":
            dealt_by_month(clean.withColumn("ym", year_month(F.col("created_at"))), "id").write.mode("overwrite") \
                .partitionBy("ym").parquet(path)
        elif table == "order_items":
            dealt_by_month(clean.join(months, "order_id", "left").select(*clean.columns, "ym"), "id").write.mode("overwrite") \
                .partitionBy("ym").parquet(path)
        else:
            clean.write.mode("overwrite").parquet(path)
        quarantine.append(rows.where(F.col("_reason").isNotNull()).select(
            F.lit(table).alias("table_name"), F.col("_reason").alias("reason"),
            F.to_json(F.struct(*getattr(t, table).columns)).alias("row")))
    reduce(lambda a, b: a.unionByName(b), quarantine).write.mode("overwrite").parquet(f"{root}/quarantine")
    counts = []
    for table in BASE_TABLES:
        read = getattr(t, table).agg(F.count(F.lit(1)).alias("rows_read"))
        written = spark.read.parquet(f"{root}/mirror/{table}").agg(F.count(F.lit(1)).alias("rows_written"))
        counts.append(read.select(F.lit(table).alias("table_name"), "rows_read",
                                  F.lit(None).cast("bigint").alias("rows_written"))
                      .unionByName(written.select(F.lit(table).alias("table_name"),
                                                  F.lit(None).cast("bigint").alias("rows_read"), "rows_written")))
    stacked = reduce(lambda a, b: a.unionByName(b), counts)
    out = stacked.groupBy("table_name").agg(F.max("rows_read").alias("rows_read"),
                                            F.max("rows_written").alias("rows_written"))
    return out.withColumn("rows_rejected", F.col("rows_read") - F.col("rows_written"))
