"""What the change log tells about the past of orders: their states over time, and
how far and how fast they get."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailflow.functions import ts_literal, utc_date
from retailflow.operators.dedup import latest_by_key
from retailflow.operators.joins import lookup_side
from retailflow.sources.changes import valid_changes

#: Instant of the snapshot.
SNAPSHOT_TS = "2025-01-01 00:00:00"
HISTORY_COLUMNS = ["order_id", "valid_from", "valid_to", "customer_id", "status"]


def order_history(orders: DataFrame, change_log: DataFrame, since: str = SNAPSHOT_TS) -> DataFrame:
    """Every state (customer and status) of each order since the snapshot, with its period.

    A period ends when the next one begins or the order is deleted, and is open while
    the state holds. Changes committed before ``since`` only shape the first state;
    states that last no time have no row. Orders without changes are only scanned.
    """
    start = ts_literal(since)
    state = [F.lit(True).alias("_exists"), "customer_id", "status"]
    changes = valid_changes(change_log, "shop_orders", distinct=False).select(
        F.col("id").alias("order_id"), F.greatest("commit_ts", start).alias("valid_from"), "seq", (F.col("op") != "d").alias("_exists"), "customer_id", "status")
    first = orders.select(F.col("id").alias("order_id"), start.alias("valid_from"), F.lit(-(2**63)).alias("seq"), *state)
    touched = lookup_side(changes.select(F.col("order_id").alias("_k")).distinct(), rows_at_most=change_log.where("table_name = 'shop_orders'").count())
    unchanged = first.join(touched, F.col("order_id").eqNullSafe(F.col("_k")), "left_anti").withColumn("valid_to", F.lit(None).cast("timestamp"))

    moving = first.join(touched, F.col("order_id").eqNullSafe(F.col("_k")), "left_semi").unionByName(changes)
    states = latest_by_key(moving, ["order_id", "valid_from"], "seq")
    order = Window.partitionBy("order_id").orderBy("valid_from")
    value = F.struct("_exists", F.when(F.col("_exists"), F.struct("customer_id", "status")).alias("row"))
    begun = states.withColumn("_before", F.lag(value).over(order)).where(~F.col("_before").eqNullSafe(value))
    periods = begun.withColumn("valid_to", F.lead("valid_from").over(order)).where("_exists")
    return unchanged.select(HISTORY_COLUMNS).unionByName(periods.select(HISTORY_COLUMNS))


def order_funnel(change_log: DataFrame) -> DataFrame:
    """Per day and status: how many of the orders placed that day reached it, and after how long.

    An order is placed by its first insert and reaches a status with the first record
    from then on that carries it; orders deleted later count as well.
    """
    changes = valid_changes(change_log, "shop_orders", distinct=False).select("id", "seq", "op", "commit_ts", "status")
    placed = changes.where("op = 'c'").groupBy("id").agg(F.min(F.struct("seq", "commit_ts")).alias("_placed"))
    after = changes.where("status is not null").join(placed, "id").where(F.col("seq") >= F.col("_placed.seq"))
    reached = after.groupBy("id", "status").agg(F.min(F.struct("seq", "commit_ts"))["commit_ts"].alias("_at"), F.first("_placed.commit_ts").alias("_from"))
    waited = F.unix_micros("_at") - F.unix_micros("_from")
    statuses = reached.groupBy(utc_date(F.col("_from")).alias("placed_day"), "status").agg(F.count("*").alias("orders"), F.sum(waited).alias("_waited"))
    days = placed.groupBy(utc_date(F.col("_placed.commit_ts")).alias("placed_day")).agg(F.count("*").alias("_all"))
    return statuses.join(days, "placed_day").select(
        "placed_day", "status", "orders", (F.col("orders") / F.col("_all")).alias("share"), (F.col("_waited") / F.col("orders") / 3.6e9).alias("avg_hours"))
