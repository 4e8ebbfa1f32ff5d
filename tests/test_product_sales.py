"""Buyers of a product, and source lines for checks, with little held or moved."""

from retailflow.operators import joins
from retailflow.plans import products as P
from retailflow.plans.checks import source_lines
from retailflow.sources.tables import scan_retail
from tests.conftest import folder


def test_repeat_buyers_without_holding_their_orders(spark):
    # product, order, customer: 7 orders twice; 8 has one order with two lines; an unknown buyer doesn't count
    rows = [(1, 10, 7), (1, 11, 7), (1, 12, 8), (1, 12, 8), (1, 13, None), (1, 14, None)]
    lines = spark.createDataFrame([(*r, 2, 1.5) for r in rows], "product_id long, order_id long, customer_id long, quantity int, unit_price double")
    sales = P.product_sales(lines.withColumn("unit_price", lines.unit_price.cast("decimal(10,2)")))
    assert "distinct" not in sales._jdf.queryExecution().optimizedPlan().toString().lower()
    assert tuple(sales.select("_units", "_buyers", "_repeat").first()) == (12, 2, 1)


def test_source_lines_move_once(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = source_lines(scan_retail(spark, folder("sf0.001")))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    # orders and customers by account, then both sides by order
    assert plan.count("Exchange hashpartitioning") == 4


def test_tasks_grow_with_the_lines(spark, monkeypatch):
    t = scan_retail(spark, folder("sf0.001"))
    whole = P.product_performance(t).collect()
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 300)
    assert P.lines_by_buyer(t).rdd.getNumPartitions() == -(-t.order_items.count() // 300)
    assert sorted(P.product_performance(t).collect()) == sorted(whole)
