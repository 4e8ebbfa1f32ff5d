"""Rows picked by millions of ids: the same rows as by a join, without moving the table."""

import pytest
from pyspark.sql import functions as F

from retailflow.operators.idsets import set_sizes
from retailflow.operators.joins import MAX_BROADCAST_ROWS_CONF, among
from retailflow.plans import current as C
from retailflow.plans import products as P
from retailflow.sinks.keyed import last_changes
from retailflow.sources.tables import read_table, scan_retail
from retailflow.streaming.cdc_sync import stream_source_path, sync_changes
from retailflow.streaming.live_products import LiveProducts, OrderSummary
from tests.conftest import folder
from tests.frames import assert_same_rows

FAR = 2 ** 62
ROWS = [(i,) for i in (None, None, 0, 1, 63, 64, 4095, 4096, -1, -64, -4097, FAR, FAR + 1, -2 ** 63, 2 ** 63 - 1)]


@pytest.fixture
def few_sent(spark):
    """As if no more than two rows could go to every task."""
    spark.conf.set(MAX_BROADCAST_ROWS_CONF, "2")
    yield
    spark.conf.unset(MAX_BROADCAST_ROWS_CONF)


@pytest.mark.parametrize("wanted", [[None, 0, 63, -64, FAR], [1, 4096, -1, -4097, 2 ** 63 - 1], [-2 ** 63, 7, 8, 9]])
@pytest.mark.parametrize("thin", [False, True])
def test_same_rows_as_a_join(spark, few_sent, monkeypatch, wanted, thin):
    if thin:
        monkeypatch.setattr("retailflow.operators.idsets.MAX_BITMAPS", 0)
    rows = spark.createDataFrame(ROWS, "id long")
    keys = spark.createDataFrame([(i,) for i in wanted * 2], "k long")
    for how in ("left_semi", "left_anti"):
        got = [r.id for r in among(rows, keys, {"id": "k"}, how=how).collect()]
        want = [i for i, in ROWS if (i in wanted) == (how == "left_semi")]
        assert sorted(got, key=str) == sorted(want, key=str)


def test_many_ids_leave_the_table_where_it_is(spark, few_sent):
    lines = read_table(spark, folder("sf0.01"), "order_items")
    plan = among(lines, lines.where(F.col("id") % 3 == 0), {"id": "id"}, how="left_anti")._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_live_lines_with_many_changes(spark, few_sent, tmp_path):
    tables = scan_retail(spark, folder("sf0.001"))
    sync = sync_changes(spark, tables, stream_source_path(folder("sf0.001"), "change_log"), str(tmp_path), products=LiveProducts(["order_detail"]))
    want = P.order_detail(C.current_tables(tables, read_table(spark, folder("sf0.001"), "change_log")))
    assert_same_rows(sync.live("order_detail").select(want.columns).toPandas(), want.toPandas())


def test_only_keys_changed_again_are_aggregated(spark, few_sent):
    rows = [(1, 0, "a"), (2, 0, "b"), (None, 0, "c"), (1, 1, "d"), (None, 1, "e"), (3, 1, "f")]
    changed = spark.createDataFrame(rows, "id long, v int, text string")
    assert {(r.id, r.text) for r in last_changes(changed, ["id"], 6).collect()} == {(1, "d"), (2, "b"), (None, "e"), (3, "f")}
    plan = last_changes(changed.where("v = 0"), ["id"], 6)._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate" not in plan


def test_order_totals_start_from_the_stored_lines(spark):
    tables = scan_retail(spark, folder("sf0.001"))
    lines = P.order_detail_exact(tables).localCheckpoint()
    start = OrderSummary().initial(tables, P.DEFAULT_AS_OF, {"order_detail": lines})
    assert "Join" not in start._jdf.queryExecution().optimizedPlan().toString()
    assert_same_rows(P.finish_order_summary(start).toPandas(), P.order_summary(tables).toPandas())


def test_sizes_of_two_sets_of_ids(spark):
    now, start = [None, 0, 1, 63, -1, FAR, 1], [1, 64, -1, -2 ** 63, 2 ** 63 - 1]
    rows = spark.createDataFrame([(i, True, False) for i in now] + [(i, False, True) for i in start], "id long, is boolean, was boolean")
    assert tuple(set_sizes(rows, "id", "is", "was").first()) == (6, 4, 3)
