"""Retried batches change nothing, late results are errors, and written messages carry whole rows."""

import os
import tempfile

import pytest

from retailflow import jobs
from retailflow.plans import current as C
from retailflow.plans import products as P
from retailflow.sinks import upserts
from retailflow.sources.tables import read_table, scan_retail
from retailflow.streaming import maintainers as M
from retailflow.streaming.cdc_sync import sync_changes
from retailflow.streaming.refresh import ScheduledRefresh
from tests.conftest import folder
from tests.frames import assert_same_rows
from tests.test_streaming import SF, run, split_log


def test_a_committed_batch_processed_again_changes_nothing(spark):
    paths = split_log(2)
    sync = run(spark, os.path.dirname(paths[0]), tempfile.mkdtemp(prefix="cdc-"), list(M.ALL.values()), finish=False)
    before = {name: sync.product(name).toPandas() for name in M.ALL}
    sync.process(spark.read.parquet(paths[1]), 1)
    for name, rows in before.items():
        assert_same_rows(sync.product(name).toPandas(), rows)


def test_an_unfinished_sync_is_an_error(spark):
    source = os.path.dirname(split_log(3)[0])
    with pytest.raises(TimeoutError):
        sync_changes(spark, scan_retail(spark, folder(SF)), source, tempfile.mkdtemp(prefix="cdc-"), 1, timeout_s=0.01)


def test_a_table_never_refreshed_is_an_error(spark):
    refresh = ScheduledRefresh(spark, read_table(spark, folder(SF), "topic_messages"), tempfile.mkdtemp(prefix="refresh-"))
    with pytest.raises(TimeoutError):
        refresh.wait_for_first_versions(timeout_s=0)
    with pytest.raises(LookupError):
        refresh.summary()


def test_written_upserts_turn_the_old_summary_into_the_new(spark):
    t, log, target = scan_retail(spark, folder(SF)), read_table(spark, folder(SF), "change_log"), tempfile.mkdtemp(prefix="upserts-")
    jobs.serving_upsert_sink(spark, folder(SF), target)
    old, new = P.order_summary(t), P.order_summary(C.current_tables(t, log))
    columns = [c for c in new.columns if c in C.SUMMARY_COLUMNS]
    found = upserts.read_upserted(spark, target, new.select(columns).schema, ["order_id"], old)
    assert_same_rows(found.toPandas(), new.select(columns).toPandas())


def test_lines_are_not_dealt_by_customer(spark):
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("retailflow.broadcast.maxRows", "0")
    try:
        plan = P.order_detail(scan_retail(spark, folder(SF)))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
        spark.conf.unset("retailflow.broadcast.maxRows")
    by_customer = [i for i, line in enumerate(plan.splitlines()) if "hashpartitioning(customer_id" in line]
    lines = next(i for i, line in enumerate(plan.splitlines()) if "order_items" in line)
    assert by_customer and min(by_customer) > lines  # below the scan of the lines stands only the orders' side
