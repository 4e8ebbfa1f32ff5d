"""The change-log stream over several delivery files, with a restart, equals the
batch apply of the whole log; derived products maintained in the stream equal a
full recompute; no committed version shows part of a transaction."""

import os
import tempfile

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from retailflow.plans import current as C
from retailflow.plans import products as P
from retailflow.sources.schemas import BASE_TABLES
from retailflow.sources.tables import read_table, scan_retail
from retailflow.streaming import maintainers as M
from retailflow.streaming.cdc_sync import CdcSync, read_change_stream
from tests.conftest import folder
from tests.frames import assert_same_rows

SF = "sf0.001"


def split_log(n_files: int) -> list[str]:
    """Write the log as ``n_files`` delivery files in file (delivery) order."""
    table = pq.read_table(os.path.join(folder(SF), "change_log.parquet"))
    out = tempfile.mkdtemp(prefix="log-files-")
    size = -(-table.num_rows // n_files)
    paths = []
    for i in range(n_files):
        path = os.path.join(out, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
        paths.append(path)
    return paths


def run(spark, source_dir, target, maintainers=(), finish=True):
    sync = CdcSync(spark, scan_retail(spark, folder(SF)), target, maintainers)
    query = sync.start(read_change_stream(spark, source_dir, files_per_batch=1),
                       checkpoint=os.path.join(target, "_checkpoint"))
    query.awaitTermination(600)
    assert query.exception() is None
    if finish:
        sync.finish()
    return sync


def batch_current(spark):
    log = read_table(spark, folder(SF), "change_log")
    return C.current_tables(scan_retail(spark, folder(SF)), log)


@pytest.fixture(scope="module")
def streamed(spark):
    paths = split_log(4)
    source = os.path.dirname(paths[0])
    target = tempfile.mkdtemp(prefix="cdc-")
    sync = run(spark, source, target, maintainers=list(M.ALL.values()))
    return sync


def test_stream_equals_batch_apply(spark, streamed):
    want = batch_current(spark)
    got = streamed.store.tables()
    for name in BASE_TABLES:
        assert_same_rows(getattr(got, name).toPandas(), getattr(want, name).toPandas())


def test_several_batches_were_committed(streamed):
    version, payload = streamed.store.manifest()
    assert version >= 3
    assert payload["released"]


def test_restart_neither_loses_nor_repeats(spark):
    paths = split_log(4)
    source = tempfile.mkdtemp(prefix="log-restart-")
    target = tempfile.mkdtemp(prefix="cdc-restart-")
    for p in paths[:2]:
        os.link(p, os.path.join(source, os.path.basename(p)))
    run(spark, source, target, finish=False)
    for p in paths[2:]:
        os.link(p, os.path.join(source, os.path.basename(p)))
    sync = run(spark, source, target)
    want = batch_current(spark)
    got = sync.store.tables()
    for name in BASE_TABLES:
        assert_same_rows(getattr(got, name).toPandas(), getattr(want, name).toPandas())
    # Every log row was received exactly once across the two runs.
    total = read_table(spark, folder(SF), "change_log").count()
    assert sync.store.received().count() == total


def test_no_version_shows_part_of_a_transaction(spark, streamed):
    log = read_table(spark, folder(SF), "change_log").select("txn_id", "seq").distinct()
    sizes = log.groupBy("txn_id").agg(F.count("seq").alias("n"))
    last, _ = streamed.store.manifest()
    for version in range(last + 1):
        seen = streamed.store.received(upto=version).select("txn_id", "seq").distinct()
        partial = (seen.groupBy("txn_id").agg(F.count("seq").alias("m"))
                   .join(sizes, "txn_id").where(F.col("m") != F.col("n")))
        assert partial.count() == 0, f"version {version} shows part of a transaction"


@pytest.mark.parametrize("name", sorted(M.ALL))
def test_maintained_product_equals_recompute(spark, streamed, name):
    cur = batch_current(spark)
    got = streamed.product(name)
    if name == "sales_by_dim":
        got, want = M.SalesByDim.finish(got), P.sales_by_dim(cur)
    elif name == "customer_spend_partials":
        log = read_table(spark, folder(SF), "change_log")
        got = M.SpendPartials.finish(got)
        want = C.customer_spend_partials(scan_retail(spark, folder(SF)), log)
    elif name == "customer_profile":
        want = P.customer_profile(cur).select(*got.columns)
    elif name == "product_performance":
        want = P.product_performance(cur).select("product_id", "category", *got.columns[2:])
        want = want.select(*got.columns)
    else:
        want = P.inventory_position(cur).select(*got.columns)
    assert_same_rows(got.toPandas(), want.toPandas())


def test_stock_upserts_reach_the_new_state(spark, streamed):
    last, payload = streamed.store.manifest()
    assert "upserts/inventory_position" in payload["tables"]


def test_stock_upsert_log_replays_to_the_maintained_state(spark, streamed):
    log = streamed.upsert_log("inventory_position").toPandas()
    assert log["batch_version"].nunique() >= 2
    keys = ["product_id", "warehouse_id"]
    values = [c for c in log.columns if c not in keys + ["op", "batch_version"]]
    # Brute-force keyed consumer: start from the snapshot positions, apply each
    # message in batch order.
    columns = list(M.POSITION_COLUMNS)
    snapshot = M.InventoryPosition().initial(scan_retail(spark, folder(SF))).toPandas()
    state = {(r["product_id"], r["warehouse_id"]): tuple(r[c] for c in columns)
             for r in snapshot.to_dict("records")}
    for row in log.sort_values("batch_version", kind="stable").to_dict("records"):
        key = (row["product_id"], row["warehouse_id"])
        if row["op"] == "d":
            state.pop(key, None)
        else:
            state[key] = tuple(row[c] for c in columns)
    replayed = pd.DataFrame(list(state.values()), columns=columns)
    maintained = streamed.product("inventory_position").select(*columns).toPandas()
    assert set(values) <= set(columns)
    assert_same_rows(replayed, maintained)
