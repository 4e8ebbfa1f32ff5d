"""Live products equal a recompute however the log is cut; transactions stay whole
as long as rows arrive within the lateness that the sync allows."""

import datetime as dt
import os
import tempfile

import pyarrow.parquet as pq
import pytest

from retailflow.plans import current as C
from retailflow.plans import products as P
from retailflow.sources.tables import read_table, scan_retail
from retailflow.streaming.cdc_sync import CdcSync, read_change_stream, sync_changes
from retailflow.streaming.change_store import transaction_visibility
from retailflow.streaming.live_products import START, LiveProducts
from retailflow.streaming.refresh import RELEASE_PRODUCTS
from tests.conftest import folder
from tests.frames import assert_same_rows


def log_files(data: str, n_files: int) -> str:
    """The log in delivery order, as ``n_files`` files."""
    table = pq.read_table(os.path.join(folder(data), "change_log.parquet"))
    out, size = tempfile.mkdtemp(prefix="log-"), -(-table.num_rows // n_files)
    for i in range(n_files):
        path = os.path.join(out, f"part-{i}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    return out


@pytest.fixture(scope="module")
def live(spark):
    products = LiveProducts(RELEASE_PRODUCTS, final_as_of=C.LOG_END_AS_OF)
    source, target = log_files("sf0.001", 3), tempfile.mkdtemp(prefix="live-")
    sync = CdcSync(spark, scan_retail(spark, folder("sf0.001")), target, compact_every=2, products=products)
    query = sync.start(read_change_stream(spark, source, files_per_batch=1))
    query.awaitTermination(900)
    assert query.exception() is None
    # A batch that was committed before a crash comes again after the restart.
    before = sync.store.manifest()
    sync.process(spark.read.parquet(f"{source}/part-2.parquet"), 2)
    assert sync.store.manifest() == before
    sync.finish()
    return sync


@pytest.mark.parametrize("name", RELEASE_PRODUCTS)
def test_live_product_equals_a_recompute(spark, live, name):
    tables = scan_retail(spark, folder("sf0.001"))
    now = C.current_tables(tables, read_table(spark, folder("sf0.001"), "change_log"))
    windowed = name == "revenue_histogram"
    want = P.revenue_histogram(now, C.LOG_END_AS_OF) if windowed else getattr(P, name)(now)
    assert_same_rows(live.live(name).select(want.columns).toPandas(), want.toPandas())
    start = getattr(P, name)(tables)
    assert_same_rows(live.live(name, START).select(want.columns).toPandas(), start.toPandas())


def test_every_version_is_one_state_of_the_tables(spark, live):
    last, manifest = live.store.manifest()
    assert last == 3 and manifest["bases"] == [1, 3]
    for version in range(last):
        tables = live.store.tables(version, manifest["bases"])
        want = P.order_summary(tables)
        assert_same_rows(live.live("order_summary", version).select(want.columns).toPandas(), want.toPandas())


@pytest.mark.parametrize("lateness", [dt.timedelta(days=15), dt.timedelta(0)])
def test_transactions_are_whole_within_the_lateness(spark, lateness):
    source, target = log_files("odd", 3), tempfile.mkdtemp(prefix="late-")  # its rows are shuffled over two weeks
    tables, log = scan_retail(spark, folder("odd")), read_table(spark, folder("odd"), "change_log")
    sync = sync_changes(spark, tables, source, target, 1, lateness=lateness)
    partial = transaction_visibility(sync.store, log).toPandas()["partial_transactions"]
    assert len(partial) == 4
    seen, mark, newest, late = set(), None, None, 0
    for i in range(3):  # first deliveries behind what was released before them
        rows = pq.read_table(f"{source}/part-{i}.parquet").to_pandas()
        late += 0 if mark is None else len(set(rows[rows.commit_ts < mark].seq) - seen)
        seen |= set(rows.seq)
        newest = max(filter(None, (newest, rows.commit_ts.max())))
        mark = newest - lateness
    assert sync.late_changes() == late
    assert (partial.sum() > 0) == (late > 0) == (lateness == dt.timedelta(0))
    want = C.current_tables(tables, log)
    assert_same_rows(sync.store.tables().shop_orders.toPandas(), want.shop_orders.toPandas())


def test_unchanged_rows_pass_no_aggregate(spark):
    log = read_table(spark, folder("sf0.001"), "change_log")
    plan = C.current_table(read_table(spark, folder("sf0.001"), "order_items"), log, "order_items")._jdf.queryExecution().optimizedPlan().toString()
    snapshot = next(i for i, line in enumerate(plan.splitlines()) if "Relation" in line and "before" not in line)
    depth = plan.splitlines()[snapshot].index("Relation")
    above, indent = [], depth
    for line in reversed(plan.splitlines()[:snapshot]):  # its ancestors in the plan's tree
        own = len(line) - len(line.lstrip(" :+-"))
        if own < indent:
            above.append(line.strip(" :+-"))
            indent = own
    assert any(line.startswith("Join LeftAnti") for line in above)
    assert not any(line.startswith("Aggregate") for line in above)
