"""Business events, daily histograms and running ranks from a log in three files,
against a replay in plain Python, one transaction after another."""

import datetime as dt
import itertools
import tempfile
from collections import defaultdict

import pandas as pd
import pytest

from retailflow.plans import current as C
from retailflow.plans import products as P
from retailflow.sources.tables import read_table, scan_retail
from retailflow.streaming.cdc_sync import CdcSync, read_change_stream
from retailflow.streaming.live_products import LiveProducts
from tests.conftest import folder
from tests.frames import assert_same_rows
from tests.replay import Replay, json_object
from tests.test_live_products import log_files

DATA = "sf0.001"


@pytest.fixture(scope="module")
def live(spark):
    products = LiveProducts(["business_events", "daily_histogram", "customer_rank"], final_as_of=C.LOG_END_AS_OF)
    sync = CdcSync(spark, scan_retail(spark, folder(DATA)), tempfile.mkdtemp(prefix="events-"), products=products)
    query = sync.start(read_change_stream(spark, log_files(DATA, 3), files_per_batch=1))
    query.awaitTermination(900)
    assert query.exception() is None
    sync.finish()
    return sync


def replayed_events(replay: Replay) -> list[tuple]:
    tables = {t: replay.snapshot(t) for t in ("customers", "shop_orders", "order_items", "inventory")}
    lines = defaultdict(dict)
    for key, row in tables["order_items"].items():
        lines[row["order_id"]][key] = row

    def tiers():
        spend = defaultdict(int)
        for (order,), row in tables["shop_orders"].items():
            spend[row["customer_id"]] += sum(r["quantity"] * int(r["unit_price"] * 100) for r in lines[order].values())
        steps = [(500_000, "platinum"), (100_000, "gold"), (20_000, "silver"), (-(10**18), "bronze")]
        return {c: next(name for least, name in steps if spend[c] >= least) for (c,) in tables["customers"]}

    events, before = [], tiers()
    for txn, changes in itertools.groupby(replay.log, key=lambda r: r.txn_id):
        changes, old = list(changes), {}
        for r in changes:
            if r.table_name in tables:
                key, rows = replay.key(r.table_name, r.row_key), tables[r.table_name]
                old.setdefault((r.table_name, key), rows.get(key))
                gone = rows.pop(key, None)
                if r.table_name == "order_items" and gone:
                    lines[gone["order_id"]].pop(key)
                if r.op != "d":
                    rows[key] = replay.row(r.table_name, key, json_object(r.after))
                    if r.table_name == "order_items":
                        lines[rows[key]["order_id"]][key] = rows[key]
        after = tiers() if any(t != "inventory" for t, _ in old) else before
        found = [("tier_changed", str(c), before[c], t) for c, t in after.items() if before.get(c, t) != t]
        for (table, key), was in old.items():
            now = tables[table].get(key)
            if was and now and table == "inventory" and was["quantity"] >= 10 > now["quantity"]:
                found.append(("stock_low", "/".join(map(str, key)), str(was["quantity"]), str(now["quantity"])))
            if was and now and table == "shop_orders" and was["status"] not in (None, "delivered") and now["status"] == "delivered":
                found.append(("order_completed", str(key[0]), was["status"], now["status"]))
        before, at = after, changes[0].commit_ts
        events += [(kind, entity, txn, at, a, b) for kind, entity, a, b in found if at >= pd.Timestamp("2025-01-01")]
    return events


def test_each_event_is_written_once(spark, live):
    want = pd.DataFrame(replayed_events(Replay(spark, folder(DATA))), columns=["event", "entity", "txn_id", "commit_ts", "old_value", "new_value"])
    assert set(want["event"]) == {"tier_changed", "stock_low", "order_completed"}
    assert_same_rows(live.live("business_events").toPandas(), want)


def test_every_midnight_has_its_histogram(spark, live):
    tables, log = scan_retail(spark, folder(DATA)), read_table(spark, folder(DATA), "change_log")
    found = live.live("daily_histogram").toPandas()
    days = [dt.datetime(2025, 1, d) for d in range(1, 16)]
    assert sorted(found["as_of"].unique()) == days
    for day in days[::7]:
        want = P.revenue_histogram(C.current_tables(tables, log.where(log.commit_ts < day)), str(day)).toPandas()
        assert_same_rows(found[found["as_of"] == day].drop(columns="as_of"), want)


def test_ranks_follow_the_running_totals(spark, live):
    want = P.customer_rank(C.current_tables(scan_retail(spark, folder(DATA)), read_table(spark, folder(DATA), "change_log")))
    assert_same_rows(live.live("customer_rank").toPandas(), want.toPandas())
