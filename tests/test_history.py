"""Histories, funnels and divergences against a row-by-row replay of the log."""

from collections import defaultdict

import pandas as pd
import pytest

from retailflow import jobs
from retailflow.sources.schemas import BASE_TABLES, TOPIC_OF_TABLE
from retailflow.sources.tables import read_table
from tests.conftest import folder
from tests.frames import assert_same_rows
from tests.replay import Replay, json_object

START = pd.Timestamp("2025-01-01")


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def replay(request, spark):
    return Replay(spark, folder(request.param))


def test_order_history_equals_a_replay(spark, replay):
    periods = {k: [(START, (r["customer_id"], r["status"]))] for k, r in replay.snapshot("shop_orders").items()}
    for r in replay.log:
        if r.table_name == "shop_orders":
            key, image, at = replay.key("shop_orders", r.row_key), json_object(r.after) or {}, max(r.commit_ts, START)
            state = None if r.op == "d" else (image.get("customer_id"), image.get("status"))
            past = periods.setdefault(key, [])
            while past and past[-1][0] == at:
                past.pop()  # it lasted no time
            past.append((at, state))
    rows = []
    for (order,), past in periods.items():
        merged = [p for i, p in enumerate(past) if i == 0 or past[i - 1][1] != p[1]]
        ends = [p[0] for p in merged[1:]] + [None]
        rows += [(order, begin, end, *state) for (begin, state), end in zip(merged, ends) if state is not None]
    want = pd.DataFrame(rows, columns=["order_id", "valid_from", "valid_to", "customer_id", "status"])
    assert_same_rows(jobs.order_history(spark, replay.path).toPandas(), want)


def test_order_funnel_equals_a_replay(spark, replay):
    placed, reached = {}, {}
    for r in replay.log:
        if r.table_name == "shop_orders":
            key = replay.key("shop_orders", r.row_key)
            if r.op == "c":
                placed.setdefault(key, r.commit_ts)
            status = (json_object(r.after) or {}).get("status")
            if key in placed and status is not None:
                reached.setdefault((key, status), r.commit_ts)
    days, waits = defaultdict(int), defaultdict(list)
    for at in placed.values():
        days[at.date()] += 1
    for (key, status), at in reached.items():
        waits[placed[key].date(), status].append((at - placed[key]).total_seconds() / 3600)
    want = pd.DataFrame([(d, s, len(w), len(w) / days[d], sum(w) / len(w)) for (d, s), w in waits.items()], columns=["placed_day", "status", "orders", "share", "avg_hours"])
    assert_same_rows(jobs.order_funnel(spark, replay.path).toPandas(), want)


def test_path_divergence_names_every_differing_row(spark, replay):
    messages = read_table(spark, replay.path, "topic_messages").toPandas().sort_values(["kafka_partition", "kafka_offset"])
    texts = [str(image[f]) for r in [*replay.log] for image in (json_object(r.after),) if image for f in ("created_at", "updated_at") if image.get(f) is not None]
    texts += [str(image[f]) for v in messages.value for image in (json_object(v),) if image for f in ("created_at", "updated_at") if image.get(f) is not None]
    instants, rows = replay.instants(texts), []
    for table in BASE_TABLES:
        kept, direct, seen = replay.snapshot(table), {}, set()
        for r in replay.log:
            if r.table_name == table:
                key = replay.key(table, r.row_key)
                seen.add(key)
                kept.pop(key, None)
                if r.op != "d":
                    kept[key] = replay.row(table, key, json_object(r.after), instants)
        for m in messages[messages.topic == TOPIC_OF_TABLE[table]].itertuples():
            if json_object(m.msg_key) is not None and json_object(m.value) is not None:
                key = replay.key(table, m.msg_key)
                direct[key] = replay.row(table, key, json_object(m.value), instants)
        for key in seen | set(direct):
            a, b = kept.get(key), direct.get(key)
            if a != b:
                rows.append((table, "/".join(map(str, key)), "extra" if a is None else "missing" if b is None else "different"))
    want = pd.DataFrame(rows, columns=["table_name", "entity", "problem"])
    assert rows
    assert_same_rows(jobs.path_divergence(spark, replay.path).toPandas(), want)
