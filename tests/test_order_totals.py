"""Order totals, and what is computed from them, against plain counting over collected rows."""

from collections import defaultdict
from datetime import timedelta

import pandas as pd
import pytest

from retailflow import jobs
from retailflow.sources.tables import read_table, scan_retail
from tests.conftest import folder
from tests.frames import assert_same_rows

COLUMNS = ["order_id", "customer_id", "customer_tier", "order_created_at", "order_total"]


def counted(t) -> list[tuple]:
    """One tuple for each order with lines and a known customer; totals in cents."""
    cents = defaultdict(int)
    for line in t.order_items.toLocalIterator():
        cents[line.order_id] += line.quantity * int(line.unit_price * 100)
    tiers = {c.id: c.tier for c in t.customers.toLocalIterator()}
    orders = t.shop_orders.toLocalIterator()
    return [(o.id, o.customer_id, tiers[o.customer_id], o.created_at, cents[o.id]) for o in orders if o.id in cents and o.customer_id in tiers]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def data(request, spark):
    return request.param, counted(scan_retail(spark, folder(request.param)))


def test_order_totals(spark, data):
    want = pd.DataFrame([(*row[:4], row[4] / 100) for row in data[1]], columns=COLUMNS)
    assert_same_rows(jobs.order_totals(spark, folder(data[0])).toPandas(), want)


def test_histogram_of_totals(spark, data):
    start = pd.Timestamp("2025-01-01") - timedelta(days=90)
    buckets = defaultdict(list)
    for *_, created, total in data[1]:
        if created is not None and created >= start:
            buckets[total // 5000 * 50.0].append(total)
    want = pd.DataFrame([(b, len(v), sum(v) / 100) for b, v in buckets.items()], columns=["bucket", "order_count", "total_revenue"])
    assert_same_rows(jobs.histogram_totals(spark, folder(data[0])).toPandas(), want)


def test_cohorts_of_totals(spark, data):
    first, active = {}, defaultdict(set)
    for _, customer, _, created, _ in data[1]:
        first[customer] = min(first.get(customer, created), created)
    for _, customer, _, created, _ in data[1]:
        start = first[customer]
        active[pd.Timestamp(start.year, start.month, 1), (created.date() - start.date()).days // 30].add(customer)
    want = pd.DataFrame([(*k, len(v)) for k, v in active.items()], columns=["cohort_month", "months_after_first", "customers"])
    assert_same_rows(jobs.cohort_days_totals(spark, folder(data[0])).toPandas(), want)
