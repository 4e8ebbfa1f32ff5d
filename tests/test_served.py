"""Pre-aggregates delivered through the keyed upsert sink read back exactly as the
state they were computed from."""

import tempfile

import pytest

from retailflow import jobs
from retailflow.plans import current
from retailflow.sinks import upserts
from retailflow.sources.tables import read_table, scan_retail
from tests.conftest import folder


def _rows(df):
    return sorted(tuple(str(v) for v in r) for r in df.collect())


def test_delivery_applies_upserts_and_deletes_per_key(spark):
    # Small made-up states: a null key part, a changed row, a vanished key, a new key
    # and an unchanged one.
    schema = "cat string, tier string, n long, revenue double"
    old = spark.createDataFrame([("a", "gold", 1, 1.5), (None, "gold", 2, 2.0),
                                 ("b", None, 3, 3.25), ("c", "basic", 4, 0.1)], schema)
    new = spark.createDataFrame([("a", "gold", 1, 1.5), (None, "gold", 5, 2.5),
                                 ("d", "basic", 6, 6.0), ("c", "basic", 4, 0.1)], schema)
    root = tempfile.mkdtemp(prefix="served-")
    out = upserts.deliver_and_read(spark, old, new, ["cat", "tier"], root)
    assert _rows(out) == _rows(new)
    changes = spark.read.parquet(f"{root}/batch=1")
    assert sorted(changes.select("op").toPandas()["op"]) == ["d", "u", "u"]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_histogram_served_equals_the_histogram_at_the_log_end(spark, sf):
    path = folder(sf)
    _, new = current.histogram_states(scan_retail(spark, path), read_table(spark, path, "change_log"))
    served = jobs.histogram_served(spark, path)
    buckets = [r.bucket for r in served.collect()]
    assert buckets == sorted(buckets)
    assert _rows(served) == _rows(new)


@pytest.mark.parametrize("iso", [False, True])
def test_sales_by_dim_served_equals_the_current_groups(spark, iso):
    path = folder("odd")
    _, new = current.sales_by_dim_states(scan_retail(spark, path), read_table(spark, path, "change_log"), iso)
    served = jobs.sales_by_dim_served(spark, path, iso=iso)
    assert _rows(served) == _rows(new)
    days = {r.day_of_week for r in served.select("day_of_week").distinct().collect()} - {None}
    assert days <= (set(range(1, 8)) if iso else set(range(0, 7)))
