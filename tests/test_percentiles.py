"""Exact percentiles, month layouts and mirrors on small rows made up for the tests."""

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from retailflow.operators import percentiles
from retailflow.operators.percentiles import exact_percentile
from retailflow.sinks.layouts import write_month_partitioned


@pytest.mark.parametrize("large", [percentiles.LARGE_GROUP, 2_000])
def test_percentiles_equal_a_sort(spark, monkeypatch, large):
    monkeypatch.setattr(percentiles, "LARGE_GROUP", large)
    rng = random.Random(1)
    groups = {"wide": [rng.gauss(0, 100) for _ in range(20_001)], "ties": [float(rng.randrange(3)) for _ in range(5_000)],
              None: [5.0, 1.0], "one": [7.0], "missing": [None, None]}
    rows = [(g, v) for g, values in groups.items() for v in values] + [("one", None)]
    df = spark.createDataFrame(rows, "kind string, ms double")
    for fraction in (0.0, 0.5, 0.9, 1.0):
        found = {r.kind: r.p for r in exact_percentile(df, ["kind"], "ms", fraction, "p").collect()}
        assert found.pop("missing") is None
        assert found == {g: pytest.approx(np.quantile(v, fraction)) for g, v in groups.items() if g != "missing"}


def test_a_busy_month_is_written_by_several_tasks(spark, tmp_path):
    start = dt.datetime(2024, 5, 1)
    rows = [(i, start + dt.timedelta(minutes=i)) for i in range(40_000)] + [(-1, dt.datetime(2024, 7, 1))]
    df = spark.createDataFrame(rows, "id long, created_at timestamp")
    path = str(tmp_path / "orders")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        write_month_partitioned(df, path)
        write_month_partitioned(df.where("id = -1").withColumn("id", F.lit(-2)), path)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    written = spark.read.parquet(path)
    assert written.where("ym = 202405").select(F.input_file_name()).distinct().count() > 3
    assert {r.ym: r.n for r in written.groupBy("ym").agg(F.count("*").alias("n")).collect()} == {202405: 40_000, 202407: 1}
    assert written.where("ym = 202407").head().id == -2
