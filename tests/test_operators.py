"""Operators on small hand-built rows, each checked against a brute-force answer."""

import datetime as dt
import random
from decimal import ROUND_HALF_UP, Decimal

import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from retailflow.functions import (bucket_of_cents, epoch_ms_or_zero, iso_or_zero, is_json_object,
                                  parse_ts_or_null, rounded_ratio)
from retailflow.operators.changes import apply_changes, change_feed, keyed_upserts, vanished_keys
from retailflow.operators.dedup import latest_by_key
from retailflow.operators.joins import lookup_side
from retailflow.operators.ranking import global_rank
from tests.frames import assert_same_rows


def brute_rank(values, descending=True):
    """SQL RANK by brute force: 1 + number of values ordered strictly before."""
    out = []
    for v in values:
        if v is None:
            before = sum(1 for u in values if u is not None) if descending else 0
        elif descending:
            before = sum(1 for u in values if u is not None and u > v)
        else:
            before = sum(1 for u in values if u is None or u < v)
        out.append(before + 1)
    return out


@pytest.mark.parametrize("buckets", [1, 3, 16])
def test_global_rank_matches_brute_force_with_heavy_ties(spark, buckets):
    rng = random.Random(7)
    # A third of the rows share one value, others repeat; a few values are null.
    values = [0] * 200 + [rng.randint(1, 40) for _ in range(350)] + [None] * 5 + [10 ** 12]
    rows = [(i, v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "id long, v long")
    got = global_rank(df, "v", "r", buckets=buckets).toPandas().sort_values("id")
    assert list(got["r"]) == brute_rank(values)
    plain = df.withColumn("r", F.rank().over(Window.orderBy(F.col("v").desc()))).toPandas().sort_values("id")
    assert list(got["r"]) == list(plain["r"])


def test_global_rank_ascending(spark):
    values = [5, 3, 3, None, 9, 3, 1]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id long, v long")
    got = global_rank(df, "v", "r", descending=False, buckets=4).toPandas().sort_values("id")
    assert list(got["r"]) == brute_rank(values, descending=False)


def test_global_rank_plan_has_no_single_partition_window(spark, capsys):
    df = spark.range(1000).withColumn("v", F.col("id") % 7)
    capsys.readouterr()
    global_rank(df, "v", "r", buckets=4).explain()
    plan = capsys.readouterr().out
    # The running sum over values is partitioned by bucket; the only unpartitioned
    # window is over the table of bucket sizes.
    assert "windowspecdefinition(_bucket" in plan
    assert plan.count("SinglePartition") <= 1


def test_latest_by_key_greatest_version_then_arrival(spark):
    rows = [  # key, version, arrival, value
        (1, 10, 1, "a"), (1, 10, 3, "b"), (1, 9, 9, "c"),
        (2, None, 5, "d"), (2, 1, 2, "e"),
        (3, None, 1, "f"), (3, None, 4, "g"),
        (4, 7, 1, "h"), (4, 7, 1, "h"),
    ]
    df = spark.createDataFrame(rows, "k long, ver long, arr long, val string")
    got = latest_by_key(df, "k", ["ver", "arr"]).toPandas()
    frame = pd.DataFrame(rows, columns=["k", "ver", "arr", "val"])
    frame["_ver"] = frame["ver"].fillna(-1)
    want = (frame.sort_values(["k", "_ver", "arr"]).groupby("k").tail(1)
            .drop(columns="_ver").astype({"ver": "Int64"}))
    assert_same_rows(got, want)


def test_apply_changes_folds_in_log_order_with_deletes(spark):
    snapshot = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "id long, v string")
    changes = spark.createDataFrame([
        (10, "u", 1, "a1"), (12, "d", 2, None), (11, "u", 2, "b1"),
        (13, "c", 4, "d"), (14, "d", 4, None), (15, "c", 5, "e"),
        (15, "c", 5, "e"),  # a redelivered copy
        (9, "c", 3, "c"),   # a change the snapshot already contains
    ], "seq long, op string, id long, v string")
    got = apply_changes(snapshot, changes, ["id"]).toPandas()
    assert_same_rows(got, pd.DataFrame({"id": [1, 3, 5], "v": ["a1", "c", "e"]}))
    kept = apply_changes(snapshot, changes, ["id"], keep_deleted=True).toPandas()
    assert_same_rows(kept, pd.DataFrame({"id": [1, 2, 3, 4, 5], "v": ["a1", "b1", "c", "d", "e"]}))


def test_change_feed_is_an_exact_multiset_difference(spark):
    old = spark.createDataFrame([(1, "x"), (2, "y"), (2, "y"), (3, "z")], "k long, v string")
    new = spark.createDataFrame([(1, "x"), (2, "y"), (3, "w"), (4, "q"), (4, "q")], "k long, v string")
    feed = change_feed(old, new).toPandas()
    want = pd.DataFrame({"k": [2, 3, 3, 4, 4], "v": ["y", "z", "w", "q", "q"], "diff": [-1, -1, 1, 1, 1]})
    assert_same_rows(feed, want)
    # Consolidating the feed onto old gives new.
    old_rows = [tuple(r) for r in old.collect()]
    for k, v, d in feed.itertuples(index=False):
        if d > 0:
            old_rows.append((k, v))
        else:
            old_rows.remove((k, v))
    assert sorted(old_rows) == sorted(tuple(r) for r in new.collect())


def test_keyed_upserts_reach_the_new_state(spark):
    old = spark.createDataFrame([(1, 1.0, "a"), (2, 2.0, "b"), (3, None, "c")], "k long, x double, s string")
    new = spark.createDataFrame([(1, 1.0, "a"), (2, 2.5, "b"), (3, None, "c"), (4, 4.0, None)],
                                "k long, x double, s string")
    msgs = keyed_upserts(old, new, ["k"]).toPandas()
    assert sorted(msgs["k"]) == [2, 4] and set(msgs["op"]) == {"u"}
    gone = keyed_upserts(new, old, ["k"]).toPandas()
    assert sorted(zip(gone["k"], gone["op"])) == [(2, "u"), (4, "d")]
    assert gone.loc[gone["op"] == "d", "x"].isna().all()
    assert [r["k"] for r in vanished_keys(new, old, ["k"]).collect()] == [4]


def test_lookup_side_broadcasts_only_under_the_bound(spark, capsys):
    small = spark.range(10).withColumnRenamed("id", "k")
    big = spark.range(1000).withColumnRenamed("id", "k")
    capsys.readouterr()
    big.join(lookup_side(small, max_rows=100), "k").explain()
    assert "BroadcastHashJoin" in capsys.readouterr().out
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        big.join(lookup_side(big, max_rows=100), "k").explain()
        assert "BroadcastHashJoin" not in capsys.readouterr().out
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_rounding_is_half_away_from_zero_and_exact(spark):
    rows = [(5, 2), (-5, 2), (1, 3), (2, 3), (-2, 3), (1005, 10), (7, 0), (123456789012345, 7)]
    df = spark.createDataFrame(rows, "n long, d long")
    got = [r["r"] for r in df.select(rounded_ratio(F.col("n"), F.col("d"), 100).alias("r")).collect()]
    want = [None if d == 0 else float((Decimal(n) / Decimal(d)).quantize(Decimal(1), ROUND_HALF_UP) / 100)
            for n, d in rows]
    assert got == want


def test_buckets_floor_negative_and_boundary_amounts(spark):
    cents = [0, 4999, 5000, 5001, 14999, -1, -5000, -5001]
    df = spark.createDataFrame([(c,) for c in cents], "c long")
    got = df.select(bucket_of_cents(F.col("c")).alias("b")).toPandas()["b"].tolist()
    assert got == [float((c // 5000) * 50) for c in cents]


def test_timestamp_rules(spark):
    # Made-up timestamp texts covering each rule.
    texts = ["2025-01-03T10:23:45.123456Z", "2025-01-03T10:23:45+02:00", "2025-01-03T10:23",
             "2025-01-03 10:23:45", "2025-13-45T99:00:00Z", "1735900000000.000", "1735900000000",
             "-1000.9", "", "n/a", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    out = df.select("t", iso_or_zero(F.col("t")).alias("iso"), epoch_ms_or_zero(F.col("t")).alias("ms"),
                    parse_ts_or_null(F.col("t")).alias("any")).collect()
    epoch = dt.datetime(1970, 1, 1)
    by = {r["t"]: r for r in out}
    assert by["2025-01-03T10:23:45.123456Z"]["iso"] == dt.datetime(2025, 1, 3, 10, 23, 45, 123456)
    assert by["2025-01-03T10:23:45+02:00"]["iso"] == dt.datetime(2025, 1, 3, 8, 23, 45)
    assert by["2025-01-03T10:23"]["iso"] == dt.datetime(2025, 1, 3, 10, 23)
    assert by["2025-01-03 10:23:45"]["iso"] == epoch  # a space is not the ISO separator
    assert by["2025-13-45T99:00:00Z"]["iso"] == epoch and by["2025-13-45T99:00:00Z"]["any"] is None
    assert by["1735900000000.000"]["ms"] == dt.datetime(2025, 1, 3, 10, 26, 40)
    assert by["1735900000000"]["any"] == dt.datetime(2025, 1, 3, 10, 26, 40)
    assert by["-1000.9"]["ms"] == dt.datetime(1969, 12, 31, 23, 59, 59)
    assert by[""]["iso"] == epoch and by[""]["ms"] == epoch and by["n/a"]["any"] is None
    assert by[None]["any"] is None


def test_json_object_detection(spark):
    # Made-up, deliberately broken JSON texts.
    texts = ['{"a":1}', '{}', '{"a":', '[1,2]', '"s"', '12', '', 'null', None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r["o"] for r in df.select(is_json_object(F.col("t")).alias("o")).collect()]
    assert got == [True, True, False, False, False, False, False, False, False]


def test_upsert_messages_round_trip(spark, tmp_path):
    from retailflow.sinks.upserts import read_upserted, upsert_messages, write_upsert_batch
    old = spark.createDataFrame([(1, "a", 1.5), (2, "b", 2.0), (3, "c", None)], "k long, s string, x double")
    new = spark.createDataFrame([(1, "a", 1.5), (2, "bb", 2.0), (4, "d", 4.0)], "k long, s string, x double")
    msgs = upsert_messages(keyed_upserts(old, new, ["k"]), ["k"])
    root = str(tmp_path / "upserts")
    write_upsert_batch(msgs, root, 0)
    write_upsert_batch(msgs, root, 0)  # a retried batch replaces its own messages
    state = read_upserted(spark, root, new.schema, ["k"], initial=old)
    assert_same_rows(state.toPandas(), new.toPandas())
