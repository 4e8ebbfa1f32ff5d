"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailflow.session import checkpoint_root


def checkpointed(df: DataFrame) -> DataFrame:
    """Written once to the cluster's shared checkpoint folder, so later reads survive lost executors."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


#: Keys that every task may hold, at most.
FEW = 1_000_000


def without_keys(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Rows of df whose key is not among the given ones; these are sent to every task only if they are few."""
    keys = checkpointed(keys.select(key).distinct())
    return df.join(F.broadcast(keys) if keys.count() <= FEW else keys, key, "left_anti").select(df.columns)


def components(edges: DataFrame) -> DataFrame:
    """Rows `node, component` for every node of the edges `a, b`; the component is its smallest node.

    Each round links every node's neighbours to the smallest of them, first the
    larger neighbours, then the smaller ones, until all are linked to the
    component's smallest node. Rounds grow with the logarithm of the longest
    chain; edges never outnumber the given ones.
    """
    links = checkpointed(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a <> b").distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").select(F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e"))
        links = checkpointed(small.select("e.a", "e.b").where("a <> b").distinct())
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).head()
        if now == before:
            break
        before = now
    nodes = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.union(links.select("b", "b").distinct())
