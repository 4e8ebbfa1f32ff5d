"""Keep one row per key: the replacing-table read.

A replacing table receives every version of a row and answers with the latest
one per key. ``latest_by_key`` does that with one grouped aggregate: partial
aggregation keeps one candidate per key in every map task, so even a key that
holds a large share of all rows costs one row per task in the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _cols(names: str | Sequence[str]) -> list[str]:
    return [names] if isinstance(names, str) else list(names)


def latest_by_key(df: DataFrame, keys: str | Sequence[str],
                  order: str | Sequence[str | Column]) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order`` tuple.

    ``order`` lists version columns first and arrival columns after, so equal
    versions go to the later arrival. A null version ranks below every value.
    Column order of ``df`` is kept.
    """
    keys = _cols(keys)
    order_cols = [F.col(c) if isinstance(c, str) else c for c in _cols(order)]
    others = [c for c in df.columns if c not in keys]
    rank_key = F.struct(*[c.alias(f"_o{i}") for i, c in enumerate(order_cols)])
    picked = (df.groupBy(*keys)
              .agg(F.max_by(F.struct(*others), rank_key).alias("_row")))
    return picked.select(*keys, "_row.*").select(*df.columns)


def latest_by_arrival(df: DataFrame, keys: str | Sequence[str],
                      arrival: str | Sequence[str]) -> DataFrame:
    """One row per key with no version column: the last arrival wins."""
    return latest_by_key(df, keys, arrival)


def dedup_counts(df: DataFrame, group: str | Sequence[str], key: str) -> DataFrame:
    """Rows before and after deduplication by ``key`` within each ``group``."""
    group = _cols(group)
    return (df.groupBy(*group)
            .agg(F.count(F.lit(1)).alias("before_rows"),
                 F.count_distinct(key).alias("after_rows"))
            .withColumn("gap", F.col("before_rows") - F.col("after_rows")))
