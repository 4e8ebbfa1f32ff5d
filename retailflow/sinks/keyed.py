"""Keyed tables that publish only what changed.

A version of a keyed table is its last full copy plus the rows that each later
version changed. A changed row carries the whole new row, ``_op`` ('u' upsert, 'd'
delete) and ``_old``, the row that it replaces (null when there was none), so the
same file is the upsert message for keyed readers and the signed delta for tables
derived from this one. Readers overlay the changed rows on the full copy; every few
versions a compaction writes a new full copy. A retried version overwrites its own
folders only, and readers follow the committed manifest, never a folder listing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from retailflow.operators.changes import overlay, same_key
from retailflow.operators.dedup import latest_by_key
from retailflow.operators.joins import among, broadcast_bound
from retailflow.session import checkpoint_root
from retailflow.sinks.versions import version_path


def transitions(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows that turn ``old`` into ``new``, with ``_op`` and the replaced row ``_old``.

    Both hold one row per key; keys whose row is equal in both give nothing.
    """
    columns = new.columns
    before = old.select(*[F.col(k).alias(f"_old_{k}") for k in keys], F.struct(*columns).alias("_old"))
    after = new.select(F.struct(*columns).alias("_new"), *keys)
    both = before.join(after, same_key(keys, "_old_"), "full_outer").where(~F.col("_old").eqNullSafe(F.col("_new")))
    row = [F.coalesce(F.col("_new")[c], F.col("_old")[c]).alias(c) if c in keys else F.col("_new")[c].alias(c) for c in columns]
    return both.select(*row, F.when(F.col("_new").isNull(), "d").otherwise("u").alias("_op"), "_old")


class KeyedTable:
    """One keyed table under ``<root>/<name>``."""

    def __init__(self, spark: SparkSession, root: str, name: str, keys: Sequence[str]):
        self.spark, self.root, self.name, self.keys = spark, f"{root.rstrip('/')}/{name}", name, list(keys)
        self.counts: dict[tuple[int, int], int] = {}

    def write_full(self, rows: DataFrame, version: int) -> None:
        rows.write.mode("overwrite").parquet(version_path(self.root, "full", version))

    def write_changed(self, rows: DataFrame, version: int) -> None:
        rows.write.mode("overwrite").parquet(version_path(self.root, "changed", version))

    def full(self, version: int) -> DataFrame:
        return self.spark.read.parquet(version_path(self.root, "full", version))

    def changed(self, after: int, upto: int, row: StructType) -> DataFrame:
        """Changed rows of the versions ``(after, upto]``, numbered by ``v``."""
        message = StructType([*row.fields, StructField("_op", StringType()), StructField("_old", row)])
        paths = [version_path(self.root, "changed", v) for v in range(after + 1, upto + 1)]
        if not paths:
            return self.spark.createDataFrame([], message).withColumn("v", F.lit(0))
        return self.spark.read.option("basePath", f"{self.root}/changed").schema(message).parquet(*paths)

    def read(self, full: DataFrame, after: int, upto: int) -> DataFrame:
        """The table at version ``upto``, from its full copy at version ``after``."""
        if upto <= after:
            return full
        changed = self.changed(after, upto, full.schema).drop("_old")
        if (after, upto) not in self.counts:
            self.counts[after, upto] = changed.count()  # from the files' footers
        n = self.counts[after, upto]
        return overlay(full, last_changes(changed, self.keys, n), self.keys, rows_at_most=n)


def last_changes(changed: DataFrame, keys: Sequence[str], rows_at_most: int) -> DataFrame:
    """The row of each key's last version ``v``.

    Of many rows only the keys are shuffled, to find those that come more than once.
    """
    if rows_at_most <= broadcast_bound(changed):
        return latest_by_key(changed, keys, "v")
    checkpoint_root(changed.sparkSession)
    again = changed.groupBy(*keys).agg(F.count("*").alias("_n")).where("_n > 1").select(*keys).checkpoint()
    n = again.count()
    once = having(changed, again, rows_at_most=n, how="left_anti")
    return once.unionByName(latest_by_key(having(changed, again, rows_at_most=n), keys, "v")) if n else changed


def having(df: DataFrame, keys: DataFrame, on: dict[str, str] | None = None, rows_at_most: int | None = None,
           how: str = "left_semi") -> DataFrame:
    """Rows of ``df`` whose key is among ``keys`` (or, with ``left_anti``, is not).

    ``on`` maps columns of ``df`` to columns of ``keys``; by default the names are
    equal. See ``retailflow.operators.joins.among``.
    """
    return among(df, keys, on or {c: c for c in keys.columns}, rows_at_most, how)
