"""Change application and change feeds.

``apply_changes`` folds a table's ordered row changes into its snapshot: per key,
changes apply in log order after the snapshot row; an insert or update makes the
row equal to its after image, a delete removes it. Only the changes are aggregated,
to the last one of each key; they then replace the snapshot's rows of these keys.

``change_feed`` gives the signed difference between two versions of a table, and
``keyed_upserts`` the upsert/delete messages that turn one version into the
other for a keyed reader.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailflow.operators.dedup import latest_by_key
from retailflow.operators.joins import among

def same_key(keys: Sequence[str], prefix: str) -> list[Column]:
    """Join conditions between key columns and their prefixed twins; null equals null."""
    return [F.col(k).eqNullSafe(F.col(f"{prefix}{k}")) for k in keys]


def overlay(rows: DataFrame, changed: DataFrame, keys: Sequence[str], op: str = "_op",
            rows_at_most: int | None = None) -> DataFrame:
    """``rows`` with the rows of changed keys replaced, or removed where ``op`` is 'd'.

    Unchanged rows are only scanned: they pass no aggregate, and no shuffle either
    while the changed keys are few enough to send to every task, or fit bitmaps.
    """
    kept = among(rows, changed, {k: k for k in keys}, rows_at_most, "left_anti")
    return kept.unionByName(changed.where(F.col(op) != "d").select(*rows.columns))


def apply_changes(snapshot: DataFrame, changes: DataFrame, keys: Sequence[str],
                  keep_deleted: bool = False, rows_at_most: int | None = None) -> DataFrame:
    """Current table: ``snapshot`` with ``changes`` applied in ``seq`` order.

    ``changes`` carries ``seq``, ``op`` and the table's columns (the after image;
    null for deletes). With ``keep_deleted`` delete records are ignored, so rows
    removed at the source remain, as on an ingestion path that never sees deletes.
    ``rows_at_most``: a known bound on the number of changes.
    """
    if keep_deleted:
        changes = changes.where(F.col("op") != "d")
    latest = latest_by_key(changes.select(*snapshot.columns, "seq", "op"), list(keys), "seq")
    return overlay(snapshot, latest, keys, "op", rows_at_most)


def change_feed(old: DataFrame, new: DataFrame, diff_col: str = "diff") -> DataFrame:
    """Rows of ``new`` absent from ``old`` with +1 and rows of ``old`` absent from
    ``new`` with -1; equal rows cancel. Multiset semantics, like EXCEPT ALL."""
    cols = old.columns
    signed = (new.select(*cols, F.lit(1).alias("_d"))
              .unionByName(old.select(*cols, F.lit(-1).alias("_d"))))
    net = signed.groupBy(*cols).agg(F.sum("_d").alias("_net")).where(F.col("_net") != 0)
    # A row occurring several times more on one side yields that many feed rows.
    net = net.withColumn("_n", F.explode(F.sequence(F.lit(1), F.abs(F.col("_net")))))
    return net.select(*cols, F.signum("_net").cast("int").alias(diff_col))


def keyed_upserts(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key whose row differs between ``old`` and ``new``: op 'u' with the new
    row, or op 'd' with null values when the key is gone. Unchanged keys give no
    row. ``old`` and ``new`` hold one row per key."""
    keys = list(keys)
    values = [c for c in new.columns if c not in keys]
    o = old.select(*[F.col(k).alias(f"_old_{k}") for k in keys], F.struct(*values).alias("_old"))
    n = new.select(*keys, F.struct(*values).alias("_new"))
    # Null-safe: a key with a null part (a group of unknown category, say) is still
    # one key, so it must pair with itself rather than come out as a delete plus an upsert.
    same_key = [F.col(k).eqNullSafe(F.col(f"_old_{k}")) for k in keys]
    both = o.join(n, same_key, "full_outer")
    changed = both.where(~F.col("_old").eqNullSafe(F.col("_new")))
    gone = F.col("_new").isNull()
    op = F.when(gone, F.lit("d")).otherwise(F.lit("u"))
    key_cols = [F.when(gone, F.col(f"_old_{k}")).otherwise(F.col(k)).alias(k) for k in keys]
    return changed.select(*key_cols, op.alias("op"),
                          *[F.col("_new")[c].alias(c) for c in values])


def vanished_keys(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys present in ``old`` and absent from ``new``, as delete messages."""
    keys = list(keys)
    return (old.select(*keys).distinct().join(new.select(*keys), keys, "left_anti")
            .withColumn("op", F.lit("d")))
