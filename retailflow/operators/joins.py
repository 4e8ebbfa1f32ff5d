"""Joins against small lookup tables.

A lookup side is broadcast only after its row count has been checked against a
bound; beyond the bound the join stays a shuffle join, where adaptive execution
splits skewed partitions (one account or product may hold a large share of all
fact rows).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailflow.operators import idsets

MAX_BROADCAST_ROWS_CONF = "retailflow.broadcast.maxRows"
DEFAULT_MAX_BROADCAST_ROWS = 2_000_000
ROWS_PER_TASK = 250_000


def broadcast_bound(df: DataFrame) -> int:
    value = df.sparkSession.conf.get(MAX_BROADCAST_ROWS_CONF, None)
    return int(value) if value else DEFAULT_MAX_BROADCAST_ROWS


def lookup_side(df: DataFrame, max_rows: int | None = None, rows_at_most: int | None = None) -> DataFrame:
    """``df`` with a broadcast hint when it has at most ``max_rows`` rows.

    ``rows_at_most`` is a known upper bound on the rows of ``df`` (for instance
    the row count of the table it was projected or filtered from); without it the
    rows are counted, which is cheap on a plain table scan (parquet row counts
    come from file footers). Use it for dimension tables and small derived tables
    whose size does not grow with the facts.
    """
    bound = max_rows if max_rows is not None else broadcast_bound(df)
    if rows_at_most is None:
        rows_at_most = df.limit(bound + 1).count()
    if rows_at_most <= bound:
        return F.broadcast(df)
    return df


def dealt_out(df: DataFrame, rows_at_most: int, *keys: str) -> DataFrame:
    """``df`` dealt out by ``keys`` to tasks of about ``ROWS_PER_TASK`` rows, as ``rows_at_most`` tells.

    Adaptive execution fills tasks by compressed bytes, a small part of what sorting and
    grouping the rows takes; it leaves a given number of tasks alone. Small tables stay as they are.
    """
    return df.repartition(-(-rows_at_most // ROWS_PER_TASK), *keys) if rows_at_most > ROWS_PER_TASK else df


def among(df: DataFrame, keys: DataFrame, on: dict[str, str], rows_at_most: int | None = None, how: str = "left_semi") -> DataFrame:
    """Rows of ``df`` whose key is among ``keys`` or, with ``left_anti``, is not; null equals null.

    ``on`` maps columns of ``df`` to columns of ``keys``. Few keys, and ids that fit
    bitmaps, go to every task, so ``df`` is only scanned.
    """
    named = keys.select(*[F.col(k).alias(f"_k_{c}") for c, k in on.items()])
    bound = broadcast_bound(df)
    if rows_at_most is None:
        rows_at_most = named.limit(bound + 1).count()
    if rows_at_most > bound and len(on) == 1:
        column = next(iter(on))
        held = idsets.bitmaps(named) if idsets.is_id(df.schema[column].dataType) and idsets.is_id(named.schema[0].dataType) else None
        if held is not None:
            found = F.col("_among") if how == "left_semi" else ~F.col("_among")
            return idsets.marked(df, column, held, "_among").where(found).select(*df.columns)
    condition = [F.col(c).eqNullSafe(F.col(f"_k_{c}")) for c in on]
    return df.join(lookup_side(named, rows_at_most=rows_at_most), condition, how)
