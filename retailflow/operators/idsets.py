"""Sets of whole-number ids as bitmaps, to pick rows of a large table where they lie.

A join with millions of keys moves the whole table by key. Ids are mostly handed out in
sequence, so a bitmap holds hundreds of them in a few bytes: the set goes to every task
and the table is only scanned. Ids spread too thinly for that stay with the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ByteType, DataType, IntegerType, LongType, ShortType

from retailflow.session import checkpoint_root

# A bitmap covers 4096 ids in half a kilobyte: 64 words of 64 bits.
MAX_BITMAPS = 100_000
NO_ID = -(2 ** 63)


def is_id(dtype: DataType) -> bool:
    return isinstance(dtype, (ByteType, ShortType, IntegerType, LongType))


def _block(key: Column) -> Column:
    """The bitmap that holds an id; null ids have one of their own."""
    return F.coalesce(F.shiftright(key, 12), F.lit(NO_ID))


def _word(key: Column) -> Column:
    return F.coalesce(F.shiftright(key, 6).bitwiseAND(63), F.lit(0)).cast("int")


def _bit(key: Column) -> Column:
    return F.coalesce(key.bitwiseAND(63), F.lit(0)).cast("int")


def bitmaps(ids: DataFrame) -> DataFrame | None:
    """The values of a one-column frame as ``_block`` and ``_words``; None where they lie too thinly."""
    key = F.col(ids.columns[0]).cast("long")
    words = ids.select(_block(key).alias("_block"), _word(key).alias("_word"), _bit(key).alias("_bit")).groupBy("_block", "_word").agg(
        F.bit_or(F.expr("shiftleft(1L, _bit)")).alias("_bits"))
    checkpoint_root(ids.sparkSession)
    words = words.checkpoint()
    if words.select("_block").distinct().count() > MAX_BITMAPS:
        return None
    held = words.groupBy("_block").agg(F.map_from_entries(F.collect_list(F.struct("_word", "_bits"))).alias("_held"))
    every = F.transform(F.sequence(F.lit(0), F.lit(63)), lambda i: F.coalesce(F.col("_held")[i], F.lit(0).cast("long")))
    return held.select("_block", every.alias("_words"))


def set_sizes(ids: DataFrame, column: str, first: str, second: str) -> DataFrame:
    """One row: distinct ids with the flag ``first``, those without ``second``, and those with ``second`` alone."""
    key = F.col(column).cast("long")
    bits = ids.select(_block(key).alias("_block"), _word(key).alias("_word"), _bit(key).alias("_bit"), first, second)
    held = [F.bit_or(F.when(F.col(c), F.expr("shiftleft(1L, _bit)")).otherwise(F.lit(0).cast("long"))).alias(c) for c in (first, second)]
    words = bits.groupBy("_block", "_word").agg(*held)
    one, two = F.col(first), F.col(second)
    sizes = (one, one.bitwiseAND(F.bitwise_not(two)), two.bitwiseAND(F.bitwise_not(one)))
    return words.agg(*[F.coalesce(F.sum(F.bit_count(c)), F.lit(0)).cast("long").alias(f"_{i}") for i, c in enumerate(sizes)])


def marked(df: DataFrame, column: str, ids: DataFrame, name: str) -> DataFrame:
    """``df`` with the flag ``name``: whether the column's value is among the ids of ``bitmaps``."""
    key = F.col(column).cast("long")
    held = F.broadcast(ids.select(F.col("_block").alias("_in_block"), F.col("_words").alias("_in_words")))
    found = F.getbit(F.col("_in_words")[_word(key)], _bit(key)) == 1
    return df.join(held, _block(key) == F.col("_in_block"), "left").select(*df.columns, F.coalesce(found, F.lit(False)).alias(name))
