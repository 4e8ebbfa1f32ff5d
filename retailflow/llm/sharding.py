"""Cut a table into contiguous shards of about equal bytes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailflow.llm.components import checkpointed
from retailflow.llm.ordering import range_of

ROWS = 20_000


def sharded(df: DataFrame, shards: int = 16, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row, in the key's order: `size`, `text_crc32`, `shard` and `slot`.

    size: the text's UTF-8 bytes and one more; a null text counts as empty. Each
    range of keys gives its total; the totals before it and the rows before in the
    range give a row's place among all bytes, and equal cuts of all bytes are the
    shards. So shards differ by less than two of the largest rows. slot: a row's
    place in its shard, from 0 without gaps. Rows with a null key come first; of
    equal keys the lower checksum goes first.
    """
    text_or_empty = F.coalesce(F.col(text), F.lit(""))
    rows = df.select(F.col(key), (F.octet_length(text_or_empty) + 1).cast("long").alias("size"), F.crc32(text_or_empty.cast("binary")).alias("text_crc32"))
    rows = checkpointed(rows)
    ranged = rows.withColumn("range", range_of(rows, key, ROWS))

    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranged.groupBy("range").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))  # at most 16,384 rows
    starts = totals.select("range", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_before") for c in ("bytes", "rows")])
    everything = rows.agg(F.sum("size")).head()[0] or 1

    order = Window.partitionBy("range").orderBy(F.col(key).asc_nulls_first(), "text_crc32", "size")
    running = order.rowsBetween(Window.unboundedPreceding, 0)
    middle = F.col("bytes_before") + F.sum("size").over(running) - F.col("size") / 2
    placed = ranged.join(F.broadcast(starts), "range").select(
        key, "size", "text_crc32",
        F.least(F.floor(middle / everything * shards), F.lit(shards - 1)).cast("int").alias("shard"),
        (F.col("rows_before") + F.row_number().over(order) - 1).alias("place"),
    )
    placed = checkpointed(placed)
    first = placed.groupBy("shard").agg(F.min("place").alias("first"))
    return placed.join(F.broadcast(first), "shard").select(key, "size", "text_crc32", "shard", (F.col("place") - F.col("first")).alias("slot"))
