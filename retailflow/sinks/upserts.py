"""Keyed upsert messages, as an upsert topic or a compacted keyed table carries them.

A message has a JSON ``key`` (the key columns), a JSON ``value`` (the row; null
for a delete) and ``op`` ('u' or 'd'). Batches of messages are written under
``batch=<id>`` and overwritten on retry; a keyed reader keeps the last message
per key across batches and drops deleted keys, which turns the old state into
the new one whatever order the messages of one batch arrive in.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from retailflow.operators.changes import keyed_upserts
from retailflow.operators.dedup import latest_by_key

#: Timestamps keep their microseconds.
JSON = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def upsert_messages(changes: DataFrame, keys: Sequence[str], op: str = "op") -> DataFrame:
    """Messages from rows carrying key columns, value columns and an op column."""
    keys = list(keys)
    values = [c for c in changes.columns if c not in keys and c != op]
    value = F.when(F.col(op) == "d", F.lit(None).cast("string")).otherwise(F.to_json(F.struct(*keys, *values), JSON))
    return changes.select(F.to_json(F.struct(*keys), JSON).alias("key"), value.alias("value"), F.col(op).alias("op"))


def write_upsert_batch(messages: DataFrame, root: str, batch_id: int) -> None:
    messages.write.mode("overwrite").parquet(f"{root.rstrip('/')}/batch={int(batch_id)}")


def read_upserted(spark: SparkSession, root: str, schema: StructType, keys: Sequence[str],
                  initial: DataFrame | None = None) -> DataFrame:
    """The keyed state after every written batch, applied onto ``initial``."""
    keys = list(keys)
    msgs = spark.read.parquet(root)
    rows = msgs.select("key", "op", F.col("batch").cast("long").alias("_order"),
                       F.from_json("value", schema, JSON).alias("_row"))
    if initial is not None:
        base = initial.select(*[f.name for f in schema.fields])
        rows = base.select(F.to_json(F.struct(*keys), JSON).alias("key"), F.lit("u").alias("op"),
                           F.lit(-1).cast("long").alias("_order"),
                           F.struct(*base.columns).alias("_row")).unionByName(rows)
    latest = latest_by_key(rows, "key", "_order")
    return latest.where(F.col("op") != "d").select("_row.*")


def deliver_and_read(spark: SparkSession, old: DataFrame, new: DataFrame, keys: Sequence[str],
                     root: str) -> DataFrame:
    """Deliver ``old`` whole as batch 0 and the keyed changes to ``new`` as batch 1,
    then read back the state a keyed consumer of ``root`` holds.

    Only changed keys travel in batch 1, so its size follows the change, not the
    table; the read is one shuffle on the key.
    """
    keys = list(keys)
    write_upsert_batch(upsert_messages(old.withColumn("op", F.lit("u")), keys), root, 0)
    write_upsert_batch(upsert_messages(keyed_upserts(old, new, keys), keys), root, 1)
    return read_upserted(spark, root, new.schema, keys)
