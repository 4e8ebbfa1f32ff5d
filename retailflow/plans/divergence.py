"""Where the two serving paths disagree.

One path keeps the tables current from the change log, the other rebuilds them from
raw topic messages, which carry no deletes and may be lost or cut short. Only keys
that either of them saw change can differ, so the snapshot is cut down to these
before the sides meet.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from retailflow.functions import is_json_object
from retailflow.operators.changes import same_key
from retailflow.operators.dedup import latest_by_key
from retailflow.plans.current import current_table
from retailflow.sinks.keyed import having
from retailflow.sources.changes import image_fields, typed_field, valid_changes, with_parsed_image
from retailflow.sources.schemas import BASE_TABLES, TABLE_KEYS, TABLE_SCHEMAS, TOPIC_OF_TABLE
from retailflow.sources.tables import RetailTables


def messages_by_key(messages: DataFrame, table: str) -> DataFrame:
    """The last decoded message of each key, typed, with the key's own values."""
    keys = TABLE_KEYS[table]
    own = messages.where((F.col("topic") == TOPIC_OF_TABLE[table]) & is_json_object(F.col("msg_key")) & is_json_object(F.col("value")))
    texts = StructType([StructField(k, StringType()) for k in keys])
    parsed = with_parsed_image(own.withColumn("_key", F.from_json("msg_key", texts)), "value", table, "_value")
    fields = dict(zip(TABLE_SCHEMAS[table].fieldNames(), image_fields("_value", table)))
    fields |= {k: typed_field(F.col(f"_key.{k}"), TABLE_SCHEMAS[table][k].dataType).alias(k) for k in keys}
    return latest_by_key(parsed.select(*fields.values(), "kafka_partition", "kafka_offset"), keys, ["kafka_partition", "kafka_offset"]).select(*fields)


def entity(keys: list[str]) -> Column:
    return F.concat_ws("/", *[F.col(k).cast("string") for k in keys])


def path_divergence(t: RetailTables, change_log: DataFrame, messages: DataFrame) -> DataFrame:
    """One row per key on which the paths disagree: `extra` where only the messages
    have a row, `missing` where they have none, `different` where a column differs."""
    log_rows = {r.table_name: r["count"] for r in change_log.groupBy("table_name").count().collect()}
    topic_rows = {r.topic: r["count"] for r in messages.groupBy("topic").count().collect()}
    found = []
    for table in BASE_TABLES:
        keys, n = TABLE_KEYS[table], log_rows.get(table, 0)
        direct = messages_by_key(messages, table)
        seen = valid_changes(change_log, table, distinct=False).select(*keys).union(direct.select(*keys)).distinct()
        snapshot = having(getattr(t, table), seen, rows_at_most=n + topic_rows.get(TOPIC_OF_TABLE[table], 0))
        kept = current_table(snapshot, change_log, table, rows_at_most=n)
        row = F.struct(*TABLE_SCHEMAS[table].fieldNames())
        sides = direct.select(*[F.col(k).alias(f"_k_{k}") for k in keys], row.alias("_direct")).join(kept.select(*keys, row.alias("_kept")), same_key(keys, "_k_"), "full_outer")
        problem = (F.when(F.col("_kept").isNull(), "extra").when(F.col("_direct").isNull(), "missing")
                   .when(~F.col("_kept").eqNullSafe(F.col("_direct")), "different"))
        named = sides.withColumn("problem", problem).where("problem is not null").select(
            *[F.coalesce(F.col(k), F.col(f"_k_{k}")).alias(k) for k in keys], "problem")
        found.append(named.select(F.lit(table).alias("table_name"), entity(keys).alias("entity"), "problem"))
    return reduce(DataFrame.unionByName, found)
