"""Decoding of the delivered change log.

The log arrives at least once: rows with equal ``seq`` are identical copies. Row
images are JSON text; a record is broken when its key, or an image that is not
null, is not a JSON object. Images are parsed with an all-text schema and then
cast field by field, so one odd field never blanks the whole row, and money
keeps its exact decimal value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from retailflow.functions import is_json_object, parse_ts_or_null
from retailflow.sources.schemas import TABLE_KEYS, TABLE_SCHEMAS

LOG_FIELDS = ["seq", "txn_id", "commit_ts", "table_name", "op"]
IMAGE_FIELDS = ("row_key", "before", "after")
TIMESTAMP_FIELDS = ("created_at", "updated_at")


def text_schema(table: str) -> StructType:
    """The table's columns, all read as JSON text."""
    return StructType([StructField(f.name, StringType(), True) for f in TABLE_SCHEMAS[table].fields])


def typed_field(text: Column, dtype, ts_parser=parse_ts_or_null) -> Column:
    """Cast one JSON text field to its column type; unreadable values become null."""
    if isinstance(dtype, TimestampType):
        return ts_parser(text)
    if isinstance(dtype, StringType):
        return text
    return text.try_cast(dtype)


def with_parsed_image(df: DataFrame, image: str, table: str, alias: str) -> DataFrame:
    """``df`` plus ``alias``: the JSON ``image`` parsed once into a struct of text.

    Parsing in its own projection keeps one JSON parse per row; the typed columns
    then read fields of the parsed struct (see ``image_fields``).
    """
    return df.withColumn(alias, F.from_json(F.col(image), text_schema(table)))


def image_fields(alias: str, table: str, ts_parser=parse_ts_or_null) -> list[Column]:
    """Typed columns of ``table`` from a struct parsed by ``with_parsed_image``."""
    return [typed_field(F.col(f"{alias}.{f.name}"), f.dataType, ts_parser).alias(f.name)
            for f in TABLE_SCHEMAS[table].fields]


def broken_flag() -> Column:
    image_ok = [(F.col(c).isNull() | is_json_object(F.col(c))) for c in ("before", "after")]
    return ~(is_json_object(F.col("row_key")) & image_ok[0] & image_ok[1])


def distinct_log(change_log: DataFrame) -> DataFrame:
    """One row per ``seq`` with ``copies`` = how many deliveries carried it.

    Copies are identical, so any one of them represents the change. The
    aggregate is partial per task, so redeliveries cost nothing in the shuffle.
    """
    cols = [c for c in change_log.columns if c != "seq"]
    return (change_log.groupBy("seq")
            .agg(*[F.any_value(c).alias(c) for c in cols], F.count(F.lit(1)).alias("copies")))


def decode_change_log(change_log: DataFrame) -> DataFrame:
    """One typed change record per log position, with a broken flag and copy count."""
    return distinct_log(change_log).select(
        *LOG_FIELDS, F.col("row_key").alias("key_text"), broken_flag().alias("broken"), "copies")


def quarantine_broken(change_log: DataFrame) -> DataFrame:
    """Broken records, one per seq, naming the first field that does not decode."""
    log = distinct_log(change_log)
    bad_field = (F.when(~is_json_object(F.col("row_key")), F.lit("row_key"))
                 .when(F.col("before").isNotNull() & ~is_json_object(F.col("before")), F.lit("before"))
                 .when(F.col("after").isNotNull() & ~is_json_object(F.col("after")), F.lit("after")))
    raw = (F.when(bad_field == "row_key", F.col("row_key"))
           .when(bad_field == "before", F.col("before"))
           .when(bad_field == "after", F.col("after")))
    return (log.where(broken_flag())
            .select("seq", "table_name", "op", bad_field.alias("bad_field"), raw.alias("raw")))


def valid_changes(change_log: DataFrame, table: str, distinct: bool = True) -> DataFrame:
    """Decoded valid changes of one table: log fields, key columns from ``row_key``,
    and the after image's typed columns (all null for a delete).

    Columns: seq, txn_id, commit_ts, op, the table's columns, and ``_before`` as
    a struct of the before image's typed columns. With ``distinct`` false,
    redelivered copies are kept (for consumers that fold by log position).
    """
    keys = TABLE_KEYS[table]
    log = change_log.where(F.col("table_name") == F.lit(table))
    if distinct:
        log = distinct_log(log)
    log = log.where(~broken_flag())
    key_schema = StructType([f for f in TABLE_SCHEMAS[table].fields if f.name in keys])
    log = log.withColumn("_key", F.from_json(F.col("row_key"), StructType(
        [StructField(f.name, StringType(), True) for f in key_schema.fields])))
    log = with_parsed_image(with_parsed_image(log, "after", table, "_a"), "before", table, "_b")
    after_cols = image_fields("_a", table)
    before_cols = image_fields("_b", table)
    out_cols = []
    for field, col in zip(TABLE_SCHEMAS[table].fields, after_cols):
        if field.name in keys:
            out_cols.append(typed_field(F.col(f"_key.{field.name}"), field.dataType).alias(field.name))
        else:
            out_cols.append(col)
    return log.select("seq", "txn_id", "commit_ts", "op", *out_cols,
                      F.when(F.col("before").isNotNull(), F.struct(*before_cols)).alias("_before"))


def image_timestamp_texts(change_log: DataFrame) -> DataFrame:
    """Every distinct text of created_at / updated_at in before and after images."""
    images = change_log.select(F.explode(F.array("before", "after")).alias("image"))
    images = images.where(F.col("image").isNotNull() & is_json_object(F.col("image")))
    schema = StructType([StructField(f, StringType(), True) for f in TIMESTAMP_FIELDS])
    parsed = images.select(F.from_json("image", schema).alias("j"))
    texts = parsed.select(F.explode(F.array(*[F.col("j")[f] for f in TIMESTAMP_FIELDS])).alias("text"))
    return texts.where(F.col("text").isNotNull()).distinct()
