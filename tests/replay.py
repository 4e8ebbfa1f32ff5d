"""A plain replay of the change log, row by row, to compare jobs with."""

import json
from decimal import Decimal

import pandas as pd

from retailflow.functions import parse_ts_or_null
from retailflow.sources.schemas import TABLE_KEYS, TABLE_SCHEMAS
from retailflow.sources.tables import read_table
from pyspark.sql import functions as F


def json_object(text):
    """The object that a text holds, or None."""
    try:
        found = json.loads(text, parse_float=Decimal)
    except (TypeError, ValueError):
        return None
    return found if isinstance(found, dict) else None


class Replay:
    """Snapshot rows by key, and the log's valid records in order, for one folder."""

    def __init__(self, spark, path):
        self.spark, self.path = spark, path
        log = read_table(spark, path, "change_log").toPandas().drop_duplicates("seq").sort_values("seq")
        self.log = [r for r in log.itertuples() if json_object(r.row_key) is not None
                    and all(pd.isna(x) or json_object(x) is not None for x in (r.before, r.after))]

    def snapshot(self, table):
        rows = read_table(self.spark, self.path, table).toLocalIterator()
        return {tuple(r[k] for k in TABLE_KEYS[table]): r.asDict() for r in rows}

    def instants(self, texts):
        """Timestamp texts, read by the library's own rule, which has its own tests."""
        frame = self.spark.createDataFrame([(t,) for t in {t for t in texts if t is not None}], "t string")
        return {r.t: r.v for r in frame.select("t", parse_ts_or_null(F.col("t")).alias("v")).collect()} | {None: None}

    def row(self, table, key, image, instants=None):
        """Typed row of an image; its key comes from the record's key."""
        image = image or {}
        out = {}
        for f in TABLE_SCHEMAS[table].fields:
            v, kind = image.get(f.name), f.dataType.simpleString()
            if kind == "timestamp":
                v = instants[None if v is None else str(v)] if instants else None
            elif v is not None and kind.startswith("decimal"):
                v = Decimal(v).quantize(Decimal("0.01"))
            out[f.name] = v
        return out | dict(zip(TABLE_KEYS[table], key))

    def key(self, table, text):
        return tuple(json_object(text)[k] for k in TABLE_KEYS[table])
