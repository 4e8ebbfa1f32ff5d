"""Durable state of the five base tables as the change log streams in.

Layout under ``root``:

* ``received/batch=<b>/part=<stream|flush>`` - log rows applied by batch ``b``
  (valid and broken, redeliveries included), exactly as delivered;
* ``pending/batch=<b>`` - rows held back after batch ``b`` because their
  transaction may still be incomplete;
* ``state/<table>`` - the table as a keyed table (``retailflow.sinks.keyed``): every
  batch publishes the rows that it changed, and a compaction writes a full copy now
  and then. Deleted rows stay in it, marked, so a late redelivery of an old change
  can never resurrect them;
* ``_manifest/<b>`` - the commit of batch ``b`` (see ``retailflow.sinks.versions``).

A batch reads its own log rows and the state rows of the keys that they change, so
its work follows the batch and one scan of the state, never the log's history. Every
write of a batch overwrites that batch's own folders, so a retried batch replaces
rather than adds; readers see only batches named by a committed manifest.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow.operators.changes import same_key
from retailflow.operators.dedup import latest_by_key
from retailflow.sinks import versions
from retailflow.sinks.keyed import KeyedTable, having
from retailflow.sources.changes import broken_flag, valid_changes
from retailflow.sources.schemas import BASE_TABLES, CHANGE_LOG, TABLE_KEYS
from retailflow.sources.tables import RetailTables

#: Log position of rows that the snapshot brought.
SNAPSHOT_SEQ = -(2 ** 63)


def initial_state(snapshot: DataFrame) -> DataFrame:
    return snapshot.select("*", F.lit(SNAPSHOT_SEQ).alias("_seq"), F.lit(False).alias("_gone"))


def live(state: DataFrame) -> DataFrame:
    return state.where(~F.col("_gone")).drop("_seq", "_gone")


class ChangeStore:
    def __init__(self, spark: SparkSession, root: str, snapshot: RetailTables):
        self.spark = spark
        self.root = root.rstrip("/")
        self.snapshot = snapshot
        self.keyed = {t: KeyedTable(spark, f"{self.root}/state", t, TABLE_KEYS[t]) for t in BASE_TABLES}
        self.received_rows: dict[int, dict[str, int]] = {}

    # -- paths -------------------------------------------------------------
    def received_path(self, batch: int, part: str = "stream") -> str:
        return f"{self.root}/received/batch={int(batch)}/part={part}"

    def pending_path(self, batch: int) -> str:
        return f"{self.root}/pending/batch={int(batch)}"

    # -- reads -------------------------------------------------------------
    def manifest(self) -> tuple[int, dict] | None:
        return versions.latest_manifest(self.spark, self.root)

    def received(self, after: int | None = None, upto: int | None = None) -> DataFrame:
        """Log rows received in batches ``(after, upto]``."""
        try:
            rows = self.spark.read.schema(CHANGE_LOG).parquet(f"{self.root}/received")
        except AnalysisException:
            return self.spark.createDataFrame([], CHANGE_LOG)
        if "batch" not in rows.columns:
            return self.spark.createDataFrame([], CHANGE_LOG)
        if after is not None:
            rows = rows.where(F.col("batch") > after)
        if upto is not None:
            rows = rows.where(F.col("batch") <= upto)
        return rows.select(*CHANGE_LOG.fieldNames())

    def pending(self, batch: int) -> DataFrame:
        try:
            return self.spark.read.schema(CHANGE_LOG).parquet(self.pending_path(batch))
        except AnalysisException:
            return self.spark.createDataFrame([], CHANGE_LOG)

    def state(self, table: str, upto: int, bases: list[int]) -> DataFrame:
        """One table at batch ``upto``, deleted rows included."""
        base = max((b for b in bases if b <= upto), default=-1)
        keyed = self.keyed[table]
        full = keyed.full(base) if base >= 0 else initial_state(getattr(self.snapshot, table))
        return keyed.read(full, base, upto)

    def tables(self, upto: int | None = None, bases: list[int] | None = None) -> RetailTables:
        """The live base tables as of the committed batch (or ``upto``).

        ``bases``: batches that wrote full copies, as the manifest lists them. Row
        bounds: snapshot rows plus every change received for the table.
        """
        if upto is None or bases is None:
            found = self.manifest() or (-1, {})
            upto = found[0] if upto is None else upto
            bases = found[1].get("bases", []) if bases is None else bases

        def bound(name: str):
            return lambda: self.snapshot.row_bound(name) + self.rows_received(upto).get(name, 0)

        return RetailTables(**{t: live(self.state(t, upto, bases)) for t in BASE_TABLES},
                            bounds={t: bound(t) for t in BASE_TABLES})

    def rows_received(self, upto: int) -> dict[str, int]:
        """Log rows per table up to a batch."""
        if upto not in self.received_rows:
            rows = self.received(upto=upto).groupBy("table_name").count().collect() if upto >= 0 else []
            self.received_rows[upto] = {r["table_name"]: r["count"] for r in rows}
        return self.received_rows[upto]

    def row_changes(self, table: str, batch: int) -> DataFrame:
        """Per key that a batch changed: ``_old`` and ``_new``, the live row before and after (null when there is none)."""
        rows = initial_state(getattr(self.snapshot, table))
        changed = self.keyed[table].changed(batch - 1, batch, rows.schema)
        columns = getattr(self.snapshot, table).columns
        old = F.when(~F.col("_old._gone"), F.struct(*[F.col("_old")[c].alias(c) for c in columns]))
        return changed.select(old.alias("_old"), F.when(~F.col("_gone"), F.struct(*columns)).alias("_new"))

    # -- writes ------------------------------------------------------------
    def write_received(self, rows: DataFrame, batch: int, part: str = "stream") -> None:
        rows.select(*CHANGE_LOG.fieldNames()).write.mode("overwrite").parquet(self.received_path(batch, part))

    def write_pending(self, rows: DataFrame, batch: int) -> None:
        rows.select(*CHANGE_LOG.fieldNames()).write.mode("overwrite").parquet(self.pending_path(batch))

    def apply(self, batch: int, bases: list[int]) -> None:
        """Publish the rows that the log rows received by ``batch`` change."""
        log = self.received(after=batch - 1, upto=batch)
        received = {r["table_name"]: r["count"] for r in log.groupBy("table_name").count().collect()}
        for table, keyed in self.keyed.items():
            keys, columns = keyed.keys, getattr(self.snapshot, table).columns
            state = self.state(table, batch - 1, bases)
            latest = latest_by_key(valid_changes(log, table, distinct=False).select(*columns, "seq", "op"), keys, "seq")
            known = having(state, latest.select(*keys), rows_at_most=received.get(table, 0))
            known = known.select(*[F.col(k).alias(f"_k_{k}") for k in keys], F.struct(*state.columns).alias("_old"))
            newer = latest.join(known, same_key(keys, "_k_"), "left").where(
                F.col("_old").isNull() | (F.col("seq") > F.col("_old._seq")))
            keyed.write_changed(newer.select(*columns, F.col("seq").alias("_seq"), (F.col("op") == "d").alias("_gone"),
                                             F.lit("u").alias("_op"), "_old"), batch)

    def compact(self, batch: int, bases: list[int]) -> None:
        """Write full copies as of ``batch``."""
        for table, keyed in self.keyed.items():
            keyed.write_full(self.state(table, batch, bases), batch)


def summary(store: ChangeStore) -> DataFrame:
    """Per table: live rows, applied and quarantined log positions, redeliveries."""
    spark = store.spark
    log = store.received()
    per_table = (log.groupBy("table_name")
                 .agg(F.count(F.lit(1)).alias("_rows"),
                      F.count_distinct("seq").alias("_distinct"),
                      F.count_distinct(F.when(~broken_flag(), F.col("seq"))).alias("applied"),
                      F.count_distinct(F.when(broken_flag(), F.col("seq"))).alias("quarantined")))
    tables = store.tables()
    live_counts = None
    for name in BASE_TABLES:
        counted = getattr(tables, name).agg(F.count(F.lit(1)).alias("live_rows")).select(
            F.lit(name).alias("table_name"), "live_rows")
        live_counts = counted if live_counts is None else live_counts.unionByName(counted)
    out = live_counts.join(per_table, "table_name", "left")
    zero = F.lit(0).cast("bigint")
    return out.select("table_name", "live_rows",
                      F.coalesce("applied", zero).alias("applied"),
                      F.coalesce("quarantined", zero).alias("quarantined"),
                      F.coalesce(F.col("_rows") - F.col("_distinct"), zero).alias("redelivered"))




def transaction_visibility(store: ChangeStore, change_log: DataFrame) -> DataFrame:
    """Per committed version: transactions visible and those visible only in part.

    A transaction is visible in part when some, but not all, of its log positions
    have been applied by that version.
    """
    found = store.manifest()
    sizes = (change_log.select("txn_id", "seq").distinct()
             .groupBy("txn_id").agg(F.count(F.lit(1)).alias("_size")))
    received = store.received()
    try:
        received = store.spark.read.schema(CHANGE_LOG).parquet(f"{store.root}/received")
    except AnalysisException:
        pass
    last = found[0] if found else -1
    per_batch = received.select("batch", "txn_id", "seq").distinct()
    frames = []
    for version in range(last + 1):
        upto = (per_batch.where(F.col("batch") <= version).select("txn_id", "seq").distinct()
                .groupBy("txn_id").agg(F.count(F.lit(1)).alias("_seen")).join(sizes, "txn_id"))
        frames.append(upto.agg(F.count(F.lit(1)).alias("visible_transactions"),
                               F.count(F.when(F.col("_seen") != F.col("_size"), 1)).alias("partial_transactions"))
                      .select(F.lit(version).cast("bigint").alias("version"), "visible_transactions",
                              "partial_transactions"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
