"""Keep the five base tables (and, optionally, data products) current from the
change log read as a stream.

Each micro-batch, in one ``foreachBatch`` call:

1. joins the rows held back by the previous batch;
2. holds back rows committed within ``lateness`` of the newest commit seen so far,
   so all rows of one transaction are applied in the same batch and become visible
   together. The log doesn't say how many rows a transaction has, so a row that
   arrives later than that is still applied, but its transaction was visible in
   part; such rows are counted (``late_changes``);
3. writes the ready rows (valid and broken) under the batch's own folder -
   broken rows stay there as the quarantine, never applied;
4. writes the rows of the base tables that change, now and then full copies, and
   updates maintained products (``retailflow.streaming.maintainers``);
5. commits one manifest for the batch, which publishes all of it at once.

Structured Streaming's checkpoint records which log files were consumed, and
every write of a batch overwrites that batch's folders, so a restart neither
loses nor repeats changes. ``finish`` applies the rows still held back once the
stream has stopped. The final state equals a batch apply of the whole log,
since changes fold by log position whatever the batch boundaries.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from retailflow.sinks import versions
from retailflow.sources.changes import valid_changes
from retailflow.sources.schemas import BASE_TABLES, CHANGE_LOG
from retailflow.sources.tables import RetailTables
from retailflow.streaming.change_store import ChangeStore, summary
from retailflow.streaming.live_products import LiveProducts


def stream_source_path(folder: str, name: str) -> str:
    """A file-stream path matching ``<folder>/<name>.parquet`` whether that is one
    file or a folder of files (the file source needs a folder or a pattern)."""
    return f"{folder.rstrip('/')}/{name}.parq[u]et"


def read_change_stream(spark: SparkSession, source: str, files_per_batch: int | None = None,
                       kafka_options: dict[str, str] | None = None) -> DataFrame:
    """The change log as a stream with its declared schema.

    ``source`` is a file pattern or folder of parquet log files; with
    ``kafka_options`` the log is read from a topic whose values are JSON log rows.
    """
    if kafka_options:
        raw = spark.readStream.format("kafka").options(**kafka_options).load()
        return raw.select(F.from_json(F.col("value").cast("string"), CHANGE_LOG).alias("r")).select("r.*")
    reader = spark.readStream.schema(CHANGE_LOG)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", int(files_per_batch))
    return reader.parquet(source)


#: How long after a transaction's commit its last row may be delivered, in commit time.
LATENESS = dt.timedelta(minutes=10)


class CdcSync:
    """Applies micro-batches of the change log to a ``ChangeStore`` under ``target``."""

    def __init__(self, spark: SparkSession, snapshot: RetailTables, target: str,
                 maintainers: Sequence = (), lateness: dt.timedelta = LATENESS,
                 compact_every: int = 10, products: LiveProducts | None = None):
        self.spark = spark
        self.target = target.rstrip("/")
        self.store = ChangeStore(spark, self.target, snapshot)
        self.maintainers = list(maintainers)
        self.products = products
        self.lateness = lateness
        self.compact_every = max(1, compact_every)

    # -- one batch ---------------------------------------------------------
    def process(self, batch: DataFrame, batch_id: int) -> None:
        found = self.store.manifest()
        payload = found[1] if found else {}
        version = int(batch_id) + int(payload.get("flushes", 0))
        if found and version <= found[0]:
            return  # committed before a crash kept the stream from noting it
        self._apply(batch, version, payload, flushes=int(payload.get("flushes", 0)))

    def _apply(self, batch: DataFrame, version: int, payload: dict, flushes: int, last: bool = False) -> None:
        """``last``: nothing follows, so nothing is held back."""
        store = self.store
        incoming = batch.select(*CHANGE_LOG.fieldNames())
        if version > 0:
            incoming = incoming.unionByName(store.pending(version - 1))
        incoming = incoming.persist()
        instant = lambda name: dt.datetime.fromisoformat(payload[name]) if payload.get(name) else None
        newest = max(filter(None, (incoming.agg(F.max("commit_ts")).first()[0], instant("newest"))), default=None)
        released = instant("released")
        mark = max(filter(None, (newest and newest - self.lateness, released)), default=None)
        ready, held = incoming, incoming.limit(0)
        if not last and mark is not None:
            ready, held = incoming.where(F.col("commit_ts") < F.lit(mark)), incoming.where(F.col("commit_ts") >= F.lit(mark))
        late = self._late_rows(ready, released, version)
        store.write_received(ready, version)
        store.write_pending(held, version)
        incoming.unpersist()

        bases = list(payload.get("bases", []))
        store.apply(version, bases)
        if (version + 1) % self.compact_every == 0:
            store.compact(version, bases)
            bases.append(version)
        tables = dict(payload.get("tables", {}))
        if self.maintainers:
            tables.update(self._maintain(version, payload, bases))
        live = {}
        if self.products:
            if "as_of" not in payload:
                self.products.start(store, self.live_root)
            live = self.products.update(store, self.live_root, version, bases, payload, newest, mark, last)
        released = newest if last else mark
        versions.commit(self.spark, self.target, version, tables,
                        {"bases": bases, "flushes": flushes, "late": int(payload.get("late", 0)) + late, **live,
                         "newest": newest and newest.isoformat(), "released": released and released.isoformat()})

    def _late_rows(self, ready: DataFrame, released: dt.datetime | None, version: int) -> int:
        """Rows first delivered after others of their commit instant were released."""
        if released is None:
            return 0
        behind = ready.where(F.col("commit_ts") < F.lit(released)).select("seq").distinct()
        reach = behind.agg(F.min("seq"), F.max("seq")).first()
        if reach[0] is None:
            return 0
        earlier = self.store.received(upto=version - 1).where(F.col("seq").between(*reach)).select("seq")
        return behind.join(earlier, "seq", "left_anti").count()

    def _maintain(self, version: int, payload: dict, bases: list[int]) -> dict[str, int]:
        store = self.store
        old = store.tables(version - 1, bases)
        new = store.tables(version, bases)
        received = store.received(after=version - 1, upto=version)
        changes = {t: valid_changes(received, t) for t in BASE_TABLES}
        written = {}
        for m in self.maintainers:
            key = f"products/{m.name}"
            prev_version = payload.get("tables", {}).get(key)
            if prev_version is None:
                previous = m.initial(store.tables(-1, []))
            else:
                previous = self.spark.read.parquet(versions.version_path(self.target + "/products", m.name, prev_version))
            if hasattr(m, "store"):
                m.store, m.version = store, version
            result = m.update(previous, old, new, changes)
            versions.write_version(result, self.target + "/products", m.name, version)
            written[key] = version
            if hasattr(m, "upserts"):
                current = self.spark.read.parquet(versions.version_path(self.target + "/products", m.name, version))
                versions.write_version(m.upserts(previous, current), self.target + "/upserts", m.name, version)
                written[f"upserts/{m.name}"] = version
        return written

    # -- running -----------------------------------------------------------
    def start(self, stream: DataFrame, checkpoint: str | None = None, available_now: bool = True,
              processing_time: str | None = None) -> StreamingQuery:
        writer = (stream.writeStream.foreachBatch(self.process)
                  .option("checkpointLocation", checkpoint or f"{self.target}/_checkpoint"))
        if processing_time:
            writer = writer.trigger(processingTime=processing_time)
        elif available_now:
            writer = writer.trigger(availableNow=True)
        return writer.start()

    def finish(self) -> None:
        """Apply the rows still held back, once the stream has stopped."""
        found = self.store.manifest()
        if found is None:
            return
        last, payload = found
        moved_on = self.products and self.products.final_as_of and self.products.final_as_of > payload["as_of"]
        if not moved_on and self.store.pending(last).limit(1).count() == 0:
            return
        empty = self.spark.createDataFrame([], CHANGE_LOG)
        self._apply(empty, last + 1, payload, flushes=int(payload.get("flushes", 0)) + 1, last=True)

    def late_changes(self) -> int:
        """Log rows that came too late to be applied with the rest of their transaction."""
        found = self.store.manifest()
        return int(found[1].get("late", 0)) if found else 0

    @property
    def live_root(self) -> str:
        return f"{self.target}/live"

    def live(self, name: str, version: int | None = None) -> DataFrame:
        """A live product as published, or at an earlier version."""
        return self.products.read(self.store, self.live_root, name, version)

    def product(self, name: str) -> DataFrame:
        """The committed version of a maintained product."""
        found = self.store.manifest()
        v = found[1]["tables"][f"products/{name}"]
        return self.spark.read.parquet(versions.version_path(self.target + "/products", name, v))

    def upsert_log(self, name: str) -> DataFrame:
        """Every keyed upsert and delete a maintainer emitted, with the batch version
        that emitted it, up to the committed version (a batch that died before its
        commit is rewritten by its retry and never read)."""
        found = self.store.manifest()
        v = found[1]["tables"][f"upserts/{name}"]
        rows = self.spark.read.parquet(f"{self.target}/upserts/{name}")
        return rows.withColumnRenamed("v", "batch_version").where(F.col("batch_version") <= F.lit(v))

    def summary(self) -> DataFrame:
        return summary(self.store)


def sync_changes(spark: SparkSession, snapshot: RetailTables, source: str, target: str,
                 files_per_batch: int | None = None, maintainers: Sequence = (),
                 timeout_s: float | None = None, lateness: dt.timedelta = LATENESS,
                 products: LiveProducts | None = None) -> CdcSync:
    """Run the sync over every log file available now, then apply held rows."""
    sync = CdcSync(spark, snapshot, target, maintainers, lateness, products=products)
    query = sync.start(read_change_stream(spark, source, files_per_batch))
    if query.awaitTermination(timeout_s) is False:
        query.stop()
        raise TimeoutError(f"the change log was not applied whole within {timeout_s} s")
    if query.exception():
        raise query.exception()
    sync.finish()
    return sync
