"""Consume the raw topics as a stream into one raw table per base table.

Each micro-batch (one ``foreachBatch`` call) classifies messages as decoded,
tombstone (null value) or broken (not a JSON object), checks the broken-message
limit, writes decoded rows to their table's folder, broken ones to a quarantine
folder, and per-topic counts to a stats folder - each under ``batch=<id>`` and
overwritten on retry, so a retried batch adds nothing. Reads deduplicate by key:
the latest (partition, offset) per ``msg_key`` wins, and since deletes never
arrive on this path, deleted rows stay.

The broken-message limit is applied per block of consecutive offsets of one
topic partition (``block_rows`` offsets), the unit a topic consumer polls. A block's
broken messages add up across micro-batches, so the tolerance does not depend on how
the stream is cut.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from retailflow.operators.dedup import latest_by_arrival
from retailflow.sources.schemas import BASE_TABLES, TOPIC_MESSAGES, TOPIC_OF_TABLE
from retailflow.sources.topics import ARRIVAL, decode_topic, message_kind

MAX_BROKEN_PER_BLOCK = 10
BLOCK_ROWS = 500


class TooManyBrokenMessages(RuntimeError):
    pass


class TopicIngest:
    def __init__(self, spark: SparkSession, target: str, max_broken: int = MAX_BROKEN_PER_BLOCK,
                 block_rows: int = BLOCK_ROWS):
        self.spark = spark
        self.target = target.rstrip("/")
        self.max_broken = max_broken
        self.block_rows = block_rows

    def process(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.withColumn("_kind", message_kind()).persist()
        block = F.floor(F.col("kafka_offset") / F.lit(self.block_rows))
        place = ["topic", "kafka_partition", "kafka_offset"]
        broken = batch.where(F.col("_kind") == "broken").select(*place)
        first = broken.agg(F.min(block)).first()[0]
        if first is not None:
            broken = broken.unionByName(self.quarantined(batch_id, first * self.block_rows).select(*place))
        # Blocks are judged whole: an offset that was delivered twice counts once.
        worst = (broken.distinct().groupBy("topic", "kafka_partition", block.alias("_block"))
                 .agg(F.count(F.lit(1)).alias("n"))
                 .agg(F.max("n")).first()[0])
        if worst is not None and worst > self.max_broken:
            batch.unpersist()
            raise TooManyBrokenMessages(
                f"batch {batch_id}: {worst} broken messages in one block (limit {self.max_broken})")
        for table in BASE_TABLES:
            decode_topic(batch.drop("_kind"), table).write.mode("overwrite").parquet(
                f"{self.target}/raw/{table}/batch={int(batch_id)}")
        (batch.where(F.col("_kind") == "broken").drop("_kind")
         .write.mode("overwrite").parquet(f"{self.target}/quarantine/batch={int(batch_id)}"))
        (batch.groupBy("topic")
         .agg(F.count(F.lit(1)).alias("messages"),
              F.count(F.when(F.col("_kind") == "decoded", 1)).alias("decoded"),
              F.count(F.when(F.col("_kind") == "tombstone", 1)).alias("tombstones"),
              F.count(F.when(F.col("_kind") == "broken", 1)).alias("broken"))
         .write.mode("overwrite").parquet(f"{self.target}/stats/batch={int(batch_id)}"))
        batch.unpersist()

    def quarantined(self, before: int, from_offset: int) -> DataFrame:
        """Broken messages of earlier batches from an offset on."""
        try:
            kept = self.spark.read.schema(TOPIC_MESSAGES).parquet(f"{self.target}/quarantine")
        except AnalysisException:
            return self.spark.createDataFrame([], TOPIC_MESSAGES)
        return kept.where((F.col("batch") < int(before)) & (F.col("kafka_offset") >= F.lit(int(from_offset))))

    def start(self, source: str, files_per_batch: int | None = None,
              kafka_options: dict[str, str] | None = None) -> StreamingQuery:
        if kafka_options:
            raw = self.spark.readStream.format("kafka").options(**kafka_options).load()
            stream = raw.select(F.col("topic"), F.col("partition").cast("int").alias("kafka_partition"),
                                F.col("offset").alias("kafka_offset"),
                                F.col("key").cast("string").alias("msg_key"),
                                F.col("value").cast("string").alias("value"),
                                F.col("timestamp").alias("broker_ts"))
        else:
            reader = self.spark.readStream.schema(TOPIC_MESSAGES)
            if files_per_batch:
                reader = reader.option("maxFilesPerTrigger", int(files_per_batch))
            stream = reader.parquet(source)
        return (stream.writeStream.foreachBatch(self.process)
                .option("checkpointLocation", f"{self.target}/_checkpoint")
                .trigger(availableNow=True).start())

    # -- reads -------------------------------------------------------------
    def raw(self, table: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.target}/raw/{table}")

    def table(self, table: str) -> DataFrame:
        """The replacing read: latest decoded image per key."""
        return latest_by_arrival(self.raw(table).drop("batch"), "msg_key", ARRIVAL).drop(*ARRIVAL)

    def summary(self) -> DataFrame:
        try:
            stats = self.spark.read.parquet(f"{self.target}/stats")
        except AnalysisException:
            stats = self.spark.createDataFrame([], "topic string, messages bigint, decoded bigint, "
                                                   "tombstones bigint, broken bigint")
        totals = stats.groupBy("topic").agg(*[F.sum(c).cast("bigint").alias(c)
                                              for c in ("messages", "decoded", "tombstones", "broken")])
        keys = None
        for table in BASE_TABLES:
            try:
                k = self.raw(table).agg(F.count_distinct("msg_key").alias("distinct_keys"))
            except AnalysisException:
                continue
            k = k.select(F.lit(TOPIC_OF_TABLE[table]).alias("topic"), "distinct_keys")
            keys = k if keys is None else keys.unionByName(k)
        out = totals.join(keys, "topic", "left") if keys is not None else totals.withColumn(
            "distinct_keys", F.lit(0).cast("bigint"))
        return out.select("topic", "messages", "decoded", "tombstones", "broken",
                          F.coalesce("distinct_keys", F.lit(0).cast("bigint")).alias("distinct_keys"))


def ingest_topics(spark: SparkSession, source: str, target: str, files_per_batch: int | None = None,
                  timeout_s: float | None = None) -> TopicIngest:
    ingest = TopicIngest(spark, target)
    query = ingest.start(source, files_per_batch)
    if query.awaitTermination(timeout_s) is False:
        query.stop()
        raise TimeoutError(f"the topics were not read whole within {timeout_s} s")
    if query.exception():
        raise query.exception()
    return ingest
