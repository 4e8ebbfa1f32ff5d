"""The limit of broken messages holds for each block of offsets, however the stream is cut."""

import tempfile

import pytest

from retailflow.sources.schemas import TOPIC_MESSAGES
from retailflow.streaming.topic_ingest import TooManyBrokenMessages, TopicIngest


def broken(spark, offsets, partition=0):
    # Deliberately cut-off JSON, made up for the test.
    rows = [("cdc.shop.orders", partition, o, '{"id": 1}', '{"id": 1, "status', None) for o in offsets]
    return spark.createDataFrame(rows, TOPIC_MESSAGES)


def test_broken_messages_of_a_block_add_up_across_batches(spark):
    ingest = TopicIngest(spark, tempfile.mkdtemp(prefix="topics-"))
    ingest.process(broken(spark, range(494, 506)), 0)  # 6 in each of two blocks
    ingest.process(broken(spark, range(494, 504), partition=1), 1)
    ingest.process(broken(spark, range(494, 500)), 2)  # delivered again
    ingest.process(broken(spark, range(506, 510)), 3)  # the tenth of its block
    ingest.process(broken(spark, range(506, 510)), 3)  # a retried batch
    with pytest.raises(TooManyBrokenMessages):
        ingest.process(broken(spark, [999]), 4)
