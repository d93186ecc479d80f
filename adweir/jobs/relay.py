"""Relay job that publishes each line of each new file as a message to a topic."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from adweir.operators.decode import lines_to_messages
from adweir.sources.files import DEFAULT_CHARSET, LineFolder
from adweir.sources.topics import Topic
from adweir.streaming.base import start_foreach_batch


def start_relay(
    spark: SparkSession,
    file_pattern: str,
    topic: Topic,
    checkpoint: str,
    *,
    poll_seconds: float | None = 30,
    charset: str = DEFAULT_CHARSET,
    batch_size: int | None = None,
) -> StreamingQuery:
    """Watch `file_pattern` and publish each file once, even across restarts.

    Files are not decompressed, and line validation is left to the consumer.
    With `poll_seconds=None` the relay stops once it has caught up.
    """
    files = LineFolder(file_pattern).stream(spark, batch_size)
    return start_foreach_batch(
        lines_to_messages(files, charset),
        topic.publish,
        name="relay",
        checkpoint=checkpoint,
        poll_seconds=poll_seconds,
    )
