"""Base class and helpers for `foreachBatch` jobs with exactly-once semantics."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from adweir.session import default_settings
from adweir.sources.replay import ReplaySource
from adweir.storage.location import AnyPath, Location
from adweir.storage.tables import LoadId, UpsertTable

_LISTING_PARALLELISM_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)


def start_foreach_batch(
    stream: DataFrame,
    batch_handler: Callable[[DataFrame, LoadId], None],
    *,
    name: str,
    checkpoint: AnyPath,
    poll_seconds: float | None = None,
) -> StreamingQuery:
    """Call `batch_handler` for each micro-batch, every `poll_seconds` or, if None, until caught up.

    The load id is stable when Spark retries a batch after a failure. It includes the query id, so
    batches from a new checkpoint are never mistaken for retries from an earlier one.
    """

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        batch_handler(batch_df, LoadId(f"{name}-{query_id}", batch_id))

    writer = stream.writeStream.outputMode("update").foreachBatch(on_batch)
    if poll_seconds is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(
            processingTime=f"{round(poll_seconds * 1000)} milliseconds"
        )
    return writer.start(checkpointLocation=str(checkpoint))


def run_streams(
    spark: SparkSession, start_queries: Callable[[], Sequence[StreamingQuery]]
) -> None:
    """Start queries and await termination. If one fails, stop the others and raise its error."""
    # By default, a file stream launches one listing task per file in the batch.
    with default_settings(
        spark,
        {_LISTING_PARALLELISM_SETTING: str(spark.sparkContext.defaultParallelism)},
    ):
        active_queries = start_queries()
        try:
            while active_queries:
                active_queries = [
                    query for query in active_queries if not query.awaitTermination(1)
                ]
        finally:
            for query in active_queries:
                query.stop()


def await_processed(query: StreamingQuery) -> None:
    """Block until a running query has processed all currently available input."""
    # The first call may be unblocked by a trigger that started before the latest input arrived.
    for _ in range(2):
        query.processAllAvailable()


class StreamJob(ABC):
    """A job that transforms a stream in `prepare` and writes each micro-batch in `process`.

    State is kept in tables instead of Spark's state store when hot keys need partial aggregation
    before the shuffle, or when no watermark could ever evict it. A job writes its outputs before
    its state, so a retried batch starts from the same state.
    """

    def __init__(self, spark: SparkSession, checkpoint: AnyPath) -> None:
        self.spark = spark
        self.checkpoint = Location(spark, checkpoint)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream

    @abstractmethod
    def process(self, batch_df: DataFrame, load_id: LoadId) -> None:
        """Write one micro-batch of prepared rows. Must be idempotent for a given `load_id`."""

    def start(
        self, stream: DataFrame, poll_seconds: float | None = None
    ) -> StreamingQuery:
        """Start from the checkpoint and run every `poll_seconds` or, if None, until caught up."""
        return start_foreach_batch(
            self.prepare(stream),
            self.process,
            name=type(self).__name__,
            checkpoint=self.checkpoint / "progress",
            poll_seconds=poll_seconds,
        )

    def catch_up(self, stream: DataFrame) -> None:
        """Process all currently available input, then stop."""
        run_streams(self.spark, lambda: [self.start(stream)])

    def follow(self, replay: ReplaySource) -> None:
        """Process a replay slice by slice in a single query, stopping after the last slice."""
        query = self.start(replay.stream(self.spark), poll_seconds=0)
        try:
            for _ in replay:
                await_processed(query)
        finally:
            query.stop()

    def _state_table(self, schema: str) -> UpsertTable:
        return UpsertTable.open_or_create(self.spark, self.checkpoint / "state", schema)
