"""Message topics backed by a directory (no broker required) or by Kafka.

Both deliver rows of `MESSAGE_SCHEMA` and publish rows of `publish_time`, `attrs` and `payload`.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adweir.errors import ConfigError
from adweir.functions.times import from_epoch_micros
from adweir.operators.requests import RequestLimits, pack_requests
from adweir.session import get_task_slots
from adweir.sources.base import ParquetSource, StreamSource
from adweir.storage.tables import AppendTable, LoadId

ATTRS_TYPE = "array<struct<attr_name: string, attr_value: string>>"
MESSAGE_SCHEMA = (
    "message_id bigint, publish_time timestamp_ntz, delivered_at timestamp_ntz, "
    f"attrs {ATTRS_TYPE}, payload binary"
)
PUBLISH_LIMITS = RequestLimits(max_rows=1_000, max_bytes=100_000)
# A broker message ID stores the offset in this many low bits and the partition in the high bits.
OFFSET_BITS = 48

_BATCH_SCHEMA = (
    "request_id string, rows array<struct<file_id: bigint, line_no: bigint, "
    f"publish_time: timestamp_ntz, attrs: {ATTRS_TYPE}, payload: binary>>"
)
_OFFSETS_PER_TASK = 100_000


class Topic(StreamSource, Protocol):
    def publish(self, messages_df: DataFrame, load_id: LoadId) -> None:
        """Publish messages, which must also include their source `file_id` and `line_no`."""


def get_attribute(name: str) -> Column:
    """Return the value of the first message attribute that matches `name` exactly."""
    matching_attrs = F.filter("attrs", lambda attr: attr["attr_name"] == name)
    return F.get(matching_attrs, 0)["attr_value"]


def create_heartbeat_stream(spark: SparkSession) -> DataFrame:
    """Create a stream of one row per second, with the micro-batch start time as `delivered_at`."""
    rate_df = spark.readStream.load(format="rate", numPartitions=1)
    return rate_df.select(_get_batch_time().alias("delivered_at"))


def with_heartbeat(messages_df: DataFrame) -> DataFrame:
    """Add an empty message to a live stream every second so time advances on an idle topic.

    Intended for jobs that use `delivered_at` as their clock and ignore messages without a tag or
    producer. Process any backlog first, as the first heartbeat advances that clock to the present.
    """
    heartbeat_df = create_heartbeat_stream(messages_df.sparkSession).withColumn(
        "payload", F.lit(b"")
    )
    return messages_df.unionByName(heartbeat_df, allowMissingColumns=True)


@dataclass(frozen=True)
class FolderTopic:
    """A topic stored as a table with one row per publish request. Retried loads are idempotent.

    Messages are available as soon as they are published, so `delivered_at` equals `publish_time`.
    """

    path: str
    caps: RequestLimits = PUBLISH_LIMITS

    def create(self, spark: SparkSession) -> FolderTopic:
        AppendTable.create(spark, self.path, _BATCH_SCHEMA)
        return self

    def publish(self, messages_df: DataFrame, load_id: LoadId) -> None:
        envelopes_df = messages_df.select(
            "file_id", "line_no", "publish_time", "attrs", "payload"
        )
        requests_df = pack_requests(envelopes_df, F.octet_length("payload"), self.caps)
        AppendTable(messages_df.sparkSession, self.path).append(requests_df, load_id)

    def read(self, spark: SparkSession) -> DataFrame:
        return _explode_requests(AppendTable(spark, self.path).read())

    def stream(self, spark: SparkSession, batch_size: int | None = None) -> DataFrame:
        request_source = ParquetSource.of_appends(AppendTable(spark, self.path))
        return _explode_requests(request_source.stream(spark, batch_size))


class PartitionedLog:
    """Marker for sources of `from_kafka_records` rows that deliver each partition in offset order.

    For these sources, the main job detects late data with a `PartitionClock`.
    """


@dataclass(frozen=True)
class KafkaTopic(PartitionedLog):
    """A Kafka topic with at-least-once publishing. Requires the Spark Kafka connector.

    The Kafka producer limits batches by bytes only, so setting `max_messages` is an error.
    """

    servers: str
    topic: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_bytes: int = PUBLISH_LIMITS.max_bytes
    max_messages: int | None = None

    def __post_init__(self) -> None:
        if self.max_messages is not None:
            raise ConfigError(
                "Kafka cannot cap the messages in a request, only its bytes"
            )

    def publish(self, messages_df: DataFrame, load_id: LoadId) -> None:
        options = self._options(topic=self.topic) | {"kafka.batch.size": self.max_bytes}
        to_kafka_records(messages_df).write.save(format="kafka", **options)

    def read(self, spark: SparkSession) -> DataFrame:
        options = self._options(subscribe=self.topic, includeHeaders=True)
        return from_kafka_records(spark.read.load(format="kafka", **options))

    def stream(self, spark: SparkSession, batch_size: int | None = None) -> DataFrame:
        options = self.stream_options(spark, batch_size)
        return from_kafka_records(spark.readStream.load(format="kafka", **options))

    def stream_options(
        self, spark: SparkSession, batch_size: int | None
    ) -> dict[str, object]:
        """Return reader options, defaulting to earliest offsets and micro-batches that fit in cache."""
        max_offsets = batch_size or get_task_slots(spark) * _OFFSETS_PER_TASK
        defaults = {"startingOffsets": "earliest", "maxOffsetsPerTrigger": max_offsets}
        return defaults | self._options(subscribe=self.topic, includeHeaders=True)

    def _options(self, **overrides: object) -> dict[str, object]:
        return {"kafka.bootstrap.servers": self.servers, **self.options, **overrides}


def from_kafka_records(records_df: DataFrame) -> DataFrame:
    """Convert Kafka records to messages. `delivered_at` is the publish time, not the read time."""
    partition_bits = F.shiftleft(F.col("partition").cast("bigint"), OFFSET_BITS)
    publish_time = from_epoch_micros(F.unix_micros("timestamp"))
    return records_df.select(
        (partition_bits + F.col("offset")).alias("message_id"),
        publish_time.alias("publish_time"),
        publish_time.alias("delivered_at"),
        F.col("headers").cast(ATTRS_TYPE).alias("attrs"),
        F.coalesce("value", F.lit(b"")).alias("payload"),
    )


def to_kafka_records(messages_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Convert messages to Kafka records, keeping any `extra_columns`, such as a target partition."""
    return messages_df.select(
        *extra_columns,
        F.col("payload").alias("value"),
        F.col("attrs")
        .cast("array<struct<key: string, value: binary>>")
        .alias("headers"),
    )


def _get_batch_time() -> Column:
    return from_epoch_micros(F.unix_micros(F.current_timestamp()))


def _explode_requests(requests_df: DataFrame) -> DataFrame:
    return requests_df.select(
        F.col("request_id").alias("batch_id"), F.inline("rows")
    ).withColumns(
        {
            "message_id": F.xxhash64("file_id", "line_no"),
            "delivered_at": F.col("publish_time"),
        }
    )
