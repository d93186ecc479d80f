"""Deduplication of redelivered messages and files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adweir.operators.json_records import extract_site_tags
from adweir.operators.lookup import join_lookup
from adweir.session import cached, default_settings, get_task_slots
from adweir.storage.file_drop import drop_files
from adweir.storage.location import AnyPath, Location
from adweir.storage.tables import AppendTable, LoadId, as_they_are
from adweir.streaming.base import StreamJob
from adweir.streaming.rollups import WindowCounts

LEDGER_SCHEMA = (
    "file_id bigint, original_file_id bigint, passed boolean, size_bytes bigint, "
    "file_name string, arrived_at timestamp_ntz, sha256 string"
)

_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def deduplicate_deliveries(tagged_df: DataFrame) -> DataFrame:
    """Return the earliest delivery of each message id.

    Requires update mode and a stream in delivery order. `dropDuplicates` would keep an arbitrary
    delivery within a batch. This aggregation keeps the earliest, and emits a message only in the
    first batch that contains it.
    """
    first_deliveries_df = (
        tagged_df.withColumn("batch_time", F.current_timestamp())
        .groupBy("message_id")
        .agg(
            F.min(F.struct("delivered_at", "publish_time", "SiteTag")).alias("first"),
            (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
        )
    )
    return first_deliveries_df.filter("is_new").select("message_id", "first.*")


class DistinctMessageCounts(WindowCounts):
    """Counts distinct messages per tag and window, no matter how late a redelivery arrives.

    Every id is retained in Spark's state store, on disk (RocksDB) unless the session overrides it.
    """

    def prepare(self, stream: DataFrame) -> DataFrame:
        return deduplicate_deliveries(extract_site_tags(stream)).select(
            "SiteTag", "publish_time"
        )

    def process(self, batch_df: DataFrame, load_id: LoadId) -> None:
        with cached(batch_df):
            # The state store only advances when the batch is evaluated, so force it even on retry.
            batch_df.count()
            super().process(batch_df, load_id)

    def start(
        self, stream: DataFrame, poll_seconds: float | None = None
    ) -> StreamingQuery:
        # The state partition count is fixed on first start. Default to one per task slot.
        shuffle_settings = {
            "spark.sql.shuffle.partitions": str(get_task_slots(self.spark))
        }
        with default_settings(self.spark, _ROCKSDB_STATE_SETTINGS | shuffle_settings):
            return super().start(stream, poll_seconds)


class DuplicateFileFilter(StreamJob):
    """Writes each distinct file to `load_folder` once and records every outcome in the ledger.

    Files are deduplicated by the SHA-256 of their content. The original is the first to arrive,
    with ties broken by lowest id. Only digests are shuffled, never contents, unless a batch has
    millions of duplicates.
    """

    def __init__(
        self, ledger: AppendTable, load_folder: AnyPath, checkpoint: AnyPath
    ) -> None:
        super().__init__(ledger.spark, checkpoint)
        self.ledger = ledger
        self.load_folder = Location(self.spark, load_folder)
        self.passed = self._state_table(LEDGER_SCHEMA)

    def process(self, batch_df: DataFrame, load_id: LoadId) -> None:
        if not self.ledger.has_load(load_id):
            self._record(batch_df, load_id)
        entries_df = self.ledger.read_loads([load_id])
        self.passed.add(entries_df.filter("passed"), load_id, combine=as_they_are)
        duplicates_df = entries_df.filter(~F.col("passed")).select("file_id")
        drop_files(
            join_lookup(batch_df, duplicates_df, ["file_id"], "left_anti"),
            self.load_folder / load_id,
        )

    def _record(self, files: DataFrame, load_id: LoadId) -> None:
        incoming_df = files.select(
            "file_id",
            "file_name",
            "arrived_at",
            F.sha2("file_bytes", 256).alias("sha256"),
            F.octet_length("file_bytes").alias("size_bytes"),
        )
        accepted_df = self.passed.read(combine=as_they_are)
        candidates_df = accepted_df.unionByName(incoming_df, allowMissingColumns=True)
        # An already accepted file remains the original, even if an older copy is received later.
        sort_key = F.struct(F.col("passed").isNull(), "arrived_at", "file_id")
        originals_df = (
            candidates_df.join(
                incoming_df.select("sha256").distinct(), "sha256", "left_semi"
            )
            .groupBy("sha256")
            .agg(F.min(sort_key)["file_id"].alias("original_file_id"))
        )
        with cached(incoming_df), cached(originals_df):
            entries_df = join_lookup(incoming_df, originals_df, ["sha256"])
            is_original = F.col("file_id") == F.col("original_file_id")
            self.ledger.append(entries_df.withColumn("passed", is_original), load_id)
