"""Main ingestion job: load four feeds into an append-only raw table and a table of count deltas.

    api       snapshot at launch -+                +- raw table
    database  snapshot at launch -+- decode,       |
    messages  stream             -+  de-identify --+- count deltas per tag and window
    csv       watched folder     -+                +- quarantine, with feed and reason

The feeds share the output tables, but each has its own checkpoint and poll interval. A feed can
therefore be added or removed between runs, and a slow feed never blocks the others.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adweir.errors import ConfigError
from adweir.functions.times import interval_seconds
from adweir.jobs.loader import Loader, classify_records
from adweir.operators import decode
from adweir.operators.counts import WINDOW_SECONDS
from adweir.operators.deidentify import Deidentifier
from adweir.schema import FieldList
from adweir.session import cached, run_concurrently
from adweir.sources.base import Source, StreamSource
from adweir.sources.files import DEFAULT_CHARSET, CsvFolder
from adweir.sources.topics import PartitionedLog, create_heartbeat_stream
from adweir.storage.catalog import Sink, open_sink
from adweir.storage.location import Location
from adweir.storage.tables import AppendTable, LoadId, validate_load
from adweir.streaming.base import run_streams, start_foreach_batch
from adweir.streaming.panes import ARRIVAL_SCHEMA, FeedPanes
from adweir.streaming.partition_clock import PartitionClock, summarize_offset_ranges

SNAPSHOT_FEEDS = ("api", "database")
FEEDS = (*SNAPSHOT_FEEDS, "messages", "csv")

_LOADING_MARGIN_SECONDS = 30


@dataclass(frozen=True)
class IngestOptions:
    """Configuration for the ingestion job. At least one of the four sources is required.

    Attributes:
        raw_table, quarantine_table, count_table: Existing tables, each given as a path or a catalog
            name. Counting is disabled without a count table.
        checkpoint: Checkpoint directory. Reuse it to resume, or use a new one to start from scratch.
        launch: Launch name. A new name takes fresh snapshots, while message and file streams resume
            from their checkpoints. Reusing an earlier name resumes that launch.
        panes: Emit counts across all feeds using the `FeedPanes` trigger instead of one delta per
            load. Panes wait for the slowest feed, so use a short CSV poll interval.
        templates: De-identifiers keyed by feed name. Required for the `csv` feed.
        batch_size: Maximum files or offsets per micro-batch. The default depends on cluster size.
        raw_fields: Target schema for decoded records.
        clock: Fixed load timestamp that overrides the wall clock.
        lateness_seconds: Allowed lateness after a message's window ends, or None for no limit.
        csv_by_header: Use each file's header and byte-order mark; see `decode_csv_by_header`.
        lenient_json: Accept unquoted keys, single quotes and duplicate keys (keeping the last value).
        fail_on_fault: Fail on an invalid record instead of quarantining it.
    """

    raw_table: str
    quarantine_table: str
    checkpoint: str
    count_table: str | None = None
    api: Source | None = None
    database: Source | None = None
    messages: StreamSource | None = None
    csv: StreamSource | None = None
    templates: Mapping[str, Deidentifier] = field(default_factory=dict)
    launch: str = "first"
    panes: bool = False
    batch_size: int | None = None
    raw_fields: FieldList = field(default_factory=lambda: FieldList.bundled("raw"))
    clock: datetime | None = None
    window_seconds: int = WINDOW_SECONDS
    lateness_seconds: int | None = 0
    api_label: str = decode.API_LABEL
    database_label: str = decode.DATABASE_LABEL
    message_label: str = decode.MESSAGE_LABEL
    message_poll_seconds: float = 1
    csv_poll_seconds: float = 600
    csv_charset: str = DEFAULT_CHARSET
    csv_by_header: bool = False
    lenient_json: bool = False
    fail_on_fault: bool = False

    def __post_init__(self) -> None:
        for name in ("raw_table", "quarantine_table", "checkpoint"):
            if not getattr(self, name):
                raise ConfigError(f"{name} is required")
        if not self.feeds:
            raise ConfigError("at least one source is required")
        if self.csv and not self.templates.get("csv"):
            raise ConfigError("CSV files need a de-identification template")
        if unknown_feeds := set(self.templates) - set(FEEDS):
            raise ConfigError(
                f"templates given for unknown feeds {sorted(unknown_feeds)}"
            )
        if "SiteTag" not in self.raw_fields.names:
            raise ConfigError(
                "the raw field list needs SiteTag, by which rows are counted"
            )
        if self.panes and (not self.count_table or self.lateness_seconds != 0):
            raise ConfigError("panes need a count table, and allow no lateness")
        validate_load(self.launch)
        if self.window_seconds < 1 or (
            self.batch_size is not None and self.batch_size < 1
        ):
            raise ConfigError("window_seconds and batch_size must be positive")

    @property
    def feeds(self) -> dict[str, Source]:
        """The configured sources, keyed by feed name."""
        sources = {name: getattr(self, name) for name in FEEDS}
        return {name: source for name, source in sources.items() if source}


class IngestJob:
    """Main ingestion job. The constructor checks that all output tables exist before any reads."""

    def __init__(self, spark: SparkSession, options: IngestOptions) -> None:
        self.spark = spark
        self.options = options
        self.checkpoint = Location(spark, options.checkpoint)
        self.raw = open_sink(spark, options.raw_table)
        self.quarantine = open_sink(spark, options.quarantine_table)
        self.counts = (
            open_sink(spark, options.count_table) if options.count_table else None
        )
        self.arrivals = self.panes = None
        if options.panes:
            arrivals_dir = self.checkpoint / "arrivals"
            panes_checkpoint = self.checkpoint / "panes"
            self.arrivals = AppendTable.open_or_create(
                spark, arrivals_dir, ARRIVAL_SCHEMA
            )
            streaming_feeds = [
                feed for feed in options.feeds if feed not in SNAPSHOT_FEEDS
            ]
            self.panes = FeedPanes(
                self.counts,
                panes_checkpoint,
                streaming_feeds,
                window_seconds=options.window_seconds,
            )
        self._loader = Loader(
            self.raw,
            self.quarantine,
            self.counts,
            options.clock,
            options.window_seconds,
            options.fail_on_fault,
            self.arrivals,
        )

    def start(self) -> list[StreamingQuery]:
        """Start the streams, load the snapshots concurrently, and return the running queries."""
        if not self.panes:
            return self._start_feeds(keep_polling=True)
        # Process the backlog by its own timestamps before the heartbeat advances the watermark to now.
        self.catch_up()
        feed_queries = self._start_feeds(keep_polling=True)
        return [
            *feed_queries,
            self.panes.start(self._arrivals(live=True), poll_seconds=1),
        ]

    def catch_up(self) -> IngestJob:
        """Load all pending data, then stop. Open panes stay open."""
        run_streams(self.spark, partial(self._start_feeds, keep_polling=False))
        if self.panes:
            self.panes.catch_up(self._arrivals(live=False))
        return self

    def backfill(self, load_name: str) -> IngestJob:
        """Load all source data as a single batch and count it without windowing."""
        load_id = LoadId(f"backfill-{load_name}")
        records, _ = self._stage(load_id.writer, list(self.options.feeds))
        replace(self._loader, window_seconds=None, arrivals=None).load(records, load_id)
        return self

    def decode(self, feed: str, input_df: DataFrame) -> DataFrame:
        """Decode a feed's batch or streaming input into records, without de-identifying them."""
        options = self.options
        fields = options.raw_fields
        lenient = options.lenient_json
        if feed == "api":
            return decode.decode_responses(
                input_df, fields, options.api_label, lenient=lenient
            )
        if feed == "messages":
            return decode.decode_messages(
                input_df, fields, options.message_label, lenient=lenient
            )
        if feed == "database":
            label = options.database_label
            return decode.decode_database_rows(
                input_df, fields, label, clock=options.clock
            )
        decode_csv = (
            decode.decode_csv_by_header if options.csv_by_header else decode.decode_csv
        )
        return decode_csv(input_df, fields, charset=options.csv_charset)

    def _judged(self, feed: str, records: DataFrame, *, timed: bool) -> DataFrame:
        options = self.options
        return classify_records(
            records,
            feed,
            options.templates.get(feed),
            lateness_seconds=(
                options.lateness_seconds if timed and self.counts else None
            ),
            window_seconds=options.window_seconds,
        )

    def _start_feeds(self, keep_polling: bool) -> list[StreamingQuery]:
        queries: list[StreamingQuery] = []

        def start_feed(feed: str) -> None:
            if feed in SNAPSHOT_FEEDS:
                self._load_snapshot(feed)
            else:
                queries.append(self._start_stream(feed, keep_polling))

        try:
            run_concurrently(
                self.spark, [partial(start_feed, feed) for feed in self.options.feeds]
            )
        except BaseException:
            for query in queries:
                query.stop()
            raise
        return queries

    def _start_stream(self, feed: str, keep_polling: bool) -> StreamingQuery:
        source = self.options.feeds[feed]
        stream_df = source.stream(self.spark, self.options.batch_size)
        # Log sources are decoded per batch, but an invalid field list must still fail at startup.
        records = self.decode(feed, stream_df)
        if isinstance(source, PartitionedLog):
            partition_clock = PartitionClock(self.checkpoint / f"{feed}-clock")
            batch_handler = partial(self._load_log_batch, feed, partition_clock)
        else:
            stream_df = self._judged(feed, records, timed=True)
            batch_handler = partial(self._load_batch, feed)
        return start_foreach_batch(
            stream_df,
            batch_handler,
            name=feed,
            checkpoint=self.checkpoint / feed,
            poll_seconds=self._poll_seconds(feed) if keep_polling else None,
        )

    def _poll_seconds(self, feed: str) -> float:
        return (
            self.options.csv_poll_seconds
            if feed == "csv"
            else self.options.message_poll_seconds
        )

    def _load_batch(self, feed: str, records: DataFrame, load_id: LoadId) -> None:
        with cached(records):
            self._loader.load(records, load_id)
        source = self.options.feeds[feed]
        if isinstance(source, CsvFolder) and source.decompress:
            self._quarantine_empty_archives(source, load_id)

    def _load_log_batch(
        self,
        feed: str,
        partition_clock: PartitionClock,
        messages_df: DataFrame,
        load_id: LoadId,
    ) -> None:
        """Load a log batch. Messages are read twice, but decoded and cached only after repartitioning."""
        if partition_clock.has_passed(load_id):
            return
        with cached(summarize_offset_ranges(messages_df)) as offset_ranges_df:
            records = self.decode(
                feed, partition_clock.stamp(messages_df, offset_ranges_df)
            )
            self._load_batch(feed, self._judged(feed, records, timed=True), load_id)
            partition_clock.advance(offset_ranges_df, load_id)

    def _quarantine_empty_archives(self, source: CsvFolder, load_id: LoadId) -> None:
        """Quarantine each empty archive once. Empty files trigger a batch but do not appear in it."""
        empty_archives_df = source.empty_files(self.spark).filter("file_bytes IS NULL")
        if empty_archives_df.isEmpty():
            return
        seen_table = AppendTable.open_or_create(
            self.spark, self.checkpoint / "csv-empty", empty_archives_df.schema
        )
        load_id = LoadId(f"{load_id.writer}-empty", load_id.number)
        seen_table.append(
            empty_archives_df.join(seen_table.read(), "file_id", "anti"), load_id
        )
        records = self.decode("csv", seen_table.read_loads([load_id]))
        # The file listing runs ahead of the stream, so it must not advance the pane watermark.
        loader = replace(self._loader, counts=None, arrivals=None)
        loader.load(self._judged("csv", records, timed=False), load_id)

    def _arrivals(self, live: bool) -> DataFrame:
        """Stream the arrivals table in complete loads, since files within a load are unordered.

        When `live` is set, heartbeats advance an idle feed to its last poll time minus a margin.
        """
        now = F.col("delivered_at")
        feed_watermarks = (
            F.struct(
                F.lit(feed),
                now
                - interval_seconds(self._poll_seconds(feed) + _LOADING_MARGIN_SECONDS),
            )
            for feed in self.options.feeds
        )
        # A checkpointed query cannot change sources, so disable the heartbeat by filtering its rows.
        heartbeats_df = (
            create_heartbeat_stream(self.spark)
            .filter(F.lit(live))
            .select(F.inline(F.array(*feed_watermarks)))
        )
        reader = self.spark.readStream.schema(self.arrivals.schema)
        arrivals_df = reader.parquet(self.arrivals.loads.path, recursiveFileLookup=True)
        return arrivals_df.unionByName(
            heartbeats_df.toDF("feed", "delivered_at"), allowMissingColumns=True
        )

    def _load_snapshot(self, feed: str) -> None:
        records, launch_id = self._stage(f"{feed}-{self.options.launch}", [feed])
        self._loader.load(records, LoadId(f"{feed}-{launch_id}"))

    def _stage(self, name: str, feeds: list[str]) -> tuple[DataFrame, str]:
        """Stage `feeds` once in the checkpoint directory and return the snapshot with its unique ID.

        An API or database may return different results on a retry. Loading from the staged snapshot
        ensures that all tables receive the same rows across retries.
        """
        staging_dir = self.checkpoint / name

        def write_snapshot(temp_dir: Location) -> None:
            sources = self.options.feeds
            decoded_by_feed = {
                feed: self.decode(feed, sources[feed].read(self.spark))
                for feed in feeds
            }
            classified_dfs = (
                self._judged(feed, decoded_by_feed[feed], timed=False) for feed in feeds
            )
            reduce(DataFrame.unionByName, classified_dfs).write.parquet(temp_dir.path)
            (temp_dir / "_launch.json").write_json(uuid.uuid4().hex)

        if not staging_dir.exists():
            staging_dir.publish(write_snapshot)
        return (
            self.spark.read.parquet(staging_dir.path),
            (staging_dir / "_launch.json").read_json(),
        )


def written_by(feed: str, table: Sink) -> DataFrame:
    """Return the rows appended by `feed`, matched by load ID since CSV records can set any source."""
    return table.written_by(f"{feed}-")
