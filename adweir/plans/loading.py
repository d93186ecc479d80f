"""Multi-source and single-source runs of the ingest job and the relay."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime, timedelta
from functools import partial
from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adweir.functions.times import get_load_timestamp
from adweir.jobs.ingest import IngestJob, IngestOptions
from adweir.jobs.maintenance import compact, evolve_schema
from adweir.jobs.relay import start_relay
from adweir.jobs.repair import LateRepair
from adweir.operators.counts import sum_deltas
from adweir.operators.decode import API_LABEL, DATABASE_LABEL, lines_to_messages
from adweir.plans.run import RUN_CLOCK, Run
from adweir.schema import COLUMN_OF_FIELD, FieldList
from adweir.session import run_concurrently
from adweir.sources.base import ParquetSource
from adweir.sources.files import CsvFolder
from adweir.sources.replay import ReplaySource
from adweir.sources.topics import FolderTopic
from adweir.storage.catalog import CatalogTable
from adweir.storage.tables import LoadId
from adweir.streaming.base import run_streams
from adweir.streaming.repeats import LEDGER_SCHEMA, DuplicateFileFilter

_MIDPOINT_TIME = RUN_CLOCK - timedelta(hours=1)


def multi_source_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all four sources and return the raw table."""
    run = Run(spark, data_dir)
    job = IngestJob(spark, run.ingest_options("window_counts", **run.four_sources()))
    return job.catch_up().raw.read()


def multi_source_tag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the ingest job's deltas into row counts per tag and 30-second window for all sources."""
    run = Run(spark, data_dir)
    job = IngestJob(spark, run.ingest_options("window_counts", **run.four_sources()))
    return sum_deltas(job.catch_up().counts.read())


def multi_source_delta_panes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all four sources, replaying the streams, and return the early and final panes."""
    run = Run(spark, data_dir)
    streams = _create_replay_streams(run)
    options = run.ingest_options(
        "window_panes", panes=True, **run.four_sources() | streams
    )
    job = IngestJob(spark, options)
    for _ in zip_longest(*streams.values()):
        job.catch_up()
    job.panes.drain()
    return job.counts.read()


def catalog_table_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed catalog tables with history, ingest, compact and resume, then query them with SQL."""
    run = Run(spark, data_dir)
    job = IngestJob(spark, run.ingest_options("window_counts", **run.four_sources()))
    column_mapping = {column: name for name, column in COLUMN_OF_FIELD.items()}
    column_mapping |= {
        "tag_count": "TagCount",
        "last_updated_timestamp": "LastUpdatedTimestamp",
    }
    for table, history_name in ((job.raw, "ad_history"), (job.counts, "tag_count_log")):
        table.append_history(
            run.read(history_name).withColumnsRenamed(column_mapping), "history"
        )
    job.catch_up()
    run_concurrently(spark, [partial(compact, job.raw), partial(compact, job.counts)])
    IngestJob(spark, job.options).catch_up()
    return spark.sql(
        f"""SELECT 'raw' AS table_kind, load_day, SiteTag, count(*) AS total,
                   sum(Revenue) AS revenue
            FROM {job.raw.name} GROUP BY ALL
            UNION ALL
            SELECT 'counts', load_day, SiteTag, sum(TagCount), NULL
            FROM {job.counts.name} GROUP BY load_day, SiteTag"""
    )


def late_window_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ingest job's message counts after reprocessing quarantined late events."""
    run = Run(spark, data_dir)
    job = IngestJob(
        spark, run.ingest_options("window_counts", messages=run.source("bus_messages"))
    )
    quarantined_df = ParquetSource.of_appends(job.catch_up().quarantine).stream(spark)
    LateRepair(job.counts, run.path("repair"), clock=RUN_CLOCK).catch_up(quarantined_df)
    return sum_deltas(job.counts.read())


def multi_source_batch_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one bounded backfill of all sources and return the three-column count table."""
    run = Run(spark, data_dir)
    job = IngestJob(spark, run.ingest_options("tag_counts", **run.four_sources()))
    return job.backfill("all").counts.read()


def api_snapshot_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest reporting API responses and return the raw table, one row per array element."""
    run = Run(spark, data_dir)
    job = IngestJob(spark, run.ingest_options(api=run.source("api_responses")))
    return job.catch_up().raw.read()


def message_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the subscription and return the raw table, one row per accepted delivery."""
    run = Run(spark, data_dir)
    job = IngestJob(spark, run.ingest_options(messages=run.source("bus_messages")))
    return job.catch_up().raw.read()


def csv_watch_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest a watched folder of CSV files and return the raw table, with sellers tokenized."""
    run = Run(spark, data_dir)
    options = run.ingest_options(
        csv=CsvFolder(run.unpack("csv_files"), decompress=False)
    )
    return IngestJob(spark, options).catch_up().raw.read()


def database_snapshot_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the partner table, overwriting source label and load time; return the raw table."""
    run = Run(spark, data_dir)
    job = IngestJob(spark, run.ingest_options(database=run.source("partner_rows")))
    return job.catch_up().raw.read()


def compressed_archive_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest plain, gzip and bzip2 files, excluding corrupt ones, and return the raw table."""
    run = Run(spark, data_dir)
    options = run.ingest_options(csv=CsvFolder(run.unpack("csv_archives")))
    return IngestJob(spark, options).catch_up().raw.read()


def ingest_restart_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the loads of three launches: midway, after all input, and with no new input."""
    run = Run(spark, data_dir)
    options = _run_ingest_twice(run, second_launch="first")
    job = IngestJob(
        spark, replace(options, clock=RUN_CLOCK + timedelta(hours=1))
    ).catch_up()

    return (
        job.raw.read()
        .groupBy("SourceSystem", "LastUpdatedTime")
        .agg(
            F.count("*").alias("row_count"),
            F.count("SiteTag").alias("tagged_rows"),
            F.sum("Revenue").alias("revenue"),
        )
    )


def ingest_relaunch_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize two launches per tag: snapshots load both times, messages and files only once."""
    options = _run_ingest_twice(
        Run(spark, data_dir), "second", first_database="partner_rows_prior"
    )
    job = IngestJob(
        spark, replace(options, clock=RUN_CLOCK + timedelta(hours=1))
    ).catch_up()
    raw_df = job.raw.read().withColumn("is_row", F.lit(True))
    deltas_df = job.counts.read().withColumnRenamed(
        "LastUpdatedTimestamp", "LastUpdatedTime"
    )
    is_snapshot = F.col("SourceSystem").isin(API_LABEL, DATABASE_LABEL)
    return (
        raw_df.unionByName(deltas_df, allowMissingColumns=True)
        .groupBy("SiteTag", "LastUpdatedTime")
        .agg(
            F.count("is_row").alias("row_count"),
            F.count_if(is_snapshot).alias("snapshot_rows"),
            F.sum("Revenue").alias("revenue"),
            F.zeroifnull(F.sum("TagCount")).alias("TagCount"),
        )
    )


def ingest_schema_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw table after adding three fields between two runs over the subscription."""
    run = Run(spark, data_dir)
    messages = run.replay("bus_messages", "delivered_at", split_at=_MIDPOINT_TIME)
    options = run.ingest_options(messages=messages)
    for fields, _ in zip(map(FieldList.bundled, ("raw", "raw_served")), messages):
        evolve_schema(CatalogTable(spark, options.raw_table), fields)
        job = IngestJob(spark, replace(options, raw_fields=fields)).catch_up()
    return job.raw.read()


def raw_table_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append a load to the stored history, retry it, and return totals per source and load day."""
    run = Run(spark, data_dir)
    raw_table = run.history()
    audit_columns = {
        "source_system": F.lit(DATABASE_LABEL),
        "last_updated_time": get_load_timestamp(RUN_CLOCK),
    }
    partner_df = run.read("partner_rows").withColumns(audit_columns)
    for _attempt in range(2):
        raw_table.append(partner_df, f"partner-{RUN_CLOCK:%Y%m%d}")
    return (
        raw_table.by_day()
        .groupBy("source_system", "load_day")
        .agg(
            F.count("*").alias("row_count"),
            F.sum("impressions").alias("impressions"),
            F.sum("revenue").alias("revenue"),
        )
    )


def resent_file_skip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate CSV files by content and return the filter's ledger."""
    run = Run(spark, data_dir)
    ledger_table = run.append_table("ledger", LEDGER_SCHEMA)
    job = DuplicateFileFilter(ledger_table, run.path("to_load"), run.path("checkpoint"))
    job.follow(run.replay("csv_files", "arrived_at"))
    return ledger_table.read().select(
        "file_id", "original_file_id", "passed", "size_bytes"
    )


def file_to_topic_relay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every line of the files in a watched folder and return the topic's messages."""
    messages_df = _relay_to_topic(Run(spark, data_dir)).read(spark)
    return messages_df.select(
        F.col("payload").cast("string").alias("payload_text"),
        F.octet_length("payload").cast("bigint").alias("payload_bytes"),
        F.size("attrs").alias("attribute_count"),
    )


def relay_ingest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the messages published by the relay and return row counts per tag and window."""
    run = Run(spark, data_dir)
    job = IngestJob(
        spark, run.ingest_options("window_counts", messages=_relay_to_topic(run))
    )
    return sum_deltas(job.catch_up().counts.read()).select(
        "SiteTag", "window_start", "TagCount"
    )


def publish_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's publish batch under the topic's message and byte limits."""
    run = Run(spark, data_dir)
    topic = FolderTopic(run.path("topic")).create(spark)
    topic.publish(lines_to_messages(run.spread("relay_files")), LoadId("relay"))
    payload_bytes = F.octet_length("payload").cast("bigint").alias("payload_bytes")
    return topic.read(spark).select("file_id", "line_no", payload_bytes, "batch_id")


def _create_replay_streams(
    run: Run, split_at: datetime | None = None
) -> dict[str, ReplaySource]:
    return {
        "messages": run.replay("bus_messages", "delivered_at", split_at),
        "csv": run.replay("csv_files", "arrived_at", split_at),
    }


def _run_ingest_twice(
    run: Run, second_launch: str, first_database: str = "partner_rows"
) -> IngestOptions:
    """Run the ingest job midway through the input and at its end; return the last run's options."""
    streams = _create_replay_streams(run, split_at=_MIDPOINT_TIME)
    options = run.ingest_options("window_counts", **run.four_sources() | streams)
    first_options = replace(
        options, clock=_MIDPOINT_TIME, database=run.source(first_database)
    )
    second_options = replace(options, launch=second_launch)
    for launch_options, *_ in zip((first_options, second_options), *streams.values()):
        IngestJob(run.spark, launch_options).catch_up()
    return second_options


def _relay_to_topic(run: Run) -> FolderTopic:
    topic = FolderTopic(run.path("topic")).create(run.spark)
    spark = run.spark
    input_dir = run.unpack("relay_files")
    checkpoint_dir = run.path("relay")
    run_streams(
        spark,
        lambda: [
            start_relay(spark, input_dir, topic, checkpoint_dir, poll_seconds=None)
        ],
    )
    return topic
