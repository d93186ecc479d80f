"""Individual steps of the ingest and relay jobs, for inspecting the output of each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adweir.functions.json_text import value_kind
from adweir.jobs.ingest import IngestJob
from adweir.jobs.loader import LATE, is_loadable
from adweir.operators import decode
from adweir.operators.counts import count_by_tag, count_by_window, add_trigger_timestamp
from adweir.plans.run import RUN_CLOCK, Run
from adweir.schema import FieldList
from adweir.sources.files import CsvFolder, WatchedFolder
from adweir.streaming.base import run_streams, start_foreach_batch
from adweir.streaming.rollups import WindowCounts


def file_watch_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream a watched folder and return each non-empty file once, with its size and checksum."""
    run = Run(spark, data_dir)
    files_df = WatchedFolder(run.unpack("relay_files")).stream(spark)
    metadata_df = files_df.select(
        "file_id",
        "arrived_at",
        F.octet_length("file_bytes").cast("bigint").alias("size_bytes"),
        F.sha2("file_bytes", 256).alias("sha256"),
    )
    sink = run.append_table("seen", metadata_df.schema)
    checkpoint = run.path("checkpoint")
    run_streams(
        spark,
        lambda: [
            start_foreach_batch(
                metadata_df, sink.append, name="watch", checkpoint=checkpoint
            )
        ],
    )
    return sink.read()


def compressed_file_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each compressed file is corrupt, and its record count after decompression."""
    files_df = CsvFolder(Run(spark, data_dir).unpack("csv_archives")).read(spark)
    record_count = F.zeroifnull(F.array_size(decode.extract_file_records()))
    return files_df.groupBy("file_id").agg(
        F.bool_or(F.col("file_bytes").isNull()).alias("damaged"),
        F.sum(record_count).alias("record_count"),
    )


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each CSV record as the ten fixed string columns, with its actual field count."""
    records_df = decode.split_csv(Run(spark, data_dir).spread("csv_files"))
    columns = (
        F.get("cells", index).alias(name)
        for index, name in enumerate(decode.CSV_LAYOUT)
    )
    return records_df.select(
        "file_id", "position", F.size("cells").alias("width"), *columns
    )


def line_message_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the message that the relay would publish for each line of its files."""
    messages_df = decode.lines_to_messages(Run(spark, data_dir).spread("relay_files"))
    payload_text = F.col("payload").cast("string").alias("payload_text")
    return messages_df.select("file_id", "line_no", "publish_time", payload_text)


def json_array_explode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the JSON type of each API response element, or the response's failure reason."""
    responses_df = Run(spark, data_dir).spread("api_responses")
    elements_df = decode.explode_responses(responses_df, numbers_as_written=False)
    json_type = value_kind(F.col("parsed")).alias("value_kind")
    return elements_df.select("response_id", "position", json_type, "failure")


def json_message_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delivery's decoded tag and measures, or its rejection reason and bad field."""
    messages_df = Run(spark, data_dir).spread("bus_messages")
    records_df = decode.decode_messages(messages_df, FieldList.bundled("raw"))
    return records_df.withColumnRenamed("input_id", "message_id").select(
        "message_id",
        "SiteTag",
        "Impressions",
        "Clicks",
        "Revenue",
        "reason",
        "bad_field",
    )


def bad_record_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count quarantined records by feed and reason, and flag whether they are still loaded."""
    run = Run(spark, data_dir)
    job = IngestJob(spark, run.ingest_options(**run.four_sources())).catch_up()
    return (
        job.quarantine.read()
        .groupBy("feed", "reason")
        .agg(F.count("*").alias("entries"))
        .withColumn("stored", is_loadable())
    )


def count_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per tag across the full raw history, using the count table's schema."""
    history_df = (
        Run(spark, data_dir).read("ad_history").withColumnRenamed("site_tag", "SiteTag")
    )
    return add_trigger_timestamp(count_by_tag(history_df), RUN_CLOCK)


def tumbling_window_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count streamed deliveries per tag and 30-second window, without dropping late data."""
    run = Run(spark, data_dir)
    job = WindowCounts(
        run.upsert_table("counts", WindowCounts.schema), run.path("checkpoint")
    )
    job.catch_up(run.stream("bus_messages"))
    return job.read()


def late_data_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count late messages per tag and window. The ingest job stores but does not aggregate them."""
    run = Run(spark, data_dir)
    job = IngestJob(
        spark, run.ingest_options("window_counts", messages=run.source("bus_messages"))
    )
    late_df = job.catch_up().quarantine.read().filter(F.col("reason") == LATE)
    return count_by_window(late_df).withColumnRenamed("TagCount", "dropped")
