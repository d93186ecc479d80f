"""Data quality: quarantining bad records, reconciling counts and auditing loaded data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adweir.analytics import feed_quality, table_quality
from adweir.functions.json_text import decode_utf8
from adweir.jobs.csv_gate import VALIDATION_RESULT_SCHEMA, CsvValidationJob
from adweir.jobs.dead_letters import build_recovered_schema, replay_dead_letters
from adweir.jobs.ingest import IngestJob
from adweir.jobs.loader import QUARANTINE_SCHEMA, Loader
from adweir.jobs.reconcile import reconcile
from adweir.operators.json_records import conform_objects, parse_strict
from adweir.plans.run import RUN_CLOCK, Run, load_seller_token_template
from adweir.schema import COLUMN_OF_FIELD, FieldList
from adweir.sources.files import CsvFolder


def schema_file_conform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform messages to a newer schema and report the first invalid field of each."""
    fields = FieldList.bundled("served_ads")
    parsed_df = parse_strict(
        Run(spark, data_dir).spread("bus_messages"), decode_utf8(F.col("payload"))
    )
    objects_df = conform_objects(parsed_df, fields).filter("is_object")
    return objects_df.select("message_id", *fields.names, "bad_field")


def message_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the subscription and return each dead-lettered delivery with its reason."""
    run = Run(spark, data_dir)
    job = IngestJob(
        spark, run.ingest_options(messages=run.source("bus_messages"))
    ).catch_up()
    return job.quarantine.read().select(
        F.col("input_id").alias("message_id"),
        "delivered_at",
        "reason",
        F.octet_length("content").cast("bigint").alias("payload_bytes"),
    )


def lenient_message_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay dead letters with lenient JSON parsing; return those recovered into the raw table."""
    run = Run(spark, data_dir)
    job = IngestJob(
        spark, run.ingest_options(messages=run.source("bus_messages"))
    ).catch_up()
    fields = job.options.raw_fields
    recovered_table = run.append_table("recovered", build_recovered_schema(fields))
    replay_dead_letters(
        job.quarantine, recovered_table, job.raw, fields, clock=RUN_CLOCK
    )
    return recovered_table.read().drop("entry_id")


def csv_file_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each CSV file all-or-nothing and return its validation result and loaded row count."""
    run = Run(spark, data_dir)
    raw_table = run.append_table(
        "raw", FieldList.bundled("raw").struct.add("input_id", "long")
    )
    loader = Loader(
        raw_table, run.append_table("quarantine", QUARANTINE_SCHEMA), clock=RUN_CLOCK
    )
    results_table = run.append_table("verdicts", VALIDATION_RESULT_SCHEMA)
    job = CsvValidationJob(
        loader, results_table, load_seller_token_template(), run.path("checkpoint")
    )
    job.catch_up(run.stream("csv_files"))
    loaded_counts_df = (
        raw_table.read().groupBy(F.col("input_id").alias("file_id")).count()
    )
    return (
        results_table.read()
        .join(loaded_counts_df, "file_id", "left")
        .withColumn("loaded_rows", F.zeroifnull("count"))
        .drop("file_name", "arrived_at", "count")
    )


def ingest_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the ingest job's rejected, untagged, late and counted records per feed."""
    run = Run(spark, data_dir)
    job = IngestJob(spark, run.ingest_options("window_counts", **run.four_sources()))
    return reconcile(job.catch_up())


def json_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the keys and value types in both JSON feeds, including keys not in the schema."""
    run = Run(spark, data_dir)
    responses_df = run.spread("api_responses")
    messages_df = run.spread("bus_messages")
    return feed_quality.member_drift(responses_df, messages_df, list(COLUMN_OF_FIELD))


def field_list_proposal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose a type for each JSON key dropped on load and report what adding it would reject."""
    messages_df = Run(spark, data_dir).spread("bus_messages")
    return feed_quality.propose_fields(messages_df, list(COLUMN_OF_FIELD))


def csv_header_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each CSV file's header against the column order used for loading."""
    return feed_quality.audit_headers(Run(spark, data_dir).read("csv_files"))


def csv_header_rebind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest CSV files, handling reordered or missing headers and UTF-8; return the raw table."""
    return _ingest_csv_by_header(Run(spark, data_dir), "csv_files")


def csv_export_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest CSV files of any size with sender-specific layouts and return the raw table."""
    return _ingest_csv_by_header(Run(spark, data_dir), "csv_exports")


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, distinct values and anomalies in the raw table, per source and column."""
    return table_quality.profile_columns(Run(spark, data_dir).spread("ad_history"))


def source_freshness_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of three hours or more in which a source loaded no rows."""
    return table_quality.find_freshness_gaps(Run(spark, data_dir).read("ad_history"))


def site_tag_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spelling variants that split a tag's counts, each with its canonical spelling."""
    return table_quality.find_tag_variants(Run(spark, data_dir).read("ad_history"))


def tag_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days on which a tag's count spikes or drops relative to its previous week."""
    return table_quality.detect_volume_anomalies(
        Run(spark, data_dir).read("ad_history")
    )


def lateness_tolerance_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the deliveries that each of six allowed-lateness thresholds would drop."""
    return feed_quality.lateness_losses(Run(spark, data_dir).read("bus_messages"))


def delivery_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute median and tail publish-to-delivery latency for each producer."""
    return feed_quality.delay_quantiles(Run(spark, data_dir).read("bus_messages"))


def _ingest_csv_by_header(run: Run, table: str) -> DataFrame:
    folder = CsvFolder(run.unpack(table), decompress=False)
    options = run.ingest_options(csv=folder, csv_by_header=True)
    return IngestJob(run.spark, options).catch_up().raw.read()
