"""De-identification of sellers and free text, and measurement of residual privacy risk."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adweir.analytics import privacy, reports
from adweir.jobs.ingest import FEEDS, IngestJob, written_by
from adweir.jobs.maintenance import SELLER_COLUMNS, tokenize_history
from adweir.operators.deidentify import InspectionTemplate, Template
from adweir.operators.names import (
    extract_names_by_context,
    build_name_directory,
    redact_names,
)
from adweir.plans.run import SAMPLE_KEYS, Run, load_seller_token_template


def deidentify_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return partner rows with one column each tokenized, encrypted, masked and replaced."""
    columns = ("row_id", "site_tag", "products", "revenue", *SELLER_COLUMNS, "remarks")
    template = Template.load("partner_export", SAMPLE_KEYS)
    return template(Run(spark, data_dir).spread("partner_rows").select(*columns))


def deidentify_inspected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redact email addresses, card numbers, IP addresses and phone numbers in partner remarks."""
    remarks_df = Run(spark, data_dir).spread("partner_rows").select("row_id", "remarks")
    return InspectionTemplate.load("contact_data").redact(remarks_df, ["remarks"])


def person_name_redaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redact known seller names, names detected by context and @mentions in partner remarks."""
    run = Run(spark, data_dir)
    name_directory = build_name_directory(run.read("partner_rows"), "salesperson")
    remarks_df = run.spread("partner_rows").select("row_id", "remarks")
    return redact_names(remarks_df, "row_id", "remarks", name_directory)


def note_name_redaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redact seller names, and names detected by context in any note, from all sales notes."""
    run = Run(spark, data_dir)
    notes_df = run.spread("account_notes").select("note_id", "note_text")
    sellers_df = run.read("partner_rows").select("salesperson")
    names_df = extract_names_by_context(notes_df, "note_text").union(sellers_df)
    return redact_names(
        notes_df, "note_id", "note_text", build_name_directory(names_df, "name")
    )


def deidentify_all_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all four feeds with one template; return row counts and revenue per seller token."""
    run = Run(spark, data_dir)
    templates = dict.fromkeys(FEEDS, load_seller_token_template())
    job = IngestJob(
        spark, run.ingest_options(templates=templates, **run.four_sources())
    ).catch_up()
    return reports.compute_seller_totals([written_by(feed, job.raw) for feed in FEEDS])


def history_tokenize_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill tokens for plaintext sellers in the history and return the seller columns."""
    run = Run(spark, data_dir)
    raw_table = run.history()
    tokenize_history(raw_table, SAMPLE_KEYS["token"])
    return raw_table.read().select("insert_id", "source_system", *SELLER_COLUMNS)


def sensitive_column_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the sources and columns of the raw table that still contain contact or card data."""
    history_df = Run(spark, data_dir).read("ad_history")
    return privacy.scan_columns_for_pii(
        history_df, InspectionTemplate.load("contact_data")
    )


def reidentification_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile seller k-anonymity with tag, ad type and report date as quasi-identifiers."""
    return privacy.profile_k_anonymity(Run(spark, data_dir).read("ad_history"))


def seller_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster seller ids from the history and partner tables that are linked by shared names."""
    run = Run(spark, data_dir)
    history_df, partner_df = (
        run.read(t).select(*SELLER_COLUMNS) for t in ("ad_history", "partner_rows")
    )
    return privacy.cluster_seller_ids(history_df.union(partner_df))
