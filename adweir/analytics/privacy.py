"""Audits of PII exposure and re-identification risk in the stored data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adweir.analytics.table_quality import TEXT_COLUMNS
from adweir.operators.components import connected_components
from adweir.operators.deidentify import InspectionTemplate
from adweir.operators.lookup import join_lookup
from adweir.session import checkpoint_reliably

PLAINTEXT_COLUMNS = ("site_tag", "ad_type", "report_date")


def scan_columns_for_pii(
    history: DataFrame,
    inspection: InspectionTemplate,
    columns: Sequence[str] = TEXT_COLUMNS,
) -> DataFrame:
    """Count cells and PII findings per source, column and detector, omitting the matched values.

    Values are heavily duplicated, so each distinct one is inspected once and weighted by its count.
    """
    value_counts_df = (
        history.unpivot("source_system", list(columns), "column_name", "text")
        .filter(F.col("text").isNotNull())
        .groupBy("source_system", "column_name", "text")
        .count()
    )
    return (
        inspection.count_findings(value_counts_df, "text")
        .groupBy("source_system", "column_name", "detector")
        .agg(
            F.sum("count").alias("cell_count"),
            F.sum(F.col("count") * F.col("findings")).alias("finding_count"),
        )
    )


def profile_k_anonymity(
    history: DataFrame, quasi_identifiers: Sequence[str] = PLAINTEXT_COLUMNS
) -> DataFrame:
    """Count rows per source and `k`, the number of sellers sharing the same `quasi_identifiers`."""
    equivalence_classes_df = (
        history.filter(F.col("salesperson_id") != "")
        .groupBy("source_system", *quasi_identifiers)
        .agg(F.count_distinct("salesperson_id").alias("k"), F.count("*").alias("rows"))
    )
    source_window = Window.partitionBy("source_system")
    cumulative_share = F.sum("row_count").over(source_window.orderBy("k")) / F.sum(
        "row_count"
    ).over(source_window)
    return (
        equivalence_classes_df.groupBy("source_system", "k")
        .agg(F.count("*").alias("class_count"), F.sum("rows").alias("row_count"))
        .withColumn("share_at_most_k", cumulative_share)
    )


def cluster_seller_ids(sellers_df: DataFrame) -> DataFrame:
    """Cluster `salesperson_id`s into connected components linked by shared `salesperson` names.

    Each ID is linked only to the minimum ID for each of its names. This yields the same components
    as linking every pair, with only one edge per distinct name and ID.
    """
    id_name_pairs_df = checkpoint_reliably(
        sellers_df.filter(F.col("salesperson_id") != "")
        .select(
            F.col("salesperson_id").alias("node"), F.col("salesperson").alias("name")
        )
        .distinct()
    )
    named_df = id_name_pairs_df.filter(F.col("name") != "")
    min_ids_df = checkpoint_reliably(
        named_df.groupBy("name").agg(F.min("node").alias("anchor"))
    )
    components_df = connected_components(
        join_lookup(named_df, min_ids_df, ["name"]).select("node", "anchor")
    )

    # Each name belongs to one cluster, so count it only at its minimum ID to avoid double counting.
    members_df = checkpoint_reliably(
        id_name_pairs_df.select("node", F.lit(0).alias("names"))
        .union(min_ids_df.select("anchor", F.lit(1)))
        .groupBy("node")
        .agg(F.sum("names").alias("names"))
        .join(components_df, "node", "left")
        .select("node", F.coalesce("root", "node").alias("cluster_id"), "names")
    )
    cluster_sizes_df = members_df.groupBy("cluster_id").agg(
        F.count("*").alias("id_count"), F.sum("names").alias("name_count")
    )
    return join_lookup(members_df, cluster_sizes_df, ["cluster_id"]).select(
        F.col("node").alias("salesperson_id"), "cluster_id", "id_count", "name_count"
    )
