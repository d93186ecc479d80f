"""Accounting for every input record of the main job."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adweir.errors import ConfigError, ImbalanceError
from adweir.jobs.dead_letters import REPLAY_WRITER
from adweir.jobs.ingest import IngestJob, written_by
from adweir.jobs.loader import LATE, is_loadable
from adweir.jobs.repair import LateRepair
from adweir.session import checkpoint_reliably
from adweir.sources.pieces import get_record_offset

_RECONCILIATION_METRICS = (
    "inputs",
    "failed_inputs",
    "record_count",
    "rejected",
    "stored",
    "untagged",
    "late",
    "counted",
)


def reconcile(job: IngestJob, rows_before: int = 0, count_before: int = 0) -> DataFrame:
    """One row per feed that says what became of its records; raises unless the figures balance.

    Inputs and records are counted afresh from the sources, and the rest from the tables that the
    job wrote. Run it when the job has caught up and the sources still hold what it read.

    The raw and count tables must hold nothing else but replayed dead letters, repairs of late
    messages, and the `rows_before` and total `count_before` that they started with.
    """
    if job.counts is None:
        raise ConfigError("reconciling needs the job's count table")
    tallies = [
        tally.withColumn("feed", F.lit(feed))
        for feed in job.options.feeds
        for tally in _compute_feed_counts(job, feed)
    ]
    figures = checkpoint_reliably(
        reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tallies)
        .groupBy("feed")
        .agg(
            *(
                F.coalesce(F.sum(name), F.lit(0)).alias(name)
                for name in _RECONCILIATION_METRICS
            )
        )
    )
    if unbalanced := figures.filter(~_is_balanced()).first():
        raise ImbalanceError(f"the figures do not balance: {unbalanced.asDict()}")
    _raise_on_unexplained_loads(job, figures, rows_before, count_before)
    return figures


def _raise_on_unexplained_loads(
    job: IngestJob, figures: DataFrame, rows_before: int, count_before: int
) -> None:
    def total(counts: DataFrame) -> int:
        return counts.agg(F.sum("TagCount")).first()[0] or 0

    fed = figures.agg(
        *(F.sum(name).alias(name) for name in _RECONCILIATION_METRICS)
    ).first()
    replayed = min(written_by(REPLAY_WRITER, job.raw).count(), fed.rejected)
    repaired = min(total(written_by(LateRepair.__name__, job.counts)), fed.late)
    unfired = job.panes.unfired() if job.panes else 0
    stray_rows = job.raw.read().count() - rows_before - fed.stored - replayed
    stray_count = (
        total(job.counts.read()) + unfired - count_before - fed.counted - repaired
    )
    if stray_rows or stray_count:
        raise ImbalanceError(
            f"no feed explains {stray_rows} rows and a count of {stray_count}"
        )


def _is_balanced() -> Column:
    return F.expr(
        "record_count = rejected + stored AND stored = untagged + late + counted"
    )


def _compute_feed_counts(job: IngestJob, feed: str) -> list[DataFrame]:
    inputs = job.options.feeds[feed].read(job.spark)
    # Responses and files hold many records, and can also fail as a whole.
    is_record = F.col("position").isNotNull() if feed in ("api", "csv") else F.lit(True)
    if job.arrivals:
        counted = written_by(feed, job.arrivals).agg(F.count("SiteTag"))
    else:
        counted = written_by(feed, job.counts).agg(F.sum("TagCount"))
    return [
        inputs.agg(F.count_if(get_record_offset(inputs) == 0).alias("inputs")),
        job.decode(feed, inputs).agg(F.count_if(is_record).alias("record_count")),
        written_by(feed, job.quarantine).agg(
            F.count_if(~is_record).alias("failed_inputs"),
            F.count_if(is_record & ~is_loadable()).alias("rejected"),
            F.count_if(F.col("reason") == LATE).alias("late"),
        ),
        written_by(feed, job.raw).agg(
            F.count("*").alias("stored"),
            F.count_if(F.col("SiteTag").isNull()).alias("untagged"),
        ),
        counted.toDF("counted"),
    ]
