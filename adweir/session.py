"""SparkSession setup, the shared checkpoint folder, and Spark execution helpers."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from adweir.errors import ConfigError

_SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site of every column expression slows micro-batch planning.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_CACHED_PLAN_PARTITIONING_SETTING = (
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
)


def build_session(
    app_name: str = "adweir", master: str | None = None, **conf: str
) -> SparkSession:
    """Return a UTC session with the Spark UI disabled. Other settings come from spark-submit."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return builder.config(map=_SESSION_SETTINGS | conf).getOrCreate()


def get_task_slots(spark: SparkSession) -> int:
    """Return the target parallelism. The current core count may be low under dynamic allocation."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(spark.sparkContext.defaultParallelism, shuffle_partitions)


def limit_sketch_partitions(rows: DataFrame) -> DataFrame:
    """Coalesce `rows` before an aggregation whose partial results are large sketches.

    A single task merges a group's sketches from all upstream tasks, so the partition count is
    bounded by cluster size rather than data size. This does not trigger a shuffle.
    """
    return rows.coalesce(2 * get_task_slots(rows.sparkSession))


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Only a local session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.split("[")[0] != "local":
            raise ConfigError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="adweir-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder


def checkpoint_reliably(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to shared storage to truncate lineage and survive executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` within the context. Lost cache blocks are recomputed from lineage."""
    # Let AQE coalesce small shuffle partitions first, or each would be written as a tiny file.
    with default_settings(
        rows.sparkSession, {_CACHED_PLAN_PARTITIONING_SETTING: "true"}
    ):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply `settings` within the context, skipping any already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], object]]
) -> None:
    """Run independent Spark actions concurrently and raise the first failure."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    for future in futures:
        future.result()
