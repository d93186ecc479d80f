"""Stage intermediate tables on shared storage and join them back to documents."""

from __future__ import annotations

from collections.abc import Callable
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adweir.operators.lookup import fits_broadcast
from adweir.session import default_settings, get_shared_folder
from adweir.storage.location import Location

_RELEASE_SHUFFLES = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
_staging_dirs: ContextVar[list[Location]] = ContextVar("stored_folders")


def stored(df: DataFrame) -> DataFrame:
    """Write `rows` under `spark.checkpoint.dir` and read them back, so no executor's loss matters.

    Spark releases the shuffle files behind them at once, and the table when the application ends.
    """
    spark = df.sparkSession
    staging_dir = Location(spark, get_shared_folder(spark)).make_scratch_folder(
        "corpus"
    )
    _staging_dirs.get([]).append(staging_dir)
    with default_settings(spark, _RELEASE_SHUFFLES):
        df.write.parquet(f"{staging_dir}/rows")
    return spark.read.schema(df.schema).parquet(f"{staging_dir}/rows")


def keeping_only_result[**P](compute: Callable[P, DataFrame]) -> Callable[P, DataFrame]:
    """Wrap `compute` to materialize its result, then delete the tables it staged with `stored`."""

    @wraps(compute)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> DataFrame:
        staging_dirs: list[Location] = []
        token = _staging_dirs.set(staging_dirs)
        try:
            result = compute(*args, **kwargs)
        finally:
            _staging_dirs.reset(token)
        result = stored(result)
        for staging_dir in staging_dirs:
            staging_dir.withdraw()
        return result

    return wrapper


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Broadcast a staged table if it is small enough, so joins by id avoid shuffling the text."""
    return F.broadcast(df) if fits_broadcast(df) else df
