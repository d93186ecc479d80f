"""Lookup joins that handle skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from adweir.session import limit_sketch_partitions

BROADCAST_LIMIT_SETTING = "spark.adweir.broadcastLimitBytes"

_DEFAULT_BROADCAST_LIMIT = 32 << 20
_FIXED_CELL_BYTES = 24
_MAX_SALT_BUCKETS = 2048


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an inner, left, semi or anti join without sending all rows of a hot key to one task.

    Estimating the lookup's size triggers an action, so pass one that is stored or cached. A small
    lookup is broadcast; otherwise the hot keys are salted.
    """
    if fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), list(join_keys), how)
    return salted_join(df, lookup_df, join_keys, how)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated in-memory size is below `spark.adweir.broadcastLimitBytes`."""
    limit = int(
        df.sparkSession.conf.get(BROADCAST_LIMIT_SETTING, str(_DEFAULT_BROADCAST_LIMIT))
    )
    row_bytes = sum(
        _estimate_size_bytes(df[field.name], field.dataType) for field in df.schema
    )
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) < limit


def _estimate_size_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate the in-memory size of a value, erring on the high side."""
    if isinstance(data_type, MapType):
        key_bytes = _estimate_size_bytes(
            F.map_keys(value), ArrayType(data_type.keyType)
        )
        return key_bytes + _estimate_size_bytes(
            F.map_values(value), ArrayType(data_type.valueType)
        )
    zero = content_bytes = F.lit(0).cast("bigint")
    if isinstance(data_type, StringType | BinaryType):
        content_bytes = F.octet_length(value)
    elif isinstance(data_type, StructType):
        content_bytes = sum(
            (
                _estimate_size_bytes(value[field.name], field.dataType)
                for field in data_type
            ),
            zero,
        )
    elif isinstance(data_type, ArrayType):
        content_bytes = F.aggregate(
            value,
            zero,
            lambda acc, x: acc + _estimate_size_bytes(x, data_type.elementType),
        )
    return F.coalesce(content_bytes, zero) + _FIXED_CELL_BYTES


def salted_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str
) -> DataFrame:
    """Run a shuffle join, salting hot keys to spread their rows across all partitions.

    A frequent-items sketch finds every key with more than one partition's share of the rows, and
    returns at most as many keys as there are partitions. Only their lookup rows are replicated. The
    salt is a hash of the row and its partition ID, so even identical rows are spread out. Unlike a
    random salt, it is deterministic when a task is recomputed.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salt_buckets = min(max(num_partitions, 2), _MAX_SALT_BUCKETS)
    key_hash = F.xxhash64(*join_keys)
    hot_key_hashes = (
        limit_sketch_partitions(df)
        .select(key_hash.alias("key"))
        .freqItems(["key"], 1 / salt_buckets)
        .first()[0]
    )
    buckets_per_key = F.when(key_hash.isin(hot_key_hashes), salt_buckets).otherwise(1)
    salted_df = df.withColumn(
        "_salt", F.pmod(F.hash(F.spark_partition_id(), *df.columns), buckets_per_key)
    )
    replicated_lookup_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), buckets_per_key - 1))
    )
    return salted_df.join(replicated_lookup_df, [*join_keys, "_salt"], how).drop(
        "_salt"
    )
