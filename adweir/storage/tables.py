"""Parquet tables with exactly-once writes.

`foreachBatch` and job schedulers both retry work after a failure. Every write therefore has a load
id and is committed by a single directory rename, so retries are idempotent and partial writes are
never visible. Like Spark's own streaming checkpoints, this requires atomic renames.

This module never deletes committed data. `superseded()` lists the paths that retention may remove.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Collection, Iterable, Mapping
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from adweir.errors import ConfigError, MissingTableError, WriteConflictError
from adweir.session import cached
from adweir.storage.location import AnyPath, Location

Combine = Callable[[DataFrame], DataFrame]


class LoadId(NamedTuple):
    """Identifies a write by its writer and an increasing per-writer sequence number."""

    writer: str
    number: int = 0

    def __str__(self) -> str:
        return f"{self.writer}.n{self.number:010d}"


def as_they_are(rows: DataFrame) -> DataFrame:
    """Return `rows` unchanged: the identity `Combine`, for rows that need no aggregation."""
    return rows


def validate_load[Load: (LoadId, str)](load_id: Load) -> Load:
    if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_.-]*", str(load_id)):
        raise ConfigError(
            f"load id {str(load_id)!r} must be letters, digits, '_', '.' and '-'"
        )
    return load_id


def conform_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Match `schema` by name, dropping extra columns and adding missing nullable ones as null."""
    columns = set(rows.columns)
    if missing := [f.name for f in schema if not f.nullable and f.name not in columns]:
        raise ConfigError(f"the table requires the columns {missing}")
    return rows.to(schema.toNullable())


class _Table:
    """A table directory with a declared schema. It must be created before it can be opened."""

    _subfolders: tuple[str, ...]

    def __init__(self, spark: SparkSession, path: AnyPath) -> None:
        self.spark = spark
        self.root = Location(spark, path)
        if not (self.root / "_schema.json").exists():
            raise MissingTableError(f"table {path} does not exist; create it first")
        self.schema = StructType.fromJson((self.root / "_schema.json").read_json())

    @classmethod
    def create(
        cls, spark: SparkSession, path: AnyPath, schema: StructType | str
    ) -> Self:
        """Create an empty table. Fails instead of overwriting if `path` already exists."""
        struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema

        def initialize_table(staging_dir: Location) -> None:
            (staging_dir / "_schema.json").write_json(struct.jsonValue())
            for name in cls._subfolders:
                (staging_dir / name).make_folder()

        if not Location(spark, path).publish(initialize_table):
            raise WriteConflictError(f"{path} already exists")
        return cls(spark, path)

    @classmethod
    def open_or_create(
        cls, spark: SparkSession, path: AnyPath, schema: StructType | str
    ) -> Self:
        exists = Location(spark, path).exists()
        return cls(spark, path) if exists else cls.create(spark, path, schema)

    @property
    def path(self) -> str:
        return self.root.path

    def _scan(self, directories: Iterable[Location]) -> DataFrame:
        paths = [directory.path for directory in directories]
        if not paths:
            return self.spark.range(0).select().to(self.schema.toNullable()).limit(0)
        return self.spark.read.schema(self.schema).parquet(
            *paths, recursiveFileLookup=True
        )


class AppendTable(_Table):
    """An append-only table that is safe for concurrent writers.

    Each load is a directory under `loads/`. A rewrite adds a base snapshot under `bases/` that
    supersedes the loads it read. Loads appended during the rewrite remain visible.
    """

    _subfolders = ("loads", "bases")

    @property
    def loads(self) -> Location:
        return self.root / "loads"

    @property
    def appended_files(self) -> str:
        """The source path for reading the table as a stream."""
        return self.loads.path

    def has_load(self, load_id: LoadId | str) -> bool:
        return (self.loads / validate_load(load_id)).exists()

    def append(self, rows: DataFrame, load_id: LoadId | str) -> bool:
        """Append `rows` atomically. An empty input or a retry is a no-op and returns False."""

        def write(staging_dir: Location) -> bool:
            conform_to_schema(rows, self.schema).write.parquet(staging_dir.path)
            files = staging_dir.children()
            return len(files) > 1 or any(file.parquet_rows() for file in files)

        return not self.has_load(load_id) and (self.loads / load_id).publish(write)

    def read(self) -> DataFrame:
        return self._read(self._base_number(), self.loads.names())

    def read_loads(self, load_ids: Iterable[LoadId | str]) -> DataFrame:
        """Read the given loads as originally appended."""
        return self._scan(
            self.loads / load_id for load_id in load_ids if self.has_load(load_id)
        )

    def written_by(self, prefix: str) -> DataFrame:
        """Read the loads whose ids start with `prefix`, as originally appended."""
        return self._scan(
            load for load in self.loads.children() if load.name.startswith(prefix)
        )

    def rewrite(
        self,
        transform: Callable[[DataFrame], DataFrame],
        *,
        partition_by: Mapping[str, Column] | None = None,
        verify: Callable[[DataFrame, DataFrame], None] | None = None,
    ) -> None:
        """Atomically replace the table's rows with `transform(rows)`.

        `partition_by` partitions the output by derived columns. `verify` receives the original
        and the rewritten rows, and can raise to abort the rewrite and leave the table unchanged.
        """
        base_version = self._base_number()
        load_ids = self.loads.names()
        current_df = self._read(base_version, load_ids)
        partition_cols = dict(partition_by or {})

        def write(staging_dir: Location) -> None:
            new_df = conform_to_schema(transform(current_df), self.schema).withColumns(
                partition_cols
            )
            new_df.write.parquet(
                (staging_dir / "rows").path, partitionBy=list(partition_cols)
            )
            if verify:
                verify(current_df, self._scan([staging_dir / "rows"]))
            (staging_dir / "_covers.json").write_json(load_ids)

        if not self._base(base_version + 1).publish(write):
            raise WriteConflictError(f"another job rewrote {self.path} first")

    def superseded(self) -> list[str]:
        """List paths that can be deleted once active readers and streams have finished with them.

        Only a writer's latest load can still be retried. For that load, the files are listed but
        not the directory, which must remain as a commit marker.
        """
        base_version = self._base_number()
        load_ids = self.loads.names()
        latest_ids = set(
            {re.sub(r"\.n[0-9]{10}\Z", ".n", name): name for name in load_ids}.values()
        )
        versions = map(int, (self.root / "bases").names())
        stale = [self._base(version) for version in versions if version < base_version]
        for name in sorted(self._covered(base_version).intersection(load_ids)):
            load = self.loads / name
            stale += (
                [load / file for file in load.names()] if name in latest_ids else [load]
            )
        return [location.path for location in stale]

    def _base(self, version: int) -> Location:
        return self.root / "bases" / f"{version:08d}"

    def _base_number(self) -> int:
        return max(map(int, (self.root / "bases").names()), default=0)

    def _covered(self, version: int) -> set[str]:
        return (
            set((self._base(version) / "_covers.json").read_json())
            if version
            else set()
        )

    def _read(self, base_version: int, load_ids: list[str]) -> DataFrame:
        covered = self._covered(base_version)
        base = [self._base(base_version)] if base_version else []
        return self._scan(
            base + [self.loads / name for name in load_ids if name not in covered]
        )


class UpsertTable(_Table):
    """A single-writer table of current values, updated at partition granularity.

    The writer assigns rows to numbered partitions, such as hours or key ranges. Each commit writes
    only the affected partitions to a new directory under `versions/`. Its manifest records the
    committed loads, any writer metadata (`marks`), and each partition's runs. A run is a version
    holding rows of that partition, paired with the number of rows that `add` has put into it.
    """

    _subfolders = ("versions",)

    def __init__(self, spark: SparkSession, path: AnyPath) -> None:
        super().__init__(spark, path)
        self._version = 0
        self._manifest = {"partitions": {}, "writers": {}, "marks": {}}
        self._has_written = False

    @property
    def version(self) -> int:
        """The current table version, equal to the number of commits."""
        self._current()
        return self._version

    @property
    def marks(self) -> dict:
        """Small metadata values stored with the latest commit, such as a watermark."""
        return dict(self._current()["marks"])

    @property
    def partitions(self) -> list[int]:
        return sorted(map(int, self._current()["partitions"]))

    @property
    def latest_partitions(self) -> list[int]:
        """The partitions written by the latest commit."""
        partitions = self._current()["partitions"]
        return sorted(
            int(n) for n, runs in partitions.items() if runs[-1][0] == self._version
        )

    def has_load(self, load_id: LoadId) -> bool:
        return load_id.number <= self._current()["writers"].get(load_id.writer, -1)

    def next_load(self, operation: str) -> LoadId:
        """Return a load id for a write outside a stream. It is stable until the next commit."""
        first_writer = next(iter(self._current()["writers"]), "first")
        return LoadId(f"{operation}-{first_writer}", self._version + 1)

    def read(
        self, partitions: Collection[int] | None = None, combine: Combine | None = None
    ) -> DataFrame:
        """Read the current rows. For a table written with `add`, pass the same `combine`."""
        selected = self._current()["partitions"]
        if partitions is not None:
            selected = {
                part_id: runs
                for part_id, runs in selected.items()
                if int(part_id) in partitions
            }
        if all(len(runs) == 1 for runs in selected.values()):
            return self._scan_runs(selected)
        if combine is None:
            raise ConfigError(
                f"{self.path} holds partial summaries; read it through its job"
            )
        return combine(self._scan_runs(selected))

    def add(
        self,
        partial_df: DataFrame,
        load_id: LoadId,
        *,
        combine: Combine,
        partition: Column | None = None,
    ) -> None:
        """Append partial aggregates, which `combine` must be able to merge in any grouping.

        Compaction is size-tiered: within a partition, the new run is merged only with runs less
        than twice its size. Amortized cost therefore scales with the batch, not the table. Over n
        batches, a row is rewritten at most log n times and a partition has at most log n runs.
        """
        if self.has_load(load_id):
            return
        with cached(partial_df):
            counts_df = partial_df.groupBy(
                _normalize_partition_id(partition).cast("string")
            ).count()
            weights = dict(counts_df.collect())
            retained_runs = {
                part_id: list(runs)
                for part_id, runs in self._manifest["partitions"].items()
            }
            runs_to_compact = {part_id: [] for part_id in weights}
            for part_id in weights:
                while (
                    retained_runs.get(part_id)
                    and retained_runs[part_id][-1][1] < 2 * weights[part_id]
                ):
                    runs_to_compact[part_id].append(retained_runs[part_id].pop())
                    weights[part_id] += runs_to_compact[part_id][-1][1]
            if any(runs_to_compact.values()):
                partial_df = combine(
                    self._scan_runs(runs_to_compact).unionByName(partial_df)
                )
            self._commit(partial_df, load_id, partition, retained_runs, weights=weights)

    def upsert(
        self,
        updates_df: DataFrame,
        load_id: LoadId,
        *,
        partition: Column,
        merge: Callable[[DataFrame, DataFrame], DataFrame],
        marks: Mapping | None = None,
    ) -> None:
        """Overwrite the partitions affected by `updates_df` with `merge(existing, updates_df)`.

        `partition` must depend only on the key, so that all versions of a row share a partition.
        """
        if self.has_load(load_id):
            return
        if not self.partitions:
            self.replace(
                merge(self.read(), updates_df),
                load_id,
                partition=partition,
                marks=marks,
            )
            return
        with cached(updates_df):
            affected = set(
                updates_df.agg(
                    F.collect_set(_normalize_partition_id(partition))
                ).first()[0]
            )
            merged_df = merge(self.read(affected), updates_df)
            self.replace(
                merged_df, load_id, partition=partition, only=affected, marks=marks
            )

    def replace(
        self,
        rows: DataFrame,
        load_id: LoadId,
        *,
        partition: Column | None = None,
        only: Collection[int] | None = None,
        marks: Mapping | None = None,
    ) -> None:
        """Overwrite the partitions in `only`, or the whole table by default, with `rows`."""
        if self.has_load(load_id):
            return
        existing = self._manifest["partitions"] if only is not None else {}
        retained_runs = {
            part_id: runs
            for part_id, runs in existing.items()
            if int(part_id) not in only
        }
        self._commit(rows, load_id, partition, retained_runs, marks=marks)

    def superseded(self) -> list[str]:
        """List old version directories that the latest manifest no longer references."""
        referenced = {
            run[0] for runs in self._current()["partitions"].values() for run in runs
        }
        versions = map(int, (self.root / "versions").names())
        return [
            self._folder(v).path
            for v in versions
            if v < self._version and v not in referenced
        ]

    def _commit(
        self,
        rows: DataFrame,
        load_id: LoadId,
        partition: Column | None,
        retained_runs: Mapping[str, list],
        *,
        weights: Mapping[str, int] | None = None,
        marks: Mapping | None = None,
    ) -> None:
        """Commit `rows` as the newest runs of their partitions, following `retained_runs`."""
        prev_manifest, version, weights = (
            self._manifest,
            self._version + 1,
            weights or {},
        )

        def write(staging_dir: Location) -> None:
            output_df = conform_to_schema(rows, self.schema).withColumn(
                "partition_no", _normalize_partition_id(partition)
            )
            if partition is not None:
                # Without this, every task would write a small file into every partition.
                output_df = output_df.hint("rebalance", "partition_no")
            output_df.write.parquet(staging_dir.path, partitionBy="partition_no")
            partitions = {
                part_id: runs for part_id, runs in retained_runs.items() if runs
            }
            for part_id in (
                name.removeprefix("partition_no=") for name in staging_dir.names()
            ):
                if part_id in partitions and part_id not in weights:
                    raise ValueError(
                        "rows fall into stored partitions that are not being replaced"
                    )
                partitions[part_id] = [
                    *retained_runs.get(part_id, []),
                    [version, weights.get(part_id, 0)],
                ]
            manifest = {
                "partitions": partitions,
                "writers": prev_manifest["writers"] | {load_id.writer: load_id.number},
                "marks": prev_manifest["marks"] | dict(marks or {}),
            }
            (staging_dir / "_manifest.json").write_json(manifest)

        if not self._folder(version).publish(write):
            raise WriteConflictError(f"another job changed {self.path} first")
        self._has_written = True

    def _scan_runs(self, partitions: Mapping[str, list]) -> DataFrame:
        return self._scan(
            self._folder(version) / f"partition_no={part_id}"
            for part_id, runs in partitions.items()
            for version, _ in runs
        )

    def _folder(self, version: int) -> Location:
        return self.root / "versions" / f"{version:08d}"

    def _current(self) -> dict:
        """Return the latest manifest. The writer knows its last version, so it skips listing."""
        version = self._version
        if not self._has_written:
            version = max(map(int, (self.root / "versions").names()), default=0)
        while self._folder(version + 1).exists():
            version += 1
        if version > self._version:
            self._manifest = (self._folder(version) / "_manifest.json").read_json()
            self._version = version
        return self._manifest


def open_table(spark: SparkSession, path: AnyPath) -> AppendTable | UpsertTable:
    """Open a table, detecting its type from the directory layout."""
    has_versions = (Location(spark, path) / "versions").exists()
    return (UpsertTable if has_versions else AppendTable)(spark, path)


def _normalize_partition_id(partition: Column | None) -> Column:
    return (
        F.lit(0)
        if partition is None
        else F.coalesce(partition.cast("bigint"), F.lit(0))
    )
