"""Catalog tables, partitioned by load day, that any SQL reader can query during appends.

The catalog is the source of truth for partition locations. Appends add files at those locations.
A rewrite writes a partition to a new directory and then updates the catalog, so readers see each
row exactly once throughout. Published data is never deleted; `superseded()` lists what is removable.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Collection, Iterable
from datetime import date
from functools import partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from adweir.errors import ConfigError, MissingTableError, WriteConflictError
from adweir.session import default_settings, run_concurrently
from adweir.storage.location import AnyPath, Location
from adweir.storage.tables import AppendTable, LoadId, validate_load, conform_to_schema

LOAD_DAY = "load_day"

_TIME_PROPERTY = "adweir.timeColumn"
# Appended file names start with this prefix and their load ID; rewritten files have neither.
_LOAD_PREFIX = "load."
_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
# Each open file holds buffers on the heap that Spark cannot spill.
_MAX_OPEN_FILES = 40


class CatalogTable:
    """An external Parquet table, partitioned by the date of its `time_column`.

    Supports concurrent appends. Rows with a null timestamp go to the 1970-01-01 partition.
    """

    def __init__(self, spark: SparkSession, name: str) -> None:
        if not spark.catalog.tableExists(name):
            raise MissingTableError(f"table {name} does not exist; create it first")
        self.spark = spark
        self.name = name
        self.root = self._location()
        self.time_column = dict(self._sql("SHOW TBLPROPERTIES {}")).get(_TIME_PROPERTY)
        if not self.time_column:
            raise ConfigError(f"table {name} needs the property {_TIME_PROPERTY}")
        self._own_receipts: dict[str, Location] = {}

    @classmethod
    def create(
        cls,
        spark: SparkSession,
        name: str,
        path: AnyPath,
        schema: StructType | str,
        time_column: str,
    ) -> Self:
        """Create an empty table in a new directory."""
        struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        columns = StructType(
            [field for field in struct.toNullable() if field.name != LOAD_DAY]
        )
        root = Location(spark, path)
        if root.exists() or spark.catalog.tableExists(name):
            raise WriteConflictError(f"table {name} or folder {path} already exists")
        spark.sql(
            f"CREATE TABLE {name} ({columns.toDDL()}) USING parquet "
            f"PARTITIONED BY ({LOAD_DAY} date) LOCATION {_quote_sql_string(root.make_folder().qualified)} "
            f"TBLPROPERTIES ('{_TIME_PROPERTY}' = {_quote_sql_string(time_column)})"
        )
        return cls(spark, name)

    @property
    def schema(self) -> StructType:
        return self.spark.table(self.name).drop(LOAD_DAY).schema

    @property
    def appended_files(self) -> str:
        """Glob for streaming the table's appended files, including those in relocated partitions."""
        return f"{self.root}/{{{LOAD_DAY}=*,_rewrites/*/{LOAD_DAY}=*}}/{_LOAD_PREFIX}*"

    def days(self) -> list[date]:
        return sorted(
            _parse_partition_date(name) for [name] in self._sql("SHOW PARTITIONS {}")
        )

    def days_with_new_loads(self) -> list[date]:
        """Return the dates of partitions appended to since their last rewrite."""
        return [
            day
            for day in self.days()
            if any(
                name.startswith(_LOAD_PREFIX) for name in self._location(day).names()
            )
        ]

    def by_day(self, days: Collection[date] | None = None) -> DataFrame:
        """Read the table including `load_day`, pruning partitions to `days` if given."""
        self.spark.catalog.refreshTable(self.name)
        df = self.spark.table(self.name)
        return df if days is None else df.filter(F.col(LOAD_DAY).isin(list(days)))

    def read(self, days: Collection[date] | None = None) -> DataFrame:
        return self.by_day(days).drop(LOAD_DAY)

    def written_by(self, prefix: str) -> DataFrame:
        """Return the rows originally appended by loads whose IDs start with `prefix`."""
        paths = [location.path for location in (self.root, *self._rewrites())]
        reader = self.spark.read.schema(self.schema).option("recursiveFileLookup", True)
        return reader.parquet(*paths, pathGlobFilter=f"{_LOAD_PREFIX}{prefix}*")

    def append(self, df: DataFrame, load_id: LoadId | str) -> bool:
        """Append `df`. Return False, leaving no new files, if it is empty or the load is a retry.

        The load is committed to a hidden directory, and its files are then moved into their
        partitions. A retry or `settle` completes any interrupted moves.
        """
        writer_id, sequence = validate_load(
            LoadId(load_id) if isinstance(load_id, str) else load_id
        )
        writer_dir = self.root / "_loads" / writer_id
        commit_dir = writer_dir / sequence

        def write(staging_dir: Location) -> bool:
            self._with_day(df).write.parquet(staging_dir.path, partitionBy=LOAD_DAY)
            return bool(staging_dir.names())

        is_new = all(int(commit.name) < sequence for commit in writer_dir.children())
        is_new = is_new and commit_dir.publish(write, drafts=self.root)
        self._move_in(commit_dir, LoadId(writer_id, sequence))
        if is_new:
            # Only a writer's latest commit is needed; prune so streams do not accumulate them.
            if previous_commit := self._own_receipts.get(writer_id):
                previous_commit.withdraw()
            self._own_receipts[writer_id] = commit_dir
        return is_new

    def append_history(self, df: DataFrame, load_id: LoadId | str) -> bool:
        """Backfill stored rows spanning many days using `append`. Scans the time column twice.

        If each task covers only a few weeks, it keeps one file open per day, avoiding a shuffle or
        sort. Otherwise rows are rebalanced by day first to avoid small files.
        """
        dated_df = self._with_day(df)
        task_days_df = dated_df.select(
            F.spark_partition_id().alias("task"), LOAD_DAY
        ).distinct()
        max_files_per_task = (
            task_days_df.groupBy("task").count().agg(F.max("count")).first()[0] or 0
        )
        if max_files_per_task >= _MAX_OPEN_FILES:
            return self.append(dated_df.hint("rebalance", LOAD_DAY), load_id)
        with default_settings(self.spark, {_OPEN_FILES_SETTING: str(_MAX_OPEN_FILES)}):
            return self.append(df, load_id)

    def settle(self) -> None:
        """Complete any loads, and the latest rewrite, that were interrupted after committing."""
        for rewrite_dir in self._rewrites()[-1:]:
            self._switch_to(rewrite_dir, strict=False)
        for writer_dir in (self.root / "_loads").children():
            for commit_dir in writer_dir.children():
                self._move_in(commit_dir, LoadId(writer_dir.name, int(commit_dir.name)))

    def rewrite(
        self,
        transform: Callable[[DataFrame], DataFrame],
        *,
        days: Collection[date] | None = None,
        verify: Callable[[DataFrame, DataFrame], None] | None = None,
    ) -> None:
        """Rewrite `days` (default: all) with `transform`, replacing each partition atomically.

        `verify` receives the old and new rows and can raise to leave the table unchanged. Pause
        loads into these partitions while this runs: a detected concurrent load fails the rewrite.
        """

        def write(df: DataFrame, staging_dir: Location) -> None:
            transformed_df = self._with_day(transform(df.drop(LOAD_DAY)))
            transformed_df.write.parquet(staging_dir.path, partitionBy=LOAD_DAY)

        self._replace_days(set(self.days() if days is None else days), write, verify)

    def merge_files(
        self,
        days: Collection[date],
        rows_per_file: int,
        *,
        verify: Callable[[DataFrame, DataFrame], None] | None = None,
    ) -> None:
        """Compact `days` into files of up to `rows_per_file` rows, with the semantics of `rewrite`.

        The data is already partitioned by day, so rows stream into the new files without a shuffle
        or sort. A large partition uses at most as many tasks as it needs files, and each task may
        leave one partially filled file.
        """

        def write_partition(
            df: DataFrame, staging_dir: Location, day: date, row_count: int
        ) -> None:
            partition_df = df.filter(F.col(LOAD_DAY) == day).drop(LOAD_DAY)
            writer = partition_df.coalesce(math.ceil(row_count / rows_per_file)).write
            writer.option("maxRecordsPerFile", rows_per_file).parquet(
                f"{staging_dir}/{LOAD_DAY}={day}"
            )

        def write(df: DataFrame, staging_dir: Location) -> None:
            counts = sorted(
                df.groupBy(LOAD_DAY).count().collect(), key=lambda row: -row["count"]
            )
            run_concurrently(
                self.spark,
                [partial(write_partition, df, staging_dir, *row) for row in counts],
            )

        self._replace_days(set(days), write, verify)

    def drop_days(self, days: Iterable[date]) -> None:
        """Drop the partitions for `days`. Their directories are then listed by `superseded`."""
        if partitions := ", ".join(map(_format_partition_spec, days)):
            self._sql("ALTER TABLE {} DROP IF EXISTS {}", partitions)

    def add_columns(self, columns: StructType) -> None:
        """Add columns without rewriting any files. The new columns are null for existing rows."""
        self._sql("ALTER TABLE {} ADD COLUMNS ({})", columns.toNullable().toDDL())

    def superseded(self) -> list[str]:
        """List directories of replaced or dropped partitions. Call only with no active writers."""
        self.settle()
        active_paths = {self._location(day).qualified for day in self.days()}
        partition_dirs = (
            child
            for parent in (self.root, *self._rewrites())
            for child in parent.children()
        )
        return [
            location.path
            for location in partition_dirs
            if location.qualified not in active_paths
        ]

    def _with_day(self, df: DataFrame) -> DataFrame:
        target_schema = self.schema
        if self.time_column == LOAD_DAY:
            target_schema.add(LOAD_DAY, "date")
        day = F.coalesce(F.col(self.time_column).cast("date"), F.lit(date(1970, 1, 1)))
        return conform_to_schema(df, target_schema).withColumn(LOAD_DAY, day)

    def _move_in(self, commit_dir: Location, load_id: LoadId) -> None:
        staged_files = {
            _parse_partition_date(child.name): child.children()
            for child in commit_dir.children()
        }
        if not any(staged_files.values()):
            return
        self._add_days(
            {day for day, files in staged_files.items() if files}.difference(
                self.days()
            )
        )
        for day, files in staged_files.items():
            partition_dir = self._location(day) if files else None
            for file in files:
                if not file.move_to(
                    partition_dir / f"{_LOAD_PREFIX}{load_id}.{file.name}"
                ):
                    raise OSError(f"cannot move {file} to {partition_dir}")
        self.spark.catalog.refreshTable(self.name)

    def _replace_days(
        self,
        days: set[date],
        write_rows: Callable[[DataFrame, Location], None],
        verify: Callable[[DataFrame, DataFrame], None] | None,
    ) -> None:
        """Stage replacement partitions with `write_rows`, validate them, and update the catalog."""
        if not days:
            return
        manifest = {str(day): self._contents(day) for day in days}
        original_df = self.by_day(days)
        rewrite_dir = self.root / "_rewrites" / f"{self._last_rewrite() + 1:08d}"

        def write(staging_dir: Location) -> None:
            write_rows(original_df, staging_dir)
            if not days >= set(
                map(_parse_partition_date, staging_dir.make_folder().names())
            ):
                raise ConfigError("a rewrite cannot move rows to other days")
            if verify:
                reader = self.spark.read.schema(self.schema)
                verify(
                    original_df.drop(LOAD_DAY),
                    reader.parquet(staging_dir.path, recursiveFileLookup=True),
                )
            (staging_dir / "_replaces.json").write_json(manifest)

        if not rewrite_dir.publish(write, drafts=self.root):
            raise WriteConflictError(f"another job rewrote {self.name} first")
        self._switch_to(rewrite_dir)

    def _contents(self, day: date) -> list:
        partition_dir = self._location(day)
        return [partition_dir.qualified, partition_dir.names()]

    def _switch_to(self, rewrite_dir: Location, *, strict: bool = True) -> None:
        """Point partitions at the rewrite if their files are unchanged since it read them."""
        manifest = (rewrite_dir / "_replaces.json").read_json()
        snapshot = {
            _parse_partition_date(day): contents for day, contents in manifest.items()
        }
        unchanged_days = [
            day
            for day in self.days()
            if day in snapshot and snapshot[day] == self._contents(day)
        ]
        if strict and len(unchanged_days) < len(snapshot):
            rewrite_dir.withdraw()
            raise WriteConflictError(
                f"another job changed {self.name} during the rewrite"
            )
        for day in unchanged_days:
            partition_dir = (rewrite_dir / f"{LOAD_DAY}={day}").make_folder()
            self._sql(
                "ALTER TABLE {} {} SET LOCATION {}",
                _format_partition_spec(day),
                _quote_sql_string(partition_dir.path),
            )

    def _add_days(self, days: Collection[date]) -> None:
        for day in days:
            if (self.root / f"{LOAD_DAY}={day}").children() and day not in self.days():
                raise WriteConflictError(
                    f"{self.name} still has the files of dropped day {day}"
                )
        if days:
            self._sql(
                "ALTER TABLE {} ADD IF NOT EXISTS {}",
                " ".join(map(_format_partition_spec, days)),
            )

    def _rewrites(self) -> list[Location]:
        return (self.root / "_rewrites").children()

    def _last_rewrite(self) -> int:
        return max(
            (int(rewrite_dir.name) for rewrite_dir in self._rewrites()), default=0
        )

    def _location(self, day: date | None = None) -> Location:
        """Look up the location of the table, or of the partition for `day`, in the catalog."""
        metadata = self._sql(
            "DESCRIBE EXTENDED {} {}", _format_partition_spec(day) if day else ""
        )
        heading = (
            "# Detailed Partition Information"
            if day
            else "# Detailed Table Information"
        )
        labels = [row.col_name for row in metadata]
        return Location(
            self.spark, metadata[labels.index("Location", labels.index(heading))][1]
        )

    def _sql(self, template: str, *args: str) -> list:
        return self.spark.sql(template.format(self.name, *args)).collect()


Sink = AppendTable | CatalogTable


def open_sink(spark: SparkSession, path_or_name: str) -> Sink:
    """Open a path-based table if `path_or_name` contains a slash, otherwise a catalog table."""
    return (AppendTable if "/" in str(path_or_name) else CatalogTable)(
        spark, path_or_name
    )


def _parse_partition_date(folder_name: str) -> date:
    return date.fromisoformat(folder_name.removeprefix(f"{LOAD_DAY}="))


def _format_partition_spec(day: date) -> str:
    return f"PARTITION ({LOAD_DAY} = '{day}')"


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
