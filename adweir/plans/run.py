"""Inputs, scratch tables and sample settings for a single run of a predefined plan."""

from __future__ import annotations

from datetime import date, datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from adweir.jobs.ingest import IngestOptions
from adweir.jobs.loader import QUARANTINE_SCHEMA
from adweir.operators.deidentify import Template
from adweir.schema import FieldList
from adweir.session import get_shared_folder
from adweir.sources.base import ParquetSource
from adweir.sources.replay import ReplaySource
from adweir.storage.catalog import CatalogTable
from adweir.storage.file_drop import drop_files
from adweir.storage.location import Location
from adweir.storage.tables import AppendTable, UpsertTable

# Fixed settings that make runs reproducible. The keys are samples and provide no security.
RUN_CLOCK = datetime(2024, 2, 1)
MODEL_CUTOFF = date(2024, 1, 24)
SAMPLE_KEYS = {"token": "test-key", "cipher": "sample-cipher-key"}


class Run:
    """Reads `<data_dir>/<table>.parquet` and writes only to its own scratch folder."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.spark = spark
        self.data = Location(spark, data_dir)

    @cached_property
    def scratch(self) -> Location:
        return Location(self.spark, get_shared_folder(self.spark)).make_scratch_folder(
            "adweir"
        )

    def path(self, name: str) -> str:
        return (self.scratch / name).path

    def read(self, table: str) -> DataFrame:
        return self.spark.read.parquet(self.source(table).path)

    def source(self, table: str) -> ParquetSource:
        return ParquetSource((self.data / f"{table}.parquet").path, spread=True)

    def spread(self, table: str) -> DataFrame:
        """Read a table, repartitioning it if small to parallelize expensive per-row work."""
        return self.source(table).read(self.spark)

    def stream(self, table: str) -> DataFrame:
        """Stream a table in place, with no ordering guarantee."""
        return self.source(table).stream(self.spark)

    def replay(
        self, table: str, time_column: str, split_at: datetime | None = None
    ) -> ReplaySource:
        scratch = self.scratch / f"{table}_replay"
        return ReplaySource(self.source(table), time_column, scratch, split_at=split_at)

    def unpack(self, table: str) -> str:
        """Write a table of file contents out as individual files and return the folder path."""
        drop_files(self.spread(table), self.scratch / table)
        return self.path(table)

    def append_table(self, name: str, schema: StructType | str) -> AppendTable:
        return AppendTable.create(self.spark, self.path(name), schema)

    def upsert_table(self, name: str, schema: StructType | str) -> UpsertTable:
        return UpsertTable.create(self.spark, self.path(name), schema)

    def stored(self, name: str, df: DataFrame) -> AppendTable:
        """Create a table seeded with `df`, for jobs that modify their table in place."""
        table = self.append_table(name, df.schema)
        table.append(df, "initial")
        return table

    def named_table(
        self, name: str, schema: StructType | str, time_column: str
    ) -> CatalogTable:
        """Create a table in the session catalog with a name unique to this run."""
        unique_name = f"{self.scratch.name}_{name}".replace("-", "_")
        return CatalogTable.create(
            self.spark, unique_name, self.path(name), schema, time_column
        )

    def history(self) -> CatalogTable:
        """Create a raw table seeded with the history of earlier runs."""
        history_df = self.read("ad_history")
        table = self.named_table("raw", history_df.schema, "last_updated_time")
        table.append_history(history_df, "history")
        return table

    def ingest_options(
        self, count_fields: str | None = None, **overrides
    ) -> IngestOptions:
        """Build ingest options with new, empty tables. Passing `count_fields` enables counting."""
        if count_fields:
            schema = FieldList.bundled(count_fields).struct
            count_table = self.named_table("counts", schema, "LastUpdatedTimestamp")
            overrides["count_table"] = count_table.name
        raw_table = self.named_table(
            "raw", FieldList.bundled("raw").struct, "LastUpdatedTime"
        )
        return IngestOptions(
            raw_table=raw_table.name,
            quarantine_table=self.append_table("quarantine", QUARANTINE_SCHEMA).path,
            checkpoint=self.path("ingest"),
            **{
                "clock": RUN_CLOCK,
                "templates": {"csv": load_seller_token_template()},
                **overrides,
            },
        )

    def four_sources(self) -> dict[str, ParquetSource]:
        """Return the ingest settings that read all four feeds from their Parquet tables."""
        return {
            "api": self.source("api_responses"),
            "database": self.source("partner_rows"),
            "messages": self.source("bus_messages"),
            "csv": self.source("csv_files"),
        }


def load_seller_token_template() -> Template:
    return Template.load("seller_tokens", SAMPLE_KEYS)
