"""File-level CSV validation: a single invalid record rejects the entire file."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adweir.jobs.loader import Loader, is_loadable, classify_records
from adweir.operators.decode import decode_csv
from adweir.operators.deidentify import Deidentifier
from adweir.operators.lookup import join_lookup
from adweir.schema import FieldList
from adweir.session import cached
from adweir.sources.pieces import get_record_offset
from adweir.storage.location import AnyPath
from adweir.storage.tables import AppendTable, LoadId
from adweir.streaming.base import StreamJob

VALIDATION_RESULT_SCHEMA = (
    "file_id bigint, file_name string, arrived_at timestamp_ntz, record_count bigint, "
    "wrong_width bigint, bad_number bigint, passed boolean"
)


class CsvValidationJob(StreamJob):
    """Validates each file in a stream, records the result, and loads only the files that pass.

    A rejected file gets one `held_file` quarantine entry, plus entries for its invalid records.
    """

    def __init__(
        self,
        loader: Loader,
        results_table: AppendTable,
        deidentify: Deidentifier,
        checkpoint: AnyPath,
        fields: FieldList | None = None,
    ) -> None:
        super().__init__(results_table.spark, checkpoint)
        self.loader = loader
        self.verdicts = results_table
        self.deidentify = deidentify
        self.fields = fields or FieldList.bundled("raw")

    def process(self, batch_df: DataFrame, load_id: LoadId) -> None:
        with cached(
            classify_records(decode_csv(batch_df, self.fields), "csv", self.deidentify)
        ) as records:
            self.verdicts.append(_validate_files(batch_df, records), load_id)
            rejected_files_df = (
                self.verdicts.read_loads([load_id])
                .filter(~F.col("passed"))
                .select(
                    F.col("file_id").alias("input_id"),
                    F.col("file_name").alias("input_name"),
                    F.col("arrived_at").alias("event_time"),
                    F.lit("csv").alias("feed"),
                    F.lit("held_file").alias("reason"),
                )
            )
            valid_df = join_lookup(
                records, rejected_files_df.select("input_id"), ["input_id"], "left_anti"
            )
            quarantine_df = records.filter(~is_loadable()).unionByName(
                rejected_files_df, allowMissingColumns=True
            )
            self.loader.load(valid_df.unionByName(quarantine_df), load_id)


def _validate_files(files_df: DataFrame, records: DataFrame) -> DataFrame:
    file_stats_df = records.groupBy(F.col("input_id").alias("file_id")).agg(
        F.count("position").alias("record_count"),
        F.count_if(F.col("reason") == "wrong_width").alias("wrong_width"),
        F.count_if(F.col("reason") == "bad_value").alias("bad_number"),
        F.every(is_loadable()).alias("passed"),
    )
    file_metadata_df = files_df.filter(get_record_offset(files_df) == 0).select(
        "file_id", "file_name", "arrived_at"
    )
    empty_file_defaults = {
        "record_count": 0,
        "wrong_width": 0,
        "bad_number": 0,
        "passed": True,
    }
    return file_metadata_df.join(file_stats_df, "file_id", "left").fillna(
        empty_file_defaults
    )
