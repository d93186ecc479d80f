"""Write rows of whole-file contents as individual files from the executors."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adweir.sources.files import encode_file_name
from adweir.storage.location import Location, get_executor_filesystem


def drop_files(files_df: DataFrame, folder: Location) -> bool:
    """Atomically publish the files as a new `folder`. Return False if it already exists.

    Each file's ID and arrival time are encoded in its name so a `WatchedFolder` can recover them.
    """
    if folder.exists():
        return False
    blobs_df = files_df.select(
        encode_file_name().alias("name"), F.col("file_bytes").alias("content")
    )
    return folder.publish(partial(write_blobs, blobs_df))


def write_blobs(blobs: DataFrame, folder: Location) -> None:
    """Write each (`name`, `content`) row as one file. Task retries are idempotent."""
    write = partial(_write_batches, folder.make_folder().qualified)
    blobs.mapInArrow(write, "written bigint").write.format("noop").mode("append").save()


def _write_batches(
    path: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, output_dir = get_executor_filesystem(path)
    for batch in batches:
        for name, content in zip(batch["name"].to_pylist(), batch["content"]):
            with filesystem.open_output_stream(
                f"{output_dir}/{name}", compression=None
            ) as stream:
                stream.write(content.as_py())
        yield pa.record_batch({"written": [batch.num_rows]})
