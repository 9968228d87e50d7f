"""Executor-side file I/O for cases that Spark's built-in readers and writers do not support."""

import re
import string
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame

from adtally.session import ship_module_to_executors
from adtally.sources.filesystem import FileSystem

ship_module_to_executors(__name__)


def resolve_uri(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a Spark-style URI to an Arrow file system and path."""
    escaped = quote(re.sub("^s3a:", "s3:", uri), safe=string.punctuation)
    return pyarrow.fs.FileSystem.from_uri(escaped)


def write_files(files_df: DataFrame, output_dir: str) -> None:
    """Write each row's ``content`` to ``<output_dir>/<file_name>`` from the executors.

    Task retries are idempotent: they write the same bytes to the same paths.
    """
    output_uri = FileSystem(files_df.sparkSession).create_folder(output_dir)

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = resolve_uri(output_uri)
        for batch in batches:
            for name, content in zip(batch["file_name"].to_pylist(), batch["content"]):
                if "/" in name or name in ("", ".", ".."):
                    raise ValueError(f"{name!r} is not a plain file name")
                with fs.open_output_stream(
                    f"{root}/{name}", compression=None
                ) as stream:
                    stream.write(content.as_buffer())
            yield batch.select(["file_name"])

    written_df = files_df.select("file_name", "content").mapInArrow(
        write_batches, "file_name string"
    )
    written_df.write.format("noop").mode("append").save()
