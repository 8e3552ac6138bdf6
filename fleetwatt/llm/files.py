"""Executor-side file I/O with a manifest-based commit protocol.

A task writes to a temporary file and renames it once it is complete. Final names include a content
hash, so a retried or speculative task can only rewrite the same bytes or leave an orphan file that
is not in the manifest. The manifest is a Parquet table that Spark commits after all tasks have
succeeded; a directory without one is not a dataset. Directories may be local, mounted, HDFS, S3 or GCS.
"""

import uuid
from typing import Self

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession

from fleetwatt import storage
from fleetwatt.sources.task_files import resolve_filesystem

_MANIFEST_DIR = "manifest"


def open_file(directory: str, filename: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    fs, root = resolve_filesystem(directory)
    return fs.open_input_file(f"{root}/{filename}")


class StagedFile:
    """A temporary file that stays hidden until :meth:`publish` is called, and is deleted on exit if unpublished."""

    def __init__(self, directory: str):
        self._system, self._root = resolve_filesystem(directory)
        self._system.create_dir(self._root)
        self._draft = f"{self._root}/.draft-{uuid.uuid4().hex}"
        self._stream = self._system.open_output_stream(
            self._draft, compression=None, buffer_size=1 << 20
        )
        self._digest = xxhash.xxh3_64()
        self.size = 0

    def write(self, data: bytes) -> None:
        self._stream.write(data)
        self._digest.update(data)
        self.size += len(data)

    def publish(self, stem: str, extension: str) -> str:
        """Close the file, rename it to its final content-hashed name, and return that name."""
        filename = f"{stem}-{self._digest.hexdigest()}.{extension}"
        self._stream.close()
        self._system.move(self._draft, f"{self._root}/{filename}")
        return filename

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *error) -> None:
        if not self._stream.closed:
            self._stream.close()
            self._system.delete_file(self._draft)


def commit_manifest(manifest_df: DataFrame, directory: str) -> None:
    """Run the file-writing tasks and commit their manifest. Fails if the directory already has a manifest."""
    manifest_df.write.parquet(f"{directory}/{_MANIFEST_DIR}")


def read_manifest(spark: SparkSession, directory: str, schema: str) -> DataFrame:
    """Read the manifest listing a directory's committed files."""
    path = f"{directory}/{_MANIFEST_DIR}"
    if not storage.exists(spark, f"{path}/_SUCCESS"):
        raise FileNotFoundError(f"{directory} has no committed manifest")
    return spark.read.schema(schema).parquet(storage.literal_path(path))
