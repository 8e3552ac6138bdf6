"""Readers for CSV files in ZIP archives. Tasks open and stream archives by path, so any size is supported."""

import csv
import zipfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import csv as arrow_csv
from pyspark.sql import DataFrame, SparkSession

from fleetwatt import storage
from fleetwatt.functions.text import first_digits
from fleetwatt.functions.times import compact_day
from fleetwatt.operators.conform import column_types, conform_to_schema, snake_case
from fleetwatt.session import materialize, register_pickle_by_value
from fleetwatt.sources.files import file_name
from fleetwatt.sources.tables import literal_table
from fleetwatt.sources.task_files import resolve_filesystem

register_pickle_by_value(__name__)
register_pickle_by_value(snake_case.__module__)


def list_csv_members(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """List the ``path``, ``archive`` and ``member`` of each CSV file in the archives, skipping incomplete downloads."""

    def list_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in (file for batch in batches for file in batch.to_pylist()):
            try:
                with _open_archive(file["location"]) as archive:
                    members = [
                        name
                        for name in archive.namelist()
                        if name.lower().endswith(".csv")
                    ]
            except zipfile.BadZipFile:
                continue
            if members:
                yield pa.RecordBatch.from_pylist(
                    [file | {"member": member} for member in members]
                )

    folder_uris = {
        folder: storage.qualify_path(spark, folder)
        for folder in {path.rpartition("/")[0] for path in paths}
    }
    path_parts = (path.rpartition("/") for path in paths)
    files = [
        (f"{folder}/{name}", f"{folder_uris[folder]}/{name}", file_name(name))
        for folder, _, name in path_parts
    ]
    schema = "path string, location string, archive string"
    return materialize(
        literal_table(spark, schema, files).mapInArrow(
            list_members, f"{schema}, member string"
        )
    )


def read_zipped_csv(members: DataFrame, schema: str, separator: str = ",") -> DataFrame:
    """Read members from :func:`list_csv_members` with one schema, adding ``archive``, ``archive_day`` and ``member``.

    The day is parsed from the first run of digits in the archive name. Columns are matched by normalised
    header. Members are distributed across tasks, even within a single archive. A corrupt member fails
    the read, so a file is never partially loaded.
    """
    metadata_schema = "archive string, archive_day date, member string"
    metadata_names = list(column_types(metadata_schema))
    names = list(column_types(schema))

    def read_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for location, archive, day, member in zip(*batch.columns, strict=True):
                for csv_batch in _read_csv_batches(
                    location.as_py(), member.as_py(), names, separator
                ):
                    metadata_arrays = [
                        pa.repeat(value, csv_batch.num_rows)
                        for value in (archive, day, member)
                    ]
                    yield pa.RecordBatch.from_arrays(
                        metadata_arrays + csv_batch.columns, metadata_names + names
                    )

    num_partitions = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dated_members = members.select(
        "location",
        "archive",
        compact_day(first_digits("archive")).alias("day"),
        "member",
    )
    string_schema = ", ".join(f"`{name}` string" for name in names)
    return conform_to_schema(
        dated_members.repartition(num_partitions).mapInArrow(
            read_members, f"{metadata_schema}, {string_schema}"
        ),
        f"{metadata_schema}, {schema}",
    )


@contextmanager
def _open_archive(location: str) -> Iterator[zipfile.ZipFile]:
    fs, path = resolve_filesystem(location)
    with fs.open_input_file(path) as file:
        # The end-of-central-directory record takes 22 bytes, and Arrow cannot seek before the start of a file.
        if file.size() < 22:
            raise zipfile.BadZipFile(location)
        yield zipfile.ZipFile(file)


def _read_csv_batches(
    location: str, member: str, names: list[str], separator: str
) -> Iterator[pa.RecordBatch]:
    parse_options = arrow_csv.ParseOptions(delimiter=separator, newlines_in_values=True)
    convert_options = arrow_csv.ConvertOptions(
        column_types=dict.fromkeys(names, pa.string()),
        include_columns=names,
        include_missing_columns=True,
        null_values=[""],
        strings_can_be_null=True,
        quoted_strings_can_be_null=False,
    )
    with _open_archive(location) as archive, archive.open(member) as stream:
        header = next(
            csv.reader([stream.readline().decode("utf-8-sig")], delimiter=separator)
        )
        if stream.peek(1):
            read_options = arrow_csv.ReadOptions(
                column_names=list(map(snake_case, header)), use_threads=False
            )
            yield from arrow_csv.open_csv(
                stream, read_options, parse_options, convert_options
            )
