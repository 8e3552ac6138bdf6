"""File discovery and readers for source landing folders.

Files are filtered by name before any is opened, then read in a single scan. A large file may arrive
in parts named ``<name>.part-<n>.<extension>``, which share the logical name ``<name>.<extension>``.
"""

import re
from collections import defaultdict
from collections.abc import Collection, Iterable, Sequence
from datetime import date
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from fleetwatt import storage
from fleetwatt.operators.conform import column_types, conform_to_schema
from fleetwatt.sources.byte_ranges import build_file_listing
from fleetwatt.sources.delimited import Dialect, read_fields
from fleetwatt.sources.tables import empty_table, literal_table

_PART_MARKER = ".part-"

MALFORMED = "malformed"

# Lineage columns: a row's source file, its parent folder, and the date in the file name.
SOURCE_FILE_COLUMNS = "file_name string, folder_name string, file_day date"


def file_name(path: str) -> str:
    """Return the logical file name of a path, without any ``.part-<n>`` marker."""
    stem, part_marker, rest = path.rpartition("/")[2].partition(_PART_MARKER)
    return f"{stem}.{rest.rpartition('.')[2]}" if part_marker else stem


def file_day(path: str) -> date | None:
    """Parse the ``yyyyMMdd`` prefix of a file name, returning None if it is missing or invalid."""
    match = re.match(r"[0-9]{8}", file_name(path))
    try:
        return date.fromisoformat(match[0]) if match else None
    except ValueError:
        return None


def decode_path_sql(path: str) -> str:
    """Build a SQL expression that decodes a percent-encoded file path reported by Spark."""
    return f"IF(contains({path}, '%'), url_decode(replace({path}, '+', '%2B')), {path})"


def source_file_metadata() -> list[Column]:
    """Build the :data:`SOURCE_FILE_COLUMNS` of a file scan. Spark evaluates them per row, so they avoid regexes."""
    name = "_metadata.file_name"
    logical_name = f"concat(substring_index({name}, '{_PART_MARKER}', 1), '.', substring_index({name}, '.', -1))"
    columns = {
        "file_name": decode_path_sql(
            f"IF(contains({name}, '{_PART_MARKER}'), {logical_name}, {name})"
        ),
        "folder_name": decode_path_sql(
            "substring_index(substring_index(_metadata.file_path, '/', -2), '/', 1)"
        ),
        "file_day": f"try_cast(concat_ws('-', left({name}, 4), substr({name}, 5, 2), substr({name}, 7, 2)) AS date)",
    }
    return [expr(f"{expression} AS {column}") for column, expression in columns.items()]


def list_files(spark: SparkSession, folder: str, suffix: str) -> list[str]:
    """List the paths in a folder that end with ``suffix``, sorted by name."""
    return [
        f"{folder}/{name}"
        for name in storage.list_names(spark, str(folder))
        if name.endswith(suffix)
    ]


def list_dated_files(
    spark: SparkSession,
    folder: str,
    start: date | None = None,
    end: date | None = None,
    skip: Collection[date | None] = (),
    suffix: str = ".parquet",
) -> list[str]:
    """List files with a date prefix between ``start`` and ``end`` inclusive, excluding dates in ``skip``."""
    return [
        path
        for path in list_files(spark, folder, suffix)
        if (day := file_day(path))
        and (start or day) <= day <= (end or day)
        and day not in skip
    ]


def get_relative_names(
    spark: SparkSession, folder: str, paths: Sequence[str]
) -> DataFrame:
    """Return each ``path`` with its ``name`` relative to ``folder``, which is stable if the folder is moved."""
    return literal_table(
        spark,
        "path string, name string",
        [(p, p.removeprefix(f"{folder}/")) for p in paths],
    )


def find_unloaded_files(
    folder: str, paths: Sequence[str], loaded: DataFrame
) -> list[str]:
    """Return the paths whose ``name`` relative to ``folder`` is not in ``loaded``. Parts are tracked separately."""
    candidates = get_relative_names(loaded.sparkSession, folder, paths)
    return sorted(
        row.path
        for row in candidates.join(loaded, "name", "left_anti").select("path").collect()
    )


def find_latest_files(
    paths: Iterable[str], pattern: str
) -> dict[tuple[str, ...], list[str]]:
    """Group files by the pattern's capture groups and return all parts of the last file by name in each group."""
    files_by_key = defaultdict(lambda: defaultdict(list))
    for path in paths:
        if match := re.fullmatch(pattern, file_name(path)):
            files_by_key[match.groups()][file_name(path)].append(path)
    return {key: files[max(files)] for key, files in files_by_key.items()}


def read_parquet_files(
    spark: SparkSession, paths: Sequence[str], schema: str
) -> DataFrame:
    """Read files with differing columns using one schema and add source file metadata. Missing columns are null."""
    if not paths:
        return empty_table(spark, f"{schema}, {SOURCE_FILE_COLUMNS}")
    return (
        spark.read.schema(schema)
        .parquet(*map(storage.literal_path, paths))
        .select("*", *source_file_metadata())
    )


def split_valid_parquet_files(
    spark: SparkSession, paths: Sequence[str]
) -> tuple[list[str], list[str]]:
    """Split Parquet files into those that contain rows and those that are empty or unreadable.

    Executors read only the footers. The main scan can then be strict, whereas a scan that ignores
    corrupt files would silently load part of a file that fails midway.
    """
    if not paths:
        return [], []

    def get_path_key(path: str) -> tuple[str, ...]:
        return tuple(path.split("/")[-2:])

    reader = spark.read.schema("no_such_column int").option("ignoreCorruptFiles", True)
    first_rows = reader.parquet(*map(storage.literal_path, paths)).filter(
        "_metadata.row_index = 0"
    )
    valid_keys = {
        get_path_key(unquote(row.file_path))
        for row in first_rows.select("_metadata.file_path").collect()
    }
    return [path for path in paths if get_path_key(path) in valid_keys], [
        path for path in paths if get_path_key(path) not in valid_keys
    ]


def is_parquet(spark: SparkSession, path: str) -> bool:
    """Return whether a file has a readable footer, to distinguish a zero-row file from a failed download."""
    try:
        return spark.read.parquet(storage.literal_path(path)).schema is not None
    except (PySparkException, Py4JJavaError):
        return False


def read_delimited(
    spark: SparkSession,
    paths: Sequence[str],
    schema: str,
    separator: str = ",",
    encoding: str = "UTF-8",
) -> DataFrame:
    """Read delimited files with one schema, matching columns by normalised header and adding source file metadata.

    Short rows are padded with nulls, extra fields are dropped, and unparseable values become null. Large
    files are split across tasks, even with multiline values or UTF-16 encoding.
    """
    output_schema = f"{schema}, {SOURCE_FILE_COLUMNS}"
    if not paths:
        return empty_table(spark, output_schema)
    files = build_file_listing(spark, paths, *source_file_metadata())
    return conform_to_schema(
        read_fields(files, list(column_types(schema)), Dialect(separator, encoding)),
        output_schema,
    )
