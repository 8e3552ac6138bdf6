"""Read and parse saved API responses and downloads, grouped into feeds.

The upstream API clients save each response unmodified. A failed download (missing, empty, an error
message, or truncated) is *malformed* and yields no records, not even those before the truncation.
"""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_remove,
    col,
    concat,
    convert_timezone,
    decode,
    explode,
    expr,
    from_json,
    from_xml,
    get,
    json_array_length,
    json_object_keys,
    lit,
    make_valid_utf8,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    split,
    substring_index,
    transform,
    when,
)

from fleetwatt import storage
from fleetwatt.functions.text import null_if
from fleetwatt.functions.times import from_instant
from fleetwatt.operators.reshape import (
    with_columns_evaluated_once,
    entries,
    union_by_name,
)
from fleetwatt.operators.skew import lookup_join
from fleetwatt.session import materialize
from fleetwatt.settings import LOCAL_ZONE
from fleetwatt.sources.byte_ranges import build_file_listing, validate_files
from fleetwatt.sources.delimited import Dialect, read_fields
from fleetwatt.sources.files import MALFORMED, decode_path_sql
from fleetwatt.sources.json_lists import read_list_chunks
from fleetwatt.sources.tables import read_table
from fleetwatt.sources.xml_records import XML_OPTIONS, is_closed, read_elements

FILE_COLUMNS = ("file_path", "site", "fetched_at")

# Root element of a SOAP response. The records are nested in its ``Body``.
ENVELOPE = "Envelope"


def _feed_relative_path(feed: str) -> Column:
    return substring_index(
        expr(decode_path_sql("_metadata.file_path")), f"/{feed}/", -1
    )


def _file_path(feed: str) -> Column:
    return concat(lit(f"{feed}/"), _feed_relative_path(feed)).alias("file_path")


def _file_columns(feed: str) -> tuple[Column, Column, Column]:
    """Build the :data:`FILE_COLUMNS` expressions for a raw file."""
    site = null_if(regexp_extract(_feed_relative_path(feed), "^([^/]+)/", 1), "")
    fetched_at = convert_timezone(
        lit("UTC"), lit(LOCAL_ZONE), from_instant("modificationTime")
    )
    return _file_path(feed), site.alias("site"), fetched_at.alias("fetched_at")


def _find_feed_folder(spark: SparkSession, source_dir: str, feed: str) -> str | None:
    folder = f"{str(source_dir).rstrip('/')}/{feed}"
    return folder if storage.exists(spark, folder) else None


def read_feed(
    spark: SparkSession,
    source_dir: str,
    feed: str,
    encoding: str = "UTF-8",
    skip: DataFrame | None = None,
) -> DataFrame:
    """Read a feed's files as ``file_path``, ``feed``, ``site``, ``fetched_at``, ``body`` and ``content``.

    Reads the raw files under ``<source_dir>/<feed>/[<site>/]`` if that folder exists, using their
    modification time as ``fetched_at``. Otherwise falls back to the ``landed_files`` extract, which is
    better suited to millions of small responses. Files whose ``file_path`` is in ``skip`` are
    excluded, and skipped raw files are never opened.
    """
    if not (folder := _find_feed_folder(spark, source_dir, feed)):
        landed = read_table(spark, source_dir, "landed_files").filter(
            col("feed") == feed
        )
        return landed if skip is None else landed.join(skip, "file_path", "left_anti")
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    files = reader.load(storage.literal_path(folder))
    file_path, site, fetched_at = _file_columns(feed)
    if skip is not None:
        pending_files = (
            files.select("path", file_path)
            .join(skip, "file_path", "left_anti")
            .collect()
        )
        files = (
            reader.load([storage.literal_path(row.path) for row in pending_files])
            if pending_files
            else files.filter("false")
        )
    return files.select(
        file_path,
        lit(feed).alias("feed"),
        site,
        fetched_at,
        regexp_replace(_decoded("content", encoding), r"\A\ufeff", "").alias("body"),
        "content",
    )


def read_feed_lines(
    spark: SparkSession,
    source_dir: str,
    feed: str,
    column_names: Sequence[str],
    separator: str,
    encoding: str,
    skip: DataFrame,
) -> DataFrame:
    """Read the leading fields and ``file_path`` of each line in a feed of headerless, unquoted delimited files.

    Files are discovered and skipped as in :func:`read_feed`. Raw files can be any size because they are
    read in byte ranges and never loaded as a single value. Empty and missing fields are null.
    """
    if folder := _find_feed_folder(spark, source_dir, feed):
        files = build_file_listing(spark, [folder], _file_path(feed)).join(
            skip, "file_path", "left_anti"
        )
        return read_fields(
            files,
            column_names,
            Dialect(separator, encoding, header=False, quoted=False),
        )
    lines = explode(array_remove(split("body", r"[\r\n]"), "")).alias("line")
    fields = split("line", rf"\Q{separator}\E").alias("fields")
    split_lines = (
        read_feed(spark, source_dir, feed, skip=skip)
        .select("file_path", lines)
        .select("file_path", fields)
    )
    return split_lines.select(
        *(
            null_if(get("fields", i), "").alias(name)
            for i, name in enumerate(column_names)
        ),
        "file_path",
    )


def read_feed_envelopes(
    spark: SparkSession,
    source_dir: str,
    feed: str,
    tags: Sequence[str],
    parent_tags: Sequence[str] = (ENVELOPE, "Body"),
) -> DataFrame:
    """Read the :data:`FILE_COLUMNS` and ``body`` of a feed's XML responses, discovered as in :func:`read_feed`.

    Raw files can be any size: each is read in byte ranges and split into one small response per record
    matching ``tags``. ``parent_tags`` lists the enclosing elements, starting at the root. A file missing
    its closing root tag also yields a null body. A file is malformed if any of its bodies is.
    """
    if not (folder := _find_feed_folder(spark, source_dir, feed)):
        return read_feed(spark, source_dir, feed).select(*FILE_COLUMNS, "body")
    files = build_file_listing(spark, [folder], *_file_columns(feed))
    opening_tags = "".join(f"<{name}>" for name in parent_tags)
    closing_tags = "".join(f"</{name}>" for name in reversed(parent_tags))
    body = concat(lit(opening_tags), "xml", lit(closing_tags))
    unclosed = validate_files(files, partial(is_closed, parent_tags[0])).filter(
        "NOT is_sound"
    )
    return union_by_name(
        [read_elements(files, tags).withColumn("body", body), unclosed]
    ).select(*FILE_COLUMNS, "body")


class ListFeed(NamedTuple):
    """Input ``files`` for :func:`parse_json_records`, and the ``file_path`` and ``reason`` of ``malformed`` files."""

    files: DataFrame
    malformed: DataFrame


def read_feed_lists(spark: SparkSession, source_dir: str, feed: str) -> ListFeed:
    """Read a feed in which each response is a JSON array. Files are discovered as in :func:`read_feed`.

    Raw files can be any size: each is read in byte ranges and split into rows whose ``body`` holds one
    chunk of the array. If any chunk is malformed, all rows of that file are dropped.
    """
    rejection_columns = "file_path", lit(MALFORMED).alias("reason")
    if not (folder := _find_feed_folder(spark, source_dir, feed)):
        landed = read_feed(spark, source_dir, feed).select(*FILE_COLUMNS, "body")
        return ListFeed(
            landed, landed.filter(~is_json_list()).select(*rejection_columns)
        )
    chunks = read_list_chunks(build_file_listing(spark, [folder], *_file_columns(feed)))
    chunks = materialize(chunks.withColumn(MALFORMED, ~is_json_list()))
    malformed = chunks.filter(MALFORMED).select(*rejection_columns).distinct()
    return ListFeed(
        lookup_join(chunks, malformed, ["file_path"], "left_anti").select(
            *FILE_COLUMNS, "body"
        ),
        malformed,
    )


def _decoded(column_name: str, encoding: str) -> Column:
    """Decode a binary column, tolerating downloads truncated mid-character."""
    if encoding.upper() == "UTF-8":
        return make_valid_utf8(col(column_name).cast("string"))
    if encoding.upper().startswith("UTF-16"):
        return decode(
            expr(
                f"substring({column_name}, 1, length({column_name}) - length({column_name}) % 2)"
            ),
            encoding,
        )
    return decode(column_name, encoding)


def parse_json_documents(files: DataFrame, columns: str) -> DataFrame:
    """Parse each file into one row of :data:`FILE_COLUMNS` and JSON fields. The fields are all null if malformed."""
    return with_columns_evaluated_once(
        files, _document=from_json("body", f"struct<{columns}>")
    ).select(*FILE_COLUMNS, "_document.*")


def is_json_list() -> Column:
    """Check whether the body is a complete JSON array."""
    return json_array_length("body").isNotNull()


def is_json() -> Column:
    """Check whether the body is a complete JSON object or array."""
    return json_object_keys("body").isNotNull() | is_json_list()


def parse_page_records(columns: str, records_field: str) -> Column:
    """Parse the array in ``records_field``; null, not empty, if the body is malformed or lacks the array."""
    records = from_json("body", f"struct<{records_field}: array<struct<{columns}>>>")[
        records_field
    ]
    return when(json_object_keys("body").isNotNull(), records)


def parse_json_records(
    files: DataFrame,
    columns: str,
    records_field: str | None = None,
    keep: Sequence[str] = FILE_COLUMNS,
) -> DataFrame:
    """Parse and explode JSON bodies into one row per record, retaining the file columns in ``keep``.

    Records come from the body's top-level array, or from the array in ``records_field``. A value of
    the wrong type becomes null without affecting other fields or records.
    """
    records_schema = f"array<struct<{columns}>>"
    if records_field:
        parsed = from_json("body", f"struct<{records_field}: {records_schema}>")[
            records_field
        ]
    else:
        # Spark would otherwise parse a single object, such as an error message, as a one-record array.
        parsed = when(col("body").rlike(r"\A\s*\["), from_json("body", records_schema))
    return entries(files, parsed, *keep)


def find_malformed_json(files: DataFrame) -> DataFrame:
    """Return the ``file_path`` and ``reason`` of files whose body is not a complete JSON object or array."""
    return files.filter(~is_json()).select("file_path", lit(MALFORMED).alias("reason"))


def is_xml() -> Column:
    """Check whether the body is a complete XML document."""
    document = from_xml("body", "no_such_element string, _broken string", XML_OPTIONS)
    return col("body").isNotNull() & document["_broken"].isNull()


def parse_xml_documents(files: DataFrame, columns: str) -> DataFrame:
    """Parse each file into one row of :data:`FILE_COLUMNS`, the root element's children and a ``malformed`` flag.

    Namespace prefixes are ignored. Text is preserved verbatim, so an empty element becomes an empty string.
    """
    parsed = with_columns_evaluated_once(
        files, _document=from_xml("body", f"{columns}, _broken string", XML_OPTIONS)
    )
    is_malformed = expr("_document IS NULL OR _document._broken IS NOT NULL")
    return parsed.select(
        *FILE_COLUMNS, "_document.*", is_malformed.alias(MALFORMED)
    ).drop("_broken")


def links(html: Column) -> Column:
    """Extract the ``href`` of every ``a`` element outside HTML comments, as an array."""
    # Also match comments and other tags, so text inside them is never mistaken for a link.
    inside_tag = r"""(?:[^>"']++|"[^"]*+"|'[^']*+')*+"""
    tags = regexp_extract_all(
        html, lit(rf"(?is)<!--.*?(?:-->|\z)|<a(\s{inside_tag})>|<[a-z]{inside_tag}>"), 1
    )
    before_href = r"""(?:(?!\shref\s*=)(?:[^"']|"[^"]*+"|'[^']*+'))*+"""
    href_pattern = (
        rf"""(?is)\A{before_href}\shref\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S+)).*|\A.*"""
    )
    hrefs = transform(
        array_remove(tags, ""), lambda tag: regexp_replace(tag, href_pattern, "$1$2$3")
    )
    return array_remove(hrefs, "")
