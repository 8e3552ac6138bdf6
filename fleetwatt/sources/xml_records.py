"""Read records from arbitrarily large XML files, one element at a time.

Spark's built-in XML source reads each file in a single task. This reader extracts each record's raw text from
byte ranges and lets Spark parse it with the declared schema, so a malformed record does not affect others. A
range's parser state tracks whether it starts inside a comment or CDATA section, where tags are plain text.
"""

import re
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, from_xml

from fleetwatt.operators.reshape import with_columns_evaluated_once
from fleetwatt.session import register_pickle_by_value
from fleetwatt.sources.byte_ranges import ByteRange, build_file_listing, read_in_ranges
from fleetwatt.sources.files import MALFORMED, SOURCE_FILE_COLUMNS, source_file_metadata
from fleetwatt.sources.tables import empty_table

register_pickle_by_value(__name__)

XML_OPTIONS = {
    "ignoreSurroundingSpaces": "false",
    "ignoreNamespace": "true",
    "columnNameOfCorruptRecord": "_broken",
}

# Prefixes that put the parser in each state: regular markup, inside a comment, inside a CDATA section.
_SECTION_OPENERS = (b"", b"<!--", b"<![CDATA[")
_SECTION_PATTERN = rb"!--.*?(?:-->|(\Z))|!\[CDATA\[.*?(?:\]\]>|(\Z))"

_ELEMENT_COLUMNS = "byte_offset long, xml string"
_LOOKAHEAD_BYTES = 1 << 14

# An element still open after this many bytes is assumed to lack its end tag and is returned truncated.
_MAX_RECORD_BYTES = 1 << 28


def _find_tag_start(part: ByteRange, offset: int) -> int:
    """Return the position of the first ``<`` at or after the offset, or the file size if there is none.

    Splitting there never breaks a tag or a comment or CDATA delimiter.
    """
    for start in range(offset, part.file.size(), _LOOKAHEAD_BYTES):
        if (index := part.read(start, start + _LOOKAHEAD_BYTES).find(b"<")) >= 0:
            return start + index
    return part.file.size()


def range_endings(part: ByteRange) -> list[int]:
    """Return the parser state at the end of a range for each possible initial state."""
    data = part.read(_find_tag_start(part, part.start), _find_tag_start(part, part.end))
    pattern = rb"(?s)<(?:%s)" % _SECTION_PATTERN
    return [
        max(
            (match.lastindex or 0 for match in re.finditer(pattern, opener + data)),
            default=0,
        )
        for opener in _SECTION_OPENERS
    ]


def _build_tag_pattern(tags: Sequence[str]) -> bytes:
    return (
        rb"(?:[\w.-]++:)?(?:%s)(?=[\s/>]|\Z)" % "|".join(map(re.escape, tags)).encode()
    )


def is_closed(root: str, part: ByteRange) -> bool:
    """Return whether the file ends by closing the ``root`` element. Truncated files and error pages do not."""
    closing_pattern = rb"(?s)<(?:/%s\s*|%s[^<>]*/)>(?:\s|<!--.*?-->)*+\Z" % (
        _build_tag_pattern([root]),
        _build_tag_pattern([root]),
    )
    return bool(
        re.search(
            closing_pattern, part.read(max(part.end - _LOOKAHEAD_BYTES, 0), part.end)
        )
    )


def _elements(data: bytes, tags: Sequence[str]) -> Iterator[tuple[int, int | None]]:
    """Yield the start and end offsets of each element matching ``tags``.

    An unclosed element ends where the next one starts; if none follows, its end is None.
    """
    pattern = (
        rb"""(?s)<(?:%s|(?P<slash>/?)%s(?:[^<>"']++|"[^<"]*+"|'[^<']*+')*+>?)"""
        % (_SECTION_PATTERN, _build_tag_pattern(tags))
    )
    element_start = None
    for match in re.finditer(pattern, data):
        if match["slash"] == b"":
            if element_start is not None:
                yield element_start, match.start()
            element_start = match.start()
        if (
            element_start is not None
            and match["slash"] is not None
            and (match["slash"] or match[0].endswith(b"/>"))
        ):
            yield element_start, match.end()
            element_start = None
    if element_start is not None:
        yield element_start, None


def _read_element_at(part: ByteRange, start: int, tags: Sequence[str]) -> bytes:
    length = _LOOKAHEAD_BYTES
    while True:
        data = part.read(start, _find_tag_start(part, start + length))
        _, end = next(_elements(data, tags))
        if end or start + len(data) == part.file.size():
            return data[:end]
        if (length := 2 * len(data)) > _MAX_RECORD_BYTES:
            return data[:_LOOKAHEAD_BYTES]


def cut_records(tags: Sequence[str], part: ByteRange) -> Iterator[pa.RecordBatch]:
    """Yield the ``byte_offset`` and ``xml`` of each element that matches ``tags`` and starts in the byte range."""
    start = _find_tag_start(part, part.start)
    opener = _SECTION_OPENERS[part.first_state]
    data = opener + part.read(start, _find_tag_start(part, part.end))
    base_offset = start - len(opener)
    for spans in batched(_elements(data, tags), 10_000):
        elements = (
            (
                data[span_start:span_end]
                if span_end
                else _read_element_at(part, base_offset + span_start, tags)
            )
            for span_start, span_end in spans
        )
        offsets = [base_offset + span_start for span_start, _ in spans]
        yield pa.record_batch(
            {
                "byte_offset": offsets,
                "xml": [element.decode(errors="replace") for element in elements],
            }
        )


def read_elements(files: DataFrame, tags: Sequence[str]) -> DataFrame:
    """Read the ``byte_offset`` and raw ``xml`` of each element matching ``tags``.

    ``files`` comes from ``build_file_listing``; each element retains its file's columns.
    """
    return read_in_ranges(
        files, range_endings, partial(cut_records, tags), _ELEMENT_COLUMNS
    )


def read_xml_records(
    spark: SparkSession, paths: Sequence[str], tag: str, columns: str
) -> DataFrame:
    """Read every element named ``tag`` from UTF-8 files, at any depth and with any namespace prefix.

    Each row has the element's children as the declared ``columns``, source file metadata, ``byte_offset``,
    ``xml`` and a ``malformed`` flag for invalid XML, an unclosed element or a type mismatch. Text is
    preserved verbatim, so an empty child becomes an empty string. Records must not be nested.
    """
    if paths:
        elements = read_elements(
            build_file_listing(spark, paths, *source_file_metadata()), [tag]
        )
    else:
        elements = empty_table(spark, f"{_ELEMENT_COLUMNS}, {SOURCE_FILE_COLUMNS}")
    parsed = with_columns_evaluated_once(
        elements, _record=from_xml("xml", f"{columns}, _broken string", XML_OPTIONS)
    )
    is_malformed = expr("_record IS NULL OR _record._broken IS NOT NULL").alias(
        MALFORMED
    )
    return parsed.select("_record.*", *elements.columns, is_malformed).drop("_broken")
