"""Main text extraction by diffing each page against its nearest neighbour.

Pages with the same host and similar paths share a template. Each page is paired with whichever
adjacent page in path order has the longer common path prefix. Their visible lines are aligned by
longest common subsequence (LCS), and the shared lines are removed. This detects boilerplate that
markup does not identify. Markup heuristics then handle page-specific boilerplate, such as adverts.

Articles may share paragraphs through revisions or quotations, so a shared paragraph is kept if it
lies between the page's unique paragraphs or is marked up as part of an article. A neighbour that
matches all of the page's article lines is treated as a duplicate and skipped.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import batched, chain
from os.path import commonprefix
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    col,
    collect_list,
    explode,
    from_json,
    get,
    lit,
    make_valid_utf8,
    sort_array,
    struct,
    to_json,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import ArrayType

from fleetwatt.llm.corpus import cast_id, get_shuffle_partitions, sanitize_text
from fleetwatt.llm.html_lines import (
    Line,
    Zone,
    select_article_lines,
    extract_visible_lines,
)
from fleetwatt.llm.ranges import compute_key_ranges
from fleetwatt.llm.urls import extract_host, extract_path

# Parsing a page costs far more than shuffling it, so use several ranges per configured shuffle partition.
_RANGES_PER_PARTITION = 3

_RESULT_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "text": pa.string(),
        "neighbour_url": pa.string(),
        "n_shared_lines": pa.int64(),
        "n_deleted_lines": pa.int64(),
    }
)


def _lcs_prefix_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the LCS length of ``left`` and each prefix of ``right``."""
    lengths = np.zeros(len(right) + 1, np.int32)
    for item in left:
        lengths[1:] = np.maximum.accumulate(
            np.maximum(lengths[1:], lengths[:-1] + (right == item))
        )
    return lengths


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    length = min(len(left), len(right))
    return int(np.append(left[:length] != right[:length], True).argmax())


def _mark_lcs(left: np.ndarray, right: np.ndarray, mask: np.ndarray) -> None:
    """Mark an LCS in place in ``mask``, a boolean view aligned with ``left`` (Hirschberg, 1975)."""
    prefix_len = _common_prefix_length(left, right)
    suffix_len = _common_prefix_length(
        left[prefix_len:][::-1], right[prefix_len:][::-1]
    )
    mask[:prefix_len] = mask[len(left) - suffix_len :] = True
    left, right, mask = (
        array[prefix_len : len(array) - suffix_len] for array in (left, right, mask)
    )
    if len(left) == 1:
        mask[0] = left[0] in right
    elif len(left) and len(right):
        middle = len(left) // 2
        scores = (
            _lcs_prefix_lengths(left[:middle], right)
            + _lcs_prefix_lengths(left[middle:][::-1], right[::-1])[::-1]
        )
        split = int(scores.argmax())
        _mark_lcs(left[:middle], right[:split], mask[:middle])
        _mark_lcs(left[middle:], right[split:], mask[middle:])


def find_shared_lines(lines: Sequence[str], other_lines: Sequence[str]) -> set[int]:
    """Return the indices in ``lines`` of an LCS with ``other_lines``. Memory is linear in the number of lines."""
    codes = {text: code for code, text in enumerate(set(lines) & set(other_lines))}
    if not codes:
        return set()
    positions = np.array(
        [position for position, text in enumerate(lines) if text in codes]
    )
    mask = np.zeros(len(positions), bool)
    _mark_lcs(
        *(
            np.array([codes[text] for text in side if text in codes])
            for side in (lines, other_lines)
        ),
        mask
    )
    return set(positions[mask].tolist())


class _Page(NamedTuple):
    page_id: int | None
    url: str | None
    host: str
    path: str
    lines: list[Line]
    is_context: bool


def _drop_shared_lines(
    lines: dict[int, Line], article: dict[int, Line], shared: set[int]
) -> dict[int, Line]:
    unique_paragraphs = [
        index
        for index, line in article.items()
        if line.prose == "p" and index not in shared
    ]
    body_span = (
        range(unique_paragraphs[0], unique_paragraphs[-1]) if unique_paragraphs else ()
    )
    protected = {
        i
        for i, line in article.items()
        if line.prose and (i in body_span or line.zone == Zone.ARTICLE)
    }
    return {
        index: line
        for index, line in lines.items()
        if index not in shared or index in protected
    }


def _diff_page(page: _Page, adjacent_pages: Iterable[_Page | None]) -> dict:
    neighbours = [
        other
        for other in adjacent_pages
        if other and page.host and other.host == page.host
    ]
    neighbours.sort(key=lambda other: -len(commonprefix([page.path, other.path])))
    lines = dict(enumerate(page.lines))
    article = select_article_lines(lines)
    shared = set()
    neighbour_url = None
    for other in neighbours:
        matched = find_shared_lines(
            [line.text for line in page.lines], [line.text for line in other.lines]
        )
        if article.keys() - matched:
            shared, neighbour_url = matched, other.url
            break
    remaining_lines = _drop_shared_lines(lines, article, shared)
    return {
        "page_id": page.page_id,
        "url": page.url,
        "text": " ".join(
            line.text for line in select_article_lines(remaining_lines).values()
        ),
        "neighbour_url": neighbour_url,
        "n_shared_lines": len(shared),
        "n_deleted_lines": len(lines) - len(remaining_lines),
    }


def _extract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Extract main text from a URL-sorted partition using a sliding window of three pages."""

    def parse_pages() -> Iterator[_Page]:
        for batch in batches:
            for row, html in zip(
                batch.drop_columns("html").to_pylist(), batch["html"], strict=True
            ):
                lines = extract_visible_lines(html.as_py())
                key = row["key"]
                yield _Page(
                    row["page_id"],
                    row["url"],
                    key["host"],
                    key["path"],
                    lines,
                    row["is_context"],
                )

    def iter_results() -> Iterator[dict]:
        previous_page = current_page = None
        for next_page in chain(parse_pages(), [None]):
            if current_page and not current_page.is_context:
                yield _diff_page(current_page, (previous_page, next_page))
            previous_page = current_page
            current_page = next_page

    for rows in batched(iter_results(), 256):
        yield pa.RecordBatch.from_pylist(list(rows), _RESULT_SCHEMA)


def _range_partition_by_url(pages: DataFrame) -> DataFrame:
    """Range-partition and sort pages by host and path, replicating boundary pages to adjacent partitions.

    Ranges are not aligned to hosts, so a hot host is spread across partitions. Replicating each range's
    first and last page makes a page's neighbours independent of the partition boundaries.
    """
    url = make_valid_utf8(col("url").cast("string"))
    sort_key = struct(
        extract_host(url).alias("host"),
        extract_path(url).alias("path"),
        cast_id("page_id"),
    ).alias("key")
    keyed_df = pages.select(
        sort_key, cast_id("page_id"), url.alias("url"), sanitize_text("html")
    )
    ranges = compute_key_ranges(
        keyed_df, "key", _RANGES_PER_PARTITION * get_shuffle_partitions(pages)
    )
    assigned_df = keyed_df.withColumn("home", ranges.number_of(col("key")))
    max_keys_df = assigned_df.groupBy("home").agg(F.max("key").alias("key"))
    max_keys_json = max_keys_df.agg(to_json(sort_array(collect_list("key")))).first()[0]
    range_ends = from_json(
        lit(max_keys_json), ArrayType(keyed_df.schema["key"].dataType)
    )

    range_id = col("home")
    is_first = get(ranges.starts, range_id - 1) == col("key")
    is_last = (get(range_ends, range_id) == col("key")) & (range_id + 1 < ranges.count)
    target_ranges = array_compact(
        F.array(range_id, when(is_first, range_id - 1), when(is_last, range_id + 1))
    )
    return (
        assigned_df.withColumn("range", explode(target_ranges))
        .repartitionById(ranges.count, "range")
        .sortWithinPartitions("key.host", "key.path", "page_id", "url", "html")
        .select(
            "key",
            "page_id",
            "url",
            "html",
            (col("range") != range_id).alias("is_context"),
        )
    )


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Extract the article text from rows of ``page_id``, ``url`` and ``html``, shuffling the pages once.

    Returns ``page_id``, ``url``, ``text`` (blocks joined by a single space), ``n_chars``, ``neighbour_url``
    (the page diffed against), ``n_shared_lines`` and ``n_deleted_lines`` (shared lines that were removed).

    Null or empty HTML produces empty text. A page that has no host, is the only page on its host or is
    adjacent only to its duplicates has no neighbour and is cleaned using markup alone. Pages with equal
    paths are ordered by id, URL and HTML; ties between neighbours go to the earlier page. Every input
    row, including duplicates, produces one output row, and pages are never truncated. Other columns are
    ignored.
    """
    extracted_df = _range_partition_by_url(pages).mapInArrow(
        _extract_partition, from_arrow_schema(_RESULT_SCHEMA)
    )
    return extracted_df.select(
        "page_id",
        "url",
        "text",
        F.length("text").cast("long").alias("n_chars"),
        *extracted_df.columns[3:]
    )
