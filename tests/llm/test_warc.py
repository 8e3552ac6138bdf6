"""Tests for WARC round trips, record format, file rolling and commits. All pages are synthetic."""

import base64
import gzip
import hashlib
import io
import re
import zlib
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from fleetwatt.llm import queries
from fleetwatt.llm.crosschecks import WARC_INDEX_SQL
from fleetwatt.llm.files import StagedFile
from fleetwatt.llm.warc import write_warc
from fleetwatt.llm.warc_records import read_records
from tests.llm.samples import EDGE_CASE_TEXTS, pages, prose
from tests.support import assert_matches_sql, assert_rows, get_sample_data_dir

ROWS = [
    *(
        (n, f"http://a.com/{n % 50}", "the hot page" if n % 3 == 0 else prose(n, 150))
        for n in range(240)
    ),
    *((300 + n, f"http://é.com/{n}", text) for n, text in enumerate(EDGE_CASE_TEXTS)),
    (400, None, "looks like\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"),
    (401, "http://a.com/big", prose(1, 20_000)),
    (None, None, "the hot page"),
    (402, "http://a.com/twice", "twice"),
    (402, "http://a.com/twice", "twice"),
]


def read_folder_contents(folder) -> dict[str, bytes]:
    return {
        path.name: path.read_bytes()
        for path in sorted(Path(folder).iterdir())
        if path.is_file()
    }


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    return write_warc(
        pages(spark, ROWS),
        tmp_path_factory.mktemp("warc") / "a b",
        file_bytes=8000,
        ranges=4,
    )


def test_pages_round_trip(archive):
    assert_rows(
        archive.pages(), [(page_id, url, html or "") for page_id, url, html in ROWS]
    )


def test_duplicate_payloads_are_revisits_of_highest_page_id(archive):
    expected, page_id_by_payload = [], {}
    for page_id, _, html in sorted(
        ROWS, key=lambda row: -1 if row[0] is None else row[0], reverse=True
    ):
        payload = (html or "").encode()
        type_and_ref = (
            ("revisit", page_id_by_payload[payload])
            if payload in page_id_by_payload
            else ("response", None)
        )
        expected.append(
            (
                page_id,
                len(payload),
                base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                *type_and_ref,
            )
        )
        page_id_by_payload.setdefault(payload, page_id)
    records_df = archive.records()
    assert_rows(
        records_df.select(
            "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
        ),
        expected,
    )
    assert records_df.select("record_id").distinct().count() == len(ROWS)


def test_files_are_sorted_rolled_by_size_and_seekable_by_record(archive):
    files = read_folder_contents(archive.folder)
    manifest = archive.manifest().collect()
    assert {entry.file: entry.bytes for entry in manifest} == {
        name: len(data) for name, data in files.items()
    }
    assert all(entry.bytes <= 8000 or entry.n_records == 1 for entry in manifest)
    assert sum(entry.bytes > 6500 for entry in manifest) > 15
    assert all(
        gzip.decompress(data).startswith(b"WARC/1.1\r\nWARC-Type: warcinfo\r\n")
        for data in files.values()
    )
    records = archive.records().orderBy("file", "offset").collect()
    assert [row.url or "" for row in records] == sorted(url or "" for _, url, _ in ROWS)
    for row in records:
        assert row.record_id.encode() in zlib.decompressobj(31).decompress(
            files[row.file][row.offset :]
        )


def test_output_bytes_are_independent_of_row_order(spark, archive, tmp_path):
    write_warc(
        pages(spark, ROWS[::-1]).repartition(5), tmp_path, file_bytes=8000, ranges=4
    )
    assert read_folder_contents(tmp_path) == read_folder_contents(archive.folder)
    with pytest.raises(AnalysisException, match="already exists"):
        write_warc(pages(spark, ROWS), tmp_path)


def test_handles_small_payloads_edge_case_urls_and_empty_input(spark, tmp_path):
    rows = [
        (1, "http://a/x y\r\nPage-ID: 9", "ab"),
        (2, "", "ab"),
        (2, "", "ab"),
        (3, "u", "abc"),
        (4, "u", "abc"),
    ]
    records_df = write_warc(
        pages(spark, rows), tmp_path / "small", revisit_from_bytes=3
    ).records()
    expected = [
        (1, "http://a/x%20y%0D%0APage-ID:%209", None),
        *[(2, None, None)] * 2,
        (3, "u", 4),
        (4, "u", None),
    ]
    assert_rows(records_df.select("page_id", "url", "refers_to"), expected)
    assert write_warc(pages(spark, []), tmp_path / "empty").records().count() == 0


def test_rejects_truncated_and_corrupt_records(archive):
    data = max(read_folder_contents(archive.folder).values(), key=len)
    with pytest.raises(ValueError, match="cut off"):
        list(read_records(io.BytesIO(data[:-20])))
    record = b"WARC/1.1" + gzip.decompress(data).split(b"WARC/1.1")[-1]
    with pytest.raises(ValueError, match="damaged"):
        list(
            read_records(
                io.BytesIO(gzip.compress(re.sub(rb"200 OK", b"200 KO", record)))
            )
        )


def test_failed_task_leaves_no_partial_file(tmp_path):
    with pytest.raises(RuntimeError), StagedFile(str(tmp_path)) as staged_file:
        staged_file.write(b"half a file")
        raise RuntimeError("made-up failure")
    assert not list(tmp_path.iterdir())


def test_query_matches_reference_sql(spark):
    data_dir = get_sample_data_dir("sf0.01")
    assert_matches_sql(queries.warc_index(spark, data_dir), WARC_INDEX_SQL, data_dir)
