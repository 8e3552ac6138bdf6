"""Archive pages as sharded WARC files that are byte-for-byte reproducible.

Records are range-partitioned and sorted by URL and page id. Each range is written by one task, which
rolls over to a new file when the next record would exceed the compressed size limit. Record ids and
digests are derived from the content, and the date is passed as an argument. See ``files`` for the
commit protocol.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import batched

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    length,
    lit,
    make_valid_utf8,
    sha1,
    struct,
    unhex,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleetwatt.llm.corpus import cast_id, get_shuffle_partitions
from fleetwatt.llm.files import StagedFile, commit_manifest, open_file, read_manifest
from fleetwatt.llm.ranges import compute_key_ranges
from fleetwatt.llm.warc_records import (
    Capture,
    build_warcinfo_record,
    build_page_record,
    read_records,
)
from fleetwatt.operators.skew import salted_join
from fleetwatt.session import materialize
from fleetwatt.storage import qualify_path

_MANIFEST_SCHEMA = (
    "file string, bytes long, n_records long, first_url string, last_url string"
)
_RECORD_SCHEMA = """page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long,
    record_id string, refers_to_record string, file string, offset long"""

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def _find_revisit_references(records: DataFrame, min_bytes: int) -> DataFrame:
    """Map each record with a duplicate payload to the ``original`` that stores it, without shuffling payloads."""
    eligible = records.where(length("payload") >= min_bytes)
    captures = materialize(eligible.select("key", "sha1"))
    rank = struct("key.page_id", "key.url")
    duplicates = (
        captures.groupBy("sha1")
        .agg(F.max(rank).alias("original"), F.count("*").alias("rows"))
        .where("rows > 1")
    )
    references = salted_join(
        captures, duplicates, ["sha1"], "inner", rank != col("original")
    )
    return references.select("key", "sha1", "original")


def _iter_compressed_records(
    batches: Iterable[pa.RecordBatch], min_bytes: int, date: str, compression_level: int
) -> Iterator[tuple[Capture, bytes]]:
    """Convert sorted rows to compressed records. A revisit reference must directly precede its capture's rows."""
    capture = original = None
    for batch in batches:
        for row, payload_scalar in zip(
            batch.drop_columns("payload").to_pylist(), batch["payload"], strict=True
        ):
            base_capture = Capture(sha1=row["sha1"], **row["key"])
            if capture is None or capture._replace(repeat=0) != base_capture:
                capture, original = base_capture, None
            if row["original"]:
                original = Capture(sha1=row["sha1"], **row["original"])
                continue
            payload = payload_scalar.as_py()
            yield capture, build_page_record(
                capture, payload, original, date, compression_level
            )
            if not original and len(payload) >= min_bytes:
                original = base_capture
            capture = capture._replace(repeat=capture.repeat + 1)


def write_warc(
    pages: DataFrame,
    folder: str,
    file_bytes: int = 1_000_000_000,
    revisit_from_bytes: int = 0,
    date: datetime = _EPOCH,
    ranges: int | None = None,
    compression_level: int = 4,
) -> "WarcArchive":
    """Write one WARC record per row of ``page_id``, ``url`` and ``html``, shuffling the payloads only once.

    The payload is the UTF-8 encoded HTML, with null treated as empty. Identical payloads of at least
    ``revisit_from_bytes`` are deduplicated: the record with the highest (page id, URL) is the response
    and the rest are revisits. Null ids and URLs rank lowest, and among identical rows the first is the
    response. A file exceeds ``file_bytes`` only if it holds a single oversized page. An empty table
    produces an empty manifest.

    ``ranges`` is the number of write tasks and defaults to the session's shuffle partition count. The
    same rows and arguments produce identical files, regardless of input order and partitioning.
    """
    output_path = qualify_path(pages.sparkSession, str(folder))
    timestamp = date.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = _iter_compressed_records(
            batches, revisit_from_bytes, timestamp, compression_level
        )
        (capture, record), file_index = next(records, (None, b"")), 0
        while record:
            with StagedFile(output_path) as staged_file:
                staged_file.write(
                    build_warcinfo_record(
                        f"file of {capture.record_id}", timestamp, compression_level
                    )
                )
                first_capture, count = capture, 0
                while record and (
                    not count or staged_file.size + len(record) <= file_bytes
                ):
                    staged_file.write(record)
                    last_capture, count = capture, count + 1
                    capture, record = next(records, (None, b""))
                file_name = staged_file.publish(
                    f"pages-{TaskContext.get().partitionId():06d}-{file_index:05d}",
                    "warc.gz",
                )
            entry = {"file": file_name, "bytes": staged_file.size, "n_records": count}
            yield pa.RecordBatch.from_pylist(
                [
                    entry
                    | {
                        "first_url": first_capture.target,
                        "last_url": last_capture.target,
                    }
                ]
            )
            file_index += 1

    key = struct(
        make_valid_utf8(col("url").cast("string")).alias("url"), cast_id("page_id")
    )
    payload = coalesce(col("html").cast("string"), lit("")).cast("binary")
    records = pages.select(
        key.alias("key"), unhex(sha1(payload)).alias("sha1"), payload.alias("payload")
    )
    key_ranges = compute_key_ranges(
        records, "key", ranges or get_shuffle_partitions(pages)
    )
    # Union and sort the revisit references with the records to avoid joining them to the payloads.
    sorted_records = (
        records.unionByName(
            _find_revisit_references(records, revisit_from_bytes),
            allowMissingColumns=True,
        )
        .repartitionById(key_ranges.count, key_ranges.number_of(col("key")))
        .sortWithinPartitions("key.url", "key.page_id", "sha1", isnull("original"))
    )
    commit_manifest(
        sorted_records.mapInArrow(write_partition, _MANIFEST_SCHEMA), folder
    )
    return WarcArchive(pages.sparkSession, folder)


@dataclass(frozen=True)
class WarcArchive:
    """Reader for an archive folder committed by :func:`write_warc`."""

    spark: SparkSession
    folder: str

    def manifest(self) -> DataFrame:
        """Return ``file``, ``bytes``, ``n_records``, ``first_url`` and ``last_url``. File names sort in record order."""
        return read_manifest(self.spark, self.folder, _MANIFEST_SCHEMA)

    def records(self, payloads: bool = False) -> DataFrame:
        """Return one row per page record, streamed from the files in the manifest and verified against its digests.

        ``file`` and ``offset`` locate the record's gzip member. If ``payloads`` is true, an extra
        ``payload`` column holds the payload of each response.
        """
        spark_schema = StructType.fromDDL(
            f"{_RECORD_SCHEMA}, payload binary" if payloads else _RECORD_SCHEMA
        )
        folder = qualify_path(self.spark, str(self.folder))
        arrow_schema = to_arrow_schema(spark_schema)

        def read_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for entry in (entry for batch in batches for entry in batch.to_pylist()):
                count = 0
                with open_file(folder, entry["file"]) as file:
                    for rows in batched(read_records(file), 256):
                        yield pa.RecordBatch.from_pylist(
                            [row | {"file": entry["file"]} for row in rows],
                            arrow_schema,
                        )
                        count += len(rows)
                if count != entry["n_records"]:
                    raise ValueError(
                        f"{entry['file']} has {count} of its {entry['n_records']} records"
                    )

        manifest_entries = self.manifest().select("file", "n_records")
        return manifest_entries.repartition(
            get_shuffle_partitions(manifest_entries)
        ).mapInArrow(read_partition, spark_schema)

    def pages(self) -> DataFrame:
        """Reconstruct ``page_id``, ``url`` and ``html``, resolving each revisit to its response's payload."""
        records = materialize(self.records(payloads=True))
        responses = records.where("record_type = 'response'")
        revisits = records.where("record_type = 'revisit'").drop("payload")
        payload_lookup = responses.select(
            col("record_id").alias("refers_to_record"), "payload"
        )
        resolved = responses.unionByName(
            salted_join(revisits, payload_lookup, ["refers_to_record"], "left")
        )
        return resolved.select(
            "page_id", "url", col("payload").cast("string").alias("html")
        )
