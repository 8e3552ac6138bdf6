"""On-disk storage for token ids, with one compressed wavelet matrix per shard.

The same file supports whole-document reads for training and analytical queries (token lookup by
position, token counts and phrase search), without a secondary index.

Layout of a ``.wm`` file, with all numbers little-endian::

    "FWWM0001" | tokens: u64 | frames: u32 | the byte size of each frame: u64 ... | the frames

Each frame is Zstandard-compressed with a checksum. The frames hold the document ids (i64), their null
mask (u8), the token count per document (i64), the token id of each code (u32), and then the bit-planes.
"""

import struct
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from fleetwatt.llm.batches import to_list_array, lengths_to_offsets, iter_text_chunks
from fleetwatt.llm.corpus import (
    cast_id,
    limit_arrow_batches,
    get_shuffle_partitions,
    sanitize_text,
)
from fleetwatt.llm.encoding import broadcast_encoder
from fleetwatt.llm.files import StagedFile, commit_manifest, open_file, read_manifest
from fleetwatt.llm.ranges import sort_by_id
from fleetwatt.llm.wavelet import WaveletMatrix, build_planes
from fleetwatt.storage import qualify_path

_MAGIC = b"FWWM0001"
_HEADER_FORMAT = "<8sQI"
_MANIFEST_SCHEMA = (
    "task int, sequence int, file string, bytes long, n_documents long, n_tokens long"
)


class Shard:
    """A loaded shard file. ``start`` is its global offset: the total token count of all preceding shards."""

    def __init__(self, data: bytes, start: int = 0):
        magic, num_tokens, num_frames = struct.unpack_from(_HEADER_FORMAT, data)
        if magic != _MAGIC:
            raise ValueError("Not a token shard")
        frame_sizes = np.frombuffer(
            data, "<i8", num_frames, struct.calcsize(_HEADER_FORMAT)
        )
        frame_offsets = (
            struct.calcsize(_HEADER_FORMAT)
            + frame_sizes.nbytes
            + lengths_to_offsets(frame_sizes)
        )
        doc_ids, null_mask, lengths, alphabet, *planes = (
            zstandard.decompress(data[a:b]) for a, b in pairwise(frame_offsets)
        )
        self.start = start
        self.doc_ids = pa.array(
            np.frombuffer(doc_ids, "<i8"), mask=np.frombuffer(null_mask, bool)
        )
        self.offsets = lengths_to_offsets(np.frombuffer(lengths, "<i8"))
        self.tokens = WaveletMatrix(np.frombuffer(alphabet, "<u4"), planes, num_tokens)

    @staticmethod
    def encode(documents: pa.Table) -> bytes:
        """Serialise a table of ``doc_id`` and ``ids`` to the shard file format."""
        doc_ids, token_lists = (
            documents[name].combine_chunks() for name in ("doc_id", "ids")
        )
        token_ids = token_lists.flatten().to_numpy()
        alphabet, planes = build_planes(token_ids)
        payloads = [
            doc_ids.fill_null(0).to_numpy().astype("<i8").tobytes(),
            doc_ids.is_null().to_numpy(zero_copy_only=False).tobytes(),
            token_lists.value_lengths().to_numpy().astype("<i8").tobytes(),
            alphabet.astype("<u4").tobytes(),
            *planes,
        ]
        frames = list(
            map(
                zstandard.ZstdCompressor(level=1, write_checksum=True).compress,
                payloads,
            )
        )
        header = struct.pack(
            f"{_HEADER_FORMAT}{len(frames)}Q",
            _MAGIC,
            len(token_ids),
            len(frames),
            *map(len, frames),
        )
        return b"".join([header, *frames])

    def document_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the shard-local index of the document containing each position."""
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def describe(self, positions: np.ndarray) -> dict:
        """Map each shard-local position to its corpus position, document id and offset within the document."""
        doc_indices = self.document_at(positions)
        return {
            "position": self.start + positions,
            "doc_id": self.doc_ids.take(doc_indices),
            "offset": positions - self.offsets[doc_indices],
        }


def _split_into_shards(
    batches: Iterable[pa.RecordBatch], shard_tokens: int
) -> Iterator[pa.Table]:
    """Group whole documents into shards, flushing each shard once it has at least ``shard_tokens`` tokens."""
    buffer, remaining_tokens = [], shard_tokens
    for batch in batches:
        while len(batch):
            end_offsets = np.cumsum(batch["ids"].value_lengths().to_numpy())
            num_rows = min(
                int(np.searchsorted(end_offsets, remaining_tokens)) + 1, len(batch)
            )
            buffer.append(batch.slice(0, num_rows))
            batch = batch.slice(num_rows)
            remaining_tokens = remaining_tokens - end_offsets[num_rows - 1]
            if remaining_tokens <= 0:
                yield pa.Table.from_batches(buffer)
                buffer, remaining_tokens = [], shard_tokens
    if buffer:
        yield pa.Table.from_batches(buffer)


def write_token_shards(
    docs: DataFrame,
    output_dir: str,
    tokenizer_file: str,
    eos_id: int,
    shard_tokens: int = 1 << 22,
) -> "TokenShards":
    """Encode every ``text``, append ``eos_id`` and write the token ids in ascending ``doc_id`` order.

    All rows are written, including duplicates. A null or empty text produces only ``eos_id``. Null ids sort
    first, and ties are broken by a hash of the text. Documents are never split, so a task buffers up to
    ``shard_tokens`` tokens plus one document. Empty input produces an empty manifest.
    """
    output_path = qualify_path(docs.sparkSession, str(output_dir))
    get_encoder = broadcast_encoder(docs.sparkSession, tokenizer_file)

    def encode_chunk(chunk: pa.RecordBatch) -> pa.RecordBatch:
        token_ids, offsets = get_encoder().encode(chunk["text"])
        token_ids = token_ids.astype(
            np.result_type(token_ids, np.min_scalar_type(eos_id)), copy=False
        )
        ids_with_eos = to_list_array(
            np.insert(token_ids, offsets[1:], eos_id), offsets + np.arange(len(offsets))
        )
        return pa.record_batch({"doc_id": chunk["doc_id"], "ids": ids_with_eos})

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        for shard_index, documents in enumerate(
            _split_into_shards(
                map(encode_chunk, iter_text_chunks(batches)), shard_tokens
            )
        ):
            with StagedFile(output_path) as staged_file:
                staged_file.write(Shard.encode(documents))
                file_name = staged_file.publish(
                    f"shard-{partition_id:06d}-{shard_index:05d}", "wm"
                )
            yield pa.record_batch(
                {
                    "task": np.int32([partition_id]),
                    "sequence": np.int32([shard_index]),
                    "file": [file_name],
                    "bytes": [staged_file.size],
                    "n_documents": [len(documents)],
                    "n_tokens": [
                        sum(len(chunk.flatten()) for chunk in documents["ids"].chunks)
                    ],
                }
            )

    limit_arrow_batches(docs.sparkSession)
    sorted_df = sort_by_id(
        docs.select(cast_id(), sanitize_text()),
        "doc_id",
        xxhash64("text"),
        get_shuffle_partitions(docs),
    )
    commit_manifest(sorted_df.mapInArrow(write_partition, _MANIFEST_SCHEMA), output_dir)
    return TokenShards(docs.sparkSession, output_dir)


@dataclass(frozen=True)
class TokenShards:
    """Reader for a shard directory. Queries run as Spark jobs in which each task loads one shard at a time."""

    spark: SparkSession
    folder: str

    def manifest(self) -> DataFrame:
        """Return one row per shard, with ``start`` set to the total token count of all preceding shards."""
        shards_df = read_manifest(self.spark, self.folder, _MANIFEST_SCHEMA)
        # Pre-aggregate so that the single-partition window only processes one row per writer task.
        tasks_df = shards_df.groupBy("task").agg(F.sum("n_tokens").alias("total"))
        tasks_df = tasks_df.select(
            "task",
            (F.sum("total").over(Window.orderBy("task")) - col("total")).alias("start"),
        )
        offset_in_task = F.sum("n_tokens").over(
            Window.partitionBy("task").orderBy("sequence")
        ) - col("n_tokens")
        return shards_df.join(tasks_df, "task").withColumn(
            "start", col("start") + offset_in_task
        )

    def documents(self) -> DataFrame:
        """Return ``doc_id``, ``start``, ``n_tokens`` and ``ids`` for every document."""
        return self._decoded(
            lambda ids, offsets: to_list_array(ids.astype(np.int32), offsets),
            "ids array<int>",
        )

    def summarize(
        self, summary_fn: Callable[[np.ndarray], int], output_col: str
    ) -> DataFrame:
        """Like :meth:`documents`, but reduce each document's ids to an integer so they never leave the task."""
        return self._decoded(
            lambda ids, offsets: list(map(summary_fn, np.split(ids, offsets[1:-1]))),
            f"{output_col} long",
        )

    def tokens_between(self, start: int, end: int) -> DataFrame:
        """Return ``position``, ``doc_id``, ``offset`` and ``token`` for ``[start, end)``, pruning other shards."""

        def read_range(shard: Shard) -> dict:
            positions = np.arange(
                max(start - shard.start, 0), min(end - shard.start, shard.tokens.length)
            )
            return shard.describe(positions) | {"token": shard.tokens.access(positions)}

        overlapping_df = self.manifest().filter(
            (col("start") < end) & (col("start") + col("n_tokens") > start)
        )
        return self._scan(
            overlapping_df,
            read_range,
            "position long, doc_id long, offset long, token long",
        )

    def count(self, tokens: Iterable[int]) -> DataFrame:
        """Return each ``token`` and its corpus-wide ``n_occurrences``, using two rank queries per plane and shard."""
        token_ids = np.unique(np.fromiter(tokens, np.int64))

        def count_in_shard(shard: Shard) -> dict:
            return {"token": token_ids, "n": shard.tokens.count(token_ids)}

        counts_df = self._scan(self.manifest(), count_in_shard, "token long, n long")
        return counts_df.groupBy("token").agg(F.sum("n").alias("n_occurrences"))

    def find(self, phrase: Sequence[int]) -> DataFrame:
        """Return ``position``, ``doc_id`` and ``offset`` for every match of ``phrase`` within a single document."""
        phrase_ids = np.array(phrase, np.int64)
        if not len(phrase_ids):
            raise ValueError("The phrase has no tokens")

        def find_in_shard(shard: Shard) -> dict:
            rarest_index = int(shard.tokens.count(phrase_ids).argmin())
            starts = (
                shard.tokens.positions_of(int(phrase_ids[rarest_index])) - rarest_index
            )
            starts = starts[
                shard.document_at(starts)
                == shard.document_at(starts + len(phrase_ids) - 1)
            ]
            for offset, token in enumerate(phrase_ids):
                starts = starts[shard.tokens.access(starts + offset) == token]
            return shard.describe(starts)

        return self._scan(
            self.manifest(), find_in_shard, "position long, doc_id long, offset long"
        )

    def _decoded(
        self, convert: Callable[[np.ndarray, np.ndarray], Sequence], column_ddl: str
    ) -> DataFrame:
        def decode_shard(shard: Shard) -> dict:
            return {
                "doc_id": shard.doc_ids,
                "start": shard.start + shard.offsets[:-1],
                "n_tokens": np.diff(shard.offsets),
                column_ddl.split()[0]: convert(shard.tokens.decode(), shard.offsets),
            }

        return self._scan(
            self.manifest(),
            decode_shard,
            f"doc_id long, start long, n_tokens long, {column_ddl}",
        )

    def _scan(
        self, manifest_df: DataFrame, read_shard: Callable[[Shard], dict], schema: str
    ) -> DataFrame:
        shard_dir = qualify_path(self.spark, str(self.folder))

        def scan_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for entry in batch.to_pylist():
                    with open_file(shard_dir, entry["file"]) as file:
                        yield pa.record_batch(
                            read_shard(Shard(file.read(), entry["start"]))
                        )

        return (
            manifest_df.select("file", "start")
            .repartition(get_shuffle_partitions(manifest_df))
            .mapInArrow(scan_partition, schema)
        )
