"""Incrementally update token counts after edits, without re-encoding whole documents.

Each document has a segment tree whose leaves are short runs of pre-tokens (pieces), and whose nodes store
the character and token counts of their subtrees. An edit looks up the leaves it overlaps, extended by one
character on each side, since a pre-token boundary stays valid while both adjacent characters are unchanged.
Only those leaves are re-encoded, and only their ancestors' sums are updated. The trees are serialised to a
plain binary column, so they can be stored with the texts and updated by a later job.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, lit, struct

from fleetwatt.llm.batches import lengths_to_offsets, iter_text_chunks
from fleetwatt.llm.corpus import cast_id, sanitize_text
from fleetwatt.llm.encoding import PieceEncoder, broadcast_encoder

EDITS_TYPE = "array<struct<start: long, length: long, replacement: string>>"

_TOKEN_COUNT_SCHEMA = "doc_id long, text string, tree binary, n_tokens long"
_PIECES_PER_LEAF = 16
_CHARS, _TOKENS = 0, 1


def _distribute_pieces(prefix_sums: np.ndarray, num_leaves: int) -> np.ndarray:
    """Distribute pieces evenly across leaves and return the counts per leaf. Some leaves may be empty."""
    return np.diff(
        prefix_sums[np.arange(num_leaves + 1) * (len(prefix_sums) - 1) // num_leaves],
        axis=0,
    )


def _num_leaves(prefix_sums: np.ndarray) -> int:
    return (len(prefix_sums) - 1) // _PIECES_PER_LEAF + 1


class SegmentTree:
    """Segment tree of character and token counts. Node 1 is the root, and node n has children 2n and 2n + 1."""

    def __init__(self, nodes: np.ndarray):
        self._nodes = nodes

    @classmethod
    def over(cls, leaves: np.ndarray) -> Self:
        leaf_capacity = 1 << (len(leaves) - 1).bit_length()
        tree = cls(np.zeros((2 * leaf_capacity, 2), "<i4"))
        tree._set(0, leaves)
        return tree

    @classmethod
    def from_bytes(cls, data: bytes) -> Self:
        return cls(np.frombuffer(data, "<i4").reshape(-1, 2).copy())

    def to_bytes(self) -> bytes:
        return self._nodes.tobytes()

    @property
    def chars(self) -> int:
        return self._nodes.item(1, _CHARS)

    @property
    def tokens(self) -> int:
        return self._nodes.item(1, _TOKENS)

    def leaf_at(self, position: int) -> tuple[int, int, int]:
        """Return the index, start and end of the leaf containing ``position``, which is clamped to the text."""
        position = min(max(position, 0), self.chars - 1)
        node = 1
        start = 0
        leaf_capacity = len(self._nodes) // 2
        while node < leaf_capacity:
            node *= 2
            if position >= (middle := start + self._nodes.item(node, _CHARS)):
                node, start = node + 1, middle
        return node - leaf_capacity, start, start + self._nodes.item(node, _CHARS)

    def replace(self, first: int, last: int, prefix_sums: np.ndarray) -> None:
        """Replace the pieces in leaves ``first`` through ``last``. Earlier leaves keep their indices."""
        num_replaced = last - first + 1
        if _num_leaves(prefix_sums) <= 2 * num_replaced:
            self._set(first, _distribute_pieces(prefix_sums, num_replaced))
        else:
            # Allocate new leaves for a large insertion so that later edits within it stay cheap.
            old_leaves = self._nodes[len(self._nodes) // 2 :]
            suffix = old_leaves[last + 1 :]
            leaves = [
                old_leaves[:first],
                _distribute_pieces(prefix_sums, _num_leaves(prefix_sums)),
                suffix[suffix[:, _CHARS] > 0],
            ]
            self._nodes = self.over(np.concatenate(leaves))._nodes

    def _set(self, first: int, leaves: np.ndarray) -> None:
        nodes = self._nodes
        low = len(nodes) // 2 + first
        high = low + len(leaves)
        nodes[low:high] = leaves
        while low > 1:
            low, high = low // 2, (high + 1) // 2
            nodes[low:high] = (
                nodes[2 * low : 2 * high : 2] + nodes[2 * low + 1 : 2 * high : 2]
            )


class _EditedRegion(NamedTuple):
    """A contiguous range of leaves affected by edits, and its updated text."""

    first: int
    last: int
    text: str


def _normalize_edits(
    edits: Sequence[dict | None] | None, text_length: int
) -> Iterator[tuple[int, int, str]]:
    """Yield sorted, deduplicated edits as (start, end, replacement), clamped to be in bounds and non-overlapping."""
    valid_edits = (edit for edit in edits or () if edit and edit["start"] is not None)
    prev_end = 0
    for start, length, replacement in sorted(
        {(e["start"], e["length"] or 0, e["replacement"] or "") for e in valid_edits}
    ):
        start, end = (
            min(max(position, prev_end), text_length)
            for position in (start, start + max(length, 0))
        )
        yield start, end, replacement
        prev_end = end


def _find_edited_regions(
    tree: SegmentTree, text: str, edits: Sequence[tuple[int, int, str]]
) -> Iterator[_EditedRegion]:
    leaf_bounds = [
        (tree.leaf_at(start - 1), tree.leaf_at(end)) for start, end, _ in edits
    ]
    parts = []
    for i, (start, end, replacement) in enumerate(edits):
        if not parts:
            first, cursor, _ = leaf_bounds[i][0]
        parts += [text[cursor:start], replacement]
        (last, _, region_end), cursor = leaf_bounds[i][1], end
        if i + 1 == len(edits) or leaf_bounds[i + 1][0][0] > last:
            yield _EditedRegion(first, last, "".join([*parts, text[end:region_end]]))
            parts = []


def _running_totals(encoder: PieceEncoder, texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield each text's prefix sums of character and token counts at its piece boundaries."""
    pieces, offsets, token_counts = encoder.count(texts)
    prefix_sums = np.column_stack(
        [
            lengths_to_offsets(pc.utf8_length(pieces).to_numpy()),
            lengths_to_offsets(token_counts),
        ]
    )
    return (prefix_sums[offsets[i] : offsets[i + 1] + 1] for i in range(len(texts)))


def _build_count_columns(
    doc_ids: pa.Array, texts: pa.Array, trees: Sequence[SegmentTree]
) -> dict:
    return {
        "doc_id": doc_ids,
        "text": texts,
        "tree": [tree.to_bytes() for tree in trees],
        "n_tokens": [tree.tokens for tree in trees],
    }


def _apply_chunk_edits(
    encoder: PieceEncoder, chunk: pa.RecordBatch, trees: Sequence[SegmentTree]
) -> dict:
    """Apply a chunk's edits, re-encoding the edited regions of all its documents in a single call."""
    n_tokens_before = [tree.tokens for tree in trees]
    texts = []
    regions = []
    edit_counts = []
    for tree, text, raw_edits in zip(
        trees, chunk["text"].to_pylist(), chunk["edits"].to_pylist(), strict=True
    ):
        edits = list(_normalize_edits(raw_edits, len(text)))
        unchanged_starts = [0, *(end for _, end, _ in edits)]
        parts = (
            text[prev_end:start] + replacement
            for prev_end, (start, _, replacement) in zip(
                unchanged_starts, edits, strict=False
            )
        )
        texts.append("".join(parts) + text[unchanged_starts[-1] :])
        # Process regions in reverse order, since replacing one may shift the indices of later leaves.
        regions.append(list(_find_edited_regions(tree, text, edits))[::-1])
        edit_counts.append(len(edits))

    prefix_sums = _running_totals(
        encoder,
        pa.array(
            [region.text for doc_regions in regions for region in doc_regions],
            pa.string(),
        ),
    )
    for tree, doc_regions in zip(trees, regions, strict=True):
        for region in doc_regions:
            tree.replace(region.first, region.last, next(prefix_sums))
    return _build_count_columns(
        chunk["doc_id"], pa.array(texts, pa.string()), trees
    ) | {
        "n_tokens_before": n_tokens_before,
        "n_edits": edit_counts,
        "reencoded_chars": [
            sum(len(region.text) for region in doc_regions) for doc_regions in regions
        ],
    }


def _build_segment_trees(
    encoder: PieceEncoder, texts: pa.Array
) -> Iterator[SegmentTree]:
    return (
        SegmentTree.over(_distribute_pieces(prefix_sums, _num_leaves(prefix_sums)))
        for prefix_sums in _running_totals(encoder, texts)
    )


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Return ``doc_id``, ``text``, its segment ``tree`` and ``n_tokens`` for every row, without a shuffle.

    Null texts become empty strings with 0 tokens. Duplicate rows and null ids are retained, long texts
    are never truncated, and other columns are ignored.
    """
    get_encoder = broadcast_encoder(docs.sparkSession, tokenizer_file)

    def count_partition_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            yield pa.record_batch(
                _build_count_columns(
                    chunk["doc_id"],
                    chunk["text"],
                    list(_build_segment_trees(get_encoder(), chunk["text"])),
                )
            )

    return docs.select(cast_id(), sanitize_text()).mapInArrow(
        count_partition_tokens, _TOKEN_COUNT_SCHEMA
    )


def apply_edits(
    docs: DataFrame, tokenizer_file: str, trees: str | None = "tree"
) -> DataFrame:
    """Apply each row's ``edits`` to its ``text`` and update its tree and token count, without a shuffle.

    ``trees`` names the column produced by :func:`count_tokens` or an earlier call with the same
    tokenizer. If it is None or a row's value is null, the tree is built first. Returns the columns of
    :func:`count_tokens`, plus ``n_tokens_before``, ``n_edits`` and ``reencoded_chars``.

    An edit replaces ``length`` code points from the zero-based offset ``start`` in the original text.
    Edits are deduplicated and applied in order of start, length and replacement. Ranges are clamped to
    the text and trimmed where they overlap an earlier edit. Edits with a null start are skipped, a null
    length defaults to 0, a null replacement to an empty string, and a null list is a no-op. Rows are
    handled as in :func:`count_tokens`. Only the affected leaves are re-encoded, even for very long texts.
    """
    get_encoder = broadcast_encoder(docs.sparkSession, tokenizer_file)

    def apply_partition_edits(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            new_trees = _build_segment_trees(
                get_encoder(), chunk["text"].filter(chunk["tree"].is_null())
            )
            chunk_trees = [
                next(new_trees) if data is None else SegmentTree.from_bytes(data)
                for data in chunk["tree"].to_pylist()
            ]
            if [tree.chars for tree in chunk_trees] != pc.utf8_length(
                chunk["text"]
            ).to_pylist():
                raise ValueError("A text was changed after its tree was built")
            yield pa.record_batch(_apply_chunk_edits(get_encoder(), chunk, chunk_trees))

    tree_col = (col(trees) if trees else lit(None)).cast("binary").alias("tree")
    return docs.select(
        cast_id(), sanitize_text(), tree_col, col("edits").cast(EDITS_TYPE)
    ).mapInArrow(
        apply_partition_edits,
        f"{_TOKEN_COUNT_SCHEMA}, n_tokens_before long, n_edits long, reencoded_chars long",
    )


def join_edit_log(docs: DataFrame, edit_log_df: DataFrame) -> DataFrame:
    """Left-join an ``edits`` array built from log rows of ``doc_id``, ``start``, ``length`` and ``replacement``."""
    edits_df = edit_log_df.groupBy("doc_id").agg(
        collect_set(struct("start", "length", "replacement")).alias("edits")
    )
    return docs.drop("edits").join(edits_df, "doc_id", "left")
