"""Exact comparisons for the Jaccard join, computed one block of shingle sets at a time.

A task receives a block's build-side sets followed by one batch of its probe-side sets, as rows with
the fields of :class:`BlockMember` plus ``text``. ``is_visitor`` marks probe-side rows and ``shift`` is
the probe batch index. Build-side sets are compared with each other only in the block's first batch.
"""

from collections.abc import Iterable, Iterator
from itertools import chain, groupby
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from fleetwatt.llm.batches import concatenated_ranges, iter_text_chunks
from fleetwatt.llm.shingles import SimilarityConfig


class BlockMember(NamedTuple):
    block: int
    shift: int
    is_visitor: bool
    node: dict
    copies: int
    shingles: np.ndarray


class InvertedIndex:
    """Posting lists from shingles to sets, used to compute a set's intersection size with every indexed set.

    Near duplicates would make every posting list as long as the block. To avoid this, each set is indexed
    by its symmetric difference from the majority shingles, which preserves the differences between sets.
    """

    def __init__(self, sets: list[np.ndarray]):
        shingles, counts = np.unique(np.concatenate(sets), return_counts=True)
        self._core = shingles[2 * counts > len(sets)]
        deviations = [self._deviation(shingles) for shingles in sets]
        self.sizes, self._deviation_sizes = (
            np.array(list(map(len, arrays))) for arrays in (sets, deviations)
        )
        entries = np.concatenate(deviations)
        order = np.argsort(entries)
        self._shingles, self._owners = (
            entries[order],
            np.repeat(np.arange(len(sets)), self._deviation_sizes)[order],
        )

    def overlaps(self, shingles: np.ndarray) -> np.ndarray:
        deviation = self._deviation(shingles)
        starts, ends = (
            np.searchsorted(self._shingles, deviation, side)
            for side in ("left", "right")
        )
        shared_counts = np.bincount(
            self._owners[concatenated_ranges(starts, ends - starts)],
            minlength=len(self.sizes),
        )
        symmetric_diff_sizes = (
            len(deviation) + self._deviation_sizes - 2 * shared_counts
        )
        return (len(shingles) + self.sizes - symmetric_diff_sizes) // 2

    def _deviation(self, shingles: np.ndarray) -> np.ndarray:
        return np.setxor1d(shingles, self._core, assume_unique=True)


def _iter_members(
    similarity: SimilarityConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[BlockMember]:
    for chunk in iter_text_chunks(batches):
        for row, shingles in zip(
            chunk.drop_columns("text").to_pylist(),
            similarity.sets(chunk["text"]),
            strict=True,
        ):
            yield BlockMember(**row, shingles=shingles)


def _iter_block_groups(
    all_members: Iterable[BlockMember],
) -> Iterator[tuple[list[BlockMember], Iterator[BlockMember]]]:
    """Yield the build side and an iterator over all members (build side first) for each ``(block, shift)``.

    Sets are hash-partitioned into blocks, so a block's build side may be empty. Such groups are skipped.
    """
    for _, members in groupby(all_members, attrgetter("block", "shift")):
        buffered = []
        for member in members:
            buffered.append(member)
            if member.is_visitor:
                break
        if build_side := [member for member in buffered if not member.is_visitor]:
            yield build_side, chain(buffered, members)


def _find_similar_pairs(
    similarity: SimilarityConfig,
    build_side: list[BlockMember],
    members: Iterable[BlockMember],
) -> Iterator[tuple[int, BlockMember, np.ndarray, np.ndarray]]:
    """Yield ``(member_idx, member, match_indices, overlaps)`` for each member matching earlier build-side sets."""
    inverted_index = InvertedIndex(
        [build_member.shingles for build_member in build_side]
    )
    for member_idx, member in enumerate(members):
        if member.shift and not member.is_visitor:
            continue
        overlaps = inverted_index.overlaps(member.shingles)
        match_indices = np.flatnonzero(
            similarity.links(overlaps, len(member.shingles), inverted_index.sizes)[
                :member_idx
            ]
        )
        if len(match_indices):
            yield member_idx, member, match_indices, overlaps[match_indices]


def linked_pairs(
    similarity: SimilarityConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[dict]:
    """Yield every similar pair as ``node``, ``partner`` and their ``jaccard`` similarity."""
    for build_side, members in _iter_block_groups(_iter_members(similarity, batches)):
        for _, member, match_indices, overlaps in _find_similar_pairs(
            similarity, build_side, members
        ):
            for partner, overlap in zip(
                (build_side[i] for i in match_indices), overlaps.tolist(), strict=True
            ):
                union_size = len(member.shingles) + len(partner.shingles) - overlap
                yield {
                    "node": member.node,
                    "partner": partner.node,
                    "jaccard": overlap / union_size,
                }


def spanning_links(
    similarity: SimilarityConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[dict]:
    """Yield at most one row per member: ``node``, a connected ``partner`` and its ``linked_documents`` count.

    These edges preserve the connected components of the full similarity graph without materializing
    every pair in a near-duplicate cluster.
    """
    for build_side, members in _iter_block_groups(_iter_members(similarity, batches)):
        copy_counts = np.array([build_member.copies for build_member in build_side])
        roots = np.arange(len(build_side))
        linked_counts = np.zeros(len(build_side), np.int64)
        for member_idx, member, match_indices, _ in _find_similar_pairs(
            similarity, build_side, members
        ):
            roots_to_merge = roots[
                (
                    match_indices
                    if member.is_visitor
                    else np.append(match_indices, member_idx)
                )
            ]
            if roots_to_merge.max() > (root := roots_to_merge.min()):
                roots[np.isin(roots, roots_to_merge)] = root
            linked_counts[match_indices] += member.copies
            linked_count = int(copy_counts[match_indices].sum())
            if member.is_visitor:
                yield {
                    "node": member.node,
                    "partner": build_side[root].node,
                    "linked_documents": linked_count,
                }
            else:
                linked_counts[member_idx] += linked_count
        for build_member, root, linked_count in zip(
            build_side, roots, linked_counts.tolist(), strict=True
        ):
            if linked_count:
                yield {
                    "node": build_member.node,
                    "partner": build_side[root].node,
                    "linked_documents": linked_count,
                }
