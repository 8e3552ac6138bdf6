"""Shingle sets and prefix-filtering signatures that similar sets are guaranteed to share.

All sets use the same global ordering, rare shingles first. If two sets overlap in at least ``o``
shingles, their first ``k`` shared shingles lie within the first ``size - o + k`` of each, so a join
only needs that prefix. Every ordering produces the same matches; a good one reduces the number of
false-positive candidates.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from fleetwatt.llm.batches import HASH_MULTIPLIER, split_words

# Size of the prefix subsets enumerated as signatures for small sets.
SUBSET_SIZE = 2


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts match if the Jaccard similarity of their ``width``-word shingles is at least ``percent``."""

    width: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "The width must be positive and the percentage from 1 to 100"
            )

    def sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield each text's distinct shingles as sorted 64-bit hashes.

        ASCII letters are lowercased. A text with fewer than ``width`` words forms a single shingle.
        """
        words = split_words(pc.ascii_lower(texts))
        window_hashes = words.window_hashes(self.width)
        offsets = words.offsets.tolist()
        for start, end in zip(offsets, offsets[1:], strict=False):
            hashes = np.sort(
                window_hashes[start : min(max(end - self.width + 1, start + 1), end)]
            )
            yield np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])

    def links(
        self, overlaps: np.ndarray, size: int, candidate_sizes: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the candidates whose similarity to a set meets the threshold."""
        return 100 * overlaps >= self.percent * (size + candidate_sizes - overlaps)

    def least_overlap(self, size: int) -> int:
        """Return the minimum overlap required for a match, which is also the minimum size of a matching set."""
        return -(-self.percent * size // 100)

    def prefix_length(self, size: int, n_shared: int = 1) -> int:
        """Return the prefix length that covers the first ``n_shared`` shingles shared with any matching set."""
        return min(size - self.least_overlap(size) + n_shared, size)

    def witnesses(self, size: int) -> int:
        """Return the number of shared prefix shingles required of candidates from the inverted index.

        This extends the prefix by a quarter. In exchange, a set that shares only a quoted passage
        with the rest of the corpus falls below this count and is pruned before any comparison.
        """
        return max(SUBSET_SIZE, -(-self.prefix_length(size) // 4))

    def subset_count(self, size: int) -> int:
        return comb(self.prefix_length(size, SUBSET_SIZE), SUBSET_SIZE)


def set_id(shingles: np.ndarray) -> bytes | None:
    """Return a 128-bit digest that identifies a shingle set, or None for the empty set, which never matches."""
    return xxhash.xxh3_128_digest(shingles.tobytes()) if len(shingles) else None


def find_optimal_size_boundary(
    config: SimilarityConfig, histogram: Iterable[tuple[int, int, float]]
) -> int:
    """Return the maximum small-set size that minimises cost, given (size, set count, scan cost) tuples.

    Small sets incur the cost of enumerating subsets. Large sets incur the cost of scanning posting
    lists, as do small sets that are big enough to match a large one.
    """
    sizes, counts, scan_costs = zip((0, 0, 0.0), *sorted(histogram), strict=True)
    cumulative_subset_costs = np.cumsum(
        [
            float(n * config.subset_count(size))
            for size, n in zip(sizes, counts, strict=True)
        ]
    )
    suffix_scan_costs = np.append(np.cumsum(scan_costs[::-1])[::-1], 0)
    first_indexed = np.searchsorted(
        sizes, [config.least_overlap(size + 1) for size in sizes]
    )
    return sizes[
        int(np.argmin(cumulative_subset_costs + suffix_scan_costs[first_indexed]))
    ]


def generate_signatures(
    config: SimilarityConfig, size_boundary: int, size: int, prefix: np.ndarray
) -> Iterator[tuple[bool, np.ndarray, int, int]]:
    """Yield subset signatures for a small set, and inverted index entries if it or a matching set may be large.

    Each tuple contains whether the signatures are subsets, the signatures, how many a matching set
    must share, and the length of the prefix that must contain the first shared signature.
    """
    min_overlap = config.least_overlap(size)
    if size <= size_boundary:
        left, right = (
            prefix[indices]
            for indices in np.triu_indices(config.prefix_length(size, SUBSET_SIZE), 1)
        )
        yield True, (left ^ (left >> np.uint64(31))) * HASH_MULTIPLIER + right, 1, len(
            left
        )
    if size >= config.least_overlap(size_boundary + 1) or min_overlap < SUBSET_SIZE:
        yield False, prefix, min(
            config.witnesses(min_overlap), min_overlap
        ), config.prefix_length(size)
