"""An array-backed cover tree over integer points (Beygelzimer, Kakade and Langford, 2006).

A node's children cover its points with a radius smaller by a constant factor, and their centres are
separated by more than that radius. The first child inherits its parent's centre. Each subtree is stored
as a contiguous run of points starting with its centre, so a subtree's sum is the difference of two
prefix sums. Construction and search are vectorised over all nodes at the same depth.
"""

from typing import NamedTuple

import numpy as np

from fleetwatt.llm.batches import concatenated_ranges, lengths_to_offsets

_BASE = 1.3
_LEAF_SIZE = 8

# Square roots are inexact, so assigning a whole subtree requires a margin well above the rounding error.
_MARGIN = 1 - 1e-9


def _squared_norms(points: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", points, points)


def _squared_distances(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Return exact squared distances, one row per entry. Uses float64 when lossless, as it is much faster than int64."""
    point_norms = _squared_norms(points)
    entry_norms = _squared_norms(entries)
    dtype = (
        np.float64
        if max(point_norms.max(initial=0), entry_norms.max()) < 2**51
        else np.int64
    )
    left = np.column_stack([-2 * entries, entry_norms, np.ones_like(entry_norms)])
    right = np.column_stack([points, np.ones_like(point_norms), point_norms])
    return left.astype(dtype) @ right.astype(dtype).T


class AssignmentRuns(NamedTuple):
    """Contiguous runs of a tree's points that have the same nearest entry."""

    starts: np.ndarray
    sizes: np.ndarray
    entries: np.ndarray


class CoverTree(NamedTuple):
    """Prefix ``sums`` of the points, plus each node's run, squared radius and child count in breadth-first order."""

    sums: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    squared_radii: np.ndarray
    child_counts: np.ndarray

    def run_sums(self, starts: np.ndarray, sizes: np.ndarray | int = 1) -> np.ndarray:
        """Return the sum of the points in each run. A run of size 1 yields the point itself."""
        return self.sums.take(starts + sizes, axis=0) - self.sums.take(starts, axis=0)

    def assign(self, entries: np.ndarray) -> AssignmentRuns:
        """Assign every point to its nearest entry, breaking ties by lowest index.

        All points in a subtree lie within its radius of its centre. So if the centre's second-nearest
        entry is more than two radii further away than its nearest, the whole subtree is assigned at once.
        Otherwise the search descends to the node's children or, for a leaf, checks each point.
        """
        # Deduplicate entries: a duplicate is never selected, but would make every nearby node look ambiguous.
        unique_indices = np.sort(np.unique(entries, axis=0, return_index=True)[1])
        entries = entries[unique_indices]
        child_offsets = 1 + lengths_to_offsets(self.child_counts)
        runs, nodes = [], np.zeros(1, np.int64)
        while len(nodes):
            squared_dists = _squared_distances(
                self.run_sums(self.starts[nodes]), entries
            )
            radii = np.sqrt(self.squared_radii[nodes])
            squared_bounds = np.square(np.sqrt(squared_dists.min(axis=0)) + 2 * radii)
            can_prune = (radii == 0) | (
                np.count_nonzero(squared_dists <= squared_bounds / _MARGIN, axis=0) == 1
            )
            runs.append(
                (
                    self.starts[nodes[can_prune]],
                    self.sizes[nodes[can_prune]],
                    squared_dists[:, can_prune].argmin(axis=0),
                )
            )

            nodes = nodes[~can_prune]
            leaves = nodes[self.child_counts[nodes] == 0]
            point_indices = concatenated_ranges(self.starts[leaves], self.sizes[leaves])
            nearest = _squared_distances(self.run_sums(point_indices), entries).argmin(
                axis=0
            )
            runs.append((point_indices, np.ones_like(point_indices), nearest))
            nodes = concatenated_ranges(child_offsets[nodes], self.child_counts[nodes])
        starts, sizes, nearest = map(np.concatenate, zip(*runs, strict=True))
        return AssignmentRuns(starts, sizes, unique_indices[nearest])


def _build_greedy_nets(
    points: np.ndarray, parents: np.ndarray, squared_radii: np.ndarray
) -> np.ndarray:
    """Return each point's covering centre. Every round, each parent's first uncovered point becomes a centre."""
    centres = np.empty(len(points), np.int64)
    uncovered = np.arange(len(points))
    counts = np.bincount(parents, minlength=len(squared_radii))
    while len(uncovered):
        counts, squared_radii = counts[counts > 0], squared_radii[counts > 0]
        group_starts = lengths_to_offsets(counts)[:-1]
        centres[uncovered] = uncovered[group_starts].repeat(counts)
        deltas = points.take(group_starts, axis=0).repeat(counts, axis=0)
        deltas -= points
        is_outside = _squared_norms(deltas) > squared_radii.repeat(counts)
        counts = np.add.reduceat(is_outside, group_starts, dtype=np.int64)
        remaining = np.flatnonzero(is_outside)
        uncovered = uncovered[remaining]
        points = points.take(remaining, axis=0)
    return centres


def build_cover_tree(points: np.ndarray) -> tuple[CoverTree, np.ndarray]:
    """Build a cover tree over one or more points. Return the tree and the order in which it stores them."""
    order, levels = np.arange(len(points)), []
    starts = np.zeros(1, np.int64)
    sizes = np.array([len(points)])
    while len(starts):
        positions = concatenated_ranges(starts, sizes)
        parents = np.repeat(np.arange(len(starts)), sizes)
        node_points = points.take(order[positions], axis=0)
        squared_dists = _squared_norms(
            node_points - points.take(order[starts], axis=0).repeat(sizes, axis=0)
        )
        squared_radii = np.maximum.reduceat(
            squared_dists, lengths_to_offsets(sizes)[:-1]
        )
        # Children go on the highest level whose radius no longer covers the node; intermediate levels are implicit.
        child_levels = (
            np.ceil(np.log(np.maximum(squared_radii, 1) * _MARGIN) / np.log(_BASE**2))
            - 1
        )

        split_mask = ((squared_radii > 0) & (sizes > _LEAF_SIZE))[parents]
        positions = positions[split_mask]
        parents = parents[split_mask]
        centres = _build_greedy_nets(
            node_points.compress(split_mask, axis=0),
            parents,
            _BASE ** (2 * child_levels),
        )
        by_centre = np.argsort(centres, kind="stable")
        order[positions] = order[positions[by_centre]]
        group_starts = np.flatnonzero(np.diff(centres[by_centre], prepend=-1))
        levels.append(
            (
                starts,
                sizes,
                squared_radii,
                np.bincount(parents[group_starts], minlength=len(starts)),
            )
        )
        starts = positions[group_starts]
        sizes = np.diff(group_starts, append=len(positions))
    prefix_sums = np.cumulative_sum(
        points.take(order, axis=0), axis=0, include_initial=True
    )
    return (
        CoverTree(prefix_sums, *map(np.concatenate, zip(*levels, strict=True))),
        order,
    )
