"""Min-cost flow allocation of words from source membership patterns to source quotas, minimising repetition.

The network has one node per pattern and per source, so its size is independent of the number of
documents. Each pass over a pattern is an edge from the super-source that costs more than the previous
pass, which makes the cost convex. Pattern-to-source edges have zero cost, and the capacity of each
source-to-sink edge is that source's quota.
"""

from collections import defaultdict, deque
from collections.abc import Mapping
from itertools import pairwise

Source = str | None
SourcePattern = tuple[Source, ...]

# Number of cost increments per pass over a pattern, so that repetition is spread evenly across patterns.
_COST_STEPS_PER_PASS = 8


class _FlowNetwork:
    """Tracks the current flow and the residual capacity of each source."""

    def __init__(self, quotas: Mapping[Source, int]):
        self.room = defaultdict(int, quotas)
        self.inflow: dict[Source, dict[SourcePattern, int]] = defaultdict(dict)
        self._exhausted: set[Source] = set()

    def push(self, pattern: SourcePattern, word_count: int) -> None:
        """Push up to ``word_count`` more words from a pattern, rerouting other patterns' flow if needed."""
        while word_count and (path := self._path_from(pattern)):
            reverse_edges = [
                (other_pattern, source)
                for (_, source), (other_pattern, _) in pairwise(path)
            ]
            last_source = path[-1][1]
            bottleneck = min(
                word_count,
                self.room[last_source],
                *(
                    self.inflow[source][other_pattern]
                    for other_pattern, source in reverse_edges
                ),
            )
            for edge_pattern, source in path:
                self.inflow[source][edge_pattern] = (
                    self.inflow[source].get(edge_pattern, 0) + bottleneck
                )
            for edge_pattern, source in reverse_edges:
                self.inflow[source][edge_pattern] -= bottleneck
            self.room[last_source] -= bottleneck
            word_count -= bottleneck

    def _path_from(
        self, pattern: SourcePattern
    ) -> list[tuple[SourcePattern, Source]] | None:
        """Return the pattern-to-source edges of a shortest augmenting path, or None if there is none."""
        queue, visited = deque([(pattern, [])]), set()
        while queue:
            current_pattern, current_path = queue.popleft()
            for source in current_pattern:
                if source not in visited and source not in self._exhausted:
                    visited.add(source)
                    path = [*current_path, (current_pattern, source)]
                    if self.room[source] > 0:
                        return path
                    queue.extend(
                        (other_pattern, path)
                        for other_pattern, flow in self.inflow[source].items()
                        if flow
                    )
        # No residual edge leaves the visited set, so later searches can skip these sources.
        self._exhausted |= visited
        return None


def solve_min_cost_flow(
    sizes: Mapping[SourcePattern, int], quotas: Mapping[Source, int], max_passes: int
) -> dict[SourcePattern, dict[Source, int]]:
    """Return the word count allocated from each pattern to each of its sources in a min-cost max-flow.

    Uses the successive shortest paths algorithm. Only edges from the super-source have a cost, so a
    path's cost equals that of its first edge, and shortest paths follow the order of those edges. The
    result is the same for any cost function that increases with the number of passes.
    """
    network = _FlowNetwork(quotas)
    patterns = sorted(sizes, key=repr)
    for step in range(max_passes * _COST_STEPS_PER_PASS):
        for pattern in patterns:
            size = sizes[pattern]
            network.push(
                pattern,
                size * (step + 1) // _COST_STEPS_PER_PASS
                - size * step // _COST_STEPS_PER_PASS,
            )
    return {
        pattern: {
            source: word_count
            for source in pattern
            if (word_count := network.inflow[source].get(pattern))
        }
        for pattern in patterns
    }
