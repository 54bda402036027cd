"""Plan a data mixture: allocate a word budget to each source and choose the document groups that supply it.

Documents are grouped by *pattern*, the exact set of sources they belong to. Allocation is modeled as a flow of words
from patterns to their sources. The cost per word rises with each pass over a pattern, so the minimum-cost flow
minimizes repetition and distributes it evenly.
"""

from collections import defaultdict
from collections.abc import Hashable, Mapping, Sequence

Source = Hashable

# Number of times the cost per word increases during one pass over a pattern.
COST_STEPS = 8
# Quotas are filled round-robin in this many increments, so competing sources share any shortfall.
_N_INCREMENTS = 16


def allocate_capped_targets(
    limits: Mapping[Source, float], weights: Mapping[Source, float], total: float
) -> dict:
    """Allocate `total` by weight, capping each source at its limit and redistributing the excess by weight."""
    targets = dict.fromkeys(limits, 0.0)
    sorted_sources = sorted(
        (source for source in limits if weights[source]),
        key=lambda s: limits[s] / weights[s],
    )
    remaining_weight = {}
    cumulative_weight = 0.0
    for source in reversed(sorted_sources):
        remaining_weight[source] = cumulative_weight = (
            cumulative_weight + weights[source]
        )
    for source in sorted_sources:
        targets[source] = float(
            min(limits[source], total * weights[source] / remaining_weight[source])
        )
        total -= targets[source]
    return targets


def min_cost_max_flow(
    patterns: Sequence[Sequence[Source]],
    sizes: Sequence[int],
    quotas: Mapping[Source, int],
    max_passes: int,
) -> list[dict[Source, int]]:
    """Solve a min-cost max-flow for the number of words each pattern supplies to each of its sources."""
    network = _FlowNetwork(patterns, sizes, max_passes)
    for step in range(_N_INCREMENTS):
        for source, quota in quotas.items():
            demand = quota * (step + 1) // _N_INCREMENTS - quota * step // _N_INCREMENTS
            while demand and (pushed := network.augment(source, demand)):
                demand -= pushed
    return network.flows


class _FlowNetwork:
    """Successive shortest paths solver. Only supply has a cost, so a path's cost is that of its supplying pattern."""

    def __init__(
        self,
        patterns: Sequence[Sequence[Source]],
        sizes: Sequence[int],
        max_passes: int,
    ):
        self.flows = [dict.fromkeys(pattern, 0) for pattern in patterns]
        self._sizes, self._max_passes = sizes, max_passes
        self._drawn = [0] * len(patterns)
        self._patterns_of = defaultdict(list)
        for index, pattern in enumerate(patterns):
            for source in pattern:
                self._patterns_of[source].append(index)

    def augment(self, source: Source, demand: int) -> int:
        """Push up to `demand` words to `source` from the cheapest reachable patterns and return the amount pushed."""
        consumers, suppliers = self._search(source)
        costs = {
            pattern: self._drawn[pattern] * COST_STEPS // self._sizes[pattern]
            for pattern in consumers
            if self._drawn[pattern] < self._max_passes * self._sizes[pattern]
        }
        min_cost = min(costs.values(), default=0)
        pushed = 0
        for pattern in (pattern for pattern, cost in costs.items() if cost == min_cost):
            forward_arcs, reverse_arcs = [(pattern, consumers[pattern])], []
            while (node := forward_arcs[-1][1]) != source:
                reverse_arcs.append((suppliers[node], node))
                forward_arcs.append((suppliers[node], consumers[suppliers[node]]))
            tier_capacity = (
                -(-(min_cost + 1) * self._sizes[pattern] // COST_STEPS)
                - self._drawn[pattern]
            )
            amount = min(
                demand - pushed,
                tier_capacity,
                *[self.flows[supplier][node] for supplier, node in reverse_arcs],
            )
            for arcs, delta in ((forward_arcs, amount), (reverse_arcs, -amount)):
                for supplier, consumer in arcs:
                    self.flows[supplier][consumer] += delta
            self._drawn[pattern] += amount
            pushed += amount
        return pushed

    def _search(self, source: Source) -> tuple[dict[int, Source], dict[Source, int]]:
        """Find residual paths to `source` by BFS. Paths may reroute another source's flow from a shared pattern."""
        consumers = {}
        suppliers = {source: None}
        queue = [source]
        for consumer in queue:
            for pattern in self._patterns_of[consumer]:
                if pattern not in consumers:
                    consumers[pattern] = consumer
                    unvisited = [
                        node
                        for node, flow in self.flows[pattern].items()
                        if flow and node not in suppliers
                    ]
                    suppliers.update(dict.fromkeys(unvisited, pattern))
                    queue.extend(unvisited)
        return consumers, suppliers
