"""Computes per-source quotas for a data mix and fills them with a min-cost flow.

Both steps operate on per-source or per-pool totals, never on individual documents.
"""

from collections import Counter, defaultdict, deque
from collections.abc import Mapping

Source = str | None
# Identifies the documents that belong to exactly this set of sources.
Pool = tuple[Source, ...]

# Number of increments in the per-token cost during each pass over a pool.
STEPS_PER_PASS = 8


def allocate_capped_budget(
    budget: float, weights: Mapping[Source, float], caps: Mapping[Source, float]
) -> dict[Source, float]:
    """Allocate a budget by weight, redistributing any excess over a source's cap by weight."""
    allocations = dict.fromkeys(caps, 0.0)
    active_sources = [source for source in caps if weights.get(source, 0) > 0]
    active_sources.sort(key=lambda source: caps[source] / weights[source])
    remaining_weight = sum(weights[source] for source in active_sources)
    for source in active_sources:
        fraction = weights[source] / max(remaining_weight, weights[source])
        allocations[source] = float(min(caps[source], budget * fraction))
        budget -= allocations[source]
        remaining_weight -= weights[source]
    return allocations


def route_tokens(
    pool_sizes: Mapping[Pool, int], quotas: Mapping[Source, int], max_passes: int
) -> dict[Source, Counter[Pool]]:
    """Return the number of tokens each source takes from each pool, using min-cost max-flow.

    Tokens flow from an origin to the pools, on to the pools' sources, and from each source to a
    sink, up to its quota. The origin has one edge to each pool per step of each pass, and every
    step costs more per token than the previous one, since repeating data has diminishing returns.

    All other edges have zero cost, so the cheapest augmenting path is any that starts with the
    cheapest usable step. Successive shortest paths therefore reduces to adding the steps' capacity
    in order, and the resulting flow is optimal for any such convex cost.
    """
    network = _ResidualNetwork(quotas)
    pool_flow = dict.fromkeys(pool_sizes, 0)
    for step in range(1, max_passes * STEPS_PER_PASS + 1):
        for pool in list(pool_flow):
            capacity = pool_sizes[pool] * step // STEPS_PER_PASS
            while pool_flow[pool] < capacity and (
                amount := network.augment(pool, capacity - pool_flow[pool])
            ):
                pool_flow[pool] += amount
            if pool_flow[pool] < capacity:
                del pool_flow[pool]
    return dict(network.taken)


class _ResidualNetwork:
    """The residual network between the pools and the sink."""

    def __init__(self, quotas: Mapping[Source, int]):
        self.taken: dict[Source, Counter[Pool]] = defaultdict(Counter)
        self._room = dict(quotas)
        self._cut_off: set[Source] = set()

    def augment(self, pool: Pool, max_tokens: int) -> int:
        """Push up to `max_tokens` along a shortest augmenting path; return the amount, or 0."""
        # A saturated source can free capacity by reassigning a pool's tokens to another source.
        parents = {source: None for source in pool if source not in self._cut_off}
        queue = deque(parents)
        while queue:
            source = queue.popleft()
            if self._room[source]:
                return self._send(pool, source, parents, max_tokens)
            for shared_pool in self.taken[source]:
                for neighbor in shared_pool:
                    if neighbor not in parents and neighbor not in self._cut_off:
                        parents[neighbor] = (source, shared_pool)
                        queue.append(neighbor)
        self._cut_off.update(parents)
        return 0

    def _send(
        self, pool: Pool, last_source: Source, parents: dict, max_tokens: int
    ) -> int:
        path, source = [], last_source
        while parents[source]:
            from_source, shared_pool = parents[source]
            path.append((from_source, shared_pool, source))
            source = from_source
        residual_capacities = [
            self.taken[from_source][shared_pool] for from_source, shared_pool, _ in path
        ]
        amount = min(max_tokens, self._room[last_source], *residual_capacities)
        self._room[last_source] -= amount
        self.taken[source][pool] += amount
        for from_source, shared_pool, to_source in path:
            self.taken[to_source][shared_pool] += amount
            self.taken[from_source][shared_pool] -= amount
            if not self.taken[from_source][shared_pool]:
                del self.taken[from_source][shared_pool]
        return amount
