"""Plan transfers between shards as a minimum-cost flow problem, using a few network nodes per shard."""

from __future__ import annotations

import math
from collections import Counter, defaultdict, deque
from collections.abc import Hashable, Mapping, Sequence

SOURCE = "source"
SINK = "sink"
BACKBONE = "backbone"

Edge = tuple[Hashable, Hashable]


def plan_transfers(
    sizes: Mapping[int, int],
    capacities: Sequence[int],
    zones: Mapping[int, Hashable] | None = None,
) -> dict[tuple[int, int], int]:
    """Return the bytes to transfer per (old shard, new shard) pair, minimizing data movement.

    Bytes that stay in place appear as a transfer from a shard to itself. Shard ``i`` ends up with at most
    ``capacities[i]`` bytes, and shards beyond the end of that list are drained. Ties between plans are
    broken by minimizing traffic across ``zones``.
    """
    total_bytes = sum(sizes.values())
    if total_bytes > sum(capacities):
        raise ValueError(
            f"{total_bytes} bytes do not fit into shards that hold {sum(capacities)}"
        )

    # Route transfers through the source zone's egress node and the destination zone's ingress node.
    network: dict[Edge, tuple[int, int]] = {}
    for shard in sorted({*sizes, *range(len(capacities))}):
        egress = ("exit", (zones or {}).get(shard))
        ingress = ("entrance", (zones or {}).get(shard))
        network[SOURCE, shard] = (sizes.get(shard, 0), 0)
        network[shard, SINK] = (capacities[shard] if shard < len(capacities) else 0, 0)
        network[shard, egress] = network[egress, BACKBONE] = (total_bytes, 1)
        network[egress, ingress] = network[BACKBONE, ingress] = network[
            ingress, shard
        ] = (total_bytes, 0)

    outflows: dict[Hashable, dict[Hashable, int]] = defaultdict(dict)
    for (tail, head), flow in minimum_cost_flow(network).items():
        outflows[tail][head] = flow
    transfers: Counter = Counter()
    while outflows[SOURCE]:
        path = [SOURCE]
        while path[-1] != SINK:
            path.append(next(iter(outflows[path[-1]])))
        flow = min(outflows[tail][head] for tail, head in zip(path, path[1:]))
        transfers[path[1], path[-2]] += flow
        for tail, head in zip(path, path[1:]):
            outflows[tail][head] -= flow
            if not outflows[tail][head]:
                del outflows[tail][head]
    return dict(transfers)


def minimum_cost_flow(network: Mapping[Edge, tuple[int, int]]) -> dict[Edge, int]:
    """Compute the minimum-cost maximum flow from ``SOURCE`` to ``SINK`` using successive shortest paths.

    ``network`` maps each edge to its capacity and unit cost. It must not contain both an edge and its reverse.
    """
    residual: Counter = Counter(
        {edge: capacity for edge, (capacity, _) in network.items()}
    )
    costs: dict[Hashable, dict[Hashable, int]] = defaultdict(dict)
    for (tail, head), (_, cost) in network.items():
        costs[tail][head], costs[head][tail] = cost, -cost

    while path := _find_shortest_path(costs, residual):
        bottleneck = min(residual[edge] for edge in path)
        for tail, head in path:
            residual[tail, head] -= bottleneck
            residual[head, tail] += bottleneck
    return {
        (tail, head): residual[head, tail]
        for tail, head in network
        if residual[head, tail]
    }


def _find_shortest_path(
    costs: Mapping[Hashable, Mapping[Hashable, int]], residual: Counter
) -> list[Edge]:
    """Find the cheapest augmenting path. Uses Bellman-Ford because reverse edges have negative costs."""
    distances = {SOURCE: 0}
    parents = {}
    queue = deque([SOURCE])
    while queue:
        tail = queue.popleft()
        for head, cost in costs[tail].items():
            if residual[tail, head] and distances[tail] + cost < distances.get(
                head, math.inf
            ):
                distances[head], parents[head] = distances[tail] + cost, tail
                queue.append(head)
    path, head = [], SINK
    while head in parents:
        path.append((parents[head], head))
        head = parents[head]
    return path
