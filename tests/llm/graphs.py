"""Brute-force reference implementation of node degrees and connected components."""

from collections.abc import Callable, Sequence
from itertools import combinations


def compute_degrees_and_components(
    ids: Sequence, has_edge: Callable[[int, int], bool]
) -> tuple[list[int], list]:
    """Return each row's degree and the minimum non-null ID in its connected component."""
    degrees = [0] * len(ids)
    components = [{node} for node in range(len(ids))]
    for a, b in combinations(range(len(ids)), 2):
        if has_edge(a, b):
            degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
            if components[a] is not components[b]:
                merged = components[a] | components[b]
                for node in merged:
                    components[node] = merged
    return degrees, [
        min((ids[node] for node in nodes if ids[node] is not None), default=None)
        for nodes in components
    ]
