"""Brute-force reference for link counts and connected components, used to validate the similarity joins."""

from collections.abc import Callable
from itertools import combinations


def reference_components(
    ids: list, are_linked: Callable[[int, int], bool]
) -> list[tuple]:
    """Return each row's link count and the smallest id in its connected component. Null ids are never linked."""
    n_links, component_by_id = [0] * len(ids), {node: node for node in ids}
    for i, j in combinations(
        [index for index, node in enumerate(ids) if node is not None], 2
    ):
        if are_linked(i, j):
            n_links[i] += 1
            n_links[j] += 1
            low, high = sorted([component_by_id[ids[i]], component_by_id[ids[j]]])
            if low != high:
                component_by_id = {
                    node: low if label == high else label
                    for node, label in component_by_id.items()
                }
    return [(count, component_by_id[node]) for count, node in zip(n_links, ids)]
