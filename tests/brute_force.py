"""Brute-force reference implementations of the library's distributed algorithms."""

import itertools
from collections.abc import Iterable


def is_one_edit_apart(left: str, right: str) -> bool:
    """Return whether the strings differ by exactly one insertion, deletion or substitution."""
    if len(left) == len(right):
        return sum(a != b for a, b in zip(left, right, strict=True)) == 1
    shorter, longer = sorted((left, right), key=len)
    deletions = (longer[:i] + longer[i + 1 :] for i in range(len(longer)))
    return len(longer) == len(shorter) + 1 and shorter in deletions


def find_component_roots(edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component, omitting those roots."""
    components: dict = {}
    for src, dst in edges:
        merged = components.get(src, {src}) | components.get(dst, {dst})
        components.update(dict.fromkeys(merged, merged))
    return {
        node: min(members)
        for node, members in components.items()
        if node != min(members)
    }


def similar_by_trigrams(
    keys: Iterable[str], threshold: float
) -> list[tuple[str, str, float]]:
    """Return ``(a, b, score)`` for keys ``a < b`` with trigram Jaccard similarity >= threshold."""
    trigrams = {
        key: {key[i : i + 3] for i in range(len(key) - 2)}
        for key in keys
        if len(key) > 2
    }
    pairs = itertools.combinations(sorted(trigrams), 2)
    scored = [
        (a, b, len(trigrams[a] & trigrams[b]) / len(trigrams[a] | trigrams[b]))
        for a, b in pairs
    ]
    return [pair for pair in scored if pair[2] >= threshold]
