"""A trie of sorted, weighted sets for similarity joins against many probe sets in one traversal."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from fractions import Fraction

import numpy as np

_MAX_CELLS_PER_BATCH = 4 << 20


@dataclass
class _Node:
    """A trie node: the tokens on its incoming edge, and pruning bounds for its subtree."""

    edge: np.ndarray
    most_remaining: int
    smallest: int
    ending: list[int] = field(default_factory=list)
    children: dict[int, _Node] = field(default_factory=dict)


class PrefixTree:
    """A compressed trie of sets, each represented as an ascending array of token ids.

    A set's size may exceed the total weight of its tokens, as it also counts elements that occur in
    no other set.
    """

    def __init__(
        self, sets: Sequence[np.ndarray], sizes: np.ndarray, weights: np.ndarray
    ):
        self._sets = sets
        self._sizes = sizes
        self._weights = weights
        self._root = _Node(np.empty(0, dtype=np.int64), 0, 0)

    def store(self, set_id: int) -> None:
        node = self._root
        suffix = self._sets[set_id]
        size = int(self._sizes[set_id])
        remaining_weight = int(self._weights[suffix].sum())
        while len(suffix):
            child = node.children.setdefault(suffix[0], _Node(suffix, 0, size))
            min_length = min(len(child.edge), len(suffix))
            mismatches = np.flatnonzero(child.edge[:min_length] != suffix[:min_length])
            prefix_length = mismatches[0] if len(mismatches) else min_length
            if prefix_length < len(child.edge):
                child = node.children[suffix[0]] = self._split(child, prefix_length)
            remaining_weight -= int(self._weights[child.edge].sum())
            child.most_remaining = max(child.most_remaining, remaining_weight)
            child.smallest = min(child.smallest, size)
            node, suffix = child, suffix[prefix_length:]
        node.ending.append(set_id)

    def similar(
        self, probes: np.ndarray, threshold: Fraction
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield stored set ids, each with the `probes` whose Jaccard similarity is >= `threshold`."""
        batch_size = max(_MAX_CELLS_PER_BATCH // max(len(self._weights), 1), 1)
        for start in range(0, len(probes), batch_size):
            yield from self._traverse(probes[start : start + batch_size], threshold)

    def _split(self, node: _Node, index: int) -> _Node:
        prefix, node.edge = node.edge[:index], node.edge[index:]
        remaining_weight = node.most_remaining + int(self._weights[node.edge].sum())
        return _Node(
            prefix, remaining_weight, node.smallest, children={node.edge[0]: node}
        )

    def _traverse(
        self, probes: np.ndarray, threshold: Fraction
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Match a batch of probes, computing the overlap once for all sets that share a prefix.

        Further overlap is bounded by the smaller of the subtree's and the probe's remaining weight.
        A probe is pruned once that bound cannot meet the threshold for the subtree's smallest set.
        """
        probe_weights = np.zeros((len(self._weights), len(probes)), dtype=np.int32)
        for column, probe in enumerate(probes):
            probe_weights[self._sets[probe], column] = self._weights[self._sets[probe]]
        suffix_weights = probe_weights.sum(
            axis=0, dtype=np.int32
        ) - probe_weights.cumsum(axis=0, dtype=np.int32)
        sizes, (numerator, denominator) = (
            self._sizes[probes],
            threshold.as_integer_ratio(),
        )

        def meets_threshold(overlap: np.ndarray, size_sum: np.ndarray) -> np.ndarray:
            return overlap * (numerator + denominator) >= numerator * size_sum

        stack = [
            (self._root, np.arange(len(probes)), np.zeros(len(probes), dtype=np.int64))
        ]
        while stack:
            node, active, overlap = stack.pop()
            for set_id in node.ending:
                yield set_id, probes[
                    active[
                        meets_threshold(overlap, sizes[active] + self._sizes[set_id])
                    ]
                ]
            for child in node.children.values():
                child_overlap = overlap + probe_weights[child.edge].take(
                    active, axis=1
                ).sum(axis=0)
                max_extra_overlap = np.minimum(
                    suffix_weights[child.edge[-1], active], child.most_remaining
                )
                is_candidate = meets_threshold(
                    child_overlap + max_extra_overlap, sizes[active] + child.smallest
                )
                if is_candidate.any():
                    stack.append(
                        (child, active[is_candidate], child_overlap[is_candidate])
                    )
