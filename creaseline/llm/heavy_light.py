"""Size-aware set similarity join within one block (based on Deng, Tao and Li, "Overlap Set Similarity Joins", 2018).

When sets are sorted by a global element order, sufficiently similar sets share at least ``SUBSET_SIZE`` elements in
their prefixes. A *light* set generates candidates by enumerating its prefix subsets of that size. A *heavy* set has
too many subsets, so it scans the posting lists of its prefix and counts overlaps. The size boundary between the two
is chosen to minimise the estimated cost. Every candidate pair is then verified against the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from fractions import Fraction

import numpy as np

from creaseline.llm.tasks import lengths_to_offsets, expand_spans

SUBSET_SIZE = 2


def min_overlap(size: int | np.ndarray, ratio: Fraction) -> int | np.ndarray:
    """Return ``ceil(size * ratio)`` using integer arithmetic only."""
    return -(-size * ratio.numerator // ratio.denominator)


class _InvertedIndex:
    """Index from each key to the sets that contain it. Postings must be sorted by set id."""

    def __init__(self, keys: np.ndarray, set_ids: np.ndarray, num_sets: int):
        order = np.argsort(keys, kind="stable")
        self._members = set_ids[order]
        self._starts = np.empty_like(order)
        self._earlier = np.empty_like(order)
        self._starts[order] = starts = np.searchsorted(keys[order], keys[order])
        self._earlier[order] = np.arange(len(order)) - starts
        self._offsets = np.searchsorted(set_ids, np.arange(num_sets + 1))

    def shared_keys(self, probe: int) -> np.ndarray:
        """Count the keys that ``probe`` shares with each preceding set."""
        span = slice(self._offsets[probe], self._offsets[probe + 1])
        return np.bincount(
            self._members[expand_spans(self._starts[span], self._earlier[span])]
        )


class HeavyLightJoin:
    """Jaccard self-join over non-empty sets, sorted by ascending size and with their elements in a global order.

    Sets with at most ``boundary`` elements are light. By default, the boundary is chosen by estimated cost.
    """

    def __init__(
        self,
        sets: Sequence[np.ndarray],
        threshold: Fraction,
        boundary: int | None = None,
    ):
        self._threshold, num_sets = threshold, len(sets)
        self._sizes = sizes = np.array([len(elements) for elements in sets])
        offsets = lengths_to_offsets(sizes)
        _, elements, frequencies = np.unique(
            np.concatenate(sets), return_inverse=True, return_counts=True
        )
        is_shared = frequencies[elements] > 1
        self._shared_sizes = np.add.reduceat(is_shared, offsets[:-1], dtype=np.int64)
        self._shared = np.split(
            elements[is_shared].astype(np.int32),
            lengths_to_offsets(self._shared_sizes)[1:-1],
        )
        self._marks = np.zeros(len(frequencies), bool)

        self._least = min_overlap(sizes, threshold)
        self._probes = np.flatnonzero(self._shared_sizes >= self._least)
        lengths = np.minimum(sizes, sizes - self._least + SUBSET_SIZE)[self._probes]
        keys, set_ids = elements[
            expand_spans(offsets[self._probes], lengths)
        ], np.repeat(self._probes, lengths)
        list_lengths = np.bincount(keys)[keys]
        keys, set_ids, list_lengths = (
            values[list_lengths > 1] for values in (keys, set_ids, list_lengths)
        )

        self.boundary = (
            self._cheapest_boundary(set_ids, list_lengths)
            if boundary is None
            else boundary
        )
        is_light = sizes[set_ids] <= self.boundary
        self._by_subset = _InvertedIndex(
            *_encode_key_pairs(keys[is_light], set_ids[is_light], len(frequencies)),
            num_sets,
        )
        self._by_element = _InvertedIndex(keys, set_ids, num_sets)

    def links(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each probe set's index, the preceding sets that match it, and their Jaccard similarities."""
        for probe in self._probes:
            yield probe, *self._verified(probe, self._candidates(probe))

    def components(self, labels: np.ndarray) -> np.ndarray:
        """Return the minimum label in each set's component. Pairs already connected by label or match are skipped."""
        labels = labels.copy()
        for probe in self._probes:
            candidates = self._candidates(probe)
            # Verify one candidate per component first: in a near-duplicate cluster, the rest can then be skipped.
            first_indices = np.unique(labels[candidates], return_index=True)[1]
            for batch in (
                candidates[first_indices],
                np.delete(candidates, first_indices),
            ):
                matches, _ = self._verified(
                    probe, batch[labels[batch] != labels[probe]]
                )
                if len(matches):
                    labels_to_merge = labels[[probe, *matches]]
                    labels[np.isin(labels, labels_to_merge, kind="sort")] = (
                        labels_to_merge.min()
                    )
        return labels

    def _cheapest_boundary(self, set_ids: np.ndarray, list_lengths: np.ndarray) -> int:
        """Pick the lowest-cost boundary: heavy sets cost postings scanned, light sets subsets plus expected matches."""
        num_sets = len(self._sizes)
        prefix_sizes = np.bincount(set_ids, minlength=num_sets)
        heavy_cost, sum_squares = (
            np.bincount(set_ids, list_lengths**power, num_sets) for power in (1, 2)
        )
        light_cost = prefix_sizes * (prefix_sizes - 1) / 2 + (
            heavy_cost**2 - sum_squares
        ) / (2 * num_sets)
        savings = np.concatenate([[0], np.cumsum(heavy_cost - light_cost)])
        boundaries = np.concatenate([[0], self._sizes])
        return int(
            boundaries[
                savings[np.searchsorted(self._sizes, boundaries, "right")].argmax()
            ]
        )

    def _candidates(self, probe: int) -> np.ndarray:
        size = self._sizes[probe]
        min_shared = min(SUBSET_SIZE, self._least[probe])
        if size <= self.boundary and min_shared == SUBSET_SIZE:
            candidates = np.flatnonzero(self._by_subset.shared_keys(probe))
        else:
            candidates = np.flatnonzero(
                self._by_element.shared_keys(probe) >= min_shared
            )
        max_overlaps = np.minimum(
            self._shared_sizes[candidates], self._shared_sizes[probe]
        )
        return candidates[
            self._is_similar(
                max_overlaps, self._sizes[candidates] + size - max_overlaps
            )
        ]

    def _verified(
        self, probe: int, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        if len(candidates) == 0:
            return candidates, np.empty(0)
        self._marks[self._shared[probe]] = True
        hits = self._marks.take(
            np.concatenate(
                [self._shared[candidate] for candidate in candidates.tolist()]
            )
        )
        self._marks[self._shared[probe]] = False
        overlaps = np.add.reduceat(
            hits,
            lengths_to_offsets(self._shared_sizes[candidates])[:-1],
            dtype=np.int64,
        )
        unions = self._sizes[candidates] + self._sizes[probe] - overlaps
        is_match = self._is_similar(overlaps, unions)
        return candidates[is_match], overlaps[is_match] / unions[is_match]

    def _is_similar(self, overlaps: np.ndarray, unions: np.ndarray) -> np.ndarray:
        return overlaps >= min_overlap(unions, self._threshold)


def _encode_key_pairs(
    keys: np.ndarray, set_ids: np.ndarray, num_keys: int
) -> tuple[np.ndarray, np.ndarray]:
    """Encode every pair of keys within a set as one integer, and return the encoded pairs with their set ids."""
    positions = np.arange(len(keys))
    num_pairs = np.searchsorted(set_ids, set_ids, "right") - positions - 1
    return np.repeat(keys, num_pairs) * num_keys + keys[
        expand_spans(positions + 1, num_pairs)
    ], np.repeat(set_ids, num_pairs)
