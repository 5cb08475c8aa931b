"""An R-tree over count vectors, used to run an exact Jaccard self-join within a single task.

Each set's tokens are hashed into groups, and the per-group counts form a point. The sum of the element-wise
minima of two points is an upper bound on the intersection size of their sets. Using the upper corner of a
bounding box as one of the points gives an upper bound for every set in that box.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np

from tickflow.llm.ragged import Ragged

N_GROUPS = 256
_FANOUT = 16


class CountTree:
    """A static R-tree, bulk-loaded by sorting on set size, then on the highest-variance dimension per slab."""

    def __init__(self, sets: Ragged):
        flat_indices = sets.owners * N_GROUPS + (
            sets.values % np.uint64(N_GROUPS)
        ).astype(np.int64)
        self.points = (
            np.bincount(flat_indices, minlength=len(sets) * N_GROUPS)
            .reshape(-1, N_GROUPS)
            .astype(np.int32)
        )
        self._sizes = sets.lengths
        slab = np.argsort(np.argsort(self._sizes, kind="stable")) // (4 * _FANOUT)
        self._order = np.lexsort(
            (self.points[:, self.points.var(axis=0).argmax()], slab)
        )

        # Build bottom-up. Each node stores its bounding box's upper corner and its min and max set size.
        self._levels = [
            (
                self.points[self._order],
                self._sizes[self._order],
                self._sizes[self._order],
            )
        ]
        while len(self._levels[-1][0]) > _FANOUT:
            child_offsets = np.arange(0, len(self._levels[-1][0]), _FANOUT)
            reductions = zip((np.maximum, np.minimum, np.maximum), self._levels[-1])
            self._levels.append(
                tuple(
                    ufunc.reduceat(values, child_offsets)
                    for ufunc, values in reductions
                )
            )

    def candidates(
        self, query: int, threshold: Fraction, eligible: np.ndarray
    ) -> np.ndarray:
        """Return the ``eligible`` sets whose similarity to ``query`` may reach ``threshold``, highest bound first."""
        point = self.points[query]
        size = self._sizes[query]
        nodes = np.zeros(1, np.int64)
        for height, (upper_corners, min_sizes, max_sizes) in reversed(
            list(enumerate(self._levels))
        ):
            nodes = (nodes[:, None] * _FANOUT + np.arange(_FANOUT)).ravel()
            nodes = nodes[nodes < len(upper_corners)]
            if height == 0:
                nodes = nodes[eligible[self._order[nodes]]]
            max_overlap = np.minimum(
                np.minimum(upper_corners[nodes], point).sum(axis=1), max_sizes[nodes]
            )
            min_union = size + np.maximum(min_sizes[nodes], max_overlap) - max_overlap
            is_candidate = _meets_threshold(max_overlap, min_union, threshold)
            nodes = nodes[is_candidate]
        return self._order[
            nodes[np.argsort(-(max_overlap / min_union)[is_candidate], kind="stable")]
        ]


def find_similarity_components(
    sets: Ragged, labels: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return the lowest label in each set's connected component of the similarity graph.

    Each set must be sorted and non-empty. Sets that share a label are treated as already connected.
    Connected pairs are skipped, so a cluster of near-duplicates costs about one verification per member.
    """
    tree = CountTree(sets)
    labels = labels.copy()
    indices = np.arange(len(sets))
    for query in range(1, len(sets)):
        candidates = tree.candidates(
            query, threshold, (indices < query) & (labels != labels[query])
        )
        for batch in _iter_growing_batches(candidates):
            batch = batch[labels[batch] != labels[query]]
            if (
                len(batch)
                and (
                    is_similar := _meets_threshold(
                        *_intersection_and_union_sizes(sets, query, batch), threshold
                    )
                ).any()
            ):
                labels_to_merge = np.unique(
                    np.append(labels[batch[is_similar]], labels[query])
                )
                for label in labels_to_merge[1:]:
                    labels[labels == label] = labels_to_merge[0]
    return labels


def find_similar_set_pairs(
    sets: Ragged, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the lower row index, higher row index and Jaccard similarity of every pair of similar ``sets``."""
    tree = CountTree(sets)
    indices = np.arange(len(sets))
    pairs = []
    for query in indices:
        candidates = tree.candidates(query, threshold, indices < query)
        overlap, union = _intersection_and_union_sizes(sets, query, candidates)
        is_similar = _meets_threshold(overlap, union, threshold)
        pairs.append(
            (
                candidates[is_similar],
                np.full(is_similar.sum(), query),
                (overlap / union)[is_similar],
            )
        )
    return tuple(map(np.concatenate, zip(*pairs)))


def _meets_threshold(
    overlap: np.ndarray, union: np.ndarray, threshold: Fraction
) -> np.ndarray:
    return overlap * threshold.denominator >= union * threshold.numerator


def _intersection_and_union_sizes(
    sets: Ragged, query: int, candidates: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the exact intersection and union sizes of the query set with each candidate."""
    query_set = sets[query]
    others = sets.take(candidates)
    overlap = others.sum_of(
        query_set.take(np.searchsorted(query_set, others.values), mode="clip")
        == others.values
    )
    return overlap, len(query_set) + others.lengths - overlap


def _iter_growing_batches(items: np.ndarray) -> Iterator[np.ndarray]:
    start = 0
    while start < len(items):
        yield items[start : 4 * start + 1]
        start = 4 * start + 1
