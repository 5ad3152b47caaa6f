"""In-memory similarity join using pivots, Voronoi cells and boundary windows (based on Jacox and Samet, 2008).

The goal is to find connected components. Documents that share a label are already known to be connected. Regions with
a single label are skipped, which keeps the cost linear for groups of near-duplicates.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

from pixelfold.llm.text import lengths_to_offsets, concat_ranges

N_PIVOTS = 8
# The threshold check uses integers. Windows use floats, so this tolerance keeps rounding errors from dropping a pair.
_EPSILON = 1e-9


class ShingleSpace:
    """Non-empty shingle sets, indexed from 0. Two sets are linked if their similarity is at least ``percent``."""

    def __init__(self, sets: Sequence[np.ndarray], percent: int):
        self._percent = percent
        self._radius = 1 - percent / 100
        self._sizes = np.array([len(shingles) for shingles in sets])
        self._starts = lengths_to_offsets(self._sizes)[:-1]
        unique_shingles, self._codes = np.unique(
            np.concatenate(sets), return_inverse=True
        )
        self._marks = np.zeros(len(unique_shingles), np.uint8)

    def compare(
        self, pivots: np.ndarray, members: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the Jaccard distance and boolean link matrices, with a row per pivot and a column per member."""
        sizes = self._sizes[members]
        codes = self._codes[concat_ranges(self._starts[members], sizes)]
        starts = lengths_to_offsets(sizes)[:-1]
        intersection = np.empty((len(pivots), len(members)), np.int64)
        for row, pivot in zip(intersection, pivots):
            pivot_codes = self._codes[self._starts[pivot] :][: self._sizes[pivot]]
            self._marks[pivot_codes] = 1
            np.add.reduceat(self._marks[codes], starts, dtype=np.int64, out=row)
            self._marks[pivot_codes] = 0
        union = self._sizes[pivots, None] + sizes - intersection
        return 1 - intersection / union, 100 * intersection >= self._percent * union

    def cells(self, pivot_distances: np.ndarray, distances: np.ndarray) -> np.ndarray:
        """Return a membership mask for each cell, such that any two linked members share a cell.

        A member is assigned to its nearest centre if that is within twice the radius, and otherwise to a final outlier
        cell. By the triangle inequality, it can only match members of another cell if that centre is at most twice the
        radius farther away than its own. Such boundary members are replicated to that cell, in one direction only.
        """
        cell_radius = 2 * self._radius
        centres: list[int] = []
        for pivot, row in enumerate(pivot_distances):
            # If two centres were any closer, their windows would cover each other's entire cells.
            if (row[centres] > cell_radius).all():
                centres.append(pivot)
        distances = distances[centres]
        min_distance = distances.min(axis=0)
        nearest_cell = distances.argmin(axis=0)
        in_window = (
            distances
            <= np.minimum(min_distance + 2 * self._radius, cell_radius + self._radius)
            + _EPSILON
        )
        inner_cells = (
            in_window
            & (min_distance <= cell_radius)
            & (nearest_cell >= np.arange(len(centres))[:, None])
        )
        return np.vstack(
            [inner_cells, min_distance >= cell_radius - self._radius - _EPSILON]
        )


def merge_labels(labels: np.ndarray, linked: np.ndarray) -> None:
    """Merge the components of the ``linked`` members in place, keeping the smallest label."""
    linked_labels = labels[linked]
    if linked_labels.min() < linked_labels.max():
        labels[np.isin(labels, linked_labels)] = linked_labels.min()


def label_components(space: ShingleSpace, labels: np.ndarray) -> np.ndarray:
    """Return new labels for the components connected by links or shared labels. Pivots are chosen in input order."""
    labels = labels.copy()
    for _, linked, _ in find_links(space, labels):
        merge_labels(labels, linked)
    return labels


def find_links(
    space: ShingleSpace, labels: np.ndarray
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each pivot with its linked members (including itself) and their distances.

    Every link between different labels is found at least once. The caller may merge labels during iteration.
    """
    pending = [np.arange(len(labels))]
    while pending:
        members = pending.pop()
        unique_labels, sizes = np.unique(labels[members], return_counts=True)
        if len(unique_labels) < 2:
            continue
        # Any link that can still merge components has an endpoint outside the largest component.
        eligible = (
            labels[members] != unique_labels[sizes.argmax()]
            if sizes.max() > 1
            else np.ones(len(members), bool)
        )
        pivots = np.flatnonzero(eligible)[:N_PIVOTS]
        distances, links = space.compare(members[pivots], members)
        for pivot, member_distances, linked in zip(members[pivots], distances, links):
            yield pivot, members[linked], member_distances[linked]
        # Drop the pivots, which have now been compared with every member.
        remaining = np.delete(members, pivots)
        if len(remaining) > 1:
            cells = space.cells(
                distances[:, pivots], np.delete(distances, pivots, axis=1)
            )
            reduces_comparisons = (cells.sum(axis=1) ** 2).sum() < len(remaining) ** 2
            pending += (
                [remaining[cell] for cell in cells]
                if reduces_comparisons
                else [remaining]
            )
