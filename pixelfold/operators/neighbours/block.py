"""In-memory nearest-neighbour search within a single task."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from pixelfold.batches import to_lists, to_matrix

NEIGHBOUR_FIELDS = "distance double, key string, label string"

QUERY_TILE = 256
ITEM_TILE = 2048
# Maximum rounding error of distances computed by matrix multiplication, relative to the squared norms.
ROUNDING_TOLERANCE = 1e-12


def _positions(group_ids: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its group. ``group_ids`` must be sorted."""
    return np.arange(len(group_ids)) - np.searchsorted(group_ids, group_ids)


@dataclass(frozen=True)
class ItemBlock:
    """An in-memory block of items to search.

    ``names`` holds the keys and labels, sorted by key, and ``order`` maps each row of ``points`` to its index in
    ``names``. Each row of ``points`` is a vector followed by a lower bound on its squared norm.
    """

    names: pa.StructArray
    order: np.ndarray
    points: np.ndarray

    @classmethod
    def of(cls, items: pa.Table, k: int) -> ItemBlock:
        items = items.sort_by("key")
        vectors = to_matrix(items["vector"])
        # Only the first k duplicates of a vector can be neighbours. Random order makes the first tile representative.
        group_ids = np.unique(
            vectors.view(f"V{vectors[0].nbytes}").ravel(), return_inverse=True
        )[1]
        group_order = np.argsort(group_ids, kind="stable")
        order = np.random.RandomState(0).permutation(
            group_order[_positions(group_ids[group_order]) < k]
        )
        points = np.column_stack(
            [vectors, (1 - ROUNDING_TOLERANCE) * np.square(vectors).sum(axis=1)]
        )
        return cls(
            items.select(["key", "label"]).to_struct_array().combine_chunks(),
            order,
            points[order],
        )

    @property
    def nbytes(self) -> int:
        return self.names.nbytes + self.order.nbytes + self.points.nbytes

    def search(
        self,
        vectors: pa.Array | pa.ChunkedArray,
        k: int,
        radii: np.ndarray | None = None,
    ) -> pa.ListArray:
        """Return up to ``k`` nearest items within each vector's search radius, sorted by distance and then key."""
        queries = to_matrix(vectors)
        limits = (
            np.full(len(queries), np.inf)
            if radii is None
            else np.square(radii) * (1 + ROUNDING_TOLERANCE)
        )
        tiles = (
            slice(start, start + QUERY_TILE)
            for start in range(0, len(queries), QUERY_TILE)
        )
        tile_results = [
            self._search_tile(queries[tile], k, limits[tile]) for tile in tiles
        ]
        counts, sq_dists, item_idx = map(np.concatenate, zip(*tile_results))
        columns = [pa.array(np.sqrt(sq_dists)), *self.names.take(item_idx).flatten()]
        return to_lists(
            pa.StructArray.from_arrays(columns, ["distance", "key", "label"]), counts
        )

    def _search_tile(
        self, queries: np.ndarray, k: int, limits: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the neighbour count per query, and the neighbours' squared distances and item indices.

        ``limits`` holds each query's maximum squared distance. A matrix product gives lower bounds that prune nearly
        all items. Distances to the remaining candidates are computed exactly, so that identical vectors tie, and are
        used to tighten ``limits`` for the next item tile.
        """
        augmented_queries = np.column_stack([-2 * queries, np.ones(len(queries))])
        sq_norms = (1 - ROUNDING_TOLERANCE) * np.square(queries).sum(axis=1)
        query_idx = np.empty(0, int)
        sq_dists = np.empty(0)
        item_idx = np.empty(0, int)
        for start in range(0, len(self.points), ITEM_TILE):
            tile = self.points[start : start + ITEM_TILE]
            lower_bounds = augmented_queries @ tile.T
            if len(tile) >= k and np.isinf(limits).any():
                candidates = tile[np.argpartition(lower_bounds, k - 1)[:, :k], :-1]
                limits = np.minimum(
                    limits,
                    np.square(candidates - queries[:, None]).sum(axis=2).max(axis=1),
                )
            rows, columns = np.divmod(
                np.flatnonzero(lower_bounds <= (limits - sq_norms)[:, None]), len(tile)
            )
            query_idx = np.concatenate([query_idx, rows])
            sq_dists = np.concatenate(
                [sq_dists, np.square(queries[rows] - tile[columns, :-1]).sum(axis=1)]
            )
            item_idx = np.concatenate([item_idx, self.order[start + columns]])

            sort_order = np.lexsort((item_idx, sq_dists, query_idx))
            ranks = _positions(query_idx[sort_order])
            kth = sort_order[ranks == k - 1]
            top_k = sort_order[ranks < k]
            limits[query_idx[kth]] = sq_dists[kth]
            query_idx = query_idx[top_k]
            sq_dists = sq_dists[top_k]
            item_idx = item_idx[top_k]
        return np.bincount(query_idx, minlength=len(queries)), sq_dists, item_idx
