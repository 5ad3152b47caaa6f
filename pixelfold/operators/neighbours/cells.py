"""Distributed kNN join for item sets too large for a single task, based on Lu, Shen, Chen and Ooi (2012).

Items are partitioned into Voronoi cells around pivots, which are derived from the full item set and scale with its
size. An initial search of each query's nearest cells gives a radius guaranteed to contain its neighbours, and cells
outside that radius are then pruned. Large cells are split into blocks and queries into batches (the ``lane`` column),
so both sides of every comparison have bounded size. In high dimensions a radius overlaps a large fraction of the cells,
so query batches and item blocks are materialised once and cross-joined on read rather than replicated by a shuffle.
"""

from __future__ import annotations

import logging
import math
import pickle
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from pixelfold import runtime
from pixelfold.batches import (
    arrow_schema,
    from_matrix,
    create_small_dataframe,
    to_matrix,
)
from pixelfold.operators.centres import squared_distances, tile_slices
from pixelfold.operators.clustering import (
    Clusters,
    assign_clusters,
    summarize_by_centres,
)
from pixelfold.operators.grouping import top_per_group
from pixelfold.operators.neighbours.block import (
    NEIGHBOUR_FIELDS,
    ROUNDING_TOLERANCE,
    ItemBlock,
)
from pixelfold.operators.summaries import summarize
from pixelfold.sources.tables import Store

# Use one cell per block of items, but at least this many. Cells must be finer than classes for effective pruning.
MIN_CELLS = 128
N_LANDMARKS = 128
NEAR_CELLS = 3
# Comparisons are hash-partitioned, so extra tasks make it less likely that a task gets more than one.
TASKS_PER_COMPARISON = 2
MAX_TASKS = 100_000

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class QueryBatch:
    """In-memory queries, each with its nearest ``landmarks`` and upper bounds on the squared distances to them."""

    queries: pa.Table
    landmarks: np.ndarray
    to_landmarks: np.ndarray


@dataclass(frozen=True)
class Cells:
    """The pivot, item count (``sizes``) and maximum item-to-pivot distance (``extents``) of each Voronoi cell.

    ``margins`` has one row per landmark and one column per cell. Each entry is the minimum, over the cell's items, of
    the squared distance to the landmark minus the squared distance to the pivot.
    """

    pivots: np.ndarray
    sizes: np.ndarray
    extents: np.ndarray
    landmarks: np.ndarray
    margins: np.ndarray

    @property
    def nbytes(self) -> int:
        return sum(array.nbytes for array in vars(self).values())

    def nearest(self, queries: np.ndarray) -> pa.ListArray:
        tiles = tile_slices(len(queries), len(self.pivots))
        return from_matrix(
            np.concatenate(
                [
                    _nearest_indices(squared_distances(queries[t], self.pivots))
                    for t in tiles
                ]
            )
        )

    def lane(self, queries: pa.Table) -> QueryBatch:
        """Build a query batch from (query, vector, radius) rows by finding each query's nearest landmarks."""
        points = to_matrix(queries["vector"])
        nearest_idx = []
        sq_dists = []
        for tile in tile_slices(len(points), len(self.landmarks)):
            upper_bounds = _squared_distance_bounds(
                points[tile], self.landmarks, ROUNDING_TOLERANCE
            )
            nearest_idx.append(_nearest_indices(upper_bounds))
            sq_dists.append(np.take_along_axis(upper_bounds, nearest_idx[-1], 1))
        return QueryBatch(
            queries.combine_chunks(),
            np.concatenate(nearest_idx),
            np.concatenate(sq_dists),
        )

    def visitors(self, batch: QueryBatch, cell: int) -> pa.Table:
        """Return the queries whose search radius may contain an item from ``cell``.

        Pruning uses two bounds: every item lies within the cell's extent, and on the far side of a hyperplane defined
        by each landmark and the cell's margin. The landmarks nearest to the query give the tightest hyperplane bounds.
        """
        pivot = self.pivots[[cell]]
        radius = batch.queries["radius"].to_numpy()[:, None]
        lower_bounds = _squared_distance_bounds(
            to_matrix(batch.queries["vector"]), pivot, -ROUNDING_TOLERANCE
        )
        spacing = (
            np.sqrt(
                _squared_distance_bounds(self.landmarks, pivot, ROUNDING_TOLERANCE)
            ).ravel()
            + ROUNDING_TOLERANCE
        )
        plane_gap = (
            lower_bounds - batch.to_landmarks + self.margins[batch.landmarks, cell]
        )
        in_range = (lower_bounds <= np.square(radius + self.extents[cell])) & (
            plane_gap <= 2 * radius * spacing[batch.landmarks]
        )
        return batch.queries.filter(in_range.all(axis=1))


def _squared_distance_bounds(
    points: np.ndarray, others: np.ndarray, tolerance: float
) -> np.ndarray:
    """Return squared distances offset by ``tolerance`` times the summed squared norms, to allow for rounding error.

    A negative tolerance gives lower bounds and a positive one gives upper bounds.
    """
    sq_norms = np.add.outer(
        np.square(points).sum(axis=1), np.square(others).sum(axis=1)
    )
    return squared_distances(points, others) + tolerance * sq_norms


def _margins(items: DataFrame, pivots: np.ndarray, landmarks: np.ndarray) -> np.ndarray:
    runtime.check_broadcast_size(
        8 * len(pivots) * len(landmarks), "the table of margins"
    )
    pivots_bc = runtime.broadcast(pivots)

    def compute_margins(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        points = matrix[:, :-1]
        cells = matrix[:, -1].astype(int)
        sq_dists = (1 + ROUNDING_TOLERANCE) * np.square(
            points - pivots_bc.value[cells]
        ).sum(axis=1, keepdims=True)
        return merge_margins(
            [
                (
                    cells,
                    _squared_distance_bounds(points, landmarks, -ROUNDING_TOLERANCE)
                    - sq_dists,
                )
            ]
        )

    def merge_margins(
        parts: Sequence[tuple[np.ndarray, np.ndarray]],
    ) -> tuple[np.ndarray, np.ndarray]:
        cells, partial_margins = map(np.concatenate, zip(*parts))
        order = np.argsort(cells)
        unique_cells, starts = np.unique(cells[order], return_index=True)
        return unique_cells, np.minimum.reduceat(partial_margins[order], starts)

    df = items.select(
        F.concat("vector", F.array(F.col("cell").cast("double"))).alias("row")
    )
    margins, (cell_ids, minima) = np.zeros((len(landmarks), len(pivots))), summarize(
        df, "row", compute_margins, merge_margins
    )
    margins[:, cell_ids] = minima.T
    return margins


def _nearest_indices(sq_dists: np.ndarray) -> np.ndarray:
    count = min(NEAR_CELLS, sq_dists.shape[1])
    return np.argpartition(sq_dists, count - 1)[:, :count].astype(np.int32)


def _hash_bucket(n_buckets_col: str, key_col: str) -> Column:
    return F.pmod(F.xxhash64(key_col, F.lit(n_buckets_col)), n_buckets_col).cast("int")


def _explode_buckets(n_buckets_col: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(n_buckets_col) - 1))


def _result_fields(queries: DataFrame) -> str:
    return f"{queries.select('query').schema.toDDL()}, {NEIGHBOUR_FIELDS}"


def _search_block(
    queries: pa.Table, block: ItemBlock, k: int, schema: pa.Schema
) -> pa.Table:
    neighbours = block.search(queries["vector"], k, queries["radius"].to_numpy())
    query_keys = queries["query"].take(neighbours.value_parent_indices())
    return pa.table([query_keys, *neighbours.values.flatten()], schema.names).cast(
        schema
    )


class CellIndex:
    """A kNN index of (key, label, vector) rows, assigned to cells and materialised in shared storage."""

    def __init__(self, items: DataFrame, k: int, block_rows: int, store: Store):
        self._k = k
        self._block_rows = block_rows
        self._store = store
        # Only the first k duplicates of a vector can be neighbours, so drop the rest.
        items = store(
            top_per_group(items, [F.xxhash64("vector"), "vector"], ["key"], k)
        )
        self._pivots, _ = summarize_by_centres(
            items, "vector", max(math.ceil(items.count() / block_rows), MIN_CELLS)
        )
        assigned = assign_clusters(
            items, Clusters(self._pivots, self._pivots), "vector"
        )
        self._items = store(assigned.withColumnRenamed("cluster", "cell"))
        sizes, extents = self._per_cell(self._items, F.count("*"), F.max("distance"))
        landmarks = self._pivots[:: math.ceil(len(self._pivots) / N_LANDMARKS)]
        self._cells = Cells(
            self._pivots,
            sizes,
            extents,
            landmarks,
            _margins(self._items, self._pivots, landmarks),
        )

    def search(self, queries: DataFrame) -> DataFrame:
        """Return ``query`` and ``neighbours`` for each (query, vector) row. Query keys must be unique."""
        nearest = top_per_group(
            self._visit_all(self._with_radius(queries)),
            ["query"],
            ["distance", "key"],
            self._k,
        )
        neighbours = F.sort_array(F.collect_list(F.struct("distance", "key", "label")))
        return nearest.groupBy("query").agg(neighbours.alias("neighbours"))

    def _with_radius(self, queries: DataFrame) -> DataFrame:
        """Add a search ``radius`` and a hash-based batch ID (``lane``) to each query.

        The radius contains at least ``k`` items, or is infinite if the initial search finds fewer.
        """
        k = self._k
        cells_bc = runtime.broadcast(self._cells)

        def find_nearest_cells(vectors: pa.Array) -> pa.Array:
            return cells_bc.value.nearest(to_matrix(vectors))

        queries = self._store(queries)
        probe_cell = F.explode(
            runtime.batch_udf(find_nearest_cells, "array<int>")("vector")
        ).alias("cell")
        candidates = self._first_look(
            self._store(queries.select("*", F.lit(np.inf).alias("radius"), probe_cell))
        )
        radii = candidates.groupBy("query").agg(
            F.get(F.sort_array(F.collect_list("distance")), k - 1).alias("radius")
        )
        with_radius = queries.join(radii, "query", "left").withColumn(
            "radius", F.coalesce("radius", F.lit(np.inf))
        )
        n_batches = queries.count() // self._block_rows + 1
        return with_radius.withColumn(
            "lane", F.pmod(F.xxhash64("query"), F.lit(n_batches)).cast("int")
        )

    def _per_cell(self, df: DataFrame, *aggregates: Column) -> np.ndarray:
        """Return one array per aggregate, indexed by cell. Collects at most one row per pivot to the driver."""
        values = np.zeros((len(aggregates), len(self._pivots)))
        cells, *columns = df.groupBy("cell").agg(*aggregates).toArrow().columns
        values[:, cells.to_numpy()] = [column.to_numpy() for column in columns]
        return values

    def _blocks_per_cell(self) -> np.ndarray:
        return np.maximum(np.ceil(self._cells.sizes / self._block_rows), 1).astype(int)

    def _packed(
        self,
        df: DataFrame,
        group_cols: Sequence[str],
        build: Callable[[pa.Table], object],
    ) -> DataFrame:
        """Materialise one row per group: the first grouping column and the pickled ``build`` result as ``packed``."""
        spark = df.sparkSession
        ddl = f"{group_cols[0]} int, packed binary"
        schema = arrow_schema(ddl)

        def serialize_group(group: pa.Table) -> pa.Table:
            return pa.table(
                [group[group_cols[0]][:1], [pickle.dumps(build(group))]], schema=schema
            )

        # Rows are several megabytes each. Write one per file so that writers and readers do not buffer many at once.
        with runtime.settings(spark, {"spark.sql.files.maxRecordsPerFile": "1"}):
            return self._store(
                df.groupBy(*group_cols).applyInArrow(serialize_group, ddl)
            )

    def _visit_all(self, queries: DataFrame) -> DataFrame:
        """Return the nearest items within each query's radius from every block of every overlapping cell."""
        k = self._k
        cells_bc = runtime.broadcast(self._cells)
        ddl = _result_fields(queries)
        schema = arrow_schema(ddl)
        n_blocks = self._blocks_per_cell()
        splits = {"cell": np.arange(len(n_blocks)), "n_blocks": n_blocks}
        layout = F.broadcast(
            create_small_dataframe(
                queries.sparkSession, "cell int, n_blocks int", **splits
            )
        )
        items = self._items.join(layout, "cell").withColumn(
            "block", _hash_bucket("n_blocks", "key")
        )
        blocks = self._packed(
            items, ["cell", "block"], lambda group: ItemBlock.of(group, k)
        ).toDF("cell", "block")
        query_batches = self._packed(
            queries, ["lane"], lambda group: cells_bc.value.lane(group)
        ).select(F.col("packed").alias("lane"))

        def compare_pairs(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for query_batch, cell, block in (
                pair for batch in batches for pair in zip(*batch.columns)
            ):
                cell_queries = cells_bc.value.visitors(
                    pickle.loads(query_batch.as_buffer()), cell.as_py()
                )
                if cell_queries.num_rows:
                    yield from _search_block(
                        cell_queries, pickle.loads(block.as_buffer()), k, schema
                    ).to_batches()

        return runtime.map_batches(
            query_batches.hint("shuffle_replicate_nl").crossJoin(blocks),
            compare_pairs,
            ddl,
        )

    def _first_look(self, probes: DataFrame) -> DataFrame:
        """Return initial neighbour candidates for each (query, cell) probe by searching one block of the cell."""
        ddl = _result_fields(probes)
        k = self._k
        empty_result = arrow_schema(ddl).empty_table()
        (n_probes,) = self._per_cell(probes, F.count("*"))
        n_blocks = self._blocks_per_cell()
        n_batches = np.maximum(
            np.ceil(n_probes / n_blocks / self._block_rows), 1
        ).astype(int)
        log.info(
            "comparing %d pairs in a first look",
            n_probes @ (self._cells.sizes / n_blocks),
        )
        splits = {
            "cell": np.arange(len(n_blocks)),
            "n_blocks": n_blocks,
            "n_lanes": n_batches,
        }
        layout = F.broadcast(
            create_small_dataframe(
                probes.sparkSession, "cell int, n_blocks int, n_lanes int", **splits
            )
        )
        n_tasks = int(min(TASKS_PER_COMPARISON * (n_blocks @ n_batches), MAX_TASKS))

        def partition_and_group(
            df: DataFrame, block_id: Column, batch_id: Column
        ) -> GroupedData:
            assigned = (
                df.join(layout, "cell")
                .withColumn("block", block_id)
                .withColumn("lane", batch_id)
            )
            keys = ["cell", "block", "lane"]
            return (
                assigned.drop("n_blocks", "n_lanes", "distance")
                .repartition(n_tasks, *keys)
                .groupBy(keys)
            )

        def compare_groups(queries: pa.Table, items: pa.Table) -> pa.Table:
            if not queries.num_rows or not items.num_rows:
                return empty_result
            return _search_block(
                queries, ItemBlock.of(items, k), k, empty_result.schema
            )

        return (
            partition_and_group(
                probes,
                _hash_bucket("n_blocks", "query"),
                _hash_bucket("n_lanes", "query"),
            )
            .cogroup(
                partition_and_group(
                    self._items,
                    _hash_bucket("n_blocks", "key"),
                    _explode_buckets("n_lanes"),
                )
            )
            .applyInArrow(compare_groups, ddl)
        )
