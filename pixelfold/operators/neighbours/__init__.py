"""Exact k-nearest-neighbour search by Euclidean distance.

Small item sets are broadcast to avoid shuffling the queries. Large ones are partitioned into Voronoi cells, and queries
are routed to the relevant cells. In both cases a task emits at most ``k`` items per query rather than all pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixelfold import runtime
from pixelfold.batches import collect_if_small
from pixelfold.operators.neighbours.block import NEIGHBOUR_FIELDS, ItemBlock
from pixelfold.operators.neighbours.cells import CellIndex
from pixelfold.sources.tables import materialize, scratch_tables

NEIGHBOURS_TYPE = f"array<struct<{NEIGHBOUR_FIELDS}>>"
BROADCAST_BYTES = 64 * 2**20
BLOCK_BYTES = 8 * 2**20


def with_neighbours(
    queries: DataFrame,
    items: DataFrame,
    k: int,
    width: int,
    key: str = "path",
    vector: str = "pca_features",
    n_items: int | None = None,
) -> DataFrame:
    """Add a ``neighbours`` column with the distance, key and label of each query's ``k`` nearest items.

    Ties are broken by ascending key. ``items`` must have the columns key (a unique string), label and vector.
    ``key`` and ``vector`` name the corresponding columns of ``queries``. All vectors must be valid and have ``width``
    dimensions. Pass ``n_items`` if ``items`` may be too large to broadcast, to skip the attempt to collect it.
    """
    items = items.select("key", "label", "vector")
    row_bytes = width * np.dtype(np.float64).itemsize
    max_rows = BROADCAST_BYTES // row_bytes
    local_items = (
        None
        if (n_items or 0) > max_rows
        else collect_if_small(items, max_rows, 2 * BROADCAST_BYTES)
    )
    if local_items is None:
        query_vectors = queries.select(
            F.col(key).alias("query"), F.col(vector).alias("vector")
        )
        with scratch_tables(items.sparkSession, "cells") as store:
            index = CellIndex(items, k, max(BLOCK_BYTES // row_bytes, 1), store)
            neighbours = materialize(index.search(query_vectors), "neighbours")
        return queries.join(
            neighbours.withColumnRenamed("query", key).hint("merge"), key
        )
    if not local_items.num_rows:
        return queries.withColumn("neighbours", F.array().cast(NEIGHBOURS_TYPE))
    block_bc = runtime.broadcast(ItemBlock.of(local_items, k))

    def search(batch: pa.Array) -> pa.Array:
        return block_bc.value.search(batch, k)

    return queries.withColumn(
        "neighbours",
        runtime.batch_udf(search, NEIGHBOURS_TYPE, evaluate_once=True)(vector),
    )
