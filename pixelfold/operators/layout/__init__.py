"""A neighbourhood-preserving 2D layout of all images.

The layout is a hierarchy of nested discs. K-means over all rows partitions the table into regions, a task splits each
region into patches of similar rows, and another task embeds the rows of each patch. Every region and patch gets a disc
whose area scales with its row count, placed near similar ones. Every step uses all rows, the rows held by a task are
bounded, and the work after the initial partitioning is linear. Neighbours in different patches are only as close as
their discs are.
"""

from __future__ import annotations

import functools
import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixelfold import runtime
from pixelfold.batches import from_matrix, create_small_dataframe, to_matrix
from pixelfold.operators.centres import (
    group_means,
    k_means,
    ward_cluster,
    nearest_centre,
)
from pixelfold.operators.clustering import (
    Clusters,
    assign_clusters,
    summarize_by_centres,
)
from pixelfold.operators.layout.discs import pack_discs, fit_into
from pixelfold.operators.layout.embedding import embed
from pixelfold.sources.tables import Store, materialize, scratch_tables

REGION_ROWS = 32_768
PATCH_ROWS = 1024
# Each patch is merged from this many microclusters, so that patch boundaries follow gaps in the data.
MICROCLUSTERS_PER_PATCH = 24
UNIT_DISC = np.array([0.0, 0.0, 1.0])


def compute_layout(
    df: DataFrame,
    vector_col: str = "pca_features",
    region_rows: int = REGION_ROWS,
    patch_rows: int = PATCH_ROWS,
) -> DataFrame:
    """Replace the vector column with ``x`` and ``y`` in the unit disc. Duplicate vectors get the same coordinates."""
    spark = df.sparkSession
    point_id = F.xxhash64(vector_col)
    runtime.ship_package(spark)

    def split_region(region: pa.Table) -> pa.Table:
        return _split_into_patches(region, patch_rows)

    with scratch_tables(spark, "map") as store:
        points = store(
            df.select(
                point_id.alias("point"), F.col(vector_col).alias("vector")
            ).dropDuplicates(["point"])
        )
        n_points = points.count()
        n_partitions = max(
            spark.sparkContext.defaultParallelism, 2 * n_points // region_rows
        )
        regions = (
            _with_regions(points, n_points, region_rows, store)
            .repartition(n_partitions, "disc")
            .groupBy("disc")
        )
        schema = f"{points.schema.toDDL()}, disc array<double>"
        patches = regions.applyInArrow(split_region, schema)
        positions = patches.repartition(2 * n_partitions, "disc").groupBy("disc")
        positions = materialize(
            positions.applyInArrow(_lay_out_patch, "point bigint, x double, y double"),
            "map",
        )
    return (
        df.join(positions, point_id == positions["point"])
        .drop(positions["point"])
        .drop(vector_col)
    )


def _with_regions(
    points: DataFrame, n_points: int, region_rows: int, store: Store
) -> DataFrame:
    """Add the ``disc`` of each point's region."""
    if n_points <= region_rows:
        return points.withColumn("disc", F.lit(UNIT_DISC.tolist()))
    tables, *region_stats = zip(*_find_regions(points, n_points, region_rows, store))
    depths, clusters, centres, counts = map(np.concatenate, region_stats)
    discs = pack_discs(centres, counts.astype(np.float64), UNIT_DISC)
    runtime.check_broadcast_size(4 * discs.nbytes, "the table of regions")
    schema = "depth int, cluster int, disc array<double>"
    regions = create_small_dataframe(
        points.sparkSession, schema, depth=depths, cluster=clusters, disc=discs
    )
    assigned = functools.reduce(lambda left, right: left.unionByName(right), tables)
    return assigned.join(F.broadcast(regions), ["depth", "cluster"]).select(
        *points.columns, "disc"
    )


def _find_regions(
    points: DataFrame, n_points: int, region_rows: int, store: Store
) -> Iterator[tuple]:
    """Cluster the points, then recluster those in oversized clusters until no cluster exceeds ``region_rows``.

    At each depth, yield the points with their ``depth`` and ``cluster``, followed by the depths, IDs, centres and
    sizes of the clusters within the limit.
    """
    origin, offset = 0.0, F.col("vector")
    for depth in itertools.count():
        shifted = points.withColumn("offset", offset)
        centres, _ = summarize_by_centres(
            shifted, "offset", 4 * n_points // region_rows
        )
        assigned = store(
            assign_clusters(shifted, Clusters(centres, centres), "offset").drop(
                "offset", "distance"
            )
        )
        sizes = assigned.groupBy("cluster").count().toArrow().sort_by("cluster")
        clusters = sizes["cluster"].to_numpy()
        counts = sizes["count"].to_numpy()
        centres = origin + centres[clusters]
        fits = counts <= region_rows
        depths = np.full(fits.sum(), depth)
        yield assigned.withColumn("depth", F.lit(depth)), depths, clusters[
            fits
        ], centres[fits], counts[fits]
        if fits.all():
            return
        if depth and not fits.any():
            raise RuntimeError(
                f"{n_points:,} distinct vectors cannot be told apart by their distances"
            )
        oversized = create_small_dataframe(
            points.sparkSession, "cluster int", cluster=clusters[~fits]
        )
        points = assigned.join(F.broadcast(oversized), "cluster").drop("cluster")
        n_points = int(counts[~fits].sum())
        # Recentre on the largest cluster; otherwise distances within a very tight cluster are lost to rounding.
        origin = centres[counts.argmax()]
        offset = F.zip_with(
            "vector",
            F.lit(origin.tolist()),
            lambda value, origin_value: value - origin_value,
        )


def _split_into_patches(region: pa.Table, patch_rows: int) -> pa.Table:
    region = region.sort_by("point")
    points = to_matrix(region["vector"])
    weights = np.ones(region.num_rows)
    microclusters = nearest_centre(
        points,
        k_means(
            points,
            weights,
            math.ceil(MICROCLUSTERS_PER_PATCH * len(points) / patch_rows),
        ),
    )
    order = np.argsort(microclusters, kind="stable")
    chunk_ids = np.empty(len(points), int)
    chunk_ids[order] = (
        np.arange(len(points))
        - np.searchsorted(microclusters[order], microclusters[order])
    ) // patch_rows
    _, microclusters, sizes = np.unique(
        microclusters * len(points) + chunk_ids, return_inverse=True, return_counts=True
    )
    n_patches = (
        1 if len(points) <= patch_rows else math.ceil(2 * len(points) / patch_rows)
    )
    patches = ward_cluster(
        group_means(points, weights, microclusters), sizes, n_patches, patch_rows
    )[microclusters]
    discs = pack_discs(
        group_means(points, weights, patches),
        np.bincount(patches),
        np.array(region["disc"][0].as_py()),
    )
    return region.drop_columns("disc").append_column(
        "disc", from_matrix(discs[patches])
    )


def _lay_out_patch(patch: pa.Table) -> pa.Table:
    patch = patch.sort_by("point")
    positions = fit_into(
        embed(to_matrix(patch["vector"])),
        np.zeros(patch.num_rows),
        np.array(patch["disc"][0].as_py()),
    )
    return pa.table(
        {"point": patch["point"], "x": positions[:, 0], "y": positions[:, 1]}
    )
