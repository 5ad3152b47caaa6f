"""Distributed similarity join over regions. Regions too large for one task are recursively split into Voronoi cells.

Members are rows of ``region``, ``owner``, ``n_shingles``, ``typicality`` and ``label``. Their shingles are stored in a
separate table and joined in only to compute distances.
"""

from __future__ import annotations

import functools
import itertools
import operator
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pixelfold import runtime
from pixelfold.llm.jaccard.metric import (
    N_PIVOTS,
    ShingleSpace,
    label_components,
    find_links,
    merge_labels,
)
from pixelfold.sources.tables import Store

# A cell with more than this fraction of its parent region's members is not split again.
MAX_CELL_SHARE = 0.8

_MEMBER_COLUMNS = "region", "owner", "n_shingles", "typicality", "label"
_LINK_FIELDS = "owner bigint, partner bigint, similarity double"
_SPLIT_FIELDS = f"{_LINK_FIELDS}, region bigint, cell int, n_shingles bigint, typicality double, label bigint, n_before bigint"


@dataclass(frozen=True)
class TaskLimits:
    """Soft limits on how much data one task joins at a time. They affect the execution plan, never the result."""

    documents: int = 1024
    shingles: int = 2**21

    def lanes(self, condition: Column) -> Column:
        """Return an aggregate expression for the number of buckets needed by the members matching ``condition``."""
        n_documents = F.count_if(condition)
        n_shingles = F.sum(F.when(condition, F.col("n_shingles")).otherwise(0))
        return F.least(
            n_documents,
            F.ceil(
                F.greatest(n_documents / self.documents, n_shingles / self.shingles)
            ),
        )


@dataclass(frozen=True)
class RegionJoin:
    """Similarity self-join within each region.

    ``sets`` is a materialized table of ``owner`` and ``shingles``. Setting ``every_link`` disables label merging.
    """

    sets: DataFrame
    percent: int
    limits: TaskLimits
    store: Store
    every_link: bool = False

    def links(self, members: DataFrame) -> DataFrame:
        """Return ``owner``, ``partner`` edges with the same connected components as the similar pairs within regions.

        With ``every_link``, return the similar pairs themselves and their ``similarity``, possibly with duplicates.
        """
        members = members.withColumns(
            {"label": F.col("owner"), "n_before": F.lit(None).cast("long")}
        )
        leaves, links = [], []
        while (large_regions := self.store(self._large_regions(members))).count():
            leaves.append(members.join(large_regions, "region", "left_anti"))
            unresolved = self.store(
                members.drop("n_before").join(
                    large_regions.where("unsettled"), "region"
                )
            )
            inseparable_flags = {
                row.inseparable
                for row in unresolved.select("inseparable").distinct().collect()
            }
            if True in inseparable_flags:
                leaves.append(self._tiles(unresolved.where("inseparable")))
            if False not in inseparable_flags:
                break
            split_df = self.store(self._split(unresolved.where("NOT inseparable")))
            links.append(
                split_df.where(F.col("partner").isNotNull()).select(
                    "owner", "partner", "similarity"
                )
            )
            members = split_df.where(F.col("cell").isNotNull()).withColumn(
                "region", F.xxhash64("region", "cell")
            )
        else:
            leaves.append(members)
        leaf_members = functools.reduce(
            DataFrame.union, (leaf.select(*_MEMBER_COLUMNS) for leaf in leaves)
        )
        join_leaf = functools.partial(
            _list_links if self.every_link else _merge_leaf_labels, self.percent
        )
        links.append(self._by_group(leaf_members, ["region"], join_leaf, _LINK_FIELDS))
        return functools.reduce(DataFrame.union, links)

    def _large_regions(self, members: DataFrame) -> DataFrame:
        region_stats = members.groupBy("region").agg(
            F.count("*").alias("n_members"),
            self.limits.lanes(F.lit(True)).alias("n_lanes"),
            (F.min("label") < F.max("label")).alias("unsettled"),
            F.coalesce(
                F.count("*") > MAX_CELL_SHARE * F.max("n_before"), F.lit(False)
            ).alias("inseparable"),
        )
        return region_stats.where((F.col("n_lanes") > 1) & (F.col("n_members") > 2))

    def _split(self, members: DataFrame) -> DataFrame:
        """Split each region into Voronoi cells.

        Members are hashed into buckets (``lane``), and the region's pivots are replicated to every bucket. Half of the
        pivots are chosen by typicality and half at random.
        """
        row_hash = F.xxhash64("region", "owner")
        slot = F.pmod(F.shiftright(row_hash, 32), F.lit(N_PIVOTS))
        priority = F.struct(F.when(slot % 2 == 0, F.col("typicality")), row_hash)
        pivots = members.groupBy("region", slot).agg(
            F.max_by(F.struct(*members.columns), priority).alias("pivot")
        )
        all_buckets = F.explode(F.sequence(F.lit(0), F.col("pivot.n_lanes") - 1)).alias(
            "lane"
        )
        bucketed = members.select(
            "*",
            F.pmod(row_hash, "n_lanes").alias("lane"),
            F.lit(False).alias("is_pivot"),
        )
        with_pivots = bucketed.union(pivots.select("pivot.*", all_buckets, F.lit(True)))
        split_bucket = functools.partial(
            _assign_cells, self.percent, not self.every_link
        )
        return self._by_group(
            with_pivots, ["region", "lane"], split_bucket, _SPLIT_FIELDS
        )

    def _tiles(self, members: DataFrame) -> DataFrame:
        """Tile regions for an exact block nested-loop join when pivots cannot split their near-equidistant members.

        Members outside and inside the largest connected component are bucketed separately. Each outside bucket is
        paired once with every other bucket. Inside buckets are never paired with each other, so the cost scales with
        the number of outside members.
        """
        sizes = members.groupBy("region", "label").count()
        largest = self.store(
            sizes.groupBy("region").agg(
                F.max_by("label", F.struct("count", "label")).alias("main")
            )
        )
        flagged = members.join(largest, "region").select(
            *_MEMBER_COLUMNS, F.expr("label = main").alias("inside")
        )
        inside = F.col("inside")
        row_hash = F.xxhash64("region", "owner")
        bucket_counts = self.limits.lanes(~inside).alias(
            "n_outside"
        ), self.limits.lanes(inside).alias("n_inside")
        n_outside = F.col("n_outside")
        n_inside = F.col("n_inside")
        bucket = F.when(inside, n_outside + F.pmod(row_hash, n_inside)).otherwise(
            F.pmod(row_hash, n_outside)
        )
        peers = F.array_remove(
            F.sequence(F.lit(0), n_outside + F.when(inside, 0).otherwise(n_inside) - 1),
            bucket,
        )
        with_counts = flagged.join(
            self.store(flagged.groupBy("region").agg(*bucket_counts)), "region"
        )
        tile_id = F.xxhash64(
            "region", F.least(bucket, "met"), F.greatest(bucket, "met")
        )
        return with_counts.withColumn("met", F.explode(peers)).withColumn(
            "region", tile_id
        )

    def _by_group(
        self,
        members: DataFrame,
        keys: list[str],
        func: Callable[[list[dict]], Iterator[dict]],
        fields: str,
    ) -> DataFrame:
        """Join in the shingles and apply ``func`` to each group's rows. Many small groups share one Arrow batch."""

        def apply_to_groups(rows: Iterator[dict]) -> Iterator[dict]:
            for _, group in itertools.groupby(rows, operator.itemgetter(*keys)):
                yield from func(list(group))

        partitioned = members.join(self.sets, "owner").repartition(*keys)
        sorted_df = partitioned.sortWithinPartitions(
            *keys, F.desc("typicality"), "owner"
        )
        return runtime.map_records(sorted_df, apply_to_groups, fields)


def _build_shingle_space(rows: list[dict], percent: int) -> ShingleSpace:
    return ShingleSpace(
        [np.frombuffer(row["shingles"], np.uint64) for row in rows], percent
    )


def _list_links(percent: int, rows: list[dict]) -> Iterator[dict]:
    doc_keys = np.array([row["owner"] for row in rows])
    for pivot, linked, distances in find_links(
        _build_shingle_space(rows, percent), doc_keys
    ):
        for member, distance in zip(
            linked[linked != pivot], distances[linked != pivot]
        ):
            partner_key, doc_key = sorted(doc_keys[[pivot, member]])
            yield {"owner": doc_key, "partner": partner_key, "similarity": 1 - distance}


def _merge_leaf_labels(percent: int, rows: list[dict]) -> Iterator[dict]:
    old_labels = np.array([row["label"] for row in rows])
    if old_labels.min() < old_labels.max():
        new_labels = label_components(_build_shingle_space(rows, percent), old_labels)
        for old, new in set(zip(old_labels.tolist(), new_labels.tolist())):
            if old != new:
                yield {"owner": old, "partner": new}


def _assign_cells(percent: int, merge: bool, rows: list[dict]) -> Iterator[dict]:
    """Yield a row per member and assigned cell. With ``merge``, also yield pivot links and propagate pivot labels."""
    space = _build_shingle_space(rows, percent)
    is_pivot = np.array([row["is_pivot"] for row in rows])
    pivots = np.flatnonzero(is_pivot)
    members = np.flatnonzero(~is_pivot)
    distances, links = space.compare(pivots, np.arange(len(rows)))
    labels = np.array([rows[pivot]["label"] for pivot in pivots])
    if merge:
        for linked in links[:, pivots]:
            merge_labels(labels, linked)
        yield from (
            {"owner": rows[pivot]["owner"], "partner": label}
            for pivot, label in zip(pivots, labels)
        )
    cells = space.cells(distances[:, pivots], distances[:, members])
    for member, in_cell in zip(members, cells.T):
        row, partners = rows[member], set(labels[links[:, member] & merge].tolist())
        yield from ({"owner": row["owner"], "partner": partner} for partner in partners)
        new_row = row | {
            "label": min(partners, default=row["label"]),
            "n_before": row["n_members"],
            "shingles": None,
        }
        yield from (
            new_row | {"cell": cell} for cell in np.flatnonzero(in_cell).tolist()
        )
