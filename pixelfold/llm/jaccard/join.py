"""Find exact and near-duplicate documents, as groups or as pairs."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixelfold.llm import corpus
from pixelfold.llm.jaccard import anchors
from pixelfold.llm.jaccard.components import find_connected_components
from pixelfold.llm.jaccard.regions import RegionJoin, TaskLimits
from pixelfold.llm.shingles import SHINGLE_WORDS, shingle_sets
from pixelfold.sources.tables import Store, materialize, scratch_tables

MIN_PERCENT = 75


def similarity_groups(
    docs: DataFrame,
    percent: int = MIN_PERCENT,
    width: int = SHINGLE_WORDS,
    limits: TaskLimits = TaskLimits(),
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest id in its connected component) per row.

    Two documents are linked if the Jaccard similarity of their ``width``-word shingle sets is at least ``percent``
    (inclusive). Texts that are null or have no words have no shingles and never match. Repeated rows are treated like
    any other duplicates. Null ids sort last, so ``component_id`` is null only if every id in the group is null. Other
    columns are dropped.
    """
    keyed, key = corpus.with_row_keys(docs.select("doc_id", "text"))
    ids = keyed.select(key, "doc_id")
    groups = _compute_groups(
        keyed.select(F.col(key).alias("owner"), corpus.sanitize_text()),
        percent,
        width,
        limits,
    )
    with_ids = groups.join(ids.toDF("root", "component_id"), "root").join(
        ids.toDF("owner", "doc_id"), "owner"
    )
    return with_ids.select("doc_id", "n_shingles", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    percent: int = MIN_PERCENT,
    width: int = SHINGLE_WORDS,
    limits: TaskLimits = TaskLimits(),
) -> DataFrame:
    """Keep only the row with the smallest id in each :func:`similarity_groups` group, preserving all columns."""
    keyed, key = corpus.with_row_keys(docs)
    groups = _compute_groups(
        keyed.select(F.col(key).alias("owner"), corpus.sanitize_text()),
        percent,
        width,
        limits,
    )
    return corpus.anti_join_sparse(
        keyed, groups.where("owner != root").select("owner"), key
    )


def similar_pairs(
    docs: DataFrame,
    percent: int = MIN_PERCENT,
    width: int = SHINGLE_WORDS,
    limits: TaskLimits = TaskLimits(),
) -> DataFrame:
    """Return the pairs behind :func:`similarity_groups`: ``doc_id``, the earlier ``partner_id``, and ``similarity``.

    Documents with identical shingle sets are paired only with the first of them, which represents them in all other
    pairs. Distinct near-duplicates still produce a quadratic number of pairs, so prefer groups where they suffice.
    """
    keyed, key = corpus.with_row_keys(docs.select("doc_id", "text"))
    texts = keyed.select(F.col(key).alias("owner"), corpus.sanitize_text())
    ids = keyed.select(key, "doc_id")
    with scratch_tables(docs.sparkSession, "jaccard-join") as store:
        documents, representatives, links = _run_similarity_join(
            texts, percent, width, limits, store, every_link=True
        )
        duplicates = documents.join(
            representatives.selectExpr("digest", "owner AS partner"), "digest"
        )
        pairs = links.distinct().union(
            duplicates.where("owner != partner").select("owner", "partner", F.lit(1.0))
        )
        with_ids = pairs.join(ids.toDF("owner", "doc_id"), "owner").join(
            ids.toDF("partner", "partner_id"), "partner"
        )
        return materialize(
            with_ids.select("doc_id", "partner_id", "similarity"), "similar-pairs"
        )


def _compute_groups(
    texts: DataFrame, percent: int, width: int, limits: TaskLimits
) -> DataFrame:
    """Compute similarity groups as a materialized table of ``owner``, ``n_shingles`` and ``root``."""
    with scratch_tables(texts.sparkSession, "jaccard-join") as store:
        documents, representatives, links = _run_similarity_join(
            texts, percent, width, limits, store, every_link=False
        )
        roots = find_connected_components(links.select("owner", "partner"), store)
        with_roots = representatives.join(roots.toDF("owner", "root"), "owner", "left")
        root_by_digest = store(
            with_roots.select("digest", F.coalesce("root", "owner").alias("root"))
        )
        return materialize(
            documents.join(root_by_digest, "digest").drop("digest"), "similarity-groups"
        )


def _run_similarity_join(
    texts: DataFrame,
    percent: int,
    width: int,
    limits: TaskLimits,
    store: Store,
    every_link: bool,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return all documents with their digests, one representative per shingle set, and the representatives' links."""
    if not 0 < percent <= 100 or width < 1:
        raise ValueError("percent must be from 1 to 100, and a shingle needs a word")
    index = store(anchors.index_shingles(texts, width))
    documents = anchors.documents(index)
    representatives = store(
        documents.groupBy("digest", "n_shingles").agg(F.min("owner").alias("owner"))
    )
    members = _prune_candidates(
        store(anchors.assign_initial_regions(index, representatives, percent)),
        percent,
        store,
    )
    sets = store(_compute_shingles(members, texts, width))
    return (
        documents,
        representatives,
        RegionJoin(sets, percent, limits, store, every_link).links(members),
    )


def _prune_candidates(members: DataFrame, percent: int, store: Store) -> DataFrame:
    """Drop singleton regions, and members that cannot reach the threshold even with their region's smallest set."""
    regions = members.groupBy("region").agg(
        F.count("*").alias("n_members"), F.min("n_shingles").alias("smallest")
    )
    can_match = (100 + percent) * F.col("most_shared") >= percent * (
        F.col("n_shingles") + F.col("smallest")
    )
    candidates = members.join(store(regions.where("n_members > 1")), "region").where(
        can_match
    )
    return store(candidates.select("region", "owner", "n_shingles", "typicality"))


def _compute_shingles(members: DataFrame, texts: DataFrame, width: int) -> DataFrame:
    def to_bytes(text_batch: pa.Array) -> dict:
        return {
            "shingles": [
                shingles.tobytes() for shingles in shingle_sets(text_batch, width)
            ]
        }

    candidates = corpus.flag_possible_matches(
        texts, members, "owner", "possible"
    ).where("possible")
    matched = candidates.join(members.select("owner").distinct(), "owner")
    return matched.select(
        "owner",
        corpus.text_udf(to_bytes, "shingles binary")("text")["shingles"].alias(
            "shingles"
        ),
    )
