"""Queries over storage bucket listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pixelfold.operators import listings
from pixelfold.queries.inputs import VALID_FEATURES_SQL
from pixelfold.sources.tables import FEATURE_WIDTH, read_table

# Image paths in the feature table have the form <scheme>://<bucket>/<folder>/...
STORE_SCHEME = "store"
HARVEST_FOLDER = "harvest"

CURRENT_OBJECTS_SQL = """
SELECT DISTINCT * FROM bucket_listing QUALIFY listed_at = max(listed_at) OVER (PARTITION BY bucket_name)
"""

FILE_INVENTORY_SQL = f"""
SELECT bucket_name, listed_at, count(*) AS n_files, count(*) FILTER (starts_with(object_key, 'Test/')) AS n_test_files,
       sum(coalesce(size_bytes, 0))::BIGINT AS total_bytes
FROM ({CURRENT_OBJECTS_SQL}) GROUP BY ALL
"""


def file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the file count, ``Test/`` file count and total bytes for each bucket's latest listing."""
    return listings.bucket_inventory(read_table(spark, data_dir, "bucket_listing"))


FOLDER_INVENTORY_SQL = f"""
SELECT bucket_name, left(object_key, cut) AS prefix, (len(string_split(prefix, '/')) - 1)::INT AS depth,
       count(*) AS n_files, sum(coalesce(size_bytes, 0))::BIGINT AS total_bytes, max(last_modified) AS last_modified
FROM (SELECT *, unnest(range(length(object_key) + 1)) AS cut FROM ({CURRENT_OBJECTS_SQL}))
WHERE cut = 0 OR object_key[cut] = '/' GROUP BY bucket_name, prefix
"""


def folder_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate file count, total bytes and latest modification time recursively for each folder in each bucket."""
    return listings.folder_inventory(read_table(spark, data_dir, "bucket_listing"))


LISTING_CHANGES_SQL = """
WITH objects AS (
    SELECT DISTINCT *, dense_rank() OVER (PARTITION BY bucket_name ORDER BY listed_at) AS listing_no FROM bucket_listing
), compared AS (
    SELECT bucket_name, listing_no, object_key, earlier.size_bytes AS old_size, later.size_bytes AS new_size,
           CASE WHEN earlier.listed_at IS NULL THEN 'added' WHEN later.listed_at IS NULL THEN 'removed'
                WHEN old_size <> new_size OR earlier.last_modified <> later.last_modified THEN 'changed' END AS change
    FROM objects later FULL JOIN (SELECT * REPLACE (listing_no + 1 AS listing_no) FROM objects) earlier
    USING (bucket_name, listing_no, object_key)
)
SELECT bucket_name, listed_at, object_key, change, old_size, new_size
FROM compared JOIN (SELECT DISTINCT bucket_name, listing_no, listed_at FROM objects) USING (bucket_name, listing_no)
WHERE listing_no > 1 AND change IS NOT NULL
"""


def listing_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return files to reprocess: those added, removed or changed between consecutive listings of each bucket."""
    return listings.listing_changes(read_table(spark, data_dir, "bucket_listing"))


EXTRACTION_COVERAGE_SQL = f"""
WITH expected AS (
    SELECT '{STORE_SCHEME}://' || bucket_name || '/' || object_key AS path, size_bytes FROM ({CURRENT_OBJECTS_SQL})
    WHERE object_key LIKE '{HARVEST_FOLDER}/%.jpg' AND NOT regexp_matches(object_key, '/[_.]')
      AND size_bytes IS DISTINCT FROM 0
)
SELECT path, 'missing' AS problem, size_bytes FROM expected ANTI JOIN image_features USING (path)
UNION ALL
SELECT path, 'orphan', NULL FROM image_features ANTI JOIN expected USING (path)
UNION ALL
SELECT path, 'unusable', size_bytes
FROM expected SEMI JOIN image_features USING (path) ANTI JOIN ({VALID_FEATURES_SQL}) USING (path)
"""


def extraction_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored images with missing or invalid features, and orphaned feature rows with no matching image."""
    listing_df, features_df = (
        read_table(spark, data_dir, name)
        for name in ("bucket_listing", "image_features")
    )
    return listings.extraction_coverage(
        listing_df, features_df, FEATURE_WIDTH, HARVEST_FOLDER, STORE_SCHEME
    )


def approx_storage_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of files, images and classes per bucket across all listings."""
    return listings.estimate_holdings(read_table(spark, data_dir, "bucket_listing"))
