"""Queries that write, read back and preview the exported tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelfold.functions import vectors
from pixelfold.operators import dataset
from pixelfold.operators.pca import N_COMPONENTS
from pixelfold.plans.reduction import load_exports
from pixelfold.queries.inputs import VALID_SCORES_SQL, new_outputs, read_valid_scores
from pixelfold.sources import wide_csv
from pixelfold.sources.tables import (
    check_row_counts,
    observe_row_count,
    read_table,
    write_parquet,
)

SCORE_NAMES = wide_csv.score_column_names(N_COMPONENTS)

FEATURE_TABLE_ROUNDTRIP_SQL = "SELECT path, label, features FROM image_features"


def feature_table_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feature table in the legacy Parquet list format for older readers, and read it back unchanged."""
    features, observation = observe_row_count(
        read_table(spark, data_dir, "image_features")
    )
    reloaded = write_parquet(
        features, new_outputs(spark, "legacy").features, legacy=True
    )
    check_row_counts(observation.get["n_rows"], parquet=reloaded)
    return reloaded


EXPORT_WIDE_CSV_SQL = rf"""
SELECT nullif(regexp_replace(label, '^[\s\v]+|[\s\v]+$', '', 'g'), '') AS label,
       {", ".join(f"pca_features[{index + 1}] AS {name}" for index, name in enumerate(SCORE_NAMES))}
FROM reduced_features
"""


def export_wide_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the reduced table to a single CSV file with one column per score, and return the reloaded rows."""
    reduced = read_table(spark, data_dir, "reduced_features")
    exported = wide_csv.write_csv(
        reduced, new_outputs(spark, "export").csv, N_COMPONENTS
    )
    check_row_counts(reduced.count(), csv=exported)
    return exported


EXPORT_CSV_BY_CLASS_SQL = f"""
SELECT nullif(label, '') AS label, count(*) AS n_rows, sum(list_sum([abs(x) FOR x IN v])) AS abs_sum
FROM ({VALID_SCORES_SQL}) GROUP BY 1
"""


def export_csv_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export valid rows as CSV partitioned by class, reload them and return each class's row count and checksum."""
    location = new_outputs(spark, "export").csv
    exported = wide_csv.write_csv_by_class(
        read_valid_scores(spark, data_dir), location, N_COMPONENTS
    )
    checksum = F.sum(vectors.absolute_sum(F.array(*SCORE_NAMES)))
    return exported.groupBy("label").agg(
        F.count("*").alias("n_rows"), checksum.alias("abs_sum")
    )


LOAD_WIDE_CSV_SQL = rf"""
WITH split AS (
    SELECT *, regexp_extract(line_text, '^("([^"\\]|\\.)*"|[^,]*)') AS head,
           string_split(line_text[length(head) + 2:], ',') AS raw_fields,
           [regexp_replace(field, '^"(.*)"$', '\1') FOR field IN raw_fields] AS fields
    FROM export_lines WHERE line_text NOT IN ('', 'label,{",".join(SCORE_NAMES)}')
)
SELECT export_path, line_no,
       len(fields) = {N_COMPONENTS} AND list_bool_and(
           [regexp_full_match(field, '|NaN|-?Infinity|[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') FOR field IN fields]
       ) AS ok,
       CASE WHEN ok THEN nullif(if(head LIKE '"%', regexp_replace(head[2:-2], '\\(["\\])', '\1', 'g'), head), '')
       END AS label,
       CASE WHEN ok THEN [try_cast(field AS FLOAT) FOR field IN fields] END AS pca_features
FROM split
"""


def load_wide_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse previously exported CSV lines into labelled vectors and quarantine malformed lines."""
    lines = read_table(spark, data_dir, "export_lines")
    return load_exports(
        lines, N_COMPONENTS, new_outputs(spark, "import").quarantine("lines")
    )


PREVIEW_ROWS_SQL = """
SELECT path, if(length(path) > 60, left(path, 57) || '...', path) AS path_shown,
       if(length(label) > 60, left(label, 57) || '...', label) AS label_shown, len(pca_features)::INT AS n_scores
FROM reduced_features ORDER BY path LIMIT 5
"""


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic five-row preview of the reduced table."""
    reduced = read_table(spark, data_dir, "reduced_features")
    score_counts = reduced.select(
        "path", "label", F.array_size("pca_features").alias("n_scores")
    )
    return dataset.preview(score_counts, order_by="path").select(
        "path", "path_shown", "label_shown", "n_scores"
    )
