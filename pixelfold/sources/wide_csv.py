"""The wide CSV format: a label and one column per score, ``label,f_0,f_1,...``."""

from __future__ import annotations

import string
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from pixelfold import runtime, storage
from pixelfold.sources.concatenation import concatenate

CSV_OPTIONS = {
    "escape": "\\",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
SINGLE_FILE_NAME = "part-00000.csv"
SUCCESS_MARKER_KEY = "mapreduce.fileoutputcommitter.marksuccessfuljobs"

# Field patterns for a well-formed line. Spark's parser is more lenient and accepts "1f" or "0x1p3" as numbers.
LABEL_PATTERN = r'(?:"[^"\\]*+(?:\\.[^"\\]*+)*+"|(?!")[^,]*+)'
NUMBER_PATTERN = (
    r"(?:[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+|NaN|-?+Infinity)?"
)

# Folder names are limited to 255 bytes, and Spark's escaping can triple a label's length.
MAX_PARTITION_LABEL_LENGTH = 80
NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"


def score_column_names(n_scores: int, prefix: str = "f_") -> list[str]:
    return [f"{prefix}{index}" for index in range(n_scores)]


def wide_schema(n_scores: int) -> str:
    return ", ".join(
        ["label string", *(f"{name} float" for name in score_column_names(n_scores))]
    )


def to_wide(
    df: DataFrame,
    vector: str,
    n_scores: int,
    keep: Sequence[str] = ("label",),
    prefix: str = "f_",
) -> DataFrame:
    """Expand the first ``n_scores`` elements of a vector into columns. Missing elements become null."""
    names = score_column_names(n_scores, prefix)
    score_exprs = (
        f"get(`{vector}`, {index}) AS `{name}`" for index, name in enumerate(names)
    )
    return df.selectExpr(*(f"`{name}`" for name in keep), *score_exprs)


def read_csv(
    spark: SparkSession, location: str, n_scores: int, multi_line: bool = False
) -> DataFrame:
    """Read a wide CSV export. ``multi_line`` allows line breaks in labels but requires a shuffle."""
    reader = spark.read.option("recursiveFileLookup", True)
    schema = wide_schema(n_scores)
    if not multi_line:
        return reader.options(**CSV_OPTIONS, header=True, mode="FAILFAST").csv(
            storage.escape_glob(location), schema
        )
    # Avoid the CSV reader's multiLine option: it reads each file in a single task, regardless of size.
    records_df = _assemble_multiline_records(
        reader.text(storage.escape_glob(location), lineSep="\n")
    )
    # ``from_csv`` treats U+FFFF as a line ending, so replace the label with a placeholder and parse it separately.
    masked_record = F.regexp_replace("record", rf"(?s)\A{LABEL_PATTERN}", "label")
    row = F.from_csv(masked_record, schema, CSV_OPTIONS | {"mode": "FAILFAST"})
    parsed_df = records_df.select(
        _parse_label("record").alias("label"), row.alias("row")
    )
    return parsed_df.select(
        "label", *(f"row.{name}" for name in score_column_names(n_scores))
    )


def _parse_label(text: str) -> Column:
    first_field = F.regexp_extract(text, rf"(?s)\A{LABEL_PATTERN}", 0)
    unquoted = F.regexp_replace(
        F.substr(first_field, F.lit(2), F.length(first_field) - 2), r'\\(["\\])', "$1"
    )
    return F.nullif(
        F.when(first_field.startswith('"'), unquoted).otherwise(first_field), F.lit("")
    )


def _assemble_multiline_records(text_df: DataFrame) -> DataFrame:
    """Assemble text lines into one ``record`` per CSV row, skipping headers.

    A record continues onto the next line while the file's running count of unescaped quotes is odd.
    """
    lines_df = text_df.select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("place"),
        F.col("value").alias("line"),
        (
            F.regexp_count(F.regexp_replace("value", r'\\[\\"]', ""), F.lit('"')) % 2
        ).alias("quotes"),
    )
    file_window = Window.partitionBy("file").orderBy("split")
    split_window = Window.partitionBy("file", "split").orderBy("place")
    splits_df = lines_df.groupBy("file", "split").agg(F.sum("quotes").alias("quotes"))
    splits_df = splits_df.select(
        "file",
        "split",
        (F.sum("quotes").over(file_window) - F.col("quotes")).alias("earlier"),
    )
    quotes_before = (
        F.col("earlier") + F.sum("quotes").over(split_window) - F.col("quotes")
    )
    is_header = (F.col("split") == 0) & (F.row_number().over(split_window) == 1)
    annotated_df = lines_df.join(F.broadcast(splits_df), ["file", "split"]).withColumns(
        {"before": quotes_before, "is_header": is_header}
    )
    body_df = annotated_df.where(~F.col("is_header"))
    is_complete = (F.col("quotes") == 0) & (F.col("before") % 2 == 0)
    grouped_fragments = body_df.where(~is_complete).groupBy(
        "file", F.floor(F.col("before") / 2)
    )
    assembled_record = F.array_join(
        F.sort_array(F.collect_list(F.struct("split", "place", "line")))["line"], "\n"
    )
    single_line_df = body_df.where(is_complete).select(F.col("line").alias("record"))
    return single_line_df.union(
        grouped_fragments.agg(assembled_record.alias("record")).select("record")
    )


def _export(
    wide: DataFrame,
    location: str,
    n_scores: int,
    write_fn: Callable[[DataFrame, str], None],
) -> DataFrame:
    observation = Observation()
    write_fn(
        wide.observe(
            observation,
            F.count_if(F.col("label").rlike("[\r\n]")).alias("n_multi_line"),
        ),
        location,
    )
    return read_csv(
        wide.sparkSession,
        location,
        n_scores,
        multi_line=observation.get["n_multi_line"] > 0,
    )


def _write_many_files(
    wide: DataFrame, location: str, folders: Sequence[str] = ()
) -> None:
    writer = wide.write.mode("overwrite").options(
        **CSV_OPTIONS, header=True, lineSep="\n", partitionOverwriteMode="static"
    )
    writer.partitionBy(*folders).csv(location)


def _write_one_file(wide: DataFrame, location: str) -> None:
    lines_df = wide.select(F.to_csv(F.struct("*"), CSV_OPTIONS).alias("line"))
    is_mounted = storage.qualify(wide.sparkSession, location).startswith("file:")
    (_write_side_by_side if is_mounted else _write_sequentially)(
        lines_df, ",".join(wide.columns), location
    )


def _write_side_by_side(lines: DataFrame, header: str, location: str) -> None:
    """Write temporary part files, then copy them in parallel to their offsets in a single output file."""
    spark = lines.sparkSession
    with runtime.temporary_folder(spark, "lines") as temp_dir:
        header_path = storage.join(temp_dir, "header")
        parts_dir = storage.join(temp_dir, "parts")
        storage.write_bytes(spark, header_path, f"{header}\n".encode())
        lines.write.text(parts_dir, compression="none", lineSep="\n")
        source_paths = [
            header_path,
            *(
                storage.join(parts_dir, name)
                for name in storage.list_names(spark, parts_dir)
            ),
        ]
        # Clear the output folder by overwriting it with an empty partitioned table, which writes no files.
        empty_writer = (
            spark.range(0)
            .selectExpr("id", "'' AS line")
            .write.mode("overwrite")
            .partitionBy("id")
        )
        empty_writer.option("partitionOverwriteMode", "static").option(
            SUCCESS_MARKER_KEY, False
        ).text(location)
        concatenate(spark, source_paths, location, SINGLE_FILE_NAME)
    storage.write_bytes(spark, storage.join(location, "_SUCCESS"), b"")


def _write_sequentially(lines: DataFrame, header: str, location: str) -> None:
    """Format lines in parallel and write them from a single task, for storage that allows only one writer per file."""
    spark = lines.sparkSession
    # The header is prepended to the first row. Add a null row so it is written even when the input is empty.
    padded_df = lines.union(spark.range(1, numPartitions=1).select(F.lit(None)))
    header_col = F.when(F.monotonically_increasing_id() == 0, header)
    text_df = padded_df.repartition(1).select(
        F.concat_ws("\n", header_col, "line").alias("text")
    )
    writer = (
        text_df.where(F.col("text") != "")
        .write.mode("overwrite")
        .option("maxRecordsPerFile", 0)
    )
    writer.text(location, compression="none", lineSep="\n")
    (part_name,) = storage.list_names(spark, location)
    storage.rename(
        spark,
        storage.join(location, part_name),
        storage.join(location, SINGLE_FILE_NAME),
    )


def write_csv(
    reduced_df: DataFrame, location: str, n_scores: int, single_file: bool = True
) -> DataFrame:
    """Overwrite a folder with label and pca_features in wide CSV format, and read the result back.

    Labels are trimmed, and blank labels become null. Pass ``single_file=False`` for a table too large for one
    file.
    """
    label = F.nullif(F.btrim("label", F.lit(string.whitespace)), F.lit(""))
    wide_df = to_wide(reduced_df.withColumn("label", label), "pca_features", n_scores)
    return _export(
        wide_df,
        location,
        n_scores,
        _write_one_file if single_file else _write_many_files,
    )


def _to_partition_value(label: Column) -> Column:
    """Return the label, or its prefix plus a hash if it is not a valid partition folder name."""
    is_invalid = (
        (F.octet_length(label) > MAX_PARTITION_LABEL_LENGTH)
        | label.contains("\0")
        | (label == NULL_PARTITION_VALUE)
    )
    prefix = F.translate(label.substr(1, 32), "\0", "_")
    return F.when(is_invalid, F.concat_ws("-", prefix, F.sha2(label, 256))).otherwise(
        label
    )


def write_csv_by_class(
    reduced_df: DataFrame, location: str, n_scores: int
) -> DataFrame:
    """Overwrite a folder with wide CSV files partitioned as ``class=<label>``, and read the result back.

    The exact label is also stored in the files, so folder name restrictions do not affect it. Rebalancing writes
    one file per small class and splits a large class across multiple tasks.
    """
    label = F.nullif("label", F.lit(""))
    df = reduced_df.select(
        label.alias("label"), _to_partition_value(label).alias("class"), "pca_features"
    )
    wide_df = to_wide(
        df.hint("rebalance", "class"), "pca_features", n_scores, keep=("label", "class")
    )
    return _export(
        wide_df, location, n_scores, partial(_write_many_files, folders=["class"])
    )


def parse_lines(lines: DataFrame, n_scores: int, text: str = "line_text") -> DataFrame:
    """Parse exported CSV lines, adding ``ok``, ``label`` and ``pca_features`` and skipping headers and empty lines.

    ``ok`` is true if a line has a label and ``n_scores`` fields that are each empty or numeric. Malformed lines get
    a null ``label`` and ``pca_features``.
    """
    names = score_column_names(n_scores)
    line_pattern = rf'(?s)\A{LABEL_PATTERN}(?:,(?:"{NUMBER_PATTERN}"|{NUMBER_PATTERN})){{{n_scores}}}\z'
    label = _parse_label(text)
    scores = F.split(
        F.replace(F.substring_index(text, ",", -n_scores), F.lit('"')), ","
    ).try_cast("array<float>")
    return (
        lines.where(~F.col(text).isin("", ",".join(["label", *names])))
        .withColumn("ok", F.col(text).rlike(line_pattern))
        .withColumns(
            {
                "label": F.when(F.col("ok"), label),
                "pca_features": F.when(F.col("ok"), scores),
            }
        )
    )
