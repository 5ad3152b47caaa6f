"""Extract incoming archives into the dataset directory tree."""

from __future__ import annotations

import errno
import functools
from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pixelfold import runtime
from pixelfold.functions import paths
from pixelfold.plans.outputs import Outputs
from pixelfold.reports import log_info
from pixelfold.sources.archives import (
    DATASET_FOLDERS,
    list_members,
    verify_member,
    verify_members,
)
from pixelfold.sources.folders import Folder, writing_to
from pixelfold.sources.keyed_table import KeyedTable
from pixelfold.sources.tables import (
    Store,
    observe_row_count,
    materialize,
    scratch_tables,
    write_parquet,
)
from pixelfold.sources.tree import task_count

# Members are deduplicated by location, keeping the one that sorts highest on these columns.
PRECEDENCE = ["modification_time", "archive", "entry_no"]
MANIFEST_SCHEMA = (
    "path string, archive string, length bigint, sha256 string, modification_time timestamp, entry_no int, "
    "location string"
)
REJECTS_SCHEMA = "archive string, entry_no int, path string, reason string"
WHOLE_ARCHIVE = -1
# File system errors for a path that is too long or conflicts with a file or folder not tracked in any manifest.
NAME_ERRORS = (errno.ENAMETOOLONG, errno.ENOTDIR, errno.EISDIR, errno.EEXIST)


@dataclass(frozen=True)
class Staging:
    """The saved manifest and the number of staged files."""

    manifest: DataFrame
    n_files: int


def audit_archives(
    archives_df: DataFrame, folders: tuple[str, ...] = DATASET_FOLDERS
) -> DataFrame:
    """Report whether each archive is readable and how many members staging would accept or reject.

    No files are extracted.
    """
    status = F.col("status")
    is_readable = F.bool_and(status != "unreadable")
    totals = (
        {"n_files": F.count("entry_no")}
        | {
            f"n_{name}": F.count_if(status == name)
            for name in ("unsafe", "outside", "damaged", "good")
        }
        | {"good_bytes": F.sum(F.when(status == "good", F.col("length")).otherwise(0))}
    )
    agg_columns = (
        F.when(is_readable, total).alias(name) for name, total in totals.items()
    )
    with scratch_tables(archives_df.sparkSession, "members") as store:
        members_df = verify_members(store(list_members(archives_df, folders)))
        return materialize(
            members_df.groupBy("archive").agg(
                is_readable.alias("readable"), *agg_columns
            ),
            "audit",
        )


def _explode_ancestor_folders() -> Column:
    """Explode ``location`` into one row per ancestor folder."""
    folders = paths.ancestor_folders(paths.parent_folder("location"))
    return F.explode(
        F.transform(folders, lambda folder: F.rtrim(folder, F.lit("/")))
    ).alias("folder")


def _ancestor_folders(files_df: DataFrame) -> DataFrame:
    parent_folders_df = files_df.select(
        paths.parent_folder("location").alias("location")
    ).distinct()
    return parent_folders_df.select(_explode_ancestor_folders()).toDF("location")


def _reject_members(
    members_df: DataFrame, locations_df: DataFrame, reason: str
) -> DataFrame:
    """Set ``status`` to ``reason`` for members at the given locations, unless they already have a status."""
    rejected_df = (
        locations_df.select("location").distinct().withColumn("reason", F.lit(reason))
    )
    return (
        members_df.join(rejected_df, "location", "left")
        .withColumn("status", F.coalesce("status", "reason"))
        .drop("reason")
    )


def _resolve_path_conflicts(members_df: DataFrame, store: Store) -> DataFrame:
    """Reject files whose location is an ancestor folder of a valid member.

    Only members nested under a conflicting location are decompressed here.
    """
    candidates_df = members_df.where(F.col("status").isNull())
    conflicts_df = store(
        _ancestor_folders(candidates_df)
        .join(candidates_df, "location", "left_semi")
        .toDF("folder")
    )
    if conflicts_df.isEmpty():
        return members_df
    nested_df = verify_members(
        store(
            candidates_df.select("*", _explode_ancestor_folders()).join(
                conflicts_df, "folder", "left_semi"
            )
        )
    )
    required_folders_df = nested_df.where(F.col("status") == "good").select(
        F.col("folder").alias("location")
    )
    return _reject_members(members_df, store(required_folders_df), "needed_as_folder")


def _reconcile_with_manifest(
    members_df: DataFrame, manifest: KeyedTable, store: Store
) -> DataFrame:
    """Flag members that conflict with or are superseded by files in the manifest.

    Only a higher-precedence member overwrites a staged file. Existing files and folders are never deleted to resolve
    a path conflict.
    """
    manifest_df = manifest.read()
    incoming_df = store(members_df.where(F.col("status").isNull()).select("location"))
    existing_paths_df = manifest_df.select(F.col("location").alias("folder"))
    parent_conflicts_df = incoming_df.select(
        "location", _explode_ancestor_folders()
    ).join(existing_paths_df, "folder")
    members_df = _reject_members(
        members_df,
        store(
            _ancestor_folders(manifest_df).join(incoming_df, "location", "left_semi")
        ),
        "needed_as_folder",
    )
    members_df = _reject_members(members_df, store(parent_conflicts_df), "under_a_file")
    matched_df = manifest.look_up(incoming_df).select(
        F.col("location").alias("held"), F.struct(*PRECEDENCE).alias("held_by")
    )
    members_df = members_df.join(matched_df, F.col("location") == F.col("held"), "left")
    return members_df.withColumn(
        "outranked", F.struct(*PRECEDENCE) <= F.col("held_by")
    ).drop("held", "held_by")


def _write_members(
    open_folder: Callable[[], Folder], members: Iterator[dict]
) -> Iterator[dict]:
    """Verify all candidate members, writing the first valid one per location as it is verified.

    ``members`` must be sorted by location, then by descending precedence.
    """
    folder, written_location = open_folder(), None
    for member in members:
        location = member["location"]
        if member["status"]:
            yield member | {"packed": None}
        elif location == written_location or member.get("outranked"):
            if (verified := verify_member(member))["status"] != "good":
                yield verified
        else:
            try:
                result = verify_member(
                    member,
                    functools.partial(
                        folder.write, location, modified_micros=member["micros"]
                    ),
                )
            except OSError as error:
                if error.errno not in NAME_ERRORS:
                    raise
                result = member | {"status": "bad_name", "packed": None}
            written_location = location if result["status"] == "good" else None
            yield result


def unpack(
    archives_df: DataFrame,
    destination: str,
    folders: tuple[str, ...],
    store: Store,
    manifest: KeyedTable | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Write the deduplicated members as files. Return their manifest rows and the rejected members with reasons.

    Members are shuffled once by location, with the partition count derived from their uncompressed size. Both results
    read from a table materialised by ``store``, so evaluating them does not rewrite any files. ``manifest`` lists
    previously staged files.
    """
    status = F.col("status")
    listing_df = list_members(archives_df, folders).where(
        status.isNull() | ~status.isin("readable", "outside")
    )
    derived_columns = {
        "status": F.coalesce(
            status, F.when(~paths.has_valid_segments("path"), "bad_name")
        ),
        "location": paths.normalize_path("path"),
        "micros": F.unix_micros("modification_time"),
    }
    members_df = store(listing_df.withColumns(derived_columns))
    n_partitions = task_count(members_df)
    members_df = _resolve_path_conflicts(members_df, store)
    if manifest and manifest.version:
        members_df = _reconcile_with_manifest(members_df, manifest, store)
    sorted_df = members_df.repartition(n_partitions, "location").sortWithinPartitions(
        "location", *map(F.desc, PRECEDENCE)
    )
    with writing_to(archives_df.sparkSession, destination) as open_folder:
        write_partition = functools.partial(_write_members, open_folder)
        results_df = store(
            runtime.map_records(
                sorted_df, write_partition, f"{MANIFEST_SCHEMA}, status string"
            )
        )
    entry_no = F.coalesce("entry_no", F.lit(WHOLE_ARCHIVE)).alias("entry_no")
    rejected_df = results_df.where(status != "good").select(
        "archive", entry_no, "path", status.alias("reason")
    )
    return results_df.where(status == "good").drop("status"), rejected_df


def stage_archives(
    archives_df: DataFrame,
    destination: str,
    outputs: Outputs,
    folders: tuple[str, ...] = DATASET_FOLDERS,
) -> Staging:
    """Extract the archive members under ``folders`` to ``destination``, and write manifest and quarantine tables.

    A member's location is its path with empty and ``.`` segments removed. Duplicate locations are resolved by latest
    archive, then greatest archive path, then last entry, and folders take precedence over files. Each location is
    written once, so staging is idempotent and independent of archive order and partitioning.
    """
    with scratch_tables(archives_df.sparkSession, "staging") as store:
        staged_df, rejected_df = unpack(archives_df, destination, folders, store)
        write_parquet(rejected_df, outputs.quarantine("archives"))
        staged_df, observation = observe_row_count(staged_df)
        manifest_df = write_parquet(staged_df, outputs.manifest)
    log_info(f"staged {observation.get['n_rows']:,} files under {destination}")
    return Staging(manifest_df, observation.get["n_rows"])
