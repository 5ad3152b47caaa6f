"""Read zip archives as DataFrames of members.

A single task only lists an archive's members from its central directory. Decompression is then distributed across
the cluster, so one huge archive gets the same parallelism as many small ones. Members are decompressed in chunks and
never fully buffered, and rows hold at most their compressed bytes.
"""

from __future__ import annotations

import collections
import functools
import hashlib
import io
import lzma
import struct
import zipfile
import zlib
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import BinaryIO

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelfold import runtime, storage
from pixelfold.functions import paths
from pixelfold.sources.folders import open_location
from pixelfold.sources.tree import task_count

# Top-level folders of a dataset archive that contain images.
DATASET_FOLDERS = ("scaled", "originals")

MEMBER_SCHEMA = (
    "archive string, modification_time timestamp, entry_no int, path string, length bigint, status string, "
    "sha256 string, method int, flags int, crc bigint, offset bigint, packed_length bigint, packed binary"
)
# Zip local file header: the signature and, at the end, the lengths of the file name and extra field that follow.
LOCAL_HEADER = struct.Struct("<4s22xHH")
LOCAL_SIGNATURE = b"PK\x03\x04"
ENCRYPTED_FLAG = 0x1
UTF8_NAME_FLAG = 0x800

CHUNK_BYTES = 2**20
FORMAT_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    ValueError,
    NotImplementedError,
)


def find_archives(
    spark: SparkSession, location: str, pattern: str = "*.zip"
) -> DataFrame:
    """Return the path and modification_time of each archive at or under ``location``, regardless of file size."""
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter=pattern
    )
    return reader.load(storage.escape_glob(location)).select(
        "path", F.col("modificationTime").alias("modification_time")
    )


@contextmanager
def _open_archive(location: str, content: bytes | None) -> Iterator[BinaryIO]:
    if content is not None:
        yield io.BytesIO(content)
    else:
        filesystem, path = open_location(location)
        with filesystem.open_input_file(path) as stream:
            # zipfile seeks before the start of a tiny archive, which Arrow files do not allow.
            yield (
                stream
                if stream.size() > io.DEFAULT_BUFFER_SIZE
                else io.BytesIO(stream.read())
            )


def _member_name(entry: zipfile.ZipInfo) -> str:
    """Decode a member name as UTF-8, falling back to CP437. Many tools write UTF-8 names without setting the flag."""
    if entry.flag_bits & UTF8_NAME_FLAG:
        return entry.orig_filename
    try:
        return entry.orig_filename.encode("cp437").decode()
    except UnicodeDecodeError:
        return entry.orig_filename


def _seek_data(stream: BinaryIO, offset: int) -> None:
    stream.seek(offset)
    signature, name_length, extra_length = LOCAL_HEADER.unpack(
        stream.read(LOCAL_HEADER.size)
    )
    if signature != LOCAL_SIGNATURE:
        raise zipfile.BadZipFile("no member starts here")
    stream.seek(offset + LOCAL_HEADER.size + name_length + extra_length)


def _read_compressed_member(stream: BinaryIO, entry: zipfile.ZipInfo) -> dict:
    try:
        _seek_data(stream, entry.header_offset)
    except FORMAT_ERRORS:
        return {"status": "damaged"}
    return {"packed": stream.read(entry.compress_size)}


def _list_members(archives: Iterator[dict]) -> Iterator[dict]:
    for archive in archives:
        archive_metadata = {
            "archive": archive["path"],
            "modification_time": archive["modification_time"],
        }
        with _open_archive(archive["path"], archive.get("content")) as stream:
            try:
                entries = zipfile.ZipFile(stream).infolist()
            except FORMAT_ERRORS:
                yield archive_metadata | {"status": "unreadable"}
                continue
            yield archive_metadata | {"status": "readable"}
            for entry_no, entry in enumerate(entries):
                if entry.orig_filename.endswith("/"):
                    continue
                member = {
                    "entry_no": entry_no,
                    "path": _member_name(entry),
                    "length": entry.file_size,
                    "method": entry.compress_type,
                    "flags": entry.flag_bits,
                    "crc": entry.CRC,
                    "offset": entry.header_offset,
                    "packed_length": entry.compress_size,
                }
                yield archive_metadata | member | (
                    _read_compressed_member(stream, entry)
                    if "content" in archive
                    else {}
                )


def decompress_member(member: dict) -> Iterator[bytes]:
    """Yield a member's decompressed bytes in chunks. Raises one of ``FORMAT_ERRORS`` on a checksum mismatch."""
    if member["flags"] & ENCRYPTED_FLAG or member["offset"] < 0:
        raise zipfile.BadZipFile("the member is encrypted or lies outside its archive")
    entry = zipfile.ZipInfo(member["path"])
    entry.compress_type, entry.CRC = member["method"], member["crc"]
    entry.compress_size, entry.file_size = member["packed_length"], member["length"]
    with _open_archive(member["archive"], member["packed"]) as stream:
        if member["packed"] is None:
            _seek_data(stream, member["offset"])
        reader = zipfile.ZipExtFile(stream, "r", entry)
        while chunk := reader.read(CHUNK_BYTES):
            yield chunk


def verify_member(
    member: dict, consumer: Callable[[Iterator[bytes]], object] | None = None
) -> dict:
    """Decompress a member once, feeding ``consumer`` if given, and mark it ``damaged`` or ``good`` with a ``sha256``."""
    digest, chunk_sizes = hashlib.sha256(), []

    def iter_chunks() -> Iterator[bytes]:
        for chunk in decompress_member(member):
            digest.update(chunk)
            chunk_sizes.append(len(chunk))
            yield chunk

    # Only bzip2 reports corrupt data as an OSError. If errno is set, it is a storage failure and the task should retry.
    format_errors = (
        (*FORMAT_ERRORS, OSError)
        if member["method"] == zipfile.ZIP_BZIP2
        else FORMAT_ERRORS
    )
    try:
        (consumer or collections.deque(maxlen=0).extend)(iter_chunks())
    except format_errors as error:
        if getattr(error, "errno", None):
            raise
        return member | {"status": "damaged", "packed": None}
    return member | {
        "status": "good",
        "sha256": digest.hexdigest(),
        "length": sum(chunk_sizes),
        "packed": None,
    }


def list_members(
    archives: DataFrame, folders: tuple[str, ...] = DATASET_FOLDERS
) -> DataFrame:
    """Return one row per archive, with a null ``entry_no``, and one per file member, without decompressing.

    ``archives`` must have path and modification_time columns, plus content unless the paths point to stored files. An
    archive's ``status`` is ``readable`` or ``unreadable``. A member's is the first match among ``unsafe`` (path
    traversal), ``outside`` (not under ``folders``) and ``damaged``, or null until it is verified.
    """
    members_df = runtime.map_records(archives, _list_members, MEMBER_SCHEMA)
    status = (
        F.when(paths.escapes_root("path"), "unsafe")
        .when(~paths.is_under("path", *folders), "outside")
        .otherwise(F.col("status"))
    )
    return members_df.withColumns(
        {"status": status, "packed": F.when(status.isNull(), F.col("packed"))}
    )


def verify_members(members_df: DataFrame) -> DataFrame:
    """Verify members with a null status in a materialized listing, scaling the task count to the data size."""
    verify_partition = functools.partial(
        map, lambda member: member if member["status"] else verify_member(member)
    )
    return runtime.map_records(
        members_df.repartition(task_count(members_df)),
        verify_partition,
        members_df.schema.toDDL(),
    )
