"""Uncompressed tar bundles of place documents, read as Spark jobs.

Tar is read header to header, so archives are indexed first: one task per
archive walks the member headers (seeking over contents) and emits one row per
member with its kind, data offset and size. Content reads are then spread over
tasks by bytes, in runs of neighbouring members, so one large archive is read by
many tasks and each opens it once per run.
"""

from __future__ import annotations

import tarfile
from contextlib import closing

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placeframe.sources.listing import in_runs, list_files
from placeframe.sources.pbf import HeldFile, file_list, open_input

DOCUMENT_SUFFIX = "geojson"
# Largest chunk a Python worker hands to Spark at once, so an archive with
# millions of members, or many large documents, never builds up in one batch.
CHUNK_ROWS = 10_000
CHUNK_BYTES = 32 * 1024 * 1024
INDEX_SCHEMA = "path string, member string, kind string, data_offset bigint, size bigint"
CONTENT_SCHEMA = "path string, member string, content binary"


def _kind(info: tarfile.TarInfo) -> str:
    if info.isreg():
        return "file"
    if info.isdir():
        return "dir"
    if info.issym() or info.islnk():
        return "symlink"
    return "other"


def _chunks(rows, columns):
    """Group an iterator of (row, byte size) into bounded pandas frames."""
    out, nbytes = [], 0
    for row, size in rows:
        out.append(row)
        nbytes += size
        if len(out) >= CHUNK_ROWS or nbytes >= CHUNK_BYTES:
            yield pd.DataFrame(out, columns=columns)
            out, nbytes = [], 0
    if out:
        yield pd.DataFrame(out, columns=columns)


def member_index(spark: SparkSession, path: str) -> DataFrame:
    """One row per member of every archive under ``path``; a truncated archive fails."""
    def rows(paths):
        for p in paths:
            with open_input(p) as fh:
                with tarfile.open(fileobj=fh, mode="r:") as tf:
                    for info in tf:
                        tf.members.clear()  # else the headers of all members stay in memory
                        yield (p, info.name, _kind(info), info.offset_data, info.size), 64

    def index(batches):
        for b in batches:
            yield from _chunks(rows(b["path"]),
                               ["path", "member", "kind", "data_offset", "size"])
    return file_list(spark, path).mapInPandas(index, INDEX_SCHEMA)


def read_members(index: DataFrame, partitions: int | None = None,
                 total_bytes: int = 0) -> DataFrame:
    """Content bytes of the indexed members, spread over tasks by the archives' ``total_bytes``."""
    def rows(b, held):
        for r in b.itertuples(index=False):
            data = held.read(r.path, r.data_offset, r.size)
            yield (r.path, r.member, data), len(data)

    def read(batches):
        with closing(HeldFile()) as held:
            for b in batches:
                yield from _chunks(rows(b, held), ["path", "member", "content"])
    return in_runs(index, "data_offset", total_bytes, partitions).mapInPandas(read, CONTENT_SCHEMA)


def read_tar_documents(spark: SparkSession, path: str) -> DataFrame:
    """Regular, non-empty members whose name ends in ``geojson`` (case-sensitive)."""
    idx = member_index(spark, path)
    docs = idx.where((F.col("kind") == "file") & F.col("member").endswith(DOCUMENT_SUFFIX)
                     & (F.col("size") > 0))
    return read_members(docs, total_bytes=sum(size for _, size in list_files(spark, path)))
