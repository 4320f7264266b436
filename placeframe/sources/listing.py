"""Listing input files by metadata only.

Paths are files, folders (searched recursively) or globs whose wildcards
(``*``, ``?``, ``[...]``) stay inside one path component. PyArrow's file
systems list a whole folder tree in one call, for local disks, HDFS and object
stores alike; schemes PyArrow does not know fall back to Hadoop's file system
API. Hidden names (``_*``, ``.*``) and checksum files are skipped, as Spark's
own readers do.
"""

from __future__ import annotations

from fnmatch import fnmatchcase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WILDCARDS = set("*?[")
TASK_BYTES = 128 * 1024 * 1024
RUNS_PER_TASK = 4  # more runs spread more evenly, fewer open files less often


def _hidden(name: str) -> bool:
    return name.startswith(("_", ".")) or name.endswith(".crc")


def _split(path: str) -> tuple[str, list[str]]:
    """(the part before the first wildcard component, the components from there on)."""
    parts = path.split("/")
    for i, part in enumerate(parts):
        if WILDCARDS & set(part):
            return "/".join(parts[:i]) or "/", parts[i:]
    return path, []


def _arrow_list(path: str) -> list[tuple[str, int]]:
    from pyarrow import fs as pafs

    local = path.startswith("file:") or "://" not in path
    if path.startswith("file:"):
        path = "/" + path[len("file:"):].lstrip("/")
    base, pattern = _split(path.rstrip("/") if len(path) > 1 else path)
    filesystem, inner = (pafs.LocalFileSystem(), base) if local else pafs.FileSystem.from_uri(base)
    prefix = "file:" if local else base[: len(base) - len(inner)] if base.endswith(inner) else ""
    top = filesystem.get_file_info(inner)
    if top.type == pafs.FileType.File:
        return [] if pattern or _hidden(top.base_name) else [(prefix + top.path, top.size)]
    if top.type != pafs.FileType.Directory:
        return []
    found = []
    for info in filesystem.get_file_info(pafs.FileSelector(inner, recursive=True)):
        if info.type != pafs.FileType.File:
            continue
        rel = info.path[len(inner):].lstrip("/").split("/")
        if any(_hidden(part) for part in rel):
            continue
        if pattern and (len(rel) < len(pattern)
                        or not all(fnmatchcase(r, p) for r, p in zip(rel, pattern))):
            continue
        found.append((prefix + info.path, info.size))
    return found


def _hadoop_list(spark: SparkSession, path: str) -> list[tuple[str, int]]:
    sc = spark.sparkContext
    hpath = sc._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(sc._jsc.hadoopConfiguration())
    found, stack = [], list(fs.globStatus(hpath) or [])
    while stack:
        st = stack.pop()
        if _hidden(st.getPath().getName()):
            continue
        if st.isDirectory():
            stack.extend(fs.listStatus(st.getPath()))
        else:
            found.append((st.getPath().toString(), int(st.getLen())))
    return found


def list_files(spark: SparkSession, path: str) -> list[tuple[str, int]]:
    """Sorted (path, size) of the files under ``path``; an empty match is an error."""
    try:
        found = _arrow_list(path)
    except (ImportError, OSError, ValueError, NotImplementedError):
        found = _hadoop_list(spark, path)
    if not found:
        raise FileNotFoundError(f"no input files under {path}")
    return sorted(found)


def in_runs(index: DataFrame, offset: str, total_bytes: int, partitions: int | None = None) -> DataFrame:
    """Rows of an index of file parts (``path`` and ``offset``), spread for reading.

    There is a task for about ``TASK_BYTES`` of the files, and at least one for each core. Each
    gets runs of neighbouring parts in file order, so it opens a file once per run.
    """
    tasks = partitions or max(index.sparkSession.sparkContext.defaultParallelism,
                              -(-total_bytes // TASK_BYTES))
    run_bytes = max(1, total_bytes // (RUNS_PER_TASK * tasks))
    return (index.repartition(tasks, "path", F.floor(F.col(offset) / run_bytes))
            .sortWithinPartitions("path", offset))
