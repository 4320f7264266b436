"""Map extract files in the binary block format, read as Spark jobs.

A file is a sequence of (4-byte big-endian header length, BlobHeader, Blob).
There are no sync markers, so a file cannot be split at arbitrary bytes.
Reading is two distributed steps:

1. ``block_index``: one task per file walks the block headers (seeking over
   block bodies) and emits one row per block with its offset and sizes.
2. ``read_pbf``: the block rows are spread over tasks by bytes, in runs of
   neighbouring blocks, and each task decodes its blocks with ``mapInArrow``;
   a single large file is decoded by many tasks.

Block checks follow the format: header < 64 KiB, stored block < 32 MiB,
inflated size equal to ``raw_size``, codec raw or zlib, the first block an
``OSMHeader`` and later ones ``OSMData``, required features understood.
"""

from __future__ import annotations

import struct
import zlib
from contextlib import closing

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from placeframe.session import ship_package
from placeframe.sources import protowire as pw
from placeframe.sources.listing import in_runs, list_files

MAX_HEADER = 64 * 1024
MAX_BLOB = 32 * 1024 * 1024
SUPPORTED_FEATURES = {"OsmSchema-V0.6", "DenseNodes"}
KINDS = ("N", "W", "R")
CODECS = {1: "raw", 3: "zlib", 4: "lzma", 5: "bzip2", 6: "lz4", 7: "zstd"}

INDEX_SCHEMA = ("path string, block_no int, offset bigint, header_size int, data_size int, "
                "type string, error string")
ENTITY_SCHEMA = ("path string, block_no int, osm_type string, osm_id bigint, lat double, "
                 "lon double, tags array<struct<key:string,value:string>>, "
                 "node_ids array<bigint>, members array<struct<id:bigint,kind:string,"
                 "role:string>>, dense boolean")
AUDIT_SCHEMA = ("path string, block_no int, offset bigint, type string, codec string, "
                "header_size int, data_size int, raw_size int, reason string")
HEADER_SCHEMA = ("path string, bbox_left double, bbox_right double, bbox_top double, "
                 "bbox_bottom double, required_features array<string>, "
                 "optional_features array<string>, writer string, source string, "
                 "replication_time timestamp, sequence bigint, replication_url string, "
                 "supported boolean")

TAG_TYPE = pa.list_(pa.struct([("key", pa.string()), ("value", pa.string())]))
MEMBER_TYPE = pa.list_(pa.struct([("id", pa.int64()), ("kind", pa.string()),
                                  ("role", pa.string())]))
BODY_ARROW = pa.schema([
    ("osm_type", pa.string()), ("osm_id", pa.int64()), ("lat", pa.float64()),
    ("lon", pa.float64()), ("tags", TAG_TYPE), ("node_ids", pa.list_(pa.int64())),
    ("members", MEMBER_TYPE), ("dense", pa.bool_())])
ENTITY_ARROW = pa.schema([("path", pa.string()), ("block_no", pa.int32()), *BODY_ARROW])


class PbfError(ValueError):
    """A file a loader must reject."""


# ---- framing ---------------------------------------------------------------

def open_input(path: str):
    """Open a file for random-access reading on an executor.

    Local paths (plain or ``file:``) use the OS; any other URI (``hdfs://``,
    ``s3://`` ...) goes through PyArrow's file systems, so the readers work on
    the shared storage a cluster uses.
    """
    if "://" not in path or path.startswith("file:"):
        local = path.removeprefix("file:")
        while local.startswith("//"):
            local = local[1:]
        return open(local, "rb")
    from pyarrow import fs as pafs
    filesystem, inner = pafs.FileSystem.from_uri(path)
    return filesystem.open_input_file(inner)


class HeldFile:
    """Keeps the last file open, so that parts read in file order open it once."""

    def __init__(self):
        self.path = self.file = None

    def read(self, path: str, offset: int, size: int) -> bytes:
        if path != self.path:
            self.close()
            self.file, self.path = open_input(path), path
        self.file.seek(offset)
        return self.file.read(size)

    def close(self) -> None:
        if self.file is not None:
            self.file.close()
            self.path = self.file = None


def walk_blocks(path: str):
    """Yield (block_no, offset, header_size, data_size, type) for every block.

    Raises :class:`PbfError` on a truncated file or an oversized header or block.
    """
    with open_input(path) as f:
        f.seek(0, 2)
        size = f.tell()
        f.seek(0)
        offset, block_no = 0, 0
        while offset < size:
            head = f.read(4)
            if len(head) < 4:
                raise PbfError(f"{path}: truncated block length at {offset}")
            hlen = struct.unpack(">I", head)[0]
            if hlen >= MAX_HEADER:
                raise PbfError(f"{path}: block header of {hlen} bytes at {offset}")
            hbuf = f.read(hlen)
            if len(hbuf) < hlen:
                raise PbfError(f"{path}: truncated block header at {offset}")
            btype, dsize = None, None
            for num, _wt, val in pw.fields(hbuf):
                if num == 1:
                    btype = bytes(val).decode("utf-8", "replace")
                elif num == 3:
                    dsize = val
            if dsize is None:
                raise PbfError(f"{path}: block header without size at {offset}")
            if dsize >= MAX_BLOB:
                raise PbfError(f"{path}: block of {dsize} bytes at {offset}")
            body_end = offset + 4 + hlen + dsize
            if body_end > size:
                raise PbfError(f"{path}: truncated block at {offset}")
            yield block_no, offset, hlen, dsize, btype
            f.seek(body_end)
            offset = body_end
            block_no += 1


def index_rows(path: str, first_only: bool = False, keep_errors: bool = False):
    """Rows of ``INDEX_SCHEMA`` for the blocks of one file, or for its first block only.

    With ``keep_errors`` a framing error ends the file's rows with one that states it.
    """
    block_no, end = 0, 0
    try:
        for block_no, offset, header_size, data_size, kind in walk_blocks(path):
            yield path, block_no, offset, header_size, data_size, kind, None
            if first_only:
                return
            block_no, end = block_no + 1, offset + 4 + header_size + data_size
    except PbfError as error:
        if not keep_errors:
            raise
        yield path, block_no, end, None, None, None, str(error).removeprefix(f"{path}: ")


def read_blob(held: HeldFile, path: str, offset: int, header_size: int,
              data_size: int) -> tuple[str, int, bytes]:
    """(codec, raw_size, inflated bytes) of the block at ``offset``."""
    blob = held.read(path, offset + 4 + header_size, data_size)
    codec, raw_size, data = None, None, None
    for num, _wt, val in pw.fields(blob):
        if num == 2:
            raw_size = val
        elif num in CODECS:
            codec, data = CODECS[num], val
    if codec == "raw":
        out = bytes(data)
    elif codec == "zlib":
        out = zlib.decompress(bytes(data))
    else:
        raise PbfError(f"{path}: unsupported codec {codec} at {offset}")
    if codec == "zlib" and raw_size is not None and len(out) != raw_size:
        raise PbfError(f"{path}: inflated {len(out)} bytes, expected {raw_size}")
    return codec, raw_size if raw_size is not None else len(out), out


# ---- header block ----------------------------------------------------------

def parse_header(buf: bytes) -> dict:
    h = {"bbox": None, "required": [], "optional": [], "writer": None, "source": None,
         "replication_time": None, "sequence": None, "replication_url": None}
    for num, _wt, val in pw.fields(buf):
        if num == 1:
            box = {1: None, 2: None, 3: None, 4: None}
            for n2, _w2, v2 in pw.fields(val):
                box[n2] = pw.zigzag(v2) * 1e-9
            h["bbox"] = (box[1], box[2], box[3], box[4])
        elif num == 4:
            h["required"].append(bytes(val).decode())
        elif num == 5:
            h["optional"].append(bytes(val).decode())
        elif num == 16:
            h["writer"] = bytes(val).decode()
        elif num == 17:
            h["source"] = bytes(val).decode()
        elif num == 32:
            h["replication_time"] = pw.as_int64(val)
        elif num == 33:
            h["sequence"] = pw.as_int64(val)
        elif num == 34:
            h["replication_url"] = bytes(val).decode()
    return h


# ---- data blocks -----------------------------------------------------------

def dense_tag_lists(kv: np.ndarray | None, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(offsets, key ids, value ids) of the tag lists of ``n`` dense nodes.

    The stream holds each node's key/value string ids followed by a 0. When
    every 0 sits at a key position (the usual case) the lists are cut with
    array operations; otherwise (a value referencing string 0, or a stream
    shorter than the node count) the stream is walked pair by pair. A missing
    stream gives empty lists.
    """
    if kv is None or kv.size == 0:
        empty = np.zeros(0, dtype=np.int64)
        return np.zeros(n + 1, dtype=np.int32), empty, empty
    kv = kv.astype(np.int64)
    delim = np.flatnonzero(kv == 0)
    starts = np.concatenate(([0], delim[:-1] + 1))
    lens = delim - starts
    if delim.size == n and delim[-1] == kv.size - 1 and not (lens % 2).any():
        flat = kv[kv != 0]
        offsets = np.concatenate(([0], np.cumsum(lens // 2))).astype(np.int32)
        return offsets, flat[0::2], flat[1::2]
    keys, vals, offsets, pos = [], [], [0], 0
    for _ in range(n):
        while pos < kv.size and kv[pos] != 0:
            keys.append(kv[pos])
            vals.append(kv[pos + 1])
            pos += 2
        pos += 1
        offsets.append(len(keys))
    return (np.asarray(offsets, dtype=np.int32), np.asarray(keys, dtype=np.int64),
            np.asarray(vals, dtype=np.int64))


def dense_batch(strings: pa.Array, ids: np.ndarray, lats: np.ndarray, lons: np.ndarray,
                kv: np.ndarray | None, gran: int, lat_off: int, lon_off: int,
                tagged_only: bool) -> pa.RecordBatch:
    """One dense group as an Arrow batch, built column-wise without a per-node loop."""
    n = ids.size
    if not (n == lats.size == lons.size):
        raise PbfError("dense nodes with unequal id and coordinate counts")
    offsets, keys, vals = dense_tag_lists(kv, n)
    entries = pa.StructArray.from_arrays(
        [strings.take(pa.array(keys)), strings.take(pa.array(vals))], names=["key", "value"])
    tags = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), entries)
    lat = (np.int64(lat_off) + np.int64(gran) * lats).astype(np.float64) * 1e-9
    lon = (np.int64(lon_off) + np.int64(gran) * lons).astype(np.float64) * 1e-9
    batch = pa.RecordBatch.from_arrays(
        [pa.array(["N"] * n, pa.string()), pa.array(ids, pa.int64()), pa.array(lat),
         pa.array(lon), tags.cast(TAG_TYPE), pa.nulls(n, pa.list_(pa.int64())),
         pa.nulls(n, MEMBER_TYPE), pa.array(np.ones(n, dtype=bool))], schema=BODY_ARROW)
    if tagged_only:
        batch = batch.filter(pa.array(np.diff(offsets) > 0))
    return batch


def decode_block(buf: bytes, kinds=KINDS, tagged_only: bool = False) -> list[pa.RecordBatch]:
    """Entities of one PrimitiveBlock as Arrow batches (``BODY_ARROW``).

    Dense node groups, the bulk of real files, are decoded column-wise; plain
    nodes, ways and relations are collected entity by entity.
    """
    strings: list[str] = []
    groups = []
    gran, lat_off, lon_off = 100, 0, 0
    for num, _wt, val in pw.fields(buf):
        if num == 1:
            strings = [bytes(s).decode("utf-8", "replace") for n, _w, s in pw.fields(val)
                       if n == 1]
        elif num == 2:
            groups.append(val)
        elif num == 17:
            gran = val
        elif num == 19:
            lat_off = pw.as_int64(val)
        elif num == 20:
            lon_off = pw.as_int64(val)
    string_array = pa.array(strings, pa.string())
    batches: list[pa.RecordBatch] = []
    cols = {k: [] for k in ("osm_type", "osm_id", "lat", "lon", "node_ids", "members",
                            "dense")}
    # Tags of the entities collected one by one: flat string ids and list offsets,
    # turned into one Arrow list column at the end.
    tag_keys: list[int] = []
    tag_vals: list[int] = []
    tag_offsets = [0]

    def add(t, i, la, lo, keys, vals, nids, mem, dense):
        n = min(len(keys), len(vals))
        if tagged_only and not n:
            return
        cols["osm_type"].append(t)
        cols["osm_id"].append(i)
        cols["lat"].append(la)
        cols["lon"].append(lo)
        tag_keys.extend(keys[:n])
        tag_vals.extend(vals[:n])
        tag_offsets.append(len(tag_keys))
        cols["node_ids"].append(nids)
        cols["members"].append(mem)
        cols["dense"].append(dense)

    def scale(off, raw):
        return float(off + gran * raw) * 1e-9

    for g in groups:
        for num, _wt, val in pw.fields(g):
            if num == 1 and "N" in kinds:
                nid, keys, vals, lat, lon = 0, [], [], 0, 0
                for n2, _w2, v2 in pw.fields(val):
                    if n2 == 1:
                        nid = pw.zigzag(v2)
                    elif n2 == 2:
                        keys = pw.varint_list(v2)
                    elif n2 == 3:
                        vals = pw.varint_list(v2)
                    elif n2 == 8:
                        lat = pw.zigzag(v2)
                    elif n2 == 9:
                        lon = pw.zigzag(v2)
                add("N", nid, scale(lat_off, lat), scale(lon_off, lon), keys, vals, None, None,
                    False)
            elif num == 2 and "N" in kinds:
                ids = lats = lons = np.zeros(0, dtype=np.int64)
                kv = None
                for n2, _w2, v2 in pw.fields(val):
                    if n2 == 1:
                        ids = np.cumsum(pw.packed_sint64(v2))
                    elif n2 == 8:
                        lats = np.cumsum(pw.packed_sint64(v2))
                    elif n2 == 9:
                        lons = np.cumsum(pw.packed_sint64(v2))
                    elif n2 == 10:
                        kv = pw.packed_varints(v2)
                batches.append(dense_batch(string_array, ids, lats, lons, kv, gran, lat_off,
                                           lon_off, tagged_only))
            elif num == 3 and "W" in kinds:
                wid, keys, vals, refs = 0, [], [], []
                for n2, _w2, v2 in pw.fields(val):
                    if n2 == 1:
                        wid = pw.as_int64(v2)
                    elif n2 == 2:
                        keys = pw.varint_list(v2)
                    elif n2 == 3:
                        vals = pw.varint_list(v2)
                    elif n2 == 8:
                        refs = pw.running_sums(v2)
                add("W", wid, None, None, keys, vals, refs, None, None)
            elif num == 4 and "R" in kinds:
                rid, keys, vals, roles, mids, types = 0, [], [], [], [], []
                for n2, _w2, v2 in pw.fields(val):
                    if n2 == 1:
                        rid = pw.as_int64(v2)
                    elif n2 == 2:
                        keys = pw.varint_list(v2)
                    elif n2 == 3:
                        vals = pw.varint_list(v2)
                    elif n2 == 8:
                        roles = pw.varint_list(v2)
                    elif n2 == 9:
                        mids = pw.running_sums(v2)
                    elif n2 == 10:
                        types = pw.varint_list(v2)
                members = [{"id": m, "kind": KINDS[t], "role": strings[r]}
                           for m, t, r in zip(mids, types, roles)]
                add("R", rid, None, None, keys, vals, None, members, None)
    if cols["osm_id"]:
        entries = pa.StructArray.from_arrays(
            [string_array.take(pa.array(tag_keys, pa.int64())),
             string_array.take(pa.array(tag_vals, pa.int64()))], names=["key", "value"])
        tags = pa.ListArray.from_arrays(pa.array(tag_offsets, pa.int32()), entries)
        batches.append(pa.RecordBatch.from_arrays(
            [pa.array(cols["osm_type"], pa.string()), pa.array(cols["osm_id"], pa.int64()),
             pa.array(cols["lat"], pa.float64()), pa.array(cols["lon"], pa.float64()),
             tags.cast(TAG_TYPE), pa.array(cols["node_ids"], pa.list_(pa.int64())),
             pa.array(cols["members"], MEMBER_TYPE), pa.array(cols["dense"], pa.bool_())],
            schema=BODY_ARROW))
    return batches


# ---- Spark jobs ------------------------------------------------------------

def file_list(spark: SparkSession, path: str) -> DataFrame:
    """Paths of the files under ``path`` (a file, folder or glob), without reading them.

    Listing is file-system metadata only (:mod:`placeframe.sources.listing`);
    the paths are spread over the cluster's cores for the per-file tasks that
    follow.
    """
    ship_package(spark)
    found = list_files(spark, path)
    n = max(1, min(len(found), spark.sparkContext.defaultParallelism))
    return (spark.createDataFrame(found, "path string, size bigint").repartition(n)
            .select("path"))


def block_index(spark: SparkSession, path: str, first_only: bool = False,
                keep_errors: bool = False) -> DataFrame:
    """One row per block of every file: offset, sizes, type.

    A broken file fails the job, or with ``keep_errors`` ends in a row that holds the error.
    With ``first_only`` each file is read up to its first block.
    """
    def index(batches):
        import pandas as pd
        for b in batches:
            rows = [row for p in b["path"] for row in index_rows(p, first_only, keep_errors)]
            yield pd.DataFrame(rows, columns=["path", "block_no", "offset", "header_size",
                                              "data_size", "type", "error"])
    files = file_list(spark, path)
    return files.mapInPandas(index, INDEX_SCHEMA)


def read_pbf(spark: SparkSession, path: str, entities=KINDS, tagged_only: bool = False,
             partitions: int | None = None) -> DataFrame:
    """Entities of all files under ``path``: one row per node, way and relation.

    ``entities`` picks the kinds to decode (others are skipped without being
    built); ``tagged_only`` drops untagged entities before they reach the JVM.
    """
    kinds = tuple(entities)
    if not kinds or any(k not in KINDS for k in kinds):
        raise ValueError(f"entities must be a non-empty subset of {KINDS}, not {entities!r}")
    total = sum(size for _, size in list_files(spark, path))
    idx = in_runs(block_index(spark, path), "offset", total, partitions)

    def decode(batches):
        with closing(HeldFile()) as held:
            yield from decode_all(batches, held)

    def decode_all(batches, held):
        for b in batches:
            t = b.to_pydict()
            for p, bn, off, hs, ds, ty in zip(t["path"], t["block_no"], t["offset"],
                                              t["header_size"], t["data_size"], t["type"]):
                if bn == 0:
                    if ty != "OSMHeader":
                        raise PbfError(f"{p}: first block is {ty}, expected OSMHeader")
                    continue
                if ty != "OSMData":
                    raise PbfError(f"{p}: block {bn} is {ty}, expected OSMData")
                _c, _r, raw = read_blob(held, p, off, hs, ds)
                for body in decode_block(raw, kinds, tagged_only):
                    m = body.num_rows
                    if m:
                        yield pa.RecordBatch.from_arrays(
                            [pa.array([p] * m, pa.string()), pa.array([bn] * m, pa.int32()),
                             *body.columns], schema=ENTITY_ARROW)

    return idx.mapInArrow(decode, ENTITY_SCHEMA)


def read_headers(spark: SparkSession, path: str) -> DataFrame:
    """One row per file from its header block, with whether a loader accepts it."""
    idx = block_index(spark, path, first_only=True)

    def decode(batches):
        import pandas as pd
        for b in batches:
            rows = []
            for r in b.itertuples(index=False):
                with closing(HeldFile()) as held:
                    _c, _s, raw = read_blob(held, r.path, r.offset, r.header_size, r.data_size)
                h = parse_header(raw)
                bb = h["bbox"] or (None, None, None, None)
                ts = (pd.Timestamp(h["replication_time"], unit="s", tz="UTC")
                      if h["replication_time"] is not None else None)
                rows.append((r.path, *bb, h["required"], h["optional"], h["writer"], h["source"],
                             ts, h["sequence"], h["replication_url"],
                             all(f in SUPPORTED_FEATURES for f in h["required"])))
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in HEADER_SCHEMA.split(", ")])
    return idx.mapInPandas(decode, HEADER_SCHEMA)


def audit_blocks(spark: SparkSession, path: str) -> DataFrame:
    """One row per block with type, codec, sizes and the reason a loader would reject
    it (NULL when fine). A file whose framing breaks off (truncated, or a header or
    block above the format's limits) ends in a row with the reason and no sizes."""
    idx = block_index(spark, path, keep_errors=True)

    def audit(batches):
        import pandas as pd
        for b in batches:
            rows = []
            for r in b.itertuples(index=False):
                reason, codec, raw_size = None, None, None
                if isinstance(r.error, str):
                    rows.append((r.path, r.block_no, r.offset, None, None, None, None, None, r.error))
                    continue
                with open_input(r.path) as f:
                    f.seek(r.offset + 4 + int(r.header_size))
                    blob = f.read(int(r.data_size))
                for num, _wt, val in pw.fields(blob):
                    if num == 2:
                        raw_size = val
                    elif num in CODECS:
                        codec = CODECS[num]
                        if codec == "zlib":
                            try:
                                out = zlib.decompress(bytes(val))
                                if raw_size is not None and len(out) != raw_size:
                                    reason = "inflated size differs from raw_size"
                                payload = out
                            except zlib.error:
                                reason = "corrupt zlib data"
                                payload = None
                        elif codec == "raw":
                            payload = bytes(val)
                        else:
                            payload = None
                if codec not in ("raw", "zlib"):
                    reason = reason or f"unsupported codec {codec}"
                if r.block_no == 0 and r.type != "OSMHeader":
                    reason = reason or "first block is not OSMHeader"
                if r.block_no > 0 and r.type != "OSMData":
                    reason = reason or "block is not OSMData"
                if reason is None and r.type == "OSMHeader" and payload is not None:
                    req = parse_header(payload)["required"]
                    bad = [x for x in req if x not in SUPPORTED_FEATURES]
                    if bad:
                        reason = "unsupported required features: " + ",".join(bad)
                rows.append((r.path, r.block_no, r.offset, r.type, codec, r.header_size,
                             r.data_size, raw_size, reason))
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in AUDIT_SCHEMA.split(", ")])
    return idx.mapInPandas(audit, AUDIT_SCHEMA)
