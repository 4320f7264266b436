import os
import struct
import tempfile
import zlib

import numpy as np
import pytest

from placeframe.sources import pbf as PBF
from placeframe.sources.listing import in_runs
from placeframe.sources import protowire as pw


# Hand-assembled protobuf pieces, written independently of the reader.
def vi(v):
    v &= (1 << 64) - 1
    out = b""
    while v >= 0x80:
        out += bytes([(v & 0x7F) | 0x80])
        v >>= 7
    return out + bytes([v])


def zz(v):
    return (v << 1) ^ (v >> 63)


def fv(n, v):
    return vi(n << 3) + vi(v)


def fb(n, b):
    return vi((n << 3) | 2) + vi(len(b)) + b


def packed(n, vals):
    return fb(n, b"".join(vi(x) for x in vals))


def frame(kind, payload, compress):
    blob = (fv(2, len(payload)) + fb(3, zlib.compress(payload))) if compress else fb(1, payload)
    head = fb(1, kind.encode()) + fv(3, len(blob))
    return struct.pack(">I", len(head)) + head + blob


def sample_file(folder, name="a.osm.pbf", required=("OsmSchema-V0.6", "DenseNodes")):
    header = b"".join(fb(4, r.encode()) for r in required) + fb(16, b"hand")
    strings = fb(1, b"".join(fb(1, s) for s in [b"", b"name", b"X", b"shop", b"gift", b"outer"]))
    plain = fb(1, fv(1, zz(-7)) + packed(2, [1]) + packed(3, [2]) + fv(8, zz(500)) + fv(9, zz(-3)))
    dense = fb(2, packed(1, [zz(10), zz(1), zz(-12)]) + packed(8, [zz(5), zz(-1), zz(2)])
               + packed(9, [zz(1), zz(1), zz(1)]) + packed(10, [3, 4, 1, 2, 0, 0, 1, 2, 0]))
    block1 = strings + fb(2, plain + dense) + fv(17, 1000) + fv(19, 7) + fv(20, 0)
    way = fb(3, fv(1, (-5) & ((1 << 64) - 1)) + packed(8, [zz(10), zz(1), zz(-1)]))
    rel = fb(4, fv(1, 9) + packed(8, [5, 0]) + packed(9, [zz(10), zz(-20)]) + packed(10, [0, 1]))
    block2 = strings + fb(2, way) + fb(2, rel)
    dense_untagged = fb(2, packed(1, [zz(100)]) + packed(8, [zz(1)]) + packed(9, [zz(2)]))
    block3 = fb(1, fb(1, b"")) + fb(2, dense_untagged)
    data = (frame("OSMHeader", header, False) + frame("OSMData", block1, True)
            + frame("OSMData", block2, False) + frame("OSMData", block3, True))
    path = os.path.join(folder, name)
    with open(path, "wb") as fh:
        fh.write(data)
    return path, data


def test_packed_varints():
    buf = b"".join(vi(x) for x in [0, 1, 127, 128, 300, 2 ** 40])
    assert pw.packed_varints(buf).tolist() == [0, 1, 127, 128, 300, 2 ** 40]
    assert pw.packed_sint64(b"".join(vi(zz(x)) for x in [0, -1, 1, -300])).tolist() == [
        0, -1, 1, -300]


def test_short_packed_fields_read_as_long_ones():
    values = [0, 1, 127, 128, 300, 2**31, 2**62, 5]
    packed = b"".join(vi(v) for v in values)
    assert pw.varint_list(packed) == pw.packed_varints(packed).tolist() == values
    ids = [12, 7, 7_000_000_000, -3]
    steps = b"".join(vi(zz(b - a)) for a, b in zip([0, *ids], ids))
    assert pw.running_sums(steps) == np.cumsum(pw.packed_sint64(steps)).tolist() == ids
    assert pw.varint_list(b"") == []
    with pytest.raises(ValueError, match="truncated"):
        pw.varint_list(b"\x05\x80")


def test_read_entities(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    sample_file(folder)
    rows = PBF.read_pbf(spark, folder, partitions=3).collect()
    by = {(r.osm_type, r.osm_id): r for r in rows}
    n = by[("N", -7)]
    assert n.lat == (7 + 1000 * 500) * 1e-9 and n.lon == (1000 * -3) * 1e-9
    assert [(t.key, t.value) for t in n.tags] == [("name", "X")] and not n.dense
    d10, d11, d_1 = by[("N", 10)], by[("N", 11)], by[("N", -1)]
    assert [(t.key, t.value) for t in d10.tags] == [("shop", "gift"), ("name", "X")]
    assert d11.tags == [] and [(t.key, t.value) for t in d_1.tags] == [("name", "X")]
    assert d_1.lat == (7 + 1000 * 6) * 1e-9 and d10.dense
    assert by[("N", 100)].tags == [] and by[("N", 100)].lat == 100 * 1 * 1e-9
    assert by[("W", -5)].node_ids == [10, 11, 10]
    m = by[("R", 9)].members
    assert [(x.id, x.kind, x.role) for x in m] == [(10, "N", "outer"), (-10, "W", "")]
    only = PBF.read_pbf(spark, folder, entities="WR").collect()
    assert {r.osm_type for r in only} == {"W", "R"}
    with pytest.raises(ValueError):
        PBF.read_pbf(spark, folder, entities="")


def test_truncated_file_fails(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path, data = sample_file(folder)
    with open(path, "wb") as fh:
        fh.write(data[:-5])
    with pytest.raises(Exception, match="truncated"):
        PBF.read_pbf(spark, folder).collect()


def test_headers_and_audit(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    sample_file(folder, "ok.osm.pbf")
    sample_file(folder, "hist.osm.pbf", required=("OsmSchema-V0.6", "HistoricalInformation"))
    h = {os.path.basename(r.path): r for r in PBF.read_headers(spark, folder).collect()}
    assert h["ok.osm.pbf"].supported and not h["hist.osm.pbf"].supported
    assert h["ok.osm.pbf"].writer == "hand"
    a = PBF.audit_blocks(spark, folder).collect()
    assert len(a) == 8
    reasons = {(os.path.basename(r.path), r.block_no): r.reason for r in a}
    assert reasons[("hist.osm.pbf", 0)].startswith("unsupported required features")
    assert reasons[("ok.osm.pbf", 0)] is None
    assert {r.codec for r in a} == {"raw", "zlib"}


def test_dense_tag_lists():
    # Node 0: (1,2)(3,4); node 1: none; node 2: (5,6).
    off, k, v = PBF.dense_tag_lists(np.array([1, 2, 3, 4, 0, 0, 5, 6, 0], dtype=np.uint64), 3)
    assert off.tolist() == [0, 2, 2, 3] and k.tolist() == [1, 3, 5] and v.tolist() == [2, 4, 6]
    # No tag stream: every list is empty.
    off, k, v = PBF.dense_tag_lists(None, 2)
    assert off.tolist() == [0, 0, 0] and k.size == 0
    # A value referencing string 0 is read as a value, not as the end of the list.
    off, k, v = PBF.dense_tag_lists(np.array([1, 0, 3, 4, 0, 0], dtype=np.uint64), 2)
    assert off.tolist() == [0, 2, 2] and k.tolist() == [1, 3] and v.tolist() == [0, 4]
    # A stream shorter than the node count leaves the last lists empty.
    off, k, v = PBF.dense_tag_lists(np.array([1, 2, 0], dtype=np.uint64), 3)
    assert off.tolist() == [0, 1, 1, 1]


def test_audit_reports_bad_blocks(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    header = frame("OSMHeader", fb(4, b"OsmSchema-V0.6"), False)
    payload = fb(1, fb(1, b""))
    # A zlib block whose declared raw size is wrong, and a block of an unknown type.
    bad_size = fv(2, len(payload) + 5) + fb(3, zlib.compress(payload))
    head = fb(1, b"OSMData") + fv(3, len(bad_size))
    wrong_size = struct.pack(">I", len(head)) + head + bad_size
    odd_type = frame("OSMOther", payload, False)
    with open(f"{folder}/bad.osm.pbf", "wb") as fh:
        fh.write(header + wrong_size + odd_type)
    reasons = {r.block_no: r.reason for r in PBF.audit_blocks(spark, folder).collect()}
    assert reasons == {0: None, 1: "inflated size differs from raw_size",
                       2: "block is not OSMData"}


def test_entity_filter(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    sample_file(folder)
    kinds = {r.osm_type for r in PBF.read_pbf(spark, folder, entities="WR").collect()}
    assert kinds == {"W", "R"}
    assert {r.osm_type for r in PBF.read_pbf(spark, folder, entities="N").collect()} == {"N"}
    with pytest.raises(ValueError):
        PBF.read_pbf(spark, folder, entities="")


def test_audit_reports_broken_framing_and_goes_on(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _, whole = sample_file(folder, "ok.osm.pbf")
    header = frame("OSMHeader", fb(4, b"OsmSchema-V0.6"), False)
    large = fb(1, b"OSMData") + fv(3, 32 * 1024 * 1024)
    broken = {"cut": header + b"\0\0", "header": header + struct.pack(">I", 64 * 1024),
              "block": header + struct.pack(">I", len(large)) + large}
    for name, data in broken.items():
        with open(f"{folder}/{name}.osm.pbf", "wb") as fh:
            fh.write(data)
    rows = PBF.audit_blocks(spark, folder).collect()
    bad = {os.path.basename(r.path).split(".")[0]: r for r in rows if r.reason}
    assert {k: (r.block_no, r.offset, r.data_size) for k, r in bad.items()} == {
        k: (1, len(header), None) for k in broken}
    assert "truncated" in bad["cut"].reason
    assert "header of 65536 bytes" in bad["header"].reason
    assert "block of 33554432 bytes" in bad["block"].reason
    assert sum(r.path.endswith("ok.osm.pbf") for r in rows) == 4


def test_neighbouring_parts_are_read_with_one_open(monkeypatch):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path, data = sample_file(folder)
    opened = []
    real = PBF.open_input
    monkeypatch.setattr(PBF, "open_input", lambda p: opened.append(p) or real(p))
    held = PBF.HeldFile()
    assert b"".join(held.read(path, at, 10) for at in range(0, 60, 10)) == data[:60]
    held.close()
    assert opened == [path]


def test_tasks_follow_the_size_of_the_files(spark):
    index = spark.range(1000).selectExpr("'a' as path", "id * 1000000 as offset")
    runs = in_runs(index, "offset", 10**9 * 5)
    assert runs.rdd.getNumPartitions() == 38
    assert runs.count() == 1000
