"""Tar bundles: member selection, content bytes, splitting one archive over tasks."""

import io
import tarfile
import tempfile

import pytest
from pyspark.sql import functions as F

from placeframe.sources.tar import member_index, read_members, read_tar_documents


def make_tar(path, members):
    with tarfile.open(path, "w", format=tarfile.GNU_FORMAT) as tf:
        for name, kind, data in members:
            info = tarfile.TarInfo(name)
            if kind == "dir":
                info.type = tarfile.DIRTYPE
                tf.addfile(info)
            elif kind == "symlink":
                info.type = tarfile.SYMTYPE
                info.linkname = "elsewhere"
                tf.addfile(info)
            else:
                info.size = len(data)
                tf.addfile(info, io.BytesIO(data))


@pytest.fixture(scope="module")
def bundle():
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    members = [(f"data/{i:04d}.geojson", "file", f'{{"id": {i}}}'.encode()) for i in range(200)]
    members += [("data/", "dir", b""), ("data/link.geojson", "symlink", b""),
                ("data/x.json", "file", b"{}"), ("data/UP.GEOJSON", "file", b"{}"),
                ("data/plainxgeojson", "file", b"{}"), ("data/empty.geojson", "file", b""),
                ("data/" + "n" * 300 + ".geojson", "file", "{\"ü\": 1}".encode())]
    make_tar(f"{folder}/a.tar", members)
    return folder


def test_documents_are_regular_nonempty_geojson_members(spark, bundle):
    docs = read_tar_documents(spark, f"{bundle}/*.tar")
    names = {r.member for r in docs.select("member").collect()}
    assert len(names) == 202
    assert "data/plainxgeojson" in names and "data/x.json" not in names
    assert "data/UP.GEOJSON" not in names and "data/empty.geojson" not in names
    assert "data/link.geojson" not in names and ("data/" + "n" * 300 + ".geojson") in names
    one = docs.where(F.col("member") == "data/0007.geojson").first()
    assert bytes(one.content) == b'{"id": 7}'


def test_one_archive_is_read_by_several_tasks(spark, bundle):
    idx = member_index(spark, f"{bundle}/*.tar")
    docs = read_members(idx.where(F.col("kind") == "file"), partitions=4)
    per_task = docs.groupBy(F.spark_partition_id().alias("p")).count().collect()
    assert len(per_task) == 4


def test_truncated_archive_fails(spark, bundle):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    data = open(f"{bundle}/a.tar", "rb").read()
    with open(f"{folder}/cut.tar", "wb") as fh:
        fh.write(data[:5000])
    with pytest.raises(Exception):
        read_tar_documents(spark, f"{folder}/*.tar").collect()


def test_listing_skips_hidden_files_and_matches_globs(spark, bundle):
    from placeframe.sources.listing import list_files
    open(f"{bundle}/_SUCCESS", "w").close()
    open(f"{bundle}/.a.tar.crc", "w").close()
    assert [p for p, _s in list_files(spark, bundle)] == [f"file:{bundle}/a.tar"]
    assert [p for p, _s in list_files(spark, f"{bundle}/*.tar")] == [f"file:{bundle}/a.tar"]
    with pytest.raises(FileNotFoundError):
        list_files(spark, f"{bundle}/*.zip")
