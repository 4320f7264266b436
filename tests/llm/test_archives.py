"""Archives read back as written, and damaged ones reported. Pages are made up for the test."""

import io
import random
import struct

import zstandard

from placeframe.llm.archives import (DICTIONARY_MAGIC, frames, open_folder, parse_record, read_archives, record,
                                     sha1_base32, write_archives)

DATE = "2020-01-01T00:00:00Z"


def test_round_trip(spark, tmp_path):
    rng = random.Random(1)
    pages = [(i, f"http://a.example/{i}", "".join(rng.choice(["<p>", "é", "\r\n\r\n", "word "]) for _ in range(300)), "x")
             for i in range(3000)]
    pages += [(9000 + i, "u", "same", "x") for i in range(50)] + [(8000, None, None, "x"), (8001, "a\nb", "", "x")]
    pages += [(None, "n", "same", "x"), (9049, "u", "same", "x"), (8002, "big", "long " * 400_000, "x")]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string, refers_to string").repartition(3)
    for least, revisits in ((0, 50), (1, 49), (5, 0)):
        archives = write_archives(frame, f"file://{tmp_path}/{least}", min_revisit_bytes=least, date=DATE)
        rows = read_archives(archives).collect()
        assert len(rows) == len(pages) and not [r for r in rows if r.problem]
        assert sum(r.record_type == "revisit" for r in rows) == revisits
        texts = {(p[0], (p[2] or "").encode()) for p in pages}
        for r in rows:
            if r.record_type == "revisit":
                assert r.refers_to == (9049 if r.page_id >= 9000 else 8001) and r.payload is None
                assert r.payload_digest == sha1_base32(b"same" if r.page_id >= 9000 else b"")
                assert r.payload_bytes == (4 if r.page_id >= 9000 else 0)
            else:
                assert (r.page_id, bytes(r.payload)) in texts and r.refers_to is None
                assert r.payload_bytes == len(r.payload) and r.payload_digest == sha1_base32(r.payload)
    name = archives.first().name
    system, path = open_folder(f"file://{tmp_path}/5")
    with system.open_input_stream(f"{path}/{name}", compression=None) as f:
        assert struct.unpack("<I", f.read(4))[0] == DICTIONARY_MAGIC


def test_an_empty_table_writes_no_archives(spark, tmp_path):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert read_archives(write_archives(pages, str(tmp_path))).count() == 0


def test_damage_is_reported():
    whole = record(1, "u", b"payload", None, DATE)
    problem = lambda data: parse_record(data)["problem"]
    assert problem(whole) is None
    assert problem(whole.replace(b"WARC/1.1", b"HTTP/1.1", 1)) == "not a WARC record"
    assert problem(whole.replace(b"WARC-Date", b"Date")) == "missing header"
    assert problem(whole[:-5]) == "wrong record length"
    assert problem(whole.replace(b"payload\r", b"pAyload\r")) == "wrong payload digest"
    assert problem(whole.replace(b"Content-Length: 7", b"Content-Length: 8")) == "wrong payload length"
    assert problem(b"") == "not a WARC record"
    data = zstandard.compress(whole) * 3
    assert [p for _, p in frames(io.BytesIO(data))] == [None] * 3
    assert [p for _, p in frames(io.BytesIO(data[:-4]))] == [None, None, "truncated frame"]
    assert [p for _, p in frames(io.BytesIO(data[:-1] + b"xxxxxxxxx"))][-1] is not None
