"""Web archives: WARC files compressed with Zstandard, one frame per record.

An archive may start with a skippable frame that holds the dictionary all its
records were compressed with. Pages with the same payload are stored once: one
record holds it, and the others are revisits that refer to that one.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placeframe.llm.common import map_arrow, read_corpus_table, slices, staged
from placeframe.session import scratch_path

DICTIONARY_MAGIC = 0x184D2A5D
DICTIONARY_BYTES = 32_768
SAMPLE_BYTES = 1_000_000  # payloads of each task that its dictionary is trained on
ARCHIVE_BYTES = 64_000_000
CHUNK_BYTES = 65_536

VERSION = b"WARC/1.1"
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
FIELDS = ("page_id", "url", "record_type", "payload_bytes", "payload_digest", "refers_to", "payload", "problem")


def open_folder(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path on it."""
    if path.startswith("file:"):
        path = "/" + path[len("file:"):].lstrip("/")
    return (fs.FileSystem.from_uri(path) if "://" in path else (fs.LocalFileSystem(), path))


def sha1_base32(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def one_line(text: str | None) -> str:
    """Text fit for a header line."""
    return " ".join((text or "").split())


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """A response record with the payload, or a revisit with its headers only."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if refers_to is None else b"")
    lines = [
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
        f"WARC-Date: {date}", f"WARC-Target-URI: {one_line(url)}",
        f"WARC-Payload-Digest: sha1:{sha1_base32(payload)}",
        "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {REVISIT}"]
    return VERSION + b"\r\n" + "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def headers(data: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in data.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def page_number(urn: str | None) -> int | None:
    number = (urn or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number.lstrip("-").isdigit() else None


def parse_record(data: bytes) -> dict:
    """A record's fields; ``problem`` says what is wrong with its headers, lengths or digest."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = headers(head)
    length = fields.get("content-length", "")
    block = rest[:int(length)] if length.isdigit() else b""
    http, _, payload = block.partition(b"\r\n\r\n")
    size, kind = headers(http).get("content-length", ""), fields.get("warc-type")
    digest = fields.get("warc-payload-digest", "").removeprefix("sha1:")
    checks = [
        ("not a WARC record", head.startswith(VERSION + b"\r\n")),
        ("missing header", {"warc-type", "warc-record-id", "warc-date", "content-length"} <= fields.keys()),
        ("wrong record length", length.isdigit() and rest[int(length):] == b"\r\n\r\n"),
        ("wrong payload length", size.isdigit() and (kind == "revisit" or len(payload) == int(size))),
        ("wrong payload digest", kind == "revisit" or sha1_base32(payload) == digest)]
    return {"page_id": page_number(fields.get("warc-record-id")), "url": fields.get("warc-target-uri"),
            "record_type": kind, "payload_bytes": int(size) if size.isdigit() else None,
            "payload_digest": digest, "refers_to": page_number(fields.get("warc-refers-to")),
            "payload": payload if kind != "revisit" else None,
            "problem": next((text for text, right in checks if not right), None)}


class ArchiveWriter:
    """Writes records to archives of bounded size, all with one dictionary."""

    def __init__(self, folder: str, task: str, samples: list[bytes]):
        self.system, self.folder = open_folder(folder)
        self.task, self.file, self.done = task, None, []
        try:
            self.dictionary = zstandard.train_dictionary(DICTIONARY_BYTES, samples)
        except zstandard.ZstdError:  # too few or too short samples; such archives do without
            self.dictionary = None
        self.compressor = zstandard.ZstdCompressor(dict_data=self.dictionary, write_content_size=True)

    def write(self, data: bytes) -> None:
        if self.file is None:
            self.path = f"{self.folder}/{self.task}-{len(self.done):04d}.warc.zst"
            self.file, self.size, self.records = self.system.open_output_stream(self.path, compression=None), 0, 0
            if self.dictionary:
                held = self.dictionary.as_bytes()
                self.file.write(struct.pack("<II", DICTIONARY_MAGIC, len(held)) + held)
        frame = self.compressor.compress(data)
        self.file.write(frame)
        self.size, self.records = self.size + len(frame), self.records + 1
        if self.size >= ARCHIVE_BYTES:
            self.close()

    def close(self) -> None:
        if self.file is not None:
            self.file.close()
            self.done.append((self.path.rpartition("/")[2], self.records))
            self.file = None


def frames(stream) -> Iterator[tuple[bytes, str | None]]:
    """The content of each frame of an archive, with a problem where one can't be read to its end."""
    start = stream.read(8)
    dictionary, data = None, start
    if len(start) == 8 and struct.unpack("<II", start)[0] == DICTIONARY_MAGIC:
        held = stream.read(struct.unpack("<II", start)[1])
        if held.startswith(zstandard.FRAME_HEADER):
            held = zstandard.ZstdDecompressor().decompressobj().decompress(held)
        dictionary, data = zstandard.ZstdCompressionDict(held), b""
    decompressor = zstandard.ZstdDecompressor(dict_data=dictionary)
    while data or (data := stream.read(CHUNK_BYTES)):
        frame, parts = decompressor.decompressobj(), []
        try:
            while not frame.eof and (data or (data := stream.read(CHUNK_BYTES))):
                parts.append(frame.decompress(data))
                data = frame.unused_data if frame.eof else b""
        except zstandard.ZstdError as error:
            yield b"".join(parts), f"damaged frame: {error}"
            return
        yield b"".join(parts), None if frame.eof else "truncated frame"


def duplicates(pages: DataFrame, min_bytes: int) -> DataFrame:
    """(page_id, refers_to) of every page whose payload of at least ``min_bytes`` bytes a page with a
    larger id also has. Only digests are compared, in two steps that no frequent payload can burden."""
    payload = F.coalesce("html", F.lit(""))
    digests = (pages.where(F.col("page_id").isNotNull() & (F.octet_length(payload) >= min_bytes))
               .select("page_id", F.unhex(F.sha1(payload.cast("binary"))).alias("digest")))
    kept = digests.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.min("page_id").alias("least"))
    kept = kept.where("least < refers_to").drop("least")
    return (digests.join(kept, "digest").where("page_id < refers_to")
            .select("page_id", "refers_to").distinct())


def write_archives(pages: DataFrame, folder: str, *, min_revisit_bytes: int = 0,
                   date: str | None = None) -> DataFrame:
    """Write a record for every row of ``pages`` (``page_id``, ``url``, ``html``) to archives in ``folder``.

    Returns (folder, name, records) of each archive. Of pages with equal payloads of at least
    ``min_revisit_bytes`` bytes, the one with the largest id is a response and the others revisit
    it. NULL html is an empty payload; pages with a NULL id are responses that none refers to;
    repeated rows get a record each. A task that is run again writes new files, and only the
    returned ones count. ``folder`` is a shared path or URI that PyArrow can open.
    """
    date = date or datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    system, path = open_folder(folder)
    system.create_dir(path, recursive=True)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[tuple] | None = []
        size, writer, name = 0, None, uuid.uuid4().hex

        def begin() -> ArchiveWriter:
            writer = ArchiveWriter(folder, name, [r[2] for r in waiting])
            for row in waiting:
                writer.write(record(*row, date))
            return writer

        for batch in slices(batches):
            rows = zip(*(batch.column(c).to_pylist() for c in ("page_id", "url", "html", "refers_to")))
            for page_id, url, html, refers_to in rows:
                row = page_id, url, (html or "").encode(), refers_to
                if writer:
                    writer.write(record(*row, date))
                    continue
                waiting.append(row)
                size += len(row[2])
                if size >= SAMPLE_BYTES:
                    writer, waiting = begin(), []
        if waiting:
            writer = begin()
        if writer:
            writer.close()
            names, records = zip(*writer.done)
            yield pa.RecordBatch.from_pydict({"folder": pa.array([folder] * len(names)), "name": pa.array(names),
                                              "records": pa.array(records, pa.int64())})

    pages = pages.select("page_id", "url", "html")
    ready = pages.join(duplicates(pages, min_revisit_bytes), "page_id", "left")
    return staged(map_arrow(ready, write, "folder string, name string, records bigint"), "archives")


def read_archives(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """Every record of the archives listed as (folder, name), one task reading one archive at a time.

    Columns: ``page_id``, ``url``, ``record_type``, ``payload_bytes``, ``payload_digest``,
    ``refers_to``, ``payload`` (binary; left out without ``payloads``; NULL for revisits) and
    ``problem``: NULL, or what is wrong with the record's frame, headers, lengths or digest.
    """
    kinds = dict(zip(FIELDS, [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(),
                              pa.binary(), pa.string()]))
    if not payloads:
        del kinds["payload"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch_of(rows: list[dict]) -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({c: pa.array([r[c] for r in rows], k) for c, k in kinds.items()})

        for batch in batches:
            for folder, name in zip(batch.column("folder").to_pylist(), batch.column("name").to_pylist()):
                system, path = open_folder(folder)
                rows, size = [], 0
                with system.open_input_stream(f"{path}/{name}", compression=None, buffer_size=CHUNK_BYTES) as stream:
                    for data, problem in frames(stream):
                        row = parse_record(data)
                        row["problem"] = problem or row["problem"]
                        rows.append(row)
                        size += len(data)
                        if size > ARCHIVE_BYTES // 8:
                            yield batch_of(rows)
                            rows, size = [], 0
                if rows:
                    yield batch_of(rows)

    tasks = archives.select("folder", "name").repartition("name")
    return map_arrow(tasks, read, "page_id bigint, url string, record_type string, payload_bytes bigint, "
                     "payload_digest string, refers_to bigint" + ", payload binary" * payloads + ", problem string")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written to archives in the shared checkpoint folder, and what the archives hold."""
    archives = write_archives(read_corpus_table(spark, folder, "pages"), scratch_path(spark, "warc"))
    return read_archives(archives, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url", "problem")
