"""Write pages to seekable, compressed WARC archives and read them back.

Records are grouped into independent Zstandard frames, and a seek table at the
end of each archive tells where the frames start, so a reader reaches any one
record by unpacking its frame alone.  Any Zstandard tool can unpack the whole
archive as well.  A payload that several pages share is stored once: the page
with the largest id holds it, the others refer to that page.
"""

from __future__ import annotations

import base64
import hashlib
import posixpath
import struct
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote, unquote

import pyarrow as pa
import pyarrow.fs
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.batches import small_batches
from skyledger.session import fresh_path

FRAMES_PER_TASK = 32
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
INDEX = "archive string, record_id string, page_id string, frame int, offset bigint, length bigint"
RECORDS = ("record_id string, page_id string, url string, record_type string, refers_to string, "
           "payload_bytes bigint, payload_digest string, payload binary")


def payload_digest(payload: bytes) -> str:
    """SHA-1 of a payload in base32, as WARC files write it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _line(value: str | None) -> str | None:
    """A page id as a header value: characters that could end the line, and ``%``, are percent-encoded."""
    return value if value is None or value.isalnum() else quote(value, safe=" !\"#$&'()*+,/:;<=>?@[\\]^`{|}~")


def write_record(page_id: str | None, url: str | None, payload: bytes, refers_to: str | None, date: str) -> tuple[str, bytes]:
    """A WARC record and its id; a revisit has no body and names the page that has it."""
    record_id = f"urn:uuid:{uuid.uuid4()}"
    block = HTTP + payload if refers_to is None else b""
    head = {
        "WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": f"<{record_id}>", "WARC-Date": date,
        "WARC-Target-URI": None if url is None else "".join(c if c > " " else f"%{ord(c):02X}" for c in url),
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}", "X-Payload-Length": len(payload), "X-Page-ID": _line(page_id),
        "X-Refers-To-Page-ID": _line(refers_to), "Content-Length": len(block),
        "WARC-Profile": refers_to and "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "Content-Type": "application/http;msgtype=response",
    }
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items() if v is not None)
    return record_id, b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def read_records(data: bytes) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """The records of an unpacked frame: offset, header fields and block."""
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        head = dict(line.split(": ", 1) for line in data[at:end].decode().split("\r\n")[1:])
        size = int(head["Content-Length"])
        yield at, head, data[end + 4:end + 4 + size]
        at = end + 8 + size


class FrameWriter:
    """Writes records to an open file in frames of about ``frame_bytes``, then the seek table."""

    def __init__(self, out, frame_bytes: int):
        self.out, self.frame_bytes = out, frame_bytes
        self.sizes: list[tuple[int, int]] = []
        self.waiting: list[bytes] = []
        self.waiting_bytes = self.written = 0
        self.packer = zstandard.ZstdCompressor(level=3, write_checksum=True)

    def add(self, record: bytes) -> tuple[int, int]:
        """Add a record; returns its frame and its offset in the unpacked frame."""
        place = len(self.sizes), self.waiting_bytes
        self.waiting.append(record)
        self.waiting_bytes += len(record)
        if self.waiting_bytes >= self.frame_bytes:
            self.end_frame()
        return place

    def end_frame(self) -> None:
        if self.waiting:
            packed = self.packer.compress(b"".join(self.waiting))
            self.out.write(packed)
            self.sizes.append((len(packed), self.waiting_bytes))
            self.written += len(packed)
            self.waiting, self.waiting_bytes = [], 0

    def close(self) -> None:
        self.end_frame()
        table = b"".join(struct.pack("<II", *s) for s in self.sizes) + struct.pack("<IBI", len(self.sizes), 0, SEEKABLE)
        self.out.write(struct.pack("<II", SKIPPABLE, len(table)) + table)
        self.out.close()


def frame_places(file) -> list[tuple[int, int]]:
    """Start and packed size of each frame, from the seek table at the end of an open archive."""
    file.seek(file.size() - 9)
    count, flags, magic = struct.unpack("<IBI", file.read(9))
    if magic != SEEKABLE:
        raise ValueError("the archive has no seek table")
    width = 12 if flags & 0x80 else 8
    file.seek(file.size() - 9 - width * count)
    table, start, places = file.read(width * count), 0, []
    for i in range(count):
        size = struct.unpack_from("<I", table, i * width)[0]
        places.append((start, size))
        start += size
    return places


def _open(archive: str):
    """File system and path of an archive's address; a plain path is local."""
    return pa.fs.FileSystem.from_uri(archive) if "://" in archive or archive.startswith("file:") else (pa.fs.LocalFileSystem(), archive)


def write_archives(pages: DataFrame, folder: str, page_id: str = "page_id", url: str = "url", html: str = "html",
                   least_bytes: int = 0, frame_bytes: int = 1_000_000, archive_bytes: int = 512_000_000) -> DataFrame:
    """Write a record for each page into new archives under ``folder``; returns their index.

    The index has each record's id, page, archive, frame, offset in the
    unpacked frame, and length, and is stored beside the archives.  Payloads of
    ``least_bytes`` or more that pages share are stored with the largest page
    id; pages repeated with that same id are all stored in full, as are pages
    without an id where none has one.  A null page is an empty payload.  An
    archive left by a failed task isn't in the index and is never read.
    """
    spark = pages.sparkSession
    body = F.coalesce(F.col(f"`{html}`"), F.lit(""))
    rows = pages.select(F.col(f"`{page_id}`").alias("page_id"), F.col(f"`{url}`").alias("url"), body.alias("html"))
    rows = rows.withColumn("digest", F.when(F.octet_length("html") >= least_bytes, F.sha1("html")))
    shared = (rows.where("digest IS NOT NULL").groupBy("digest").agg(F.max("page_id").alias("owner"), F.count("*").alias("n"))
              .where("n > 1 AND owner IS NOT NULL").select("digest", "owner"))
    owners = f"{folder}/owners"
    shared.write.parquet(owners)  # stored, so that its size is known and a small table is broadcast
    owned = rows.join(spark.read.schema(shared.schema).parquet(owners), "digest", "left")
    refers = F.when(F.col("page_id").eqNullSafe(F.col("owner")), F.lit(None)).otherwise(F.col("owner"))
    ready = owned.select(F.col("page_id").cast("string"), F.col("url").cast("string"), F.col("html").cast("binary"),
                         refers.cast("string").alias("refers_to"))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer, address = None, ""
        for batch in small_batches(batches, "html"):
            index = []
            for row in batch.to_pylist():
                if writer is None:
                    address = f"{folder}/{uuid.uuid4().hex}.warc.zst"
                    store, path = _open(address)
                    store.create_dir(posixpath.dirname(path))
                    writer = FrameWriter(store.open_output_stream(path, compression=None), frame_bytes)
                record_id, record = write_record(row["page_id"], row["url"], row["html"], row["refers_to"], date)
                frame, offset = writer.add(record)
                index.append((address, record_id, row["page_id"], frame, offset, len(record)))
                if writer.written >= archive_bytes:
                    writer.close()
                    writer = None
            kinds = [pa.string(), pa.string(), pa.string(), pa.int32(), pa.int64(), pa.int64()]
            names = [c.split()[0] for c in INDEX.split(", ")]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*index), kinds)], names)
        if writer is not None:
            writer.close()

    ready.mapInArrow(write, INDEX).write.parquet(f"{folder}/index")
    return spark.read.schema(INDEX).parquet(f"{folder}/index")


def read_archives(index: DataFrame) -> DataFrame:
    """All records of the archives that an index names, frame by frame.

    Revisits have the length and digest of the payload they refer to, and no
    payload of their own.  Records that the index doesn't have are left out.
    """
    names = [c.split()[0] for c in RECORDS.split(", ")]
    kinds = [pa.string()] * 5 + [pa.int64(), pa.string(), pa.binary()]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                store, path = _open(row["archive"])
                with store.open_input_file(path) as file:
                    start, size = frame_places(file)[row["frame"]]
                    file.seek(start)
                    data = zstandard.ZstdDecompressor().decompress(file.read(size))
                records = []
                for _, head, block in read_records(data):
                    payload = block[len(HTTP):] if head["WARC-Type"] == "response" else None
                    digest = head["WARC-Payload-Digest"].removeprefix("sha1:")
                    if payload is not None and payload_digest(payload) != digest:
                        raise ValueError(f"{head['WARC-Record-ID']} in {row['archive']} is damaged")
                    page, owner = (head.get(h) and unquote(head[h]) for h in ("X-Page-ID", "X-Refers-To-Page-ID"))
                    records.append((head["WARC-Record-ID"].strip("<>"), page, head.get("WARC-Target-URI"),
                                    head["WARC-Type"], owner, int(head["X-Payload-Length"]), digest, payload))
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*records), kinds)], names)

    frames = index.select("archive", "frame").distinct()
    # a short row here stands for a whole frame of work, so rows are dealt out by number, not by size
    tasks = frames.count() // FRAMES_PER_TASK + 1
    return frames.repartition(tasks, "archive", "frame").mapInArrow(read, RECORDS)


def read_one(archive: str, frame: int, offset: int) -> tuple[dict[str, str], bytes]:
    """Header fields and block of one record, reached through the seek table."""
    store, path = _open(archive)
    with store.open_input_file(path) as file:
        start, size = frame_places(file)[frame]
        file.seek(start)
        data = zstandard.ZstdDecompressor().decompress(file.read(size))
    _, head, block = next(read_records(data[offset:]))
    return head, block


def new_folder(spark: SparkSession) -> str:
    """An unused folder for archives under the cluster's shared one."""
    return fresh_path(spark, "warc")
