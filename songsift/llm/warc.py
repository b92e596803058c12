"""Web pages in WARC archives that can be read from any point.

An archive is a series of independent Zstandard frames, each with some whole
records, and ends in a seek table: a frame that decompressors skip, with the
compressed and plain size of each frame.  The index maps a record to its
archive, frame and place in the frame, so one record costs one small read.
"""

from __future__ import annotations

import base64
import hashlib
import itertools
import struct
import uuid

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from songsift.llm.storage import stored
from songsift.llm.words import texts
from songsift.session import scratch_path

# Seekable format: number of the skippable frame, size of its footer and the number that ends an archive.
SKIPPABLE, FOOTER_BYTES, SEEKABLE = 0x184D2A5E, 9, 0x8F92EAB1
INDEX = "page_id long, archive string, frame int, offset long, length long"
RECORDS = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def warc_record(page: int | None, url: str | None, payload: bytes, original: int | None, captured: str) -> bytes:
    """A response record, or a revisit record without payload if ``original`` names the page that has it."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if original is None else http
    headers = ["WARC/1.1", f"WARC-Type: {'response' if original is None else 'revisit'}",
               f"WARC-Record-ID: <urn:page:{'' if page is None else page}>", f"WARC-Date: {captured}"]
    if url:
        headers.append("WARC-Target-URI: " + "".join(c if c > " " else f"%{ord(c):02X}" for c in url))
    headers.append(f"WARC-Payload-Digest: sha1:{payload_digest(payload)}")
    if original is not None:
        headers += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                    f"WARC-Refers-To: <urn:page:{original}>"]
    headers += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(headers).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(record: bytes) -> tuple[int | None, int, str, str, int | None, bytes | None]:
    """Page, payload size, digest, record type, page referred to, and the payload of a response."""
    head, rest = record.split(b"\r\n\r\n", 1)
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, payload = rest[:int(fields["Content-Length"])].split(b"\r\n\r\n", 1)
    size = int(http.rsplit(b"Content-Length: ", 1)[1])
    digest, kind = fields["WARC-Payload-Digest"].removeprefix("sha1:"), fields["WARC-Type"]
    page = lambda name: int(x) if (x := fields.get(name, "")[10:-1]) else None
    if kind == "response" and (len(payload) != size or payload_digest(payload) != digest):
        raise ValueError(f"the payload of {fields['WARC-Record-ID']} is damaged")
    return page("WARC-Record-ID"), size, digest, kind, page("WARC-Refers-To"), payload if kind == "response" else None


class ArchiveWriter:
    """Writes records to one archive and notes where each one is."""

    def __init__(self, files: fs.FileSystem, path: str, frame_bytes: int, level: int):
        self.out, self.frame_bytes = files.open_output_stream(path, compression=None), frame_bytes
        self.compressor = zstandard.ZstdCompressor(level=level)
        self.frames: list[tuple[int, int]] = []
        self.waiting, self.size, self.written = [], 0, 0

    def add(self, record: bytes) -> tuple[int, int, int]:
        place = len(self.frames), self.size, len(record)
        self.waiting.append(record)
        self.size += len(record)
        if self.size >= self.frame_bytes:
            self.end_frame()
        return place

    def end_frame(self) -> None:
        if self.waiting:
            frame = self.compressor.compress(b"".join(self.waiting))
            self.out.write(frame)
            self.frames.append((len(frame), self.size))
            self.written += len(frame)
            self.waiting, self.size = [], 0

    def close(self) -> None:
        self.end_frame()
        entries = b"".join(struct.pack("<II", *f) for f in self.frames)
        footer = struct.pack("<IBI", len(self.frames), 0, SEEKABLE)
        self.out.write(struct.pack("<II", SKIPPABLE, len(entries) + FOOTER_BYTES) + entries + footer)
        self.out.close()


def seek_table(archive: pa.NativeFile) -> list[tuple[int, int]]:
    """Start and compressed size of each frame, read from the end of an archive."""
    end = archive.size()
    archive.seek(end - FOOTER_BYTES)
    count, _, number = struct.unpack("<IBI", archive.read(FOOTER_BYTES))
    if number != SEEKABLE:
        raise ValueError("the archive has no seek table")
    archive.seek(end - FOOTER_BYTES - 8 * count)
    sizes = [size for size, _ in struct.iter_unpack("<II", archive.read(8 * count))]
    starts = [0, *itertools.accumulate(sizes)]
    return list(zip(starts, sizes))


def _file_system(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder if ":/" in folder else f"file://{folder}")


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html",
                   captured: str = "2024-01-01T00:00:00Z", frame_bytes: int = 1 << 18, archive_bytes: int = 64 << 20,
                   level: int = 3) -> DataFrame:
    """Write a record for each page below ``folder`` and return the index of records.

    Of pages with equal payloads, the one with the largest id is a response and
    the others revisit it.  A null payload counts as empty.  Pages that repeat an
    id are records of their own; if they tie for the largest id, each is a response.
    ``folder`` must be one that all executors reach.  Archives get unique names,
    so what a lost or repeated task leaves behind is never read.
    """
    payload = F.coalesce(F.col(payload_col).cast("binary"), F.lit(b"").cast("binary"))
    rows = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).cast("string").alias("url"),
                        payload.alias("payload")).withColumn("digest", F.sha1("payload"))
    newest = rows.groupBy("digest").agg(F.max("page_id").alias("newest"))
    linked = rows.join(newest, "digest").select(
        "page_id", "url", "payload", F.when(F.col("page_id") != F.col("newest"), F.col("newest")).alias("original"))

    def write(batches):
        files, root = _file_system(folder)
        files.create_dir(root, recursive=True)
        writer, name = None, ""
        for batch in batches:
            places = []
            for page, url, payload, original in zip(batch["page_id"].to_pylist(), batch["url"].to_pylist(),
                                                    texts(batch["payload"]), batch["original"].to_pylist()):
                if writer is None:
                    name = f"pages-{uuid.uuid4().hex}.warc.zst"
                    writer = ArchiveWriter(files, f"{root}/{name}", frame_bytes, level)
                places.append((page, name, *writer.add(warc_record(page, url, payload, original, captured))))
                if writer.written >= archive_bytes:
                    writer.close()
                    writer = None
            columns = list(zip(*places)) if places else [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.string(), pa.int32(), pa.int64(), pa.int64()))],
                ["page_id", "archive", "frame", "offset", "length"])
        if writer is not None:
            writer.close()

    return stored(linked.mapInArrow(write, INDEX), "warc-index")


def read_records(index: DataFrame, folder: str, task_bytes: int = 8 << 20) -> DataFrame:
    """The records that ``index`` names, read frame by frame from the archives in ``folder``.

    Each task reads about ``task_bytes`` of records, however small their index is.  Responses come with their payload, which is checked against its digest.
    """
    def read(batches):
        files, root = _file_system(folder)
        name = number = archive = frames = frame = None
        for batch in batches:
            records = []
            for at in batch.to_pylist():
                if at["archive"] != name:
                    name, number = at["archive"], None
                    archive = files.open_input_file(f"{root}/{name}")
                    frames = seek_table(archive)
                if at["frame"] != number:
                    number = at["frame"]
                    archive.seek(frames[number][0])
                    frame = zstandard.ZstdDecompressor().decompress(archive.read(frames[number][1]))
                records.append(parse_record(frame[at["offset"]:at["offset"] + at["length"]]))
            kinds = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*records) if records else [[]] * 6, kinds)],
                                             [f.split()[0] for f in RECORDS.split(", ")])

    size = index.agg(F.sum("length")).first()[0] or 0
    return (index.repartition(-(-size // task_bytes) or 1, "archive", "frame").sortWithinPartitions("archive", "frame", "offset")
            .mapInArrow(read, RECORDS))


def web_archives(spark, root: str) -> DataFrame:
    """Write all pages to archives and report each record as read back from them."""
    folder = scratch_path(spark, "warc")
    index = write_archives(spark.read.parquet(f"{root}/pages.parquet"), folder)
    return read_records(index, folder).drop("payload")
