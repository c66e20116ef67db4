"""Web archives in seekable Zstandard bundles.

A bundle is a sequence of independent Zstandard frames, each with some WARC
records, and ends in a seek table: a skippable frame that lists the size of every
frame, so any Zstandard tool can still read the whole. The index maps a record
to its frame and to its place in the frame's content, so one record costs one
small read. Pages with the same payload are stored once; the others revisit it.
"""

from __future__ import annotations

import hashlib
import re
import struct
import uuid
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from planilla.llm.storage import file_system, new_folder, saved
from planilla.llm.words import slices

#: Payloads of fewer bytes are always stored.
LEAST_SHARED_BYTES = 1000
#: Content bytes after which a frame is closed.
FRAME_BYTES = 256 << 10

# The seekable format: a skippable frame's magic number, and the seek table's own at the very end.
_SKIPPABLE, _SEEKABLE = 0x184D2A5E, 0x8F92EAB1
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


class Record(NamedTuple):
    """What a WARC record says about a page; a revisit has no payload of its own."""

    page_id: int | None
    kind: str
    refers_to: int | None
    payload_bytes: int
    digest: str
    payload: bytes | None


def _name(page: int | None) -> str:
    return f"urn:page:{'' if page is None else page}"


def record(page: int | None, url: str | None, payload: bytes, digest: str, original: int | None, date: str) -> bytes:
    """One WARC record; ``original`` is the page whose payload it repeats, if any."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if original is not None else http + payload
    head = [
        "WARC/1.1", f"WARC-Type: {'response' if original is None else 'revisit'}", f"WARC-Record-ID: <{_name(page)}>",
        f"WARC-Date: {date}", f"WARC-Target-URI: {re.sub(r'[\x00-\x20]+', '', url or '') or _name(page)}",
        f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    if original is not None:
        head += [f"WARC-Refers-To: <{_name(original)}>", f"WARC-Profile: {_REVISIT}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def records_in(content: bytes) -> Iterator[Record]:
    """The records of a frame's content, one after another."""
    at = 0
    while at < len(content):
        end = content.index(b"\r\n\r\n", at)
        fields = dict(line.split(": ", 1) for line in content[at:end].decode().split("\r\n")[1:])
        size = int(fields["Content-Length"])
        http, _, payload = content[end + 4 : end + 4 + size].partition(b"\r\n\r\n")
        pages = [fields.get(x, "").removeprefix("<urn:page:").removesuffix(">") for x in ("WARC-Record-ID", "WARC-Refers-To")]
        own, other = (int(x) if x else None for x in pages)
        stored = fields["WARC-Type"] == "response"
        yield Record(own, fields["WARC-Type"], other, int(re.search(rb"Content-Length: (\d+)", http)[1]),
                     fields["WARC-Payload-Digest"].removeprefix("sha1:"), payload if stored else None)
        at = end + 4 + size + 4


def seek_table(frames: list[tuple[int, int]]) -> bytes:
    """The closing frame: compressed and full size of each frame, and their number."""
    body = b"".join(struct.pack("<II", *f) for f in frames) + struct.pack("<IBI", len(frames), 0, _SEEKABLE)
    return struct.pack("<II", _SKIPPABLE, len(body)) + body


def frames_of(source: pa.NativeFile) -> list[tuple[int, int]]:
    """Where each frame of a bundle begins and how long it is, from its seek table."""
    size = source.size()
    source.seek(size - 9)
    count, _, magic = struct.unpack("<IBI", source.read(9))
    if magic != _SEEKABLE:
        raise ValueError("the file does not end in a seek table")
    source.seek(size - 9 - 8 * count)
    sizes = [x for x, _ in struct.iter_unpack("<II", source.read(8 * count))]
    starts = [0]
    for x in sizes:
        starts.append(starts[-1] + x)
    return list(zip(starts[:-1], sizes, strict=True))


def read_record(file: str, frame: int, offset: int, length: int) -> Record:
    """One record by its place in the index; reads the seek table and one frame."""
    store, path = file_system(file)
    with store.open_input_file(path) as source:
        start, size = frames_of(source)[frame]
        source.seek(start)
        return next(records_in(zstandard.decompress(source.read(size))[offset : offset + length]))


def _write(folder: str, date: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Writes a partition's pages to one bundle and returns their index."""
    file, sink, press = f"{folder}/{uuid.uuid4().hex}.warc.zst", None, zstandard.ZstdCompressor(level=3)
    held, size, frames, index = [], 0, [], []
    for batch in slices(batches, "html"):
        if sink is None:
            store, path = file_system(file)
            store.create_dir(path.rpartition("/")[0], recursive=True)
            sink = store.open_output_stream(path, compression=None)
        for row in batch.to_pylist():
            data = record(row["page_id"], row["url"], (row["html"] or "").encode(), row["digest"], row["original"], date)
            index.append((row["page_id"], file, len(frames), size, len(data)))
            held.append(data)
            size += len(data)
            if size >= FRAME_BYTES:
                frame = press.compress(b"".join(held))
                sink.write(frame)
                frames.append((len(frame), size))
                held, size = [], 0
    if sink is not None:
        if held:
            frame = press.compress(b"".join(held))
            sink.write(frame)
            frames.append((len(frame), size))
        sink.write(seek_table(frames))
        sink.close()
        kinds = [pa.int64(), pa.string(), pa.int32(), pa.int64(), pa.int64()]
        yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*index, strict=True), kinds, strict=True)],
                                         ["page_id", "file", "frame", "offset", "length"])


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Writes one record per page to bundles below ``folder`` and returns the index.

    Reads ``page_id``, ``url`` and ``html``; a null html is an empty payload and
    a null url is replaced by the record's own name. Of pages with equal payloads
    of at least 1000 bytes the one with the largest id is stored; the others
    refer to it. A page without id is never referred to. The index has
    ``page_id``, ``file``, ``frame``, ``offset`` (in the frame's content) and
    ``length``. Pages carry no date, so all records get ``date``.
    """
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html",
                         F.sha1(F.coalesce("html", F.lit(""))).alias("digest"))
    shared = saved(
        pages.where(F.octet_length("html") >= LEAST_SHARED_BYTES).groupBy("digest")
        .agg(F.max("page_id").alias("largest"), F.count("*").alias("n")).where("n > 1 and largest is not null").drop("n"))
    original = F.when(~F.col("page_id").eqNullSafe(F.col("largest")), F.col("largest"))
    return saved(
        pages.join(shared, "digest", "left").select("page_id", "url", "html", "digest", original.alias("original"))
        .mapInArrow(partial(_write, folder, date), "page_id long, file string, frame int, offset long, length long"))


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for file in batch.column("file").to_pylist():
            store, path = file_system(file)
            with store.open_input_file(path) as source:
                for start, size in frames_of(source):
                    source.seek(start)
                    rows = []
                    for r in records_in(zstandard.decompress(source.read(size))):
                        digest = r.digest if r.payload is None else hashlib.sha1(r.payload).hexdigest()
                        rows.append((r.page_id, r.payload_bytes if r.payload is None else len(r.payload), digest, r.kind, r.refers_to))
                    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(x, k) for x, k in zip(zip(*rows, strict=True), kinds, strict=True)],
                        ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])


def read_archives(files: DataFrame) -> DataFrame:
    """Every record of the bundles that ``file`` names, with its payload's size and digest."""
    files = saved(files.select("file").distinct())
    return files.repartition(max(1, files.count())).mapInArrow(
        _read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")


def archive_round_trip(spark: SparkSession, path: str) -> DataFrame:
    """Writes the pages of ``path`` as web archives and reports the records read back."""
    return read_archives(write_archives(spark.read.parquet(f"{path}/pages.parquet"), new_folder(spark, "archives")))
