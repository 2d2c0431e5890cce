"""Web archives in the seekable Zstandard format.

Records are grouped into frames that can be decompressed on their own. A seek
table at the end of each file lists the frames, and an index maps each page to
its frame and its place inside it, so one record is read without the others.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Callable, Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetstar.llm.storage import create_file, new_folder, open_file
from sheetstar.sources.scratch import written

FRAME_BYTES = 1 << 20
FRAMES_PER_TASK = 32
#: Pages carry no fetch time; WARC asks for one.
UNKNOWN_DATE = "1970-01-01T00:00:00Z"

_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_FOOTER = struct.Struct("<IBI")
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_UNSAFE = re.compile(r"[\x00-\x20\x7f]")
_INDEX = "archive string, page_id long, frame int, offset long"
_RECORDS = (
    "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string, payload binary"
)


def _record(page_id: int | None, url: str | None, html: str | None, refers_to: int | None) -> bytes:
    payload = (html or "").encode("utf-8", "replace")
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http if refers_to is not None else http + payload
    target = _UNSAFE.sub(lambda found: f"%{ord(found[0]):02X}", url) if url else "about:blank"
    headers = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:x-page:{'' if page_id is None else page_id}>",
        f"WARC-Date: {UNKNOWN_DATE}",
        f"WARC-Target-URI: {target}",
        f"WARC-Payload-Digest: sha1:{digest}",
    ]
    if refers_to is not None:
        headers += [f"WARC-Profile: {_SAME_PAYLOAD}", f"WARC-Refers-To: <urn:x-page:{refers_to}>"]
    headers += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(body)}"]
    return "\r\n".join(headers).encode("utf-8", "replace") + b"\r\n\r\n" + body + b"\r\n\r\n"


def _parse(frame: memoryview, offset: int) -> tuple:
    """The record that starts at ``offset`` of a decompressed frame, as a row of ``_RECORDS``."""
    end = offset
    window = 4096
    while (at := bytes(frame[offset : offset + window]).find(b"\r\n\r\n")) < 0:
        window *= 2
    end = offset + at
    lines = bytes(frame[offset:end]).decode("utf-8", "replace").split("\r\n")
    headers = dict(line.split(": ", 1) for line in lines[1:])
    body = bytes(frame[end + 4 : end + 4 + int(headers["Content-Length"])])
    http, _, payload = body.partition(b"\r\n\r\n")
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
    kind = headers["WARC-Type"]
    if kind == "response" and (
        len(payload) != size or base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest
    ):
        raise ValueError(f"damaged record {headers['WARC-Record-ID']}")
    page_id, refers_to = (
        int(found[1]) if (found := re.search(r":(-?\d+)>$", headers.get(name, ""))) else None
        for name in ("WARC-Record-ID", "WARC-Refers-To")
    )
    return page_id, size, digest, kind, refers_to, headers["WARC-Target-URI"], payload if kind == "response" else None


class _ArchiveWriter:
    """One archive file: frames of about FRAME_BYTES, then the seek table."""

    def __init__(self, folder: str):
        self.address, self._file = create_file(folder, ".warc.zst")
        self._compressor = zstandard.ZstdCompressor(level=3)
        self._sizes: list[tuple[int, int]] = []
        self._frame = bytearray()

    def add(self, record: bytes) -> tuple[int, int]:
        """Append a record; returns its frame and its offset in it."""
        if self._frame and len(self._frame) + len(record) > FRAME_BYTES:
            self._flush()
        place = len(self._sizes), len(self._frame)
        self._frame += record
        return place

    def _flush(self) -> None:
        packed = self._compressor.compress(bytes(self._frame))
        self._file.write(packed)
        self._sizes.append((len(packed), len(self._frame)))
        self._frame = bytearray()

    def close(self) -> None:
        if self._frame:
            self._flush()
        table = b"".join(struct.pack("<II", *sizes) for sizes in self._sizes)
        table += _FOOTER.pack(len(self._sizes), 0, _SEEKABLE_MAGIC)
        self._file.write(struct.pack("<II", _SKIPPABLE_MAGIC, len(table)) + table)
        self._file.close()


class ArchiveReader:
    """Reads single frames of an archive by its seek table."""

    def __init__(self, address: str):
        self._file = open_file(address)
        size = self._file.size()
        self._file.seek(size - _FOOTER.size)
        frames, _, magic = _FOOTER.unpack(self._file.read(_FOOTER.size))
        if magic != _SEEKABLE_MAGIC:
            raise ValueError(f"no seek table in {address}")
        self._file.seek(size - _FOOTER.size - 8 * frames)
        self._frames, start = [], 0
        for packed, unpacked in struct.iter_unpack("<II", self._file.read(8 * frames)):
            self._frames.append((start, packed, unpacked))
            start += packed

    def frame(self, number: int) -> memoryview:
        start, packed, unpacked = self._frames[number]
        self._file.seek(start)
        return memoryview(zstandard.ZstdDecompressor().decompress(self._file.read(packed), max_output_size=unpacked))

    def close(self) -> None:
        self._file.close()


def _write(folder: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archive = None
        for batch in batches:
            if not batch.num_rows:
                continue
            archive = archive or _ArchiveWriter(folder)
            ids = batch.column(0).to_pylist()
            places = [
                archive.add(_record(page_id, url.as_py(), html.as_py(), refers_to.as_py()))
                for page_id, url, html, refers_to in zip(ids, *batch.columns[1:], strict=True)
            ]
            frames, offsets = zip(*places, strict=True)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([archive.address] * len(ids)),
                    batch.column(0),
                    pa.array(frames, pa.int32()),
                    pa.array(offsets, pa.int64()),
                ],
                ["archive", "page_id", "frame", "offset"],
            )
        if archive:
            archive.close()

    return write


def _read(with_payload: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    schema = pa.schema(
        [("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string())]
        + [("record_type", pa.string()), ("refers_to", pa.int64()), ("url", pa.string()), ("payload", pa.binary())]
    )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        address, archive = None, None
        for batch in batches:
            for place in batch.to_pylist():
                if place["archive"] != address:
                    if archive:
                        archive.close()
                    address, archive = place["archive"], ArchiveReader(place["archive"])
                frame = archive.frame(place["frame"])
                rows = [_parse(frame, offset) for offset in place["offsets"]]
                if not with_payload:
                    rows = [(*row[:-1], None) for row in rows]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(values, field.type) for values, field in zip(zip(*rows, strict=True), schema, strict=True)],
                    schema=schema,
                )
        if archive:
            archive.close()

    return read


def write_archives(pages: DataFrame) -> DataFrame:
    """Write one WARC record per row of ``pages`` and return the index of the archives.

    ``pages`` has ``page_id``, ``url`` and ``html``; other columns are ignored.
    The payload is the html in UTF-8, empty if null. Of pages with equal
    payloads, the one with the largest ``page_id`` is written as a response and
    smaller ones as revisits of it. A row without ``page_id`` is a response.

    Returns ``archive``, ``page_id``, ``frame`` and ``offset`` (in the
    decompressed frame) per record. Archives lie in a new folder of the shared
    folder; a task that runs twice writes a second file, which no index names.
    """
    digest = F.sha1(F.coalesce(F.col("html"), F.lit("")).cast("binary"))
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html")
    narrow = pages.select("page_id", digest.alias("digest"))
    largest = narrow.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).filter("n > 1")
    revisits = narrow.join(largest.drop("n"), "digest").filter("page_id < refers_to").distinct()
    linked = pages.withColumn("digest", digest).join(written(revisits, "revisits"), ["page_id", "digest"], "left")
    folder = new_folder(pages.sparkSession, "warc")
    index = linked.select("page_id", "url", "html", "refers_to").mapInArrow(_write(folder), _INDEX)
    return written(index, "warc-index")


def read_archives(index: DataFrame, with_payload: bool = True) -> DataFrame:
    """Read the records that ``index`` names, one frame at a time.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest`` (base32 SHA-1),
    ``record_type`` (response or revisit), ``refers_to`` (the response's
    ``page_id`` for revisits), ``url`` and ``payload`` (null for revisits, or
    if not asked for). Payloads are checked against their digests.
    """
    frames = index.groupBy("archive", "frame").agg(F.sort_array(F.collect_list("offset")).alias("offsets"))
    # The rows are small but each stands for a whole frame, so the number of tasks follows the frames.
    tasks = 1 + index.select("archive", "frame").distinct().count() // FRAMES_PER_TASK
    frames = frames.repartition(tasks, "archive", "frame").sortWithinPartitions("archive", "frame")
    return frames.mapInArrow(_read(with_payload), _RECORDS)
