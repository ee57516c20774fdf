"""WARC archives as seekable Zstandard bundles.

Records are grouped into frames that decompress on their own.  A seek table in a skippable frame
ends each bundle, and an index maps every record to its bundle, frame and offset in the frame, so
one record costs one small read.  A payload seen before is stored once; its later records are
revisits that refer to the first.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pandas as pd
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.common import stored
from kestrel.session import fresh_dir, local_path, ship_package
from kestrel.sources.tables import read_table

#: Payloads under this many bytes are always stored.
MIN_REVISIT_BYTES = 100
FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 1 << 30
#: Frames that a task unpacks, one after the other.
FRAMES_PER_TASK = 32
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_ID = "<urn:x-page:{}>"
INDEX = "page_id long, bundle string, frame int, offset long, length long"
RECORDS = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"


def _store(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of ``folder``, which tasks on any machine can reach."""
    path = local_path(folder)
    return fs.FileSystem.from_uri(folder) if path is None else (fs.LocalFileSystem(), path)


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC/1.1 record with an HTTP response; a revisit keeps the HTTP header alone."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    revisit = refers_to is not None
    block = http if revisit else http + payload
    head = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: {RECORD_ID.format('' if page_id is None else page_id)}",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha256:{digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if url:
        head.append("WARC-Target-URI: " + quote(url, safe="%/:=&?~#+!$,;'@()*[]"))
    if revisit:
        head += [f"WARC-Profile: {REVISIT_PROFILE}", f"WARC-Refers-To: {RECORD_ID.format(refers_to)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse(data: bytes, at: int = 0) -> tuple[dict, int]:
    """The record at offset ``at`` of a frame, as a row of ``RECORDS``, and where the next begins.

    A stored payload whose digest is not the recorded one raises ``ValueError``.
    """
    end = data.index(b"\r\n\r\n", at)
    fields = dict(line.split(": ", 1) for line in data[at:end].decode().split("\r\n")[1:])
    start = end + 4
    stop = start + int(fields["Content-Length"])
    body = data.index(b"\r\n\r\n", start) + 4
    http = dict(line.split(": ", 1) for line in data[start : body - 4].decode().split("\r\n")[1:])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    revisit = fields["WARC-Type"] == "revisit"
    payload = None if revisit else data[body:stop]
    if payload is not None and hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(f"{fields['WARC-Record-ID']}: the payload does not have its digest")

    def page(value: str | None) -> int | None:
        number = (value or "").removeprefix("<urn:x-page:").removesuffix(">")
        return int(number) if number else None

    return {
        "page_id": page(fields["WARC-Record-ID"]),
        "payload_bytes": int(http["Content-Length"]),
        "payload_digest": digest,
        "record_type": fields["WARC-Type"],
        "refers_to": page(fields.get("WARC-Refers-To")),
        "payload": payload,
    }, stop + 4


class BundleWriter:
    """Writes one bundle; ``add`` says where a record went."""

    def __init__(self, folder: str) -> None:
        self.store, path = _store(folder)
        self.name = f"{uuid.uuid4().hex}.warc.zst"
        self.out = self.store.open_output_stream(f"{path}/{self.name}", compression=None)
        self.frames: list[tuple[int, int]] = []
        self.waiting: list[bytes] = []
        self.held = self.written = 0

    def add(self, data: bytes) -> tuple[str, int, int, int]:
        place = (self.name, len(self.frames), self.held, len(data))
        self.waiting.append(data)
        self.held += len(data)
        if self.held >= FRAME_BYTES:
            self._end_frame()
        return place

    def _end_frame(self) -> None:
        packed = zstandard.ZstdCompressor(level=3).compress(b"".join(self.waiting))
        self.out.write(packed)
        self.frames.append((len(packed), self.held))
        self.written += len(packed)
        self.waiting, self.held = [], 0

    def close(self) -> None:
        if self.waiting:
            self._end_frame()
        table = b"".join(struct.pack("<II", *f) for f in self.frames) + struct.pack("<IBI", len(self.frames), 0, SEEKABLE)
        self.out.write(struct.pack("<II", SKIPPABLE, len(table)) + table)
        self.out.close()


class BundleReader:
    """Reads single frames of a bundle by its seek table."""

    def __init__(self, folder: str, name: str) -> None:
        store, path = _store(folder)
        self.file = store.open_input_file(f"{path}/{name}")
        size = self.file.size()
        count, _, magic = struct.unpack("<IBI", self.file.read_at(9, size - 9))
        if magic != SEEKABLE:
            raise ValueError(f"{name} has no seek table")
        table = self.file.read_at(8 * count, size - 9 - 8 * count)
        self.frames, at = [], 0
        for packed, full in struct.iter_unpack("<II", table):
            self.frames.append((at, packed, full))
            at += packed

    def frame(self, number: int) -> bytes:
        at, packed, full = self.frames[number]
        return zstandard.ZstdDecompressor().decompress(self.file.read_at(packed, at), max_output_size=full)


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write a record for each row of ``pages (page_id, url, html)`` and return the index.

    Of rows with equal payloads of ``MIN_REVISIT_BYTES`` or more, those with the smallest
    ``page_id`` are responses and the others revisit it.  A null ``html`` is an empty payload; a row
    without an id is a response.  Rows stay in the task that reads them: only digests are
    shuffled, unless the table of repeated payloads is too large to send to every task.
    """
    ship_package(pages.sparkSession)
    store, path = _store(folder)
    store.create_dir(path, recursive=True)
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    digest = F.when(F.octet_length(payload) >= MIN_REVISIT_BYTES, F.sha2(payload, 256))
    first = stored(
        pages.select(digest.alias("repeated"), "page_id")
        .where(F.col("repeated").isNotNull())
        .groupBy("repeated")
        .agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
        .where("n > 1")
        .drop("n"),
        "repeated_payloads",
    )
    rows = (
        pages.select("page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("digest"), digest.alias("repeated"))
        .join(first, "repeated", "left")
        .select("page_id", "url", "payload", "digest", F.when(F.col("page_id") > F.col("first"), F.col("first")).alias("refers_to"))
    )

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bundle = None
        for batch in batches:
            places = []
            for page_id, url, payload, digest, refers_to in zip(*(batch[c].astype(object) for c in batch), strict=True):
                ids = (None if pd.isna(x) else int(x) for x in (page_id, refers_to))
                own, other = ids
                bundle = bundle or BundleWriter(folder)
                places.append((own, *bundle.add(record(own, url, payload, digest, other, date))))
                if bundle.written >= BUNDLE_BYTES:
                    bundle.close()
                    bundle = None
            found = pd.DataFrame(places, columns=["page_id", "bundle", "frame", "offset", "length"])
            yield found.astype({"page_id": "Int64"})
        if bundle:
            bundle.close()

    return stored(rows.mapInPandas(write, INDEX), "warc_index")


def read_archives(index: DataFrame, folder: str) -> DataFrame:
    """Every record of the frames that ``index`` names, as rows of ``RECORDS``.

    The list of frames is tiny beside what they hold, so they are dealt to a number of tasks that follows their number.
    """
    ship_package(index.sparkSession)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        name, bundle = None, None
        for batch in batches:
            for wanted, number in zip(batch["bundle"], batch["frame"], strict=True):
                if wanted != name:
                    name, bundle = wanted, BundleReader(folder, wanted)
                data, at, found = bundle.frame(number), 0, []
                while at < len(data):
                    row, at = parse(data, at)
                    found.append(row)
                yield pd.DataFrame(found).astype({"page_id": "Int64", "refers_to": "Int64"})

    frames = stored(index.select("bundle", "frame").distinct(), "warc_frames")
    tasks = -(-frames.count() // FRAMES_PER_TASK) or 1
    return frames.repartition(tasks, "bundle", "frame").sortWithinPartitions("bundle", "frame").mapInPandas(read, RECORDS)


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """Only the records that ``index`` lists, each found by its offset in its frame."""
    ship_package(index.sparkSession)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for (name, number), wanted in batch.groupby(["bundle", "frame"]):
                data = BundleReader(folder, name).frame(number)
                found = pd.DataFrame([parse(data, at)[0] for at in wanted["offset"]])
                yield found.astype({"page_id": "Int64", "refers_to": "Int64"})

    return index.mapInPandas(read, RECORDS)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all ``pages`` and return what the archives hold."""
    folder = fresh_dir(spark, "warc")
    index = write_archives(read_table(spark, data_dir, "pages"), folder)
    return read_archives(index, folder).drop("payload")
