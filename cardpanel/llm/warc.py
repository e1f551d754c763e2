"""WARC archives as seekable Zstandard bundles.

Records are grouped into frames that can be decompressed on their own. A bundle ends
in a seek table of its frames (the public seekable format, a frame that ordinary
decoders skip), and an index maps each record to its frame and its place in it, so one
record costs one frame to read. Bundles are rows of a table: Spark writes and reads
them in any store, and each `content` is a complete .warc.zst file.

Of records with equal payloads only the one with the largest id is stored in full; the
others are revisit records that refer to it.
"""

from __future__ import annotations

import hashlib
import re
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Uncompressed bytes of a frame and of a bundle, exceeded by their last record at most.
FRAME_BYTES, BUNDLE_BYTES = 1 << 20, 64 << 20
#: Smaller payloads are always stored in full.
LEAST_REVISIT_BYTES = 1000
#: Revisits sent to all executors at most; more are joined by a shuffle.
BROADCAST_REVISITS = 1_000_000
#: Magic numbers of a skippable frame and of the seek table's footer.
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
#: Date of the records unless the caller names another, so that a rerun writes the same bytes.
WRITTEN = "1970-01-01T00:00:00Z"

_BUNDLE = ("bundle string, content binary, "
           "records array<struct<page_id:string,frame:int,offset:long,length:long>>")


def _record(page: dict, written: str) -> bytes:
    refers_to = page["refers_to"]
    own_id = f"urn:page:{page['page_id']}" if page["page_id"] is not None else f"urn:sha1:{page['payload_digest']}"
    block = HTTP_HEAD + ((page["html"] or "").encode() if refers_to is None else b"")
    head = [b"WARC/1.1", b"WARC-Type: " + (b"response" if refers_to is None else b"revisit"),
            f"WARC-Record-ID: <{own_id}>".encode(), f"WARC-Date: {written}".encode(),
            f"WARC-Payload-Digest: sha1:{page['payload_digest']}".encode(), f"X-Payload-Length: {page['payload_bytes']}".encode()]
    if page["url"]:
        # Line breaks and other control characters would end the header.
        target = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", page["url"])
        head.append(f"WARC-Target-URI: {target}".encode())
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>".encode(),
                 b"WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    head += [b"Content-Type: application/http; msgtype=response", b"Content-Length: %d" % len(block)]
    return b"\r\n".join(head) + b"\r\n\r\n" + block + b"\r\n\r\n"


class _Bundle:
    def __init__(self):
        self.frames, self.sizes, self.records, self.open, self.length = [], [], [], [], 0

    def add(self, page_id: str, record: bytes) -> None:
        self.records.append({"page_id": page_id, "frame": len(self.frames), "offset": self.length, "length": len(record)})
        self.open.append(record)
        self.length += len(record)
        if self.length >= FRAME_BYTES:
            self.close_frame()

    def close_frame(self) -> None:
        if self.open:
            self.frames.append(zstandard.ZstdCompressor(level=3).compress(b"".join(self.open)))
            self.sizes.append((len(self.frames[-1]), self.length))
            self.open, self.length = [], 0

    def finish(self) -> pa.RecordBatch:
        self.close_frame()
        table = b"".join(struct.pack("<II", *s) for s in self.sizes) + struct.pack("<IBI", len(self.sizes), 0, SEEKABLE)
        content = b"".join(self.frames) + struct.pack("<II", SKIPPABLE, len(table)) + table
        return pa.RecordBatch.from_arrays(
            [pa.array([hashlib.sha1(content).hexdigest()]), pa.array([content], pa.binary()),
             pa.array([self.records], pa.list_(pa.struct([("page_id", pa.string()), ("frame", pa.int32()),
                                                          ("offset", pa.int64()), ("length", pa.int64())])))],
            ["bundle", "content", "records"])


def write_bundles(pages: DataFrame, written: str = WRITTEN) -> DataFrame:
    """The bundles of all pages (page_id, url, html): bundle (SHA-1 of content), content and records.

    A null html is an empty payload. Every row has a record: one without a page_id is
    never referred to but may revisit a page, and of rows that repeat a page_id each has the payload of
    its own html. An empty table gives no bundles.
    """
    pages = pages.select("page_id", "url", "html")
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    digests = [F.sha1(payload).alias("payload_digest"), F.length(payload).cast("long").alias("payload_bytes")]
    large = pages.select("page_id", *digests).where(F.col("payload_bytes") >= LEAST_REVISIT_BYTES)
    kept = (large.groupBy("payload_digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n"))
            .where("n > 1 and refers_to is not null"))
    revisits = (large.join(kept, "payload_digest").where("page_id is null or page_id <> refers_to")
                .select(F.col("page_id").alias("visitor"), F.col("payload_digest").alias("visited"), "refers_to").distinct())
    few = revisits.count() <= BROADCAST_REVISITS
    same = F.col("page_id").eqNullSafe(F.col("visitor")) & (F.col("payload_digest") == F.col("visited"))
    rows = pages.select("*", *digests).join(F.broadcast(revisits) if few else revisits, same, "left").select(
        F.col("page_id").cast("string").alias("page_id"), "url", "html", "payload_digest", "payload_bytes",
        F.col("refers_to").cast("string").alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundle, size = _Bundle(), 0
        for batch in batches:
            for i in range(len(batch)):
                page = batch.slice(i, 1).to_pylist()[0]
                record = _record(page, written)
                bundle.add(page["page_id"], record)
                size += len(record)
                if size >= BUNDLE_BYTES:
                    yield bundle.finish()
                    bundle, size = _Bundle(), 0
        if bundle.records:
            yield bundle.finish()

    return rows.mapInArrow(write, _BUNDLE)


def frame_spans(content: bytes) -> list[tuple[int, int]]:
    """Offset and compressed size of each frame, from the seek table at the end."""
    n, _, magic = struct.unpack_from("<IBI", content, len(content) - 9)
    if magic != SEEKABLE:
        raise ValueError("no seek table at the end of the bundle")
    spans, at = [], 0
    for k in range(n):
        size, _ = struct.unpack_from("<II", content, len(content) - 9 - 8 * (n - k))
        spans.append((at, size))
        at += size
    return spans


def _parse(record: bytes) -> dict:
    head, _, block = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = block[:int(fields["Content-Length"])]
    page = lambda name: fields[name][len("<urn:page:"):-1] if fields.get(name, "").startswith("<urn:page:") else None
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    payload = block[len(HTTP_HEAD):]
    if fields["WARC-Type"] == "response" and hashlib.sha1(payload).hexdigest() != digest:
        raise ValueError(f"the payload of page {page('WARC-Record-ID')} differs from its digest")
    return {"page_id": page("WARC-Record-ID"), "url": fields.get("WARC-Target-URI"), "payload_bytes": int(fields["X-Payload-Length"]),
            "payload_digest": digest, "record_type": fields["WARC-Type"], "refers_to": page("WARC-Refers-To"),
            "payload": payload if fields["WARC-Type"] == "response" else None}


def read_record(content: bytes, frame: int, offset: int, length: int) -> dict:
    """One record, by its entry in the bundle's index; decompresses one frame."""
    at, size = frame_spans(content)[frame]
    return _parse(zstandard.ZstdDecompressor().decompress(content[at:at + size])[offset:offset + length])


def read_bundles(bundles: DataFrame, payloads: bool = True) -> DataFrame:
    """All records: page_id and refers_to as text, url, payload_bytes, payload_digest, record_type and,
    if asked for, payload (null for revisits). Payloads are checked against their digests."""
    names = ["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to"] + ["payload"] * payloads
    kinds = [pa.int64() if n == "payload_bytes" else pa.binary() if n == "payload" else pa.string() for n in names]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                content, records = batch["content"][i].as_py(), batch["records"][i].as_py()
                for frame, (at, size) in enumerate(frame_spans(content)):
                    data = zstandard.ZstdDecompressor().decompress(content[at:at + size])
                    rows = [_parse(data[r["offset"]:r["offset"] + r["length"]]) for r in records if r["frame"] == frame]
                    yield pa.RecordBatch.from_arrays([pa.array([r[n] for r in rows], k) for n, k in zip(names, kinds)], names)

    schema = "page_id string, url string, payload_bytes long, payload_digest string, record_type string, refers_to string"
    return bundles.select("content", "records").mapInArrow(read, schema + ", payload binary" * payloads)
