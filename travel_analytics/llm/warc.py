"""Web archives compressed with Zstandard: one frame per record, dictionary in front.

An archive begins with a skippable frame that holds the dictionary its records
were compressed with.  Each record is a frame of its own, so a reader can start
at any record and decode one at a time.  Tasks write and read whole archives in
a shared folder; nothing passes through the driver but the dictionary.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from travel_analytics.llm.storage import shared_folder, stored

# The magic number of the skippable frame with the dictionary, and that of an ordinary frame.
DICTIONARY_MAGIC = 0x184D2A5D
FRAME_MAGIC = b"\x28\xb5\x2f\xfd"

# Payloads of fewer bytes are always stored, even when another record has the same one.
MIN_REVISIT_BYTES = 1000

# A new archive begins when one holds this many compressed bytes.
ARCHIVE_BYTES = 64 << 20

# The dictionary is trained on so many pages at most, the first bytes of each.
DICTIONARY_PAGES, PAGE_BYTES, DICTIONARY_BYTES = 400, 4096, 32768

REQUIRED_HEADERS = ("WARC-Type", "WARC-Record-ID", "WARC-Date", "Content-Length")


def _record(page_id, url, payload: bytes, size: int, digest: str, refers_to, date: str) -> bytes:
    """One record; a revisit has the response's HTTP header but not its payload."""
    http = ("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {size}\r\n\r\n").encode()
    block = http if refers_to is not None else http + payload
    uri = "".join(c for c in url or "" if c.isprintable() and c != " ") or f"urn:page:{page_id}"
    head = [f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <urn:page:{page_id}>", f"WARC-Date: {date}",
            f"WARC-Target-URI: {uri}", "Content-Type: application/http; msgtype=response",
            "WARC-Payload-Digest: sha1:" + base64.b32encode(bytes.fromhex(digest)).decode()]
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    head.append(f"Content-Length: {len(block)}")
    return "\r\n".join(["WARC/1.1", *head, "", ""]).encode() + block + b"\r\n\r\n"


def train_dictionary(pages: DataFrame) -> bytes:
    """A compression dictionary from a bounded sample of pages; empty when they are too few.

    Only the size of the archives depends on it.
    """
    start = F.encode(F.substring("html", 1, PAGE_BYTES), "UTF-8")
    rows = (pages.where(F.col("html").isNotNull()).select(start.alias("html"))
            .limit(DICTIONARY_PAGES).collect())
    samples = [bytes(r.html) for r in rows if r.html]
    if sum(map(len, samples)) < 10 * DICTIONARY_BYTES or len(samples) < 20:
        return b""
    return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()


def with_revisits(pages: DataFrame, min_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """Add payload, size, digest and refers_to, the page that stores the same payload.

    Of equal payloads of `min_bytes` or more, the largest page_id stores it.
    Ids are counted before the join, with one partial result a task, and large
    groups of copies can be split over tasks in the join.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    rows = pages.select("page_id", "url", payload.alias("payload"),
                        F.octet_length(payload).cast("long").alias("size"),
                        F.sha1(payload).alias("digest"))
    kept = stored(rows.where(F.col("size") >= min_bytes).groupBy("digest")
                  .agg(F.max("page_id").alias("newest"), F.count(F.lit(1)).alias("copies"))
                  .where("copies > 1").select("digest", "newest"), "payload-copies")
    return (rows.join(kept, "digest", "left")
            .withColumn("refers_to", F.when(F.col("newest") != F.col("page_id"), F.col("newest")))
            .drop("newest"))


def write_archives(records: DataFrame, folder: str, dictionary: bytes = b"",
                   archive_bytes: int = ARCHIVE_BYTES, date: str = "2025-01-01T00:00:00Z") -> DataFrame:
    """Write `records` (page_id, url, payload, size, digest, refers_to) to archives in `folder`.

    Returns the stored list of archives: archive (its address) and records.  Each
    attempt of a task writes files of its own; only those of finished tasks are
    in the list, so a lost executor leaves no record twice.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root)
        packer = zstandard.ZstdCompressor(
            level=3, write_checksum=True,
            dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
        out, name, count = None, "", 0

        def finished():
            out.close()
            return pa.RecordBatch.from_pydict({"archive": [name], "records": [count]},
                                              schema=pa.schema([("archive", pa.string()),
                                                                ("records", pa.int64())]))
        for batch in batches:
            for r in batch.to_pylist():
                if out is None:
                    file, count = f"{uuid.uuid4().hex}.warc.zst", 0
                    name, out = f"{folder}/{file}", store.open_output_stream(f"{root}/{file}")
                    if dictionary:
                        out.write(struct.pack("<II", DICTIONARY_MAGIC, len(dictionary)) + dictionary)
                out.write(packer.compress(_record(
                    r["page_id"], r["url"], r["payload"], r["size"], r["digest"],
                    r["refers_to"], date)))
                count += 1
                if out.tell() >= archive_bytes:
                    yield finished()
                    out = None
        if out is not None:
            yield finished()

    columns = records.select("page_id", "url", F.when(F.col("refers_to").isNull(), F.col("payload"))
                             .alias("payload"), "size", "digest", "refers_to")
    return stored(columns.mapInArrow(write, "archive string, records long"), "archive-list")


def _frames(stream) -> Iterator[bytes]:
    """Decode an archive frame by frame, holding one record and one piece of input at a time."""
    piece = 1 << 16
    data, codec = stream.read(piece), zstandard.ZstdDecompressor()
    if data[:4] == struct.pack("<I", DICTIONARY_MAGIC):
        size, = struct.unpack("<I", data[4:8])
        while len(data) < 8 + size:
            more = stream.read(8 + size - len(data))
            if not more:
                raise ValueError("the archive ends inside its dictionary")
            data += more
        dictionary, data = data[8:8 + size], data[8 + size:]
        if dictionary[:4] == FRAME_MAGIC:  # the dictionary may be compressed itself
            dictionary = codec.decompressobj().decompress(dictionary)
        codec = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))
    while data := data or stream.read(piece):
        frame, parts = codec.decompressobj(), []
        while True:
            parts.append(frame.decompress(data))
            if frame.eof:
                data = frame.unused_data
                break
            data = stream.read(piece)
            if not data:
                raise ValueError("the archive ends inside a record")
        yield b"".join(parts)


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """The header fields and the block of one record; ValueError when it is not well formed."""
    head, gap, rest = record.partition(b"\r\n\r\n")
    lines = head.decode("utf-8").split("\r\n")
    if not gap or not lines[0].startswith("WARC/1."):
        raise ValueError(f"no record begins here: {record[:40]!r}")
    fields = {}
    for line in lines[1:]:
        name, colon, value = line.partition(":")
        if not colon:
            raise ValueError(f"a header line without a colon: {line[:80]!r}")
        fields[name] = value.strip()
    if missing := [name for name in REQUIRED_HEADERS if name not in fields]:
        raise ValueError(f"missing header fields: {', '.join(missing)}")
    size = int(fields["Content-Length"])
    if len(rest) != size + 4 or rest[size:] != b"\r\n\r\n":
        raise ValueError(f"{fields['WARC-Record-ID']}: its length is not {size} bytes")
    return fields, rest[:size]


def _row(fields: dict[str, str], block: bytes) -> dict:
    http, _, payload = block.partition(b"\r\n\r\n")
    size = next(int(line.split(b":")[1]) for line in http.split(b"\r\n")
                if line.lower().startswith(b"content-length:"))
    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    stores = fields["WARC-Type"] == "response"
    if stores and (len(payload) != size or hashlib.sha1(payload).hexdigest() != digest):
        raise ValueError(f"{fields['WARC-Record-ID']}: the payload does not match its digest")
    number = [None if v in ("", "None") else int(v) for v in (
        fields.get(k, "").removeprefix("<urn:page:").removesuffix(">")
        for k in ("WARC-Record-ID", "WARC-Refers-To"))]
    return {"page_id": number[0], "url": fields["WARC-Target-URI"], "record_type": fields["WARC-Type"],
            "payload_bytes": size, "payload_digest": digest, "refers_to": number[1],
            "payload": payload if stores else None}


def read_archives(archives: DataFrame) -> DataFrame:
    """Read the records of the listed archives (column archive: an address).

    Returns page_id, url, record_type, payload_bytes, payload_digest (hex SHA-1),
    refers_to and payload (null for revisits).  A record with a wrong length,
    header or digest raises ValueError.
    """
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                        ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                        ("refers_to", pa.int64()), ("payload", pa.binary())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for address in batch.column(0).to_pylist():
                store, path = fs.FileSystem.from_uri(address)
                rows, held = [], 0
                with store.open_input_stream(path) as stream:
                    for record in _frames(stream):
                        rows.append(_row(*parse_record(record)))
                        held += len(record)
                        if held >= 4 << 20:
                            yield pa.RecordBatch.from_pylist(rows, schema=schema)
                            rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema=schema)

    # One archive a task, whatever files the list itself is stored in.
    tasks = max(1, min(archives.count(), 100_000))
    return (archives.select("archive").repartition(tasks)
            .mapInArrow(read, "page_id long, url string, record_type string, payload_bytes long, "
                              "payload_digest string, refers_to long, payload binary"))


def archive_pages(spark: SparkSession, pages: DataFrame) -> DataFrame:
    """Write `pages` (page_id, url, html) to archives in the shared folder and read them back.

    Null html is an empty payload.  Rows that share the largest page_id of a
    group of copies are all stored.
    """
    folder = shared_folder(spark, "archives")
    folder = folder if "://" in folder else "file://" + folder.removeprefix("file:")
    return read_archives(write_archives(with_revisits(pages), folder, train_dictionary(pages)))
