"""WARC archives compressed with a Zstandard dictionary of their own.

The dictionary is trained on records that are archived and stands in a skippable
frame at the start of each file; every record is a frame of its own, so a reader
can start at any record. Of pages with equal payloads only the first is stored as
a response; the others are revisit records that point to it.

Archives get fresh names, and the list of them is a table that is committed
after them: a task that runs twice leaves a stray file, never a double record.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.llm.tables import partitions, saved
from fleetpulse.sources.stores import work_dir

DICTIONARY_FRAME = 0x184D2A5D
DICTIONARY_BYTES = 64 << 10
#: The dictionary is fitted on this many records at most, of at most so many bytes each.
SAMPLE_RECORDS = 500
SAMPLE_RECORD_BYTES = 64 << 10
ARCHIVE_BYTES = 64 << 20

_PAGE = "<urn:page:{}>"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_READ = "page_id long, payload binary, payload_bytes long, payload_digest string, record_type string, refers_to long"


def _record(page_id: int | None, url: str | None, payload: bytes | None, size: int, sha1: str, first: int | None, date: str) -> bytes:
    """A response record, or a revisit record if ``first`` names another page."""
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = head if payload is None else head + payload
    fields = {
        "WARC-Type": "response" if payload is not None else "revisit",
        "WARC-Record-ID": _PAGE.format("" if page_id is None else page_id),
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or ""),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(sha1)).decode(),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if payload is None:
        fields |= {"WARC-Profile": _PROFILE, "WARC-Refers-To": _PAGE.format(first)}
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()).encode() + b"\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str | None = None, date: str = "2025-01-01T00:00:00Z") -> DataFrame:
    """Archive one record for each row of ``pages`` (page_id, url, html); returns the list of archives.

    A null html is an empty payload. Of rows with equal payloads, those with the
    smallest page_id are responses. Rows without page_id are responses unless a
    row with one has their payload. Other columns are not read. Without a folder,
    a new one is made in the checkpoint folder.
    """
    folder = folder or work_dir(pages.sparkSession, "archives")
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", payload.alias("payload")).withColumn("sha1", F.sha1("payload"))
    size = F.max(F.octet_length("payload")).cast("long")
    payloads = saved(rows.groupBy("sha1").agg(F.min("page_id").alias("first"), size.alias("size")), "payloads")
    # Each payload once: copies would crowd out the others and teach the dictionary nothing.
    chosen = payloads.where(F.col("size") <= SAMPLE_RECORD_BYTES).orderBy("sha1").limit(SAMPLE_RECORDS).select("sha1")
    small = rows.join(F.broadcast(chosen), "sha1").dropDuplicates(["sha1"]).orderBy("sha1")
    dictionary = _train([_record(r.page_id, r.url, bytes(r.payload), len(r.payload), r.sha1, None, date) for r in small.collect()])
    typed = rows.join(payloads, "sha1")
    stored = F.when(F.col("first").isNull() | F.col("page_id").eqNullSafe(F.col("first")), F.col("payload"))
    typed = typed.select("page_id", "url", stored.alias("payload"), "size", "sha1", "first")
    return saved(typed.mapInArrow(_write(folder, dictionary, date), "path string, n_records long"), "archive-list")


def _train(samples: list[bytes]) -> bytes:
    """A dictionary, or none where the records are too few to fit one."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b""


def _write(folder: str, dictionary: bytes, date: str):
    def archive(rows: Iterator[dict]) -> Iterator[dict]:
        """Write one archive, up to its size limit."""
        store, path = fs.FileSystem.from_uri(folder)
        store.create_dir(path)
        name = f"pages-{uuid.uuid4().hex}.warc.zst"
        packer = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
        n = 0
        with store.open_output_stream(f"{path}/{name}", compression=None) as file:
            if dictionary:
                file.write(struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary)
            for r in rows:
                file.write(packer.compress(_record(r["page_id"], r["url"], r["payload"], r["size"], r["sha1"], r["first"], date)))
                n += 1
                if file.tell() >= ARCHIVE_BYTES:
                    break
        yield {"path": f"{folder}/{name}", "n_records": n}

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (r for batch in batches for k in range(0, batch.num_rows, 500) for r in batch.slice(k, 500).to_pylist())
        for row in rows:
            # Unlike a generator, a chain leaves the rows open for the next archive when it is dropped.
            yield pa.RecordBatch.from_pylist(list(archive(chain([row], rows))), schema=pa.schema([("path", pa.string()), ("n_records", pa.int64())]))

    return write


def read_archives(archives: DataFrame) -> DataFrame:
    """Records of the listed archives.

    Returns page_id, payload (null for revisits), payload_bytes, payload_digest
    (base32 SHA-1), both of the full payload, record_type, and refers_to (the
    response's page_id for revisits).
    """
    return archives.select("path").repartition(partitions(archives.sparkSession), "path").mapInArrow(_read, _READ)


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for path in (p for batch in batches for p in batch["path"].to_pylist()):
        store, name = fs.FileSystem.from_uri(path)
        held, size = [], 0
        with store.open_input_file(name) as file:
            for record in _records(file):
                held.append(record)
                size += len(record["payload"] or b"")
                if len(held) == 2000 or size > 8 << 20:
                    yield _batch(held)
                    held, size = [], 0
        yield _batch(held)


def _batch(records: list[dict]) -> pa.RecordBatch:
    kinds = [("page_id", pa.int64()), ("payload", pa.binary()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string())]
    return pa.RecordBatch.from_pylist(records, schema=pa.schema([*kinds, ("refers_to", pa.int64())]))


def _page(uri: str | None) -> int | None:
    number = uri[len("<urn:page:") : -1] if uri else ""
    return int(number) if number else None


def _records(file) -> Iterator[dict]:
    start = file.read(8)
    dictionary = b""
    if len(start) == 8 and struct.unpack("<II", start)[0] == DICTIONARY_FRAME:
        dictionary = file.read(struct.unpack("<II", start)[1])
    else:
        file.seek(0)
    unpacker = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
    for record in _frames(file, unpacker):
        header, rest = record.split(b"\r\n\r\n", 1)
        fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
        head, payload = rest[: int(fields["Content-Length"])].split(b"\r\n\r\n", 1)
        digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
        revisit = fields["WARC-Type"] == "revisit"
        if not revisit and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
            raise ValueError(f"the payload of {fields['WARC-Record-ID']} is damaged")
        yield {
            "page_id": _page(fields["WARC-Record-ID"]),
            "payload": None if revisit else payload,
            "payload_bytes": int(re.search(rb"Content-Length: (\d+)", head)[1]) if revisit else len(payload),
            "payload_digest": digest,
            "record_type": fields["WARC-Type"],
            "refers_to": _page(fields.get("WARC-Refers-To")),
        }


def _frames(file, unpacker: zstandard.ZstdDecompressor) -> Iterator[bytes]:
    """The records of an archive, each a frame of its own."""
    data = file.read(1 << 20)
    while data:
        frame, parts = unpacker.decompressobj(), []
        while not frame.eof:
            if not data:
                raise ValueError("the archive ends within a record")
            parts.append(frame.decompress(data))
            data = frame.unused_data if frame.eof else file.read(1 << 20)
        yield b"".join(parts)
        data = data or file.read(1 << 20)
