"""WARC archives compressed with Zstandard: one frame per record, the dictionary in a leading skippable frame.

An archive is written and read as a stream, a record at a time. The frame layout follows the public ``.warc.zst``
convention: readers load the dictionary from the first frame and can then decode any record by its offset alone.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from typing import BinaryIO

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger.llm.files import create_file, new_name, open_file
from cardledger.session import Stages, table_path

DICTIONARY_FRAME = 0x184D2A5D
ZSTD_FRAME = 0xFD2FB528
VERSION = b"WARC/1.1"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
DICTIONARY_BYTES = 64 << 10
SAMPLE_BYTES = 2 << 20
CHUNK = 1 << 20
_WRITTEN = "archive string"
_READ = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                   ("record_type", pa.string()), ("refers_to", pa.int64()), ("url", pa.string()),
                   ("archive", pa.string()), ("offset", pa.int64()), ("payload", pa.binary())])
_READ_DDL = ("page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint, "
             "url string, archive string, offset bigint, payload binary")
BATCH_BYTES = 16 << 20


class DamagedArchive(ValueError):
    """An archive whose frames, headers, lengths or digests contradict each other."""


@dataclass
class Record:
    offset: int
    headers: dict[str, str]
    http: dict[str, str]
    payload: bytes


def sha1_base32(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _head(first: bytes, fields: dict[str, object]) -> bytes:
    """A header block; line breaks in a value would end it early and become spaces."""
    lines = [f"{k}: {' '.join(str(v).splitlines())}".encode() for k, v in fields.items() if v is not None]
    return b"\r\n".join([first, *lines, b"", b""])


def record_bytes(record_id: str, uri: str | None, payload: bytes, digest: str, refers_to: str | None = None) -> bytes:
    """One record. A revisit has the HTTP header of its page, with the payload's length, but not the payload."""
    http = _head(b"HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)})
    block = http if refers_to is not None else http + payload
    return _head(VERSION, {
        "WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": "1970-01-01T00:00:00Z", "WARC-Target-URI": uri, "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Profile": None if refers_to is None else REVISIT_PROFILE,
        "WARC-Refers-To": None if refers_to is None else f"<{refers_to}>",
        "Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}) + block + b"\r\n\r\n"


def write_archive(stream: BinaryIO, records: Iterator[bytes]) -> None:
    """Write records, with a dictionary trained on the first of them if there are enough to learn from."""
    first: list[bytes] = []
    held = 0
    for record in records:
        first.append(record)
        held += len(record)
        if held >= SAMPLE_BYTES:
            break
    dictionary = None
    if len(first) >= 16:
        try:
            dictionary = zstandard.train_dictionary(DICTIONARY_BYTES, [r[:SAMPLE_BYTES // 16] for r in first])
            data = dictionary.as_bytes()
            stream.write(struct.pack("<II", DICTIONARY_FRAME, len(data)) + data)
        except zstandard.ZstdError:  # too little in common
            dictionary = None
    compress = zstandard.ZstdCompressor(level=3, dict_data=dictionary, write_checksum=True).compress
    for part in (first, records):
        for record in part:
            stream.write(compress(record))


def _fields(lines: list[bytes], what: str) -> dict[str, str]:
    found = {}
    for line in lines:
        name, colon, value = line.partition(b":")
        if not colon or not name:
            raise DamagedArchive(f"{what}: not a header line: {line[:80]!r}")
        found[name.decode().lower()] = value.decode().strip()
    return found


def _length(fields: dict[str, str], what: str) -> int:
    value = fields.get("content-length", "")
    if not value.isdecimal():
        raise DamagedArchive(f"{what}: no valid Content-Length")
    return int(value)


def parse_record(data: bytes, offset: int) -> Record:
    """Split a record into headers and payload, and check its lengths and digest."""
    what = f"record at {offset}"
    head, end, rest = data.partition(b"\r\n\r\n")
    version, *lines = head.split(b"\r\n")
    if not end or not version.startswith(b"WARC/1."):
        raise DamagedArchive(f"{what}: no WARC header")
    headers = _fields(lines, what)
    if missing := {"warc-type", "warc-record-id", "warc-date"} - headers.keys():
        raise DamagedArchive(f"{what}: lacks {sorted(missing)}")
    length = _length(headers, what)
    if len(rest) != length + 4 or rest[length:] != b"\r\n\r\n":
        raise DamagedArchive(f"{what}: Content-Length {length}, but {len(rest) - 4} bytes")
    http_head, end, payload = rest[:length].partition(b"\r\n\r\n")
    if not end:
        raise DamagedArchive(f"{what}: no HTTP header")
    http = _fields(http_head.split(b"\r\n")[1:], what)
    if headers["warc-type"] == "response":
        if _length(http, what) != len(payload):
            raise DamagedArchive(f"{what}: the payload has {len(payload)} bytes, its header says otherwise")
        if headers.get("warc-payload-digest") != f"sha1:{sha1_base32(payload)}":
            raise DamagedArchive(f"{what}: the payload doesn't match its digest")
    return Record(offset, headers, http, payload)


def read_archive(stream: BinaryIO) -> Iterator[Record]:
    """The records of an archive, in order, holding one record and one chunk of the file at a time."""
    data, offset = stream.read(CHUNK), 0
    dictionary = None
    if data[:4] == struct.pack("<I", DICTIONARY_FRAME):
        size = struct.unpack("<I", data[4:8])[0]
        while len(data) < 8 + size and (more := stream.read(CHUNK)):
            data += more
        held = data[8:8 + size]
        if len(held) != size:
            raise DamagedArchive("the dictionary is cut off")
        if held[:4] == struct.pack("<I", ZSTD_FRAME):  # dictionaries may be compressed themselves
            held = zstandard.ZstdDecompressor().decompressobj().decompress(held)
        dictionary = zstandard.ZstdCompressionDict(held)
        data, offset = data[8 + size:], 8 + size
    decompressor = zstandard.ZstdDecompressor(dict_data=dictionary)
    while data or (data := stream.read(CHUNK)):
        frame, parts, used = decompressor.decompressobj(), [], 0
        while not frame.eof:
            if not data and not (data := stream.read(CHUNK)):
                raise DamagedArchive(f"record at {offset}: the frame is cut off")
            try:
                parts.append(frame.decompress(data))
            except zstandard.ZstdError as error:
                raise DamagedArchive(f"record at {offset}: {error}") from error
            used += len(data) - len(frame.unused_data)
            data = frame.unused_data
        yield parse_record(b"".join(parts), offset)
        offset += used


def page_record_id(page_id: int | None) -> str:
    return f"urn:page:{'' if page_id is None else page_id}"


def _page_id(reference: str | None) -> int | None:
    number = (reference or "").strip("<>").removeprefix("urn:page:")
    return int(number) if number else None


def with_revisits(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """``page_id, url, payload, refers_to``: pages whose payload another page has refer to that with the largest id.

    Payloads are the html in UTF-8, empty for null. Those under ``least_bytes`` are always kept in full. Rows that
    share the largest ``page_id`` are all kept in full.
    """
    rows = pages.select(F.col("page_id").cast("bigint").alias("page_id"), "url",
                        F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    shared = (rows.where(F.length("payload") >= least_bytes).groupBy("digest")
              .agg(F.max("page_id").alias("kept"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"))
    refers = F.when((F.col("page_id") < F.col("kept")) | F.col("page_id").isNull(), F.col("kept"))
    return rows.join(shared, "digest", "left").select("page_id", "url", "payload", refers.alias("refers_to"))


def write_archives(pages: DataFrame, folder: str, stage: Stages) -> DataFrame:
    """Write ``page_id, url, payload, refers_to`` as archives, one for each task; returns their paths."""
    def records(batches):
        for batch in batches:
            for row in batch.to_pylist():
                refers_to = None if row["refers_to"] is None else page_record_id(row["refers_to"])
                yield record_bytes(page_record_id(row["page_id"]), row["url"], row["payload"],
                                   sha1_base32(row["payload"]), refers_to)

    def write(batches):
        path = f"{new_name(folder)}.warc.zst"
        with create_file(path) as stream:
            write_archive(stream, records(batches))
        yield pa.RecordBatch.from_pydict({"archive": [path]})

    return stage(pages.mapInArrow(write, _WRITTEN), "archives")


def read_archives(archives: DataFrame, with_payload: bool = True) -> DataFrame:
    """The records of ``archive`` paths, each archive read by one task as a stream.

    Returns ``page_id, payload_bytes, payload_digest, record_type, refers_to, url, archive, offset, payload``. Bytes
    and digest are those of the full payload; a revisit has no ``payload`` itself, nor has any row unless
    ``with_payload``. A damaged archive fails the read.
    """
    def rows(path: str):
        with open_file(path) as stream:
            for r in read_archive(stream):
                yield {"page_id": _page_id(r.headers["warc-record-id"]), "payload_bytes": int(r.http["content-length"]),
                       "payload_digest": r.headers["warc-payload-digest"].removeprefix("sha1:"),
                       "record_type": r.headers["warc-type"], "refers_to": _page_id(r.headers.get("warc-refers-to")),
                       "url": r.headers.get("warc-target-uri"), "archive": path, "offset": r.offset,
                       "payload": r.payload if with_payload and r.headers["warc-type"] == "response" else None}

    def read(batches):
        for batch in batches:
            for path in batch.column("archive").to_pylist():
                held, size = [], 0
                for row in rows(path):
                    held.append(row)
                    size += 200 + len(row["payload"] or b"")
                    if size >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(held, schema=_READ)
                        held, size = [], 0
                if held:
                    yield pa.RecordBatch.from_pylist(held, schema=_READ)

    return archives.select("archive").repartition(max(1, archives.count())).mapInArrow(read, _READ_DDL)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, copies as revisits, and list the records that the archives hold."""
    stage = Stages(spark, "warc")
    pages = spark.read.parquet(table_path(folder, "pages"))
    archives = write_archives(with_revisits(pages), f"{stage.root}/archives", stage)
    return read_archives(archives, with_payload=False).drop("payload")
