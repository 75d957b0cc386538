"""Web archives: writing pages as WARC, normalising the files and reading them back.

Crawlers often deliver a WARC file as one gzip stream, in which no record can be
reached without inflating all before it.  `normalise` inflates such a file once, from
front to back, and writes every record as a gzip member of its own, with an index of
the members' offsets in a file beside it.  Any record can then be read alone.

Records whose payload was seen before become revisits on the way: of equal payloads of
at least `min_bytes`, the record with the smallest page id keeps the payload and the
others refer to it.  Who refers to whom is found on digests alone; pages never move
between tasks.

Files are written by tasks under the folder given, which all machines must share, and
are named afresh by every attempt.  Only files that a finished attempt reports are read.

A null page counts as empty; a null URL gives a record without a target.  Pages with a
null id are written and read like others, but nothing refers to them.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagewise.llm.storage import stored
from pagewise.session import scratch_folder

CHUNK = 1 << 20
GZIP = 16 + zlib.MAX_WBITS
LEVEL = 3
PAGE_URN = "urn:page:"
END = b"\r\n\r\n"


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a folder named the way Spark names it."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "/", uri))


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def headers(block: bytes) -> dict[str, str]:
    """The named fields of a header block, after its first line."""
    lines = block.decode("utf-8").split("\r\n")[1:]
    return dict(line.split(": ", 1) for line in lines if ": " in line)


def record(fields: dict[str, str | None], http: bytes, payload: bytes) -> bytes:
    """One WARC record that holds an HTTP response."""
    fields = {**fields, "Content-Length": str(len(http) + len(payload))}
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return f"WARC/1.1\r\n{head}\r\n".encode() + http + payload + END


def response(page_id, url: str | None, payload: bytes, date: str) -> bytes:
    """A page as a WARC response record."""
    fields = {
        "WARC-Type": "response", "WARC-Record-ID": f"<{PAGE_URN}{'' if page_id is None else page_id}>", "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"[\x00-\x20]", lambda m: f"%{ord(m[0]):02X}", url) if url else None,
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}", "Content-Type": "application/http; msgtype=response"}
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    return record(fields, http, payload)


def revisit(full: bytes, refers_to) -> bytes:
    """The record `full` without its payload, as a revisit of another page's record."""
    head, _, body = full.partition(END)
    http = body.partition(END)[0] + END
    fields = {**headers(head), "WARC-Type": "revisit", "WARC-Refers-To": f"<{PAGE_URN}{refers_to}>",
              "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    return record(fields, http, b"")


def inflate_records(stream: BinaryIO) -> Iterator[bytes]:
    """The records of a gzipped WARC file, read once from front to back.

    Holds one record at a time, however the file is divided into members.
    """
    inflater, held = zlib.decompressobj(GZIP), bytearray()
    need = None
    while True:
        chunk = inflater.unconsumed_tail or inflater.unused_data or stream.read(CHUNK)
        if inflater.eof and chunk:
            inflater = zlib.decompressobj(GZIP)
        data = inflater.decompress(chunk, CHUNK) if chunk else b""
        held += data
        while True:
            if need is None:
                end = held.find(END)
                if end < 0:
                    break
                need = end + len(END) + int(headers(bytes(held[:end]))["Content-Length"]) + len(END)
            if len(held) < need:
                break
            yield bytes(held[:need])
            del held[:need]
            need = None
        if not chunk:
            if held:
                raise ValueError("the archive ends within a record")
            return


def write_monolithic(pages: DataFrame, folder: str, date: str) -> DataFrame:
    """Writes each partition of pages (page_id, url, html) as one gzip stream.

    Returns a row per record: archive, number, page_id, payload_bytes, payload_digest.
    """
    id_type = pages.schema["page_id"].dataType.simpleString()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = open_folder(folder)
        system.create_dir(path)
        name, number = f"{path}/{uuid.uuid4().hex}.warc.gz", 0
        packer = zlib.compressobj(LEVEL, zlib.DEFLATED, GZIP)
        with system.open_output_stream(name, compression=None) as out:
            for batch in batches:
                sizes, sums = [], []
                for page_id, url, html in zip(*(batch.column(i).to_pylist() for i in range(3))):
                    payload = (html or "").encode()
                    out.write(packer.compress(response(page_id, url, payload, date)))
                    sizes.append(len(payload))
                    sums.append(payload_digest(payload))
                count = len(sizes)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name] * count, pa.string()), pa.array(range(number, number + count), pa.int64()),
                     batch.column(0), pa.array(sizes, pa.int64()), pa.array(sums, pa.string())],
                    ["archive", "number", "page_id", "payload_bytes", "payload_digest"])
                number += count
            out.write(packer.flush())

    return pages.select("page_id", "url", "html").mapInArrow(
        write, f"archive string, number long, page_id {id_type}, payload_bytes long, payload_digest string")


def find_revisits(records: DataFrame, min_bytes: int) -> DataFrame:
    """The records whose payload another page holds: archive, number, refers_to."""
    large = records.where(F.col("payload_bytes") >= min_bytes)
    first = large.groupBy("payload_digest").agg(F.min("page_id").alias("refers_to"), F.count(F.lit(1)).alias("copies"))
    return (large.join(first.where("copies > 1 AND refers_to IS NOT NULL"), "payload_digest")
            .where(~F.col("page_id").eqNullSafe(F.col("refers_to"))).select("archive", "number", "refers_to"))


def one_each(archives: DataFrame) -> DataFrame:
    """Deals rows that stand for files to as many tasks, as their few bytes would all fit in one."""
    return archives.repartition(max(archives.count(), 1))


def normalise(records: DataFrame, revisits: DataFrame, folder: str) -> DataFrame:
    """Rewrites every archive named in `records` with a gzip member per record.

    Returns a row per archive: the new file, its index file and its number of records.
    The index has a line per record: offset, length, record id.
    """
    turned = revisits.groupBy("archive").agg(
        F.collect_list(F.struct("number", F.col("refers_to").cast("string").alias("refers_to"))).alias("revisits"))
    archives = records.select("archive").distinct().join(turned, "archive", "left")

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = open_folder(folder)
        system.create_dir(path)
        for batch in batches:
            for row in batch.to_pylist():
                refers = {r["number"]: r["refers_to"] for r in row["revisits"] or ()}
                name, offset, count = f"{path}/{uuid.uuid4().hex}.warc.gz", 0, 0
                with (system.open_input_stream(row["archive"], compression=None) as stream,
                      system.open_output_stream(name, compression=None) as out,
                      system.open_output_stream(f"{name}.idx", compression=None) as index):
                    for number, full in enumerate(inflate_records(stream)):
                        if number in refers:
                            full = revisit(full, refers[number])
                        packer = zlib.compressobj(LEVEL, zlib.DEFLATED, GZIP)
                        member = packer.compress(full) + packer.flush()
                        out.write(member)
                        index.write(f"{offset} {len(member)} {headers(full.partition(END)[0])['WARC-Record-ID']}\n".encode())
                        offset, count = offset + len(member), count + 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name]), pa.array([f"{name}.idx"]), pa.array([count], pa.int64())], ["archive", "index", "records"])

    return one_each(archives).mapInArrow(rewrite, "archive string, index string, records long")


def read_member(stream: BinaryIO, offset: int, length: int) -> bytes:
    """One record of a normalised archive, found by its place in the index."""
    stream.seek(offset)
    return zlib.decompress(stream.read(length), GZIP)


def read_records(archives: DataFrame) -> DataFrame:
    """Reads normalised archives by their index files.

    Returns a row per record: page_id and refers_to as text, url, record_type,
    payload_bytes and payload_digest of the full payload, and html (null for revisits).
    """
    schema = pa.schema([("page_id", pa.string()), ("url", pa.string()), ("record_type", pa.string()),
                        ("refers_to", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                        ("html", pa.string())])

    def rows(archive: str, index: str) -> Iterable[dict]:
        system, _ = open_folder(archive)
        with (system.open_input_file(archive) as stream,
              system.open_input_stream(index, compression=None) as lines):
            for line in lines.read().decode().splitlines():
                offset, length, _ = line.split(" ")
                head, _, body = read_member(stream, int(offset), int(length)).partition(END)
                fields, (http, _, payload) = headers(head), body.removesuffix(END).partition(END)
                digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
                full = fields["WARC-Type"] == "response"
                if full and payload_digest(payload) != digest:
                    raise ValueError(f"{archive}: the payload of {fields['WARC-Record-ID']} doesn't match its digest")
                yield {"page_id": _page(fields["WARC-Record-ID"]), "url": fields.get("WARC-Target-URI"),
                       "record_type": fields["WARC-Type"], "refers_to": _page(fields.get("WARC-Refers-To")),
                       "payload_bytes": int(headers(http)["Content-Length"]), "payload_digest": digest,
                       "html": payload.decode() if full else None}

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive, index in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                held, size = [], 0
                for row in rows(archive, index):
                    held.append(row)
                    size += row["payload_bytes"]
                    if size > 8 * CHUNK or len(held) == 10_000:
                        yield pa.RecordBatch.from_pylist(held, schema)
                        held, size = [], 0
                yield pa.RecordBatch.from_pylist(held, schema)

    return one_each(archives.select("archive", "index")).mapInArrow(
        read, "page_id string, url string, record_type string, refers_to string, payload_bytes long, "
              "payload_digest string, html string")


def _page(record_id: str | None) -> str | None:
    return record_id.strip("<>").removeprefix(PAGE_URN) or None if record_id else None


def archive_pages(pages: DataFrame, folder: str | None = None, min_bytes: int = 0,
                  date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Writes `pages` (page_id, url, html) as normalised archives under `folder`.

    `folder` is a new folder below the shared checkpoint folder unless named.  `date`
    is the time of the crawl.  Returns the archives, as `read_records` takes them.
    """
    folder = folder or scratch_folder(pages.sparkSession, "archives")
    records = stored(write_monolithic(pages, f"{folder}/monolithic", date), "archive-records")
    return stored(normalise(records, find_revisits(records, min_bytes), f"{folder}/records"), "archives")
