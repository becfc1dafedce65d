"""Web archives: writing pages as WARC files and reading WARC files record by record.

Each record is a gzip member of its own, so a reader can start at any record and never holds more
than one. A payload seen before is stored as a revisit that names the record holding it.
"""

from __future__ import annotations

import base64
import hashlib
import posixpath
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cliniflow.session import stored, work_dir

SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_READ = 1 << 16

RECORDS = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, "
           "payload_digest string, payload binary, archive string")


def digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _headers(lines: list[tuple[str, object]]) -> bytes:
    return "".join(f"{k}: {v}\r\n" for k, v in lines).encode()


def record(page_id: int, url: str | None, payload: bytes, refers_to: int | None = None) -> bytes:
    """One WARC record as a gzip member; a revisit keeps the HTTP header but not the payload."""
    http = b"HTTP/1.1 200 OK\r\n" + _headers([("Content-Type", "text/html; charset=utf-8"),
                                              ("Content-Length", len(payload))]) + b"\r\n"
    block = http + (payload if refers_to is None else b"")
    fields = [("WARC-Type", "response" if refers_to is None else "revisit"),
              ("WARC-Record-ID", f"<urn:page:{page_id}>"),
              ("WARC-Date", "1970-01-01T00:00:00Z")]
    if url is not None:
        fields.append(("WARC-Target-URI", url.replace("\r", "%0D").replace("\n", "%0A")))
    fields += [("WARC-Payload-Digest", "sha1:" + digest(payload)),
               ("WARC-Block-Digest", "sha1:" + digest(block))]
    if refers_to is not None:
        fields += [("WARC-Profile", SAME_PAYLOAD), ("WARC-Refers-To", f"<urn:page:{refers_to}>")]
    fields += [("Content-Type", "application/http; msgtype=response"),
               ("Content-Length", len(block))]
    raw = b"WARC/1.1\r\n" + _headers(fields) + b"\r\n" + block + b"\r\n\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(raw) + packer.flush()


def _members(source: BinaryIO) -> Iterator[bytes]:
    """Each gzip member of a stream, inflated piece by piece as the stream is read."""
    data = source.read(_READ)
    while data:
        inflater, parts = zlib.decompressobj(31), []
        while not inflater.eof:
            if not data:
                raise ValueError("the archive ends inside a record")
            parts.append(inflater.decompress(data))
            data = inflater.unused_data if inflater.eof else source.read(_READ)
        yield b"".join(parts)
        data = data or source.read(_READ)


def _fields(head: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in head.decode("utf-8").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def read_records(source: BinaryIO) -> Iterator[tuple[dict[str, str], dict[str, str], bytes]]:
    """(WARC fields, HTTP fields, payload) of every record, checked against lengths and digests."""
    for member in _members(source):
        head, gap, rest = member.partition(b"\r\n\r\n")
        fields = _fields(head)
        size = int(fields["content-length"])
        if not head.startswith(b"WARC/") or not gap or rest[size:] != b"\r\n\r\n":
            raise ValueError(f"record {fields.get('warc-record-id')} is not framed by its length")
        block = rest[:size]
        http, _, payload = block.partition(b"\r\n\r\n")
        wrong = "sha1:" + digest(block) != fields["warc-block-digest"] or (
            fields["warc-type"] == "response"
            and "sha1:" + digest(payload) != fields["warc-payload-digest"])
        if wrong:
            raise ValueError(f"record {fields['warc-record-id']} does not match its digest")
        yield fields, _fields(http), payload


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = 0) -> DataFrame:
    """Write every page as a WARC record under ``folder``, a URI that all executors reach.

    ``pages`` has a unique ``page_id``, ``url`` and ``html``; a null ``html`` is an empty payload
    and other columns are ignored. Of pages with equal payloads of at least ``min_revisit_bytes``
    bytes, the one with the smallest ``page_id`` is stored and the others revisit it. Returns the
    ``archive`` and ``records`` of every file that a task finished; a file that a lost or repeated
    task left behind is not listed.
    """
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"),
                         F.col("url").cast("string").alias("url"),
                         F.coalesce("html", F.lit("")).alias("html"))
    digests = pages.select("page_id", F.sha2("html", 256).alias("same"),
                           F.octet_length("html").alias("size"))
    first = stored(digests.where(F.col("size") >= min_revisit_bytes).groupBy("same")
                   .agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("c"))
                   .where("c > 1").select("same", "first"), "warc")
    revisits = stored(digests.where(F.col("size") >= min_revisit_bytes).join(first, "same")
                      .where("page_id != first").select("page_id", "first"), "warc")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = fs.FileSystem.from_uri(folder)
        files.create_dir(root, recursive=True)
        name, count, out = posixpath.join(root, f"pages-{uuid.uuid4().hex}.warc.gz"), 0, None
        for batch in batches:
            for row in batch.to_pylist():
                out = out or files.open_output_stream(name, compression=None)
                out.write(record(row["page_id"], row["url"],
                                 row["html"].encode("utf-8", "surrogatepass"), row["first"]))
                count += 1
        if out:
            out.close()
            yield pa.RecordBatch.from_pydict({"archive": [posixpath.basename(name)],
                                              "records": pa.array([count], pa.int64())})

    return (pages.where("page_id is not null").join(revisits, "page_id", "left")
            .mapInArrow(write, "archive string, records long"))


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Read the files named in ``archives.archive`` under ``folder``, one task per group of files.

    Returns a row per record: ``page_id``, ``url``, ``record_type``, ``refers_to`` (of revisits),
    ``payload_bytes`` and ``payload_digest`` of the full payload, the stored ``payload`` (null for
    revisits) and its ``archive``. A damaged record ends the job with its id.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = fs.FileSystem.from_uri(folder)
        schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()),
                            ("record_type", pa.string()), ("refers_to", pa.int64()),
                            ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                            ("payload", pa.binary()), ("archive", pa.string())])

        def page(reference: str | None) -> int | None:
            return int(reference.strip("<>").rpartition(":")[2]) if reference else None

        rows, size = [], 0
        for archive in (name for batch in batches for name in batch.column(0).to_pylist()):
            with files.open_input_stream(posixpath.join(root, archive), compression=None) as source:
                for warc, http, payload in read_records(source):
                    kept = warc["warc-type"] == "response"
                    rows.append({
                        "page_id": page(warc["warc-record-id"]), "url": warc.get("warc-target-uri"),
                        "record_type": warc["warc-type"],
                        "refers_to": page(warc.get("warc-refers-to")),
                        "payload_bytes": int(http["content-length"]),
                        "payload_digest": warc["warc-payload-digest"].removeprefix("sha1:"),
                        "payload": payload if kept else None, "archive": archive})
                    size += len(payload)
                    if size > 1 << 24 or len(rows) >= 5000:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    return archives.select("archive").mapInArrow(read, RECORDS)


def archived_pages_job(spark: SparkSession, tables_root: str) -> DataFrame:
    """Write ``pages`` as web archives in the shared folder and list the records read back."""
    folder = work_dir(spark, "warc")
    folder = folder if "://" in folder or folder.startswith("file:") else f"file://{folder}"
    written = write_archives(spark.read.parquet(f"{tables_root}/pages.parquet"), folder)
    listed = stored(written, "warc")
    tasks = max(1, spark.sparkContext.defaultParallelism, listed.count() // 4)
    return read_archives(listed.repartition(tasks), folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
