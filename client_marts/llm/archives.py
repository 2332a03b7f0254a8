"""Web archives (WARC) written from pages and read back as a table of record chunks.

A payload is a series of rows: record, chunk number and bytes.  Writing and reading take one chunk at a
time and carry the digest along, so no step holds a whole record.  Archives are written to the shared
folder of the cluster through its file system, each record compressed by itself; a written list of the files of successful tasks says
which belong to the result.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import BinaryIO

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from client_marts.llm.tables import read_table
from client_marts.session import checkpointed, shared_dir

CHUNK = 1 << 20
#: Shorter payloads are always stored, even if another record has them.
LEAST_REVISIT = 100
#: Bytes after which a task begins another file, and how hard each record is compressed.
FILE_BYTES, LEVEL = 1 << 30, 4
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

CHUNKS = ("page_id long, record_type string, refers_to long, chunk int, data binary, "
          "payload_bytes long, payload_digest string, last boolean")


def chunked_records(pages: DataFrame, chunk: int = CHUNK) -> DataFrame:
    """``pages`` (page_id, url, html) as chunk rows of the records to write, in order within a record."""
    content = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", content.alias("content"),
                        F.sha2(content, 256).alias("digest"), F.octet_length(content).cast("long").alias("bytes"))
    firsts = (rows.where(F.col("bytes") >= LEAST_REVISIT).groupBy("digest")
              .agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").select("digest", "first"))
    linked = (rows.join(firsts, "digest", "left")
              .withColumn("refers_to", F.when(F.col("first") < F.col("page_id"), F.col("first")))
              .withColumn("stored", F.when(F.col("refers_to").isNull(), F.col("bytes")).otherwise(0)))
    numbers = F.sequence(F.lit(0), F.greatest(F.ceil(F.col("stored") / chunk) - 1, F.lit(0)).cast("int"))
    return linked.select("page_id", "url", "digest", "bytes", "refers_to", "stored", "content", F.explode(numbers).alias("chunk")).select(
        "page_id", "url", "digest", "bytes", "refers_to", "chunk",
        F.when(F.col("stored") > 0, F.substring("content", F.col("chunk") * chunk + 1, F.lit(chunk))).otherwise(F.lit(b"")).alias("data"),
        (F.col("stored") <= (F.col("chunk") + 1) * chunk).alias("last"))


def record_head(row: dict) -> bytes:
    """The header lines of a record and of the web server's answer in it."""
    answer = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['bytes']}\r\n\r\n".encode()
    again = row["refers_to"] is not None
    name = lambda page: f"<urn:page:{'' if page is None else page}>"
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if again else 'response'}", f"WARC-Record-ID: {name(row['page_id'])}",
             f"WARC-Date: {datetime.now(timezone.utc):%Y-%m-%dT%H:%M:%SZ}", f"WARC-Payload-Digest: sha256:{row['digest']}",
             "Content-Type: application/http; msgtype=response"]
    if row["url"]:
        lines.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", row["url"]))
    if again:
        lines += [f"WARC-Refers-To: {name(row['refers_to'])}", f"WARC-Profile: {PROFILE}"]
    lines.append(f"Content-Length: {len(answer) + (0 if again else row['bytes'])}")
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + answer


def write_archives(pages: DataFrame, folder: str, chunk: int = CHUNK) -> DataFrame:
    """Write one record per row of ``pages`` under ``folder``; returns (path) of the archives.

    Records with an equal payload of at least 100 bytes refer to the one with the smallest page_id.  A null
    html is an empty payload.  A task that is repeated writes new files, and only those it reports count.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = pyarrow.fs.FileSystem.from_uri(folder)
        out, record, paths = None, None, []
        for batch in batches:
            for row in batch.to_pylist():
                if row["chunk"] == 0:
                    if out is not None and out.tell() > FILE_BYTES:
                        out.close()
                        out = None
                    if out is None:
                        files.create_dir(root, recursive=True)
                        paths.append(f"{uuid.uuid4().hex}.warc.gz")
                        out = files.open_output_stream(f"{root}/{paths[-1]}", compression=None)
                    record = gzip.GzipFile(fileobj=out, mode="wb", compresslevel=LEVEL)
                    record.write(record_head(row))
                record.write(row["data"])
                if row["last"]:
                    record.write(b"\r\n\r\n")
                    record.close()
        if out is not None:
            out.close()
        yield pa.RecordBatch.from_arrays([pa.array([f"{folder}/{path}" for path in paths], pa.string())], ["path"])

    return checkpointed(chunked_records(pages, chunk).mapInArrow(run, "path string"))


def _head(file: BinaryIO) -> dict[str, str] | None:
    """The next header block as lower-cased names and values; None at the end of the file."""
    first = file.readline()
    while first == b"\r\n":
        first = file.readline()
    if not first:
        return None
    fields = {}
    while (line := file.readline()) not in (b"\r\n", b""):
        name, _, value = line.decode("utf-8", "replace").partition(":")
        fields[name.strip().lower()] = value.strip()
    return fields


def records(file: BinaryIO, chunk: int = CHUNK) -> Iterator[dict]:
    """The chunks of every record of an archive, with the payload's size and digest so far."""
    page = lambda name: int(name[10:-1]) if name and name[10:-1] else None
    while (fields := _head(file)) is not None:
        start = file.tell()
        answer = _head(file) or {}
        left = int(fields["content-length"]) - (file.tell() - start)
        row = {"page_id": page(fields["warc-record-id"]), "record_type": fields["warc-type"],
               "refers_to": page(fields.get("warc-refers-to")), "chunk": 0}
        if row["record_type"] == "revisit":
            yield row | {"data": b"", "payload_bytes": int(answer["content-length"]),
                         "payload_digest": fields["warc-payload-digest"].partition(":")[2], "last": True}
            continue
        digest, size = hashlib.sha256(), 0
        while True:
            data = file.read(min(chunk, left - size))
            if not data and size < left:
                raise EOFError(f"record {fields['warc-record-id']} ends early")
            digest.update(data)
            size += len(data)
            yield row | {"data": data, "payload_bytes": size, "payload_digest": digest.hexdigest(), "last": size == left}
            if size == left:
                break
            row = row | {"chunk": row["chunk"] + 1}


def read_archives(archives: DataFrame, chunk: int = CHUNK) -> DataFrame:
    """The chunk table of the archives listed in ``archives`` (path), see ``CHUNKS``.

    payload_bytes and payload_digest cover the chunks so far; in the ``last`` row of a record they are
    those of the payload.  A revisit has one row without data that describes the payload referred to.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (path.as_py() for batch in batches for path in batch.column("path")):
            files, place = pyarrow.fs.FileSystem.from_uri(path)
            with files.open_input_file(place) as stored, gzip.GzipFile(fileobj=stored) as file:
                rows, size = [], 0
                for row in records(file, chunk):
                    rows.append(row)
                    size += len(row["data"])
                    if size >= 4 * chunk or len(rows) >= 1000:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([("page_id", pa.int64()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("chunk", pa.int32()),
                        ("data", pa.binary()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("last", pa.bool_())])
    return archives.mapInArrow(run, CHUNKS)


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page to web archives and describe the records that are read back from them."""
    folder = shared_dir(spark, "web_archives", uuid.uuid4().hex)
    found = read_archives(write_archives(read_table(spark, data_dir, "pages"), folder))
    return found.where("last").select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
