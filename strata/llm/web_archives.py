"""Web archives packaged as ZIP files: writing pages as WARC records and range-reading them back.

Each task writes one package with two stored members: `archive/data.warc.gz`, where every record is
a gzip member of its own, and `indexes/index.jsonl`, which gives each record's place. Readers list
the members from the ZIP directory, read the index, and then fetch records by byte range. Packages
lie in a folder that all executors share; a repeated task writes a package under a new name, and
only the packages that the finished tasks report are read.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json
import uuid
import zipfile
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.zip_reader import data_start, read_directory
from strata.workspace import ensure_checkpoint_dir, fresh_folder

DATA, INDEX = "archive/data.warc.gz", "indexes/index.jsonl"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
WARC_DATE = "2026-01-01T00:00:00Z"
#: Payloads below this are always stored in full.
LEAST_REVISIT_BYTES = 1000
#: Records that a reading task fetches at a time.
RUN_RECORDS = 500
#: Compressed bytes that one task reads back.
TASK_BYTES = 1 << 26

RECORDS = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"


def record_of(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One uncompressed WARC record. A revisit keeps the HTTP header but not the payload. A page without
    id gets a random record id, since every record needs one."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http if refers_to is not None else http + payload
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    record_id = f"urn:page:{page_id}" if page_id is not None else uuid.uuid4().urn
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <{record_id}>", f"WARC-Date: {WARC_DATE}"]
    if url:
        head.append("WARC-Target-URI: " + "".join(url.split()))
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {SAME_PAYLOAD}"]
    head += [f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response", f"Content-Length: {len(body)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def parse_record(record: bytes) -> dict:
    """The fields of `RECORDS` of one uncompressed record."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    http_fields = dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:])
    revisit = fields["WARC-Type"] == "revisit"
    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    if not revisit and hashlib.sha1(payload).hexdigest() != digest:
        raise ValueError(f"{fields['WARC-Record-ID']}: the payload does not match its digest")
    number = lambda name: int(fields[name].removeprefix("<urn:page:").removesuffix(">")) if fields.get(name, "").startswith("<urn:page:") else None
    return {
        "page_id": number("WARC-Record-ID"), "payload_bytes": int(http_fields["Content-Length"]), "payload_digest": digest,
        "record_type": fields["WARC-Type"], "refers_to": number("WARC-Refers-To"), "payload": None if revisit else payload,
    }


def with_revisits(pages: DataFrame) -> DataFrame:
    """`pages` with refers_to: of equal payloads of `LEAST_REVISIT_BYTES` or more, the largest
    page_id is stored and the others refer to it. Where no copy has a page_id, all are stored."""
    pages = pages.select(F.col("page_id").cast("long"), "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    large = pages.where(F.octet_length("payload") >= LEAST_REVISIT_BYTES)
    stored = large.groupBy(F.sha1("payload").alias("digest")).agg(F.max("page_id").alias("stored"), F.count(F.lit(1)).alias("copies"))
    # Small pages match no digest; keys of their own spread them over the join's tasks.
    copies = F.when(F.octet_length("payload") >= LEAST_REVISIT_BYTES, F.sha1("payload")).otherwise(F.xxhash64("page_id", "url").cast("string"))
    found = pages.withColumn("digest", copies).join(stored.where("copies > 1").drop("copies"), "digest", "left")
    return found.select("page_id", "url", "payload", F.when(~F.col("stored").eqNullSafe(F.col("page_id")), F.col("stored")).alias("refers_to"))


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write every row of `pages` (page_id, url, html) as a record and return (path, records) of each
    package. Null html is an empty payload. Repeated rows are written once each."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        store, root = FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        name = f"{uuid.uuid4().hex}.wacz"
        index, at = [], 0
        with store.open_output_stream(f"{root}/{name}") as out, zipfile.ZipFile(io.BufferedWriter(out), "w", zipfile.ZIP_STORED) as package:
            with package.open(DATA, "w", force_zip64=True) as data:
                batch = first
                while batch is not None:
                    for page_id, url, payload, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                        record = gzip.compress(record_of(page_id, url, payload, refers_to), 4, mtime=0)
                        data.write(record)
                        index.append(json.dumps({"id": page_id, "offset": at, "length": len(record)}))
                        at += len(record)
                    batch = next(batches, None)
            package.writestr(INDEX, "\n".join(index))
        yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "records": [len(index)]})

    return with_revisits(pages).mapInArrow(write, "path string, records long")


def read_archives(packages: DataFrame) -> DataFrame:
    """Every record (`RECORDS`) of the packages at the paths in `packages`; a revisit has no payload."""

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Where each run of records lies in its package."""
        for batch in batches:
            for path in batch.column("path").to_pylist():
                store, name = FileSystem.from_uri(path)
                with store.open_input_file(name) as file:
                    members = {m.name: m for m in read_directory(file)}
                    index = file.read_at(members[INDEX].size, data_start(file, members[INDEX])).decode()
                    start = data_start(file, members[DATA])
                places = [json.loads(line) for line in index.splitlines()]
                groups = [places[k : k + RUN_RECORDS] for k in range(0, len(places), RUN_RECORDS)]
                yield pa.RecordBatch.from_pydict({
                    "path": [path] * len(groups), "start": [start + g[0]["offset"] for g in groups],
                    "lengths": pa.array([[p["length"] for p in g] for g in groups], pa.list_(pa.int64())),
                })

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in batch.to_pylist():
                store, name = FileSystem.from_uri(run["path"])
                with store.open_input_file(name) as file:
                    found, at = [], run["start"]
                    for length in run["lengths"]:
                        found.append(parse_record(zlib.decompress(file.read_at(length, at), 31)))
                        at += length
                yield pa.RecordBatch.from_pylist(found, SCHEMA)

    spark = packages.sparkSession
    ensure_checkpoint_dir(spark)
    places = packages.select("path").mapInArrow(runs, "path string, start long, lengths array<long>").checkpoint()
    size = places.agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b))).first()[0] or 0
    # A place is tiny, but what it stands for is not: the number of tasks follows the bytes to read.
    return places.repartition(max(spark.sparkContext.defaultParallelism, -(-size // TASK_BYTES))).mapInArrow(fetch, RECORDS)


SCHEMA = pa.schema([
    ("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
    ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary()),
])


def run_web_archives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every page as read back from the archives written for it."""
    ensure_checkpoint_dir(spark)
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet")
    packages = write_archives(pages, fresh_folder(spark, "web-archives")).checkpoint()
    return read_archives(packages).drop("payload")
