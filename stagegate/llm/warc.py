"""Deterministic, sharded WARC archives: a writer and a reader.

Records are put in order of page_id, URL and payload digest and cut into shards
of about equal bytes by the running sum of all payloads, not by sampling, so the
same pages always give the same files, however page_ids are spread or repeated.
Only rows that are equal in all three stay in one shard.  Each shard is one sorted stream.  Its files roll over by
compressed size; every record is a gzip member of its own with headers and
digests made afresh.

A page whose payload is long enough and equal to that of a page with a larger
page_id becomes a revisit record, which refers to the other's record.

Tasks write under temporary names of their own and report each finished file
in a manifest.  Only files that the stored manifest names are then moved to
their final names; what a lost or repeated task leaves behind is never read.

A null payload counts as empty.  A page without id has no place to refer to,
so it is never the target of a revisit while a copy with an id exists.  Rows
that repeat a page_id each get a record.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from bisect import bisect_right
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stagegate.functions.ranking import with_position
from stagegate.session import materialize

REVISIT_BYTES = 1000
FILE_BYTES = 4 << 20  # compressed
SHARD_BYTES = 64 << 20  # of payload as given: several files, so that their compressed size decides where they end
STRETCH = 10_000
DATE = "2000-01-01T00:00:00Z"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MANIFEST_SCHEMA = "name string, temporary string, records bigint, bytes bigint, sha256 string"
RECORD_SCHEMA = ("page_id bigint, url string, record_type string, payload_bytes bigint, "
                 "payload_digest string, refers_to bigint, intact boolean")


def _record_id(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page_of(record_id: str | None) -> int | None:
    number = (record_id or "")[len("<urn:page:"):-1]
    return int(number) if number else None


def format_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None,
                  revisit: bool, date: str = DATE) -> bytes:
    """One WARC record: its headers, and the HTTP response with or without its payload."""
    http = ("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http if revisit else http + payload

    def digest(data: bytes) -> str:
        return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()

    headers = [("WARC-Type", "revisit" if revisit else "response"), ("WARC-Record-ID", _record_id(page_id)),
               ("WARC-Date", date)]
    if url:
        headers.append(("WARC-Target-URI", "".join(url.splitlines())))
    if revisit:
        headers += [("WARC-Refers-To", _record_id(refers_to)), ("WARC-Profile", REVISIT_PROFILE)]
    headers += [("WARC-Payload-Digest", digest(payload)), ("WARC-Block-Digest", digest(block)),
                ("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(block)))]
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers) + "\r\n"
    return head.encode("utf-8", "surrogatepass") + block + b"\r\n\r\n"


def plan_records(pages: DataFrame, revisit_bytes: int = REVISIT_BYTES) -> DataFrame:
    """page_id, url, digest, length and, for revisits, the page_id of the response they refer to."""
    payload = F.coalesce(F.col("html"), F.lit(""))
    planned = materialize(pages.select(
        F.col("page_id").cast("bigint").alias("page_id"), "url", F.sha2(payload, 256).alias("digest"),
        F.octet_length(payload).cast("bigint").alias("length")), "warc-payloads")
    shared = (planned.where(F.col("length") >= revisit_bytes).groupBy("digest")
              .agg(F.max("page_id").alias("response"), F.count(F.lit(1)).alias("n"))
              .where("n > 1").drop("n"))
    return planned.join(shared, "digest", "left")


def _key(page_id: int | None, url: str | None, digest: str) -> tuple:
    """A record's place in the order, nulls first."""
    return page_id is not None, page_id or 0, url is not None, url or "", digest


def shard_starts(records: DataFrame, shard_bytes: int) -> list[tuple]:
    """The key of each shard's first record.

    Bytes are summed within stretches of neighbouring records and over the
    stretches.  The driver sees one row per shard.
    """
    order = [F.col(c).asc_nulls_first() for c in ("page_id", "url", "digest")]
    placed = with_position(records.select("page_id", "url", "digest", "length"), *order, name="place", kind="bigint")
    placed = placed.withColumn("stretch", F.floor(F.col("place") / STRETCH))

    def before(window):
        return F.coalesce(F.sum("length").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    stretches = placed.groupBy("stretch").agg(F.sum("length").alias("length")).select(
        "stretch", before(Window.orderBy("stretch")).alias("offset"))
    running = placed.withColumn("within", before(Window.partitionBy("stretch").orderBy("place"))).join(stretches, "stretch")
    first = running.groupBy(F.floor((F.col("offset") + F.col("within")) / shard_bytes)).agg(
        F.min(F.struct("place", "page_id", "url", "digest")).alias("first"))
    return sorted({_key(*row["first"][1:]) for row in first.collect()})


def storage(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder, and the folder's path there; takes the schemes that Spark uses."""
    for scheme, known in (("s3a://", "s3://"), ("s3n://", "s3://"), ("dbfs:/", "/dbfs/")):
        if folder.startswith(scheme):
            folder = known + folder[len(scheme):].lstrip("/")
    return fs.FileSystem.from_uri(folder)


class _File:
    """A gzip file under a temporary name, with its size and digest as it grows."""

    def __init__(self, folder: str, shard: int, number: int):
        self.name = f"part-{shard:06d}-{number:04d}.warc.gz"
        self.temporary = f"_temporary-{uuid.uuid4().hex}-{self.name}"
        self.store, path = storage(folder)
        self.out = self.store.open_output_stream(f"{path}/{self.temporary}", compression=None)
        self.records, self.size, self.digest = 0, 0, hashlib.sha256()

    def add(self, record: bytes) -> None:
        packer = zlib.compressobj(6, zlib.DEFLATED, 31)
        data = packer.compress(record) + packer.flush()
        self.out.write(data)
        self.digest.update(data)
        self.records, self.size = self.records + 1, self.size + len(data)

    def close(self) -> tuple:
        self.out.close()
        return self.name, self.temporary, self.records, self.size, self.digest.hexdigest()


def write_archives(pages: DataFrame, folder: str, revisit_bytes: int = REVISIT_BYTES,
                   file_bytes: int = FILE_BYTES, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Write one record per page to new files in ``folder`` and return their manifest.

    ``folder`` must be reachable from all executors.
    """
    planned = plan_records(pages, revisit_bytes)
    starts = shard_starts(planned, shard_bytes)
    shards = max(1, len(starts))

    @F.pandas_udf("int")
    def shard_of(page_id: pd.Series, url: pd.Series, digest: pd.Series) -> pd.Series:
        keys = zip(page_id, url, digest)
        return pd.Series([bisect_right(starts, _key(p and int(p), u, d)) - 1 for p, u, d in keys], dtype="int32")

    responses = planned.where("response is not null")
    targets = materialize(responses.select("digest", "response").distinct(), "warc-responses")
    texts = pages.select(F.col("page_id").cast("bigint").alias("page_id"), "url", "html")
    texts = texts.withColumn("digest", F.sha2(F.coalesce("html", F.lit("")), 256))
    sharded = texts.withColumn("shard", shard_of(F.col("page_id").cast("string"), "url", "digest")).join(targets, "digest", "left")
    ordered = (sharded.repartitionById(shards, "shard")
               .sortWithinPartitions("shard", F.col("page_id").asc_nulls_first(), "url", "digest")
               .select("shard", F.col("page_id").cast("string").alias("page_id"), "url", "html",
                       F.col("response").cast("string").alias("response")))
    store, path = storage(folder)
    store.create_dir(path, recursive=True)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        finished, file, at, number = [], None, -1, 0
        for batch in batches:
            for shard, page_id, url, html, response in batch.itertuples(index=False):
                if file and (shard != at or file.size >= file_bytes):
                    finished.append(file.close())
                    file, number = None, number + 1
                if shard != at:
                    at, number = shard, 0
                file = file or _File(folder, shard, number)
                payload = (html or "").encode("utf-8", "surrogatepass")
                file.add(format_record(page_id and int(page_id), url, payload, response and int(response),
                                       revisit=response is not None and response != page_id))
        if file:
            finished.append(file.close())
        yield pd.DataFrame(finished, columns=["name", "temporary", "records", "bytes", "sha256"])

    def publish(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, path = storage(folder)
        for batch in batches:
            for name, temporary in zip(batch["name"], batch["temporary"]):
                if store.get_file_info(f"{path}/{temporary}").type != fs.FileType.NotFound:
                    store.move(f"{path}/{temporary}", f"{path}/{name}")
            yield batch

    written = materialize(ordered.mapInPandas(write, MANIFEST_SCHEMA), "warc-written")
    return materialize(written.mapInPandas(publish, MANIFEST_SCHEMA), "warc-manifest").drop("temporary")


def _records(stream) -> Iterator[tuple[dict, bytes]]:
    """Headers and block of each record of an open archive."""
    while line := stream.readline():
        if not line.strip():
            continue
        headers = {}
        while (line := stream.readline().decode("utf-8", "surrogatepass").rstrip("\r\n")):
            key, _, value = line.partition(": ")
            headers[key] = value
        yield headers, stream.read(int(headers["Content-Length"]))


def parse_record(headers: dict, block: bytes) -> tuple:
    """A row of RECORD_SCHEMA; ``intact`` tells whether all digests fit the content."""
    http, _, payload = block.partition(b"\r\n\r\n")
    length = int(http.rpartition(b"Content-Length: ")[2])
    digest = base64.b32decode(headers["WARC-Payload-Digest"].removeprefix("sha1:"))
    intact = headers["WARC-Block-Digest"] == "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode()
    if headers["WARC-Type"] == "response":
        intact = intact and length == len(payload) and digest == hashlib.sha1(payload).digest()
    return (_page_of(headers["WARC-Record-ID"]), headers.get("WARC-Target-URI"), headers["WARC-Type"], length,
            digest.hex(), _page_of(headers.get("WARC-Refers-To")), intact)


def read_archives(manifest: DataFrame, folder: str) -> DataFrame:
    """One row per record of the files that the manifest names."""
    import gzip

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, path = storage(folder)
        for batch in batches:
            for name in batch["name"]:
                with store.open_input_stream(f"{path}/{name}", compression=None) as raw, gzip.open(raw) as stream:
                    rows = [parse_record(*record) for record in _records(stream)]
                frame = pd.DataFrame(rows, columns=[c.split()[0] for c in RECORD_SCHEMA.split(", ")])
                yield frame.astype({"page_id": "Int64", "refers_to": "Int64"})

    files = manifest.select("name")
    return files.repartition(max(1, files.count())).mapInPandas(read, RECORD_SCHEMA)
