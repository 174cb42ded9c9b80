"""Write pages as WARC archives, the same files from the same pages, and read them back.

Pages are dealt into shards by ranges of their id, with bounds that depend on the ids alone, and
sorted. Each shard's records, one gzip member each, fill files up to a compressed size. Of pages
with equal payloads one is stored; the others are short records that revisit it. The notes that say
so travel with the pages in one shuffle and arrive just before the page that they concern.

A task writes under temporary names and reports them. Spark commits the report of one attempt of
each task as the manifest, and only files in the manifest get their final names, so a lost or
repeated task leaves nothing that a reader sees. Paths may be in any store that pyarrow can write.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Payload bytes of a shard, about, and compressed bytes after which a file is closed.
SHARD_BYTES, FILE_BYTES = 32 << 20, 16 << 20
#: Ids from which shard bounds are taken, about.
BOUND_IDS = 100_000
_MANIFEST = "shard int, file int, name string, temporary string, records bigint, bytes bigint"
_RECORDS = "page_id bigint, url string, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint, payload binary"


def write_archives(pages: DataFrame, folder: str, date: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html",
                   revisit_bytes: int = 0, shard_bytes: int = SHARD_BYTES, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Write a record for each page to the new folder ``folder`` and return the manifest.

    Of equal payloads of at least ``revisit_bytes`` bytes, the page with the largest id is stored
    (all, if several rows have it) and the others revisit it. ``date`` (ISO 8601) is the date of all
    records. A null payload is empty; a page without an id is first and always stored; a page
    without an address is known by its id.
    """
    pages = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).alias("url"), F.coalesce(payload_col, F.lit("")).alias("payload"))
    brief = pages.select("page_id", F.sha1(F.col("payload").cast("binary")).alias("digest"), F.octet_length("payload").alias("bytes"))
    n, total = brief.agg(F.count("*"), F.coalesce(F.sum("bytes"), F.lit(0))).first()
    shards = int(total) // shard_bytes + 1
    shard = _shards(brief, n, shards)
    stored = brief.where(F.col("bytes") >= revisit_bytes).groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("copies")).where("copies > 1")
    notes = brief.join(stored, "digest").where((F.col("bytes") >= revisit_bytes) & (F.col("page_id") != F.col("refers_to"))).select(
        "page_id", F.lit(None).cast("string").alias("url"), F.lit(None).cast("string").alias("payload"), "digest", "refers_to").distinct()
    rows = notes.unionByName(pages, allowMissingColumns=True)
    dealt = shard(rows).repartition(shards, "shard").sortWithinPartitions("shard", "page_id", F.col("digest").asc_nulls_last(), "url", "payload")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, at = fs.FileSystem.from_uri(folder)
        store.create_dir(at)
        out, number, shard_now, page, notes = None, 0, None, object(), {}
        for batch in batches:
            for row in _rows(batch):
                if row["shard"] != shard_now or out and out.bytes >= file_bytes:
                    if out:
                        yield out.close()
                    number, out = (number + 1 if row["shard"] == shard_now else 0), None
                    shard_now = row["shard"]
                if row["page_id"] != page:
                    page, notes = row["page_id"], {}
                if row["digest"]:
                    notes[row["digest"]] = row["refers_to"]
                else:
                    out = out or _File(store, at, shard_now, number)
                    out.add(_record(row, notes, date))
        if out:
            yield out.close()

    dealt.mapInArrow(write, _MANIFEST).write.parquet(f"{folder}/_written")

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, at = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for row in batch.to_pylist():
                if store.get_file_info(f"{at}/{row['temporary']}").type != fs.FileType.NotFound:  # else an earlier attempt has moved it
                    store.move(f"{at}/{row['temporary']}", f"{at}/{row['name']}")
            yield batch

    spark = pages.sparkSession
    spark.read.schema(_MANIFEST).parquet(f"{folder}/_written").mapInArrow(name, _MANIFEST).write.parquet(f"{folder}/_manifest")
    return spark.read.schema(_MANIFEST).parquet(f"{folder}/_manifest").drop("temporary")


def _shards(brief: DataFrame, n: int, shards: int):
    """A function that adds the column ``shard``: ranges of ids with about as many pages in each."""
    order = F.coalesce(F.col("page_id"), F.lit(-(1 << 63))).cast("double")
    drawn = brief.where(F.pmod(F.xxhash64("page_id"), F.lit(n // BOUND_IDS + 1)) == 0).select(order.alias("id")) if shards > 1 else None
    ids = np.sort(drawn.toPandas()["id"].to_numpy()) if shards > 1 else np.zeros(0)
    bounds = np.unique(ids[np.arange(1, shards) * len(ids) // shards]) if len(ids) else ids
    splits = [-np.inf, *bounds.tolist(), np.inf]
    if len(splits) < 3:
        return lambda rows: rows.withColumn("shard", F.lit(0))
    return lambda rows: Bucketizer(splits=splits, inputCol="_id", outputCol="_shard").transform(
        rows.withColumn("_id", order)).withColumn("shard", F.col("_shard").cast("int")).drop("_id", "_shard")


def _rows(batch: pa.RecordBatch) -> Iterator[dict]:
    for at in range(0, len(batch), 100):
        yield from batch.slice(at, 100).to_pylist()


class _File:
    """An archive under a temporary name."""

    def __init__(self, store: fs.FileSystem, at: str, shard: int, number: int):
        self.row = {"shard": shard, "file": number, "name": f"pages-{shard:06d}-{number:04d}.warc.gz"}
        self.row["temporary"] = f"{self.row['name']}.{uuid.uuid4().hex}.tmp"
        self.stream, self.bytes, self.records = store.open_output_stream(f"{at}/{self.row['temporary']}", compression=None), 0, 0

    def add(self, record: bytes) -> None:
        packer = zlib.compressobj(5, zlib.DEFLATED, 31)
        packed = packer.compress(record) + packer.flush()
        self.stream.write(packed)
        self.bytes, self.records = self.bytes + len(packed), self.records + 1

    def close(self) -> pa.RecordBatch:
        self.stream.close()
        row = self.row | {"records": self.records, "bytes": self.bytes}
        return pa.RecordBatch.from_pylist([row], pa.schema([("shard", pa.int32()), ("file", pa.int32()), ("name", pa.string()), ("temporary", pa.string()), ("records", pa.int64()), ("bytes", pa.int64())]))


def _digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _record(row: dict, notes: dict[str, int], date: str) -> bytes:
    payload = row["payload"].encode()
    refers_to = notes.get(hashlib.sha1(payload).hexdigest()) if notes else None
    digest, page = _digest(payload), "" if row["page_id"] is None else row["page_id"]
    uri = f"urn:page:{page}" if row["url"] is None else quote(row["url"], safe="%/:=&?~#+!$,;'@()*[]")
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    if refers_to is None:
        block += payload
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{page}:{digest}>", f"WARC-Date: {date}", f"WARC-Target-URI: {uri}"]
    if refers_to is not None:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: <urn:page:{refers_to}:{digest}>"]
    head += [f"WARC-Payload-Digest: sha1:{digest}", f"WARC-Block-Digest: sha1:{_digest(block)}", "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """All records of the archives in ``folder``.

    Returns ``page_id, url, payload_bytes, payload_digest`` (base 32), ``record_type, refers_to`` (for a
    revisit, the stored page's id) and ``payload`` (null for a revisit). Raises ValueError for a record
    whose content does not have its digests.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load(folder).select("content")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = [f.split()[0] for f in _RECORDS.split(", ")]
        types = {"bigint": pa.int64(), "string": pa.string(), "binary": pa.binary()}
        schema = pa.schema([(f.split()[0], types[f.split()[1]]) for f in _RECORDS.split(", ")])
        for batch in batches:
            for content in batch["content"]:
                rows = []
                for record in _members(content.as_buffer()):
                    rows.append(dict(zip(columns, _parse(record), strict=True)))
                    if len(rows) == 200:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows = []
                yield pa.RecordBatch.from_pylist(rows, schema)

    return files.mapInArrow(read, _RECORDS)


def _members(data: pa.Buffer) -> Iterator[bytes]:
    """The gzip members of a file, unpacked one by one."""
    view, at = memoryview(data), 0
    while at < len(view):
        unpack, parts = zlib.decompressobj(31), []
        while not unpack.eof and at < len(view):
            piece = view[at:at + 65536]
            parts.append(unpack.decompress(piece))
            at += len(piece) - len(unpack.unused_data)
        yield b"".join(parts)


def _parse(record: bytes) -> tuple:
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(re.findall(r"(?m)^([\w-]+): (.*?)\r?$", head.decode()))
    block = rest[:int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    revisit, digest = fields["WARC-Type"] == "revisit", fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if _digest(block) != fields["WARC-Block-Digest"].removeprefix("sha1:") or not revisit and _digest(payload) != digest:
        raise ValueError(f"{fields['WARC-Record-ID']} does not match its digest")

    def page(field: str) -> int | None:
        number = fields[field].split(":")[2] if field in fields else ""
        return int(number) if number else None

    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    return page("WARC-Record-ID"), fields["WARC-Target-URI"], size, digest, fields["WARC-Type"], page("WARC-Refers-To"), None if revisit else payload
