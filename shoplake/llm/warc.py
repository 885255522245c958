"""Write web pages to WARC archives in a fixed order and read them back.

Pages are cut into shards of consecutive ids by the bytes they hold, so the same
table always gives the same files, and tasks get equal ranges of shards. A task
sorts its shards, writes one gzip member per record, and starts a new file when
the compressed size reaches the limit. Files are written under temporary names and renamed when complete;
the manifest, written last, lists the files that count. A lost task leaves at
most a temporary file, and its repetition writes equal files over equal names.

Of records with the same payload, the one with the smallest page id holds it
and the others are ``revisit`` records that refer to it. Payloads under
``LEAST_REVISIT`` bytes are always stored in full.

Defined results: null html is an empty payload; a null url is left out of the
header; line breaks in urls are escaped; repeated rows are written again; pages
with a null id are stored in full under record ids made from their content, and
read back with a null id; an empty table gives a manifest without files.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.llm.storage import cut

LEAST_REVISIT = 100
FILE_BYTES = 64 << 20
SHARD_BYTES = 16 << 20
MOST_TASKS = 20_000
DATE = "2000-01-01T00:00:00Z"

MANIFEST = "file string, records long, bytes long, sha256 string"
PAGE = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long"


def _urn(page_id: int) -> str:
    return f"<urn:page:{page_id}>"


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str = DATE) -> bytes:
    """One WARC record with all headers made anew from the payload."""
    digest = hashlib.sha256(payload).hexdigest()
    urn = f"<urn:sha256:{hashlib.sha256(f'{url} {digest}'.encode()).hexdigest()}>" if page_id is None else _urn(page_id)
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: {urn}",
             f"WARC-Date: {date}", f"WARC-Payload-Digest: sha256:{digest}",
             f"WARC-Block-Digest: sha256:{hashlib.sha256(block).hexdigest()}"]
    if url is not None:
        lines.append(f"WARC-Target-URI: {quote(url, safe=''.join(map(chr, range(33, 127))))}")
    if refers_to is not None:
        lines += [f"WARC-Refers-To: {_urn(refers_to)}",
                  "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


class _File:
    """An archive under a temporary name until it is complete."""

    def __init__(self, store: fs.FileSystem, folder: str, name: str):
        self.store, self.folder, self.name = store, folder, name
        self.temporary = f"{folder}/.{name}.{uuid.uuid4().hex}"
        self.out, self.size, self.records, self.sha = store.open_output_stream(self.temporary), 0, 0, hashlib.sha256()

    def write(self, data: bytes) -> None:
        packer = zlib.compressobj(6, zlib.DEFLATED, 31)
        member = packer.compress(data) + packer.flush()
        self.out.write(member)
        self.sha.update(member)
        self.size += len(member)
        self.records += 1

    def commit(self) -> tuple[str, int, int, str]:
        self.out.close()
        self.store.move(self.temporary, f"{self.folder}/{self.name}")
        return self.name, self.records, self.size, self.sha.hexdigest()


def _shards(pages: DataFrame, shard_bytes: int) -> tuple[DataFrame, int]:
    """``pages`` with a shard number that grows with the id, from sizes over ranges of ids, and how many shards there are.

    A range is named by its first id. Ranges with too many bytes are split by the
    leading bits in which their own ids differ, until none is left or all its
    ids are equal. Pages without an id are placed by a hash.
    """
    pages = pages.withColumn("place", F.coalesce("page_id", F.xxhash64("url", "html")))
    places = cut(pages.select("place", (F.length("html") + 1).cast("long").alias("size")).withColumn("bin", F.lit(0).cast("long")))
    levels = []

    def split(rows: DataFrame, large: DataFrame) -> DataFrame:
        within = F.expr("shiftleft(shiftright(place, bits), bits)")
        rows = rows.join(F.broadcast(large), F.col("bin") == F.col("large"), "left")
        return rows.withColumn("bin", F.when(F.col("large").isNotNull(), within).otherwise(F.col("bin"))).drop("large", "bits")

    while True:
        bins = cut(places.groupBy("bin").agg(F.sum("size").alias("n"), F.min("place").alias("low"), F.max("place").alias("high")))
        parts = F.least(F.lit(16), F.length(F.bin(F.floor(F.col("n") / shard_bytes))) + 2)
        bits = F.greatest(F.lit(0), F.length(F.bin(F.col("low").bitwiseXOR(F.col("high")))) - parts).cast("int")
        large = bins.where((F.col("n") > 2 * shard_bytes) & (F.col("low") < F.col("high")))
        large = cut(large.select(F.col("bin").alias("large"), bits.alias("bits")))
        if large.isEmpty():
            break
        levels.append(large)
        places = split(places, large)
    before = Window.orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    shard = F.floor(F.coalesce(F.sum("n").over(before), F.lit(0)) / shard_bytes)
    # Numbered without gaps, which a range larger than a shard leaves.
    numbered = cut(bins.select("bin", shard.alias("at")).select(F.col("bin").alias("of_bin"), F.dense_rank().over(Window.orderBy("at")).alias("shard")))
    pages = pages.withColumn("bin", F.lit(0).cast("long"))
    for large in levels:
        pages = split(pages, large)
    pages = pages.join(F.broadcast(numbered.withColumn("shard", F.col("shard") - 1)), F.col("bin") == F.col("of_bin")).drop("place", "bin", "of_bin")
    return pages, numbered.agg(F.max("shard")).first()[0] or 0


def write_archives(pages: DataFrame, folder: str, file_bytes: int = FILE_BYTES, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Write ``pages`` (page_id, url, html) as archives under ``folder``; return the manifest.

    ``folder`` is a URI that every executor can write to.
    """
    spark = pages.sparkSession
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("html"))
    long_enough = pages.where(F.length("html") >= LEAST_REVISIT)
    repeated = cut(long_enough.groupBy(F.sha2("html", 256).alias("digest"))
                   .agg(F.min("page_id").alias("first_id"), F.count("*").alias("n")).where("n > 1").drop("n"))
    if repeated.isEmpty():
        linked = pages.withColumn("refers_to", F.lit(None).cast("long"))
    else:
        digests = long_enough.select("page_id", F.sha2("html", 256).alias("digest")).distinct()
        refers = digests.join(repeated, "digest").where("page_id != first_id").select(F.col("page_id").alias("id"), F.col("digest").alias("of"), "first_id")
        # By payload as well, since another page may have the same id.
        same = (F.col("page_id") == F.col("id")) & (F.sha2("html", 256) == F.col("of"))
        linked = pages.join(refers, same, "left").select("page_id", "url", "html", F.col("first_id").alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        file, at, part, done = None, None, 0, []
        for batch in batches:
            for i in range(batch.num_rows):
                page_id, url, html, refers_to, shard = (c[i].as_py() for c in batch.columns)
                if file and (shard != at or file.size >= file_bytes):
                    done.append(file.commit())
                    file, part = None, part + 1 if shard == at else 0
                if file is None:
                    file, at = _File(store, root, f"pages-{shard:08d}-{part:05d}.warc.gz"), shard
                file.write(record(page_id, url, html, refers_to))
        if file:
            done.append(file.commit())
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done, strict=True)], names=["file", "records", "bytes", "sha256"])

    sharded, shards = _shards(linked, shard_bytes)
    tasks = max(1, min(shards, MOST_TASKS))
    task = F.floor(F.col("shard") * tasks / max(1, shards)).cast("int")
    ordered = sharded.repartitionById(tasks, task).sortWithinPartitions("shard", "page_id", "url", "html")
    manifest = ordered.select("page_id", "url", "html", "refers_to", "shard").mapInArrow(write, MANIFEST)
    manifest.write.mode("overwrite").parquet(f"{folder}/manifest")
    return spark.read.schema(MANIFEST).parquet(f"{folder}/manifest")


def parse(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record of an uncompressed archive."""
    while line := stream.readline():
        if not line.strip():
            continue
        headers = {}
        while (line := stream.readline().strip()):
            name, _, value = line.decode().partition(": ")
            headers[name] = value
        block = stream.read(int(headers["Content-Length"]))
        if f"sha256:{hashlib.sha256(block).hexdigest()}" != headers["WARC-Block-Digest"]:
            raise ValueError(f"damaged record {headers['WARC-Record-ID']}")
        yield headers, block


def _page(headers: dict[str, str], block: bytes) -> tuple:
    http, _, payload = block.partition(b"\r\n\r\n")
    size = int(http.rpartition(b"Content-Length: ")[2])
    digest = headers["WARC-Payload-Digest"].removeprefix("sha256:")
    kind = headers["WARC-Type"]
    if kind == "response" and (len(payload) != size or hashlib.sha256(payload).hexdigest() != digest):
        raise ValueError(f"damaged payload {headers['WARC-Record-ID']}")
    number = lambda urn: int(urn.strip("<>").rpartition(":")[2]) if urn and urn.startswith("<urn:page:") else None
    return (number(headers["WARC-Record-ID"]), headers.get("WARC-Target-URI"), size, digest, kind, number(headers.get("WARC-Refers-To")))


def read_archives(manifest: DataFrame, folder: str) -> DataFrame:
    """One row per record of the files that ``manifest`` lists, digests checked."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [part.split()[0] for part in PAGE.split(", ")]
        types = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64()]
        for batch in batches:
            for name in batch.column(0).to_pylist():
                store, root = fs.FileSystem.from_uri(folder)
                rows = []
                with store.open_input_stream(f"{root}/{name}", compression=None) as raw, gzip.GzipFile(fileobj=raw) as stream:
                    for found in parse(stream):
                        rows.append(_page(*found))
                        if len(rows) == 2000:
                            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names=names)
                            rows = []
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names=names)

    tasks = manifest.sparkSession.sparkContext.defaultParallelism * 4
    return manifest.select("file").repartition(tasks, "file").mapInArrow(read, PAGE)
