"""Web pages written as WARC archives, and read back.

The same pages give the same files, byte for byte, however often tasks are repeated:

* Pages are ordered by id and cut into shards of a fixed number of pages.
* Each shard is written by one task, which starts a new file once the compressed size of the
  current one reaches a limit. Headers, digests and record ids come from the page alone.
* Files are written under temporary names and renamed when they are complete. A manifest
  written last lists them; readers go by it, so what a lost task left behind is never read.

Pages with equal content are stored once; the others point to the first.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import posixpath
import re
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from speechframe.operators.joins import bounded_broadcast
from speechframe.operators.ranking import exact_rank
from speechframe.session import cut_lineage, ship_package

_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_MANIFEST = "manifest"
#: What a file of archives tells about itself in the manifest.
MANIFEST_SCHEMA = "file string, records long, bytes long, sha1 string"
RECORD_SCHEMA = (
    "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long"
)


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}:{digest}')}>"


def format_record(page_id: int | None, url: str | None, payload: bytes, date: str, first: int | None, revisit: bool) -> bytes:
    """One compressed record: the page as an HTTP response, or only its header for a revisit."""
    digest = _digest(payload)
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    # Characters that would end the line are escaped.
    target = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or f"urn:page:{page_id}")
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": _record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": target,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Block-Digest": f"sha1:{_digest(block)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if page_id is not None:
        fields["Page-ID"] = page_id
    if revisit:
        fields |= {"WARC-Profile": _SAME_PAYLOAD, "WARC-Refers-To": _record_id(first, digest)}
        if first is not None:
            fields["Refers-To-Page-ID"] = first
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields.items()) + "\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


class _Files:
    """The files of one shard, rolled by compressed size."""

    def __init__(self, folder: str, shard: int, limit: int):
        from pyarrow import fs

        self.store, self.folder = fs.FileSystem.from_uri(folder)
        self.shard, self.limit, self.number, self.out = shard, limit, 0, None

    def add(self, record: bytes) -> Iterator[tuple[str, int, int, str]]:
        if self.out and self.size + len(record) > self.limit:
            yield self.close()
        if not self.out:
            self.name = f"shard-{self.shard:07d}-{self.number:04d}.warc.gz"
            self.hidden = posixpath.join(self.folder, f"_{self.name}.{uuid.uuid4().hex}")
            self.out, self.records, self.size, self.sha = self.store.open_output_stream(self.hidden, compression=None), 0, 0, hashlib.sha1()
        self.out.write(record)
        self.sha.update(record)
        self.records += 1
        self.size += len(record)

    def close(self) -> tuple[str, int, int, str]:
        self.out.close()
        self.store.move(self.hidden, posixpath.join(self.folder, self.name))
        self.out, self.number = None, self.number + 1
        return self.name, self.records, self.size, self.sha.hexdigest()


def write_archives(
    df: DataFrame,
    folder: str,
    date: str,
    page_id: str = "page_id",
    url: str = "url",
    html: str = "html",
    least_revisit: int = 0,
    pages_per_shard: int = 5_000,
    file_bytes: int = 1 << 30,
) -> DataFrame:
    """Writes a record per row of ``df`` below ``folder`` and returns the manifest.

    ``folder`` is new, and reachable from all executors. Of pages with equal content of at
    least ``least_revisit`` bytes, the one with the smallest id is the response and the others
    revisit it; of repeated rows the first is. A null ``html`` is an empty page. Rows without
    an id come first and are told apart by content only. An empty table gives no file.
    """
    spark = df.sparkSession
    ship_package(spark)
    pages = df.select(
        F.col(page_id).cast("long").alias("id"), F.col(url).alias("url"), F.encode(F.coalesce(F.col(html), F.lit("")), "utf-8").alias("payload")
    ).withColumn("digest", F.sha1("payload"))
    shared = pages.where(F.length("payload") >= least_revisit).groupBy("digest").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n"))
    shared = cut_lineage(shared.where("n > 1").select("digest", "first", F.lit(True).alias("shared")))
    ranked = exact_rank(pages.select("id"), ["id"], rank_col="rank")
    firsts = ranked.where((F.col("rank") > 1) & ((F.col("rank") - 1) % pages_per_shard == 0) & F.col("id").isNotNull())
    cuts = spark.sparkContext.broadcast(np.array(sorted(r["id"] for r in firsts.select("id").collect()), dtype=np.int64))

    @F.pandas_udf("long")
    def shard(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(cuts.value, ids.to_numpy(), "right"))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, before = None, None
        for batch in batches:
            done = []
            for page, link, payload, digest, first, shared, shard in batch.itertuples(index=False):
                if files is None or files.shard != shard:
                    if files:
                        done.append(files.close())
                    files = _Files(folder, shard, file_bytes)
                page, first = (None if x is None or x != x else int(x) for x in (page, first))
                revisit = bool(shared) and (page != first or before == (page, digest))
                before = page, digest
                done += files.add(format_record(page, link, payload, date, first, revisit))
            yield pd.DataFrame(done, columns=["file", "records", "bytes", "sha1"])
        if files:
            yield pd.DataFrame([files.close()], columns=["file", "records", "bytes", "sha1"])

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = (
        pages.join(bounded_broadcast(shared), "digest", "left")
        .select(
            F.col("id").cast("string"), "url", "payload", "digest", F.col("first").cast("string"), F.coalesce("shared", F.lit(False)),
            F.when(F.col("id").isNull(), 0).otherwise(shard(F.coalesce("id", F.lit(0)))).alias("shard"),
        )
        .repartition(parts, "shard")
        .sortWithinPartitions("shard", F.col("id").cast("long"), "digest", "url")
    )
    _make_folder(spark, folder)
    manifest = cut_lineage(dealt.mapInPandas(write, MANIFEST_SCHEMA))
    manifest.write.parquet(f"{folder}/{_MANIFEST}")
    return manifest


def _make_folder(spark: SparkSession, folder: str) -> None:
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    store = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if store.exists(path):
        raise FileExistsError(f"{folder} is there already")
    store.mkdirs(path)


def parse_records(stream) -> Iterator[tuple]:
    """The records of an uncompressed stream, each checked against its digests."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not the start of a record: {line[:40]!r}")
        fields = {}
        while (line := stream.readline().rstrip(b"\r\n")):
            name, _, value = line.decode().partition(": ")
            fields[name] = value
        block = stream.read(int(fields["Content-Length"]))
        stream.read(4)
        http, _, payload = block.partition(b"\r\n\r\n")
        size = int(re.search(rb"\r\nContent-Length: (\d+)", http)[1])
        digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
        kind = fields["WARC-Type"]
        if fields["WARC-Block-Digest"] != f"sha1:{_digest(block)}" or kind == "response" and digest != _digest(payload):
            raise ValueError(f"record {fields['WARC-Record-ID']} is damaged")
        yield fields.get("Page-ID"), fields["WARC-Target-URI"], size, digest, kind, fields.get("Refers-To-Page-ID")


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record of the files that the manifest of ``folder`` lists."""
    ship_package(spark)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow import fs

        store, path = fs.FileSystem.from_uri(folder)
        columns = ["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to"]
        for batch in batches:
            for file in batch["file"]:
                with store.open_input_stream(posixpath.join(path, file), compression=None) as raw, gzip.open(raw) as stream:
                    records = parse_records(stream)
                    while rows := [row for _, row in zip(range(10_000), records)]:
                        frame = pd.DataFrame(rows, columns=columns)
                        ids = ["page_id", "refers_to"]
                        yield frame.assign(**{c: pd.array([None if x is None else int(x) for x in frame[c]], "Int64") for c in ids})

    files = spark.read.schema(MANIFEST_SCHEMA).parquet(f"{folder}/{_MANIFEST}").select("file")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return files.repartition(parts, "file").mapInPandas(read, RECORD_SCHEMA)
