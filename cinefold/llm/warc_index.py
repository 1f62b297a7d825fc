"""Web archives with a two-level capture index.

Pages are written as WARC records, then read back to list where each record lies.
The listing is sorted by reversed-host URL key and stored in compressed blocks; a
sparse directory holds the key range and byte range of each block. A lookup
searches the directory, reads one block, and reads only the records it names.
"""

from __future__ import annotations

import base64
import hashlib
import json
import zlib
from bisect import bisect_left
from collections.abc import Iterator
from urllib.parse import urlsplit

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinefold.llm.staging import read_table, staged
from cinefold.workspace import fresh_dir

LEAST_SHARED_BYTES = 1000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def url_key(url: str | None) -> str:
    """Sort key of a URL with the host reversed: http://a.example.org/x?y gives org,example,a)/x?y."""
    url = (url or "").strip()
    try:
        parts = urlsplit(url)
        host, port = parts.hostname or "", f":{parts.port}" if parts.port else ""
    except ValueError:
        return url
    query = f"?{parts.query}" if parts.query else ""
    return ",".join(reversed(host.split("."))) + port + ")" + (parts.path or "/") + query


def write_archives(pages: DataFrame, path: str, captured_at: str = "1970-01-01T00:00:00Z", archive_bytes: int = 32 << 20) -> None:
    """Write one WARC record per row of ``pages`` (page_id, url, html) to files of about ``archive_bytes`` in ``path``.

    Of the pages with equal payloads of at least 1000 bytes, the one with the largest
    page_id is written in full and the others as revisits that refer to it. Every row
    gives one record, also where a page_id repeats, with the same payload or another.
    Null html is an empty payload; a page without a url has its record id as target.
    """
    payload = F.coalesce("html", F.lit(""))
    measured = pages.select("page_id", F.sha1(payload.cast("binary")).alias("digest"), F.octet_length(payload).alias("size"))
    measured = staged(measured, "payload-digests")
    shared = measured.where(F.col("size") >= LEAST_SHARED_BYTES).groupBy("digest").agg(
        F.max("page_id").alias("refers_to"), F.count(F.lit(1)).alias("copies")
    )
    shared = staged(shared.where("copies > 1").select("digest", "refers_to"), "shared-payloads")
    revisits = measured.where(F.col("size") >= LEAST_SHARED_BYTES).join(shared, "digest").where("page_id <> refers_to")
    revisits = staged(revisits.select("page_id", "digest", "refers_to").distinct(), "revisits")
    total, count = measured.agg(F.sum("size"), F.count(F.lit(1))).first()

    def line(name: str, *value) -> F.Column:
        return F.concat(F.lit(f"{name}: "), *(F.lit(v) if isinstance(v, str) else v.cast("string") for v in value), F.lit("\r\n"))

    own_id = F.concat(F.lit("<urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">"))
    target = F.coalesce(F.regexp_replace("url", r"[\r\n]", " "), own_id)
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\n"), line("Content-Type", "text/html; charset=utf-8"), line("Content-Length", F.octet_length(payload)), F.lit("\r\n")
    )
    is_revisit = F.col("refers_to").isNotNull()
    block = F.when(is_revisit, http).otherwise(F.concat(http, payload))
    record = F.concat(
        F.lit("WARC/1.1\r\n"),
        F.when(is_revisit, line("WARC-Type", "revisit")).otherwise(line("WARC-Type", "response")),
        line("WARC-Record-ID", own_id),
        line("WARC-Date", captured_at),
        line("WARC-Target-URI", target),
        line("WARC-Payload-Digest", "sha1:", F.col("digest")),
        F.when(is_revisit, F.concat(line("WARC-Refers-To", "<urn:page:", F.col("refers_to"), ">"), line("WARC-Profile", REVISIT_PROFILE))).otherwise(""),
        line("Content-Type", "application/http;msgtype=response"),
        line("Content-Length", F.octet_length(block)),
        F.lit("\r\n"),
        block,
        F.lit("\r\n"),  # the writer ends every record with one more
    )
    # Pages stay where they are read unless the revisits are too many to broadcast.
    archived = pages.select("page_id", "url", "html", F.sha1(payload.cast("binary")).alias("digest"))
    archived = archived.join(revisits, ["page_id", "digest"], "left").select(record.alias("value"))
    per_file = max(1, archive_bytes * count // max(total or 0, 1))
    archived.write.option("lineSep", "\r\n").option("maxRecordsPerFile", per_file).text(path)


def records(archive: bytes) -> Iterator[dict]:
    """Every record of an archive: its headers, offset, length and payload (a view of the archive's bytes)."""
    at, view = 0, memoryview(archive)
    while at < len(archive):
        end = archive.index(b"\r\n\r\n", at)
        lines = archive[at:end].decode("utf-8").split("\r\n")
        headers = dict(line.split(": ", 1) for line in lines[1:])
        start, size = end + 4, int(headers["Content-Length"])
        body = archive.index(b"\r\n\r\n", start) + 4
        http = dict(line.split(": ", 1) for line in archive[start : body - 4].decode("utf-8").split("\r\n")[1:])
        yield {"headers": headers, "http": http, "offset": at, "length": start + size + 4 - at, "payload": view[body : start + size]}
        at = start + size + 4


def page_of(record_id: str | None) -> int | None:
    digits = (record_id or "").removeprefix("<urn:page:").removesuffix(">")
    return int(digits) if digits else None


def list_captures(spark: SparkSession, path: str) -> DataFrame:
    """Read the archives in ``path`` and list every record: key and line (JSON).

    The digest of each payload present is computed anew and must be that of the record's header.
    """

    def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, archive in zip(batch["path"], batch["content"]):
                rows = []
                for record in records(archive):
                    headers = record["headers"]
                    digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
                    if headers["WARC-Type"] == "response" and hashlib.sha1(record["payload"]).hexdigest() != digest:
                        raise ValueError(f"{name}: the payload at byte {record['offset']} does not match its digest")
                    entry = {
                        "url": headers["WARC-Target-URI"],
                        "page_id": page_of(headers["WARC-Record-ID"]),
                        "type": headers["WARC-Type"],
                        "digest": digest,
                        "bytes": int(record["http"]["Content-Length"]),
                        "refers_to": page_of(headers.get("WARC-Refers-To")),
                        "archive": name,
                        "offset": record["offset"],
                        "length": record["length"],
                    }
                    rows.append((url_key(entry["url"]), json.dumps(entry, ensure_ascii=False)))
                yield pd.DataFrame(rows, columns=["key", "line"], dtype=object)

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInPandas(each, "key string, line string")


def pack(lines: list[str]) -> str:
    return base64.b64encode(zlib.compress("\n".join(lines).encode())).decode()


def unpack(block: str | bytes) -> list[dict]:
    return [json.loads(line) for line in zlib.decompress(base64.b64decode(block)).decode().split("\n")]


def write_index(captures: DataFrame, path: str, block_lines: int = 2000) -> None:
    """Sort ``captures`` by key into compressed blocks below ``path``, and write the directory of the blocks beside them."""

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[str] = []
        for batch in batches:
            held.extend(batch["line"])
            full = len(held) - len(held) % block_lines
            yield pd.DataFrame({"value": [pack(held[i : i + block_lines]) for i in range(0, full, block_lines)]}, dtype=object)
            held = held[full:]
        if held:
            yield pd.DataFrame({"value": [pack(held)]}, dtype=object)

    def directory(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, content in zip(batch["path"], batch["content"]):
                rows, at = [], 0
                for block in content.split(b"\n")[:-1]:
                    entries = unpack(block)
                    rows.append((url_key(entries[0]["url"]), url_key(entries[-1]["url"]), name, at, len(block)))
                    at += len(block) + 1
                yield pd.DataFrame(rows, columns=["first_key", "last_key", "file", "offset", "length"])

    captures = staged(captures, "captures")
    ordered = captures.repartitionByRange("key", "line").sortWithinPartitions("key", "line")
    ordered.mapInPandas(blocks, "value string").write.text(f"{path}/blocks")
    files = captures.sparkSession.read.format("binaryFile").load(f"{path}/blocks").select("path", "content")
    schema = "first_key string, last_key string, file string, offset long, length long"
    files.mapInPandas(directory, schema).write.parquet(f"{path}/directory")


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Every capture that the index lists."""

    def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for block in batch["value"]:
                entries = pd.DataFrame(unpack(block))
                yield entries.astype({"page_id": "Int64", "refers_to": "Int64"})

    schema = "url string, page_id long, type string, digest string, bytes long, refers_to long, archive string, offset long, length long"
    return spark.read.text(f"{path}/blocks").mapInPandas(each, schema)


class CaptureIndex:
    """Look single URLs up in an index and read their records from the archives."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        rows = spark.read.parquet(f"{path}/directory").collect()  # one row per block
        self.directory = sorted(rows, key=lambda row: (row["last_key"], row["first_key"]))
        self.last_keys = [row["last_key"] for row in self.directory]

    def _read(self, file: str, offset: int, length: int) -> bytes:
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(file)
        stream = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).open(path)
        try:
            stream.seek(offset)
            return bytes(jvm.org.apache.commons.io.IOUtils.toByteArray(stream, length))
        finally:
            stream.close()

    def find(self, url: str) -> list[dict]:
        """The captures of ``url``, found by binary search in the directory."""
        key, found = url_key(url), []
        for row in self.directory[bisect_left(self.last_keys, key) :]:
            if row["first_key"] > key:
                break
            found += [e for e in unpack(self._read(row["file"], row["offset"], row["length"])) if url_key(e["url"]) == key]
        return found

    def record(self, capture: dict) -> dict:
        """The record of one capture, read by its byte range."""
        return next(records(self._read(capture["archive"], capture["offset"], capture["length"])))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page, index the archives, and return what the index says of each page."""
    folder = fresh_dir(spark, "archive")
    write_archives(read_table(spark, tables_dir, "pages"), f"{folder}/warc")
    write_index(list_captures(spark, f"{folder}/warc"), f"{folder}/index")
    captures = read_index(spark, f"{folder}/index")
    return captures.select(
        "page_id",
        F.col("bytes").alias("payload_bytes"),
        F.col("digest").alias("payload_digest"),
        F.col("type").alias("record_type"),
        "refers_to",
        "url",
        "archive",
        "offset",
        "length",
    )
