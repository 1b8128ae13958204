"""Web archives (WARC 1.1) with a two-level capture index.

Pages are written as one gzip member per record, so any record can be read by its byte
range.  Of pages with equal payloads the one with the largest page_id is stored as a
response and the others as revisits of it, from ``min_payload`` bytes on.

The index sorts the captures by their URL with the host reversed (``com,example)/path``)
and packs them into compressed blocks.  A sparse directory holds each block's first key
and place, sorted.  A lookup finds its block in the directory by binary search, and only
that block and the wanted records are read.

Archive files get a new name in every attempt; the directory names those that count, so a
task that runs twice does no harm.  Null html is an empty payload; a null URL has an empty
key.  ``folder`` must be a place that all executors and pyarrow can reach."""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import uuid
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from itertools import batched, groupby
from urllib.parse import urlsplit

from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formwatch.llm.common import ship_package, stored

BLOCK_LINES = 1000
CAPTURE = "key string, page_id bigint, file string, offset bigint, length bigint"
BLOCK = "first_key string, last_key string, file string, offset bigint, length bigint, n_captures int"
RECORD = ("page_id bigint, url string, payload_bytes bigint, payload_digest string, record_type string, "
          "refers_to bigint, payload binary")


def url_key(url: str | None) -> str:
    """The URL with its host reversed, in lower case: captures of a site lie together."""
    try:
        parts = urlsplit(url or "")
        host = ",".join(reversed((parts.hostname or "").split(".")))
    except ValueError:  # for instance an unfinished IPv6 host
        return url.lower()
    return f"{host}){parts.path or '/'}{'?' + parts.query if parts.query else ''}".lower()


def open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    if folder.startswith("file:"):
        folder = "file:///" + folder.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(folder)


def record_id(page_id: int) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_OID, f'page-{page_id}')}>"


def record(page_id: int, url: str | None, html: str | None, refers_to: int | None) -> bytes:
    """One WARC record; a revisit has the HTTP headers but no payload."""
    payload = (html or "").encode()
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n").encode()
    block = http if refers_to is not None else http + payload
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": record_id(page_id),
        "WARC-Date": "1970-01-01T00:00:00Z", "WARC-Target-URI": "".join((url or "").splitlines()),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        "X-Page-ID": page_id, "Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    if refers_to is not None:
        headers |= {"WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                    "WARC-Refers-To": record_id(refers_to), "X-Refers-To-Page-ID": refers_to}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items()) + "\r\n"
    return gzip.compress(head.encode() + block + b"\r\n\r\n", 6, mtime=0)


def parse(member: bytes) -> tuple:
    """A record's row (see RECORD) from its gzip member."""
    head, _, rest = gzip.decompress(member).partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(headers["Content-Length"])].partition(b"\r\n\r\n")
    length = int(http.decode().rpartition("Content-Length: ")[2])
    refers_to = headers.get("X-Refers-To-Page-ID")
    return (int(headers["X-Page-ID"]), headers["WARC-Target-URI"], length, headers["WARC-Payload-Digest"][5:],
            headers["WARC-Type"], refers_to and int(refers_to), None if refers_to else payload)


def write_archives(pages: DataFrame, folder: str, min_payload: int = 0) -> DataFrame:
    """Write all pages (page_id, url, html) below ``folder``; return the block directory."""
    spark = pages.sparkSession
    ship_package(spark)
    html = F.coalesce("html", F.lit(""))
    digests = stored(pages.where(F.octet_length(html) >= min_payload).select("page_id", F.sha1(html).alias("digest")),
                     "payload-digests")
    copied = stored(digests.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n"))
                    .where("n > 1").drop("n"), "copied-payloads")
    revisits = digests.join(copied, "digest").where("page_id <> refers_to").select("page_id", "refers_to")

    def write_pages(rows: Iterable) -> Iterator[tuple]:
        system, path = open_folder(folder)
        system.create_dir(path, recursive=True)
        name, at = f"pages-{uuid.uuid4().hex}.warc.gz", 0
        with system.open_output_stream(f"{path}/{name}", compression=None) as out:
            for row in rows:
                member = record(row.page_id, row.url, row.html, row.refers_to)
                out.write(member)
                yield url_key(row.url), row.page_id, name, at, len(member)
                at += len(member)

    def write_blocks(rows: Iterable) -> Iterator[tuple]:
        system, path = open_folder(folder)
        name, at = f"index-{uuid.uuid4().hex}.gz", 0
        with system.open_output_stream(f"{path}/{name}", compression=None) as out:
            for block in batched(rows, BLOCK_LINES):
                packed = gzip.compress("".join(json.dumps(tuple(row)) + "\n" for row in block).encode(), mtime=0)
                out.write(packed)
                yield block[0].key, block[-1].key, name, at, len(packed), len(block)
                at += len(packed)

    written = pages.select("page_id", "url", "html").join(revisits, "page_id", "left")
    captures = stored(spark.createDataFrame(written.rdd.mapPartitions(write_pages), CAPTURE), "captures")
    in_order = captures.repartitionByRange("key", "page_id").sortWithinPartitions("key", "page_id")
    return stored(spark.createDataFrame(in_order.rdd.mapPartitions(write_blocks), BLOCK), "block-directory")


def read_block(system: fs.FileSystem, path: str, block) -> list[list]:
    """The captures of one index block: [key, page_id, file, offset, length]."""
    with system.open_input_file(f"{path}/{block.file}") as file:
        return [json.loads(line) for line in gzip.decompress(file.read_at(block.length, block.offset)).splitlines()]


def read_records(system: fs.FileSystem, path: str, captures: list[list]) -> Iterator[tuple]:
    """Read the captures' records by byte range, file by file in order."""
    for name, group in groupby(sorted(captures, key=lambda c: (c[2], c[3])), key=lambda c: c[2]):
        with system.open_input_file(f"{path}/{name}") as file:
            for _, _, _, offset, length in group:
                yield parse(file.read_at(length, offset))


def read_archives(directory: DataFrame, folder: str) -> DataFrame:
    """All records that the index lists: one task reads some blocks and their records."""
    ship_package(directory.sparkSession)

    def read(blocks: Iterable) -> Iterator[tuple]:
        system, path = open_folder(folder)
        for block in blocks:
            yield from read_records(system, path, read_block(system, path, block))

    spread = directory.repartition(int(directory.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return directory.sparkSession.createDataFrame(spread.rdd.mapPartitions(read), RECORD)


def look_up(directory: DataFrame, folder: str, urls: list[str]) -> DataFrame:
    """The records of a few URLs.

    Each index file's part of the directory is searched by bisection; only the blocks
    that can hold a key, and then only the wanted records, are read."""
    ship_package(directory.sparkSession)
    keys = sorted({url_key(u) for u in urls})

    def find(entries: Iterable) -> Iterator[tuple]:
        system, path = open_folder(folder)
        for _, group in groupby(entries, key=lambda e: e.file):
            blocks = list(group)
            for key in keys:
                for i in range(bisect_left(blocks, key, key=lambda b: b.last_key),
                               bisect_right(blocks, key, key=lambda b: b.first_key)):
                    yield from read_records(system, path, [c for c in read_block(system, path, blocks[i]) if c[0] == key])

    in_files = directory.repartition("file").sortWithinPartitions("file", "offset")
    return directory.sparkSession.createDataFrame(in_files.rdd.mapPartitions(find), RECORD)
