"""WARC archives of captured pages, and their index in global order.

Archives are written with Spark's text writer, so they work on any storage: a record is one
value, and the blank lines that end a WARC record are the separator. A payload that occurs
several times is stored once; its other captures become revisit records. Reading an archive
gives a locally sorted run of index entries; the runs are merged per range of keys by loser trees.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelens.llm.store import written
from usagelens.llm.workers import map_batches

END = "\r\n\r\n"
RECORDS_PER_ARCHIVE = 10_000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX = ("url_key string, captured_at string, page_id bigint, url string, record_type string, "
         "payload_bytes bigint, payload_digest string, refers_to bigint, archive string, "
         "position bigint")
ROWS_AT_ONCE = 10_000
READ_AT_ONCE = 1 << 20


def sha1_base32(text: Column) -> Column:
    """Upper-case base32 SHA-1 of a text's UTF-8 bytes; ten hex digits make eight of base 32."""
    digest = F.sha1(F.encode(text, "UTF-8"))
    parts = [F.lpad(F.conv(F.substring(digest, i, 10), 16, 32), 8, "0") for i in (1, 11, 21, 31)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV",
                       "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def lines(*pairs: tuple[str, Column | str]) -> Column:
    """Header lines; those with a NULL value are left out."""
    return F.concat_ws("\r\n", *[
        F.concat(F.lit(f"{k}: "), v if isinstance(v, Column) else F.lit(v)) for k, v in pairs])


def write(pages: DataFrame, path: str, captured_at: Column) -> None:
    """Write one record per row of ``pages`` (page_id, url, html) into gzipped archives at ``path``.

    A NULL html is an empty payload and a NULL url is left out. Of the pages with equal payloads
    that with the largest id is the response; the others refer to it. ``page_id`` names the
    record, so it must be unique and not NULL.
    """
    rows = pages.select(
        "page_id", F.regexp_replace("url", r"[\x00-\x20]", "%20").alias("url"),
        F.coalesce("html", F.lit("")).alias("payload"), captured_at.alias("at"))
    rows = rows.withColumns({"digest": sha1_base32(F.col("payload")),
                             "size": F.octet_length("payload")})
    first = pages.select("page_id", sha1_base32(F.coalesce("html", F.lit(""))).alias("digest")) \
        .groupBy("digest").agg(F.max("page_id").alias("response"))
    rows = rows.join(first, "digest")
    again = F.col("page_id") != F.col("response")

    def name(page: str) -> Column:
        return F.concat(F.lit("<urn:page:"), F.col(page), F.lit(">"))

    http = F.concat(F.lit("HTTP/1.1 200 OK\r\n"), lines(
        ("Content-Type", "text/html; charset=utf-8"),
        ("Content-Length", F.col("size").cast("string"))), F.lit(END))
    block = F.when(again, http).otherwise(F.concat(http, "payload"))
    head = F.concat(F.lit("WARC/1.1\r\n"), lines(
        ("WARC-Type", F.when(again, "revisit").otherwise("response")),
        ("WARC-Record-ID", name("page_id")),
        ("WARC-Target-URI", F.col("url")),
        ("WARC-Date", F.col("at").cast("string")),
        ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        ("WARC-Refers-To", F.when(again, name("response"))),
        ("WARC-Profile", F.when(again, REVISIT_PROFILE)),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", F.octet_length("block").cast("string"))))
    (rows.withColumn("block", block).select(F.concat(head, F.lit(END), "block").alias("value"))
     .write.option("lineSep", END).option("compression", "gzip")
     .option("maxRecordsPerFile", RECORDS_PER_ARCHIVE).text(path))


def url_key(url: str | None) -> str:
    """The host's labels in reverse, then path and query, so that a site's pages sort together."""
    host, rest = re.match(r"(?:[a-z][a-z0-9+.-]*://)?(?:www\.)?([^/?#:]*)(?::\d+)?([^#]*)",
                          (url or "").lower(), re.DOTALL).groups()
    return f"{','.join(reversed(host.split('.')))}){rest or '/'}"


def records(archive: bytes) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """Position, headers and block of each record of a gzipped archive, one in memory at a time."""
    unzip, data, at = zlib.decompressobj(wbits=31), bytearray(), 0
    view, read = memoryview(archive), 0
    need, head = 0, None
    while True:
        if head is None and (end := data.find(END.encode())) >= 0:
            head = dict(x.split(": ", 1) for x in data[:end].decode().split("\r\n")[1:])
            start, need = end + 4, end + 4 + int(head["Content-Length"]) + 4
        if head is not None and len(data) >= need:
            yield at, head, bytes(memoryview(data)[start:need - 4])
            del data[:need]
            at, head = at + need, None
        elif read < len(view):
            data += unzip.decompress(view[read:read + READ_AT_ONCE])
            read += READ_AT_ONCE
        elif data:
            raise ValueError(f"an archive ends within the record at {at}")
        else:
            return


def entry(archive: str, at: int, head: dict[str, str], block: bytes) -> tuple:
    """The index entry of one record, with the digest of a stored payload computed anew."""
    http, _, payload = block.partition(END.encode())
    page, revisit = head["WARC-Record-ID"], head["WARC-Type"] == "revisit"
    digest = head["WARC-Payload-Digest"].removeprefix("sha1:")
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    if not revisit:
        digest, size = base64.b32encode(hashlib.sha1(payload).digest()).decode(), len(payload)
    url, refers = head.get("WARC-Target-URI"), head.get("WARC-Refers-To")
    return (url_key(url), head.get("WARC-Date", ""), int(page[10:-1]), url, head["WARC-Type"],
            size, digest, refers and int(refers[10:-1]), archive, at)


def as_batches(rows: Iterable[tuple]) -> Iterator[pa.RecordBatch]:
    """Index entries as Arrow batches."""
    names = [x.split()[0] for x in INDEX.split(", ")]
    kinds = [pa.int64() if "bigint" in x else pa.string() for x in INDEX.split(", ")]
    block: list[tuple] = []

    def batch() -> pa.RecordBatch:
        columns = zip(*block, strict=True) if block else [()] * len(names)
        return pa.RecordBatch.from_arrays(
            [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)

    for row in rows:
        block.append(row)
        if len(block) == ROWS_AT_ONCE:
            yield batch()
            block.clear()
    yield batch()


def sorted_runs(spark: SparkSession, path: str) -> DataFrame:
    """The index entries of all archives at ``path``, each archive's in order of key and time."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(*batch.columns, strict=True):
                archive = name.as_py()
                yield from as_batches(sorted(
                    entry(archive, *r) for r in records(content.as_buffer())))

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path)
    return map_batches(files.select("path", "content"), run, INDEX)


class LoserTree:
    """Merges sorted runs: each inner node keeps the loser of its match, the overall winner leaves."""

    def __init__(self, runs: list[Iterator[tuple]]):
        self.runs = runs
        self.heads = [next(r, None) for r in runs]
        self.losers = [-1] * len(runs)
        self.winner = -1
        for run in range(len(runs)):
            self._play(run)

    def _before(self, a: int, b: int) -> bool:
        x, y = self.heads[a], self.heads[b]
        return x is not None and (y is None or (x[:3], a) < (y[:3], b))

    def _play(self, run: int) -> None:
        node = (run + len(self.runs)) // 2
        while node:
            other = self.losers[node]
            if other < 0:  # the opponent has not been seeded yet
                self.losers[node] = run
                return
            if self._before(other, run):
                self.losers[node], run = run, other
            node //= 2
        self.winner = run

    def __iter__(self) -> Iterator[tuple]:
        while self.runs and (head := self.heads[self.winner]) is not None:
            yield head
            self.heads[self.winner] = next(self.runs[self.winner], None)
            self._play(self.winner)


def merged_index(runs: DataFrame) -> DataFrame:
    """All entries of the ``sorted_runs`` in order of URL key, time and page, over all partitions.

    Ranges of the whole sort key share out the work, so one busy site or page is split as well.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices: dict[str, list[pa.RecordBatch]] = {}
        for batch in batches:
            archives = batch.column("archive").to_pylist()
            first = 0
            for i in range(1, len(archives) + 1):
                if i == len(archives) or archives[i] != archives[first]:
                    slices.setdefault(archives[first], []).append(batch.slice(first, i - first))
                    first = i
        yield from as_batches(LoserTree([rows_of(s) for s in slices.values()]))

    order = ["url_key", "captured_at", "page_id"]
    ranges = runs.repartitionByRange(*order).sortWithinPartitions("archive", *order)
    return map_batches(ranges, run, INDEX)


def rows_of(batches: list[pa.RecordBatch]) -> Iterator[tuple]:
    """The rows of a run's batches, a block at a time."""
    for batch in batches:
        for first in range(0, len(batch), 1000):
            columns = [c.to_pylist() for c in batch.slice(first, 1000).columns]
            yield from zip(*columns, strict=True)


def archive_index(pages: DataFrame, path: str, captured_at: Column) -> DataFrame:
    """Write ``pages`` to archives at ``path``, read them back and return their merged index."""
    write(pages, path, captured_at)
    return merged_index(written(sorted_runs(pages.sparkSession, path), "capture_runs"))
