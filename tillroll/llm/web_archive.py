"""Writes web pages to WARC files, reads them back and merges their capture index.

Spark's text writer puts one record after the other, each task in files of its
own.  Every record begins with the same two header lines, of which the second
holds a random token, as the boundary of a multipart message does.  Reading
cuts the files there, so no payload can be taken for a record's start, and no
task holds more than one record at a time.

Each task that reads sorts its captures into a run.  The key range is then cut
into parts of bounded size, and a loser tree merges what each run has in a part,
which gives one index ordered by URL key and time.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.sources.tables import ensure_checkpoint_dir

LEAST_REVISIT_BYTES = 100
"""Equal payloads of at least this size are stored once."""

MERGED_CAPTURES = 20_000
"""About so many captures are merged in one task."""

_END = "\r\n\r\n"
_KEY = ["url_key", "captured_at", "page_id"]


def _record_start(boundary: str) -> str:
    return f"WARC/1.1\r\nRecord-Boundary: {boundary}\r\n"


def url_key(url: Column) -> Column:
    """The host's labels in reverse order, then path and query, so that sites sort together."""
    host = F.regexp_extract(F.lower(url), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]*)", 1)
    rest = F.regexp_replace(url, r"^[^:/?#]+://[^/?#]*", "")
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), rest)


def write_records(pages: DataFrame, folder: str, captured_at: Column) -> str:
    """Write a record for each row of ``page_id``, ``url`` and ``html``; return the boundary token.

    A null ``html`` is an empty payload, a null ``url`` names the page by its id.  Of
    the pages with the same payload of at least 100 bytes, the one with the smallest
    ``page_id`` is a ``response``; the others are ``revisit`` records that refer to it.
    """
    rows = pages.select(
        "page_id", captured_at.alias("at"), F.coalesce("html", F.lit("")).alias("payload"),
        F.coalesce(F.regexp_replace("url", r"[\s\p{Cntrl}]", "%20"),
                   F.concat(F.lit("urn:page:"), F.col("page_id").cast("string")),
                   F.lit("urn:page:unknown")).alias("url"),
    ).withColumn("digest", F.sha2("payload", 256)).withColumn("size", F.octet_length("payload"))
    firsts = (rows.where(F.col("size") >= LEAST_REVISIT_BYTES).groupBy("digest")
              .agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1"))
    revisit = F.coalesce(F.col("page_id") != F.col("first"), F.lit(False))
    boundary = uuid.uuid4().hex
    http = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8" + _END
    block = F.concat(F.lit(http), F.when(revisit, "").otherwise(F.col("payload")))
    headers = [
        ("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        ("WARC-Record-ID", F.concat(F.lit("<urn:uuid:"), F.uuid(), F.lit(">"))),
        ("WARC-Target-URI", F.col("url")),
        ("WARC-Date", F.date_format("at", "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        ("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
        ("WARC-Profile", F.when(revisit, F.lit(
            "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))),
        ("Page-ID", F.col("page_id")),
        ("Refers-To-Page-ID", F.when(revisit, F.col("first"))),
        ("Payload-Length", F.col("size")),
        ("Content-Type", F.lit("application/http; msgtype=response")),
        ("Content-Length", F.octet_length(block)),
    ]
    lines = F.concat_ws("\r\n", *(
        F.concat(F.lit(f"{name}: "), value.cast("string")) for name, value in headers))
    record = F.concat(F.lit(_record_start(boundary)), lines, F.lit(_END), block)
    (rows.join(firsts, "digest", "left").select(record.alias("value"))
     .write.option("lineSep", _END).option("compression", "gzip").text(folder))
    return boundary


def read_captures(spark: SparkSession, folder: str, boundary: str) -> DataFrame:
    """Read the records of a folder; one capture each, digests of responses taken anew.

    Fails if a record's block doesn't have the length that its header gives.
    """
    records = spark.read.option("lineSep", _record_start(boundary)).text(folder).where("value != ''")
    parts = records.select(F.split("value", _END, 3).alias("parts")).select(
        F.str_to_map(F.col("parts")[0], F.lit("\r\n"), F.lit(": ")).alias("header"),
        F.col("parts")[1].alias("http"), F.col("parts")[2].alias("rest"))
    payload = F.expr("left(rest, char_length(rest) - 4)")
    head = F.col("header")
    length = F.octet_length("http") + F.octet_length("rest")  # the blank lines outweigh each other
    whole = F.when(length == head["Content-Length"].cast("long"), True).otherwise(
        F.raise_error(F.lit("a WARC record is damaged")).cast("boolean"))
    response = head["WARC-Type"] == "response"
    return parts.where(whole).select(
        url_key(head["WARC-Target-URI"]).alias("url_key"),
        F.to_timestamp(head["WARC-Date"]).alias("captured_at"),
        head["Page-ID"].cast("long").alias("page_id"),
        F.when(response, F.octet_length(payload)).otherwise(
            head["Payload-Length"].cast("long")).cast("long").alias("payload_bytes"),
        F.when(response, F.sha2(payload, 256)).otherwise(
            F.substring_index(head["WARC-Payload-Digest"], ":", -1)).alias("payload_digest"),
        head["WARC-Type"].alias("record_type"),
        head["Refers-To-Page-ID"].cast("long").alias("refers_to"))


class LoserTree:
    """Merges sorted runs; each inner node keeps the run that lost there."""

    def __init__(self, runs: list[list[int]], key: Callable[[int], tuple]):
        self.runs = [iter(run) for run in runs]
        self.key = key
        self.heads = [self._next(i) for i in range(len(runs))]
        self.losers = [-1] * len(runs)
        for run in range(len(runs)):
            self._play(run)

    def _next(self, run: int) -> tuple | None:
        row = next(self.runs[run], None)
        return None if row is None else (self.key(row), run, row)

    def _play(self, run: int) -> None:
        """Let a run play its way up; it waits where no opponent has come yet."""
        node = (run + len(self.losers)) // 2
        while node:
            other = self.losers[node]
            if other < 0:
                self.losers[node] = run
                return
            mine, theirs = self.heads[run], self.heads[other]
            if theirs is not None and (mine is None or theirs < mine):
                self.losers[node], run = run, other
            node //= 2
        self.losers[0] = run  # the winner

    def __iter__(self) -> Iterator[int]:
        while self.losers and (head := self.heads[winner := self.losers[0]]) is not None:
            yield head[2]
            self.heads[winner] = self._next(winner)
            self._play(winner)


def merge_captures(captures: DataFrame) -> DataFrame:
    """Order captures by URL key, time and page over all partitions; nulls come first."""
    ensure_checkpoint_dir(captures.sparkSession)
    runs = captures.withColumn("run", F.spark_partition_id()).sortWithinPartitions(*_KEY).checkpoint()
    columns = captures.columns

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = [*batches]
        if not part:
            return
        table = pa.Table.from_batches(part)
        keys = [*zip(*((((v is not None), v) for v in table.column(name).to_pylist())
                       for name in _KEY), strict=True)]
        rows: dict[int, list[int]] = {}
        for row, run in enumerate(table.column("run").to_pylist()):
            rows.setdefault(run, []).append(row)
        # A run's rows keep their order on the way, but its blocks may arrive in any order.
        slices = [sorted(own, key=keys.__getitem__) for own in rows.values()]
        order = pa.array(list(LoserTree(slices, keys.__getitem__)), pa.int64())
        yield from table.select(columns).take(order).combine_chunks().to_batches()

    parts = max(1, math.ceil(runs.count() / MERGED_CAPTURES))
    return runs.repartitionByRange(parts, *_KEY).mapInArrow(merge, captures.schema)
