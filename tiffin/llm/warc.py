"""Writing crawled pages to WARC archives, reading them back and merging their
indexes into capture histories.

Archives are gzipped WARC 1.1 files written by Spark's text writer, so they go to
any storage the cluster has.  A page whose payload was captured before becomes a
revisit record, which refers to the first capture instead of repeating it.

The records of an archive are sorted by URL key and time, so its index is a sorted
run.  Spark brings the runs of a range of keys together, and a loser tree merges
them into one history per URL, in global order.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.llm.corpus import read_corpus
from tiffin.session import run_folder

#: Size of an archive before compression, for records of mean length.
ARCHIVE_BYTES = 16 << 20
#: About what the headers of a record take.
HEADER_BYTES = 500
LEAST_REVISIT_BYTES = 0
CAPTURED = "2024-01-01T00:00:00Z"
RECORD_END = "\r\n\r\n"
_INDEX = (
    "url_key string, captured string, page_id long, payload_bytes long, payload_digest string,"
    " record_type string, refers_to long, archive string, offset long"
)


def base32(hex_digits: Column) -> Column:
    """Base32 of a hexadecimal SHA-1: every five hex digits make four letters."""
    group = [F.lpad(F.conv(F.substring(hex_digits, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*group), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def url_key(url: str | None) -> str:
    """The host's labels in reverse, then the rest, so that a site's URLs sort
    together: ``com,example)/path``."""
    host, _, rest = re.sub(r"^[A-Za-z][A-Za-z0-9+.-]*://", "", url or "").partition("/")
    return ",".join(reversed(host.lower().split("."))) + ")/" + rest


def write_archives(pages: DataFrame, folder: str, least_revisit_bytes: int = LEAST_REVISIT_BYTES) -> None:
    """Write pages (``page_id``, ``url``, ``html``) to WARC files under ``folder``.

    Of pages with equal payloads of at least ``least_revisit_bytes`` the one with
    the smallest ``page_id`` is a response and the others revisit it.  A null
    ``html`` is an empty payload.  A page without ``page_id`` is always a response.
    Control characters, which no URL may hold, are taken out of URLs.
    """
    html = F.coalesce("html", F.lit(""))
    mean_bytes = pages.agg(F.avg(F.octet_length(html))).first()[0] or 0
    per_archive = max(1, int(ARCHIVE_BYTES / (mean_bytes + HEADER_BYTES)))
    pages = pages.select("page_id", F.regexp_replace(F.coalesce("url", F.lit("")), r"[\x00-\x20\x7F]", "").alias("url"), html.alias("html"))
    pages = pages.withColumns({"bytes": F.octet_length("html").cast("long"), "digest": F.sha1("html")})
    first = pages.where(F.col("bytes") >= least_revisit_bytes).groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
    pages = pages.join(first.where("n > 1").drop("n"), "digest", "left")
    revisit = F.coalesce(F.col("page_id") > F.col("first"), F.lit(False))
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("bytes"), F.lit("\r\n\r\n")
    )
    block = F.concat(http, F.when(revisit, "").otherwise(F.col("html")))
    record = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: <urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")),
        F.lit(">\r\nWARC-Date: " + CAPTURED + "\r\nWARC-Target-URI: "), F.col("url"),
        F.lit("\r\nWARC-Payload-Digest: sha1:"), base32(F.col("digest")),
        F.when(revisit, F.concat(
            F.lit("\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\nWARC-Refers-To: <urn:page:"),
            F.col("first"), F.lit(">"))).otherwise(""),
        F.lit("\r\nContent-Type: application/http;msgtype=response\r\nContent-Length: "), F.octet_length(block),
        F.lit("\r\n\r\n"), block,
    )
    host, rest = F.regexp_extract("url", r"^(?:[^:/?#]+://)?([^/]*)", 1), F.regexp_replace("url", r"^(?:[^:/?#]+://)?[^/]*/?", "")
    key = F.concat(F.array_join(F.reverse(F.split(F.lower(host), r"\.")), ","), F.lit(")/"), rest)
    # Each task sorts what the join left it and cuts that into archives, so payloads
    # are shuffled once at most.
    (
        pages.select(record.alias("record"), key.alias("key"), "page_id").sortWithinPartitions("key", "page_id").select("record")
        .write.option("lineSep", RECORD_END).option("compression", "gzip").option("maxRecordsPerFile", per_archive).text(folder)
    )


def _records(data: memoryview) -> Iterator[tuple[int, dict[str, str], memoryview]]:
    """Offset, headers and block of each record; lengths rule, not line breaks."""
    at = 0
    while at < len(data):
        end = at
        head = b""
        while b"\r\n\r\n" not in head:
            end += 4096
            head = bytes(data[at:end])
            if end > len(data) and b"\r\n\r\n" not in head:
                raise ValueError(f"record at byte {at} has no end of headers")
        head = head.partition(b"\r\n\r\n")[0]
        lines = head.decode("utf-8").split("\r\n")
        headers = {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines[1:])}
        start = at + len(head) + 4
        stop = start + int(headers["content-length"])
        yield at, headers, data[start:stop]
        at = stop + len(RECORD_END)


def _page_of(uri: str | None) -> int | None:
    digits = (uri or "").removeprefix("<urn:page:").removesuffix(">")
    return int(digits) if digits else None


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Index the records of all archives under ``folder``.

    The payload of a response is hashed again and must match its record."""

    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                rows = []
                for offset, h, block in _records(memoryview(gzip.decompress(content))):
                    head = bytes(block[:256]).partition(b"\r\n\r\n")[0]
                    size = int(re.search(rb"Content-Length: (\d+)", head)[1])
                    digest = h["warc-payload-digest"].removeprefix("sha1:")
                    if h["warc-type"] == "response":
                        payload = block[len(head) + 4 :]
                        if len(payload) != size or base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
                            raise ValueError(f"{path}: the payload at byte {offset} is damaged")
                    rows.append((url_key(h["warc-target-uri"]), h["warc-date"], _page_of(h["warc-record-id"]), size, digest,
                                 h["warc-type"], _page_of(h.get("warc-refers-to")), path, offset))
                out = pd.DataFrame(rows, columns=[c.split()[0] for c in _INDEX.split(",")])
                yield out.astype({"page_id": "Int64", "refers_to": "Int64"})

    return spark.read.format("binaryFile").load(folder).select("path", "content").mapInPandas(index, _INDEX)


class LoserTree:
    """Merges sorted runs.  An inner node keeps the loser of the match below it,
    so the next smallest item takes one match per level."""

    def __init__(self, runs: list[Iterator[tuple]]):
        self.runs = runs
        self.heads = [next(r, None) for r in runs]
        self.losers = [0] * max(1, len(runs))
        self.winner = self._play(1) if runs else 0

    def _before(self, a: int, b: int) -> bool:
        x, y = self.heads[a], self.heads[b]
        return y is None or (x is not None and (x, a) <= (y, b))

    def _play(self, node: int) -> int:
        if node >= len(self.runs):
            return node - len(self.runs)
        a, b = self._play(2 * node), self._play(2 * node + 1)
        won, lost = (a, b) if self._before(a, b) else (b, a)
        self.losers[node] = lost
        return won

    def __iter__(self) -> Iterator[tuple]:
        while self.runs and self.heads[self.winner] is not None:
            yield self.heads[self.winner]
            at = self.winner
            self.heads[at] = next(self.runs[at], None)
            node = (at + len(self.runs)) // 2
            while node:
                if self._before(self.losers[node], at):
                    self.losers[node], at = at, self.losers[node]
                node //= 2
            self.winner = at


def capture_histories(index: DataFrame) -> DataFrame:
    """All captures in order of URL key, time and page id.

    Every archive's index is a sorted run.  A range of keys is dealt to a task,
    which merges the parts that the runs have in it."""
    order = ["url_key", "captured", "page_id"]

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat(list(batches) or [pd.DataFrame()], ignore_index=True)
        if not len(rows):
            return
        keys = list(zip(rows["url_key"], rows["captured"], rows["page_id"].fillna(-1), rows.index))
        runs = [iter([keys[i] for i in at]) for at in rows.groupby("archive", sort=True).indices.values()]
        merged = rows.iloc[[k[-1] for k in LoserTree(runs)]]
        yield merged.astype({"page_id": "Int64", "refers_to": "Int64"})

    return index.repartitionByRange(*order).sortWithinPartitions("archive", *order).mapInPandas(merge, index.schema)


def page_captures(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Archive all pages, read the archives back and return every capture with
    ``page_id``, ``payload_bytes``, ``payload_digest`` (base32 SHA-1),
    ``record_type``, ``refers_to`` and its place in the archives."""
    folder = run_folder(spark, "warc")
    write_archives(read_corpus(spark, corpus_dir, "pages"), folder)
    return capture_histories(read_index(spark, folder)).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured", "archive", "offset"
    )
