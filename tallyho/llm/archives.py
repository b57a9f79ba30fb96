"""Web archives: writing WARC files, reading them back, and one ordered index over all of them."""

from __future__ import annotations

import gzip
import hashlib
import io
from base64 import b32encode
from collections.abc import Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyho.llm.components import with_smallest

NEWLINE = "\r\n"
RECORDS_PER_FILE = 20_000
RECORD_ID = "urn:page:"
CAPTURE = ("run string, url_key string, captured_at string, page_id long, url string, payload_bytes long, "
           "payload_digest string, record_type string, refers_to long, start long")


def base32_digest(payload: Column) -> Column:
    """The SHA-1 of a column in upper-case base32: five hex digits at a time are four characters."""
    digits = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digits, 1 + 5 * i, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0) -> None:
    """Write one WARC record per page into gzip-compressed archive files.

    Of pages with equal payloads of at least ``least_bytes`` bytes, the one with the smallest id is
    stored as a response; the others become revisit records that refer to it and keep only its HTTP
    header. A null page is an empty payload, and a null URL is written as an empty one. The files go
    through Spark's text writer, whose line separator ends each record, so a lost task leaves nothing.
    """
    payload = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", F.regexp_replace(F.coalesce("url", F.lit("")), r"\s", "").alias("url"),
                        payload.alias("payload"), base32_digest(payload.cast("binary")).alias("digest"))
    size = F.octet_length("payload")
    revisit = F.coalesce((F.col("page_id") != F.col("first_id")) & (size >= least_bytes), F.lit(False))
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{NEWLINE}Content-Type: text/html; charset=utf-8{NEWLINE}Content-Length: "),
                    size, F.lit(NEWLINE * 2))
    block = F.concat(http, F.when(revisit, "").otherwise(F.col("payload")))
    record_id = lambda column: F.concat(F.lit(f"<{RECORD_ID}"), F.coalesce(F.col(column).cast("string"), F.lit("")), F.lit(">"))
    now = F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    headers = [("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
               ("WARC-Record-ID", record_id("page_id")), ("WARC-Date", now), ("WARC-Target-URI", F.col("url")),
               ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
               ("WARC-Refers-To", F.when(revisit, record_id("first_id"))),
               ("WARC-Profile", F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
               ("Content-Type", F.lit("application/http; msgtype=response")), ("Content-Length", F.octet_length("block"))]
    lines = [F.concat(F.lit(f"{name}: "), value.cast("string")) for name, value in headers]
    text = F.concat_ws(NEWLINE, F.lit("WARC/1.1"), *lines, F.lit(""), F.col("block"))
    (with_smallest(rows, ["digest"], "page_id", "first_id").withColumn("block", block).select(text.alias("value"))
     .write.option("lineSep", NEWLINE * 2).option("compression", "gzip")
     .option("maxRecordsPerFile", RECORDS_PER_FILE).text(folder))


def url_key(url: str) -> str:
    """A key that sorts pages by site: the host's parts from the last, then path and query."""
    try:
        parts = urlsplit(url.lower())
    except ValueError:
        return url.lower()
    host = ",".join(reversed(parts.netloc.rpartition("@")[2].split(".")))
    return f"{host}){parts.path}" + f"?{parts.query}" * bool(parts.query)


def captures(archive: io.BufferedIOBase) -> Iterator[tuple]:
    """The records of one archive in turn, read as a stream."""
    start, number = 0, lambda name: int(text) if (text := name.strip("<>").removeprefix(RECORD_ID)) else None
    while line := archive.readline():
        size, fields = len(line), {}
        while (line := archive.readline()).strip():
            size += len(line)
            name, _, value = line.decode().partition(":")
            fields[name.lower()] = value.strip()
        length = int(fields["content-length"])
        head, _, payload = archive.read(length).partition(b"\r\n\r\n")
        archive.read(4)
        kind = fields["warc-type"]
        if kind == "response":
            digest, full = b32encode(hashlib.sha1(payload).digest()).decode(), len(payload)
        else:
            digest = fields["warc-payload-digest"].removeprefix("sha1:")
            full = int(head.lower().rpartition(b"content-length:")[2].split(b"\r\n")[0])
        url = fields["warc-target-uri"]
        yield (url_key(url), fields["warc-date"], number(fields["warc-record-id"]), url, full, digest, kind,
               number(fields["warc-refers-to"]) if "warc-refers-to" in fields else None, start)
        start += size + len(line) + length + 4


def read_runs(spark: SparkSession, folder: str) -> DataFrame:
    """The captures of each archive file, as one run sorted by URL key, time and page."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [field.split()[0] for field in CAPTURE.split(", ")]
        kinds = [pa.int64() if field.endswith("long") else pa.string() for field in CAPTURE.split(", ")]
        for batch in batches:
            for path, content in zip(batch.column(0), batch.column(1)):
                with gzip.open(io.BytesIO(content.as_buffer())) as archive:
                    run = sorted(captures(archive), key=lambda row: (*row[:2], row[2] or 0))
                columns = [[path.as_py()] * len(run), *(zip(*run) if run else [[]] * 9)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in zip(columns, kinds)], names=names)

    files = spark.read.format("binaryFile").load(folder).select("path", "content")
    return files.mapInArrow(read, CAPTURE)


def merged_order(runs: list[list[tuple]]) -> Iterator[tuple[int, int]]:
    """Merge sorted runs with a loser tree; gives (run, place in it) in the order of the keys.

    Each inner node remembers the loser of its match, so the next winner is found by replaying one
    path from leaf to root, with one comparison a level.
    """
    width = 1 << max(0, len(runs) - 1).bit_length()
    place = [0] * width
    key = lambda run: ((0, runs[run][place[run]], run) if run < len(runs) and place[run] < len(runs[run])
                       else (1, (), run))
    heads = [key(run) for run in range(width)]
    winners, losers = [None] * width + list(range(width)), [0] * width
    for node in range(width - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if heads[a] < heads[b] else (b, a)
    winner = winners[1]
    while heads[winner][0] == 0:
        yield winner, place[winner]
        place[winner] += 1
        heads[winner] = key(winner)
        node = (winner + width) // 2
        while node:
            if heads[losers[node]] < heads[winner]:
                winner, losers[node] = losers[node], winner
            node //= 2


def merge_runs(runs: DataFrame) -> DataFrame:
    """One index over all archives, ordered by URL key, time and page across the whole table.

    Ranges of the key go to different tasks. Within a range each run is still a sorted piece, and
    the pieces are merged with a loser tree. A URL that many captures share is split by time and page.
    """
    order = ["url_key", "captured_at", "page_id"]

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        if not rows:
            return
        keys = list(zip(*(rows.column(name).to_pylist() for name in order[:2]),
                        rows.column("page_id").fill_null(0).to_pylist()))
        names = rows.column("run").to_pylist()
        starts = [i for i in range(len(names)) if not i or names[i] != names[i - 1]]
        pieces = [keys[a:b] for a, b in zip(starts, [*starts[1:], len(names)])]
        places = [starts[run] + place for run, place in merged_order(pieces)]
        yield from rows.take(pa.array(places, pa.int64())).combine_chunks().to_batches()

    return (runs.repartitionByRange(*order).sortWithinPartitions("run", *order).mapInArrow(merge, CAPTURE))
