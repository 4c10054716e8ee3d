"""Web archives (WARC) written from pages and read back through a merged index.

Pages with the same payload are stored once; the others become revisit records
that refer to it.  Each archive file has its own index, a run sorted by URL key
and time.  The runs are merged, range by range of the keys, into one ordered
history of captures.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import itertools
import re
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvault.llm.common import numbered, saved, sized
from tickvault.session import fresh_dir, ship_package
from tickvault.sources.tables import read_table

#: Payloads shorter than this are always stored.
LEAST_SHARED_BYTES = 1000
#: Characters of records in an archive file (one record may be longer).
ARCHIVE_CHARS = 16_000_000
#: Captures in a range of the merged index, on average.
RANGE_CAPTURES = 200_000
#: Captures of a run that are read together.
PIECE_CAPTURES = 1_000
_END = "\r\n\r\n"
CAPTURE = ("url_key string, captured_at timestamp, page_id long, payload_bytes long, payload_digest string, "
           "record_type string, refers_to long, archive string, record_offset long")
_ARROW = pa.schema([
    ("url_key", pa.string()), ("captured_at", pa.timestamp("us", "UTC")), ("page_id", pa.int64()),
    ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()),
    ("refers_to", pa.int64()), ("archive", pa.string()), ("record_offset", pa.int64())])


def url_key(url: str | None) -> str:
    """The URL with its host's labels reversed, so that a site's pages sort together; null has none.

    Text that is not a URL is its own key.
    """
    text = (url or "").strip().lower()
    try:
        parts = urlsplit(text)
    except ValueError:
        return text
    host = ",".join(reversed((parts.hostname or "").removeprefix("www.").split(".")))
    return f"{host}){parts.path or '/'}" + (f"?{parts.query}" if parts.query else "")


def record(row: dict) -> str:
    """One WARC record without its closing blank lines; a revisit has no payload."""
    stored = row["refers_to"] is None
    payload = row["payload"] or "" if stored else ""
    reference = [] if stored else [f"WARC-Refers-To: <urn:page:{row['refers_to']}>",
                                   "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join([
        "WARC/1.1", f"WARC-Type: {'response' if stored else 'revisit'}",
        f"WARC-Record-ID: <urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, repr((row['page_id'], row['url'])))}>",
        f"WARC-Date: {row['captured_at']:%Y-%m-%dT%H:%M:%SZ}",
        "WARC-Target-URI: " + re.sub(r"\s", "", row["url"] or ""),
        f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(row['payload_digest'])).decode()}", *reference,
        f"X-Page-ID: {'' if row['page_id'] is None else row['page_id']}", f"X-Payload-Length: {row['payload_bytes']}",
        f"Content-Length: {len(payload.encode())}", "", payload])


def read_records(archive: bytes) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """(offset, header fields, payload) of each record; lengths decide where records end."""
    at = 0
    while at < len(archive):
        head = archive.index(b"\r\n\r\n", at)
        fields = dict(line.split(": ", 1) for line in archive[at:head].decode().split("\r\n")[1:])
        end = head + 4 + int(fields["Content-Length"])
        yield at, fields, archive[head + 4:end]
        at = end + 4


def _archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The contents of archive files, each without its last blank lines."""
    records, size = [], 0
    for batch in batches:
        for row in batch.to_pylist():
            records.append(record(row))
            size += len(records[-1])
            if size >= ARCHIVE_CHARS:
                yield pa.RecordBatch.from_pydict({"value": [_END.join(records)]})
                records, size = [], 0
    if records:
        yield pa.RecordBatch.from_pydict({"value": [_END.join(records)]})


def write_archives(pages: DataFrame, path: str) -> None:
    """Write page_id, url, captured_at and payload rows as WARC files below ``path``.

    Of equal payloads of ``LEAST_SHARED_BYTES`` or more, the page with the
    largest id is stored and the others refer to it; of repeated rows with that
    id, the last one in the table.  Null payloads are empty.  Pages without an id
    cannot be referred to, so payloads that only they have are all stored.
    """
    ship_package(pages.sparkSession)
    text = F.coalesce("payload", F.lit(""))
    pages = numbered(pages.select("page_id", "url", "captured_at", "payload")).select("_row", "doc.*").withColumns(
        {"payload_bytes": F.octet_length(text).cast("long"), "payload_digest": F.sha1(text.cast("binary"))})
    shared = (pages.where(F.col("payload_bytes") >= LEAST_SHARED_BYTES).groupBy("payload_digest")
              .agg(F.max(F.struct("page_id", "_row")).alias("stored"), F.count("*").alias("n")).where("n > 1"))
    shared = saved(shared.select("payload_digest", F.col("stored.page_id").alias("stored"), F.col("stored._row").alias("stored_row")),
                   "shared-payloads")
    rows = (pages.join(sized(shared), "payload_digest", "left")
            .withColumn("refers_to", F.when(F.col("_row") != F.col("stored_row"), F.col("stored"))).drop("_row", "stored", "stored_row")
            .withColumn("payload", F.when(F.col("refers_to").isNull(), F.col("payload"))))
    # the writer ends its one row per file with the blank lines that close a record
    (rows.mapInArrow(_archives, "value string").write.option("lineSep", _END).option("maxRecordsPerFile", 1)
     .option("compression", "gzip").text(path))


def _number(text: str) -> int | None:
    return int(text) if text else None


def _captures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for name, content in zip(batch["path"].to_pylist(), batch["content"]):
            run = []
            for offset, fields, payload in read_records(gzip.decompress(content.as_buffer())):
                digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
                kind = fields["WARC-Type"]
                if kind == "response" and hashlib.sha1(payload).hexdigest() != digest:
                    raise ValueError(f"damaged record at {offset} of {name}")
                run.append({
                    "url_key": url_key(fields["WARC-Target-URI"]),
                    "captured_at": datetime.strptime(fields["WARC-Date"], "%Y-%m-%dT%H:%M:%SZ").replace(tzinfo=timezone.utc),
                    "page_id": _number(fields["X-Page-ID"]), "payload_bytes": int(fields["X-Payload-Length"]),
                    "payload_digest": digest, "record_type": kind,
                    "refers_to": _number(fields.get("WARC-Refers-To", "")[10:-1]),
                    "archive": name.rsplit("/", 1)[-1], "record_offset": offset})
            run.sort(key=_order)
            yield pa.RecordBatch.from_pylist(run, schema=_ARROW)


def _order(capture: dict) -> tuple:
    return capture["url_key"], capture["captured_at"], capture["archive"], capture["record_offset"]


class LoserTree:
    """Merges sorted runs; each inner node remembers the run that lost there."""

    def __init__(self, runs: list[Iterator[dict]]):
        self.runs, n = runs, len(runs)
        self.heads = [next(r, None) for r in runs]
        self.losers = [-1] * n
        winners = [-1] * n + list(range(n))
        for node in range(n - 1, 0, -1):
            a, b = winners[2 * node], winners[2 * node + 1]
            winners[node], self.losers[node] = (a, b) if self._first(a, b) else (b, a)
        self.winner = winners[1] if n > 1 else 0

    def _first(self, a: int, b: int) -> bool:
        x, y = self.heads[a], self.heads[b]
        return y is None or (x is not None and _order(x) <= _order(y))

    def __iter__(self) -> Iterator[dict]:
        while self.runs and self.heads[self.winner] is not None:
            yield self.heads[self.winner]
            run = self.winner
            self.heads[run] = next(self.runs[run], None)
            node = (run + len(self.runs)) // 2
            while node:
                if self._first(self.losers[node], run):
                    self.losers[node], run = run, self.losers[node]
                node //= 2
            self.winner = run


def _in_pieces(run: list[pa.RecordBatch]) -> Iterator[dict]:
    """The captures of a run; only one piece at a time leaves the column format."""
    for batch in run:
        for i in range(0, batch.num_rows, PIECE_CAPTURES):
            yield from batch.slice(i, PIECE_CAPTURES).to_pylist()


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the runs of a range, which follow each other in the input."""
    runs: dict[str, list[pa.RecordBatch]] = {}
    for batch in batches:
        names = batch["archive"].to_numpy(zero_copy_only=False)
        edges = [0, *(np.flatnonzero(names[1:] != names[:-1]) + 1), len(names)]
        for a, b in zip(edges, edges[1:]):
            if b > a:
                runs.setdefault(names[a], []).append(batch.slice(a, b - a))
    merged = iter(LoserTree([_in_pieces(r) for r in runs.values()]))
    while piece := list(itertools.islice(merged, PIECE_CAPTURES)):
        yield pa.RecordBatch.from_pylist(piece, schema=_ARROW)


def capture_history(spark: SparkSession, path: str) -> DataFrame:
    """All captures of the archives below ``path``, in the order of URL key and time.

    Each archive gives a sorted run.  Ranges of (key, time, archive, place)
    spread also the captures of one URL over many tasks; in each range the
    pieces of the runs are merged.
    """
    ship_package(spark)
    archives = spark.read.format("binaryFile").load(path).select("path", "content")
    runs = saved(archives.mapInArrow(_captures, CAPTURE), "capture-runs")
    ranges = runs.count() // RANGE_CAPTURES + 1
    placed = runs.repartitionByRange(ranges, "url_key", "captured_at", "archive", "record_offset")
    return placed.sortWithinPartitions("archive", "url_key", "captured_at", "record_offset").mapInArrow(_merge, CAPTURE)


def archive_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write every page into web archives and list the captures that reading them back gives.

    Pages have no fetch time, so their ids stand for seconds, in turns of 2^32.
    """
    pages = read_table(spark, base_dir, "pages")
    path = fresh_dir(spark, "archives")
    write_archives(pages.select("page_id", "url", F.timestamp_seconds(F.pmod(F.coalesce("page_id", F.lit(0)), F.lit(1 << 32))).alias("captured_at"),
                                F.col("html").alias("payload")), path)
    return capture_history(spark, path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at", "archive",
        "record_offset")
