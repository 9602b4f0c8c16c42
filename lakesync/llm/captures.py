"""WARC archives of web captures, and the ordered history they hold.

``write_archives`` stores captures as gzipped WARC files, a bounded number of
records in each.  Of captures with the same payload (from 1000 bytes on) the one with
the largest id keeps it; the others become revisit records that refer to it.

``capture_history`` reads archives back, gzipped or plain, and merges their
indexes.  Each archive's records, sorted by URL key and time, form a run.  The
runs are stored, then dealt out by ranges of that order, and every range merges
its runs with a loser tree, so the ranges together list all captures in global
order.  There are as many ranges as keep each at some 200,000 captures, and
ranges split also within one URL, so no range depends on how often a URL was
captured.  Positions count the bytes of the unpacked archive.

Sizes and digests of stored payloads are those of the bytes in the archive; only
revisit records, which store none, give those of the payload they refer to.

Edge cases: a NULL payload is empty; a NULL URL stays NULL and comes first; so
does a NULL id, whose record gets a random one in the archive;
line breaks in URLs are percent-encoded; an empty table gives no records.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import re
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import urlsplit

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesync.session import work_dir

REVISIT_BYTES = 1000
ARCHIVE_RECORDS = 1000
RANGE_CAPTURES = 200_000
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX = (
    "url_key string, captured_at string, record_id long, url string, record_type string, payload_digest string, "
    "payload_bytes long, refers_to long, archive string, position long"
)


def write_archives(captures: DataFrame, folder: str) -> None:
    """Write ``record_id, url, captured_at, payload`` (text) as WARC files below ``folder``."""
    payload = F.coalesce("payload", F.lit(""))
    rows = captures.select(
        "record_id", F.regexp_replace(F.regexp_replace("url", "\r", "%0D"), "\n", "%0A").alias("url"),
        F.date_format("captured_at", "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("at"), payload.alias("payload"),
        F.octet_length(payload).alias("size"), F.sha1(payload.cast("binary")).alias("digest"),
    )
    kept = rows.where(F.col("size") >= REVISIT_BYTES).groupBy("digest").agg(F.max("record_id").alias("kept_id"))
    rows = rows.join(kept, "digest", "left")
    revisit = F.coalesce(F.col("record_id") < F.col("kept_id"), F.lit(False))
    body = F.when(revisit, "").otherwise(F.col("payload"))

    def line(name: str, value) -> F.Column:
        return F.coalesce(F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit("\r\n")), F.lit(""))

    record = F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", F.coalesce(
            F.concat(F.lit("<urn:capture:"), F.col("record_id"), F.lit(">")), F.concat(F.lit("<urn:uuid:"), F.uuid(), F.lit(">"))
        )),
        line("WARC-Target-URI", F.col("url")), line("WARC-Date", F.col("at")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        line("WARC-Payload-Length", F.col("size")),
        line("WARC-Profile", F.when(revisit, PROFILE)),
        line("WARC-Refers-To", F.when(revisit, F.concat(F.lit("<urn:capture:"), F.col("kept_id"), F.lit(">")))),
        line("Content-Length", F.octet_length(body)),
        F.lit("\r\n"), body, F.lit("\r\n\r"),
    )
    # The writer's line end completes the two line breaks after each record.
    records = rows.select(record.alias("value"))
    records.write.options(lineSep="\n", maxRecordsPerFile=ARCHIVE_RECORDS, compression="gzip").text(folder)


def url_key(url: str | None) -> str:
    """The URL with its host reversed, so that a site's pages sort together."""
    if not url:
        return ""
    try:
        parts = urlsplit(url.lower())
        host = ",".join(reversed((parts.hostname or "").removeprefix("www.").split(".")))
    except ValueError:
        return url.lower()
    return f"{host}){parts.path}" + (f"?{parts.query}" if parts.query else "")


def open_archive(content: bytes) -> BinaryIO:
    """The records' bytes, unpacked as they are read."""
    stream = io.BytesIO(content)
    return gzip.GzipFile(fileobj=stream) if content.startswith(b"\x1f\x8b") else stream


def read_records(archive: BinaryIO) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """``(position, headers, content)`` of each record of an archive."""
    at = 0
    while version := archive.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(f"no record at position {at}")
        lines = []
        while (line := archive.readline()) != b"\r\n":
            if not line:
                raise ValueError(f"damaged record at position {at}")
            lines.append(line)
        headers = dict(line.decode("utf-8").rstrip("\r\n").split(": ", 1) for line in lines)
        size = int(headers["Content-Length"])
        content = archive.read(size)
        if len(content) < size or archive.read(4) != b"\r\n\r\n":
            raise ValueError(f"damaged record at position {at}")
        yield at, headers, content
        at += len(version) + sum(map(len, lines)) + 2 + size + 4


def capture_id(value: str | None) -> int | None:
    """The number in the id of a capture's record; other records have none."""
    found = re.fullmatch(r"<urn:capture:(-?\d+)>", value or "")
    return int(found[1]) if found else None


def nulls_first(value: int | None) -> tuple[bool, int]:
    return value is not None, value or 0


def index_archives(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One sorted run of index entries per archive."""
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            run = []
            for at, headers, payload in read_records(open_archive(content)):
                url = headers.get("WARC-Target-URI")
                digest, size = hashlib.sha1(payload).hexdigest(), len(payload)
                if headers["WARC-Type"] == "revisit":
                    digest, size = headers["WARC-Payload-Digest"].removeprefix("sha1:"), int(headers["WARC-Payload-Length"])
                run.append((
                    url_key(url), headers.get("WARC-Date", ""), capture_id(headers.get("WARC-Record-ID")), url, headers["WARC-Type"],
                    digest, size, capture_id(headers.get("WARC-Refers-To")), path, at,
                ))
            run.sort(key=lambda r: (*r[:2], nulls_first(r[2]), r[-1]))
            yield pd.DataFrame(run, columns=[c.split()[0] for c in INDEX.split(", ")], dtype=object)


def merge_runs(runs: list[list[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs; each inner node of the tree remembers the loser of its match."""
    count = len(runs)
    ends = [iter(run) for run in runs]
    heads = [next(e, None) for e in ends]

    def beats(a: int, b: int) -> bool:
        return heads[b] is None or heads[a] is not None and (heads[a], a) < (heads[b], b)

    losers, winners = [0] * count, [0] * count + list(range(count))
    for node in range(count - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if beats(a, b) else (b, a)
    best = winners[1] if count else 0
    while count and heads[best] is not None:
        yield heads[best]
        heads[best] = next(ends[best], None)
        node = (best + count) // 2
        while node:
            if beats(losers[node], best):
                losers[node], best = best, losers[node]
            node //= 2


def merge_range(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Merge the parts of all runs that fall into one range."""
    parts = list(batches)
    if not parts:
        return
    rows = pd.concat(parts, ignore_index=True)
    # Ids come as text, as a column of numbers with NULLs would turn into floats.
    rows = rows.astype(object).where(rows.notna(), None)
    ids = [nulls_first(None if i is None else int(i)) for i in rows["record_id"]]
    keys = list(zip(rows["url_key"], rows["captured_at"], ids, rows["archive"], rows["position"], range(len(rows))))
    runs: dict[str, list[tuple]] = {}
    for key in keys:
        runs.setdefault(key[3], []).append(key)
    for run in runs.values():
        run.sort()  # linear: a run arrives in order unless a task fetched its parts anew
    yield rows.iloc[[key[-1] for key in merge_runs(list(runs.values()))]]


def capture_history(spark: SparkSession, folder: str) -> DataFrame:
    """All captures of the archives below ``folder``, ordered by URL key and time."""
    files = spark.read.format("binaryFile").load(folder).select("path", "content")
    # Stored, as dealing out ranges reads the runs twice, and archives are far larger.
    path = work_dir(spark, "capture-index")
    files.mapInPandas(index_archives, INDEX).write.parquet(path)
    runs = spark.read.parquet(path)
    ranges = runs.count() // RANGE_CAPTURES + 1
    dealt = runs.repartitionByRange(ranges, "url_key", "captured_at", "record_id")
    texts = dealt.withColumns({c: F.col(c).cast("string") for c in ("record_id", "refers_to")})
    merged = texts.mapInPandas(merge_range, texts.schema)
    return merged.withColumns({c: F.col(c).cast("long") for c in ("record_id", "refers_to")})
