"""Web archives (WARC): pages written as records, and archives read back.

Large records are written in segments: the first is the record itself, the
others are continuations that name it.  Reading groups segments by that name,
puts them in order, checks the total length and takes the payload out of its
chunked transfer coding.  A payload that repeats is stored once and revisited.
"""

from __future__ import annotations

import gzip
import io
import uuid
from collections.abc import Iterator
from functools import partial

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.session import checkpoint_root
from tripflow.sources.tables import read_table

MIN_REVISIT_BYTES = 1000
SEGMENT_BYTES = 32_768
TRANSFER_CHUNK = 8192
RECORDS_PER_FILE = 50_000

SEGMENTS = ("record_type string, page_id bigint, url string, refers_to bigint, payload_digest string, "
            "payload_bytes bigint, origin string, segment int, total_bytes bigint, block binary")


def with_revisits(pages: DataFrame, min_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """page_id, url, payload, its digest, and the page that a repeated payload refers to.

    Of equal payloads of ``min_bytes`` or more, the largest page_id has the
    response; rows that share it are all responses.
    """
    payload = F.encode(F.coalesce(F.col("html"), F.lit("")), "UTF-8")
    own = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.sha1("payload"))
    first = (own.where(F.octet_length("payload") >= min_bytes).groupBy(F.col("digest").alias("of"))
             .agg(F.max("page_id").alias("first_id"), F.count(F.lit(1)).alias("n")).where("n > 1"))
    repeats = ~F.col("page_id").eqNullSafe(F.col("first_id"))
    return own.join(first, own["digest"] == first["of"], "left").select(
        "page_id", "url", "payload", "digest", (F.col("of").isNotNull() & repeats).alias("revisit"),
        F.when(repeats, F.col("first_id")).alias("refers_to"))


def _record(fields: dict, block: bytes) -> bytes:
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return f"WARC/1.1\r\n{head}Content-Length: {len(block)}\r\n\r\n".encode() + block


def _records(page, segment_bytes: int) -> Iterator[bytes]:
    """The records of one page, without the blank lines that end them."""
    name = f"<urn:uuid:{uuid.uuid4()}>"
    uri = (page.url or "").replace("\r", "%0D").replace("\n", "%0A") or None
    fields = {"WARC-Type": "revisit" if page.revisit else "response", "WARC-Record-ID": name,
              "WARC-Date": "1970-01-01T00:00:00Z", "WARC-Target-URI": uri,
              "WARC-Payload-Digest": f"sha1:{page.digest}", "Content-Type": "application/http;msgtype=response",
              "Page-ID": None if pd.isna(page.page_id) else int(page.page_id)}
    http = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    if page.revisit:
        fields |= {"WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                   "Refers-To-Page-ID": None if pd.isna(page.refers_to) else int(page.refers_to)}
        yield _record(fields, f"{http}Content-Length: {len(page.payload)}\r\n\r\n".encode())
        return
    parts = [page.payload[i:i + TRANSFER_CHUNK] for i in range(0, len(page.payload), TRANSFER_CHUNK)]
    block = b"".join([f"{http}Transfer-Encoding: chunked\r\n\r\n".encode(),
                      *[b"%x\r\n%s\r\n" % (len(p), p) for p in parts], b"0\r\n\r\n"])
    pieces = [block[i:i + segment_bytes] for i in range(0, len(block), segment_bytes)]
    if len(pieces) > 1:
        fields["WARC-Segment-Number"] = 1
    yield _record(fields, pieces[0])
    for i, piece in enumerate(pieces[1:], 2):
        yield _record({"WARC-Type": "continuation", "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>",
                       "WARC-Date": fields["WARC-Date"], "WARC-Segment-Origin-ID": name, "WARC-Segment-Number": i,
                       "WARC-Segment-Total-Length": len(block) if i == len(pieces) else None}, piece)


def write_archives(pages: DataFrame, path: str, segment_bytes: int = SEGMENT_BYTES) -> None:
    """Write pages (page_id, url, html) as gzip-compressed WARC files in the new folder ``path``."""
    def records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"record": [r for page in batch.itertuples() for r in _records(page, segment_bytes)]})

    # A record ends with two line ends, so records are lines with that separator.
    (with_revisits(pages).mapInPandas(records, "record binary")
     .select(F.col("record").cast("string")).write.option("lineSep", "\r\n\r\n")
     .option("maxRecordsPerFile", RECORDS_PER_FILE).option("compression", "gzip").text(path))


def _unchunked(body: bytes) -> bytes:
    out, at = [], 0
    while True:
        end = body.index(b"\r\n", at)
        size = int(body[at:end].split(b";")[0], 16)
        if not size:
            return b"".join(out)
        out.append(body[end + 2:end + 2 + size])
        if len(out[-1]) != size or body[end + 2 + size:end + 4 + size] != b"\r\n":
            raise ValueError("broken transfer chunk")
        at = end + 4 + size


def _payload(block: bytes) -> bytes:
    head, _, body = block.partition(b"\r\n\r\n")
    return _unchunked(body) if b"transfer-encoding: chunked" in head.lower() else body


def _parsed(archive: bytes) -> Iterator[dict]:
    with gzip.open(io.BytesIO(archive)) as file:
        while version := file.readline():
            if not version.startswith(b"WARC/"):
                raise ValueError("not a WARC record")
            fields = {}
            while (line := file.readline().rstrip(b"\r\n")):
                name, _, value = line.decode().partition(": ")
                fields[name.lower()] = value
            size = int(fields["content-length"])
            block = file.read(size)
            if len(block) != size or file.read(4) != b"\r\n\r\n":
                raise ValueError("broken WARC record")
            number = lambda name: int(fields[name]) if name in fields else None
            row = {"record_type": fields["warc-type"], "page_id": number("page-id"), "url": fields.get("warc-target-uri"),
                   "refers_to": number("refers-to-page-id"), "segment": number("warc-segment-number"),
                   "payload_digest": fields.get("warc-payload-digest", "").removeprefix("sha1:"), "payload_bytes": None,
                   "origin": None, "total_bytes": number("warc-segment-total-length"), "block": block}
            if row["segment"]:
                row["origin"] = fields.get("warc-segment-origin-id", fields["warc-record-id"])
            elif row["record_type"] == "revisit":
                length = block.lower().partition(b"content-length: ")[2]
                row |= {"payload_bytes": int(length.split(b"\r\n")[0]), "block": None}
            else:
                row["block"] = _payload(block)
            yield row


def _frame(rows: list[dict]) -> pd.DataFrame:
    out = pd.DataFrame(rows)
    for c in ("page_id", "refers_to", "payload_bytes", "segment", "total_bytes"):
        out[c] = out[c].astype("Int64")
    return out


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """page_id, url, record_type, refers_to, payload, payload_digest and payload_bytes of each record.

    A revisit has no payload of its own.  Raises if a record is cut short, a
    segment is missing, or lengths differ.
    """
    def parse(batches: Iterator[pd.DataFrame], segmented: bool) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for archive in batch["content"]:
                rows, size = [], 0
                for row in _parsed(archive):
                    if (row["origin"] is not None) != segmented:
                        continue
                    rows.append(row)
                    size += len(row["block"] or b"")
                    if size > 1 << 24:
                        yield _frame(rows)
                        rows, size = [], 0
                if rows:
                    yield _frame(rows)

    def join(parts: pd.DataFrame) -> pd.DataFrame:
        parts = parts.sort_values("segment")
        block = b"".join(parts["block"])
        if parts["segment"].tolist() != list(range(1, len(parts) + 1)) or len(block) != parts["total_bytes"].iloc[-1]:
            raise ValueError(f"segments of {parts['origin'].iloc[0]} are incomplete")
        return _frame([parts.iloc[0].to_dict() | {"block": _payload(block)}])

    # Unpacking twice takes less than keeping all payloads for a second use.
    files = spark.read.format("binaryFile").load(path).select("content")
    whole = files.mapInPandas(partial(parse, segmented=False), SEGMENTS)
    joined = (files.mapInPandas(partial(parse, segmented=True), SEGMENTS)
              .groupBy("origin").applyInPandas(join, SEGMENTS))
    return whole.union(joined).select(
        "page_id", "url", "record_type", "refers_to", F.col("block").alias("payload"),
        F.coalesce(F.sha1("block"), F.col("payload_digest")).alias("payload_digest"),
        F.coalesce(F.octet_length("block").cast("long"), F.col("payload_bytes")).alias("payload_bytes"))


def archive_round_trip(pages: DataFrame, path: str) -> DataFrame:
    """Write pages to archives in ``path`` and list the records read back, one per page."""
    write_archives(pages, path)
    return read_archives(pages.sparkSession, path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def archive_round_trip_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive the pages table in the shared work folder and read it back."""
    folder = f"{checkpoint_root(spark)}/archives-{uuid.uuid4().hex}"
    return archive_round_trip(read_table(spark, tables_dir, "pages"), folder)
