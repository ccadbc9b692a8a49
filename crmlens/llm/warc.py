"""Web archives (WARC 1.1) without repeated payloads: revisit records stand
in for pages whose payload another record already holds."""

from __future__ import annotations

import datetime as dt
import gzip
import hashlib
import io
import uuid
from base64 import b32encode
from collections.abc import Iterator
from typing import BinaryIO

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crmlens.session import materialize, work_dir

RECORD_END = "\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS_PER_FILE = 10_000
READ_SCHEMA = "record_id long, uri string, record_type string, refers_to long, payload_digest string, payload_bytes long, payload binary"


def payload_digest(payload: Column) -> Column:
    """Upper-case base32 SHA-1 of a binary payload."""
    digest = F.sha1(payload)
    words = [F.lpad(F.conv(F.substring(digest, i, 10), 16, 32), 8, "0") for i in (1, 11, 21, 31)]
    return F.translate(F.upper(F.concat(*words)), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def find_revisits(headers: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Which records repeat another's payload, from a table of ``record_id``,
    ``payload_digest`` and ``payload_bytes``: record_id, payload_digest and
    refers_to, the smallest record_id with that payload. Payloads under
    ``least_bytes`` are left alone; repeated rows count once."""
    keys = ["payload_digest", "payload_bytes"]
    firsts = (
        headers.where(F.col("payload_bytes") >= least_bytes)
        .groupBy("payload_digest")
        .agg(F.min("record_id").alias("refers_to"), F.max("payload_bytes").alias("payload_bytes"), F.count("*").alias("n"))
        .where("n > 1")
    )
    return headers.join(firsts, keys).where("record_id <> refers_to").select("record_id", "payload_digest", "refers_to").distinct()


def write_archive(records: DataFrame, path: str, least_bytes: int = 0, written: dt.datetime | None = None) -> None:
    """Writes one WARC record per row of ``record_id`` (integer), ``uri`` and
    ``payload`` (text, stored as UTF-8, or binary) to gzip files at ``path``,
    which must not exist.

    Of the records with equal payloads the one with the smallest id keeps it
    as a response; the others become revisit records with fresh headers and
    no payload. A null payload is an empty one; a null uri is written as the
    record's id; line breaks in a uri are percent-encoded; a null id stays
    null and is never referred to. Rows that repeat an id are written as
    often as they come, each by its own payload. Other columns are ignored.
    """
    date = (written or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(F.col("payload").cast("binary"), F.lit(b""))
    rows = records.select(F.col("record_id").cast("long"), F.col("uri").cast("string"), payload.alias("payload")).withColumn(
        "payload_digest", payload_digest(F.col("payload"))
    )
    headers = rows.select("record_id", "payload_digest", F.octet_length("payload").cast("long").alias("payload_bytes"))
    revisits = find_revisits(materialize(headers), least_bytes)
    found = rows.join(revisits, ["record_id", "payload_digest"], "left")
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    name = lambda c: F.concat(F.lit("<urn:x-record:"), F.coalesce(F.col(c).cast("string"), F.lit("")), F.lit(">"))
    again = F.col("refers_to").isNotNull()
    size = F.octet_length("payload")
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), size.cast("string"), F.lit(RECORD_END))
    uri = F.replace(F.replace(F.coalesce("uri", F.concat(F.lit("urn:x-record:"), F.coalesce(F.col("record_id").cast("string"), F.lit("")))), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    record = F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.when(again, "revisit").otherwise("response")),
        line("WARC-Record-ID", name("record_id")),
        line("WARC-Date", F.lit(date)),
        line("WARC-Target-URI", uri),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("payload_digest"))),
        F.when(again, F.concat(line("WARC-Profile", F.lit(PROFILE)), line("WARC-Refers-To", name("refers_to")))).otherwise(""),
        line("Content-Type", F.lit("application/http;msgtype=response")),
        line("Content-Length", (F.octet_length("http") + F.when(again, 0).otherwise(size)).cast("string")),
        F.lit("\r\n"),
        F.col("http"),
        F.when(again, "").otherwise(F.col("payload").cast("string")),
    )
    found.withColumn("http", http).select(record.alias("value")).write.option("lineSep", RECORD_END).option(
        "maxRecordsPerFile", RECORDS_PER_FILE
    ).text(path, compression="gzip")


def parse_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """The headers (names in lower case) and content block of each record."""
    while first := stream.readline():
        if not first.strip():
            continue
        if not first.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {first[:40]!r}")
        headers = {}
        while line := stream.readline().rstrip(b"\r\n"):
            name, _, value = line.decode("utf-8", "replace").partition(":")
            headers[name.lower()] = value.strip()
        yield headers, stream.read(int(headers["content-length"]))


def _number(name: str | None) -> int | None:
    digits = (name or "").rpartition(":")[2].rstrip(">")
    return int(digits) if digits else None


def _read_files(with_payload: bool):
    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for content in (c for frame in frames for c in frame["content"]):
            rows, size = [], 0
            for headers, block in parse_records(gzip.open(io.BytesIO(content))):
                kind, digest = headers["warc-type"], headers.get("warc-payload-digest", "").removeprefix("sha1:")
                payload = None
                if kind == "response":
                    payload = block.partition(b"\r\n\r\n")[2]
                    if b32encode(hashlib.sha1(payload).digest()).decode() != digest:
                        raise ValueError(f"damaged payload in {headers['warc-record-id']}")
                rows.append(
                    (_number(headers["warc-record-id"]), headers.get("warc-target-uri"), kind, _number(headers.get("warc-refers-to")),
                     digest, None if payload is None else len(payload), payload if with_payload else None)
                )
                size += len(block)
                if size > 16_000_000 or len(rows) >= 5_000:
                    yield _frame(rows)
                    rows, size = [], 0
            yield _frame(rows)

    return read


def _frame(rows: list[tuple]) -> pd.DataFrame:
    frame = pd.DataFrame(rows, columns=[c.split()[0] for c in READ_SCHEMA.split(", ")], dtype=object)
    return frame.astype({"record_id": "Int64", "refers_to": "Int64", "payload_bytes": "Int64"})


def read_archive(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """The records of the archive files at ``path``, one row each; revisits
    get size and payload of the response they refer to. Payload digests are
    verified on reading; a damaged payload raises an error."""
    files = spark.read.format("binaryFile").load(path).select("content")
    found = materialize(files.mapInPandas(_read_files(with_payload), READ_SCHEMA))
    held = found.where("record_type = 'response' and record_id is not null").select(
        F.col("record_id").alias("refers_to"), "payload_digest", F.col("payload_bytes").alias("held_bytes"), F.col("payload").alias("held")
    ).dropDuplicates(["refers_to", "payload_digest"])
    revisits = found.where("refers_to is not null").join(held, ["refers_to", "payload_digest"], "left")
    return found.where("refers_to is null").unionByName(
        revisits.select("record_id", "uri", "record_type", "refers_to", "payload_digest", F.col("held_bytes").alias("payload_bytes"), F.col("held").alias("payload"))
    )


def archive_pages(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Writes the pages' html as archives to a new folder below the session's
    work folder and returns the records as read back, without payloads."""
    spark = pages.sparkSession
    path = f"{work_dir(spark)}/archives/{uuid.uuid4().hex}"
    write_archive(pages.select(F.col("page_id").alias("record_id"), F.col("url").alias("uri"), F.col("html").alias("payload")), path, least_bytes)
    return read_archive(spark, path, with_payload=False)
