"""Web archives without repeated payloads.

Headers are grouped by payload digest to find each payload's original
response.  Other records with that payload become revisit records, which name
the original and carry no payload, and the archives are written with fresh
headers.
"""

from __future__ import annotations

import gzip
import io
import re
from collections.abc import Iterator
from typing import IO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from trailhead.llm.bloom import without_ids
from trailhead.llm.frames import stored
from trailhead.session import job_folder, read_table

#: Smaller payloads are always stored.
MIN_PAYLOAD = 1000
#: Payload bytes in one archive file, about.
ARCHIVE_BYTES = 32 << 20
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_ID = re.compile(rb"<urn:page:(-?\d*)>")


def resolve_revisits(headers: DataFrame, min_payload: int = MIN_PAYLOAD) -> DataFrame:
    """The ``headers`` whose payload another record holds, with that record's id as ``refers_to``.

    ``headers`` has ``page_id, payload_digest, payload_bytes`` and any others.
    The original is the record with the largest id.  Records with a null id
    stay responses.
    """
    large = headers.where(F.col("payload_bytes") >= min_payload).dropna(subset=["page_id"])
    originals = stored(large.groupBy("payload_digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n"))
                       .where("n > 1").drop("n"), "warc-originals")
    return large.join(originals, "payload_digest").where("page_id < refers_to")


def _lines(*lines: Column) -> Column:
    """Header lines and the empty line that ends them; a null line is left out."""
    return F.concat(F.concat_ws("\r\n", *lines), F.lit("\r\n\r\n"))


def _record(page: str, payload: Column | None) -> Column:
    """A whole record: a response with its payload, or without one a revisit of ``refers_to``."""
    uri = lambda column: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(column).cast("string"), F.lit("")), F.lit(">"))
    http = _lines(F.lit("HTTP/1.1 200 OK"), F.lit("Content-Type: text/html; charset=utf-8"),
                  F.concat(F.lit("Content-Length: "), F.col("payload_bytes").cast("string")))
    revisit = [F.concat(F.lit("WARC-Refers-To: "), uri("refers_to")), F.lit(f"WARC-Profile: {PROFILE}")]
    length = F.octet_length(http) + (0 if payload is None else F.col("payload_bytes"))
    head = _lines(
        F.lit("WARC/1.1"), F.lit("WARC-Type: " + ("revisit" if payload is None else "response")),
        F.concat(F.lit("WARC-Record-ID: "), uri(page)),
        F.concat(F.lit("WARC-Date: "), F.date_format(
            F.convert_timezone(None, F.lit("UTC"), F.current_timestamp().cast("timestamp_ntz")), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("url", r"[\x00-\x20\x7F]", "%20")),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("payload_digest")),
        *(revisit if payload is None else []),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), length.cast("string")))
    return F.concat(head, http, F.lit("") if payload is None else payload).alias("value")


def write_archives(pages: DataFrame, path: str, min_payload: int = MIN_PAYLOAD) -> None:
    """Write a WARC record for each row of ``pages`` (``page_id, url, html``), gzipped, under ``path``.

    A null page is an empty payload, and a null address leaves the record
    without a target; white space in an address is percent-encoded.  Where an
    id occurs with several payloads, each is a record of its own.  Payloads are
    not shuffled: only pages that may be revisits meet the list of them.
    """
    payload = F.coalesce("html", F.lit(""))
    measured = pages.select("page_id", "url", payload.alias("payload"),
                            F.octet_length(payload).cast("long").alias("payload_bytes"),
                            F.sha1(payload.cast("binary")).alias("payload_digest"))
    headers = stored(measured.drop("payload"), "warc-headers")
    revisits = stored(resolve_revisits(headers, min_payload), "warc-revisits")
    mean_bytes = headers.agg(F.avg("payload_bytes")).first()[0] or 0
    version = F.struct("page_id", "payload_digest").alias("version")
    responses = without_ids(measured.select("*", version), revisits.select(version), "version")
    # Two line ends close every record, so a text writer with that separator writes archives.
    (responses.select(_record("page_id", F.col("payload"))).unionByName(revisits.select(_record("page_id", None)))
     .write.option("lineSep", "\r\n\r\n").option("compression", "gzip")
     .option("maxRecordsPerFile", int(ARCHIVE_BYTES // (mean_bytes + 1000)) + 1).text(path))


def _read_record(archive: IO[bytes]) -> dict | None:
    """The next record, or None at the end."""
    line = archive.readline()
    while line in (b"\r\n", b"\n"):
        line = archive.readline()
    if not line:
        return None
    warc, http = {}, {}
    for fields in (warc, http):
        while (line := archive.readline().rstrip(b"\r\n")):
            name, _, value = line.partition(b":")
            fields[name.strip().lower()] = value.strip()
        if fields is warc:
            block = int(warc[b"content-length"])
            begin = archive.tell()
    rest = archive.read(block - (archive.tell() - begin))
    number = lambda field: int(m[1]) if (m := _ID.match(warc.get(field, b""))) and m[1] else None
    kind = warc[b"warc-type"].decode()
    return {"page_id": number(b"warc-record-id"), "record_type": kind, "refers_to": number(b"warc-refers-to"),
            "url": warc[b"warc-target-uri"].decode() if b"warc-target-uri" in warc else None,
            "payload_bytes": int(http[b"content-length"]),
            "payload_digest": warc[b"warc-payload-digest"].decode().removeprefix("sha1:"),
            "payload": None if kind == "revisit" else rest}


RECORD = pa.schema([("page_id", pa.int64()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                    ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                    ("payload", pa.binary())])


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Records of all archives under ``path``; the payload of a revisit is null, its size and digest are given."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch[0]:
                with gzip.open(io.BytesIO(content.as_py())) as archive:
                    rows, held = [], 0
                    while record := _read_record(archive):
                        rows.append(record)
                        held += len(record["payload"] or b"")
                        if held > 1 << 22 or len(rows) >= 5000:
                            yield pa.RecordBatch.from_pylist(rows, schema=RECORD)
                            rows, held = [], 0
                    yield pa.RecordBatch.from_pylist(rows, schema=RECORD)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("content")
    return files.mapInArrow(parse, from_arrow_schema(RECORD))


def archive_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every page's record as read back from written archives; sizes and digests of responses are taken anew."""
    path = job_folder(spark, "warc")
    write_archives(read_table(spark, base_dir, "pages", ["page_id", "url", "html"]), path)
    return read_archives(spark, path).select(
        "page_id", F.coalesce(F.octet_length("payload").cast("long"), "payload_bytes").alias("payload_bytes"),
        F.coalesce(F.sha1("payload"), "payload_digest").alias("payload_digest"), "record_type", "refers_to")
