"""Conversion of legacy ARC archives to WARC.

An ARC file starts with a version block that names the fields of its record
lines, so both versions are read by their own declaration. Every record's
length is declared too; nothing is searched for in the content. Identifiers,
times, record types and digests, which WARC wants and ARC lacks, are derived
from what the record says and where it stood, so a rerun gives the same ones.
"""

from __future__ import annotations

import gzip
import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Payloads below this many bytes are always written in full.
REVISIT_FROM = 1_000
RECORD = ("archive string, at long, url string, ip string, date string, media_type string, "
          "http binary, payload binary, capture long, digest string, bytes long")


def arc_records(content: bytes) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """Offset, named fields and content of every record after the version block."""
    at, fields = 0, ["URL", "IP-address", "Archive-date", "Content-type", "Archive-length"]
    while at < len(content):
        if content[at:at + 1] in b"\r\n":  # records are set apart by line ends
            at += 1
            continue
        end = content.index(b"\n", at)
        # Only the url may hold spaces, and it comes first.
        values = content[at:end].decode("utf-8", "replace").rstrip("\r").rsplit(" ", len(fields) - 1)
        if values[0].startswith("filedesc://"):  # this line always has the short form
            length = int(content[at:end].split()[-1])
            fields = content[end + 1:end + 1 + length].decode().splitlines()[1].split()
        else:
            named = dict(zip(fields, values))
            length = int(named["Archive-length"])
            yield at, named, content[end + 1:end + 1 + length]
        at = end + 1 + length


def split_http(content: bytes) -> tuple[bytes, bytes]:
    """The response's header, its empty line included, and the payload."""
    if not content.startswith(b"HTTP/"):
        return b"", content
    header, mark, payload = content.partition(b"\r\n\r\n")
    return header + mark, payload


def read_arc(archives: DataFrame, capture_header: str, *only: str) -> DataFrame:
    """All records of ``archives`` (name, content), with the number in ``capture_header``.

    With ``only``, no other columns leave the Python workers.
    """
    names = [c.split()[0] for c in RECORD.split(", ") if not only or c.split()[0] in only]
    number = re.compile(rb"(?im)^" + re.escape(capture_header.encode()) + rb":\s*(-?\d+)\s*$")

    def records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, content in zip(batch["name"], batch["content"]):
                rows = []
                for at, f, body in arc_records(content or b""):
                    http, payload = split_http(body)
                    found = number.search(http.replace(b"\r", b""))
                    rows.append((name, at, f["URL"], f["IP-address"], f["Archive-date"], f["Content-type"],
                                 http, payload, int(found[1]) if found else None,
                                 hashlib.sha1(payload).hexdigest(), len(payload)))
                yield pd.DataFrame(rows, columns=[c.split()[0] for c in RECORD.split(", ")]
                                   ).astype({"capture": "Int64"})[names]

    return archives.select("name", "content").mapInPandas(
        records, ", ".join(c for c in RECORD.split(", ") if c.split()[0] in names))


def to_warc(archives: DataFrame, folder: str, capture_header: str = "X-Capture") -> None:
    """Write all records of ARC ``archives`` as compressed WARC files to a new ``folder``.

    ``archives`` has name and content. Of responses with equal payloads of at
    least 1,000 bytes the one with the highest number in ``capture_header`` is
    written in full, and the others as revisits that name it. The files are
    written by Spark's own writer, so a lost task leaves no half-written file.
    """
    records = read_arc(archives, capture_header)
    repeated = (read_arc(archives, capture_header, "digest", "bytes", "capture")
                .where(F.col("bytes") >= REVISIT_FROM).groupBy("digest", "bytes")
                .agg(F.max("capture").alias("original"), F.count("*").alias("n")).where("n > 1").drop("n"))
    joined = records.join(repeated, ["digest", "bytes"], "left")
    revisit = F.coalesce(F.col("capture") < F.col("original"), F.lit(False))
    hexed = F.md5(F.concat_ws("\n", "archive", "at", "url").cast("binary"))
    uuid = F.regexp_replace(hexed, "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-")
    date = F.regexp_replace("date", r"^(\d{4})(\d\d)(\d\d)(\d\d)(\d\d)(\d\d).*$", "$1-$2-$3T$4:$5:$6Z")
    http = F.octet_length("http") > 0
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    block = F.when(revisit, F.col("http")).otherwise(F.concat("http", "payload"))
    head = F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.when(revisit, "revisit").when(http, "response").otherwise("resource")),
        line("WARC-Record-ID", F.concat(F.lit("<urn:uuid:"), uuid, F.lit(">"))),
        line("WARC-Date", date), line("WARC-Target-URI", F.col("url")), line("WARC-IP-Address", F.col("ip")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        line("WARC-Payload-Length", F.col("bytes").cast("string")),
        F.when(revisit, F.concat(
            line("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
            line("WARC-Refers-To-Capture", F.col("original").cast("string")))).otherwise(F.lit("")),
        line("Content-Type", F.when(http, "application/http; msgtype=response").otherwise(F.col("media_type"))),
        line("Content-Length", F.octet_length(block).cast("string")), F.lit("\r\n"))
    # Two line ends close a record; the writer adds the second.
    record = F.concat(head.cast("binary"), block, F.lit("\r\n").cast("binary")).cast("string")
    (joined.select(record.alias("value")).write.option("lineSep", "\r\n").option("compression", "gzip")
     .option("zlib.compress.level", "BEST_SPEED")
     .option("maxRecordsPerFile", 2_000).text(folder))


def warc_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Named fields and block of every record."""
    at = 0
    while at < len(content):
        end = content.index(b"\r\n\r\n", at)
        lines = content[at:end].decode("utf-8", "replace").split("\r\n")[1:]
        fields = {k.lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}
        length = int(fields["content-length"])
        yield fields, content[end + 4:end + 4 + length]
        at = end + 4 + length + 4


def read_warc(spark: SparkSession, folder: str, capture_header: str = "X-Capture") -> DataFrame:
    """Every record of the WARC files in ``folder``, one row each.

    Returns capture, payload_bytes, payload_digest (hexadecimal SHA-1),
    record_type and refers_to, the capture that a revisit stands for. Length
    and digest are those of the payload itself, and reading fails if the
    record's header names others. Only revisits, which hold no payload, are
    taken at their word.
    """
    number = re.compile(rb"(?im)^" + re.escape(capture_header.encode()) + rb":\s*(-?\d+)\s*$")

    def records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content in batch["content"]:
                rows = []
                for f, block in warc_records(gzip.decompress(content)):
                    http, payload = split_http(block)
                    found = number.search(http.replace(b"\r", b""))
                    refers = f.get("warc-refers-to-capture")
                    told = int(f["warc-payload-length"]), f["warc-payload-digest"].removeprefix("sha1:")
                    if f["warc-type"] != "revisit" and told != (len(payload), hashlib.sha1(payload).hexdigest()):
                        raise ValueError(f"damaged payload in record {f['warc-record-id']}")
                    rows.append((int(found[1]) if found else None, *told, f["warc-type"], int(refers) if refers else None))
                yield pd.DataFrame(rows, columns=["capture", "payload_bytes", "payload_digest", "record_type", "refers_to"]
                                   ).astype({"capture": "Int64", "refers_to": "Int64"})

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder)
    return files.select("content").mapInPandas(
        records, "capture long, payload_bytes long, payload_digest string, record_type string, refers_to long")
