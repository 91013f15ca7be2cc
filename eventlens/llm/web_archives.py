"""Converting legacy ARC web archives to WARC, and reading WARC files back.

An ARC file begins with a version block, whose second line names the version and whose
third lists the fields of the header lines that follow. Each record is a header line, as
many bytes as it declares, and a line feed. Version 1 headers have five fields, version 2
ten. Converted records get what ARC lacks: an identifier derived from the record's own
address and time, a WARC date, a type, and digests. Of records with the same payload only
the first keeps it; the others become revisits that refer to it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.session import scratch_path

# Header fields by version; fields are split off from the right, since a URL may hold spaces.
ARC_FIELDS = {
    "1": ("url", "ip", "date", "type", "length"),
    "2": ("url", "ip", "date", "type", "status", "checksum", "location", "offset", "file", "length"),
}
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Bytes in a WARC file before compression, as it is read into memory whole. A larger record has one to itself.
FILE_BYTES = 64 << 20
END = b"\r\n\r\n"


def arc_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes, bool]]:
    """(header fields, body, whether it is cut short) of each record of an ARC file."""
    file = io.BytesIO(content)
    if content[:2] == b"\x1f\x8b":
        file = io.BufferedReader(gzip.GzipFile(fileobj=file))
    version = None
    while line := file.readline():
        if not line.strip():
            continue
        # The version block itself has a version 1 header.
        names = ARC_FIELDS[version or "1"]
        values = line.decode("utf-8", "replace").rstrip("\r\n").rsplit(" ", len(names) - 1)
        if len(values) != len(names) or not values[-1].isdigit():
            raise ValueError(f"not an ARC header of version {version or 1}: {line[:200]!r}")
        length = int(values[-1])
        body = file.read(length)
        if version is None:
            version = body.split(b" ", 1)[0].decode("ascii", "replace")
            if version not in ARC_FIELDS:
                raise ValueError(f"unknown ARC version {version!r}")
        else:
            yield dict(zip(names, values)), body, len(body) < length


def _digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _http_parts(body: bytes) -> tuple[bytes, bytes]:
    """HTTP head with its blank line, and payload; a body without a head is all payload."""
    cut = body.find(END)
    return (body[:cut + 4], body[cut + 4:]) if body.startswith(b"HTTP/") and cut >= 0 else (b"", body)


def http_field(head: bytes, name: str) -> str | None:
    for line in head.split(b"\r\n")[1:]:
        key, _, value = line.partition(b":")
        if key.strip().lower() == name.lower().encode():
            return value.strip().decode("utf-8", "replace")
    return None


def _warc_date(date: str) -> str:
    """14 digits (fewer: the beginning of that time) as a WARC date."""
    d = date + "00000101000000"[len(date):] if date.isdigit() and len(date) < 14 else date
    return f"{d[:4]}-{d[4:6]}-{d[6:8]}T{d[8:10]}:{d[10:12]}:{d[12:14]}Z"


def _described(files: DataFrame, order_field: str, with_record: bool) -> DataFrame:
    """Every ARC record's place in order, identity and payload digest, and its content if asked for."""

    def parse(batches):
        for batch in batches:
            for content in batch.column("content"):
                rows = []
                for fields, body, short in arc_records(content.as_py() or b""):
                    head, payload = _http_parts(body)
                    number = http_field(head, order_field) or ""
                    name = "\n".join([fields["url"], fields["date"], number, _digest(body)])
                    rows.append({
                        "number": int(number) if number.isdigit() else None, "record_id": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, name)}>",
                        "digest": _digest(payload), "url": fields["url"], "date": _warc_date(fields["date"]), "ip": fields["ip"],
                        "type": fields["type"], "short": short, "head": head if with_record else None, "payload": payload if with_record else None})
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema=shape)

    shape = pa.schema([("number", pa.int64()), *((n, pa.string()) for n in ("record_id", "digest", "url", "date", "ip", "type")),
                       ("short", pa.bool_()), ("head", pa.binary()), ("payload", pa.binary())])
    return files.select("content").mapInArrow(
        parse, "number long, record_id string, digest string, url string, date string, ip string, type string, short boolean, head binary, payload binary")


def _warc_record(row: dict) -> bytes:
    revisit = row["first_id"] is not None and row["first_id"] != row["record_id"]
    block = row["head"] + (b"" if revisit else row["payload"])
    kind = "response" if revisit or row["head"] else "resource"
    http = "application/http; msgtype=response" if row["head"] else row["type"]
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else kind}", f"WARC-Record-ID: {row['record_id']}",
             f"WARC-Date: {row['date']}", f"WARC-Target-URI: {row['url']}", f"WARC-IP-Address: {row['ip']}",
             f"WARC-Payload-Digest: sha1:{row['digest']}", f"WARC-Block-Digest: sha1:{_digest(block)}", f"Content-Type: {http}"]
    if revisit:
        lines += [f"WARC-Profile: {REVISIT_PROFILE}", f"WARC-Refers-To: {row['first_id']}"]
    if row["short"]:
        lines.append("WARC-Truncated: unspecified")
    return "\r\n".join([*lines, f"Content-Length: {len(block)}", "", ""]).encode() + block


def convert_arc(files: DataFrame, folder: str, order_field: str = "X-Record-Number", file_bytes: int = FILE_BYTES) -> None:
    """Write the records of ARC ``files`` (content binary) to ``folder`` as gzipped WARC files.

    Of records with equal payloads, the one with the least number in the HTTP field
    ``order_field`` is the response (without numbers: the least record id) and the others
    revisit it; empty payloads count like any other. A record whose file ends early is kept
    as far as it goes and marked truncated. A record archived twice without any change has
    the same identifier each time, and both are responses or both revisits. Files may be
    gzipped; an empty one has no records, and one with a malformed header line fails the job.
    Each task starts another file, in the next ``volume`` folder, after ``file_bytes``.
    """
    spark = files.sparkSession
    shared = scratch_path(spark, "shared-payloads")
    # Only payloads that occur again need a lookup. Spark sends that table to all tasks if
    # its files are small, else it moves the records to their payload's first.
    (_described(files, order_field, False).groupBy("digest")
     .agg(F.count("*").alias("n"), F.min(F.struct(F.col("number").isNull(), "number", "record_id")).alias("first"))
     .filter("n > 1").select("digest", F.col("first.record_id").alias("first_id")).write.parquet(shared))

    def render(batches):
        volume, held = 0, 0
        for batch in batches:
            made, volumes = [_warc_record(r) for r in batch.to_pylist()], []
            for record in made:
                if held and held + len(record) > file_bytes:
                    volume, held = volume + 1, 0
                held += len(record)
                volumes.append(volume)
            yield pa.RecordBatch.from_arrays([pa.array(made, pa.binary()), pa.array(volumes, pa.int32())], names=["record", "volume"])

    records = _described(files, order_field, True).join(spark.read.parquet(shared), "digest", "left").mapInArrow(render, "record binary, volume int")
    # A line of text is any bytes and the separator, which here ends the record.
    (records.select(F.col("record").cast("string"), "volume").write.partitionBy("volume")
     .option("lineSep", END.decode()).option("compression", "gzip").text(folder))


def warc_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """(header fields, block) of each record of a WARC file, gzipped or not."""
    file = io.BytesIO(content)
    if content[:2] == b"\x1f\x8b":
        file = io.BufferedReader(gzip.GzipFile(fileobj=file))
    while line := file.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {line[:200]!r}")
        fields = {}
        while (line := file.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.strip().lower()] = value.strip()
        yield fields, file.read(int(fields["content-length"]))


def read_warc(spark: SparkSession, folder: str, order_field: str = "X-Record-Number") -> DataFrame:
    """Every record of a folder of WARC files: type, identity, digest, and its payload's size.

    (number, record_id, record_type, url, date, payload_digest, refers_to_id, payload_bytes).
    A revisit's size is null: the record that it refers to has the payload.
    """

    def parse(batches):
        for batch in batches:
            for content in batch.column("content"):
                rows = []
                for fields, block in warc_records(content.as_py()):
                    head, payload = _http_parts(block)
                    number = http_field(head, order_field) or ""
                    revisit = fields["warc-type"] == "revisit"
                    if not revisit and _digest(payload) != fields["warc-payload-digest"].removeprefix("sha1:"):
                        raise ValueError(f"payload of {fields['warc-record-id']} doesn't match its digest")
                    rows.append({"number": int(number) if number.isdigit() else None, "record_id": fields["warc-record-id"],
                                 "record_type": fields["warc-type"], "url": fields.get("warc-target-uri"), "date": fields.get("warc-date"),
                                 "payload_digest": fields["warc-payload-digest"].removeprefix("sha1:"),
                                 "refers_to_id": fields.get("warc-refers-to"), "payload_bytes": None if revisit else len(payload)})
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema=shape)

    texts = ("record_id", "record_type", "url", "date", "payload_digest", "refers_to_id")
    shape = pa.schema([("number", pa.int64()), *((n, pa.string()) for n in texts), ("payload_bytes", pa.int64())])
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder).select("content")
    return files.mapInArrow(parse, "number long, " + ", ".join(f"{n} string" for n in texts) + ", payload_bytes long")


def archived_pages(spark: SparkSession, folder: str, order_field: str = "X-Record-Number") -> DataFrame:
    """(page_id, payload_bytes, payload_digest, record_type, refers_to, url, date) of each record.

    ``page_id`` is the record's number; ``refers_to`` is that of the response a revisit refers
    to, from which it also has its payload's size. Each record gives one row, also where
    several responses have the same identifier.
    """
    records = read_warc(spark, folder, order_field)
    responses = records.filter("record_type <> 'revisit'").groupBy(F.col("record_id").alias("refers_to_id")).agg(
        F.min("number").alias("refers_to"), F.min("payload_bytes").alias("full_bytes"))
    revisited = records.join(responses, "refers_to_id", "left")
    return revisited.select(F.col("number").alias("page_id"), F.coalesce("payload_bytes", "full_bytes").alias("payload_bytes"),
                            "payload_digest", "record_type", "refers_to", "url", "date")
