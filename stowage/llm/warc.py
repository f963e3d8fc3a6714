"""Web archives: written with an index, read back by byte ranges.

Every record is a gzip member of its own, so it can be read alone. The index
names each record's archive, offset, length, URL and payload digest; whoever
needs some records selects them there, and a few long reads per archive fetch
them in the order in which they lie.

Archives and index live in a folder that all executors reach (any file system
that PyArrow opens by its URI).
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stowage.llm.common import saved
from stowage.operators.selection import bounded_broadcast
from stowage.session import work_dir
from stowage.sources.tables import read_table

# Equal payloads of at least so many bytes are stored once.
MIN_REVISIT_BYTES = 1000
# An archive is closed when it reaches this size.
ARCHIVE_BYTES = 1 << 30
# Records closer than GAP_BYTES are fetched by one read of at most READ_BYTES.
GAP_BYTES = 64 << 10
READ_BYTES = 8 << 20
# Each task reads about so much of the archives, however small the index is.
TASK_BYTES = 32 << 20
CAPTURED = "2024-01-01T00:00:00Z"

_NAMESPACE = uuid.UUID("6ba7b811-9dad-11d1-80b4-00c04fd430c8")  # the standard one for URLs


def _record_id(page_id, digest: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(_NAMESPACE, f'{page_id}/{digest}')}>"


def warc_record(page_id, url: str | None, payload: bytes, digest: str, refers_to, captured: str = CAPTURED) -> bytes:
    """One uncompressed record: a response, or a revisit of page ``refers_to``, which has an equal payload."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
    block = http if refers_to is not None else http + payload
    target = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or f"urn:page:{page_id}")
    fields = [
        ("WARC-Type", "response" if refers_to is None else "revisit"),
        ("WARC-Record-ID", _record_id(page_id, digest)),
        ("WARC-Date", captured),
        ("WARC-Target-URI", target),
        ("WARC-Payload-Digest", "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode()),
    ]
    if refers_to is not None:
        fields += [
            ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
            ("WARC-Refers-To", _record_id(refers_to, digest)),
        ]
    fields += [("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(block)))]
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Header fields and payload (what follows the HTTP header) of an uncompressed record."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    return fields, rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")[2]


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write a record per row of ``pages`` (``page_id``, ``url``, ``html``); return the index.

    The payload is the html in UTF-8 (NULL: empty). Of rows with equal
    payloads of at least :data:`MIN_REVISIT_BYTES` bytes, the one with the
    largest id is stored and the others are revisits of it; rows that repeat
    that id are stored too, as are rows without an id. Other columns are ignored. A task that runs again
    writes new archives; the index lists only those of tasks that succeeded.

    Index columns: ``page_id``, ``url``, ``digest`` (hex SHA-1 of the
    payload), ``refers_to``, ``archive``, ``offset``, ``length``.
    """
    payload = F.coalesce(F.col("html"), F.lit(""))
    pages = pages.select("page_id", "url", payload.alias("html"), F.sha1(payload.cast("binary")).alias("digest"))
    large = F.octet_length("html") >= MIN_REVISIT_BYTES
    shared = (
        pages.where(large & F.col("page_id").isNotNull())
        .groupBy("digest")
        .agg(F.max("page_id").alias("stored"), F.count(F.lit(1)).alias("n"))
        .where("n > 1")
        .select("digest", "stored")
    )
    # Only payloads that occur twice; beyond the size check, both sides are shuffled.
    shared, _ = bounded_broadcast(saved(shared, "shared-payloads"))
    pages = pages.join(shared, "digest", "left").select(
        "page_id", "url", "html", "digest", F.when(F.col("page_id") != F.col("stored"), F.col("stored")).alias("refers_to")
    )
    id_type = pages.schema["page_id"].dataType
    schema = T.StructType(
        [
            T.StructField("page_id", id_type),
            T.StructField("url", T.StringType()),
            T.StructField("digest", T.StringType()),
            T.StructField("refers_to", id_type),
            T.StructField("archive", T.StringType()),
            T.StructField("offset", T.LongType()),
            T.StructField("length", T.LongType()),
        ]
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = pa.fs.FileSystem.from_uri(folder)
        fs.create_dir(root, recursive=True)
        out, name, offset = None, "", 0
        for batch in batches:
            places = []
            for page_id, url, html, digest, refers_to in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if out is None or offset >= ARCHIVE_BYTES:
                    if out is not None:
                        out.close()
                    name, offset = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = fs.open_output_stream(f"{root}/{name}", compression=None)
                gzip = zlib.compressobj(6, zlib.DEFLATED, 31)
                record = gzip.compress(warc_record(page_id, url, html.encode(), digest, refers_to)) + gzip.flush()
                out.write(record)
                places.append((name, offset, len(record)))
                offset += len(record)
            archive, offsets, lengths = zip(*places, strict=True) if places else ((), (), ())
            page_id, url, _, digest, refers_to = batch.columns
            yield pa.RecordBatch.from_arrays(
                [page_id, url, digest, refers_to, pa.array(archive, pa.string()), pa.array(offsets, pa.int64()), pa.array(lengths, pa.int64())],
                names=schema.names,
            )
        if out is not None:
            out.close()

    return saved(pages.mapInArrow(write, schema), "archive-index")


def _reads(places: Iterator[tuple[str, int, int]]) -> Iterator[list[tuple[str, int, int]]]:
    """Group records, given in order, that one read fetches."""
    group: list[tuple[str, int, int]] = []
    for archive, offset, length in places:
        if group:
            end = group[-1][1] + group[-1][2]
            if archive != group[0][0] or not 0 <= offset - end <= GAP_BYTES or offset + length - group[0][1] > READ_BYTES:
                yield group
                group = []
        group.append((archive, offset, length))
    if group:
        yield group


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """Read the records that ``index`` (any selection of its rows) names.

    Returns ``page_id``, ``refers_to`` (from the index), ``record_type``, ``digest``
    (hex, from the record's header) and ``payload`` (binary; empty for revisits).
    """
    id_type = index.schema["page_id"].dataType
    schema = T.StructType(
        [
            T.StructField("page_id", id_type),
            T.StructField("refers_to", id_type),
            T.StructField("record_type", T.StringType()),
            T.StructField("digest", T.StringType()),
            T.StructField("payload", T.BinaryType()),
        ]
    )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = pa.fs.FileSystem.from_uri(folder)
        for batch in batches:
            page_ids, refers = batch.column(0), batch.column(1)
            places = zip(*(batch.column(i).to_pylist() for i in (2, 3, 4)), strict=True)
            at, file, opened = 0, None, None
            for group in _reads(places):
                if group[0][0] != opened:
                    file, opened = fs.open_input_file(f"{root}/{group[0][0]}"), group[0][0]
                first = group[0][1]
                data = memoryview(file.read_at(group[-1][1] + group[-1][2] - first, first))
                kinds, digests, payloads = [], [], []
                for _, offset, length in group:
                    fields, payload = parse_record(zlib.decompress(data[offset - first : offset - first + length], 31))
                    kinds.append(fields["WARC-Type"])
                    digests.append(base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex())
                    payloads.append(payload)
                rows = len(group)
                yield pa.RecordBatch.from_arrays(
                    [page_ids.slice(at, rows), refers.slice(at, rows), pa.array(kinds), pa.array(digests), pa.array(payloads, pa.binary())],
                    names=schema.names,
                )
                at += rows

    ordered = index.select("page_id", "refers_to", "archive", "offset", "length")
    total = index.agg(F.sum("length")).first()[0] or 0
    ordered = ordered.repartitionByRange(-(-total // TASK_BYTES) or 1, "archive", "offset").sortWithinPartitions("archive", "offset")
    return ordered.mapInArrow(read, schema)


def payload_report(records: DataFrame) -> DataFrame:
    """Size and SHA-1 of each record's full payload; a revisit has that of the response it names."""
    read = saved(
        records.select(
            "page_id", "refers_to", "record_type", "digest", F.octet_length("payload").cast("long").alias("size"), F.sha1("payload").alias("sha1")
        ),
        "records-read",
    )
    revisits = read.where("record_type = 'revisit'").drop("size", "sha1")
    # Responses are one row per id and payload, so that repeated rows don't multiply their revisits.
    stored = read.where("record_type = 'response'").groupBy(F.col("page_id").alias("stored_id"), "digest")
    stored = stored.agg(F.first("size").alias("size"), F.first("sha1").alias("sha1"))
    resolved = revisits.join(
        stored.withColumnRenamed("digest", "stored_digest"),
        (F.col("refers_to") == F.col("stored_id")) & (F.col("digest") == F.col("stored_digest")),
        "left",
    )
    return (
        read.where("record_type = 'response'")
        .unionByName(resolved.select(*read.columns))
        .select("page_id", F.col("size").alias("payload_bytes"), F.col("sha1").alias("payload_digest"), "record_type", "refers_to")
    )


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all rows of ``pages``, read the archives back and report each page's payload."""
    folder = work_dir(spark, "archives")
    index = write_archives(read_table(spark, tables_dir, "pages"), folder)
    return payload_report(read_records(index, folder))


__all__ = ["archived_pages", "parse_record", "payload_report", "read_records", "warc_record", "write_archives"]
