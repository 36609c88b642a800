"""Read and write WARC 1.1 archives, deduplicating payloads with revisit records.

Each task attempt writes uniquely named archives, and Spark commits the list of files as the folder's
manifest. Readers only open files in the manifest, so orphaned files from a lost executor are never read.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import string
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, unhex, unix_seconds
from pyspark.sql.pandas.types import from_arrow_schema

from skyheft.llm.expressions import sanitized_text
from skyheft.llm.tasks import resolve_file_system, limit_batch_bytes
from skyheft.operators.joins import broadcast_if_small
from skyheft.sources.files import Folder
from skyheft.sources.scratch import materialize

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
UNKNOWN_URL = "about:blank"

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_BLANK_LINE = b"\r\n\r\n"
_READ_BYTES = 1 << 16
_BATCH_BYTES = 1 << 22
_RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "original_id": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "date": pa.string(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


@dataclass(frozen=True)
class ArchiveSettings:
    """WARC writer settings.

    Payloads smaller than ``min_revisit_bytes`` are never deduplicated. The writer rolls over to a new
    archive once the current one reaches ``archive_bytes``.
    """

    min_revisit_bytes: int = 0
    archive_bytes: int = 1_000_000_000
    compression_level: int = 3


def write_archives(
    pages: DataFrame, folder: Folder, settings: ArchiveSettings = ArchiveSettings()
) -> None:
    """Write one WARC record per row of ``pages`` (``page_id``, ``url``, ``html``) to a new folder.

    Among rows with identical payloads, the one with the largest id is written as a response record and the rest
    as revisit records. Null ids sort lowest, ties are broken by URL and capture time, and exact duplicates of the
    selected row are all written as responses.

    A null ``html`` is written as an empty payload, and a null or empty URL as ``about:blank``. The capture time
    comes from the timestamp column ``fetched_at`` and defaults to the Unix epoch if that is missing or null.
    Other columns are ignored.
    """
    limit_batch_bytes(pages.sparkSession)
    has_timestamp = dict(pages.dtypes).get("fetched_at") == "timestamp"
    epoch_seconds = (
        coalesce(unix_seconds("fetched_at"), lit(0))
        if has_timestamp
        else lit(0).cast("long")
    )
    fields = {
        "page_id": col("page_id").cast("long"),
        "url": sanitized_text("url"),
        "seconds": epoch_seconds,
    }
    capture = struct(*(value.alias(name) for name, value in fields.items()))
    records = pages.select(
        capture.alias("capture"), sanitized_text("html").cast("binary").alias("payload")
    )
    records = records.withColumn("sha1", unhex(F.sha1("payload")))

    eligible_df = records.where(F.length("payload") >= settings.min_revisit_bytes)
    originals = eligible_df.groupBy("sha1").agg(
        F.max("capture").alias("original"), count("*").alias("copies")
    )
    duplicates = broadcast_if_small(
        materialize(originals.where("copies > 1").drop("copies"), "originals")
    )
    write_fn = partial(_write_partition, folder=folder.path, settings=settings)
    manifest = records.join(duplicates, "sha1", "left").mapInArrow(
        write_fn, "archive string, n_records long, n_bytes long"
    )
    manifest.write.parquet((folder / "manifest").path)


def _write_partition(
    batches: Iterator[pa.RecordBatch], folder: str, settings: ArchiveSettings
) -> Iterator[pa.RecordBatch]:
    fs, path = resolve_file_system(folder)
    records = (
        _serialize_record(**row) for batch in batches for row in batch.to_pylist()
    )
    for first_record in records:
        filename = f"{uuid.uuid4().hex}.warc.gz"
        n_records = 0
        fs.create_dir(path)
        with fs.open_output_stream(
            f"{path}/{filename}", compression=None, buffer_size=_READ_BYTES
        ) as archive:
            for record in chain([first_record], records):
                archive.write(
                    gzip.compress(record, settings.compression_level, mtime=0)
                )
                n_records, n_bytes = n_records + 1, archive.tell()
                if n_bytes >= settings.archive_bytes:
                    break
        yield pa.record_batch(
            {"archive": [filename], "n_records": [n_records], "n_bytes": [n_bytes]}
        )


def _get_record_identity(capture: dict, sha1: bytes) -> tuple[str, str, str]:
    """Return a capture's record id, target URI and date. The id is content-derived, so it is stable across retries."""
    url = quote(capture["url"], safe=string.punctuation) or UNKNOWN_URL
    date = (
        (_EPOCH + timedelta(seconds=capture["seconds"]))
        .isoformat()
        .replace("+00:00", "Z")
    )
    record_key = f"{url} {date} {capture['page_id']} {sha1.hex()}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, record_key).urn}>", url, date


def _encode_base32(sha1: bytes) -> str:
    return base64.b32encode(sha1).decode()


def _serialize_record(
    capture: dict, original: dict | None, payload: bytes, sha1: bytes
) -> bytes:
    is_revisit = original not in (None, capture)
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}"
    block = http_header.encode() + _BLANK_LINE + (b"" if is_revisit else payload)
    fields = {"WARC-Type": "revisit" if is_revisit else "response"}
    fields.update(
        zip(
            ("WARC-Record-ID", "WARC-Target-URI", "WARC-Date"),
            _get_record_identity(capture, sha1),
            strict=True,
        )
    )
    if is_revisit:
        field_names = (
            "WARC-Refers-To",
            "WARC-Refers-To-Target-URI",
            "WARC-Refers-To-Date",
            "WARC-Profile",
        )
        fields.update(
            zip(
                field_names,
                (*_get_record_identity(original, sha1), REVISIT_PROFILE),
                strict=True,
            )
        )
    fields |= {
        "WARC-Page-ID": capture["page_id"],
        "WARC-Payload-Digest": f"sha1:{_encode_base32(sha1)}",
        "WARC-Block-Digest": f"sha1:{_encode_base32(hashlib.sha1(block).digest())}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    warc_header = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in fields.items()
                if value is not None
            ),
        ]
    )
    return warc_header.encode() + _BLANK_LINE + block + _BLANK_LINE


def read_archives(folder: Folder) -> DataFrame:
    """Read the folder's archives into one row per record. Each archive is streamed by a single task.

    ``archive``, ``offset`` and ``length`` locate the record's gzip member. A revisit record has a null ``payload``,
    and its ``original_id`` references the response record. Reading fails on a truncated archive or a payload
    digest mismatch.
    """
    manifest = folder.spark.read.parquet((folder / "manifest").path).select("archive")
    repartitioned_df = manifest.repartitionByRange(max(manifest.count(), 1), "archive")
    return repartitioned_df.mapInArrow(
        partial(_read_partition, folder=folder.path), from_arrow_schema(_RECORD_SCHEMA)
    )


def _read_partition(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    fs, path = resolve_file_system(folder)
    rows, buffered_bytes = [], 0
    for filename in (
        filename for batch in batches for filename in batch["archive"].to_pylist()
    ):
        with fs.open_input_stream(f"{path}/{filename}", compression=None) as archive:
            for offset, length, record in _iter_gzip_members(archive):
                rows.append(
                    {
                        "archive": filename,
                        "offset": offset,
                        "length": length,
                        **_parse_record(record),
                    }
                )
                buffered_bytes += len(record)
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _iter_gzip_members(archive: pa.NativeFile) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed length and decompressed content of each gzip member."""
    offset, data = 0, b""
    while data := data or archive.read(_READ_BYTES):
        decompressor = zlib.decompressobj(wbits=31)
        chunks = [decompressor.decompress(data)]
        length = len(data)
        while not decompressor.eof:
            if not (data := archive.read(_READ_BYTES)):
                raise ValueError(
                    f"The archive ends inside the record at offset {offset}."
                )
            chunks.append(decompressor.decompress(data))
            length += len(data)
        data = decompressor.unused_data
        yield offset, length - len(data), b"".join(chunks)
        offset += length - len(data)


def _parse_record(record: bytes) -> dict:
    header, _, body = record.partition(_BLANK_LINE)
    lines = (line.partition(":") for line in header.decode().split("\r\n")[1:])
    fields = {name.lower(): value.strip() for name, _, value in lines}
    digest = fields["warc-payload-digest"].removeprefix("sha1:")
    payload = None
    if fields["warc-type"] == "response":
        payload = body[: int(fields["content-length"])].partition(_BLANK_LINE)[2]
        if _encode_base32(hashlib.sha1(payload).digest()) != digest:
            raise ValueError(
                f"The payload of {fields['warc-record-id']} does not match its digest."
            )
    return {
        "record_type": fields["warc-type"],
        "record_id": fields["warc-record-id"],
        "original_id": fields.get("warc-refers-to"),
        "page_id": int(fields["warc-page-id"]) if "warc-page-id" in fields else None,
        "url": fields["warc-target-uri"],
        "date": fields["warc-date"],
        "payload_digest": digest,
        "payload": payload,
    }
