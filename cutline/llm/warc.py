"""Read and write web archives (WARC 1.1, ISO 28500) with one gzip member per record.

Tasks write uniquely named archives, and Spark commits the file list as the `manifest` table. Orphaned files from
failed or retried tasks never appear in a manifest, so they are never read.
"""

import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator, Mapping
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    current_timezone,
    date_format,
    lit,
    nullif,
    octet_length,
    sha2,
    timestamp_seconds,
    to_utc_timestamp,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from cutline.llm.batches import split_by_bytes, iter_rows
from cutline.llm.corpus import deduplicate_by_id, text_or_empty
from cutline.llm.staging import skew_join, qualify_path

MIN_REVISIT_BYTES = 100
ARCHIVE_BYTES = 2**30
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_MANIFEST_SCHEMA = pa.schema(
    {"archive": pa.string(), "n_records": pa.int64(), "n_bytes": pa.int64()}
)
_RECORD_SCHEMA = pa.schema(
    {
        **dict.fromkeys(
            ["record_id", "record_type", "url", "date", "refers_to", "payload_digest"],
            pa.string(),
        ),
        "payload_bytes": pa.int64(),
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "payload": pa.binary(),
    }
)
_BLANK_LINE = b"\r\n\r\n"
_BATCH_BYTES, _READ_BYTES = 2**22, 2**14


def _build_gzip_member(headers: Mapping[str, str], block: bytes) -> bytes:
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in headers.items()),
        f"Content-Length: {len(block)}",
    ]
    return gzip.compress(
        b"".join(["\r\n".join(lines).encode(), _BLANK_LINE, block, _BLANK_LINE]),
        1,
        mtime=0,
    )


def _build_capture_record(
    page_id: int,
    url: str,
    date: str,
    payload: bytes,
    digest: str,
    original_id: int | None,
) -> bytes:
    """Build a response record, or a revisit record with only the HTTP headers if `original_id` is set."""
    headers = {
        "WARC-Type": "response" if original_id is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(
            r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url or "about:blank"
        ),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    http_headers = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    if original_id is None:
        return _build_gzip_member(headers, http_headers + payload)
    return _build_gzip_member(
        headers
        | {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": f"<urn:page:{original_id}>",
        },
        http_headers,
    )


def _write(
    batches: Iterable[pa.RecordBatch], folder_uri: str, archive_bytes: int
) -> Iterator[pa.RecordBatch]:
    filesystem, folder = fs.FileSystem.from_uri(folder_uri)
    members = (
        _build_capture_record(*row)
        for row in iter_rows(split_by_bytes(batches, "payload", _BATCH_BYTES))
    )
    for first_member in members:
        filename = f"{uuid.uuid4().hex}.warc.gz"
        n_records = 0
        n_bytes = 0
        filesystem.create_dir(folder)
        with filesystem.open_output_stream(
            f"{folder}/{filename}", compression=None, buffer_size=2**20
        ) as file:
            for member in chain([first_member], members):
                n_records, n_bytes = n_records + 1, n_bytes + file.write(member)
                if n_bytes >= archive_bytes:
                    break
        yield pa.record_batch(
            [[f"{folder_uri}/{filename}"], [n_records], [n_bytes]], _MANIFEST_SCHEMA
        )


def write_archives(
    pages: DataFrame,
    folder: str,
    time_column: str | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write one WARC record per page, with `html` as the payload, and return the archive manifest.

    Payloads of at least `min_revisit_bytes` are deduplicated: the lowest `page_id` is written as the response and the
    others as revisit records. Null `html` becomes an empty payload. A null or empty `url` becomes `about:blank`, and
    spaces and control characters in URLs are percent-encoded. Missing timestamps default to the Unix epoch. Page ids
    are handled as in `corpus.deduplicate_by_id`. Empty input produces an empty manifest. The write fails if `folder`
    already contains a manifest.
    """
    spark = pages.sparkSession
    folder = str(folder).rstrip("/")
    epoch = timestamp_seconds(lit(0))
    captured_at = (
        coalesce(col(time_column).cast("timestamp"), epoch) if time_column else epoch
    )
    date = date_format(
        to_utc_timestamp(captured_at, current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'"
    ).alias("date")
    pages = pages.select(
        col("page_id").cast("long"),
        date,
        *(text_or_empty(name).alias(name) for name in ("url", "html")),
    )
    pages = deduplicate_by_id(pages, "page_id", "html").withColumn(
        "digest", sha2("html", 256)
    )
    duplicate_digests = (
        pages.where(octet_length("html") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(when(count("*") > 1, F.min("page_id")).alias("original"))
        .dropna()
    )
    payload = col("html").cast("binary").alias("payload")
    captures = skew_join(pages, duplicate_digests, "digest", "page_id", "left").select(
        "page_id",
        "url",
        "date",
        payload,
        "digest",
        nullif("original", "page_id").alias("original"),
    )
    write_partition = partial(
        _write, folder_uri=qualify_path(spark, folder), archive_bytes=archive_bytes
    )
    captures.mapInArrow(
        write_partition, from_arrow_schema(_MANIFEST_SCHEMA)
    ).write.parquet(f"{folder}/manifest")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(from_arrow_schema(_MANIFEST_SCHEMA)).parquet(
        f"{folder}/manifest"
    )


def _iter_gzip_members(archive_uri: str) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed length and decompressed content of each gzip member."""
    filesystem, path = fs.FileSystem.from_uri(archive_uri)
    with filesystem.open_input_stream(
        path, compression=None, buffer_size=2**20
    ) as file:
        offset, buffer = 0, b""
        while buffer := buffer or file.read(_READ_BYTES):
            decompressor, chunks, length = zlib.decompressobj(wbits=31), [], 0
            while not decompressor.eof:
                if not (buffer := buffer or file.read(_READ_BYTES)):
                    raise ValueError(
                        f"{archive_uri} ends inside the record at byte {offset}"
                    )
                chunks.append(decompressor.decompress(buffer))
                length, buffer = (
                    length + len(buffer) - len(decompressor.unused_data),
                    decompressor.unused_data,
                )
            yield offset, length, b"".join(chunks)
            offset += length


def _split_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    raw_headers, _, body = message.partition(_BLANK_LINE)
    fields = (
        line.partition(":")
        for line in raw_headers.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip(" \t") for name, _, value in fields}, body


def _parse_record(content: bytes) -> dict | None:
    """Parse a response or revisit record, or return None for other record types.

    For responses, the length and digest are computed from the payload rather than read from the headers.
    """
    headers, body = _split_headers(content)
    if not content.startswith(b"WARC/") or len(body) != int(
        headers["content-length"]
    ) + len(_BLANK_LINE):
        raise ValueError("a gzip member does not hold exactly one WARC record")
    if headers["warc-type"] not in ("response", "revisit"):
        return None
    http_headers, payload = _split_headers(body[: -len(_BLANK_LINE)])
    digest_match = re.fullmatch(
        "sha256:([0-9a-f]{64})", headers.get("warc-payload-digest", "")
    )
    if headers["warc-type"] == "response":
        digest = hashlib.sha256(payload).hexdigest()
        size = len(payload)
        if digest_match and digest_match[1] != digest:
            raise ValueError(
                f"the payload of {headers['warc-record-id']} does not have its stated digest"
            )
    else:
        digest = digest_match and digest_match[1]
        size = int(http_headers.get("content-length", 0))
        payload = None
    return {
        "record_id": headers["warc-record-id"],
        "record_type": headers["warc-type"],
        "url": headers.get("warc-target-uri"),
        "date": headers["warc-date"],
        "refers_to": headers.get("warc-refers-to"),
        "payload_digest": digest,
        "payload_bytes": size,
        "payload": payload,
    }


def _read_record_batches(
    batches: Iterable[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    records, buffered_bytes = [], 0
    for (archive_uri,) in iter_rows(batches):
        for offset, length, content in _iter_gzip_members(archive_uri):
            if record := _parse_record(content):
                records.append(
                    record
                    | {"archive": archive_uri, "offset": offset, "length": length}
                )
                buffered_bytes += len(content)
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(records, schema)
                records, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(records, schema)


def read_captures(manifest: DataFrame, with_payload: bool = True) -> DataFrame:
    """Read the response and revisit records of every `archive` in the manifest, streaming each in a single task.

    `offset` and `length` locate a record within its file. Revisit records have a null `payload` but carry the length
    and digest of the original payload. Corrupt or truncated archives raise an error.
    """
    archives = manifest.select("archive")
    schema = (
        _RECORD_SCHEMA
        if with_payload
        else _RECORD_SCHEMA.remove(_RECORD_SCHEMA.get_field_index("payload"))
    )
    partitioned_df = archives.repartitionByRange(max(archives.count(), 1), "archive")
    return partitioned_df.mapInArrow(
        partial(_read_record_batches, schema=schema), from_arrow_schema(schema)
    )
