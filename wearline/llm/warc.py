"""Write WARC archives, make them splittable, and read them in parallel.

An archive compressed as a single gzip stream must be read sequentially by one task. `normalise`
decompresses it once and rewrites each record as a separate gzip member, with a sidecar index of
member offsets. The result is still a standard `.warc.gz`, but supports random access.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import json
import posixpath
import re
import string
import uuid
import zlib
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wearline.frames import aggregate, extend, project
from wearline.llm.batches import Batches, map_batches
from wearline.llm.joins import attach
from wearline.llm.task_files import (
    qualify_path,
    create_output_folder,
    open_file,
    publish_file,
)
from wearline.llm.warc_records import (
    CorruptArchiveError,
    Record,
    format_head,
    format_record,
    parse_fields,
    read_records,
)
from wearline.session import checkpointed

ARCHIVE_SUFFIX = ".warc.gz"
INDEX_SUFFIX = ".index.jsonl"
SPLIT_BYTES = 2 << 20

# Custom header fields, which the WARC format allows as extensions.
PAGE_ID = "WARC-Page-ID"
REFERS_TO_PAGE_ID = "WARC-Refers-To-Page-ID"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_WINDOW = 16 + zlib.MAX_WBITS
_REPORT_SCHEMA = (
    "source string, archive string, n_records bigint, n_bytes bigint, error string"
)
_RECORDS_SCHEMA = (
    "archive string, offset bigint, length bigint, record_type string, record_id string, "
    "url string, page_id bigint, refers_to bigint, payload binary, payload_bytes bigint, "
    "payload_digest string"
)


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 100,
    date: datetime | None = None,
) -> DataFrame:
    """Write one WARC record per page to a new `folder`, as one gzip stream per partition.

    The payload is the UTF-8 encoded `html`, or empty if null. Payloads of at least
    `min_revisit_bytes` are deduplicated: the page with the smallest `page_id` is written as a
    response, and the rest as revisit records that reference it and have no payload. Rows that share
    the smallest ID or have a null ID are also responses. A null `url` is omitted; whitespace and
    non-ASCII characters in URLs are percent-encoded.

    Returns the path (`archive`) and `n_records` of each file. Empty partitions produce no file.
    """
    folder = create_output_folder(pages.sparkSession, folder)
    warc_date = (
        (date or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload_expr = "CAST(coalesce(html, '') AS binary)"
    df = project(pages, "url", page_id="CAST(page_id AS bigint)", payload=payload_expr)
    df = extend(df, digest="sha2(payload, 256)")
    first_id_expr = f"min(IF(length(payload) >= {min_revisit_bytes}, page_id, NULL))"
    digest_groups = aggregate(
        df, ["digest"], first_id=first_id_expr, group_size="count(*)"
    )
    df = attach(
        df,
        checkpointed(digest_groups.where("group_size > 1")),
        "digest",
        "page_id, url",
    )

    def write_partition(batches: Batches) -> Batches:
        if (first_batch := next(batches, None)) is None:
            return
        path = f"{folder}/pages-{TaskContext.get().partitionId():06d}{ARCHIVE_SUFFIX}"
        count = 0
        compressor = zlib.compressobj(zlib.Z_BEST_SPEED, wbits=_GZIP_WINDOW)
        with publish_file(path) as sink:
            for batch in chain([first_batch], batches):
                records = [
                    _format_page_record(warc_date, **page) for page in batch.to_pylist()
                ]
                sink.write(compressor.compress(b"".join(records)))
                count += len(records)
            sink.write(compressor.flush())
        yield pa.record_batch({"archive": [path], "n_records": [count]})

    report = map_batches(
        df.drop("group_size"), write_partition, "archive string, n_records bigint"
    )
    return checkpointed(report)


def normalise(
    spark: SparkSession, source: str, folder: str, level: int = 6
) -> DataFrame:
    """Rewrite the archives at `source` (a file, folder or glob) into a new `folder`.

    Inputs may be single-member gzip, multi-member gzip or uncompressed. Each is streamed through
    one task, and its records are preserved byte for byte. Each output has a sidecar index with one
    JSON line per record: `archive`, `offset`, `length`, `record_type`, `record_id` and `url`.

    Returns `source`, `archive`, `n_records`, `n_bytes` and `error` for each non-empty file.
    If an archive is corrupt, records up to that point are kept and `error` describes the problem.
    """
    sources = spark.read.format("binaryFile").load(source).select("path")
    folder, schema = create_output_folder(spark, folder), to_arrow_schema(
        StructType.fromDDL(_REPORT_SCHEMA)
    )

    def normalise_partition(batches: Batches) -> Batches:
        for batch in batches:
            reports = [
                _normalise_file(path, folder, level)
                for path in batch["path"].to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(reports, schema)

    return checkpointed(map_batches(sources, normalise_partition, _REPORT_SCHEMA))


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the sidecar indexes from a folder written by `normalise`."""
    schema = (
        "archive string, offset bigint, length bigint, record_type string, record_id string, "
        "url string"
    )
    return spark.read.json(
        folder, schema, mode="FAILFAST", pathGlobFilter=f"*{INDEX_SUFFIX}"
    )


def read_archives(spark: SparkSession, folder: str, where: str = "true") -> DataFrame:
    """Read records from normalised archives, filtering the index by the SQL predicate `where`.

    Only matching gzip members are decompressed, and large archives are split across tasks. Returns
    the index columns plus `page_id`, `refers_to` (a revisit's original page), `payload`,
    `payload_bytes` and `payload_digest` (hex SHA-256). Revisit records have a null payload and take
    the original's size and digest from their headers; for other records both are computed. A size
    or ID header that is not a valid 64-bit integer becomes null.
    """
    folder, schema = qualify_path(spark, folder), to_arrow_schema(
        StructType.fromDDL(_RECORDS_SCHEMA)
    )

    def read_split(members: pa.Table) -> pa.Table:
        members = members.drop_columns("split").sort_by("offset").to_pylist()
        start = members[0]["offset"]
        end = members[-1]["offset"] + members[-1]["length"]
        with open_file(f"{folder}/{members[0]['archive']}") as archive:
            content = memoryview(archive.read_at(end - start, start))
        for member in members:
            compressed = content[member["offset"] - start :][: member["length"]]
            (record,) = read_records(
                io.BytesIO(zlib.decompress(compressed, _GZIP_WINDOW))
            )
            member |= _index_fields(record) | _payload_fields(record)
        return pa.Table.from_pylist(members, schema)

    index_df = read_index(spark, folder).where(where)
    members = project(
        index_df, "archive", "offset", "length", split=f"offset div {SPLIT_BYTES}"
    )
    # Set the partition count explicitly, or Spark would size tasks by the index, not the archives.
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    splits = members.repartition(num_partitions, "archive", "split").groupBy(
        "archive", "split"
    )
    return splits.applyInArrow(read_split, _RECORDS_SCHEMA)


def _record_id(page_key: object, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_key} {digest}').urn}>"


def _format_page_record(
    date: str,
    url: str | None,
    page_id: int | None,
    payload: bytes,
    digest: str,
    first_id: int | None,
) -> bytes:
    is_revisit = None not in (page_id, first_id) and page_id != first_id
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(url if page_id is None else page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": url and quote(url, safe=string.punctuation),
        "WARC-Payload-Digest": f"sha256:{digest}",
        PAGE_ID: page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    if is_revisit:
        fields["WARC-Profile"] = _REVISIT_PROFILE
        fields["WARC-Refers-To"] = _record_id(first_id, digest)
        fields[REFERS_TO_PAGE_ID] = first_id
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = format_head("HTTP/1.1 200 OK", http_headers) + (
        b"" if is_revisit else payload
    )
    return format_record(fields, block)


def _normalise_file(source: str, folder: str, level: int) -> dict:
    # Append a hash of the path, since archives from different folders may have the same name.
    stem = posixpath.basename(source).removesuffix(".gz").removesuffix(".warc")
    name = f"{stem}-{hashlib.sha256(source.encode()).hexdigest()[:16]}{ARCHIVE_SUFFIX}"
    path = f"{folder}/{name}"
    count = 0
    offset = 0
    error = None
    # The index is published last, so it never references a missing archive.
    with (
        publish_file(path + INDEX_SUFFIX) as index,
        publish_file(path) as archive,
        io.BufferedReader(open_file(source), SPLIT_BYTES) as raw,
    ):
        stream = (
            gzip.GzipFile(fileobj=raw) if raw.peek(2).startswith(_GZIP_MAGIC) else raw
        )
        try:
            for record in read_records(stream):
                length = archive.write(
                    zlib.compress(bytes(record), level, _GZIP_WINDOW)
                )
                line = {
                    "archive": name,
                    "offset": offset,
                    "length": length,
                } | _index_fields(record)
                index.write(json.dumps(line).encode() + b"\n")
                count, offset = count + 1, offset + length
        except (CorruptArchiveError, EOFError, gzip.BadGzipFile, zlib.error) as exc:
            error = str(exc)
    return dict(
        source=source, archive=path, n_records=count, n_bytes=offset, error=error
    )


def _index_fields(record: Record) -> dict:
    names = {
        "record_type": "warc-type",
        "record_id": "warc-record-id",
        "url": "warc-target-uri",
    }
    return {column: record.fields.get(name) for column, name in names.items()}


def _parse_int64(text: str | None) -> int | None:
    """Parse a header value as a signed 64-bit integer, or return None if it is invalid."""
    if (
        text
        and re.fullmatch("-?[0-9]{1,19}", text)
        and -(1 << 63) <= int(text) < 1 << 63
    ):
        return int(text)
    return None


def _payload_fields(record: Record) -> dict:
    fields = record.fields
    http_header = b""
    payload = record.block
    if fields.get("content-type", "").startswith("application/http"):
        http_header, _, payload = payload.partition(b"\r\n\r\n")
    if fields.get("warc-type") == "revisit":
        algorithm, _, declared_digest = fields.get("warc-payload-digest", "").partition(
            ":"
        )
        size = _parse_int64(parse_fields(http_header).get("content-length"))
        payload = None
        digest = declared_digest if algorithm == "sha256" else None
    else:
        size = len(payload)
        digest = hashlib.sha256(payload).hexdigest()
    return {
        "page_id": _parse_int64(fields.get(PAGE_ID.lower())),
        "refers_to": _parse_int64(fields.get(REFERS_TO_PAGE_ID.lower())),
        "payload": payload,
        "payload_bytes": size,
        "payload_digest": digest,
    }
