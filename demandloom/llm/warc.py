"""Export pages to WARC archives, make single-stream gzip archives seekable, and read records by index.

An archive compressed as one gzip stream is not splittable: a single task must read it from the start. Normalisation
decompresses it once and rewrites each record as a separate gzip member, with a sidecar index of member offsets.
This allows random access to records and lets multiple tasks read one file in parallel.

Tasks stream files through ``pyarrow.fs``, so folders must be URIs or absolute paths accessible to every executor.
Files are written to a hidden temporary path and then renamed, so a retried task overwrites its own output.
"""

import gzip
import hashlib
import io
import json
import posixpath
import uuid
import zlib
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from functools import partial
from itertools import groupby
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from demandloom.llm.runtime import (
    checkpoint,
    hash_bucket,
    compute_num_partitions,
    ship_package,
)
from demandloom.llm.warc_format import (
    END_OF_RECORD,
    CorruptArchiveError,
    format_record,
    parse_fields,
    read_block,
    read_header,
)

SIDECAR_SUFFIX = ".index.jsonl"

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_BUFFER_BYTES = 1 << 20
_SPLIT_BYTES = 32 << 20
_BATCH_ROWS = 256
_URI_SAFE_CHARS = "!#$%&'()*+,/:;=?@[]"

_FILES_SCHEMA = pa.schema(
    [("path", pa.string()), ("n_records", pa.int64()), ("damage", pa.string())]
)
# Maps index columns to the WARC header fields they are copied from.
_INDEXED_FIELDS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "url": "warc-target-uri",
}
_INDEX_SCHEMA = pa.schema(
    [("path", pa.string()), ("offset", pa.int64()), ("length", pa.int64())]
    + [(name, pa.string()) for name in _INDEXED_FIELDS]
)
_FIELDS_TYPE = pa.map_(pa.string(), pa.string())
_RECORDS_SCHEMA = pa.schema(
    [
        ("path", pa.string()),
        ("offset", pa.int64()),
        ("fields", _FIELDS_TYPE),
        ("http", _FIELDS_TYPE),
        ("payload", pa.binary()),
    ]
)


def export_pages(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 1000,
    captured_at: datetime | None = None,
    pages_per_file: int = 4000,
) -> DataFrame:
    """Write one record per row (``page_id``, ``url``, ``html``) to single-stream archives using fast gzip compression.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is stored as a
    response, and the others as revisit records that refer to it. Null html becomes an empty payload, a page without
    an id is always a response, a missing URL becomes ``about:blank``, and duplicate rows each produce a record.
    ``captured_at`` defaults to the current time. Returns the files written (``path``, ``n_records``); empty input
    produces no files.
    """
    ship_package(pages.sparkSession)
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    df = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        payload.alias("payload"),
    )
    num_files = compute_num_partitions(df.count(), pages_per_file)
    df = df.withColumn("digest", F.sha1("payload")).withColumn(
        "file", hash_bucket(num_files, "page_id", "digest")
    )

    # Payloads are shuffled only once, by output file. All other steps reduce duplicates to one row per digest and file.
    large_pages = df.where(F.length("payload") >= min_revisit_bytes)
    file_digests = large_pages.groupBy("digest", "file").agg(
        F.max("page_id").alias("page_id")
    )
    originals = file_digests.groupBy("digest").agg(F.max("page_id").alias("original"))
    references = (
        file_digests.drop("page_id")
        .join(originals, "digest")
        .withColumn("is_page", F.lit(False))
    )
    sorted_df = (
        references.unionByName(
            df.withColumn("is_page", F.lit(True)), allowMissingColumns=True
        )
        .repartition(2 * num_files, "file")
        .sortWithinPartitions("file", "digest", "is_page", F.desc("page_id"), "url")
    )
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    output_files = sorted_df.mapInArrow(
        partial(_export_batches, folder, date), from_arrow_schema(_FILES_SCHEMA)
    )
    return checkpoint(output_files.drop("damage"), "archives")


def list_archives(
    spark: SparkSession, folder: str, pattern: str = "*.warc.gz"
) -> DataFrame:
    """Recursively list the ``path`` of every archive in ``folder``."""
    files = (
        spark.read.format("binaryFile")
        .options(pathGlobFilter=pattern, recursiveFileLookup=True)
        .load(folder)
    )
    return files.select("path")


def normalise_archives(archives: DataFrame, folder: str, level: int = 4) -> DataFrame:
    """Rewrite each archive (column ``path``) into ``folder`` with one gzip member per record and a sidecar index.

    Headers and content blocks are preserved byte for byte. The input may be a single stream or have arbitrary member
    boundaries. A task buffers one compressed record at a time, regardless of file size. For corrupt archives, the
    records before the error are kept. Null paths are skipped and duplicate paths are processed once.

    Returns one row per output archive: ``path``, ``n_records`` and ``damage`` (the error message, or null).
    """
    ship_package(archives.sparkSession)
    paths = archives.select("path").dropna().distinct()
    repartitioned = paths.repartition(max(1, paths.count()))
    return checkpoint(
        repartitioned.mapInArrow(
            partial(_normalise_batches, folder, level), from_arrow_schema(_FILES_SCHEMA)
        ),
        "archives",
    )


def read_index(archives: DataFrame) -> DataFrame:
    """Read the sidecar indexes of normalised archives.

    Returns ``path``, ``offset``, ``length``, ``record_type``, ``record_id`` and ``url``.
    """
    ship_package(archives.sparkSession)
    return archives.select("path").mapInArrow(
        _read_sidecars, from_arrow_schema(_INDEX_SCHEMA)
    )


def read_records(index: DataFrame) -> DataFrame:
    """Fetch the records listed in ``index``. Filter the index first to read a subset.

    Returns ``path``, ``offset``, the header maps ``fields`` (WARC) and ``http`` keyed by lowercase name, and
    ``payload``: the raw HTTP body, or the entire content block for non-HTTP records.
    """
    ship_package(index.sparkSession)
    splits = index.select(
        "path", "offset", "length", F.expr(f"offset DIV {_SPLIT_BYTES}").alias("split")
    )
    # Set the task count explicitly: index rows are much smaller than their records, so their size is misleading.
    num_tasks = max(1, splits.select("path", "split").distinct().count())
    sorted_splits = splits.repartition(num_tasks, "path", "split").sortWithinPartitions(
        "path", "offset"
    )
    return sorted_splits.mapInArrow(_fetch_records, from_arrow_schema(_RECORDS_SCHEMA))


def records_to_pages(records: DataFrame) -> DataFrame:
    """Convert records written by ``export_pages`` back to pages.

    Returns ``page_id``, ``url``, ``record_type``, ``refers_to`` (the response's page id), ``payload`` (null for a
    revisit), and the full payload's size and SHA-1, which are computed for responses and read from headers for revisits.
    """
    fields = F.col("fields")
    stored_payload = F.when(fields["warc-type"] == "response", F.col("payload"))
    declared_digest = F.substring_index(fields["warc-payload-digest"], ":", -1)
    return records.where(fields["warc-type"].isin("response", "revisit")).select(
        fields["page-id"].try_cast("long").alias("page_id"),
        fields["warc-target-uri"].alias("url"),
        fields["warc-type"].alias("record_type"),
        fields["refers-to-page-id"].try_cast("long").alias("refers_to"),
        stored_payload.alias("payload"),
        F.coalesce(
            F.length(stored_payload), F.col("http")["content-length"].try_cast("long")
        ).alias("payload_bytes"),
        F.coalesce(F.sha1(stored_payload), declared_digest).alias("payload_digest"),
    )


def _export_batches(
    folder: str, date: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for file_id, rows in groupby(_rows(batches), lambda row: row["file"]):
        path = f"{folder.rstrip('/')}/pages-{file_id:06}.warc.gz"
        count = 0
        with _open_atomic_output(path) as file, gzip.GzipFile(
            "", "wb", 1, file, mtime=0
        ) as stream:
            for count, record in enumerate(_iter_page_records(rows, date), 1):
                stream.write(record)
        yield pa.RecordBatch.from_pylist(
            [{"path": path, "n_records": count}], _FILES_SCHEMA
        )


def _iter_page_records(rows: Iterable[dict], date: str) -> Iterator[bytes]:
    """Yield a serialized WARC record for each page.

    Rows must be sorted by digest. Within a digest, the reference row identifying the original, if any, comes first.
    """
    for digest, digest_rows in groupby(rows, lambda row: row["digest"]):
        original_id = None
        previous_id = object()
        duplicate_index = 0
        for row in digest_rows:
            if not row["is_page"]:
                original_id = row["original"]
                continue
            page_id, payload = row["page_id"], row["payload"]
            duplicate_index = duplicate_index + 1 if page_id == previous_id else 0
            previous_id = page_id
            fields = {
                "WARC-Type": "response",
                "WARC-Record-ID": _record_id(page_id, digest, duplicate_index),
                "WARC-Date": date,
                "WARC-Target-URI": quote(row["url"] or "about:blank", _URI_SAFE_CHARS),
                "WARC-Payload-Digest": f"sha1:{digest}",
                "Content-Type": "application/http; msgtype=response",
                "Page-ID": page_id,
            }
            http_header = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
            http_header %= len(payload)
            if None not in (original_id, page_id) and page_id != original_id:
                payload = b""
                fields |= {
                    "WARC-Type": "revisit",
                    "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                    "WARC-Refers-To": _record_id(original_id, digest, 0),
                    "Refers-To-Page-ID": original_id,
                }
            yield format_record(fields, http_header + payload)


def _record_id(page_id: int | None, digest: str, duplicate_index: int) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}:{digest}:{duplicate_index}').urn}>"


def _normalise_batches(
    folder: str, level: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for source in (row["path"] for row in _rows(batches)):
        # Append a hash of the source path, since archives in different folders may have the same name.
        stem = posixpath.basename(source).removesuffix(".gz").removesuffix(".warc")
        path = f"{folder.rstrip('/')}/{stem}-{hashlib.sha256(source.encode()).hexdigest()[:16]}.warc.gz"
        summary = {"path": path, "n_records": 0}
        offset = 0
        with _open_input(source) as file, _open_atomic_output(
            path
        ) as archive, _open_atomic_output(path + SIDECAR_SUFFIX) as sidecar:
            try:
                for member, entry in _members(
                    gzip.GzipFile("", "rb", fileobj=file), level
                ):
                    archive.write(member)
                    sidecar.write(
                        json.dumps(
                            {"offset": offset, "length": len(member), **entry}
                        ).encode()
                        + b"\n"
                    )
                    offset += len(member)
                    summary["n_records"] += 1
            except (
                CorruptArchiveError,
                EOFError,
                gzip.BadGzipFile,
                zlib.error,
            ) as error:
                summary["damage"] = str(error)
        yield pa.RecordBatch.from_pylist([summary], _FILES_SCHEMA)


def _members(stream: BinaryIO, level: int) -> Iterator[tuple[bytes, dict]]:
    while header := read_header(stream):
        compressor = zlib.compressobj(level, wbits=_GZIP_WBITS)
        chunks = [
            compressor.compress(header.raw),
            *map(compressor.compress, read_block(stream, header)),
        ]
        member = b"".join(
            [*chunks, compressor.compress(END_OF_RECORD), compressor.flush()]
        )
        yield member, {
            name: header.fields.get(field) for name, field in _INDEXED_FIELDS.items()
        }


def _read_sidecars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for row in _rows(batches):
        with _open_input(row["path"] + SIDECAR_SUFFIX) as sidecar:
            yield from _to_record_batches(
                (json.loads(line) | row for line in sidecar), _INDEX_SCHEMA
            )


def _fetch_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for path, entries in groupby(_rows(batches), lambda entry: entry["path"]):
        with _open_input(path) as archive:
            yield from _to_record_batches(
                (_read_record_at(archive, entry) for entry in entries), _RECORDS_SCHEMA
            )


def _read_record_at(archive: BinaryIO, entry: dict) -> dict:
    archive.seek(entry["offset"])
    record = io.BytesIO(zlib.decompress(archive.read(entry["length"]), _GZIP_WBITS))
    header = read_header(record)
    http_header = b""
    payload = b"".join(read_block(record, header))
    if header.fields.get("content-type", "").startswith("application/http"):
        http_header, _, payload = payload.partition(b"\r\n\r\n")
    return entry | {
        "fields": header.fields,
        "http": parse_fields(http_header),
        "payload": payload,
    }


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, batch.num_rows, _BATCH_ROWS):
            yield from batch.slice(start, _BATCH_ROWS).to_pylist()


def _to_record_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += len(row.get("payload", b""))
        if len(buffer) == _BATCH_ROWS or buffered_bytes >= _BUFFER_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, schema)


def _resolve_path(path: str) -> tuple[FileSystem, str]:
    """Resolve a Spark-style path (optional scheme, not percent-encoded) to a filesystem and a path within it."""
    return FileSystem.from_uri(path if path.startswith("/") else quote(path, "/:@"))


def _open_input(path: str) -> BinaryIO:
    file_system, location = _resolve_path(path)
    return io.BufferedReader(file_system.open_input_file(location), _BUFFER_BYTES)


@contextmanager
def _open_atomic_output(path: str) -> Iterator[BinaryIO]:
    file_system, location = _resolve_path(path)
    folder = posixpath.dirname(location)
    file_system.create_dir(folder)
    temp_path = f"{folder}/.draft-{uuid.uuid4().hex}"
    file = file_system.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    )
    try:
        with file:
            yield file
    except BaseException:
        file_system.delete_file(temp_path)
        raise
    file_system.move(temp_path, location)
