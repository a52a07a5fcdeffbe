"""WARC archives: writing pages, making whole-file gzip streams seekable, and reading by index.

An archive compressed as a single gzip stream is not splittable. `normalise_archives` decompresses
it once and writes each record as a separate gzip member, with a sidecar index of member offsets.
`read_archives` can then split even a single archive across tasks.

Folders must be accessible from all executors, as a mounted path or a URI that `pyarrow.fs` supports.
"""

import base64
import gzip
import hashlib
import io
import json
import posixpath
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from itertools import groupby
from operator import itemgetter
from pathlib import Path
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    floor,
    lit,
    md5,
    nullif,
    octet_length,
    regexp_replace,
    replace,
    sha2,
    unhex,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from moundline.llm.kernels import sanitize_text, with_kernel_columns
from moundline.llm.warc_records import LINE_END, RECORD_END, read_records
from moundline.operators.materialize import checkpoint_df, materialize
from moundline.operators.skew import GROUP_ROWS_COLUMN, attach
from moundline.session import get_shuffle_partitions

ARCHIVE_SUFFIX = ".warc.gz"
INDEX_SUFFIX = ".index.jsonl"

# Extension fields that link a record to its page, and a revisit record to the original page.
PAGE_FIELD = "Page-ID"
ORIGINAL_FIELD = "Refers-To-Page-ID"

# The standard WARC profile for a revisit whose payload is identical to an earlier record's.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_INDEX_SCHEMA = (
    "archive string, offset long, length long, record_type string, url string"
)
_RECORD_SCHEMA = f"{_INDEX_SCHEMA}, fields map<string, string>, http_fields map<string, string>, payload binary"
_BUFFER_BYTES = 1 << 20
_COMPRESSION_LEVEL = 6


def write_pages(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: str = "1970-01-01T00:00:00Z",
) -> None:
    """Write one record per row of `page_id`, `url` and `html`, as one gzip stream per task.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the smallest `page_id` is
    written as a response, and the rest as revisit records that refer to it and store no payload.
    Rows that tie for that id are all responses, and null ids sort last. Null html is written as
    empty, a null url as `about:blank`, and whitespace in a url is percent-encoded. Other columns are
    ignored. The folder must not already exist.
    """
    rows = pages.select("page_id", "url", sanitize_text("html").alias("html"))
    rows = rows.withColumn("content", unhex(sha2("html", 256)))
    duplicate_payloads = (
        rows.filter(octet_length("html") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.min("page_id").alias("original"), count("*").alias(GROUP_ROWS_COLUMN))
        .filter(col(GROUP_ROWS_COLUMN) > 1)
    )
    with_originals = attach(rows, materialize(duplicate_payloads), ["content"])
    with_digests = with_kernel_columns(
        with_originals, col("html"), _compute_payload_digests, "digest string"
    )
    records = with_digests.select(_build_record(captured_at))
    records.write.text(folder, compression="gzip", lineSep=RECORD_END)


def normalise_archives(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Rewrite each `*.gz` archive under `source` to `target`, indexed, with one gzip member per record.

    Returns one row per archive: `source`, `archive` (its new name) and `n_records`. Each task streams
    one archive and holds one record in memory. Output is deterministic and committed by rename, with
    the index last, so failed or retried tasks are safe. A corrupt archive fails the job.
    """

    def normalise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch["path"].to_pylist():
                yield pa.RecordBatch.from_pylist([_normalise_archive(path, target)])

    reader = spark.read.options(pathGlobFilter="*.gz", recursiveFileLookup=True)
    files = reader.format("binaryFile").load(source)
    filesystem, folder = _resolve_location(target)
    filesystem.create_dir(folder)
    paths = files.select("path").repartitionByRange(
        max(1, len(files.inputFiles())), "path"
    )
    return checkpoint_df(
        paths.mapInArrow(
            normalise_partition, "source string, archive string, n_records long"
        )
    )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index of normalised archives: archive, offset, length, record_type and url per record."""
    reader = spark.read.schema(_INDEX_SCHEMA).options(
        pathGlobFilter=f"*{INDEX_SUFFIX}", mode="FAILFAST"
    )
    return reader.json(folder)


def read_archives(
    index: DataFrame, folder: str, range_bytes: int = 4 << 20
) -> DataFrame:
    """Read the records referenced by `read_index` rows. Filter the index first to read less data.

    Returns the index columns plus `fields` and `http_fields`, keyed by lowercase name, and `payload`,
    which is empty for revisits. Archives are partitioned across tasks in ranges of `range_bytes`.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(_RECORD_SCHEMA))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for row in _fetch_records(
            folder, (entry for batch in batches for entry in batch.to_pylist())
        ):
            rows.append(row)
            buffered_bytes += row["length"] + len(row["payload"])
            if buffered_bytes >= _BUFFER_BYTES:
                yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    # Set the partition count explicitly, or Spark would coalesce partitions because index rows are small.
    partitioned_index = index.select(
        *StructType.fromDDL(_INDEX_SCHEMA).names
    ).repartition(
        get_shuffle_partitions(index.sparkSession),
        "archive",
        floor(col("offset") / range_bytes),
    )
    return partitioned_index.sortWithinPartitions("archive", "offset").mapInArrow(
        read_partition, _RECORD_SCHEMA
    )


def _compute_payload_digests(payloads: pa.Array) -> list[list[str]]:
    digests = (
        hashlib.sha1(payload).digest()
        for payload in payloads.cast(pa.binary()).to_pylist()
    )
    return [[f"sha1:{base64.b32encode(digest).decode()}" for digest in digests]]


def _build_record(captured_at: str) -> Column:
    """Build a page's WARC record, without the two trailing CRLFs that the writer appends."""
    original_id = nullif(col("original"), col("page_id"))
    is_revisit = original_id.isNotNull()
    http_fields = {
        "Content-Type": lit("text/html; charset=utf-8"),
        "Content-Length": octet_length("html"),
    }
    payload = when(is_revisit, "").otherwise(col("html"))
    http_header = _build_header("HTTP/1.1 200 OK", http_fields)
    url = coalesce("url", lit("about:blank"))
    for character in " \t\r\n":
        url = replace(url, lit(character), lit(quote(character)))
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _build_record_id(col("page_id")),
        "WARC-Date": lit(captured_at),
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": col("digest"),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, _build_record_id(original_id)),
        PAGE_FIELD: col("page_id"),
        ORIGINAL_FIELD: original_id,
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": octet_length(http_header) + octet_length(payload),
    }
    return concat(_build_header("WARC/1.1", fields), http_header, payload)


def _build_header(first_line: str, fields: dict[str, Column]) -> Column:
    """Build a header terminated by a blank line, omitting fields with null values."""
    lines = (
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    )
    return concat_ws(LINE_END, lit(first_line), *lines, lit(LINE_END))


def _build_record_id(page_id: Column) -> Column:
    """Derive a UUID from page id and payload digest, so revisits need no lookup to reference a response."""
    hex_digest = md5(concat_ws(" ", page_id.cast("string"), "digest"))
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return regexp_replace(hex_digest, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def _normalise_archive(source: str, target: str) -> dict:
    stem = posixpath.basename(source).partition(".")[0]
    name = f"{stem}-{hashlib.sha256(source.encode()).hexdigest()[:12]}"
    archive = name + ARCHIVE_SUFFIX
    n_records = 0
    offset = 0
    filesystem, path = _resolve_location(source)
    with (
        io.BufferedReader(
            filesystem.open_input_stream(path, "gzip"), _BUFFER_BYTES
        ) as decompressed,
        _open_atomic_write(target, name + INDEX_SUFFIX) as index_file,
        _open_atomic_write(target, archive) as archive_file,
    ):
        for record in read_records(decompressed):
            length = archive_file.write(
                gzip.compress(record.to_bytes(), _COMPRESSION_LEVEL, mtime=0)
            )
            entry = {
                "archive": archive,
                "offset": offset,
                "length": length,
                "record_type": record.fields.get("warc-type"),
                "url": record.fields.get("warc-target-uri"),
            }
            index_file.write(f"{json.dumps(entry)}\n".encode())
            n_records, offset = n_records + 1, offset + length
    return {"source": source, "archive": archive, "n_records": n_records}


def _fetch_records(folder: str, entries: Iterable[dict]) -> Iterator[dict]:
    filesystem, path = _resolve_location(folder)
    for archive, archive_entries in groupby(entries, itemgetter("archive")):
        with io.BufferedReader(
            filesystem.open_input_file(f"{path}/{archive}"), _BUFFER_BYTES
        ) as file:
            for entry in archive_entries:
                file.seek(entry["offset"])
                decompressed = zlib.decompress(
                    file.read(entry["length"]), zlib.MAX_WBITS | 16
                )
                (record,) = read_records(io.BytesIO(decompressed))
                http_fields, payload = record.content()
                yield entry | {
                    "fields": record.fields,
                    "http_fields": http_fields,
                    "payload": payload,
                }


@contextmanager
def _open_atomic_write(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """Open a hidden temporary file for writing and rename it to `name` on success."""
    filesystem, path = _resolve_location(folder)
    temp_path = f"{path}/.{uuid.uuid4().hex}.unfinished"
    with filesystem.open_output_stream(temp_path, None, _BUFFER_BYTES) as file:
        yield file
    filesystem.move(temp_path, f"{path}/{name}")


def _resolve_location(location: str) -> tuple[fs.FileSystem, str]:
    """Return the filesystem and path for a Spark-style location, which is not percent-encoded."""
    if re.match(r"\w+:/", location):
        return fs.FileSystem.from_uri(
            quote(re.sub("^s3a:", "s3:", location), safe="/:@")
        )
    return fs.LocalFileSystem(), str(Path(location).absolute())
