"""Read and write WARC 1.1 archives as DataFrames of payload chunks.

A record consists of the rows that share a ``record_id``, ordered by ``chunk_no``. The writer and
reader both stream chunk by chunk, so an archived payload may be larger than a task's memory.
Each chunk that is read includes the cumulative SHA-1 of the payload through that chunk.
"""

import base64
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import groupby
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightloom.llm.runtime import (
    ColumnBatch,
    map_partitions,
    deduplicate_by_id,
    aggregate_by_key,
)
from flightloom.storage import HadoopFileSystem, escape_glob

CHUNK_BYTES = 64 * 1024
FILE_BYTES = 256 * 1024 * 1024

_CHUNK_COLUMNS = {
    "record_id": "string",
    "record_type": "string",
    "page_id": "long",
    "url": "string",
    "refers_to": "string",
    "declared_digest": "string",
    "chunk_no": "long",
    "bytes_so_far": "long",
    "digest_so_far": "string",
    "is_last": "boolean",
    "data": "binary",
}
_BATCH_BYTES = 4 * 1024 * 1024
_MAX_HEADER_BYTES = 1024 * 1024
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URL_PUNCTUATION = "%/:=&?~#+!$,;'@()*[]"


class CorruptArchiveError(ValueError):
    """Raised when a WARC archive is truncated or malformed."""


def _resolve_filesystem(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    return pyarrow.fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def _base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def _record_id(page_id_col: str) -> Column:
    """Build a name-based UUID, so a revisit can reference its response without a lookup."""
    hex_digest = F.md5(F.concat_ws(":", page_id_col, "content"))
    return F.regexp_replace(
        hex_digest, "(.{8})(.{4}).(...).(...)(.+)", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def build_page_chunks(
    pages_df: DataFrame, min_revisit_bytes: int = 0, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Convert each ``page_id, url, html`` row into the ordered chunks of one WARC record.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the
    smallest ID becomes the response, and the others become revisits with no payload. Payloads
    are compared by SHA-256, since SHA-1 has known collisions.

    Null ``html`` becomes an empty payload and a null ``url`` becomes ``about:blank``. Rows are
    deduplicated by ID, keeping the maximum ``html``. A page with a null ID is archived but never
    referenced by a revisit. Extra columns are ignored.
    """
    payloads_df = deduplicate_by_id(
        pages_df.select("page_id", "url", "html"), "page_id", "html"
    ).select(
        F.col("page_id").cast("long"),
        F.coalesce(F.col("url").cast("string"), F.lit("about:blank")).alias("url"),
        F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload"),
    )
    payloads_df = payloads_df.withColumns(
        {"content": F.sha2("payload", 256), "size": F.length("payload")}
    )
    originals_df = aggregate_by_key(
        payloads_df.where(F.col("size") >= min_revisit_bytes),
        ["content"],
        F.min("page_id").alias("original"),
        F.count("*").alias("copies"),
    ).where("copies > 1")
    is_revisit = F.col("original").isNotNull() & ~F.col("original").eqNullSafe(
        F.col("page_id")
    )
    stored_bytes = F.when(is_revisit, 0).otherwise(F.col("size"))
    records_df = payloads_df.join(originals_df, "content", "left").select(
        _record_id("page_id").alias("record_id"),
        F.when(is_revisit, _record_id("original")).alias("refers_to"),
        "page_id",
        "url",
        "size",
        F.sha1("payload").alias("sha1"),
        F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload")).alias("payload"),
        F.greatest(F.ceil(stored_bytes / chunk_bytes) - 1, F.lit(0))
        .cast("int")
        .alias("last_chunk_no"),
    )
    exploded_df = records_df.withColumn(
        "chunk_no", F.explode(F.sequence(F.lit(0), "last_chunk_no"))
    )
    chunk_data = F.substring(
        "payload", F.col("chunk_no") * chunk_bytes + 1, chunk_bytes
    )
    return exploded_df.withColumn("data", chunk_data).drop("payload")


def _build_record_headers(chunk: dict, warc_date: str) -> bytes:
    """Serialise the WARC and HTTP headers that precede a record's payload."""
    http_header = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {chunk['size']}\r\n\r\n"
    )
    is_revisit = chunk["refers_to"] is not None
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": chunk["record_id"],
        "WARC-Date": warc_date,
        "WARC-Target-URI": quote(chunk["url"], _URL_PUNCTUATION),
        "WARC-Page-ID": chunk["page_id"],
        "WARC-Payload-Digest": f"sha1:{_base32(bytes.fromhex(chunk['sha1']))}",
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": chunk["refers_to"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(http_header) + (0 if is_revisit else chunk["size"]),
    }
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return f"WARC/1.1\r\n{lines}\r\n{http_header}".encode()


def _compress_records(
    batches: Iterator[pa.RecordBatch], warc_date: str, file_bytes: int
) -> Iterator[tuple[str, bytes]]:
    """Compress each record as one gzip member, yielding ``(file name, bytes)`` per chunk."""
    file_number = bytes_written = 0
    for batch in batches:
        for offset in range(0, len(batch), 64):
            for chunk in batch.slice(offset, 64).to_pylist():
                content = chunk["data"]
                if chunk["chunk_no"] == 0:
                    if bytes_written >= file_bytes:
                        file_number, bytes_written = file_number + 1, 0
                    compressor = zlib.compressobj(
                        zlib.Z_BEST_SPEED, wbits=zlib.MAX_WBITS | 16
                    )
                    content = _build_record_headers(chunk, warc_date) + content
                compressed = compressor.compress(content)
                if chunk["chunk_no"] == chunk["last_chunk_no"]:
                    compressed += compressor.compress(b"\r\n\r\n") + compressor.flush()
                bytes_written += len(compressed)
                yield f"pages-{chunk['partition']:06}-{file_number:04}.warc.gz", compressed


def write_archives(
    chunks_df: DataFrame,
    output_dir: str,
    date: datetime | None = None,
    file_bytes: int = FILE_BYTES,
) -> int:
    """Stream the output of `build_page_chunks` to ``.warc.gz`` files and return the file count.

    Each file is written to a temporary path and renamed when complete. File names are
    deterministic per partition, so a retried task overwrites its own files. ``output_dir`` must be
    empty and accessible to executors through `pyarrow.fs`: a shared mount, HDFS, S3 or GCS.
    """
    hadoop_fs = HadoopFileSystem(chunks_df.sparkSession)
    if hadoop_fs.names(output_dir):
        raise FileExistsError(f"{output_dir} is not empty")
    uri = hadoop_fs.uri(output_dir)
    warc_date = f"{(date or datetime.now(UTC)).astimezone(UTC):%FT%TZ}"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        fs, path = _resolve_filesystem(uri)
        for file_name, parts in groupby(
            _compress_records(batches, warc_date, file_bytes), lambda part: part[0]
        ):
            fs.create_dir(path)
            temp_path = f"{path}/.{uuid.uuid4().hex}.open"
            with fs.open_output_stream(
                temp_path, compression=None, buffer_size=1 << 20
            ) as stream:
                for _, compressed in parts:
                    stream.write(compressed)
            fs.move(temp_path, f"{path}/{file_name}")
            yield {"name": [file_name]}

    # Sort so that every task attempt splits its partition into the same files.
    sorted_df = chunks_df.sortWithinPartitions("record_id", "chunk_no")
    with_partition_df = sorted_df.withColumn("partition", F.spark_partition_id())
    return map_partitions(with_partition_df, write_partition, "name string").count()


def _read_header_lines(stream: BinaryIO, max_bytes: int) -> tuple[list[bytes], int]:
    """Read up to a blank line or ``max_bytes``; return the lines and the number of bytes read."""
    lines, bytes_read = [], 0
    while bytes_read < max_bytes and (line := stream.readline(max_bytes - bytes_read)):
        bytes_read += len(line)
        if not line.strip(b"\r\n"):
            break
        lines.append(line)
    return lines, bytes_read


def _read_next_header(stream: BinaryIO) -> dict[str, str] | None:
    """Return the next record's header fields keyed by lowercase name, or None at end of file."""
    while (version := stream.readline(_MAX_HEADER_BYTES)) in (b"\r\n", b"\n"):
        pass
    if not version:
        return None
    lines, _ = _read_header_lines(stream, _MAX_HEADER_BYTES)
    unfolded = re.sub(r"\r?\n[ \t]+", " ", b"".join(lines).decode(errors="replace"))
    pairs = (line.partition(":") for line in unfolded.split("\n"))
    fields = {name.strip().lower(): value.strip() for name, _, value in pairs}
    if (
        not version.startswith(b"WARC/")
        or not fields.get("content-length", "").isdecimal()
    ):
        raise CorruptArchiveError(f"no record header at {version[:40]!r}")
    return fields


def stream_chunks(stream: BinaryIO, chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple]:
    """Yield chunk rows from an uncompressed archive. An empty payload yields one empty chunk."""
    while (fields := _read_next_header(stream)) is not None:
        size = int(fields["content-length"])
        page_id = fields.get("warc-page-id", "")
        if fields.get("content-type", "").startswith("application/http"):
            size -= _read_header_lines(stream, min(size, _MAX_HEADER_BYTES))[1]
        metadata = (
            fields.get("warc-record-id"),
            fields.get("warc-type"),
            int(page_id) if re.fullmatch("-?[0-9]{1,19}", page_id) else None,
            fields.get("warc-target-uri"),
            fields.get("warc-refers-to"),
            fields.get("warc-payload-digest"),
        )
        hasher = hashlib.sha1()
        for chunk_no, start in enumerate(range(0, max(size, 1), chunk_bytes)):
            end = min(start + chunk_bytes, size)
            data = stream.read(end - start)
            if len(data) < end - start:
                raise CorruptArchiveError(
                    f"the archive ends within record {metadata[0]}"
                )
            hasher.update(data)
            yield *metadata, chunk_no, end, _base32(hasher.digest()), end == size, data


def _read_file(uri: str, chunk_bytes: int) -> Iterator[ColumnBatch]:
    fs, path = _resolve_filesystem(uri)
    rows, buffered_bytes = [], 0
    with io.BufferedReader(fs.open_input_stream(path), 1 << 20) as stream:
        try:
            for row in stream_chunks(stream, chunk_bytes):
                rows.append(row)
                buffered_bytes += len(row[-1]) + 512
                if buffered_bytes >= _BATCH_BYTES:
                    yield dict(zip(_CHUNK_COLUMNS, zip(*rows)))
                    rows, buffered_bytes = [], 0
        except (CorruptArchiveError, OSError) as error:
            error.add_note(f"in {uri}")
            raise
    if rows:
        yield dict(zip(_CHUNK_COLUMNS, zip(*rows)))


def read_archives(
    spark: SparkSession, input_dir: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read all ``.warc`` and ``.warc.gz`` files under ``input_dir`` into a DataFrame of chunks.

    Each row has the record's metadata, ``chunk_no``, ``data``, ``is_last``, and the payload's
    cumulative size (``bytes_so_far``) and base32 SHA-1 (``digest_so_far``). Payloads exclude HTTP
    headers. A truncated or malformed file fails the job with an error that names the file.
    """
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter="*.{warc,warc.gz}"
    )
    paths_df = reader.load(escape_glob(input_dir)).select("_metadata.file_path")

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        for batch in batches:
            for uri in batch["file_path"].to_pylist():
                yield from _read_file(uri, chunk_bytes)

    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in _CHUNK_COLUMNS.items()
    )
    return map_partitions(paths_df, read_partition, schema)


def build_record_index(chunks_df: DataFrame) -> DataFrame:
    """Return one row per record, with the size and digest of the payload stored in that record."""
    return chunks_df.where("is_last").select(
        *list(_CHUNK_COLUMNS)[:6],
        F.col("bytes_so_far").alias("payload_bytes"),
        F.col("digest_so_far").alias("payload_digest"),
    )


def resolve_revisits(index_df: DataFrame) -> DataFrame:
    """Enrich each revisit from `build_record_index` with its response's size, digest and page ID.

    These columns are null if the response is missing. ``intact`` indicates whether the SHA-1 of
    the payload that was read matches the record's declared digest.
    """
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    non_revisits_df = index_df.where(~is_revisit)
    payload_cols = ["payload_bytes", "payload_digest"]
    responses_df = aggregate_by_key(
        non_revisits_df.withColumn("refers_to", F.col("record_id")),
        ["refers_to"],
        F.min(
            F.struct(F.col("page_id").alias("original_page_id"), *payload_cols)
        ).alias("response"),
    ).select("refers_to", "response.*")
    revisits_df = (
        index_df.where(is_revisit)
        .drop(*payload_cols)
        .join(responses_df, "refers_to", "left")
    )
    records_df = non_revisits_df.unionByName(revisits_df, allowMissingColumns=True)
    actual_digest = F.concat(F.lit("sha1:"), "payload_digest")
    return records_df.withColumn("intact", F.col("declared_digest") == actual_digest)
