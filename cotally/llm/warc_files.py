"""Streaming I/O between WARC files and a table of record chunks; see :mod:`.warc`.

Tasks open files directly through PyArrow because Spark's built-in sources load an entire file or row at a time.
The files must therefore be accessible to both Spark and PyArrow: on HDFS, an object store or a shared mount.
"""

import gzip
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator
from itertools import chain, count
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cotally.llm.batches import Batches, map_batches
from cotally.sources.filesystem import FileSystem

CHUNK_BYTES = 2**20

CHUNK_SCHEMA = (
    "archive string, record_id string, chunk_no int, is_last boolean, warc_head binary, http_head binary, "
    "data binary, bytes_so_far bigint, sha1_so_far string, error string"
)

_RECORD_END = b"\r\n\r\n"
_MAX_HEADER_BYTES = 2**24
_BATCH_BYTES = 2**22
_ROW_OVERHEAD = 512

_CONTENT_LENGTH = re.compile(rb"\ncontent-length:[ \t]*(\d+)", re.IGNORECASE)
_RECORD_ID = re.compile(rb"\nwarc-record-id:[ \t]*([!-~]+)", re.IGNORECASE)
_HTTP_CONTENT_TYPE = re.compile(
    rb"\ncontent-type:[ \t]*application/http", re.IGNORECASE
)


def write_chunks(chunks: DataFrame, output_dir: str, compression_level: int = 3) -> int:
    """Write each partition of a chunk table as a ``.warc.gz`` file in a new directory and return the record count.

    A record's chunks must be contiguous and ordered, as in the output of :func:`read_chunks`, even after filtering.
    Each record is compressed incrementally as one gzip member. Files are written to a temporary path and renamed on
    completion, so a retried task overwrites its own output. A ``_SUCCESS`` marker is written last.
    """
    output_fs = FileSystem(chunks.sparkSession, output_dir)
    if output_fs.exists(output_dir):
        raise FileExistsError(f"{output_dir} exists; name a new folder")
    output_uri = output_fs.qualified(output_dir)

    def write_partition(batches: Batches) -> Batches:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        if (first_row := next(rows, None)) is None:
            return
        arrow_fs, path = _resolve_filesystem(output_uri)
        arrow_fs.create_dir(path)
        temp_path = f"{path}/.draft-{uuid.uuid4().hex}"
        with arrow_fs.open_output_stream(
            temp_path, compression=None, buffer_size=CHUNK_BYTES
        ) as out:
            n_records = _write_records(chain([first_row], rows), out, compression_level)
        arrow_fs.move(
            temp_path, f"{path}/part-{TaskContext.get().partitionId():06d}.warc.gz"
        )
        yield pa.record_batch({"n_records": [n_records]})

    projected = chunks.select(
        "record_id", "chunk_no", "is_last", "warc_head", "http_head", "data"
    )
    n_records = (
        map_batches(projected, write_partition, "n_records bigint")
        .selectExpr("coalesce(sum(n_records), 0)")
        .first()[0]
    )
    output_fs.write_text(f"{output_dir}/_SUCCESS", "")
    return n_records


def read_chunks(
    spark: SparkSession, path: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read the ``.warc`` and ``.warc.gz`` files at ``path`` into ``CHUNK_SCHEMA``, one row per payload chunk.

    Every record has at least one chunk. Each chunk repeats the record's WARC and HTTP headers verbatim and includes
    the running payload length and SHA-1, so the last chunk has the values for the full payload. A task buffers only
    a few chunks, regardless of record or file size. A corrupt file ends with a row that has only ``archive`` and
    ``error`` set.
    """
    if chunk_bytes < 1:
        raise ValueError("chunk_bytes must be positive")
    schema = to_arrow_schema(StructType.fromDDL(CHUNK_SCHEMA))

    def read_partition(batches: Batches) -> Batches:
        rows, n_bytes = [], 0
        for archive in (
            archive for batch in batches for archive in batch["path"].to_pylist()
        ):
            for row in _iter_archive_chunks(archive, chunk_bytes):
                rows.append(row)
                n_bytes += _ROW_OVERHEAD + sum(
                    len(row.get(name, b""))
                    for name in ("warc_head", "http_head", "data")
                )
                if n_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, n_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    archive_files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(path)
    )
    return archive_files.select("path").mapInArrow(read_partition, CHUNK_SCHEMA)


def _write_records(
    chunks: Iterator[tuple], out: pa.NativeFile, compression_level: int
) -> int:
    n_records, expected_chunk = 0, None
    for record_id, chunk_no, is_last, warc_header, http_header, data in chunks:
        if (record_id, chunk_no) != (expected_chunk or (record_id, 0)):
            raise ValueError(f"chunk {chunk_no} of record {record_id} is out of order")
        if chunk_no == 0:
            compressor = zlib.compressobj(compression_level, wbits=zlib.MAX_WBITS + 16)
            out.write(compressor.compress(warc_header + http_header))
        out.write(compressor.compress(data))
        if is_last:
            out.write(compressor.compress(_RECORD_END) + compressor.flush())
        n_records = n_records + is_last
        expected_chunk = None if is_last else (record_id, chunk_no + 1)
    if expected_chunk:
        raise ValueError(f"the last chunk of record {expected_chunk[0]} is missing")
    return n_records


def _iter_archive_chunks(archive: str, chunk_bytes: int) -> Iterator[dict]:
    arrow_fs, path = _resolve_filesystem(archive)
    with arrow_fs.open_input_stream(path, compression=None) as raw_stream:
        stream = io.BufferedReader(raw_stream, CHUNK_BYTES)
        if archive.endswith(".gz"):
            stream = gzip.GzipFile(fileobj=stream, mode="rb")
        try:
            while version_line := stream.readline(_MAX_HEADER_BYTES):
                if version_line.startswith(b"WARC/"):
                    yield from _iter_record_chunks(
                        archive,
                        version_line + _read_header(stream, _MAX_HEADER_BYTES),
                        stream,
                        chunk_bytes,
                    )
                elif version_line.strip():
                    raise ValueError("a record does not start with its version")
        except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as exc:
            yield {"archive": archive, "error": str(exc)}


def _iter_record_chunks(
    archive: str, warc_header: bytes, stream: io.BufferedIOBase, chunk_bytes: int
) -> Iterator[dict]:
    length_match = _CONTENT_LENGTH.search(warc_header)
    id_match = _RECORD_ID.search(warc_header)
    if not (length_match and id_match):
        raise ValueError("a record has no length or no id")
    http_header = (
        _read_header(stream, min(int(length_match[1]), _MAX_HEADER_BYTES))
        if _HTTP_CONTENT_TYPE.search(warc_header)
        else b""
    )
    record = {
        "archive": archive,
        "record_id": id_match[1].decode(),
        "warc_head": warc_header,
        "http_head": http_header,
    }
    payload_bytes = int(length_match[1]) - len(http_header)
    bytes_read = 0
    digest = hashlib.sha1()
    for chunk_no in count():
        read_size = min(chunk_bytes, payload_bytes - bytes_read)
        if len(data := stream.read(read_size)) < read_size:
            raise ValueError(f"record {record['record_id']} is cut off")
        digest.update(data)
        bytes_read += read_size
        progress = {
            "is_last": bytes_read == payload_bytes,
            "bytes_so_far": bytes_read,
            "sha1_so_far": digest.hexdigest(),
        }
        yield {**record, "chunk_no": chunk_no, "data": data, **progress}
        if bytes_read == payload_bytes:
            return


def _read_header(stream: io.BufferedIOBase, max_bytes: int) -> bytes:
    """Read up to and including the first blank line, limited to ``max_bytes``."""
    header = bytearray()
    while line := stream.readline(max_bytes - len(header)):
        header += line
        if line in (b"\r\n", b"\n"):
            break
    return bytes(header)


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to a PyArrow filesystem and path."""
    scheme, _, rest = uri.partition(":")
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )
