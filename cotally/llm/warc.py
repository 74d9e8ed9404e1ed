"""Web archives (WARC 1.1) represented as a table of record chunks.

The table has one row per ``record_id`` and ``chunk_no``. Spark splits payloads into chunks before writing, and
:mod:`.warc_files` streams them to and from files with a running digest, so neither the writer nor the reader
buffers an entire record in memory.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    length,
    lit,
    lower,
    md5,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    struct,
    to_json,
    unix_micros,
    when,
)

from cotally.llm.exact_dedup import mark_duplicates
from cotally.llm.warc_files import CHUNK_BYTES, write_chunks

MIN_REVISIT_BYTES = 1_000

# Standard WARC profile URI for revisit records with an identical payload.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)


def archive_pages(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    fetched_at: str | None = None,
) -> int:
    """Write the output of :func:`build_page_chunks` as WARC files in a new directory and return the record count."""
    return write_chunks(
        build_page_chunks(pages, min_revisit_bytes, fetched_at), output_dir
    )


def build_page_chunks(
    pages: DataFrame,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    fetched_at: str | None = None,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Convert each ``(page_id, url, html)`` row into a chunked WARC record.

    Returns ``(record_id, warc_head, http_head, chunk_no, is_last, data)``.

    The payload is the UTF-8 encoded HTML, or empty if null. Payloads of at least ``min_revisit_bytes`` are
    deduplicated: the page with the largest ``page_id`` becomes the response record, with ties broken by URL and
    timestamp. The rest become revisit records that reference it and store no payload. Only potential duplicates
    are shuffled.

    A null or empty URL is written as ``about:blank``, and whitespace in URLs is percent-encoded. A null page ID is
    omitted from the header. The date is read from the column named by ``fetched_at`` and defaults to the Unix epoch.
    Rows that match on all these fields produce identical records. Other columns are ignored, and empty input
    produces no chunks.
    """
    uri = coalesce(nullif(col("url"), lit("")), lit("about:blank"))
    for character in " \t\r\n":
        uri = replace(uri, lit(character), lit(f"%{ord(character):02X}"))
    micros = (
        coalesce(unix_micros(col(fetched_at).cast("timestamp")), lit(0))
        if fetched_at
        else lit(0)
    )
    capture = struct("page_id", uri.alias("uri"), micros.cast("bigint").alias("micros"))
    payload = coalesce(col("html").cast("binary"), lit(b""))
    flagged_pages = mark_duplicates(
        pages.select(capture.alias("capture"), payload.alias("payload")),
        "payload",
        "capture",
    )

    records = flagged_pages.selectExpr(
        "capture",
        "payload",
        "sha1(payload) AS digest",
        f"if(NOT kept AND length(payload) >= {min_revisit_bytes}, keep_id, NULL) AS original",
    )
    http_fields = {
        "Content-Type": lit("text/html; charset=utf-8"),
        "Content-Length": length("payload"),
    }
    records = records.withColumns(
        {
            "record_id": _build_record_id("capture"),
            "http_head": _build_header("HTTP/1.1 200 OK", http_fields),
            "payload": expr("if(original IS NULL, payload, X'')"),
        }
    )
    last_chunk_expr = f"int(greatest(length(payload) - 1, 0) DIV {chunk_bytes})"
    data_expr = f"substr(payload, n * {chunk_bytes} + 1, {chunk_bytes})"
    chunk_expr = (
        f"struct(n AS chunk_no, n = {last_chunk_expr} AS is_last, {data_expr} AS data)"
    )
    return records.withColumn("warc_head", _build_warc_header()).selectExpr(
        "record_id",
        "warc_head",
        "http_head",
        f"inline(transform(sequence(0, {last_chunk_expr}), n -> {chunk_expr}))",
    )


def build_record_index(chunks: DataFrame) -> DataFrame:
    """Build an index from each record's last chunk, plus one row per corrupt file, without a shuffle.

    Returns ``(archive, record_id, record_type, url, page_id, refers_to, payload_bytes, payload_digest, error)``. The
    length and SHA-1 are computed from the bytes read. Revisit records have no payload, so their header values are used.
    """
    record_type = extract_header_field("warc_head", "WARC-Type")
    declared_digest = extract_header_field("warc_head", "WARC-Payload-Digest")
    is_revisit = record_type == "revisit"
    declared_bytes = extract_header_field("http_head", "Content-Length").try_cast(
        "bigint"
    )
    declared_hex = nullif(
        lower(regexp_extract(declared_digest, r"(?i)\Asha1:(\p{XDigit}{40})\z", 1)),
        lit(""),
    )
    digest_error = when(
        ~is_revisit & (declared_hex != col("sha1_so_far")),
        "the payload does not match its digest",
    )
    return chunks.filter("is_last OR error IS NOT NULL").select(
        "archive",
        "record_id",
        record_type.alias("record_type"),
        extract_header_field("warc_head", "WARC-Target-URI").alias("url"),
        extract_header_field("warc_head", "Page-ID")
        .try_cast("bigint")
        .alias("page_id"),
        extract_header_field("warc_head", "Refers-To-Page-ID")
        .try_cast("bigint")
        .alias("refers_to"),
        when(is_revisit, declared_bytes)
        .otherwise(col("bytes_so_far"))
        .alias("payload_bytes"),
        when(is_revisit, declared_hex)
        .otherwise(col("sha1_so_far"))
        .alias("payload_digest"),
        coalesce("error", digest_error).alias("error"),
    )


def extract_header_field(header_column: str, field_name: str) -> Column:
    """Return the first value of a field in the ``warc_head`` or ``http_head`` column, or null if missing."""
    value = regexp_extract(
        col(header_column).cast("string"),
        rf"(?i)\n\Q{field_name}\E:[ \t]*([^\r\n]*)",
        1,
    )
    return nullif(value, lit(""))


def _build_warc_header() -> Column:
    is_revisit = col("original").isNotNull()
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": col("record_id"),
        "WARC-Date": _format_warc_date("capture"),
        "WARC-Target-URI": col("capture.uri"),
        "WARC-Payload-Digest": concat(lit("sha1:"), "digest"),
        "WARC-Profile": when(is_revisit, _IDENTICAL_PAYLOAD_PROFILE),
        "WARC-Refers-To": when(is_revisit, _build_record_id("original")),
        "WARC-Refers-To-Target-URI": col("original.uri"),
        "WARC-Refers-To-Date": _format_warc_date("original"),
        "Page-ID": col("capture.page_id"),
        "Refers-To-Page-ID": col("original.page_id"),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": length("http_head").cast("bigint") + length("payload"),
    }
    return _build_header("WARC/1.1", fields)


def _build_header(start_line: str, fields: dict[str, Column]) -> Column:
    """Serialize the start line, non-null fields and terminating blank line as bytes."""
    lines = (
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    )
    return concat_ws("\r\n", lit(start_line), *lines, lit("\r\n")).cast("binary")


def _build_record_id(capture_column: str) -> Column:
    """Build a name-based UUID, so revisits can derive their response's ID and IDs are stable across retries."""
    md5_hex = md5(concat(to_json(capture_column), "digest"))
    return regexp_replace(
        md5_hex, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _format_warc_date(capture_column: str) -> Column:
    utc_timestamp = expr(
        f"TIMESTAMP_NTZ '1970-01-01' + INTERVAL 1 MICROSECOND * {capture_column}.micros"
    )
    return concat(replace(utc_timestamp.cast("string"), lit(" "), lit("T")), lit("Z"))
