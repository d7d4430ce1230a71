"""Read web archives (WARC, ISO 28500) into a DataFrame of records and extract fields from them."""

import gzip
import io
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macroloom.functions import let
from macroloom.llm.files import resolve_filesystem
from macroloom.llm.tasks import BATCH_BYTES, Columns, map_batches, shuffle_partitions

RECORD_SCHEMA = "warc_headers string, http_headers string, payload binary"
FILE_RECORD_SCHEMA = f"path string, {RECORD_SCHEMA}, problem string"
CONTENT_LENGTH = re.compile(rb"(?im)^content-length:[ \t]*(\d+)")
HTTP_CONTENT_TYPE = re.compile(rb"(?im)^content-type:[ \t]*application/http")

# Capture groups: (1) scheme and authority, (2) path, (3) query.
URL_PARTS = r"^<?([A-Za-z][A-Za-z0-9+.-]*://[^/?#>]+)([^?#>]*)\??([^#>]*)"

# Hex codes of the RFC 3986 unreserved characters, which need no percent-encoding: letters, digits and "-._~".
UNRESERVED = "2[DE]|3[0-9]|[46][1-9A-F]|[57][0-9A]|5F|7E"

# Errors raised by corrupt files. File system errors are excluded so that Spark retries the task.
CORRUPT_FILE_ERRORS = (ValueError, EOFError, gzip.BadGzipFile, zlib.error)
MAX_HEADER_BYTES = 1 << 20


def read_warc(files: DataFrame) -> DataFrame:
    """Read plain or gzipped WARC `files` from `list_files` into `warc_headers`, `http_headers` and `payload` columns.

    `http_headers` starts with the status line, and is null for a record without an HTTP message. Files are streamed,
    so a task holds only one batch of complete records in memory.

    A corrupt or truncated file yields the records before the error, followed by one row with only `path` and `problem`
    set; see `damaged_files`. Duplicate files are read once. Null paths, other columns and empty files are ignored.
    """
    # Path rows are tiny, so Spark would put them all in one task without an explicit partition count.
    paths = (
        files.select("path")
        .dropna()
        .distinct()
        .repartition(shuffle_partitions(files.sparkSession))
    )
    return map_batches(paths, _read_files, FILE_RECORD_SCHEMA)


def damaged_files(records: DataFrame) -> DataFrame:
    """Return (path, problem) for each file that `read_warc` could not read completely."""
    return records.filter(F.isnotnull("problem")).select("path", "problem")


def header(headers_col: str, name: str) -> Column:
    """Extract the first value of the header `name` (case-insensitive), or null if it is missing."""
    return F.nullif(
        F.regexp_extract(headers_col, rf"(?idm)^{name}:[ \t]*(.*[^ \t\r\n])", 1),
        F.lit(""),
    )


def http_status(headers_col: str = "http_headers") -> Column:
    """Extract the status code from the HTTP status line, or null if it is missing."""
    return F.regexp_extract(headers_col, r"^HTTP/\S+ +(\d{3})\b", 1).try_cast("int")


def canonicalize_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if the value is not a URL.

    Lower-cases the scheme and host, sorts query parameters, decodes unreserved characters and upper-cases the remaining
    percent-escapes. Removes the default port, dot segments and the fragment.
    """
    origin, path, query = (
        _normalize_percent_encoding(F.regexp_extract(url, URL_PARTS, group))
        for group in (1, 2, 3)
    )
    origin = F.regexp_replace(
        F.lower(origin), r"^(http://.*):80$|^(https://.*):443$", "$1$2"
    )
    query = F.array_join(F.sort_array(F.array_remove(F.split(query, "&"), "")), "&")
    resource = F.concat_ws(
        "?", let(path, _remove_dot_segments), F.nullif(query, F.lit(""))
    )
    return F.concat(F.nullif(origin, F.lit("")), resource)


def _normalize_percent_encoding(component: Column) -> Column:
    def normalize_escape(chunk: Column) -> Column:
        code = F.upper(F.substring(chunk, 2, 2))
        escape = F.when(code.rlike(UNRESERVED), F.unhex(code).cast("string")).otherwise(
            F.concat(F.lit("%"), code)
        )
        return F.when(
            chunk.rlike(r"^%\p{XDigit}{2}"), F.concat(escape, F.substr(chunk, F.lit(4)))
        ).otherwise(chunk)

    return F.array_join(F.transform(F.split(component, "(?=%)"), normalize_escape), "")


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(0)))
        return (
            F.when(segment == "..", parent)
            .when(segment == ".", acc)
            .otherwise(F.array_append(acc, segment))
        )

    relative_path = F.substr(path, F.lit(2))
    segments = F.split(F.regexp_replace(relative_path, r"(^|/)\.\.?\z", "$0/"), "/")
    resolved_path = F.array_join(
        F.aggregate(segments, F.array().cast("array<string>"), apply_segment), "/"
    )
    return F.concat(
        F.lit("/"), F.when(path.contains("/."), resolved_path).otherwise(relative_path)
    )


def _read_files(batch: pa.RecordBatch) -> Iterator[Columns]:
    column_names = [field.split()[0] for field in FILE_RECORD_SCHEMA.split(",")]
    rows, n_bytes = [], 0
    for path in batch["path"].to_pylist():
        for row in _read_file_rows(path):
            rows.append(row)
            n_bytes += sum(len(value or "") for value in row)
            if n_bytes >= BATCH_BYTES:
                yield dict(zip(column_names, zip(*rows)))
                rows, n_bytes = [], 0
    if rows:
        yield dict(zip(column_names, zip(*rows)))


def _read_file_rows(path: str) -> Iterator[tuple]:
    file_system, fs_path = resolve_filesystem(path)
    with io.BufferedReader(
        file_system.open_input_stream(fs_path, compression=None)
    ) as stream:
        try:
            for record in _parse_records(
                gzip.open(stream) if fs_path.endswith(".gz") else stream
            ):
                yield path, *record, None
        except CORRUPT_FILE_ERRORS as error:
            yield path, None, None, None, str(error)


def _parse_records(
    stream: io.BufferedIOBase,
) -> Iterator[tuple[str, str | None, bytes]]:
    while stream.peek(1):
        if not (headers := _read_header_block(stream)):
            continue
        length_match = (
            CONTENT_LENGTH.search(headers) if headers.startswith(b"WARC/") else None
        )
        if not length_match:
            raise ValueError(f"no record header: {headers[:200]!r}")
        content = _read_content(stream, int(length_match[1]))
        http_headers = (
            _read_header_block(content).decode("latin-1")
            if HTTP_CONTENT_TYPE.search(headers)
            else None
        )
        yield headers.decode(errors="replace"), http_headers, content.read()


def _read_content(stream: io.BufferedIOBase, length: int) -> io.BytesIO:
    """Read `length` bytes in chunks, since a corrupt length could trigger an arbitrarily large allocation."""
    chunks = []
    while length and (chunk := stream.read(min(length, BATCH_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    if length:
        raise EOFError(f"the last record lacks {length} bytes")
    return io.BytesIO(b"".join(chunks))


def _read_header_block(stream: io.BufferedIOBase) -> bytes:
    """Read up to the next blank line, stopping after `MAX_HEADER_BYTES` if none is found."""
    lines, remaining_bytes = [], MAX_HEADER_BYTES
    while line := stream.readline(remaining_bytes).rstrip(b"\r\n"):
        lines.append(line)
        remaining_bytes -= len(line)
    return b"\r\n".join(lines)
