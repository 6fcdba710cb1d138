"""Read WARC web archives (ISO 28500) into one row per record."""

import gzip
import io
import itertools
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

RECORDS_PER_BATCH = 64

_URL = r"^(?i:https?)://(?:[^/?#@]*@)?([^/?#]*)([^?#]*)\??([^#]*)"
_TRACKING_PARAMETER = r"(?<![^&])(?:utm_\w+|fbclid|gclid)=[^&]*"
_ESCAPE = r"%\p{XDigit}{2}"
# Percent-encoded unreserved characters (letters, digits and "-._~"), which are equivalent to their decoded form.
_UNRESERVED_ESCAPE = r"(?i:%(?:2[de]|3\d|[46][1-9a-f]|[57][\da]|5f|7e))"


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files into one binary ``record`` per row.

    Each task holds one file in memory at a time, in its stored form. A file that is truncated or contains
    anything other than records fails the job with an error naming the file.
    """

    def split_records(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_path, content in zip(batch["path"].to_pylist(), batch["content"]):
                records = _split_file(file_path, content.as_buffer())
                while chunk := list(itertools.islice(records, RECORDS_PER_BATCH)):
                    yield pa.record_batch({"record": chunk})

    return (
        spark.read.load(path, "binaryFile")
        .select("path", "content")
        .mapInArrow(split_records, "record binary")
    )


def parse_records(raw_records: DataFrame) -> DataFrame:
    """Parse the fields needed to resolve revisits from each raw ``record``. Missing or malformed fields are null.

    Returns ``record_id``, ``warc_type``, ``target_uri``, ``warc_date``, ``profile``, ``refers_to``,
    ``payload_digest`` and ``truncated`` from the WARC header, and the HTTP ``status``, ``headers`` (the field
    lines as one string) and ``payload``. Both CRLF and bare LF line endings are accepted.
    """
    warc = raw_records.select("record", _extract_headers("record").alias("head"))
    warc = warc.select(
        _unfold_headers("head").alias("warc"), _extract_body("record").alias("block")
    )
    http = warc.withColumn("head", _extract_headers("block"))
    # Explode a single-element array so the optimizer cannot inline the header parsing into every downstream filter.
    header_cols = F.inline(
        F.array(F.struct("warc", _unfold_headers("head").alias("http")))
    )
    http = http.withColumn("payload", _extract_body("block")).select(
        header_cols, "payload"
    )
    http_fields = F.regexp_replace(
        F.regexp_extract("http", r"(?s)^HTTP/[^\n]*\n(.*[^\r\n])", 1), r"\r?\n", "\r\n"
    )
    return http.select(
        header_field("warc", "WARC-Record-ID").alias("record_id"),
        F.lower(header_field("warc", "WARC-Type")).alias("warc_type"),
        F.btrim(header_field("warc", "WARC-Target-URI"), F.lit("<>")).alias(
            "target_uri"
        ),
        header_field("warc", "WARC-Date").try_cast("timestamp").alias("warc_date"),
        header_field("warc", "WARC-Profile").alias("profile"),
        header_field("warc", "WARC-Refers-To").alias("refers_to"),
        header_field("warc", "WARC-Payload-Digest").alias("payload_digest"),
        header_field("warc", "WARC-Truncated").alias("truncated"),
        F.regexp_extract("http", r"^HTTP/[\d.]+ (\d{3})", 1)
        .try_cast("int")
        .alias("status"),
        F.nullif(http_fields, F.lit("")).alias("headers"),
        "payload",
    )


def header_field(headers: Column | str, name: str) -> Column:
    """Return the value of the first header matching ``name`` case-insensitively, or null."""
    value = F.regexp_extract(
        F.concat(F.lit("\n"), headers), rf"\n(?i:{name}):([^\r\n]*)", 1
    )
    return F.nullif(F.btrim(value, F.lit(" \t")), F.lit(""))


def canonical_url(url: Column | str) -> Column:
    """Canonicalize an HTTP(S) URL so that variants of the same page compare equal. Any other text returns null.

    Strips the scheme, user info, ``www.``, default port, fragment and tracking parameters, lowercases the host,
    and sorts the remaining parameters. Percent-encoding and dot segments are normalized as in RFC 3986, section
    6.2.2, and an empty path becomes a slash.
    """
    host, path, query = (
        F.regexp_extract(F.trim(url), _URL, group) for group in (1, 2, 3)
    )
    host = F.nullif(
        F.regexp_replace(F.lower(host), r"^www\.|\.?(?::(?:80|443)?)?$", ""), F.lit("")
    )
    parameters = F.array_remove(
        F.split(
            F.regexp_replace(_normalize_escapes(query), _TRACKING_PARAMETER, ""), "&"
        ),
        "",
    )
    sorted_query = F.nullif(F.array_join(F.sort_array(parameters), "&"), F.lit(""))
    return F.concat(
        host,
        F.concat_ws("?", _remove_dot_segments(_normalize_escapes(path)), sorted_query),
    )


def _normalize_escapes(text: Column) -> Column:
    """Decode percent-encoded unreserved characters and uppercase the remaining escapes."""

    def normalize_part(part: Column) -> Column:
        hex_code = F.substring(part, 2, 2)
        suffix = F.substr(part, F.lit(4))
        return (
            F.when(
                part.rlike(f"^{_UNRESERVED_ESCAPE}"),
                F.concat(F.unhex(hex_code).cast("string"), suffix),
            )
            .when(
                part.rlike(f"^{_ESCAPE}"),
                F.concat(F.lit("%"), F.upper(hex_code), suffix),
            )
            .otherwise(part)
        )

    return F.array_join(
        F.transform(F.split(text, f"(?={_ESCAPE})"), normalize_part), ""
    )


def _remove_dot_segments(path: Column) -> Column:
    def resolve_segment(acc: Column, segment: Column) -> Column:
        return (
            F.when(segment == "..", F.regexp_replace(acc, "/[^/]*$", ""))
            .when(segment == ".", acc)
            .otherwise(F.concat(acc, F.lit("/"), segment))
        )

    terminated_path = F.regexp_replace(path, r"/\.\.?$", "$0/")
    return F.aggregate(
        F.split(F.substr(terminated_path, F.lit(2)), "/"), F.lit(""), resolve_segment
    )


def _split_file(file_path: str, content: pa.Buffer) -> Iterator[bytes]:
    stream = io.BufferedReader(pa.BufferReader(content))
    if stream.peek(2).startswith(b"\x1f\x8b"):
        stream = gzip.GzipFile(fileobj=stream)
    try:
        for first_line in filter(bytes.strip, stream):
            header = b"".join(
                [first_line, *itertools.takewhile(bytes.strip, stream), b"\r\n"]
            )
            length_match = re.search(rb"(?im)^content-length:\s*(\d+)", header)
            block = stream.read(int(length_match[1])) if length_match else b""
            if (
                not header.startswith(b"WARC/")
                or not length_match
                or len(block) < int(length_match[1])
            ):
                raise ValueError(f"{file_path} holds a broken record")
            yield header + block
    except (EOFError, gzip.BadGzipFile) as error:
        raise ValueError(f"{file_path} holds a broken record") from error


def _extract_headers(message_col: str) -> Column:
    """Return the lines before the first blank line. With either line ending, the body starts two bytes later."""
    before_crlf = F.substring_index(F.col(message_col).cast("string"), "\n\r\n", 1)
    return F.substring_index(F.concat(before_crlf, F.lit("\n")), "\n\n", 1)


def _extract_body(message_col: str) -> Column:
    return F.substr(message_col, F.octet_length("head") + 3)


def _unfold_headers(header_col: str) -> Column:
    return F.regexp_replace(F.make_valid_utf8(header_col), r"\r?\n[ \t]+", " ")
