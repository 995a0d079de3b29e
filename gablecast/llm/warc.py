"""Read and write WARC 1.1 archives, deduplicating payloads with revisit records.

Each record is a separate gzip member, which allows random access by offset. Tasks stream files
through ``pyarrow.fs``, so the directory must be on a shared filesystem that it supports.
"""

import re
import zlib
from base64 import b32decode, b32encode
from collections.abc import Iterable, Iterator
from datetime import datetime, timedelta
from hashlib import sha1
from itertools import chain
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid4, uuid5

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gablecast.llm.frames import SkewedLookup, text_or_empty
from gablecast.sources import files
from gablecast.workspace import materialize, spread

# Smaller payloads are not deduplicated, since a revisit record would save almost no space.
MIN_REVISIT_BYTES = 1000
# Roll over to a new archive once the current one reaches this size.
ARCHIVE_BYTES = 2**30
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
UNKNOWN_URL = "about:blank"

_GZIP_WBITS = 31
_READ_BYTES = 2**14
_URL_PUNCTUATION = "%:/?#[]@!$&'()*+,;="
_HEADER = re.compile(r"^([^:\r\n]+):[ \t]*([^\r\n]*)", re.MULTILINE)


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: Column,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write one record per row to a new directory; return each archive's ``path`` and ``records``.

    The payload is ``html`` in UTF-8, or empty if null. Among duplicate payloads of at least
    ``MIN_REVISIT_BYTES``, the row with the largest ``page_id`` is written as a response and the
    rest as revisits. Rows tied for the largest id are all responses, and null ids sort lowest. Null
    or empty URLs become ``UNKNOWN_URL``, invalid URL characters are percent-encoded, and null
    timestamps default to the Unix epoch. Other columns are ignored. Empty input writes no archives.
    """
    if files.glob_paths(pages.sparkSession, f"{output_dir}/*.warc.gz"):
        raise FileExistsError(f"{output_dir} already holds archives")
    output_dir = files.as_uri(pages.sparkSession, output_dir)
    captures_df = spread(
        pages.select(
            F.col("page_id").cast("long"),
            "url",
            F.zeroifnull(F.unix_seconds(captured_at)).alias("seconds"),
            text_or_empty("html").cast("binary").alias("payload"),
        )
    ).withColumn("digest", F.unhex(F.sha1("payload")))
    is_large = F.length("payload") >= MIN_REVISIT_BYTES
    original = F.col("original")
    duplicates_df = materialize(
        captures_df.filter(is_large)
        .groupBy(F.col("digest").alias("key"))
        .agg(
            F.max(F.struct("page_id", "url", "seconds")).alias("original"),
            F.count("*").alias("count"),
        )
        .filter("count > 1"),
        "revisited",
    )
    entry_bytes = F.zeroifnull(F.octet_length(original["url"])) + 100
    originals = SkewedLookup(
        duplicates_df.drop("count"), "key", entry_bytes, counts=duplicates_df
    )
    keyed_df = captures_df.withColumn("key", F.when(is_large, F.col("digest")))
    refers_to = F.when(~F.col("page_id").eqNullSafe(original["page_id"]), original)
    records = (
        originals.join(keyed_df, F.col("page_id"))
        .drop("key")
        .withColumn("original", refers_to)
    )

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = (
            batch.slice(i, 256) for batch in batches for i in range(0, len(batch), 256)
        )
        rows = chain.from_iterable(chunk.to_pylist() for chunk in slices)
        for file_index, first_row in enumerate(rows):
            path = f"{output_dir}/part-{TaskContext.get().partitionId():05}-{file_index:03}.warc.gz"
            record_count = _write_archive(path, chain([first_row], rows), archive_bytes)
            yield pa.record_batch({"path": [path], "records": [record_count]})

    return materialize(
        records.mapInArrow(write_partition, "path string, records long"), "archives"
    )


def list_archives(spark: SparkSession, directory: str) -> DataFrame:
    """Return the ``path`` of every completed archive in a directory."""
    return spark.read.load(directory, "binaryFile", pathGlobFilter="*.warc.gz").select(
        "path"
    )


def read_archive(path: str, offset: int = 0) -> Iterator[dict]:
    """Yield an archive's response and revisit records, starting at ``offset``.

    For responses, size and digest are computed from the ``payload``. Revisits have no payload and
    report the size and digest of the original. Raises ``ValueError`` if the archive is corrupt.
    """
    fs, fs_path = FileSystem.from_uri(path)
    with fs.open_input_file(fs_path) as file:
        file.seek(offset)
        try:
            for length, record in _iter_gzip_members(
                pa.input_stream(file, None, 2**20)
            ):
                if capture := _parse_record(record):
                    yield capture | {"path": path, "offset": offset, "length": length}
                offset += length
        except (ValueError, KeyError, zlib.error) as error:
            raise ValueError(f"{path} is damaged at byte {offset}: {error}") from error


def payload_at(path: Column, offset: Column) -> Column:
    """Fetch the payload at ``path`` and ``offset``; return null for revisits or null inputs."""

    @F.arrow_udf("binary")
    def fetch(paths: pa.Array, offsets: pa.Array) -> pa.Array:
        locations = zip(paths.to_pylist(), offsets.to_pylist())
        payloads = [
            None if None in loc else next(read_archive(*loc))["payload"]
            for loc in locations
        ]
        return pa.array(payloads, pa.binary())

    return fetch(path, offset)


def _write_archive(path: str, rows: Iterator[dict], archive_bytes: int) -> int:
    """Write one archive to a temporary file, then rename it, so task retries are idempotent."""
    fs, fs_path = FileSystem.from_uri(path)
    fs.create_dir(fs_path.rpartition("/")[0])
    temp_path = f"{fs_path}.{uuid4().hex}.open"
    with fs.open_output_stream(temp_path, None, 2**20) as file:
        for record_count, row in enumerate(rows, 1):
            record = _format_record(
                uuid5(NAMESPACE_URL, f"{path}#{record_count}").urn, **row
            )
            file.write(zlib.compress(record, level=1, wbits=_GZIP_WBITS))
            if file.tell() >= archive_bytes:
                break
    fs.move(temp_path, fs_path)
    return record_count


def _identity_headers(
    prefix: str, page_id: int | None, url: str | None, seconds: int
) -> dict:
    return {
        f"{prefix}-Target-URI": quote(url or UNKNOWN_URL, _URL_PUNCTUATION),
        f"{prefix}-Date": f"{(datetime(1970, 1, 1) + timedelta(seconds=seconds)).isoformat()}Z",
        f"{prefix}-Page-ID": page_id,
    }


def _format_record(
    record_id: str, payload: bytes, digest: bytes, original: dict | None, **page
) -> bytes:
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        b"Content-Length: %d\r\n\r\n%b" % (len(payload), b"" if original else payload)
    )
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": f"<{record_id}>",
        **_identity_headers("WARC", **page),
        "WARC-Payload-Digest": f"sha1:{b32encode(digest).decode()}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        headers |= {
            "WARC-Profile": REVISIT_PROFILE,
            **_identity_headers("WARC-Refers-To", **original),
        }
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (lines.encode(), block)


def _iter_gzip_members(stream: pa.NativeFile) -> Iterator[tuple[int, bytes]]:
    """Yield the compressed length and decompressed content of each gzip member."""
    buffer = b""
    while buffer := buffer or stream.read(_READ_BYTES):
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        length = len(buffer)
        chunks = [decompressor.decompress(buffer)]
        while not decompressor.eof:
            if not (compressed := stream.read(_READ_BYTES)):
                raise ValueError("the file ends inside a record")
            chunks.append(decompressor.decompress(compressed))
            length += len(compressed)
        buffer = decompressor.unused_data
        yield length - len(buffer), b"".join(chunks)


def _split_message(message: bytes) -> tuple[dict[str, str], bytes]:
    raw_headers, _, body = message.partition(b"\r\n\r\n")
    fields = _HEADER.findall(raw_headers.decode(errors="replace"))
    return {name.lower(): value for name, value in fields}, body


def _parse_record(record: bytes) -> dict | None:
    def get_int_header(fields: dict[str, str], name: str) -> int | None:
        return int(fields[name]) if name in fields else None

    headers, block = _split_message(record)
    if len(block) != int(headers["content-length"]) + 4:
        raise ValueError("a gzip member does not hold exactly one record")
    if headers["warc-type"] not in ("response", "revisit"):
        return None
    http_headers, payload = _split_message(block[:-4])
    algorithm, _, encoded_digest = headers.get("warc-payload-digest", "").partition(":")
    expected_digest = b32decode(encoded_digest).hex() if algorithm == "sha1" else None
    is_response = headers["warc-type"] == "response"
    actual_digest = sha1(payload).hexdigest() if is_response else expected_digest
    if expected_digest not in (None, actual_digest):
        raise ValueError("a payload does not match its digest")
    return {
        "page_id": get_int_header(headers, "warc-page-id"),
        "url": headers["warc-target-uri"],
        "date": headers["warc-date"],
        "record_type": headers["warc-type"],
        "refers_to": get_int_header(headers, "warc-refers-to-page-id"),
        "payload_bytes": (
            len(payload)
            if is_response
            else get_int_header(http_headers, "content-length")
        ),
        "payload_digest": actual_digest,
        "payload": payload if is_response else None,
    }
