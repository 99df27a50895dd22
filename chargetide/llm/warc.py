"""Read and write Zstandard-compressed web archives (WARC 1.1), stored as ``*.warc.zst``.

An archive starts with a skippable frame containing its compression dictionary, followed by one
frame per record. Any record can therefore be decoded given only its offset and the dictionary.
"""

import base64
import hashlib
import math
import re
import struct
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import groupby
from typing import BinaryIO

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    md5,
    octet_length,
    sha2,
    to_json,
)

from chargetide.llm import zstd_frames
from chargetide.llm.batches import (
    MIB,
    Batches,
    iter_column_batches,
    iter_rows,
    map_batches,
    slice_by_bytes,
)
from chargetide.llm.tables import skew_aware_join, unnest_columns, nest_columns
from chargetide.llm.words import valid_text
from chargetide.llm.zstd_frames import (
    DICTIONARY_MAGIC,
    FRAME_MAGIC_BYTES,
    SKIPPABLE_MAGIC,
)
from chargetide.sources.storage import Folder, materialize, scratch

WARC_SUFFIX = ".warc.zst"
RESPONSE, REVISIT = "response", "revisit"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_MANDATORY_HEADERS = ("warc-type", "warc-record-id", "warc-date", "content-length")
_BLANK_LINE = b"\r\n\r\n"
_URI_ESCAPES = {code: f"%{code:02X}" for code in (*range(33), 127)}

_DICTIONARY_BYTES = 64 * 1024
# Spark's size limit for a single value.
_MAX_VALUE_BYTES = 2**31 - 1

_CHUNK_SCHEMA = pa.schema([("chunk", pa.binary())])
_RECORD_SCHEMA = pa.schema(
    [("archive", pa.string()), ("offset", pa.int64()), ("length", pa.int64())]
    + [("error", pa.string()), ("page_id", pa.int64())]
    + [
        (name, pa.string())
        for name in (
            "record_type",
            "record_id",
            "url",
            "date",
            "refers_to_id",
            "payload_digest",
        )
    ]
    + [("payload", pa.binary())]
)


class InvalidArchiveError(ValueError):
    """Raised when a frame or record is malformed."""


def write_archives(
    pages_df: DataFrame,
    folder: Folder,
    name: str = "archives",
    min_revisit_bytes: int = 0,
    target_archive_bytes: int = 64 * MIB,
    captured_at: datetime | None = None,
) -> str:
    """Write pages (``page_id``, ``url``, ``html``) as WARC files to a new subdirectory of ``folder`` and return its path.

    The payload is the full HTML in UTF-8. Payloads of at least ``min_revisit_bytes`` are deduplicated: the page
    with the smallest id is written as a response, and the others as revisits of it. Each archive holds up to roughly
    ``target_archive_bytes`` of payload. Spark commits the files, so task retries leave no duplicate output.

    Null HTML is treated as empty. A null URL becomes ``about:blank``, and spaces and control characters in a URL are
    percent-encoded. A null id is omitted from the record and sorts last; ties on id are broken by URL.
    Duplicate rows produce a single record. Other columns are ignored, and empty input produces no records.
    """
    spark = pages_df.sparkSession
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = valid_text("html").cast("binary")
    payloads_df = pages_df.select(
        col("page_id").cast("long"), valid_text("url"), payload.alias("payload")
    )
    payloads_df = payloads_df.withColumn("content", sha2("payload", 256))
    payloads_df = payloads_df.withColumn(
        "key", md5(to_json(F.struct("page_id", "url", "content")))
    )

    with scratch(spark) as materialize_temp:
        metadata_df = materialize_temp(
            payloads_df.select(
                "page_id",
                "url",
                "key",
                "content",
                octet_length("payload").alias("bytes"),
            )
        )
        (total_bytes,) = metadata_df.agg(F.sum("bytes")).first()
        eligible_df = metadata_df.filter(col("bytes") >= min_revisit_bytes)
        canonical_page = F.min(
            F.struct(isnull("page_id").alias("lacks_id"), "page_id", "url", "key")
        ).alias("first")
        duplicate_groups_df = materialize_temp(
            eligible_df.groupBy("content")
            .agg(canonical_page, count("*").alias("weight"))
            .filter("weight > 1")
        )
        duplicates_df = skew_aware_join(
            eligible_df, duplicate_groups_df, ["content"]
        ).filter(col("key") != col("first.key"))
        revisits_df = duplicates_df.select(
            "key",
            col("first.key").alias("first_key"),
            col("first.url").alias("first_url"),
        )

        # Co-partition both sides by record key to avoid skew from large duplicate groups and shuffle the payloads only once.
        num_archives = max(
            math.ceil((total_bytes or 0) / target_archive_bytes),
            spark.sparkContext.defaultParallelism,
        )
        revisits_df = revisits_df.repartition(num_archives, "key").distinct()
        records_df = (
            payloads_df.drop("content")
            .repartition(num_archives, "key")
            .join(revisits_df, "key", "left")
        )
        chunks_df = map_batches(
            records_df.sortWithinPartitions("key"),
            partial(_encode_archive, date=date),
            _CHUNK_SCHEMA,
        )
        writer = chunks_df.select(col("chunk").cast("string")).write.options(
            maxRecordsPerFile=0
        )
        writer.text(folder.path(name), compression="none", lineSep="\n")
    folder.change_suffix(name, ".txt", WARC_SUFFIX)
    return folder.path(name)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read the archives under ``path`` into one row per record, with its ``archive`` and frame ``offset`` and ``length``.

    The record columns are ``record_type``, ``record_id``, ``page_id``, ``url``, ``date``, ``refers_to_id``,
    ``payload_digest`` (base32 SHA-1) and ``payload`` (the block without its HTTP headers; null for revisits).
    Archives of any size are read in splits of ``spark.sql.files.maxPartitionBytes``; the split size does not affect the result.
    A record can be up to 2 GiB, Spark's limit for a single value, so every page that was written can be read back.

    The version line, mandatory headers, lengths, digests and frame checksums are all validated. A corrupt
    record produces a row with ``error`` set and null record columns, and reading continues. If the framing
    itself is corrupt, that row covers the rest of the archive. An empty file produces no records.
    """

    def decode_partition(batches: Batches) -> Iterator[list]:
        frames_by_range = groupby(iter_rows(batches), lambda frame: frame[:2])
        records = (
            (key[0], *record)
            for key, frames in frames_by_range
            for record in _decode_records(frame[2:] for frame in frames)
        )
        return iter_column_batches(records, lambda record: len(record[-1] or b""))

    return map_batches(
        zstd_frames.read_frames(spark, path, f"*{WARC_SUFFIX}"),
        decode_partition,
        _RECORD_SCHEMA,
    )


def resolve_revisits(records_df: DataFrame) -> DataFrame:
    """Replace ``payload`` with ``payload_bytes`` and add the ``refers_to`` page id of each revisit.

    A revisit takes both values from the response it references, in any archive; they are null if that response is missing.
    All rows are preserved, including duplicates. If several responses share a record id, the minimum values are used. Other
    columns are preserved, except that existing columns with the two output names are replaced. Empty input gives an empty result.
    """
    helper_columns = {
        "own_bytes": octet_length("payload").cast("long"),
        "refers_to_id": col("refers_to_id"),
    }
    metadata_df = materialize(
        nest_columns(records_df, **helper_columns).withColumn(
            "row", col("row").dropFields("payload")
        )
    )
    is_revisit = isnotnull("refers_to_id")
    revisit_counts_df = (
        metadata_df.filter(is_revisit)
        .groupBy("refers_to_id")
        .agg(count("*").alias("weight"))
    )
    responses_by_id = metadata_df.filter(col("row.record_type") == RESPONSE).groupBy(
        col("row.record_id").alias("refers_to_id")
    )
    originals_df = responses_by_id.agg(
        F.min("row.page_id").alias("page"), F.min("own_bytes").alias("original_bytes")
    )
    originals_df = materialize(revisit_counts_df.join(originals_df, "refers_to_id"))
    resolved_df = skew_aware_join(
        metadata_df.filter(is_revisit), originals_df, ["refers_to_id"], "left"
    )
    combined_df = metadata_df.filter(~is_revisit).unionByName(
        resolved_df, allowMissingColumns=True
    )
    return unnest_columns(
        combined_df,
        refers_to=col("page"),
        payload_bytes=coalesce("own_bytes", "original_bytes"),
    )


def read_records(archive: BinaryIO) -> Iterator[tuple]:
    """Yield the offset, length, error and fields of each record in an open archive."""
    return _decode_records(
        zstd_frames.split_frames(iter(partial(archive.read, MIB), b""))
    )


def _decode_records(frames: Iterable[tuple]) -> Iterator[tuple]:
    decompressor = zstandard.ZstdDecompressor()
    null_fields = [None] * (len(_RECORD_SCHEMA) - 4)
    for offset, length, kind, content in frames:
        if kind == zstd_frames.DICTIONARY:
            decompressor = _create_decompressor(content[8:])
        elif kind == zstd_frames.COMPRESSED:
            try:
                yield offset, length, None, *_parse_record(
                    _decompress_frame(content, decompressor)
                )
            except (InvalidArchiveError, zstandard.ZstdError) as error:
                yield offset, length, str(error), *null_fields
        elif kind != zstd_frames.SKIPPED:
            yield offset, None, f"unreadable from here on: {kind}", *null_fields


def _encode_archive(batches: Batches, date: str) -> Iterator[list]:
    """Encode a partition as one archive, in chunks. The compression dictionary is trained on the first chunk."""
    compressor, last_key = None, None
    for pages in (
        batch[row_slice].to_pylist()
        for batch in batches
        for row_slice in slice_by_bytes(batch["payload"])
    ):
        previous_keys = [last_key, *(page["key"] for page in pages)]
        records = [
            _serialize_record(page, date)
            for page, previous_key in zip(pages, previous_keys)
            if page["key"] != previous_key
        ]
        frames, last_key = [], previous_keys[-1]
        if compressor is None:
            dictionary = _train_dictionary(records)
            compressor = zstandard.ZstdCompressor(
                dict_data=dictionary, write_checksum=True
            )
            if dictionary is not None:
                frames.append(
                    struct.pack("<II", DICTIONARY_MAGIC, len(dictionary))
                    + dictionary.as_bytes()
                )
        frames += map(compressor.compress, records)
        # Spark's text writer appends a line feed to each row, so add a header that wraps it in a one-byte skippable frame.
        yield [[b"".join(frames) + struct.pack("<II", SKIPPABLE_MAGIC, 1)]]


def _train_dictionary(records: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    """Train a compression dictionary, or return None if there are too few records (the format makes it optional)."""
    dictionary_size = min(_DICTIONARY_BYTES, max(sum(map(len, records)) // 16, 1024))
    try:
        return zstandard.train_dictionary(
            dictionary_size, records, k=256, d=8, f=16, split_point=1.0
        )
    except zstandard.ZstdError:
        return None


def _serialize_record(page: dict, date: str) -> bytes:
    payload = page["payload"]
    is_revisit = page["first_key"] is not None
    http_headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}"
    block = http_headers.encode() + _BLANK_LINE + (b"" if is_revisit else payload)
    headers = {
        "WARC-Type": REVISIT if is_revisit else RESPONSE,
        "WARC-Record-ID": _format_record_id(page["key"]),
        "WARC-Date": date,
        "WARC-Target-URI": _escape_uri(page["url"]),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha1:{_sha1_base32(payload)}",
        "WARC-Block-Digest": f"sha1:{_sha1_base32(block)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if is_revisit:
        headers["WARC-Profile"] = _REVISIT_PROFILE
        headers["WARC-Refers-To"] = _format_record_id(page["first_key"])
        headers["WARC-Refers-To-Target-URI"] = _escape_uri(page["first_url"])
        headers["WARC-Refers-To-Date"] = date
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in headers.items() if value is not None),
    ]
    return _BLANK_LINE.join(["\r\n".join(lines).encode(), block, b""])


def _format_record_id(key: str) -> str:
    return f"<urn:uuid:{uuid.UUID(key, version=3)}>"


def _escape_uri(url: str) -> str:
    return url.translate(_URI_ESCAPES) or "about:blank"


def _sha1_base32(content: bytes) -> str:
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def _create_decompressor(dictionary: bytes) -> zstandard.ZstdDecompressor:
    """Create a decompressor from a possibly compressed dictionary. If it is corrupt, each record that needs it reports an error."""
    default_decompressor = zstandard.ZstdDecompressor()
    try:
        content = (
            _decompress_frame(dictionary, default_decompressor)
            if dictionary.startswith(FRAME_MAGIC_BYTES)
            else dictionary
        )
        return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(content))
    except (InvalidArchiveError, zstandard.ZstdError):
        return default_decompressor


def _decompress_frame(frame: bytes, decompressor: zstandard.ZstdDecompressor) -> bytes:
    """Decompress a frame as a stream, so memory use depends on the actual content rather than the declared size."""
    chunks, total_bytes = [], 0
    for chunk in decompressor.read_to_iter(frame):
        if (total_bytes := total_bytes + len(chunk)) > _MAX_VALUE_BYTES:
            raise InvalidArchiveError("the record is larger than any value in Spark")
        chunks.append(chunk)
    return b"".join(chunks)


def _parse_record(record: bytes) -> tuple:
    header_bytes, _, body = record.partition(_BLANK_LINE)
    version, *lines = header_bytes.decode(errors="replace").split("\r\n")
    if version not in ("WARC/1.0", "WARC/1.1"):
        raise InvalidArchiveError("no WARC version line")
    headers = _parse_headers(lines)
    if missing := [name for name in _MANDATORY_HEADERS if not headers.get(name)]:
        raise InvalidArchiveError(f"no {missing[0]} header")
    block = body.removesuffix(_BLANK_LINE)
    if len(block) == len(body) or headers["content-length"].lstrip("0") != str(
        len(block)
    ).lstrip("0"):
        raise InvalidArchiveError(
            "the frame does not hold exactly one record of its content-length"
        )
    _check_digest(headers, "warc-block-digest", block)

    is_http = headers.get("content-type", "").startswith("application/http")
    if headers["warc-type"] == REVISIT:
        payload = None
        digest = headers.get("warc-payload-digest", "").rpartition(":")[2] or None
    else:
        payload = block.partition(_BLANK_LINE)[2] if is_http else block
        _check_digest(headers, "warc-payload-digest", payload)
        digest = _sha1_base32(payload)
    page_id = headers.get("warc-page-id", "")
    is_int64 = (
        re.fullmatch(r"-?[0-9]{1,19}", page_id) and -(2**63) <= int(page_id) < 2**63
    )
    header_values = (
        headers.get(f"warc-{name}")
        for name in ("type", "record-id", "target-uri", "date", "refers-to")
    )
    return int(page_id) if is_int64 else None, *header_values, digest, payload


def _parse_headers(lines: Iterable[str]) -> dict[str, str]:
    """Parse headers into a dict keyed by lowercase name. A line starting with whitespace continues the previous header."""
    headers, name = {}, None
    for line in lines:
        if name and line.startswith((" ", "\t")):
            headers[name] += " " + line.strip(" \t")
            continue
        name, colon, value = line.partition(":")
        if not colon:
            raise InvalidArchiveError("a header line has no colon")
        headers[name := name.lower()] = value.strip(" \t")
    return headers


def _check_digest(headers: dict[str, str], header_name: str, content: bytes) -> None:
    """Verify content against a base32 or hex digest. Missing digests, unknown algorithms and truncated records are skipped."""
    algorithm, _, expected_digest = headers.get(header_name, "").lower().partition(":")
    if (
        algorithm in ("md5", "sha1", "sha256", "sha512")
        and "warc-truncated" not in headers
    ):
        digest = hashlib.new(algorithm, content).digest()
        if expected_digest.rstrip("=") not in (
            base64.b32encode(digest).decode().lower().rstrip("="),
            digest.hex(),
        ):
            raise InvalidArchiveError(f"the {header_name} does not match")
