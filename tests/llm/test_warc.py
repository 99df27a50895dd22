"""Tests for Zstandard-compressed WARC archives. Test records and their corruptions are synthetic."""

import base64
import hashlib
import io
import random
import struct
from pathlib import Path

import pytest
import zstandard
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit, spark_partition_id

from chargetide.llm import jobs, warc
from chargetide.sources.storage import Folder
from tests.support import assert_tables_equal, sample, table, values

PAGES_SCHEMA = "page_id long, url string, html string"
RECORD = (
    b"WARC/1.0\r\nWARC-Type: resource\r\nwarc-record-id:\r\n <urn:uuid:1>\r\nWARC-Date: 2025-01-01T00:00:00Z\r\n"
    b"WARC-Block-Digest: sha256:"
    + hashlib.sha256(b"hello").hexdigest().encode()
    + b"\r\n"
    b"Content-Length: 5\r\n\r\nhello\r\n\r\n"
)


def digest(html: str) -> str:
    return base64.b32encode(hashlib.sha1(html.encode()).digest()).decode()


def compress_zstd_frame(record: bytes, **options) -> bytes:
    return zstandard.ZstdCompressor(write_checksum=True, **options).compress(record)


def read(archive: bytes) -> list:
    """Return each record's error message, or its payload if it has no error."""
    return [
        record[2] or record[-1] for record in warc.read_records(io.BytesIO(archive))
    ]


def test_sample_pages_round_trip_with_one_frame_per_record(
    spark, medium_dir, tmp_path, range_bytes
):
    pages = {page["page_id"]: page for page in sample(medium_dir, "pages").to_pylist()}
    archived_df = jobs.archived_pages(spark, medium_dir, str(tmp_path))
    assert values(
        archived_df, "page_id", "payload_bytes", "payload_digest", "error", by="page_id"
    ) == [
        (page_id, len(page["html"].encode()), digest(page["html"]), None)
        for page_id, page in sorted(pages.items())
    ]
    records_df = warc.read_archives(spark, str(tmp_path))
    for record in records_df.collect():
        page, archive = (
            pages[record.page_id],
            Path(record.archive.removeprefix("file:")).read_bytes(),
        )
        magic, dict_size = struct.unpack_from("<II", archive)
        decompressor = zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(archive[8 : 8 + dict_size])
        )
        frame = archive[record.offset :][: record.length]
        assert magic == 0x184D2A5D and zstandard.get_frame_parameters(frame).dict_id
        assert decompressor.decompress(frame, allow_extra_data=False).endswith(
            page["html"].encode() + b"\r\n\r\n"
        )
        assert (record.url, record.payload.decode()) == (page["url"], page["html"])
    range_bytes(20_000)
    assert_tables_equal(warc.read_archives(spark, str(tmp_path)), records_df)


@pytest.mark.parametrize(
    "least_bytes, empty_copy", [(0, ("revisit", 4)), (1, ("response", None))]
)
def test_handles_revisits_and_edge_case_pages(spark, tmp_path, least_bytes, empty_copy):
    warc_like_html = "é\r\n\r\nWARC/1.1\r\n"
    long_page = "x" * 5_000_000
    rows = [
        (3, "http://a/", warc_like_html),
        (-1, None, warc_like_html),
        (None, "http://b/", warc_like_html),
        (3, "http://a/", warc_like_html),
    ]
    rows += [
        (4, "http://c/ \r\nWARC-Type: x", None),
        (5, "http://d/", ""),
        (6, "http://e/", long_page),
    ]
    pages_df = table(spark, PAGES_SCHEMA, rows).withColumns(
        {"payload": lit(1), "key": lit(2)}
    )
    path = warc.write_archives(
        pages_df, Folder(spark, str(tmp_path / "a b")), min_revisit_bytes=least_bytes
    )
    conflicting_columns = {
        name: lit(name) for name in ("refers_to", "weight", "own_bytes", "row")
    }
    records_df = warc.resolve_revisits(
        warc.read_archives(spark, path).withColumns(conflicting_columns)
    )
    assert records_df.select("weight", "own_bytes", "row").distinct().collect() == [
        ("weight", "own_bytes", "row")
    ]
    assert values(
        records_df,
        "page_id",
        "url",
        "payload_bytes",
        "record_type",
        "refers_to",
        by="page_id",
    ) == [
        (None, "http://b/", 16, "revisit", -1),
        (-1, "about:blank", 16, "response", None),
        (3, "http://a/", 16, "revisit", -1),
        (4, "http://c/%20%0D%0AWARC-Type:%20x", 0, "response", None),
        (5, "http://d/", 0, *empty_copy),
        (6, "http://e/", 5_000_000, "response", None),
    ]
    assert values(records_df, "payload_digest", by="page_id") == list(
        map(digest, [*[warc_like_html] * 3, "", "", long_page])
    )


def test_duplicate_payloads_of_at_least_min_size_refer_to_first_page(spark, tmp_path):
    rng = random.Random(0)
    pages = {
        n: "".join(rng.choices("aé", k=rng.randint(0, 5)))
        for n in rng.sample(range(-200, 200), 300)
    }
    pages_df = table(
        spark,
        PAGES_SCHEMA,
        [(page_id, f"http://{-page_id}/", html) for page_id, html in pages.items()],
    )
    records_df = warc.read_archives(
        spark,
        warc.write_archives(pages_df, Folder(spark, tmp_path), min_revisit_bytes=4),
    )
    expected = []
    for page_id, html in sorted(pages.items()):
        first_id = min(other_id for other_id in pages if pages[other_id] == html)
        size = len(html.encode())
        expected.append(
            (
                page_id,
                size,
                digest(html),
                first_id if size >= 4 and first_id != page_id else None,
            )
        )
    resolved_df = warc.resolve_revisits(records_df)
    assert (
        values(
            resolved_df,
            "page_id",
            "payload_bytes",
            "payload_digest",
            "refers_to",
            by="page_id",
        )
        == expected
    )


def test_archive_on_hadoop_filesystem_is_split_across_tasks(
    spark, tmp_path, range_bytes
):
    def make_record(payload: bytes) -> bytes:
        header = RECORD.partition(b"WARC-Block-Digest")[0]
        return header + b"Content-Length: %d\r\n\r\n%s\r\n\r\n" % (
            len(payload),
            payload,
        )

    # Embed complete frames in incompressible payloads so that many byte ranges start at a false frame boundary.
    rng, archive = random.Random(0), b""
    for dictionary in (RECORD, RECORD[::-1] + RECORD.lower()):
        archive += struct.pack("<II", 0x184D2A5D, len(dictionary)) + dictionary
        for num_inner_frames in [0, 0, 1, 0, 9] * 4:
            payload = b"".join(
                compress_zstd_frame(make_record(rng.randbytes(500)))
                for _ in range(num_inner_frames)
            ) or rng.randbytes(300)
            archive += compress_zstd_frame(
                make_record(payload),
                dict_data=zstandard.ZstdCompressionDict(dictionary),
                level=-99,
            )
    suffixes = {
        "whole": b"",
        "stub": compress_zstd_frame(b"")[:4],
        "junk": b"junk" + archive,
    }
    for name, suffix in suffixes.items():
        (tmp_path / f"{name}.warc.zst").write_bytes(archive + suffix)
    assert archive.count(compress_zstd_frame(b"")[:4]) > 60

    spark.sparkContext._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.far.link./away", tmp_path.as_uri()
    )
    range_bytes(3_001)
    records = (
        warc.read_archives(spark, "viewfs://far/away")
        .withColumn("task", spark_partition_id())
        .collect()
    )
    for name, suffix in suffixes.items():
        archive_rows = sorted(
            row[1:] for row in records if row.archive.endswith(f"/{name}.warc.zst")
        )
        assert [row[:-1] for row in archive_rows] == list(
            warc.read_records(io.BytesIO(archive + suffix))
        )
        assert [row[2] is None for row in archive_rows] == [True] * 40 + [False] * bool(
            suffix
        )
        assert len({row[-1] for row in archive_rows}) > 4


def test_very_large_record_is_not_truncated():
    size = 2**28 + 1
    header = (
        RECORD.partition(b"WARC-Block-Digest")[0] + b"Content-Length: %d\r\n\r\n" % size
    )
    assert list(
        map(
            len, read(compress_zstd_frame(b"".join([header, bytes(size), b"\r\n\r\n"])))
        )
    ) == [size]


def test_empty_input_returns_no_rows(spark, tmp_path):
    table(spark, PAGES_SCHEMA, []).write.parquet(str(tmp_path / "pages.parquet"))
    assert jobs.archived_pages(spark, str(tmp_path)).isEmpty()


def test_supports_compressed_dictionary_and_unknown_skippable_frames():
    compressed_dict = compress_zstd_frame(RECORD * 2)
    dict_frame = struct.pack("<II", 0x184D2A5D, len(compressed_dict)) + compressed_dict
    record = compress_zstd_frame(
        RECORD, dict_data=zstandard.ZstdCompressionDict(RECORD * 2)
    )
    assert read(
        dict_frame + record + struct.pack("<II", 0x184D2A53, 2) + b"??" + record
    ) == [b"hello", b"hello"]
    assert read(record) != [b"hello"] and read(b"") == []


@pytest.mark.parametrize(
    "damaged, complaint",
    [
        (compress_zstd_frame(RECORD.replace(b"WARC/1.0", b"HTTP/1.0")), "version"),
        (compress_zstd_frame(RECORD.replace(b"WARC-Date", b"Date")), "warc-date"),
        (compress_zstd_frame(RECORD.replace(b"WARC-Type:", b"WARC-Type")), "colon"),
        (
            compress_zstd_frame(RECORD.replace(b"Length: 5", b"Length: 4")),
            "content-length",
        ),
        (compress_zstd_frame(RECORD[:-2]), "content-length"),
        (compress_zstd_frame(RECORD * 2), "exactly one record"),
        (compress_zstd_frame(RECORD.replace(b"hello", b"jello")), "digest"),
        (compress_zstd_frame(RECORD)[:-4] + b"\0\0\0\0", "checksum"),
    ],
)
def test_corrupt_record_is_reported_and_reading_continues(damaged, complaint):
    error, next_payload = read(damaged + compress_zstd_frame(RECORD))
    assert complaint in error and next_payload == b"hello"


@given(st.integers(1, len(compress_zstd_frame(RECORD)) - 1), st.binary(max_size=3))
def test_truncated_archive_keeps_earlier_records(truncate_at, trailing_bytes):
    first, *rest = read(
        compress_zstd_frame(RECORD)
        + compress_zstd_frame(RECORD)[:truncate_at]
        + trailing_bytes
    )
    assert first == b"hello" and rest
