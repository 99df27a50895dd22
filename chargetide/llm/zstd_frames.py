"""Index the frames of Zstandard files (RFC 8878) by byte range, so that a large file can be read in parallel.

Spark splits a file on the four-byte frame magic number, and each task scans the frames in its range from
there. The magic number can also occur inside a frame. In that case the previous range ends in a truncated
frame, so the two ranges are merged and rescanned. Offsets are computed as cumulative sums of the range sizes.
All I/O goes through Spark's own file system and configuration.
"""

import struct
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    lag,
    lead,
    lit,
    replace,
    url_decode,
    when,
)

from chargetide.frames import deal_out, cumulative_window
from chargetide.functions.numeric import zero_if_null
from chargetide.llm.batches import (
    MIB,
    Batches,
    iter_column_batches,
    iter_rows,
    map_batches,
)
from chargetide.sources.storage import materialize

# Magic numbers for a Zstandard frame, the first of the 16 skippable frame types, and the dictionary frame.
FRAME_MAGIC, SKIPPABLE_MAGIC, DICTIONARY_MAGIC = 0xFD2FB528, 0x184D2A50, 0x184D2A5D
FRAME_MAGIC_BYTES = struct.pack("<I", FRAME_MAGIC)

# Possible values of a file segment's ``kind``.
COMPRESSED, DICTIONARY, SKIPPED = "compressed", "dictionary", "skipped"
CUT_OFF, NO_FRAME = "a frame is cut off", "no frame begins here"

# By default, Spark decompresses a *.zst file whole, in a single task. Hadoop's codec lookup reverses the file name and
# checks only the reversed extension that sorts just below it. Registering one there that no *.warc.zst matches keeps
# the bytes raw and splittable. The shaded config key is for the Hadoop client bundled with Spark.
_PASSTHROUGH_CODEC_OPTIONS = {
    "io.compression.codecs": "org.apache.hadoop.io.compress.PassthroughCodec",
    "io.compress.passthrough.extension": ".0.zst",
    "org.apache.hadoop.shaded.io.compress.passthrough.extension": ".0.zst",
    "lineSep": FRAME_MAGIC_BYTES.decode("latin-1"),
    "encoding": "ISO-8859-1",
}

_RANGE_KEYS = ["archive", "range"]
_PARTS_SCHEMA = pa.schema(
    [("archive", pa.string()), ("size", pa.int64()), ("range", pa.int64())]
    + [
        ("at", pa.int64()),
        ("length", pa.int64()),
        ("kind", pa.string()),
        ("content", pa.binary()),
    ]
)


def read_frames(spark: SparkSession, path: str, glob_pattern: str) -> DataFrame:
    """Read matching files under ``path`` into one row per frame: ``archive``, ``offset``, ``length``, ``kind`` and ``content``.

    The frames of each ``range`` are in a single partition, sorted by offset and preceded by the dictionary that applies to them.
    If a file's framing is truncated or corrupt, one row of kind ``CUT_OFF`` or ``NO_FRAME`` covers the rest of the file.
    """
    raw_df = spark.read.options(**_PASSTHROUGH_CODEC_OPTIONS).text(
        path, pathGlobFilter=glob_pattern, recursiveFileLookup=True
    )
    archive_path = url_decode(replace("_metadata.file_path", lit("+"), lit("%2B")))
    chunks_df = raw_df.select(
        archive_path,
        "_metadata.file_size",
        "_metadata.file_block_start",
        col("value").cast("binary"),
    )
    segments_df = materialize(
        map_batches(
            chunks_df.toDF("archive", "size", "range", "content"),
            _split_on_frame_magic,
            _PARTS_SCHEMA,
        )
    )
    while not (
        ranges_to_merge_df := (
            ranges_df := materialize(_compute_range_carryover(segments_df))
        )
        .filter("has_seam")
        .select(*_RANGE_KEYS, "head")
    ).isEmpty():
        merged_df = deal_out(
            segments_df.join(ranges_to_merge_df, _RANGE_KEYS), ["archive", "head"]
        ).sortWithinPartitions(*_RANGE_KEYS, "at")
        rescanned_df = map_batches(
            merged_df.select("archive", "size", "head", "content"),
            _split_ranges,
            _PARTS_SCHEMA,
        )
        segments_df = segments_df.join(
            ranges_to_merge_df, _RANGE_KEYS, "left_anti"
        ).unionByName(materialize(rescanned_df))

    readable_ranges_df = ranges_df.filter("NOT follows_junk")
    offset = (col("start") + col("at")).alias("offset")
    frames_df = segments_df.filter(col("kind") != SKIPPED).join(
        readable_ranges_df.select(*_RANGE_KEYS, "start"), _RANGE_KEYS
    )
    frames_df = frames_df.select(*_RANGE_KEYS, offset, "length", "kind", "content")
    dictionary_offsets_df = readable_ranges_df.select(
        *_RANGE_KEYS, col("dictionary").alias("offset")
    )
    dictionaries_df = (
        frames_df.filter(col("kind") == DICTIONARY)
        .drop("range")
        .join(dictionary_offsets_df, ["archive", "offset"])
    )
    # The text reader drops a delimiter at the very end of a file, but there it is a frame truncated after four bytes.
    truncated_df = readable_ranges_df.filter("is_short").select(
        *_RANGE_KEYS, col("end").alias("offset"), lit(CUT_OFF).alias("kind")
    )
    combined_df = frames_df.unionByName(dictionaries_df).unionByName(
        truncated_df, allowMissingColumns=True
    )
    num_partitions = 2 * max(ranges_df.count(), 1)
    return combined_df.repartition(num_partitions, *_RANGE_KEYS).sortWithinPartitions(
        *_RANGE_KEYS, "offset"
    )


def split_frames(chunks: Iterable[bytes]) -> Iterator[tuple[int, int, str, bytes]]:
    """Split an entire byte stream into segments, yielding the offset, length, kind and content of each.

    Frame boundaries are found from block headers without decompressing, so corrupt content affects only its own frame.
    """
    chunks, buffer, offset, length, is_corrupt = iter(chunks), bytearray(), 0, 0, False

    def fill_buffer(num_bytes: int) -> bool:
        while len(buffer) < num_bytes and (chunk := next(chunks, None)) is not None:
            buffer.extend(chunk)
        return len(buffer) >= num_bytes

    def read_bytes(num_bytes: int) -> bytes:
        nonlocal length
        length += num_bytes
        if not fill_buffer(length):
            raise EOFError
        return bytes(buffer[length - num_bytes : length])

    while fill_buffer(1):
        length = MIB if is_corrupt else 0
        try:
            kind = SKIPPED if is_corrupt else _scan_frame(read_bytes)
        except EOFError:
            kind = CUT_OFF
        segment = bytes(buffer[:length])
        del buffer[:length]
        yield offset, len(segment), kind, segment
        offset, is_corrupt = offset + len(segment), is_corrupt or kind == NO_FRAME


def _scan_frame(read_bytes: Callable[[int], bytes]) -> str:
    magic = int.from_bytes(read_bytes(4), "little")
    if magic & ~0xF == SKIPPABLE_MAGIC:
        read_bytes(int.from_bytes(read_bytes(4), "little"))
        return DICTIONARY if magic == DICTIONARY_MAGIC else SKIPPED
    if magic != FRAME_MAGIC:
        return NO_FRAME
    descriptor, is_last_block = read_bytes(1), False
    read_bytes(zstandard.frame_header_size(FRAME_MAGIC_BYTES + descriptor) - 5)
    while not is_last_block:
        block_header = int.from_bytes(read_bytes(3), "little")
        is_last_block = block_header & 1
        is_rle_block = block_header >> 1 & 3 == 1
        read_bytes(1 if is_rle_block else block_header >> 3)
    has_checksum = descriptor[0] & 0b100
    read_bytes(4 if has_checksum else 0)
    return COMPRESSED


def _split_on_frame_magic(batches: Batches) -> Iterator[list]:
    return _split_ranges(batches, FRAME_MAGIC_BYTES)


def _split_ranges(batches: Batches, delimiter: bytes = b"") -> Iterator[list]:
    """Split each range into segments, restoring the stripped delimiter before every row except the first in a file."""

    def split_range(key: tuple, rows: Iterator[tuple]) -> Iterator[tuple]:
        chunks = (
            delimiter + row[-1] if row_idx or key[-1] else row[-1]
            for row_idx, row in enumerate(rows)
        )
        return ((*key, *segment) for segment in split_frames(chunks))

    rows_by_range = groupby(iter_rows(batches), lambda row: row[:-1])
    return iter_column_batches(
        (segment for group in rows_by_range for segment in split_range(*group)),
        lambda segment: len(segment[-1]),
    )


def _compute_range_carryover(segments_df: DataFrame) -> DataFrame:
    """Compute the state each range carries over from earlier ranges. Each file is windowed in one task, with one row per range."""
    kind = col("kind")
    range_stats_df = segments_df.groupBy(*_RANGE_KEYS, "size").agg(
        F.sum("length").alias("length"),
        bool_or(kind == CUT_OFF).alias("is_open"),
        bool_or(kind == NO_FRAME).alias("has_junk"),
        F.max(when(kind == DICTIONARY, col("at"))).alias("dictionary"),
    )
    archive_window = Window.partitionBy("archive").orderBy("range")
    preceding_window = archive_window.rowsBetween(Window.unboundedPreceding, -1)
    is_continuation = lag("is_open", default=False).over(archive_window)
    is_last_range = lead("range").over(archive_window).isNull()
    end_offset = col("start") + col("length")
    return range_stats_df.withColumn(
        "start", zero_if_null(F.sum("length").over(preceding_window))
    ).withColumns(
        {
            "end": end_offset,
            "head": F.max(when(~is_continuation, col("range"))).over(
                cumulative_window(["archive"], "range")
            ),
            "has_seam": is_continuation | (col("is_open") & ~is_last_range),
            "follows_junk": count_if("has_junk").over(preceding_window) > 0,
            "is_short": is_last_range
            & (end_offset < col("size"))
            & ~col("is_open")
            & ~col("has_junk"),
            "dictionary": F.max(col("start") + col("dictionary")).over(
                preceding_window
            ),
        }
    )
