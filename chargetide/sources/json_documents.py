"""Read records from JSON documents of any size, in parallel by byte range.

A task that starts in the middle of a document knows neither whether it is inside a string nor its
nesting depth. Parsing therefore takes three steps:

1. Split the ranges into *chunks*. For each, compute the quote count and the depth change for both cases:
   starting outside a string and starting inside one. Prefix sums then give each chunk's actual start state.
2. Split the document at each chunk's first comma between records. Pad each *fragment* into a standalone
   document and parse it strictly. The document is valid if all fragments are and adjacent paddings match.
3. Use prefix sums of the fragments' member and record counts to select the target array and number its records.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_size,
    bit_xor,
    bool_and,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    create_map,
    explode,
    expr,
    get,
    isnotnull,
    isnull,
    left,
    length,
    lit,
    map_values,
    max_by,
    min_by,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    regexp_replace,
    replace,
    row_number,
    size,
    split,
    struct,
    substr,
    transform,
    translate,
    when,
    xxhash64,
)

from chargetide.columns import Keys
from chargetide.frames import evaluated_once, get_shuffle_partitions
from chargetide.functions import strict_json as json
from chargetide.functions.arrays import let
from chargetide.functions.numeric import zero_if_null
from chargetide.operators.skew import (
    count_rows_and_find_skew,
    find_skewed_groups,
    with_running_total,
)
from chargetide.sources.storage import Folder, materialize, scratch

# A chunk holds about 8 KB of typical session data, and Spark reads a whole row group of chunks at once.
_COMMAS_PER_CHUNK = 256
_CHUNKS_PER_ROW_GROUP = 64
_CHUNKS_PER_PARTITION = 8_192

_FILE_KEY = ["file_path"]
_CHUNK_KEY = ["file_path", "range_start", "part"]
_FRAGMENT_KEY = ["file_path", "fragment"]
_CHUNKS_SCHEMA = "file_path string, file_size bigint, range_start bigint, part bigint, text binary, commas bigint"

_NON_STRUCTURAL_PATTERN = r'\\[^,]?|[^",\[\]{}\\]++'
_LEADING_KEY_PATTERN = r'\A\s*+"(?s:[^"\\]++|\\.)*+"\s*+:'

# Maps the brackets open at a comma to a JSON prefix that ends in such a comma and a suffix that can follow it.
_FRAGMENT_PADDING = {
    "{": ('{"":0,', '"":0}'),
    "{[": ('{"":[0,', "0]}"),
    "{{": ('{"":{"":0,', '"":0}}'),
}


def read_chunks(
    spark: SparkSession,
    locations: list[str],
    name_pattern: str = "*",
    above_bytes: int = 0,
) -> DataFrame:
    """Materialize the files that match ``name_pattern`` and exceed ``above_bytes`` as comma-terminated chunks.

    Spark can split text on any delimiter, and using the comma makes the document's formatting irrelevant.
    Each task concatenates the segments it read, so building the chunks needs no sort or shuffle.
    """

    def concat_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths, texts = batch["file_path"], batch["text"]
            is_chunk_start = np.arange(len(batch)) % _COMMAS_PER_CHUNK == 0
            is_chunk_start[1:] |= np.array(
                pc.not_equal(paths[1:], paths[:-1]), bool
            ) | (np.diff(batch["range_start"]) != 0)
            offsets = np.append(np.flatnonzero(is_chunk_start), len(batch))
            chunk_texts = pc.binary_join(
                pa.ListArray.from_arrays(offsets, texts), pa.scalar(b",", texts.type)
            )
            metadata = batch.drop_columns("text").take(offsets[:-1])
            yield metadata.append_column("text", chunk_texts).append_column(
                "commas", pa.array(np.diff(offsets))
            )

    raw_df = spark.read.text(
        locations, lineSep=",", pathGlobFilter=name_pattern, recursiveFileLookup=True
    )
    segments = raw_df.filter(col("_metadata.file_size") > above_bytes).select(
        "_metadata.file_path",
        "_metadata.file_size",
        col("_metadata.file_block_start").alias("range_start"),
        monotonically_increasing_id().alias("part"),
        col("value").cast("binary").alias("text"),
    )
    chunks = segments.mapInArrow(concat_segments, _CHUNKS_SCHEMA)
    chunks = chunks.withColumn("text", concat(col("text").cast("string"), lit(",")))
    metadata_cols = {
        "bytes": octet_length("text"),
        "opens_array": col("text").rlike(r"\A\s*+\["),
    }
    # Quotes, brackets and commas are enough to find split points, and they compress very well.
    with_marks = chunks.withColumn(
        "marks", replace(regexp_replace("text", _NON_STRUCTURAL_PATTERN, ""), lit('""'))
    )
    return _stored_wide(
        with_marks.withColumns(metadata_cols).withColumn(
            "effect", _scan_structural_chars(col("marks"))
        )
    )


def records(chunks: DataFrame, member_name: str) -> DataFrame:
    """Extract the items of each chunked document's top-level array, or of its last member named ``member_name``.

    Each row has ``file_path``, ``shape``, ``record_no`` (1-based) and ``record``, a
    :mod:`~chargetide.functions.strict_json` value. A document without records yields one row with a null ``record_no``.
    The shape is ``array``, ``wrapped``, ``no_<member_name>``, or ``unreadable`` for anything but one strict JSON
    array or object. Only a single record, or other value at that depth, must fit in a task's memory.
    """
    num_chunks, is_skewed = count_rows_and_find_skew(chunks, _FILE_KEY)
    num_partitions = max(
        get_shuffle_partitions(chunks.sparkSession), num_chunks // _CHUNKS_PER_PARTITION
    )

    def hash_join(
        text_df: DataFrame, metadata_df: DataFrame, key: list[str]
    ) -> DataFrame:
        """Use a shuffle hash join to avoid sorting the text. The metadata side is small in each partition."""
        return text_df.repartition(num_partitions, *key).join(
            metadata_df.repartition(num_partitions, *key).hint("shuffle_hash"), key
        )

    with scratch(chunks.sparkSession) as write_temp:
        add_prefix_sum = partial(_add_prefix_sum, crowded=is_skewed)
        chunk_depths = write_temp(
            _add_chunk_depths(chunks.drop("text", "marks"), add_prefix_sum)
        )
        files = write_temp(_summarize_file_structure(chunk_depths))
        # Skip unbalanced documents: they are already known to be unreadable and may have no split point.
        balanced_chunks = chunks.select(*_CHUNK_KEY, "text", "marks").join(
            broadcast(files.filter("is_balanced")), _FILE_KEY
        )
        splits = write_temp(
            hash_join(balanced_chunks, chunk_depths, _CHUNK_KEY).select(
                *_CHUNK_KEY, _find_first_split_point().alias("cut")
            )
        )
        fragment_ids = write_temp(
            add_prefix_sum(
                splits, _CHUNK_KEY, isnotnull("cut").cast("long"), "fragment"
            )
        )
        parsed = _stored_wide(
            _parse_fragments(
                _assemble_fragments(
                    hash_join(balanced_chunks, fragment_ids, _CHUNK_KEY), num_partitions
                ),
                member_name,
            )
        )

        counts = write_temp(
            add_prefix_sum(
                parsed.drop("continued", "named"),
                _FRAGMENT_KEY,
                zero_if_null("new_members"),
                "members",
            )
        )
        shapes = (
            files.select(*_FILE_KEY)
            .join(_classify_documents(counts, member_name), _FILE_KEY, "left")
            .fillna("unreadable", "shape")
        )
        target_index = col("wanted")
        starts_target = _last_named_member_index() == col("wanted")
        num_records = when(starts_target, col("n_named")).when(
            col("members") == target_index, col("n_continued")
        )
        record_ranges = (
            counts.join(write_temp(shapes), _FILE_KEY)
            .withColumns({"is_named": starts_target, "size": num_records})
            .filter("size > 0")
        )
        record_ranges = materialize(
            add_prefix_sum(
                record_ranges.select(*_FRAGMENT_KEY, "shape", "is_named", "size"),
                _FRAGMENT_KEY,
                "size",
                "before",
            )
        )
        without_records = materialize(
            shapes.join(
                record_ranges.filter("before = 0"), _FILE_KEY, "left_anti"
            ).drop("wanted")
        )

    items = when(col("is_named"), col("named")).otherwise(col("continued"))
    # Repartition across all tasks: downstream processing costs far more than the records' byte size suggests.
    repartitioned = hash_join(parsed, record_ranges, _FRAGMENT_KEY)
    exploded = repartitioned.select(
        *_FILE_KEY, "shape", "before", posexplode(items).alias("at", "record")
    )
    records_df = exploded.select(
        *_FILE_KEY,
        "shape",
        (col("before") + col("at") + 1).alias("record_no"),
        "record",
    )
    return records_df.unionByName(without_records, allowMissingColumns=True)


def compute_file_digests(chunks: DataFrame) -> DataFrame:
    """Compute a content ``digest`` per ``file_path`` that is independent of the byte range boundaries."""
    offsets = _add_prefix_sum(
        chunks.select(*_CHUNK_KEY, "commas"),
        _CHUNK_KEY,
        "commas",
        "before",
        find_skewed_groups(chunks, _FILE_KEY),
    )
    hashes = transform(
        _split_on_commas("text"),
        lambda segment, i: xxhash64(i + col("before"), segment),
    )
    hashed = chunks.join(offsets.drop("commas"), _CHUNK_KEY).select(
        *_FILE_KEY, "file_size", explode(hashes).alias("hash")
    )
    digest = concat_ws(" bytes ", F.max("file_size"), bit_xor("hash"))
    return hashed.groupBy(*_FILE_KEY).agg(digest.alias("digest"))


def _stored_wide(rows: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but cap the row group size so that long, highly compressible records fit in memory."""
    path = Folder(rows.sparkSession).path("rows")
    rows.write.option("parquet.block.row.count.limit", _CHUNKS_PER_ROW_GROUP).parquet(
        path, compression="zstd"
    )
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _split_on_commas(column: str) -> Column:
    """Split a chunk into the segments that precede each of its commas."""
    return F.slice(split(column, ","), 1, col("commas"))


def _add_prefix_sum(
    rows: DataFrame, key: Keys, weight: Column | str, name: str, crowded: Column | None
) -> DataFrame:
    """Add the exclusive prefix sum of ``weight`` within each file as column ``name``."""
    weight = col(weight) if isinstance(weight, str) else weight
    return with_running_total(
        rows, _FILE_KEY, key[1:], weight, name, crowded
    ).withColumn(name, col(name) - weight)


def _scan_structural_chars(structural_chars: Column) -> Column:
    """Count the ``quotes`` after a comma, and the depth change when starting ``outside`` or ``inside`` a string."""

    def count_chars(text: Column, characters: str) -> Column:
        return (length(text) - length(translate(text, characters, ""))).cast("long")

    def bracket_balance(text: Column) -> Column:
        return count_chars(text, "[{") - count_chars(text, "]}")

    def summarize(text: Column) -> Column:
        def build_summary(outside_delta: Column) -> Column:
            inside_delta = bracket_balance(text) - outside_delta
            return struct(
                count_chars(text, '"').alias("quotes"),
                outside_delta.alias("outside"),
                inside_delta.alias("inside"),
            )

        return let(
            let(regexp_replace(text, '"[^"]*+"?', ""), bracket_balance), build_summary
        )

    return let(replace(structural_chars, lit(",")), summarize)


def _depth_delta(scan_result: Column, quotes_before: Column) -> Column:
    return when(quotes_before % 2 == 0, scan_result["outside"]).otherwise(
        scan_result["inside"]
    )


def _add_chunk_depths(chunks: DataFrame, add_prefix_sum: partial) -> DataFrame:
    """Add each chunk's count of preceding ``quotes``, its starting ``depth`` and its depth change (``rise``)."""
    with_quote_counts = add_prefix_sum(chunks, _CHUNK_KEY, "effect.quotes", "quotes")
    return add_prefix_sum(
        with_quote_counts.withColumn(
            "rise", _depth_delta(col("effect"), col("quotes"))
        ),
        _CHUNK_KEY,
        "rise",
        "depth",
    )


def _summarize_file_structure(chunk_depths: DataFrame) -> DataFrame:
    # The chunks have one more comma than their file, unless the scan dropped a byte-order mark or a trailing comma.
    is_complete = F.sum("bytes") > F.max("file_size")
    return chunk_depths.groupBy(*_FILE_KEY).agg(
        min_by("opens_array", struct("range_start", "part")).alias("is_array"),
        (is_complete & (F.sum("effect.quotes") % 2 == 0) & (F.sum("rise") == 0)).alias(
            "is_balanced"
        ),
    )


def _find_first_split_point() -> Column:
    """Find the position and ``depth`` of a chunk's first ``comma`` nested no deeper than a record separator."""

    def is_split_point(state: Column) -> Column:
        is_split_depth = state["depth"].between(
            1, when(col("is_array"), 1).otherwise(2)
        )
        return (state["comma"] > 0) & (state["quotes"] % 2 == 0) & is_split_depth

    def advance(state: Column, segment: Column) -> Column:
        def update_state(scan_result: Column) -> Column:
            deltas = {
                "comma": 1,
                "quotes": scan_result["quotes"],
                "depth": _depth_delta(scan_result, state["quotes"]),
            }
            return struct(
                *((state[name] + delta).alias(name) for name, delta in deltas.items())
            )

        return when(is_split_point(state), state).otherwise(
            let(_scan_structural_chars(segment), update_state)
        )

    final_state = aggregate(
        _split_on_commas("marks"),
        struct(lit(0).alias("comma"), "quotes", "depth"),
        advance,
    )
    return let(final_state, lambda state: when(is_split_point(state), state))


def _assemble_fragments(chunks: DataFrame, num_partitions: int) -> DataFrame:
    """Concatenate the ``text`` between split points, with depths ``opens_at`` and ``closes_at`` (0 at file boundaries)."""
    head = when(isnull("cut"), col("text")).otherwise(
        expr("substring_index(text, ',', cut.comma) || ','")
    )
    head_and_tail = let(
        head, lambda head_text: array(head_text, substr("text", length(head_text) + 1))
    )
    is_tail = col("half") == 1
    depth = col("cut.depth")
    parts = chunks.select(
        *_CHUNK_KEY,
        "is_array",
        "fragment",
        "cut",
        posexplode(head_and_tail).alias("half", "text"),
    )
    parts = parts.filter(~is_tail | depth.isNotNull()).withColumn(
        "fragment", col("fragment") + col("half")
    )
    # A window buffers one fragment at a time, whereas an aggregation would keep hundreds on the heap.
    ordered_window = Window.partitionBy(*_FRAGMENT_KEY).orderBy(*_CHUNK_KEY[1:])
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    fragment_cols = {
        "text": concat_ws("", collect_list("text").over(full_window)),
        "opens_at": zero_if_null(F.max(when(is_tail, depth)).over(full_window)),
        "closes_at": zero_if_null(F.max(when(~is_tail, depth)).over(full_window)),
        "is_first": row_number().over(ordered_window) == 1,
    }
    return (
        parts.repartition(num_partitions, *_FRAGMENT_KEY)
        .withColumns(fragment_cols)
        .filter("is_first")
    )


def _parse_fragments(fragments: DataFrame, member_name: str) -> DataFrame:
    """Parse each fragment into the brackets open at both ends and the items it adds to two arrays.

    ``continued`` has the items of an array begun in an earlier fragment, and ``named`` those of ``member_name``.
    A top-level array is parsed as an object with that one member. ``new_members`` is null if the fragment is invalid.
    """
    text = col("text")
    is_array = col("is_array")
    members = col("members")
    prefixes, suffixes = (
        create_map(
            *(
                lit(part)
                for brackets, padding in _FRAGMENT_PADDING.items()
                for part in (brackets, padding[side])
            )
        )
        for side in (0, 1)
    )

    def get_open_brackets(depth_col: str, nested_brackets: Column | str) -> Column:
        return when(
            col(depth_col) > 0,
            when(is_array, "{[")
            .when(col(depth_col) == 1, "{")
            .otherwise(nested_brackets),
        )

    def try_parse(closing: Column) -> Column:
        prefix = coalesce(
            prefixes[col("opening")],
            when(is_array, f'{{"{member_name}":').otherwise(""),
        )
        last_fragment_text = concat(
            left(text, length(text) - 1), when(is_array, "}").otherwise("")
        )
        padded = concat(
            prefix, coalesce(concat(text, suffixes[closing]), last_fragment_text)
        )
        return struct(
            closing.alias("closing"),
            json.get_members(json.parse_document(padded)).alias("members"),
        )

    def fall_back_to_object(first_attempt: Column) -> Column:
        return when(first_attempt["members"].isNotNull(), first_attempt).otherwise(
            try_parse(get_open_brackets("closes_at", "{{"))
        )

    starts_mid_member, ends_mid_member = (
        length(boundary).eqNullSafe(2) for boundary in ("opening", "closing")
    )

    def get_items(position: Column) -> Column:
        left_pad = (starts_mid_member & (position == 1)).cast("int")
        right_pad = (ends_mid_member & (position == size(members))).cast("int")
        padded_items = let(
            get(map_values(members), position - 1),
            lambda value: when(json.is_array(value), json.items(value)),
        )
        return let(
            padded_items,
            lambda padded: F.slice(
                padded, 1 + left_pad, array_size(padded) - left_pad - right_pad
            ),
        )

    opening = get_open_brackets(
        "opens_at", when(text.rlike(_LEADING_KEY_PATTERN), "{{").otherwise("{[")
    )
    parse_result = let(
        try_parse(get_open_brackets("closes_at", "{[")), fall_back_to_object
    )
    parsed = evaluated_once(
        fragments.withColumn("opening", opening).withColumn("read", parse_result),
        "read",
    )
    member_position = json.get_member_position(members, member_name)
    with_items = parsed.select(
        *_FRAGMENT_KEY, "is_array", "opening", "read.*"
    ).withColumns(
        {
            "new_members": when(
                members.isNotNull(), size(members) - starts_mid_member.cast("int")
            ),
            "named_place": member_position - starts_mid_member.cast("int"),
            "continued": when(starts_mid_member, get_items(lit(1))),
            "named": get_items(member_position),
        }
    )
    return with_items.drop("members").withColumns(
        {f"n_{name}": array_size(name) for name in ("continued", "named")}
    )


def _last_named_member_index() -> Column:
    """Return the document-wide index of the last member with the target name that starts in a fragment."""
    return col("members") + col("named_place")


def _classify_documents(fragments: DataFrame, member_name: str) -> DataFrame:
    """Determine each document's ``shape`` and the index of the member that holds its records (``wanted``), if any."""
    # The fragments on both sides of a split point each hash its open brackets. Matching hashes cancel out under XOR.
    opening_hash, closing_hash = (
        zero_if_null(
            bit_xor(
                when(isnotnull(boundary), xxhash64(col("fragment") + offset, boundary))
            )
        )
        for offset, boundary in enumerate(("opening", "closing"))
    )
    is_array = F.max("is_array")
    is_valid = bool_and(isnotnull("new_members")) & (opening_hash == closing_hash)
    shape = (
        when(~is_valid | (is_array & (F.sum("new_members") > 1)), "unreadable")
        .when(is_array, "array")
        .when(max_by(isnotnull("n_named"), _last_named_member_index()), "wrapped")
        .otherwise(f"no_{member_name}")
    )
    target_index = when(
        shape.isin("array", "wrapped"), F.max(_last_named_member_index())
    )
    return fragments.groupBy(*_FILE_KEY).agg(
        shape.alias("shape"), target_index.alias("wanted")
    )
