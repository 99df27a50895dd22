"""Read multiline CSV files in parallel by splitting them into byte ranges.

Spark reads each multiline file in one task, because a range cannot tell whether it starts inside quotes. Here
every range is scanned for both cases, and a second scan, over one row per range, resolves which one applies.
Only the lines of multiline records are then reassembled, and Spark's own CSV parser parses all records.

The *quote state* is 1 inside a quoted value and 0 outside. Two-element arrays hold one value per initial state.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count_distinct,
    count_if,
    expr,
    first,
    from_csv,
    inline,
    lag,
    last,
    lit,
    lower,
    max_by,
    monotonically_increasing_id,
    regexp_replace,
    struct,
    translate,
    when,
)
from pyspark.sql.types import StructType

from chargetide.columns import Keys
from chargetide.frames import cumulative_window
from chargetide.sources.storage import CSV_DIALECT, list_files, materialize, scan_csv

# Files up to this size are read whole, since Spark would rarely split them anyway.
WHOLE_FILE_BYTES = 128 * 1024 * 1024

_FILE_KEY = ["file_path"]
_RANGE_KEY = ["file_path", "range_start"]
_QUOTE_STATES = (0, 1)

# A quote opens a quoted value only at the start of a field. Anywhere else, as in `5" plug`, it is a literal.
_OPEN_QUOTE_PATTERN = r'"(?:[^"]++|"")*+'
_ENDS_IN_QUOTES_PATTERN = (
    rf'\A(?:(?:{_OPEN_QUOTE_PATTERN}"|(?!"))[^,]*+,)*+{_OPEN_QUOTE_PATTERN}\z'
)


def scan(
    spark: SparkSession, path: str, schema: StructType, of_files: Column
) -> DataFrame:
    """Read the CSV files at ``path`` whose ``_metadata`` matches ``of_files``. ``schema`` must list every column.

    File size affects the query plan but not the result. Only a single record has to fit in a task.
    Empty lines are skipped. Malformed records, or part files with different headers, raise an error.
    """
    if list_files(spark, path).filter(col("file_size") > WHOLE_FILE_BYTES).isEmpty():
        return scan_csv(spark, path, schema, multiLine=True).filter(of_files)
    if (
        spark.read.text(path)
        .filter(of_files & col("value").rlike(_ENDS_IN_QUOTES_PATTERN))
        .isEmpty()
    ):
        return scan_csv(spark, path, schema).filter(of_files)
    parsed_row = from_csv("record", schema.toDDL(), CSV_DIALECT | {"mode": "FAILFAST"})
    return _assemble_records(
        spark.read.text(path, lineSep="\n").filter(of_files)
    ).select(inline(array(parsed_row)))


def _assemble_records(text: DataFrame) -> DataFrame:
    """Reassemble lines into one ``record`` string per CSV row, excluding headers."""
    lines = materialize(_scan_lines(text))
    ranges = materialize(_resolve_range_states(lines))
    _validate_ranges(ranges)

    range_state, line = col("start"), col("line")
    start_state = col("starts")[range_state]
    end_state = col("ends")[range_state]
    line_without_cr = when(
        col("header.line").endswith("\r"), regexp_replace(line, r"\r\z", "")
    ).otherwise(line)
    data_lines = lines.join(ranges, _RANGE_KEY).filter(
        col("place") != col("header.place")
    )
    numbered_lines = data_lines.withColumns(
        {
            "record": line_without_cr,
            "record_no": col("closed_before") + col("closed")[range_state] + end_state,
            "is_whole": start_state + end_state == 0,
        }
    )
    concat_lines = expr(
        r"listagg(record, '\n') WITHIN GROUP (ORDER BY range_start, place) AS record"
    )
    multiline_records = (
        numbered_lines.filter(~col("is_whole"))
        .groupBy(*_FILE_KEY, "record_no")
        .agg(concat_lines)
    )
    return (
        numbered_lines.filter(col("is_whole") & (col("record") != ""))
        .select("record")
        .union(multiline_records.select("record"))
    )


def _scan_lines(text: DataFrame) -> DataFrame:
    """Add each line's ``starts`` and ``ends`` quote states, and a running count of records ``closed`` in its range."""
    line = col("value")
    local_end_states = array(
        *(
            concat(lit('"' * state), line).rlike(_ENDS_IN_QUOTES_PATTERN).cast("int")
            for state in _QUOTE_STATES
        )
    )
    lines = text.select(
        "_metadata.file_path",
        col("_metadata.file_block_start").alias("range_start"),
        monotonically_increasing_id().alias("place"),
        line.alias("line"),
        local_end_states.alias("ends"),
    )
    closed_counts = (
        F.sum(1 - col("ends")[state]).over(cumulative_window(_RANGE_KEY, "place"))
        for state in _QUOTE_STATES
    )
    return _propagate_quote_state(lines, _RANGE_KEY, "place").withColumn(
        "closed", array(*closed_counts)
    )


def _resolve_range_states(lines: DataFrame) -> DataFrame:
    """Resolve each range's actual ``start`` and ``end`` state, record offset (``closed_before``) and file ``header``."""
    first_nonempty_line = F.min(
        when(~col("line").isin("", "\r"), struct("place", "line"))
    ).alias("first_text")
    last_line_values = (
        max_by(name, "place").alias(name) for name in ("ends", "closed")
    )
    ranges = _propagate_quote_state(
        lines.groupBy(*_RANGE_KEY).agg(first_nonempty_line, *last_line_values),
        _FILE_KEY,
        "range_start",
    )
    start_state = col("starts")[0]
    running_window = cumulative_window(_FILE_KEY, "range_start")
    closed_count = col("closed")[start_state]
    return ranges.select(
        *_RANGE_KEY,
        start_state.alias("start"),
        col("ends")[0].alias("end"),
        (F.sum(closed_count).over(running_window) - closed_count).alias(
            "closed_before"
        ),
        first("first_text", ignorenulls=True).over(running_window).alias("header"),
    )


def _propagate_quote_state(segments: DataFrame, keys: Keys, order: str) -> DataFrame:
    """Convert each segment's standalone ``ends`` states into its ``starts`` and ``ends`` states within the sequence.

    A segment preserves, flips or resets the quote state, so it is enough to count the flips since the last reset.
    """
    end_from_outside, end_from_inside = (col("ends")[state] for state in _QUOTE_STATES)
    flips = col("flips")
    running_window = cumulative_window(keys, order)
    last_reset = last(
        when(end_from_outside == end_from_inside, end_from_outside + flips),
        ignorenulls=True,
    ).over(running_window)
    end_states = array(
        *(
            ((flips + coalesce(last_reset, lit(state))) % 2).cast("int")
            for state in _QUOTE_STATES
        )
    )
    start_states = coalesce(
        lag("ends").over(Window.partitionBy(*keys).orderBy(order)),
        lit(list(_QUOTE_STATES)),
    )
    flip_counts_df = segments.withColumn(
        "flips", count_if(end_from_outside > end_from_inside).over(running_window)
    )
    return (
        flip_counts_df.withColumn("ends", end_states)
        .withColumn("starts", start_states)
        .drop("flips")
    )


def _validate_ranges(ranges: DataFrame) -> None:
    """Reject mismatched headers, and unterminated quotes that would turn the rest of a file into one record."""
    normalized_header = F.max(lower(translate("header.line", '"\r', ""))).alias(
        "titles"
    )
    files = ranges.groupBy(*_FILE_KEY).agg(
        normalized_header, max_by("end", "range_start").alias("end")
    )
    path_if_unterminated = when(col("end") == 1, col("file_path"))
    header_count, unterminated_file = files.agg(
        count_distinct("titles"), F.min(path_if_unterminated)
    ).first()
    if unterminated_file:
        raise ValueError(f"{unterminated_file} ends inside a quoted value")
    if header_count > 1:
        raise ValueError(
            f"The parts of a CSV table have {header_count} different headers"
        )
