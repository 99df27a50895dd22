"""Parse readings from wide CSV matrices with one line per tick and one column per zone named in the header.

Each file has its own zones, so no single schema fits them all. Lines are split as text instead, and
each line is joined to its own file's header.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    isnotnull,
    lit,
    posexplode,
    posexplode_outer,
    size,
    split,
    substring_index,
    transform,
    trim,
    when,
)

from chargetide.columns import MEASURE_COLUMNS
from chargetide.functions.numeric import decimal_number, finite_or_null

# A tick or a zone id, optionally surrounded by spaces.
_IDENTIFIER_PATTERN = r" *\d{1,18} *"


def _parse_identifier(field: Column) -> Column:
    return when(field.rlike(rf"\A{_IDENTIFIER_PATTERN}\z"), field.try_cast("long"))


def kind_of(file_name: Column) -> Column:
    """Return the measure contained in a CSV file's name; null if it is not a CSV or does not contain exactly one."""
    matches = F.filter(
        lit(list(MEASURE_COLUMNS)), lambda measure: file_name.contains(measure)
    )
    return when(
        file_name.rlike(r"\.csv(\.gz|\.bz2)?\z") & (size(matches) == 1), get(matches, 0)
    )


def split_lines(files: DataFrame) -> DataFrame:
    """Explode each file's ``body`` into ``line`` rows with a 1-based ``line_no``. A null body yields one empty line."""
    lines = posexplode(split(coalesce("body", lit("")), r"\r?\n")).alias(
        "line_no", "line"
    )
    return (
        files.select("*", lines).withColumn("line_no", col("line_no") + 1).drop("body")
    )


def parse_headers(lines: DataFrame) -> DataFrame:
    """Return the zone id of every column per ``file_id``, with null for columns that are not zones."""
    zones = transform(
        split("line", ","), lambda field, i: when(i > 0, _parse_identifier(field))
    )
    return lines.filter(col("line_no") == 1).select("file_id", zones.alias("zones"))


def parse_cells(lines: DataFrame, file_headers: DataFrame) -> DataFrame:
    """Unpivot to one row per data line and zone column. A missing or non-numeric cell yields a null ``reading``."""
    reading = finite_or_null(decimal_number(trim(get("fields", "place"))))
    return (
        lines.withColumn("tick", _parse_tick())
        .filter((col("line_no") > 1) & isnotnull("tick"))
        .join(file_headers, "file_id")
        .withColumn("fields", split("line", ","))
        .select("*", posexplode_outer("zones").alias("place", "zone_id"))
        .filter(isnotnull("zone_id"))
        .select(
            "file_id",
            "network_id",
            "matrix_kind",
            "tick",
            "zone_id",
            reading.alias("reading"),
            "received_at",
        )
    )


def get_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return header lines with no zone id and non-blank data lines that do not start with a valid tick."""
    line = col("line")
    is_header = col("line_no") == 1
    no_zones = is_header & ~line.rlike(rf",{_IDENTIFIER_PATTERN}(,|\z)")
    no_tick = ~is_header & _parse_tick().isNull() & (trim(line) != "")
    return lines.withColumn(
        "problem", when(no_zones, "no_zones").when(no_tick, "no_tick")
    ).dropna(subset="problem")


def _parse_tick() -> Column:
    return _parse_identifier(substring_index("line", ",", 1))
