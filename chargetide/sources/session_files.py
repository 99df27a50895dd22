"""Parse session records from delivered JSON: an array of records, or an object with a ``sessions`` array."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    nullif,
    octet_length,
    posexplode_outer,
    regexp_extract,
    regexp_replace,
    replace,
    sha2,
    substring_index,
    url_decode,
    when,
    xxhash64,
)

from chargetide.columns import UNKNOWN_STATION
from chargetide.frames import deal_out, evaluated_once
from chargetide.functions import strict_json as json
from chargetide.functions.clock import parse_instant
from chargetide.functions.numeric import finite_or_null
from chargetide.sources import json_documents

# Case-insensitive glob patterns for JSON and JSON Lines file names.
JSON_GLOB = "*.[jJ][sS][oO][nN]"
JSONL_GLOB = f"{JSON_GLOB}[lL]"

# Documents above this size are split across tasks.
LARGE_FILE_BYTES = 1024 * 1024

_RECORDS_MEMBER = "sessions"


def _as_timestamp(value: Column) -> Column:
    return parse_instant(json.as_text(value))


def _as_finite_number(value: Column) -> Column:
    return finite_or_null(json.as_number(value))


# Schema of a delivered record: maps each column to its JSON member name and its parser.
RECORD_SCHEMA = {
    "session_id": ("sessionID", json.as_text),
    "station_id": ("stationID", json.as_text),
    "connected_at": ("connectionTime", _as_timestamp),
    "disconnected_at": ("disconnectTime", _as_timestamp),
    "kwh": ("kWhDelivered", _as_finite_number),
}


def kind_of(file_name: Column) -> Column:
    """Return the file extension if it is ``json`` or ``jsonl``, otherwise null."""
    return nullif(regexp_extract(file_name, r"\.(jsonl?)\z", 1), lit(""))


def parse_files(files: DataFrame) -> DataFrame:
    """Parse files into one row per record, valid or not. A file without records yields one row with a null ``record_no``.

    All file columns except ``body`` are kept. ``shape`` describes the file's top-level structure, and
    ``problem`` gives the reason a file or record was rejected.
    """
    # Repartition the records of large files before casting, which costs more than extracting them.
    is_large = coalesce(octet_length("body") > LARGE_FILE_BYTES, lit(False))
    large_file_records = deal_out(
        _explode_records(files.filter(is_large)), ("file_id", "record_no")
    )
    return _cast_records(
        _explode_records(files.filter(~is_large)).unionByName(large_file_records)
    )


def _explode_records(files: DataFrame) -> DataFrame:
    metadata_cols = [column for column in files.columns if column != "body"]
    document = col("document")
    records = col("records")
    nested_records = json.get_member(json.get_members(document), _RECORDS_MEMBER)
    shape = (
        when(json.is_array(document), "array")
        .when(json.is_array(records), "wrapped")
        .when(json.is_object(document), "no_sessions")
        .otherwise("unreadable")
    )
    return (
        files.withColumn("document", json.parse_document(col("body")))
        .withColumn(
            "records",
            when(json.is_array(document), document).when(
                json.is_object(document), nested_records
            ),
        )
        .withColumn("shape", shape)
        .select(
            *metadata_cols,
            "shape",
            posexplode_outer(json.items(records)).alias("place", "record"),
        )
        .select(
            *metadata_cols, "shape", (col("place") + 1).alias("record_no"), "record"
        )
    )


def parse_chunks(chunks: DataFrame) -> DataFrame:
    """Like :func:`parse_files`, for chunked documents of any size, keyed by ``file_path``."""
    return _cast_records(json_documents.records(chunks, _RECORDS_MEMBER))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Like :func:`parse_files`, for the numbered lines of JSON Lines files."""
    record_cols = {
        "shape": lit("lines"),
        "record_no": col("line_no"),
        "record": json.parse_document(col("line")),
    }
    return _cast_records(lines.withColumns(record_cols).drop("line_no", "line"))


def compute_jsonl_digests(lines: DataFrame) -> DataFrame:
    """Return one row per JSON Lines file for :func:`audit`, with a digest of its numbered lines as the ``body``."""
    digest = bit_xor(xxhash64("line_no", "line")).cast("string")
    return lines.groupBy("file_id", "network_id").agg(
        concat_ws(" lines ", count("*"), digest).alias("body")
    )


def _cast_records(records: DataFrame) -> DataFrame:
    members = col("members")

    def is_invalid_timestamp(column: str) -> Column:
        member_name, _ = RECORD_SCHEMA[column]
        return ~json.has_member(members, member_name) | (
            isnotnull(f"raw_{column}") & isnull(column)
        )

    rejection_reason = (
        when(
            isnull("record_no"),
            when(col("shape").isin("no_sessions", "unreadable"), col("shape")),
        )
        .when(members.isNull(), "not_an_object")
        .when(isnull("session_id"), "bad_session_id")
        .when(is_invalid_timestamp("connected_at"), "bad_connection_time")
        .when(is_invalid_timestamp("disconnected_at"), "bad_disconnect_time")
        .when(isnull("kwh"), "bad_energy")
    )
    return (
        records.withColumn("members", json.get_members(col("record")))
        .withColumns(
            {
                f"raw_{column}": json.get_member(members, name)
                for column, (name, _) in RECORD_SCHEMA.items()
            }
        )
        .withColumns(
            {
                column: parse(col(f"raw_{column}"))
                for column, (_, parse) in RECORD_SCHEMA.items()
            }
        )
        .fillna({"station_id": UNKNOWN_STATION})
        .select(*records.columns, *RECORD_SCHEMA, rejection_reason.alias("problem"))
        .transform(evaluated_once, "problem")
        .withColumn(
            "record", when(isnotnull("problem"), json.to_display_string(col("record")))
        )
    )


def _is_valid_record() -> Column:
    return isnotnull("record_no") & isnull("problem")


def get_exported_sessions(parsed: DataFrame) -> DataFrame:
    """Return the valid records from :func:`parse_chunks`, with the file name minus ``.json`` as ``export_name``."""
    file_name = url_decode(
        replace(substring_index("file_path", "/", -1), lit("+"), lit("%2B"))
    )
    export_name = regexp_replace(file_name, r"(?i)\.json\z", "").alias("export_name")
    return parsed.filter(_is_valid_record()).select(
        export_name, "record_no", *RECORD_SCHEMA
    )


def good_records(parsed: DataFrame) -> DataFrame:
    """Return the valid records as typed sessions, without deduplicating records or re-sent files."""
    return parsed.filter(_is_valid_record()).select(
        "file_id", "record_no", "network_id", *RECORD_SCHEMA, "received_at"
    )


def get_rejected_records(parsed: DataFrame) -> DataFrame:
    """Return the rejected files and records with their source, the raw ``record`` and its ``problem``."""
    return parsed.filter(isnotnull("problem")).drop(*RECORD_SCHEMA)


def audit(files: DataFrame, parsed: DataFrame) -> DataFrame:
    """Count the records in each file and flag files whose body the same network had already sent."""
    counts = parsed.groupBy("file_id", "network_id", "shape").agg(
        count("record_no").alias("all_records"),
        count_if(_is_valid_record()).alias("good_records"),
        (count("record_no") - count_if(_is_valid_record())).alias("bad_records"),
        count_if(_is_valid_record() & (col("station_id") == UNKNOWN_STATION)).alias(
            "unknown_stations"
        ),
    )
    # Compare bodies by digest to avoid shuffling them. A null body is never treated as a duplicate.
    dedup_key = coalesce(sha2("body", 256), col("file_id").cast("string"))
    originals = files.groupBy("network_id", dedup_key).agg(
        F.min("file_id").alias("file_id")
    )
    flags = originals.select("file_id", lit(False).alias("is_resent"))
    return counts.join(flags, "file_id", "left").fillna({"is_resent": True})
