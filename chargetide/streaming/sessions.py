"""Streaming jobs that ingest charging sessions from session files and raw rows."""

from pyspark.sql import DataFrame, SparkSession

from chargetide.columns import NETWORK_KEYS, SLOT_KEYS
from chargetide.frames import empty, get_latest_by_key
from chargetide.operators import sessions
from chargetide.settings import DEFAULTS, Settings
from chargetide.sources import session_files
from chargetide.sources.inputs import InputDir, Inputs
from chargetide.sources.storage import Folder
from chargetide.sources.versioned import UpsertTable
from chargetide.streaming.runner import AVAILABLE_NOW, Pace, run_stream

_SESSION_KEY = (*NETWORK_KEYS, "session_id")
_PRECEDENCE_COLUMNS = ("received_at", "file_id", "record_no")
_CURRENT_SESSIONS_SCHEMA = """
    network_id bigint, session_id string, file_id bigint, station_id string, connected_at timestamp,
    disconnected_at timestamp, kwh double, received_at timestamp, record_no int
"""


def stream_session_files(
    spark: SparkSession,
    input_dir: InputDir,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert records from incoming session files into the current sessions table, quarantining invalid records."""
    output = Folder(spark, output_dir)
    name = "current_sessions"
    sessions_table = UpsertTable(
        output,
        f"{name}/table",
        _CURRENT_SESSIONS_SCHEMA,
        _SESSION_KEY,
        _PRECEDENCE_COLUMNS,
    )

    def process_batch(files_df: DataFrame, version: int) -> None:
        parsed_df = output.write_parquet(
            session_files.parse_files(files_df), f"{name}/last_batch"
        )
        output.write_parquet(
            session_files.get_rejected_records(parsed_df),
            f"{name}/quarantine/version={version}",
        )
        sessions_table.upsert(
            get_latest_by_key(
                session_files.good_records(parsed_df), _SESSION_KEY, _PRECEDENCE_COLUMNS
            ),
            version,
        )

    run_stream(
        Inputs(spark, input_dir).stream("session_files", pace.files_per_batch),
        process_batch,
        output,
        name,
        pace,
    )
    return sessions_table.read().drop("received_at", "record_no")


def stream_session_profile(
    spark: SparkSession,
    input_dir: InputDir,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Update each network's hour-of-week session profile and peak hours as raw sessions arrive.

    State is bounded at 168 running totals per network, so no watermark is needed and late sessions are never
    dropped. Any new session can shift the peak threshold, so peak flags are recomputed for its whole network.
    """
    output = Folder(spark, output_dir)
    name = "session_profile"
    sessions_stream = Inputs(spark, input_dir).stream(
        "charging_sessions", pace.files_per_batch
    )
    totals_stream = sessions.aggregate_by_slot(sessions.clean_sessions(sessions_stream))
    totals_table = UpsertTable(
        output, f"{name}/totals", totals_stream.schema, (*NETWORK_KEYS, *SLOT_KEYS)
    )
    profile_schema = sessions.session_profile(empty(spark, totals_stream.schema)).schema
    profile_table = UpsertTable(
        output, f"{name}/table", profile_schema, (*NETWORK_KEYS, *SLOT_KEYS)
    )

    def process_batch(updated_totals_df: DataFrame, version: int) -> None:
        affected_networks_df = (
            totals_table.upsert(updated_totals_df, version)
            .select(*NETWORK_KEYS)
            .distinct()
        )
        profile_table.upsert(
            sessions.session_profile(
                totals_table.read(version, affected_networks_df), settings=settings
            ),
            version,
        )

    run_stream(totals_stream, process_batch, output, name, pace, "update")
    return profile_table.read()
