"""Helpers for running streaming queries that write to versioned tables."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from chargetide.sources.storage import Folder


@dataclass(frozen=True)
class Pace:
    """Trigger settings for a stream. By default, it processes all available input in one batch and stops.

    If ``poll_seconds`` is set, the stream polls for new files at that interval until it is stopped.
    """

    files_per_batch: int | None = None
    poll_seconds: int | None = None


AVAILABLE_NOW = Pace()


def run_stream(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], object],
    output: Folder,
    name: str,
    pace: Pace,
    output_mode: str = "append",
) -> None:
    """Call ``process_batch(batch_df, version)`` on each new micro-batch, blocking until the query terminates.

    The checkpoint is stored in the output folder. On restart, Spark replays the unfinished batch with the
    same rows and version. Versioned tables overwrite that version, which gives exactly-once semantics.
    """
    trigger = (
        {"processingTime": f"{pace.poll_seconds} seconds"}
        if pace.poll_seconds
        else {"availableNow": True}
    )
    query = (
        stream_df.writeStream.foreachBatch(
            lambda batch_df, batch_id: process_batch(batch_df, batch_id + 1)
        )
        .outputMode(output_mode)
        .option("checkpointLocation", output.path(f"{name}/progress"))
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
