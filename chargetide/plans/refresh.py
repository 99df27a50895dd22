"""Incrementally refresh the stored base table from weekly deliveries of new, late and corrected rows."""

import logging
from collections import Counter
from dataclasses import replace
from datetime import UTC, date, datetime, time, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_sub,
    desc,
    expr,
    hour,
    lit,
    timestamp_micros,
    to_date,
    unix_micros,
    weekday,
    when,
)

from chargetide.columns import NETWORK_KEYS, SLOT_KEYS, ZONE_KEYS
from chargetide.frames import empty, compute_checksum, create_single_row_df
from chargetide.functions.clock import utc_date
from chargetide.operators import readings, sessions, utilization
from chargetide.operators.base import align_profiles
from chargetide.plans.datasets import Datasets
from chargetide.settings import DEFAULTS, Settings
from chargetide.sources import schemas
from chargetide.sources.inputs import InputDir
from chargetide.sources.storage import Folder, list_files, materialize
from chargetide.sources.versioned import UpsertTable

log = logging.getLogger(__name__)

_LEDGER_TABLE = "refresh/applied"
_LEDGER_SCHEMA = "version bigint, delivery_week date, sessions_so_far bigint, readings_so_far bigint, basis string"
_ARRIVALS_TABLE = "refresh/arrivals"
_ARRIVALS_SCHEMA = (
    "counted_until bigint, files string, weeks array<date>, rows array<bigint>"
)
_READINGS_TABLE = "refresh/readings"
_ZONE_DAYS_SCHEMA = "network_id bigint, zone_id bigint, day date, hours int"


def refresh_base_incrementally(
    spark: SparkSession,
    input_dir: InputDir,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Merge each UTC week's arrivals into the stored base table, and return a snapshot of it for every week.

    A ledger records each applied week with its cumulative row counts. Later runs count only new files,
    and resume from the first week that is new or has gained rows.
    If the settings, the zone list or the calendar have changed, all weeks are reprocessed.
    """
    data = Datasets(spark, input_dir, settings)
    output = Folder(spark, output_dir)
    # Count the files before opening them for the merge, so the ledger never records a file the merge missed.
    deliveries = _build_ledger_entries(data, output)
    applied_entries = _read_ledger(output)
    incremental = IncrementalBase(data, output)
    snapshots = [
        empty(spark, schemas.BASE).select(
            lit(None).cast("date").alias("delivery_week"), "*"
        )
    ]
    received_earlier = lit(False)
    for delivery in deliveries:
        week = delivery.delivery_week
        received = _received_by_week_end(week)
        if delivery not in applied_entries:
            log.info("Applying the delivery of the week of %s", week)
            entry_df = create_single_row_df(spark, **delivery.asDict())
            entry_path = f"{_LEDGER_TABLE}/{delivery.version}"
            if output.exists(entry_path):
                output.write_json(entry_df.limit(0), entry_path)
            incremental.apply(received & ~received_earlier, delivery.version)
            output.write_json(entry_df, entry_path)
        snapshots.append(
            incremental.base.read(delivery.version).select(
                lit(week).alias("delivery_week"), "*"
            )
        )
        received_earlier = received
    return reduce(DataFrame.unionByName, snapshots)


class IncrementalBase:
    """A versioned base table and the running totals used to update it incrementally.

    Session totals are additive. Readings are partitioned by day, with an index of the days on which each
    zone reported. The index identifies the network days that a delivery can affect, and the lookback days
    that each zone's rolling means need. Only readings from those days are processed.
    """

    def __init__(self, data: Datasets, output: Folder) -> None:
        self._data, self._output = data, output
        slot_keys = (*NETWORK_KEYS, *SLOT_KEYS)
        hour_keys = (*NETWORK_KEYS, "hour_start")
        empty_hourly_df = self._hourly_totals(data.feed.deliveries.limit(0))
        self._slots = UpsertTable(
            output,
            "refresh/slot_totals",
            sessions.aggregate_by_slot(data.sessions).schema,
            slot_keys,
        )
        self._days = UpsertTable(
            output,
            "refresh/zone_days",
            _ZONE_DAYS_SCHEMA,
            (*ZONE_KEYS, "day"),
            precedence=["hours"],
        )
        self._hours = UpsertTable(
            output, "refresh/hourly_totals", empty_hourly_df.schema, hour_keys
        )
        self.base = UpsertTable(output, "refresh/base", schemas.BASE, slot_keys)

    def apply(self, is_new: Column, version: int) -> None:
        """Merge the input rows that match ``is_new``."""
        changed_dfs = (
            self._add_sessions(is_new, version),
            self._add_readings(is_new, version),
        )
        affected_networks = reduce(
            DataFrame.union, (df.select(*NETWORK_KEYS) for df in changed_dfs)
        ).distinct()
        session_slots = sessions.session_profile(
            self._slots.read(version, affected_networks), settings=self._data.settings
        )
        zone_slots = utilization.build_zone_profile(
            self._hours.read(version, affected_networks)
        )
        self.base.upsert(align_profiles(session_slots, zone_slots), version)

    def _add_sessions(self, is_new: Column, version: int) -> DataFrame:
        new_sessions = self._data.table("charging_sessions").filter(is_new)
        new_totals = sessions.aggregate_by_slot(sessions.clean_sessions(new_sessions))
        old_totals = self._slots.read(
            version - 1, matching=new_sessions.select(*NETWORK_KEYS).distinct()
        )
        return self._slots.upsert(
            new_totals.unionByName(old_totals)
            .groupBy(*NETWORK_KEYS, *SLOT_KEYS)
            .agg(*sessions.merged_session_aggregates()),
            version,
        )

    def _add_readings(self, is_new: Column, version: int) -> DataFrame:
        deliveries = self._data.feed.deliveries
        day = to_date("hour_start")
        timestamped_df = readings.with_timestamps(
            deliveries.filter(is_new), self._data.calendar
        )
        dated_df = timestamped_df.select(
            *deliveries.columns, hour("hour_start").alias("hour"), day.alias("day")
        )
        new_readings = self._output.write_parquet(
            dated_df, f"{_READINGS_TABLE}/version={version}", partition_by=["day"]
        )
        reported_hours = new_readings.groupBy(*ZONE_KEYS, "day").agg(
            expr("bit_count(bit_or(shiftleft(1, hour))) AS hours")
        )
        zone_days = materialize(
            self._zone_days(self._days.upsert(reported_hours, version), version)
        )

        # Collect the days as literals to enable partition pruning. The calendar bounds the size of the list.
        days = [row.day for row in zone_days.select("day").distinct().collect()]
        reader = self._data.spark.read.schema(f"{dated_df.schema.toDDL()}, version int")
        stored_readings = reader.parquet(self._output.path(_READINGS_TABLE))
        # All new readings are required, so only earlier versions are looked up, and they are scanned only once.
        required_readings = new_readings.dropna(subset=list(ZONE_KEYS)).select(
            *deliveries.columns
        )
        if version > 1:
            pruned_df = stored_readings.filter(
                (col("version") < version) & col("day").isin(days)
            )
            earlier_readings = pruned_df.join(
                zone_days.hint("shuffle_hash"), [*ZONE_KEYS, "day"], "left_semi"
            )
            required_readings = required_readings.unionByName(
                materialize(earlier_readings.select(*deliveries.columns))
            )
        revised_days = (
            zone_days.filter("is_revised").select(*NETWORK_KEYS, "day").distinct()
        )
        hourly_df = self._hourly_totals(required_readings).withColumn("day", day)
        return self._hours.upsert(
            hourly_df.join(revised_days, [*NETWORK_KEYS, "day"]), version
        )

    def _zone_days(self, new_days: DataFrame, version: int) -> DataFrame:
        """Return the days to read for each zone, with ``is_revised`` separating revised days from lookback days.

        A reading affects its own day and the days of its zone's next 35 readings. A day has at least as many
        readings as reported hours, so counting hours never underestimates the range in either direction.
        """
        day_window = Window.partitionBy(*ZONE_KEYS).orderBy("day")
        lookback = readings.ROLLING_WINDOW_READINGS - 1
        hours_through = col("hours_through")
        hours_before = hours_through - col("hours")
        history = (
            self._days.read(version, matching=new_days.select(*NETWORK_KEYS).distinct())
            .join(
                new_days.select(*ZONE_KEYS, "day", lit(True).alias("is_new")),
                [*ZONE_KEYS, "day"],
                "left",
            )
            .withColumn("hours_through", F.sum("hours").over(day_window))
        )
        hours_since_new = hours_before - F.max(when(col("is_new"), hours_through)).over(
            day_window
        )
        revised_days = history.withColumn(
            "is_revised", hours_since_new < lookback
        ).filter("is_revised")
        next_revised_offset = F.min(when(col("is_revised"), hours_before)).over(
            day_window.orderBy(desc("day"))
        )
        return (
            history.join(
                revised_days.select(*NETWORK_KEYS, "day", "is_revised").distinct(),
                [*NETWORK_KEYS, "day"],
                "left",
            )
            .withColumn("is_needed", next_revised_offset - hours_through < lookback)
            .filter("is_needed")
            .select(*ZONE_KEYS, "day", "is_revised")
        )

    def _hourly_totals(self, deliveries: DataFrame) -> DataFrame:
        return utilization.hourly_totals(
            replace(self._data.feed, deliveries=deliveries)
        )


def _build_ledger_entries(data: Datasets, output: Folder) -> list[Row]:
    """Build one ledger entry per week with arrivals, in chronological order.

    The base table needs both sessions and readings, so any earlier weeks are applied together
    with the first week by which both have arrived.
    """
    session_counts, reading_counts = (
        _count_weekly_arrivals(data, output, name)
        for name in ("charging_sessions", "zone_readings")
    )
    fingerprint = f"{data.settings}, zones {compute_checksum(data.feed.zones)}, calendar {compute_checksum(data.calendar)}"
    entries = []
    running_totals = Counter(sessions_so_far=0, readings_so_far=0)
    for week in sorted(session_counts | reading_counts):
        running_totals.update(
            sessions_so_far=session_counts[week], readings_so_far=reading_counts[week]
        )
        if all(running_totals.values()):
            entries.append(
                Row(
                    version=len(entries) + 1,
                    delivery_week=week,
                    **running_totals,
                    basis=fingerprint,
                )
            )
    return entries


def _count_weekly_arrivals(data: Datasets, output: Folder, name: str) -> Counter[date]:
    """Count an input's rows by arrival week. Previously counted files are reread only if any of them changed."""
    state_path = f"{_ARRIVALS_TABLE}/{name}"
    modified_at = unix_micros("file_modification_time")
    files, weekly_counts, watermark = (
        list_files(data.spark, data.inputs.path(name)),
        Counter(),
        -1,
    )
    if output.finished(state_path):
        saved_state = output.read_json(state_path, _ARRIVALS_SCHEMA).first()
        if saved_state.files == compute_checksum(
            files.filter(modified_at <= saved_state.counted_until)
        ):
            weekly_counts, watermark = (
                Counter(dict(zip(saved_state.weeks, saved_state.rows))),
                saved_state.counted_until,
            )

    (max_modified_at,) = files.agg(F.max(modified_at)).first()
    if max_modified_at is not None and max_modified_at > watermark:
        start, end = (
            timestamp_micros(lit(micros)) for micros in (watermark + 1, max_modified_at)
        )
        new_rows = data.inputs.table(
            name, col("_metadata.file_modification_time").between(start, end)
        )
        day = utc_date("received_at")
        weekly_counts.update(
            dict(new_rows.groupBy(date_sub(day, weekday(day))).count().collect())
        )
        new_state = {
            "files": compute_checksum(files),
            "weeks": list(weekly_counts),
            "rows": list(weekly_counts.values()),
        }
        output.write_json(
            create_single_row_df(
                data.spark, counted_until=max_modified_at, **new_state
            ),
            state_path,
        )
    return weekly_counts


def _read_ledger(output: Folder) -> list[Row]:
    return (
        output.read_json(f"{_LEDGER_TABLE}/*", _LEDGER_SCHEMA).collect()
        if output.exists(f"{_LEDGER_TABLE}/*")
        else []
    )


def _received_by_week_end(week_start: date) -> Column:
    return col("received_at") < datetime.combine(
        week_start + timedelta(weeks=1), time.min, UTC
    )
