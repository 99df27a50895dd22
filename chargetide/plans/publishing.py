"""Jobs that publish tariffs and the base table while preserving the last good version, with rollback support."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, lit

from chargetide.frames import empty, create_single_row_df
from chargetide.operators import history, revisions
from chargetide.plans import outputs
from chargetide.plans.datasets import Datasets
from chargetide.settings import DEFAULTS, Settings
from chargetide.sources import schemas
from chargetide.sources.inputs import InputDir
from chargetide.sources.storage import Folder, MissingInputError, materialize

log = logging.getLogger(__name__)


def publish_tariff_history(
    spark: SparkSession,
    input_dir: InputDir,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish daily tariff snapshots in order, and return every version of each slot's price with its effective dates.

    Each snapshot (``edition``) is written atomically and is immutable, so an interrupted run resumes from the
    next snapshot and readers always see the last good tariffs. A late-arriving outlook whose date has already
    been published takes effect in the next snapshot.
    """
    data = Datasets(spark, input_dir)
    output = Folder(spark, output_dir)
    outputs.report_rejected_networks(output, data.networks, settings)
    outlooks = history.assign_editions(data.table("utilization_outlooks"))
    published_dates = _list_snapshot_dates(output)
    unpublished = (
        outlooks.filter(col("edition") > published_dates[-1])
        if published_dates
        else outlooks
    )
    if pending_dates := sorted(
        row.edition for row in unpublished.select("edition").distinct().collect()
    ):
        outlooks = outlooks.withColumn(
            "edition", greatest("edition", lit(pending_dates[0]))
        )
        changes = history.compute_edition_changes(
            outlooks,
            data.networks,
            _read_tariff_changes(output, published_dates),
            settings,
        )
        changes = Folder(spark).write_parquet(
            changes, "changes", partition_by=["edition"]
        )
        for snapshot_date in pending_dates:
            log.info("Publishing the edition of %s", snapshot_date)
            output.write_parquet(
                changes.filter(col("edition") == snapshot_date),
                _snapshot_table_name(snapshot_date),
            )
    return stored_tariff_history(spark, output.root)


def stored_tariff_history(
    spark: SparkSession, output_dir: str, as_of_date: date | None = None
) -> DataFrame:
    """Read all published tariff versions, or only those in effect on ``as_of_date``."""
    output = Folder(spark, output_dir)
    versions = history.build_tariff_versions(
        _read_tariff_changes(output, _list_snapshot_dates(output))
    )
    return (
        versions
        if as_of_date is None
        else history.get_versions_as_of(versions, as_of_date)
    )


def publish_audited_base(
    spark: SparkSession,
    input_dir: InputDir,
    output_dir: str,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Rebuild the base table, audit it against the stored one, publish passing networks, and return all audit results.

    A network that lost too many slots or sessions, or whose utilization changed sharply, keeps its stored rows. The
    write is skipped if no network is new or revised. Use ``analytical_base`` to overwrite the table without an audit.
    """
    output = Folder(spark, output_dir)
    rebuilt_base = materialize(Datasets(spark, input_dir, settings).base)
    try:
        stored_base = outputs.read_base(output)
    except MissingInputError:
        stored_base = empty(spark, rebuilt_base.schema)
    audit_results = materialize(revisions.audit(stored_base, rebuilt_base, settings))
    if held_count := audit_results.filter(col("verdict") == revisions.HELD).count():
        log.warning(
            "%d networks keep their stored base; see %s",
            held_count,
            output.path(outputs.BASE_AUDIT),
        )
    if not (
        accepted_networks := revisions.filter_accepted_networks(audit_results)
    ).isEmpty():
        outputs.write_base(
            output, revisions.revise(stored_base, rebuilt_base, accepted_networks)
        )
    return output.write_csv(audit_results, outputs.BASE_AUDIT)


def restore_table(
    spark: SparkSession, output_dir: str, table: str, version: str | None = None
) -> DataFrame:
    """Roll back a table to a previous version, by default the most recent one. No data is copied or deleted."""
    return create_single_row_df(
        spark,
        table=table,
        restored_version=Folder(spark, output_dir).restore(table, version),
    )


def _snapshot_table_name(snapshot_date: date | str) -> str:
    return f"{outputs.TARIFF_HISTORY}/{snapshot_date}"


def _list_snapshot_dates(output: Folder) -> list[date]:
    return sorted(
        map(date.fromisoformat, output.finished(_snapshot_table_name("[0-9]*")))
    )


def _read_tariff_changes(output: Folder, snapshot_dates: list[date]) -> DataFrame:
    if not snapshot_dates:
        return empty(output.spark, schemas.TARIFF_CHANGES)
    return output.spark.read.schema(schemas.TARIFF_CHANGES).parquet(
        *(output.path(_snapshot_table_name(day)) for day in snapshot_dates)
    )
