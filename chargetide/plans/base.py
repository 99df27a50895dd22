"""Jobs that build, write and load the analytical base table."""

from pyspark.sql import DataFrame, SparkSession

from chargetide.columns import NETWORK_KEYS, SLOT_KEYS
from chargetide.operators import base
from chargetide.operators.readings import ZoneFeed, readings_from_cells
from chargetide.plans import outputs
from chargetide.plans.datasets import Datasets
from chargetide.plans.ingest import ingest_matrix_files, ingest_session_files
from chargetide.settings import DEFAULTS, Settings
from chargetide.sources.inputs import InputDir
from chargetide.sources.storage import Folder


def analytical_base(
    spark: SparkSession,
    input_dir: InputDir,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Aggregate sessions and zone readings per network and hour of the week, and write the result as CSV."""
    return outputs.write_base(
        Folder(spark, output_dir), Datasets(spark, input_dir, settings).base
    )


def rebuild_base_from_files(
    spark: SparkSession,
    input_dir: InputDir,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build and write the base table from raw session JSON and matrix CSV files, quarantining malformed input."""
    data = Datasets(spark, input_dir)
    output = Folder(spark, output_dir)
    zones = data.table("charging_zones")
    calendar = data.calendar
    sessions = ingest_session_files(data, output)
    feed = ZoneFeed(
        ingest_matrix_files(data, output), zones, calendar, resolve=readings_from_cells
    )
    return outputs.write_base(
        output, base.analytical_base(sessions, feed, settings=settings)
    )


def pooled_base(
    spark: SparkSession, input_dir: InputDir, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the base table with all networks pooled into a single series."""
    data = Datasets(spark, input_dir)
    return base.analytical_base(data.sessions, data.feed, keys=(), settings=settings)


def load_stored_base(
    spark: SparkSession,
    input_dir: InputDir,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write the base table and read it back, forward-filling missing utilization and adding unit ratios."""
    output = Folder(spark, output_dir)
    analytical_base(spark, input_dir, output.root, settings)
    return base.with_unit_ratios(base.forward_fill(outputs.read_base(output))).select(
        *NETWORK_KEYS,
        "time_step",
        *SLOT_KEYS,
        "is_peak_hour",
        "mean_utilization",
        "was_filled",
        "revenue_per_kwh",
        "revenue_per_session",
        "kwh_per_session",
    )
