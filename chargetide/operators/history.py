"""Tariff history (SCD Type 2): the versions of each slot's price across daily editions.

An edition is a UTC date on which a valid outlook was issued. Only its *changes* are stored: the slots
whose regime or price differs from the previous edition. The change log is append-only, because a
version's end date is derived from the start of the next. Windows are partitioned by slot, so each
partition has at most one row per day.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lag, last, lead, when

from chargetide.columns import NETWORK_KEYS, SLOT_KEYS
from chargetide.frames import get_latest_by_key, cumulative_window
from chargetide.functions.clock import utc_date
from chargetide.operators import pricing
from chargetide.settings import DEFAULTS, Settings
from chargetide.sources import schemas

# A price change of at most this much between consecutive editions does not create a new version.
PRICE_TOLERANCE = 1e-9

_SLOT_KEYS = (*NETWORK_KEYS, *SLOT_KEYS)


def assign_editions(outlooks: DataFrame) -> DataFrame:
    """Filter to valid outlooks and add ``edition``, the UTC date on which each was issued."""
    return outlooks.filter(pricing.is_valid_outlook()).withColumn(
        "edition", utc_date("issued_at")
    )


def compute_edition_changes(
    edition_outlooks: DataFrame,
    networks: DataFrame,
    published_changes: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute the tariff changes in ``edition_outlooks`` incrementally, continuing from ``published_changes``.

    A price change within the tolerance has ``opens`` set to false and starts no new version. It is still
    recorded, because the next change is measured against its ``edition_price``.
    """
    latest_outlooks = pricing.with_parameters(
        pricing.get_latest_outlooks(edition_outlooks, ["edition"]), networks, settings
    )
    priced_df = pricing.with_price(
        latest_outlooks, "u_pred", settings
    ).withColumnRenamed("p_new", "edition_price")
    combined_df = get_latest_by_key(
        published_changes, _SLOT_KEYS, ["edition"]
    ).unionByName(priced_df, allowMissingColumns=True)

    edition_window = Window.partitionBy(*_SLOT_KEYS).orderBy("edition")
    running_window = cumulative_window(_SLOT_KEYS, "edition")
    price = col("edition_price")
    opens_version = col("opens")
    price_changed = F.abs(price - lag(price).over(edition_window)) > PRICE_TOLERANCE
    tariff_changed = (
        ~col("regime").eqNullSafe(lag("regime").over(edition_window)) | price_changed
    )
    version_cols = {
        "version": F.sum(coalesce("version", opens_version.cast("int")))
        .over(running_window)
        .cast("int"),
        "p_new": last(
            coalesce("p_new", when(opens_version, price)), ignorenulls=True
        ).over(running_window),
    }
    return (
        combined_df.withColumn("opens", tariff_changed)
        .withColumn(
            "is_change",
            isnull("version")
            & (opens_version | (price != lag(price).over(edition_window))),
        )
        .withColumns(version_cols)
        .withColumn("previous_price", lag("p_new").over(edition_window))
        .filter("is_change")
        .select(*schemas.TARIFF_CHANGES.names)
    )


def build_tariff_versions(changes: DataFrame) -> DataFrame:
    """Return one row per version of each slot's tariff.

    ``valid_from`` is inclusive. ``valid_to`` is exclusive, and null for the current version.
    """
    valid_to = (
        lead("edition")
        .over(Window.partitionBy(*_SLOT_KEYS).orderBy("edition"))
        .alias("valid_to")
    )
    decision_cols = ("outlook_id", "u_pred", "regime", "p_new", "previous_price")
    return changes.filter("opens").select(
        *_SLOT_KEYS,
        "version",
        col("edition").alias("valid_from"),
        valid_to,
        *decision_cols
    )


def get_versions_as_of(history: DataFrame, as_of_date: date) -> DataFrame:
    """Return the versions from :func:`build_tariff_versions` that were in effect at the end of a UTC day."""
    return history.filter(
        (col("valid_from") <= as_of_date)
        & (isnull("valid_to") | (col("valid_to") > as_of_date))
    )
