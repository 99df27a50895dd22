"""Calendar dimension that maps each tick number to its local timestamp and slot."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, try_make_timestamp_ntz, when

from chargetide.functions.clock import local_slot_columns, is_weekend

_DATE_HOUR_COLUMNS = ("cal_year", "cal_month", "cal_day", "cal_hour")


def _make_timestamp() -> Column:
    # Check ranges explicitly because Spark accepts year 0, five-digit years and a seconds value of 60.
    in_range = col("cal_year").between(1, 9999) & col("cal_second").between(0, 59)
    return when(
        in_range,
        try_make_timestamp_ntz(*_DATE_HOUR_COLUMNS, "cal_minute", "cal_second"),
    )


def build_tick_calendar(time_index: DataFrame) -> DataFrame:
    """Return each tick's timestamp, hour and slot, dropping ticks whose date and time fields are invalid."""
    hour_start = try_make_timestamp_ntz(*_DATE_HOUR_COLUMNS, lit(0), lit(0))
    return (
        time_index.select(
            "tick", _make_timestamp().alias("ts"), hour_start.alias("hour_start")
        )
        .filter(col("ts").isNotNull())
        .withColumns(local_slot_columns("ts"))
        .withColumn("is_weekend", is_weekend(col("day_of_week")))
    )


def find_invalid_times(time_index: DataFrame) -> DataFrame:
    """Return the rows with an invalid timestamp, which :func:`build_tick_calendar` drops."""
    return time_index.filter(_make_timestamp().isNull())
