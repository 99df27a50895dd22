"""Explicit schemas for the input tables and for the outputs that downstream jobs read."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BIGINT = LongType()
INT = IntegerType()
DOUBLE = DoubleType()
STRING = StringType()
BOOLEAN = BooleanType()
TIMESTAMP = TimestampType()


def _build_schema(**column_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


INPUTS = {
    "networks": _build_schema(
        network_id=BIGINT,
        network_name=STRING,
        time_zone=STRING,
        epsilon=DOUBLE,
        alpha=DOUBLE,
        beta=DOUBLE,
    ),
    "charging_zones": _build_schema(
        zone_id=BIGINT,
        network_id=BIGINT,
        capacity=INT,
        fast_count=INT,
        slow_count=INT,
        area=DOUBLE,
        lon=DOUBLE,
        lat=DOUBLE,
        cbd=INT,
        dynamic_pricing=INT,
    ),
    "time_index": _build_schema(
        tick=BIGINT,
        cal_year=INT,
        cal_month=INT,
        cal_day=INT,
        cal_hour=INT,
        cal_minute=INT,
        cal_second=INT,
    ),
    "zone_readings": _build_schema(
        network_id=BIGINT,
        zone_id=BIGINT,
        tick=BIGINT,
        occupancy=DOUBLE,
        volume=DOUBLE,
        received_at=TIMESTAMP,
    ),
    "charging_sessions": _build_schema(
        session_id=STRING,
        network_id=BIGINT,
        station_id=STRING,
        connection_time=STRING,
        disconnect_time=STRING,
        kwh_delivered=DOUBLE,
        received_at=TIMESTAMP,
    ),
    "session_files": _build_schema(
        file_id=BIGINT, network_id=BIGINT, body=STRING, received_at=TIMESTAMP
    ),
    "matrix_files": _build_schema(
        file_id=BIGINT,
        network_id=BIGINT,
        matrix_kind=STRING,
        body=STRING,
        received_at=TIMESTAMP,
    ),
    "utilization_outlooks": _build_schema(
        outlook_id=BIGINT,
        network_id=BIGINT,
        day_of_week=INT,
        hour_of_day=INT,
        expected_utilization=DOUBLE,
        issued_at=TIMESTAMP,
    ),
    "advice_replies": _build_schema(
        reply_id=BIGINT,
        network_id=BIGINT,
        step=BIGINT,
        kind=STRING,
        attempt=INT,
        reply=STRING,
        received_at=TIMESTAMP,
    ),
    "tariff_scenarios": _build_schema(
        scenario_id=BIGINT,
        scenario_name=STRING,
        baseline_tariff=DOUBLE,
        price_floor=DOUBLE,
        price_cap=DOUBLE,
        discount_threshold=DOUBLE,
        surge_threshold=DOUBLE,
        epsilon=DOUBLE,
        alpha=DOUBLE,
        beta=DOUBLE,
    ),
}

SESSIONS = _build_schema(
    network_id=BIGINT,
    session_id=STRING,
    station_id=STRING,
    connected_at=TIMESTAMP,
    disconnected_at=TIMESTAMP,
    kwh=DOUBLE,
)

BASE = _build_schema(
    network_id=BIGINT,
    time_step=BIGINT,
    hour_of_day=INT,
    day_of_week=INT,
    is_weekend=INT,
    is_peak_hour=INT,
    sessions_count=BIGINT,
    total_kwh=DOUBLE,
    avg_kwh_per_session=DOUBLE,
    base_revenue=DOUBLE,
    mean_utilization=DOUBLE,
    total_volume=DOUBLE,
    rolling_3h_volume=DOUBLE,
    queue_length_proxy=DOUBLE,
    occupancy_density=DOUBLE,
    capacity=DOUBLE,
    fast_count=DOUBLE,
    cbd=INT,
    dynamic_pricing=INT,
)

OUTCOMES = _build_schema(
    network_id=BIGINT,
    step=BIGINT,
    time_step=BIGINT,
    hour_of_day=INT,
    is_peak_hour=INT,
    u_pred=DOUBLE,
    u_actual=DOUBLE,
    q_pred=DOUBLE,
    q_actual=DOUBLE,
    epsilon=DOUBLE,
    alpha=DOUBLE,
    beta=DOUBLE,
    regime=STRING,
    p_new=DOUBLE,
    demand_shift=DOUBLE,
    revenue_baseline=DOUBLE,
    revenue_new=DOUBLE,
    revenue_gain_pct=DOUBLE,
    utilization_new=DOUBLE,
    reward=DOUBLE,
    pricing_efficiency=DOUBLE,
    converged=BOOLEAN,
)

TARIFFS = _build_schema(
    network_id=BIGINT,
    time_step=BIGINT,
    hour_of_day=INT,
    day_of_week=INT,
    u_actual=DOUBLE,
    u_pred=DOUBLE,
    epsilon=DOUBLE,
    alpha=DOUBLE,
    beta=DOUBLE,
    regime=STRING,
    p_new=DOUBLE,
    revenue_baseline=DOUBLE,
    revenue_new=DOUBLE,
)

TARIFF_CHANGES = _build_schema(
    network_id=BIGINT,
    hour_of_day=INT,
    day_of_week=INT,
    opens=BOOLEAN,
    version=INT,
    outlook_id=BIGINT,
    u_pred=DOUBLE,
    regime=STRING,
    p_new=DOUBLE,
    previous_price=DOUBLE,
    edition_price=DOUBLE,
    edition=DateType(),
)

HEADLINE_SCORES = _build_schema(
    network_id=BIGINT,
    n_samples=BIGINT,
    off_peak_before=BIGINT,
    rmse=DOUBLE,
    revenue_gain_pct=DOUBLE,
    pricing_efficiency_dynamic=DOUBLE,
)
