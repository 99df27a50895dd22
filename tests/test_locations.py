"""Tests for station utilization, session billing and nearest spare zone search."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from chargetide.operators import proximity, stations
from chargetide.sources import schemas
from tests.support import (
    MONDAY,
    assert_tables_equal,
    utc_timestamp,
    create_input_folder,
    table,
    time_index,
    values,
    make_zone_row,
)
from tests.test_plans import extract_shuffle_keys


def test_station_utilization_matches_brute_force_hourly_counts(spark):
    rng = random.Random(5)
    starts = rng.choices(range(200), k=40)
    intervals = [
        (rng.choice("ABC"), start, start + rng.choice([-2, 0, 1, 2, 9, 50]))
        for start in starts
    ]
    intervals += [
        ("D", 20, 24),
        ("D", 24, 48),
        ("D", 48, 50),
        ("D", 50, 51),
        ("D", 50, 51),
        ("unknown", 0, 5),
    ]
    rows = [
        (1, "s", station, utc_timestamp(hours=start), utc_timestamp(hours=end), 6.0)
        for station, start, end in intervals
    ]
    valid_intervals = [
        interval
        for interval in intervals
        if interval[1] < interval[2] and interval[0] != "unknown"
    ]
    concurrency = Counter(
        (station, hour)
        for station, start, end in valid_intervals
        for hour in range(start, end)
    )

    null_start_row = (1, "s", "A", None, utc_timestamp(), 1.0)
    daily_rows = stations.station_utilization(
        table(spark, schemas.SESSIONS, [*rows, null_start_row])
    ).collect()
    assert len(daily_rows) == len(
        {(station, hour // 24) for station, hour in concurrency}
    )
    assert sum(day.kwh for day in daily_rows) == pytest.approx(6 * len(valid_intervals))
    for day in daily_rows:
        day_start = 24 * (day.usage_date - utc_timestamp().date()).days
        hourly_counts = [
            concurrency[day.station_id, day_start + hour] for hour in range(24)
        ]
        overlapping = [
            s
            for s, start, end in valid_intervals
            if s == day.station_id and start < day_start + 24 and end > day_start
        ]
        assert day.busy_seconds == 3600 * sum(n > 0 for n in hourly_counts)
        assert (day.max_concurrent, day.sessions_count) == (
            max(hourly_counts),
            len(overlapping),
        )


def test_very_long_session_is_exploded_into_days_across_partitions(spark):
    long_session_df = table(
        spark,
        schemas.SESSIONS,
        [
            (
                1,
                "s",
                "A",
                utc_timestamp(hours=18),
                utc_timestamp(days=100_000, hours=6),
                9.0,
            )
        ],
    )
    totals = (
        stations.station_utilization(long_session_df)
        .agg(count("*"), F.sum("utilization"), F.sum("kwh"))
        .first()
    )
    assert totals == pytest.approx((100_001, 99_999.5, 9.0), rel=1e-9)
    assert (
        stations._explode_session_days(long_session_df)
        .select(spark_partition_id())
        .distinct()
        .count()
        == 8
    )


def test_billing_falls_back_to_flat_tariff_when_time_or_price_is_missing(spark):
    kwh_by_start = {
        utc_timestamp(minutes=5): 2.0,
        utc_timestamp(hours=1): -1.0,
        None: 4.0,
    }
    rows = [(1, "s", "A", start, None, kwh) for start, kwh in kwh_by_start.items()]
    prices_df = table(
        spark,
        "network_id long, hour_of_day int, day_of_week int, p_new double",
        [(1, 0, 0, 20.0)],
    )
    (bill,) = stations.bill_sessions(
        table(spark, schemas.SESSIONS, rows + rows[:1]), prices_df
    ).collect()
    assert tuple(bill) == (1, "A", 4, 2, 7.0, 105.0, 125.0, 31.25)


def create_zone_input_folder(folder, readings_by_zone):
    rows = [
        (1, zone_id, *reading, 1.0, utc_timestamp())
        for zone_id, readings_by_tick in readings_by_zone.items()
        for reading in readings_by_tick.items()
    ]
    zone_rows = [make_zone_row(zone_id) for zone_id in readings_by_zone]
    return create_input_folder(
        folder, time_index=time_index(48), charging_zones=zone_rows, zone_readings=rows
    )


def test_nearest_spare_zone_matches_brute_force_search(spark):
    rng = random.Random(1)
    # Cover a dense cluster, both sides of the antimeridian, a pole and duplicate coordinates, then invalid coordinates.
    coords = [(rng.gauss(114, 0.05), rng.gauss(22, 0.05)) for _ in range(60)]
    coords += [
        (rng.choice([-1, 1]) * rng.uniform(179.9, 180), rng.uniform(-1, 1))
        for _ in range(20)
    ]
    coords += [(rng.uniform(-180, 180), rng.uniform(89, 90)) for _ in range(20)] + [
        (5.0, 5.0)
    ] * 10
    valid_coords = dict(enumerate(coords))
    coords += [(None, 0.0), (181.0, 0.0), (0.0, float("nan"))] * 3
    utilization_by_zone = {
        zone_id: rng.choice([0.2, 0.8, 0.81, 1.3, None])
        for zone_id in range(len(coords) + 4)
    }
    rows = [
        (1, zone_id, MONDAY, utilization)
        for zone_id, utilization in utilization_by_zone.items()
    ]
    rows += [
        (2, 0, MONDAY, 0.9),
        (2, 70, MONDAY, 0.1),
        (3, 0, MONDAY, 0.9),
        (3, 1, MONDAY.replace(hour=1), 0.1),
    ]

    def great_circle_km(zone_a, zone_b):
        endpoints = [
            map(math.radians, valid_coords[zone_id]) for zone_id in (zone_a, zone_b)
        ]
        points = [
            (
                math.cos(lat) * math.cos(lon),
                math.cos(lat) * math.sin(lon),
                math.sin(lat),
            )
            for lon, lat in endpoints
        ]
        return round(2 * 6371 * math.asin(math.dist(*points) / 2), 6)

    def build_expected_row(zone_id):
        candidates = [
            (great_circle_km(zone_id, other_id), other_id)
            for other_id in valid_coords
            if zone_id in valid_coords and utilization_by_zone[other_id] in (0.2, 0.8)
        ]
        return (1, zone_id, *min(candidates, default=(None, None)))

    zone_hours_df = table(
        spark,
        "network_id long, zone_id long, hour_start timestamp_ntz, utilization double",
        rows,
    )
    zones_df = table(
        spark,
        "charging_zones",
        [
            make_zone_row(zone_id, lon=lon, lat=lat)
            for zone_id, (lon, lat) in enumerate(coords)
        ],
    )
    result_df = proximity.find_nearest_spare_zones(zone_hours_df, zones_df).withColumn(
        "km", F.round("distance_km", 6)
    )
    assert values(
        result_df,
        "network_id",
        "zone_id",
        "km",
        "spare_zone_id",
        by=["network_id", "zone_id"],
    ) == [
        *(
            build_expected_row(zone_id)
            for zone_id, utilization in utilization_by_zone.items()
            if utilization in (0.81, 1.3)
        ),
        (2, 0, great_circle_km(0, 70), 70),
        (3, 0, None, None),
    ]


def test_dense_cluster_search_prunes_candidate_pairs(spark, monkeypatch):
    # 4,000 spare zones within about a kilometre. Of the 400 overloaded zones, half are in that cluster and half far away.
    rng, num_spare = np.random.default_rng(1), 4000
    coords = np.vstack(
        [
            rng.normal((114, 22), 0.003, (num_spare + 200, 2)),
            rng.normal((110, 25), 2, (200, 2)),
        ]
    )
    rows = [
        (1, zone_id, MONDAY, 0.5 if zone_id < num_spare else 0.9)
        for zone_id in range(len(coords))
    ]
    zone_hours_df = table(
        spark,
        "network_id long, zone_id long, hour_start timestamp_ntz, utilization double",
        rows,
    )
    zones_df = table(
        spark,
        "charging_zones",
        [
            make_zone_row(zone_id, lon=lon, lat=lat)
            for zone_id, (lon, lat) in enumerate(coords)
        ],
    )
    original_candidate_pairs = proximity.candidate_pairs
    pair_counts = []

    def spy_candidate_pairs(*args):
        pairs_df = original_candidate_pairs(*args)
        pair_counts.append(pairs_df.count())
        return pairs_df

    monkeypatch.setattr(proximity, "candidate_pairs", spy_candidate_pairs)
    lon, lat = np.radians(coords).T
    points = np.column_stack(
        [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)]
    )
    expected_ids = [
        np.linalg.norm(points[:num_spare] - point, axis=1).argmin()
        for point in points[num_spare:]
    ]
    assert (
        values(
            proximity.find_nearest_spare_zones(zone_hours_df, zones_df),
            "spare_zone_id",
            by="zone_id",
        )
        == expected_ids
    )
    assert pair_counts[0] < 0.02 * num_spare * len(expected_ids)


def test_small_network_search_uses_one_shuffle_and_matches_bounding_box_search(
    spark, monkeypatch, written_plans
):
    rng = random.Random(2)
    coord_choices = [
        (None, 0.0),
        (5.0, 5.0),
        (5.0, 6.0),
        (5.0, 4.0),
        (179.9, 0.0),
        (-179.9, 0.0),
    ]
    zone_coords = enumerate(rng.choices(coord_choices, k=200))
    zones_df = table(
        spark,
        "charging_zones",
        [
            make_zone_row(zone_id, lon=lon, lat=lat)
            for zone_id, (lon, lat) in zone_coords
        ],
    )
    rows = [
        (rng.randrange(30), zone_id, MONDAY, rng.choice([0.2, 0.8, 0.81, 1.3, None]))
        for zone_id in range(210)
    ]
    zone_hours_df = table(
        spark,
        "network_id long, zone_id long, hour_start timestamp_ntz, utilization double",
        rows,
    )

    result_df = proximity.find_nearest_spare_zones(zone_hours_df, zones_df)
    assert extract_shuffle_keys(written_plans.popitem()[1]) == [
        ["network_id", "hour_start"]
    ]
    monkeypatch.setattr(proximity, "_ZONES_PER_SMALL_NETWORK", 0)
    assert_tables_equal(
        result_df, proximity.find_nearest_spare_zones(zone_hours_df, zones_df)
    )
