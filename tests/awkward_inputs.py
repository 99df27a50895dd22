"""Synthetic edge-case input tables that satisfy only the minimal schema constraints."""

import json
import random

from tests.support import utc_timestamp, create_input_folder, time_index

NAN, INFINITY = float("nan"), float("inf")
MAX_ID = 2**63 - 1

NETWORK_IDS = (-MAX_ID, 0, 1, 2, 3, MAX_ID)
ZONE_IDS = (-5, 0, 1, 2, 3, 4, 5, 6, 7, MAX_ID)
NUM_TICKS = 500


def write_edge_case_inputs(folder, seed: int = 0) -> str:
    """Write all ten input tables with many nulls, ties, duplicates, extreme ids and boundary values."""
    draw = random.Random(seed)
    generators = {
        "networks": _generate_networks,
        "charging_zones": _zones,
        "time_index": _calendar,
        "zone_readings": _generate_readings,
        "charging_sessions": _generate_sessions,
        "session_files": _generate_session_files,
        "matrix_files": _generate_matrix_files,
        "utilization_outlooks": _generate_outlooks,
        "advice_replies": _generate_replies,
        "tariff_scenarios": _generate_scenarios,
    }
    return create_input_folder(
        folder, **{name: generate(draw) for name, generate in generators.items()}
    )


def _maybe_edge_case(draw, default, *edge_cases):
    return draw.choice(edge_cases) if draw.random() < 0.15 else default


def _maybe_dirty_number(draw, default):
    return _maybe_edge_case(
        draw, default, None, NAN, INFINITY, -INFINITY, -1.0, 0.0, -0.0
    )


def _generate_networks(draw):
    time_zones = [
        "America/New_York",
        "Australia/Lord_Howe",
        " UTC",
        None,
        "Asia/Kolkata",
    ]
    param_sets = [
        (0.1, 1.0, 10.0),
        (None, None, None),
        (5.0, 10.0, 1.0),
        (NAN, INFINITY, 4.0),
        (2.0, None, None),
    ]
    return [
        (network_id, None, tz, *params)
        for network_id, tz, params in zip(
            NETWORK_IDS, draw.sample(time_zones, 5), param_sets
        )
    ]


def _zones(draw):
    capacities = [10, 25, 50, 7, 0, None, -4, 13, 10]
    return [
        {
            "zone_id": zone_id,
            "network_id": draw.choice(NETWORK_IDS),
            "capacity": capacity,
            "fast_count": draw.choice([None, -1, 0, 3]),
            "area": draw.choice([None, 0.0, -2.0, 0.7, INFINITY]),
            "cbd": draw.choice([None, 0, 1, 2]),
            "dynamic_pricing": draw.choice([None, 0, 1, -1]),
        }
        for zone_id, capacity in zip(ZONE_IDS, capacities)
    ]


def _calendar(draw):
    """Generate a time index spanning a DST transition, with shuffled ticks and some duplicate or invalid times."""
    times = [row[1:] for row in time_index(NUM_TICKS, minutes=40)]
    invalid_times = [
        (2025, 2, 30, 0, 0, 0),
        (2025, 3, 24, 0, 0, 60),
        (0, 1, 1, 0, 0, 0),
        (2**31 - 1, -1, 0, 24, 60, 0),
    ]
    dirty_times = [
        _maybe_edge_case(draw, time, draw.choice(times), draw.choice(invalid_times))
        for time in times
    ]
    return [
        (tick, *time)
        for tick, time in zip(draw.sample(range(NUM_TICKS), NUM_TICKS), dirty_times)
    ]


def _generate_readings(draw):
    rows = []
    for _ in range(9000):
        network_id = draw.choice(NETWORK_IDS)
        tick = _maybe_edge_case(draw, draw.randrange(NUM_TICKS), 7, 7, -MAX_ID, MAX_ID)
        occupancy = (
            None
            if network_id == 3 and tick % 3
            else _maybe_dirty_number(draw, float(draw.randrange(13)))
        )
        volume = (
            None
            if network_id == 0
            else _maybe_dirty_number(draw, round(draw.uniform(0, 30), 2))
        )
        rows.append(
            (
                network_id,
                draw.choice(ZONE_IDS),
                tick,
                occupancy,
                volume,
                utc_timestamp(days=draw.choice([-1, -1, 7, 15])),
            )
        )
    return rows + rows[:500]


def _generate_timestamp_string(draw, timestamp):
    formats = [
        "%Y-%m-%dT%H:%M:%SZ",
        " %Y-%m-%d %H:%M:%S.%f ",
        "%Y-%m-%dT%H:%M:%S-03:30",
        "Fri, %d %b %Y %H:%M:%S GMT",
    ]
    return _maybe_edge_case(
        draw,
        timestamp.strftime(draw.choice(formats)),
        None,
        "",
        "17",
        "2025-04-31 00:00:00",
        "2025-03-24",
    )


def _generate_sessions(draw):
    rows = []
    for _ in range(3000):
        start = 30 * draw.randrange(1500)
        end = start + draw.choice([-30, 0, 30, 300, 4000])
        timestamps = (
            _generate_timestamp_string(draw, utc_timestamp(minutes=minute))
            for minute in (start, end)
        )
        station_id = draw.choice([None, "", "unknown", "A", "a", " A", 'q"\n,', "站"])
        ids = (
            _maybe_edge_case(draw, str(draw.randrange(2000)), None, "", " "),
            draw.choice(NETWORK_IDS),
            station_id,
        )
        rows.append(
            (
                *ids,
                *timestamps,
                _maybe_dirty_number(draw, round(draw.uniform(0, 40), 3)),
                utc_timestamp(days=draw.randrange(-8, 14)),
            )
        )
    return rows + rows[:200]


def _generate_session_files(draw):
    def make_record():
        fields = {
            "sessionID": _maybe_edge_case(draw, str(draw.randrange(60)), None, 4, ""),
            "stationID": _maybe_edge_case(draw, "A", None, 4, "unknown", ["A"]),
            "connectionTime": _generate_timestamp_string(
                draw, utc_timestamp(hours=draw.randrange(300))
            ),
            "disconnectTime": _maybe_edge_case(
                draw, None, 4, {}, "2025-03-24T00:00:00"
            ),
            "kWhDelivered": _maybe_edge_case(
                draw, draw.uniform(-1, 30), None, "1e1", "7.", "seven", True, [1]
            ),
        }
        return _maybe_edge_case(
            draw,
            {name: value for name, value in fields.items() if draw.random() < 0.97},
            None,
            1,
            [],
        )

    def make_body():
        records = [make_record() for _ in range(40)]
        text = json.dumps(
            _maybe_edge_case(draw, records, {"sessions": records}, {"x": records})
        )
        return _maybe_edge_case(
            draw,
            text,
            None,
            "",
            "[]",
            text[:-3],
            text + text,
            text[:-1] + ",]",
            "[NaN]",
        )

    return [
        (
            file_id,
            draw.choice(NETWORK_IDS[:3]),
            make_body(),
            utc_timestamp(days=draw.randrange(3)),
        )
        for file_id in range(-30, 30)
    ]


def _generate_matrix_files(draw):
    def make_line(first_cell, make_cell):
        return ",".join(
            [
                first_cell,
                *(make_cell() for _ in range(_maybe_edge_case(draw, 5, 0, 2, 8))),
            ]
        )

    def make_body():
        header = make_line(
            "t",
            lambda: _maybe_edge_case(
                draw, str(draw.randrange(8)), "", "-1", " 02 ", "9" * 19
            ),
        )
        dirty_cells = ("", "NaN", "inf", " -2 ", "1e999", "+.5e1", "0x1")
        ticks = (
            _maybe_edge_case(
                draw, str(draw.randrange(NUM_TICKS)), "", "t", "1.0", "9" * 18
            )
            for _ in range(60)
        )
        lines = (
            make_line(
                tick,
                lambda: _maybe_edge_case(draw, str(draw.randrange(12)), *dirty_cells),
            )
            for tick in ticks
        )
        return _maybe_edge_case(
            draw, draw.choice(["\n", "\r\n"]).join([header, *lines]), None, "", header
        )

    kinds = ("occupancy", "volume", "Volume")
    return [
        (
            n,
            draw.choice(NETWORK_IDS[:3]),
            draw.choice(kinds),
            make_body(),
            utc_timestamp(days=draw.randrange(2)),
        )
        for n in range(60)
    ]


def _generate_outlooks(draw):
    def make_utilization():
        return _maybe_dirty_number(
            draw,
            draw.choice(
                [0.264, 0.36, 0.45, 0.48, 0.558, 55.0, round(draw.random(), 4)]
            ),
        )

    slots = (
        (draw.choice(NETWORK_IDS), draw.randrange(-1, 8), draw.randrange(-1, 25))
        for _ in range(3000)
    )
    rows = [
        (outlook_id, *slot, make_utilization(), utc_timestamp(days=draw.randrange(2)))
        for outlook_id, slot in enumerate(slots)
    ]
    return rows + rows[:100]


def _generate_replies(draw):
    def make_reply():
        fields = {
            "regime": draw.choice(["surge", "neutral", "discount", "SURGE", None, 1]),
            "rationale": "``{why}\n",
        }
        for name in ("delta_epsilon", "delta_alpha", "delta_beta"):
            fields[name] = _maybe_edge_case(
                draw,
                draw.uniform(-0.2, 0.2),
                None,
                True,
                "0.01 ",
                "x",
                [],
                [-1],
                [None],
                {"a": 1},
            )
        text = json.dumps(
            {name: value for name, value in fields.items() if draw.random() < 0.9}
        )
        malformed = (
            None,
            "",
            text[:-1],
            f"{text} {text}",
            text.replace('"', "'"),
            text[:-1] + ', "regime": "surge"}',
        )
        return _maybe_edge_case(
            draw,
            draw.choice([text, f"```json\n{text}\n```", f"So: ```{text}"]),
            *malformed,
        )

    kinds = ("regime", "delta", "Delta")
    request_keys = (
        (draw.choice(NETWORK_IDS), draw.randrange(-1, 170), draw.choice(kinds))
        for _ in range(3000)
    )
    rows = [
        (reply_id, *key, draw.randrange(3), make_reply(), utc_timestamp())
        for reply_id, key in enumerate(request_keys)
    ]
    return rows + rows[:100]


def _generate_scenarios(draw):
    defaults = (14.0, 9.0, 25.0, 0.3, 0.6, 1.5, 2.0, 9.0)
    return [
        (
            n,
            None,
            *(
                draw.choice([None, _maybe_dirty_number(draw, value)])
                for value in defaults
            ),
        )
        for n in range(-10, 10)
    ]
