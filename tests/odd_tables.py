"""Synthetic input tables covering real-world data quality issues.

All corrupt lines, request bodies and values are synthetic test data. Each table is shuffled across
several files, contains duplicate rows where those can occur, and is heavily skewed towards one key.
"""

from __future__ import annotations

import json
import random
from datetime import UTC, datetime, timedelta

from tests.builders import (
    INF,
    NAN,
    append_parquet_file,
    make_fleet_readings,
    add_sequential_ids,
    make_reading,
    text_line,
    make_degraded_reading,
)

# Daylight saving time (+1 hour) starts in the test time zone at 14:00 UTC on this day.
START = datetime(2025, 9, 27, 13, 50, tzinfo=UTC)
NULL_AND_NON_FINITE_VALUES = (None, NAN, INF, -INF)


def _maybe_edge_case(chance, default, *edge_cases):
    return chance.choice(edge_cases) if chance.random() < 0.15 else default


def _random_timestamp(chance):
    random_offset = timedelta(seconds=chance.uniform(0, 1500))
    return START + chance.choice(
        [random_offset, timedelta(minutes=chance.randrange(20)), timedelta(minutes=5)]
    )


def readings(chance):
    rows = make_fleet_readings(
        {1: 150, 2: 61, 3: 31, 4: 30, 5: 12, 6: 11, 7: 10, 8: 1, 2**62: 45}
    )
    for row in rows:
        if row["engine_id"] == 1:
            row["cycle"] += 10**5 * min(row["cycle"] // 3, 12)
        if row["engine_id"] == 2 and 20 < row["cycle"] < 45:
            row["s8"] = 2388.06
    on_time = [row for row in rows if chance.random() > 0.1]
    delayed = [row for row in rows if row not in on_time]
    corrected = [row | {"s2": row["s2"] + 1} for row in chance.sample(rows, 25)]
    faults = [
        {name: value}
        for name in ("op1", "s5", "s21")
        for value in NULL_AND_NON_FINITE_VALUES
    ]
    faults += [
        {key: value} for key in ("engine_id", "cycle") for value in (None, 0, -3)
    ]
    late_arrivals = (
        delayed + corrected + [chance.choice(rows) | fault for fault in faults]
    )
    chance.shuffle(late_arrivals)
    timestamped_rows = [
        row | {"recorded_at": _maybe_edge_case(chance, _random_timestamp(chance), None)}
        for row in on_time + late_arrivals
    ]
    return add_sequential_ids(timestamped_rows, start=2**60)


def train_lines(chance):
    valid = [
        text_line(row) for row in make_fleet_readings({3: 40, 12: 15, 2**63 - 1: 2})
    ]
    fields = valid[4].split()

    def replace_field(index, text):
        return " ".join([*fields[:index], text, *fields[index + 1 :]])

    numbers = "NaN n/a 1e999 -1e999 7.5f 1d 1,5 0x10 Infinity 1e . +-1 ٣ 1_0"
    numbers += " +1.5 1E-2 .5 5. 007 1e-999"
    keys = f"0 -1 +3 3.0 0003 {2**63} {'0' * 30}12 ٣"
    edge_cases = [
        "",
        " \t\r",
        "engine cycle op1",
        valid[0][:40],
        valid[1] + valid[2],
        "x" * 5000,
        "1 " * 3000,
    ]
    edge_cases += [
        f"\t {valid[5]}  \r",
        valid[6].replace(" ", " \t\x0b\x0c"),
        valid[7].replace(" ", "\xa0", 1),
    ]
    edge_cases += [valid[8] + "\x85", valid[9] + "\u2028", valid[10] + "\x00"]
    edge_cases += [
        replace_field(chance.randrange(2, 26), text) for text in numbers.split()
    ]
    edge_cases += [
        replace_field(index, text) for index in (0, 1) for text in keys.split()
    ]
    return add_sequential_ids(
        [
            {"line": line, "file_name": f"run {n // 40}.txt"}
            for n, line in enumerate(valid + edge_cases)
        ],
        "line_id",
    )


def final_rul(_):
    lines = {
        1: "112 \r",
        2: "\t7",
        3: "-4",
        4: "3.5",
        5: "",
        6: "1234567890",
        7: "000000030",
        99: "5",
    }
    return [{"line_no": line_no, "line": line} for line_no, line in lines.items()]


def _window(chance, length, cycles_left=60):
    return [
        make_degraded_reading(chance, n + 1, cycles_left + length - n)
        for n in range(length)
    ]


def score_requests(chance):
    shuffled = chance.sample(_window(chance, 15) * 2, 30)
    windows = [
        _window(chance, length) for length in (0, 1, 9, 10, 11, 12, 14, 15, 30, 50, 51)
    ]
    windows += [
        None,
        shuffled,
        [make_reading(4, 2388.06)] * 20,
        [None],
        [*shuffled, make_reading(0)],
        [make_reading(None)],
    ]
    windows += [
        [*shuffled, make_reading(31, s7=value)] for value in NULL_AND_NON_FINITE_VALUES
    ]
    rows = [{"engine_id": 1, "posted": window} for window in windows]
    rows += [
        {"engine_id": engine_id, "posted": window}
        for engine_id in (None, 0, -1, 9)
        for window in ([], shuffled)
    ]
    return add_sequential_ids(
        [row | {"received_at": _random_timestamp(chance)} for row in rows], "request_id"
    )


def request_bodies(chance):
    payloads = [
        json.dumps(
            {"engine_id": engine_id, "window": _window(chance, length, cycles_left)}
        )
        for engine_id, length, cycles_left in [
            (1, 30, 0),
            (1, 30, 120),
            (2, 12, 2),
            (3, 10, 9),
            (0, 30, 9),
            (4, 51, 9),
        ]
    ]
    bodies = [*payloads, None, "", payloads[0][:500], f"[{payloads[0]}]"]
    return add_sequential_ids(
        [{"body": body, "received_at": _random_timestamp(chance)} for body in bodies],
        "body_id",
    )


def holdout_predictions(chance):
    lifetimes = {5: 90, 6: 1, 7: 2, 10**12: 35, 10**12 + 1: 4}
    rows = []
    for engine_id, lifetime in lifetimes.items():
        for step in range(lifetime):
            rul = lifetime - 1 - step
            base_row = {
                "engine_id": engine_id,
                "cycle": 11 + step + 1000 * (step // 8),
                "actual_rul": rul,
            }
            predictions = {}
            for model_id in (1, 2, 9):
                probability = min(
                    1.0, max(0.0, round(chance.gauss(1 - rul / 60, 0.2), 1))
                )
                predictions[model_id] = (
                    _maybe_edge_case(
                        chance,
                        rul + chance.gauss(0, 3 * model_id),
                        -5.0,
                        *NULL_AND_NON_FINITE_VALUES,
                    ),
                    _maybe_edge_case(
                        chance, probability, 0.5, 1.5, -0.1, *NULL_AND_NON_FINITE_VALUES
                    ),
                )
            predictions |= {
                3: predictions[2],
                4: (62.5, 0.25),
                5: (float(rul), float(rul <= 30)),
            }
            if rul == 0:
                predictions |= {6: (0.0, 0.9), 7: (2.0, None)}
            if rul > 30:
                predictions[8] = (NAN, 0.1)
            rows += [
                base_row
                | {
                    "model_id": model_id,
                    "predicted_rul": forecast,
                    "failure_probability": probability,
                }
                for model_id, (forecast, probability) in predictions.items()
            ]
    return rows


def model_registry(_):
    models = [
        (1, "baseline", 12.5, {"warning": 2.5, "critical": 4.0, "std": 1.5}),
        (2, "challenger", 12.5, {"warning": NAN, "critical": INF, "std": 0.0}),
        (3, "challenger", None, None),
        (4, "baseline", 1.0, {"warning": 5.0, "critical": 1.0, "std": NAN}),
        (5, "Challenger", 2.0, {"critical": 6.0}),
    ]
    columns = ("model_id", "model_role", "training_seconds", "thresholds")
    return [
        dict(zip(columns, model), model_name=f"model {model[0]}") for model in models
    ]


def score_log(chance):
    def make_score():
        return {
            "scored_at": _random_timestamp(chance),
            "engine_id": chance.choice([1, 1, 2, 3, -4]),
            "model_id": chance.choice([1, 2, 3, 4, 5, 77, None]),
            "degradation": chance.choice(
                ["healthy", "healthy", "critical", "Mid", None]
            ),
            "forecast": _maybe_edge_case(
                chance,
                chance.choice([8.0, 15.0, chance.uniform(0, 30)]),
                *NULL_AND_NON_FINITE_VALUES,
            ),
            "anomaly_score": _maybe_edge_case(
                chance, chance.randrange(20) / 2, *NULL_AND_NON_FINITE_VALUES
            ),
            "failure_probability": _maybe_edge_case(
                chance, chance.choice([0.5, 0.7, chance.random()]), NAN, 1.0
            ),
        }

    return [
        make_score() | {"score_id": score_id}
        for score_id in chance.sample(range(-200, 400), 240)
    ]


def alerts(chance):
    timestamps = [_random_timestamp(chance).isoformat() for _ in range(110)] + [
        "2025-09-27T13:55:00Z",
        "2025-09-27T19:24:59.9+05:30",
        "2025-09-27T03:55:00.000001-10:00",
        "2025-02-30T00:00:00+00:00",
        "2025-09-27T24:00:00+00:00",
        "2025-09-27T13:55:60+00:00",
        "2025-09-27 13:55:00+00:00",
        "2025-09-27T13:55:00",
        "2025-09-27T13:55:00.1234567Z",
        "2025-09-27T13:55:00Z\n",
        "yesterday",
    ]
    common_fields = {
        "anomaly_score": 3.5,
        "failure_probability": 0.85,
        "recommended_action": "Inspect.",
    }
    return [
        common_fields
        | {
            "id": 3 * n,
            "engine_id": n % 3,
            "created_at": timestamp,
            "alert_level": chance.choice(["WARNING", "warning"]),
        }
        for n, timestamp in enumerate(timestamps)
    ]


def request_log(chance):
    def make_entry():
        latency = chance.choice([chance.expovariate(8), 0.1, 0.005])
        return {
            "requested_at": _random_timestamp(chance),
            "method": _maybe_edge_case(chance, "POST", "post", "GET"),
            "endpoint": _maybe_edge_case(chance, "/v1/score", "/v1/alerts", ""),
            "status": _maybe_edge_case(chance, "200", "422"),
            "latency_seconds": _maybe_edge_case(
                chance, latency, -0.5, 10.0, 12.0, 12.0, *NULL_AND_NON_FINITE_VALUES
            ),
        }

    null_latency_entry = make_entry() | {
        "endpoint": "/v1/health",
        "latency_seconds": None,
    }
    return add_sequential_ids(
        [null_latency_entry] + [make_entry() for _ in range(300)], "log_id", start=2**40
    )


def metric_samples(chance):
    latency = "api_request_latency_seconds"
    series = [(f"{latency}_bucket", le) for le in (0.1, 0.5, 2.5, INF, 0.0, NAN, None)]
    series += [
        (name, None)
        for name in (f"{latency}_sum", f"{latency}_count", "anomaly_rate", "xtotal")
    ]
    series += [
        ("scoring_request_total", None),
        ("alert_total", None),
        ("alert_total", 1.0),
    ]
    rows = []
    for instance, n_scrapes in (("busy", 60), ("brief", 5), ("once", 1)):
        for metric, le in series:
            value = 0.0
            for scrape in range(n_scrapes):
                value = _maybe_edge_case(
                    chance,
                    value + chance.choice([0, 0, 1, 20]) * (scrape // 20 != 1),
                    0.0,
                )
                scraped_at = START + timedelta(
                    seconds=15 * scrape + 600 * (scrape > 50)
                )
                sample = {
                    "scraped_at": scraped_at,
                    "sample_value": _maybe_edge_case(chance, value, NAN, INF),
                }
                rows.append(
                    {"instance": instance, "metric": metric, "labels": "", "le": le}
                    | sample
                )
    return rows


UNIQUE_KEY_TABLES = {
    factory.__name__: factory
    for factory in (train_lines, final_rul, model_registry, alerts)
}
DUPLICATE_KEY_TABLES = {"field_readings": readings} | {
    factory.__name__: factory
    for factory in (
        readings,
        score_requests,
        request_bodies,
        holdout_predictions,
        score_log,
        request_log,
        metric_samples,
    )
}


def write_edge_case_tables(data_dir) -> None:
    for table_name, make_rows in (UNIQUE_KEY_TABLES | DUPLICATE_KEY_TABLES).items():
        chance = random.Random(table_name)
        rows = make_rows(chance)
        if table_name in DUPLICATE_KEY_TABLES:
            hot_key_rows = [rows[len(rows) // 3]] * (len(rows) // 2)
            rows = rows + chance.sample(rows, len(rows) // 8) + hot_key_rows
        chance.shuffle(rows)
        for part in range(3):
            append_parquet_file(data_dir, table_name, rows[part::3])
