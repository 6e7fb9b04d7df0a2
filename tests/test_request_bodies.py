"""Check JSON request validation against Python's JSON parser, using synthetic bodies."""

import json
import math
import random
import re
from decimal import Decimal

import pyarrow.parquet as pq

from tests.builders import (
    append_parquet_file,
    add_sequential_ids,
    make_reading,
    collect_sorted_rows,
)
from wearline.config import MEASUREMENTS
from wearline.jobs.ingest import ingest_request_bodies
from wearline.plans.windows import request_json_parse
from wearline.sources.tables import read_table, table_path

READING = json.dumps(make_reading(12, 0.25))
WINDOW = f"[{READING}, {READING}]"
BODY = f'{{"engine_id": 7, "window": {WINDOW}}}'
NULL_FIELDS = dict.fromkeys(["engine_id", "reading_count", "cycles", "measurements"])


def number(value):
    if isinstance(value, str) and re.fullmatch(
        r"-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?", value, re.ASCII
    ):
        value = Decimal(value)
    if not isinstance(value, Decimal) or not math.isfinite(value):
        raise ValueError(value)
    return value


def parse_integer(value):
    if not 0 < number(value) < 2**63 or number(value) != int(number(value)):
        raise ValueError(value)
    return int(number(value))


def reference_parse_body(body):
    try:
        request = json.loads(
            body, parse_int=Decimal, parse_float=Decimal, parse_constant=int
        )
    except (TypeError, ValueError):
        request = None
    if not isinstance(request, dict):
        return {"status": "malformed"} | NULL_FIELDS
    try:
        window = request["window"]
        if not isinstance(window, list) or not 1 <= len(window) <= 50:
            raise ValueError(window)
        return {
            "status": "valid",
            "engine_id": parse_integer(request["engine_id"]),
            "reading_count": len(window),
            "cycles": [parse_integer(reading["cycle"]) for reading in window],
            "measurements": [
                [float(number(reading[name])) for name in MEASUREMENTS]
                for reading in window
            ],
        }
    except (KeyError, TypeError, ValueError):
        return {"status": "invalid"} | NULL_FIELDS


def generate_edge_case_bodies():
    values = f"""12.0 1.2e1 12E0 12.5 0 -0 -1 1e999 1e-999 1e30 {2**63 - 1} {2**63} {2**53 + 1}
        11.9999999999999999999 12.0000000000000000001 1200e-2 1201e-2 0.012e+3 1.2{"0" * 40}e1
        null true [] [1] {{}}
        "12" "12.0" "1e1" "012" "+12" "12f" "" "NaN" "Infinity" "0x1" "{2**63 - 1}" "\\u0031" "1\\n"
        NaN Infinity -Infinity 012 +12 .5 5. '12' tru""".split() + [
        '" 12"',
        '{"s1": 1}',
    ]
    for value in values:
        yield BODY.replace(": 7", f": {value}")
        yield BODY.replace(": 12", f": {value}", 1)
        yield BODY.replace('"s7": 0.25', f'"s7": {value}', 1)
        yield BODY.replace('"s7": 0.25', f'"s7": {value}, "s7": 3', 1)
        yield BODY.replace('"s7": 0.25', f'"s7": 3, "s7": {value}', 1)
        yield BODY.replace("{", f'{{"note": {value}, ', 1)
    boundary_windows = [f"[{', '.join([READING] * n)}]" for n in (1, 50, 51)]
    non_list_windows = ["null", "5", READING, json.dumps(WINDOW)]
    invalid_item_windows = [
        f"[{WINDOW}]",
        f"[{READING}, null]",
        f"[{READING}, 1]",
        f"[1, {READING}]",
    ]
    for window in [
        *boundary_windows,
        "[]",
        *non_list_windows,
        *invalid_item_windows,
        json.dumps([READING]),
    ]:
        yield BODY.replace(WINDOW, window)
        yield BODY.replace(WINDOW, f'{window}, "window": {WINDOW}')
        yield BODY.replace(WINDOW, f'{WINDOW}, "window": {window}')
    yield from [
        None,
        "",
        " ",
        "null",
        "7",
        "{}",
        f"[{BODY}]",
        json.dumps(BODY),
        f"\r\n\t {BODY} \n",
        f"\ufeff{BODY}",
    ]
    yield from (
        BODY + suffix
        for suffix in [
            BODY,
            f", {BODY}",
            " x",
            "}",
            "]",
            "]}",
            ",",
            " // note",
            ', "a": 1',
        ]
    )
    yield from [
        BODY.replace("s21", "S21"),
        BODY.replace("window", "Window"),
        BODY.replace('"', "'"),
    ]
    yield BODY.replace(
        "{",
        '{"Engine_ID": 0, "WINDOW": 1, "ü": "日本語 😀", "_error": 1, "_end": 2, ',
        1,
    )
    for name in ("_end", "_mark"):
        yield f'{BODY}, {{"{name}": "."}}]}} junk'
        yield f'{{}}], "_items": [{{"{name}": "."}}, {BODY}'
    yield f'{{}}], "_items": [{BODY}'
    yield BODY.replace("{", '{"note": "two\nlines", ', 1)
    yield BODY.replace("engine_id", "engine\\u005fid")
    yield json.dumps(
        {"window": [dict(reversed(make_reading(3).items()))], "engine_id": 1}, indent=2
    )
    rng = random.Random(5)
    for _ in range(400):
        position = rng.randrange(len(BODY))
        yield BODY[:position] + rng.choice(["", *'{}[]",:0e-. \\']) + BODY[
            position + rng.randrange(3) :
        ]


def assert_matches_reference_parser(spark, data_dir):
    bodies = {
        row["body_id"]: row["body"]
        for row in pq.read_table(table_path(data_dir, "request_bodies")).to_pylist()
    }
    parsed = collect_sorted_rows(request_json_parse(spark, data_dir), "body_id")
    assert [row["body_id"] for row in parsed] == sorted(bodies)
    mismatches = [
        (row["status"], body.replace(READING, "R"))
        for row in parsed
        if row
        != {"body_id": row["body_id"]}
        | reference_parse_body(body := bodies[row["body_id"]])
    ]
    assert not mismatches, mismatches
    assert {row["status"] for row in parsed} == {"valid", "invalid", "malformed"}


def test_sample_bodies_match_reference_parser(spark, medium_data):
    assert_matches_reference_parser(spark, medium_data)


def test_edge_case_bodies_match_reference_parser(spark, tmp_path):
    rows = add_sequential_ids(
        [{"body": body} for body in generate_edge_case_bodies()], "body_id"
    )
    append_parquet_file(tmp_path, "request_bodies", rows + rows[:50])
    assert_matches_reference_parser(spark, str(tmp_path))


def test_rejected_bodies_are_quarantined_unchanged(spark, odd_data, warehouse):
    bodies_df = read_table(spark, odd_data, "request_bodies")
    ingest_request_bodies(bodies_df, warehouse)
    expected = {
        row["body_id"]: row["body"]
        for row in collect_sorted_rows(bodies_df)
        if reference_parse_body(row["body"])["status"] != "valid"
    }
    quarantined = collect_sorted_rows(warehouse.read("rejected_bodies"))
    assert {row["body_id"]: row["body"] for row in quarantined} == expected
