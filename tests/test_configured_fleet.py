"""CLI tests for a custom fleet schema that shares no measurement columns with the default."""

import json

import pytest

from tests.builders import append_parquet_file, make_arrow_table, make_fleet_readings
from wearline.cli import main
from wearline.sources.tables import fleet_schemas, table_path

MEASUREMENTS = ("heat", "hum")
SETTINGS = {
    "features": {
        "measurements": MEASUREMENTS,
        "sensors": ["heat"],
        "lags": [1, 2],
        "rul_cap": 60,
        "failure_horizon": 59,
    },
    "boosting": {"round_limit": 5},
    "use_cycle_norm": False,
}


def readings(cycle_counts, cycles_left=0):
    return [
        {**row, "heat": row["s2"], "hum": 1.5}
        for row in make_fleet_readings(cycle_counts, cycles_left)
    ]


def write_input_table(data_dir, name, rows):
    append_parquet_file(
        data_dir, name, make_arrow_table(fleet_schemas(MEASUREMENTS)[name], rows)
    )
    return table_path(str(data_dir), name)


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args):
        main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_cli


@pytest.fixture
def settings(tmp_path):
    (tmp_path / "settings.json").write_text(json.dumps(SETTINGS))
    return "--settings", tmp_path / "settings.json"


def test_text_ingestion_uses_configured_columns_and_rul_cap(
    run, settings, tmp_path, warehouse
):
    input_dir = tmp_path / "incoming"
    input_dir.mkdir()
    (input_dir / "series.txt").write_text(
        "1 1 500.25 1.5\n1 2 500.5 1.5\n1 3 500.75 1.5\n1 4 501\n"
    )
    (tmp_path / "lives.txt").write_text("59\n")
    options = (*settings, "--warehouse", warehouse.root)

    def read_labels(table):
        return sorted(warehouse.read(table).select("heat", "rul").collect())

    run("ingest", "--files", input_dir, *options)
    assert read_labels("train_readings") == [(500.25, 2), (500.5, 1), (500.75, 0)]
    assert [row.reason for row in warehouse.read("rejected_lines").collect()] == [
        "field_count"
    ]
    run(
        "ingest",
        "--files",
        input_dir,
        "--final-lives",
        tmp_path / "lives.txt",
        *options
    )
    assert read_labels("test_readings") == [(500.25, 60), (500.5, 60), (500.75, 59)]
    failure_df = warehouse.read("test_readings").filter("boolean(failure)")
    assert [row.cycle for row in failure_df.collect()] == [3]
    assert "500.75|" in run("stream", "lines", "--data", input_dir, *options)


def test_validate_refresh_and_stream_use_configured_columns(
    run, settings, tmp_path, warehouse
):
    rows = readings({1: 6})
    rows[0] |= {"reading_id": 777, "heat": 432.125}
    rows[5]["hum"] = None
    readings_path = write_input_table(tmp_path, "field_readings", rows)
    options = (*settings, "--warehouse", warehouse.root)
    assert "hum|missing|" in run("validate", "--readings", readings_path, *settings)
    assert " 3|" in run(
        "refresh", "--readings", readings_path, "--load-no", 1, *options
    )
    assert "432.125|" in run("stream", "readings", "--data", tmp_path, *options)
    assert "777|" in run("stream", "late-readings", "--data", tmp_path, *options)
    with pytest.raises(SystemExit, match="no --settings"):
        run("stream", "scores", "--data", tmp_path, *options)


def test_scoring_uses_columns_from_model_release(run, settings, tmp_path, warehouse):
    field_readings = readings({1: 12}, cycles_left=10)
    write_input_table(tmp_path, "readings", readings({1: 150, 2: 140, 3: 160}))
    write_input_table(tmp_path, "field_readings", field_readings)
    write_input_table(
        tmp_path,
        "score_requests",
        [{"request_id": 1, "engine_id": 1, "posted": field_readings}],
    )
    append_parquet_file(tmp_path, "final_rul", [{"line_no": 1, "line": "10"}])
    path_args = ("--data", tmp_path, "--warehouse", warehouse.root)
    run("train", *settings, "--skip-run-log", *path_args)
    assert "ok|" in run("score", "fleet", *path_args)
    assert "ok|" in run("score", "requests", *path_args)
    assert json.loads(run("evaluate", *path_args))["rmse"] < 15
