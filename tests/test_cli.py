import json

import pytest

from tests.builders import append_parquet_file, make_fleet_readings, text_line
from wearline.cli import main
from wearline.operators.validation import SchemaError


def run(capsys, *args):
    main([str(arg) for arg in args])
    return capsys.readouterr().out


def test_end_to_end_from_text_files_to_alerts(spark, tmp_path, warehouse, capsys):
    lines = [
        "made-up header",
        *map(text_line, make_fleet_readings({1: 150, 2: 140, 3: 160})),
    ]
    (tmp_path / "runs.txt").write_text("\n".join(lines))
    settings = {
        "features": {"sensors": ["s2", "s3"]},
        "boosting": {"round_limit": 20, "max_depth": 4},
    }
    (tmp_path / "settings.json").write_text(json.dumps(settings))
    append_parquet_file(tmp_path, "field_readings", make_fleet_readings({77: 40}))
    warehouse_args = ("--warehouse", warehouse.root)
    assert json.loads(run(capsys, "status", *warehouse_args))["models_loaded"] is False

    options = (
        "--settings",
        tmp_path / "settings.json",
        "--without-cycle-norm",
        "--skip-run-log",
    )
    metrics = json.loads(
        run(
            capsys, "train", "--files", tmp_path / "runs.txt", *options, *warehouse_args
        )
    )
    assert metrics == warehouse.load_document("training_output")
    assert metrics["forecast"]["r2"] > 0.9
    assert all(
        map(
            warehouse.exists,
            ["rejected_lines", "train_features", "train_split", "val_split"],
        )
    )
    assert {"alerts", "training_runs"} & set(warehouse.files.names(warehouse.root)) == {
        "alerts"
    }
    assert json.loads(run(capsys, "status", *warehouse_args))["models_loaded"] is True

    assert "ok|" in run(capsys, "score", "fleet", "--data", tmp_path, *warehouse_args)
    assert " 77|" in run(capsys, "alerts", *warehouse_args)


def test_query_writes_parquet_output(spark, small_data, tmp_path, capsys):
    run(
        capsys,
        "query",
        "recent_alerts",
        "--data",
        small_data,
        "--output",
        tmp_path / "out",
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == 100


def test_stream_processes_available_data_and_exits(
    spark, small_data, warehouse, capsys
):
    assert "scored_total" in run(
        capsys, "stream", "totals", "--data", small_data, "--warehouse", warehouse.root
    )


def test_strict_validation_raises_schema_error(spark, odd_data, capsys):
    with pytest.raises(SchemaError):
        run(
            capsys, "validate", "--readings", f"{odd_data}/readings.parquet", "--strict"
        )


def test_ingest_labels_truncated_series_using_final_rul(
    spark, tmp_path, warehouse, capsys
):
    (tmp_path / "series.txt").write_text(
        "\n".join(map(text_line, make_fleet_readings({1: 3})))
    )
    (tmp_path / "lives.txt").write_text("40\n")
    file_args = (
        "--files",
        tmp_path / "series.txt",
        "--final-lives",
        tmp_path / "lives.txt",
    )
    run(capsys, "ingest", *file_args, "--warehouse", warehouse.root)
    assert sorted(row.rul for row in warehouse.read("test_readings").collect()) == [
        40,
        41,
        42,
    ]
    assert json.loads(run(capsys, "expired", "--warehouse", warehouse.root)) == []


def test_refreshes_features_and_evaluates_forecasts(spark, tmp_path, serving, capsys):
    append_parquet_file(
        tmp_path, "field_readings", make_fleet_readings({1: 25}, cycles_left=60)
    )
    append_parquet_file(tmp_path, "final_rul", [{"line_no": 1, "line": "60"}])
    warehouse_args = ("--warehouse", serving.root)
    load_args = ("--readings", tmp_path / "field_readings.parquet", "--load-no", 1)
    assert " 15|" in run(capsys, "refresh", *load_args, *warehouse_args)
    assert (
        json.loads(run(capsys, "evaluate", "--data", tmp_path, *warehouse_args))["rmse"]
        < 5
    )
