"""Tests for text file ingestion and schema validation. The corrupt lines are synthetic."""

import pytest

from tests.builders import (
    make_fleet_readings,
    make_df,
    add_sequential_ids,
    make_reading,
    collect_sorted_rows,
    text_line,
)
from tests.comparing import run_duckdb_sql
from tests.conftest import setting
from wearline.jobs import ingest
from wearline.operators.cleaning import (
    filter_invalid_readings,
    estimate_load_summary,
    filter_valid_readings,
)
from wearline.operators.lines import parse_lines
from wearline.operators.validation import SchemaError, cast_readings, raw_violations
from wearline.plans.ingestion import ingest_summary_approx
from wearline.sources.tables import read_table
from wearline.sources.text import read_lines, read_numbered_lines

MEASUREMENTS_TEXT = " 1.5" * 23


def test_rejected_lines_get_first_matching_reason(spark):
    expected = {
        f"\t007  2 +1e-3{MEASUREMENTS_TEXT} \r": None,
        " \r": "blank",
        f"1 2{MEASUREMENTS_TEXT}": "field_count",
        f"1\xa02 3{MEASUREMENTS_TEXT}": "field_count",
        f"0 2 n/a{MEASUREMENTS_TEXT}": "bad_key",
        f"1 {2**63} 3{MEASUREMENTS_TEXT}": "bad_key",
        f"1 2 7.5f{MEASUREMENTS_TEXT}": "bad_number",
        f"1 2 -1e999{MEASUREMENTS_TEXT}": "bad_number",
    }
    lines_df = make_df(
        spark,
        "train_lines",
        add_sequential_ids([{"line": line} for line in expected], "line_id"),
    )
    parsed = collect_sorted_rows(parse_lines(lines_df), "line_id")
    assert [row["reason"] for row in parsed] == list(expected.values())
    assert [row["line"] for row in parsed[1:]] == list(expected)[1:]


def test_deduplication_keeps_last_line_across_files_and_partitions(
    spark, tmp_path, warehouse
):
    rows = make_fleet_readings({1: 140, 2: 3})
    (tmp_path / "runs").mkdir()
    first_file_lines = [
        text_line(rows[0] | {"s2": 1.0}),
        "header",
        *map(text_line, rows[:100]),
    ]
    second_file_lines = [
        *map(text_line, rows[100:]),
        "",
        text_line(rows[1] | {"s2": 2.0}) + " \r",
    ]
    (tmp_path / "runs" / "b.txt").write_text("\n".join(second_file_lines) + "\n")
    (tmp_path / "runs" / "a.txt").write_text("\n".join(first_file_lines))

    with setting(spark, "spark.sql.files.maxPartitionBytes", "4096"):
        stored_df = ingest.load_training_lines(
            read_lines(spark, str(tmp_path / "runs")), warehouse
        )

    loaded = collect_sorted_rows(stored_df, "engine_id", "cycle")
    assert [row["s2"] for row in loaded] == [
        rows[0]["s2"],
        2.0,
        *(row["s2"] for row in rows[2:]),
    ]
    assert [row["rul"] for row in loaded] == [125] * 14 + list(range(125, -1, -1)) + [
        2,
        1,
        0,
    ]
    assert warehouse.load_document("train_readings_report") == {
        "rows": 143,
        "engines": 2,
    }
    rejected = collect_sorted_rows(warehouse.read("rejected_lines"), "line")
    assert [(row["line"], row["file_name"][-5:]) for row in rejected] == [
        ("", "b.txt"),
        ("header", "a.txt"),
    ]


def test_rul_file_line_number_maps_to_engine_id(spark, tmp_path, warehouse):
    (tmp_path / "series.txt").write_text(
        "\n".join(map(text_line, make_fleet_readings({1: 2, 2: 1, 3: 2, 9: 1})))
    )
    (tmp_path / "lives.txt").write_text("30 \n\n125\r\n4\n")
    with setting(spark, "spark.sql.files.maxPartitionBytes", "4"):
        rul_lines_df = read_numbered_lines(spark, str(tmp_path / "lives.txt"))
    stored_df = ingest.load_test_lines(
        read_lines(spark, str(tmp_path / "series.txt")), rul_lines_df, warehouse
    )
    labels = [
        (row["rul"], row["failure"])
        for row in collect_sorted_rows(stored_df, "engine_id", "cycle")
    ]
    assert labels == [(31, 0), (30, 1), (None, None), (125, 0), (125, 0), (None, None)]


def test_routes_requests_to_accepted_and_rejected_tables(spark, odd_data, warehouse):
    requests_df = read_table(spark, odd_data, "score_requests")
    ingest.ingest_requests(requests_df, warehouse)
    accepted, rejected = (
        collect_sorted_rows(warehouse.read(f"{outcome}_requests"))
        for outcome in ("accepted", "rejected")
    )
    assert {row["status"] for row in accepted} == {"ok", "insufficient_data"}
    assert {row["reason"] for row in rejected} == {
        "bad_engine",
        "empty",
        "too_long",
        "bad_reading",
    }
    assert (
        len(accepted) + len(rejected)
        == requests_df.select("request_id").distinct().count()
    )


def test_validation_rejects_missing_columns_and_allows_extra_columns(spark):
    raw_df = make_df(spark, "readings", make_fleet_readings({1: 2})).selectExpr(
        "*", "'spare' AS `a note`"
    )
    assert cast_readings(raw_df).columns == raw_df.columns
    assert raw_violations(raw_df, strict=True).count() == 52
    with pytest.raises(SchemaError, match="absent: op2, s21"):
        raw_violations(raw_df.drop("s21", "op2"))


def test_validity_filters_handle_computed_columns(spark):
    source_df = make_df(
        spark,
        "readings",
        add_sequential_ids(
            [*make_fleet_readings({1: 2}), make_reading(3, engine_id=1, s2=None)]
        ),
    )
    computed_df = cast_readings(
        source_df.repartition(2).selectExpr(
            *(f"string({c}) AS {c}" for c in source_df.columns)
        )
    )
    assert (
        filter_valid_readings(computed_df).count(),
        filter_invalid_readings(computed_df).count(),
    ) == (2, 1)


def test_strict_validation_raises_on_failed_cast(spark):
    raw_df = make_df(
        spark, "readings", add_sequential_ids(make_fleet_readings({1: 2}))
    ).drop("s4")
    with pytest.raises(SchemaError, match="s4 missing: 1"):
        raw_violations(
            raw_df.selectExpr("*", "if(cycle = 1, '1.5', 'high') AS s4"), strict=True
        )


@pytest.mark.parametrize("data", ["odd_data", "medium_data"])
def test_approx_summary_is_close_to_exact_counts(spark, request, data):
    data_dir = request.getfixturevalue(data)
    estimates = collect_sorted_rows(ingest_summary_approx(spark, data_dir), "source")
    assert [row["source"] for row in estimates] == ["field_readings", "readings"]
    for estimate in estimates:
        stored_rows = run_duckdb_sql(
            f"SELECT engine_id, cycle FROM {estimate['source']}", data_dir
        ).to_pylist()
        valid_keys = {
            tuple(row.values())
            for row in stored_rows
            if (row["engine_id"] or 0) > 0 < (row["cycle"] or 0)
        }
        assert estimate["stored_rows"] == len(stored_rows)
        assert estimate["engine_cycles"] == pytest.approx(len(valid_keys), rel=0.03)
        assert estimate["engines"] == len({engine_id for engine_id, _ in valid_keys})


def test_approx_distinct_counts_ignore_duplicates_order_and_partitioning(spark):
    base_df = spark.range(1, 60_000, 1, 1).selectExpr(
        "id DIV 3 AS engine_id", "id AS cycle"
    )
    sources = {
        "a": base_df,
        "b": base_df.union(base_df).repartition(5),
        "c": base_df.orderBy("cycle", ascending=False).coalesce(1),
    }
    *summaries, empty_summary = collect_sorted_rows(
        estimate_load_summary(sources | {"d": base_df.limit(0)}), "source"
    )
    assert len({(row["engines"], row["engine_cycles"]) for row in summaries}) == 1
    assert empty_summary == {
        "source": "d",
        "stored_rows": 0,
        "engines": 0,
        "engine_cycles": 0,
    }
