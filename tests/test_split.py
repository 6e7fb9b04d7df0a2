from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.builders import make_fleet_readings, make_df, collect_sorted_rows
from tests.comparing import assert_same_rows, run_duckdb_sql
from tests.conftest import setting
from wearline.config import FeatureSpec, TrainingSettings
from wearline.jobs.features import build_feature_table, store_split
from wearline.operators.cleaning import clean_series, engine_layout
from wearline.operators.features import feature_table
from wearline.operators.series import SEGMENT_ROWS_SETTING
from wearline.operators.split import SplitError, check_split, assign_split
from wearline.plans.features import engine_split
from wearline.plans.ingestion_sql import ENGINE_LIFETIMES

ONE_SENSOR = FeatureSpec(sensors=("s2",))


def get_validation_engine_ids(split_df):
    return {
        row["engine_id"]
        for row in collect_sorted_rows(split_df)
        if row["split"] == "val"
    }


def make_engines_df(spark, num_engines):
    return spark.range(1, num_engines + 1).toDF("engine_id")


@pytest.mark.parametrize(
    ("count", "share", "drawn"),
    [(1, 0.2, 1), (9, 0.2, 1), (15, 0.2, 3), (100, 0.29, 29)],
)
def test_holds_out_exact_fraction_and_at_least_one_engine(spark, count, share, drawn):
    assert (
        len(
            get_validation_engine_ids(
                assign_split(make_engines_df(spark, count), share)
            )
        )
        == drawn
    )


def test_split_depends_only_on_seed_and_is_unbiased(spark):
    val_ids = get_validation_engine_ids(assign_split(make_engines_df(spark, 2000)))
    with setting(spark, SEGMENT_ROWS_SETTING, "50"):
        assert (
            get_validation_engine_ids(
                assign_split(make_engines_df(spark, 2000).repartition(7))
            )
            == val_ids
        )
    assert (
        get_validation_engine_ids(assign_split(make_engines_df(spark, 2000), seed=1))
        != val_ids
    )
    assert 170 < sum(engine_id <= 1000 for engine_id in val_ids) < 230


def test_every_engine_with_features_is_assigned_a_split(spark, odd_data):
    split_df = engine_split(spark, odd_data)
    expected = run_duckdb_sql(
        f"SELECT engine_id, feature_rows FROM ({ENGINE_LIFETIMES}) WHERE feature_rows > 0",
        odd_data,
    )
    assert_same_rows(split_df.drop("split"), expected)
    assert len(get_validation_engine_ids(split_df)) == 1


def test_each_engine_is_stored_entirely_in_one_split(spark, warehouse, short_segments):
    lifetimes = {1: 90} | dict.fromkeys(range(2, 11), 20)
    df = make_df(spark, "readings", make_fleet_readings(lifetimes)).select(
        "engine_id", "cycle"
    )
    split_df = store_split(df, engine_layout(df), warehouse)
    train_df = warehouse.read("train_split")
    val_df = warehouse.read("val_split")
    assert {
        row["engine_id"] for row in collect_sorted_rows(val_df)
    } == get_validation_engine_ids(split_df)
    assert_same_rows(train_df.union(val_df), df)

    with pytest.raises(SplitError, match="2 engines are on both sides"):
        check_split(
            df, train_df.union(val_df.filter("cycle = 1")), val_df.filter("cycle > 1")
        )
    with pytest.raises(SplitError, match="rows of 2 do not add up"):
        check_split(df, train_df, val_df.filter("cycle > 1"))


def count_written_feature_rows(warehouse):
    footers = map(pq.read_metadata, Path(warehouse.root).rglob("part-*.parquet"))
    return sum(
        footer.num_rows for footer in footers if "s2_trend" in footer.schema.names
    )


@pytest.mark.parametrize(
    "lives", [{1: 90} | dict.fromkeys(range(2, 11), 20), {1: 15}, {1: 5}]
)
def test_feature_table_and_splits_are_written_once(
    spark, warehouse, short_segments, lives
):
    raw_df = make_df(spark, "readings", make_fleet_readings(lives))
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        stored_df = build_feature_table(
            raw_df, warehouse, ONE_SENSOR, split_by=TrainingSettings()
        )
    key_cols = ("engine_id", "cycle")
    val_ids = get_validation_engine_ids(warehouse.read("engine_split"))
    rows = collect_sorted_rows(
        feature_table(*clean_series(raw_df, ["s2"]), ONE_SENSOR), *key_cols
    )
    assert collect_sorted_rows(stored_df, *key_cols) == rows
    for table_name, is_val in [("train_split", False), ("val_split", True)]:
        expected = [row for row in rows if (row["engine_id"] in val_ids) == is_val]
        assert (
            collect_sorted_rows(
                spark.read.parquet(warehouse.location(table_name)), *key_cols
            )
            == expected
        )
    assert count_written_feature_rows(warehouse) == len(rows)


def test_old_version_expires_only_after_its_partition_tables_are_replaced(
    spark, warehouse
):
    df = spark.range(6).selectExpr("id", "if(id < 2, 'low', 'high') AS side")
    warehouse.replace_with_parts("whole", df, "side", {"low": "lows"})
    original_location = warehouse.location("whole")
    warehouse.replace("whole", spark.range(1))
    assert warehouse.expired_folders() == []
    assert collect_sorted_rows(warehouse.read("lows"), "id") == [{"id": 0}, {"id": 1}]
    warehouse.replace("lows", spark.range(1))
    assert original_location in warehouse.expired_folders()
