import os
from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.builders import make_df, collect_sorted_rows
from wearline.frames import build_range_predicate
from wearline.session import CHECKPOINT_SETTING, get_checkpoint_dir
from wearline.sources import thresholds
from wearline.sources import batch_tables
from wearline.sources.batch_tables import BatchTable, KeyedTable, WideTable
from wearline.sources.files import LockHeldError
from wearline.sources.table_folders import COMMIT_MARKER
from wearline.sources.warehouse import MissingTableError

KEY_VALUE_SCHEMA = "key bigint, value bigint"


def make_key_value_df(spark, *rows):
    return make_df(
        spark, KEY_VALUE_SCHEMA, [{"key": key, "value": value} for key, value in rows]
    )


def collect_key_values(df):
    return [tuple(row.values()) for row in collect_sorted_rows(df, "key", "value")]


@pytest.mark.parametrize("name", ["train_features", "MyTable", "_private"])
def test_accepts_plain_identifiers_as_table_names(warehouse, name):
    assert warehouse.path(name) == f"{warehouse.root}/{name}"


@pytest.mark.parametrize(
    "name", ["DROP TABLE--", "table; DELETE", "", "123start", "../up", "name\n"]
)
def test_rejects_invalid_table_names(spark, warehouse, name):
    with pytest.raises(ValueError, match="plain identifiers"):
        warehouse.replace(name, spark.range(1))


def test_replace_allows_schema_changes(spark, warehouse):
    assert not warehouse.exists("things")
    with pytest.raises(MissingTableError):
        warehouse.read("things")
    warehouse.replace("things", spark.range(3))
    warehouse.replace("things", make_key_value_df(spark, (1, 2)))
    assert collect_key_values(warehouse.read("things")) == [(1, 2)]


def test_failed_replace_leaves_table_unchanged(spark, warehouse):
    warehouse.replace("things", make_key_value_df(spark, (1, 2)))
    original_location = warehouse.location("things")
    with pytest.raises(Exception, match="made-up failure"):
        warehouse.replace(
            "things",
            spark.range(1).selectExpr("int(raise_error('made-up failure')) AS x"),
        )
    assert (
        warehouse.location("things") == original_location
        and warehouse.expired_folders() == []
    )

    warehouse.replace(
        "things", warehouse.read("things").selectExpr("value AS key", "key AS value")
    )
    assert collect_key_values(warehouse.read("things")) == [(2, 1)]
    failed_location = original_location.replace("version-00000000", "version-00000001")
    assert warehouse.expired_folders() == [original_location, failed_location]


def test_thresholds_have_defaults_and_round_trip(spark, warehouse):
    (default,) = collect_sorted_rows(thresholds.load_thresholds(warehouse))
    assert (default["warning"], default["critical"], default["std"]) == (2, 3, None)
    for model_id in (1, 2):
        saved = {
            "model_id": model_id,
            "score_count": 9,
            "warning": 1 / 3,
            "critical": 12.5,
            "mean": 1e-30,
            "std": 0.0,
        }
        thresholds.save_thresholds(
            warehouse, make_df(spark, thresholds.SCHEMA, [saved])
        )
        assert collect_sorted_rows(thresholds.load_thresholds(warehouse)) == [saved]


def test_batch_writes_are_idempotent_and_uncommitted_batches_are_ignored(
    spark, warehouse
):
    table = BatchTable(warehouse, "log", KEY_VALUE_SCHEMA)
    assert table.last_batch() is None and collect_key_values(table.read()) == []
    for batch_id in (0, 1, 1, 2):
        table.write(batch_id, make_key_value_df(spark, (batch_id, 0)))
    (max(Path(table.path).iterdir()) / COMMIT_MARKER).unlink()

    assert collect_key_values(table.read()) == [(0, 0), (1, 0)]
    assert collect_key_values(table.read(before=1)) == [(0, 0)]
    with pytest.raises(ValueError, match="grows by batches"):
        warehouse.read("log")


def test_replayed_batch_does_not_overwrite_first_commit(spark, warehouse):
    batch_table = BatchTable(warehouse, "log", KEY_VALUE_SCHEMA)
    keyed_table = KeyedTable(
        warehouse, "keyed", KEY_VALUE_SCHEMA, ["key"], partition="key"
    )
    for table in (batch_table, keyed_table):
        for value in (1, 2):
            table.write(0, make_key_value_df(spark, (0, value)))
        assert collect_key_values(table.read()) == [(0, 1)]
        assert len(warehouse.files.names(table.path)) == 1


def test_upsert_keeps_highest_version_per_key(spark, warehouse):
    table = KeyedTable(
        warehouse, "greatest", KEY_VALUE_SCHEMA, ["key"], partition="0", version="value"
    )
    table.write(0, make_key_value_df(spark, (0, 5), (1, 5)))
    table.write(1, make_key_value_df(spark, (0, 4), (1, 6)))
    assert collect_key_values(table.read()) == [(0, 5), (1, 6)]


@pytest.mark.parametrize(
    "limit", [None, "_MOST_BROADCAST_KEYS", "_MOST_FILES_PER_PARTITION"]
)
def test_wide_table_keeps_latest_row_per_key(spark, warehouse, monkeypatch, limit):
    if limit:
        monkeypatch.setattr(batch_tables, limit, 0)
    table = WideTable(
        warehouse, "wide", "engine_id bigint, value bigint", ["engine_id"]
    )
    for batch_id, keys in enumerate([(None, 1, 2, 300), (None, 2, 3), (900,)]):
        batch_df = make_key_value_df(spark, *((key, batch_id) for key in keys))
        table.write(batch_id, batch_df.toDF("engine_id", "value"))
    stored_rows = [tuple(row) for row in table.read().orderBy("engine_id").collect()]
    assert stored_rows == [(None, 1), (1, 0), (2, 1), (3, 1), (300, 0), (900, 2)]


def test_small_upsert_touches_only_its_partition_after_many_batches(spark, warehouse):
    table = KeyedTable(
        warehouse, "latest", KEY_VALUE_SCHEMA, ["key"], partition="key % 4"
    )
    for batch_id in range(20):
        table.write(batch_id, make_key_value_df(spark, (batch_id % 8, batch_id)))
    assert collect_key_values(table.read()) == sorted(
        (value % 8, value) for value in range(12, 20)
    )
    assert collect_key_values(
        table.lookup(make_key_value_df(spark, (3, 0)), before=19)
    ) == [(3, 11)]

    (input_file,) = table.lookup(make_key_value_df(spark, (3, 0))).inputFiles()
    latest_batch_dir = max(Path(table.path).iterdir())
    assert [path.as_posix() for path in latest_batch_dir.rglob("part-*")] == [
        input_file.removeprefix("file://")
    ]
    assert (
        warehouse.expired_folders() == sorted(map(str, Path(table.path).iterdir()))[:15]
    )


def test_range_predicate_skips_history_between_distant_keys(spark, tmp_path, capsys):
    spark.range(0, 10_000, 1, 4).toDF("key").write.parquet(str(tmp_path / "history"))
    batch_df = make_key_value_df(spark, (7, 0), (9_990, 0), (9_992, 0), (None, 0))
    filtered_df = spark.read.parquet(str(tmp_path / "history")).filter(
        build_range_predicate(batch_df, "key")
    )
    assert sorted(row.key for row in filtered_df.collect()) == [7, 9_990, 9_991, 9_992]
    filtered_df.explain("formatted")
    assert "GreaterThanOrEqual(key,9990)" in capsys.readouterr().out


@pytest.mark.parametrize(
    "keys", [[], [None], [0], [-(1 << 63), 5, (1 << 63) - 1], range(-70, 70)]
)
def test_range_predicate_matches_all_non_null_batch_keys(spark, keys):
    batch_df = make_key_value_df(spark, *((key, 0) for key in keys))
    matched_rows = batch_df.filter(build_range_predicate(batch_df, "key")).collect()
    assert sorted(row.key for row in matched_rows) == [
        key for key in keys if key is not None
    ]


def test_lock_is_exclusive_until_released_or_expired(warehouse):
    lock_dir = warehouse.path("claims")
    with warehouse.files.claim(lock_dir), pytest.raises(
        LockHeldError
    ), warehouse.files.claim(lock_dir):
        pass
    orphaned_lock = Path(lock_dir) / "crashed"
    orphaned_lock.touch()
    with pytest.raises(LockHeldError), warehouse.files.claim(lock_dir):
        pass
    os.utime(orphaned_lock, (0, 0))
    with warehouse.files.claim(lock_dir):
        pass
    assert warehouse.files.names(lock_dir) == ["crashed"]


def test_temporary_folder_is_deleted_on_error_without_affecting_siblings(warehouse):
    warehouse.save_document("neighbour", 1)
    with pytest.raises(KeyError), warehouse.files.temporary_folder(
        warehouse.root
    ) as temp_dir:
        warehouse.files.write_json(f"{temp_dir}/inner/document.json", 2)
        raise KeyError
    assert warehouse.files.names(warehouse.root) == ["neighbour.json"]


def make_fake_cluster_session(conf):
    """Return a fake YARN session and the checkpoint dirs set on it, as tests have no cluster."""
    checkpoint_dirs = []
    spark_context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=spark_context, conf=conf), checkpoint_dirs


def test_cluster_uses_configured_checkpoint_dir_without_local_fallback():
    session, checkpoint_dirs = make_fake_cluster_session(
        {CHECKPOINT_SETTING: "hdfs:///shared"}
    )
    assert [get_checkpoint_dir(session)] == checkpoint_dirs == ["hdfs:///shared"]
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_checkpoint_dir(make_fake_cluster_session({})[0])
