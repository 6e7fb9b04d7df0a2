from contextlib import closing
from dataclasses import replace

import numpy as np
import pytest
from pyspark import RDD

from wearline.config import TASKS, BoostingSettings
from wearline.models import binned, boosting, histogram_boosting
from wearline.models.boosting import (
    OBJECTIVES,
    apply_model,
    train_boosted_model,
    feature_vector,
)
from wearline.models.ensembles import SplitCandidates

SETTINGS = BoostingSettings(round_limit=7, max_depth=3, feature_share_per_split=0.5)


def examples(spark, num_rows):
    """Build synthetic training data with noisy features, a three-valued one and a constant one."""
    noise_exprs = [f"pmod(xxhash64(id, {n}), 1000) / 1000 AS x{n}" for n in range(5)]
    df = spark.range(0, num_rows, 1, 3).selectExpr("id", *noise_exprs)
    rul_expr = "bigint(50 * x0 + 30 * x1 * x2 + 4 * (id % 3) + 90 * x4)"
    labelled_df = df.selectExpr(
        "*", f"{rul_expr} AS rul", f"int({rul_expr} <= 80) AS failure"
    )
    features = feature_vector(["x0", "x1", "x2", "x3", "id % 3", "7D"])
    return labelled_df.select("id", "x0", "rul", "failure", features)


def collect_predictions(task, ensemble, df):
    predictions_df = apply_model(task, ensemble, df, "estimate").select(
        "id", "estimate"
    )
    return predictions_df.toArrow().sort_by("id")["estimate"].to_numpy()


def fit_both_ways(task, df, settings, monkeypatch):
    mllib_fit = train_boosted_model(task, df, df, settings)
    monkeypatch.setattr(boosting, "_MOST_UNPACKED_ROWS", 0)
    monkeypatch.setattr(binned, "_BLOCK_ROWS", 500)
    return mllib_fit, train_boosted_model(task, df, df, settings)


@pytest.mark.parametrize("task", TASKS)
def test_histogram_boosting_matches_mllib(spark, task, monkeypatch):
    df = examples(spark, 12_000)
    mllib_fit, histogram_fit = fit_both_ways(
        task, df, replace(SETTINGS, patience=1), monkeypatch
    )
    assert histogram_fit.best_round == mllib_fit.best_round == 7
    assert histogram_fit.val_errors == pytest.approx(mllib_fit.val_errors, rel=1e-10)
    expected = collect_predictions(task, mllib_fit.best, df)
    assert collect_predictions(task, histogram_fit.best, df) == pytest.approx(
        expected, rel=1e-10
    )


@pytest.mark.parametrize(("depth", "share"), [(0, 0.5), (4, 0.5), (9, 1.0)])
def test_pure_nodes_stop_splitting_as_in_mllib(spark, depth, share, monkeypatch):
    df = examples(spark, 3_000).selectExpr(
        "id", "features", "if(x0 > 0.6, 300, rul) AS rul"
    )
    settings = BoostingSettings(
        round_limit=1, max_depth=depth, feature_share_per_split=share
    )
    monkeypatch.setattr(histogram_boosting, "_MOST_TASKS_MERGED_AT_ONCE", 1)
    mllib_fit, histogram_fit = fit_both_ways("forecast", df, settings, monkeypatch)
    assert histogram_fit.best.totalNumNodes == mllib_fit.best.totalNumNodes
    assert histogram_fit.val_errors == pytest.approx(mllib_fit.val_errors, rel=1e-10)


def test_large_fit_caches_under_one_byte_per_value_and_unpersists(spark, monkeypatch):
    num_rows, num_features = 1_010_000, 60
    features = feature_vector(
        [f"double(pmod(hash(id, {n}), 3))" for n in range(num_features)]
    )
    df = (
        spark.range(num_rows)
        .selectExpr("id", "id % 100 AS rul")
        .select("rul", features)
    )

    def get_cache_sizes():
        storage_info = spark.sparkContext._jsc.sc().getRDDStorageInfo()
        return {info.id(): info.memSize() + info.diskSize() for info in storage_info}

    sizes_before, sizes_during = get_cache_sizes(), {}

    def fake_error_curve(*_):
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        sizes_during.update(
            {
                rdd_id: size
                for rdd_id, size in get_cache_sizes().items()
                if rdd_id not in sizes_before
            }
        )
        return [1.0]

    monkeypatch.setattr(boosting, "error_curve", fake_error_curve)
    train_boosted_model(
        "forecast", df, df, BoostingSettings(round_limit=6, max_depth=1)
    )
    assert 0 < sum(sizes_during.values()) < num_rows * num_features
    assert not sizes_during.keys() & get_cache_sizes().keys()


def test_levels_below_root_aggregate_at_most_half_of_rows(spark, monkeypatch):
    original_tree_reduce = RDD.treeReduce
    row_counts = []

    def spy_tree_reduce(*args):
        sums, squares = original_tree_reduce(*args)
        row_counts.append(sums[:, 0, 0].sum())
        return sums, squares

    monkeypatch.setattr(RDD, "treeReduce", spy_tree_reduce)
    monkeypatch.setattr(boosting, "_MOST_UNPACKED_ROWS", 0)
    df = examples(spark, 3_000)
    train_boosted_model("forecast", df, df, replace(SETTINGS, round_limit=1))
    assert (
        len(row_counts) == 3 and row_counts[0] == 3_000 and max(row_counts[1:]) <= 1_500
    )


def test_reuses_cached_margins_and_matches_mllib(spark, monkeypatch):
    original_margins = histogram_boosting._margins
    step_counts = []

    def spy_margins(state, steps):
        step_counts.append(len(steps))
        return original_margins(state, steps)

    monkeypatch.setattr(histogram_boosting, "_margins", spy_margins)
    monkeypatch.setattr(histogram_boosting, "_ROUNDS_PER_CACHING", 2)
    monkeypatch.setattr(histogram_boosting, "_ROUNDS_PER_LINEAGE", 6, raising=False)
    settings = replace(SETTINGS, round_limit=9, max_depth=2)
    mllib_fit, histogram_fit = fit_both_ways(
        "forecast", examples(spark, 3_000), settings, monkeypatch
    )
    assert histogram_fit.val_errors == pytest.approx(mllib_fit.val_errors, rel=1e-10)
    assert step_counts == [2, 2, 6, 2]


def test_matches_mllib_with_more_bins_than_requested(spark, monkeypatch):
    df = examples(spark, 12_000)
    labelled_df = df.selectExpr("features", "double(rul) AS label", "1D AS weight")

    def has_extra_bins(settings):
        thresholds = SplitCandidates(labelled_df, settings, binned.BINS).thresholds
        return max(map(len, thresholds)) >= binned.BINS

    candidate_settings = (
        replace(SETTINGS, round_limit=2, seed=seed) for seed in range(30)
    )
    settings = next(filter(has_extra_bins, candidate_settings))
    mllib_fit, histogram_fit = fit_both_ways("forecast", df, settings, monkeypatch)
    assert histogram_fit.val_errors == pytest.approx(mllib_fit.val_errors, rel=1e-10)


@pytest.mark.parametrize("bins", [1, 33, 40, 41])
def test_packed_bins_do_not_overflow_into_other_features(spark, bins):
    features = feature_vector([f"double((id + {n}) % {bins})" for n in range(7)])
    df = spark.range(0, bins, 1, 1).selectExpr(
        "id", "double(id) AS label", "1D AS weight"
    )
    thresholds = 7 * [np.arange(bins - 1) + 0.5]
    (block,) = binned.build_binned_blocks(
        df.select("*", features), thresholds
    ).collect()
    (sums,), _ = binned.compute_node_stats(block, block[1], {}, [1], counting=True)
    assert (sums[0, :7] == 1).all()
    assert (sums[2, :7] == [np.roll(np.arange(bins), n) for n in range(7)]).all()
    for feature in range(7):
        for split_bin in range(bins - 1):
            assert (
                binned.assign_leaves(block, {1: (feature, split_bin)}) == 2
            ).sum() == split_bin + 1


def test_computes_gradients_only_for_aggregated_rows(spark):
    gradient_count = spark.sparkContext.accumulator(0)

    def spy_targets(labels, margins):
        gradient_count.add(len(labels))
        return labels

    labelled_df = examples(spark, 3_000).selectExpr(
        "features", "double(rul) AS label", "1D AS weight"
    )
    with closing(
        histogram_boosting.grow_trees(labelled_df, spy_targets, SETTINGS)
    ) as trees:
        assert next(trees).depth() == 3
    assert 3_000 < gradient_count.value <= 6_000


def test_last_level_aggregates_only_sampled_features_and_matches_mllib(
    spark, monkeypatch
):
    original_tree_reduce = RDD.treeReduce
    feature_counts = []

    def spy_tree_reduce(*args):
        sums, squares = original_tree_reduce(*args)
        feature_counts.append(sums[:, 0].any(axis=2).sum(axis=1).max())
        return sums, squares

    monkeypatch.setattr(RDD, "treeReduce", spy_tree_reduce)
    features = feature_vector(
        [f"x0 + pmod(hash(id, {n}), 100) / 100" for n in range(18)]
    )
    df = examples(spark, 3_000).select("failure", features)
    settings = replace(SETTINGS, round_limit=2, feature_share_per_split=0.1)
    mllib_fit, histogram_fit = fit_both_ways("failure", df, settings, monkeypatch)
    assert histogram_fit.val_errors == pytest.approx(mllib_fit.val_errors, rel=1e-10)
    assert feature_counts[-2] == 18 and feature_counts[-1] <= 10
