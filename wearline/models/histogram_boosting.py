"""Gradient boosting for datasets too large for MLlib's cache: one Spark aggregation per tree level.

Spark caches the examples as packed bins, tasks aggregate them into histograms, and only the
histograms leave the executors. Split candidates, feature subsets, gradients and gains match MLlib,
as do the resulting trees, except where floating-point rounding breaks ties between splits.

Only the smaller of two sibling nodes is aggregated. The other is derived by histogram subtraction
from the parent, so each level below the root aggregates at most half of the examples. The last
level's histograms are not reused for subtraction, so it aggregates only its sampled features.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack
from itertools import chain, count

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.serializers import BatchedSerializer, CPickleSerializer
from pyspark.sql import DataFrame

from wearline.config import BoostingSettings
from wearline.models.binned import (
    BINS,
    Block,
    Splits,
    build_binned_blocks,
    assign_leaves,
    filter_block_by_nodes,
    compute_node_stats,
)
from wearline.models.ensembles import NodeStats, SplitCandidates, TreeAssembler
from wearline.models.matrices import Matrices

# Computes the next tree's targets from the labels and current margins (None for the first tree).
Targets = Callable[[np.ndarray, np.ndarray | None], np.ndarray]

# A tree as sent to tasks: its splits and each node's contribution to the margin.
_Step = tuple[Splits, np.ndarray]

# A node's histograms, shaped (statistic, feature, bin), and its weighted sum of squares.
_NodeHistogram = tuple[np.ndarray, float]

# Reapplying a few trees in each pass is cheaper than caching the margins after every round.
_ROUNDS_PER_CACHING = 5

# Cached margins depend on earlier ones. Periodically recompute them to keep the lineage short.
_ROUNDS_PER_LINEAGE = 40

# A task that aggregates more than `_TYPICAL_NODE_COUNT` nodes counts as multiple tasks.
_MOST_TASKS_MERGED_AT_ONCE = 64
_TYPICAL_NODE_COUNT = 4


def grow_trees(
    labelled_df: DataFrame,
    targets: Targets,
    settings: BoostingSettings,
    matrices: Matrices | None = None,
) -> Iterator:
    """Yield one MLlib tree per round, trained on `features`, `label` and `weight`, until closed.

    `matrices` optionally provides the same examples, in the same order, in a faster-to-read format.
    """
    candidates = SplitCandidates(labelled_df, settings, BINS, matrices)
    assembler = TreeAssembler(candidates.thresholds)
    parallelism = labelled_df.sparkSession.sparkContext.defaultParallelism
    with ExitStack() as cache_stack:
        binned = build_binned_blocks(matrices or labelled_df, candidates.thresholds)
        blocks = _cache_unbatched(binned.coalesce(parallelism), cache_stack)
        initial_state = blocks.map(lambda block: (block, None))
        state, margins, root, steps, num_applied = initial_state, None, None, [], 0
        for round_no in count():
            stale_margins = None
            if len(steps) - num_applied == _ROUNDS_PER_CACHING:
                if round_no % _ROUNDS_PER_LINEAGE == 0:
                    state, num_applied = initial_state, 0
                stale_margins, margins = margins, _cache_unbatched(
                    _margins(state, steps[num_applied:]), cache_stack
                )
                state, num_applied = blocks.zip(margins), len(steps)
            aggregate_stats = _make_stats_aggregator(
                state, steps[num_applied:], targets
            )
            root = _root(aggregate_stats, root)
            if stale_margins is not None:
                stale_margins.unpersist()
            feature_subsets = candidates.draws(round_no)
            splits, gains, sums = _grow_tree(
                aggregate_stats, root, feature_subsets, settings, not steps
            )
            node_values = np.zeros(max(sums) + 1)
            node_values[list(sums)] = [stats.mean for stats in sums.values()]
            steps.append(
                (splits, node_values * (settings.learning_rate if steps else 1))
            )
            yield assembler.tree(splits, gains, sums)


def train_single_tree(
    labelled_df: DataFrame,
    matrices: Matrices,
    settings: BoostingSettings,
    predict_fn: Callable,
):
    """Fit one MLlib tree to the labels and prune it with `predict_fn` (see `prune_splits`)."""
    candidates = SplitCandidates(labelled_df, settings, BINS, matrices)
    parallelism = labelled_df.sparkSession.sparkContext.defaultParallelism
    with ExitStack() as cache_stack:
        blocks = _cache_unbatched(
            build_binned_blocks(matrices, candidates.thresholds).coalesce(parallelism),
            cache_stack,
        )
        aggregate_stats = _make_stats_aggregator(
            blocks.map(lambda block: (block, None)), [], lambda labels, _: labels
        )
        root = _root(aggregate_stats, None)
        splits, gains, sums = _grow_tree(
            aggregate_stats, root, candidates.draws(0), settings, first=True
        )
    return TreeAssembler(candidates.thresholds).tree(
        prune_splits(splits, sums, predict_fn), gains, sums
    )


def prune_splits(
    splits: Splits, sums: dict[int, NodeStats], predict_fn: Callable
) -> Splits:
    """Merge sibling leaves when `predict_fn` maps their means to the same value, as MLlib does."""
    remaining_splits = dict(splits)
    for node in sorted(splits, reverse=True):
        children = 2 * node, 2 * node + 1
        if (
            remaining_splits.keys().isdisjoint(children)
            and len({predict_fn(sums[leaf].mean) for leaf in children}) == 1
        ):
            del remaining_splits[node]
    return remaining_splits


def _cache_unbatched(rdd: RDD, cache_stack: ExitStack) -> RDD:
    """Cache an RDD with a batch size of 1, so PySpark need not rebatch it for every `zip`."""
    unbatched = rdd._reserialize(BatchedSerializer(CPickleSerializer(), 1))
    cache_stack.callback(
        unbatched.persist(StorageLevel.MEMORY_AND_DISK_DESER).unpersist
    )
    return unbatched


def _update_margins(block: Block, margins: np.ndarray | None, steps: Sequence[_Step]):
    for splits, node_values in steps:
        delta = node_values.take(assign_leaves(block, splits))
        margins = delta if margins is None else np.add(margins, delta, out=delta)
    return margins


def _margins(state: RDD, recent: Sequence[_Step]) -> RDD[np.ndarray]:
    return state.map(lambda record: _update_margins(*record, recent))


def _make_stats_aggregator(
    state: RDD, recent: Sequence[_Step], targets: Targets
) -> Callable:
    """Return a function that sums `compute_node_stats` over all blocks, keyed by node."""
    num_tasks = state.getNumPartitions()

    def aggregate_stats(
        splits: Splits,
        nodes: Sequence[int],
        with_counts: bool,
        features_by_node: dict | None = None,
    ) -> dict[int, _NodeHistogram]:
        def compute_block_stats(record: tuple[Block, np.ndarray | None]):
            block, margins = record
            if splits:
                block, rows = filter_block_by_nodes(block, splits, nodes)
                margins = None if margins is None else margins[rows]
            target_values = targets(block[1], _update_margins(block, margins, recent))
            return compute_node_stats(
                block, target_values, splits, nodes, with_counts, features_by_node
            )

        effective_tasks = num_tasks * math.ceil(len(nodes) / _TYPICAL_NODE_COUNT)
        depth = 1 if effective_tasks <= _MOST_TASKS_MERGED_AT_ONCE else 2
        sums, sum_squares = state.map(compute_block_stats).treeReduce(
            lambda a, b: (a[0] + b[0], a[1] + b[1]), depth
        )
        return dict(zip(nodes, zip(sums, sum_squares.tolist())))

    return aggregate_stats


def _root(
    aggregate_stats: Callable, previous_root: _NodeHistogram | None
) -> _NodeHistogram:
    """Compute the next root histogram, reusing the counts and weights, which never change."""
    histograms, sum_squares = aggregate_stats(
        {}, [1], with_counts=previous_root is None
    )[1]
    if previous_root is not None:
        histograms[:2] = previous_root[0][:2]
    return histograms, sum_squares


def _grow_tree(
    aggregate_stats: Callable,
    root: _NodeHistogram,
    feature_subsets: Iterator[list[int]],
    settings: BoostingSettings,
    first: bool,
) -> tuple[Splits, dict[int, float], dict[int, NodeStats]]:
    """Grow one tree level by level and return its splits, gains and per-node statistics."""
    splits, gains, sums, level = {}, {}, {}, {1: root}
    while True:
        smaller_children, children = [], []
        for node, (histograms, sum_squares) in level.items():
            sums[node] = NodeStats(*histograms[:, 0].sum(axis=1).tolist(), sum_squares)
            # As in MLlib, a pure node (all labels equal) does not consume a feature subset.
            if first and not sums[node].variance:
                continue
            features = next(feature_subsets)
            subset_histograms = histograms[:, features]
            gain, subset_index, split_bin, child_sums = find_best_split(
                subset_histograms, settings.min_leaf_rows
            )
            if gain > 0 and settings.max_depth:
                splits[node], gains[node] = (features[subset_index], split_bin), gain
                siblings = 2 * node, 2 * node + 1
                sums |= {
                    child: NodeStats(*totals, math.nan)
                    for child, totals in zip(siblings, child_sums)
                }
                if node.bit_length() < settings.max_depth:
                    children += siblings
                    smaller_children.append(
                        min(siblings, key=lambda child: sums[child].rows)
                    )
        if not children:
            return splits, gains, sums
        features_by_node = None
        if not first and children[0].bit_length() == settings.max_depth:
            child_subsets = dict(zip(reversed(children), feature_subsets))
            feature_subsets = chain(child_subsets.values(), feature_subsets)
            # Always include feature 0, because node totals are read from its histogram.
            features_by_node = {
                child: {0, *child_subsets[child], *child_subsets[child ^ 1]}
                for child in smaller_children
            }
        next_level = aggregate_stats(
            splits,
            smaller_children,
            with_counts=True,
            features_by_node=features_by_node,
        )
        next_level |= {
            child ^ 1: _subtract_histogram(level[child // 2], next_level[child])
            for child in smaller_children
        }
        level = {child: next_level[child] for child in reversed(children)}


def _subtract_histogram(
    parent: _NodeHistogram, child: _NodeHistogram
) -> _NodeHistogram:
    """Derive the sibling's histogram, zeroing empty bins so rounding cannot break split ties."""
    histograms = parent[0] - child[0]
    return histograms * (histograms[0] > 0), parent[1] - child[1]


def find_best_split(
    histogram: np.ndarray, min_leaf_rows: int
) -> tuple[float, int, int, list]:
    """Return the best split's variance reduction, feature index, last left bin and child sums."""
    left = histogram.cumsum(axis=2)
    right = left[:, :, -1:] - left
    with np.errstate(divide="ignore", invalid="ignore"):
        mean_diff = left[2] / left[1] - right[2] / right[1]
        gains = left[1] * right[1] * np.square(mean_diff / (left[1] + right[1]))
    gains[(np.minimum(left[0], right[0]) < min_leaf_rows) | np.isnan(gains)] = 0
    feature_index, split_bin = divmod(int(gains.argmax()), gains.shape[1])
    child_sums = [side[:, feature_index, split_bin].tolist() for side in (left, right)]
    return float(gains[feature_index, split_bin]), feature_index, split_bin, child_sums
