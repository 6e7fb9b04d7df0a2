"""Feature importance based on split counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from wearline.frames import aggregate, pad_empty_groups, project
from wearline.functions.numbers import safe_divide


def split_counts(tree_nodes: DataFrame, feature_columns: Sequence[str]) -> DataFrame:
    """Return one row per feature, ranked by how many of the saved model's splits use it."""
    features = [
        {"feature_index": i, "feature": name} for i, name in enumerate(feature_columns)
    ]
    splits_df = tree_nodes.filter("feature_index IS NOT NULL")
    counts_df = aggregate(
        pad_empty_groups(splits_df, "feature_index int, feature string", features),
        ["feature_index"],
        feature="max(feature)",
        feature_no="feature_index + 1L",
        split_count="count(tree_no)",
    )
    return project(
        counts_df,
        "feature",
        "feature_no",
        "split_count",
        share=safe_divide("split_count", "sum(split_count) OVER ()"),
        place="bigint(row_number() OVER (ORDER BY split_count DESC, feature_no))",
    )
