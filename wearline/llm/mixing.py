"""Mix sources to target weights by Poisson-sampling documents with replacement."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, when

from wearline.frames import aggregate, extend, extend_without_inlining
from wearline.llm.columns import stash_columns, restore_columns
from wearline.llm.joins import attach
from wearline.session import checkpointed

COPIES_PER_RUN = 16

# Inverse Poisson CDF: the smallest count at which the CDF exceeds `uniform`. Terms are computed in
# log space to avoid underflow at high rates; the truncated tail sums to less than 2^-53.
_POISSON_QUANTILE = """
    IF(rate > 0,
       aggregate(
           sequence(1, CAST(rate + 10 * sqrt(rate) + 20 AS bigint)),
           named_struct('log_term', -rate, 'below', 0D, 'count', 0L),
           (so_far, next) -> named_struct(
               'log_term', so_far.log_term + ln(rate / next),
               'below', so_far.below + exp(so_far.log_term),
               'count', IF(so_far.below + exp(so_far.log_term) <= uniform, next, so_far.count)),
           so_far -> so_far.count),
       0)
"""


def fixed_weights(weights: Mapping[str | None, float]) -> Column:
    """Return a column of target weights by source name. Unlisted sources get a weight of 0."""
    if not all(0 <= weight < math.inf for weight in weights.values()):
        raise ValueError("Weights must be finite and not negative.")
    weight_exprs = [
        when(col("source").eqNullSafe(s), float(w)) for s, w in weights.items()
    ]
    return coalesce(*weight_exprs, lit(0.0))


def tempered_weights(exponent: float) -> Column:
    """Weight each source by `size ** exponent`: 1 preserves the proportions, 0 makes them uniform."""
    return F.pow("size", lit(exponent))


def compute_sampling_rates(
    docs: DataFrame, weight: Column, epochs: float = 1.0
) -> DataFrame:
    """Compute each source's `size` in bytes of text, `target_share` and sampling `rate`.

    The rate is the expected number of copies per document in a mixture `epochs` times the input
    size. Weights are normalized over the sources that contain text. Empty sources get a rate of 0,
    as do all sources if no weight is positive. Null is treated as a source of its own.
    """
    if not 0 <= epochs < math.inf:
        raise ValueError("The number of epochs must be finite and not negative.")
    size_expr = "coalesce(sum(octet_length(text)), 0)"
    sources = aggregate(docs, ["source"], group_size="count(*)", size=size_expr)
    weight = when(col("size") > 0, weight).otherwise(0.0)
    sources = checkpointed(sources.withColumn("weight", weight))
    total_size, total_weight = sources.agg(F.sum("size"), F.sum("weight")).first()
    target_share = col("weight") / (total_weight or 1.0)
    rate = target_share * (epochs * (total_size or 0)) / greatest("size", lit(1))
    return sources.withColumns({"target_share": target_share, "rate": rate}).drop(
        "weight"
    )


def mix_sources(
    docs: DataFrame, weight: Column, epochs: float = 1.0, seed: int = 0
) -> DataFrame:
    """Return a shuffled mixture with one row per sampled copy, preserving all input columns.

    Adds `target_share` and `rate` from `compute_sampling_rates`, `n_copies`, a zero-based `copy`
    index and the `shuffle_key` used for sorting. `n_copies` is the Poisson quantile at a hash of the
    seed, id and text, so the result is independent of partitioning and retries. A document may get
    0 copies. Null ids and texts are sampled as usual, and duplicate rows get the same random draw.
    """
    rates = compute_sampling_rates(docs, weight, epochs)
    df = stash_columns(
        docs, source="source", draw=f"xxhash64({seed}L, CAST(doc_id AS bigint), text)"
    )
    df = attach(df, rates, "source", spread_by="draw")
    df = extend(df, uniform="shiftrightunsigned(draw, 11) / pow(2, 53)")
    df = extend_without_inlining(df, n_copies=_POISSON_QUANTILE).filter("n_copies > 0")

    # Explode in batches: a small, heavily upsampled source would overload the few tasks reading it.
    batches = extend(df, first=f"explode(sequence(0, n_copies - 1, {COPIES_PER_RUN}))")
    if not rates.filter(f"rate > {COPIES_PER_RUN}").isEmpty():
        n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        batches = batches.repartition(n_partitions, "draw", "first")
    last_copy_expr = f"least(first + {COPIES_PER_RUN}, n_copies) - 1"
    copies = extend(batches, copy=f"explode(sequence(first, {last_copy_expr}))")
    copies = extend(copies, shuffle_key="xxhash64(draw, copy)")
    mixture = restore_columns(
        copies, "target_share", "rate", "n_copies", "copy", "shuffle_key"
    )
    return mixture.orderBy("shuffle_key")
