"""Labelled examples in the form in which tasks work on them."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame

from wearline.frames import aggregate

# Some examples' values as (feature, example), their labels and their weights.
Chunk = tuple[np.ndarray, np.ndarray, np.ndarray]

# Where `monotonically_increasing_id` puts the number of the partition.
_PARTITION_SHIFT = 33


@dataclass(frozen=True)
class Matrices:
    """Rows that stand for examples, and how a task unfolds a batch of them."""

    rows: DataFrame
    unfold: Callable[[pa.RecordBatch], Iterator[Chunk]]

    @classmethod
    def of(cls, labelled: DataFrame | Matrices) -> Matrices:
        """Rows of `features`, `label` and `weight` as matrices, unless they are that already."""
        if isinstance(labelled, Matrices):
            return labelled

        def unfold(batch: pa.RecordBatch) -> Iterator[Chunk]:
            values = batch["values"].flatten().to_numpy().reshape(len(batch), -1)
            yield values.T.copy(), batch["label"].to_numpy(), batch["weight"].to_numpy()

        values = vector_to_array("features").alias("values")
        return cls(labelled.select(values, "label", "weight"), unfold)

    def map(
        self, work: Callable[[Iterator[Chunk]], Iterator[pa.RecordBatch]], schema: str
    ) -> DataFrame:
        """What `work` makes of the chunks of each partition, which it gets in their order."""
        unfold = self.unfold
        return self.rows.mapInArrow(
            lambda batches: work(chunk for batch in batches for chunk in unfold(batch)),
            schema,
        )

    def picked(self, ids: np.ndarray) -> DataFrame:
        """`features`, `label` and `weight` of a few examples, by `monotonically_increasing_id`.

        The `ids` must rise. Like MLlib, this refuses NaN and infinity in any example.
        """

        def pick(chunks: Iterator[Chunk]) -> Iterator[pa.RecordBatch]:
            first = TaskContext.get().partitionId() << _PARTITION_SHIFT
            for values, labels, weights in chunks:
                if not np.isfinite(values).all():
                    raise ValueError("Features must not be NaN or infinite")
                own = (
                    ids[slice(*ids.searchsorted([first, first + len(labels)]))] - first
                )
                first += len(labels)
                if len(own):
                    columns = list(values.T[own]), labels[own], weights[own]
                    yield pa.record_batch(
                        dict(zip(("features", "label", "weight"), columns))
                    )

        rows = self.map(pick, "features array<double>, label double, weight double")
        return rows.withColumn("features", array_to_vector("features"))

    def total(
        self, terms: Callable[[np.ndarray, np.ndarray], np.ndarray]
    ) -> np.ndarray:
        """The sum over all chunks of the vector that `terms` makes of their values and labels."""

        def summed(chunks: Iterator[Chunk]) -> Iterator[pa.RecordBatch]:
            sums = np.atleast_1d(
                sum((terms(values, labels) for values, labels, _ in chunks), 0.0)
            )
            yield pa.record_batch({"place": np.arange(len(sums)), "term": sums})

        sums = aggregate(
            self.map(summed, "place bigint, term double"), ["place"], sum="sum(term)"
        )
        return np.array([value for _, value in sorted(sums.collect())])
