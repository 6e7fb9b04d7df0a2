"""Helpers for size-bounded Arrow batches in Spark tasks and zero-copy views of their strings."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wearline.llm.columns import get_passthrough_names, restore_columns

COALESCED_BATCH_BYTES = 4 << 20
ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

Batches = Iterator[pa.RecordBatch]


def map_batches(
    rows: DataFrame, function: Callable[[Batches], Batches], schema: str | StructType
) -> DataFrame:
    """Apply `mapInArrow`, setting the session's batch size to about 1 MiB if it is unset."""
    conf = rows.sparkSession.conf
    if conf.get(ARROW_BATCH_SETTING, None) is None:
        conf.set(ARROW_BATCH_SETTING, "1m")
    return rows.mapInArrow(function, schema)


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = COALESCED_BATCH_BYTES
) -> Batches:
    """Concatenate consecutive batches until they reach `target_bytes`. The last may be smaller."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= target_bytes:
            combined = pa.concat_batches(buffer)
            buffer = []
            buffered_bytes = 0
            yield combined
    if buffer:
        yield pa.concat_batches(buffer)


class ResultColumns:
    """A task's output columns: the input's passthrough columns, followed by the computed ones."""

    def __init__(self, rows: DataFrame, result_ddl: str) -> None:
        result_schema = StructType.fromDDL(result_ddl)
        self._shelved = get_passthrough_names(rows)
        self.names = result_schema.fieldNames()
        self.schema = StructType(
            [*(rows.schema[name] for name in self._shelved), *result_schema]
        )
        self._arrow_schema = to_arrow_schema(self.schema)

    def batch(
        self, input_batch: pa.RecordBatch, computed: Mapping[str, object]
    ) -> pa.RecordBatch:
        columns = [input_batch[name] for name in self._shelved] + [
            computed[name] for name in self.names
        ]
        return pa.record_batch(columns, schema=self._arrow_schema)


def map_rows(
    rows: DataFrame,
    compute: Callable[[pa.RecordBatch], Mapping[str, object]],
    result_ddl: str,
) -> DataFrame:
    """Compute results from the working columns and restore the passthrough columns. No shuffle."""
    columns = ResultColumns(rows, result_ddl)

    def process_batches(batches: Batches) -> Batches:
        for batch in coalesce_batches(batches):
            yield columns.batch(batch, compute(batch))

    return restore_columns(
        map_batches(rows, process_batches, columns.schema), *columns.names
    )


class _PickleByValue:
    """Wrapper that serializes a value with cloudpickle.

    Broadcasts use plain pickle, which would try to import this package on the executors.
    """

    def __init__(self, value: object) -> None:
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self):
        return pickle.loads, (self._pickled,)


def broadcast_to_workers(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a `value` of bounded size. Each Python worker reuses one copy across tasks."""
    return spark.sparkContext.broadcast(_PickleByValue(value))


def to_offsets_and_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the strings' offsets, rebased to 0, and their concatenated bytes."""
    binary_array = strings.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = binary_array.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        binary_array.offset : binary_array.offset + len(binary_array) + 1
    ]
    return (
        offsets - offsets[0],
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
    )


def to_binary_array(offsets: np.ndarray, values: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the slices of `values` between consecutive offsets."""
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_byte_strings(strings: pa.Array) -> np.ndarray:
    """Convert Arrow strings to a NumPy array of Python `bytes`."""
    return strings.cast(pa.binary()).to_numpy(zero_copy_only=False)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive slice lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def find_run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the final end offset."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])
